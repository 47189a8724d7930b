"""Reference SQL (DuckDB dialect) for the cross-source jobs whose result plain
SQL can state."""

from __future__ import annotations

from clinical_lake.plans.claims_sql import CLAIMS_BRONZE_CTE
from clinical_lake.plans.labels_sql import LABELS_CTE

# Rows and NULL patient IDs of the unified tables: HL7 records give a NULL
# patient ID only for a NULL message; claims take it from MEMBER ID; the
# unified label table has no patient_id column.
UNIFIED_KEY_AUDIT_SQL = f"""
WITH {CLAIMS_BRONZE_CTE}, {LABELS_CTE}
SELECT 'hl7' AS source, count(*) AS rows, true AS has_patient_id,
       CAST(count_if(value IS NULL) AS BIGINT) AS null_patient_ids FROM hl7_feed
UNION ALL
SELECT 'csv', count(*), true, CAST(count_if("MEMBER ID" IS NULL) AS BIGINT) FROM bronze
UNION ALL
SELECT 'api', count(*), false, CAST(NULL AS BIGINT) FROM labels WHERE l IS NOT NULL
"""
