"""Reference SQL (DuckDB dialect) for the drug-label jobs whose result plain
SQL can state. The queries read ``label_responses`` as a view and are used
to check the Spark jobs."""

from __future__ import annotations

# JSON structure of one label for DuckDB's from_json.
_LABEL = (
    '{"id": "VARCHAR", "set_id": "VARCHAR", "version": "VARCHAR", "effective_time": "VARCHAR", '
    '"product": {"brand": ["VARCHAR"], "name": "VARCHAR"}, "route": ["VARCHAR"], "indications": ["VARCHAR"]}'
)

# One row per label of every response whose body is an array or an object
# with a results array.
LABELS_CTE = f"""
shaped AS (
    SELECT response_id, file_name, fetched_at, body, left(trim(body, ' ' || chr(9) || chr(10) || chr(13)), 1) AS shape
    FROM label_responses WHERE json_valid(body)
),
arrays AS (
    SELECT response_id, file_name, fetched_at,
        CASE WHEN shape = '[' THEN from_json(body, '[{_LABEL}]')
             WHEN shape = '{{' AND json_type(body, '$.results') = 'ARRAY' THEN from_json(json_extract(body, '$.results'), '[{_LABEL}]')
        END AS labels
    FROM shaped
),
labels AS (
    SELECT response_id, file_name, fetched_at, unnest(labels) AS l FROM arrays WHERE labels IS NOT NULL
)"""

DRUG_LABELS_BRONZE_LOAD_SQL = f"""
WITH {LABELS_CTE}
SELECT response_id, file_name, l.id AS id, l.set_id AS set_id, l.version AS version,
       l.effective_time AS effective_time, l.product AS product, l.route AS route, l.indications AS indications
FROM labels WHERE l IS NOT NULL
"""

# Each label id's rows ranked by version (as an integer, unparseable lowest),
# then fetch time, then response.
_RANKED_LABELS_CTE = f"""
{LABELS_CTE},
ranked AS (
    SELECT l.id AS id, l.set_id AS set_id, TRY_CAST(l.version AS INTEGER) AS version, l.effective_time AS effective_time,
           response_id, fetched_at
    FROM labels WHERE l.id IS NOT NULL
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY version IS NOT NULL DESC, version DESC NULLS LAST,
                                 fetched_at DESC, response_id DESC) AS rn,
              count(*) OVER (PARTITION BY id) AS seen
    FROM ranked
)"""

LABEL_LATEST_VERSION_SQL = f"""
WITH {_RANKED_LABELS_CTE}
SELECT id, set_id, version, effective_time, response_id, seen FROM ordered WHERE rn = 1
"""

LABEL_BODY_QUARANTINE_SQL = """
WITH r AS (
    SELECT response_id, file_name, body,
        CASE WHEN trim(coalesce(body, ''), ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'empty'
             WHEN NOT json_valid(body) THEN 'invalid_json'
             WHEN json_type(body) = 'ARRAY' THEN NULL
             WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY' THEN NULL
             ELSE 'no_results' END AS reason
    FROM label_responses
)
SELECT response_id, file_name, reason, body FROM r WHERE reason IS NOT NULL
"""

# Unified labels under the landed api mappings.
DRUG_LABELS_UNIFY_SQL = f"""
WITH {LABELS_CTE}
SELECT response_id, file_name, l.id AS label_id, l.set_id AS label_set_id, l.version AS version,
       l.effective_time AS approval_time, l.product AS product, l.route AS routes, l.indications AS indications
FROM labels WHERE l IS NOT NULL
"""

DRUG_LABELS_QUALITY_GATE_SQL = f"""
WITH {LABELS_CTE}
SELECT response_id, file_name, l.id AS label_id, l.set_id AS label_set_id, l.version AS version,
       l.effective_time AS approval_time, l.product AS product, l.route AS routes, l.indications AS indications
FROM labels WHERE l IS NOT NULL AND l.effective_time IS NULL
"""

SINK_JSON_SNAPSHOT_SQL = DRUG_LABELS_UNIFY_SQL

PROMOTE_ZONE_SQL = f"""
WITH {LABELS_CTE}
SELECT count(*) AS rows_copied FROM labels WHERE l IS NOT NULL
"""

LABEL_UPSERT_LATEST_SQL = f"""
WITH {_RANKED_LABELS_CTE}
SELECT id, set_id, version, effective_time, response_id FROM ordered WHERE rn = 1
"""
