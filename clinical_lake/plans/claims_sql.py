"""Reference SQL (DuckDB dialect) for the claims jobs whose result plain SQL
can state. The queries read ``claim_files``, ``claim_lines`` and
``unify_mappings`` as views and are used to check the Spark jobs."""

from __future__ import annotations

# The claims header, in file order (the layout every landed member uses).
CLAIMS_HEADER = [
    "MEMBER ID", "CLAIM NO", "LINE NO", "FROM DT", "THRU DT", "PROVIDER NPI", "ATTENDING PHYS",
    "PAYER NAME", "ADMIT DX", "DX CODE 1", "DX CODE 2", "REV CD", "HCPCS CD", "PAID (USD)",
    "ALLOWED (USD)", "PATIENT PAY (USD)", "EDGE FLAG", "RARE NOTE", "UNUSED",
]

_FIELDS = ",\n        ".join(
    f"nullif(string_split(line, '|')[{i + 1}], '') AS \"{name}\"" for i, name in enumerate(CLAIMS_HEADER)
)

# Every data line parsed into the header's columns.
CLAIMS_BRONZE_CTE = f"""
bronze AS (
    SELECT {_FIELDS},
        file_id AS source_file_id, line_no AS source_line_no
    FROM claim_lines WHERE line_no > 1
)"""

FILE_MANIFEST_SQL = """
WITH per AS (
    SELECT file_id, sum(octet_length(encode(line)) + 1) AS bytes, count(*) AS n,
           max(CASE WHEN line_no = 1 THEN len(string_split(line, '|')) END) AS cols
    FROM claim_lines GROUP BY file_id
)
SELECT f.file_id, f.member_name AS filename, f.archive_name, f.source_url,
       CAST(coalesce(per.bytes, 0) AS BIGINT) AS filesize_bytes,
       CAST(greatest(coalesce(per.n - 1, 0), 0) AS BIGINT) AS num_records,
       CAST(coalesce(per.cols, 0) AS INTEGER) AS num_columns
FROM claim_files f LEFT JOIN per USING (file_id)
"""

CLAIMS_LINE_QUARANTINE_SQL = """
WITH h AS (SELECT file_id, len(string_split(line, '|')) AS expected FROM claim_lines WHERE line_no = 1),
d AS (SELECT file_id, line_no, line, len(string_split(line, '|')) AS fields FROM claim_lines WHERE line_no > 1)
SELECT d.file_id, d.line_no, d.line, CAST(d.fields AS INTEGER) AS fields, CAST(h.expected AS INTEGER) AS expected
FROM d JOIN h USING (file_id) WHERE d.fields <> h.expected
"""

_DEDUP_CTE = f"""
WITH {CLAIMS_BRONZE_CTE},
landed AS (
    SELECT b.*, f.landed_at FROM bronze b LEFT JOIN claim_files f ON f.file_id = b.source_file_id
    WHERE "CLAIM NO" IS NOT NULL AND "LINE NO" IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY "CLAIM NO", "LINE NO"
                                 ORDER BY landed_at DESC, source_file_id DESC, source_line_no DESC) AS rn,
              count(*) OVER (PARTITION BY "CLAIM NO", "LINE NO") AS copies
    FROM landed
)"""

CLAIMS_LINE_DEDUP_SQL = (
    _DEDUP_CTE
    + """
SELECT "CLAIM NO" AS claim_no, "LINE NO" AS line_no, "MEMBER ID" AS member_id, "PAID (USD)" AS paid,
       source_file_id, source_line_no, copies
FROM ranked WHERE rn = 1
"""
)

_REPORT_LINES = (
    _DEDUP_CTE
    + """,
lines AS (
    SELECT "CLAIM NO" AS claim_no,
           upper(trim("PAYER NAME")) AS payer,
           CASE WHEN regexp_full_match("FROM DT", '[0-9]{8}') AND try_strptime("FROM DT", '%Y%m%d') IS NOT NULL
                THEN "FROM DT"[1:4] || '-' || "FROM DT"[5:6] END AS month,
           regexp_replace("MEMBER ID", '^0+', '') AS patient,
           TRY_CAST(replace("PAID (USD)", ',', '') AS DECIMAL(18, 2)) AS paid_amount
    FROM ranked WHERE rn = 1
)"""
)

CLAIMS_SUMMARY_SQL = (
    _REPORT_LINES
    + """
SELECT payer, month, count(DISTINCT claim_no) AS claims, count(DISTINCT patient) AS patients, count(*) AS lines,
       CAST(coalesce(sum(paid_amount), 0) AS DECIMAL(18, 2)) AS paid_total
FROM lines GROUP BY ALL
"""
)

CLAIMS_SILVER_DROP_SPARSE_SQL = f"""
WITH {CLAIMS_BRONZE_CTE},
hdr AS (SELECT * EXCLUDE (source_file_id, source_line_no) FROM bronze),
u AS (SELECT * FROM hdr UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
c AS (SELECT column_name, count(*) AS rows, CAST(count_if(v IS NULL) AS BIGINT) AS null_count FROM u GROUP BY ALL)
SELECT column_name, rows, null_count, rows > 0 AND null_count * 10 > rows * 9 AS dropped FROM c
"""

# Unified claims under the landed csv mappings: renames, then sanitized names.
CLAIMS_UNIFY_SQL = f"""
WITH {CLAIMS_BRONZE_CTE}
SELECT "MEMBER ID" AS patient_id, "CLAIM NO" AS claim_id, "LINE NO" AS LINE_NO, "FROM DT" AS service_from,
       "THRU DT" AS service_thru, "PROVIDER NPI" AS provider_id, "ATTENDING PHYS" AS ATTENDING_PHYS,
       "PAYER NAME" AS payer_name, "ADMIT DX" AS ADMIT_DX, "DX CODE 1" AS diagnosis_code, "DX CODE 2" AS DX_CODE_2,
       "REV CD" AS REV_CD, "HCPCS CD" AS HCPCS_CD, "PAID (USD)" AS paid_amount, "ALLOWED (USD)" AS ALLOWED__USD_,
       "PATIENT PAY (USD)" AS PATIENT_PAY__USD_, "EDGE FLAG" AS EDGE_FLAG, "RARE NOTE" AS RARE_NOTE, "UNUSED"
FROM bronze
"""
