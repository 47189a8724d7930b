"""Reference SQL (DuckDB dialect) for the HL7 jobs whose result plain SQL can
state. The queries read the landed tables as views named after them
(``hl7_feed``, ``unify_mappings``) and are used to check the Spark jobs.
"""

from __future__ import annotations

from clinical_lake.functions.text import UNICODE_WHITESPACE

# Python's white space set as a DuckDB expression for trim().
_WS = "(" + " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE) + ")"

# Feed records with stripped lines split into segments (1-based lists:
# f[1] is the segment name, f[n + 1] is field n).
HL7_SEGMENTS_CTE = f"""
feed AS (
    SELECT row_number() OVER () AS rid, topic, "partition", "offset", "timestamp", decode(value) AS raw FROM hl7_feed
),
lined AS (
    SELECT *, list_transform(string_split(replace(raw, chr(13), chr(10)), chr(10)),
                             lambda x: trim(x, {_WS})) AS lines
    FROM feed
),
segd AS (
    SELECT *, list_transform(lines, lambda x, i: {{'pos': i, 'f': string_split(x, '|')}}) AS segs
    FROM lined
)"""

# The 13-column standard record of every feed record.
HL7_STANDARD_RECORD_CTE = (
    HL7_SEGMENTS_CTE
    + """,
picked AS (
    SELECT *,
        list_filter(segs, lambda s: s.f[1] = 'PID')[-1] AS pid,
        list_filter(segs, lambda s: s.f[1] = 'PV1')[-1] AS pv1,
        list_filter(segs, lambda s: s.f[1] = 'DG1')[-1] AS dg1,
        list_filter(segs, lambda s: s.f[1] = 'IN1')[1] AS in1,
        list_filter(segs, lambda s: s.f[1] = 'IN2')[1] AS in2,
        list_filter(segs, lambda s: s.f[1] IN ('MSH', 'PV1'))[-1] AS fac
    FROM segd
),
timed AS (
    SELECT *, list_filter(segs, lambda s: s.f[1] = 'MSH' OR s.pos = in1.pos)[-1] AS tm FROM picked
),
std AS (
    SELECT rid, topic, "partition", "offset", "timestamp", raw, lines,
        CASE WHEN raw IS NULL THEN NULL WHEN list_filter(segs, lambda s: s.f[1] = 'MSH')[1] IS NULL THEN 'N/A'
             ELSE coalesce(list_filter(segs, lambda s: s.f[1] = 'MSH')[1].f[7], '') END AS msh7,
        CASE WHEN raw IS NOT NULL THEN CASE WHEN fac.f[1] = 'MSH' THEN coalesce(fac.f[5], '') ELSE coalesce(fac.f[4], '') END END AS sending_facility,
        CASE WHEN raw IS NOT NULL THEN CASE WHEN tm.f[1] = 'MSH' THEN coalesce(tm.f[7], '') ELSE coalesce(tm.f[13], '') END END AS message_datetime,
        CASE WHEN raw IS NOT NULL THEN coalesce(pid.f[4], '') END AS patient_id,
        CASE WHEN raw IS NOT NULL THEN split_part(coalesce(pid.f[6], ''), '^', 1) END AS last_name,
        CASE WHEN raw IS NOT NULL THEN split_part(coalesce(pid.f[6], ''), '^', 2) END AS first_name,
        CASE WHEN raw IS NOT NULL THEN coalesce(pid.f[8], '') END AS dob,
        CASE WHEN raw IS NOT NULL THEN coalesce(pid.f[9], '') END AS gender,
        CASE WHEN raw IS NOT NULL THEN coalesce(pv1.f[8], '') END AS provider_id,
        CASE WHEN raw IS NOT NULL THEN coalesce(dg1.f[4], '') END AS primary_diagnosis_code,
        CASE WHEN raw IS NOT NULL THEN coalesce(in1.f[37], '') END AS claim_id,
        CASE WHEN raw IS NOT NULL THEN coalesce(in1.f[5], '') END AS payer_name,
        CASE WHEN raw IS NOT NULL THEN coalesce(in2.f[3], '') END AS claim_start_date,
        CASE WHEN raw IS NOT NULL THEN coalesce(in2.f[4], '') END AS claim_end_date,
        segs
    FROM timed
)"""
)


def _msh_or_seg(name: str, number: int) -> str:
    """HL7 field by number from the first segment of its type."""
    index = number if name == "MSH" else number + 1
    seg = f"list_filter(segs, lambda s: s.f[1] = '{name}')[1]"
    return f"CASE WHEN raw IS NULL THEN NULL WHEN {seg} IS NULL THEN 'N/A' ELSE coalesce({seg}.f[{index}], '') END"


HL7_STANDARDIZE_SQL = f"""
WITH {HL7_STANDARD_RECORD_CTE}
SELECT "partition", "offset", sending_facility, message_datetime, patient_id, last_name, first_name,
       dob, gender, provider_id, primary_diagnosis_code, claim_id, payer_name, claim_start_date, claim_end_date
FROM std
"""

HL7_SELECT_FIELDS_SQL = f"""
WITH {HL7_SEGMENTS_CTE}
SELECT "partition", "offset",
    {_msh_or_seg('MSH', 4)} AS facility,
    {_msh_or_seg('MSH', 7)} AS event_time,
    {_msh_or_seg('MSH', 9)} AS message_type,
    {_msh_or_seg('MSH', 10)} AS control_id,
    {_msh_or_seg('PID', 3)} AS patient_ref,
    {_msh_or_seg('PID', 5)} AS patient_name,
    {_msh_or_seg('PV1', 7)} AS attending,
    {_msh_or_seg('IN1', 36)} AS policy_no
FROM segd
"""

# Silver cleaning of the standard record.
_SILVER_COLUMNS = """
    CASE WHEN strpos(sending_facility, '^') > 0 THEN split_part(sending_facility, '^', 1) ELSE sending_facility END AS sending_facility,
    message_datetime,
    CASE WHEN strpos(patient_id, '^^^') > 0 THEN patient_id[1:strpos(patient_id, '^^^') - 1] ELSE patient_id END AS patient_id,
    last_name, first_name,
    CASE WHEN length(dob) = 8 THEN dob[1:4] || '-' || dob[5:6] || '-' || dob[7:8] ELSE dob END AS dob,
    gender,
    CASE WHEN strpos(provider_id, '^') > 0 THEN split_part(provider_id, '^', 1) ELSE provider_id END AS provider_id,
    CASE WHEN strpos(primary_diagnosis_code, '^') > 0 THEN split_part(primary_diagnosis_code, '^', 1) ELSE primary_diagnosis_code END AS primary_diagnosis_code,
    claim_id, payer_name, claim_start_date, claim_end_date"""


def _age(dob: str) -> str:
    d8 = (
        f"CASE WHEN regexp_full_match({dob}, '[0-9]{{8}}') THEN {dob} "
        f"WHEN regexp_full_match({dob}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN replace({dob}, '-', '') END"
    )
    return (
        f"CASE WHEN try_strptime({d8}, '%Y%m%d') IS NOT NULL AND length({d8}) = 8 "
        f"THEN CAST(floor((20250101 - CAST({d8} AS INTEGER)) / 10000) AS INTEGER) END"
    )


SILVER_CTE = (
    HL7_STANDARD_RECORD_CTE
    + f""",
silver AS (
    SELECT rid, "partition", "offset", "timestamp", raw, msh7, {_SILVER_COLUMNS} FROM std
),
aged AS (
    SELECT *, {_age('dob')} AS age FROM silver
)"""
)

DERIVE_AGE_SQL = f"""
WITH {HL7_STANDARD_RECORD_CTE}
SELECT "partition", "offset", dob, {_age('dob')} AS age FROM std
"""

REFORMAT_DOB_SQL = f"""
WITH {HL7_STANDARD_RECORD_CTE}
SELECT "partition", "offset", dob,
       CASE WHEN length(dob) = 8 THEN dob[1:4] || '-' || dob[5:6] || '-' || dob[7:8] ELSE dob END AS dob_out
FROM std
"""

SIMPLIFY_PATIENT_ID_SQL = f"""
WITH {HL7_STANDARD_RECORD_CTE}
SELECT "partition", "offset", patient_id,
       CASE WHEN strpos(patient_id, '^^^') > 0 THEN patient_id[1:strpos(patient_id, '^^^') - 1] ELSE patient_id END AS patient_id_out
FROM std
"""

FIRST_COMPONENT_SQL = f"""
WITH {HL7_STANDARD_RECORD_CTE}
SELECT "partition", "offset",
    CASE WHEN strpos(sending_facility, '^') > 0 THEN split_part(sending_facility, '^', 1) ELSE sending_facility END AS facility,
    CASE WHEN strpos(provider_id, '^') > 0 THEN split_part(provider_id, '^', 1) ELSE provider_id END AS provider,
    CASE WHEN strpos(primary_diagnosis_code, '^') > 0 THEN split_part(primary_diagnosis_code, '^', 1) ELSE primary_diagnosis_code END AS diagnosis
FROM std
"""

# Valid admissions and distinct patients per diagnosis and payer.
ADMISSIONS_BY_DIAGNOSIS_PAYER_SQL = f"""
WITH {SILVER_CTE}
SELECT primary_diagnosis_code, payer_name, count(*) AS admissions, count(DISTINCT patient_id) AS patients
FROM aged
WHERE patient_id IS NOT NULL AND patient_id <> '' AND NOT coalesce(age < 0 OR age > 120, false)
GROUP BY ALL
"""

VALIDATE_SUITE_SQL = f"""
WITH {SILVER_CTE}
SELECT 'patient_id_not_null' AS rule, count(*) AS checked, CAST(count_if(patient_id IS NULL) AS BIGINT) AS failed,
       count_if(patient_id IS NULL) = 0 AS success FROM aged
UNION ALL
SELECT 'patient_id_not_blank', count(*), CAST(count_if(patient_id IS NULL OR patient_id = '') AS BIGINT),
       count_if(patient_id IS NULL OR patient_id = '') = 0 FROM aged
UNION ALL
SELECT 'age_between_0_120', count(*), CAST(count_if(coalesce(age < 0 OR age > 120, false)) AS BIGINT),
       count_if(coalesce(age < 0 OR age > 120, false)) = 0 FROM aged
"""

HL7_VALIDATE_SILVER_SQL = f"""
WITH {SILVER_CTE},
tagged AS (
    SELECT *, list_filter([CASE WHEN patient_id IS NULL OR patient_id = '' THEN 'patient_id_present' END,
                           CASE WHEN coalesce(age < 0 OR age > 120, false) THEN 'age_in_range' END],
                          lambda x: x IS NOT NULL) AS failed_rules
    FROM aged
)
SELECT sending_facility, message_datetime, patient_id, last_name, first_name, dob, gender, provider_id,
       primary_diagnosis_code, claim_id, payer_name, claim_start_date, claim_end_date, age, failed_rules
FROM tagged WHERE len(failed_rules) > 0
"""

HL7_BRONZE_TO_SILVER_SQL = f"""
WITH {SILVER_CTE}
SELECT sending_facility, message_datetime, patient_id, last_name, first_name, dob, gender, provider_id,
       primary_diagnosis_code, claim_id, payer_name, claim_start_date, claim_end_date
FROM silver
"""

# Sender key and event time of each record, as hl7_select_fields reads them.
_KEYED_CTE = (
    HL7_STANDARD_RECORD_CTE
    + f""",
keyed AS (
    SELECT std.*,
        {_msh_or_seg('MSH', 4)} AS facility,
        {_msh_or_seg('MSH', 10)} AS control_id,
        {_msh_or_seg('MSH', 7)} AS event_time,
        {_msh_or_seg('MSH', 9)} AS message_type
    FROM std
),
usable AS (
    SELECT * FROM keyed
    WHERE raw IS NOT NULL AND facility NOT IN ('', 'N/A') AND control_id NOT IN ('', 'N/A')
),
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY facility, control_id ORDER BY "timestamp", "partition", "offset") AS rn,
           count(*) OVER (PARTITION BY facility, control_id) AS copies
    FROM usable
)"""
)

DEDUP_MESSAGES_SQL = f"""
WITH {_KEYED_CTE}
SELECT facility, control_id, "partition", "offset", "timestamp", copies FROM firsts WHERE rn = 1
"""

_DISTINCT_MESSAGES = f"""
WITH {_KEYED_CTE},
msgs AS (
    SELECT facility,
        CASE WHEN strpos(primary_diagnosis_code, '^') > 0 THEN split_part(primary_diagnosis_code, '^', 1) ELSE primary_diagnosis_code END AS diagnosis,
        CASE WHEN regexp_full_match(event_time[1:6], '[0-9]{{6}}') AND try_strptime(event_time[1:6] || '01', '%Y%m%d') IS NOT NULL
             THEN event_time[1:4] || '-' || event_time[5:6] END AS month
    FROM firsts WHERE rn = 1
)"""

DIAGNOSIS_TRENDS_SQL = (
    _DISTINCT_MESSAGES
    + """,
counts AS (
    SELECT diagnosis, month, count(*) AS messages FROM msgs
    WHERE diagnosis IS NOT NULL AND diagnosis <> '' AND month IS NOT NULL GROUP BY ALL
)
SELECT c.diagnosis, c.month, c.messages, c.messages - coalesce(p.messages, 0) AS change
FROM counts c LEFT JOIN counts p
  ON p.diagnosis = c.diagnosis
 AND p.month = strftime(CAST(strptime(c.month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH AS DATE), '%Y-%m')
"""
)

TOP_DIAGNOSES_BY_FACILITY_SQL = (
    _DISTINCT_MESSAGES
    + """,
counts AS (
    SELECT facility, diagnosis, count(*) AS messages FROM msgs
    WHERE diagnosis IS NOT NULL AND diagnosis <> '' GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY facility ORDER BY messages DESC, diagnosis ASC) AS rank FROM counts
)
SELECT facility, CAST(rank AS INTEGER) AS rank, diagnosis, messages FROM ranked WHERE rank <= 10
"""
)

FEED_LATENESS_BY_FACILITY_SQL = f"""
WITH {_KEYED_CTE},
timed_rows AS (
    SELECT facility, "timestamp",
        CASE WHEN regexp_full_match(event_time[1:14], '[0-9]{{14}}')
             THEN try_strptime(event_time[1:14], '%Y%m%d%H%M%S') END AS event_ts
    FROM keyed WHERE raw IS NOT NULL AND facility <> 'N/A'
),
delays AS (
    SELECT facility, strftime(event_ts, '%Y-%m-%d') AS day,
           epoch_us(CAST("timestamp" AS TIMESTAMP)) - epoch_us(event_ts) AS delay_us
    FROM timed_rows WHERE event_ts IS NOT NULL
)
SELECT facility, day, count(*) AS messages, CAST(count_if(delay_us > 3600000000) AS BIGINT) AS late,
       CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM delays GROUP BY ALL
"""

HL7_SEGMENT_CENSUS_SQL = f"""
WITH {_KEYED_CTE},
names AS (
    SELECT rid, message_type,
           unnest(list_transform(list_filter(lines, lambda x: x <> '' AND len(string_split(x, '|')) > 1),
                                 lambda x: string_split(x, '|')[1])) AS segment
    FROM keyed WHERE raw IS NOT NULL
),
per_record AS (
    SELECT rid, message_type, segment, count(*) AS n FROM names GROUP BY ALL
)
SELECT message_type, segment, count(*) AS messages, CAST(sum(n) AS BIGINT) AS occurrences FROM per_record GROUP BY ALL
"""

HL7_MESSAGE_TREE_SQL = f"""
WITH {HL7_SEGMENTS_CTE},
kept AS (
    SELECT "partition", "offset", list_filter(lines, lambda x: x <> '') AS kl FROM segd WHERE raw IS NOT NULL
),
per_line AS (
    SELECT "partition", "offset", CAST(generate_subscripts(kl, 1) AS INTEGER) AS segment_pos, unnest(kl) AS line FROM kept
),
per_field AS (
    SELECT "partition", "offset", segment_pos, string_split(line, '|') AS f FROM per_line
)
SELECT "partition", "offset", segment_pos, f[1] AS segment, CAST(n - 1 AS INTEGER) AS field_no, f[n] AS value
FROM per_field, range(2, len(f) + 1) AS t(n)
"""


PATIENT_DEMOGRAPHICS_SQL = f"""
WITH {SILVER_CTE},
latest AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY msh7 DESC, "timestamp" DESC,
                                 "partition" DESC, "offset" DESC) AS rn
    FROM aged WHERE patient_id IS NOT NULL AND patient_id <> ''
)
SELECT gender,
    CASE WHEN age BETWEEN 0 AND 17 THEN '0-17' WHEN age BETWEEN 18 AND 34 THEN '18-34'
         WHEN age BETWEEN 35 AND 49 THEN '35-49' WHEN age BETWEEN 50 AND 64 THEN '50-64'
         WHEN age BETWEEN 65 AND 120 THEN '65-120' ELSE 'unknown' END AS age_band,
    count(*) AS patients
FROM latest WHERE rn = 1 GROUP BY ALL
"""

HL7_BRONZE_VERIFY_SQL = f"""
WITH {HL7_STANDARD_RECORD_CTE}
SELECT "partition", "offset", patient_id, last_name, first_name, dob, gender FROM std
"""

LIMIT_PREVIEW_SQL = f"""
WITH {HL7_STANDARD_RECORD_CTE}
SELECT "timestamp", "partition", "offset", sending_facility, patient_id, message_datetime
FROM std ORDER BY "timestamp", "partition", "offset" LIMIT 20
"""

HL7_MALFORMED_DEAD_LETTER_SQL = f"""
WITH {HL7_SEGMENTS_CTE},
r AS (
    SELECT "partition", "offset", "timestamp", raw,
        CASE WHEN raw IS NULL THEN 'null_payload'
             WHEN NOT coalesce(starts_with(list_filter(lines, lambda x: x <> '')[1], 'MSH|'), false) THEN 'not_hl7'
        END AS reason
    FROM segd
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

# Unified HL7 columns under the landed hl7 mappings.
HL7_UNIFY_SQL = f"""
WITH {SILVER_CTE}
SELECT sending_facility AS facility_code, message_datetime AS message_time, patient_id, last_name, first_name,
       dob, gender, provider_id, primary_diagnosis_code AS diagnosis_code, claim_id, payer_name,
       claim_start_date AS insured_ref, claim_end_date AS employer_ref
FROM silver
"""

_BRONZE_TYPES = [
    ("topic", "string"), ("partition", "int"), ("offset", "bigint"), ("timestamp", "timestamp"), ("raw", "string"),
    ("sending_facility", "string"), ("message_datetime", "string"), ("patient_id", "string"), ("last_name", "string"),
    ("first_name", "string"), ("dob", "string"), ("gender", "string"), ("provider_id", "string"),
    ("primary_diagnosis_code", "string"), ("claim_id", "string"), ("payer_name", "string"),
    ("claim_start_date", "string"), ("claim_end_date", "string"),
]
_BRONZE_LAYOUT = ", ".join(f"('{n}', {i + 1}, '{t}')" for i, (n, t) in enumerate(_BRONZE_TYPES))

# Row and NULL counts of every bronze column, with its position and type.
HL7_PROFILE_BRONZE_SQL = f"""
WITH {HL7_STANDARD_RECORD_CTE},
b AS (SELECT topic, "partition", "offset", "timestamp", raw, sending_facility, message_datetime, patient_id,
             last_name, first_name, dob, gender, provider_id, primary_diagnosis_code, claim_id, payer_name,
             claim_start_date, claim_end_date FROM std),
bs AS (SELECT * REPLACE (CAST("partition" AS VARCHAR) AS "partition", CAST("offset" AS VARCHAR) AS "offset",
                         CAST("timestamp" AS VARCHAR) AS "timestamp") FROM b),
u AS (SELECT * FROM bs UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
counted AS (SELECT column_name, count(*) AS rows, CAST(count_if(v IS NULL) AS BIGINT) AS null_count FROM u GROUP BY ALL),
layout AS (SELECT * FROM (VALUES {_BRONZE_LAYOUT}) AS t(column_name, position, data_type))
SELECT column_name, CAST(position AS INTEGER) AS position, data_type, rows, null_count
FROM counted JOIN layout USING (column_name)
"""

SEGMENT_COVERAGE_BY_FACILITY_SQL = f"""
WITH {_KEYED_CTE},
rows AS (
    SELECT facility,
        strftime(CASE WHEN regexp_full_match(event_time[1:14], '[0-9]{{14}}')
                      THEN try_strptime(event_time[1:14], '%Y%m%d%H%M%S') END, '%Y-%m-%d') AS day,
        list_transform(list_filter(lines, lambda x: x <> ''), lambda x: split_part(x, '|', 1)) AS names
    FROM keyed WHERE raw IS NOT NULL AND facility <> 'N/A'
)
SELECT facility, day, count(*) AS messages,
    CAST(count_if(list_contains(names, 'PID')) AS BIGINT) AS with_pid,
    CAST(count_if(list_contains(names, 'PV1')) AS BIGINT) AS with_pv1,
    CAST(count_if(list_contains(names, 'DG1')) AS BIGINT) AS with_dg1,
    CAST(count_if(list_contains(names, 'IN1')) AS BIGINT) AS with_in1
FROM rows WHERE day IS NOT NULL GROUP BY ALL
"""

# The standard record read back from its JSON form equals the parse itself.
JSON_TO_COLUMNS_SQL = HL7_STANDARDIZE_SQL

HL7_STREAM_TO_BRONZE_SQL = f"""
WITH {HL7_STANDARD_RECORD_CTE}
SELECT topic, "partition", "offset", "timestamp", raw, sending_facility, message_datetime, patient_id, last_name,
       first_name, dob, gender, provider_id, primary_diagnosis_code, claim_id, payer_name, claim_start_date,
       claim_end_date
FROM std
"""

HL7_STREAM_PREVIEW_SQL = """
SELECT decode(value) AS message FROM hl7_feed
"""

HL7_PURGE_BRONZE_SQL = """
SELECT count(*) AS rows_before, CAST(0 AS BIGINT) AS rows_after FROM hl7_feed
"""

HL7_UPSERT_MESSAGES_SQL = f"""
WITH {_KEYED_CTE}
SELECT facility, control_id, "partition", "offset", "timestamp", raw FROM firsts WHERE rn = 1
"""

WINDOWED_MESSAGE_VOLUME_SQL = f"""
WITH {_KEYED_CTE},
timed_rows AS (
    SELECT facility, message_type,
        CASE WHEN regexp_full_match(event_time[1:14], '[0-9]{{14}}')
             THEN try_strptime(event_time[1:14], '%Y%m%d%H%M%S') END AS event_ts
    FROM keyed WHERE raw IS NOT NULL
)
SELECT facility, message_type, date_trunc('hour', event_ts) AS window_start, count(*) AS messages
FROM timed_rows WHERE event_ts IS NOT NULL GROUP BY ALL
"""
