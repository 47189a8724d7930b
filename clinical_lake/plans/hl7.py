"""HL7 jobs: from the message feed through bronze, silver, validation,
unified and secure zones, plus the HL7 reports.

Every public job takes ``(spark, data_dir)``: ``data_dir`` holds the landed
input tables (``hl7_feed``, ``unify_mappings``). Jobs that maintain zone
tables write them into a lake (a fresh one per run unless one is passed) and
return the table they produced, read back. Reports compose the row-level
operators straight from the feed and return a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinical_lake.functions import hl7 as H
from clinical_lake.functions.dates import age_at
from clinical_lake.functions.text import first_component, reformat_dob, simplify_patient_id
from clinical_lake.functions.tokens import TokenKey, tokenize_matches
from clinical_lake.operators import hl7 as O
from clinical_lake.operators import privacy, profile, quality, reports, schema
from clinical_lake.operators.dedup import pick_per_key
from clinical_lake.operators.pairs import occurring_together
from clinical_lake.plans.common import AS_OF, lake_for, table, token_key
from clinical_lake.session import Lake
from clinical_lake.sinks.writers import read_table, write_table
from clinical_lake.sources.feed import decoded, spread
from clinical_lake.streaming.hl7_stream import bronze_rows

SILVER_RULES = [
    quality.not_blank("patient_id", "patient_id_present"),
    quality.between("age", 0, 120, "age_in_range"),
]
SUITE_RULES = [
    quality.not_null("patient_id", "patient_id_not_null"),
    quality.not_blank("patient_id", "patient_id_not_blank"),
    quality.between("age", 0, 120, "age_between_0_120"),
]


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records with decoded ``raw`` text."""
    return decoded(spread(table(spark, data_dir, "hl7_feed")))


def silver_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows cleaned to the silver standard record (13 columns)."""
    return O.clean(bronze).select(*O.STANDARD_COLUMNS)


# ---------------------------------------------------------------- row-level


def hl7_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record as the 13-column standard record, keyed by position."""
    rows = O.standardize(feed(spark, data_dir))
    return rows.select("partition", "offset", *O.STANDARD_COLUMNS)


def hl7_standard_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard record of every record as one JSON object string."""
    return O.standard_json(feed(spark, data_dir)).select("partition", "offset", "record_json")


def json_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard-record JSON parsed back into the 13 columns."""
    return O.json_to_columns(hl7_standard_json(spark, data_dir))


def hl7_select_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields picked by HL7 number (MSH-4, MSH-7, MSH-9, MSH-10, PID-3,
    PID-5, PV1-7, IN1-36)."""
    rows = O.select_fields(feed(spark, data_dir))
    return rows.select("partition", "offset", *O.DEFAULT_FIELD_PATHS)


def hl7_message_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every segment field of every message as a long table."""
    return O.message_tree(feed(spark, data_dir), keep=("partition", "offset"))


def hl7_raw_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message as a JSON segment tree, or raw text in an envelope."""
    return O.raw_fallback(feed(spark, data_dir)).select("partition", "offset", "parsed", "payload")


def reformat_dob_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth dates reformatted as ``xxxx-xx-xx``."""
    rows = hl7_standardize(spark, data_dir)
    return rows.select("partition", "offset", "dob", reformat_dob(F.col("dob")).alias("dob_out"))


def simplify_patient_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient identifiers cut before their first ``^^^``."""
    rows = hl7_standardize(spark, data_dir)
    return rows.select(
        "partition", "offset", "patient_id", simplify_patient_id(F.col("patient_id")).alias("patient_id_out")
    )


def first_component_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility, provider and diagnosis cut at their first ``^``."""
    rows = hl7_standardize(spark, data_dir)
    return rows.select(
        "partition",
        "offset",
        first_component(F.col("sending_facility")).alias("facility"),
        first_component(F.col("provider_id")).alias("provider"),
        first_component(F.col("primary_diagnosis_code")).alias("diagnosis"),
    )


def derive_age(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Age in whole years at ``as_of`` from the raw birth date."""
    rows = hl7_standardize(spark, data_dir)
    return rows.select("partition", "offset", "dob", age_at(F.col("dob"), as_of).alias("age"))


def tokenize_free_text(spark: SparkSession, data_dir: str, key: TokenKey | str | None = None) -> DataFrame:
    """Raw message text with every ``-?\\d{8,14}`` run replaced by its token."""
    k = token_key(spark, key)
    rows = feed(spark, data_dir)
    return rows.select(
        "partition", "offset", tokenize_matches(F.col("raw"), privacy.CLAIMS_ID_PATTERN, k).alias("text")
    )


# ---------------------------------------------------------------- zone stages


def land_bronze(spark: SparkSession, data_dir: str, lake: Lake) -> str:
    """Batch load of the feed into the bronze HL7 table (same rows as the
    streaming job)."""
    path = lake.path("bronze", "hl7")
    write_table(bronze_rows(spread(table(spark, data_dir, "hl7_feed"))), path, lake.fmt)
    return path


def bronze_to_silver(spark: SparkSession, lake: Lake) -> str:
    """Read bronze, clean it, overwrite the silver HL7 table."""
    path = lake.path("silver", "hl7")
    write_table(silver_rows(read_table(spark, lake.path("bronze", "hl7"), lake.fmt)), path, lake.fmt)
    return path


def validate_silver(spark: SparkSession, lake: Lake, as_of: str = AS_OF) -> list[tuple[str, int, int, bool]]:
    """Check every silver row, route failures to the dead-letter table and
    the rest to the validated table; return one verdict per rule.

    The dead-letter table is overwritten even when empty, so no stale
    rejects survive a clean run. The verdict counts are observed while the
    validated table is written, not in a separate pass.
    """
    silver = O.with_age(read_table(spark, lake.path("silver", "hl7"), lake.fmt), as_of)
    tagged = quality.tag(silver, SILVER_RULES)
    observed, obs = quality.observed_verdicts(tagged, SILVER_RULES)
    write_table(observed.where(F.size("failed_rules") == 0).select(*O.STANDARD_COLUMNS), lake.path("validated", "hl7"), lake.fmt)
    write_table(tagged.where(F.size("failed_rules") > 0), lake.path("dead_letter", "hl7"), lake.fmt)
    verdicts = quality.verdict_rows(SILVER_RULES, obs.get)
    verdict_df = spark.createDataFrame(verdicts, "rule string, checked bigint, failed bigint, success boolean")
    write_table(verdict_df, lake.path("verdicts", "hl7"), lake.fmt)
    return verdicts


def unify_silver(spark: SparkSession, data_dir: str, lake: Lake) -> str:
    """Rename silver columns by the hl7 mapping config and sanitize them."""
    mappings = schema.mappings_for(table(spark, data_dir, "unify_mappings"), "hl7")
    silver = read_table(spark, lake.path("silver", "hl7"), lake.fmt)
    path = lake.path("silver_unified", "hl7")
    write_table(schema.unify(silver, mappings), path, lake.fmt)
    return path


def secure_unified(spark: SparkSession, lake: Lake, key: TokenKey) -> str:
    """De-identify the unified HL7 table into the secure zone."""
    unified = read_table(spark, lake.path("silver_unified", "hl7"), lake.fmt)
    path = lake.path("silver_unified_secure", "hl7")
    write_table(privacy.secure(unified, privacy.HL7_POLICY, key), path, lake.fmt)
    return path


# ---------------------------------------------------------------- zone jobs


def hl7_bronze_to_silver(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Silver HL7 table made from bronze."""
    lake = lake_for(spark, "hl7_bronze_to_silver", lake)
    land_bronze(spark, data_dir, lake)
    return read_table(spark, bronze_to_silver(spark, lake), lake.fmt)


def hl7_validate_silver(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Dead-letter rows of the silver validation, with ``age`` and
    ``failed_rules``."""
    lake = lake_for(spark, "hl7_validate_silver", lake)
    land_bronze(spark, data_dir, lake)
    bronze_to_silver(spark, lake)
    validate_silver(spark, lake)
    return read_table(spark, lake.path("dead_letter", "hl7"), lake.fmt)


def hl7_unify(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Unified HL7 table: silver with config-driven column names."""
    lake = lake_for(spark, "hl7_unify", lake)
    land_bronze(spark, data_dir, lake)
    bronze_to_silver(spark, lake)
    return read_table(spark, unify_silver(spark, data_dir, lake), lake.fmt)


def hl7_secure(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, key: TokenKey | str | None = None
) -> DataFrame:
    """Secure HL7 table: tokenized IDs and masked personal fields."""
    lake = lake_for(spark, "hl7_secure", lake)
    k = token_key(spark, key)
    land_bronze(spark, data_dir, lake)
    bronze_to_silver(spark, lake)
    unify_silver(spark, data_dir, lake)
    return read_table(spark, secure_unified(spark, lake, k), lake.fmt)


def hl7_purge_bronze(spark: SparkSession, data_dir: str, lake: Lake | None = None, vacuum: bool = False) -> DataFrame:
    """Empty the bronze HL7 table, keeping its schema; report row counts."""
    from clinical_lake.sinks.writers import purge

    lake = lake_for(spark, "hl7_purge_bronze", lake)
    path = land_bronze(spark, data_dir, lake)
    before, after = purge(spark, path, lake.fmt, vacuum=vacuum)
    return spark.createDataFrame([(before, after)], "rows_before bigint, rows_after bigint")


def hl7_malformed_dead_letter(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Records that are not HL7 messages, with their raw text and reason;
    every other record goes on to bronze."""
    lake = lake_for(spark, "hl7_malformed_dead_letter", lake)
    rows = feed(spark, data_dir).withColumn("reason", O.malformed_reason(F.col("raw")))
    dead = rows.where(F.col("reason").isNotNull()).select("partition", "offset", "timestamp", "raw", "reason")
    write_table(dead, lake.path("dead_letter", "hl7_malformed"), lake.fmt)
    messages = rows.where(F.col("reason").isNull()).drop("reason")
    parsed = O.standardize(messages).select("topic", "partition", "offset", "timestamp", "raw", *O.STANDARD_COLUMNS)
    write_table(parsed, lake.path("bronze", "hl7"), lake.fmt)
    return read_table(spark, lake.path("dead_letter", "hl7_malformed"), lake.fmt)


# ---------------------------------------------------------------- bronze views


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze_rows(spread(table(spark, data_dir, "hl7_feed")))


def hl7_profile_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and NULL counts of every bronze column, in one pass."""
    return profile.null_profile(_bronze(spark, data_dir))


def hl7_bronze_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient columns of every bronze row."""
    return _bronze(spark, data_dir).select(
        "partition", "offset", "patient_id", "last_name", "first_name", "dob", "gender"
    )


def limit_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """First ``n`` bronze rows by arrival time and position.

    The order uses only feed columns, so the first ``n`` records are picked
    with a top-n sort before parsing and only those are parsed.
    """
    first = profile.preview(table(spark, data_dir, "hl7_feed"), ["timestamp", "partition", "offset"], n)
    rows = bronze_rows(first).select(
        "timestamp", "partition", "offset", "sending_facility", "patient_id", "message_datetime"
    )
    return rows.orderBy("timestamp", "partition", "offset")


# ---------------------------------------------------------------- reports


def _silver_with_age(spark: SparkSession, data_dir: str, keep=(), as_of: str = AS_OF) -> DataFrame:
    bronze = O.standardize(feed(spark, data_dir))
    silver = O.clean(bronze).select(*keep, *O.STANDARD_COLUMNS)
    return O.with_age(silver, as_of)


def validate_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict per rule over every silver row, from one pass."""
    return quality.validate(_silver_with_age(spark, data_dir), SUITE_RULES)


def admissions_by_diagnosis_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid admissions and distinct patients per diagnosis and payer."""
    valid, _ = quality.split(_silver_with_age(spark, data_dir), SILVER_RULES)
    return reports.admissions_by_diagnosis_payer(valid)


def keyed_messages(spark: SparkSession, data_dir: str, with_record: bool = True) -> DataFrame:
    """Records with a usable (MSH-4, MSH-10) key, their MSH-7 text and,
    with ``with_record``, their standard record."""
    rows = O.select_fields(
        feed(spark, data_dir),
        "raw",
        {"facility": "MSH-4", "control_id": "MSH-10", "event_time": "MSH-7"},
    )
    rows = rows.where(F.col("raw").isNotNull() & O.has_message_key())
    return O.standardize(rows) if with_record else rows


def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (facility, control ID): the earliest arrival, with the
    number of copies."""
    return pick_per_key(
        keyed_messages(spark, data_dir, with_record=False),
        ["facility", "control_id"],
        ["timestamp", "partition", "offset"],
        ["partition", "offset", "timestamp"],
    )


def distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content of the earliest record of every message key: facility,
    diagnosis (first component) and event time text."""
    rows = keyed_messages(spark, data_dir).withColumn(
        "diagnosis", first_component(F.col("primary_diagnosis_code"))
    )
    return pick_per_key(
        rows,
        ["facility", "control_id"],
        ["timestamp", "partition", "offset"],
        ["diagnosis", "event_time"],
        count_as=None,
    )


def diagnosis_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly messages per diagnosis and the change from the month before."""
    msgs = distinct_messages(spark, data_dir).withColumn("month", reports.event_month(F.col("event_time")))
    return reports.diagnosis_trends(msgs)


def top_diagnoses_by_facility(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent diagnoses per facility over distinct messages."""
    counts = (
        distinct_messages(spark, data_dir)
        .where(F.col("diagnosis").isNotNull() & (F.col("diagnosis") != ""))
        .groupBy("facility", "diagnosis")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    return reports.top_per_group(counts, "facility", "diagnosis", "messages", k)


def diagnosis_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses that occur in the same patients, from every DG1 segment of any
    of their messages, and how much more often than by chance."""
    codes = F.transform(
        H.named_segments(H.message_lines(F.col("raw")), ["DG1"]), lambda segment: first_component(H.field(segment, 3))
    )
    rows = O.clean(O.standardize(feed(spark, data_dir).withColumn("codes", codes)))
    pairs = occurring_together(rows.select("patient_id", F.explode("codes").alias("diagnosis")), "patient_id", "diagnosis")
    return pairs.toDF("diagnosis_a", "diagnosis_b", "patients", "patients_a", "patients_b", "lift")


def patient_demographics(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Distinct patients by gender and age band, from each patient's latest
    message."""
    rows = O.select_fields(feed(spark, data_dir), "raw", {"event_time": "MSH-7"})
    silver = O.clean(O.standardize(rows)).where(
        F.col("patient_id").isNotNull() & (F.col("patient_id") != "")
    )
    latest = pick_per_key(
        silver,
        ["patient_id"],
        ["event_time", "timestamp", "partition", "offset"],
        ["gender", "dob"],
        earliest=False,
        count_as=None,
    )
    banded = latest.select(
        "gender", reports.age_band(age_at(F.col("dob"), as_of)).alias("age_band")
    )
    return banded.groupBy("gender", "age_band").agg(F.count(F.lit(1)).alias("patients"))


def feed_lateness_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per facility and event day: messages, late arrivals, largest delay."""
    rows = O.select_fields(feed(spark, data_dir), "raw", {"facility": "MSH-4", "event_time": "MSH-7"})
    rows = rows.withColumn("event_ts", H.event_time(F.col("event_time"))).where(
        F.col("raw").isNotNull() & (F.col("facility") != H.NOT_AVAILABLE) & F.col("event_ts").isNotNull()
    )
    return reports.late_arrivals(rows)


def approx_distinct_patients_by_facility(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per facility."""
    rows = O.standardize(feed(spark, data_dir)).select(
        first_component(F.col("sending_facility")).alias("facility"),
        simplify_patient_id(F.col("patient_id")).alias("patient"),
    )
    rows = rows.where(
        F.col("facility").isNotNull() & (F.col("facility") != "") & F.col("patient").isNotNull() & (F.col("patient") != "")
    )
    return rows.groupBy("facility").agg(
        F.approx_count_distinct("patient", rsd).cast("double").alias("patients_approx")
    )


def hl7_segment_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message type and segment: messages holding it and occurrences."""
    rows = O.select_fields(feed(spark, data_dir), "raw", {"message_type": "MSH-9"})
    names = F.transform(
        F.filter(H.kept_lines(H.message_lines(F.col("raw"))), lambda x: F.size(H.split_fields(x)) > 1),
        lambda x: F.get(H.split_fields(x), 0),
    )
    msgs = rows.where(F.col("raw").isNotNull()).select("message_type", names.alias("names"))
    return reports.segment_census(msgs)


def segment_coverage_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sending facility (MSH-4) and event day (MSH-7, UTC): messages and
    how many carry a PID, PV1, DG1 and IN1 segment, a completeness monitor
    of each sender. Records without a valid event time or without MSH are
    left out; repeated records count each time."""
    rows = O.select_fields(feed(spark, data_dir), "raw", {"facility": "MSH-4", "event_time": "MSH-7"})
    names = F.transform(H.kept_lines(H.message_lines(F.col("raw"))), lambda x: F.substring_index(x, "|", 1))
    rows = rows.select(
        "facility",
        F.date_format(H.event_time(F.col("event_time")), "yyyy-MM-dd").alias("day"),
        names.alias("names"),
    ).where(F.col("facility").isNotNull() & (F.col("facility") != H.NOT_AVAILABLE) & F.col("day").isNotNull())
    return rows.groupBy("facility", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        *[
            F.count_if(F.array_contains("names", seg)).cast("bigint").alias(f"with_{seg.lower()}")
            for seg in ("PID", "PV1", "DG1", "IN1")
        ],
    )


def hl7_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that never arrived: the gaps in each facility's own message
    numbers. Control IDs that are no number of up to 18 digits are left out."""
    rows = O.select_fields(decoded(table(spark, data_dir, "hl7_batches")), "raw", {"facility": "MSH-4", "control_id": "MSH-10"})
    numbered = rows.where((F.col("facility") != H.NOT_AVAILABLE) & (F.col("facility") != "") & F.col("control_id").rlike("^[0-9]{1,18}$"))
    return reports.sequence_gaps(numbered.select("facility", F.col("control_id").try_cast("long").alias("number")))
