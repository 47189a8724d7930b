"""Erasure of patients from every zone that holds rows of theirs.

The tables of :func:`land_erasable` lie in buckets of patients, so that erasing
a few patients reads and rewrites a few buckets, however large the tables are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinical_lake.functions.tokens import TokenKey
from clinical_lake.operators import privacy, schema
from clinical_lake.plans import claims, hl7
from clinical_lake.plans.common import table, token_key
from clinical_lake.session import Lake, ensure_checkpoint_dir
from clinical_lake.sinks import merge
from clinical_lake.sources.feed import spread
from clinical_lake.streaming.hl7_stream import bronze_rows

POLICIES = {"hl7": privacy.HL7_POLICY, "csv": privacy.CLAIMS_POLICY}
BRONZE_ID = {"hl7": "patient_id", "csv": "MEMBER ID"}


def patient_number(patient_id: Column) -> Column:
    """A patient's number as all sources share it: the identifier's text before
    its first ``^``, without leading zeros; NULL where nothing is left."""
    return F.nullif(F.regexp_replace(F.substring_index(patient_id.cast("string"), "^", 1), "^0+", ""), F.lit(""))


def land_erasable(spark: SparkSession, data_dir: str, lake: Lake, key: TokenKey | str | None = None) -> None:
    """Write the bronze, unified and secure tables of the HL7 feed and the
    claims, each in buckets of patients (secure ones by the patient's token)."""
    secret = token_key(spark, key)
    mappings = table(spark, data_dir, "unify_mappings")
    bronze = {"hl7": bronze_rows(spread(table(spark, data_dir, "hl7_feed"))), "csv": claims.bronze_rows(spark, data_dir)}
    for source, rows in bronze.items():
        merge.write_keyed(rows, lake.path("bronze", source), patient_number(F.col(f"`{BRONZE_ID[source]}`")))
        landed = merge.read_keyed(spark, lake.path("bronze", source))
        names = schema.mappings_for(mappings, source)
        unified = schema.unify(hl7.silver_rows(landed), names) if source == "hl7" else claims.unify_claims(landed, names)
        merge.write_keyed(unified, lake.path("silver_unified", source), patient_number(F.col("patient_id")), clustered=True)
        unified = merge.read_keyed(spark, lake.path("silver_unified", source))
        merge.write_keyed(privacy.secure(unified, POLICIES[source], secret), lake.path("silver_unified_secure", source), F.col("patient_id"))


def erase_patients(spark: SparkSession, lake: Lake, numbers: DataFrame, key: TokenKey | str | None = None) -> DataFrame:
    """Delete every row of the patients whose ``number`` is listed from the
    tables of :func:`land_erasable`. One row per table: ``table_name``,
    ``rows_before``, ``erased`` and ``rows_after``.

    ``key`` is the one that made the secure tables' tokens. Those tables come
    first, because only the unified rows tell which tokens a patient has; so an
    erasure that was stopped is finished by the next one."""
    ensure_checkpoint_dir(spark)
    secret = token_key(spark, key)
    wanted = numbers.select(patient_number(F.col("number")).alias("number")).where("number IS NOT NULL").distinct().checkpoint()
    report = []

    def erase(name: str, path: str, keys: DataFrame, of: Column) -> None:
        before = merge.read_keyed(spark, path).count()
        erased = merge.delete_keys(spark, path, keys, of)
        report.append((name, before, erased, merge.read_keyed(spark, path).count()))

    for source, policy in POLICIES.items():
        unified = merge.read_keyed(spark, lake.path("silver_unified", source)).select("patient_id").distinct()
        listed = unified.join(wanted, patient_number(F.col("patient_id")) == F.col("number"), "left_semi")
        tokens = listed.select(privacy.apply_action(F.col("patient_id"), policy["patient_id"], secret)).checkpoint()
        erase(f"{source}_secure", lake.path("silver_unified_secure", source), tokens, F.col("patient_id"))
        erase(f"{source}_unified", lake.path("silver_unified", source), wanted, patient_number(F.col("patient_id")))
        erase(f"{source}_bronze", lake.path("bronze", source), wanted, patient_number(F.col(f"`{BRONZE_ID[source]}`")))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, erased bigint, rows_after bigint")
