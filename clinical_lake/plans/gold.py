"""Gold star schema over the de-identified data.

Dimensions: patient, provider, payer and diagnosis; fact: one row per
deduplicated claim line. Every dimension key is the SHA-256 of the
dimension's normalized natural key, so a fact row gets its keys by hashing
its own columns in the same projection: building the fact needs no join to
the dimensions and no shuffle beyond the line deduplication, and the
dimensions can be rebuilt independently. Patients are keyed by their token,
so no raw identifier reaches the gold zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinical_lake.functions import hl7 as H
from clinical_lake.functions.dates import month_of_date8
from clinical_lake.functions.text import first_component
from clinical_lake.functions.tokens import TokenKey, tokenize_matches
from clinical_lake.operators import hl7 as O
from clinical_lake.operators import privacy, reports, schema
from clinical_lake.plans import claims as claims_plan
from clinical_lake.plans.common import lake_for, table, token_key
from clinical_lake.plans.hl7 import feed
from clinical_lake.session import Lake
from clinical_lake.sinks.writers import write_table


def surrogate(*parts: Column) -> Column:
    """Dimension key: SHA-256 hex of the natural key parts (NULL when the
    first part is NULL or empty)."""
    first = parts[0]
    return F.when(first.isNotNull() & (first != ""), F.sha2(F.concat_ws("\u001f", *parts), 256))


def _blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def hl7_gold_rows(spark: SparkSession, data_dir: str, key: TokenKey) -> DataFrame:
    """Secure HL7 rows with the natural keys the dimensions need."""
    rows = O.clean(O.standardize(O.select_fields(feed(spark, data_dir), "raw", {"sent": "MSH-7"})))
    mappings = schema.mappings_for(table(spark, data_dir, "unify_mappings"), "hl7")
    unified = schema.unify(rows.select(*O.STANDARD_COLUMNS, H.event_time(F.col("sent")).alias("sent")), mappings)
    secure = privacy.secure(unified, privacy.HL7_POLICY, key)
    return secure.select(
        _blank_to_null(F.col("patient_id")).alias("patient_token"),
        "gender",
        "sent",
        _blank_to_null(F.col("provider_id")).alias("provider"),
        _blank_to_null(reports.normalized_payer(F.col("payer_name"))).alias("payer"),
        _blank_to_null(F.col("diagnosis_code")).alias("diagnosis"),
    )


def claim_gold_rows(spark: SparkSession, data_dir: str, key: TokenKey) -> DataFrame:
    """Deduplicated claim lines with tokenized IDs and normalized keys."""
    rows = claims_plan.deduped_lines(spark, data_dir)

    def token_of(c: Column) -> Column:
        return tokenize_matches(c, privacy.CLAIMS_ID_PATTERN, key)

    return rows.select(
        _blank_to_null(token_of(F.col("claim_no"))).alias("claim_token"),
        F.col("line_no"),
        _blank_to_null(token_of(F.regexp_replace(F.col("member_id"), "^0+", ""))).alias("patient_token"),
        _blank_to_null(F.col("provider_npi")).alias("provider"),
        _blank_to_null(reports.normalized_payer(F.col("payer_name"))).alias("payer"),
        _blank_to_null(first_component(F.col("dx1"))).alias("diagnosis"),
        month_of_date8(F.col("from_dt")).alias("service_month"),
        reports.money(F.col("paid")).alias("paid_amount"),
    )


def gold_star_schema(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, key: TokenKey | str | None = None
) -> DataFrame:
    """Write the four dimensions and the claim-line fact to the gold zone;
    return one row per gold table with its row count."""
    lake = lake_for(spark, "gold_star_schema", lake)
    k = token_key(spark, key)
    # Both inputs feed several tables; checkpoint them once so the parse,
    # tokenization and line dedup run a single time.
    hl7 = hl7_gold_rows(spark, data_dir, k).checkpoint(eager=True)
    fact_rows = claim_gold_rows(spark, data_dir, k).checkpoint(eager=True)

    # Patients of either source; gender from the message sent last, if there is one.
    seen = hl7.select("patient_token", "gender", "sent", F.lit(1).alias("seen")).unionByName(
        fact_rows.select("patient_token", F.lit(0).alias("seen")), allowMissingColumns=True
    )
    patients = seen.where(F.col("patient_token").isNotNull()).groupBy("patient_token").agg(
        F.max_by("gender", F.struct("sent", "gender")).alias("gender"),
        F.sum("seen").alias("messages"),
    )
    dim_patient = patients.select(surrogate(F.col("patient_token")).alias("patient_key"), "patient_token", "gender", "messages")

    def dimension(name: str) -> DataFrame:
        values = hl7.select(F.col(name).alias("v"), F.lit("hl7").alias("s")).unionByName(
            fact_rows.select(F.col(name).alias("v"), F.lit("csv").alias("s"))
        )
        return (
            values.where(F.col("v").isNotNull())
            .groupBy("v")
            .agg(F.sort_array(F.collect_set("s")).alias("sources"))
            .select(surrogate(F.col("v")).alias(f"{name}_key"), F.col("v").alias(name), "sources")
        )

    fact = fact_rows.select(
        surrogate(F.col("claim_token"), F.col("line_no")).alias("claim_line_key"),
        "claim_token",
        "line_no",
        surrogate(F.col("patient_token")).alias("patient_key"),
        surrogate(F.col("provider")).alias("provider_key"),
        surrogate(F.col("payer")).alias("payer_key"),
        surrogate(F.col("diagnosis")).alias("diagnosis_key"),
        "service_month",
        "paid_amount",
    )
    tables = {
        "dim_patient": dim_patient,
        "dim_provider": dimension("provider"),
        "dim_payer": dimension("payer"),
        "dim_diagnosis": dimension("diagnosis"),
        "fact_claim_line": fact,
    }
    counts = []
    for name, df in tables.items():
        result = write_table(df, lake.path("gold", name), lake.fmt)
        counts.append((name, result.rows))
    return spark.createDataFrame(counts, "table_name string, rows bigint")
