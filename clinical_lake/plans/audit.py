"""Cross-source jobs: key audits, PII classification, token overlap, leak
audits and the config-driven ingest entry point."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinical_lake.functions.tokens import TokenKey
from clinical_lake.operators import hl7 as O
from clinical_lake.operators import privacy, profile, schema
from clinical_lake.plans import claims as claims_plan
from clinical_lake.plans import hl7 as hl7_plan
from clinical_lake.plans import labels as labels_plan
from clinical_lake.plans.common import lake_for, table, token_key
from clinical_lake.session import Lake
from clinical_lake.sinks.writers import write_table
from clinical_lake.sources.feed import decoded, spread
from clinical_lake.sources.labels import unwrap_responses


def hl7_unified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = hl7_plan.silver_rows(O.standardize(hl7_plan.feed(spark, data_dir)))
    mappings = schema.mappings_for(table(spark, data_dir, "unify_mappings"), "hl7")
    return schema.unify(silver, mappings)


def claims_unified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims_plan.unified_rows(spark, data_dir, claims_plan.bronze_rows(spark, data_dir))


def unified_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and NULL patient IDs of the three unified tables."""
    return profile.key_audit(
        {
            "hl7": hl7_unified_rows(spark, data_dir),
            "csv": claims_unified_rows(spark, data_dir),
            "api": labels_plan.unified_rows(spark, data_dir),
        }
    )


def classify_pii_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detector hits per string column of the unified HL7 and claims tables."""
    return privacy.union_all(
        [
            privacy.classify_columns(hl7_unified_rows(spark, data_dir), "hl7"),
            privacy.classify_columns(claims_unified_rows(spark, data_dir), "csv"),
        ]
    )


def _secure_tables(spark: SparkSession, data_dir: str, key: TokenKey) -> tuple[DataFrame, DataFrame]:
    hl7 = privacy.secure(hl7_unified_rows(spark, data_dir), privacy.HL7_POLICY, key)
    csv = privacy.secure(claims_unified_rows(spark, data_dir), privacy.CLAIMS_POLICY, key)
    return hl7, csv


def cross_source_patient_tokens(spark: SparkSession, data_dir: str, key: TokenKey | str | None = None) -> DataFrame:
    """Distinct tokenized patients in each secure table and in both."""
    hl7, csv = _secure_tables(spark, data_dir, token_key(spark, key))

    def ids(df: DataFrame, side: str) -> DataFrame:
        return df.select(F.col("patient_id").alias("p")).where(F.col("p") != "").distinct().withColumn(side, F.lit(1))

    both = ids(hl7, "h").join(ids(csv, "c"), "p", "full_outer")
    return both.agg(
        F.count_if(F.col("h").isNotNull()).cast("bigint").alias("hl7_patients"),
        F.count_if(F.col("c").isNotNull()).cast("bigint").alias("claims_patients"),
        F.count_if(F.col("h").isNotNull() & F.col("c").isNotNull()).cast("bigint").alias("shared"),
    )


def secure_zone_leak_audit(spark: SparkSession, data_dir: str, key: TokenKey | str | None = None) -> DataFrame:
    """Cells of the secure tables that still hold a long digit run."""
    hl7, csv = _secure_tables(spark, data_dir, token_key(spark, key))
    return privacy.union_all([privacy.leak_audit(hl7, "hl7"), privacy.leak_audit(csv, "csv")])


def rename_by_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input and output column names of every source under its mappings."""
    config = table(spark, data_dir, "unify_mappings")
    inputs = {
        "hl7": list(O.STANDARD_COLUMNS),
        "csv": claims_plan.header(spark, data_dir),
        "api": list(labels_plan.BRONZE_COLUMNS),
    }
    rows = []
    for source, cols in inputs.items():
        out = schema.renamed_names(cols, schema.mappings_for(config, source))
        rows += [(source, i + 1, a, b) for i, (a, b) in enumerate(zip(cols, out))]
    return spark.createDataFrame(rows, "source string, position int, input_name string, output_name string")


@dataclass(frozen=True)
class SourceConfig:
    """One source's entry: where its landed input is, where its unified table
    goes and, for delimited text, the field delimiter."""

    input_path: str
    output_path: str
    delimiter: str | None = None


def default_config(data_dir: str, lake: Lake) -> dict[str, SourceConfig]:
    return {
        "csv": SourceConfig(f"{data_dir}/claim_lines.parquet", lake.path("silver_unified", "csv"), "|"),
        "hl7": SourceConfig(f"{data_dir}/hl7_feed.parquet", lake.path("silver_unified", "hl7")),
        "api": SourceConfig(f"{data_dir}/label_responses.parquet", lake.path("silver_unified", "api")),
    }


def ingest(
    spark: SparkSession,
    data_dir: str,
    source: str,
    lake: Lake,
    config: dict[str, SourceConfig] | None = None,
) -> tuple[str, int, list[str]] | None:
    """Load one source type by its config entry, rename its columns by the
    mapping config and overwrite its unified table.

    The input path, output path and delimiter come from the entry; unknown
    types fail before anything is read or written; the api load is skipped
    (None) when no saved response parses.
    """
    config = config or default_config(data_dir, lake)
    if source not in config:
        raise ValueError(f"unknown source type {source!r}; expected one of {sorted(config)}")
    entry = config[source]
    mappings = schema.mappings_for(table(spark, data_dir, "unify_mappings"), source)
    landed = spark.read.parquet(entry.input_path)
    if source == "csv":
        unified = claims_plan.unify_claims(claims_plan.parse_claim_lines(landed, entry.delimiter or "|"), mappings)
    elif source == "hl7":
        silver = hl7_plan.silver_rows(O.standardize(decoded(spread(landed))))
        unified = schema.unify(silver, mappings)
    else:
        labels = unwrap_responses(landed)
        if labels.isEmpty():
            return None
        unified = schema.rename_by_mapping(labels, mappings)
    result = write_table(unified, entry.output_path, lake.fmt)
    return source, result.rows, list(unified.columns)


def ingest_by_config(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Run the config-driven ingest for csv, hl7 and api; one row per run."""
    lake = lake_for(spark, "ingest_by_config", lake)
    runs = [r for r in (ingest(spark, data_dir, s, lake) for s in ("csv", "hl7", "api")) if r is not None]
    return spark.createDataFrame(runs, "source string, rows bigint, columns array<string>")
