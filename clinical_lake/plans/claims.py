"""Claims jobs: incremental ingest of landed archive members, bronze,
silver, unified and secure claims tables, quarantine, dedup and reports.

Every public job takes ``(spark, data_dir)`` with the landed input tables
``claim_files``, ``claim_lines``, ``processed_ledger`` and
``unify_mappings``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinical_lake.functions.dates import month_of_date8
from clinical_lake.functions.tokens import TokenKey
from clinical_lake.operators import privacy, reports, schema
from clinical_lake.operators.dedup import pick_per_key
from clinical_lake.plans.common import lake_for, table, token_key
from clinical_lake.session import Lake
from clinical_lake.sinks.writers import read_table, write_table
from clinical_lake.sources import claims as C


def header(spark: SparkSession, data_dir: str) -> list[str]:
    return C.header_names(table(spark, data_dir, "claim_lines"))


def parse_claim_lines(lines: DataFrame, sep: str = "|") -> DataFrame:
    """Every data line of every member as the header's string columns plus
    ``source_file_id`` and ``source_line_no``."""
    return C.parse_lines(lines, C.header_names(lines, sep), sep)


def bronze_rows(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Parsed claims lines of the landed members (or of ``lines``, a subset
    of them); the header layouts come from all landed members."""
    all_lines = table(spark, data_dir, "claim_lines")
    return parse_members(lines if lines is not None else all_lines, C.layouts(all_lines))


def parse_members(lines: DataFrame, known: list[list[str]]) -> DataFrame:
    """Data lines of members that share one layout or use several."""
    if not known:
        raise ValueError("no claims member has a header line")
    return C.parse_lines(lines, known[0]) if len(known) == 1 else C.parse_mixed_lines(lines, known)


def claims_releases_load(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Bronze table of claims members that are published in several layouts:
    every data line, with the columns of all layouts united by name."""
    lake = lake_for(spark, "claims_releases_load", lake)
    lines = table(spark, data_dir, "claim_releases")
    write_table(parse_members(lines, C.layouts(lines)), lake.path("bronze", "csv_releases"), lake.fmt)
    return read_table(spark, lake.path("bronze", "csv_releases"), lake.fmt)


def header_columns(bronze: DataFrame) -> list[str]:
    return [c for c in bronze.columns if c not in (C.SOURCE_FILE_ID, C.SOURCE_LINE_NO)]


def unify_claims(bronze: DataFrame, mappings: list[schema.Mapping]) -> DataFrame:
    """The header columns of parsed claims, renamed and sanitized."""
    return schema.unify(bronze.select(*[F.col(f"`{c}`") for c in header_columns(bronze)]), mappings)


def unified_rows(spark: SparkSession, data_dir: str, bronze: DataFrame) -> DataFrame:
    return unify_claims(bronze, schema.mappings_for(table(spark, data_dir, "unify_mappings"), "csv"))


# ---------------------------------------------------------------- names


def sanitize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims header names made safe for storage."""
    names = header(spark, data_dir)
    return schema.name_report(spark, names, schema.sanitized_names(names))


# ---------------------------------------------------------------- zone jobs


def land_bronze(spark: SparkSession, data_dir: str, lake: Lake, lines: DataFrame | None = None, mode: str = "overwrite") -> str:
    path = lake.path("bronze", "csv")
    write_table(bronze_rows(spark, data_dir, lines), path, lake.fmt, mode=mode)
    return path


def describe_schema(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Columns, types and nullability of the bronze claims table as stored."""
    lake = lake_for(spark, "describe_schema", lake)
    path = land_bronze(spark, data_dir, lake)
    return schema.describe_schema(read_table(spark, path, lake.fmt))


def claims_silver_drop_sparse(spark: SparkSession, data_dir: str, lake: Lake | None = None, threshold: float = 0.9) -> DataFrame:
    """Drop header columns that are more than 90 percent NULL into silver;
    report the decision per column."""
    lake = lake_for(spark, "claims_silver_drop_sparse", lake)
    bronze = read_table(spark, land_bronze(spark, data_dir, lake), lake.fmt)
    dropped, report = schema.sparse_columns(bronze.select(*[F.col(f"`{c}`") for c in header_columns(bronze)]), threshold)
    write_table(bronze.drop(*dropped), lake.path("silver", "csv"), lake.fmt, overwrite_schema=True)
    return report


def _unify_stage(spark: SparkSession, data_dir: str, lake: Lake) -> str:
    bronze = read_table(spark, land_bronze(spark, data_dir, lake), lake.fmt)
    silver = bronze.select(*[F.col(f"`{c}`") for c in header_columns(bronze)])
    write_table(silver, lake.path("silver", "csv"), lake.fmt)
    path = lake.path("silver_unified", "csv")
    write_table(unified_rows(spark, data_dir, read_table(spark, lake.path("silver", "csv"), lake.fmt)), path, lake.fmt)
    return path


def claims_unify(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Unified claims table: config renames, then sanitized names."""
    lake = lake_for(spark, "claims_unify", lake)
    return read_table(spark, _unify_stage(spark, data_dir, lake), lake.fmt)


def claims_secure(spark: SparkSession, data_dir: str, lake: Lake | None = None, key: TokenKey | str | None = None) -> DataFrame:
    """Secure claims table: patient and claim IDs tokenized."""
    lake = lake_for(spark, "claims_secure", lake)
    k = token_key(spark, key)
    unified = read_table(spark, _unify_stage(spark, data_dir, lake), lake.fmt)
    path = lake.path("silver_unified_secure", "csv")
    write_table(privacy.secure(unified, privacy.CLAIMS_POLICY, k), path, lake.fmt)
    return read_table(spark, path, lake.fmt)


def claims_line_quarantine(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Data lines whose field count differs from their header; the
    well-formed lines go on to bronze."""
    lake = lake_for(spark, "claims_line_quarantine", lake)
    lines = table(spark, data_dir, "claim_lines")
    bad = C.malformed_lines(lines)
    write_table(bad, lake.path("quarantine", "csv"), lake.fmt)
    good = lines.join(bad.select("file_id", "line_no"), ["file_id", "line_no"], "left_anti")
    land_bronze(spark, data_dir, lake, good)
    return read_table(spark, lake.path("quarantine", "csv"), lake.fmt)


# ---------------------------------------------------------------- ingest


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, record and column counts of every landed member, in one job."""
    return C.member_stats(table(spark, data_dir, "claim_files"), table(spark, data_dir, "claim_lines"))


def _ledger(spark: SparkSession, data_dir: str, lake: Lake) -> DataFrame:
    """The lake's ledger of processed member names, seeded from the landed
    ledger the first time."""
    path = lake.path("ledger", "csv")
    if not lake.exists("ledger", "csv"):
        write_table(table(spark, data_dir, "processed_ledger").select("file_name", "processed_at"), f"{path}/run=0", lake.fmt)
    return read_table(spark, path, lake.fmt)


def _this_run(spark: SparkSession, data_dir: str, lake: Lake) -> int:
    """Number of this ingest run. A run that stopped before it reached the
    ledger is followed by one of the same number, which replaces its rows."""
    return (_ledger(spark, data_dir, lake).agg(F.max("run")).first()[0] or 0) + 1


def _write_run(df: DataFrame, lake: Lake, zone: str, run: int) -> DataFrame:
    """Write one run's rows to a folder of their own in the zone's table, and
    read them back."""
    path = f"{lake.path(zone, 'csv')}/run={run}"
    write_table(df, path, lake.fmt)
    return read_table(df.sparkSession, path, lake.fmt)


def new_members(spark: SparkSession, data_dir: str, lake: Lake) -> DataFrame:
    """Members whose name is not in the ledger (exact match), found before
    any member content is read."""
    files = table(spark, data_dir, "claim_files")
    ledger = _ledger(spark, data_dir, lake).select(F.col("file_name").alias("member_name")).distinct()
    return files.join(ledger, "member_name", "left_anti")


def _record_processed(lake: Lake, members: DataFrame, at: _dt.datetime, run: int) -> None:
    names = members.select(F.col("member_name").alias("file_name")).distinct()
    entries = names.withColumn("processed_at", F.lit(at).cast("timestamp"))
    _write_run(entries, lake, "ledger", run)


def ingest_new_members(spark: SparkSession, data_dir: str, lake: Lake, run_time: _dt.datetime | None = None) -> DataFrame:
    """Land new members' lines in the raw zone and their manifest rows, then
    record their names in the ledger. Returns this run's manifest rows (read
    back); a second run finds no new member and adds nothing."""
    run = _this_run(spark, data_dir, lake)
    run_time = run_time or _dt.datetime.now(_dt.timezone.utc)
    members = new_members(spark, data_dir, lake).checkpoint(eager=True)
    lines = table(spark, data_dir, "claim_lines").join(members.select("file_id"), "file_id", "left_semi")
    _write_run(lines, lake, "raw", run)
    manifest = C.member_stats(members, lines).withColumn(
        "ingestion_timestamp", F.lit(run_time).cast("timestamp")
    )
    landed = _write_run(manifest, lake, "manifest", run)
    _record_processed(lake, members, run_time, run)
    return landed


def claims_archive_ingest(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Manifest rows of the members ingested by this run."""
    lake = lake_for(spark, "claims_archive_ingest", lake)
    return ingest_new_members(spark, data_dir, lake)


def claims_archive_to_secure(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, key: TokenKey | str | None = None
) -> DataFrame:
    """New members from archive to the secure claims table in one run; the
    ledger is updated only after the secure rows are written."""
    lake = lake_for(spark, "claims_archive_to_secure", lake)
    k = token_key(spark, key)
    run_time, run = _dt.datetime.now(_dt.timezone.utc), _this_run(spark, data_dir, lake)
    members = new_members(spark, data_dir, lake).checkpoint(eager=True)
    lines = table(spark, data_dir, "claim_lines").join(members.select("file_id"), "file_id", "left_semi")
    manifest = C.member_stats(members, lines).withColumn("ingestion_timestamp", F.lit(run_time).cast("timestamp"))
    _write_run(manifest, lake, "manifest", run)
    batch = _write_run(bronze_rows(spark, data_dir, lines), lake, "bronze", run)
    silver = _write_run(batch.select(*[F.col(f"`{c}`") for c in header_columns(batch)]), lake, "silver", run)
    unified = _write_run(unified_rows(spark, data_dir, silver), lake, "silver_unified", run)
    secure = _write_run(privacy.secure(unified, privacy.CLAIMS_POLICY, k), lake, "silver_unified_secure", run)
    _record_processed(lake, members, run_time, run)
    return secure


# ---------------------------------------------------------------- dedup and reports


def deduped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (CLAIM NO, LINE NO) from the latest landed member, with
    the fields the reports need and the number of copies."""
    files = table(spark, data_dir, "claim_files").select(F.col("file_id").alias(C.SOURCE_FILE_ID), "landed_at")
    rows = bronze_rows(spark, data_dir).join(files, C.SOURCE_FILE_ID, "left")
    rows = rows.where(F.col("`CLAIM NO`").isNotNull() & F.col("`LINE NO`").isNotNull()).select(
        F.col("`CLAIM NO`").alias("claim_no"),
        F.col("`LINE NO`").alias("line_no"),
        F.col("`MEMBER ID`").alias("member_id"),
        F.col("`PAID (USD)`").alias("paid"),
        F.col("`PAYER NAME`").alias("payer_name"),
        F.col("`FROM DT`").alias("from_dt"),
        F.col("`THRU DT`").alias("thru_dt"),
        F.col("`PROVIDER NPI`").alias("provider_npi"),
        F.col("`DX CODE 1`").alias("dx1"),
        C.SOURCE_FILE_ID,
        C.SOURCE_LINE_NO,
        "landed_at",
    )
    return pick_per_key(
        rows,
        ["claim_no", "line_no"],
        ["landed_at", C.SOURCE_FILE_ID, C.SOURCE_LINE_NO],
        ["member_id", "paid", "payer_name", "from_dt", "thru_dt", "provider_npi", "dx1", C.SOURCE_FILE_ID, C.SOURCE_LINE_NO],
        earliest=False,
    )


def claims_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per claim line across republished members and repeats."""
    return deduped_lines(spark, data_dir).select(
        "claim_no", "line_no", "member_id", "paid", C.SOURCE_FILE_ID, C.SOURCE_LINE_NO, "copies"
    )


def _reported(payer_name: str, from_dt: str, member_id: str, paid: str) -> list[Column]:
    """What reports take from a claim line, from the columns of these names."""
    return [
        reports.normalized_payer(F.col(payer_name)).alias("payer"),
        month_of_date8(F.col(from_dt)).alias("month"),
        F.regexp_replace(F.col(member_id), "^0+", "").alias("patient"),
        reports.money(F.col(paid)).alias("paid_amount"),
    ]


def _report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduped_lines(spark, data_dir).select("claim_no", *_reported("payer_name", "from_dt", "member_id", "paid"))


def summary_lines(bronze: DataFrame) -> DataFrame:
    """Every bronze claims line, repeated ones too, with its key, its place and
    what the claims summary takes from it."""
    return bronze.select(
        F.col(C.SOURCE_FILE_ID).alias("file_id"), F.col(C.SOURCE_LINE_NO).alias("place"), F.col("`CLAIM NO`").alias("claim_no"),
        F.col("`LINE NO`").alias("line_no"), *_reported("`PAYER NAME`", "`FROM DT`", "`MEMBER ID`", "`PAID (USD)`"),
    )


def claims_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims, patients, lines and paid total per payer and service month."""
    return reports.claims_summary(_report_lines(spark, data_dir))


def approx_paid_quantiles_by_payer(spark: SparkSession, data_dir: str, accuracy: int = 100000) -> DataFrame:
    """Estimated p50, p90 and p99 paid amount per claim line, per payer."""
    rows = _report_lines(spark, data_dir).where(F.col("paid_amount").isNotNull())
    q = F.percentile_approx(F.col("paid_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("payer").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "payer", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )
