"""Shared pieces of the jobs: input tables, lakes and the tokenization key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinical_lake.functions.tokens import TokenKey
from clinical_lake.session import REDACTION_REGEX, Lake, input_table

TOKEN_KEY_CONF = "spark.clinical_lake.token_key"
AS_OF = "2025-01-01"


def pin_utc(spark: SparkSession) -> None:
    """All times of the lake are UTC (message times, event days, hourly
    windows, landing folders), so the session's time zone is pinned to UTC
    before a job plans its expressions."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed input table, read with the session pinned to UTC."""
    pin_utc(spark)
    return input_table(spark, data_dir, name)


def lake_for(spark: SparkSession, job: str, lake: Lake | None) -> Lake:
    """The given lake, or a fresh one for this run of ``job``."""
    return lake if lake is not None else Lake.fresh(spark, job)


def token_key(spark: SparkSession, key: TokenKey | str | bytes | None = None) -> TokenKey:
    """The caller's key, else the session's ``spark.clinical_lake.token_key``.
    Without either no token can be made: a made-up key would give one patient
    another token in every run. From here on the session hides the key's pads
    in plans and event logs, beside whatever it hides already."""
    secret = key if key is not None else spark.conf.get(TOKEN_KEY_CONF, None)
    if not secret:
        raise ValueError(f"tokenization needs a key: pass key= or set {TOKEN_KEY_CONF}")
    hidden = spark.conf.get("spark.sql.redaction.string.regex", None)
    if not hidden:
        spark.conf.set("spark.sql.redaction.string.regex", REDACTION_REGEX)
    elif REDACTION_REGEX not in hidden:
        spark.conf.set("spark.sql.redaction.string.regex", f"{REDACTION_REGEX}|(?:{hidden})")
    return secret if isinstance(secret, TokenKey) else TokenKey.from_secret(secret)
