"""Table writers for the lake zones.

Tables are written by path with a format parameter (Parquet by default;
Delta or any other format Spark knows when its connector is installed).
Row counts of a write are taken with ``DataFrame.observe`` while the data is
written, so reporting a count costs no second pass.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clinical_lake.session import hadoop_path


@dataclass(frozen=True)
class WriteResult:
    path: str
    rows: int


def _norm(path: str) -> str:
    p = path[len("file:"):] if path.startswith("file:") else path
    return os.path.normpath(p) if "://" not in p else p.rstrip("/")


def _reads_from(df: DataFrame, path: str) -> bool:
    target = _norm(path)
    for f in df.inputFiles():
        src = _norm(f)
        if src == target or src.startswith(target.rstrip("/") + "/"):
            return True
    return False


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    overwrite_schema: bool = False,
    partition_by: list[str] | None = None,
) -> WriteResult:
    """Write ``df`` to the table at ``path`` and return the rows written.

    Overwriting a file table that is also one of ``df``'s inputs is refused:
    Spark would delete the input before reading it and lose the data.
    ``overwrite_schema`` lets the new schema replace the old one on formats
    that keep a schema (Delta); file formats always take the new schema.
    """
    if mode == "overwrite" and fmt != "delta" and _reads_from(df, path):
        raise ValueError(f"refusing to overwrite {path}: it is also an input of the data written")
    obs = Observation("rows")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(fmt).mode(mode)
    if overwrite_schema and fmt == "delta":
        writer = writer.option("overwriteSchema", "true")
    if partition_by:
        # Overwriting replaces only the partitions that get rows.
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.save(path)
    return WriteResult(path, int(obs.get.get("rows", 0)))


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Current rows of the table at ``path``."""
    return spark.read.format(fmt).load(path)


def promote(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> WriteResult:
    """Copy a table unchanged to a later zone."""
    return write_table(read_table(spark, source, fmt), target, fmt)


def snapshot_name(prefix: str, run_time: _dt.datetime) -> str:
    """``<prefix>_yyyy-MM-dd_HH-mm``: the run minute in the name."""
    return f"{prefix}_{run_time.strftime('%Y-%m-%d_%H-%M')}"


def write_snapshot(
    df: DataFrame,
    folder: str,
    prefix: str,
    run_time: _dt.datetime | None = None,
) -> str | None:
    """Export ``df`` as JSON records under a name holding the run minute.

    Nothing is written for an empty input; the snapshot path is returned,
    or None when nothing was written. A second export within the same
    minute replaces the first, as a later save of the same name does.
    """
    if df.isEmpty():
        return None
    run_time = run_time or _dt.datetime.now(_dt.timezone.utc)
    path = f"{folder.rstrip('/')}/{snapshot_name(prefix, run_time)}"
    df.write.mode("overwrite").json(path)
    return path


def with_date_parts(df: DataFrame, ts) -> DataFrame:
    """Add zero-padded ``year``, ``month`` and ``day`` text columns of ``ts``."""
    return df.withColumns(
        {
            "year": F.date_format(ts, "yyyy"),
            "month": F.date_format(ts, "MM"),
            "day": F.date_format(ts, "dd"),
        }
    )


def write_by_date(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "append") -> WriteResult | None:
    """Land rows under ``year=/month=/day=`` folders; nothing when empty.

    ``df`` must already carry the ``year``, ``month`` and ``day`` columns
    (see :func:`with_date_parts`).
    """
    if df.isEmpty():
        return None
    return write_table(df, path, fmt, mode=mode, partition_by=["year", "month", "day"])


def _set_aside(spark: SparkSession, path: str) -> None:
    """Move a table's data to a folder beside it whose name readers ignore."""
    fs, table = hadoop_path(spark, path)
    _, aside = hadoop_path(spark, f"{table.getParent()}/_purged/{table.getName()}-{uuid.uuid4().hex}")
    fs.mkdirs(aside.getParent())
    if not fs.rename(table, aside):
        raise OSError(f"could not move {path} to {aside}")


def purge(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    vacuum: bool = False,
    retain_hours: float | None = None,
) -> tuple[int, int]:
    """Delete every row of a table and keep its schema.

    Returns the row counts before and after. On Delta this is ``DELETE``;
    the old data files stay as history until ``vacuum`` is asked for, which
    removes unreferenced files older than the table's retention (or
    ``retain_hours``, which Delta only accepts below its safety limit when
    the session allows it). On file formats an empty file of the same schema
    takes the place of the data; the old files move to a ``_purged`` folder
    beside the table, or with ``vacuum`` are replaced at once.
    Checkpoints of streams that feed the table are not touched.
    """
    current = read_table(spark, path, fmt)
    before = current.count()
    if fmt == "delta":
        spark.sql(f"DELETE FROM delta.`{path}`")
        if vacuum:
            retain = "" if retain_hours is None else f" RETAIN {retain_hours} HOURS"
            spark.sql(f"VACUUM delta.`{path}`{retain}")
    else:
        empty = spark.createDataFrame([], current.schema)
        if not vacuum:
            _set_aside(spark, path)
        empty.write.format(fmt).mode("overwrite").save(path)
    after = read_table(spark, path, fmt).count()
    return before, after
