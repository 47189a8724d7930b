"""Keyed merges into Parquet tables.

Parquet has no MERGE statement, so a keyed table is partitioned into a fixed
number of hash buckets of its key. A merge reads only the buckets that the
incoming rows touch, resolves each key there, and replaces just those
buckets with a dynamic partition overwrite. ``merge_keep_best`` checkpoints
the merged rows to the session's checkpoint directory first; deletions and
replacements write theirs straight away. On Delta, use ``MERGE INTO`` instead;
the layout here is for plain files.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clinical_lake.operators.dedup import pick_per_key
from clinical_lake.session import table_exists

BUCKET = "key_bucket"
# So many keys of a deletion are sent to every executor at once: about 100 MB.
KEYS_AT_ONCE = 1_000_000


def with_bucket(df: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """Add the bucket column: a hash of the key."""
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("string"))


def _read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Stored rows with the bucket read back as text, as it was written
    (partition type inference would turn it into a number or a date)."""
    inferred = spark.read.parquet(path).schema
    fields = [StructField(f.name, StringType() if f.name == BUCKET else f.dataType, True) for f in inferred.fields]
    return spark.read.schema(StructType(fields)).parquet(path)


def _touched(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame | None:
    if not table_exists(path):
        return None
    # At most one row per bucket: a bounded broadcast.
    touched = rows.select(BUCKET).distinct()
    return _read_stored(spark, path).join(F.broadcast(touched), BUCKET, "left_semi")


def _overwrite_buckets(df: DataFrame, path: str) -> None:
    """Replace the buckets that ``df`` holds, with one file for each."""
    writer = df.repartition(BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(BUCKET).parquet(path)
    _keep_schema(df, path)


def _keep_schema(df: DataFrame, path: str) -> None:
    """Give a table that has no rows yet a file to read its columns from."""
    if not table_exists(path):
        df.sparkSession.createDataFrame([], df.drop(BUCKET).schema).write.mode("overwrite").parquet(f"{path}/{BUCKET}=0")


def merge_keep_best(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    buckets: int = 64,
) -> None:
    """Upsert: per key keep the row that is greatest by ``order`` among the
    stored row and the incoming ones. Replaying a batch changes nothing."""
    rows = with_bucket(updates, keys, buckets)
    current = _touched(spark, path, rows)
    merged_in = rows if current is None else current.unionByName(rows)
    take = [c for c in merged_in.columns if c not in keys]
    best = pick_per_key(merged_in, keys, order, take, earliest=False, count_as=None)
    _overwrite_buckets(best.checkpoint(eager=True), path)


def insert_new_keys(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    buckets: int = 64,
) -> None:
    """Insert-only merge: a key already stored changes nothing; a new key is
    inserted once, from its first incoming row by ``order``."""
    take = [c for c in updates.columns if c not in keys]
    first = with_bucket(pick_per_key(updates, keys, order, take, earliest=True, count_as=None), keys, buckets)
    current = _touched(spark, path, first)
    new = first if current is None else first.join(current.select(*keys), list(keys), "left_anti")
    new.write.mode("append").partitionBy(BUCKET).parquet(path)
    _keep_schema(new, path)


def write_keyed(df: DataFrame, path: str, key: Column, buckets: int = 64, clustered: bool = False) -> None:
    """Overwrite the table at ``path`` with ``df``, dealt into buckets by
    ``key``, so that :func:`delete_keys` has few files to rewrite. ``clustered``
    rows come from a keyed table with the same keys: each task has few buckets
    of them already, so they aren't moved to other tasks."""
    rows = df.withColumn(BUCKET, _bucket(key, buckets))
    _writer(rows if clustered else _rebalanced(rows)).partitionBy(BUCKET).parquet(path)
    _keep_schema(df, path)


def _rebalanced(df: DataFrame) -> DataFrame:
    """Few files per bucket, but several tasks for one with a very busy key."""
    return df.hint("rebalance", BUCKET)


def _writer(df: DataFrame) -> DataFrameWriter:
    return df.write.mode("overwrite").option("compression", "zstd")


def _bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string")


def delete_keys(spark: SparkSession, path: str, keys: DataFrame, key: Column, buckets: int = 64) -> int:
    """Delete the rows whose ``key`` is among ``keys`` (its only column) from a
    table that :func:`write_keyed` wrote, and return how many there were.

    Only the buckets that ``keys`` fall into are read, and only those that hold
    such rows are rewritten; Spark replaces their old files. The tasks that read
    a bucket write it again, so its rows aren't shuffled or stored in between;
    a long list of keys is worked off some buckets at a time. A bucket left
    without rows keeps an empty file, and with it the table's schema. NULL keys
    match nothing. Stopped half-way, the deletion is finished by running it
    again."""
    stored = _read_stored(spark, path).withColumn("_key", key)
    wanted = keys.distinct().toDF("_key").where("_key IS NOT NULL").checkpoint()  # They may come from the table itself.
    bucket = _bucket(F.col("_key"), buckets)
    deleted = 0
    for some, size in _passes(dict(wanted.groupBy(bucket).count().collect())):
        listed = wanted.where(bucket.isin(some))
        listed = F.broadcast(listed) if size <= KEYS_AT_ONCE else listed
        found = dict(stored.where(F.col(BUCKET).isin(some)).join(listed, "_key", "left_semi").groupBy(BUCKET).count().collect())
        touched = stored.where(F.col(BUCKET).isin(list(found)))
        emptied = [b for b, rows in touched.groupBy(BUCKET).count().collect() if rows == found[b]] if found else []
        if len(emptied) < len(found):
            # A dynamic overwrite replaces files only once all rows are written, so it may read them.
            rest = touched.join(listed, "_key", "left_anti").drop("_key")
            _writer(rest).option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)
        _empty(touched.drop("_key"), path, emptied)
        deleted += sum(found.values())
    return deleted


def _passes(sizes: dict[str, int]) -> Iterator[tuple[list[str], int]]:
    """Buckets in groups of at most ``KEYS_AT_ONCE`` keys, or of one bucket."""
    some: list[str] = []
    total = 0
    for bucket, size in sizes.items():
        if some and total + size > KEYS_AT_ONCE:
            yield some, total
            some, total = [], 0
        some.append(bucket)
        total += size
    if some:
        yield some, total


def replace_keys(spark: SparkSession, path: str, keys: DataFrame, rows: DataFrame, key: Column, buckets: int = 64) -> None:
    """Put ``rows`` in the place of all rows whose ``key`` is among ``keys``; the
    table is made if there is none yet. Rewrites the buckets of ``keys`` alone."""
    if not table_exists(path):
        return write_keyed(rows, path, key, buckets)
    wanted = keys.distinct().toDF("_key")
    touched = _buckets_of(wanted, buckets)
    stored = _read_stored(spark, path).where(F.col(BUCKET).isin(touched)).withColumn("_key", key)
    rest = stored.join(wanted, "_key", "left_anti").drop("_key")
    _replace(rest.unionByName(rows.withColumn(BUCKET, _bucket(key, buckets))), path, touched)


def _buckets_of(keys: DataFrame, buckets: int) -> list[str]:
    return [r[0] for r in keys.select(_bucket(F.col("_key"), buckets)).distinct().collect()]  # at most one per bucket


def _replace(rows: DataFrame, path: str, touched: list[str]) -> None:
    """Make ``rows`` all that the ``touched`` buckets hold. They may come from
    the table itself: a dynamic overwrite replaces files only once all rows are
    written."""
    counts = Observation()
    if touched:
        rows = rows.observe(counts, *[F.count_if(F.col(BUCKET) == b).alias(b) for b in touched])
    _writer(_rebalanced(rows)).option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)
    left = counts.get if touched else {}
    _empty(rows, path, [b for b in sorted(touched) if not left.get(b) and table_exists(f"{path}/{BUCKET}={b}")])


def _empty(rows: DataFrame, path: str, buckets: list[str]) -> None:
    """Put a file without rows in the place of all that ``buckets`` hold."""
    for bucket in buckets:
        rows.sparkSession.createDataFrame([], rows.drop(BUCKET).schema).write.mode("overwrite").parquet(f"{path}/{BUCKET}={bucket}")


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a keyed table without its bucket column."""
    return _read_stored(spark, path).drop(BUCKET)
