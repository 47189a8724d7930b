"""Structured Streaming jobs over the HL7 feed.

Each job reads the feed as a stream (Kafka or landed files, see
:func:`clinical_lake.sources.feed.read_feed_stream`), applies the same
row-level operators as the batch jobs and writes with a checkpoint kept
outside the output table, so a restart resumes where it stopped and adds no
duplicate rows. ``run`` drives a query with ``availableNow`` (process what is
there, then stop); pass ``continuous=True`` to keep it running instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clinical_lake.functions import hl7 as H
from clinical_lake.operators import hl7 as O
from clinical_lake.operators.dedup import pick_per_key
from clinical_lake.session import table_exists
from clinical_lake.sources.feed import decoded


BRONZE_COLUMNS = ["topic", "partition", "offset", "timestamp", "raw", *O.STANDARD_COLUMNS]


def run(writer: DataStreamWriter, path: str | None = None, continuous: bool = False) -> StreamingQuery:
    """Start a query; by default process all available input and return
    once it has stopped."""
    if not continuous:
        writer = writer.trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    if not continuous:
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return query


def bronze_rows(feed: DataFrame) -> DataFrame:
    """Feed records as bronze rows: position, raw text and the standard
    record. One row per record, nothing filtered or reordered."""
    rows = O.standardize(decoded(feed), "raw")
    return rows.select(*BRONZE_COLUMNS)


def run_batches(feed: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, continuous: bool = False) -> StreamingQuery:
    """Hand every micro-batch to ``write`` with its number. A batch that is
    replayed after a stop keeps its number, so writing each batch to a folder
    of its own (see :func:`save_batch`) never duplicates rows."""
    return run(feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), None, continuous)


def save_batch(rows: DataFrame, table: str, batch_id: int, source: str = "feed", fmt: str = "parquet") -> None:
    """Replace one batch of one source in ``table``. Readers need no log of the
    stream, so the table may be purged, or fed by several streams."""
    rows.write.format(fmt).mode("overwrite").save(f"{table}/stream={source}/batch={batch_id}")


def stream_table(spark: SparkSession, table: str, columns: list[str], fmt: str = "parquet") -> DataFrame:
    """Rows of a table that streams write, without its folder columns; no rows
    while nothing has arrived."""
    if not table_exists(table):
        kinds = {"partition": "int", "offset": "bigint", "batch_no": "int", "messages": "bigint"}
        kinds |= dict.fromkeys(["timestamp", "window_start", "admitted", "due"], "timestamp")
        return spark.createDataFrame([], ", ".join(f"{c} {kinds.get(c, 'string')}" for c in columns))
    return spark.read.format(fmt).load(table).select(*columns)


def to_bronze(feed: DataFrame, table: str, checkpoint: str, fmt: str = "parquet", continuous: bool = False) -> StreamingQuery:
    """Append parsed feed records to the bronze table."""
    return run_batches(bronze_rows(feed), lambda rows, n: save_batch(rows, table, n, fmt=fmt), checkpoint, continuous)


def _print_message(row: Row) -> None:
    print(row["message"], flush=True)


def preview(feed: DataFrame, checkpoint: str, show: Callable[[Row], None] = _print_message, continuous: bool = False) -> StreamingQuery:
    """Print every decoded payload, whole, as it arrives. The tasks that read
    the records print them (to the executors' output); no table is written."""
    messages = feed.select(H.decode_payload(F.col("value")).alias("message"))
    return run(messages.writeStream.foreach(show).option("checkpointLocation", checkpoint), None, continuous)


KEPT_COLUMNS = ["facility", "control_id", "partition", "offset", "timestamp", "raw"]
_KEY = ["facility", "control_id"]
_ARRIVAL = ["timestamp", "partition", "offset"]


def keep_first_arrivals(
    feed: DataFrame, table: str, checkpoint: str, delay: str = "1 hour", extra: tuple[str, ...] = (), fmt: str = "parquet", continuous: bool = False
) -> StreamingQuery:
    """Write the first record to arrive of each message key (MSH-4, MSH-10),
    however late it is, and any copy whose ``timestamp`` is more than ``delay``
    after that first one's. Records without a key all pass. ``extra`` names
    further feed columns to keep.

    The state is a table beside the query's checkpoint: each key seen, once,
    with the time of its first record. A batch looks its own keys up there and
    adds the new ones, so memory doesn't grow with the keys, and raw text only
    moves with the batch."""
    seen = f"{checkpoint}-keys"
    columns = [*extra, *KEPT_COLUMNS]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        raw = H.decode_payload(F.col("value")).alias("raw")
        rows = O.message_key(batch.select("topic", "partition", "offset", "timestamp", *extra, raw), "raw").select(*columns).persist()
        keyed, others = rows.where(O.has_message_key()), rows.where(~O.has_message_key())
        take = [c for c in columns if c not in _KEY]
        first = pick_per_key(keyed, _KEY, _ARRIVAL, take, earliest=True, count_as=None)
        known = spark.createDataFrame([], "facility string, control_id string, first_at timestamp, batch int")
        if table_exists(seen):
            known = spark.read.schema(known.schema).parquet(seen).where(F.col("batch") < batch_id)
        known = known.drop("batch")
        new = first.join(known, _KEY, "left_anti")
        starts = known.unionByName(new.select(*_KEY, F.col("timestamp").alias("first_at")))
        later = keyed.join(starts, _KEY).where(F.col("timestamp") > F.col("first_at") + F.expr(f"INTERVAL {delay}"))
        kept = new.select(*columns).unionByName(later.select(*columns)).unionByName(others)
        save_batch(kept, table, batch_id, fmt=fmt)
        new.select(*_KEY, F.col("timestamp").alias("first_at")).write.mode("overwrite").parquet(f"{seen}/batch={batch_id}")
        rows.unpersist()

    return run_batches(feed, write, checkpoint, continuous)


VOLUME_COLUMNS = ["facility", "message_type", "window_start", "messages"]
_COUNTED = "facility string, message_type string, window_start timestamp, messages bigint, latest timestamp, batch int"


def count_by_hour(feed: DataFrame, table: str, checkpoint: str, lateness: str = "14 days", fmt: str = "parquet", continuous: bool = False) -> StreamingQuery:
    """Messages per facility, message type and hour of their own time (MSH-7).

    An hour is written to ``table`` once it is final: when messages arrive that
    are ``lateness`` younger. A message that comes later still adds a row of its
    own to its hour, so that no message is lost; readers sum the rows. Time runs
    by arrival, so a message dated in the future closes no hour early. Records
    without a valid time are left out.

    The counts of each batch are kept beside the query's checkpoint, one row
    per hour, type and facility; a replayed batch replaces its own."""
    counts = f"{checkpoint}-counts"

    def write(batch: DataFrame, batch_id: int) -> None:
        fields = O.select_fields(decoded(batch), "raw", {"facility": "MSH-4", "message_type": "MSH-9", "event_time": "MSH-7"})
        rows = fields.withColumn("at", H.event_time(F.col("event_time"))).where("at IS NOT NULL")
        hours = rows.groupBy("facility", "message_type", F.date_trunc("hour", "at").alias("window_start"))
        hours.agg(F.count("*").alias("messages"), F.max("timestamp").alias("latest")).write.mode("overwrite").parquet(f"{counts}/batch={batch_id}")
        known = batch.sparkSession.read.schema(_COUNTED).parquet(counts).where(F.col("batch") <= batch_id)
        due = _final(known, lateness)
        earlier = known.where(F.col("batch") < batch_id).agg(F.max("latest")).first()[0]
        if earlier:
            due = due.where((F.col("batch") == batch_id) | ~_is_final(F.lit(earlier), lateness))
        save_batch(_summed(due), table, batch_id, fmt=fmt)

    return run_batches(feed, write, checkpoint, continuous)


def _is_final(latest: Column, lateness: str) -> Column:
    return F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= latest - F.expr(f"INTERVAL {lateness}")


def _final(counts: DataFrame, lateness: str, final: bool = True) -> DataFrame:
    latest = counts.agg(F.max("latest")).first()[0]
    is_final = _is_final(F.lit(latest).cast("timestamp"), lateness)
    return counts.where(is_final if final else ~is_final)


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("facility", "message_type", "window_start").agg(F.sum("messages").alias("messages"))


def open_windows(spark: SparkSession, checkpoint: str, lateness: str = "14 days") -> DataFrame:
    """Hours of :func:`count_by_hour` that aren't final yet, with their counts so far."""
    if not table_exists(f"{checkpoint}-counts"):
        return stream_table(spark, f"{checkpoint}-counts", VOLUME_COLUMNS)
    return _summed(_final(spark.read.schema(_COUNTED).parquet(f"{checkpoint}-counts"), lateness, final=False))


def hourly_volume(spark: SparkSession, table: str, checkpoint: str, fmt: str = "parquet") -> DataFrame:
    """All hours counted so far, final or not."""
    return _summed(stream_table(spark, table, VOLUME_COLUMNS, fmt).unionByName(open_windows(spark, checkpoint)))
