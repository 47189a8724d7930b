"""Streams resume from their checkpoints: new files add exactly their
records, and a rerun without new input adds nothing."""

import datetime
import tempfile

from pyspark.sql import functions as F

from clinical_lake.functions.hl7 import event_time
from clinical_lake.operators import hl7 as O
from clinical_lake.session import Lake
from clinical_lake.sinks.writers import purge
from clinical_lake.sources.feed import FEED_SCHEMA, decoded, read_feed_stream
from clinical_lake.streaming import hl7_stream as S
from helpers import bag


def _split_feed(spark, data_dir):
    """The landed feed as a folder that receives its records in two files,
    split at the median arrival time as a topic would deliver them."""
    folder = tempfile.mkdtemp(prefix="feed-")
    feed = spark.read.parquet(f"{data_dir}/hl7_feed.parquet")
    (middle,) = feed.agg(F.percentile_approx("timestamp", 0.5)).first()
    first = feed.where(F.col("timestamp") <= F.lit(middle))
    second = feed.where(F.col("timestamp") > F.lit(middle))
    return folder, first, second


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_bronze_stream_takes_new_files_only(spark, small_dir):
    folder, first, second = _split_feed(spark, small_dir)
    lake = Lake(tempfile.mkdtemp(prefix="lake-"))
    table, checkpoint = lake.path("bronze", "hl7"), lake.checkpoint("bronze")
    _land(first, folder, "part1")
    S.to_bronze(read_feed_stream(spark, f"{folder}/*"), table, checkpoint)
    assert S.stream_table(spark, table, S.BRONZE_COLUMNS).count() == first.count()
    S.to_bronze(read_feed_stream(spark, f"{folder}/*"), table, checkpoint)
    assert S.stream_table(spark, table, S.BRONZE_COLUMNS).count() == first.count()
    _land(second, folder, "part2")
    S.to_bronze(read_feed_stream(spark, f"{folder}/*"), table, checkpoint)
    whole = S.bronze_rows(spark.read.parquet(f"{small_dir}/hl7_feed.parquet"))
    assert bag(S.stream_table(spark, table, S.BRONZE_COLUMNS).collect()) == bag(whole.collect())


def _messages(spark, rows):
    """Made-up feed records of (offset, minutes after midnight, control ID)."""
    start = datetime.datetime(2025, 11, 1)
    return spark.createDataFrame(
        [("t", 0, o, start + datetime.timedelta(minutes=m), bytearray(f"MSH|^~\\&|A|NORTH|||20251101||ADT|{c}".encode()) if c else None) for o, m, c in rows],
        FEED_SCHEMA,
    )


def test_first_arrivals_are_kept_however_late(spark):
    folder, lake = tempfile.mkdtemp(prefix="feed-"), Lake(tempfile.mkdtemp(prefix="lake-"))
    table = lake.path("bronze", "dedup")

    def run():
        S.keep_first_arrivals(read_feed_stream(spark, f"{folder}/*"), table, lake.checkpoint("dedup"))
        return sorted(r["offset"] for r in S.stream_table(spark, table, S.KEPT_COLUMNS).collect())

    # b: the copy at exactly one hour goes; c: both copies over an hour after the first stay.
    _land(_messages(spark, [(1, 600, "a"), (2, 0, "b"), (3, 60, "b"), (4, 0, "c"), (5, 120, "c"), (6, 130, "c"), (7, 5, None)]), folder, "1")
    assert run() == [1, 2, 4, 5, 6, 7]
    assert run() == [1, 2, 4, 5, 6, 7]
    # d is ten hours behind the newest record; a is delivered again.
    _land(_messages(spark, [(8, 1, "d"), (9, 601, "a"), (10, 5, None)]), folder, "2")
    assert run() == [1, 2, 4, 5, 6, 7, 8, 10]


def test_stream_goes_on_after_a_purge(spark):
    folder, lake = tempfile.mkdtemp(prefix="feed-"), Lake(tempfile.mkdtemp(prefix="lake-"))
    table = lake.path("bronze", "hl7")

    def run():
        S.to_bronze(read_feed_stream(spark, f"{folder}/*"), table, lake.checkpoint("bronze"))
        return sorted(r["offset"] for r in S.stream_table(spark, table, S.BRONZE_COLUMNS).collect())

    _land(_messages(spark, [(1, 0, "a"), (2, 0, "b")]), folder, "1")
    assert run() == [1, 2]
    assert purge(spark, table) == (2, 0)
    assert S.stream_table(spark, table, S.BRONZE_COLUMNS).count() == 0
    _land(_messages(spark, [(3, 0, "c")]), folder, "2")
    assert run() == [3]


def test_hourly_volume_restart_no_double_count(spark, small_dir):
    folder, first, second = _split_feed(spark, small_dir)
    lake = Lake(tempfile.mkdtemp(prefix="lake-"))
    path, checkpoint = lake.path("gold", "volume"), lake.checkpoint("volume")

    def run():
        S.count_by_hour(read_feed_stream(spark, f"{folder}/*"), path, checkpoint)
        return bag(S.stream_table(spark, path, S.VOLUME_COLUMNS).collect())

    _land(first, folder, "part1")
    final = run()
    assert final and run() == final
    _land(second, folder, "part2")
    more = run()
    assert len(more) > len(final) and all(more[row] == 1 for row in final)  # written once, never changed
    fields = O.select_fields(decoded(spark.read.parquet(f"{small_dir}/hl7_feed.parquet")), "raw",
                             {"facility": "MSH-4", "message_type": "MSH-9", "event_time": "MSH-7"})
    want = (
        fields.withColumn("ts", event_time(F.col("event_time")))
        .where(F.col("ts").isNotNull())
        .groupBy("facility", "message_type", F.date_trunc("hour", "ts").alias("window_start"))
        .count()
    )
    assert more + bag(S.open_windows(spark, checkpoint).collect()) == bag(want.collect())


def test_no_message_is_lost_by_its_time(spark):
    """Made-up messages: one is dated far ahead, another comes months late."""
    folder, lake = tempfile.mkdtemp(prefix="feed-"), Lake(tempfile.mkdtemp(prefix="lake-"))
    path, checkpoint, offsets = lake.path("gold", "volume"), lake.checkpoint("volume"), iter(range(99))

    def run(name, arrived, *dated):
        rows = [("t", 0, next(offsets), datetime.datetime.fromisoformat(arrived), bytearray(f"MSH|^~\\&|A|NORTH|||{d}||ADT|1".encode())) for d in dated]
        _land(spark.createDataFrame(rows, FEED_SCHEMA), folder, name)
        S.count_by_hour(read_feed_stream(spark, f"{folder}/*"), path, checkpoint)
        found = S.hourly_volume(spark, path, checkpoint).selectExpr("date_format(window_start, 'yyyyMMddHH')", "messages")
        return dict(map(tuple, found.collect())), S.stream_table(spark, path, S.VOLUME_COLUMNS).count()

    assert run("1", "2025-11-01", "20990101000000", "20251031120000", "20251031125959") == ({"2099010100": 1, "2025103112": 2}, 0)
    assert run("2", "2025-11-02", "20251031123000", "20251101000000") == ({"2099010100": 1, "2025103112": 3, "2025110100": 1}, 0)
    assert run("3", "2025-11-15", "20251115000000")[1] == 1
    assert run("4", "2025-12-24", "20251031120000") == ({"2099010100": 1, "2025103112": 4, "2025110100": 1, "2025111500": 1}, 4)


def test_streams_without_any_message(spark):
    lake = Lake(tempfile.mkdtemp(prefix="lake-"))
    assert S.stream_table(spark, lake.path("bronze", "none"), ["batch_no", *S.KEPT_COLUMNS]).count() == 0
    assert S.hourly_volume(spark, lake.path("gold", "none"), lake.checkpoint("none")).count() == 0
