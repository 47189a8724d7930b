"""The HL7 message feed: records of a message topic as landed.

A feed record has ``topic``, ``partition``, ``offset``, ``timestamp`` (arrival
time) and ``value`` (UTF-8 message bytes, NULL for a tombstone), the shape a
Kafka source gives. The same column layout is read from landed Parquet in
batch or as a file stream, so every HL7 job runs on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from clinical_lake.functions.hl7 import decode_payload

FEED_SCHEMA = StructType(
    [
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("value", BinaryType(), True),
    ]
)
POSITION_COLUMNS = ["topic", "partition", "offset", "timestamp"]


PARTITIONS_CONF = "spark.clinical_lake.feed_partitions"


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal a batch scan out to ``partitions`` tasks, when the caller or the
    session setting ``spark.clinical_lake.feed_partitions`` asks for it: worth
    its shuffle where a feed comes as few large row groups. Otherwise, and for
    streams, the scan stays as it is."""
    partitions = partitions or int(df.sparkSession.conf.get(PARTITIONS_CONF, "0"))
    return df if df.isStreaming or not partitions else df.repartition(partitions)


def decoded(feed: DataFrame) -> DataFrame:
    """Feed records with ``value`` decoded to ``raw`` text."""
    return feed.select(*POSITION_COLUMNS, decode_payload(F.col("value")).alias("raw"))


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed feed records in batch, with the feed schema."""
    return spark.read.format(fmt).schema(FEED_SCHEMA).load(path)


def read_feed_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The feed as a stream.

    ``fmt="kafka"`` subscribes to a topic (pass ``kafka.bootstrap.servers``
    and ``subscribe`` in ``options``; reading starts at the earliest offset
    and lost offsets do not fail the query). Any file format reads a landed
    folder; ``path`` may also name a single file, read through a glob filter
    on its folder. Each file is one unit of progress in the checkpoint.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        opts.setdefault("failOnDataLoss", "false")
        return spark.readStream.format("kafka").options(**opts).load()
    folder, name = path.rstrip("/"), None
    if _is_file(folder):
        folder, name = folder.rsplit("/", 1)
    reader = spark.readStream.format(fmt).schema(FEED_SCHEMA).options(**opts)
    if name:
        reader = reader.option("pathGlobFilter", name)
    return reader.load(folder)


def _is_file(path: str) -> bool:
    import os

    local = path[len("file:"):] if path.startswith("file:") else path
    return "://" not in local and os.path.isfile(local)
