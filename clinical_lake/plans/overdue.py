"""Alerts for hospital admissions that no discharge follows in time, raised
while the HL7 feed streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinical_lake.plans.common import lake_for
from clinical_lake.plans.stays import ADMISSION, DISCHARGE, distinct_patient_messages
from clinical_lake.plans.streams import feed_stream
from clinical_lake.session import Lake, table_exists
from clinical_lake.sources.feed import decoded
from clinical_lake.streaming import hl7_stream as S

ALERTS = ["facility", "control_id", "patient_id", "admitted", "due"]
OPEN = "facility string, control_id string, patient_id string, leaves boolean, at timestamp, arrived timestamp, decided boolean, clock timestamp"
DAY = 24 * 3600 * 1_000_000  # microseconds


def watch_admissions(
    feed: DataFrame, table: str, checkpoint: str, stay: int = 14, wait: int = 25, landing: int = 7, fmt: str = "parquet", continuous: bool = False
) -> StreamingQuery:
    """Write an alert for every admission that no discharge of the same patient
    from the same facility follows within ``stay`` days.

    Messages come late, so an admission is decided ``wait`` days after it, by the
    clock of arrivals; what arrives after that moment doesn't count for it. The
    admissions and discharges that may still matter are kept beside the query's
    checkpoint, in two places that batches use in turn: a replayed batch finds
    what the one before it left. Records that land up to ``landing`` days after
    younger ones find the events they belong to."""
    kept = f"{checkpoint}-open"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, before = batch.sparkSession, f"{kept}/{(batch_id + 1) % 2}"
        known = spark.read.schema(OPEN).parquet(before) if batch_id and table_exists(before) else spark.createDataFrame([], OPEN)
        latest = max(filter(None, (batch.agg(F.max("timestamp")).first()[0], known.agg(F.max("clock")).first()[0])), default=None)
        clock = F.lit(latest).cast("timestamp")
        events = distinct_patient_messages(decoded(batch)).where(F.col("message_type").isin(ADMISSION, DISCHARGE))
        new = events.select(
            "facility", "control_id", "patient_id", (F.col("message_type") == DISCHARGE).alias("leaves"), "at",
            F.col("timestamp").alias("arrived"), F.lit(False).alias("decided"), clock.alias("clock"),
        )
        first = F.min_by(F.struct("patient_id", "leaves", "at", "arrived"), "arrived").alias("e")
        every = known.unionByName(new).groupBy("facility", "control_id").agg(first, F.max("decided").alias("decided")).select("facility", "control_id", "e.*", "decided")

        stays = Window.partitionBy("facility", "patient_id").orderBy(F.unix_micros("at")).rangeBetween(0, stay * DAY)
        discharge = F.min(F.when(F.col("leaves"), F.col("arrived"))).over(stays)
        decision = F.timestamp_micros(F.unix_micros("at") + wait * DAY)
        judged = every.withColumn("discharge", discharge).withColumn("decision", decision).withColumn("due_now", ~F.col("leaves") & (decision < clock)).persist()
        alerts = judged.where("due_now AND NOT decided AND arrived <= decision AND (discharge IS NULL OR discharge > decision)")
        due = F.timestamp_micros(F.unix_micros("at") + stay * DAY)
        S.save_batch(alerts.select(*ALERTS[:3], F.col("at").alias("admitted"), due.alias("due")), table, batch_id, fmt=fmt)
        matters = judged.where(F.unix_micros("decision") + landing * DAY >= F.unix_micros(clock))
        state = matters.withColumn("decided", F.col("decided") | F.col("due_now")).withColumn("clock", clock)
        state.select(*[f.split()[0] for f in OPEN.split(", ")]).write.mode("overwrite").parquet(f"{kept}/{batch_id % 2}")
        judged.unpersist()

    return S.run_batches(feed, write, checkpoint, continuous)


def overdue_discharge_stream(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """The alerts after the stream has taken in the whole feed."""
    lake = lake_for(spark, "overdue_discharge_stream", lake)
    path = lake.path("gold", "overdue_discharges")
    watch_admissions(feed_stream(spark, data_dir), path, lake.checkpoint("overdue_discharges"), fmt=lake.fmt)
    return S.stream_table(spark, path, ALERTS, lake.fmt)
