"""How many patients each facility saw, and how late its messages came, over any
period, from daily summaries that are stored once.

A day's summary holds sketches: of its different patients and of its delays.
Sketches of several days merge into the period's, so that no period needs the
messages again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinical_lake.functions import hl7 as H
from clinical_lake.operators import hl7 as O
from clinical_lake.plans.common import lake_for
from clinical_lake.plans.hl7 import feed
from clinical_lake.session import Lake
from clinical_lake.sinks.writers import read_table, write_table

# 2^14 registers estimate distinct counts within about 0.8 percent (one standard
# error); 2000 retained items per level place a quantile within about 0.1 percent.
REGISTERS, ITEMS = 14, 2000


def daily_summaries(records: DataFrame) -> DataFrame:
    """One row per ``facility`` and ``day``: the number of ``messages``, and
    sketches of ``patient_id`` (NULL and empty not counted) and ``delay``."""
    patient = F.nullif("patient_id", F.lit(""))
    return records.groupBy("facility", "day").agg(
        F.count("*").alias("messages"), F.hll_sketch_agg(patient, F.lit(REGISTERS)).alias("patients"),
        F.kll_sketch_agg_double("delay", F.lit(ITEMS)).alias("delays"),
    )


def over_period(summaries: DataFrame, days: int) -> DataFrame:
    """For each facility and day of ``summaries``, the ``days`` that end with it:
    ``messages``, estimated different ``patients`` and the 95th percentile of
    the delay. Every summary is copied to the days whose period it belongs to."""
    ends = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("end")
    asked = summaries.select("facility", F.col("day").alias("end"))
    spread = summaries.select("facility", ends, "messages", "patients", "delays").join(asked, ["facility", "end"])
    merged = spread.groupBy("facility", "end").agg(
        F.sum("messages").alias("messages"), F.hll_sketch_estimate(F.hll_union_agg("patients")).cast("double").alias("patients"),
        F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("delays"), F.lit(0.95)).alias("delay_p95"),
    )
    return merged.select("facility", F.date_format("end", "yyyy-MM-dd").alias("day"), "messages", "patients", "delay_p95")


def active_patients_30_day(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Per facility and day: messages, patients and delays of the last 30 days."""
    lake = lake_for(spark, "active_patients_30_day", lake)
    rows = O.select_fields(feed(spark, data_dir), "raw", {"facility": "MSH-4", "event_time": "MSH-7"}).withColumn("at", H.event_time(F.col("event_time")))
    rows = rows.where(F.col("raw").isNotNull() & (F.col("facility") != H.NOT_AVAILABLE) & F.col("at").isNotNull())
    delay = (F.unix_micros("timestamp") - F.unix_micros("at")) / 1e6
    rows = O.clean(O.standardize(rows)).select("facility", F.to_date("at").alias("day"), delay.alias("delay"), "patient_id")
    write_table(daily_summaries(rows), lake.path("gold", "daily_activity"), lake.fmt)
    return over_period(read_table(spark, lake.path("gold", "daily_activity"), lake.fmt), 30)
