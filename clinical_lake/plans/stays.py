"""What a patient's HL7 messages tell over time: hospital stays, readmissions,
how full each hospital was, and insurance coverage.

Each job takes ``(spark, data_dir)`` and works on distinct messages: of the
records that share a sending facility and control ID, the first to arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinical_lake.functions import hl7 as H
from clinical_lake.operators import hl7 as O
from clinical_lake.operators import reports
from clinical_lake.operators.dedup import pick_per_key
from clinical_lake.plans.hl7 import feed

ADMISSION, DISCHARGE = "ADT^A01", "ADT^A03"


def patient_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages of the feed that name a patient and a valid time."""
    return distinct_patient_messages(feed(spark, data_dir))


def distinct_patient_messages(records: DataFrame) -> DataFrame:
    """Of decoded feed ``records``, the first to arrive of each message, if it
    names a patient and a valid time (``at``); ``timestamp`` is its arrival."""
    wanted = {"facility": "MSH-4", "control_id": "MSH-10", "message_type": "MSH-9", "event_time": "MSH-7"}
    rows = O.select_fields(records, "raw", wanted)
    rows = O.clean(O.standardize(rows.where(F.col("raw").isNotNull() & O.has_message_key())))
    take = ["message_type", "event_time", "patient_id", "payer_name", "timestamp"]
    first = pick_per_key(rows, ["facility", "control_id"], ["timestamp", "partition", "offset"], take, count_as=None)
    timed = first.withColumn("at", H.event_time(F.col("event_time")))
    return timed.where(F.col("at").isNotNull() & F.col("patient_id").isNotNull() & (F.col("patient_id") != ""))


def _earliest(at: Column, keys: list[str], later_only: bool) -> Column:
    """The earliest ``at`` among a group's rows that are not before (or with
    ``later_only``, that are after) each row. The rows are read from the last
    to the first, so that a long group takes one pass."""
    backwards = Window.partitionBy(*keys).orderBy(-F.unix_micros("at"))
    return F.min(at).over(backwards.rangeBetween(Window.unboundedPreceding, -1 if later_only else 0))


def hospital_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stay per admission: the patient's next discharge from the same
    facility ends it, if it comes before their next admission there."""
    events = patient_messages(spark, data_dir).where(F.col("message_type").isin(ADMISSION, DISCHARGE))
    place = ["facility", "patient_id"]
    admitted = F.when(F.col("message_type") == ADMISSION, F.col("at"))
    discharged = F.when(F.col("message_type") == DISCHARGE, F.col("at"))
    events = events.withColumn("_out", _earliest(discharged, place, False)).withColumn("_next", _earliest(admitted, place, True))
    ended = F.when(F.col("_next").isNull() | (F.col("_out") < F.col("_next")), F.col("_out"))
    stays = events.where(F.col("message_type") == ADMISSION).select(
        "facility", "control_id", "patient_id", F.col("at").alias("admitted"), ended.alias("discharged")
    )
    seconds = F.unix_seconds("discharged") - F.unix_seconds("admitted")
    return stays.withColumn("hours", F.floor(seconds / 3600))


def readmissions_30_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per facility: discharges, and how many of those patients any facility
    admitted again within 30 days."""
    moments = F.array(
        F.struct(F.col("discharged").alias("at"), F.lit(True).alias("leaves")), F.struct(F.col("admitted").alias("at"), F.lit(False).alias("leaves"))
    )
    events = hospital_stays(spark, data_dir).select("facility", "patient_id", F.inline(moments)).where("at IS NOT NULL")
    again = events.withColumn("back", _earliest(F.when(~F.col("leaves"), F.col("at")), ["patient_id"], True)).where("leaves")
    soon = F.col("back") <= F.col("at") + F.expr("INTERVAL 720 HOURS")
    counted = again.groupBy("facility").agg(F.count("*").alias("discharges"), F.count_if(soon).alias("readmitted"))
    return counted.withColumn("rate", F.col("readmitted") / F.col("discharges"))


def census(stays: DataFrame) -> DataFrame:
    """Per facility and day on which one of its ``stays`` begins or ends:
    admissions, discharges, patients who stayed overnight and the most in house
    at one moment.

    A patient is in house from ``admitted`` until just before ``discharged``,
    for ever where that is NULL, and counts once however many stays are open.
    Stays without an admission time are left out. Counts are summed per second,
    then per day, so that no task holds more of a busy hospital than one day's
    seconds or its list of days.
    """
    # Each stay adds the time that the patient's earlier ones leave uncovered.
    start, never = F.unix_seconds("admitted"), F.lit(2**62)
    end = F.coalesce(F.unix_seconds("discharged"), never)
    before = Window.partitionBy("facility", "patient_id").orderBy("admitted").rowsBetween(Window.unboundedPreceding, -1)
    stays = stays.where("admitted IS NOT NULL").withColumn("_end", end)
    stays = stays.withColumn("_from", F.greatest(start, F.max("_end").over(before)))
    adds = F.col("_from") < F.col("_end")

    def moment(at: Column, admitted: int, discharged: int, change: int) -> Column:
        return F.struct(at.alias("at"), F.lit(admitted).alias("came"), F.lit(discharged).alias("went"), F.lit(change).alias("change"))

    moments = F.array(
        moment(start, 1, 0, 0),
        moment(F.unix_seconds("discharged"), 0, 1, 0),
        moment(F.when(adds, F.col("_from")), 0, 0, 1),
        moment(F.when(adds & (F.col("_end") < never), F.col("_end")), 0, 0, -1),
    )
    seconds = stays.select("facility", F.inline(moments)).where("at IS NOT NULL").groupBy("facility", "at")
    seconds = seconds.agg(*[F.sum(c).alias(c) for c in ("came", "went", "change")]).withColumn("_day", F.floor(F.col("at") / 86400))
    in_day = F.sum("change").over(Window.partitionBy("facility", "_day").orderBy("at"))
    # Whoever was there the day before is in house until the first change; at midnight it comes too early to count.
    days = seconds.withColumn("_more", in_day).groupBy("facility", "_day").agg(
        F.sum("came").alias("admissions"),
        F.sum("went").alias("discharges"),
        F.sum("change").alias("change"),
        F.max("_more").alias("_most"),
        (F.min("at") > F.col("_day") * 86400).alias("_quiet_midnight"),
    )
    overnight = F.sum("change").over(Window.partitionBy("facility").orderBy("_day"))
    most = F.when(F.col("_quiet_midnight"), F.greatest("_most", F.lit(0))).otherwise(F.col("_most"))
    day = F.date_format(F.timestamp_seconds(F.col("_day") * 86400), "yyyy-MM-dd")
    days = days.withColumn("overnight", overnight).withColumn("peak", F.col("overnight") - F.col("change") + most)
    return days.select("facility", day.alias("day"), "admissions", "discharges", "overnight", "peak")


def hospital_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many patients came, went and stayed at each facility, day by day."""
    return census(hospital_stays(spark, data_dir))


def patient_coverage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which payer covered each patient from when until when: one row per run
    of messages with the same payer."""
    rows = patient_messages(spark, data_dir).withColumn("payer", reports.normalized_payer(F.col("payer_name")))
    rows = rows.where(F.col("payer").isNotNull() & (F.col("payer") != ""))
    order = Window.partitionBy("patient_id").orderBy("at", "facility", "control_id")
    starts = F.when(F.col("payer") == F.lag("payer").over(order), 0).otherwise(1)
    rows = rows.withColumn("_starts", starts).withColumn("span", F.sum("_starts").over(order).cast("int"))
    spans = rows.groupBy("patient_id", "span").agg(
        F.first("payer").alias("payer"), F.min("at").alias("valid_from"), F.count("*").alias("messages")
    )
    until = F.lead("valid_from").over(Window.partitionBy("patient_id").orderBy("span"))
    return spans.select("patient_id", "span", "payer", "valid_from", until.alias("valid_to"), "messages")
