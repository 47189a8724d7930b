"""The patient dimension with history: what each patient was called, born and
registered as, and from when until when.

Messages may arrive in any order. The distinct messages are stored with what
they say of the patient, and every batch rebuilds the versions of just those
patients that it has news of; so a late message splits, moves or removes an
earlier version, and the order of batches doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinical_lake.functions import hl7 as H
from clinical_lake.operators import hl7 as O
from clinical_lake.plans.common import lake_for, table
from clinical_lake.session import Lake, ensure_checkpoint_dir
from clinical_lake.sinks import merge
from clinical_lake.sources.feed import decoded, spread

MESSAGE = ["facility", "control_id"]
ATTRIBUTES = ["last_name", "first_name", "dob", "gender"]
ARRIVAL = ["timestamp", "partition", "offset"]
EARLIEST = [f"_{c}" for c in ARRIVAL]  # greatest for the first arrival


def observations(feed: DataFrame) -> DataFrame:
    """Every keyed message with the patient it names, when, and the attributes
    it gives. Those without a patient or a valid time tell nothing (``patient_id``
    NULL), but still stand for their key."""
    rows = O.select_fields(decoded(feed), "raw", {"facility": "MSH-4", "control_id": "MSH-10", "event_time": "MSH-7"})
    rows = O.clean(O.standardize(rows.where(F.col("raw").isNotNull() & O.has_message_key())))
    at = H.event_time(F.col("event_time"))
    order = {"_timestamp": -F.unix_micros("timestamp"), "_partition": -F.col("partition"), "_offset": -F.col("offset")}
    return rows.withColumns(order).select(
        *MESSAGE, *EARLIEST, at.alias("at"), F.when(at.isNotNull(), F.nullif("patient_id", F.lit(""))).alias("patient_id"),
        *[F.nullif(a, F.lit("")).alias(a) for a in ATTRIBUTES],
    )


def versions(messages: DataFrame) -> DataFrame:
    """The versions of each patient's attributes: a new one wherever one changes.

    Values carry on from day to day by a table of one row per patient and day.
    So a patient with very many messages is worked on by a task a day, and only
    the rows that start a version meet in one window."""
    order = ["at", *MESSAGE]
    day = F.to_date("at").alias("day")
    within = Window.partitionBy("patient_id", "day").orderBy(*order)
    held = [F.max_by(a, F.when(F.col(a).isNotNull(), F.struct(*order))).alias(f"_{a}") for a in ATTRIBUTES]
    days = messages.groupBy("patient_id", day).agg(*held)
    earlier = Window.partitionBy("patient_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.struct(*[F.last(f"_{a}", ignorenulls=True).over(earlier).alias(a) for a in ATTRIBUTES])
    known = F.count("*").over(earlier) > 0
    days = days.select("patient_id", "day", carried.alias("carried"), known.alias("known"))

    rows = messages.select("*", day).join(days, ["patient_id", "day"])
    now = [F.coalesce(F.last(a, ignorenulls=True).over(within), F.col(f"carried.{a}")).alias(a) for a in ATTRIBUTES]
    rows = rows.select("patient_id", "day", *order, "carried", "known", F.struct(*now).alias("now"))
    before = F.coalesce(F.lag("now").over(within), F.when(F.col("known"), F.col("carried")))
    starts = rows.withColumn("before", before).where("before IS NULL OR NOT before <=> now")
    patient = Window.partitionBy("patient_id").orderBy(*order)
    return starts.select(
        "patient_id", F.row_number().over(patient).alias("version"), "now.*", F.col("at").alias("valid_from"), F.lead("at").over(patient).alias("valid_to")
    )


def merge_messages(spark: SparkSession, lake: Lake, feed: DataFrame) -> None:
    """Merge newly arrived feed records into the stored dimension. Records merged
    before change nothing, and a merge that was stopped is finished by running
    it again."""
    ensure_checkpoint_dir(spark)
    stored, dimension = lake.path("silver", "patient_messages"), lake.path("gold", "patient_history")
    new = observations(feed).checkpoint()
    news = new.select("patient_id")
    if lake.exists("silver", "patient_messages"):  # An earlier arrival may take a message from another patient.
        news = news.union(merge.read_keyed(spark, stored).join(new.select(*MESSAGE), MESSAGE, "left_semi").select("patient_id"))
    news = news.where("patient_id IS NOT NULL").distinct().checkpoint()
    merge.merge_keep_best(spark, stored, new, MESSAGE, EARLIEST)
    theirs = merge.read_keyed(spark, stored).join(news, "patient_id", "left_semi")
    merge.replace_keys(spark, dimension, news, versions(theirs), F.col("patient_id"))


def patient_history_dimension(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """The dimension after the feed was merged month by month of arrival."""
    lake = lake_for(spark, "patient_history_dimension", lake)
    feed = spread(table(spark, data_dir, "hl7_feed"))
    month = F.date_format("timestamp", "yyyy-MM")
    months = [r[0] for r in feed.select(month).distinct().collect()]
    for name in sorted(months) or [""]:
        merge_messages(spark, lake, feed.where(month == name))
    return merge.read_keyed(spark, lake.path("gold", "patient_history"))
