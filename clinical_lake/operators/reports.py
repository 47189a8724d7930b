"""Reports over the cleaned HL7 and claims data.

All reports are grouped aggregates. Spark aggregates partially before the
shuffle, so a facility or payer that holds a large share of all rows is
pre-combined in every task; distinct counts are first grouped on
(group, value), which spreads a hot group over many tasks. Windows are used
only on already-aggregated rows (one row per group and month or code).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinical_lake.functions.dates import valid_date8
from clinical_lake.functions.text import strip_ws


def admissions_by_diagnosis_payer(valid: DataFrame) -> DataFrame:
    """Valid admissions and distinct patients per diagnosis code and payer."""
    return valid.groupBy("primary_diagnosis_code", "payer_name").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_distinct("patient_id").alias("patients"),
    )


def event_month(msh7: Column) -> Column:
    """``yyyy-MM`` from the first six characters of MSH-7 when they are a
    valid year and month, else NULL."""
    ym = F.substring(msh7, 1, 6)
    ok = ym.rlike(r"^[0-9]{6}$") & valid_date8(F.concat(ym, F.lit("01"))).isNotNull()
    return F.when(ok, F.concat(F.substring(ym, 1, 4), F.lit("-"), F.substring(ym, 5, 2)))


def diagnosis_trends(messages: DataFrame) -> DataFrame:
    """Messages per (diagnosis, month) and the change from the calendar
    month before (0 before when that month has no messages).

    ``messages`` holds one row per distinct message with ``diagnosis`` and
    ``month`` (rows where either is NULL or empty are left out here).
    """
    counts = (
        messages.where(F.col("diagnosis").isNotNull() & (F.col("diagnosis") != "") & F.col("month").isNotNull())
        .groupBy("diagnosis", "month")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    w = Window.partitionBy("diagnosis").orderBy("month")
    prev_month = F.date_format(F.add_months(F.to_date(F.concat(F.col("month"), F.lit("-01"))), -1), "yyyy-MM")
    prev = F.when(F.lag("month").over(w) == prev_month, F.lag("messages").over(w)).otherwise(F.lit(0))
    return counts.select("diagnosis", "month", "messages", (F.col("messages") - prev).cast("bigint").alias("change"))


def top_per_group(
    counts: DataFrame, group: str, item: str, measure: str, k: int = 10
) -> DataFrame:
    """The ``k`` items with the highest ``measure`` per ``group``, ties by
    item ascending; ``rank`` runs 1..k without gaps.

    ``counts`` is already aggregated to one row per (group, item), so each
    window partition holds at most the distinct items of one group.
    """
    w = Window.partitionBy(group).orderBy(F.col(measure).desc(), F.col(item).asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(group, "rank", item, measure)
    )


AGE_BANDS = [(0, 17, "0-17"), (18, 34, "18-34"), (35, 49, "35-49"), (50, 64, "50-64"), (65, 120, "65-120")]


def age_band(age: Column) -> Column:
    """Age band label; ``unknown`` for NULL, negative or above 120."""
    out = None
    for lo, hi, label in AGE_BANDS:
        cond = (age >= lo) & (age <= hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit("unknown"))


def late_arrivals(
    records: DataFrame, late_after_seconds: int = 3600
) -> DataFrame:
    """Per (facility, day of event time): messages, late arrivals and the
    largest delay in whole seconds (rounded down).

    ``records`` has ``facility``, ``event_ts`` and the arrival ``timestamp``.
    """
    delay_us = F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("event_ts"))
    return (
        records.withColumn("_delay_us", delay_us)
        .groupBy("facility", F.date_format("event_ts", "yyyy-MM-dd").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("_delay_us") > F.lit(late_after_seconds * 1_000_000)).cast("bigint").alias("late"),
            F.max("_delay_us").alias("_max_us"),
        )
        .select(
            "facility",
            "day",
            "messages",
            "late",
            F.floor(F.col("_max_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
        )
    )


def normalized_payer(name: Column) -> Column:
    """Payer name without surrounding white space, upper-cased."""
    return F.upper(strip_ws(name))


def money(text: Column) -> Column:
    """Decimal amount of money text; thousands commas allowed; NULL when
    empty or unparseable."""
    return F.regexp_replace(text, ",", "").try_cast("decimal(18,2)")


def claims_summary(lines: DataFrame) -> DataFrame:
    """Per (payer, service month): distinct claims, distinct patients
    (member IDs without leading zeros), lines and exact paid total."""
    return lines.groupBy("payer", "month").agg(
        F.count_distinct("claim_no").alias("claims"),
        F.count_distinct("patient").alias("patients"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("paid_amount"), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("paid_total"),
    )


def segment_census(messages: DataFrame) -> DataFrame:
    """Per (message_type, segment): messages holding the segment and its
    occurrences.

    ``messages`` has ``message_type`` and ``names`` (segment names of one
    record). Each record contributes one row per distinct name with its
    count, computed inside the row, so repeated records count each time and
    no shuffle by record is needed.
    """
    per_record = messages.select(
        "message_type",
        F.explode(
            F.transform(
                F.array_distinct(F.col("names")),
                lambda n: F.struct(
                    n.alias("segment"), F.size(F.filter(F.col("names"), lambda x: x == n)).alias("n")
                ),
            )
        ).alias("_s"),
    )
    return per_record.groupBy("message_type", F.col("_s.segment").alias("segment")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("_s.n").cast("bigint").alias("occurrences")
    )


def sequence_gaps(numbers: DataFrame, stretch: int = 1_000_000) -> DataFrame:
    """Runs of numbers that a facility's sequence skips between its smallest and
    greatest: ``first_missing``, ``last_missing`` and how many are ``missing``.

    ``numbers`` has ``facility`` and ``number``; repeated rows change nothing.
    Gaps are looked for within stretches of the sequence and then between them,
    so that a facility with very many messages is worked on by several tasks."""
    known = numbers.select("facility", "number", F.floor(F.col("number") / stretch).alias("stretch")).distinct()
    within = Window.partitionBy("facility", "stretch").orderBy("number")
    inner = known.select("facility", F.lag("number").over(within).alias("before"), F.col("number").alias("after"))
    ends = known.groupBy("facility", "stretch").agg(F.min("number").alias("after"), F.max("number").alias("last"))
    between = ends.select("facility", F.lag("last").over(Window.partitionBy("facility").orderBy("stretch")).alias("before"), "after")
    gaps = inner.unionByName(between).where(F.col("after") - F.col("before") > 1)
    return gaps.select(
        "facility", (F.col("before") + 1).alias("first_missing"), (F.col("after") - 1).alias("last_missing"), (F.col("after") - F.col("before") - 1).alias("missing")
    )
