"""Claims checked against what the hospitals' own messages say: was the patient
admitted, and who covered them?

A few patients may hold a large share of all lines and messages. What the
messages say is therefore summed up per patient and day (or stretch of days)
first, so that a claim line meets one row of each stretch, however many
admissions that holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinical_lake.functions.dates import valid_date8
from clinical_lake.operators import reports
from clinical_lake.plans import claims, stays
from clinical_lake.session import ensure_checkpoint_dir

STRETCH = 32  # days


def _patient(number: Column) -> Column:
    """A patient's number without leading zeros; NULL where nothing is left."""
    return F.nullif(F.regexp_replace(number, "^0+", ""), F.lit(""))


def _day(date: Column) -> Column:
    """``yyyyMMdd`` as a day number; NULL when it is no date."""
    return F.unix_date(valid_date8(F.when(date.rlike("^[0-9]{8}$"), date)))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = claims.deduped_lines(spark, data_dir)
    return rows.select(
        "claim_no", "line_no", _patient(F.col("member_id")).alias("patient"), reports.normalized_payer(F.col("payer_name")).alias("billed_payer"),
        _day(F.col("from_dt")).alias("first"), _day(F.col("thru_dt")).alias("last"),
    )


def admissions_by_stretch(admissions: DataFrame) -> DataFrame:
    """Per ``patient`` and ``stretch`` of days: its ``days``, each with its
    number of admissions and the earliest of them."""
    first = F.min(F.struct("admitted", "facility", "control_id")).alias("earliest")
    daily = admissions.groupBy("patient", "day").agg(F.count("*").alias("admissions"), first)
    return daily.groupBy("patient", F.floor(F.col("day") / STRETCH).alias("stretch")).agg(
        F.collect_list(F.struct("day", "admissions", "earliest")).alias("days")  # at most one entry per day
    )


def match_admissions(lines: DataFrame, admissions: DataFrame) -> DataFrame:
    """``lines`` (``claim_no``, ``line_no``, ``patient``, and ``first`` and
    ``last`` day as numbers) with the ``admissions`` of their patient on those
    days: how many there are, and the earliest one's ``facility``,
    ``control_id`` and ``admitted``. Ties go to the smallest facility, then
    control ID. A line without a patient or a day has none."""
    ensure_checkpoint_dir(lines.sparkSession)
    known = admissions_by_stretch(admissions).checkpoint()
    low, high = known.agg(F.min("stretch"), F.max("stretch")).first()
    low, high = (0, -1) if low is None else (low, high)
    # Lines of very long or open periods look only where admissions are.
    ends = [F.greatest(F.floor(F.col("first") / STRETCH), F.lit(low)), F.least(F.floor(F.col("last") / STRETCH), F.lit(high))]
    lines = lines.withColumn("id", F.struct("claim_no", "line_no"))
    wanted = lines.where(F.col("patient").isNotNull() & (ends[0] <= ends[1]) & (F.col("first") <= F.col("last")))
    wanted = wanted.select("id", "patient", "first", "last", F.explode(F.sequence(*ends)).alias("stretch"))
    met = wanted.join(known, ["patient", "stretch"]).withColumn("days", F.filter("days", lambda d: d["day"].between(F.col("first"), F.col("last"))))
    met = met.where(F.size("days") > 0).select(
        "id", F.aggregate("days", F.lit(0).cast("long"), lambda n, d: n + d["admissions"]).alias("n"),
        F.array_min(F.transform("days", lambda d: d["earliest"])).alias("earliest"),
    )
    best = met.groupBy("id").agg(F.sum("n").alias("n"), F.min("earliest").alias("earliest"))
    return lines.join(best, "id", "left").select(
        "claim_no", "line_no", F.coalesce("n", F.lit(0)).cast("long").alias("admissions"), "earliest.facility", "earliest.control_id", "earliest.admitted"
    )


def claims_admission_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each claim line with the hospital admissions that support it: those of
    its patient on the days that it bills."""
    admissions = stays.patient_messages(spark, data_dir).where(F.col("message_type") == stays.ADMISSION)
    admissions = admissions.select(
        _patient(F.col("patient_id")).alias("patient"), F.unix_date(F.to_date("at")).alias("day"), F.col("at").alias("admitted"), "facility", "control_id"
    )
    return match_admissions(_lines(spark, data_dir), admissions.where("patient IS NOT NULL"))


def covering_payer(days: DataFrame, spans: DataFrame) -> DataFrame:
    """``days`` (distinct ``patient`` and ``day`` numbers) with the payer of the
    patient's span that began last, on that day at the latest. Ties go to the
    greatest patient identifier, then span. The window runs over days, not over
    lines or messages, so a busy patient's group stays short."""
    latest = F.max_by("payer", F.struct("valid_from", "patient_id", "span")).alias("payer")
    began = spans.groupBy("patient", F.unix_date(F.to_date("valid_from")).alias("day")).agg(latest)
    until = Window.partitionBy("patient").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = days.join(began, ["patient", "day"], "full")
    return every.select("patient", "day", F.last("payer", ignorenulls=True).over(until).alias("covered_payer"))


def claims_payer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each claim line was billed to the payer that covered the patient
    on the day of service, by their insurance history."""
    spans = stays.patient_coverage_history(spark, data_dir).withColumn("patient", _patient(F.col("patient_id"))).where("patient IS NOT NULL")
    lines = _lines(spark, data_dir).withColumnRenamed("first", "day")
    days = lines.where("patient IS NOT NULL AND day IS NOT NULL").select("patient", "day").distinct()
    return lines.join(covering_payer(days, spans), ["patient", "day"], "left").select(
        "claim_no", "line_no", "billed_payer", "covered_payer", (F.col("billed_payer") == F.col("covered_payer")).alias("agrees")
    )
