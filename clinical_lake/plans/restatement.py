"""The claims summary kept current while members land, with a log of every
figure that a landing adds or restates.

Nothing is counted again from the start. A landing subtracts what the lines it
replaces had contributed and adds its own; how many lines a claim or patient
still has in a group tells whether the group gains or loses one. All stored
tables only grow, by one folder a run:

* ``versions``: each claim line as each landing left it;
* ``units``: changes of a claim's or patient's number of lines in a group;
* ``log``: the restated figures, whose latest rows are the summary;
* ``landings``: members taken, written last. A run that stopped before has the
  same number as the next one, which replaces its folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinical_lake.operators.dedup import pick_per_key
from clinical_lake.plans import claims
from clinical_lake.plans.common import lake_for, table
from clinical_lake.session import Lake, ensure_checkpoint_dir

GROUP = ["payer", "month"]
LINE = ["claim_no", "line_no"]
MONEY = "decimal(18,2)"
SCHEMAS = {
    "versions": f"claim_no string, line_no string, landed_at timestamp, payer string, month string, patient string, paid_amount {MONEY}",
    "units": "payer string, month string, kind string, unit string, landed_at timestamp, lines bigint",
    "log": f"landed_at timestamp, payer string, month string, claims bigint, patients bigint, lines bigint, paid_total {MONEY}, paid_change {MONEY}",
    "landings": "file_id bigint, landed_at timestamp",
}


def _stored(spark: SparkSession, lake: Lake, name: str, run: int) -> DataFrame:
    """A table as the runs before ``run`` left it."""
    if not lake.exists("restatement", name):
        return spark.createDataFrame([], SCHEMAS[name])
    rows = spark.read.schema(SCHEMAS[name] + ", run int").parquet(lake.path("restatement", name))
    return rows.where(F.col("run") < run).drop("run")


def _same_group(a: DataFrame, b: DataFrame, *keys: str):
    condition = F.lit(True)
    for k in keys:
        condition = condition & a[k].eqNullSafe(b[k])
    return condition


def _changes(rows: DataFrame, known: DataFrame) -> DataFrame:
    """What each landing adds to a group (``sign`` 1) or takes from it (-1)."""
    known = known.join(rows.select(*LINE).distinct(), LINE, "left_semi")
    values = [*GROUP, "patient", "paid_amount"]
    latest = pick_per_key(known, LINE, ["landed_at"], ["landed_at", *values], earliest=False, count_as=None)
    every = latest.withColumn("new", F.lit(False)).unionByName(rows.withColumn("new", F.lit(True)))
    before = F.lag(F.struct(*values)).over(Window.partitionBy(*LINE).orderBy("landed_at"))
    both = every.withColumn("before", before).where("new")
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.struct(*values).alias("v")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("v")))
    return both.select("landed_at", "claim_no", F.inline(signed)).where("v IS NOT NULL").select("landed_at", "claim_no", "sign", "v.*")


def restate(spark: SparkSession, lake: Lake, members: DataFrame, lines: DataFrame) -> DataFrame:
    """Take the landings of ``members`` (``file_id``, ``landed_at``) that were
    not taken before, and return their part of the log. ``lines`` holds the
    members' claim lines (``file_id``, ``place``, ``claim_no``, ``line_no``,
    ``payer``, ``month``, ``patient``, ``paid_amount``).

    Landings are taken in order of time, any number of them at once; one that is
    older than the last taken is an error."""
    ensure_checkpoint_dir(spark)
    runs = spark.read.parquet(lake.path("restatement", "landings")).agg(F.max("run")).first()[0] if lake.exists("restatement", "landings") else 0
    run = runs + 1

    def save(df: DataFrame, name: str) -> DataFrame:
        path = f"{lake.path('restatement', name)}/run={run}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(SCHEMAS[name]).parquet(path)

    taken = _stored(spark, lake, "landings", run)
    members = members.select("file_id", "landed_at").join(taken, "file_id", "left_anti").checkpoint()
    last, first = taken.agg(F.max("landed_at")).first()[0], members.agg(F.min("landed_at")).first()[0]
    if last and first and first <= last:
        raise ValueError(f"a member landed at {first}, but landings up to {last} were taken already")

    landed = lines.join(members, "file_id").where("claim_no IS NOT NULL AND line_no IS NOT NULL")
    values = [*GROUP, "patient", "paid_amount"]
    versions = save(pick_per_key(landed, [*LINE, "landed_at"], ["file_id", "place"], values, earliest=False, count_as=None), "versions")
    changes = _changes(versions, _stored(spark, lake, "versions", run)).checkpoint()

    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).alias("unit")) for k, c in (("claim", "claim_no"), ("patient", "patient"))])
    named = changes.select("landed_at", *GROUP, "sign", F.inline(kinds)).where("unit IS NOT NULL")
    moved = named.groupBy(*GROUP, "kind", "unit", "landed_at").agg(F.sum("sign").alias("lines")).where("lines <> 0")
    units = save(moved, "units")
    unit = [*GROUP, "kind", "unit"]
    touched, known = units.select(*unit).distinct(), _stored(spark, lake, "units", run)
    known = known.join(touched, _same_group(known, touched, *unit), "left_semi").groupBy(*unit).agg(F.sum("lines").alias("lines"))
    counted = units.unionByName(known.withColumn("landed_at", F.lit(None).cast("timestamp")))
    after = F.sum("lines").over(Window.partitionBy(*unit).orderBy(F.col("landed_at").asc_nulls_first()))
    step = (F.col("after") > 0).cast("int") - (F.col("after") > F.col("lines")).cast("int")  # joins or leaves the group
    steps = counted.withColumn("after", after).where("landed_at IS NOT NULL").select(
        "landed_at", *GROUP, *[F.when(F.col("kind") == k, step).otherwise(0).alias(f"{k}s") for k in ("claim", "patient")],
        F.lit(0).alias("lines"), F.lit(0).cast(MONEY).alias("paid_total"),
    )
    paid = F.coalesce("paid_amount", F.lit(0).cast(MONEY))
    sums = changes.select(
        "landed_at", *GROUP, F.lit(0).alias("claims"), F.lit(0).alias("patients"), F.col("sign").alias("lines"),
        F.when(F.col("sign") > 0, paid).otherwise(-paid).alias("paid_total"),
    )

    figures = ["claims", "patients", "lines", "paid_total"]
    delta = steps.unionByName(sums).groupBy("landed_at", *GROUP).agg(*[F.sum(f).alias(f) for f in figures])
    delta = delta.where(" OR ".join(f"{f} <> 0" for f in figures)).withColumn("new", F.lit(True))
    earlier = pick_per_key(_stored(spark, lake, "log", run), GROUP, ["landed_at"], ["landed_at", *figures], earliest=False, count_as=None)
    so_far = Window.partitionBy(*GROUP).orderBy("landed_at")
    summed = delta.unionByName(earlier.withColumn("new", F.lit(False)))
    log = summed.select("landed_at", *GROUP, *[F.sum(f).over(so_far).alias(f) for f in figures], F.col("paid_total").alias("paid_change"), "new")
    money = {f: F.col(f).cast(MONEY) for f in ("paid_total", "paid_change")}
    log = save(log.where("new").drop("new").withColumns(money), "log")
    save(members, "landings")
    return log


def whole_log(spark: SparkSession, lake: Lake) -> DataFrame:
    """Every figure that any landing added or restated."""
    return spark.read.schema(SCHEMAS["log"]).parquet(lake.path("restatement", "log")).drop("run")


def current_summary(spark: SparkSession, lake: Lake) -> DataFrame:
    """The claims summary after the last landing taken."""
    figures = ["claims", "patients", "lines", "paid_total"]
    return pick_per_key(whole_log(spark, lake), GROUP, ["landed_at"], figures, earliest=False, count_as=None).where("lines > 0")


def claims_restatement_log(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Take all landed claims members into the summary, and return every figure
    that a landing added or restated."""
    lake = lake_for(spark, "claims_restatement_log", lake)
    restate(spark, lake, table(spark, data_dir, "claim_files"), claims.summary_lines(claims.bronze_rows(spark, data_dir)))
    return whole_log(spark, lake)
