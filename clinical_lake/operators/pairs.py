"""Which items occur together, and how much more often than by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinical_lake.session import ensure_checkpoint_dir


def occurring_together(rows: DataFrame, owner: str, item: str) -> DataFrame:
    """Pairs of different items that at least one owner has: ``a`` before ``b``
    in code-point order, ``owners`` with both, ``owners_a`` and ``owners_b``
    with each, and ``lift``, the owners with both over those to expect if the
    two items had nothing to do with each other. Rows where either column is
    NULL or empty are left out; repeated rows change nothing.

    Owners with the same items are counted before any pair is formed, so the
    work grows with the different sets of items, not with the owners.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.where((F.col(owner) != "") & (F.col(item) != "")).select(F.col(owner).alias("owner"), F.col(item).alias("item"))
    sets = rows.groupBy("owner").agg(F.array_sort(F.collect_set("item")).alias("items"))
    sets = sets.groupBy("items").agg(F.count("*").alias("owners")).checkpoint()
    everyone = sets.agg(F.sum("owners")).first()[0] or 0
    each = sets.select(F.explode("items").alias("item"), "owners").groupBy("item").agg(F.sum("owners").alias("owners")).checkpoint()
    firsts = sets.select("owners", "items", F.posexplode("items").alias("at", "a"))
    both = firsts.select("a", F.explode(F.expr("slice(items, at + 2, size(items))")).alias("b"), "owners")
    both = both.groupBy("a", "b").agg(F.sum("owners").alias("owners"))
    both = both.join(each.toDF("a", "owners_a"), "a").join(each.toDF("b", "owners_b"), "b")
    lift = F.col("owners") * F.lit(float(everyone)) / (F.col("owners_a").cast("double") * F.col("owners_b"))
    return both.select("a", "b", "owners", "owners_a", "owners_b", lift.alias("lift"))
