"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinical_lake.session import ensure_checkpoint_dir


def lowest_neighbours(links: DataFrame) -> DataFrame:
    """Every row of ``links`` (``a``, ``b``) with ``low``, the smallest ``b`` of
    its ``a``.

    The minimum is aggregated before it is shuffled, then saved: the join reads
    two plain shuffles, whose large partitions Spark can split, so that a node
    with very many neighbours is not one task's work.
    """
    low = links.groupBy("a").agg(F.min("b").alias("low")).checkpoint()
    return links.join(low, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every
    node of ``edges`` (columns ``a`` and ``b``; the direction has no meaning).
    A node linked only to itself is left out.

    Alternates two steps until no edge changes: each node links its larger
    neighbours, then itself and its smaller ones, to the smallest node it sees.
    The graph turns into stars in about log(size) passes even when it is a long
    chain.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        both = lowest_neighbours(links.union(links.select("b", "a")))
        large = both.where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct().checkpoint()
        small = lowest_neighbours(large).select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = small.where("a <> b").distinct().checkpoint()
    roots = links.select(F.col("b").alias("a"), "b").distinct()
    return links.union(roots).toDF("node", "root")


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first())
