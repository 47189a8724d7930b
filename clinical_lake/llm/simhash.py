"""Near-duplicate documents by SimHash fingerprints.

Two documents are linked when their 64-bit fingerprints differ in at most a
few bits. By the generalised pigeonhole principle, if the bits are split into
m partitions whose thresholds sum to (distance - m + 1), any such pair lies
within the threshold of at least one partition; a threshold of -1 leaves a
partition out. Bits that vary together share a partition, and a dynamic
program gives each partition its threshold by the candidates it would bring.
The search then probes the partitions' values and verifies the full distance.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinical_lake.llm.runtime import saved, table, text_column
from clinical_lake.operators.components import connected_components

LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """Bit i is set when over half of the shingles' hashes have it set."""
    words = text.translate(LOWER_ASCII).split()  # at ASCII white space
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    count = max(1, len(words) - shingle + 1)
    starts = [0, *(ends[: count - 1] + 1).tolist()]
    stops = ends[-count:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, count, SHINGLES_AT_ONCE):
        spans = zip(starts[at : at + SHINGLES_AT_ONCE], stops[at : at + SHINGLES_AT_ONCE])
        hashes = np.array([digest(line[a:b], 42) for a, b in spans], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


@dataclass(frozen=True)
class Partition:
    """Some bits of the fingerprint, and how many of them may differ."""

    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        return _signed(sum(1 << b for b in self.bits))

    def flips(self) -> list[int]:
        """All changes of up to ``threshold`` bits."""
        return [_signed(sum(1 << b for b in some)) for n in range(self.threshold + 1) for some in combinations(self.bits, n)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def group_bits(sample: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """The 64 bits in ``parts`` groups of about equal size, correlated ones
    together, so that the other groups tell fingerprints apart better."""
    bits = ((sample[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).astype(np.float64)
    bits -= bits.mean(axis=0)
    norm = np.sqrt((bits**2).sum(axis=0))
    related = np.abs(bits.T @ bits) / np.maximum(np.outer(norm, norm), 1e-12)
    free, groups = list(range(64)), []
    for left in range(parts, 0, -1):
        group = [free.pop(0)]
        while len(group) < (len(free) + len(group)) / left:
            group.append(free.pop(int(np.argmax(related[np.ix_(group, free)].sum(axis=0)))))
        groups.append(tuple(sorted(group)))
    return groups


def _agreeing_pairs(values: np.ndarray) -> int:
    count = np.unique(values, return_counts=True)[1].astype(np.int64)
    return int((count * (count - 1) // 2).sum())


def plan_partitions(sample: np.ndarray, total: int, distance: int) -> list[Partition]:
    """Partitions and thresholds with the least estimated work for ``total``
    distinct fingerprints: rows to probe with, and candidates to verify as the
    sample shows them. Only the plan's cost depends on the sample; every plan
    finds all pairs."""
    scale, best = (total / max(len(sample), 1)) ** 2, (float("inf"), [])
    for parts in range(1, distance + 3):
        groups = group_bits(sample, parts)
        costs = []  # of thresholds -1, 0, 1, ... for each group
        for bits in groups:
            values = sample & np.uint64(sum(1 << b for b in bits))
            same = _agreeing_pairs(values)
            one_off = sum(_agreeing_pairs(values & ~np.uint64(1 << b)) - same for b in bits) if distance else 0
            cost = [0.0]
            for threshold in range(distance + 1):
                probes = sum(comb(len(bits), n) for n in range(threshold + 1))
                seen = same + one_off * (probes - 1) / len(bits)
                chance = total**2 / 2 * probes / 2.0 ** len(bits)  # even a sample without such pairs leaves this many
                cost.append(total * (1 + probes) + max(seen * scale, chance))
            costs.append(cost)
        # least[u]: thresholds of the groups so far, of which (threshold + 1) sums to u.
        least: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
        for cost in costs:
            options = [(u + t, c + cost[t], (*chosen, t - 1)) for u, (c, chosen) in least.items() for t in range(distance + 2 - u)]
            least = {u: min((c, chosen) for v, c, chosen in options if v == u) for u in {o[0] for o in options}}
        cost, thresholds = least[distance + 1]
        if cost < best[0]:
            best = (cost, [Partition(b, t) for b, t in zip(groups, thresholds) if t >= 0])
    return best[1]


def near_pairs(prints: DataFrame, distance: int, sample_rows: int = 20_000) -> DataFrame:
    """Pairs (``a``, ``b``) of distinct fingerprints (column ``print``) that
    differ in at most ``distance`` bits; a pair may come more than once."""
    total = prints.count()
    drawn = prints.select("print").orderBy(F.xxhash64("print"), "print").limit(sample_rows).toPandas()["print"]
    plan = plan_partitions(np.append(drawn.to_numpy(np.int64), 0).view(np.uint64), total, distance)

    def keys(at: int, part: Partition, flips: list[int]) -> Column:
        value = F.col("print").bitwiseAND(F.lit(part.mask))
        return F.transform(
            F.array(*map(F.lit, flips)), lambda flip: F.struct(F.lit(at).alias("part"), value.bitwiseXOR(flip).alias("value"))
        )

    def posted(probe: bool) -> DataFrame:
        found = [keys(at, part, part.flips() if probe else [0]) for at, part in enumerate(plan)]
        return prints.select("print", F.inline(F.concat(*found)))

    a, b = posted(True).alias("x"), posted(False).alias("y")
    near = F.bit_count(F.col("x.print").bitwiseXOR(F.col("y.print"))) <= distance
    same = (F.col("x.part") == F.col("y.part")) & (F.col("x.value") == F.col("y.value"))
    return a.join(b, same & (F.col("x.print") < F.col("y.print")) & near).select(F.col("x.print").alias("a"), F.col("y.print").alias("b"))


def near_duplicates(
    documents: DataFrame, shingle: int, distance: int, id_column: str = "doc_id", text_column_name: str = "text"
) -> DataFrame:
    """Every document with its ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that links of at most ``distance``
    differing bits lead to, its own included.

    Fingerprints come from ``shingle``-word shingles of the whole text, A-Z
    lower-cased, repeats counted; a shorter text is one shingle, and one
    without words (NULL too) has fingerprint zero, which links like any other.
    Equal fingerprints are one node of the graph, so a large group of copies
    costs no pairs. Repeated rows are each returned. A row without an id takes
    its component's smallest id, or NULL where no row of it has one."""

    def prints(texts: list[bytes]) -> pa.Array:
        return pa.array([fingerprint(t, shingle) for t in texts], pa.int64())

    rows = saved(documents.select(F.col(id_column).alias("id"), text_column(prints, "long")(text_column_name).alias("print")))
    nodes = saved(rows.groupBy("print").agg(F.min("id").alias("id")))
    roots = connected_components(near_pairs(nodes, distance)).withColumnRenamed("node", "print")
    lowest = nodes.join(roots, "print").groupBy("root").agg(F.min("id").alias("lowest"))
    linked = roots.join(lowest, "root").select("print", "lowest")
    # Saved, so that the join below reads two plain shuffles, whose large partitions
    # Spark can split: one fingerprint may hold a third of all rows.
    component = saved(nodes.join(linked, "print", "left").select("print", F.coalesce("lowest", "id").alias("component_id")))
    return rows.join(component, "print", "left").select(
        F.col("id").alias(id_column), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(documents: DataFrame, shingle: int, distance: int) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, the one of
    the smallest ``doc_id``; rows without one come last. A row is known by its
    ``doc_id`` and text, so different texts that share a ``doc_id`` are judged
    apart, and of repeated rows one stays."""
    text = [F.xxhash64("text"), F.xxhash64("text", F.lit("again"))]
    named = documents.withColumn("_row", F.struct(F.col("doc_id").isNull(), F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("name"), *text))
    ordered = F.struct(F.col("doc_id").isNull(), "doc_id", "_row").alias("_place")
    found = saved(near_duplicates(named.select(ordered, "text"), shingle, distance, "_place"))
    stays = F.col("_place") == F.col("component_id")
    kept = named.join(found.where(~stays).select("_place._row").distinct(), "_row", "left_anti")
    repeated = saved(found.where(stays).groupBy("_place._row").count().where("count > 1").select("_row"))
    if not repeated.isEmpty():
        kept = kept.join(repeated, "_row", "left_anti").unionByName(kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]))
    return kept.select(documents.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, two bits."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle=3, distance=2)
