"""Document fingerprints by SimHash, and a search for all near ones.

A text's terms are its pairs of neighbouring words. Each distinct term has a
256-bit hash and votes for or against every bit of the fingerprint with a
weight that grows with the logarithm of its count. The share of bits on which
two fingerprints agree then tells how much weight their texts have in common.

The search cuts fingerprints into blocks. Two that differ in at most ``radius``
of them agree in all others, so tables keyed by every choice of that many
blocks hold each near pair under one key at least.
"""

from __future__ import annotations

from itertools import combinations
from math import pi

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinical_lake.llm.runtime import text_column

BITS = 256
LONG_WORD = 32  # longer ones, as in scripts without spaces, count as overlapping pieces
PIECE = 4
TERMS_AT_ONCE = 1 << 14
WEIGHT_UNIT = 8  # weights are whole numbers, so that their sums don't depend on the order


def _mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value with its bits scattered (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def fingerprint(text: str) -> np.ndarray:
    """The text's fingerprint as four 64-bit words; all zero without any word."""
    words = text.lower().split()
    if any(len(w) > LONG_WORD for w in words):
        words = [w[i : i + PIECE] for w in words for i in (range(len(w) - PIECE + 1) if len(w) > LONG_WORD else (0,))]
    if not words:
        return np.zeros(BITS // 64, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    pairs = _mixed(hashes[:-1]) + hashes[1:] if len(words) > 1 else hashes
    terms, counts = np.unique(pairs, return_counts=True)
    weights = np.rint(WEIGHT_UNIT * (1 + np.log(counts))).astype(np.float32)
    steps = np.arange(1, BITS // 64 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(terms), TERMS_AT_ONCE):
        bits = np.unpackbits(_mixed(terms[at : at + TERMS_AT_ONCE, None] + steps).view(np.uint8), axis=1, bitorder="little")
        votes += (weights[at : at + TERMS_AT_ONCE] @ bits.astype(np.float32)).astype(np.int64)
    return np.packbits(2 * votes > int(weights.sum(dtype=np.float64)), bitorder="little").view(np.uint64)


def fingerprint_of(text: Column) -> Column:
    """The fingerprint of a text column as 64 hex digits, equal for equal texts;
    NULL counts as the empty text, whose fingerprint is zero."""

    def prints(texts: list[bytes]) -> pa.Array:
        return pa.array([fingerprint(t.decode("utf-8", "replace")).tobytes().hex() for t in texts], pa.string())

    return text_column(prints, "string")(text)


def differing_bits(a: Column, b: Column) -> Column:
    """On how many bits two fingerprints differ."""

    def half_word(digits: Column, at: int) -> Column:
        return F.conv(F.substring(digits, 8 * at + 1, 8), 16, 10).cast("long")

    return sum((F.bit_count(half_word(a, i).bitwiseXOR(half_word(b, i))) for i in range(BITS // 32)), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of two texts' weighted terms, from their fingerprints: 1
    for equal ones, 0 where they agree on no more bits than chance would have it."""
    return F.greatest(F.lit(0.0), F.cos(differing_bits(a, b) * (pi / BITS)))


def within_radius(queries: DataFrame, prints: DataFrame, radius: int, agreeing: int = 1) -> DataFrame:
    """Pairs (``query``, ``found``) of the distinct fingerprints (column
    ``fingerprint``) of both tables that differ in at most ``radius`` bits, a
    fingerprint and itself included.

    Of ``radius + agreeing`` blocks, ``agreeing`` are free of differences; more
    of them make longer keys, with fewer pairs to verify, but more tables."""
    digits, blocks = BITS // 4, radius + agreeing
    cuts = [digits * i // blocks for i in range(blocks + 1)]

    def posted(rows: DataFrame, name: str) -> DataFrame:
        parts = [F.substring("fingerprint", a + 1, b - a) for a, b in zip(cuts, cuts[1:])]
        keys = [F.struct(F.lit(i).alias("table"), F.concat(*some).alias("key")) for i, some in enumerate(combinations(parts, agreeing))]
        return rows.select("fingerprint").distinct().select(F.col("fingerprint").alias(name), F.inline(F.array(*keys)))

    met = posted(queries, "query").join(posted(prints, "found"), ["table", "key"])
    return met.where(differing_bits(F.col("query"), F.col("found")) <= radius).select("query", "found").distinct()


def near_copies(rows: DataFrame, radius: int, asked: Column) -> DataFrame:
    """``rows`` (with a ``fingerprint``) and ``near_copies``: for the rows that
    ``asked`` selects, how many other rows lie within ``radius`` bits; else NULL.
    Equal fingerprints are searched once, however many rows share them."""
    counts = rows.groupBy(F.col("fingerprint").alias("found")).agg(F.count("*").alias("rows"))
    near = within_radius(rows.where(asked), rows, radius).join(counts, "found").groupBy("query").agg((F.sum("rows") - 1).alias("_near"))
    found = rows.withColumn("query", F.when(asked, F.col("fingerprint"))).join(near, "query", "left")
    return found.select(*rows.columns, F.col("_near").alias("near_copies"))
