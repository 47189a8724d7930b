"""Packing documents into training sequences of a fixed number of tokens.

Each document becomes one piece, or several where it is longer than a sequence.
A piece's size is a vector: its tokens, one document, and its attention cost
(tokens squared). The best-fit plan needs only how many pieces there are of
each length: it fills one sequence at a time, always with the length that fits
its residual capacities best, and repeats that filling as often as the pieces
allow. So the plan is small however many documents there are, and Spark deals
the pieces out by their rank within their length.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clinical_lake.llm.runtime import saved, table, text_column, tokenizer_file

KEPT_WORDS = 1_000_000
KEPT_LENGTH = 64  # bytes; longer words, such as whole texts of scripts without spaces, are forgotten at once
# Words of Latin letters, maybe with punctuation, as most texts hold them: the
# tokenizer's normalizer only lower-cases these, and splits off the punctuation.
LATIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;=>?@\[-`{-~]*)")


class WordTokens:
    """Token ids of texts. The tokenizer drops white space and joins nothing
    across it, so each distinct word is encoded once and kept."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.kept: dict[bytes, bytes] = {}
        # How the tokenizer's byte-level step writes bytes as characters.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.letters = str.maketrans({**{b: chr(b) for b in shown}, **{b: chr(256 + i) for i, b in enumerate(hidden)}})

    def encode(self, text: bytes) -> bytes:
        """Ids of a whole text as native unsigned 32-bit integers."""
        words, kept = text.split(), self.kept
        if len(kept) > KEPT_WORDS:
            kept.clear()
        new = {w for w in words if w not in kept}
        for word in new:
            kept[word] = self._word(word.decode())
        ids = b"".join(map(kept.__getitem__, words))
        for word in new:
            if len(word) > KEPT_LENGTH:
                del kept[word]
        return ids

    def _word(self, word: str) -> bytes:
        plain = LATIN.fullmatch(word)
        if not plain:
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        ids = [t.id for part in plain.groups() if part for t in self.tokenizer.model.tokenize(part.lower().encode().decode("latin-1").translate(self.letters))]
        return array("I", ids).tobytes()


@cache
def word_tokens(path: str) -> WordTokens:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    return WordTokens(path)


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold. The weights say how much each residual
    capacity counts when pieces are chosen; ``by`` is ``norm`` (the least
    weighted norm of what is left) or ``dot`` (the largest weighted dot product
    of a piece with what is left). Each defaults to what tokens alone allow."""

    tokens: int
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    by: str = "norm"


def plan_sequences(counts: dict[int, int], capacity: Capacity) -> list[tuple[int, list[int]]]:
    """Fillings, as (number of sequences, lengths of their pieces), that hold
    ``counts`` pieces of each length."""
    full = np.array([capacity.tokens, capacity.documents or capacity.tokens, capacity.attention or capacity.tokens**2], float)
    lengths = np.array(sorted(counts, reverse=True), np.int64)
    left = np.array([counts[n] for n in lengths.tolist()], np.int64)
    size = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1) / full
    if len(size) and size.max() > 1:
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    weights, plan = np.array(capacity.weights), []
    while left.any():
        room, used = np.ones(3), np.zeros_like(left)
        at = int(np.flatnonzero(left)[0])  # the largest piece left opens a sequence
        while at >= 0:
            used[at] += 1
            room = room - size[at]
            fits = (used < left) & (size <= room + 1e-12).all(axis=1)
            score = size @ (weights * room) if capacity.by == "dot" else -(weights * (room - size) ** 2).sum(axis=1)
            at = int(np.where(fits, score, -np.inf).argmax()) if fits.any() else -1
        times = int((left[used > 0] // used[used > 0]).min())
        left -= times * used
        plan.append((times, np.repeat(lengths, used).tolist()))
    return plan


class Places:
    """Sequence and offset of a piece by its length and rank in that length."""

    def __init__(self, plan: list[tuple[int, list[int]]]):
        runs, taken, sequence = [], {}, 0
        for times, pieces in plan:
            offset = 0
            for length in pieces:
                first = taken.get(length, 0)
                runs.append((length, first, sequence, offset))
                taken[length] = first + times
                offset += length
            sequence += times
        self.runs = np.array(sorted(runs), np.int64).reshape(-1, 4)
        self.key = (self.runs[:, 0] << 40) + self.runs[:, 1]

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        run = self.runs[np.searchsorted(self.key, (length << 40) + rank, side="right") - 1]
        return run[:, 2] + rank - run[:, 1], run[:, 3]


def tokenized_pieces(
    documents: DataFrame, tokenizer_path: str, length: int, end_id: int, id_column: str = "doc_id", text_column_name: str = "text", ids: bool = False
) -> DataFrame:
    """Every document's ids and ``end_id``, cut only where longer than
    ``length``: one row per piece with its number, its ``start`` and ``length``
    in tokens, the CRC-32 of its ids and, if asked for, the ``ids``. NULL is an
    empty text, which leaves a piece of ``end_id`` alone."""
    end = array("I", [end_id]).tobytes()
    kind = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), *[("ids", pa.binary())] * ids])

    def cut(texts: list[bytes]) -> pa.Array:
        words, rows = word_tokens(tokenizer_path), []
        for text in texts:
            data = words.encode(text) + end
            pieces = [data[at : at + 4 * length] for at in range(0, len(data), 4 * length)]
            rows.append([
                {"piece": i, "start": i * length, "length": len(p) // 4, "ids_crc32": zlib.crc32(p)} | ({"ids": p} if ids else {})
                for i, p in enumerate(pieces)
            ])
        return pa.array(rows, pa.list_(kind))

    returns = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint" + ",ids:binary" * ids + ">>"
    return documents.select(F.col(id_column), text_column(cut, returns)(text_column_name).alias("_pieces")).select(id_column, F.inline("_pieces"))


def pack(pieces: DataFrame, capacity: Capacity, id_column: str = "doc_id") -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each. No sequence
    exceeds a capacity, and offsets leave no gap. Pieces of one length are
    ranked in many small groups, so that a very common length isn't one task's
    work; equal rows are placed in any order."""
    pieces = saved(pieces)
    groups = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = pieces.withColumn("_group", F.pmod(F.xxhash64(id_column, "piece", "start"), F.lit(groups)))
    sizes = saved(keyed.groupBy("length", "_group").agg(F.count("*").alias("rows")))
    counts = {r["length"]: r["rows"] for r in sizes.groupBy("length").agg(F.sum("rows").alias("rows")).collect()}
    places = Places(plan_sequences(counts, capacity))

    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        found = places.find(length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays(list(map(pa.array, found)), ["sequence_id", "offset"])

    place.__annotations__ = {"length": pa.Array, "rank": pa.Array, "return": pa.Array}
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("length", "_group", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("length", "_group").orderBy(id_column, "piece", "ids_crc32")
    ranked = keyed.withColumn("_rank", F.row_number().over(within)).join(first, ["length", "_group"])
    placed = ranked.withColumn("_place", F.arrow_udf(place, "sequence_id bigint, offset bigint")("length", F.col("_first") + F.col("_rank") - 1))
    return placed.select(*pieces.columns, "_place.*")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack_documents(table(spark, data_dir, "documents"))


def pack_documents(documents: DataFrame, length: int = 2048) -> DataFrame:
    """Tokenize ``documents``, end each with id 0, and pack them."""
    return pack(tokenized_pieces(documents, tokenizer_file("word_bpe_49k.json"), length, end_id=0), Capacity(length))
