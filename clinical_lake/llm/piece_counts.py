"""Token counts of documents for a subword model, without their token ids.

A subword model never joins symbols across the start of a word, so a text's
token count is the sum over its pre-tokens (a run of spaces and the word after
it). Each distinct pre-token is counted once and kept; a document is then the
join of its pre-token frequencies with those counts, summed. The join happens
beside the text: pre-token tables of the whole corpus hold more bytes than the
texts, while no token needs to leave the task that reads its document.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import cache
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clinical_lake.llm.runtime import table, text_column, tokenizer_file

SPACE = "▁"  # how the model writes a space
RUNS = re.compile(" +[^ ]*")
PLAIN = re.compile("^ |  | $")
KEPT_PRE_TOKENS = 1_000_000
KEPT_LENGTH = 64  # longer ones, such as whole texts of scripts without spaces, are forgotten at once


class PieceCounter:
    """Counts pieces; keeps the counts of up to ``KEPT_PRE_TOKENS`` pre-tokens."""

    def __init__(self, model_path: str):
        self.model = SentencePieceProcessor(model_file=model_path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError(f"{model_path} has pieces that run across words; its counts don't add up over words")
        self.counts: dict[str, int] = {}

    def pre_tokens(self, text: str) -> list[str]:
        """Runs of spaces with their word, each without its first space, which
        the model itself puts before any text."""
        text = text.replace(SPACE, " ")
        if not PLAIN.search(text):
            return text.split(" ")
        return [run[1:] for run in RUNS.findall(" " + text)]

    def count(self, text: str) -> int:
        if not text:
            return 0
        frequency = Counter(self.pre_tokens(text))
        if len(self.counts) > KEPT_PRE_TOKENS:
            self.counts.clear()
        if new := [word for word in frequency if word not in self.counts]:
            self.counts.update(zip(new, map(len, self.model.encode(new, num_threads=1))))
            self.counts[""] = 1  # a single space at the end of a text
        total = sum(map(mul, map(self.counts.__getitem__, frequency), frequency.values()))
        for word in new:
            if len(word) > KEPT_LENGTH:
                del self.counts[word]
        return total


@cache
def counter(model_path: str) -> PieceCounter:
    return PieceCounter(model_path)


def count_tokens(
    documents: DataFrame, model_path: str, limit: int, id_column: str = "doc_id", text_column_name: str = "text"
) -> DataFrame:
    """Per document its size in bytes, its number of tokens and whether that is
    over ``limit``. Whole texts count; NULL is an empty text with no tokens.
    Repeated rows are each counted; other columns are ignored. ``model_path``
    must be readable on every executor."""

    def counts(texts: list[bytes]) -> pa.Array:
        pieces = counter(model_path)
        return pa.array([pieces.count(t.decode()) for t in texts], pa.int64())

    counted = documents.select(
        F.col(id_column),
        F.coalesce(F.octet_length(text_column_name), F.lit(0)).cast("long").alias("n_bytes"),
        text_column(counts, "long")(text_column_name).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, marking those over a context of 4096."""
    return count_tokens(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), limit=4096)
