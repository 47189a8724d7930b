"""Byte-level byte-pair encoding and decoding in linear time.

A tokenizer's merges give every byte string exactly one token sequence, and a
sequence is the right one if and only if each two adjacent tokens are: merging
their joined bytes must give the same two tokens back. The encoder therefore
takes the longest token at each position, as an Aho-Corasick automaton over
the text (bytes as Latin-1 characters) finds it, and steps back to a shorter
one where it doesn't fit its neighbour. Whether two tokens fit is remembered.
"""

from __future__ import annotations

import base64
import re
from array import array
from functools import cache
from hashlib import sha256

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinical_lake.llm.runtime import table, text_column, tokenizer_file

# How texts are split before encoding; no token spans two of these matches.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Python counts four control characters as white space that the tokenizers don't.
MATCHES = regex.compile(SPLIT.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
# A match never runs into a space that a word follows.
WORD_STARTS = re.compile(r"(?= \S)")
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
KEPT_WORDS = 1_000_000
KEPT_LENGTH = 64  # longer ones, such as whole texts of scripts without spaces, are forgotten at once


class BytePairCoder:
    """Encodes and decodes bytes by a table of ranked tokens."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.ids = {token: i for i, token in enumerate(tokens)}
        self.trie = ahocorasick.Automaton()
        for i, token in enumerate(tokens):
            # Backwards, so that a match ends where the token starts.
            self.trie.add_word(token[::-1].decode("latin-1"), i)
        self.trie.make_automaton()
        self.shorter = [next((self.ids[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.ids), -1) for t in tokens]
        self.merged: dict[tuple[int, int], int] = {}
        self.halves: list[tuple[int, int]] = []
        self.fitting: dict[tuple[int, int], bool] = {}
        for i in range(len(tokens)):
            self.halves.append(self._last_merge(i))
        self.fitting.clear()  # answers from a table that wasn't complete
        self.words: dict[str, bytes] = {}
        self.others: dict[str, bytes] = {}

    @classmethod
    def from_file(cls, path: str) -> BytePairCoder:
        """Lines of a base64 token and its rank, in the order of the ranks."""
        with open(path, "rb") as lines:
            ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
        if [rank for rank, _ in ranked] != list(range(len(ranked))):
            raise ValueError(f"{path} leaves out ranks")
        return cls([token for _, token in ranked])

    def _last_merge(self, i: int) -> tuple[int, int]:
        """The two tokens whose merge makes token ``i``; twice itself for a byte."""
        token, left = self.tokens[i], self.shorter[i]
        while left >= 0:
            right = self.ids.get(token[len(self.tokens[left]) :], len(self.tokens))
            if left < i and right < i and self._fits(left, right):
                self.merged[left, right] = i
                return left, right
            left = self.shorter[left]
        return i, i

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both gives these two tokens again: undo
        merges from the youngest on; at no time may the tokens that meet have
        had an older merge of their own."""
        before = len(self.tokens) + 1
        while True:
            if self.merged.get((left, right), before) < before:
                return False
            if left > right:
                before, left = left, self.halves[left][1]
                if left != before:
                    continue
                before, right, was = right + 1, self.halves[right][0], right
                if right == was:
                    return True
            else:
                before, right, was = right + 1, self.halves[right][0], right
                if right != was:
                    continue
                before, left, was = left, self.halves[left][1], left
                if left == was:
                    return True

    def fits(self, left: int, right: int) -> bool:
        known = self.fitting.get((left, right))
        if known is None:
            if len(self.fitting) > KEPT_WORDS:
                self.fitting.clear()
            known = self.fitting[left, right] = self._fits(left, right)
        return known

    def encode_bytes(self, data: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        if data in self.ids:
            return [self.ids[data]]
        size = len(data)
        longest = [-1] * size
        for end, i in self.trie.iter(data[::-1].decode("latin-1")):
            if longest[size - 1 - end] < 0:  # the first at a position is the longest
                longest[size - 1 - end] = i
        ids: list[int] = []
        at, token, open_ends = 0, longest[0], bytearray(b"\1") * (size + 1)
        while at < size:
            end = at + len(self.tokens[token])
            if open_ends[end] and (not ids or self.fits(ids[-1], token)):
                ids.append(token)
                at, token = end, longest[end] if end < size else -1
            elif self.shorter[token] >= 0:
                token = self.shorter[token]
            else:  # no token leads on from here: never come back, and shorten the one before
                open_ends[at] = 0
                token = ids.pop()
                at -= len(self.tokens[token])
        return ids

    def _encoded(self, text: str) -> bytes:
        ids = array("I")
        for match in MATCHES.findall(text):
            ids.extend(self.encode_bytes(match.encode()))
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as native unsigned 32-bit integers. Words recur,
        so each distinct one is encoded once and kept."""
        if len(self.words) + len(self.others) > KEPT_WORDS:
            self.words.clear()
            self.others.clear()
        if LOOSE_SPACE.search(text):
            parts = WORD_STARTS.split(text)
            return b"".join([self._kept(self.words, p[1:], " ") if WORD_STARTS.match(p) else self._kept(self.others, p, "") for p in parts])
        first, *words = text.split(" ")
        known = self.words
        new = {w for w in words if w not in known}
        for word in new:
            known[word] = self._encoded(" " + word)
        ids = self._kept(self.others, first, "") + b"".join(map(known.__getitem__, words))
        for word in new:
            if len(word) > KEPT_LENGTH:
                del known[word]
        return ids

    def _kept(self, known: dict[str, bytes], text: str, before: str) -> bytes:
        ids = known.get(text)
        if ids is None:
            ids = self._encoded(before + text)
            if len(text) <= KEPT_LENGTH:
                known[text] = ids
        return ids

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@cache
def coder(path: str) -> BytePairCoder:
    return BytePairCoder.from_file(path)


def encode_documents(documents: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column_name: str = "text") -> DataFrame:
    """Per document its token ``ids`` (little-endian unsigned 32-bit integers)
    and the bytes they decode to. NULL is an empty text; repeated rows are each
    encoded; other columns are ignored. ``ranks_path`` must be readable on
    every executor."""
    return _coded(documents, ranks_path, id_column, text_column_name, "ids binary, decoded binary", lambda ids, decoded: (ids, decoded))


def digest_documents(documents: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column_name: str = "text") -> DataFrame:
    """As ``encode_documents``, but returns ``n_tokens`` and the SHA-256 of the
    ids and of the decoded bytes, made where the document is encoded."""
    kind = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return _coded(
        documents, ranks_path, id_column, text_column_name, kind,
        lambda ids, decoded: (len(ids) // 4, sha256(ids).hexdigest(), sha256(decoded).hexdigest()),
    )


def _coded(documents: DataFrame, path: str, id_column: str, text_name: str, kind: str, result) -> DataFrame:
    names, types = zip(*(field.split() for field in kind.split(", ")))
    arrow = pa.struct(list(zip(names, [{"binary": pa.binary(), "bigint": pa.int64(), "string": pa.string()}[t] for t in types])))

    def code(texts: list[bytes]) -> pa.Array:
        pairs = coder(path)
        rows = []
        for text in texts:
            ids = pairs.encode(text.decode())
            rows.append(dict(zip(names, result(ids, pairs.decode(ids)))))
        return pa.array(rows, arrow)

    return documents.select(F.col(id_column), text_column(code, f"struct<{kind.replace(' ', ':').replace(',:', ',')}>")(text_name).alias("_coded")).select(
        id_column, "_coded.*"
    )


def document_byte_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids, and digest both."""
    return digest_documents(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
