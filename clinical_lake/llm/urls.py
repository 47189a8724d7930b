"""URL rules: which pages may be used, judged by host and path.

All glob patterns run at once as one bit-parallel automaton (Shift-And): every
pattern owns a run of bits, a set bit says how far the pattern has matched, and
each byte of a URL advances all patterns by one shift and two masks over a few
64-bit words. The masks step over a whole Arrow batch of URLs together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinical_lake.llm.runtime import table
from clinical_lake.session import ship_package

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``host`` and its subdomains, with paths that start with ``path``; both
    may hold ``*``, which in a host stops at the first ``/``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


PAGE_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


class GlobAutomaton:
    """All rules over ``.host/path`` strings; ``best`` gives the winning rule."""

    def __init__(self, rules: tuple[UrlRule, ...]):
        # The longest rule wins; of equally long ones a blocking one, then the first by text.
        order = sorted(range(len(rules)), key=lambda i: (-len(rules[i].text), rules[i].verdict != "block", rules[i].text))
        self.order = np.array(order, np.int64)
        steps: list[int | None] = []  # the byte each bit waits for; None for a pattern's first bit
        start, accept, host_loops, loops = [], [], [], []
        for i in order:
            start.append(len(steps))
            steps.append(None)
            host_loops.append(len(steps) - 1)  # any subdomain
            for part, kept in ((f".{rules[i].host}", host_loops), (f"{rules[i].path}*", loops)):
                for byte in part.encode():
                    if byte == ord("*"):
                        kept.append(len(steps) - 1)
                    else:
                        steps.append(byte)
            accept.append(len(steps) - 1)
        words = max(1, -(-len(steps) // 64))
        self.start, self.advance = self._mask(start, words), np.zeros((256, words), np.uint64)
        for bit, byte in enumerate(steps):
            if byte is not None:
                self.advance[byte] |= self._mask([bit], words)
        self.stay = np.tile(self._mask(host_loops + loops, words), (256, 1))
        self.stay[ord("/")] = self._mask(loops, words)
        self.accept = np.array([(bit // 64, bit % 64) for bit in accept], np.int64).reshape(-1, 2)

    @staticmethod
    def _mask(bits: list[int], words: int) -> np.ndarray:
        mask = np.zeros(words, np.uint64)
        for bit in bits:
            mask[bit // 64] |= np.uint64(1) << np.uint64(bit % 64)
        return mask

    def best(self, urls: list[bytes]) -> np.ndarray:
        """Index of the winning rule of each URL, -1 where none fits."""
        found = np.full(len(urls), -1, np.int64)
        if not urls or not len(self.order):
            return found
        lengths = np.fromiter(map(len, urls), np.int64, len(urls))
        longest_first = np.argsort(-lengths, kind="stable")
        text = np.frombuffer(b"".join(urls), np.uint8)
        at = (np.cumsum(lengths) - lengths)[longest_first]
        still = np.searchsorted(-lengths[longest_first], -np.arange(lengths.max() + 1), side="left")
        state = np.tile(self.start, (len(urls), 1))
        for i in range(int(lengths.max())):
            n = still[i]  # URLs with more than i bytes come first
            byte, live = text[at[:n] + i], state[:n]
            moved = live << np.uint64(1)
            moved[:, 1:] |= live[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.advance[byte]) | (live & self.stay[byte])
        hit = (state[:, self.accept[:, 0]] >> self.accept[:, 1].astype(np.uint64)) & np.uint64(1)
        fits = hit.any(axis=1)
        found[longest_first[fits]] = self.order[hit[fits].argmax(axis=1)]
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.coalesce(F.when(at > 0, F.substr(url, at + 3)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(
    pages: DataFrame, rules: tuple[UrlRule, ...], id_column: str = "page_id", url_column: str = "url", default: str = "allow"
) -> DataFrame:
    """One row per page: its id, ``host``, ``path``, the ``rule`` that decides
    (NULL where none fits) and the ``verdict`` (``default`` where none fits).

    A rule fits its host and all subdomains when the path starts with the
    rule's path; the longest fitting rule decides. NULL URLs and URLs without
    ``://`` have empty host and path, which no rule fits. Repeated rows are
    judged alike; other columns are ignored."""
    ship_package(pages.sparkSession)
    automaton = GlobAutomaton(rules)

    def winner(urls: pa.Array) -> pa.Array:
        return pa.array(automaton.best(urls.cast(pa.binary()).to_pylist()))

    winner.__annotations__ = {"urls": pa.Array, "return": pa.Array}
    host, path = host_and_path(F.col(url_column))
    names = F.array(*[F.lit(r.text) for r in rules]) if rules else F.lit(None).cast("array<string>")
    verdicts = F.array(*[F.lit(r.verdict) for r in rules]) if rules else F.lit(None).cast("array<string>")
    parts = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    won = parts.withColumn("at", F.arrow_udf(winner, "long")(F.concat(F.lit("."), "host", "path")))
    return won.select(
        id_column, "host", "path",
        F.when(F.col("at") >= 0, F.get(names, F.col("at").cast("int"))).alias("rule"),
        F.when(F.col("at") >= 0, F.get(verdicts, F.col("at").cast("int"))).otherwise(default).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every crawled page's URL by the page rules."""
    return judge_urls(table(spark, data_dir, "pages"), PAGE_RULES)
