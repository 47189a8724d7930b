"""Text quality by pairwise preference.

A Bradley-Terry model gives every document a score such that the chance of
preferring one to another depends on the difference of their scores. It is
learned by logistic loss on differences of features within pairs of a good and
a poor document. The score that mistakes the fewest examples then separates
keeping from leaving.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinical_lake.llm.runtime import held_out, saved, table, text_column
from clinical_lake.llm.vectors import matrix

CAPITALS, DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
COMMON_MARKS = b".,;:'\"-()?/"
MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in COMMON_MARKS)
STRETCH = 40  # words; the worst stretch shows junk inside a long good text


def _kept(text: bytes, which: bytes) -> int:
    return len(text) - len(text.translate(None, which))


def features(text: bytes) -> list[float]:
    """What reading shows at a glance: unusual marks, capitals, digits,
    repeated words and lines, word lengths; of the whole text and, where a part
    can spoil a text, how much of it there is at all."""
    words = text.split()
    n, size = max(1, len(words)), max(1, len(text))
    marks, capitals = _kept(text, MARKS), _kept(text, CAPITALS)
    again = sum(map(eq, words, words[1:]))
    lines = [line for line in text.split(b"\n") if line]
    copies = len(lines) - len(set(lines))
    return [
        marks / n, np.log1p(marks), capitals / size, capitals / n, np.log1p(max(0, capitals - n)),
        _kept(text, DIGITS) / size, again / n, np.log1p(again), copies / max(1, len(lines)), np.log1p(copies),
        len(set(words)) / n, np.log1p(n), size / n, np.log1p(text.count(b"|")), np.log1p(text.count(b"!")), len(lines) / n,
        _kept(text, COMMON_MARKS) / n,
    ]


def _standardised(rows: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.clip((rows - mean) / scale, -8, 8)


@dataclass(frozen=True)
class PreferenceModel:
    """``weights`` score standardised features; ``cut`` is the score that
    separates the classes, and ``spread`` turns distances from it into 0 to 1."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    spread: float

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return _standardised(rows, self.mean, self.scale) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip((self.cut - self.raw(rows)) / self.spread, -50, 50)))


@dataclass(frozen=True)
class Examples:
    """Labelled features, each part of which a task can hold, with their
    ``mean`` and ``scale``; ``centre`` is the mean of the poor and the good."""

    rows: DataFrame
    mean: np.ndarray
    scale: np.ndarray
    centre: np.ndarray

    def total(self, count: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum of what ``count`` finds in each part, given standardised features
        and labels."""
        mean, scale = self.mean, self.scale

        def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = [count(_standardised(matrix(b["x"]), mean, scale), b["label"].to_numpy()) for b in batches if b.num_rows]
            if found:
                yield pa.RecordBatch.from_pydict({"found": [np.sum(found, axis=0).astype(float)]})

        return np.sum([r[0] for r in self.rows.mapInArrow(parts, "found array<double>").collect()], axis=0)


def _slopes(z: np.ndarray, good: np.ndarray, weights: np.ndarray, centre: np.ndarray, partners: int = 8) -> np.ndarray:
    """Gradient and curvature of the loss over pairs that hold each example at
    least ``partners`` times, and their number. Where one class is missing, its
    centre stands in."""
    worse, better = (z[good == y] if (good == y).any() else centre[y : y + 1] for y in (0, 1))
    pairs = partners * max(len(worse), len(better))
    apart = better[np.arange(pairs) % len(better)] - worse[np.random.default_rng(0).permutation(pairs) % len(worse)]
    chance = 1 / (1 + np.exp(np.clip(apart @ weights, -50, 50)))  # of preferring the worse one
    curve = (apart * (chance * (1 - chance))[:, None]).T @ apart
    return np.concatenate([apart.T @ chance, curve.ravel(), [pairs]])


def fit(examples: Examples, ridge: float = 1e-3, bins: int = 4096) -> PreferenceModel:
    """Bradley-Terry by Newton's method over pairs of a good and a poor example,
    then the score that tells the two classes apart best. Each step adds up what
    the tasks find in their parts of the examples."""
    centre = _standardised(examples.centre, examples.mean, examples.scale)
    weights = np.zeros(len(examples.mean))
    for _ in range(25):
        found = examples.total(lambda z, good: _slopes(z, good, weights, centre))
        gradient, curve = np.split(found[:-1] / found[-1], [len(weights)])
        step = np.linalg.solve(curve.reshape(len(weights), -1) + ridge * np.eye(len(weights)), gradient - ridge * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    reach = 8 * np.abs(weights).sum() + 1e-9  # no score is beyond it

    def counts(low: float, high: float) -> np.ndarray:
        edges = np.concatenate([[-np.inf], np.linspace(low, high, bins - 1), [np.inf]])
        return examples.total(lambda z, good: np.concatenate([np.histogram((z @ weights)[good == y], edges)[0] for y in (0, 1)])).reshape(2, -1)

    held = np.flatnonzero(counts(-reach, reach).sum(axis=0))
    grid = np.linspace(-reach, reach, bins - 1)
    low, high = grid[max(0, held[0] - 1)], grid[min(bins - 2, held[-1])]
    poor, good = counts(low, high)
    cuts = np.linspace(low, high, bins - 1)
    wrong = np.cumsum(good)[:-1] + poor.sum() - np.cumsum(poor)[:-1]
    cut = float(np.median(cuts[wrong == wrong.min()]))
    middle = np.concatenate([[low], (cuts[1:] + cuts[:-1]) / 2, [high]])
    spread = float(np.average(np.abs(middle - cut), weights=poor + good)) / 3
    return PreferenceModel(examples.mean, examples.scale, weights, cut, max(spread, 1e-9))


def _features(texts: list[bytes]) -> pa.Array:
    return pa.array([features(t) for t in texts], pa.list_(pa.float64()))


def learn(documents: DataFrame, labels: DataFrame) -> PreferenceModel:
    """Fit on all labelled documents; ``labels`` has ``doc_id`` and ``quality``
    (rows without either are left out)."""
    labels = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label"))
    # Features first: should the join shuffle, it moves no texts.
    seen = documents.select("doc_id", text_column(_features, "array<double>")("text").alias("x"))
    rows, width = saved(seen.join(labels, "doc_id")), len(features(b""))
    columns = [F.col("x")[i] for i in range(width)]
    means = [F.avg(x) for x in columns]
    found = {r["label"]: r for r in rows.groupBy("label").agg(F.count("*"), *means).collect()}
    if len(found) < 2:  # nothing to prefer: all are alike
        return PreferenceModel(np.zeros(width), np.ones(width), np.zeros(width), 1.0 if 0 in found else -1.0, 1.0)
    overall = np.array(rows.agg(*means, *[F.stddev_pop(x) for x in columns]).first(), float)
    # Parts of some thousand examples in an order that tells nothing of them.
    parts = min(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-sum(r[1] for r in found.values()) // 10_000))
    mixed = rows.repartition(parts, "doc_id").sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "label", "x").select("label", "x")
    centre = np.array([found[y][2:] for y in (0, 1)], float)
    return fit(Examples(saved(mixed), overall[:width], np.maximum(overall[width:], 1e-9), centre))


def quality(model: PreferenceModel) -> Column:
    """Score of ``text`` from 0 to 1; NULL scores as an empty text."""

    def scores(texts: list[bytes]) -> pa.Array:
        return pa.array(model.score(np.array([features(t) for t in texts])) if texts else [], pa.float64())

    return text_column(scores, "double")("text")


def score_quality(documents: DataFrame, model: PreferenceModel, threshold: float = 0.5) -> DataFrame:
    """Every document with ``score`` and ``predicted`` (1 from ``threshold``
    on); its own columns of these names make way."""
    own = [c for c in documents.columns if c not in ("score", "predicted")]
    scored = documents.select(*own, quality(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; a third of the ids is kept back from training."""
    documents, held = table(spark, data_dir, "documents"), held_out("doc_id", 3, 1)
    model = learn(documents, table(spark, data_dir, "labels").where(~held))
    return score_quality(documents.select("doc_id", "text"), model).select("doc_id", held.alias("held_out"), "score", "predicted")
