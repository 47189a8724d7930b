"""Toxicity of documents by their nearest labelled examples.

A document is a TF-IDF vector over words and word beginnings. Every term that is
clearly more common among toxic examples counts, and the more so the less this
is likely to be chance; so rare wording, as of a language with few examples, has
its say too, and words without a bearing on toxicity cost no search. A document's nearest examples by exact cosine vote on it, weighted by their
similarity. The examples sit in an inverted index whose
postings come in blocks, each with its largest weight per term: the search
starts with the blocks that could hold the highest cosines, and then reads only
those that could still beat the examples found.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinical_lake.llm.runtime import held_out, saved, table, text_column

EDGES = ".,;:!?\"'()[]{}<>*&%$#|-_"
BEGINNINGS = (4, 5, 6)
KEPT_WORDS = 500_000


def terms_of(word: str) -> list[str]:
    """A word without surrounding punctuation, and its beginnings (with ``-``)."""
    word = word.strip(EDGES)
    return [word, *[f"{word[:n]}-" for n in BEGINNINGS if len(word) > n]] if word else []


@dataclass(frozen=True)
class Training:
    """Bounds of what is learned from: so many labelled documents of each class,
    and so many terms, those of most weight. A term counts if ``seen`` toxic
    examples hold it and it is over ``times`` as common among them as among others."""

    examples: int = 4000
    terms: int = 20_000
    seen: int = 2
    times: float = 2.0


class NearestExamples:
    """Labelled examples as TF-IDF vectors in a block-max inverted index."""

    BLOCK, FIRST = 64, 8

    def __init__(self, weights: dict[str, float], examples: list[dict[str, int]], labels: list[int], ids: list[int], priors: tuple[float, float], nearest: int = 15):
        self.nearest, self.priors = nearest, priors
        self.term = {t: i for i, t in enumerate(weights)}
        self.weight = list(weights.values())
        self.words: dict[str, list[int]] = {}
        # Votes count an example's class at its true share among all labelled rows.
        share = np.bincount(labels, minlength=2) / max(1, len(labels))
        self.labels, self.ids = np.array(labels, np.int64), np.array(ids, np.int64)
        self.trust = np.array([p / s if s else 1.0 for p, s in zip(priors, share)])[self.labels] if labels else np.zeros(0)
        vectors = [self._unit({self.term[t]: n for t, n in e.items() if t in self.term}) for e in examples]
        posted: list[list[tuple[int, float]]] = [[] for _ in weights]
        for at, vector in enumerate(vectors):
            for t, w in vector.items():
                posted[t].append((at, w))
        self.postings = [(np.array([a for a, _ in p], np.int64), np.array([w for _, w in p])) for p in posted]
        self.blocks = []
        for at, weight in self.postings:
            blocks, first = np.unique(at // self.BLOCK, return_index=True)
            self.blocks.append((blocks, np.maximum.reduceat(weight, first) if len(first) else weight))
        # Without any term a document has no neighbours; those examples are its like.
        bare = np.array([not v for v in vectors], bool)
        self.no_terms = self._share(self.trust[bare], self.labels[bare]) if labels else priors[1]

    def _unit(self, counts: dict[int, int]) -> dict[int, float]:
        weights = {t: (1 + math.log(n)) * self.weight[t] for t, n in counts.items()}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        return {t: w / norm for t, w in weights.items()} if norm else {}

    def _share(self, votes: np.ndarray, labels: np.ndarray) -> float:
        """Share of toxic votes, drawn towards the prior where votes are few."""
        return float(((votes * labels).sum() + 0.5 * self.priors[1]) / (votes.sum() + 0.5))

    def counts(self, text: str) -> dict[int, int]:
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        found: dict[int, int] = {}
        for word, times in Counter(text.lower().split()).items():
            terms = self.words.get(word)
            if terms is None:
                terms = self.words[word] = [self.term[t] for t in terms_of(word) if t in self.term] or _NONE
            for t in terms:
                found[t] = found.get(t, 0) + times
        return found

    def search(self, vector: dict[int, float]) -> tuple[np.ndarray, np.ndarray]:
        """Exact nearest examples and their cosines; of equal ones the first."""
        most = np.zeros(-(-len(self.labels) // self.BLOCK))
        for t, w in vector.items():
            blocks, weight = self.blocks[t]
            most[blocks] += w * weight
        order = np.argsort(-most, kind="stable")[: np.count_nonzero(most)]
        at, cosine = self._best_of(vector, order[: self.FIRST])
        rest = order[self.FIRST :]
        if len(at) == self.nearest:
            rest = rest[most[rest] >= cosine[-1] - 1e-12]
        if len(rest):
            more, also = self._best_of(vector, rest)
            at, cosine = np.append(at, more), np.append(cosine, also)
            best = np.lexsort((at, -cosine))[: self.nearest]
            at, cosine = at[best], cosine[best]
        return at, cosine

    def _best_of(self, vector: dict[int, float], blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest examples among those in ``blocks``."""
        cosine = np.zeros(len(self.labels))
        chosen = np.zeros(-(-len(self.labels) // self.BLOCK), bool)
        chosen[blocks] = True
        for t, w in vector.items():
            at, weight = self.postings[t]
            inside = chosen[at // self.BLOCK]
            cosine[at[inside]] += w * weight[inside]
        hit = np.flatnonzero(cosine)
        if len(hit) > self.nearest:
            hit = hit[cosine[hit] >= np.partition(cosine[hit], -self.nearest)[-self.nearest]]
        best = hit[np.lexsort((hit, -cosine[hit]))[: self.nearest]]
        return best, cosine[best]

    def score(self, text: str) -> tuple[float, list[int]]:
        """Calibrated share of toxic votes, and the examples that voted."""
        vector = self._unit(self.counts(text))
        if not vector:
            return self.no_terms, []
        at, cosine = self.search(vector)
        return self._share(cosine**2 * self.trust[at], self.labels[at]), self.ids[at].tolist()


_NONE: list[int] = []


def learn(documents: DataFrame, labels: DataFrame, training: Training = Training()) -> NearestExamples:
    """Fit on a bounded sample of labelled documents; ``labels`` has ``doc_id``
    and ``toxic`` (rows without either are left out)."""
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("label"))
    total = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    drawn = [labels.where(F.col("label") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training.examples) for y in (0, 1)]
    texts = saved(documents.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id"))

    def tally(batches):
        seen = ({}, {})
        for batch in batches:
            for text, y in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                for term in {t for word in set(text.lower().split()) for t in terms_of(word)}:
                    seen[y][term] = seen[y].get(term, 0) + 1
        for y in (0, 1):
            yield pa.RecordBatch.from_pydict({"term": pa.array(seen[y], pa.string()), "label": pa.array([y] * len(seen[y]), pa.int32()), "n": pa.array(seen[y].values(), pa.int64())})

    sizes = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    clean, toxic = max(1, sizes.get(0, 0)), max(1, sizes.get(1, 0))
    count = texts.select("text", "label").mapInArrow(tally, "term string, label int, n bigint").groupBy("term").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("t"), F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("c")
    )
    rows_with = F.col("t") + F.col("c")
    expected = rows_with * (toxic / (clean + toxic))
    log_ratio = F.col("t") * F.log(F.col("t") / expected) + F.when(F.col("c") > 0, F.col("c") * F.log(F.col("c") / (rows_with - expected))).otherwise(0)
    idf = F.log((1 + clean + toxic) / (1 + rows_with)) + 1
    more_toxic = count.where((F.col("t") * clean > F.col("c") * toxic * training.times) & (F.col("t") >= training.seen))
    telling = more_toxic.select("term", (idf * F.sqrt(F.greatest(log_ratio, F.lit(0.0)))).alias("weight")).where("weight > 0")
    weights = {r["term"]: r["weight"] for r in telling.orderBy(F.desc("weight"), "term").limit(training.terms).collect()}
    known = NearestExamples(weights, [], [], [], (1.0, 0.0))
    names = list(weights)

    def shorten(found: list[bytes]) -> pa.Array:
        return pa.array([[f"{t} {n}" for t, n in known.counts(x.decode()).items()] for x in found], pa.list_(pa.string()))

    rows = texts.select("doc_id", "label", text_column(shorten, "array<string>")("text").alias("terms")).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["label"], r["terms"]))
    examples = [{names[int(t)]: int(n) for t, n in map(str.split, r["terms"])} for r in rows]
    share = total.get(1, 0) / max(1, sum(total.values()))
    return NearestExamples(weights, examples, [r["label"] for r in rows], [r["doc_id"] for r in rows], (1 - share, share))


def toxicity(model: NearestExamples) -> Column:
    """``score`` and ``evidence`` (ids of the voting examples) of ``text``;
    NULL and empty texts hold no term and score like examples without any."""

    def scores(texts: list[bytes]) -> pa.Array:
        found = [model.score(t.decode()) for t in texts]
        return pa.array([{"score": s, "evidence": e} for s, e in found], pa.struct([("score", pa.float64()), ("evidence", pa.list_(pa.int64()))]))

    return text_column(scores, "score double, evidence array<bigint>")("text")


def score_toxicity(documents: DataFrame, model: NearestExamples, threshold: float) -> DataFrame:
    """Every document with ``score``, ``evidence`` and ``predicted`` (1 from
    ``threshold`` on); its own columns of these names make way."""
    own = [c for c in documents.columns if c not in ("score", "evidence", "predicted")]
    scored = documents.select(*own, toxicity(model).alias("_toxicity")).select(*own, "_toxicity.*")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; a quarter of the ids is kept back from training."""
    documents, held = table(spark, data_dir, "documents"), held_out("doc_id", 4, 2)
    model = learn(documents, table(spark, data_dir, "labels").where(~held))
    scored = score_toxicity(documents.select("doc_id", "text"), model, threshold=0.3)
    return scored.select("doc_id", held.alias("held_out"), "score", "predicted", "evidence")
