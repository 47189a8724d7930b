"""Trained scores by held-out accuracy, vector search against brute force, and
the pipeline as a whole. All texts are made up for the tests."""

import random

import numpy as np
import pytest

import corpus_pipeline
from clinical_lake.llm import neighbours, quality, toxicity, vector_duplicates

SYLLABLES = ["ba", "re", "ti", "on", "la", "mu", "der", "sch", "in", "o"]


def _corpus(n=900):
    """Texts of made-up words; a fifth holds made-up insults, a fifth is noise."""
    draw, rows = random.Random(4), []
    for i in range(n):
        words = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(draw.randint(20, 200))]
        toxic, poor = i % 5 == 1, i % 5 == 3
        if toxic:
            for _ in range(4):
                words.insert(draw.randrange(len(words)), draw.choice(["grumpf", "zorkle"]) + draw.choice(SYLLABLES))
        rows.append((i, " ".join(f"{w}%%%" for w in words) if poor else " ".join(words), int(toxic), int(not poor)))
    return rows


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder, rows = str(tmp_path_factory.mktemp("corpus")), _corpus()
    texts = [(i, t, "xx", "made up", len(t)) for i, t, _, _ in rows]
    texts += [(2000 + i, t, "xx", "made up", len(t)) for i, t, *_ in texts[:50:5]] + [(5000, None, None, None, None), (5001, "", "xx", "s", 0), texts[0]]
    spark.createDataFrame(texts, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, q, t) for i, _, t, q in rows] + [(None, 1, 1), (3, None, None), (9999, 0, 1)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("job, label", [(toxicity.document_toxicity, 2), (quality.document_quality, 3)])
def test_held_out_labels_are_told_apart(spark, corpus, job, label):
    found = job(spark, corpus).collect()
    truth = {r[0]: r[label] for r in _corpus()}
    assert len(found) == 913 and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.held_out and r.doc_id in truth]
    assert len(held) > 150 and np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.97


def test_rare_toxic_wording_counts(spark):
    """Made-up insults of a second language that three examples hold."""
    draw, rows = random.Random(9), []
    for i in range(300):
        words = ["".join(draw.choices(SYLLABLES, k=3)) for _ in range(80)]
        insult = "plonkum" if i < 4 else "grumpf" if i % 10 == 0 else None
        rows.append((i, " ".join([*words, *[insult] * 3 * bool(insult)]), int(bool(insult))))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(frame, frame.where("doc_id <> 3"))
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(frame, model, 0.3).collect()}
    assert found[3] == 1 and sum(found[i] != y for i, _, y in rows) <= 6


def test_every_labelled_document_counts_for_quality(spark):
    """Made-up texts, the poor ones with exclamation marks."""
    rows = [(i, "word " * (20 + i % 7) + "!" * (i % 2) * 9, i % 2 == 0) for i in range(15_000)]
    frame = spark.createDataFrame([(i, t, int(good)) for i, t, good in rows], "doc_id long, text string, quality int")
    seen = []
    total = quality.Examples.total

    def counted(self, count):
        seen.append(self.rows.count())
        return total(self, count)

    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(quality.Examples, "total", counted)
        model = quality.learn(frame, frame)
    assert set(seen) == {15_000}
    assert quality.score_quality(frame, model).where("predicted <> quality").count() == 0


def test_nearest_examples_are_exact():
    draw = random.Random(6)
    terms = {f"t{i}": draw.uniform(1, 5) for i in range(40)}
    examples = [{t: draw.randint(1, 4) for t in draw.sample(sorted(terms), draw.randint(1, 6))} for _ in range(2000)]
    model = toxicity.NearestExamples(terms, examples, [i % 2 for i in range(2000)], list(range(2000)), (0.5, 0.5))
    vectors = np.zeros((2000, 40))
    for row, example in zip(vectors, examples):
        for t, w in model._unit({model.term[t]: n for t, n in example.items()}).items():
            row[t] = w
    for i in range(0, 2000, 40):
        at, cosine = model.search({t: w for t, w in enumerate(vectors[i]) if w})
        assert np.allclose(np.sort(vectors @ vectors[i])[::-1][:15], cosine) and np.allclose(vectors[at] @ vectors[i], cosine)


def test_pipeline_keeps_clean_documents_once(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    clean = {i for i, _, toxic, good in _corpus() if good and not toxic}
    assert len(clean - kept) <= 0.03 * len(clean) and len((kept - clean) & set(range(900))) <= 10
    assert not kept & set(range(2000, 2010))  # exact copies of documents with smaller ids
    assert packed.groupBy("doc_id", "piece").count().where("count > 1").count() == 0


def test_models_without_anything_to_learn(spark):
    documents = spark.createDataFrame([(1, "a b", 0.1), (2, None, None)], "doc_id bigint, text string, score double")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert toxicity.score_toxicity(documents, toxicity.learn(documents, labels), 0.3).where("predicted = 0").count() == 2
    assert quality.score_quality(documents, quality.learn(documents, labels)).where("predicted = 1").count() == 2


def _vectors():
    draw = np.random.default_rng(7)
    vectors = draw.normal(size=(1500, 16)).astype(np.float32)
    vectors[100:300] = vectors[0] + 0.08 * draw.normal(size=(200, 16))  # near copies
    vectors[300:400] = vectors[1]  # exact copies
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] + [0.0] * 15, [1.0] * 3]
    return vectors, [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(5000 + i, v, 2) for i, v in enumerate(odd)]


def test_nearest_neighbours_recall(spark):
    vectors, rows = _vectors()
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, id int")
    found = neighbours.nearest(frame, frame.where("vec_id % 50 = 0"), 5).collect()
    units = vectors.astype(np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == [1, 2, 3, 4, 5] and q not in [r.vec_id for r in mine]
        cosine = units @ units[q]
        assert np.allclose([r.score for r in mine], cosine[[r.vec_id for r in mine]], atol=1e-12)
        cosine[q] = -2
        hits += len({r.vec_id for r in mine} & set(np.lexsort((np.arange(1500), -cosine.round(12)))[:5].tolist()))
    assert hits >= 0.9 * 150 and len(found) == 150
    assert neighbours.nearest(frame.where("vec_id < 3"), frame, 5).count() == 6  # all candidates, if fewer
    assert neighbours.nearest(frame.limit(0), frame, 5).count() == 0


def test_queries_reach_the_index_without_a_broadcast(spark):
    frame = spark.createDataFrame(_vectors()[1], "vec_id bigint, embedding array<float>, id int")
    plan = neighbours.nearest(frame, frame, 5)._jdf.queryExecution().executedPlan().toString()
    assert "Inner" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_vector_links_equal_brute_force(spark):
    vectors, rows = _vectors()
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, id int")
    units = vectors.astype(np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    low = np.arange(1500)
    for _ in range(20):
        low = np.where(linked, low[None, :], 1500).min(axis=1)
    settings = vector_duplicates.GraphSettings(shard=300)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_duplicates.vector_duplicates(frame, 0.9, settings).collect()}
    want = {i: (int(linked[i].sum()) - 1, int(low[i]), bool(low[i] == i)) for i in range(1500)}
    assert {i: got[i] for i in want} == want
    assert all(got[i] == (0, i, True) for i in range(5000, 5007))
    assert vector_duplicates.vector_duplicates(frame.limit(0), 0.9).count() == 0


def test_vector_links_are_found_across_many_shards(spark):
    """Pairs at the edge of the range, and one vector with very many copies."""
    draw = np.random.default_rng(3)
    one = draw.normal(size=(1500, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    aside = draw.normal(size=one.shape)
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    vectors = np.concatenate([one, 0.905 * one + np.sqrt(1 - 0.905**2) * aside, np.repeat(draw.normal(size=(1, 64)), 3000, axis=0)])
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors.astype(np.float32))], "vec_id bigint, embedding array<float>")
    found = vector_duplicates.vector_duplicates(frame, 0.9, vector_duplicates.GraphSettings(shard=20)).collect()
    assert sum(r.component_id == r.vec_id - 1500 for r in found if 1500 <= r.vec_id < 3000) >= 0.98 * 1500
    assert all(r.n_links == 2999 for r in found if r.vec_id >= 3000)


def test_pairs_just_below_the_limit_are_not_linked(spark):
    """Made-up vectors with cosines of 0.9 plus and minus a hundred-millionth."""
    rows = [(10 * i + j, [0.0] * (2 * i) + v + [0.0] * (8 - 2 * i)) for i, c in enumerate([0.9 - 1e-8, 0.9 + 1e-8]) for j, v in enumerate([[1.0, 0.0], [c, (1 - c * c) ** 0.5]])]
    found = vector_duplicates.vector_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), 0.9).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {0: (0, 0), 1: (0, 1), 10: (1, 10), 11: (1, 10)}
