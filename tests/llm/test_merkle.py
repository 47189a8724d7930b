"""Merkle manifests against a tree built level by level. All rows are made up."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from clinical_lake.llm import merkle


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _levels(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def _siblings(levels, index):
    for level in levels[:-1]:
        yield (level[index ^ 1] if index ^ 1 < len(level) else None), index & 1
        index >>= 1


def _postorder(levels):
    def visit(level, index):
        if level:
            for child in (2 * index, 2 * index + 1):
                if child < len(levels[level - 1]):
                    yield from visit(level - 1, child)
        yield levels[level][index]

    return list(visit(len(levels) - 1, 0))


@pytest.mark.parametrize("count", [1, 2, 3, 4, 7, 8, 9, 100])
def test_log_is_the_tree_in_postorder(count):
    leaves = [_hash(str(i)) for i in range(count)]
    levels, height = _levels(leaves), (count - 1).bit_length()
    log = merkle.completed(leaves, height)
    assert log == _postorder(levels)
    assert all(log[merkle.position(k, i, count)] == node for k, level in enumerate(levels) for i, node in enumerate(level))
    for i in range(count):
        steps = merkle.path(log, i, count, height)
        assert [s[1:] or None for s in steps] == [s for s, _ in _siblings(levels, i)]
        assert merkle.folded(leaves[i], steps) == levels[-1][0]


def test_manifest_of_several_trees(spark):
    """One tree of several aligned stretches, a lone leaf, and repeated rows."""
    sizes = {"": 3, "+": 1, "+long": 2 * merkle.BLOCK + 5}
    rows = [(t, i if i else None, _hash(t, str(i)), _hash("other") if i % 7 == 3 else _hash(t, str(i))) for t, n in sizes.items() for i in range(n)]
    rows += [("+same", 5, _hash("same"), _hash("same"))] * 4
    frame = spark.createDataFrame(rows, "tree string, key long, digest string, shown string").repartition(5)
    trees = {t: _levels([r[2] for r in rows if r[0] == t]) for t in [*sizes, "+same"]}
    top = _levels([trees[t][-1][0] for t in sorted(trees)])
    want = []
    for tree, key, digest, shown in rows[:-3]:
        index = trees[tree][0].index(digest)
        way = [*_siblings(trees[tree], index), *_siblings(top, sorted(trees).index(tree))]
        want.append((tree, key, digest, trees[tree][-1][0], top[-1][0], _hash(*[s for s, _ in way if s]), shown == digest))
    found = [(r.tree, r.key, r.digest, r.subroot, r.root, r.proof_sha256, r.verified) for r in merkle.manifest(frame).collect()]
    assert len(found) == len(rows) and set(want) <= set(found)
    assert all(r[-1] for r in found if r[0] == "+same")

    log = merkle.append_log(merkle.numbered(frame, "key", "digest")).orderBy("tree", "position").collect()
    assert [(r.tree, r.position, r.digest) for r in log] == [(t, i, d) for t in sorted(trees) for i, d in enumerate(_postorder(trees[t]))]
    assert merkle.manifest(frame.limit(0)).count() == 0


def test_sealed_rows_never_read_alike(spark):
    rows = [("a", "b", 1), ("ab", "", 1), (None, "b", 1), ("-", "b", 1), ("a", "b", None), ("é", "1:b", 1)]
    found = spark.createDataFrame(rows, "x string, y string, n long").select(merkle.sealed(F.col("x"), F.col("y"), F.col("n")).alias("h")).collect()
    want = [_hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row]) for row in rows]
    assert [r.h for r in found] == want and len(set(want)) == len(rows)
