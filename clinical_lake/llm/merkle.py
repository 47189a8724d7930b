"""Merkle manifests: one root digest that vouches for every row of a table, and
a proof for each row.

A tree's nodes are logged in the order in which they are completed, which is its
postorder: a builder appends each leaf and then every node that this leaf
completes. Where a node stands in that log follows from the sizes of the
subtrees before it, so a leaf's siblings are read by position, without links.

The log of a large tree is built in aligned stretches: each task completes one
subtree of ``BLOCK`` leaves, whose top is a leaf of the next tree upwards.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinical_lake.llm.runtime import saved
from clinical_lake.session import ship_package

HEIGHT = 10
BLOCK = 1 << HEIGHT
LONE = ""  # a step upwards without a sibling
NAMES = {pa.string(): "string", pa.int64(): "long", pa.bool_(): "boolean", pa.list_(pa.string()): "array<string>"}


def joined_digest(*digests: str) -> str:
    """SHA-256 of the concatenated texts, in lowercase hex."""
    return sha256("".join(digests).encode()).hexdigest()


def position(level: int, index: int, leaves: int) -> int:
    """Where the log holds the ``index``-th node of a level (0: leaves).

    The node is complete with its last leaf, ``last``. Before that leaf, the
    log holds the ``last`` leaves and each full subtree above them: one node
    less than two a leaf for every subtree still open, of which there are as
    many as ``last`` has set bits."""
    last = min((index + 1) << level, leaves) - 1
    return 2 * last - last.bit_count() + level


def completed(leaves: list[str], height: int) -> list[str]:
    """The log of a tree with that many levels above its leaves. A node without
    a right neighbour in its level passes upwards hashed alone."""
    log: list[str] = []
    waiting = [""] * (height + 1)  # by level, the last node that waits for a right neighbour
    for at, node in enumerate(leaves):
        log.append(node)
        level, last = 0, at == len(leaves) - 1
        while level < height and (at >> level & 1 or last):
            node = joined_digest(waiting[level], node) if at >> level & 1 else joined_digest(node)
            level += 1
            log.append(node)
        waiting[level] = node
    return log


def path(log: list[str], index: int, leaves: int, height: int) -> list[str]:
    """Steps from a leaf upwards: the sibling's digest after its side, ``L`` or
    ``R``, or ``LONE``."""
    steps = []
    for level in range(height):
        sibling = index >> level ^ 1
        known = sibling << level < leaves
        steps.append("RL"[index >> level & 1] + log[position(level, sibling, leaves)] if known else LONE)
    return steps


def folded(leaf: str, steps: list[str]) -> str:
    """The root that a leaf and its path lead to."""
    for step in steps:
        pair = (leaf,) if step == LONE else (step[1:], leaf) if step[0] == "L" else (leaf, step[1:])
        leaf = joined_digest(*pair)
    return leaf


def sealed(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 byte count, ``:`` and its text,
    NULL as ``-``, so that no two rows read alike."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``index``, their place from 0 in the order of their
    ``tree``, and ``leaves``, how many the tree has. Only one line per tree and
    range of rows is counted over a window, however large a tree is."""
    keys = ("tree", *order)
    dealt = saved(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()))
    dealt = dealt.withColumn("range", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    runs = dealt.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    before = F.sum("rows").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("rows")
    runs = runs.select("tree", "range", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("leaves"))
    return dealt.join(runs, ["tree", "range"]).withColumn("index", F.col("at") + F.col("shift")).drop("at", "range", "shift")


def _height(count: int, leaves: int) -> int:
    return HEIGHT if leaves > BLOCK else (count - 1).bit_length()


def _stretches(nodes: DataFrame) -> DataFrame:
    """The log of every aligned stretch of ``nodes`` (``tree``, ``index``,
    ``leaves``, ``digest``); its last entry is the stretch's top."""

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("index")
        leaves = rows["leaves"][0].as_py()
        log = completed(rows["digest"].to_pylist(), _height(len(rows), leaves))
        above = {"leaves": -(-leaves // BLOCK), "digest": log[-1], "log": bytes.fromhex("".join(log))}
        return pa.Table.from_pylist([{"tree": rows["tree"][0].as_py(), "index": rows["index"][0].as_py() >> HEIGHT} | above])

    ship_package(nodes.sparkSession)
    by_stretch = nodes.select("tree", "index", "leaves", "digest").groupBy("tree", F.shiftright("index", HEIGHT))
    return saved(by_stretch.applyInArrow(build, "tree string, index long, leaves long, digest string, log binary"))


def _along(nodes: DataFrame, above: DataFrame, fn: Callable[[dict, list[str], dict], dict], returns: dict[str, pa.DataType]) -> DataFrame:
    """``fn(row, steps, top)`` for each of ``nodes``: its steps to the root of
    ``above``, which holds each stretch's log with its own steps and root."""

    def prove(rows: pa.Table, stretch: pa.Table) -> pa.Table:
        found, top = [], stretch.to_pylist()[0]
        text = top["log"].hex()
        log = [text[i : i + 64] for i in range(0, len(text), 64)]
        for row in rows.to_pylist():
            steps = path(log, row["index"] % BLOCK, len(rows), _height(len(rows), row["leaves"]))
            found.append(fn(row, steps + top["steps"], top))
        return pa.Table.from_pylist(found, pa.schema(list(returns.items())))

    left = nodes.groupBy("tree", F.shiftright("index", HEIGHT))
    return left.cogroup(above.groupBy("tree", "index")).applyInArrow(prove, ", ".join(f"{name} {NAMES[kind]}" for name, kind in returns.items()))


def climb(nodes: DataFrame) -> DataFrame:
    """``tree`` and ``index`` of all nodes, their ``steps`` and the ``root``."""
    if nodes.where("leaves > 1").isEmpty():
        return nodes.select("tree", "index", F.array().cast("array<string>").alias("steps"), F.col("digest").alias("root"))
    logs = _stretches(nodes)
    above = logs.select("tree", "index", "log").join(climb(logs.drop("log")), ["tree", "index"])

    def step(row: dict, steps: list[str], top: dict) -> dict:
        return {"tree": row["tree"], "index": row["index"], "steps": steps, "root": top["root"]}

    out = {"tree": pa.string(), "index": pa.int64(), "steps": pa.list_(pa.string()), "root": pa.string()}
    return saved(_along(nodes, above, step, out))


def append_log(nodes: DataFrame) -> DataFrame:
    """The whole log of every tree over ``nodes`` (``tree``, ``index``,
    ``leaves``, ``digest``): ``tree``, ``position`` and ``digest``."""
    parts, level = [], 0
    sizes = nodes.select("tree", "leaves").distinct().withColumnRenamed("leaves", "all")
    while True:
        logs = _stretches(nodes)

        def place(stretches, level=level):
            for batch in stretches:
                for row in batch.to_pylist():
                    count = min(BLOCK, row["below"] - row["index"] * BLOCK)
                    height, found = _height(count, row["below"]), []
                    for up in range(1 if level else 0, height + 1):  # a stretch's leaves are the tops of those below
                        for i in range(-(-count >> up)):
                            at = 32 * position(up, i, count)
                            index = (row["index"] << HEIGHT - up) + i
                            found.append({"tree": row["tree"], "position": position(level + up, index, row["all"]), "digest": row["log"][at : at + 32].hex()})
                    yield pa.RecordBatch.from_pylist(found, pa.schema([("tree", pa.string()), ("position", pa.int64()), ("digest", pa.string())]))

        below = nodes.select("tree", F.col("leaves").alias("below")).distinct()
        parts.append(logs.join(below, "tree").join(sizes, "tree").mapInArrow(place, "tree string, position long, digest string"))
        nodes, level = logs.where("leaves > 1").drop("log"), level + HEIGHT
        if nodes.isEmpty():
            break
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole


def manifest(rows: DataFrame) -> DataFrame:
    """One tree over all ``rows``: first one per ``tree``, over its rows by
    ``key``, then one over the trees' roots by ``tree``.

    Each row has its ``digest`` and ``shown``, the digest of the row that
    someone presents as this one. Returns ``tree``, ``key``, ``digest``,
    ``subroot`` (its tree's), ``root``, ``proof_sha256`` (of all siblings on
    the way to the root), ``folded_root`` (where ``shown`` leads by that way)
    and ``verified``. Rows without a ``key`` come first in their tree, rows of
    one ``key`` by their digest."""
    leaves = saved(numbered(rows, "key", "digest"))
    logs = _stretches(leaves)
    climbed = climb(logs.drop("log")).withColumnRenamed("root", "subroot")
    subroots = climbed.where("index = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("subroot").alias("digest"))
    trees = saved(numbered(subroots, "name"))
    over = trees.select("name", "index").join(climb(trees).select("index", F.col("steps").alias("further"), "root"), "index")
    above = logs.select("tree", "index", "log").join(climbed, ["tree", "index"]).join(over.select(F.col("name").alias("tree"), "further", "root"), "tree")

    def judge(row: dict, steps: list[str], top: dict) -> dict:
        found = folded(row["shown"], steps)
        return {
            "tree": row["tree"], "key": row["key"], "digest": row["digest"], "subroot": top["subroot"], "root": top["root"],
            "proof_sha256": joined_digest(*[s[1:] for s in steps]), "folded_root": found, "verified": found == top["root"],
        }

    above = above.withColumn("steps", F.concat("steps", "further")).drop("further")
    texts = dict.fromkeys(["digest", "subroot", "root", "proof_sha256", "folded_root"], pa.string())
    out = {"tree": pa.string(), "key": pa.int64(), **texts, "verified": pa.bool_()}
    return _along(leaves, above, judge, out)
