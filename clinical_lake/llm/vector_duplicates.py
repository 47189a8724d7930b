"""Near-duplicate embeddings through a navigable graph.

The vectors fall into overlapping shards around sampled centres. Every shard
builds a flat graph: each vector keeps those of its neighbours that no kept
neighbour already leads to (robust pruning), and a few far ones. The adjacency
lists of all shards are joined. A greedy search from each shard's medoid then
finds every vector's surroundings and goes on through all that lie in range,
which gives the connected groups. Inside the groups all links are verified and
counted exactly. Before that, linked vectors of a sample, checked against all
others, audit the recall: while it falls short, the vectors are also dealt to
shards around newly drawn centres, and the links found there are added.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinical_lake.llm.runtime import saved, table
from clinical_lake.llm.vectors import matrix, unit, usable
from clinical_lake.operators.components import connected_components

ROUNDING = 1e-5  # how far a cosine in single precision may be off


@dataclass(frozen=True)
class GraphSettings:
    """Rows per centre, shards per vector, neighbours kept, beam of the search.
    The audit compares ``audited`` vectors at a time until ``linked`` of them
    have links; ``recall`` is the share of these links that must be found, within
    ``passes`` draws of centres."""

    shard: int = 2000
    overlap: int = 3
    degree: int = 24
    far: int = 8
    beam: int = 24
    alpha: float = 1.2
    audited: int = 1000
    linked: int = 500
    recall: float = 0.99
    passes: int = 16
    draw: int = 0


def robust_graph(units: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Neighbours of each row, -1 where fewer remain: nearest first, each time
    leaving out those that the neighbour just kept is ``alpha`` times nearer to."""
    n = len(units)
    width = min(n - 1, 2 * settings.degree)
    if width < 1:
        return np.full((n, 1), -1)
    similar = units @ units.T
    np.fill_diagonal(similar, -2)
    near = np.argpartition(-similar, width - 1, axis=1)[:, :width]
    far = np.random.default_rng((n, settings.draw)).integers(0, n, (n, settings.far))
    pool = np.concatenate([near, far], axis=1)
    row = np.arange(n)
    cosine = similar[row[:, None], pool]
    cosine[pool == row[:, None]] = -3
    kept = np.full((n, settings.degree), -1)
    for at in range(settings.degree):
        best = cosine.argmax(axis=1)
        open_rows = cosine[row, best] > -3
        chosen = np.where(open_rows, pool[row, best], row)
        kept[open_rows, at] = chosen[open_rows]
        # Squared distances of unit vectors are 2 - 2 cosine.
        nearer = settings.alpha**2 * (1 - similar[chosen[:, None], pool]) <= 1 - cosine
        cosine[nearer | (pool == chosen[:, None])] = -3
    return kept


def search_in_range(units: np.ndarray, graph: np.ndarray, start: int, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with a cosine of ``least`` or more, found by walking from
    ``start`` and from the row's own place in the graph (all rows at once, each
    with its own beam), on through everything in range that comes up."""
    n, row = len(units), np.arange(len(units))
    seen = np.full((n, beam), -1)
    cosine = np.full((n, beam), -2.0, units.dtype)
    seen[:, 0], cosine[:, 0] = start, units @ units[start]
    seen[:, 1], cosine[:, 1] = row, np.where(row == start, -2, 1)
    done = np.ones((n, beam), bool)
    done[:, 0], done[:, 1] = False, row == start
    found: list[np.ndarray] = []
    live = row
    while len(live):
        nearest = np.where(done[live], -3, cosine[live]).argmax(axis=1)
        at = seen[live, nearest]
        done[live, nearest] = True
        around = graph[at]
        fresh = (around >= 0) & ~(around[:, :, None] == seen[live][:, None, :]).any(axis=2)
        value = np.where(fresh, np.einsum("ijk,ik->ij", units[around], units[live]), -2)
        hit, which = np.nonzero(value >= least)
        found.append(np.stack([live[hit], around[hit, which]]))
        nodes, values = np.concatenate([seen[live], around], axis=1), np.concatenate([cosine[live], value], axis=1)
        closed = np.concatenate([done[live], ~fresh], axis=1)
        top = np.argpartition(-values, beam - 1, axis=1)[:, :beam]
        seen[live], cosine[live], done[live] = (np.take_along_axis(x, top, axis=1) for x in (nodes, values, closed))
        live = live[~done[live].all(axis=1)]
    a, b = np.concatenate(found, axis=1)
    return a[a != b], b[a != b]


def _groups(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each row is connected to."""
    low = np.arange(size)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _confirmed(units: np.ndarray, a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that are in range in double precision too."""
    parts = [slice(at, at + 50_000) for at in range(0, len(a), 50_000)]
    true = np.concatenate([np.einsum("ij,ij->i", units[a[p]], units[b[p]]) >= least for p in parts] or [np.zeros(0, bool)])
    return a[true], b[true]


def _linked(vectors: DataFrame, total: int, least: float, settings: GraphSettings) -> DataFrame:
    """Edges (``a``, ``b``) that connect all vectors the graph search links."""
    wanted = max(1, -(-total // settings.shard))
    centres = unit(matrix(vectors.orderBy(F.xxhash64("id", F.lit(settings.draw)), "id").limit(wanted).toArrow()["vector"])).astype(np.float32)
    overlap = min(settings.overlap, len(centres))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.argsort(-(unit(matrix(batch["vector"])) @ centres.T), axis=1, kind="stable")[:, :overlap]
            rows = np.repeat(np.arange(batch.num_rows), overlap)
            yield pa.RecordBatch.from_pydict({"shard": near.ravel().astype(np.int32), "id": batch["id"].take(pa.array(rows)), "vector": batch["vector"].take(pa.array(rows))})

    placed = saved(vectors.select("id", "vector").mapInArrow(shards, f"shard int, id bigint, vector {vectors.schema['vector'].dataType.simpleString()}"))

    def build(rows: pa.Table) -> pa.Table:
        ids = rows["id"].to_numpy()
        graph = robust_graph(unit(matrix(rows["vector"])).astype(np.float32), settings)
        return pa.table({"id": ids, "near": pa.array([ids[g[g >= 0]] for g in graph], pa.list_(pa.int64()))})

    lists = placed.groupBy("shard").applyInArrow(build, "id bigint, near array<bigint>")
    union = lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))

    def search(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        ids, units = rows["id"].to_numpy(), unit(matrix(rows["vector"])).astype(np.float32)
        lists = rows["near"].combine_chunks()
        owner = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
        other = np.asarray(lists.flatten())
        at = np.minimum(np.searchsorted(ids, other), len(ids) - 1)
        here = ids[at] == other  # lists of other shards also lead elsewhere
        owner, at = owner[here], at[here]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        graph = np.full((len(ids), int(place.max(initial=0)) + 1), -1)
        graph[owner, place] = at
        medoid = int((units @ units.mean(axis=0)).argmax())
        found = search_in_range(units, graph, medoid, least - ROUNDING, settings.beam)
        low = _groups(len(ids), *_confirmed(unit(matrix(rows["vector"])), *found, least))
        return pa.table({"a": ids[low != np.arange(len(ids))], "b": ids[low[low != np.arange(len(ids))]]})

    return placed.join(union, "id").groupBy("shard").applyInArrow(search, "a bigint, b bigint")


def _counted(members: DataFrame, least: float, cell: int = 2000) -> DataFrame:
    """``links`` of each vector of a group: rows within range, copies counted.
    Groups are cut into cells of about ``cell`` rows, and each two cells of a
    group are compared in a task of their own; small groups share a cell."""
    size = members.groupBy("root").agg(F.count("*").alias("size"))
    total = members.count()
    shared = F.pmod(F.xxhash64("root"), F.lit(max(1, total // cell))).cast("int")
    cells = F.greatest(F.lit(1), F.ceil(F.col("size") / cell)).cast("int")
    laid = members.join(size, "root").withColumn("cells", cells).withColumn("cell", F.pmod(F.xxhash64("id"), F.col("cells")).cast("int"))
    one = F.array(F.struct(F.concat_ws(":", F.lit("s"), shared).alias("task"), F.lit(0).alias("side")))
    pair = F.transform(
        F.sequence(F.lit(0), F.col("cells") - 1),
        lambda other: F.struct(
            F.concat_ws(":", "root", F.least("cell", other), F.greatest("cell", other)).alias("task"),
            F.when(F.col("cell") == other, 0).when(F.col("cell") < other, 1).otherwise(2).alias("side"),
        ),
    )
    tasks = laid.select("root", "id", "copies", "vector", F.inline(F.when(F.col("cells") == 1, one).otherwise(pair)))

    def compare(rows: pa.Table) -> pa.Table:
        ids, root, copies, side = (rows[c].to_numpy() for c in ("id", "root", "copies", "side"))
        units, links = unit(matrix(rows["vector"])), np.zeros(len(ids), np.int64)
        for at in range(0, len(ids), 1000):
            some = slice(at, at + 1000)
            linked = (units[some] @ units.T >= least) & (root[some, None] == root) & ((side[some, None] != side) | (side[some, None] == 0))
            links[some] = linked @ copies
        own = copies * (side == 0)  # a row's cosine with itself may round below 1
        return pa.table({"id": ids, "links": links - own + (copies - 1) * (side == 0)})

    return tasks.groupBy("task").applyInArrow(compare, "id bigint, links bigint").groupBy("id").agg(F.sum("links").alias("links"))


def _recall(grouped: DataFrame, total: int, least: float, settings: GraphSettings) -> float:
    """Mean share of a vector's links that lie within its own ``root``, over
    sampled vectors that have links. Vectors are distinct here, so copies don't
    count, and each sampled vector has the same say. The sample grows until it
    holds enough linked vectors, or all there are."""
    parts, shares = max(1, -(-total // settings.audited)), []
    for part in range(parts):
        held = grouped.where(F.pmod(F.xxhash64("id", F.lit("audit")), F.lit(parts)) == part).select("id", "vector", "root").toArrow()
        if not held.num_rows:
            continue
        ids, roots, units = held["id"].to_numpy(), held["root"].to_numpy(), unit(matrix(held["vector"]))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            true, found = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
            for batch in batches:
                at, other = np.nonzero(units @ unit(matrix(batch["vector"])).T >= least)
                apart = ids[at] != batch["id"].to_numpy()[other]
                at, other = at[apart], other[apart]
                true += np.bincount(at, minlength=len(ids))
                found += np.bincount(at[roots[at] == batch["root"].to_numpy()[other]], minlength=len(ids))
            some = np.flatnonzero(true)
            yield pa.RecordBatch.from_pydict({"at": some, "true": true[some], "found": found[some]})

        counts = grouped.select("id", "vector", "root").mapInArrow(count, "at bigint, true bigint, found bigint")
        shares += [r["share"] for r in counts.groupBy("at").agg((F.sum("found") / F.sum("true")).alias("share")).collect()]
        if len(shares) >= settings.linked:
            break
    return float(np.mean(shares)) if shares else 1.0


def vector_duplicates(
    rows: DataFrame, least: float, settings: GraphSettings = GraphSettings(), id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """One row per row of ``rows``: its id, ``n_links`` (other rows with a
    cosine of ``least`` or more), ``component_id`` (the smallest id that links
    lead to, its own included) and ``kept`` (whether that is its own).

    Vectors that can't be compared (NULL, zero, with NULL or non-finite
    components, or of an uncommon length) have no links. Equal vectors are one
    node of the graph and count as linked to each other. Each repeated row is
    returned and counts as a copy."""
    known = saved(usable(rows, id_column, vector_column))
    same = known.groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    # Should an id be repeated with other vectors, the first vector by value stands for it.
    vectors = saved(same.groupBy(F.col("node").alias("id")).agg(F.min(F.struct("vector", "copies")).alias("v")).select("id", "v.*"))
    found = _searched(vectors, least, settings)
    nodes = known.join(same.select("vector", "node"), "vector").groupBy("id").agg(F.min("node").alias("node"))
    linked = nodes.join(found, nodes["node"] == found["member"]).select("id", "links", "root")
    ids = rows.select(F.col(id_column).alias("id"))
    component = F.coalesce("root", "id")
    return ids.join(linked, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept")
    )


def _searched(vectors: DataFrame, least: float, settings: GraphSettings) -> DataFrame:
    """``links`` and ``root`` of every vector (``member``), searched around
    further centres until the audit is content."""
    total = vectors.count()
    if not total:
        return vectors.select(F.col("id").alias("member"), F.col("copies").alias("links"), F.col("id").alias("root"))
    roots = None
    for draw in range(settings.passes):
        edges = _linked(vectors, total, least, replace(settings, draw=draw))
        if roots is not None:
            edges = edges.union(roots.select("id", "root"))
        roots = saved(connected_components(edges)).withColumnRenamed("node", "id")
        grouped = saved(vectors.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")))
        recall = _recall(grouped, total, least, settings)
        if recall >= settings.recall:
            break
    else:
        raise RuntimeError(f"only {recall:.1%} of the links were found after {settings.passes} passes; {settings.recall:.1%} are wanted")
    links = _counted(vectors.join(roots, "id"), least)
    return saved(grouped.join(links, "id", "left").select(F.col("id").alias("member"), F.coalesce("links", F.col("copies") - 1).alias("links"), "root"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, at a cosine of 0.9."""
    return vector_duplicates(table(spark, data_dir, "embeddings"), least=0.9)
