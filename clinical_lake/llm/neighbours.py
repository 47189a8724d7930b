"""Approximate nearest neighbours with a permutation index.

Two vectors that are close see a set of pivots in a similar order. Each vector
is represented by its nearest pivots in order and posted, with its rank, in the
inverted file of each of them. A query reads the files of its own nearest
pivots; these alone give the Spearman footrule distance between the two orders.
The nearest by that distance are ranked anew by their true cosine.

The index is dealt into shards, each held by one task in blocks of rows. Every
query visits every shard, and each block returns only its best few.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinical_lake.llm.runtime import saved, table
from clinical_lake.llm.vectors import matrix, unit, usable


@dataclass(frozen=True)
class PermutationIndex:
    """``pivots`` (unit rows, a bounded sample), how many of the nearest a
    vector is posted under, and the share of a block that is ranked anew."""

    pivots: np.ndarray
    prefix: int = 192
    reranked: float = 0.2
    block: int = 8192

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """The nearest pivots of each unit vector, nearest first."""
        return np.argsort(-(vectors @ self.pivots.T), axis=1, kind="stable")[:, : self.prefix]

    def files(self, orders: np.ndarray) -> np.ndarray:
        """For each pivot, how far before the end of each vector's order it
        ranks; 0 for the vectors that don't list it."""
        files = np.zeros((len(self.pivots), len(orders)), np.uint16)
        files[orders, np.arange(len(orders))[:, None]] = np.arange(orders.shape[1], 0, -1)
        return files

    def candidates(self, order: np.ndarray, files: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` vectors with the least footrule distance. A pivot that
        is missing from one order counts as ranked just after its end; then the
        distance is a constant less twice the sum, over shared pivots, of how far
        the later of the two ranks is from the end."""
        size = files.shape[1]
        if count >= size:
            return np.arange(size)
        most = len(order) * (len(order) + 1) // 2
        shared, both = np.zeros(size, np.promote_types(np.uint16, np.min_scalar_type(most))), np.empty(size, np.uint16)
        for before_end, pivot in zip(range(len(order), 0, -1), order.tolist()):
            both.fill(before_end)
            shared += np.minimum(files[pivot], both, out=both)
        return np.argpartition(-shared.astype(np.int64), count - 1)[:count]


class IndexBlock:
    """Some rows under a ``PermutationIndex``. Equal vectors are one entry,
    however many there are, with their ids in ascending order."""

    def __init__(self, index: PermutationIndex, ids: np.ndarray, vectors: np.ndarray):
        self.index = index
        by_id = np.argsort(ids, kind="stable")
        distinct, which = np.unique(vectors[by_id], axis=0, return_inverse=True)
        grouped = np.argsort(which.ravel(), kind="stable")
        self.ends = np.searchsorted(which.ravel()[grouped], np.arange(len(distinct) + 1))
        self.ids, self.units = ids[by_id][grouped], unit(distinct)
        self.files = index.files(index.order(self.units))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each query with its best ``k`` of this block, itself left out; of
        equal cosines the smallest ids, so that a vector's first ones will do."""
        units = unit(queries)
        count = max(64 * k, int(self.index.reranked * len(self.units)))
        for query_id, query, order in zip(query_ids.tolist(), units, self.index.order(units)):
            near = self.index.candidates(order, self.files, count)
            if len(near) > k + 1:
                # The fast product may differ in its last digits with a row's place.
                rough = self.units[near] @ query
                near = near[rough >= np.partition(rough, -k - 1)[-k - 1] - 1e-12]
            cosine = (self.units[near] * query).sum(axis=1)
            found = [self.ids[a : min(b, a + k + 1)] for a, b in zip(self.ends[near], self.ends[near + 1])]
            members, cosine = np.concatenate(found), np.repeat(cosine, list(map(len, found)))
            other = members != query_id
            members, cosine = members[other], cosine[other]
            best = np.lexsort((members, -cosine))[:k]
            yield query_id, members[best], cosine[best]


def nearest(
    rows: DataFrame, queries: DataFrame, k: int, pivots: int = 256, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """For each row of ``queries`` its ``k`` nearest of ``rows`` other than
    itself: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine
    of the original vectors in double precision; equal scores by smaller id.

    Vectors that can't be compared (NULL, zero, with NULL or non-finite
    components, or of an uncommon length) take no part, and with fewer
    candidates than ``k`` all come back. Ids are taken to be unique; a repeated
    row counts as one candidate. Pivots are a fixed sample of ``pivots`` rows."""
    spark = rows.sparkSession
    known = saved(usable(rows, id_column, vector_column))
    asked = known.join(queries.select(F.col(id_column).alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"])
    sample = known.orderBy(F.xxhash64("id"), "id").limit(pivots).toArrow()
    if not len(sample):
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    index = PermutationIndex(np.unique(unit(matrix(sample["vector"])), axis=0))
    # A task for each block of the index, up to the usual number of tasks; then
    # tasks hold more blocks each, but no more than fit their memory.
    blocks = -(-known.count() // index.block)
    shards = max(1, min(blocks, int(spark.conf.get("spark.sql.shuffle.partitions"))), -(-blocks // 16))
    stored = known.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"), "id", "vector")
    asking = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"), "id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], None
        for batch in batches:  # the shard's rows come first, then all queries
            first = pc.sum(pc.invert(batch["asks"])).as_py() or 0
            if first:
                waiting.append(batch.slice(0, first))
            if first == batch.num_rows or not waiting:
                continue
            if held is None:
                rows = pa.Table.from_batches(waiting)
                size = -(-len(rows) // max(1, round(len(rows) / index.block)))
                parts = [rows.slice(at, size) for at in range(0, len(rows), size)]
                held = [IndexBlock(index, part["id"].to_numpy().astype(np.int64), matrix(part["vector"])) for part in parts]
            queries = batch.slice(first)
            ids, vectors = queries["id"].to_numpy().astype(np.int64), matrix(queries["vector"])
            for block in held:
                found = list(block.search(ids, vectors, k))
                yield pa.RecordBatch.from_pydict({
                    "query_id": np.repeat([q for q, _, _ in found], [len(m) for _, m, _ in found]).astype(np.int64),
                    "vec_id": np.concatenate([m for _, m, _ in found]).astype(np.int64),
                    "score": np.concatenate([s for _, _, s in found]).astype(np.float64),
                })

    dealt = stored.union(asking).repartitionById(shards, F.col("shard")).sortWithinPartitions("asks")
    met = dealt.select("asks", "id", "vector").mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = met.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    embeddings = table(spark, data_dir, "embeddings")
    return nearest(embeddings, embeddings.where("vec_id % 50 = 0"), k=5)
