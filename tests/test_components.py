"""Connected components, and how the work of a large one spreads."""

import pytest
from pyspark.sql import functions as F

from clinical_lake.operators.components import connected_components, lowest_neighbours
from clinical_lake.session import ensure_checkpoint_dir

SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}


@pytest.fixture
def small_partitions(spark):
    for name, value in SMALL_PARTITIONS.items():
        spark.conf.set(name, value)
    yield
    for name in SMALL_PARTITIONS:
        spark.conf.unset(name)


def test_neighbours_of_one_node_spread_over_tasks(spark, small_partitions):
    ensure_checkpoint_dir(spark)
    star = spark.range(1, 300_001, 1, 8).select(F.lit(0).cast("long").alias("a"), F.xxhash64("id").alias("b")).checkpoint()
    tasks = lowest_neighbours(star).groupBy(F.spark_partition_id()).agg(F.count("*").alias("rows"), F.bit_xor("b"), F.min("low")).collect()
    assert sum(t.rows for t in tasks) == 300_000
    assert max(t.rows for t in tasks) < 150_000


def test_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 180)]
    star = [(9, i) for i in range(10, 60)]
    rows = spark.createDataFrame(chain + star + star + [(7, 7), (3, 2), (2, 3)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(rows).collect()}
    assert roots == {**{i: 100 for i in range(100, 181)}, **{i: 9 for i in range(9, 60)}, 2: 2, 3: 2}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
