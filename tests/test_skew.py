"""Jobs keep exact results when one sender holds a large share of records."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from clinical_lake.operators import hl7 as O
from clinical_lake.plans import hl7, hl7_sql
from conftest import TABLES, duck
from helpers import assert_same_rows


@pytest.fixture(scope="module")
def skewed_dir(spark, small_dir):
    """The small tables, with the busiest facility's records repeated as
    redeliveries (new offsets, later arrivals) until it holds over a third
    of the feed."""
    folder = tempfile.mkdtemp(prefix="skewed-")
    for t in TABLES:
        source, target = f"{small_dir}/{t}.parquet", f"{folder}/{t}.parquet"
        if t == "hl7_feed":
            continue
        if os.path.isdir(source):
            shutil.copytree(source, target)
        else:
            shutil.copy(source, target)
    feed = spark.read.parquet(f"{small_dir}/hl7_feed.parquet")
    keyed = O.message_key(hl7.feed(spark, small_dir)).where(O.has_message_key())
    (top,) = keyed.groupBy("facility").count().orderBy(F.desc("count"), "facility").limit(1).collect()
    hot = feed.join(
        keyed.where(F.col("facility") == top.facility).select("partition", "offset").distinct(), ["partition", "offset"]
    )
    copies = [
        hot.withColumn("offset", F.col("offset") + F.lit(1_000_000 * (i + 1)))
        .withColumn("timestamp", F.col("timestamp") + F.expr(f"INTERVAL {10 * (i + 1)} MINUTES"))
        for i in range(8)
    ]
    out = feed
    for c in copies:
        out = out.unionByName(c)
    out.write.parquet(f"{folder}/hl7_feed.parquet")
    skewed = O.message_key(hl7.feed(spark, folder))
    assert skewed.where(F.col("facility") == top.facility).count() * 3 > skewed.count()
    return folder


@pytest.mark.parametrize(
    "job,sql",
    [
        (hl7.dedup_messages, hl7_sql.DEDUP_MESSAGES_SQL),
        (hl7.admissions_by_diagnosis_payer, hl7_sql.ADMISSIONS_BY_DIAGNOSIS_PAYER_SQL),
        (hl7.top_diagnoses_by_facility, hl7_sql.TOP_DIAGNOSES_BY_FACILITY_SQL),
        (hl7.feed_lateness_by_facility, hl7_sql.FEED_LATENESS_BY_FACILITY_SQL),
        (hl7.patient_demographics, hl7_sql.PATIENT_DEMOGRAPHICS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_skewed_feed_matches_reference(spark, skewed_dir, job, sql):
    assert_same_rows(job(spark, skewed_dir), duck(skewed_dir).sql(sql))
