"""Alerts for missing discharges against plain Python, in one run and in several."""

import tempfile
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from clinical_lake.plans import overdue, stays
from clinical_lake.session import Lake
from clinical_lake.sources.feed import read_feed_stream
from clinical_lake.streaming import hl7_stream as S


def _expected(spark, data_dir):
    rows = stays.patient_messages(spark, data_dir).collect()
    latest = spark.read.parquet(f"{data_dir}/hl7_feed.parquet").agg(F.max("timestamp")).first()[0]
    discharges = {}
    for r in rows:
        if r.message_type == stays.DISCHARGE:
            discharges.setdefault((r.facility, r.patient_id), []).append(r)
    found = set()
    for r in rows:
        moment, due = r["at"] + timedelta(days=25), r["at"] + timedelta(days=14)
        if r.message_type == stays.ADMISSION and r.timestamp <= moment < latest:
            if not any(r["at"] <= d["at"] <= due and d.timestamp <= moment for d in discharges.get((r.facility, r.patient_id), [])):
                found.add((r.facility, r.control_id, r.patient_id, r["at"], due))
    return found


@pytest.mark.parametrize("parts", [1, 4])
def test_each_overdue_admission_is_reported_once(spark, odd_dir, parts):
    folder, lake = tempfile.mkdtemp(prefix="feed-"), Lake(tempfile.mkdtemp(prefix="lake-"))
    feed, path = spark.read.parquet(f"{odd_dir}/hl7_feed.parquet"), lake.path("gold", "overdue")
    cuts = feed.agg(F.percentile_approx("timestamp", [i / parts for i in range(1, parts)] or [0.5])).first()[0]
    number = sum((F.col("timestamp") > F.lit(c)).cast("int") for c in cuts) if parts > 1 else F.lit(0)
    for part in range(parts):
        feed.where(number == part).coalesce(1).write.parquet(f"{folder}/{part}")
        overdue.watch_admissions(read_feed_stream(spark, f"{folder}/*"), path, lake.checkpoint("overdue"))
    overdue.watch_admissions(read_feed_stream(spark, f"{folder}/*"), path, lake.checkpoint("overdue"))
    found = [tuple(r) for r in S.stream_table(spark, path, overdue.ALERTS).collect()]
    want = _expected(spark, odd_dir)
    assert len(found) == len(want) > 5 and set(found) == want
