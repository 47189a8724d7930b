"""Deleting keys from stored tables, on made-up rows."""

import os

import pytest
from pyspark.sql import functions as F

from clinical_lake.plans import erasure
from clinical_lake.session import Lake
from clinical_lake.sinks import merge

def _name():
    return F.col("name")


def _files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_only_buckets_with_the_keys_are_rewritten(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = [(f"p{i % 40}", i) for i in range(400)] + [(None, 1000), (None, 1001)]
    merge.write_keyed(spark.createDataFrame(rows, "name string, n int"), path, _name(), 16)
    before = _files(path)
    keys = spark.createDataFrame([("p3",), ("p3",), ("nobody",), (None,)], "key string")
    assert merge.delete_keys(spark, path, keys, _name(), 16) == 10
    after = _files(path)
    assert len(before.keys() - after.keys()) == 1 and all(before[f] == after[f] for f in before.keys() & after.keys())
    left = sorted(r.n for r in merge.read_keyed(spark, path).collect())
    assert left == sorted(n for name, n in rows if name != "p3")
    assert merge.delete_keys(spark, path, keys, _name(), 16) == 0 and _files(path) == after


def test_an_emptied_table_keeps_its_schema(spark, tmp_path):
    path = str(tmp_path / "table")
    frame = spark.createDataFrame([(f"p{i}", i) for i in range(20)], "name string, n int")
    merge.write_keyed(frame, path, _name(), 4)
    assert merge.delete_keys(spark, path, frame.select("name"), _name(), 4) == 20
    left = merge.read_keyed(spark, path)
    assert left.count() == 0 and left.columns == ["name", "n"]


def _checkpointed(spark):
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return {os.path.join(d, f): os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names}


def test_rewritten_rows_are_not_stored_in_between(spark, tmp_path):
    path = str(tmp_path / "table")
    text = F.concat(*[F.sha2(F.concat_ws("-", "n", F.lit(i)), 256) for i in range(60)])  # hardly compressible
    rows = spark.createDataFrame([(f"p{i % 40}", i) for i in range(400)], "name string, n int").withColumn("text", text)
    merge.write_keyed(rows, path, _name(), 8)
    before = _checkpointed(spark)
    assert merge.delete_keys(spark, path, spark.createDataFrame([("p3",), ("p4",)], "key string"), _name(), 8) == 20
    new = rows.where("n = 5")
    merge.replace_keys(spark, path, new.select("name"), new, _name(), 8)
    assert sum(size for file, size in _checkpointed(spark).items() if file not in before) < 50_000
    left = sorted(r.n for r in merge.read_keyed(spark, path).collect())
    assert left == [i for i in range(400) if i % 40 not in (3, 4, 5) or i == 5]


def test_keys_replaced_by_nothing_leave_an_empty_bucket(spark, tmp_path):
    path = str(tmp_path / "table")
    frame = spark.createDataFrame([(f"p{i}", i) for i in range(20)], "name string, n int")
    merge.write_keyed(frame, path, _name(), 4)
    merge.replace_keys(spark, path, frame.select("name"), frame.where("n = 7"), _name(), 4)
    assert [tuple(r) for r in merge.read_keyed(spark, path).collect()] == [("p7", 7)]


@pytest.mark.parametrize("at_once", [1, 12])
def test_a_long_list_of_keys_is_worked_off_in_passes(spark, tmp_path, monkeypatch, at_once):
    monkeypatch.setattr(merge, "KEYS_AT_ONCE", at_once)
    path = str(tmp_path / "table")
    merge.write_keyed(spark.createDataFrame([(f"p{i % 50}", i) for i in range(200)], "name string, n int"), path, _name(), 8)
    keys = merge.read_keyed(spark, path).where("n < 50 AND n % 2 = 0").select("name")
    assert merge.delete_keys(spark, path, keys, _name(), 8) == 100
    assert sorted(r.n for r in merge.read_keyed(spark, path).collect()) == list(range(1, 200, 2))


def test_patients_leave_every_zone(spark, odd_dir, tmp_path):
    lake = Lake(str(tmp_path))
    erasure.land_erasable(spark, odd_dir, lake)
    unified = merge.read_keyed(spark, lake.path("silver_unified", "hl7")).select("patient_id").collect()
    number = {r.patient_id: (r.patient_id or "").split("^")[0].lstrip("0") for r in unified}
    listed = sorted(set(number.values()) - {""})[::9]
    numbers = spark.createDataFrame([(f"00{n}",) for n in listed] + [(None,), ("",), ("0",)], "number string")
    found = {r.table_name: r for r in erasure.erase_patients(spark, lake, numbers).collect()}
    gone = sum(number[r.patient_id] in listed for r in unified)
    assert gone > 0 and {found[f"hl7_{zone}"].erased for zone in ("bronze", "unified", "secure")} == {gone}
    assert len({found[f"csv_{zone}"].erased for zone in ("bronze", "unified", "secure")}) == 1
    assert all(r.rows_before == r.erased + r.rows_after for r in found.values())
    rest = merge.read_keyed(spark, lake.path("silver_unified", "hl7")).select(erasure.patient_number(F.col("patient_id")).alias("n")).distinct()
    assert not {r.n for r in rest.collect()} & set(listed)
    assert all(r.erased == 0 for r in erasure.erase_patients(spark, lake, numbers).collect())
