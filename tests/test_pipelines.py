"""Zone jobs, streams and merges: restarts, round trips and brute-force checks."""

import collections
import datetime as dt
import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from clinical_lake.operators import hl7 as O
from clinical_lake.operators import schema
from clinical_lake.plans import claims, gold, hl7
from clinical_lake.session import Lake
from clinical_lake.sinks.writers import read_table, write_table


def _lake(name):
    return Lake(tempfile.mkdtemp(prefix=f"lake-{name}-"))


def _keyed_records(spark, data_dir):
    rows = O.message_key(hl7.feed(spark, data_dir)).collect()
    keyed, unkeyed = collections.defaultdict(list), []
    for r in rows:
        k = (r.facility, r.control_id)
        if r.raw is not None and all(x not in (None, "", "N/A") for x in k):
            keyed[k].append(r)
        else:
            unkeyed.append(r)
    return keyed, unkeyed


def test_archive_ingest_second_run_adds_nothing(spark, small_dir):
    lake = _lake("ingest")
    first = claims.claims_archive_ingest(spark, small_dir, lake)
    ledger = {r.file_name for r in spark.read.parquet(f"{small_dir}/processed_ledger.parquet").collect()}
    members = spark.read.parquet(f"{small_dir}/claim_files.parquet").collect()
    assert sorted(r.file_id for r in first.collect()) == sorted(m.file_id for m in members if m.member_name not in ledger)
    raw_rows = read_table(spark, lake.path("raw", "csv"), "parquet").count()
    assert claims.claims_archive_ingest(spark, small_dir, lake).count() == 0
    assert read_table(spark, lake.path("raw", "csv"), "parquet").count() == raw_rows
    names = [r.file_name for r in read_table(spark, lake.path("ledger", "csv"), "parquet").collect()]
    new_names = [n for n in names if n not in ledger]
    assert len(new_names) == len(set(new_names))


def test_overwrite_of_own_input_is_refused(spark):
    path = tempfile.mkdtemp(prefix="self-")
    write_table(spark.range(5), path)
    df = spark.read.parquet(path)
    with pytest.raises(ValueError):
        write_table(df, path)
    assert spark.read.parquet(path).count() == 5


def test_purge_keeps_schema(spark, small_dir):
    lake = _lake("purge")
    (row,) = hl7.hl7_purge_bronze(spark, small_dir, lake).collect()
    assert row.rows_after == 0 and row.rows_before == spark.read.parquet(f"{small_dir}/hl7_feed.parquet").count()
    bronze = read_table(spark, lake.path("bronze", "hl7"), "parquet")
    assert bronze.count() == 0
    assert [f.name for f in bronze.schema.fields][:5] == ["topic", "partition", "offset", "timestamp", "raw"]


@pytest.mark.parametrize("job, zone", [(claims.claims_archive_ingest, "raw"), (claims.claims_archive_to_secure, "silver_unified_secure")])
def test_archive_run_stopped_before_the_ledger_adds_no_duplicates(spark, small_dir, monkeypatch, job, zone):
    lake = _lake("stopped")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(claims, "_record_processed", stop)
        with pytest.raises(RuntimeError):
            job(spark, small_dir, lake)
    stopped = read_table(spark, lake.path(zone, "csv"), "parquet").count()
    rows = job(spark, small_dir, lake).count()
    assert rows > 0 and job(spark, small_dir, lake).count() == 0
    assert read_table(spark, lake.path(zone, "csv"), "parquet").count() == stopped > 0
    names = claims.new_members(spark, small_dir, lake)
    assert names.count() == 0


def test_gold_star_schema_integrity(spark, small_dir):
    lake = _lake("gold")
    counts = {r.table_name: r.rows for r in gold.gold_star_schema(spark, small_dir, lake, key="test-key").collect()}
    fact = read_table(spark, lake.path("gold", "fact_claim_line"), "parquet")
    assert counts["fact_claim_line"] == fact.count() == claims.claims_line_dedup(spark, small_dir).count()
    assert fact.select("claim_line_key").distinct().count() == fact.count()
    for dim, key in [("dim_patient", "patient_key"), ("dim_provider", "provider_key"), ("dim_payer", "payer_key"), ("dim_diagnosis", "diagnosis_key")]:
        table = read_table(spark, lake.path("gold", dim), "parquet")
        assert table.select(key).distinct().count() == table.count() == counts[dim]
        orphans = fact.where(F.col(key).isNotNull()).join(table, key, "left_anti").count()
        assert orphans == 0
    raw_ids = {r.member_id for r in claims.claims_line_dedup(spark, small_dir).collect() if r.member_id}
    stored = " ".join(str(v) for r in fact.collect() for v in r)
    assert not any(i in stored for i in raw_ids)


def test_gender_comes_from_the_message_sent_last(spark, tmp_path, small_dir):
    """Made-up messages: an insurance date lies after both message times."""
    for name in ("claim_files", "claim_lines", "unify_mappings"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    texts = [
        "MSH|^~\\&|A|NORTH|||20251101000000||ADT|1\rPID|1||9999999991|||||M\rIN1|1|P|1|ACME||||||||20991231",
        "MSH|^~\\&|A|NORTH|||20251102000000||ADT|2\rPID|1||9999999991|||||F",
    ]
    rows = [("t", 0, i, None, bytearray(text.encode())) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary").write.parquet(f"{tmp_path}/hl7_feed.parquet")
    lake = _lake("gold")
    gold.gold_star_schema(spark, str(tmp_path), lake)
    found = spark.read.parquet(lake.path("gold", "dim_patient")).where("messages = 2").collect()
    assert [r.gender for r in found] == ["F"]
