"""Jobs without reference SQL, checked against plain-Python versions."""

import hashlib
import hmac
import json
import re

from pyspark.sql import functions as F

from clinical_lake.operators import hl7 as O
from clinical_lake.plans import audit, claims, hl7
from helpers import bag

KEY = "test-key"  # made up for the test


def _token(text: str) -> str:
    return "TOKEN:" + hmac.new(KEY.encode(), text.encode(), hashlib.sha256).hexdigest()


def _tokenize(text, pattern):
    if text is None:
        return None
    return re.sub(pattern, lambda m: _token(m.group(0)), text)


def _feed(spark, data_dir):
    return {(r.partition, r.offset, r.raw) for r in hl7.feed(spark, data_dir).collect()}


def test_tokenize_free_text(spark, small_dir):
    raws = hl7.feed(spark, small_dir).select("partition", "offset", "raw").collect()
    want = bag((r.partition, r.offset, _tokenize(r.raw, r"-?[0-9]{8,14}")) for r in raws)
    assert bag(hl7.tokenize_free_text(spark, small_dir, key=KEY).collect()) == want


def test_standard_json_round_trip(spark, small_dir):
    records = {(r.partition, r.offset): r for r in hl7.hl7_standardize(spark, small_dir).collect()}
    for r in hl7.hl7_standard_json(spark, small_dir).collect():
        parsed = json.loads(r.record_json)
        rec = records[(r.partition, r.offset)]
        if rec.patient_id is None:
            assert list(parsed) == ["error"]
        else:
            assert parsed == {c: rec[c] for c in O.STANDARD_COLUMNS}
    flat = bag(hl7.json_to_columns(spark, small_dir).collect())
    assert flat == bag(hl7.hl7_standardize(spark, small_dir).collect())


def test_raw_fallback_matches_python(spark, small_dir):
    ws = "".join(chr(c) for c in range(0x110000) if chr(c).strip() == "")
    for r in hl7.hl7_raw_fallback(spark, small_dir).join(
        hl7.feed(spark, small_dir).select("partition", "offset", "raw"), ["partition", "offset"]
    ).distinct().collect():
        if r.raw is None:
            assert r.parsed is None and r.payload is None
            continue
        lines = [x.strip(ws) for x in r.raw.replace("\r", "\n").split("\n")]
        kept = [x for x in lines if x]
        if kept and kept[0].startswith("MSH|"):
            assert r.parsed is True and json.loads(r.payload) == [x.split("|") for x in kept]
        else:
            assert r.parsed is False and json.loads(r.payload) == {"hl7_raw": r.raw}


def test_secure_tables_match_python(spark, small_dir):
    unified = hl7.hl7_unify(spark, small_dir).collect()
    secure = bag(hl7.hl7_secure(spark, small_dir, key=KEY).collect())
    def blank(v):
        return v is None or v == ""

    want = []
    for r in unified:
        d = r.asDict()
        d["patient_id"] = "" if blank(d["patient_id"]) else _tokenize(d["patient_id"], r"[0-9]{5,10}")
        d["claim_id"] = "" if blank(d["claim_id"]) else _token(d["claim_id"])
        for c, m in [("first_name", "[PERSON_NAME]"), ("last_name", "[PERSON_NAME]"), ("dob", "[DATE_OF_BIRTH]"),
                     ("insured_ref", "[REDACTED]"), ("employer_ref", "[REDACTED]")]:
            d[c] = "" if blank(d[c]) else m
        want.append(tuple(d.values()))
    assert secure == bag(want)


def test_claims_secure_matches_python(spark, small_dir):
    unified = claims.claims_unify(spark, small_dir).collect()
    want = []
    for r in unified:
        d = r.asDict()
        for c in ("patient_id", "claim_id"):
            d[c] = "" if d[c] in (None, "") else _tokenize(d[c], r"-?[0-9]{8,14}")
        want.append(tuple(d.values()))
    assert bag(claims.claims_secure(spark, small_dir, key=KEY).collect()) == bag(want)


def test_cross_source_and_leak_audit(spark, small_dir):
    h = {r.patient_id for r in hl7.hl7_secure(spark, small_dir, key=KEY).collect() if r.patient_id}
    c = {r.patient_id for r in claims.claims_secure(spark, small_dir, key=KEY).collect() if r.patient_id}
    (row,) = audit.cross_source_patient_tokens(spark, small_dir, key=KEY).collect()
    assert (row.hl7_patients, row.claims_patients, row.shared) == (len(h), len(c), len(h & c))
    leaks = {(r.table_name, r.column_name): r.leaking for r in audit.secure_zone_leak_audit(spark, small_dir, key=KEY).collect()}
    secure = hl7.hl7_secure(spark, small_dir, key=KEY).collect()
    want = sum(1 for r in secure if r.facility_code and re.search("[0-9]{5,}", re.sub("TOKEN:[0-9a-f]{64}", "", r.facility_code)))
    assert leaks[("hl7", "facility_code")] == want
    assert leaks[("hl7", "patient_id")] == sum(
        1 for r in secure if r.patient_id and re.search("[0-9]{5,}", re.sub("TOKEN:[0-9a-f]{64}", "", r.patient_id))
    )


def test_classify_matches_python(spark, small_dir):
    detectors = {"ssn": r"\d{3}-?\d{2}-?\d{4}", "phone": r"\d{10}", "date8": r"\d{8}", "long_id": r"-?\d{8,14}"}
    rows = claims.claims_unify(spark, small_dir).collect()
    got = {(r.column_name, r.detector): (r.non_empty, r.hits, r.tagged)
           for r in audit.classify_pii_columns(spark, small_dir).collect() if r.table_name == "csv"}
    for col in rows[0].asDict():
        values = [r[col] for r in rows if r[col] not in (None, "")]
        for name, pattern in detectors.items():
            hits = sum(1 for v in values if re.fullmatch(pattern, v, flags=re.ASCII))
            assert got[(col, name)] == (len(values), hits, bool(values) and hits * 2 >= len(values))


def test_rename_report_and_key_audit(spark, small_dir):
    names = {(r.source, r.input_name): r.output_name for r in audit.rename_by_mapping(spark, small_dir).collect()}
    assert names[("api", "set_id")] == "label_set_id"
    assert names[("csv", "PAID (USD)")] == "paid_amount"
    assert names[("hl7", "patient_id")] == "patient_id"
    rows = {r.source: r for r in audit.unified_key_audit(spark, small_dir).collect()}
    assert rows["api"].has_patient_id is False and rows["api"].null_patient_ids is None
    hl7_rows = hl7.hl7_unify(spark, small_dir)
    assert rows["hl7"].rows == hl7_rows.count()
    assert rows["hl7"].null_patient_ids == hl7_rows.where(F.col("patient_id").isNull()).count()
    runs = {r.source: r for r in audit.ingest_by_config(spark, small_dir).collect()}
    assert runs["hl7"].columns == hl7_rows.columns and runs["hl7"].rows == rows["hl7"].rows
    assert runs["csv"].rows == rows["csv"].rows and runs["api"].rows == rows["api"].rows


def test_describe_schema_of_bronze(spark, small_dir):
    rows = claims.describe_schema(spark, small_dir).collect()
    assert [r.column_name for r in rows][:3] == ["MEMBER ID", "CLAIM NO", "LINE NO"]
    assert {r.data_type for r in rows} == {"string", "bigint", "int"}
    assert all(r.nullable for r in rows) and [r.position for r in rows] == list(range(1, len(rows) + 1))


def test_ingest_refuses_unknown_source(spark, small_dir, tmp_path):
    import pytest

    from clinical_lake.session import Lake

    lake = Lake(str(tmp_path / "lake"))
    with pytest.raises(ValueError):
        audit.ingest(spark, small_dir, "xml", lake)
    assert not (tmp_path / "lake").exists()
