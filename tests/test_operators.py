"""Edge cases of the row-level operators, on rows built by the tests."""

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from clinical_lake.functions.dates import age_at
from clinical_lake.functions.text import first_component, reformat_dob, simplify_patient_id
from clinical_lake.operators import hl7 as O
from clinical_lake.operators import quality, schema


def _std(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, raw string")
    return [r.asDict() for r in O.standardize(df).orderBy("i").collect()]


# Made-up messages for the parser tests.
MSH = "MSH|^~\\&|APP|FAC_A|RCV|X|20250102030405||ADT^A01|C1|P|2.3"
PID = "PID|1||123^^^H^MR||DOE^JANE^Q||19800203|F"


def test_standardize_null_garbage_and_empty(spark):
    null, garbage, empty, lower = _std(spark, [None, "not a message", "", "pid|1||9"])
    assert all(null[c] is None for c in O.STANDARD_COLUMNS)
    for rec in (garbage, empty, lower):
        assert all(rec[c] == "" for c in O.STANDARD_COLUMNS)


def test_standardize_strips_lines_and_uses_later_pid(spark):
    text = "\t " + MSH + " \r\n  " + PID + "\nPID|1||456\n"
    (rec,) = _std(spark, [text])
    # The standard record takes f4 of MSH (MSH-5) as its facility.
    assert rec["sending_facility"] == "RCV"
    assert rec["message_datetime"] == "20250102030405"
    assert rec["patient_id"] == "456"
    assert rec["last_name"] == "" and rec["dob"] == ""


def test_standardize_first_in1_wins_even_when_short(spark):
    in1_full = "IN1|1|P|1|PAYER" + "|" * 32 + "CLAIM9"
    (rec,) = _std(spark, [MSH + "\rIN1|1|SELF PAY\r" + in1_full])
    assert rec["claim_id"] == ""
    assert rec["payer_name"] == ""
    # The short first IN1 comes after MSH, so its empty f12 is the time.
    assert rec["message_datetime"] == ""


def test_standardize_msh_after_pv1_and_in1_wins(spark):
    text = "PV1|1|I|WARD^1||||DOC^X\rIN1|1|P|1|PAYER|||||||||20200101\r" + MSH
    (rec,) = _std(spark, [text])
    assert rec["sending_facility"] == "RCV"
    assert rec["message_datetime"] == "20250102030405"
    assert rec["provider_id"] == "DOC^X"
    assert rec["payer_name"] == "PAYER"


def test_standardize_name_without_caret(spark):
    (rec,) = _std(spark, ["PID|1||1||SMITH"])
    assert rec["last_name"] == "SMITH" and rec["first_name"] == ""


def test_clean_functions(spark):
    df = spark.createDataFrame(
        [("19800203", "12^^^H", "A^B"), ("abcdefgh", "12^1^MRN", "^B"), ("198002031200", "1^2^^^3", ""), (None, None, None)],
        "d string, p string, c string",
    )
    rows = df.select(
        reformat_dob(F.col("d")).alias("d"), simplify_patient_id(F.col("p")).alias("p"), first_component(F.col("c")).alias("c")
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("1980-02-03", "12", "A"),
        ("abcd-ef-gh", "12^1^MRN", ""),
        ("198002031200", "1^2", ""),
        (None, None, None),
    ]


@pytest.mark.parametrize(
    "dob,age",
    [("19800203", 44), ("1980-02-03", 44), ("20250101", 0), ("20250102", -1), ("18500101", 175),
     ("19801332", None), ("19800230", None), ("", None), (None, None), ("1980020", None), ("19800203120000", None)],
)
def test_age_at(spark, dob, age):
    df = spark.createDataFrame([(dob,)], "dob string")
    assert df.select(age_at(F.col("dob"), "2025-01-01").alias("a")).collect()[0].a == age


def test_rules_split_every_row_once(spark):
    df = spark.createDataFrame(
        [("1", -1), ("2", 0), ("3", 120), ("4", 121), ("5", None), ("", 10), (None, None)], "patient_id string, age int"
    )
    rules = [quality.not_blank("patient_id", "patient_id_present"), quality.between("age", 0, 120, "age_in_range")]
    valid, rejected = quality.split(df, rules)
    assert valid.count() + rejected.count() == df.count()
    got = {(r.patient_id, tuple(r.failed_rules)) for r in rejected.collect()}
    assert got == {("1", ("age_in_range",)), ("4", ("age_in_range",)), ("", ("patient_id_present",)), (None, ("patient_id_present",))}
    verdicts = {r.rule: (r.checked, r.failed, r.success) for r in quality.validate(df, rules).collect()}
    assert verdicts == {"patient_id_present": (7, 2, False), "age_in_range": (7, 2, False)}


def test_renames_chain_and_skip_absent(spark):
    maps = [schema.Mapping(1, "a", "b"), schema.Mapping(2, "b", "c"), schema.Mapping(3, "A", "z")]
    assert schema.renamed_names(["a", "x"], maps) == ["c", "x"]
    with pytest.raises(ValueError):
        schema.renamed_names(["a", "c"], maps)


def test_sanitize_names():
    assert schema.sanitized_names(["PAID (USD)", "a.b-c", "x;y=z\tw"]) == ["PAID__USD_", "a.b-c", "x_y_z_w"]
    with pytest.raises(ValueError):
        schema.sanitized_names(["a b", "a_b"])


def test_sparse_columns_boundary(spark):
    rows = [(i if i < 100 else None, i if i < 99 else None) for i in range(1000)]
    df = spark.createDataFrame(rows, "kept int, gone int")
    dropped, report = schema.sparse_columns(df, 0.9)
    assert dropped == ["gone"]
    empty_dropped, _ = schema.sparse_columns(spark.createDataFrame([], "a int"), 0.9)
    assert empty_dropped == []


def _hmac(key: str, text: str) -> str:
    return hmac.new(key.encode(), text.encode(), hashlib.sha256).hexdigest()


def test_select_fields_absent_and_missing(spark):
    df = spark.createDataFrame([(MSH + "\rPID|1",), (None,)], "raw string")
    rows = O.select_fields(df, "raw", {"ctl": "MSH-10", "pid5": "PID-5", "pv1": "PV1-7"}).collect()
    assert (rows[0].ctl, rows[0].pid5, rows[0].pv1) == ("C1", "", "N/A")
    assert (rows[1].ctl, rows[1].pid5, rows[1].pv1) == (None, None, None)


def test_raw_fallback_and_tree(spark):
    import json

    df = spark.createDataFrame([(0, "\n" + MSH + "\r\rPID|1||7"), (1, "hello\nworld"), (2, None)], "k int, raw string")
    rows = {r.k: r for r in O.raw_fallback(df).collect()}
    assert rows[0].parsed is True and json.loads(rows[0].payload)[1] == ["PID", "1", "", "7"]
    assert rows[1].parsed is False and json.loads(rows[1].payload) == {"hl7_raw": "hello\nworld"}
    assert rows[2].parsed is None and rows[2].payload is None
    tree = O.message_tree(df.where("k = 0"), keep=("k",)).where("segment = 'PID'").orderBy("field_no").collect()
    assert [(r.segment_pos, r.field_no, r.value) for r in tree] == [(2, 1, "1"), (2, 2, ""), (2, 3, "7")]
