"""Diagnoses of the same patients against plain Python."""

import collections
import itertools

from clinical_lake.operators.hl7 import clean
from clinical_lake.operators.pairs import occurring_together
from clinical_lake.plans import hl7


def _pairs(rows):
    have = collections.defaultdict(set)
    for owner, item in rows:
        if owner and item:
            have[owner].add(item)
    each = collections.Counter(i for items in have.values() for i in items)
    both = collections.Counter(p for items in have.values() for p in itertools.combinations(sorted(items), 2))
    return {(a, b, n, each[a], each[b], round(n * len(have) / (each[a] * each[b]), 9)) for (a, b), n in both.items()}


def _found(pairs):
    return {(*r[:5], round(r[5], 9)) for r in pairs.collect()}


def test_pairs_of_a_few_owners(spark):
    rows = [("1", "x"), ("1", "x"), ("1", "é"), ("1", "Z"), ("2", "x"), ("2", "é"), ("3", "x"), ("4", "y"), ("", "x"), (None, "y"), ("4", None), ("4", "")]
    assert _found(occurring_together(spark.createDataFrame(rows, "o string, i string"), "o", "i")) == _pairs(rows)
    assert occurring_together(spark.createDataFrame([], "o string, i string"), "o", "i").count() == 0


def test_pairs_of_the_feed(spark, odd_dir):
    tree = hl7.hl7_message_tree(spark, odd_dir).where("segment = 'DG1' AND field_no = 3").collect()
    patients = {(r.partition, r.offset): r.patient_id for r in clean(hl7.hl7_standardize(spark, odd_dir)).collect()}
    want = _pairs((patients[r.partition, r.offset], r.value.split("^")[0]) for r in tree)
    assert want and _found(hl7.diagnosis_pairs(spark, odd_dir)) == want
