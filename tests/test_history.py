"""The patient dimension against versions built in plain Python."""

import pytest
from pyspark.sql import functions as F

from clinical_lake.plans import history, hl7
from clinical_lake.plans.common import table
from clinical_lake.session import Lake
from clinical_lake.sinks import merge


def _expected(spark, data_dir):
    first, patients = {}, {}
    for r in history.observations(table(spark, data_dir, "hl7_feed")).collect():
        key = r.facility, r.control_id
        if key not in first or r[2:5] > first[key][2:5]:
            first[key] = r
    assert len(first) == hl7.dedup_messages(spark, data_dir).count()
    for r in sorted((r for r in first.values() if r.patient_id), key=lambda r: (r.at, r.facility, r.control_id)):
        found = patients.setdefault(r.patient_id, [])
        now = tuple(r[a] or (found[-1][0][i] if found else None) for i, a in enumerate(history.ATTRIBUTES))
        if not found or found[-1][0] != now:
            found.append((now, r.at))
    return {(p, i + 1, *now, at, found[i + 1][1] if i + 1 < len(found) else None) for p, found in patients.items() for i, (now, at) in enumerate(found)}


@pytest.mark.parametrize("order", [["a", "b", "c", "b"], ["c", "a", "b"]])
def test_any_order_of_batches_gives_the_same_versions(spark, odd_dir, tmp_path, order):
    lake, feed = Lake(str(tmp_path)), table(spark, odd_dir, "hl7_feed")
    part = F.element_at(F.array(*map(F.lit, "abc")), (F.pmod(F.xxhash64("offset"), F.lit(3)) + 1).cast("int"))
    for name in order:
        history.merge_messages(spark, lake, feed.where(part == name))
    found = [tuple(r) for r in merge.read_keyed(spark, lake.path("gold", "patient_history")).collect()]
    want = _expected(spark, odd_dir)
    assert len(found) == len(want) and set(found) == want
    assert max(row[1] for row in want) > 2


def test_no_messages(spark, odd_dir, tmp_path):
    history.merge_messages(spark, Lake(str(tmp_path)), table(spark, odd_dir, "hl7_feed").limit(0))
