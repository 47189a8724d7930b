"""Gaps in message numbers against plain Python."""

from clinical_lake.functions import hl7 as H
from clinical_lake.operators import hl7 as O
from clinical_lake.operators.reports import sequence_gaps
from clinical_lake.plans.common import table
from clinical_lake.plans.hl7 import hl7_sequence_gaps
from clinical_lake.sources.feed import decoded


def _gaps(numbers):
    known = {}
    for facility, number in numbers:
        known.setdefault(facility, set()).add(number)
    runs = [(f, a, b) for f, some in known.items() for a, b in zip(sorted(some), sorted(some)[1:]) if b - a > 1]
    return sorted((f, a + 1, b - 1, b - a - 1) for f, a, b in runs)


def test_gaps_within_and_between_stretches(spark):
    numbers = [("A", n) for n in (3, 4, 4, 9, 10, 11, 29, 30, 75)] + [("B", 5), ("C", 0), ("C", 10**18 - 1)]
    found = sequence_gaps(spark.createDataFrame(numbers, "facility string, number long"), stretch=10)
    assert sorted(map(tuple, found.collect())) == _gaps(numbers)


def test_gaps_of_the_landed_batches(spark, odd_dir):
    rows = O.select_fields(decoded(table(spark, odd_dir, "hl7_batches")), "raw", {"facility": "MSH-4", "control_id": "MSH-10"}).collect()
    ids = [(r.facility, r.control_id) for r in rows if r.facility not in (None, "", H.NOT_AVAILABLE)]
    want = _gaps((f, int(c)) for f, c in ids if c and c.isascii() and c.isdigit() and len(c) <= 18)
    assert want and sorted(map(tuple, hl7_sequence_gaps(spark, odd_dir).collect())) == want
