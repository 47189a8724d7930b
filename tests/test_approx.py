"""Approximate reports stay within 5 percent of exact brute-force answers."""

import collections
import decimal
import math

from pyspark.sql import functions as F

from clinical_lake.functions.text import first_component, simplify_patient_id
from clinical_lake.operators import hl7 as O
from clinical_lake.plans import claims, hl7


def test_distinct_patients_within_five_percent(spark, odd_dir):
    rows = O.standardize(hl7.feed(spark, odd_dir)).select(
        first_component(F.col("sending_facility")).alias("f"), simplify_patient_id(F.col("patient_id")).alias("p")
    ).collect()
    exact = collections.defaultdict(set)
    for r in rows:
        if r.f and r.p:
            exact[r.f].add(r.p)
    got = {r.facility: r.patients_approx for r in hl7.approx_distinct_patients_by_facility(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for f, ids in exact.items():
        assert abs(got[f] - len(ids)) <= 0.05 * len(ids)


def _nearest_rank(values, q):
    return values[max(math.ceil(q * len(values)), 1) - 1]


def test_paid_quantiles_within_five_percent(spark, small_dir):
    lines = claims.deduped_lines(spark, small_dir).collect()
    by_payer = collections.defaultdict(list)
    for r in lines:
        payer = r.payer_name.strip().upper() if r.payer_name is not None else None
        try:
            paid = decimal.Decimal(r.paid.replace(",", "")) if r.paid else None
        except decimal.InvalidOperation:
            paid = None
        if paid is not None:
            by_payer[payer].append(float(paid))
    got = {r.payer: r for r in claims.approx_paid_quantiles_by_payer(spark, small_dir).collect()}
    assert set(got) == set(by_payer)
    for payer, values in by_payer.items():
        values.sort()
        assert got[payer].n == len(values)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            want = _nearest_rank(values, q)
            assert abs(getattr(got[payer], name) - want) <= 0.05 * abs(want)
