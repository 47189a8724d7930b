"""Periods answered from daily summaries against exact figures."""

import datetime
from math import ceil

from pyspark.sql import functions as F

from clinical_lake.functions import hl7 as H
from clinical_lake.operators import hl7 as O
from clinical_lake.plans import activity
from clinical_lake.plans.hl7 import feed, feed_lateness_by_facility
from clinical_lake.session import Lake


def test_a_month_comes_from_its_daily_summaries(spark, odd_dir, tmp_path):
    rows = O.clean(O.standardize(O.select_fields(feed(spark, odd_dir), "raw", {"facility": "MSH-4", "event_time": "MSH-7"})))
    rows = rows.withColumn("at", H.event_time(F.col("event_time"))).where("at IS NOT NULL").select("facility", "at", "timestamp", "patient_id")
    days = {}
    for r in rows.collect():
        days.setdefault((r.facility, r.at.date()), []).append(((r.timestamp - r.at).total_seconds(), r.patient_id))
    found = activity.active_patients_30_day(spark, odd_dir, Lake(str(tmp_path))).collect()
    known = {(r.facility, r.day) for r in feed_lateness_by_facility(spark, odd_dir).collect()}
    assert len(found) == len(known) and {(r.facility, r.day) for r in found} == known
    for r in found:
        end = datetime.date.fromisoformat(r.day)
        period = [x for back in range(30) for x in days.get((r.facility, end - datetime.timedelta(back)), [])]
        delays, patients = sorted(d for d, _ in period), len({p for _, p in period} - {None, ""})
        assert r.messages == len(period) and abs(r.patients - patients) <= max(1, 0.05 * patients)
        low, high = (delays[ceil(p * len(delays) / 100) - 1] for p in (94, 96))
        assert low - 0.001 <= r.delay_p95 <= high + 0.001
