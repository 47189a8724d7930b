"""Stays, readmissions and coverage from a few made-up messages."""

import datetime

import pytest
from clinical_lake.plans import stays
from clinical_lake.sources.feed import FEED_SCHEMA

# Facility, control ID, type, day and hour of November 2025, patient, payer.
MESSAGES = [
    ("NORTH", "1", "ADT^A01", "0108", "77", "Acme"),
    ("NORTH", "2", "ADT^A03", "0310", "77", " ACME "),
    ("NORTH", "3", "ADT^A03", "0410", "77", "Acme"),
    ("SOUTH", "1", "ADT^A01", "0509", "77", "Best"),
    ("SOUTH", "2", "ADT^A01", "0609", "77", "Acme"),
    ("SOUTH", "3", "ADT^A03", "0609", "77", ""),
    ("NORTH", "4", "ADT^A03", "0101", "88", "Acme"),
    ("NORTH", "5", "ADT^A01", "0102", "88", "Acme"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("stays"))
    rows = []
    for offset, (facility, control, kind, at, patient, payer) in enumerate(MESSAGES * 2):
        text = f"MSH|^~\\&|A|{facility}|||202511{at}0000||{kind}|{control}\rPID|1||{patient}^^^X^MR\rIN1|1|P|1|{payer}"
        rows.append(("t", 0, offset, datetime.datetime(2025, 12, 1), bytearray(text.encode())))
    spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(f"{path}/hl7_feed.parquet")
    return path


def test_a_discharge_ends_the_admission_before_it(spark, folder):
    found = {(r.facility, r.control_id): (r.discharged and r.discharged.day, r.hours) for r in stays.hospital_stays(spark, folder).collect()}
    assert found == {("NORTH", "1"): (3, 50), ("SOUTH", "1"): (None, None), ("SOUTH", "2"): (6, 0), ("NORTH", "5"): (None, None)}


def test_readmissions_count_at_any_facility(spark, folder):
    found = {r.facility: (r.discharges, r.readmitted, r.rate) for r in stays.readmissions_30_day(spark, folder).collect()}
    assert found == {"NORTH": (1, 1, 1.0), "SOUTH": (1, 0, 0.0)}


def test_a_returning_payer_starts_a_new_span(spark, folder):
    rows = sorted(stays.patient_coverage_history(spark, folder).where("patient_id = '77'").collect(), key=lambda r: r.span)
    assert [(r.span, r.valid_from.day, r.valid_to and r.valid_to.day, r.messages) for r in rows] == [(1, 1, 5, 3), (2, 5, 6, 1), (3, 6, None, 1)]
    assert rows[0].payer == rows[2].payer != rows[1].payer


def _census(rows):
    """The census by looking at every second at which something happens."""
    found = {}
    day = datetime.timedelta(days=1)
    for facility in {r[0] for r in rows}:
        here = [(p, a, d or datetime.datetime.max) for f, p, a, d in rows if f == facility]
        times = {t for _, a, d in here for t in (a, d) if t != datetime.datetime.max}

        def inside(at):
            return len({p for p, a, d in here if a <= at < d})

        for start in {datetime.datetime(t.year, t.month, t.day) for t in times}:
            of_day = [t for t in times if start <= t < start + day]
            came, went = (sum(start <= r[n] < start + day for r in here if r[n] != datetime.datetime.max) for n in (1, 2))
            peak = max(map(inside, [start, *of_day]))
            found[facility, f"{start:%Y-%m-%d}"] = (came, went, inside(start + day - datetime.timedelta(seconds=1)), peak)
    return found


def _found(counted):
    return {(r.facility, r.day): (r.admissions, r.discharges, r.overnight, r.peak) for r in counted.collect()}


def test_census_counts_patients_once_and_leavers_first(spark):
    def at(day, hour):
        return datetime.datetime(2025, 11, day, hour)

    rows = [
        ("N", "a", at(1, 8), at(3, 0)),  # leaves at midnight
        ("N", "b", at(3, 0), at(3, 9)),  # comes at that moment
        ("N", "c", at(3, 9), at(3, 9)),  # leaves at once
        ("N", "d", at(1, 9), None),
        ("N", "d", at(2, 9), at(4, 9)),  # within the open stay
        ("S", "a", at(1, 8), at(2, 8)),
        ("S", "a", at(1, 9), at(5, 8)),  # overlaps the stay before
        ("S", "a", at(5, 8), at(6, 8)),
        ("S", "e", at(5, 8), at(5, 20)),
    ]
    counted = stays.census(spark.createDataFrame(rows, "facility string, patient_id string, admitted timestamp, discharged timestamp"))
    assert _found(counted) == _census(rows)


def test_census_of_the_feed(spark, small_dir):
    rows = [(r.facility, r.patient_id, r.admitted, r.discharged) for r in stays.hospital_stays(spark, small_dir).collect()]
    assert rows and _found(stays.hospital_census(spark, small_dir)) == _census(rows)
