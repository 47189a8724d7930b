"""Record linkage on a few made-up people."""

import pytest

from clinical_lake.operators.linkage import link_people

COLUMNS = "no string, last_name string, first_name string, dob string, gender string, phone string"
# Made up for the test; the text before the dash names the person.
RECORDS = [
    ("ana-1", "Marlow", "Ana", "19800102", "F", "(555) 010-0001"),
    ("ana-2", "aMrlow", "Ana", "1980-01-02", "F", ""),  # letters swapped
    ("ana-3", "Ana", "Marlow", "", "F", "5550100001"),  # names swapped
    ("ana-4", "MARLOW", "ANA", "198001020830", None, None),  # with a time
    ("bea-1", "Marlow", "Bea", "19800102", "F", "5550100001"),  # a twin at the same number
    ("bea-2", "Marlow", "Bea", "19800102", "F", "5550100001"),
    ("old-1", "Quill", "Tom", "19400505", "M", "5550100002"),  # father and son
    ("old-2", "Quill", "Tom", "19400505", "M", "5550100002"),
    ("son-1", "Quill", "Tom", "19700606", "M", "5550100002"),
    ("son-2", "Quill", "Tom", "19700606", "M", "5550100003"),  # moved out
    ("zoe-1", "Éclair", "Zoë", "20990101", "F", None),  # a date to come tells nothing
    ("zoe-2", "Éclair", "Zoë", "19901231", "U", "123"),
    ("nil-1", None, None, None, None, None),
    ("one-1", None, None, None, None, None),
    ("two-1", "", " ", "18500101", "M", ""),
]


def _groups(linked):
    found = {}
    for r in linked.collect():
        found.setdefault(r.person, []).append(r.no)
    return sorted(sorted(group) for group in found.values())


def _expected(numbers):
    people = {}
    for no in numbers:
        people.setdefault(no.split("-")[0], []).append(no)
    return sorted(sorted(group) for group in people.values())


@pytest.fixture(scope="module")
def crowd():
    """Many people with names of their own, beside those who share a common one."""
    others = [(f"x{i}-1", "".join(chr(97 + int(d)) for d in f"{i:04}"), f"K{chr(107 + i % 10)}", "", "M", "") for i in range(1000, 1100)]
    smiths = [(f"s{i}-1", "Smith", "Jo" if i % 2 else f"Pat{'abcdefghij'[i % 10]}", "", "F", f"55502{i:05}") for i in range(400)]
    return others + smiths


def test_people_are_told_apart(spark):
    assert _groups(link_people(spark.createDataFrame(RECORDS, COLUMNS), "2025-12-31")) == _expected(r[0] for r in RECORDS)


def test_a_common_name_alone_links_nobody(spark, crowd):
    jos = [(f"j{i}-1", "Smythe", "Jo", "", "F", "") for i in range(3)] + [(f"k{i}-1", "Smythe", f"Q{'abcdefghij'[i % 10]}", "19800101", "F", f"55503{i:05}") for i in range(400)]
    linked = link_people(spark.createDataFrame(crowd + jos, COLUMNS), "2025-12-31")
    people = {r.no: r.person for r in linked.collect()}
    assert len({people[f"j{i}-1"] for i in range(3)}) == 3


def test_no_records_and_further_columns(spark):
    records = spark.createDataFrame([(*r, 1, 2) for r in RECORDS], COLUMNS + ", id int, records int")
    linked = link_people(records, "2025-12-31")
    assert linked.columns == [*records.columns, "person"] and linked.count() == len(RECORDS)
    assert link_people(records.limit(0), "2025-12-31").count() == 0
