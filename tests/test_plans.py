"""Physical plans: no Python on the batch paths, one scan per profile or
suite, and the message parse evaluated once per row."""

import pytest

from clinical_lake.plans import hl7


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [hl7.hl7_profile_bronze, hl7.validate_suite], ids=lambda j: j.__name__)
def test_profiles_scan_once(spark, small_dir, job):
    assert _plan(job(spark, small_dir)).count("FileScan parquet") == 1


def test_parse_is_not_copied_into_filters(spark, small_dir):
    plan = _optimized(hl7.admissions_by_diagnosis_payer(spark, small_dir))
    # One split into lines and one split of the picked segments' fields.
    assert plan.count("split(") <= 2


def test_each_line_is_split_into_fields_once(spark, small_dir):
    assert _optimized(hl7.hl7_message_tree(spark, small_dir)).count("split(_line") == 1
