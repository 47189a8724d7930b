"""Claims against landings, admissions and coverage, compared with plain Python."""

from decimal import Decimal

import pytest

from clinical_lake.plans import billing, claims, restatement, stays
from clinical_lake.plans.common import table
from clinical_lake.session import Lake

ZERO = (0, 0, 0, Decimal(0))


def _recounted(files, lines):
    """The log and the last summary, by counting all lines anew after every landing."""
    current, before, log = {}, {}, []
    for at in sorted({f.landed_at for f in files}):
        members = {f.file_id for f in files if f.landed_at == at}
        for line in sorted((x for x in lines if x.file_id in members), key=lambda x: (x.file_id, x.place)):
            if line.claim_no is not None and line.line_no is not None:
                current[line.claim_no, line.line_no] = line
        groups = {}
        for line in current.values():
            groups.setdefault((line.payer, line.month), []).append(line)
        now = {
            group: (len({x.claim_no for x in some}), len({x.patient for x in some} - {None}), len(some), sum((x.paid_amount or 0 for x in some), Decimal(0)))
            for group, some in groups.items()
        }
        for group in now.keys() | before.keys():
            new, old = now.get(group, ZERO), before.get(group, ZERO)
            if new != old:
                log.append((at, *group, *new, new[3] - old[3]))
        before = now
    return log, {(*group, *figures) for group, figures in before.items()}


def test_every_landing_restates_the_summary(spark, odd_dir, tmp_path):
    files, lines = table(spark, odd_dir, "claim_files"), claims.summary_lines(claims.bronze_rows(spark, odd_dir))
    log, summary = _recounted(files.collect(), lines.collect())
    at_once, by_landing = Lake(str(tmp_path / "once")), Lake(str(tmp_path / "each"))
    found = [tuple(r) for r in restatement.claims_restatement_log(spark, odd_dir, at_once).collect()]
    assert len(found) == len(log) and set(found) == set(log)
    times = sorted({f.landed_at for f in files.collect()})
    for at in [times[len(times) // 2], *times[-2:], times[-1]]:
        again = restatement.restate(spark, by_landing, files.where(files.landed_at <= at), lines)
    assert again.count() == 0  # taken before
    assert {tuple(r) for r in restatement.whole_log(spark, by_landing).collect()} == set(log)
    assert {tuple(r) for r in restatement.current_summary(spark, by_landing).collect()} == summary
    assert {tuple(r) for r in claims.claims_summary(spark, odd_dir).collect()} == summary


def test_a_replaced_line_moves_its_figures(spark, tmp_path):
    """Made-up lines: a claim moves to another payer and leaves its group empty."""
    lake = Lake(str(tmp_path))
    schema = "file_id long, place int, claim_no string, line_no string, payer string, month string, patient string, paid_amount decimal(18,2)"
    lines = spark.createDataFrame([(1, 2, "c", "1", "A", None, "p", Decimal(5)), (2, 2, "c", "1", None, "2025-10", "p", None), (3, 2, "c", "1", None, "2025-10", "p", None)], schema)
    members = spark.sql("SELECT id AS file_id, timestamp_seconds(id * 86400) AS landed_at FROM range(1, 4)")
    found = {(r.landed_at.day, *tuple(r)[1:]) for r in restatement.restate(spark, lake, members.where("file_id > 0"), lines).collect()}
    five, none = Decimal(5), Decimal(0)
    assert found == {(2, "A", None, 1, 1, 1, five, five), (3, "A", None, 0, 0, 0, none, -five), (3, None, "2025-10", 1, 1, 1, none, none)}
    with pytest.raises(ValueError, match="landed at"):
        restatement.restate(spark, lake, members.selectExpr("file_id + 10 AS file_id", "landed_at"), lines)


def _number(text):
    return (text or "").lstrip("0")


def test_claim_lines_meet_admissions_and_coverage(spark, odd_dir):
    def day(text):
        known = text and len(text) == 8 and text.isdigit() and "01" <= text[4:6] <= "12"
        return f"{text[:4]}-{text[4:6]}-{text[6:]}" if known else None

    lines = claims.deduped_lines(spark, odd_dir).collect()
    admissions, spans = {}, {}
    for s in stays.hospital_stays(spark, odd_dir).collect():
        admissions.setdefault(_number(s.patient_id), []).append((s.admitted, s.facility, s.control_id))
    for c in stays.patient_coverage_history(spark, odd_dir).collect():
        spans.setdefault(_number(c.patient_id), []).append((c.valid_from, c.patient_id, c.span, c.payer))
    matched = {(r.claim_no, r.line_no): r for r in billing.claims_admission_match(spark, odd_dir).collect()}
    checked = {(r.claim_no, r.line_no): r for r in billing.claims_payer_check(spark, odd_dir).collect()}
    assert len(matched) == len(checked) == len(lines)
    for line in lines:
        patient, first, last = _number(line.member_id) or None, day(line.from_dt), day(line.thru_dt)
        fit = sorted(a for a in admissions.get(patient, []) if first and last and first <= str(a[0].date()) <= last)
        row = matched[line.claim_no, line.line_no]
        assert (row.admissions, (row.admitted, row.facility, row.control_id)) == (len(fit), fit[0] if fit else (None, None, None))
        covered = max((s for s in spans.get(patient, []) if first and str(s[0].date()) <= first), default=(None,))[-1]
        billed = None if line.payer_name is None else line.payer_name.strip().upper()
        row = checked[line.claim_no, line.line_no]
        assert (row.billed_payer, row.covered_payer) == (billed, covered)
        assert row.agrees == (None if billed is None or covered is None else billed == covered)
    assert any(r.admissions for r in matched.values()) and any(r.agrees for r in checked.values())


def test_members_of_several_layouts(spark, odd_dir, tmp_path):
    lines = table(spark, odd_dir, "claim_releases").collect()
    headers = {x.file_id: x.line.rstrip().split("|") for x in lines if x.line_no == 1}
    found = claims.claims_releases_load(spark, odd_dir, Lake(str(tmp_path)))
    assert set(found.columns) == {"source_file_id", "source_line_no"}.union(*headers.values()) and len({tuple(h) for h in headers.values()}) == 2
    rows = {(r.source_file_id, r.source_line_no): {k: v for k, v in r.asDict().items() if v is not None and not k.startswith("source_")} for r in found.collect()}
    assert rows == {(x.file_id, x.line_no): {k: v for k, v in zip(headers[x.file_id], x.line.split("|")) if v} for x in lines if x.line_no > 1}
