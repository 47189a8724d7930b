"""HL7 v2 message operators: DataFrame in, DataFrame out.

Each operator takes a DataFrame with a text column of messages and adds or
derives columns with Spark's own expressions (see
:mod:`clinical_lake.functions.hl7`). They are narrow transformations: no
shuffle, one row in gives one row out (or, for the long layouts, a fixed
explosion of that row), so they work unchanged on batch tables and on
streams.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clinical_lake.functions import hl7 as H
from clinical_lake.functions.dates import age_at
from clinical_lake.functions.text import first_component, reformat_dob, simplify_patient_id

# The fixed standard record, in column order.
STANDARD_COLUMNS = [
    "sending_facility",
    "message_datetime",
    "patient_id",
    "last_name",
    "first_name",
    "dob",
    "gender",
    "provider_id",
    "primary_diagnosis_code",
    "claim_id",
    "payer_name",
    "claim_start_date",
    "claim_end_date",
]
STANDARD_SCHEMA = StructType([StructField(c, StringType(), True) for c in STANDARD_COLUMNS])

# Fields picked by hl7_select_fields, by HL7 number.
DEFAULT_FIELD_PATHS = {
    "facility": "MSH-4",
    "event_time": "MSH-7",
    "message_type": "MSH-9",
    "control_id": "MSH-10",
    "patient_ref": "PID-3",
    "patient_name": "PID-5",
    "attending": "PV1-7",
    "policy_no": "IN1-36",
}

_USED_SEGMENTS = ["MSH", "PID", "PV1", "DG1", "IN1", "IN2"]


def _tmp(name: str) -> str:
    return f"__hl7_{name}"


def _emit(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Output freshly parsed ``columns`` through a one-row generator.

    Catalyst pushes filters through projections by substituting the
    projected expressions, which would copy the whole message parse into
    every later predicate on a parsed column (and again for each nested
    reference). A filter cannot move below a generator that produces the
    columns it tests, so parsing stays a single evaluation per row; the
    generator emits exactly one row per input row and adds no shuffle.
    """
    keep = [F.col(f"`{c}`") for c in df.columns if c not in columns]
    return df.select(*keep, F.inline(F.array(F.struct(*[F.col(c) for c in columns]))))


def standardize(df: DataFrame, text_col: str = "raw") -> DataFrame:
    """Append the 13 standard-record columns parsed from ``text_col``.

    Rules, line by line in message order (a later line overwrites earlier
    settings): PID sets patient_id (f3), last and first name (components 1
    and 2 of f5), dob (f7) and gender (f8); PV1 sets provider_id (f7) and
    sending_facility (f3); DG1 sets primary_diagnosis_code (f3); MSH sets
    sending_facility (f4) and message_datetime (f6). Only the first IN1 sets
    claim_id (f36), payer_name (f4) and message_datetime (f12), and only the
    first IN2 sets claim_start_date (f2) and claim_end_date (f3). Unset
    columns are empty strings; a NULL message gives 13 NULLs.

    Several column names do not describe what they hold (claim_start_date is
    IN2-2, the insured's SSN); they are kept for compatibility, and
    :func:`select_fields` picks true HL7 fields.
    """
    text = F.col(text_col)
    segs = F.col(_tmp("segs"))
    out = df.withColumn(_tmp("segs"), H.named_segments(H.message_lines(text), _USED_SEGMENTS))
    in1 = H.first_segment(segs, "IN1")
    out = out.withColumns(
        {
            _tmp("pid"): H.last_segment(segs, "PID"),
            _tmp("pv1"): H.last_segment(segs, "PV1"),
            _tmp("dg1"): H.last_segment(segs, "DG1"),
            _tmp("in1"): in1,
            _tmp("in2"): H.first_segment(segs, "IN2"),
            _tmp("fac"): F.try_element_at(
                F.filter(segs, lambda s: H.seg_name(s).isin("MSH", "PV1")), F.lit(-1)
            ),
            _tmp("time"): F.try_element_at(
                F.filter(segs, lambda s: (H.seg_name(s) == "MSH") | (s["pos"] == in1["pos"])),
                F.lit(-1),
            ),
        }
    )
    pid, pv1, dg1 = F.col(_tmp("pid")), F.col(_tmp("pv1")), F.col(_tmp("dg1"))
    in1c, in2, fac, time = (F.col(_tmp(n)) for n in ("in1", "in2", "fac", "time"))
    name = H.field_or_empty(pid, 5)
    values = {
        "sending_facility": F.when(H.seg_name(fac) == "MSH", H.field_or_empty(fac, 4)).otherwise(
            H.field_or_empty(fac, 3)
        ),
        "message_datetime": F.when(H.seg_name(time) == "MSH", H.field_or_empty(time, 6)).otherwise(
            H.field_or_empty(time, 12)
        ),
        "patient_id": H.field_or_empty(pid, 3),
        "last_name": F.split_part(name, F.lit("^"), F.lit(1)),
        "first_name": F.split_part(name, F.lit("^"), F.lit(2)),
        "dob": H.field_or_empty(pid, 7),
        "gender": H.field_or_empty(pid, 8),
        "provider_id": H.field_or_empty(pv1, 7),
        "primary_diagnosis_code": H.field_or_empty(dg1, 3),
        "claim_id": H.field_or_empty(in1c, 36),
        "payer_name": H.field_or_empty(in1c, 4),
        "claim_start_date": H.field_or_empty(in2, 2),
        "claim_end_date": H.field_or_empty(in2, 3),
    }
    out = out.withColumns({c: F.when(text.isNotNull(), v) for c, v in values.items()})
    out = out.drop(*[_tmp(n) for n in ("segs", "pid", "pv1", "dg1", "in1", "in2", "fac", "time")])
    return _emit(out, STANDARD_COLUMNS)


def standard_json(df: DataFrame, text_col: str = "raw", out_col: str = "record_json") -> DataFrame:
    """The standard record as one JSON object string per message.

    A NULL message gives ``{"error": "..."}`` instead of a record.
    """
    parsed = standardize(df, text_col)
    record = F.to_json(F.struct(*[F.col(c) for c in STANDARD_COLUMNS]))
    error = F.to_json(F.struct(F.lit("message is NULL").alias("error")))
    return parsed.withColumn(
        out_col, F.when(F.col(text_col).isNotNull(), record).otherwise(error)
    ).drop(*STANDARD_COLUMNS)


def json_to_columns(df: DataFrame, json_col: str = "record_json") -> DataFrame:
    """Parse standard-record JSON with the fixed schema and flatten it.

    A missing key gives NULL, so an error object gives 13 NULLs.
    """
    tmp = _tmp("rec")
    return (
        df.withColumn(tmp, F.from_json(F.col(json_col), STANDARD_SCHEMA))
        .drop(json_col)
        .select("*", *[F.col(f"{tmp}.{c}").alias(c) for c in STANDARD_COLUMNS])
        .drop(tmp)
    )


def select_fields(
    df: DataFrame,
    text_col: str = "raw",
    paths: Mapping[str, str] = DEFAULT_FIELD_PATHS,
) -> DataFrame:
    """Append one column per ``{name: "SEG-n"}`` picked by HL7 field number.

    The first segment of each type is used; an absent segment gives ``N/A``,
    a missing field an empty string, and a NULL message NULL.
    """
    text = F.col(text_col)
    segs = F.col(_tmp("segs"))
    names = sorted({path.split("-")[0] for path in paths.values()})
    out = df.withColumn(_tmp("segs"), H.named_segments(H.message_lines(text), names))
    out = out.withColumns(
        {name: F.when(text.isNotNull(), H.hl7_field(segs, path)) for name, path in paths.items()}
    )
    return _emit(out.drop(_tmp("segs")), list(paths))


def message_tree(df: DataFrame, text_col: str = "raw", keep: Sequence[str] = ()) -> DataFrame:
    """Every field of every message as a long table.

    One row per (message, non-empty line, field n >= 1): ``segment_pos``
    counts kept lines from 1, ``segment`` is the line's f0, ``field_no`` is n
    (no MSH offset) and ``value`` is the field text. NULL messages and lines
    without a ``|`` give no rows.
    """
    lines = H.kept_lines(H.message_lines(F.col(text_col)))
    per_line = df.select(*keep, F.posexplode(lines).alias("_pos", "_line"))
    # What stands beside a generator is evaluated for each row that it gives, so
    # the columns of a line are made before its fields become rows.
    named = per_line.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("segment_pos"),
        F.substring_index("_line", "|", 1).alias("segment"),
        "_line",
    )
    fields = F.posexplode(H.split_fields(F.col("_line"))).alias("field_no", "value")
    return named.select(*keep, "segment_pos", "segment", fields).where("field_no > 0")


def raw_fallback(df: DataFrame, text_col: str = "raw") -> DataFrame:
    """Append ``parsed`` and ``payload``.

    A message whose first non-empty line starts with ``MSH|`` becomes a JSON
    array of its non-empty lines, each an array of its fields; any other text
    is wrapped as ``{"hl7_raw": text}``. A NULL message gives NULLs.
    """
    text = F.col(text_col)
    lines = F.col(_tmp("lines"))
    out = df.withColumn(_tmp("lines"), H.message_lines(text))
    parsed = H.starts_as_message(lines)
    tree = F.to_json(F.transform(H.kept_lines(lines), H.split_fields))
    wrapped = F.to_json(F.struct(text.alias("hl7_raw")))
    return out.withColumns(
        {
            "parsed": F.when(text.isNotNull(), parsed),
            "payload": F.when(text.isNotNull(), F.when(parsed, tree).otherwise(wrapped)),
        }
    ).drop(_tmp("lines"))


def malformed_reason(text: Column) -> Column:
    """``null_payload``, ``not_hl7`` or NULL for a record that is a message."""
    return F.when(text.isNull(), F.lit("null_payload")).when(
        ~H.starts_as_message(H.message_lines(text)), F.lit("not_hl7")
    )


def clean(df: DataFrame) -> DataFrame:
    """Bronze to silver cleaning of the standard record.

    dob ``yyyyMMdd`` becomes ``yyyy-MM-dd``; patient_id keeps the text before
    ``^^^``; sending_facility, provider_id and primary_diagnosis_code keep
    their first ``^`` component. All other columns pass unchanged.
    """
    return df.withColumns(
        {
            "dob": reformat_dob(F.col("dob")),
            "patient_id": simplify_patient_id(F.col("patient_id")),
            "sending_facility": first_component(F.col("sending_facility")),
            "provider_id": first_component(F.col("provider_id")),
            "primary_diagnosis_code": first_component(F.col("primary_diagnosis_code")),
        }
    )


def with_age(df: DataFrame, as_of: str = "2025-01-01", dob_col: str = "dob") -> DataFrame:
    """Append ``age`` in whole years at ``as_of`` (NULL for an invalid dob)."""
    return df.withColumn("age", age_at(F.col(dob_col), as_of))


def message_key(df: DataFrame, text_col: str = "raw") -> DataFrame:
    """Append ``facility`` (MSH-4) and ``control_id`` (MSH-10)."""
    return select_fields(df, text_col, {"facility": "MSH-4", "control_id": "MSH-10"})


def has_message_key() -> Column:
    """A usable sender key: facility and control ID present and not N/A."""
    ok = F.lit(True)
    for c in ("facility", "control_id"):
        ok = ok & F.col(c).isNotNull() & (F.col(c) != "") & (F.col(c) != H.NOT_AVAILABLE)
    return ok
