"""Column expressions that take HL7 v2 message text apart.

A message is text whose segments are separated by CR, LF or CRLF, whose
fields are separated by ``|`` and whose components by ``^``. Everything here
works on a single row with Spark's array functions (``split``, ``transform``,
``filter``), so parsing is a narrow, shuffle-free projection that scales with
the number of executors and never calls Python.

Terms used below:

* *lines*: ``array<string>`` of the message's lines, CR turned into LF, each
  stripped of Unicode white space (empty lines are kept, so positions match
  the text);
* *segments*: ``array<struct<pos: int, f: array<string>>>``, one per line,
  where ``f`` holds the fields ``f0, f1, ...`` and ``f0`` is the segment name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinical_lake.functions.text import strip_ws

NOT_AVAILABLE = "N/A"


def decode_payload(value: Column) -> Column:
    """Binary payload decoded as UTF-8 text (NULL stays NULL)."""
    return value.cast("string")


def message_lines(text: Column) -> Column:
    """Stripped lines of a message; CR counts as a line end."""
    return F.transform(F.split(F.replace(text, F.lit("\r"), F.lit("\n")), "\n", -1), strip_ws)


def split_fields(line: Column) -> Column:
    """Fields of one line, empty trailing fields included."""
    return F.split(line, r"\|", -1)


def kept_lines(lines: Column) -> Column:
    """Lines that are not empty after stripping."""
    return F.filter(lines, lambda x: x != "")


def segments(lines: Column) -> Column:
    """Lines as ``struct(pos, f)`` with the 0-based line position."""
    return F.transform(lines, lambda x, i: F.struct(i.alias("pos"), split_fields(x).alias("f")))


def named_segments(lines: Column, names: list[str]) -> Column:
    """Segments of the given names only, with their line positions.

    Lines are matched on their text before the first ``|`` and only the
    matching ones are split into fields, so long lines of other segments
    (free-text notes) are never split.
    """
    numbered = F.transform(lines, lambda x, i: F.struct(i.alias("pos"), x.alias("line")))
    wanted = F.filter(numbered, lambda s: F.substring_index(s["line"], "|", 1).isin(names))
    return F.transform(wanted, lambda s: F.struct(s["pos"].alias("pos"), split_fields(s["line"]).alias("f")))


def seg_name(seg: Column) -> Column:
    return F.get(seg["f"], 0)


def field(seg: Column, n: int) -> Column:
    """Field ``f<n>`` of a segment; a missing field or segment gives NULL."""
    return F.get(seg["f"], n)


def field_or_empty(seg: Column, n: int) -> Column:
    return F.coalesce(field(seg, n), F.lit(""))


def first_segment(segs: Column, name: str) -> Column:
    """First segment called ``name`` (case-sensitive), or NULL."""
    return F.get(F.filter(segs, lambda s: seg_name(s) == name), 0)


def last_segment(segs: Column, name: str) -> Column:
    """Last segment called ``name`` (case-sensitive), or NULL."""
    return F.try_element_at(F.filter(segs, lambda s: seg_name(s) == name), F.lit(-1))


def hl7_field(segs: Column, path: str) -> Column:
    """Field by its HL7 number, such as ``PID-5`` or ``MSH-10``.

    The first segment of the type is used. MSH-n is ``f(n-1)``, because the
    field separator itself is MSH-1. An absent segment gives ``N/A``, a
    present segment without the field gives an empty string.
    """
    name, number = path.split("-")
    index = int(number) - 1 if name == "MSH" else int(number)
    seg = first_segment(segs, name)
    return F.when(seg.isNull(), F.lit(NOT_AVAILABLE)).otherwise(field_or_empty(seg, index))


def starts_as_message(lines: Column) -> Column:
    """Whether the first non-empty stripped line starts with ``MSH|``."""
    first = F.get(kept_lines(lines), 0)
    return F.coalesce(F.startswith(first, F.lit("MSH|")), F.lit(False))


def event_time(msh7: Column) -> Column:
    """MSH-7 as a UTC timestamp when its first 14 characters are a valid
    ``yyyyMMddHHmmss``; otherwise NULL."""
    head = F.substring(msh7, 1, 14)
    return F.when(
        head.rlike(r"^[0-9]{14}$"), F.try_to_timestamp(head, F.lit("yyyyMMddHHmmss"))
    )
