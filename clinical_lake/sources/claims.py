"""Claims members: landed archive members and their pipe-delimited lines.

``claim_files`` lists archive members (``file_id``, ``archive_name``,
``member_name``, ``source_url``, ``landed_at``) and ``claim_lines`` holds
their text lines (``file_id``, ``line_no`` from 1, ``line``). Line 1 of a
member is its header; fields are separated by ``|`` with no quoting, and an
empty field means no value.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinical_lake.functions.text import blank_to_null

SOURCE_FILE_ID = "source_file_id"
SOURCE_LINE_NO = "source_line_no"


def field_count(line: Column, sep: str = "|") -> Column:
    """Number of ``sep``-separated fields of a line."""
    return F.size(F.split(line, re.escape(sep), -1))


def _header_text(line: Column) -> Column:
    # Trailing white space after the last header name is not part of it.
    return F.rtrim(line)


def header_names(lines: DataFrame, sep: str = "|") -> list[str]:
    """Column names from the members' header lines.

    Only the distinct header texts reach the driver (one row per layout, not
    per member). All members must share one layout.
    """
    headers = [
        r[0]
        for r in lines.where(F.col("line_no") == 1)
        .select(_header_text(F.col("line")).alias("h"))
        .distinct()
        .limit(2)
        .collect()
    ]
    if not headers:
        raise ValueError("no claims member has a header line")
    if len(headers) > 1:
        raise ValueError(f"claims members disagree on their header: {headers!r}")
    return headers[0].split(sep)


def layouts(lines: DataFrame, sep: str = "|") -> list[list[str]]:
    """The column names of every layout that the members use, the one of most
    members first. One row per distinct header reaches the driver."""
    headers = lines.where(F.col("line_no") == 1).groupBy(_header_text(F.col("line")).alias("header")).count()
    found = [r.header.split(sep) for r in headers.orderBy(F.desc("count"), "header").collect()]
    for names in found:
        if len(set(names)) < len(names):
            raise ValueError(f"a claims member repeats a column name in its header: {names!r}")
    return found


def parse_mixed_lines(lines: DataFrame, known: Sequence[Sequence[str]], sep: str = "|") -> DataFrame:
    """:func:`parse_lines` for members of several ``known`` layouts: the columns
    of all, united by name, NULL where a member's own layout lacks one. Lines
    of a member without a known header keep only where they came from."""
    columns = list(dict.fromkeys(name for names in known for name in names))
    headers = F.array(*[F.lit(sep.join(names)) for names in known])
    number = F.nullif(F.array_position(headers, _header_text(F.col("line"))), F.lit(0)).cast("int") - 1
    member = lines.where(F.col("line_no") == 1).select("file_id", number.alias("_layout"))
    fields = F.split(F.col("line"), re.escape(sep), -1)

    def place(name: str) -> Column:
        at = F.array(*[F.lit(names.index(name) if name in names else None).cast("int") for names in known])
        return F.get(at, F.col("_layout"))

    data = lines.where(F.col("line_no") > 1).join(member.dropDuplicates(["file_id"]), "file_id", "left")
    return data.withColumn("_fields", fields).select(
        *[blank_to_null(F.get("_fields", place(name))).alias(name) for name in columns],
        F.col("file_id").alias(SOURCE_FILE_ID),
        F.col("line_no").alias(SOURCE_LINE_NO),
    )


def parse_lines(lines: DataFrame, columns: Sequence[str], sep: str = "|") -> DataFrame:
    """Data lines as one string column per header name.

    Every line after the header becomes one row, well-formed or not: a short
    line leaves its last columns NULL and extra fields are ignored. Empty
    fields are NULL; any other text, white space included, is kept as it is,
    as a delimited-file reader keeps it. ``source_file_id`` and
    ``source_line_no`` say where the row came from.
    """
    fields = F.split(F.col("line"), re.escape(sep), -1)
    return lines.where(F.col("line_no") > 1).select(
        *[blank_to_null(F.get(fields, i)).alias(name) for i, name in enumerate(columns)],
        F.col("file_id").alias(SOURCE_FILE_ID),
        F.col("line_no").alias(SOURCE_LINE_NO),
    )


def member_stats(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Size, record and column counts of every member, in one pass.

    ``filesize_bytes`` counts each line's UTF-8 bytes plus one line end,
    ``num_records`` the lines after the header and ``num_columns`` the fields
    of line 1. The line aggregate is grouped by ``file_id`` with partial
    aggregation before the shuffle, then joined to the member list, so a
    member without lines reports zeros.
    """
    per_member = lines.groupBy("file_id").agg(
        F.sum(F.octet_length("line") + 1).alias("filesize_bytes"),
        F.count("*").alias("_lines"),
        F.max(F.when(F.col("line_no") == 1, field_count(F.col("line")))).alias("num_columns"),
    )
    return files.join(per_member, "file_id", "left").select(
        "file_id",
        F.col("member_name").alias("filename"),
        "archive_name",
        "source_url",
        F.coalesce("filesize_bytes", F.lit(0)).cast("bigint").alias("filesize_bytes"),
        F.greatest(F.coalesce(F.col("_lines") - 1, F.lit(0)), F.lit(0))
        .cast("bigint")
        .alias("num_records"),
        F.coalesce("num_columns", F.lit(0)).cast("int").alias("num_columns"),
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their member's header.

    The expected count comes from each member's line 1, joined back on
    ``file_id``; the header side is one row per member.
    """
    expected = lines.where(F.col("line_no") == 1).select(
        "file_id", field_count(F.col("line")).alias("expected")
    )
    data = lines.where(F.col("line_no") > 1).withColumn("fields", field_count(F.col("line")))
    return (
        data.join(expected, "file_id", "inner")
        .where(F.col("fields") != F.col("expected"))
        .select("file_id", "line_no", "line", F.col("fields").cast("int"), F.col("expected").cast("int"))
    )
