"""Column-name and schema operators: renames, sanitizing, sparse columns.

Renames and sanitizing are metadata-only projections (one ``toDF``), so they
cost nothing per row. Dropping sparse columns needs one aggregate pass,
because which columns survive depends on the data.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


@dataclass(frozen=True)
class Mapping:
    """One rename: ``source_column`` (exact, case-sensitive) to ``standard_column``."""

    seq: int
    source_column: str
    standard_column: str


def mappings_for(config: DataFrame, source: str) -> list[Mapping]:
    """The renames of one source in ``seq`` order from a mapping table
    (``source, seq, source_column, standard_column``).

    Only the rows of ``source`` reach the driver: a config of a few rows.
    """
    rows = (
        config.where(F.col("source") == source)
        .select("seq", "source_column", "standard_column")
        .distinct()
        .orderBy("seq")
        .collect()
    )
    return [Mapping(r["seq"], r["source_column"], r["standard_column"]) for r in rows]


def check_unique(names: Sequence[str]) -> None:
    seen: dict[str, int] = {}
    for i, n in enumerate(names):
        if n in seen:
            raise ValueError(
                f"duplicate output column name {n!r} at positions {seen[n] + 1} and {i + 1}"
            )
        seen[n] = i


def renamed_names(columns: Sequence[str], mappings: Iterable[Mapping]) -> list[str]:
    """Apply renames in order; a rename of an absent name is skipped and a
    later rename may chain onto an earlier result. Positions never move."""
    names = list(columns)
    for m in mappings:
        if m.source_column in names:
            names[names.index(m.source_column)] = m.standard_column
    check_unique(names)
    return names


# Characters not allowed in stored column names; each becomes one underscore.
FORBIDDEN_NAME_CHARS = " ,;{}()=\n\t"
_FORBIDDEN = re.compile("[" + re.escape(FORBIDDEN_NAME_CHARS) + "]")


def sanitized_names(columns: Sequence[str]) -> list[str]:
    """Replace each forbidden character by ``_``; nothing else changes."""
    names = [_FORBIDDEN.sub("_", c) for c in columns]
    check_unique(names)
    return names


def rename_by_mapping(df: DataFrame, mappings: Iterable[Mapping]) -> DataFrame:
    return df.toDF(*renamed_names(df.columns, mappings))


def sanitize_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*sanitized_names(df.columns))


def unify(df: DataFrame, mappings: Iterable[Mapping]) -> DataFrame:
    """Rename by the mapping config, then sanitize the names."""
    return df.toDF(*sanitized_names(renamed_names(df.columns, mappings)))


_NAME_REPORT = StructType(
    [
        StructField("position", IntegerType(), False),
        StructField("input_name", StringType(), False),
        StructField("output_name", StringType(), False),
    ]
)


def name_report(spark: SparkSession, before: Sequence[str], after: Sequence[str]) -> DataFrame:
    """``(position, input_name, output_name)`` rows of a rename."""
    return spark.createDataFrame(
        [(i + 1, a, b) for i, (a, b) in enumerate(zip(before, after))], _NAME_REPORT
    )


_SPARSE_REPORT = StructType(
    [
        StructField("column_name", StringType(), False),
        StructField("rows", LongType(), False),
        StructField("null_count", LongType(), False),
        StructField("dropped", BooleanType(), False),
    ]
)


def sparse_columns(df: DataFrame, threshold: float = 0.9) -> tuple[list[str], DataFrame]:
    """Columns that are more than ``threshold`` NULL, and a per-column report.

    One aggregate pass counts rows and NULLs of every column; the single
    result row comes back to the driver to decide the new schema. The test
    is exact (``null_count > threshold * rows`` in rationals), so exactly
    90 percent NULL stays; with no rows nothing is dropped.
    """
    from fractions import Fraction

    limit = Fraction(str(threshold))
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)
    ]
    row = df.agg(*aggs).collect()[0]
    rows = int(row["__rows"])
    report, dropped = [], []
    for i, c in enumerate(df.columns):
        nulls = int(row[f"__n{i}"])
        drop = rows > 0 and nulls * limit.denominator > limit.numerator * rows
        if drop:
            dropped.append(c)
        report.append((c, rows, nulls, drop))
    return dropped, df.sparkSession.createDataFrame(report, _SPARSE_REPORT)


def drop_sparse(df: DataFrame, threshold: float = 0.9) -> tuple[DataFrame, DataFrame]:
    """``df`` without its sparse columns, and the per-column report."""
    dropped, report = sparse_columns(df, threshold)
    return df.drop(*dropped), report


_SCHEMA_REPORT = StructType(
    [
        StructField("position", IntegerType(), False),
        StructField("column_name", StringType(), False),
        StructField("data_type", StringType(), False),
        StructField("nullable", BooleanType(), False),
    ]
)


def describe_schema(df: DataFrame) -> DataFrame:
    """``(position, column_name, data_type, nullable)`` of each column."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString().lower(), bool(f.nullable))
        for i, f in enumerate(df.schema.fields)
    ]
    return df.sparkSession.createDataFrame(rows, _SCHEMA_REPORT)
