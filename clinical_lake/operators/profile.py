"""Table profiles: row counts, NULL counts, key audits and previews.

Each profile is one aggregate over the table (all columns in one pass),
unpivoted to one row per column inside Spark.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name, position, data_type, rows,
    null_count``. An empty string is not NULL."""
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"__n{i}") for i, f in enumerate(fields)],
    )
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString().lower()).alias("data_type"),
            F.col("__rows").cast("bigint").alias("rows"),
            F.col(f"__n{i}").cast("bigint").alias("null_count"),
        )
        for i, f in enumerate(fields)
    ]
    return agg.select(F.inline(F.array(*entries)))


def key_audit(tables: Mapping[str, DataFrame], key: str = "patient_id") -> DataFrame:
    """Per table: ``rows``, ``has_<key>`` and ``null_<key>s``.

    A table without the column (exact name) reports NULL instead of failing.
    One aggregate per table, combined with ``unionByName``.
    """
    parts = []
    for source, df in tables.items():
        present = key in df.columns
        nulls: Column = (
            F.count_if(F.col(f"`{key}`").isNull()).cast("bigint")
            if present
            else F.lit(None).cast("bigint")
        )
        parts.append(
            df.agg(
                F.lit(source).alias("source"),
                F.count(F.lit(1)).cast("bigint").alias("rows"),
                F.lit(present).alias(f"has_{key}"),
                nulls.alias(f"null_{key}s"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(df: DataFrame, order: Sequence[str], n: int = 20) -> DataFrame:
    """First ``n`` rows in a repeatable order (a top-n sort, no full sort)."""
    return df.orderBy(*[F.col(c).asc() for c in order]).limit(n)
