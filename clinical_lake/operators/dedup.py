"""Deduplication by key with a total order.

One row per key is chosen with ``min_by`` / ``max_by`` over a struct of the
order columns, inside a ``groupBy``. Unlike a ``row_number`` window, this
aggregates partially on the map side before the shuffle, so a key with a
huge number of copies (a hot sender, a republished file) is reduced to one
candidate per task before it is shuffled and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    take: Sequence[str],
    earliest: bool = True,
    count_as: str | None = "copies",
) -> DataFrame:
    """One row per ``keys`` holding the ``take`` columns of the row that is
    first (``earliest``) or last by ``order`` (compared left to right).

    ``count_as`` adds the number of rows that shared the key.
    """
    pick = F.min_by if earliest else F.max_by
    chosen = pick(
        F.struct(*[F.col(c).alias(f"t{i}") for i, c in enumerate(take)]),
        F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)]),
    ).alias("__pick")
    aggs = [chosen] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col(f"__pick.t{i}").alias(c) for i, c in enumerate(take)]]
    if count_as:
        cols.append(count_as)
    return out.select(*cols)
