"""Quality rules, verdicts and dead-letter routing.

A rule is a name and a *failure* predicate. Predicates are coalesced to
False, so a NULL input that a rule does not address (such as a NULL age for
a range check) passes, and every row lands on exactly one side of a split.
A suite's verdicts come from one aggregate over all rows; the split tags
each row with the names of the rules it fails.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    fails: Callable[[], Column]

    def failed(self) -> Column:
        return F.coalesce(self.fails(), F.lit(False))


def not_null(column: str, name: str | None = None) -> Rule:
    return Rule(name or f"{column}_not_null", lambda: F.col(column).isNull())


def not_blank(column: str, name: str | None = None) -> Rule:
    """Fails on NULL and on empty text."""
    return Rule(name or f"{column}_not_blank", lambda: F.col(column).isNull() | (F.col(column) == ""))


def between(column: str, low, high, name: str | None = None) -> Rule:
    """Fails outside ``[low, high]``; NULL passes."""
    return Rule(
        name or f"{column}_between_{low}_{high}",
        lambda: (F.col(column) < F.lit(low)) | (F.col(column) > F.lit(high)),
    )


def verdict_columns(rules: Sequence[Rule]) -> list[Column]:
    return [F.count(F.lit(1)).alias("__checked")] + [
        F.count_if(r.failed()).alias(f"__f{i}") for i, r in enumerate(rules)
    ]


def validate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: ``rule, checked, failed, success``, from one pass
    over every row (no sampling)."""
    agg = df.agg(*verdict_columns(rules))
    entries = [
        F.struct(
            F.lit(r.name).alias("rule"),
            F.col("__checked").cast("bigint").alias("checked"),
            F.col(f"__f{i}").cast("bigint").alias("failed"),
            (F.col(f"__f{i}") == 0).alias("success"),
        )
        for i, r in enumerate(rules)
    ]
    return agg.select(F.inline(F.array(*entries)))


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Names of the failed rules, in rule order."""
    return F.array_compact(F.array(*[F.when(r.failed(), F.lit(r.name)) for r in rules]))


def tag(df: DataFrame, rules: Sequence[Rule], col: str = "failed_rules") -> DataFrame:
    return df.withColumn(col, failed_rules(rules))


def split(df: DataFrame, rules: Sequence[Rule], col: str = "failed_rules") -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)``: rejected rows carry ``failed_rules``."""
    tagged = tag(df, rules, col)
    valid = tagged.where(F.size(col) == 0).drop(col)
    rejected = tagged.where(F.size(col) > 0)
    return valid, rejected


def observed_verdicts(df: DataFrame, rules: Sequence[Rule], name: str = "verdicts") -> tuple[DataFrame, Observation]:
    """Attach the suite's counts to ``df`` as an observation, so the verdicts
    are collected while ``df`` is written instead of in a separate pass."""
    obs = Observation(name)
    return df.observe(obs, *verdict_columns(rules)), obs


def verdict_rows(rules: Sequence[Rule], metrics: dict) -> list[tuple[str, int, int, bool]]:
    checked = int(metrics["__checked"])
    return [
        (r.name, checked, int(metrics[f"__f{i}"]), int(metrics[f"__f{i}"]) == 0)
        for i, r in enumerate(rules)
    ]


class QualityGateFailed(RuntimeError):
    """A suite failed; later zones must not be written."""
