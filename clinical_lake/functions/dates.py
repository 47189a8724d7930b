"""Date helpers for text dates as they arrive in HL7 and claims data."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_yyyymmdd(as_of: str | _dt.date) -> int:
    """``2025-01-01`` (text or date) as the integer 20250101."""
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return as_of.year * 10000 + as_of.month * 100 + as_of.day


def date8(c: Column) -> Column:
    """``yyyyMMdd`` digits of a date written as 8 digits or as ``yyyy-MM-dd``;
    NULL for anything else."""
    return (
        F.when(c.rlike(r"^[0-9]{8}$"), c)
        .when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.regexp_replace(c, "-", ""))
    )


def valid_date8(d8: Column) -> Column:
    """The date of ``yyyyMMdd`` digits when it is a real calendar date, else NULL."""
    return F.try_to_date(d8, "yyyyMMdd")


def age_at(dob: Column, as_of: str | _dt.date) -> Column:
    """Whole years between a text birth date and ``as_of``.

    Works on the raw ``yyyyMMdd`` form and the cleaned ``yyyy-MM-dd`` form.
    NULL when the birth date is not a valid date; negative for birth dates
    after ``as_of``. Computed as ``floor((as_of - dob) / 10000)`` on the
    ``yyyyMMdd`` integers, which counts a year only once its anniversary
    (month and day) has been reached.
    """
    d8 = date8(dob)
    years = F.floor((F.lit(as_yyyymmdd(as_of)) - d8.cast("int")) / F.lit(10000)).cast("int")
    return F.when(valid_date8(d8).isNotNull(), years)


def month_of_date8(c: Column) -> Column:
    """``yyyy-MM`` of a valid ``yyyyMMdd`` date, else NULL."""
    d = valid_date8(F.when(c.rlike(r"^[0-9]{8}$"), c))
    return F.date_format(d, "yyyy-MM")
