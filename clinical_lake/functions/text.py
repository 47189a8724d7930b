"""String column functions shared by the HL7, claims and label jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: U+0009-000D, U+001C-0020,
# U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
# Spark's trim() only removes spaces, so lines are stripped with this set.
UNICODE_WHITESPACE = "".join(
    [chr(c) for c in range(0x09, 0x0E)]
    + [chr(c) for c in range(0x1C, 0x21)]
    + ["\u0085", "\u00a0", "\u1680"]
    + [chr(c) for c in range(0x2000, 0x200B)]
    + ["\u2028", "\u2029", "\u202f", "\u205f", "\u3000"]
)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))


def first_component(c: Column, sep: str = "^") -> Column:
    """Text before the first ``sep``; a value without it is unchanged.

    NULL stays NULL and an empty string stays empty.
    """
    return F.substring_index(c, sep, 1)


def simplify_patient_id(c: Column) -> Column:
    """Text before the first ``^^^`` (``12^1^MRN`` is kept as it is)."""
    return F.substring_index(c, "^^^", 1)


def reformat_dob(c: Column) -> Column:
    """Any value of exactly 8 characters becomes ``xxxx-xx-xx``.

    There is no date check: ``19801332`` becomes ``1980-13-32``. Other values,
    NULL included, pass through unchanged.
    """
    return F.when(
        F.char_length(c) == 8,
        F.concat_ws("-", F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2)),
    ).otherwise(c)


def blank_to_null(c: Column) -> Column:
    """Empty text becomes NULL; everything else is kept."""
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)
