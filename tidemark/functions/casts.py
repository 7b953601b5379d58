"""Strict text-to-number parsing for columns that arrive as text.

Spark's own casts accept more than the data contracts allow (Java number
suffixes such as ``1d``, surrounding blanks, words like ``Infinity``), so
the text is matched against a strict pattern first and cast only then.
Everything stays a JVM-side expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space of any kind (Unicode aware).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A plain decimal number: sign, digits with an optional fraction, optional exponent.
_DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An optional sign followed by decimal digits.
_INTEGER = r"^[+-]?[0-9]+$"


def _col(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_space(col: str | Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(_col(col), _EDGE_SPACE, "")


def parse_double_text(col: str | Column) -> Column:
    """Text to double: a trimmed decimal number gives that double, ``NaN`` in
    any letter case gives NaN, anything else (empty, words, NULL) gives NULL."""
    c = strip_space(col)
    return (
        F.when(F.lower(c) == "nan", F.lit(float("nan")))
        .when(c.rlike(_DECIMAL_NUMBER), c.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def parse_bigint_text(col: str | Column) -> Column:
    """Text to bigint: trimmed sign-and-digits text that fits 64 bits gives the
    number; anything else (``n/a``, empty, NULL, overflow) gives NULL."""
    c = strip_space(col)
    return F.when(c.rlike(_INTEGER), c.try_cast("bigint")).otherwise(F.lit(None).cast("bigint"))


def parse_date_text(col: str | Column) -> Column:
    """``YYYY-MM-DD`` text to a date; other text gives NULL."""
    c = strip_space(col)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
