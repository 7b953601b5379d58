"""Column-level helpers: time truncation, money rounding, epoch timestamps,
and stored named filters and expressions.

A question-answering context describes a table with *named* predicates
("high value orders") and *named* expressions ("order_year").  They are kept
here as SQL snippets with synonyms, and applied as Spark expressions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def truncate_time(col: str | Column, unit: str) -> Column:
    """Truncate to ``'day'``/``'month'``/... and keep a zone-less timestamp."""
    return F.date_trunc(unit, _col(col)).cast("timestamp_ntz")


def round_money(col: str | Column) -> Column:
    """Round a monetary amount to cents, halves away from zero.

    Money is kept as decimals, which round exactly; doubles would misround
    values such as 1.005 that have no exact binary form.
    """
    return F.round(_col(col), 2)


def epoch_micros_to_timestamp(col: str | Column) -> Column:
    """Microseconds since 1970-01-01 UTC to a timestamp."""
    return F.timestamp_micros(_col(col))


def previous_month_bounds(as_of: dt.date | str | Column | None = None) -> tuple[Column, Column]:
    """First day of the previous calendar month and of ``as_of``'s month.

    ``as_of`` defaults to the current date, evaluated once per query.
    """
    if as_of is None:
        day = F.current_date()
    elif isinstance(as_of, Column):
        day = as_of
    else:
        day = F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))
    this_month = F.trunc(day, "month")
    return F.add_months(this_month, -1), this_month


def previous_month_filter(df: DataFrame, col: str, as_of=None) -> DataFrame:
    """Rows of the previous calendar month, half-open (not the last 30 days)."""
    start, end = previous_month_bounds(as_of)
    return df.filter((F.col(col) >= start) & (F.col(col) < end))


@dataclass(frozen=True)
class NamedSnippet:
    """A stored SQL snippet reachable by its name or any synonym."""

    name: str
    sql: str
    display_name: str | None = None
    synonyms: tuple[str, ...] = field(default=())


def _lookup(snippets: Mapping[str, NamedSnippet] | list[NamedSnippet], name: str) -> NamedSnippet:
    items = snippets.values() if isinstance(snippets, Mapping) else snippets
    wanted = name.strip().lower()
    for s in items:
        if wanted == s.name.lower() or wanted in (x.lower() for x in s.synonyms):
            return s
    raise KeyError(f"no stored snippet named {name!r}")


def named_filter(df: DataFrame, name: str, filters) -> DataFrame:
    """Apply a stored predicate, asked for by name or synonym."""
    return df.filter(F.expr(_lookup(filters, name).sql))


def named_expression(df: DataFrame, name: str, expressions) -> DataFrame:
    """Add a stored expression as a column named after it."""
    snippet = _lookup(expressions, name)
    return df.withColumn(snippet.name, F.expr(snippet.sql))
