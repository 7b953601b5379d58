"""Row filters and column clean-up used between the raw and cleaned layers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tidemark.functions.casts import strip_space


def project(df: DataFrame, *cols: str | Column, **aliases: str | Column) -> DataFrame:
    """Select columns (``"*"`` allowed) and add aliased expressions."""
    extra = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in aliases.items()]
    return df.select(*cols, *extra)


def nan_to_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace NaN by NULL in the given double columns; other values stay."""
    wanted = set(cols)
    return df.select(
        *[
            F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c)
            if c in wanted
            else F.col(c)
            for c in df.columns
        ]
    )


def any_not_nan(cols: Sequence[str]) -> Column:
    """True when at least one column is not NaN.  NULL counts as not NaN."""
    return reduce(or_, [~F.coalesce(F.isnan(F.col(c)), F.lit(False)) for c in cols])


def filter_any_not_nan(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where any listed measure is not NaN (all-NULL rows stay)."""
    return df.filter(any_not_nan(cols))


def exclude_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """``col NOT IN values``: drops the listed values and NULL.

    A NULL inside ``values`` would make the predicate NULL for every row and
    drop everything, so it is rejected.
    """
    if any(v is None for v in values):
        raise ValueError("the exclusion list must not contain NULL")
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def drop_summary_rows(
    df: DataFrame, col: str = "sub_category", labels: Sequence[str] = ("Sum",)
) -> DataFrame:
    """Remove subtotal rows (and NULL labels) that would be counted twice."""
    return exclude_values(df, col, labels)


def drop_empty_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows whose listed columns are all NULL or white space only.

    ``trim`` removes only spaces, so any white space counts as blank here.
    """
    blank = reduce(and_, [F.col(c).isNull() | (strip_space(c) == F.lit("")) for c in cols])
    return df.filter(~blank)


def cast_columns(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Cast the named columns; text that does not parse becomes NULL."""
    return df.select(
        *[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns]
    )
