"""Column profiles that describe a table to a question-answering context."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def value_as_text(col: str, data_type: T.DataType) -> Column:
    """Render a value as text: integers in digits, dates as YYYY-MM-DD."""
    c = F.col(col)
    if isinstance(data_type, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def column_examples(df: DataFrame, cols: Sequence[str], k: int) -> DataFrame:
    """The ``k`` smallest distinct non-NULL values of each column, as text.

    Each column is ordered by its own type (numbers numerically, dates
    chronologically, text by code point) before it becomes text.  Per column
    this is a distinct aggregate followed by a bounded top-k.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for c in cols:
        smallest = df.select(c).filter(F.col(c).isNotNull()).distinct().orderBy(F.col(c).asc()).limit(k)
        ranked = smallest.withColumn("example_rank", F.row_number().over(Window.orderBy(F.col(c).asc())))
        parts.append(
            ranked.select(
                F.lit(c).alias("column_name"),
                F.col("example_rank").cast("int"),
                value_as_text(c, types[c]).alias("example_value"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def value_dictionary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values of categorical columns with their counts."""
    types = {f.name: f.dataType for f in df.schema.fields}
    as_text = df.select(*[value_as_text(c, types[c]).alias(c) for c in cols])
    long = as_text.unpivot([], list(cols), "column_name", "value")
    return (
        long.filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("value_count"))
    )
