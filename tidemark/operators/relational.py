"""Joins, aggregates, windows, sorts and limits used by the datasets.

These are thin, named compositions of DataFrame operators.  Join strategy
is left to Catalyst and adaptive execution: a dimension is broadcast only
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``,
otherwise a sort-merge join runs, with skewed partitions split at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root


def left_join(facts: DataFrame, dim: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left outer equi-join: unmatched facts keep NULL dimension columns."""
    return facts.join(dim, on=on, how="left")


def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Inner equi-join; rows with NULL or unknown keys drop out."""
    return left.join(right, on=on, how="inner")


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``SELECT DISTINCT`` over the selected columns."""
    return df.select(*cols).distinct()


def group_aggregate(df: DataFrame, keys: Sequence[str | Column], **measures: Column) -> DataFrame:
    """``GROUP BY keys`` with named aggregate measures (no keys: one row)."""
    aggs = [m.alias(name) for name, m in measures.items()]
    return df.groupBy(*keys).agg(*aggs)


def count_distinct(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Exact distinct counts of each column per key."""
    return df.groupBy(*keys).agg(*[F.count_distinct(c).alias(f"distinct_{c}") for c in cols])


def ordering(order: Sequence[tuple[str, str]]) -> list[Column]:
    """``[("col", "desc"), ...]`` to sort columns with explicit NULL placement.

    Descending puts NULL last and ascending puts NULL first, as SQL does by
    default; ``desc_nulls_first`` / ``asc_nulls_last`` may be named directly.
    """
    out = []
    for name, direction in order:
        c = F.col(name)
        out.append(
            {
                "asc": c.asc_nulls_first(),
                "desc": c.desc_nulls_last(),
                "asc_nulls_first": c.asc_nulls_first(),
                "asc_nulls_last": c.asc_nulls_last(),
                "desc_nulls_first": c.desc_nulls_first(),
                "desc_nulls_last": c.desc_nulls_last(),
            }[direction]
        )
    return out


def top_n_per_group(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[tuple[str, str]],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """``ROW_NUMBER() OVER (PARTITION BY ... ORDER BY ...) <= n``.

    Catalyst turns the filter on the row number into a ``WindowGroupLimit``
    that also runs before the shuffle, so a partition key holding a large
    share of the rows ships at most ``n`` rows per map task.
    """
    w = Window.partitionBy(*partition).orderBy(*ordering(order))
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def sort_rows(df: DataFrame, order: Sequence[tuple[str, str]]) -> DataFrame:
    """A total order over all rows (range-partitioned global sort)."""
    return df.orderBy(*ordering(order))


def top_k(df: DataFrame, order: Sequence[tuple[str, str]], k: int, rank_col: str | None = None) -> DataFrame:
    """``ORDER BY ... LIMIT k`` (a bounded top-k, never a full sort).

    With ``rank_col`` the rows are numbered 1..k in that order.
    """
    top = df.orderBy(*ordering(order)).limit(k)
    if rank_col is None:
        return top
    # The numbering runs over at most k rows in a single partition.
    w = Window.orderBy(*ordering(order))
    return top.withColumn(rank_col, F.row_number().over(w))


def number_rows(df: DataFrame, order: Sequence[tuple[str, str]], pos_col: str = "pos") -> DataFrame:
    """Every row with its 1-based position in a total order.

    A window without a partition would pull all rows into one task.  Instead
    the rows are range-partitioned and sorted as a global sort does, and each
    row is tagged with its partition and its index inside that partition.
    The tagged rows are checkpointed (written once to the shared checkpoint
    folder), so the per-partition counts and the rows they number come from
    the same materialised partitions, whatever adaptive execution decided.
    A prefix sum over the counts (one row per partition, so bounded by the
    partition count) gives each partition's offset.  The order must be total
    (end it with a unique key) for the positions to be deterministic.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/tidemark/rdd-checkpoints")
    tagged = (
        df.orderBy(*ordering(order))
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid"))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # monotonically_increasing_id keeps the row's index within its partition
    # in the lower 33 bits.
    within = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(pos_col, F.col("_offset") + within + F.lit(1))
        .drop("_part", "_mid", "_offset")
    )


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """``LIMIT n`` with no order: any n rows."""
    return df.limit(n)


def range_filter(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Keep rows with ``lo <= col <= hi``; NULL never matches."""
    return df.filter(F.col(col).between(lo, hi))
