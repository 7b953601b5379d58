"""Row-level change feeds between table states, and merging them back.

A change feed lists, per key, how a table went from one state to the next:
``insert`` (the new row), ``delete`` (the old row), or for a changed row
``update_before`` and ``update_after`` images.  Keys must be unique in each
state.  Computing it is one full outer join on the keys (a shuffle of both
states by key); NULL compares equal to NULL in the non-key columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHANGE_TYPES = ("insert", "delete", "update_before", "update_after")


def change_feed(before: DataFrame, after: DataFrame, keys: Sequence[str], tolerance: float = 0.0) -> DataFrame:
    """Changes that turn ``before`` into ``after``: key columns, then
    ``change_type``, then the row image's other columns.

    Doubles are equal when they differ by at most the share ``tolerance`` of
    the larger absolute value."""
    keys = list(keys)
    rest = [c for c in after.columns if c not in keys]
    b = before.select(*keys, F.struct(*rest).alias("_before"))
    a = after.select(*keys, F.struct(*rest).alias("_after"))
    joined = b.join(a, keys, "full_outer")
    doubles = {c for c, kind in after.dtypes if kind == "double"} if tolerance else set()

    def equal(c: str) -> Column:
        old, new = F.col(f"_before.`{c}`"), F.col(f"_after.`{c}`")
        exact = old.eqNullSafe(new)
        if c not in doubles:
            return exact
        return exact | F.coalesce(F.abs(old - new) <= F.greatest(F.abs(old), F.abs(new)) * tolerance, F.lit(False))

    same = reduce(and_, [equal(c) for c in rest])

    def image(kind: str, side: str):
        return F.struct(F.lit(kind).alias("change_type"), F.col(side).alias("image"))

    changes = (
        F.when(F.col("_before").isNull(), F.array(image("insert", "_after")))
        .when(F.col("_after").isNull(), F.array(image("delete", "_before")))
        .when(~same, F.array(image("update_before", "_before"), image("update_after", "_after")))
    )
    return joined.select(*keys, F.explode(changes).alias("_c")).select(
        *keys, F.col("_c.change_type").alias("change_type"), *[F.col(f"_c.image.`{c}`").alias(c) for c in rest]
    )


def merge_changes(snapshot: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert a change feed into a keyed snapshot.

    ``delete`` removes the key; ``insert`` and ``update_after`` insert or
    replace the whole row; ``update_before`` changes nothing.  Applying the
    same changes twice gives the same table.  The snapshot keeps the rows
    whose key no change touches (an anti join, broadcast by the optimizer
    when the changes are small), and the new images are added.
    """
    keys = list(keys)
    columns = snapshot.columns
    effective = changes.filter(F.col("change_type").isin("insert", "update_after", "delete"))
    untouched = snapshot.join(effective.select(*keys).distinct(), keys, "left_anti")
    upserts = effective.filter(F.col("change_type") != "delete").select(*columns)
    return untouched.unionByName(upserts)
