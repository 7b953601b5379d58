"""Change feeds, merges and versioned storage."""

from __future__ import annotations

import pytest
from table_rows import assert_same_rows, tables_dir
from pyspark.sql import functions as F

from tidemark.operators.changes import change_feed, merge_changes
from tidemark.session import new_work_dir
from tidemark.sinks.storage import (
    TableNotFoundError,
    create_table,
    materialize,
    read_append_table,
    read_table,
    set_table_properties,
    table_properties,
)


def _snapshots(spark):
    orders = spark.read.parquet(f"{tables_dir()}/order_facts.parquet")
    before = orders.filter(F.col("order_id") % 5 != 0)
    after = orders.filter(F.col("order_id") % 5 != 1).withColumn(
        "status", F.when(F.col("order_id") % 5 == 2, F.lit("AMENDED")).otherwise(F.col("status"))
    )
    return before, after


def test_feed_applied_to_before_gives_after(spark):
    before, after = _snapshots(spark)
    changes = change_feed(before, after, ["order_id"])
    kinds = {r.change_type: r["count"] for r in changes.groupBy("change_type").count().collect()}
    assert kinds["update_before"] == kinds["update_after"] > 0 and kinds["insert"] > 0 and kinds["delete"] > 0
    merged = merge_changes(before, changes, ["order_id"])
    assert_same_rows(merged.collect(), after.collect())
    assert_same_rows(merge_changes(merged, changes, ["order_id"]).collect(), after.collect())


def test_null_equals_null_in_feed(spark):
    schema = "k int, a string, b int"
    before = spark.createDataFrame([(1, None, 1), (2, "x", None)], schema)
    after = spark.createDataFrame([(1, None, 1), (2, "x", 3)], schema)
    rows = change_feed(before, after, ["k"]).orderBy("change_type").collect()
    assert [(r.k, r.change_type, r.b) for r in rows] == [(2, "update_after", 3), (2, "update_before", None)]


def test_materialize_publishes_only_committed_versions(spark):
    store = new_work_dir(spark, "test-store")
    with pytest.raises(TableNotFoundError):
        read_table(spark, store, "t")
    materialize(spark.range(3), store, "t")
    bad = spark.range(5).select(F.assert_true(F.col("id") < 2, "boom").alias("x"))
    with pytest.raises(Exception):
        materialize(bad, store, "t")
    assert read_table(spark, store, "t").count() == 3
    materialize(spark.range(4), store, "t", prefix="dev")
    assert read_table(spark, store, "dev_t").count() == 4


def test_append_table_creation_is_idempotent(spark):
    root = new_work_dir(spark, "test-table")
    location = f"{root}/events"
    create_table(spark, location, spark.range(1).schema, comment="ids", catalog_name="test_ns.ids")
    create_table(spark, location, spark.range(1).schema, comment="ids")
    assert read_append_table(spark, location).count() == 0
    set_table_properties(spark, location, {"change_capture.enabled": "true"}, catalog_name="test_ns.ids")
    props = table_properties(spark, location)
    assert props["comment"] == "ids" and props["change_capture.enabled"] == "true"
    assert spark.sql("SHOW TBLPROPERTIES test_ns.ids").filter("key = 'change_capture.enabled'").count() == 1
