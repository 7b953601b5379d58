"""Generic operators: evaluation guards, schema-driven JSON ingestion, profiles."""

from __future__ import annotations

import datetime as dt
import os

from table_rows import tables_dir
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.__main__ import main
from tidemark.functions.columns import epoch_micros_to_timestamp, truncate_time
from tidemark.operators.profiling import column_examples, value_dictionary
from tidemark.operators.relational import count_distinct, group_aggregate, top_k


SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("at", T.TimestampType()),
        T.StructField("amount", T.DecimalType(10, 2)),
        T.StructField("n", T.ShortType()),
    ]
)


def test_relational_helpers(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 2, 10), ("b", 3, None)], "g string, x int, y int")
    agg = {r.g: (r.total, r.biggest) for r in group_aggregate(df, ["g"], total=F.sum("x"), biggest=F.max("y")).collect()}
    assert agg == {"a": (3, 10), "b": (3, None)}
    assert {r.g: r.distinct_y for r in count_distinct(df, ["g"], ["y"]).collect()} == {"a": 1, "b": 0}
    top = top_k(df, [("x", "desc")], 2, rank_col="r").collect()
    assert [(r.r, r.x) for r in top] == [(1, 3), (2, 2)]


def test_profiles(spark):
    df = spark.createDataFrame(
        [(3, dt.date(2025, 1, 2), "b"), (1, None, "a"), (2, dt.date(2024, 12, 31), "a"), (None, dt.date(2025, 1, 2), None)],
        "id int, d date, s string",
    )
    ex = [(r.column_name, r.example_rank, r.example_value) for r in column_examples(df, ["id", "d"], 2).collect()]
    assert sorted(ex) == [("d", 1, "2024-12-31"), ("d", 2, "2025-01-02"), ("id", 1, "1"), ("id", 2, "2")]
    assert {(r.value, r.value_count) for r in value_dictionary(df, ["s"]).collect()} == {("a", 2), ("b", 1)}


def test_time_helpers(spark):
    row = spark.createDataFrame([(dt.datetime(2026, 3, 2, 13, 45), 1_000_000)], "t timestamp_ntz, m bigint").select(
        truncate_time("t", "month").alias("month"), epoch_micros_to_timestamp("m").alias("ts")
    ).first()
    assert row.month == dt.datetime(2026, 3, 1) and row.ts == dt.datetime(1970, 1, 1, 0, 0, 1)


def test_command_line_show(spark, capsys):
    main(["show", "top_category", tables_dir(), "--rows", "5"])
    assert "total_contracts" in capsys.readouterr().out
