"""Market summaries and delivery checks on a few rows with repeats, NULLs and ties; expected rows written out."""

from __future__ import annotations

import datetime as dt

from table_rows import assert_same_rows

from tidemark.plans import market


def day(n: int) -> dt.date:
    return dt.date(2026, 3, n)


def test_category_summary(spark):
    schema = (
        "report_date date, category string, sub_category string, product_code string, traded_contracts double, traded_contracts_flexible double, "
        "volume_eur double, open_interest_prev_day double, open_interest_eur_prev_day double, pc_ratio double"
    )
    repeated = (day(2), "Equity", "Options", "A", 3.0, 1.0, 10.0, 4.0, 5.0, 1.0)
    rows = [repeated, repeated, (day(2), "Equity", "Options", "B", None, 2.0, 1.0, 1.0, None, 4.0), (day(3), "Equity", "Options", "B", *[None] * 6)]
    expected = [
        (day(2), "Equity", "Options", 6.0, 4.0, 21.0, 9.0, 10.0, 2, 2.0),
        (day(3), "Equity", "Options", None, None, None, None, None, 1, None),
    ]
    assert_same_rows(market.gold_category_summary(spark.createDataFrame(rows, schema)).collect(), expected)


def test_top_category_tie(spark):
    summary = spark.createDataFrame([("b", 2.0), ("a", 1.0), ("a", 1.0), ("c", None)], "category string, total_contracts double")
    assert_same_rows(market.top_category(summary).collect(), [("a", 2.0)])


def test_volume_change_skips_missing_days(spark):
    rows = [(day(d), code, "n", "c", "s", "g", volume) for d, code, volume in ((2, "A", 5.0), (4, "A", 3.0), (5, "A", None), (4, "B", 1.0))]
    performance = spark.createDataFrame(rows, "report_date date, " + ", ".join(f"{k} string" for k in market.PERFORMANCE_KEYS[1:]) + ", daily_volume_eur double")
    got = market.product_volume_change(performance).select("report_date", "product_code", "previous_volume_eur", "volume_change")
    assert_same_rows(got.collect(), [(day(2), "A", None, None), (day(4), "A", 5.0, -2.0), (day(5), "A", 3.0, None), (day(4), "B", None, None)])


def test_repeated_and_late_deliveries(spark):
    landed = [(2, "f1", 9, 0), (2, "f1", 9, 0), (2, "f2", 8, 23), (3, "f3", 3, 18)]
    raw = spark.createDataFrame([(day(r), f, dt.datetime(2026, 3, d, h)) for r, f, d, h in landed], "report_date date, source_file string, landed_at timestamp_ntz")
    assert_same_rows(market.duplicate_report_deliveries(raw).collect(), [(day(2), 2, ["f1", "f2"], 3)])
    assert_same_rows(market.late_report_deliveries(raw).collect(), [(day(2), "f1", dt.datetime(2026, 3, 9), 7)])
