"""Market statistics: silver and gold datasets, rules, ranking and storage."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from table_rows import assert_same_rows, duckdb_rows, tables_dir
from pyspark.sql import functions as F

from tidemark.operators.cleaning import exclude_values
from tidemark.plans import market
from tidemark.session import new_work_dir
from tidemark.sinks.storage import read_table

NAN = float("nan")

SQL_CASES = [
    ("silver_daily_trading", market.silver_daily_trading, market.SILVER_DAILY_TRADING_SQL),
    ("silver_products", market.silver_products, market.SILVER_PRODUCTS_SQL),
    ("gold_category_summary", lambda b: market.gold_category_summary(market.silver_daily_trading(b)), market.GOLD_CATEGORY_SUMMARY_SQL),
    ("gold_product_performance", lambda b: market.gold_product_performance(market.silver_daily_trading(b)), market.GOLD_PRODUCT_PERFORMANCE_SQL),
    (
        "gold_top_movers",
        lambda b: market.gold_top_movers(market.gold_product_performance(market.silver_daily_trading(b))),
        market.GOLD_TOP_MOVERS_SQL,
    ),
    ("top_category", lambda b: market.top_category(market.gold_category_summary(market.silver_daily_trading(b))), market.TOP_CATEGORY_SQL),
    ("silver_expectation_metrics", market.silver_expectation_metrics, market.SILVER_EXPECTATION_METRICS_SQL),
    ("duplicate_report_deliveries", market.duplicate_report_deliveries, market.DUPLICATE_REPORT_DELIVERIES_SQL),
    ("renamed_products", lambda b: market.renamed_products(market.silver_products(b)), market.RENAMED_PRODUCTS_SQL),
    ("late_report_deliveries", market.late_report_deliveries, market.LATE_REPORT_DELIVERIES_SQL),
    (
        "product_volume_change",
        lambda b: market.product_volume_change(market.gold_product_performance(market.silver_daily_trading(b))),
        market.PRODUCT_VOLUME_CHANGE_SQL,
    ),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,build,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_dataset_matches_sql(spark, scale, name, build, sql):
    folder = tables_dir(scale)
    raw = spark.read.parquet(f"{folder}/daily_stats_raw.parquet")
    assert_same_rows(build(raw).collect(), duckdb_rows(sql, folder, ["daily_stats_raw"]))


def test_gold_tables_reconcile(spark):
    raw = spark.read.parquet(f"{tables_dir()}/daily_stats_raw.parquet")
    silver = market.silver_daily_trading(raw)
    rec = market.gold_volume_reconciliation(market.gold_category_summary(silver), market.gold_product_performance(silver))
    assert rec.filter(~F.col("matched")).count() == 0
    assert rec.count() == silver.select("report_date").distinct().count()


def _row(code="P1", name="Prod", sub="S", day=dt.date(2025, 1, 2), measures=None, category="C", group="G"):
    values = dict.fromkeys(market.MEASURES, 1.0)
    values.update(measures or {})
    return (day, code, name, category, sub, group, *[values[m] for m in market.MEASURES])


def _bronze(spark, rows):
    return spark.createDataFrame(rows, market.BRONZE_SCHEMA)


def test_activity_filter_keeps_null_and_drops_all_nan(spark):
    all_nan = {m: NAN for m in market.ACTIVITY_MEASURES}
    seven_nan_one_null = {**all_nan, "volume_eur": None}
    all_null = {m: None for m in market.MEASURES}
    bronze = _bronze(
        spark,
        [
            _row("A", measures=all_nan),
            _row("B", measures=seven_nan_one_null),
            _row("C", measures=all_null),
            _row("D"),
        ],
    )
    kept = {r.product_code for r in market.silver_daily_trading(bronze).collect()}
    assert kept == {"B", "C", "D"}
    # The product dimension has no activity filter.
    assert {r.product_code for r in market.silver_products(bronze).collect()} == {"A", "B", "C", "D"}


def test_nan_becomes_null_after_filtering(spark):
    bronze = _bronze(spark, [_row("A", measures={"pc_ratio": NAN, "volume_eur": 5.0})])
    row = market.silver_daily_trading(bronze).first()
    assert row.pc_ratio is None and row.volume_eur == 5.0


def test_non_products_subtotals_and_nulls_are_dropped(spark):
    bronze = _bronze(
        spark,
        [_row("--"), _row("Product Settle Type"), _row(None), _row("X", sub="Sum"), _row("Y", sub=None), _row("Z")],
    )
    assert [r.product_code for r in market.silver_daily_trading(bronze).collect()] == ["Z"]
    assert [r.product_code for r in market.silver_products(bronze).collect()] == ["Z"]


def test_exclusion_list_rejects_null(spark):
    with pytest.raises(ValueError):
        exclude_values(_bronze(spark, [_row()]), "product_code", ["--", None])


def test_fail_rule_aborts_and_keeps_previous_table(spark):
    store = new_work_dir(spark, "test-fail")
    good = _bronze(spark, [_row("A"), _row("B", day=None, sub="Sum")])
    stored = market.refresh_silver_daily_trading(good, store)
    # A NULL date on a filtered-out row does not count.
    assert stored.count() == 1
    bad = _bronze(spark, [_row("A"), _row("C", day=None)])
    with pytest.raises(Exception, match="valid_report_date"):
        market.refresh_silver_daily_trading(bad, store)
    assert [r.product_code for r in read_table(spark, store, "silver_daily_trading").collect()] == ["A"]


def test_renamed_product_gives_two_rows(spark):
    bronze = _bronze(spark, [_row("A", name="Old"), _row("A", name="New"), _row("A", name="New")])
    assert market.silver_products(bronze).count() == 2
    renamed = market.renamed_products(market.silver_products(bronze)).first()
    assert renamed.name_count == 2 and list(renamed.names) == ["New", "Old"]


def test_duplicate_delivery_doubles_sums_not_maxima(spark):
    bronze = _bronze(spark, [_row("A", measures={"volume_eur": 10.0, "volume_eur_month": 50.0})] * 2)
    perf = market.gold_product_performance(market.silver_daily_trading(bronze)).first()
    assert perf.daily_volume_eur == 20.0 and perf.mtd_volume_eur == 50.0


def test_top_movers_cut_is_exact_and_stable(spark):
    rows = [_row(f"P{i:02d}", measures={"volume_eur": 100.0}) for i in range(24)]
    rows.append(_row("Z", measures={"volume_eur": None}))
    bronze = _bronze(spark, rows).repartition(7)
    runs = []
    for _ in range(2):
        top = market.gold_top_movers(market.gold_product_performance(market.silver_daily_trading(bronze)))
        runs.append([(r.volume_rank, r.product_code) for r in top.orderBy("volume_rank").collect()])
    assert runs[0] == runs[1]
    assert [r for r, _ in runs[0]] == list(range(1, 21))
    assert [c for _, c in runs[0]] == [f"P{i:02d}" for i in range(20)]


def test_top_movers_plan_limits_before_shuffle(spark):
    raw = spark.read.parquet(f"{tables_dir()}/daily_stats_raw.parquet")
    plan = market.gold_top_movers(market.gold_product_performance(market.silver_daily_trading(raw)))._jdf
    text = plan.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_cast_report_text_rules(spark):
    cols = market.BRONZE_SCHEMA.fieldNames()
    # Measures as text: NaN in any case, padded numbers, words and empties.
    values = [" nan ", "NaN", " 12.5 ", "abc", "", None, "1e3", "-4", "NAN", "7", "8", "9", "10", "11"]
    text = spark.createDataFrame([("2025-01-02", "P1", "N", "C", "S", "G", *values)], ", ".join(f"`{c}` string" for c in cols))
    row = market.cast_report_text(text).first()
    got = [row[m] for m in market.MEASURES]
    assert math.isnan(got[0]) and math.isnan(got[1]) and math.isnan(got[8])
    assert got[2] == 12.5 and got[3] is None and got[4] is None and got[5] is None and got[6] == 1000.0 and got[7] == -4.0
    assert row.report_date == dt.date(2025, 1, 2)


def test_not_null_test_counts_null_codes(spark):
    df = spark.createDataFrame([("a",), (None,), ("",)], "product_code string")
    r = market.top_movers_not_null_test(df).first()
    assert (r.model, r.column_name, r.failures, r.passed) == ("gold_top_movers", "product_code", 1, False)
