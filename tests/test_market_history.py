"""Sentiment, product history, restated figures and the rule log on small tables, with the expected rows written out."""

from __future__ import annotations

import datetime as dt

import pytest
from table_rows import assert_same_rows, duckdb_rows, tables_dir

from tidemark.plans import market, market_history
from tidemark.sinks.storage import TableNotFoundError, captured_states, switch_on_capture

SCHEMA = market.BRONZE_SCHEMA.simpleString()[7:-1].replace(":", " ") + ", landed_at timestamp_ntz"
NAN = float("nan")


def day(n: int) -> dt.date:
    return dt.date(2026, 3, n)


def bronze(spark, *rows):
    """Rows given as (report day, code, name, landed day, measures by name); other measures are 0."""
    made = []
    for report, code, name, landed, measures in rows:
        values = [measures.get(m, 0.0) for m in market.MEASURES]
        made.append((day(report), code, name, "Equity", "Options", "Group", *values, dt.datetime(2026, 3, landed)))
    return spark.createDataFrame(made, SCHEMA)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_datasets_match_sql(spark, scale):
    folder = tables_dir(scale)
    for run, sql in (
        (market_history.run_market_sentiment, market_history.MARKET_SENTIMENT_SQL),
        (market_history.run_product_history, market_history.PRODUCT_HISTORY_SQL),
    ):
        assert_same_rows(run(spark, folder).collect(), duckdb_rows(sql, folder, ["daily_stats_raw"]))


def test_sentiment_weighs_by_contracts(spark):
    rows = bronze(
        spark,
        (2, "A", "a", 2, {"traded_contracts": 30.0, "pc_ratio": 2.0}),
        (2, "B", "b", 2, {"traded_contracts": 10.0, "pc_ratio": 0.0}),
        (2, "C", "c", 2, {"traded_contracts": 99.0, "pc_ratio": NAN}),
        (2, "D", "d", 2, {"traded_contracts": float("inf"), "pc_ratio": 1.0}),
        (2, "E", "e", 2, {"traded_contracts": -5.0, "pc_ratio": 1.0}),
        (3, "A", "a", 3, {"traded_contracts": 0.0, "pc_ratio": 1.0}),
    )
    got = market_history.market_sentiment(market.silver_daily_trading(rows))
    assert_same_rows(got.collect(), [(day(2), "Equity", 20.0, 20.0, 1.0), (day(3), "Equity", 0.0, 0.0, None)])


def test_history_keeps_returning_names_apart(spark):
    rows = bronze(
        spark,
        (2, "A", "old", 2, {}),
        (2, "A", "old", 2, {}),
        (3, "A", "new", 3, {}),
        (3, "A", "stale", 2, {}),
        (5, "A", "z", 5, {}),
        (5, "A", "old", 5, {}),
        (4, "--", "footer", 4, {}),
    )
    got = market_history.product_history(rows).select("product_code", "version", "product_name", "valid_from", "valid_to", "is_current")
    expected = [("A", 1, "old", day(2), day(2), False), ("A", 2, "new", day(3), day(4), False), ("A", 3, "old", day(5), None, True)]
    assert_same_rows(got.collect(), expected)


def test_changes_since_capture(spark, tmp_path):
    store = str(tmp_path / "store")
    first = [(2, "A", "a", 2, {"traded_contracts": 1.0}), (2, "B", "b", 2, {"traded_contracts": 0.1})]
    market_history.refresh_product_performance(bronze(spark, *first), store)
    with pytest.raises(TableNotFoundError):
        captured_states(spark, store, "gold_product_performance")
    switch_on_capture(spark, store, "gold_product_performance")
    late = [(2, "A", "a", 4, {"traded_contracts": 2.0}), (2, "B", "b", 4, {"traded_contracts": 1e-12}), (3, "C", "c", 4, {})]
    market_history.refresh_product_performance(bronze(spark, *first, *late), store)
    got = market_history.product_figure_changes(spark, store).select("product_code", "change_type", "daily_contracts")
    assert_same_rows(got.collect(), [("A", "update_before", 1.0), ("A", "update_after", 3.0), ("C", "insert", 0.0)])


def test_rule_log_keeps_every_run(spark, tmp_path):
    store = str(tmp_path / "store")
    rows = bronze(spark, (2, "A", "a", 2, {"traded_contracts": -1.0}), (2, "B", "b", 2, {}), (2, "--", "footer", 2, {}))
    strict = [market.Rule("valid_traded_contracts", "traded_contracts >= 0", "drop")]
    market_history.refresh_silver_logged(rows, store, trading_rules=strict)
    log = market_history.refresh_silver_logged(rows, store, excluded=["B"], trading_rules=strict)
    expected = [
        (1, "silver_daily_trading", "valid_traded_contracts", "drop", 1, 1, 1),
        (1, "silver_products", "valid_product_code", "drop", 2, 0, 2),
        (2, "silver_daily_trading", "valid_traded_contracts", "drop", 1, 1, 1),
        (2, "silver_products", "valid_product_code", "drop", 2, 0, 2),
    ]
    assert_same_rows(log.collect(), expected)
