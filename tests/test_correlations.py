"""Correlations of tickers that are compared in blocks."""

from __future__ import annotations

import datetime as dt

import pytest
from table_rows import assert_same_rows, duckdb_rows, tables_dir

from tidemark.plans import risk


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_blocks_match_sql(spark, monkeypatch, scale):
    monkeypatch.setattr(risk, "BLOCK_TICKERS", 5)
    monkeypatch.setattr(risk, "TICKERS_AT_ONCE", 2)
    got = risk.run_ticker_correlations(spark, tables_dir(scale)).collect()
    assert_same_rows(got, duckdb_rows(risk.TICKER_CORRELATIONS_SQL, tables_dir(scale), ["daily_prices"]))


def test_pairs_are_not_joined_day_by_day(spark):
    """Made-up prices: B doubles each day, so nothing can be said about its correlation."""
    days = [dt.date(2026, 1, d) for d in range(1, 6)]
    closes = {"A": [1.0, 2.0, 3.0, 3.0, 6.0], "B": [1.0, 2.0, 4.0, 8.0, 16.0], "é": [2.0, 4.0, 6.0, 6.0, 12.0]}
    rows = [(t, day, close, dt.datetime(2026, 1, 9)) for t, all_closes in closes.items() for day, close in zip(days, all_closes)]
    found = risk.ticker_correlations(spark.createDataFrame(rows, "ticker string, day date, close double, published_at timestamp"))
    assert "FlatMapGroupsInArrow" in found._jdf.queryExecution().optimizedPlan().toString()
    pairs = {(r.ticker_a, r.ticker_b): (r.n_days, r.correlation) for r in found.collect()}
    assert pairs == {("A", "B"): (4, None), ("A", "é"): (4, pytest.approx(1.0)), ("B", "é"): (4, None)}
