"""Venue reports, price bars and the value-at-risk backtest."""

from __future__ import annotations

import datetime as dt

import pytest
from table_rows import assert_same_rows, duckdb_rows, tables_dir

from tidemark.plans import risk, surveillance

COLUMNS = (
    "record_offset bigint, status string, event_id string, timestamp_utc timestamp, venue string, instrument_isin string, "
    "order_status string, filled_quantity int, fill_price double, latency_ms int, flag_suspicious boolean"
)


def at(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


@pytest.fixture
def events(spark):
    """Made-up events: a replay with other values, two without an id, a rejected one and one without a venue."""
    rows = [
        (1, "confirmed", "e1", at(2, 9), "X", "I", "FILLED", 10, 5.0, 7, True),
        (5, "confirmed", "e1", at(2, 23), "X", "I", "FILLED", 99, 9.0, 99, True),
        (2, "confirmed", None, at(2, 8), "X", "I", "PARTIALLY_FILLED", 30, 7.0, 3, False),
        (3, "confirmed", None, at(2, 9), "X", "I", "FILLED", 10, 4.0, None, None),
        (4, "confirmed", "e2", at(2, 10), "X", "I", "CANCELLED", 10, 1.0, 5, False),
        (6, "failed", "e3", at(2, 10), "X", "I", "FILLED", 10, 1.0, 5, False),
        (7, "confirmed", "e4", at(3, 0), None, "I", "FILLED", 0, 1.0, None, False),
    ]
    return spark.createDataFrame(rows, COLUMNS)


def test_venue_activity(events):
    expected = [("X", dt.date(2026, 3, 2), 4, 2, 1, 5, 7), (None, dt.date(2026, 3, 3), 1, 1, 0, None, None)]
    assert_same_rows(surveillance.venue_activity_report(events).collect(), expected)


def test_daily_bars(events):
    expected = [("I", dt.date(2026, 3, 2), 7.0, 7.0, 4.0, 4.0, 50, 6.0)]
    assert_same_rows(surveillance.instrument_daily_bars(events).collect(), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backtest_matches_sql(spark, scale):
    folder = tables_dir(scale)
    got = risk.run_value_at_risk_backtest(spark, folder).collect()
    assert_same_rows(got, duckdb_rows(risk.VALUE_AT_RISK_BACKTEST_SQL, folder, ["daily_prices"]))
