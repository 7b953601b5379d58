"""The stored trade-events table and the reports that are kept current."""

from __future__ import annotations

import datetime
from table_rows import assert_same_rows, duckdb_rows, tables_dir

from tidemark.plans import event_table
from tidemark.plans.live_reports import EVENT_COLUMNS, event_changes


def test_versions_hold_all_weeks_before_them(spark):
    found = event_table.run_event_table_upkeep(spark, tables_dir("sf0.001")).collect()
    assert_same_rows(found, duckdb_rows(event_table.EVENT_TABLE_UPKEEP_SQL, tables_dir("sf0.001"), ["trade_events_wire"]))


def test_the_copy_counted_last_is_taken_back(spark):
    """Made-up copies: one event came with offset 9, then 5, and now 2; another one is new."""
    copy = f"struct<{', '.join(f'{c}: bigint' for c in EVENT_COLUMNS)}>"

    def at(offset: int) -> tuple:
        return (offset, *[0] * (len(EVENT_COLUMNS) - 1))

    now = spark.createDataFrame([("a", at(2), at(9)), ("b", at(7), None)], f"event_id string, counted {copy}, earlier {copy}")
    replaced = spark.createDataFrame([("a", at(5))], f"event_id string, counted {copy}")
    found = [sorted((r.sign, r.record_offset) for r in event_changes(now, known).collect()) for known in (None, replaced)]
    assert found == [[(-1, 9), (1, 2), (1, 7)], [(-1, 5), (1, 2), (1, 7)]]
