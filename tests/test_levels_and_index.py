"""Measures at all levels, retention, correlations and the search index against SQL and written-out rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow as pa
import pytest
from table_rows import assert_same_rows, duckdb_rows, tables_dir

from tidemark.plans import risk, sales_levels, search, search_index
from tidemark.session import new_work_dir


@pytest.mark.parametrize(
    ("run", "sql", "tables"),
    [
        (sales_levels.run_sales_measures_by_level, sales_levels.SALES_MEASURES_BY_LEVEL_SQL, ["sales_transactions", "sales_customers"]),
        (sales_levels.run_customer_retention, sales_levels.CUSTOMER_RETENTION_SQL, ["sales_transactions"]),
        (risk.run_ticker_correlations, risk.TICKER_CORRELATIONS_SQL, ["daily_prices"]),
        (search_index.run_related_compliance_notes, search_index.RELATED_COMPLIANCE_NOTES_SQL, ["compliance_docs"]),
    ],
)
def test_matches_sql(spark, run, sql, tables):
    assert_same_rows(run(spark, tables_dir()).collect(), duckdb_rows(sql, tables_dir(), tables))


def test_a_transaction_counts_once_at_every_level(spark):
    day = dt.datetime(2026, 1, 5, 10)
    lines = [(1, 7, day, "Roll", 1, Decimal("2.00")), (1, 7, day, "Cake", 2, None), (2, None, day, "Roll", None, Decimal("4.00"))]
    tx = spark.createDataFrame(lines, "transactionID long, customerID long, dateTime timestamp_ntz, product string, quantity long, totalPrice decimal(18,2)")
    customers = spark.createDataFrame([(7, "Bern", None, "CH")], "customerID long, city string, state string, country string")
    found = {(r.level, r.product, r.country): tuple(r)[4:] for r in sales_levels.sales_measures_by_level(tx, customers).collect()}
    assert found["total", None, None] == (2, 1, 3, Decimal("6.00"), 3.0)
    assert found["product", "Roll", None] == (2, 1, 1, Decimal("6.00"), 3.0)
    assert found["product", "Cake", None] == (1, 1, 2, None, None)
    assert found["country", None, None] == (1, 0, None, Decimal("4.00"), 4.0)
    assert found["day+country", None, "CH"] == (1, 1, 3, Decimal("2.00"), 2.0)


def test_the_index_answers_like_a_full_search(spark):
    docs = spark.read.parquet(f"{tables_dir()}/compliance_docs.parquet")
    store = new_work_dir(spark, "test-index")
    search_index.build_index(docs, store)
    for query in (search.QUERY, "Customer", "no such words xyzzy"):
        expected = search.search_documents(docs, query).select("search_rank", "doc_id", "score").collect()
        assert_same_rows(search_index.search_index(spark, store, query).collect(), expected)


def test_blocks_of_the_index_hand_on_the_best_alone(spark, monkeypatch):
    for name, size in (("BLOCK_DOCUMENTS", 7), ("BLOCK_SEARCHES", 9), ("SEARCHES_AT_ONCE", 2)):
        monkeypatch.setattr(search_index, name, size)
    searches = pa.table({"query": ["a b", "b", "c"]})
    postings = pa.table({"term": ["a"] * 9 + ["b"] * 3, "doc_id": [*range(9), 4, 8, 2], "part": [0.5] * 9 + [1.0] * 3})
    found = search_index._best_of_block(4)(searches, postings).to_pylist()
    assert [tuple(r.values()) for r in found] == [("a b", 2, 1.5), ("a b", 4, 1.5), ("a b", 8, 1.5), ("a b", 0, 0.5), ("b", 2, 1.0), ("b", 4, 1.0), ("b", 8, 1.0)]
    got = search_index.run_related_compliance_notes(spark, tables_dir()).collect()
    assert_same_rows(got, duckdb_rows(search_index.RELATED_COMPLIANCE_NOTES_SQL, tables_dir(), ["compliance_docs"]))


def test_ids_are_counted_without_lists_of_cells(spark):
    """Comparing all cells of an id with one another takes a time that grows with the square of their number."""
    tables = [spark.read.parquet(f"{tables_dir('sf0.001')}/{name}.parquet") for name in ("sales_transactions", "sales_customers")]
    plan = sales_levels.sales_measures_by_level(*tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "collect_set" not in plan and "array_distinct" not in plan
