"""Sales reporting and order questions."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from table_rows import assert_same_rows, duckdb_rows, tables_dir

from tidemark.operators.relational import number_rows
from tidemark.plans import orders, sales
from tidemark.session import new_work_dir
from tidemark.sinks.storage import read_table

SALES_CASES = [
    ("daily_sales_summary", lambda tx, c: sales.daily_sales_summary(tx), sales.DAILY_SALES_SUMMARY_SQL),
    ("sales_by_geo_product", sales.sales_by_geo_product, sales.SALES_BY_GEO_PRODUCT_SQL),
    (
        "revenue_by_product",
        lambda tx, c: sales.revenue_by_product(sales.sales_by_geo_product(tx, c), sales.QUANTITY_RANGE),
        sales.REVENUE_BY_PRODUCT_SQL,
    ),
    ("revenue_by_day", lambda tx, c: sales.revenue_by_day(tx), sales.REVENUE_BY_DAY_SQL),
    ("items_sold_by_day", lambda tx, c: sales.items_sold_by_day(tx), sales.ITEMS_SOLD_BY_DAY_SQL),
    (
        "top_ordering_customer",
        lambda tx, c: sales.top_ordering_customer(tx, *sales.TOP_CUSTOMER_PERIOD),
        sales.TOP_ORDERING_CUSTOMER_SQL,
    ),
    ("sales_for_country", lambda tx, c: sales.sales_for_country(tx, c, sales.COUNTRY), sales.SALES_FOR_COUNTRY_SQL),
    ("top_selling_products", lambda tx, c: sales.top_selling_products(tx), sales.TOP_SELLING_PRODUCTS_SQL),
    ("payment_method_distribution", lambda tx, c: sales.payment_method_distribution(tx), sales.PAYMENT_METHOD_DISTRIBUTION_SQL),
    ("customer_count", lambda tx, c: sales.customer_count(c), sales.CUSTOMER_COUNT_SQL),
]

ORDER_CASES = [
    ("top_customers_by_revenue", orders.top_customers_by_revenue, orders.TOP_CUSTOMERS_BY_REVENUE_SQL),
    ("sales_last_month", lambda o, c: orders.sales_last_month(o, orders.AS_OF), orders.SALES_LAST_MONTH_SQL),
    ("sales_by_region_q1_q2", lambda o, c: orders.sales_by_region_q1_q2(o, c, orders.QUARTER_YEAR), orders.SALES_BY_REGION_Q1_Q2_SQL),
    ("high_value_orders", lambda o, c: orders.high_value_orders(o), orders.HIGH_VALUE_ORDERS_SQL),
    ("high_value_revenue_by_year", lambda o, c: orders.high_value_revenue_by_year(o), orders.HIGH_VALUE_REVENUE_BY_YEAR_SQL),
    ("orders_with_year", lambda o, c: orders.orders_with_year(o), orders.ORDERS_WITH_YEAR_SQL),
    ("order_column_examples", lambda o, c: orders.order_column_examples(o), orders.ORDER_COLUMN_EXAMPLES_SQL),
    ("order_status_dictionary", lambda o, c: orders.order_status_dictionary(o), orders.ORDER_STATUS_DICTIONARY_SQL),
    ("monthly_order_revenue", lambda o, c: orders.monthly_order_revenue(o), orders.MONTHLY_ORDER_REVENUE_SQL),
    ("orders_sorted", lambda o, c: orders.orders_sorted(o), orders.ORDERS_SORTED_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,build,sql", SALES_CASES, ids=[c[0] for c in SALES_CASES])
def test_sales_matches_sql(spark, scale, name, build, sql):
    folder = tables_dir(scale)
    tx = spark.read.parquet(f"{folder}/sales_transactions.parquet")
    customers = spark.read.parquet(f"{folder}/sales_customers.parquet")
    expected = duckdb_rows(sql, folder, ["sales_transactions", "sales_customers"])
    assert_same_rows(build(tx, customers).collect(), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,build,sql", ORDER_CASES, ids=[c[0] for c in ORDER_CASES])
def test_orders_match_sql(spark, scale, name, build, sql):
    folder = tables_dir(scale)
    facts = spark.read.parquet(f"{folder}/order_facts.parquet")
    customers = spark.read.parquet(f"{folder}/order_customers.parquet")
    expected = duckdb_rows(sql, folder, ["order_facts", "order_customers"])
    assert_same_rows(build(facts, customers).collect(), expected)


ORDER_SCHEMA = "order_id bigint, customer_id bigint, order_date date, order_amount decimal(18,2), status string"


def test_previous_month_is_half_open(spark):
    rows = [
        (1, 1, dt.date(2026, 2, 1), Decimal("10.00"), "A"),
        (2, 1, dt.date(2026, 2, 28), Decimal("5.00"), "A"),
        (3, 1, dt.date(2026, 3, 1), Decimal("100.00"), "A"),
        (4, 1, dt.date(2026, 1, 31), Decimal("100.00"), "A"),
        (5, 1, None, Decimal("100.00"), "A"),
    ]
    df = spark.createDataFrame(rows, ORDER_SCHEMA)
    assert orders.sales_last_month(df, dt.date(2026, 3, 15)).first().total_sales == Decimal("15.00")
    empty = orders.sales_last_month(df, dt.date(2020, 3, 15)).collect()
    assert len(empty) == 1 and empty[0].total_sales is None


def test_namesakes_merge_into_one_row(spark):
    facts = spark.createDataFrame(
        [(1, 1, dt.date(2026, 1, 1), Decimal("1.00"), "A"), (2, 2, dt.date(2026, 1, 1), Decimal("2.00"), "A")], ORDER_SCHEMA
    )
    customers = spark.createDataFrame([(1, "Ann Lee", "EU"), (2, "Ann Lee", "EU")], "customer_id bigint, customer_name string, region string")
    rows = orders.top_customers_by_revenue(facts, customers).collect()
    assert [(r.revenue_rank, r.customer_name, r.total_revenue) for r in rows] == [(1, "Ann Lee", Decimal("3.00"))]


def test_named_filter_synonyms_and_unknown(spark):
    facts = spark.read.parquet(f"{tables_dir()}/order_facts.parquet")
    base = orders.high_value_orders(facts).count()
    assert orders.high_value_orders(facts, "large orders").count() == base
    assert orders.high_value_orders(facts, "Big Purchases").count() == base
    with pytest.raises(KeyError):
        orders.high_value_orders(facts, "small orders")


def test_money_mean_rounds_half_away_from_zero(spark):
    rows = [(1, 1, dt.date(2026, 1, 5), Decimal("0.01"), "A"), (2, 1, dt.date(2026, 1, 6), Decimal("0.00"), "A"),
            (3, 1, dt.date(2026, 2, 5), Decimal("-0.01"), "A"), (4, 1, dt.date(2026, 2, 6), Decimal("0.00"), "A")]
    got = {r.month: r.avg_order_value for r in orders.monthly_order_revenue(spark.createDataFrame(rows, ORDER_SCHEMA)).collect()}
    assert got == {dt.date(2026, 1, 1): Decimal("0.01"), dt.date(2026, 2, 1): Decimal("-0.01")}


def test_number_rows_matches_a_total_order(spark):
    df = spark.range(0, 5000).selectExpr("id", "id % 37 AS v").repartition(9)
    got = {r.id: r.pos for r in number_rows(df, [("v", "desc"), ("id", "asc")], "pos").collect()}
    expected = sorted(range(5000), key=lambda i: (-(i % 37), i))
    assert [got[i] for i in expected] == list(range(1, 5001))


def test_unknown_customers_keep_null_geography(spark):
    tx = spark.createDataFrame(
        [(1, 7, dt.datetime(2026, 1, 1, 9), "Bread", 2, Decimal("3.00"), "card"), (2, None, dt.datetime(2026, 1, 1, 9), "Bread", 1, None, "card")],
        "transactionID bigint, customerID bigint, dateTime timestamp_ntz, product string, quantity bigint, totalPrice decimal(18,2), paymentMethod string",
    )
    customers = spark.createDataFrame([(8, "X", "Y", "Z")], "customerID bigint, city string, state string, country string")
    row = sales.sales_by_geo_product(tx, customers).first()
    assert (row.city, row.total_transactions, row.unique_customers, row.total_quantity_sold) == (None, 2, 1, 3)
    assert row.total_revenue == Decimal("3.00") and row.avg_transaction_value == 3.0


def test_dashboard_refresh_stores_datasets(spark):
    folder = tables_dir()
    tx = spark.read.parquet(f"{folder}/sales_transactions.parquet")
    customers = spark.read.parquet(f"{folder}/sales_customers.parquet")
    store = new_work_dir(spark, "test-dashboard")
    counts = dict(sales.sales_dashboard_refresh(tx, customers, store).collect())
    assert counts["sales_by_geo_product"] == read_table(spark, store, "sales_by_geo_product").count()
    assert counts["daily_sales_summary"] == min(100, tx.selectExpr("to_date(dateTime)").distinct().count())
    again = dict(sales.sales_dashboard_refresh(tx, customers, store).collect())
    assert again == counts


def test_preview_is_a_sub_multiset(spark):
    tx = spark.read.parquet(f"{tables_dir('odd')}/sales_transactions.parquet")
    preview = Counter(tuple(r) for r in sales.transactions_preview(tx).collect())
    table = Counter(tuple(r) for r in tx.collect())
    assert sum(preview.values()) == min(10, sum(table.values()))
    assert all(table[row] >= n for row, n in preview.items())


def test_null_customer_ids_are_spread_in_the_join(spark):
    folder = tables_dir()
    tx = spark.read.parquet(f"{folder}/sales_transactions.parquet")
    customers = spark.read.parquet(f"{folder}/sales_customers.parquet")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = sales.with_customer_geography(tx, customers)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    shuffles = [line for line in plan.split("\n") if "hashpartitioning" in line]
    assert len(shuffles) == 2 and all("_spread" in line for line in shuffles)
    assert plan.count("sales_transactions.parquet") == 1
