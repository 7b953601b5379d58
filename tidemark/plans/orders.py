"""Retail orders: the questions a question-answering context over orders and
customers asks, plus the stored filters and expressions it defines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import NamedSnippet, named_expression, named_filter, previous_month_filter, round_money
from tidemark.operators.profiling import column_examples, value_dictionary
from tidemark.operators.relational import inner_join, number_rows, top_k
from tidemark.sources.tables import table_scan

# Stored filters and expressions of the orders context.
ORDER_FILTERS = [
    NamedSnippet(
        "high value orders",
        "order_amount > 1000",
        synonyms=("large orders", "big purchases"),
    ),
]
ORDER_EXPRESSIONS = [
    NamedSnippet("order_year", "year(order_date)", display_name="year"),
]

# Columns the context describes with example values.
EXAMPLE_COLUMNS = ["customer_id", "order_date", "status"]


def top_customers_by_revenue(orders: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customer names with the highest total order amount.

    Grouping is by name, so namesakes merge; amounts are not rounded.
    """
    joined = inner_join(orders, customers.select("customer_id", "customer_name"), "customer_id")
    totals = joined.groupBy("customer_name").agg(F.sum("order_amount").alias("total_revenue"))
    ranked = top_k(totals, [("total_revenue", "desc"), ("customer_name", "asc")], k, rank_col="revenue_rank")
    return ranked.select(F.col("revenue_rank").cast("int"), "customer_name", "total_revenue")


def sales_last_month(orders: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Total order amount in the calendar month before ``as_of``; one row."""
    return previous_month_filter(orders, "order_date", as_of).agg(F.sum("order_amount").alias("total_sales"))


def sales_by_region_q1_q2(orders: DataFrame, customers: DataFrame, year: int) -> DataFrame:
    """Per region: first and second quarter sales of ``year`` and the change."""
    first_half = orders.filter(
        (F.col("order_date") >= F.lit(dt.date(year, 1, 1))) & (F.col("order_date") <= F.lit(dt.date(year, 6, 30)))
    )
    joined = inner_join(first_half, customers.select("customer_id", "region"), "customer_id")
    quarter = F.quarter("order_date")
    sums = joined.groupBy("region").agg(
        F.sum(F.when(quarter == 1, F.col("order_amount"))).alias("q1_sales"),
        F.sum(F.when(quarter == 2, F.col("order_amount"))).alias("q2_sales"),
    )
    return sums.select("region", "q1_sales", "q2_sales", (F.col("q2_sales") - F.col("q1_sales")).alias("q2_minus_q1"))


def high_value_orders(orders: DataFrame, name: str = "high value orders") -> DataFrame:
    return named_filter(orders, name, ORDER_FILTERS)


def orders_with_year(orders: DataFrame) -> DataFrame:
    return named_expression(orders, "order_year", ORDER_EXPRESSIONS)


def high_value_revenue_by_year(orders: DataFrame) -> DataFrame:
    """Count and revenue of high value orders per order year."""
    rows = orders_with_year(high_value_orders(orders))
    return rows.groupBy("order_year").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("order_amount").alias("total_revenue")
    )


def order_column_examples(orders: DataFrame, k: int = 5) -> DataFrame:
    return column_examples(orders, EXAMPLE_COLUMNS, k)


def order_status_dictionary(orders: DataFrame) -> DataFrame:
    return value_dictionary(orders, ["status"])


def monthly_order_revenue(orders: DataFrame) -> DataFrame:
    """Revenue and average order value per calendar month, to the cent."""
    dated = orders.filter(F.col("order_date").isNotNull())
    monthly = dated.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_amount").alias("total_revenue"),
        F.count("order_amount").alias("priced"),
    )
    mean = F.col("total_revenue") / F.col("priced")
    return monthly.select(
        "month",
        "order_count",
        "total_revenue",
        round_money(mean).cast("decimal(28,2)").alias("avg_order_value"),
    )


def orders_sorted(orders: DataFrame) -> DataFrame:
    """Every order with its position by amount, largest first."""
    numbered = number_rows(orders, [("order_amount", "desc"), ("order_id", "asc")], "sort_pos")
    return numbered.select("sort_pos", "order_id", "customer_id", "order_date", "order_amount", "status")


# --------------------------------------------------------------------------
# Runners over a folder of tables
# --------------------------------------------------------------------------

# Parameters of the questions.
AS_OF = dt.date(2026, 3, 15)
QUARTER_YEAR = 2025


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_scan(spark, tables_dir, "order_facts")


def _customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_scan(spark, tables_dir, "order_customers")


def run_top_customers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_customers_by_revenue(_orders(spark, tables_dir), _customers(spark, tables_dir))


def run_sales_last_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_last_month(_orders(spark, tables_dir), AS_OF)


def run_sales_by_region_q1_q2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_by_region_q1_q2(_orders(spark, tables_dir), _customers(spark, tables_dir), QUARTER_YEAR)


def run_high_value_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return high_value_orders(_orders(spark, tables_dir))


def run_high_value_revenue_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return high_value_revenue_by_year(_orders(spark, tables_dir))


def run_orders_with_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders_with_year(_orders(spark, tables_dir))


def run_order_column_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_column_examples(_orders(spark, tables_dir))


def run_order_status_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_status_dictionary(_orders(spark, tables_dir))


def run_monthly_order_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_order_revenue(_orders(spark, tables_dir))


def run_orders_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders_sorted(_orders(spark, tables_dir))


# --------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect)
# --------------------------------------------------------------------------

TOP_CUSTOMERS_BY_REVENUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, customer_name ASC) AS INTEGER) AS revenue_rank,
  customer_name, total_revenue
FROM (SELECT c.customer_name, CAST(sum(o.order_amount) AS DECIMAL(28,2)) AS total_revenue
      FROM order_facts o JOIN order_customers c ON o.customer_id = c.customer_id GROUP BY c.customer_name)
ORDER BY revenue_rank LIMIT 10
"""

SALES_LAST_MONTH_SQL = """
SELECT CAST(sum(order_amount) AS DECIMAL(28,2)) AS total_sales FROM order_facts
WHERE order_date >= DATE '2026-02-01' AND order_date < DATE '2026-03-01'
"""

SALES_BY_REGION_Q1_Q2_SQL = """
SELECT c.region,
  CAST(sum(o.order_amount) FILTER (WHERE quarter(o.order_date) = 1) AS DECIMAL(28,2)) AS q1_sales,
  CAST(sum(o.order_amount) FILTER (WHERE quarter(o.order_date) = 2) AS DECIMAL(28,2)) AS q2_sales,
  CAST(q2_sales - q1_sales AS DECIMAL(29,2)) AS q2_minus_q1
FROM order_facts o JOIN order_customers c ON o.customer_id = c.customer_id
WHERE o.order_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
GROUP BY c.region
"""

HIGH_VALUE_ORDERS_SQL = "SELECT * FROM order_facts WHERE order_amount > 1000"

HIGH_VALUE_REVENUE_BY_YEAR_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(count(*) AS BIGINT) AS order_count,
  CAST(sum(order_amount) AS DECIMAL(28,2)) AS total_revenue
FROM order_facts WHERE order_amount > 1000 GROUP BY 1
"""

ORDERS_WITH_YEAR_SQL = "SELECT *, CAST(year(order_date) AS INTEGER) AS order_year FROM order_facts"

ORDER_COLUMN_EXAMPLES_SQL = """
SELECT 'customer_id' AS column_name, CAST(row_number() OVER (ORDER BY v) AS INTEGER) AS example_rank, CAST(v AS VARCHAR) AS example_value
FROM (SELECT DISTINCT customer_id AS v FROM order_facts WHERE customer_id IS NOT NULL ORDER BY v LIMIT 5)
UNION ALL
SELECT 'order_date', CAST(row_number() OVER (ORDER BY v) AS INTEGER), strftime(v, '%Y-%m-%d')
FROM (SELECT DISTINCT order_date AS v FROM order_facts WHERE order_date IS NOT NULL ORDER BY v LIMIT 5)
UNION ALL
SELECT 'status', CAST(row_number() OVER (ORDER BY v) AS INTEGER), v
FROM (SELECT DISTINCT status AS v FROM order_facts WHERE status IS NOT NULL ORDER BY v LIMIT 5)
"""

ORDER_STATUS_DICTIONARY_SQL = """
SELECT 'status' AS column_name, status AS value, CAST(count(*) AS BIGINT) AS value_count
FROM order_facts WHERE status IS NOT NULL GROUP BY status
"""

# The mean is rounded half away from zero with exact integer arithmetic on cents.
MONTHLY_ORDER_REVENUE_SQL = """
SELECT month, order_count, total_revenue,
  CAST(CASE WHEN n = 0 THEN NULL
            ELSE sign(cents) * ((2 * abs(cents) + n) // (2 * n)) / 100 END AS DECIMAL(28,2)) AS avg_order_value
FROM (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS order_count,
    CAST(sum(order_amount) AS DECIMAL(28,2)) AS total_revenue,
    CAST(sum(order_amount) * 100 AS HUGEINT) AS cents, count(order_amount) AS n
  FROM order_facts WHERE order_date IS NOT NULL GROUP BY 1)
"""

ORDERS_SORTED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY order_amount DESC NULLS LAST, order_id ASC) AS BIGINT) AS sort_pos,
  order_id, customer_id, order_date, order_amount, status
FROM order_facts
"""
