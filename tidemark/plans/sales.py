"""Bakery sales reporting: transactions joined to customers.

``sales_transactions`` holds one row per transaction line; a transaction may
have several lines.  The *five measures* used throughout are:

* ``total_transactions``   -- distinct non-NULL transaction ids
* ``unique_customers``     -- distinct non-NULL customer ids
* ``total_quantity_sold``  -- sum of quantity
* ``total_revenue``        -- sum of totalPrice (exact decimal)
* ``avg_transaction_value``-- mean totalPrice per priced row, as a double

Distinct counts are exact.  Spark plans a distinct count in two shuffles,
first on (group, value) and then on the group with partial counts, so a
customer or day holding a large share of the rows does not land in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.relational import preview, range_filter, top_k
from tidemark.session import new_work_dir
from tidemark.sinks.storage import materialize, materialize_counted
from tidemark.sources.tables import table_scan

GEO_PRODUCT_KEYS = ["dateTime", "city", "state", "country", "product", "paymentMethod"]
GEOGRAPHY = ["city", "state", "country"]


def five_measures() -> list[Column]:
    return [
        F.count_distinct("transactionID").alias("total_transactions"),
        F.count_distinct("customerID").alias("unique_customers"),
        F.sum("quantity").alias("total_quantity_sold"),
        F.sum("totalPrice").alias("total_revenue"),
        (F.sum("totalPrice").cast("double") / F.count("totalPrice")).alias("avg_transaction_value"),
    ]


# Partitions over which lines without a customer id are spread in the join.
NULL_KEY_SPREAD = 1024


def with_customer_geography(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join of every transaction line to its customer's geography.

    Lines without a customer id never match, but hashed on a NULL key they
    would all meet in one join partition.  A second join key spreads them
    (a hash of the line, for NULL ids only) while keyed lines and customers
    carry 0, so the join stays one scan of the facts and matches exactly as
    a plain left join on the customer id.
    """
    spread = F.when(
        F.col("customerID").isNull(), F.pmod(F.xxhash64(*[F.col(c) for c in tx.columns]), F.lit(NULL_KEY_SPREAD))
    ).otherwise(F.lit(0).cast("bigint"))
    # Derived from the data rather than a literal, so the optimizer keeps it as
    # a join key (a constant would be turned into a filter after the join).
    geo = customers.select("customerID", *GEOGRAPHY).withColumn("_spread", (F.col("customerID") * 0).cast("bigint"))
    return tx.withColumn("_spread", spread).join(geo, ["customerID", "_spread"], "left").drop("_spread")


def daily_sales_summary(tx: DataFrame, days: int = 100) -> DataFrame:
    """The five measures per day, for the latest ``days`` days with sales."""
    daily = tx.groupBy(F.to_date("dateTime").cast("timestamp_ntz").alias("day")).agg(*five_measures())
    return daily.orderBy(F.col("day").desc()).limit(days)


def sales_by_geo_product(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """The sales aggregate table: the five measures per raw timestamp,
    customer geography, product and payment method."""
    return with_customer_geography(tx, customers).groupBy(*GEO_PRODUCT_KEYS).agg(*five_measures())


def revenue_by_product(aggregate: DataFrame, quantity_range: tuple[int, int] | None = None) -> DataFrame:
    """Bar-chart data: revenue per product, optionally cut by group quantity."""
    rows = aggregate if quantity_range is None else range_filter(aggregate, "total_quantity_sold", *quantity_range)
    return rows.groupBy("product").agg(F.sum("total_revenue").alias("revenue"))


def revenue_by_day(tx: DataFrame) -> DataFrame:
    return tx.groupBy(F.to_date("dateTime").alias("day")).agg(F.sum("totalPrice").alias("revenue"))


def items_sold_by_day(tx: DataFrame) -> DataFrame:
    return tx.groupBy(F.to_date("dateTime").alias("day")).agg(F.sum("quantity").alias("items_sold"))


def top_ordering_customer(tx: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The customer with the most distinct transactions in ``[start, end)``."""
    in_period = tx.filter(
        (F.col("dateTime") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("dateTime") < F.lit(end).cast("timestamp_ntz"))
        & F.col("customerID").isNotNull()
    )
    counts = in_period.groupBy("customerID").agg(F.count_distinct("transactionID").alias("total_transactions"))
    return top_k(counts, [("total_transactions", "desc"), ("customerID", "asc")], 1)


def sales_for_country(tx: DataFrame, customers: DataFrame, country: str) -> DataFrame:
    """Revenue from customers of one country (exact text match); one row."""
    in_country = customers.filter(F.col("country") == F.lit(country)).select("customerID")
    joined = tx.join(in_country, "customerID", "inner")
    return joined.agg(F.sum("totalPrice").alias("total_revenue")).select(
        F.lit(country).alias("country"), "total_revenue"
    )


def top_selling_products(tx: DataFrame, k: int = 10) -> DataFrame:
    totals = tx.groupBy("product").agg(F.sum("quantity").alias("total_quantity_sold"))
    ranked = top_k(totals, [("total_quantity_sold", "desc"), ("product", "asc")], k, rank_col="sales_rank")
    return ranked.select(F.col("sales_rank").cast("int"), "product", "total_quantity_sold")


def payment_method_distribution(tx: DataFrame) -> DataFrame:
    """Row count and share of all rows per payment method (NULL included).

    The total is a scalar subquery, evaluated once and broadcast as a value.
    """
    total = tx.agg(F.count(F.lit(1))).scalar()
    counts = tx.groupBy("paymentMethod").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select("paymentMethod", "row_count", (F.col("row_count") / total).alias("share"))


def customer_count(customers: DataFrame) -> DataFrame:
    return customers.agg(F.count_distinct("customerID").alias("customers"))


def transactions_preview(tx: DataFrame, n: int = 10) -> DataFrame:
    return preview(tx, n)


# --------------------------------------------------------------------------
# The reporting job
# --------------------------------------------------------------------------


def sales_dashboard_refresh(tx: DataFrame, customers: DataFrame, store: str, prefix: str = "") -> DataFrame:
    """Build and store the aggregate table, then the datasets read from it.

    The bar-chart dataset reads the *stored* aggregate, so the join and the
    big aggregation run once.  Each dataset is published only after its
    write commits; a failure leaves earlier versions readable.  Returns one
    row per stored dataset with its row count.
    """
    spark = tx.sparkSession
    _, summary_rows = materialize_counted(daily_sales_summary(tx), store, "daily_sales_summary", prefix)
    aggregate, aggregate_rows = materialize_counted(sales_by_geo_product(tx, customers), store, "sales_by_geo_product", prefix)
    _, product_rows = materialize_counted(revenue_by_product(aggregate), store, "revenue_by_product", prefix)
    counts = [
        ("daily_sales_summary", summary_rows),
        ("sales_by_geo_product", aggregate_rows),
        ("revenue_by_product", product_rows),
    ]
    return spark.createDataFrame(counts, "dataset string, row_count bigint")


# --------------------------------------------------------------------------
# Runners over a folder of tables
# --------------------------------------------------------------------------

# Parameters of the dashboard questions.
QUANTITY_RANGE = (20, 120)
TOP_CUSTOMER_PERIOD = (dt.datetime(2026, 1, 1), dt.datetime(2026, 4, 1))
COUNTRY = "Germany"


def _tx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_scan(spark, tables_dir, "sales_transactions")


def _customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_scan(spark, tables_dir, "sales_customers")


def run_daily_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_sales_summary(_tx(spark, tables_dir))


def run_sales_by_geo_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The aggregate table, stored as the sales aggregate dataset."""
    table = sales_by_geo_product(_tx(spark, tables_dir), _customers(spark, tables_dir))
    return materialize(table, new_work_dir(spark, "sales"), "sales_by_geo_product")


def run_revenue_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    aggregate = sales_by_geo_product(_tx(spark, tables_dir), _customers(spark, tables_dir))
    return revenue_by_product(aggregate, QUANTITY_RANGE)


def run_revenue_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by_day(_tx(spark, tables_dir))


def run_items_sold_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items_sold_by_day(_tx(spark, tables_dir))


def run_top_ordering_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_ordering_customer(_tx(spark, tables_dir), *TOP_CUSTOMER_PERIOD)


def run_sales_for_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_for_country(_tx(spark, tables_dir), _customers(spark, tables_dir), COUNTRY)


def run_top_selling_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_selling_products(_tx(spark, tables_dir))


def run_payment_method_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_method_distribution(_tx(spark, tables_dir))


def run_customer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_count(_customers(spark, tables_dir))


def run_transactions_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions_preview(_tx(spark, tables_dir))


def run_sales_dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_dashboard_refresh(
        _tx(spark, tables_dir), _customers(spark, tables_dir), new_work_dir(spark, "sales")
    )


# --------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect)
# --------------------------------------------------------------------------

_FIVE_MEASURES_SQL = """
  CAST(count(DISTINCT transactionID) AS BIGINT) AS total_transactions,
  CAST(count(DISTINCT customerID) AS BIGINT) AS unique_customers,
  CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
  CAST(sum(totalPrice) AS DECIMAL(28,2)) AS total_revenue,
  CAST(sum(totalPrice) AS DOUBLE) / count(totalPrice) AS avg_transaction_value"""

DAILY_SALES_SUMMARY_SQL = f"""
SELECT CAST(CAST(dateTime AS DATE) AS TIMESTAMP) AS day, {_FIVE_MEASURES_SQL}
FROM sales_transactions GROUP BY 1 ORDER BY 1 DESC LIMIT 100
"""

SALES_BY_GEO_PRODUCT_SQL = f"""
SELECT dateTime, city, state, country, product, paymentMethod, {_FIVE_MEASURES_SQL}
FROM (SELECT t.*, c.city, c.state, c.country
      FROM sales_transactions t LEFT JOIN sales_customers c ON t.customerID = c.customerID)
GROUP BY dateTime, city, state, country, product, paymentMethod
"""

REVENUE_BY_PRODUCT_SQL = f"""
SELECT product, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS revenue
FROM ({SALES_BY_GEO_PRODUCT_SQL}) a
WHERE total_quantity_sold BETWEEN 20 AND 120
GROUP BY product
"""

REVENUE_BY_DAY_SQL = """
SELECT CAST(dateTime AS DATE) AS day, CAST(sum(totalPrice) AS DECIMAL(28,2)) AS revenue
FROM sales_transactions GROUP BY 1
"""

ITEMS_SOLD_BY_DAY_SQL = """
SELECT CAST(dateTime AS DATE) AS day, CAST(sum(quantity) AS BIGINT) AS items_sold
FROM sales_transactions GROUP BY 1
"""

TOP_ORDERING_CUSTOMER_SQL = """
SELECT customerID, CAST(count(DISTINCT transactionID) AS BIGINT) AS total_transactions
FROM sales_transactions
WHERE dateTime >= TIMESTAMP '2026-01-01 00:00:00' AND dateTime < TIMESTAMP '2026-04-01 00:00:00'
  AND customerID IS NOT NULL
GROUP BY customerID ORDER BY total_transactions DESC, customerID ASC LIMIT 1
"""

SALES_FOR_COUNTRY_SQL = """
SELECT 'Germany' AS country, CAST(sum(t.totalPrice) AS DECIMAL(28,2)) AS total_revenue
FROM sales_transactions t JOIN sales_customers c ON t.customerID = c.customerID
WHERE c.country = 'Germany'
"""

TOP_SELLING_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_quantity_sold DESC NULLS LAST, product ASC) AS INTEGER) AS sales_rank,
  product, total_quantity_sold
FROM (SELECT product, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold FROM sales_transactions GROUP BY product)
ORDER BY sales_rank LIMIT 10
"""

PAYMENT_METHOD_DISTRIBUTION_SQL = """
SELECT paymentMethod, CAST(count(*) AS BIGINT) AS row_count,
  count(*) / (SELECT count(*) FROM sales_transactions)::DOUBLE AS share
FROM sales_transactions GROUP BY paymentMethod
"""

CUSTOMER_COUNT_SQL = "SELECT CAST(count(DISTINCT customerID) AS BIGINT) AS customers FROM sales_customers"

SALES_DASHBOARD_REFRESH_SQL = f"""
SELECT 'daily_sales_summary' AS dataset, CAST(count(*) AS BIGINT) AS row_count FROM ({DAILY_SALES_SUMMARY_SQL})
UNION ALL SELECT 'sales_by_geo_product', count(*) FROM ({SALES_BY_GEO_PRODUCT_SQL})
UNION ALL SELECT 'revenue_by_product', count(DISTINCT product) FROM ({SALES_BY_GEO_PRODUCT_SQL})
"""
