"""Sales measures at every level of detail, and customer retention by cohort.

Exact distinct counts can't be added up from finer groups.  Here each transaction
and each customer is brought together once, with the cells of day, product and
country it occurs in, and counts one in every group of every level that these cells
belong to.  So rows are shuffled once by their id, whatever the number of levels, and
what follows is a plain sum.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.sales import with_customer_geography
from tidemark.session import new_work_dir
from tidemark.sinks.storage import materialize
from tidemark.sources.tables import table_scan

DIMENSIONS = ("day", "product", "country")
LEVELS = [level for size in range(len(DIMENSIONS), -1, -1) for level in combinations(DIMENSIONS, size)]


def _level_keys(cell: Column, kinds: dict[str, str]) -> Column:
    """The groups of all levels that a cell belongs to."""

    def group(level: tuple[str, ...]) -> Column:
        values = [(cell[d] if d in level else F.lit(None).cast(kinds[d])).alias(d) for d in DIMENSIONS]
        return F.struct(F.lit("+".join(level) or "total").alias("level"), *values)

    return F.array(*[group(level) for level in LEVELS])


def sales_measures_by_level(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """The five sales measures for every subset of day, product and country.

    ``level`` names a subset's columns; the other columns are NULL.
    """
    lines = with_customer_geography(tx, customers).withColumn("day", F.to_date("dateTime"))
    kinds = {d: lines.schema[d].dataType.simpleString() for d in DIMENSIONS}
    sums = [F.sum("quantity").alias("quantity"), F.sum("totalPrice").alias("revenue"), F.count("totalPrice").alias("priced")]
    cells = lines.groupBy(*DIMENSIONS).agg(*sums)
    groups = F.explode(_level_keys(F.struct(*DIMENSIONS), kinds)).alias("group")
    none = F.lit(None).cast("bigint")
    parts = [cells.select(groups, "quantity", "revenue", "priced", none.alias("transactions"), none.alias("customers"))]
    for column, counts in (("transactionID", [F.lit(1), none]), ("customerID", [none, F.lit(1)])):
        # Each id with its cells comes to one task, which then counts it once per group without another shuffle.
        owned = lines.where(F.col(column).isNotNull()).select(column, *DIMENSIONS).distinct().repartition(column)
        reached = owned.select(column, groups).distinct()
        parts.append(reached.select("group", none, F.lit(None).cast("decimal(18,2)"), none, *counts))
    totals = reduce(DataFrame.union, parts).groupBy("group").agg(
        F.coalesce(F.sum("transactions"), F.lit(0)).alias("total_transactions"),
        F.coalesce(F.sum("customers"), F.lit(0)).alias("unique_customers"),
        F.sum("quantity").alias("total_quantity_sold"),
        F.sum("revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.try_divide(F.sum("revenue").cast("double"), F.sum("priced")).alias("avg_transaction_value"),
    )
    return totals.select("group.*", *totals.columns[1:])


def customer_retention(tx: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many bought in each later one.

    Months without activity are included, up to the latest month of any customer.
    """
    known = tx.where(F.col("customerID").isNotNull())
    month = F.trunc("dateTime", "month").alias("month")
    active = known.groupBy("customerID", month).agg(F.sum("totalPrice").alias("revenue"))
    first = known.groupBy("customerID").agg(F.trunc(F.min("dateTime"), "month").alias("cohort_month"))
    by_month = active.join(first, "customerID").groupBy("cohort_month", "month")
    by_month = by_month.agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue"))
    latest = known.agg(F.trunc(F.max("dateTime"), "month")).scalar()
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = sizes.withColumn("month", F.explode(F.sequence("cohort_month", latest, F.expr("interval 1 month"))))
    grid = months.join(by_month, ["cohort_month", "month"], "left")
    customers = F.coalesce("active_customers", F.lit(0))
    return grid.select(
        "cohort_month",
        "month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        customers.alias("active_customers"),
        (customers / F.col("cohort_size")).alias("retention"),
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
    )


def run_sales_measures_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the measures for the dashboard."""
    tables = [table_scan(spark, tables_dir, name) for name in ("sales_transactions", "sales_customers")]
    return materialize(sales_measures_by_level(*tables), new_work_dir(spark, "sales"), "sales_measures_by_level")


def run_customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_retention(table_scan(spark, tables_dir, "sales_transactions"))


# The same results in DuckDB's SQL.
_LINES_SQL = "SELECT t.*, CAST(dateTime AS DATE) AS day, c.country FROM sales_transactions t LEFT JOIN sales_customers c USING (customerID)"
SALES_MEASURES_BY_LEVEL_SQL = " UNION ALL ".join(
    f"""SELECT '{"+".join(level) or "total"}' AS level, {", ".join(d if d in level else f"NULL AS {d}" for d in DIMENSIONS)},
  count(DISTINCT transactionID) AS total_transactions, count(DISTINCT customerID) AS unique_customers,
  CAST(sum(quantity) AS BIGINT) AS total_quantity_sold, sum(totalPrice) AS total_revenue,
  CAST(sum(totalPrice) AS DOUBLE) / nullif(count(totalPrice), 0) AS avg_transaction_value
FROM ({_LINES_SQL}) {"GROUP BY " + ", ".join(level) if level else ""}"""
    for level in LEVELS
)
CUSTOMER_RETENTION_SQL = """
WITH active AS (
  SELECT customerID, date_trunc('month', dateTime)::DATE AS month, sum(totalPrice) AS revenue
  FROM sales_transactions WHERE customerID IS NOT NULL GROUP BY ALL
), cohorts AS (SELECT customerID, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1),
months AS (SELECT unnest(generate_series((SELECT min(month) FROM active), (SELECT max(month) FROM active), INTERVAL 1 MONTH))::DATE AS month),
found AS (SELECT cohort_month, month, count(*) AS n, sum(revenue) AS revenue FROM active JOIN cohorts USING (customerID) GROUP BY ALL)
SELECT cohort_month, month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
  coalesce(n, 0) AS active_customers, coalesce(n, 0) / cohort_size AS retention, revenue
FROM sizes JOIN months ON month >= cohort_month LEFT JOIN found USING (cohort_month, month)
"""
