"""How the daily statistics develop: sentiment, product history, restated figures and rule counts."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.changes import change_feed
from tidemark.operators.quality import Rule, apply_rules
from tidemark.plans import market
from tidemark.session import new_work_dir
from tidemark.sinks.storage import captured_states, materialize, publish, published_versions, switch_on_capture, write_version
from tidemark.sources.tables import table_scan

DESCRIPTION = ["product_name", "product_group", "sub_category", "category"]
# Sums of doubles depend on the order of their terms, so equal figures may differ by this share.
ROUNDING = 1e-9


def market_sentiment(silver: DataFrame) -> DataFrame:
    """Puts per call for each day and category, weighted by traded contracts.

    Rows count when both figures are finite and not negative, which leaves out
    products without a put/call ratio.
    """
    # NaN and infinity are larger than any finite number.
    usable = F.lit(True)
    for measure in ("traded_contracts", "pc_ratio"):
        usable = usable & F.col(measure).between(0.0, sys.float_info.max)
    calls = F.col("traded_contracts") / (1 + F.col("pc_ratio"))
    totals = silver.filter(usable).groupBy("report_date", "category").agg(
        F.sum(calls * F.col("pc_ratio")).alias("put_contracts"), F.sum(calls).alias("call_contracts")
    )
    return totals.withColumn("put_call_ratio", F.try_divide("put_contracts", "call_contracts"))


def product_history(bronze: DataFrame, excluded: Sequence[str] = market.EXCLUDED_CODES) -> DataFrame:
    """Every description a product code has had, with the days on which it was valid.

    The latest delivery of a day decides, and the smallest description among
    rows that landed together.  A window holds one row per report date of a code.
    """
    rows = market.real_product_rows(bronze, excluded)
    landed = rows.groupBy("product_code", "report_date", "landed_at").agg(F.min(F.struct(*DESCRIPTION)).alias("description"))
    daily = landed.groupBy("product_code", "report_date").agg(F.max_by("description", "landed_at").alias("description"))
    by_date = Window.partitionBy("product_code").orderBy("report_date")
    starts = daily.withColumn("_before", F.lag("description").over(by_date)).filter(~F.col("description").eqNullSafe(F.col("_before")))
    next_start = F.lead("report_date").over(by_date)
    return starts.select(
        "product_code",
        F.row_number().over(by_date).alias("version"),
        "description.*",
        F.col("report_date").alias("valid_from"),
        F.date_sub(next_start, 1).alias("valid_to"),
        next_start.isNull().alias("is_current"),
    )


def refresh_product_performance(bronze: DataFrame, store: str) -> DataFrame:
    """Build silver under its rules, and store the product performance built from it."""
    silver = apply_rules(market.silver_daily_trading(bronze), market.TRADING_RULES, "silver_daily_trading").df
    return materialize(market.gold_product_performance(silver), store, "gold_product_performance")


def product_figure_changes(spark: SparkSession, store: str) -> DataFrame:
    """What has changed in the stored product performance since capture was switched on."""
    before, after = captured_states(spark, store, "gold_product_performance")
    return change_feed(before, after, market.PERFORMANCE_KEYS, tolerance=ROUNDING)


def refresh_silver_logged(
    bronze: DataFrame,
    store: str,
    excluded: Sequence[str] = market.EXCLUDED_CODES,
    trading_rules: Sequence[Rule] = market.TRADING_RULES,
    product_rules: Sequence[Rule] = market.PRODUCT_RULES,
) -> DataFrame:
    """Store both silver datasets and add the run's rule counts to the log; the whole log.

    Datasets and log entries are published together, so a failed run leaves
    neither.  Earlier entries are never written again.
    """
    spark = bronze.sparkSession
    run = len(published_versions(spark, store, "quality_rule_log")) + 1
    written, entries = [], []
    for checked in (
        apply_rules(market.silver_daily_trading(bronze, excluded), trading_rules, "silver_daily_trading"),
        apply_rules(market.silver_products(bronze, excluded), product_rules, "silver_products"),
    ):
        written.append(write_version(checked.df, store, checked.dataset))
        stored = spark.read.parquet(written[-1]).count()
        entries += [(run, *counts, stored) for counts in checked.metrics()]
    schema = "run int, dataset string, rule string, action string, passed_rows bigint, failed_rows bigint, stored_rows bigint"
    written.append(write_version(spark.createDataFrame(entries, schema), store, "quality_rule_log"))
    publish(spark, written)
    return spark.read.schema(schema).parquet(*published_versions(spark, store, "quality_rule_log"))


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_scan(spark, tables_dir, "daily_stats_raw")


def run_market_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the sentiment table."""
    sentiment = market_sentiment(market.silver_daily_trading(_raw(spark, tables_dir)))
    return materialize(sentiment, new_work_dir(spark, "market"), "gold_market_sentiment")


def run_product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the product history."""
    return materialize(product_history(_raw(spark, tables_dir)), new_work_dir(spark, "market"), "product_history")


def run_product_figure_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures that late and repeated deliveries added to, or restated in, those of punctual reports."""
    raw, store = _raw(spark, tables_dir), new_work_dir(spark, "market")
    refresh_product_performance(raw.filter(F.to_date("landed_at") <= F.col("report_date")), store)
    switch_on_capture(spark, store, "gold_product_performance")
    refresh_product_performance(raw, store)
    return product_figure_changes(spark, store)


def run_quality_rule_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log after three refreshes: as usual, with negative contracts dropped, and with report footers kept."""
    raw, store = _raw(spark, tables_dir), new_work_dir(spark, "market")
    strict = [replace(r, action="drop") if r.name == "valid_traded_contracts" else r for r in market.TRADING_RULES]
    refresh_silver_logged(raw, store)
    refresh_silver_logged(raw, store, trading_rules=strict)
    return refresh_silver_logged(raw, store, excluded=["--"])


# The same results in DuckDB's SQL.
MARKET_SENTIMENT_SQL = f"""
SELECT report_date, category, sum(traded_contracts * pc_ratio / (1 + pc_ratio)) AS put_contracts,
  sum(traded_contracts / (1 + pc_ratio)) AS call_contracts,
  sum(traded_contracts * pc_ratio / (1 + pc_ratio)) / nullif(sum(traded_contracts / (1 + pc_ratio)), 0) AS put_call_ratio
FROM ({market.SILVER_DAILY_TRADING_SQL})
WHERE isfinite(traded_contracts) AND isfinite(pc_ratio) AND traded_contracts >= 0 AND pc_ratio >= 0
GROUP BY ALL
"""
PRODUCT_HISTORY_SQL = """
WITH daily AS (
  SELECT product_code, report_date, (product_name, product_group, sub_category, category) AS d FROM daily_stats_raw
  WHERE product_code NOT IN ('Product Settle Type', '--') AND sub_category <> 'Sum'
  QUALIFY row_number() OVER (PARTITION BY product_code, report_date
    ORDER BY landed_at DESC, product_name, product_group, sub_category, category) = 1
), starts AS (
  SELECT * FROM daily
  WINDOW w AS (PARTITION BY product_code ORDER BY report_date)
  QUALIFY lag(report_date) OVER w IS NULL OR d IS DISTINCT FROM lag(d) OVER w
)
SELECT product_code, CAST(row_number() OVER w AS INTEGER) AS version, d[1] AS product_name, d[2] AS product_group,
  d[3] AS sub_category, d[4] AS category, report_date AS valid_from, lead(report_date) OVER w - 1 AS valid_to,
  lead(report_date) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY product_code ORDER BY report_date)
"""
