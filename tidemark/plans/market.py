"""Daily exchange statistics: raw report rows -> silver -> gold.

``daily_stats_raw`` holds report rows as landed (bronze): six descriptive
columns and fourteen double measures in which NaN means "no value".  The
datasets built here:

* ``silver_daily_trading``  -- rows with trading activity and real products,
  NaN turned into NULL, checked by two warn rules and one fail rule
* ``silver_products``       -- the distinct product descriptions
* ``gold_category_summary`` -- daily totals per category and sub-category
* ``gold_product_performance`` -- daily sums and maxima per product
* ``gold_top_movers``       -- the 20 products with the highest EUR volume
  per day, ranked
* checks on the finished tables: top category, reconciliation of the two
  gold tables, duplicate deliveries, renamed products, a not-null test.

All of it is declarative DataFrame code: filters reach the Parquet scan,
aggregates run partial-then-final, and the ranking uses a window group
limit that bounds what each map task ships for a crowded day.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.casts import parse_date_text, parse_double_text

from tidemark.operators.cleaning import drop_summary_rows, exclude_values, filter_any_not_nan
from tidemark.operators.quality import Rule, apply_rules, expectation_metrics, not_null_test
from tidemark.operators.relational import distinct_rows, top_n_per_group
from tidemark.session import new_work_dir
from tidemark.sinks.lake import Lake
from tidemark.sinks.storage import materialize, publish, table_name, write_version
from tidemark.sources.files import CSV_OPTIONS, file_manifest, literal_path
from tidemark.sources.tables import table_scan

DESCRIPTIVE = ["report_date", "product_code", "product_name", "category", "sub_category", "product_group"]

# The fourteen report measures, in report order.
MEASURES = [
    "traded_contracts",
    "traded_contracts_flexible",
    "traded_contracts_month",
    "traded_contracts_flexible_month",
    "traded_contracts_year",
    "traded_contracts_flexible_year",
    "traded_contracts_avg_month",
    "traded_contracts_avg_year",
    "pc_ratio",
    "open_interest_prev_day",
    "volume_eur",
    "volume_eur_month",
    "volume_eur_year",
    "open_interest_eur_prev_day",
]

# A row has trading activity when any of these is not NaN.
ACTIVITY_MEASURES = [
    "traded_contracts",
    "traded_contracts_month",
    "traded_contracts_year",
    "volume_eur",
    "volume_eur_month",
    "volume_eur_year",
    "open_interest_prev_day",
    "open_interest_eur_prev_day",
]

SILVER_COLUMNS = DESCRIPTIVE + MEASURES
TEXT_COLUMNS = DESCRIPTIVE[1:]

# The 20 report columns of a landed statistics file, as declared for bronze.
BRONZE_SCHEMA = T.StructType(
    [T.StructField("report_date", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)

# Product codes that are not products: report footers and separators.
EXCLUDED_CODES = ("Product Settle Type", "--")
# Sub-category label of subtotal rows.
SUMMARY_LABELS = ("Sum",)

TRADING_RULES = (
    Rule("valid_traded_contracts", "traded_contracts >= 0", "warn"),
    Rule("valid_volume_eur", "volume_eur >= 0", "warn"),
    Rule("valid_report_date", "report_date IS NOT NULL", "fail"),
)
PRODUCT_RULES = (Rule("valid_product_code", "product_code IS NOT NULL", "drop"),)

PRODUCT_COLUMNS = ["product_code", "product_name", "product_group", "sub_category", "category"]
PERFORMANCE_KEYS = ["report_date", "product_code", "product_name", "category", "sub_category", "product_group"]
TOP_MOVERS_COLUMNS = [
    "report_date",
    "volume_rank",
    "product_code",
    "product_name",
    "category",
    "daily_contracts",
    "daily_volume_eur",
    "open_interest_eur",
]


# --------------------------------------------------------------------------
# DataFrame -> DataFrame datasets
# --------------------------------------------------------------------------


def real_product_rows(bronze: DataFrame, excluded: Sequence[str] = EXCLUDED_CODES) -> DataFrame:
    """Rows naming a real product: no footer codes, no subtotals, no NULLs."""
    return drop_summary_rows(exclude_values(bronze, "product_code", excluded), "sub_category", SUMMARY_LABELS)


def silver_daily_trading(bronze: DataFrame, excluded: Sequence[str] = EXCLUDED_CODES) -> DataFrame:
    """Cleaned daily trading facts (rules not yet applied).

    The activity filter sees the raw NaNs; cleaning comes after it, otherwise
    the filter would keep everything.  Nothing is deduplicated.
    """
    active = real_product_rows(filter_any_not_nan(bronze, ACTIVITY_MEASURES), excluded)
    return active.select(
        *DESCRIPTIVE,
        *[F.nanvl(F.col(m), F.lit(None).cast("double")).alias(m) for m in MEASURES],
    )


def cast_report_text(text_bronze: DataFrame) -> DataFrame:
    """Type a bronze table kept as text, before any silver rule sees it.

    report_date parses from YYYY-MM-DD; each measure is trimmed, ``NaN`` in
    any letter case becomes NaN, a decimal number becomes that double and
    anything else (empty, NULL, words) becomes NULL.  Text columns stay
    text, with empty fields NULL.
    """
    return text_bronze.select(
        parse_date_text("report_date").alias("report_date"),
        *[F.nullif(F.col(c), F.lit("")).alias(c) for c in TEXT_COLUMNS],
        *[parse_double_text(m).alias(m) for m in MEASURES],
    )


def silver_products(bronze: DataFrame, excluded: Sequence[str] = EXCLUDED_CODES) -> DataFrame:
    """Distinct product descriptions of real product rows (rules not applied).

    ``product_code`` is not a key: a renamed product gives two rows.
    """
    return distinct_rows(real_product_rows(bronze, excluded), PRODUCT_COLUMNS)


def gold_category_summary(silver: DataFrame) -> DataFrame:
    """Daily totals per (report_date, category, sub_category)."""
    return silver.groupBy("report_date", "category", "sub_category").agg(
        F.sum("traded_contracts").alias("total_contracts"),
        F.sum("traded_contracts_flexible").alias("total_contracts_flexible"),
        F.sum("volume_eur").alias("total_volume_eur"),
        F.sum("open_interest_prev_day").alias("total_open_interest"),
        F.sum("open_interest_eur_prev_day").alias("total_open_interest_eur"),
        F.count_distinct("product_code").alias("product_count"),
        F.avg("pc_ratio").alias("avg_pc_ratio"),
    )


def gold_product_performance(silver: DataFrame) -> DataFrame:
    """Per product and day: summed daily figures, largest cumulative figures.

    Month and year figures arrive precomputed, so they are maxima, not sums.
    """
    return silver.groupBy(*PERFORMANCE_KEYS).agg(
        F.sum("traded_contracts").alias("daily_contracts"),
        F.sum("volume_eur").alias("daily_volume_eur"),
        F.max("traded_contracts_month").alias("mtd_contracts"),
        F.max("traded_contracts_year").alias("ytd_contracts"),
        F.max("volume_eur_month").alias("mtd_volume_eur"),
        F.max("volume_eur_year").alias("ytd_volume_eur"),
        F.max("open_interest_prev_day").alias("open_interest"),
        F.max("open_interest_eur_prev_day").alias("open_interest_eur"),
        F.max("pc_ratio").alias("pc_ratio"),
    )


def gold_top_movers(performance: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with the highest daily EUR volume per report date.

    NULL volume sorts last; ties break on the remaining keys, ascending, so
    the result is the same on every run.
    """
    ranked = top_n_per_group(
        performance,
        ["report_date"],
        [("daily_volume_eur", "desc_nulls_last")] + [(k, "asc") for k in PERFORMANCE_KEYS[1:]],
        n,
        rank_col="volume_rank",
    )
    return ranked.select(*TOP_MOVERS_COLUMNS)


def top_category(summary: DataFrame) -> DataFrame:
    """The category with the largest total contracts over all dates."""
    totals = summary.groupBy("category").agg(F.sum("total_contracts").alias("total_contracts"))
    return totals.orderBy(F.col("total_contracts").desc_nulls_last(), F.col("category").asc_nulls_first()).limit(1)


def gold_volume_reconciliation(summary: DataFrame, performance: DataFrame) -> DataFrame:
    """Per report date, whether both gold tables carry the same EUR volume."""
    by_category = summary.groupBy("report_date").agg(F.sum("total_volume_eur").alias("category_volume"))
    by_product = performance.groupBy("report_date").agg(F.sum("daily_volume_eur").alias("product_volume"))
    joined = by_category.join(by_product, "report_date", "full_outer")
    a, b = F.col("category_volume"), F.col("product_volume")
    tolerance = F.greatest(F.abs(a), F.abs(b)) * F.lit(1e-9)
    matched = F.when(a.isNull() & b.isNull(), True).otherwise(F.coalesce(F.abs(a - b) <= tolerance, F.lit(False)))
    return joined.select("report_date", "category_volume", "product_volume", matched.alias("matched"))


def duplicate_report_deliveries(raw: DataFrame) -> DataFrame:
    """Report dates whose rows came in two or more landed files."""
    per_day = raw.groupBy("report_date").agg(
        F.sort_array(F.collect_set("source_file")).alias("files"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return per_day.select(
        "report_date", F.size("files").cast("bigint").alias("file_count"), "files", "row_count"
    ).filter(F.col("file_count") >= 2)


def renamed_products(products: DataFrame) -> DataFrame:
    """Product codes seen under more than one product name."""
    names = products.filter(F.col("product_name").isNotNull()).groupBy("product_code").agg(
        F.sort_array(F.collect_set("product_name")).alias("names")
    )
    return names.select(
        "product_code", F.size("names").cast("bigint").alias("name_count"), "names"
    ).filter(F.col("name_count") >= 2)


def late_report_deliveries(raw: DataFrame, min_delay_days: int = 7) -> DataFrame:
    """Report files that landed at least ``min_delay_days`` calendar days
    after their report date: one row per (report_date, source_file)."""
    files = raw.groupBy("report_date", "source_file").agg(F.min("landed_at").alias("landed_at"))
    delay = F.datediff(F.to_date("landed_at"), F.col("report_date"))
    return files.select("report_date", "source_file", "landed_at", delay.cast("int").alias("delay_days")).filter(
        F.col("delay_days") >= min_delay_days
    )


def product_volume_change(performance: DataFrame) -> DataFrame:
    """Per product and report date, the daily EUR volume against the same
    product's previous report date.

    The window is partitioned by product, whose rows number at most one per
    report date after the daily aggregation.
    """
    product = PERFORMANCE_KEYS[1:]
    by_date = Window.partitionBy(*product).orderBy("report_date")
    previous = F.lag("daily_volume_eur").over(by_date)
    return performance.select(
        "report_date",
        *product,
        "daily_volume_eur",
        previous.alias("previous_volume_eur"),
        (F.col("daily_volume_eur") - previous).alias("volume_change"),
    )


def silver_expectation_metrics(bronze: DataFrame) -> DataFrame:
    """Passed and failed counts for every rule of both silver datasets."""
    trading = expectation_metrics(silver_daily_trading(bronze), TRADING_RULES, "silver_daily_trading")
    products = expectation_metrics(silver_products(bronze), PRODUCT_RULES, "silver_products")
    return trading.unionByName(products)


def top_movers_not_null_test(top_movers: DataFrame) -> DataFrame:
    """The data test on the finished ranking: ``product_code`` is never NULL."""
    return not_null_test(top_movers, "product_code", "gold_top_movers")


# --------------------------------------------------------------------------
# Refreshes: apply the rules and store the results
# --------------------------------------------------------------------------


def store_checked(df: DataFrame, rules: Sequence[Rule], store: str, name: str, prefix: str = "") -> DataFrame:
    """Apply the rules and store the rows, and the rule counts as ``<name>_quality``.

    The rules are counted during the write.  A fail rule aborts it, so the
    previously stored version stays the published one.
    """
    checked = apply_rules(df, rules, name)
    rows = write_version(checked.df, store, table_name(name, prefix))
    counts = write_version(checked.metrics_frame(df.sparkSession), store, table_name(f"{name}_quality", prefix))
    publish(df.sparkSession, [rows, counts])
    return df.sparkSession.read.parquet(rows)


def refresh_silver_daily_trading(
    bronze: DataFrame, store: str, prefix: str = "", excluded: Sequence[str] = EXCLUDED_CODES, rules: Sequence[Rule] = TRADING_RULES
) -> DataFrame:
    """Build, check and store the silver trading table; its stored rows."""
    return store_checked(silver_daily_trading(bronze, excluded), rules, store, "silver_daily_trading", prefix)


def refresh_silver_from_text(text_bronze: DataFrame, store: str, prefix: str = "") -> DataFrame:
    """Build silver from a bronze table kept as text, and store rows and rule counts."""
    return refresh_silver_daily_trading(cast_report_text(text_bronze), store, prefix)


def refresh_silver_products(
    bronze: DataFrame, store: str, prefix: str = "", excluded: Sequence[str] = EXCLUDED_CODES, rules: Sequence[Rule] = PRODUCT_RULES
) -> DataFrame:
    """Build, check and store the product dimension; its stored rows."""
    return store_checked(silver_products(bronze, excluded), rules, store, "silver_products", prefix)


# What a refresh stores, in this order, each by report date but for the products.
REFRESHED = (
    "bronze",
    "silver_daily_trading",
    "silver_products",
    "gold_category_summary",
    "gold_product_performance",
    "gold_top_movers",
)


def medallion_refresh(
    spark: SparkSession,
    landing: str,
    store: str,
    prefix: str = "",
    glob: str = "*.csv",
    excluded: Sequence[str] = EXCLUDED_CODES,
    trading_rules: Sequence[Rule] = TRADING_RULES,
    product_rules: Sequence[Rule] = PRODUCT_RULES,
) -> DataFrame:
    """The whole daily-statistics job, for the report dates that new files bring:

    1. add the report files not taken in yet to bronze, with the declared schema,
    2. rebuild silver_daily_trading for their report dates, and bring
       silver_products up to date,
    3. rebuild the three gold datasets for these dates from silver,
    4. count the quality rules (see :func:`quality_metrics`).

    All other dates stay as they are stored, and the result equals a rebuild over
    all files.  If the exclusion list or the rules differ from the last refresh,
    every date is rebuilt.  All datasets change in one commit.  When a fail rule
    fires or the run stops, they stay as they were, and the next run reads the same
    files again.  Returns one row per stored dataset with its row count.
    """
    change = Lake(spark, store).change()
    name = {d: table_name(d, prefix) for d in (*REFRESHED, "report_files", "seen_products", "trading_quality", "product_quality")}
    landed = file_manifest(spark, landing, glob).select("path")
    if change.has(name["report_files"]):
        landed = landed.join(change.read(name["report_files"]), "path", "left_anti")
    # Spark's own file listing holds as many names on the driver.
    files = sorted(r.path for r in landed.collect())
    reader = spark.read.schema(BRONZE_SCHEMA).options(**CSV_OPTIONS).option("enforceSchema", "false")
    fresh = reader.csv([literal_path(landing.rstrip("/") + f) for f in files]) if files else spark.createDataFrame([], BRONZE_SCHEMA)
    dates = change.append(name["bronze"], fresh, by="report_date")
    change.append(name["report_files"], spark.createDataFrame([(f,) for f in files], "path string"))

    settings = json.dumps([list(excluded), [[r.name, r.predicate, r.action] for r in (*trading_rules, *product_rules)]])
    rebuild = change.notes.get(name["bronze"], {}).get("settings") != settings
    if rebuild:
        dates = change.parts(name["bronze"])
    change.notes[name["bronze"]] = {"settings": settings, "report_dates": dates}

    def store_dates(dataset: str, rows: DataFrame) -> DataFrame:
        change.replace(name[dataset], rows, by="report_date", parts=None if rebuild else dates)
        return change.read(name[dataset], dates)

    if dates or rebuild:
        cleaned = silver_daily_trading(change.read(name["bronze"], dates), excluded)
        silver = store_dates("silver_daily_trading", apply_rules(cleaned, trading_rules, "silver_daily_trading").df)
        store_dates("trading_quality", expectation_metrics(cleaned, trading_rules, "silver_daily_trading", by=["report_date"]))
        # Few rows, however many reports there are.
        seen = silver_products(change.read(name["bronze"]) if rebuild else fresh, excluded)
        if not rebuild:
            seen = distinct_rows(change.read(name["seen_products"]).union(seen), PRODUCT_COLUMNS)
        change.replace(name["seen_products"], seen)
        seen = change.read(name["seen_products"])
        change.replace(name["silver_products"], apply_rules(seen, product_rules, "silver_products").df)
        change.replace(name["product_quality"], expectation_metrics(seen, product_rules, "silver_products"))
        store_dates("gold_category_summary", gold_category_summary(silver))
        performance = store_dates("gold_product_performance", gold_product_performance(silver))
        store_dates("gold_top_movers", gold_top_movers(performance))
    for dataset in change.state["datasets"]:
        change.merge_small(dataset)
    change.commit()
    counts = [(name[d], sum(change.lake.row_counts(name[d], change.version).values())) for d in REFRESHED]
    return spark.createDataFrame(counts, "dataset string, row_count bigint")


def quality_metrics(spark: SparkSession, store: str, prefix: str = "") -> DataFrame:
    """Passed and failed rows of every rule over all that the refreshes have stored."""
    lake = Lake(spark, store)
    counts = [F.sum(c).alias(c) for c in ("passed_rows", "failed_rows")]
    trading = lake.read(table_name("trading_quality", prefix)).groupBy("dataset", "rule", "action").agg(*counts)
    return trading.union(lake.read(table_name("product_quality", prefix)))


def refreshed_report_dates(spark: SparkSession, store: str, prefix: str = "") -> DataFrame:
    """What is stored for each report date that the last refresh rewrote.

    Row counts of bronze, silver and gold come from the commit; only the volume is
    summed over the stored rows of those dates.
    """
    lake = Lake(spark, store)
    state = lake.state()
    dates = state["notes"][table_name("bronze", prefix)]["report_dates"]
    columns = {
        "bronze_rows": "bronze",
        "silver_rows": "silver_daily_trading",
        "category_rows": "gold_category_summary",
        "product_rows": "gold_product_performance",
        "mover_rows": "gold_top_movers",
    }
    counts = {c: lake.row_counts(table_name(d, prefix)) for c, d in columns.items()}
    rows = [(d or None, *[counts[c].get(d, 0) for c in columns]) for d in dates]
    stored = spark.createDataFrame(rows, f"day string, {', '.join(f'{c} bigint' for c in columns)}")
    stored = stored.select(F.to_date("day").alias("day"), *columns)
    volume = lake.read(table_name("gold_product_performance", prefix), dates).groupBy("report_date").agg(F.sum("daily_volume_eur").alias("total_volume_eur"))
    joined = stored.join(volume, F.col("day").eqNullSafe(F.col("report_date")), "left")
    return joined.select(F.col("day").alias("report_date"), *columns, "total_volume_eur")


# --------------------------------------------------------------------------
# Runners over a folder of tables
# --------------------------------------------------------------------------


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_scan(spark, tables_dir, "daily_stats_raw")


def run_silver_daily_trading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh and store the silver trading table; returns the stored rows."""
    return refresh_silver_daily_trading(_raw(spark, tables_dir), new_work_dir(spark, "market"))


def run_report_date_expect_fail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver refresh under its fail rule (aborts on a NULL report date)."""
    return run_silver_daily_trading(spark, tables_dir)


def run_silver_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh_silver_products(_raw(spark, tables_dir), new_work_dir(spark, "market"))


def run_stats_code_expect_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw report rows without a product code removed by a drop rule; rows and rule counts are stored."""
    return store_checked(_raw(spark, tables_dir), PRODUCT_RULES, new_work_dir(spark, "market"), "daily_stats")


def run_gold_category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = apply_rules(silver_daily_trading(_raw(spark, tables_dir)), TRADING_RULES, "silver_daily_trading").df
    return materialize(gold_category_summary(silver), new_work_dir(spark, "market"), "gold_category_summary")


def run_gold_product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = apply_rules(silver_daily_trading(_raw(spark, tables_dir)), TRADING_RULES, "silver_daily_trading").df
    return materialize(gold_product_performance(silver), new_work_dir(spark, "market"), "gold_product_performance")


def run_gold_top_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship: the 20 top EUR-volume products per day, stored."""
    silver = apply_rules(silver_daily_trading(_raw(spark, tables_dir)), TRADING_RULES, "silver_daily_trading").df
    top = gold_top_movers(gold_product_performance(silver))
    return materialize(top, new_work_dir(spark, "market"), "gold_top_movers")


def run_top_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_category(gold_category_summary(silver_daily_trading(_raw(spark, tables_dir))))


def run_gold_volume_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = silver_daily_trading(_raw(spark, tables_dir))
    return gold_volume_reconciliation(gold_category_summary(silver), gold_product_performance(silver))


def run_silver_expectation_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_expectation_metrics(_raw(spark, tables_dir))


def run_top_movers_not_null_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = silver_daily_trading(_raw(spark, tables_dir))
    return top_movers_not_null_test(gold_top_movers(gold_product_performance(silver)))


def run_duplicate_report_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_report_deliveries(_raw(spark, tables_dir))


def run_renamed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return renamed_products(silver_products(_raw(spark, tables_dir)))


def run_late_report_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_report_deliveries(_raw(spark, tables_dir))


def run_product_volume_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_volume_change(gold_product_performance(silver_daily_trading(_raw(spark, tables_dir))))


# --------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect), used by the tests as an independent check
# --------------------------------------------------------------------------

_CLEAN_MEASURES_SQL = ",\n  ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in MEASURES)
_ACTIVITY_SQL = " OR ".join(f"NOT coalesce(isnan({m}), false)" for m in ACTIVITY_MEASURES)

SILVER_DAILY_TRADING_SQL = f"""
SELECT report_date, product_code, product_name, category, sub_category, product_group,
  {_CLEAN_MEASURES_SQL}
FROM daily_stats_raw
WHERE ({_ACTIVITY_SQL})
  AND product_code NOT IN ('Product Settle Type', '--')
  AND sub_category <> 'Sum'
"""

SILVER_PRODUCTS_SQL = """
SELECT DISTINCT product_code, product_name, product_group, sub_category, category
FROM daily_stats_raw
WHERE product_code NOT IN ('Product Settle Type', '--') AND sub_category <> 'Sum'
"""

GOLD_CATEGORY_SUMMARY_SQL = f"""
SELECT report_date, category, sub_category,
  sum(traded_contracts) AS total_contracts,
  sum(traded_contracts_flexible) AS total_contracts_flexible,
  sum(volume_eur) AS total_volume_eur,
  sum(open_interest_prev_day) AS total_open_interest,
  sum(open_interest_eur_prev_day) AS total_open_interest_eur,
  CAST(count(DISTINCT product_code) AS BIGINT) AS product_count,
  avg(pc_ratio) AS avg_pc_ratio
FROM ({SILVER_DAILY_TRADING_SQL}) s
GROUP BY report_date, category, sub_category
"""

GOLD_PRODUCT_PERFORMANCE_SQL = f"""
SELECT report_date, product_code, product_name, category, sub_category, product_group,
  sum(traded_contracts) AS daily_contracts,
  sum(volume_eur) AS daily_volume_eur,
  max(traded_contracts_month) AS mtd_contracts,
  max(traded_contracts_year) AS ytd_contracts,
  max(volume_eur_month) AS mtd_volume_eur,
  max(volume_eur_year) AS ytd_volume_eur,
  max(open_interest_prev_day) AS open_interest,
  max(open_interest_eur_prev_day) AS open_interest_eur,
  max(pc_ratio) AS pc_ratio
FROM ({SILVER_DAILY_TRADING_SQL}) s
GROUP BY report_date, product_code, product_name, category, sub_category, product_group
"""

GOLD_TOP_MOVERS_SQL = f"""
SELECT report_date, CAST(volume_rank AS INTEGER) AS volume_rank, product_code, product_name, category,
  daily_contracts, daily_volume_eur, open_interest_eur
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY report_date
    ORDER BY daily_volume_eur DESC NULLS LAST, product_code ASC NULLS FIRST, product_name ASC NULLS FIRST,
      category ASC NULLS FIRST, sub_category ASC NULLS FIRST, product_group ASC NULLS FIRST) AS volume_rank
  FROM ({GOLD_PRODUCT_PERFORMANCE_SQL}) p
) ranked
WHERE volume_rank <= 20
"""

TOP_CATEGORY_SQL = f"""
SELECT category, sum(total_contracts) AS total_contracts
FROM ({GOLD_CATEGORY_SUMMARY_SQL}) g
GROUP BY category
ORDER BY total_contracts DESC NULLS LAST, category ASC NULLS FIRST
LIMIT 1
"""

GOLD_VOLUME_RECONCILIATION_SQL = f"""
WITH c AS (SELECT report_date, sum(total_volume_eur) AS v FROM ({GOLD_CATEGORY_SUMMARY_SQL}) g GROUP BY 1),
     p AS (SELECT report_date, sum(daily_volume_eur) AS v FROM ({GOLD_PRODUCT_PERFORMANCE_SQL}) g GROUP BY 1)
SELECT coalesce(c.report_date, p.report_date) AS report_date, c.v AS category_volume, p.v AS product_volume,
  CASE WHEN c.v IS NULL AND p.v IS NULL THEN true
       ELSE coalesce(abs(c.v - p.v) <= greatest(abs(c.v), abs(p.v)) * 1e-9, false) END AS matched
FROM c FULL OUTER JOIN p ON c.report_date = p.report_date
"""

SILVER_EXPECTATION_METRICS_SQL = f"""
WITH s AS ({SILVER_DAILY_TRADING_SQL}), d AS ({SILVER_PRODUCTS_SQL})
SELECT 'silver_daily_trading' AS dataset, 'valid_traded_contracts' AS rule, 'warn' AS action,
  CAST(count(*) FILTER (WHERE coalesce(traded_contracts >= 0, false)) AS BIGINT) AS passed_rows,
  CAST(count(*) FILTER (WHERE NOT coalesce(traded_contracts >= 0, false)) AS BIGINT) AS failed_rows FROM s
UNION ALL
SELECT 'silver_daily_trading', 'valid_volume_eur', 'warn',
  CAST(count(*) FILTER (WHERE coalesce(volume_eur >= 0, false)) AS BIGINT),
  CAST(count(*) FILTER (WHERE NOT coalesce(volume_eur >= 0, false)) AS BIGINT) FROM s
UNION ALL
SELECT 'silver_daily_trading', 'valid_report_date', 'fail',
  CAST(count(*) FILTER (WHERE report_date IS NOT NULL) AS BIGINT),
  CAST(count(*) FILTER (WHERE report_date IS NULL) AS BIGINT) FROM s
UNION ALL
SELECT 'silver_products', 'valid_product_code', 'drop',
  CAST(count(*) FILTER (WHERE product_code IS NOT NULL) AS BIGINT),
  CAST(count(*) FILTER (WHERE product_code IS NULL) AS BIGINT) FROM d
"""

TOP_MOVERS_NOT_NULL_TEST_SQL = f"""
SELECT 'gold_top_movers' AS model, 'product_code' AS column_name,
  CAST(count(*) FILTER (WHERE product_code IS NULL) AS BIGINT) AS failures,
  count(*) FILTER (WHERE product_code IS NULL) = 0 AS passed
FROM ({GOLD_TOP_MOVERS_SQL}) t
"""

STATS_CODE_EXPECT_DROP_SQL = "SELECT * FROM daily_stats_raw WHERE product_code IS NOT NULL"

DUPLICATE_REPORT_DELIVERIES_SQL = """
SELECT report_date, CAST(count(DISTINCT source_file) AS BIGINT) AS file_count,
  list_sort(list(DISTINCT source_file)) AS files, CAST(count(*) AS BIGINT) AS row_count
FROM daily_stats_raw
GROUP BY report_date
HAVING count(DISTINCT source_file) >= 2
"""

RENAMED_PRODUCTS_SQL = f"""
SELECT product_code, CAST(count(DISTINCT product_name) AS BIGINT) AS name_count,
  list_sort(list(DISTINCT product_name)) AS names
FROM ({SILVER_PRODUCTS_SQL}) p
GROUP BY product_code
HAVING count(DISTINCT product_name) >= 2
"""

LATE_REPORT_DELIVERIES_SQL = """
SELECT report_date, source_file, min(landed_at) AS landed_at,
  CAST(date_diff('day', report_date, CAST(min(landed_at) AS DATE)) AS INTEGER) AS delay_days
FROM daily_stats_raw GROUP BY report_date, source_file
HAVING date_diff('day', report_date, CAST(min(landed_at) AS DATE)) >= 7
"""

PRODUCT_VOLUME_CHANGE_SQL = f"""
SELECT report_date, product_code, product_name, category, sub_category, product_group, daily_volume_eur,
  lag(daily_volume_eur) OVER w AS previous_volume_eur,
  daily_volume_eur - lag(daily_volume_eur) OVER w AS volume_change
FROM ({GOLD_PRODUCT_PERFORMANCE_SQL}) p
WINDOW w AS (PARTITION BY product_code, product_name, category, sub_category, product_group ORDER BY report_date)
"""
