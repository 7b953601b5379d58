"""Landed trade files: typing and clean-up after header-bound ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.casts import parse_bigint_text
from tidemark.operators.cleaning import drop_empty_rows
from tidemark.sinks.storage import materialize
from tidemark.streaming.ingest import DriftIngest

# The fixed schema of landed trade files, all text as ingested.
TRADE_COLUMNS = ["product_id", "product_name", "traded_contracts", "volume_eur"]


def cast_trade_columns(trades: DataFrame) -> DataFrame:
    """Counts and volumes to bigint (64-bit, so large volumes stay exact);
    text that is not a plain integer after trimming becomes NULL."""
    return trades.select(
        "product_id",
        "product_name",
        parse_bigint_text("traded_contracts").alias("traded_contracts"),
        parse_bigint_text("volume_eur").alias("volume_eur"),
    )


def drop_blank_trade_rows(trades: DataFrame) -> DataFrame:
    """Remove rows whose four trade columns are all NULL or white space."""
    return drop_empty_rows(trades.select(*[F.col(c) for c in TRADE_COLUMNS]), TRADE_COLUMNS)


def asset_class_totals(typed: DataFrame) -> DataFrame:
    """Rows, products, contracts and volume per asset class; rows without one form a NULL group."""
    return typed.groupBy("asset_class").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("product_id").alias("product_count"),
        *[F.sum(F.col(c).cast("decimal(19,0)")).cast("decimal(38,0)").alias(f"total_{n}") for c, n in (("traded_contracts", "contracts"), ("volume_eur", "volume_eur"))],
    )


def landed_trades_refresh(spark: SparkSession, landing: str, store: str) -> DataFrame:
    """The whole trade-file job; returns the stored totals per asset class.

    1. ingest the files not seen before as text, widening the stored schema when
       new columns appear,
    2. store the rows that carry data with their numbers typed,
    3. store the totals per asset class.
    """
    job = DriftIngest(spark, landing, f"{store}/landed_trades", f"{store}/_landed_trades_state", mode="add_columns", columns=TRADE_COLUMNS)
    job.run(auto_restart=True)
    rows = job.read()
    typed = drop_empty_rows(rows, rows.columns).withColumns({c: parse_bigint_text(c) for c in ("traded_contracts", "volume_eur")})
    if "asset_class" not in rows.columns:
        typed = typed.withColumn("asset_class", F.lit(None).cast("string"))
    return materialize(asset_class_totals(materialize(typed, store, "trades")), store, "asset_class_totals")
