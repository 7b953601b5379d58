"""Reports on accepted trade events: venue activity and daily price bars.

A replayed event arrives again under a later offset and counts once, as its
first copy.  Removing replays is an aggregate on the event id, so copies meet
before the shuffle where they can; events without an id are spread by their
offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.events import TRADE_EVENT_INGEST_SQL, validate_trade_events
from tidemark.session import new_work_dir
from tidemark.sinks.storage import materialize
from tidemark.sources.tables import table_scan

FILL_STATUSES = ("FILLED", "PARTIALLY_FILLED")


def utc_date(col: str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86400).cast("int"))


def first_copies(validated: DataFrame, columns: list[str]) -> DataFrame:
    """Each accepted event once: ``record_offset`` and the given columns of its first copy."""
    accepted = validated.filter(F.col("status") == "confirmed")
    without_id = F.when(F.col("event_id").isNull(), F.col("record_offset")).alias("_own")
    first = accepted.groupBy("event_id", without_id).agg(F.min(F.struct("record_offset", *columns)).alias("_first"))
    return first.select("_first.*")


def venue_activity_report(validated: DataFrame) -> DataFrame:
    """Per venue and UTC day: events, fills, suspicious flags and latency.

    The latency figures are latencies that occurred: the smallest one that at
    least half, or 95 %, of the group's known latencies do not exceed.
    """
    events = first_copies(validated, ["venue", "timestamp_utc", "order_status", "flag_suspicious", "latency_ms"])
    return events.groupBy("venue", utc_date("timestamp_utc").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(F.col("order_status") == "FILLED").alias("filled_count"),
        F.count_if(F.col("flag_suspicious")).alias("suspicious_count"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY latency_ms)").cast("int").alias("latency_median"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY latency_ms)").cast("int").alias("latency_p95"),
    )


def instrument_daily_bars(validated: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and average price of each instrument and UTC day.

    Only executed events with a price, a time and an instrument count.  Opening
    and closing prices follow the event time, then the offset.
    """
    events = first_copies(validated, ["instrument_isin", "timestamp_utc", "order_status", "filled_quantity", "fill_price"])
    fills = events.filter(F.col("order_status").isin(*FILL_STATUSES) & (F.col("filled_quantity") > 0)).dropna(
        subset=["instrument_isin", "timestamp_utc", "fill_price"]
    )
    moment = F.struct("timestamp_utc", "record_offset")
    bars = fills.groupBy("instrument_isin", utc_date("timestamp_utc").alias("trade_date")).agg(
        F.min_by("fill_price", moment).alias("open"),
        F.max("fill_price").alias("high"),
        F.min("fill_price").alias("low"),
        F.max_by("fill_price", moment).alias("close"),
        F.sum("filled_quantity").alias("volume"),
        F.sum(F.col("fill_price") * F.col("filled_quantity")).alias("_turnover"),
    )
    return bars.withColumn("vwap", F.col("_turnover") / F.col("volume")).drop("_turnover")


def _validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_trade_events(table_scan(spark, tables_dir, "trade_events_wire"))


def run_venue_activity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the venue report over all wire records."""
    return materialize(venue_activity_report(_validated(spark, tables_dir)), new_work_dir(spark, "events"), "venue_activity_report")


def run_instrument_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the price bars over all wire records."""
    return materialize(instrument_daily_bars(_validated(spark, tables_dir)), new_work_dir(spark, "events"), "instrument_daily_bars")


# The same results in DuckDB's SQL.
_FIRST_COPIES_SQL = f"""
SELECT * FROM ({TRADE_EVENT_INGEST_SQL.replace("FROM trade_events_wire", ", record_offset FROM trade_events_wire")})
QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY record_offset) = 1
"""
VENUE_ACTIVITY_REPORT_SQL = f"""
SELECT venue, CAST(timestamp_utc AS DATE) AS trade_date, count(*) AS event_count,
  count(*) FILTER (order_status = 'FILLED') AS filled_count, count(*) FILTER (flag_suspicious) AS suspicious_count,
  quantile_disc(latency_ms, 0.5) AS latency_median, quantile_disc(latency_ms, 0.95) AS latency_p95
FROM ({_FIRST_COPIES_SQL}) GROUP BY ALL
"""
INSTRUMENT_DAILY_BARS_SQL = f"""
SELECT instrument_isin, CAST(timestamp_utc AS DATE) AS trade_date,
  arg_min(fill_price, (timestamp_utc, record_offset)) AS open, max(fill_price) AS high, min(fill_price) AS low,
  arg_max(fill_price, (timestamp_utc, record_offset)) AS close, CAST(sum(filled_quantity) AS BIGINT) AS volume,
  sum(fill_price * filled_quantity) / sum(filled_quantity) AS vwap
FROM ({_FIRST_COPIES_SQL})
WHERE order_status IN ('FILLED', 'PARTIALLY_FILLED') AND filled_quantity > 0
  AND instrument_isin IS NOT NULL AND timestamp_utc IS NOT NULL AND fill_price IS NOT NULL
GROUP BY ALL
"""
