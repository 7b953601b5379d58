"""The stored trade-events table: weekly appends, with upkeep after each.

Every append makes a version.  Small files are merged on the way, and only the
latest versions stay readable, so neither files nor versions pile up.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.events import TRADE_EVENT_INGEST_SQL, TRADE_EVENT_SCHEMA, validate_trade_events
from tidemark.session import new_work_dir
from tidemark.sinks.lake import Lake
from tidemark.sources.tables import table_scan

TABLE = "trading_events"
KEPT_VERSIONS = 5


def append_week(lake: Lake, week: datetime.date, events: DataFrame, keep: int = KEPT_VERSIONS) -> int:
    """Append the events of one week as a new version, and do the upkeep; its number.

    A stop at any moment leaves the latest version readable: files are merged into
    new ones before the version appears, and old ones deleted after it.
    """
    change = lake.change()
    change.append(TABLE, events.select(*TRADE_EVENT_SCHEMA.fieldNames()))
    change.merge_small(TABLE)
    change.notes["last_week"] = week.isoformat()
    version = change.commit()
    lake.keep_versions(keep)
    return version


def append_weeks(wire: DataFrame, lake: Lake, keep: int = KEPT_VERSIONS) -> None:
    """Append the accepted records week by week (Monday to Sunday of their arrival)."""
    week = F.to_date(F.date_trunc("week", "received_at")).alias("week")
    accepted = validate_trade_events(wire, keep=["received_at"]).where("status = 'confirmed'").select("*", week)
    # Written once, sorted by week, so that each append reads its own rows only.  Records
    # are checked once: a range partitioning would check them all for its sample too.
    staged = f"{new_work_dir(wire.sparkSession, 'event-weeks')}/accepted"
    accepted.hint("rebalance", "week").sortWithinPartitions("week").write.parquet(staged)
    accepted = wire.sparkSession.read.schema(accepted.schema).parquet(staged)
    # One row per week.
    for (day,) in accepted.select("week").distinct().orderBy("week").collect():
        append_week(lake, day, accepted.where(F.col("week") == F.lit(day)), keep)


def version_summary(lake: Lake) -> DataFrame:
    """Rows, distinct events and filled quantity of every version that can still be read.

    Versions share most of their files, so these are read once for all of them.
    """
    versions = lake.versions()
    if not versions:
        return lake.spark.createDataFrame([], "version int, last_week date, row_count bigint, event_count bigint, filled_quantity bigint")
    held = {v: F.array_contains("versions", v) for v in versions}
    events = lake.read_versions(TABLE, versions).groupBy("event_id").agg(
        *[F.count_if(held[v]).alias(f"rows_{v}") for v in versions],
        *[F.sum(F.when(held[v], F.col("filled_quantity"))).alias(f"filled_{v}") for v in versions],
    )
    summaries = [
        F.struct(
            F.lit(v).alias("version"),
            F.lit(lake.state(v)["notes"]["last_week"]).cast("date").alias("last_week"),
            F.coalesce(F.sum(f"rows_{v}"), F.lit(0)).alias("row_count"),
            F.count_if(F.col("event_id").isNotNull() & (F.col(f"rows_{v}") > 0)).alias("event_count"),
            F.sum(f"filled_{v}").alias("filled_quantity"),
        )
        for v in versions
    ]
    return events.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))


def run_event_table_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append all wire records week by week; what is left to read afterwards."""
    lake = Lake(spark, new_work_dir(spark, "event-table"))
    append_weeks(table_scan(spark, tables_dir, "trade_events_wire"), lake)
    return version_summary(lake)


# The same result in DuckDB's SQL, over all weeks at once.
EVENT_TABLE_UPKEEP_SQL = f"""
WITH rows AS (
  SELECT date_trunc('week', received_at)::DATE AS week, event_id, filled_quantity
  FROM ({TRADE_EVENT_INGEST_SQL.replace("FROM trade_events_wire", ", received_at FROM trade_events_wire")})
), weeks AS (SELECT week, row_number() OVER (ORDER BY week) AS version FROM (SELECT DISTINCT week FROM rows))
SELECT CAST(version AS INTEGER) AS version, weeks.week AS last_week, count(*) AS row_count,
  count(DISTINCT event_id) AS event_count, CAST(sum(filled_quantity) AS BIGINT) AS filled_quantity
FROM weeks JOIN rows ON rows.week <= weeks.week
WHERE version > (SELECT max(version) FROM weeks) - {KEPT_VERSIONS}
GROUP BY ALL
"""
