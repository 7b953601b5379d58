"""Venue report and price bars kept current while trade events arrive in deliveries.

A stream takes each delivery once.  Its state holds, for every event, the copy that
arrived first and the copy with the lowest offset.  So a replay changes nothing, unless
its offset is lower than that of the copy counted so far: then the old copy is taken
back and the new one counted.  These changes are added to stored figures that can be
summed up:

* latencies per venue and day, each with its events, fills and flags,
* price bars per instrument and day.

Only the days that a delivery touches are rewritten.  Earlier events are not read
again, except for the fills of those bars from which a copy was taken back, as an
opening or closing price can't be subtracted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.events import WIRE_SCHEMA, validate_trade_events
from tidemark.plans.surveillance import FILL_STATUSES, utc_date
from tidemark.sinks.lake import Lake
from tidemark.streaming.copy import MAX_FILE_AGE

EVENT_COLUMNS = ["record_offset", "venue", "timestamp_utc", "instrument_isin", "order_status", "filled_quantity", "fill_price", "flag_suspicious", "latency_ms"]

VENUE_KEYS = ["venue", "trade_date"]
BAR_KEYS = ["instrument_isin", "trade_date"]
VENUE_COUNTS = ["event_count", "filled_count", "suspicious_count"]


def counted_copies(wire: DataFrame) -> DataFrame:
    """The stream of accepted events of which a micro-batch brought the copy that counts.

    ``counted`` is that copy.  ``earlier`` is the first copy of an event that was
    known before, and NULL for a new event.
    """
    accepted = validate_trade_events(wire).where("status = 'confirmed'")
    own = F.when(F.col("event_id").isNull(), F.col("record_offset")).alias("own_key")
    # The time of a micro-batch stays the same when it is repeated after a stop.
    arrived = F.current_timestamp()
    events = accepted.select("event_id", own, arrived.alias("arrived"), *EVENT_COLUMNS)
    copies = events.groupBy("event_id", "own_key").agg(
        F.min(F.struct("record_offset", "arrived", *EVENT_COLUMNS[1:])).alias("counted"),
        F.min(F.struct("arrived", *EVENT_COLUMNS)).alias("earlier"),
    )
    new = copies.where(F.col("counted.arrived") == arrived)

    def event(copy: str) -> Column:
        return F.struct(*[F.col(f"{copy}.{c}") for c in EVENT_COLUMNS])

    return new.select("event_id", event("counted").alias("counted"), F.when(F.col("earlier.arrived") != arrived, event("earlier")).alias("earlier"))


def event_changes(copies: DataFrame, replaced: DataFrame | None) -> DataFrame:
    """What :func:`counted_copies` change: ``sign`` 1 counts a copy, -1 takes it back.

    ``replaced`` holds the copies that took another one's place before
    (``event_id, counted``); of those of an event, the lowest offset counts until now.
    """
    added = copies.select(F.lit(1).alias("sign"), "counted.*")
    back = copies.where("earlier IS NOT NULL").select("event_id", "earlier")
    if replaced is not None:
        latest = replaced.groupBy("event_id").agg(F.min("counted").alias("latest"))
        back = back.join(latest, "event_id", "left").select(F.coalesce("latest", "earlier").alias("earlier"))
    return added.union(back.select(F.lit(-1), "earlier.*"))


def venue_latencies(changes: DataFrame) -> DataFrame:
    """Events, fills and flags per venue, day and latency; a sum over changes."""
    signs = {"event_count": F.lit(True), "filled_count": F.col("order_status") == "FILLED", "suspicious_count": F.col("flag_suspicious")}
    sums = [F.sum(F.when(condition, F.col("sign")).otherwise(0)).alias(c) for c, condition in signs.items()]
    return changes.groupBy("venue", utc_date("timestamp_utc").alias("trade_date"), "latency_ms").agg(*sums)


def venue_report(latencies: DataFrame) -> DataFrame:
    """The venue activity report from the counts per latency."""
    upto = F.expr("sum(if(latency_ms is null, 0, event_count)) OVER (PARTITION BY venue, trade_date ORDER BY latency_ms)")
    known = F.expr("sum(if(latency_ms is null, 0, event_count)) OVER (PARTITION BY venue, trade_date)")
    ranked = latencies.withColumn("_upto", upto).withColumn("_known", known)
    shares = {"latency_median": 50, "latency_p95": 95}
    latency = [F.min(F.when(100 * F.col("_upto") >= share * F.col("_known"), F.col("latency_ms"))).alias(c) for c, share in shares.items()]
    return ranked.groupBy(*VENUE_KEYS).agg(*[F.sum(c).alias(c) for c in VENUE_COUNTS], *latency)


def bar_figures(fills: DataFrame) -> DataFrame:
    """Bars that can be merged: opening and closing prices keep their moment."""
    fill = F.struct("timestamp_utc", "record_offset", "fill_price")
    return fills.groupBy(*BAR_KEYS).agg(
        F.min(fill).alias("first"),
        F.max(fill).alias("last"),
        F.max("fill_price").alias("high"),
        F.min("fill_price").alias("low"),
        F.sum("filled_quantity").alias("volume"),
        F.sum(F.col("fill_price") * F.col("filled_quantity")).alias("turnover"),
    )


def merged_bars(figures: DataFrame) -> DataFrame:
    parts = [F.min("first"), F.max("last"), F.max("high"), F.min("low"), F.sum("volume"), F.sum("turnover")]
    return figures.groupBy(*BAR_KEYS).agg(*[p.alias(c) for p, c in zip(parts, figures.columns[2:])])


def bar_report(figures: DataFrame) -> DataFrame:
    """The daily price bars from their mergeable form."""
    vwap = (F.col("turnover") / F.col("volume")).alias("vwap")
    return figures.select(*BAR_KEYS, F.col("first.fill_price").alias("open"), "high", "low", F.col("last.fill_price").alias("close"), "volume", vwap)


def _same_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(Column.__and__, [left[k].eqNullSafe(right[k]) for k in keys])


def report_changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """How many rows of a report are new, different and gone.  Doubles may differ by rounding."""

    def same(name: str, kind: str) -> Column:
        old, new = F.col(f"old.{name}"), F.col(f"new.{name}")
        if kind != "double":
            return old.eqNullSafe(new)
        near = F.abs(old - new) <= 1e-9 * F.greatest(F.abs(old), F.abs(new))
        return old.eqNullSafe(new) | F.coalesce(near, F.lit(False))

    values = [(c, kind) for c, kind in after.dtypes if c not in keys]
    old = before.select(*keys, F.struct(*[c for c, _ in values]).alias("old"))
    new = after.select(*keys, F.struct(*[c for c, _ in values]).alias("new"))
    both = old.join(new, _same_keys(old, new, keys), "full_outer")
    differs = ~reduce(Column.__and__, [same(*v) for v in values])
    return both.agg(
        F.count_if(F.col("old").isNull()).alias("inserted_rows"),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & differs).alias("updated_rows"),
        F.count_if(F.col("new").isNull()).alias("removed_rows"),
    )


class LiveReports:
    """The stored reports under ``store``, and the stream from ``deliveries`` that feeds them."""

    def __init__(self, spark: SparkSession, deliveries: str, store: str):
        self.spark, self.deliveries, self.store = spark, deliveries, store.rstrip("/")
        self.lake = Lake(spark, f"{self.store}/reports")

    def refresh(self) -> None:
        """Take in every delivery not seen before, then stop."""
        reader = self.spark.readStream.schema(WIRE_SCHEMA).option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE)
        query = counted_copies(reader.parquet(self.deliveries)).writeStream.foreachBatch(self._apply)
        query = query.outputMode("update").option("checkpointLocation", f"{self.store}/checkpoint").trigger(availableNow=True).start()
        query.awaitTermination()

    def _apply(self, copies: DataFrame, batch: int) -> None:
        """Add the changes of a micro-batch to the reports, in one commit."""
        change = self.lake.change()
        if change.notes.get("batch", -1) >= batch:
            # The stream stopped between this commit and its own.
            return
        day = utc_date("timestamp_utc")
        # Written before anything else, as a micro-batch must be computed once only.
        change.replace("counted_copies", copies)
        copies = change.read("counted_copies")
        changes = event_changes(copies, change.read("replaced_copies") if change.has("replaced_copies") else None)
        change.replace("changes", changes.withColumn("trade_date", day))
        changes = change.read("changes")
        change.append("replaced_copies", copies.where("earlier IS NOT NULL").select("event_id", "counted"))
        days = [r[0] for r in changes.select(F.coalesce(F.col("trade_date").cast("string"), F.lit(""))).distinct().collect()]

        def stored(name: str, schema_of: DataFrame) -> DataFrame:
            return change.read(name, days) if change.has(name) else self.spark.createDataFrame([], schema_of.schema)

        def publish(name: str, report: DataFrame, keys: list[str]) -> None:
            before = stored(name, report)
            change.replace(name, report, by="trade_date", parts=days)
            counts = report_changes(before, change.read(name, days), keys)
            total = sum(change.row_counts(name).values())
            log = counts.select(F.lit(change.version).alias("delivery"), F.lit(name).alias("report"), "*", F.lit(total).cast("bigint").alias("stored_rows"))
            change.append("delivery_log", log)

        new = venue_latencies(changes)
        latencies = stored("venue_latencies", new).union(new).groupBy("venue", "trade_date", "latency_ms")
        latencies = latencies.agg(*[F.sum(c).alias(c) for c in VENUE_COUNTS]).where("event_count > 0")
        change.replace("venue_latencies", latencies, by="trade_date", parts=days)
        publish("venue_activity_report", venue_report(change.read("venue_latencies", days)), VENUE_KEYS)

        fills = changes.where(F.col("order_status").isin(*FILL_STATUSES) & (F.col("filled_quantity") > 0)).dropna(subset=[*BAR_KEYS, "fill_price"])
        change.append("fills", fills.select("sign", *BAR_KEYS, "timestamp_utc", "record_offset", "fill_price", "filled_quantity"), by="trade_date")
        taken_back = fills.where("sign < 0").select(*BAR_KEYS).distinct()
        new = bar_figures(fills)
        added = stored("bar_figures", new).union(new).join(taken_back, BAR_KEYS, "left_anti")
        again = change.read("fills", days).join(taken_back, BAR_KEYS)
        again = again.groupBy(*again.columns[:2], "timestamp_utc", "record_offset", "fill_price", "filled_quantity").agg(F.sum("sign").alias("n")).where("n > 0")
        change.replace("bar_figures", merged_bars(added.union(bar_figures(again))), by="trade_date", parts=days)
        publish("instrument_daily_bars", bar_report(change.read("bar_figures", days)), BAR_KEYS)

        change.notes["batch"] = batch
        for name in list(change.state["datasets"]):
            change.merge_small(name)
        change.commit()

    def read(self, name: str) -> DataFrame:
        return self.lake.read(name)
