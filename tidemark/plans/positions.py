"""The trading book: open positions and realised results, kept current as events arrive.

Units that a participant buys and sells in an instrument close each other in the
order of their offsets: the first bought with the first sold, and so on, whichever
came first.  Deliveries arrive in the order of their offsets.  A stream takes each
one once and remembers the ids of events, so that replays change nothing.  Of all
earlier events only the units still open are read again.

A participant may hold a large share of all fills in one instrument.  The units are
therefore counted per range of offsets first; fills are put in order one by one
only in the range where the closed units end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.events import WIRE_SCHEMA, validate_trade_events
from tidemark.plans.surveillance import FILL_STATUSES
from tidemark.sinks.lake import Lake
from tidemark.streaming.copy import MAX_FILE_AGE

KEYS = ["participant_id", "instrument_isin"]
FIGURES = ["closed_quantity", "realised_result", "open_quantity", "open_value"]
# Offsets counted together: the most fills that are put in order in one task.
OFFSET_RANGE = 100_000
# Parts of the stored book; a delivery rewrites those of the participants it names.
BOOK_PARTS = 64
PRICE = "decimal(20,2)"


def new_fills(wire: DataFrame) -> DataFrame:
    """The stream of fills, each counted once: who bought or sold how many units at what price.

    A fill needs a participant, an instrument, a price, a quantity above zero and a
    side of exactly BUY or SELL.  Prices are rounded to cents, halves up.
    """
    accepted = validate_trade_events(wire).where("status = 'confirmed'")
    price = F.expr(f"try_cast(fill_price AS {PRICE})")
    known = price.isNotNull() & F.col("participant_id").isNotNull() & F.col("instrument_isin").isNotNull() & F.col("side").isin("BUY", "SELL")
    filled = known & F.col("order_status").isin(*FILL_STATUSES) & (F.col("filled_quantity") > 0)
    own = F.when(F.col("event_id").isNull(), F.col("record_offset")).alias("own_key")
    # The quantity is 0 for events that are no fills.
    figures = [F.when(filled, c).otherwise(0).cast(kind).alias(name) for c, kind, name in ((F.col("filled_quantity"), "long", "quantity"), (price, PRICE, "price"))]
    # An event is new in the micro-batch that brought its first copy; replays in later ones leave that copy in force.
    # The time of a micro-batch stays the same when it is repeated after a stop.
    arrived = F.current_timestamp()
    events = accepted.select("event_id", own, arrived.alias("arrived"), "record_offset", *[F.coalesce(c, F.lit("")).alias(c) for c in (*KEYS, "side")], *figures)
    copy = F.struct("arrived", "record_offset", *KEYS, "side", "quantity", "price")
    first = events.groupBy("event_id", "own_key").agg(F.min(copy).alias("first"))
    return first.where(F.col("first.arrived") == arrived).select("first.*").drop("arrived").where("quantity > 0")


def closed_units(fills: DataFrame) -> DataFrame:
    """The fills with ``closed``, how many of their units have a counterpart on the other side."""
    fills = fills.withColumn("_range", F.floor(F.col("record_offset") / OFFSET_RANGE))
    ranges = fills.groupBy(*KEYS, "side", "_range").agg(F.sum("quantity").alias("_units"))
    total = "sum(if(side = '{}', _units, 0)) OVER (PARTITION BY participant_id, instrument_isin)"
    before = "sum(_units) OVER (PARTITION BY participant_id, instrument_isin, side ORDER BY _range) - _units"
    ranges = ranges.withColumn("_left", F.least(F.expr(total.format("BUY")), F.expr(total.format("SELL"))) - F.expr(before))
    counted = fills.join(ranges, [*KEYS, "side", "_range"])
    ends_here = (F.col("_left") > 0) & (F.col("_left") < F.col("_units"))
    upto = F.expr("sum(quantity) OVER (PARTITION BY participant_id, instrument_isin, side, _range ORDER BY record_offset)")
    whole = counted.where(~ends_here).withColumn("closed", F.when(F.col("_left") > 0, F.col("quantity")).otherwise(0))
    divided = counted.where(ends_here).withColumn("closed", F.greatest(F.lit(0), F.least("quantity", F.col("_left") - upto + F.col("quantity"))))
    return whole.union(divided).drop("_range", "_units", "_left")


def position_figures(closed: DataFrame) -> DataFrame:
    """What fills add to the result, and the position that their open units make up."""
    bought, left = F.col("side") == "BUY", F.col("quantity") - F.col("closed")
    sums = [
        F.sum(F.when(bought, F.col("closed")).otherwise(0)),
        F.sum(F.when(bought, -F.col("closed")).otherwise(F.col("closed")) * F.col("price")).cast("decimal(38,2)"),
        F.sum(F.when(bought, left).otherwise(-left)),
        F.sum(left * F.col("price")).cast("decimal(38,2)"),
    ]
    return closed.groupBy("part", *KEYS).agg(*[s.alias(c) for s, c in zip(sums, FIGURES)])


class TradingBook:
    """The stored positions under ``store``, and the stream from ``deliveries`` that feeds them."""

    def __init__(self, spark: SparkSession, deliveries: str, store: str):
        self.spark, self.deliveries, self.store = spark, deliveries, store.rstrip("/")
        self.lake = Lake(spark, f"{self.store}/book")

    def refresh(self) -> None:
        """Take in every delivery not seen before, then stop."""
        reader = self.spark.readStream.schema(WIRE_SCHEMA).option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE)
        query = new_fills(reader.parquet(self.deliveries)).writeStream.foreachBatch(self._apply)
        query = query.outputMode("update").option("checkpointLocation", f"{self.store}/checkpoint").trigger(availableNow=True).start()
        query.awaitTermination()

    def _apply(self, fills: DataFrame, batch: int) -> None:
        """Add a micro-batch to the book, in one commit."""
        change = self.lake.change()
        if change.notes.get("batch", -1) >= batch:
            # The stream stopped between this commit and its own.
            return
        part = F.pmod(F.xxhash64(*KEYS), F.lit(BOOK_PARTS)).cast("int")
        # Written before anything else, as a micro-batch must be computed once only.
        change.replace("new_fills", fills.withColumn("part", part), by="part")
        parts = change.parts("new_fills")
        fills = change.read("new_fills")
        if change.has("open_units"):
            fills = fills.unionByName(change.read("open_units", parts))
        change.replace("closed_units", closed_units(fills), by="part")
        closed = change.read("closed_units")
        figures = position_figures(closed)
        if change.has("positions"):
            # Open units are counted anew; what was closed before adds up.
            before = change.read("positions", parts).withColumns({"open_quantity": F.lit(0).cast("long"), "open_value": F.lit(0).cast("decimal(38,2)")})
            figures = figures.unionByName(before).groupBy("part", *KEYS).agg(*[F.sum(c).cast(figures.schema[c].dataType).alias(c) for c in FIGURES])
        change.replace("positions", figures, by="part", parts=parts)
        still_open = closed.where("closed < quantity").withColumn("quantity", F.col("quantity") - F.col("closed")).drop("closed")
        change.replace("open_units", still_open, by="part", parts=parts)
        change.notes["batch"] = batch
        for name in ("positions", "open_units"):
            change.merge_small(name)
        change.commit()

    def positions(self) -> DataFrame:
        """One row per participant and instrument with a fill; a short position is negative."""
        return self.lake.read("positions").select(*KEYS, *FIGURES)
