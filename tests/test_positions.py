"""The trading book: units that close each other, and deliveries that add up."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

from table_rows import assert_same_rows, tables_dir

from tidemark.plans import positions
from tidemark.session import new_work_dir


def test_units_close_in_order(spark, monkeypatch):
    """Made-up fills, compared with a count of single units."""
    monkeypatch.setattr(positions, "OFFSET_RANGE", 4)
    draw = random.Random(3)
    fills = [(i, draw.choice("AB"), draw.choice("XYZ"), draw.choice(["BUY", "BUY", "SELL"]), draw.randint(1, 9), Decimal(draw.randint(100, 999)) / 100) for i in range(90)]
    fills += [(100, "C", "X", "SELL", 5, Decimal("1.10")), (101, "D", "X", "BUY", 2, Decimal("3.00")), (102, "D", "X", "SELL", 2, Decimal("2.50"))]
    units = defaultdict(lambda: {"BUY": [], "SELL": []})
    for _, who, what, side, quantity, price in fills:
        units[who, what][side] += [price] * quantity
    expected = []
    for key, sides in units.items():
        bought, sold = sides["BUY"], sides["SELL"]
        n = min(len(bought), len(sold))
        expected.append((*key, n, sum(sold[:n]) - sum(bought[:n]), len(bought) - len(sold), sum(bought[n:]) + sum(sold[n:])))
    table = spark.createDataFrame(fills, f"record_offset long, participant_id string, instrument_isin string, side string, quantity long, price {positions.PRICE}")
    found = positions.position_figures(positions.closed_units(table).selectExpr("*", "0 AS part")).drop("part")
    assert_same_rows(found.collect(), expected)


def test_deliveries_and_restarts_do_not_change_the_book(spark):
    wire = spark.read.parquet(f"{tables_dir('sf0.001')}/trade_events_wire.parquet")
    middle = wire.approxQuantile("record_offset", [0.5], 0.0)[0]
    books = []
    for parts in ([wire], [wire.where(f"record_offset < {middle}"), wire.where(f"record_offset >= {middle}")]):
        root = new_work_dir(spark, "test-book")
        for i, part in enumerate(parts):
            part.write.parquet(f"{root}/deliveries/{i}")
            book = positions.TradingBook(spark, f"{root}/deliveries", f"{root}/store")
            book.refresh()
        book.refresh()
        books.append(book.positions().collect())
    assert books[0]
    assert_same_rows(*books)
