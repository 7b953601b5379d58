"""Order questions and replayed events against expected rows written out.  All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tidemark.plans import orders


def _orders(spark):
    rows = [
        (1, 7, dt.date(2025, 1, 1), Decimal("1000.01"), "OPEN"),
        (2, 7, dt.date(2025, 3, 31), Decimal("1000.00"), "OPEN"),
        (3, 8, dt.date(2025, 4, 1), Decimal("2500.50"), None),
        (4, 9, dt.date(2025, 6, 30), Decimal("-20.00"), "open"),
        (5, 7, dt.date(2025, 7, 1), Decimal("4000.00"), "OPEN"),
        (6, 8, None, Decimal("1500.00"), "OPEN"),
        (7, 99, dt.date(2025, 2, 1), Decimal("5000.00"), "OPEN"),
        (8, 8, dt.date(2024, 2, 1), None, "OPEN"),
    ]
    return spark.createDataFrame(rows, "order_id long, customer_id long, order_date date, order_amount decimal(18,2), status string")


def test_sales_by_region_and_quarter(spark):
    customers = spark.createDataFrame([(7, "A", "NORTH"), (8, "B", "SOUTH"), (9, "C", None)], "customer_id long, customer_name string, region string")
    found = {r.region: tuple(r)[1:] for r in orders.sales_by_region_q1_q2(_orders(spark), customers, 2025).collect()}
    assert found == {"NORTH": (Decimal("2000.01"), None, None), "SOUTH": (None, Decimal("2500.50"), None), None: (None, Decimal("-20.00"), None)}


def test_years_and_high_values(spark):
    rows = _orders(spark)
    assert [r.order_year for r in orders.orders_with_year(rows).orderBy("order_id").collect()] == [2025] * 5 + [None, 2025, 2024]
    found = {tuple(r) for r in orders.high_value_revenue_by_year(rows).collect()}
    assert found == {(2025, 4, Decimal("12500.51")), (None, 1, Decimal("1500.00"))}
