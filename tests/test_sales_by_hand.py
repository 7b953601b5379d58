"""Sales datasets on six lines with a repeated row, NULLs, ties and period edges; expected rows written out."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from table_rows import assert_same_rows

from tidemark.plans import sales

LINES = "transactionID bigint, customerID bigint, dateTime timestamp_ntz, product string, quantity bigint, totalPrice decimal(18,2), paymentMethod string"


def at(day: int, *time: int) -> dt.datetime:
    return dt.datetime(2026, 1, day, *(time or (0,)))


@pytest.fixture
def tx(spark):
    repeated = (1, 10, at(1, 10), "Bun", 2, Decimal("4.00"), "card")
    rows = [
        repeated,
        repeated,
        (2, 10, at(1, 23, 59, 59), "Cake", 4, Decimal("10.00"), "cash"),
        (3, None, at(2), "Bun", None, None, None),
        (4, 11, at(2, 12), "Tart", 1, Decimal("6.00"), "card"),
        (5, 11, at(3), "Tart", 3, Decimal("5.00"), "Card"),
    ]
    return spark.createDataFrame(rows, LINES)


@pytest.fixture
def customers(spark):
    rows = [(10, "Bonn", None, "Germany"), (11, "Bonn", None, "Germany "), (12, None, None, None)]
    return spark.createDataFrame(rows, "customerID bigint, city string, state string, country string")


def test_daily_figures(tx):
    summary = [(at(2), 2, 1, 1, 6.0, 6.0), (at(3), 1, 1, 3, 5.0, 5.0)]
    assert_same_rows(sales.daily_sales_summary(tx, days=2).collect(), summary)
    assert_same_rows(sales.daily_sales_summary(tx).collect(), [(at(1), 2, 1, 8, 18.0, 6.0), *summary])
    days = [at(d).date() for d in (1, 2, 3)]
    assert_same_rows(sales.revenue_by_day(tx).collect(), zip(days, (18.0, 6.0, 5.0)))
    assert_same_rows(sales.items_sold_by_day(tx).collect(), zip(days, (8, 1, 3)))


def test_customers(tx, customers):
    assert_same_rows(sales.top_ordering_customer(tx, at(1), at(4)).collect(), [(10, 2)])
    assert_same_rows(sales.top_ordering_customer(tx, at(2), at(3)).collect(), [(11, 1)])
    assert_same_rows(sales.sales_for_country(tx, customers, "Germany").collect(), [("Germany", 18.0)])
    assert_same_rows(sales.sales_for_country(tx, customers, "Chile").collect(), [("Chile", None)])
    assert_same_rows(sales.customer_count(customers.union(customers)).collect(), [(3,)])


def test_products_and_payments(tx, customers):
    assert_same_rows(sales.top_selling_products(tx, k=2).collect(), [(1, "Bun", 4), (2, "Cake", 4)])
    shares = [("card", 3, 0.5), ("cash", 1, 1 / 6), ("Card", 1, 1 / 6), (None, 1, 1 / 6)]
    assert_same_rows(sales.payment_method_distribution(tx).collect(), shares)
    aggregate = sales.sales_by_geo_product(tx, customers)
    assert_same_rows(sales.revenue_by_product(aggregate).collect(), [("Bun", 8.0), ("Cake", 10.0), ("Tart", 11.0)])
    assert_same_rows(sales.revenue_by_product(aggregate, (3, 4)).collect(), [("Bun", 8.0), ("Cake", 10.0), ("Tart", 5.0)])
