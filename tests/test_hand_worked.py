"""Made-up rows with expected results worked out by hand: gaps, zero prices, repeated headers and unknown customers."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from quench.operators.ordered import prefix_max_before
from quench.plans import customers, reports, revenue


def test_price_change_after_a_free_product_is_null(spark):
    prices = [(1, date(2004, 1, 1), Decimal("2.00")), (1, date(2004, 2, 1), Decimal("0.00")), (1, date(2004, 3, 1), Decimal("3.00"))]
    found = revenue.price_validity_ranges(spark.createDataFrame(prices, "PRODUCT_ID long, DATE date, PRICE decimal(12,2)"))
    assert {r.valid_from.month: r.change_pct for r in found.collect()} == {1: None, 2: -100.0, 3: None}


def test_year_over_year_does_not_bridge_gaps(spark):
    shares = spark.createDataFrame([("N", 2004, 10.0), ("N", 2005, 15.0), ("N", 2007, 30.0)], "region string, year int, liters_sold double")
    found = {r.year: (r.previous_liters, r.change_pct) for r in reports.region_liters_year_over_year(shares).collect()}
    assert found == {2004: (None, None), 2005: (10.0, 50.0), 2007: (None, None)}


def test_running_maximum_over_many_blocks(spark):
    values = {k: (k * 37) % 101 for k in range(0, 400, 3)}
    rows = spark.createDataFrame(list(values.items()), "id long, v long")
    found = {r.id: r.before for r in prefix_max_before(rows, "id", "v", "before", width=5).collect()}
    assert found == {k: max((v for j, v in values.items() if j < k), default=None) for k in values}


def test_basket_sizes(spark):
    day = datetime(2005, 3, 4)
    billing = [(1, day, 7), (1, day, 7), (2, day, 8), (3, day, 7), (4, None, 7), (5, day, None), (6, day, 99)]
    lines = [(1, 10, 2), (1, 10, 2), (1, 11, -1), (2, None, None), (4, 10, 1), (5, 10, 1), (6, 10, 1)]
    found = customers.basket_size_by_month(
        spark.createDataFrame(billing, "BILLING_ID long, DATE timestamp, CUSTOMER_ID long"),
        spark.createDataFrame(lines, "BILLING_ID long, PRODUCT_ID long, QUANTITY long"),
        spark.createDataFrame([(7,), (7,), (8,)], "CUSTOMER_ID long"),
        spark.createDataFrame([(8,)], "CUSTOMER_ID long"),
    )
    assert sorted(map(tuple, found.collect())) == [("2005-03", "Retail", 2, 1.0, 1.5), ("2005-03", "Wholesale", 1, 0.0, 0.0)]
