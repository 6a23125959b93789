"""The reports on a hand-checkable mart of six invoices, built here.

The rows are made up for the test: a leap-day birthday, a sale on the eve of a
birthday, an invoice without region, an uncatalogued and an unpriced product,
prices that change over time, and an employee without a usable birth date.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from quench.plans import customers, dimensions, facts, reports, revenue
from quench.schemas import BILLING, BILLING_DETAIL, CUSTOMERS_RETAIL, CUSTOMERS_WHOLESALE, EMPLOYEES, PRICES, PRODUCTS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def small(spark):
    products = spark.createDataFrame(
        [("1  ", "Cola  ", "2 Liter"), ("2", "Energy drink ", "250 cm3 can"), ("3", "Juice", "12 oz Can")], PRODUCTS
    )
    wholesale = spark.createDataFrame([(10, "Shop SA", None, "29/02/1980", None)], CUSTOMERS_WHOLESALE)
    retail = spark.createDataFrame(
        [(20, "Bea", "15/09/1990", None, None), (30, "Cai", "unknown", None, None)], CUSTOMERS_RETAIL
    )
    employees = spark.createDataFrame(
        [(100, "Dan", "Seller", "2000-01-01", "1970-12-31", "University", "F"),
         (200, "Eva", "Seller", "2000-01-01", "unknown", "University", "M")],
        EMPLOYEES,
    )
    billing = spark.createDataFrame(
        [(1, "North", 1, ts("2009-02-28 10:00:00"), 10, 100), (2, "North", 1, ts("2009-02-28 18:30:00"), 10, 200),
         (3, "South", 2, ts("2008-09-15 09:00:00"), 20, 100), (4, None, 2, ts("2008-09-14 12:00:00"), 20, 100),
         (5, "East", 3, ts("2008-10-01 08:00:00"), 30, 100), (6, "West", 3, ts("2008-10-02 08:00:00"), 30, 100)],
        BILLING,
    )
    detail = spark.createDataFrame([(1, 1, 3), (2, 2, 4), (3, 2, 8), (4, 2, 2), (5, 3, 5), (5, 9, 1)], BILLING_DETAIL)
    prices = spark.createDataFrame(
        [(1, dt.date(2008, 1, 1), Decimal("2.00")), (2, dt.date(2008, 1, 1), Decimal("1.00")),
         (2, dt.date(2009, 1, 1), Decimal("1.50")), (9, dt.date(2008, 1, 1), Decimal("7.00"))],
        PRICES,
    )
    product_dim = dimensions.product_dimension(products)
    enriched = facts.sales_enriched(facts.sales_history_extract(billing, detail), product_dim)
    full = dimensions.customer_dimension_full(retail, wholesale)
    return {
        "billing": billing, "detail": detail, "prices": prices, "products": product_dim,
        "enriched": enriched, "ages": facts.sales_customer_age(enriched, full),
        "staff": dimensions.employee_dimension(employees),
    }


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_customer_sales(small):
    got = rows(reports.daily_customer_sales(small["enriched"]))
    assert got == [(dt.date(2008, 9, 14), 20, 2, 0.5), (dt.date(2008, 9, 15), 20, 8, 2.0),
                   (dt.date(2008, 10, 1), 30, 5, 0.0), (dt.date(2009, 2, 28), 10, 7, 7.0)]


def test_region_report(small):
    assert rows(reports.region_ranking_report(small["enriched"])) == [
        ("East", 5, 0.0), ("North", 7, 7.0), ("South", 8, 2.0)]


def test_units_by_drink(small):
    assert rows(reports.units_by_drink(small["enriched"])) == [("Cola", 3), ("Energy drink", 14), ("Juice", 5)]


def test_drink_age_liters(small):
    assert rows(reports.drink_age_liters_report(small["ages"])) == [
        ("Cola", 28, 6.0), ("Energy drink", 17, 0.5), ("Energy drink", 18, 2.0), ("Energy drink", 28, 1.0),
        ("Juice", 0, 0.0)]


def test_energy_drink_revenue_counts_every_price(small):
    got = rows(revenue.energy_drink_monthly_revenue(small["billing"], small["detail"], small["prices"], small["products"]))
    assert got == [("2008-09", Decimal("25.00")), ("2009-02", Decimal("10.00"))]


def test_energy_drink_revenue_at_price_in_effect(small):
    got = rows(revenue.asof_price_monthly_revenue(small["billing"], small["detail"], small["prices"], small["products"]))
    assert got == [("2008-09", Decimal("10.00")), ("2009-02", Decimal("6.00"))]


def test_gender_age_revenue(small):
    got = rows(revenue.employee_gender_age_revenue(small["billing"], small["detail"], small["prices"], small["staff"]))
    assert got == [("F", 39, Decimal("38.00"))]


def test_price_validity_ranges(small):
    got = rows(revenue.price_validity_ranges(small["prices"]))
    assert got[1] == (2, dt.date(2008, 1, 1), dt.date(2009, 1, 1), Decimal("1.00"), None)
    assert got[2] == (2, dt.date(2009, 1, 1), None, Decimal("1.50"), 50.0)


def test_basket_pairs_threshold(spark):
    lines = spark.createDataFrame(
        [(i, p, 1) for i in range(25) for p in (1, 2)] + [(100, 1, 1), (100, 1, 2), (101, 3, None), (102, None, 1)],
        BILLING_DETAIL,
    )
    got = rows(customers.basket_product_pairs(lines, min_invoices=20))
    # Invoices 0-24, 100 and 101 hold a product; 102 holds only a null one.
    assert got == [(1, 2, 25, 25 / 27)]


def test_employee_category_revenue_rules(spark):
    # Made-up staff: 100 is listed twice, 300 has no education level, 400 is unlisted.
    employees = spark.createDataFrame(
        [(100, "Ann", "Cashier", "2000-01-01", "1970-01-01", "Secondary", "F"),
         (100, "Ann", "Seller", "2000-01-01", "1970-01-01", "University", "F"),
         (200, "Ben", "Seller", "2000-01-01", "1980-01-01", "University", "M"),
         (300, "Cid", "Seller", "2000-01-01", "1980-01-01", None, "M")],
        EMPLOYEES,
    )
    billing = spark.createDataFrame(
        [(1, "North", 1, ts("2009-03-01 10:00:00"), 10, 100), (2, "North", 1, ts("2009-03-02 10:00:00"), 10, 200),
         (3, "North", 1, ts("2009-03-03 10:00:00"), 10, 300), (4, "North", 1, ts("2009-03-04 10:00:00"), 10, 400),
         (5, "North", 1, ts("2007-01-01 10:00:00"), 10, 200)],
        BILLING,
    )
    lines = spark.createDataFrame(
        [(1, 1, 2), (1, 1, None), (2, 1, 3), (3, 1, 5), (4, 1, 7), (5, 1, 11)], BILLING_DETAIL
    )
    prices = spark.createDataFrame(
        [(1, dt.date(2008, 1, 1), Decimal("1.00")), (1, dt.date(2009, 3, 2), Decimal("2.00"))], PRICES
    )
    got = rows(revenue.employee_category_revenue(billing, lines, prices, employees))
    # 100 takes its greatest role (Seller, University); the 2007 sale has no price in effect.
    assert got == [("Seller", "University", 2, 5, Decimal("8.00"))]


def test_lapsed_customers_boundary(spark):
    # Made-up headers: the last in-calendar sale is 2009-12-31; customer 1 last bought
    # exactly 90 days before it, customer 2 91 days before, and a 2099 placeholder is ignored.
    billing = spark.createDataFrame(
        [(1, "North", 1, ts("2009-10-02 10:00:00"), 1, 100), (2, "North", 1, ts("2009-10-01 10:00:00"), 2, 100),
         (3, "North", 1, ts("2009-12-31 10:00:00"), 3, 100), (4, "North", 1, ts("2099-01-01 00:00:00"), 2, 100),
         (5, "North", 1, ts("2009-05-01 10:00:00"), 1, 100), (6, "North", 1, ts("2009-06-01 10:00:00"), None, 100)],
        BILLING,
    )
    got = rows(customers.lapsed_customers_by_month(billing))
    assert got == [("2009-10", 2, 1), ("2009-12", 1, 0)]
