"""Edge cases of the cleaning and date rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quench.functions.dates import completed_years, parse_day_first, parse_year_first
from quench.functions.packaging import container, liters_per_unit
from quench.functions.text import rstrip, strip
from quench.plans.dimensions import customer_dimension_full, employee_dimension, product_dimension
from quench.schemas import CUSTOMERS_RETAIL, CUSTOMERS_WHOLESALE, EMPLOYEES, PRODUCTS


def test_package_rules(spark):
    rows = [
        ("2 Liter",), ("250 cm3 can",), ("12 oz Can",), ("1,5 Liter",), (" 1 Liter",), ("1 Liter decanter",),
        ("2",), (None,), ("355 cm3 Can",), ("1.5 Liter",), ("5 Liter keg",), ("",),
    ]
    df = spark.createDataFrame(rows, "package string")
    got = df.select("package", container(F.col("package")).alias("kind"), liters_per_unit(F.col("package")).alias("l"))
    result = {r.package: (r.kind, r.l) for r in got.collect()}
    assert result["2 Liter"] == ("Bottle", 2.0)
    assert result["250 cm3 can"] == ("Can", 0.25)
    assert result["12 oz Can"] == ("Bottle", None)
    assert result["1,5 Liter"] == ("Bottle", None)
    assert result[" 1 Liter"] == ("Bottle", None)
    assert result["1 Liter decanter"] == ("Can", 1.0)
    assert result["2"] == ("Bottle", None)
    assert result[None] == (None, None)
    assert result["355 cm3 Can"] == ("Bottle", 0.355)
    assert result["1.5 Liter"] == ("Bottle", 1.5)
    assert result["5 Liter keg"] == ("Bottle", 5.0)
    assert result[""] == ("Bottle", None)


def test_trailing_whitespace_includes_unicode(spark):
    df = spark.createDataFrame([("Cola  ",), ("Juice\t",), ("Beer ",), (" Wine 　",), (None,)], "t string")
    got = [r[0] for r in df.select(rstrip(F.col("t"))).collect()]
    assert got == ["Cola", "Juice", "Beer", " Wine", None]
    both = [r[0] for r in df.select(strip(F.col("t"))).collect()]
    assert both == ["Cola", "Juice", "Beer", "Wine", None]


def test_product_dimension(spark):
    rows = [("1  ", "Cola  ", "2 Liter"), ("2", "Energy drink ", "250 cm3 can"), ("3", "Juice", "12 oz Can"),
            ("x1", "Tonic", "1 Liter"), ("4\t", None, None), ("1  ", "Cola  ", "2 Liter")]
    products = spark.createDataFrame(rows, PRODUCTS)
    got = sorted(product_dimension(products).collect(), key=lambda r: r.product_id)
    assert [tuple(r) for r in got] == [
        (1, "Cola", "Bottle", 2.0), (1, "Cola", "Bottle", 2.0), (2, "Energy drink", "Can", 0.25),
        (3, "Juice", "Bottle", None), (4, None, None, None),
    ]


def test_day_first_birth_dates(spark):
    texts = ["5/3/1980", "05/03/1980", " 05/03/1980 ", "31/02/1980", "03/25/1980", "5/3/80", "1980-03-05",
             "unknown", "", None, "29/02/1980"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_day_first(F.col("t"))).collect()]
    assert got == [dt.date(1980, 3, 5), dt.date(1980, 3, 5), dt.date(1980, 3, 5), None, None, None,
                   dt.date(1980, 3, 5), None, None, None, dt.date(1980, 2, 29)]


def test_year_first_dates(spark):
    texts = ["1975-02-28", "1975-2-3", "1975-02-31", "1975-02-28 10:00:00", "28/02/1975", "unknown", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_year_first(F.col("t"))).collect()]
    assert got == [dt.date(1975, 2, 28), dt.date(1975, 2, 3), None, None, None, None, None, None]


def test_completed_years(spark):
    cases = [
        (dt.date(1980, 2, 29), dt.date(2009, 2, 28), 28),
        (dt.date(1980, 2, 29), dt.date(2009, 3, 1), 29),
        (dt.date(1990, 9, 15), dt.date(2008, 9, 14), 17),
        (dt.date(1990, 9, 15), dt.date(2008, 9, 15), 18),
        (dt.date(2010, 1, 1), dt.date(2008, 1, 1), -2),
        (None, dt.date(2008, 1, 1), None),
    ]
    df = spark.createDataFrame(cases, "b date, s date, want int")
    for row in df.select(completed_years(F.col("b"), F.col("s")).alias("got"), "want").collect():
        assert row.got == row.want


def test_customer_union_keeps_both_files_and_repeats(spark):
    retail = spark.createDataFrame(
        [(10, "Ana", "29/02/1980", "a@x.invalid", None), (10, "Ana", "29/02/1980", "a@x.invalid", None)],
        CUSTOMERS_RETAIL,
    )
    wholesale = spark.createDataFrame([(10, "Ana SA\t", "1-2", None, None)], CUSTOMERS_WHOLESALE)
    full = customer_dimension_full(retail, wholesale)
    assert full.columns == ["customer_id", "full_name", "birth_date", "email", "phone", "tax_id", "credit_limit",
                            "customer_type"]
    kinds = sorted(r.customer_type for r in full.collect())
    assert kinds == ["Retail", "Retail", "Wholesale"]


def test_employee_ages_taken_at_end_of_2009(spark):
    rows = [(100, "A", "Seller", "2000-01-01", "1970-12-31", "University", "F"),
            (200, "B", "Seller", "2000-01-01", "unknown", "University", "M"),
            (300, "C", "Seller", "2000-01-01", "1975-02-31", "University", "m ")]
    staff = employee_dimension(spark.createDataFrame(rows, EMPLOYEES))
    got = {r.employee_id: (r.birth_date, r.age, r.gender) for r in staff.collect()}
    assert got[100] == (dt.date(1970, 12, 31), 39, "F")
    assert got[200] == (None, None, "M")
    assert got[300] == (None, None, "m ")
