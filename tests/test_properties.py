"""Properties: the Spark expressions agree with plain-Python statements of the rules."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quench.functions.dates import completed_years, parse_day_first
from quench.functions.packaging import liters_per_unit
from quench.plans import facts, reports
from quench.plans.dimensions import product_dimension
from quench.sources.tables import Sources

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def python_liters(package):
    if package is None:
        return None
    tokens = package.split(" ")
    if len(tokens) < 2:
        return None
    amount, unit = tokens[0], tokens[1]
    parts = amount.split(".")
    plain = amount != "" and len(parts) <= 2 and all(p.isdigit() and p.isascii() for p in parts)
    if not plain:
        return None
    if unit == "Liter":
        return float(amount)
    if unit == "cm3":
        return float(amount) / 1000.0
    return None


amounts = st.one_of(
    st.integers(0, 5000).map(str),
    st.tuples(st.integers(0, 99), st.integers(0, 99)).map(lambda t: f"{t[0]}.{t[1]}"),
    st.sampled_from(["1,5", "", "x", "2.", ".5", "1e3"]),
)
units = st.sampled_from(["Liter", "cm3", "can", "Can", "oz", "liter", "", "cm3 can"])
packages = st.one_of(
    st.none(),
    st.tuples(amounts, units, st.sampled_from(["", " can", " decanter", "  "])).map(lambda t: f"{t[0]} {t[1]}{t[2]}"),
    st.text(alphabet=" 0123456789.,Litercm", max_size=12),
)


@SETTINGS
@given(st.lists(packages, min_size=1, max_size=200))
def test_liters_per_unit_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p string")
    got = [r[0] for r in df.select(liters_per_unit(F.col("p"))).collect()]
    assert got == [python_liters(v) for v in values]


def python_age(birth: dt.date, on: dt.date) -> int:
    return on.year - birth.year - ((on.month, on.day) < (birth.month, birth.day))


dates = st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2030, 12, 31))


@SETTINGS
@given(st.lists(st.tuples(dates, dates), min_size=1, max_size=200))
def test_completed_years_matches_calendar(spark, pairs):
    df = spark.createDataFrame(pairs, "b date, s date")
    got = [r[0] for r in df.select(completed_years(F.col("b"), F.col("s"))).collect()]
    assert got == [python_age(b, s) for b, s in pairs]


@SETTINGS
@given(st.lists(dates, min_size=1, max_size=100), st.sampled_from(["day_first", "padded", "iso"]))
def test_day_first_dates_round_trip(spark, values, style):
    def render(d: dt.date) -> str:
        if style == "day_first":
            return f"{d.day}/{d.month}/{d.year:04d}"
        if style == "padded":
            return f" {d.day:02d}/{d.month:02d}/{d.year:04d}\t"
        return d.isoformat()

    df = spark.createDataFrame([(render(v),) for v in values], "t string")
    got = [r[0] for r in df.select(parse_day_first(F.col("t"))).collect()]
    assert got == values


def test_repartitioning_changes_nothing(spark):
    src = Sources(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    products = product_dimension(src.products)

    def report(lines):
        enriched = facts.sales_enriched(facts.sales_history_extract(src.billing, lines), products)
        return sorted(tuple(r) for r in reports.region_ranking_report(enriched).collect())

    assert report(src.billing_detail) == report(src.billing_detail.repartition(13))
