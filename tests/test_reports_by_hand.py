"""Ranks, quiet days, scores and forecasts on small made-up sales whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from quench.operators.ordered import prefix_sum_before, with_rows_below
from quench.operators.stats import seasonal_trend
from quench.plans import analytics, customers, reports
from quench.schemas import BILLING, BILLING_DETAIL, BRANCHES, CUSTOMERS_RETAIL, CUSTOMERS_WHOLESALE, REGIONS

FACT = "billing_id bigint, branch_id bigint, date timestamp_ntz, detail string, quantity bigint, liters_sold double"


def day(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_zones_tie_within_their_parents(spark):
    regions = [("North", "A", "Town ", "1"), ("North", "A", "Town ", "1"), ("North", "A", "Port", "2"), ("North", "A", "Bay", "3"),
               ("South", "A", "Town", "4"), ("South", "B", "Hill", "5")]
    branches = [(1, "1"), (2, "2"), (3, "3"), (4, "4"), (5, "5"), (6, "9"), (7, None)]
    liters = {1: 0.1 + 0.2, 2: 0.3, 3: 0.1, 4: 1.0, 5: None, 6: 9.0, 7: 9.0, 8: 9.0}
    sales = [(b, b, day("2009-03-01"), "Cola", 1, amount) for b, amount in liters.items()] + [(9, 1, None, "Cola", 1, 5.0)]
    found = reports.geography_sales_rollup(
        spark.createDataFrame(sales, FACT), spark.createDataFrame(branches, BRANCHES), spark.createDataFrame(regions, REGIONS)
    )
    ranks = {(r.level, r.region, r.state, r.city): (r.quantity, round(r.liters_sold, 9), r["rank"]) for r in found.collect()}
    assert ranks == {
        ("region", "South", None, None): (2, 1.0, 1), ("region", "North", None, None): (3, 0.7, 2),
        ("state", "North", "A", None): (3, 0.7, 1), ("state", "South", "A", None): (1, 1.0, 1), ("state", "South", "B", None): (1, 0.0, 2),
        ("city", "North", "A", "Town"): (1, 0.3, 1), ("city", "North", "A", "Port"): (1, 0.3, 1), ("city", "North", "A", "Bay"): (1, 0.1, 3),
        ("city", "South", "A", "Town"): (1, 1.0, 1), ("city", "South", "B", "Hill"): (1, 0.0, 1),
    }


def test_calendar_keeps_quiet_days(spark):
    sales = [(1, 1, day("2004-02-29"), "Cola", 2, 1.5), (1, 1, day("2004-02-29"), "Cola", None, None),
             (2, 1, day("2004-02-29"), "Cola", 3, 0.5), (3, 1, None, "Cola", 9, 9.0), (4, 1, day("2010-01-01"), "Cola", 9, 9.0)]
    fact = spark.createDataFrame(sales, FACT).withColumn("date", F.col("date").cast("date"))
    found = {r.date: tuple(r)[1:] for r in reports.calendar_daily_sales(fact).collect()}
    assert len(found) == 3653 and sum(r[-1] for r in found.values()) == 2
    sunday = (dt.date(2004, 2, 23), dt.date(2004, 2, 1), 2004, "Sunday", 6, 2, "29-Feb")
    assert found[dt.date(2004, 2, 29)] == (*sunday, 5, 2.0, 2)
    assert found[dt.date(2009, 12, 31)] == (dt.date(2009, 12, 28), dt.date(2009, 12, 1), 2009, "Thursday", 3, 12, "31-Dec", 0, 0.0, 0)


def test_customer_scores_with_ties(spark):
    values = [(k, dt.date(2009, 1, 1 + k // 4), 1 if k < 6 else k, Decimal(k) - 3) for k in range(10)]
    made = spark.createDataFrame(values, "customer_id bigint, last_purchase date, invoices bigint, revenue decimal(38,2)")
    found = {r.customer_id: tuple(r)[4:] for r in customers.customer_value_segments(made).collect()}
    below = lambda k, column: sum(v[column] < values[k][column] for v in values)
    assert found == {k: tuple(1 + 5 * below(k, c) // 10 for c in (1, 2, 3)) for k in range(10)}
    assert found[0] == (1, 1, 1) and found[9] == (5, 5, 5)


def test_running_totals_over_blocks(spark):
    numbers = [-70, -3, 0, 4, 5, 9, 26, 700, 10**12]
    made = spark.createDataFrame([(k, k % 7) for k in numbers], "id bigint, v bigint")
    found = {r.id: r.before for r in prefix_sum_before(made, "id", "v", "before", width=5).collect()}
    assert found == {k: sum(j % 7 for j in numbers if j < k) for k in numbers}
    repeated = spark.createDataFrame([(k, k // 3) for k in range(30)], "id bigint, v bigint")
    assert all(r.below == r.v * 3 for r in with_rows_below(repeated, "v", "below", "id").collect())


def test_seasonal_trend_equals_least_squares(spark):
    rng = np.random.default_rng(1)
    series = [(g, int(t % 4), int(t), float(rng.normal())) for g in ("a", "b") for t in rng.choice(40, 25, replace=False)]
    model = seasonal_trend(spark.createDataFrame(series, "g string, s int, t int, y double"), ["g"], "s", "t", "y").collect()
    for g in ("a", "b"):
        own = [r for r in series if r[0] == g]
        design = np.array([[r[1] == s for s in range(4)] + [r[2]] for r in own], float)
        fit = np.linalg.lstsq(design, np.array([r[3] for r in own]), rcond=None)[0]
        for r in (r for r in model if r.g == g):
            assert np.isclose(r._slope, fit[4]) and np.isclose(r._value - r._slope * r._time, fit[r.s])


def test_forecast_of_new_and_quiet_drinks(spark):
    # Cola rises by 12 liters a year in June alone; Tea starts in the forecast year, so nothing forecasts it.
    sales = [(y, 1, day(f"{y}-06-01"), "Cola", 1, 12.0 * (y - 2003)) for y in range(2004, 2010)]
    sales += [(1, 1, day("2009-01-01"), "Tea", 1, 1.0), (2, 1, day("2003-12-31"), "Old", 1, 1.0)]
    found = {r.year_month: (r.liters, r.forecast) for r in analytics.drink_liters_forecast(spark.createDataFrame(sales, FACT)).collect()}
    assert len(found) == 12  # the slope is spread over twelve months, so each rises by a liter a year
    assert found["2009-06"][0] == 72.0 and np.isclose(found["2009-06"][1], 36.0 + 3.0)
    assert found["2009-01"][0] == 0.0 and np.isclose(found["2009-01"][1], 3.0)
