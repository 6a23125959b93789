"""Approximate queries against exact counts, and statistics against brute force."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quench import jobs
from quench.operators.stats import chi_square_tail
from quench.plans import analytics, customers, revenue
from quench.plans.reference import statement
from tests.compare import duckdb_rows

FOLDERS = ["sf0.01", "odd"]


def folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("name", FOLDERS)
def test_active_customers_within_error(spark, name):
    got = {(r.region, r.year_month): r.customers for r in jobs.monthly_active_customers_approx(spark, folder(name)).collect()}
    _, exact = duckdb_rows(folder(name), customers.MONTHLY_ACTIVE_CUSTOMERS_EXACT_SQL)
    assert len(got) == len(exact)
    for region, month, count in exact:
        estimate = got[(region, month)]
        if count < 100:
            assert estimate == count
        else:
            assert abs(estimate - count) <= 0.05 * count


INVOICE_REVENUE_SQL = statement(
    """SELECT h.region, t.revenue FROM (""" + revenue.INVOICE_TOTALS_SQL + """) t
    JOIN (SELECT BILLING_ID AS billing_id, max(REGION) AS region FROM billing GROUP BY 1) h
      ON h.billing_id = t.billing_id
    WHERE t.revenue IS NOT NULL AND h.region IS NOT NULL"""
)


@pytest.mark.parametrize("name", FOLDERS)
def test_invoice_quantiles_within_rank_error(spark, name):
    _, exact = duckdb_rows(folder(name), INVOICE_REVENUE_SQL)
    by_region = defaultdict(list)
    for region, value in exact:
        by_region[region].append(value)
    result = jobs.invoice_value_quantiles_approx(spark, folder(name)).collect()
    assert len(result) == len(by_region)
    for row in result:
        values = sorted(by_region[row.region])
        n = len(values)
        assert row.invoices == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (row.region, q, v)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_chi_square_tail_known_values():
    assert math.isclose(chi_square_tail(3.841458820694124, 1), 0.05, rel_tol=1e-9)
    assert math.isclose(chi_square_tail(18.307038053275146, 10), 0.05, rel_tol=1e-9)
    assert math.isclose(chi_square_tail(0.0, 4), 1.0)
    assert chi_square_tail(1000.0, 2) < 1e-200


def test_independence_test_matches_full_table(spark):
    path = folder("sf0.01")
    cells_sql = statement(
        "SELECT detail, " + analytics_band_sql() + " AS band, count(*) AS n FROM sales_customer_age "
        "WHERE detail IS NOT NULL GROUP BY 1, 2"
    )
    _, cells = duckdb_rows(path, cells_sql)
    cells = [(d, b, n) for d, b, n in cells if b != "unknown"]
    details = sorted({c[0] for c in cells})
    bands = sorted({c[1] for c in cells})
    table = np.zeros((len(details), len(bands)))
    for d, b, n in cells:
        table[details.index(d), bands.index(b)] = n
    total = table.sum()
    expected = np.outer(table.sum(axis=1), table.sum(axis=0)) / total
    statistic = float(((table - expected) ** 2 / expected).sum())
    row = jobs.drink_age_independence_test(spark, path).first()
    assert row.total == int(total)
    assert row.degrees == (len(details) - 1) * (len(bands) - 1)
    assert math.isclose(row.statistic, statistic, rel_tol=1e-9)
    assert math.isclose(row.p_value, chi_square_tail(statistic, row.degrees), rel_tol=1e-9)
    assert math.isclose(row.cramers_v, math.sqrt(statistic / (total * (min(table.shape) - 1))), rel_tol=1e-9)


def analytics_band_sql() -> str:
    from quench.plans.reports import AGE_BAND_SQL

    return AGE_BAND_SQL


def test_regression_matches_least_squares(spark):
    path = folder("sf0.01")
    _, staff = duckdb_rows(path, statement(revenue.EMPLOYEE_REVENUE_SQL))
    rows = [(float(rev), float(age), 1.0 if g == "F" else 0.0) for _, g, age, _, rev in staff
            if age is not None and g in ("F", "M")]
    y = np.array([r[0] for r in rows])
    x = np.array([[1.0, r[1], r[2]] for r in rows])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    fitted = x @ coef
    r2 = 1 - ((y - fitted) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    got = {r.term: r for r in jobs.employee_revenue_regression(spark, path).collect()}
    for term, value in zip(["intercept", "age", "female"], coef):
        assert math.isclose(got[term].coefficient, value, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(got[term].r2, r2, rel_tol=1e-6)
        assert got[term].rows == len(rows)


def test_age_band_model_held_out(spark):
    predictions = jobs.age_group_from_drink_mix(spark, folder("sf0.01"))
    keys = predictions.groupBy("customer_id", "customer_type").count()
    assert keys.where("count > 1").count() == 0
    splits = predictions.groupBy("customer_id").agg(F.countDistinct("split").alias("n"))
    assert splits.where("n > 1").count() == 0
    assert analytics.held_out_accuracy(predictions).first().customers > 0


def test_age_band_model_learns_what_drinks_reveal(spark):
    # Made up for the test: of 10 purchases, the young buy 8 colas and the old 8 teas; every fifth customer is old.
    rows = []
    for customer in range(400):
        old = customer % 5 == 0
        for line in range(10):
            drink = ("tea", "cola")[(line < 8) != old]
            born = dt.date(1940 if old else 1990, 1, 1)
            rows.append((customer, "retail", drink, dt.datetime(2010, 6, 1 + line), born, 70 if old else 20, line))
    fields = "customer_id long, customer_type string, detail string, date timestamp, birth_date date, age int, billing_id long"
    predictions = analytics.age_group_from_drink_mix(spark.createDataFrame(rows, fields))
    summary = analytics.held_out_accuracy(predictions).first()
    assert summary.baseline_accuracy < 0.95
    assert summary.accuracy == 1.0


def test_drink_mix_is_counted_without_sorting_the_lines(spark):
    lines = spark.range(10).selectExpr(
        "id customer_id", "'retail' customer_type", "'tea' detail", "timestamp_ntz'2010-06-01 00:00:00' date",
        "date'1990-01-01' birth_date", "20 age",
    )
    plan = analytics.customer_drink_mix(lines)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan
