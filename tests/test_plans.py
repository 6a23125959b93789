"""Physical plan checks: the shapes that keep the queries scalable."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame

from quench import jobs

PYTHON_ALLOWED = {"drink_age_independence_test"}


def plan_text(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_headers_and_lines_join_by_sort_merge(spark, folder):
    text = plan_text(jobs.sales_history_extract(spark, folder))
    assert "SortMergeJoin" in text
    assert "BroadcastExchange" not in text


def test_scans_read_only_needed_columns(spark, folder):
    df = jobs.region_ranking_report(spark, folder)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<BILLING_ID:bigint,REGION:string>" in text
    assert "PushedFilters: [IsNotNull(REGION)" in text


def test_drink_filter_applied_before_the_shuffle(spark, folder):
    text = plan_text(jobs.energy_drink_monthly_revenue(spark, folder))
    shuffle_side = text.split("SortMergeJoin", 1)[1]
    assert "Energy drink" in shuffle_side
    assert shuffle_side.index("Energy drink") < shuffle_side.index("billing.parquet")


def test_revenue_never_materialises_the_price_fanout(spark, folder):
    text = plan_text(jobs.employee_gender_age_revenue(spark, folder))
    assert "sum(PRICE" in text


def test_top_k_limits_each_region_before_the_shuffle(spark, folder):
    text = plan_text(jobs.top_products_by_region(spark, folder))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_empty_invoices_are_grouped_after_the_join(spark, folder):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # plan as for tables too large to broadcast
    try:
        text = plan_text(jobs.empty_invoices(spark, folder))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "HashAggregate" in text
    assert "HashAggregate" not in text.split("SortMergeJoin", 1)[1]


def test_basket_lines_are_shuffled_before_they_are_summed(spark, folder):
    text = plan_text(jobs.basket_size_by_month(spark, folder))
    scan = text.split("billing_detail.parquet", 1)[0]
    assert "HashAggregate" not in scan.rsplit("Exchange", 1)[1]
