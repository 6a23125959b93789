"""Streaming jobs: files arrive in two rounds, the job is stopped and restarted between them."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quench.plans import dimensions, facts
from quench.sources.tables import Sources
from quench.streaming import invoices


@pytest.fixture(scope="module")
def arrivals(spark):
    """Billing and line files split in two rounds by a random draw, so repeated header
    copies and late-dated invoices fall in different rounds."""
    src = Sources(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, df in (("billing", src.billing), ("billing_detail", src.billing_detail)):
        draw = df.withColumn("_round", F.rand(11) < 0.5)
        for i, flag in enumerate((True, False)):
            part = draw.where(F.col("_round") == flag).drop("_round").repartition(3)
            part.write.parquet(f"{root}/{name}_round{i}")
    return src, root


def deliver(spark, root: str, name: str, rounds: int) -> str:
    """The source folder holding the first ``rounds`` rounds of files."""
    target = f"{root}/{name}_source"
    for i in range(rounds):
        marker = f"{target}/.round{i}"
        if not os.path.exists(marker):
            spark.read.parquet(f"{root}/{name}_round{i}").write.mode("append").parquet(target)
            open(marker, "w").close()
    return target


def test_dedup_emits_each_invoice_once_across_restart(spark, arrivals):
    src, root = arrivals
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for rounds in (1, 2):
        source = deliver(spark, root, "billing", rounds)
        invoices.dedup_invoice_headers(spark, source, f"{work}/out", f"{work}/ckpt", max_files=2)
    out = invoices.read_dedup_table(spark, f"{work}/out")
    assert out.count() == out.select("billing_id").distinct().count()
    expected = src.billing.dropDuplicates(["BILLING_ID"])
    assert out.count() == expected.count()
    assert out.exceptAll(expected.toDF(*out.columns)).count() == 0


def test_hourly_counts_equal_batch_counts(spark, arrivals):
    src, root = arrivals
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for rounds in (1, 2):
        source = deliver(spark, root, "billing", rounds)
        invoices.hourly_branch_invoices(spark, source, f"{work}/out", f"{work}/ckpt", max_files=2)
    got = invoices.read_hourly_table(spark, f"{work}/out")
    expected = (
        src.billing.where(F.col("DATE").isNotNull())
        .groupBy(F.col("BRANCH_ID").alias("branch_id"), F.date_trunc("hour", "DATE").cast("timestamp_ntz").alias("window_start"))
        .agg(F.countDistinct("BILLING_ID").alias("invoices"), F.countDistinct("CUSTOMER_ID").alias("customers"))
    )
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_line_ingest_equals_batch_totals(spark, arrivals):
    src, root = arrivals
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    products = dimensions.product_dimension(src.products)
    for rounds in (1, 2):
        source = deliver(spark, root, "billing_detail", rounds)
        invoices.ingest_invoice_lines(spark, source, src.billing, products, f"{work}/out", f"{work}/ckpt", max_files=2)
    got = invoices.read_daily_region_table(spark, f"{work}/out")
    enriched = facts.sales_enriched(facts.sales_history_extract(src.billing, src.billing_detail), products)
    expected = (
        enriched.where(F.col("date").isNotNull() & F.col("region").isNotNull())
        .groupBy(F.col("date").cast("date").alias("date"), "region")
        .agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
            F.coalesce(F.sum(F.col("liters_sold").cast("decimal(38,6)")), F.lit(0)).cast("double").alias("liters_sold"),
        )
    )
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
