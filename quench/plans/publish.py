"""One run of the whole project: all dimensions and business reports, visible together once all are written."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quench.functions.aggregates import total_liters, total_money, total_units
from quench.functions.dates import year_month
from quench.operators.stored import PartLog
from quench.plans import dimensions, facts, reports, revenue
from quench.sources.tables import Sources

#: Reports of a run, and how the manifest adds up their measures.
REPORTS = [
    "sales_mart_build", "region_ranking_report", "energy_drink_monthly_revenue",
    "units_by_drink", "drink_age_liters_report", "employee_gender_age_revenue",
]
MEASURES: dict[str, tuple[str, str, Callable[[Column], Column]]] = {
    "quantity": ("quantity", "bigint", total_units),
    "liters_sold": ("liters_sold", "double", total_liters),
    "revenue": ("quantity_X_price", "decimal(38,2)", total_money),
}


def publish_reports(sources: Sources, staff: DataFrame, path: str) -> DataFrame:
    """Write every dimension and business report under ``path``, then switch readers to them; returns the manifest.

    Headers and lines are read and joined once, into a table of this run that
    all reports start from.  ``staff`` has the staff workbook's columns.  Each
    run writes new folders, and its last step names them in the log of ``path``,
    so readers see the tables of one run or of the next, never a mixture, and a
    run that stops early changes nothing for them.
    """
    spark, log = sources.spark, PartLog(sources.spark, path)
    folder = log.new_folder()

    def write(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    products = write("product_dimension", dimensions.product_dimension(sources.products))
    full = dimensions.customer_dimension_full(sources.customers_retail, sources.customers_wholesale)
    employees = write("employee_dimension", dimensions.employee_dimension(staff))
    write("customer_dimension", dimensions.customer_dimension(full))
    write("region_dimension", dimensions.region_dimension(sources.regions))
    write("calendar_dimension", dimensions.calendar_dimension(spark))

    # No report looks at the time of day, which takes more room than the rest of a header.
    billing = sources.billing.withColumn("DATE", F.col("DATE").cast("date"))
    history = write("sales_history", facts.sales_history_extract(billing, sources.billing_detail))
    enriched, prices = facts.sales_enriched(history, products), sources.prices
    month = year_month(F.col("date")).alias("year_month")
    tables = {
        "sales_mart_build": reports.daily_customer_sales(enriched),
        "region_ranking_report": reports.region_ranking_report(enriched),
        "energy_drink_monthly_revenue": revenue.monthly_drink_revenue(revenue.units_of(history, [month]), prices, products),
        "units_by_drink": reports.units_by_drink(enriched),
        "drink_age_liters_report": reports.drink_age_liters_report(facts.sales_customer_age(enriched, full)),
        "employee_gender_age_revenue": revenue.staff_revenue(revenue.units_of(history, ["employee_id"]), prices, employees),
    }
    for name in REPORTS:
        write(name, tables[name])
    written = ["product_dimension", "employee_dimension", "customer_dimension", "region_dimension", "calendar_dimension"]
    log.commit({name: f"{folder}/{name}" for name in [*written, *REPORTS]})
    return manifest(spark, path)


def published(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The tables of the last complete run under ``path``, by name."""
    return {name: spark.read.parquet(folder) for name, folder in PartLog(spark, path).current().items()}


def manifest(spark: SparkSession, path: str) -> DataFrame:
    """One row per published report: its rows, and the sums of its units, liters and revenue, null where it has none."""
    tables = published(spark, path)

    def summary(name: str) -> DataFrame:
        table = tables[name]
        sums = [
            (total(F.col(column)) if column in table.columns else F.lit(None).cast(kind)).alias(measure)
            for measure, (column, kind, total) in MEASURES.items()
        ]
        return table.agg(F.count(F.lit(1)).alias("rows"), *sums).select(F.lit(name).alias("report"), "rows", *MEASURES)

    return reduce(DataFrame.unionByName, map(summary, REPORTS))


BUSINESS_REPORT_RUN_SQL = f"""
SELECT 'sales_mart_build' AS report, count(*) AS rows, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(liters_sold), 0) AS DOUBLE) AS liters_sold, CAST(NULL AS DECIMAL(38,2)) AS revenue
FROM daily_customer_sales
UNION ALL SELECT 'region_ranking_report', count(*), coalesce(sum(quantity), 0), coalesce(sum(liters_sold), 0), NULL
FROM ({reports.REGION_RANKING_REPORT_SQL}) r
UNION ALL SELECT 'energy_drink_monthly_revenue', count(*), NULL, NULL, coalesce(sum(quantity_X_price), 0)
FROM energy_drink_monthly_revenue
UNION ALL SELECT 'units_by_drink', count(*), coalesce(sum(quantity), 0), NULL, NULL FROM ({reports.UNITS_BY_DRINK_SQL}) u
UNION ALL SELECT 'drink_age_liters_report', count(*), NULL, coalesce(sum(liters_sold), 0), NULL
FROM ({reports.DRINK_AGE_LITERS_REPORT_SQL}) a
UNION ALL SELECT 'employee_gender_age_revenue', count(*), NULL, NULL, coalesce(sum(quantity_X_price), 0)
FROM ({revenue.EMPLOYEE_GENDER_AGE_REVENUE_SQL}) e
"""
