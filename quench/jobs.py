"""Query entry points: each takes a SparkSession and a folder of raw parquet tables.

A :class:`Mart` builds the shared plans (product dimension, enriched fact,
priced extract, ...) once per call; every query function returns a lazy
DataFrame whose plan reads the raw tables, so its work grows with them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quench.plans import customers, dimensions, facts, quality, reports, revenue
from quench.session import table_stream_source
from quench.sources.tables import Sources


class Mart:
    """Shared plans over one folder of raw tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.src = Sources(spark, folder)

    @cached_property
    def products(self) -> DataFrame:
        return dimensions.product_dimension(self.src.products)

    @cached_property
    def customers_full(self) -> DataFrame:
        return dimensions.customer_dimension_full(self.src.customers_retail, self.src.customers_wholesale)

    @cached_property
    def employees(self) -> DataFrame:
        return dimensions.employee_dimension(self.src.employees)

    @cached_property
    def history(self) -> DataFrame:
        return facts.sales_history_extract(self.src.billing, self.src.billing_detail)

    @cached_property
    def enriched(self) -> DataFrame:
        return facts.sales_enriched(self.history, self.products)

    @cached_property
    def daily_fact(self) -> DataFrame:
        return facts.daily_sales_fact(self.enriched)

    @cached_property
    def priced(self) -> DataFrame:
        return facts.priced_sales_extract(self.src.billing, self.src.billing_detail, self.src.prices)

    @cached_property
    def sales_ages(self) -> DataFrame:
        return facts.sales_customer_age(self.enriched, self.customers_full)

    @cached_property
    def employee_revenue(self) -> DataFrame:
        s = self.src
        return revenue.employee_revenue(s.billing, s.billing_detail, s.prices, self.employees)

    @cached_property
    def energy_monthly(self) -> DataFrame:
        s = self.src
        return revenue.energy_drink_monthly_revenue(s.billing, s.billing_detail, s.prices, self.products)

    @cached_property
    def region_shares(self) -> DataFrame:
        return reports.region_liters_share(self.enriched)


# Dimensions ---------------------------------------------------------------


def product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return Mart(spark, folder).products


def customer_dimension_full(spark: SparkSession, folder: str) -> DataFrame:
    return Mart(spark, folder).customers_full


def customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.customer_dimension(Mart(spark, folder).customers_full)


def employee_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return Mart(spark, folder).employees


def region_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.region_dimension(Sources(spark, folder).regions)


# Facts ----------------------------------------------------------------------


def sales_history_extract(spark: SparkSession, folder: str) -> DataFrame:
    return Mart(spark, folder).history


def sales_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return Mart(spark, folder).enriched


def daily_sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    return Mart(spark, folder).daily_fact


def priced_sales_extract(spark: SparkSession, folder: str) -> DataFrame:
    return Mart(spark, folder).priced


def priced_sales_products(spark: SparkSession, folder: str) -> DataFrame:
    m = Mart(spark, folder)
    return facts.priced_sales_products(m.priced, m.products)


def sales_customer_age(spark: SparkSession, folder: str) -> DataFrame:
    return Mart(spark, folder).sales_ages


def priced_sales_employee(spark: SparkSession, folder: str) -> DataFrame:
    m = Mart(spark, folder)
    return facts.priced_sales_employee(m.priced, m.employees)


# Unit and liter reports -------------------------------------------------------


def region_ranking_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.region_ranking_report(Mart(spark, folder).enriched)


def units_by_drink(spark: SparkSession, folder: str) -> DataFrame:
    return reports.units_by_drink(Mart(spark, folder).enriched)


def daily_customer_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_customer_sales(Mart(spark, folder).enriched)


def drink_age_liters_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.drink_age_liters_report(Mart(spark, folder).sales_ages)


def branch_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.branch_daily_sales(Mart(spark, folder).enriched)


def customer_type_monthly_liters(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_type_monthly_liters(Mart(spark, folder).sales_ages)


def product_monthly_units(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_monthly_units(Mart(spark, folder).enriched)


def package_mix_by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.package_mix_by_region_month(Mart(spark, folder).enriched)


def energy_drink_share_by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.energy_drink_share_by_region_month(Mart(spark, folder).enriched)


def region_liters_share(spark: SparkSession, folder: str) -> DataFrame:
    return Mart(spark, folder).region_shares


def region_liters_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.region_liters_year_over_year(Mart(spark, folder).region_shares)


def weekday_sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekday_profile_for(Mart(spark, folder).daily_fact)


def top_products_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_by_region(Mart(spark, folder).enriched)


def product_rank_by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_rank_by_region_month(Mart(spark, folder).enriched)


def region_rolling_7day_units(spark: SparkSession, folder: str) -> DataFrame:
    return reports.region_rolling_7day_units(Mart(spark, folder).enriched)


def customer_running_liters(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_running_liters(reports.daily_customer_sales(Mart(spark, folder).enriched))


def drink_share_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    return reports.drink_share_by_age_band(Mart(spark, folder).sales_ages)


def drink_age_band_month_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.drink_age_band_month_share(Mart(spark, folder).sales_ages)


# Revenue reports -----------------------------------------------------------------


def energy_drink_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return Mart(spark, folder).energy_monthly


def employee_gender_age_revenue(spark: SparkSession, folder: str, staff: DataFrame | None = None) -> DataFrame:
    """``staff`` is what :func:`quench.sources.workbook.read_staff` returns; by default the folder's staff table."""
    s = Sources(spark, folder)
    staff = dimensions.employee_dimension(s.employees if staff is None else staff)
    return revenue.employee_gender_age_revenue(s.billing, s.billing_detail, s.prices, staff)


def price_validity_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.price_validity_ranges(Sources(spark, folder).prices)


def price_change_units_impact(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources(spark, folder)
    return revenue.price_change_units_impact(s.billing, s.billing_detail, s.prices)


def asof_price_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    m = Mart(spark, folder)
    s = m.src
    return revenue.asof_price_monthly_revenue(s.billing, s.billing_detail, s.prices, m.products)


def revenue_by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources(spark, folder)
    return revenue.revenue_by_region_month(s.billing, s.billing_detail, s.prices)


def price_fanout_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources(spark, folder)
    return revenue.price_fanout_reconciliation(s.billing, s.billing_detail, s.prices)


def invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    m = Mart(spark, folder)
    s = m.src
    return revenue.invoice_totals(s.billing, s.billing_detail, s.prices, m.products)


def invoice_value_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    m = Mart(spark, folder)
    s = m.src
    return revenue.invoice_value_quantiles_approx(
        revenue.invoice_summaries(s.billing, s.billing_detail, s.prices, m.products)
    )


def employee_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources(spark, folder)
    return revenue.employee_monthly_revenue(s.billing, s.billing_detail, s.prices, s.employees)


def employee_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources(spark, folder)
    return revenue.employee_category_revenue(s.billing, s.billing_detail, s.prices, s.employees)


def employee_revenue_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.employee_revenue_by_gender(Mart(spark, folder).employee_revenue)


def employee_tenure_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.employee_tenure_revenue(Mart(spark, folder).employee_revenue)


def september_peak_check(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.september_peak_check(Mart(spark, folder).energy_monthly)


# Data quality --------------------------------------------------------------------


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    from quench.schemas import RAW

    s = Sources(spark, folder)
    return quality.column_profile({name: s.table(name) for name in RAW})


def region_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.region_name_variants(Sources(spark, folder).billing)


def unparseable_birth_dates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unparseable_birth_dates(Mart(spark, folder).customers_full)


def package_unit_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.package_unit_exceptions(Sources(spark, folder).products)


def customers_in_both_files(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources(spark, folder)
    return quality.customers_in_both_files(s.customers_retail, s.customers_wholesale)


def empty_invoices(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources(spark, folder)
    return quality.empty_invoices(s.billing, s.billing_detail)


def orphan_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources(spark, folder)
    return quality.orphan_invoice_lines(s.billing, s.billing_detail)


def sales_outside_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return quality.sales_outside_calendar(Sources(spark, folder).billing)


def uncatalogued_products_sold(spark: SparkSession, folder: str) -> DataFrame:
    m = Mart(spark, folder)
    return quality.uncatalogued_products_sold(m.src.billing_detail, m.products)


def unpriced_products_sold(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources(spark, folder)
    return quality.unpriced_products_sold(s.billing_detail, s.prices)


def duplicate_header_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_header_rows(Sources(spark, folder).billing)


def late_entered_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_entered_invoices(Sources(spark, folder).billing)


# Customers ----------------------------------------------------------------------


def customer_purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_purchase_gaps(Sources(spark, folder).billing)


def customer_purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_purchase_summary(Mart(spark, folder).enriched)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_cohort_retention(Sources(spark, folder).billing)


def monthly_active_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    return customers.monthly_active_customers_approx(Sources(spark, folder).billing)


def basket_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return customers.basket_product_pairs(Sources(spark, folder).billing_detail)


# Analytics ------------------------------------------------------------------------


def drink_age_independence_test(spark: SparkSession, folder: str) -> DataFrame:
    from quench.plans import analytics

    return analytics.drink_age_independence_test(Mart(spark, folder).sales_ages)


def employee_revenue_regression(spark: SparkSession, folder: str) -> DataFrame:
    from quench.plans import analytics

    return analytics.employee_revenue_regression(Mart(spark, folder).employee_revenue)


def age_group_from_drink_mix(spark: SparkSession, folder: str) -> DataFrame:
    from quench.plans import analytics

    return analytics.age_group_from_drink_mix(Mart(spark, folder).sales_ages)


# Jobs that write tables ---------------------------------------------------------------
# Each writes under a fresh folder inside the shared checkpoint folder
# (spark.checkpoint.dir) and returns what it wrote, read back.


def sales_mart_build(spark: SparkSession, folder: str) -> DataFrame:
    from quench.plans import mart
    from quench.session import new_work_folder

    return mart.build_sales_mart(Sources(spark, folder), new_work_folder(spark, "sales-mart"))


def sales_fact_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    from quench.plans import mart
    from quench.session import new_work_folder

    path, m = new_work_folder(spark, "daily-sales-fact"), Mart(spark, folder)
    mart.write_daily_fact(m.history, m.products, path)
    return mart.write_daily_fact(m.history, m.products, path)


def raw_extract_validation(spark: SparkSession, folder: str) -> DataFrame:
    from quench.plans import mart
    from quench.session import new_work_folder

    return mart.validate_and_quarantine(Sources(spark, folder), new_work_folder(spark, "validation"))


# Streaming -------------------------------------------------------------------------------
# The given folder's table is read as a stream source; state, progress and
# output go to a fresh folder inside the shared checkpoint folder.


def streaming_invoice_dedup(spark: SparkSession, folder: str) -> DataFrame:
    from quench.session import new_work_folder
    from quench.streaming import invoices

    work = new_work_folder(spark, "invoice-dedup")
    source, glob = table_stream_source(spark, folder, "billing")
    invoices.dedup_invoice_headers(spark, source, f"{work}/headers", f"{work}/checkpoint", glob=glob)
    return invoices.read_dedup_table(spark, f"{work}/headers")


def streaming_hourly_branch_invoices(spark: SparkSession, folder: str) -> DataFrame:
    from quench.session import new_work_folder
    from quench.streaming import invoices

    work = new_work_folder(spark, "hourly-branch")
    source, glob = table_stream_source(spark, folder, "billing")
    invoices.hourly_branch_invoices(spark, source, f"{work}/hourly", f"{work}/checkpoint", glob=glob)
    return invoices.read_hourly_table(spark, f"{work}/hourly")


def invoice_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    from quench.session import new_work_folder
    from quench.streaming import invoices

    m = Mart(spark, folder)
    work = new_work_folder(spark, "line-ingest")
    source, glob = table_stream_source(spark, folder, "billing_detail")
    invoices.ingest_invoice_lines(
        spark, source, m.src.billing, m.products, f"{work}/daily_region", f"{work}/checkpoint", glob=glob
    )
    return invoices.read_daily_region_table(spark, f"{work}/daily_region")


# Further reports ---------------------------------------------------------------------------


def drink_monthly_liters(spark: SparkSession, folder: str) -> DataFrame:
    return reports.drink_monthly_liters(Mart(spark, folder).enriched)


def new_vs_returning_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.new_vs_returning_customers(Sources(spark, folder).billing)


def lapsed_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return customers.lapsed_customers_by_month(Sources(spark, folder).billing)


def basket_size_by_month(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources(spark, folder)
    return customers.basket_size_by_month(s.billing, s.billing_detail, s.customers_retail, s.customers_wholesale)


def branch_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources(spark, folder)
    return revenue.branch_monthly_revenue(s.billing, s.billing_detail, s.prices)


def branch_staff_productivity(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources(spark, folder)
    return revenue.branch_staff_productivity(s.billing, s.billing_detail, s.prices)


def price_per_liter_by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    m = Mart(spark, folder)
    s = m.src
    return revenue.price_per_liter_by_region_month(s.billing, s.billing_detail, s.prices, m.products)


def calendar_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.calendar_daily_sales(Mart(spark, folder).daily_fact)


def geography_sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    m = Mart(spark, folder)
    return reports.geography_sales_rollup(m.enriched, m.src.branches, m.src.regions)


def drink_liters_forecast(spark: SparkSession, folder: str) -> DataFrame:
    from quench.plans import analytics

    return analytics.drink_liters_forecast(Mart(spark, folder).enriched)


def customer_value_segments(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources(spark, folder)
    return customers.customer_value_segments(customers.customer_purchases(s.billing, s.billing_detail, s.prices))


def mart_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    from quench.plans import audit

    m = Mart(spark, folder)
    s = m.src
    return audit.mart_line_audit(s.billing, s.billing_detail, s.prices, m.products, m.customers_full, m.employees)


def corrected_sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    from quench.plans import mart
    from quench.session import new_work_folder

    return mart.build_corrected_fact(Sources(spark, folder), new_work_folder(spark, "corrected-fact"))


def invoice_line_corrections(spark: SparkSession, folder: str) -> DataFrame:
    from quench.plans import corrections
    from quench.session import new_work_folder

    s = Sources(spark, folder)
    table = corrections.store_lines(s.billing_detail, new_work_folder(spark, "invoice-lines"))
    return corrections.merge_line_changes(table, s.line_changes)


def business_report_run(spark: SparkSession, folder: str, staff: DataFrame | None = None) -> DataFrame:
    from quench.plans import publish
    from quench.session import new_work_folder

    s = Sources(spark, folder)
    return publish.publish_reports(s, s.employees if staff is None else staff, new_work_folder(spark, "business-reports"))
