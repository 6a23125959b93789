"""Reference SQL for the mart's queries, in the DuckDB dialect.

Each query's reference SQL is its own statement over views named like the raw
tables (billing, billing_detail, prices, products, customers_retail,
customers_wholesale, employees, regions, branches, line_changes), preceded by the shared building
blocks below as common table expressions.  The statements state what the
queries return; the Spark plans compute the same rows by other means.
"""

from __future__ import annotations

from quench.plans import dimensions, facts, reports, revenue
from quench.plans.sqltext import compose

BUILDING_BLOCKS: list[tuple[str, str]] = [
    ("catalog_rows", dimensions.CATALOG_ROWS_SQL),
    ("product_dimension", dimensions.PRODUCT_DIMENSION_SQL),
    ("customer_dimension_full", dimensions.CUSTOMER_DIMENSION_FULL_SQL),
    ("customer_birth_dates", facts.CUSTOMER_BIRTH_DATES_SQL),
    ("employee_dimension", dimensions.EMPLOYEE_DIMENSION_SQL),
    ("calendar_dimension", dimensions.CALENDAR_DIMENSION_SQL),
    ("sales_history_extract", facts.SALES_HISTORY_EXTRACT_SQL),
    ("sales_enriched", facts.SALES_ENRICHED_SQL),
    ("daily_sales_fact", facts.DAILY_SALES_FACT_SQL),
    ("daily_customer_sales", reports.DAILY_CUSTOMER_SALES_SQL),
    ("priced_sales_extract", facts.PRICED_SALES_EXTRACT_SQL),
    ("priced_sales_products", facts.PRICED_SALES_PRODUCTS_SQL),
    ("sales_customer_age", facts.SALES_CUSTOMER_AGE_SQL),
    ("priced_sales_employee", facts.PRICED_SALES_EMPLOYEE_SQL),
    ("price_in_effect", revenue.PRICE_IN_EFFECT_SQL),
    ("asof_lines", revenue.ASOF_LINES_SQL),
    ("employee_revenue", revenue.EMPLOYEE_REVENUE_SQL),
    ("energy_drink_monthly_revenue", revenue.ENERGY_DRINK_MONTHLY_REVENUE_SQL),
    ("region_liters_share", reports.REGION_LITERS_SHARE_SQL),
]


def statement(final_sql: str) -> str:
    """A complete statement: the building blocks, then ``final_sql`` as a subquery."""
    return compose(BUILDING_BLOCKS, f"SELECT * FROM (\n{final_sql}\n) AS result")

