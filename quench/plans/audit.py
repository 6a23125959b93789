"""What the mart's joined tables lose and count twice, found without building any of them.

How many rows of a joined table stem from an invoice line is a product: the
copies of its header, times the catalog rows of its product, and so on.  The
audit counts matches per key and multiplies.  Equal lines stay different lines,
as each is counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quench.operators.joins import fact_join, spread_join
from quench.plans.facts import NO_PRODUCT


def _matches(rows: DataFrame, key: str, name: str) -> DataFrame:
    return rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(key.lower())).agg(F.count(F.lit(1)).alias(name))


def mart_line_audit(
    billing: DataFrame, billing_detail: DataFrame, prices: DataFrame, products: DataFrame,
    customers_full: DataFrame, employees: DataFrame,
) -> DataFrame:
    """Per joined table of the mart: its rows, the invoice lines behind them, and units counted and lost.

    ``products``, ``customers_full`` and ``employees`` are the dimensions.  Lines
    with the same product and the same numbers of matching headers, customers
    and staff are added up first, so a popular product meets the catalog in a few
    rows.  Six rows, with zeros where there are no lines.
    """
    headers = billing.select(
        F.col("BILLING_ID").alias("billing_id"), F.col("CUSTOMER_ID").alias("customer_id"),
        F.col("EMPLOYEE_ID").alias("employee_id"),
    )
    headers = spread_join(headers, _matches(customers_full, "customer_id", "_customers"), "customer_id", "billing_id", "left")
    headers = spread_join(headers, _matches(employees, "employee_id", "_employees"), "employee_id", "billing_id", "left")
    invoices = headers.groupBy("billing_id").agg(
        F.count(F.lit(1)).alias("headers"), F.sum("_customers").alias("buyers"), F.sum("_employees").alias("sellers")
    )
    lines = billing_detail.select(
        F.col("BILLING_ID").alias("billing_id"), F.col("PRODUCT_ID").alias("product_id"), F.col("QUANTITY").alias("quantity")
    )
    alike = fact_join(lines, invoices, "billing_id", "left").groupBy("product_id", "headers", "buyers", "sellers").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")
    )
    catalog = _matches(products, "product_id", "catalog").withColumnRenamed("product_id", "_catalog_id")
    listed = F.coalesce("product_id", F.lit(NO_PRODUCT)) == F.col("_catalog_id")
    matched = alike.join(catalog, listed, "left").join(_matches(prices, "PRODUCT_ID", "prices"), "product_id", "left")
    headers, buyers, sellers, catalog, priced = (
        F.coalesce(c, F.lit(0)) for c in ("headers", "buyers", "sellers", "catalog", "prices")
    )
    stages = {  # rows that one line gives in each table
        "sales_history_extract": headers,
        "sales_enriched": headers * catalog,
        "sales_customer_age": buyers * catalog,
        "priced_sales_extract": headers * priced,
        "priced_sales_products": headers * priced * catalog,
        "priced_sales_employee": sellers * priced,
    }
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
    sums = [
        F.struct(
            F.lit(stage).alias("stage"),
            total(times * F.col("lines")).alias("rows"),
            total(F.when(times > 0, F.col("lines"))).alias("lines"),
            total(F.when(times == 0, F.col("lines"))).alias("lost_lines"),
            total(times * F.col("units")).alias("quantity"),
            total(F.when(times == 0, F.col("units"))).alias("lost_quantity"),
        )
        for stage, times in stages.items()
    ]
    audit = matched.agg(F.array(*sums).alias("stages")).select(F.inline("stages"))
    extra = F.col("rows") - F.col("lines")
    return audit.select("stage", "rows", "lines", "lost_lines", extra.alias("extra_rows"), "quantity", "lost_quantity")


# The joins themselves, with a number for every line.
MART_LINE_AUDIT_SQL = """
WITH numbered AS MATERIALIZED (
  SELECT row_number() OVER () AS line, BILLING_ID, PRODUCT_ID, QUANTITY FROM billing_detail),
history AS (SELECT n.*, b.CUSTOMER_ID, b.EMPLOYEE_ID FROM numbered n JOIN billing b ON b.BILLING_ID = n.BILLING_ID),
enriched AS (SELECT h.* FROM history h JOIN product_dimension p ON p.product_id = coalesce(h.PRODUCT_ID, -1)),
priced AS (SELECT h.* FROM history h JOIN prices r ON r.PRODUCT_ID = h.PRODUCT_ID),
stage_lines AS (
  SELECT 'sales_history_extract' AS stage, line FROM history
  UNION ALL SELECT 'sales_enriched', line FROM enriched
  UNION ALL SELECT 'sales_customer_age', line FROM enriched e JOIN customer_dimension_full c ON c.customer_id = e.CUSTOMER_ID
  UNION ALL SELECT 'priced_sales_extract', line FROM priced
  UNION ALL SELECT 'priced_sales_products', line FROM priced s JOIN product_dimension p ON p.product_id = s.PRODUCT_ID
  UNION ALL SELECT 'priced_sales_employee', line FROM priced s JOIN employee_dimension e ON e.employee_id = s.EMPLOYEE_ID),
counted AS (SELECT stage, line, count(*) AS times FROM stage_lines GROUP BY stage, line),
stages AS (SELECT unnest(['sales_history_extract', 'sales_enriched', 'sales_customer_age', 'priced_sales_extract',
                          'priced_sales_products', 'priced_sales_employee']) AS stage)
SELECT s.stage, CAST(coalesce(sum(c.times), 0) AS BIGINT) AS rows, CAST(count(c.times) AS BIGINT) AS lines,
       CAST(count(n.line) - count(c.times) AS BIGINT) AS lost_lines,
       CAST(coalesce(sum(c.times), 0) - count(c.times) AS BIGINT) AS extra_rows,
       CAST(coalesce(sum(c.times * n.QUANTITY), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(CASE WHEN c.times IS NULL THEN n.QUANTITY END), 0) AS BIGINT) AS lost_quantity
FROM stages s LEFT JOIN numbered n ON true LEFT JOIN counted c ON c.stage = s.stage AND c.line = n.line
GROUP BY s.stage
"""
