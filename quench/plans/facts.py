"""Sales facts: the extracts, the enriched fact and the joins to customers and staff.

Join strategy: headers and lines are both large and are joined with a shuffle on
the invoice number.  The product catalog, price list and staff table are fixed
catalogs; the planner broadcasts them when their measured size is under the
session's broadcast threshold and falls back to a sort-merge join otherwise,
with adaptive execution splitting hot keys such as the best-selling product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quench.functions.dates import completed_years, parse_day_first
from quench.operators.joins import fact_join, spread_join

HISTORY_COLUMNS = [
    "billing_id",
    "region",
    "branch_id",
    "date",
    "customer_id",
    "employee_id",
    "product_id",
    "quantity",
]

ENRICHED_COLUMNS = HISTORY_COLUMNS + ["detail", "package", "litter", "liters_sold"]

# Product id given to headers without lines and to lines without a product.
NO_PRODUCT = -1


def _headers(billing: DataFrame) -> DataFrame:
    return billing.select(
        F.col("BILLING_ID").alias("billing_id"),
        F.col("REGION").alias("region"),
        F.col("BRANCH_ID").alias("branch_id"),
        F.col("DATE").alias("date"),
        F.col("CUSTOMER_ID").alias("customer_id"),
        F.col("EMPLOYEE_ID").alias("employee_id"),
    )


def _lines(billing_detail: DataFrame) -> DataFrame:
    return billing_detail.select(
        F.col("BILLING_ID").alias("billing_id"),
        F.col("PRODUCT_ID").alias("product_id"),
        F.col("QUANTITY").alias("quantity"),
    )


def sales_history_extract(billing: DataFrame, billing_detail: DataFrame) -> DataFrame:
    """Invoice headers left-joined to their lines, keeping invoices without lines.

    Every header row pairs with every line of its invoice number, so a repeated
    header repeats its lines; a header with no line gives one row with null
    product and quantity; lines without a header are absent.
    """
    joined = fact_join(_headers(billing), _lines(billing_detail), "billing_id", "left")
    return joined.select(*HISTORY_COLUMNS)


SALES_HISTORY_EXTRACT_SQL = """
SELECT b.BILLING_ID AS billing_id, b.REGION AS region, b.BRANCH_ID AS branch_id, b.DATE AS date,
       b.CUSTOMER_ID AS customer_id, b.EMPLOYEE_ID AS employee_id,
       bd.PRODUCT_ID AS product_id, bd.QUANTITY AS quantity
FROM billing b LEFT JOIN billing_detail bd ON b.BILLING_ID = bd.BILLING_ID
"""


def with_liters(df: DataFrame) -> DataFrame:
    """Add ``liters_sold``: liters per unit times units, null when either is null."""
    return df.withColumn("liters_sold", F.col("litter") * F.col("quantity"))


def sales_enriched(history: DataFrame, products: DataFrame) -> DataFrame:
    """The history extract joined to the product dimension, with liters sold per line.

    A null product id becomes -1 first, then the inner join keeps one row per
    matching catalog row (repeated catalog rows double a line) and drops lines
    whose product is not catalogued, empty invoices included.
    """
    filled = history.withColumn("product_id", F.coalesce(F.col("product_id"), F.lit(NO_PRODUCT)))
    joined = filled.join(products.select("product_id", "detail", "package", "litter"), "product_id")
    return with_liters(joined).select(*ENRICHED_COLUMNS)


SALES_ENRICHED_SQL = """
SELECT h.billing_id, h.region, h.branch_id, h.date, h.customer_id, h.employee_id,
       p.product_id, h.quantity, p.detail, p.package, p.litter, p.litter * h.quantity AS liters_sold
FROM sales_history_extract h JOIN product_dimension p ON coalesce(h.product_id, -1) = p.product_id
"""


def daily_sales_fact(enriched: DataFrame) -> DataFrame:
    """The enriched fact dated by calendar day, one row per enriched line."""
    return enriched.select(
        F.col("date").cast("date").alias("date"),
        "billing_id",
        "customer_id",
        "product_id",
        "quantity",
        "detail",
        "package",
        "litter",
        "liters_sold",
    )


DAILY_SALES_FACT_SQL = """
SELECT CAST(date AS DATE) AS date, billing_id, customer_id, product_id, quantity,
       detail, package, litter, liters_sold
FROM sales_enriched
"""


def priced_lines(billing: DataFrame, billing_detail: DataFrame) -> DataFrame:
    """Every header with every line of its invoice number (inner join), lower-case names."""
    return fact_join(_headers(billing), _lines(billing_detail), "billing_id").select(*HISTORY_COLUMNS)


def priced_sales_extract(billing: DataFrame, billing_detail: DataFrame, prices: DataFrame) -> DataFrame:
    """Invoice lines with every price row of their product, whatever its date.

    This is the source's priced extract: a product with three price rows counts
    its lines three times.  Reports that only sum revenue avoid materialising
    the fan-out (see :mod:`quench.plans.revenue`).
    """
    price_rows = prices.select(
        F.col("PRODUCT_ID").alias("product_id"),
        F.col("DATE").alias("date_price"),
        F.col("PRICE").alias("price"),
    )
    return priced_lines(billing, billing_detail).join(price_rows, "product_id").select(
        *HISTORY_COLUMNS, "date_price", "price"
    )


PRICED_SALES_EXTRACT_SQL = """
SELECT b.BILLING_ID AS billing_id, b.REGION AS region, b.BRANCH_ID AS branch_id, b.DATE AS date,
       b.CUSTOMER_ID AS customer_id, b.EMPLOYEE_ID AS employee_id, bd.PRODUCT_ID AS product_id,
       bd.QUANTITY AS quantity, p.DATE AS date_price, p.PRICE AS price
FROM billing b JOIN billing_detail bd ON b.BILLING_ID = bd.BILLING_ID
JOIN prices p ON p.PRODUCT_ID = bd.PRODUCT_ID
"""


def priced_sales_products(priced: DataFrame, products: DataFrame) -> DataFrame:
    """Priced lines joined to the product dimension, with liters sold per line.

    The lines come from another join on the product, so this one spreads them
    by invoice: Spark can then split a hot product in both.
    """
    catalog = products.select("product_id", "detail", "package", "litter")
    joined = spread_join(priced, catalog, "product_id", spread_by="billing_id")
    return with_liters(joined).select(
        *HISTORY_COLUMNS, "date_price", "price", "detail", "package", "litter", "liters_sold"
    )


PRICED_SALES_PRODUCTS_SQL = """
SELECT s.billing_id, s.region, s.branch_id, s.date, s.customer_id, s.employee_id, s.product_id,
       s.quantity, s.date_price, s.price, p.detail, p.package, p.litter,
       p.litter * s.quantity AS liters_sold
FROM priced_sales_extract s JOIN product_dimension p ON s.product_id = p.product_id
"""


def customer_ages(customers_full: DataFrame) -> DataFrame:
    """Customer records with the birth date parsed once, before any join to sales."""
    return customers_full.select(
        "customer_id", "customer_type", parse_day_first(F.col("birth_date")).alias("birth_date")
    )


def sales_customer_age(enriched: DataFrame, customers_full: DataFrame) -> DataFrame:
    """Enriched lines joined to every record of the buying customer, with age at the sale.

    Customers are not deduplicated: an id in both files, or a repeated record,
    gives several rows.  The age is 0 when the birth date or sale time is
    unknown and negative when the birth follows the sale.
    """
    joined = enriched.join(customer_ages(customers_full), "customer_id")
    age = F.coalesce(completed_years(F.col("birth_date"), F.col("date").cast("date")), F.lit(0))
    return joined.select(
        "billing_id",
        "date",
        "customer_id",
        "product_id",
        "quantity",
        "detail",
        "liters_sold",
        "customer_type",
        "birth_date",
        age.cast("int").alias("age"),
    )


CUSTOMER_BIRTH_DATES_SQL = r"""
SELECT customer_id, customer_type,
       coalesce(
         CASE WHEN regexp_full_match(bd, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(bd, '%d/%m/%Y') AS DATE) END,
         CASE WHEN regexp_full_match(bd, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(bd, '%Y-%m-%d') AS DATE) END) AS birth_date,
       raw_birth_date
FROM (SELECT customer_id, customer_type, birth_date AS raw_birth_date,
             regexp_replace(birth_date,
               '^[\p{Z}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\p{Z}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS bd
      FROM customer_dimension_full) c
"""

SALES_CUSTOMER_AGE_SQL = """
SELECT s.billing_id, s.date, s.customer_id, s.product_id, s.quantity, s.detail, s.liters_sold,
       c.customer_type, c.birth_date,
       CAST(coalesce(year(s.date) - year(c.birth_date)
            - CASE WHEN month(s.date) * 100 + day(s.date) < month(c.birth_date) * 100 + day(c.birth_date)
                   THEN 1 ELSE 0 END, 0) AS INTEGER) AS age
FROM sales_enriched s JOIN customer_birth_dates c ON s.customer_id = c.customer_id
"""


def priced_sales_employee(priced: DataFrame, employees: DataFrame) -> DataFrame:
    """Priced lines joined to the staff dimension, with revenue per line."""
    staff = employees.select("employee_id", "full_name", "gender", "age")
    joined = priced.join(staff, "employee_id")
    return joined.select(
        "billing_id",
        "employee_id",
        "full_name",
        "gender",
        "age",
        "quantity",
        "price",
        (F.col("quantity") * F.col("price")).cast("decimal(32,2)").alias("quantity_X_price"),
    )


PRICED_SALES_EMPLOYEE_SQL = """
SELECT s.billing_id, s.employee_id, e.full_name, e.gender, e.age, s.quantity, s.price,
       CAST(s.quantity * s.price AS DECIMAL(32,2)) AS quantity_X_price
FROM priced_sales_extract s JOIN employee_dimension e ON s.employee_id = e.employee_id
"""
