"""Dimensions of the mart: products, customers, staff, geography and the calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quench.functions.dates import CALENDAR_END, CALENDAR_START, STAFF_AGE_DATE
from quench.functions.dates import completed_years, date_literal, parse_year_first
from quench.functions.packaging import container, liters_per_unit
from quench.functions.text import rstrip

INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _cleaned_catalog(products: DataFrame) -> DataFrame:
    trimmed_id = rstrip(F.col("product_id"))
    cleaned = products.select(
        F.when(trimmed_id.rlike(INTEGER_PATTERN), trimmed_id.try_cast("bigint")).alias("product_id"),
        rstrip(F.col("detail")).alias("detail"),
        container(F.col("package")).alias("package"),
        liters_per_unit(F.col("package")).alias("litter"),
        F.col("product_id").alias("raw_id"),
    )
    return cleaned.where(F.col("product_id").isNotNull())


def product_dimension(products: DataFrame) -> DataFrame:
    """Clean the catalog: numeric id, trimmed drink type, container kind, liters per unit.

    One row per catalog row (repeats kept).  The id loses its trailing white
    space and is read as an integer; rows whose id is not an integer are left
    out.  ``detail`` loses trailing white space only.  ``package`` becomes the
    container kind and ``litter`` the liters per unit, both read from the raw
    package text.
    """
    return _cleaned_catalog(products).drop("raw_id")


def product_lookup(products: DataFrame) -> DataFrame:
    """One row per product id, so that a lookup never multiplies a sale: drink type and liters per unit.

    If catalog rows of one id differ, the one whose raw id text comes first by code point counts.
    """
    first = F.min_by(F.struct("detail", "litter"), "raw_id")
    rows = _cleaned_catalog(products).groupBy("product_id").agg(first.alias("_row"))
    return rows.select("product_id", "_row.detail", "_row.litter")


CATALOG_ROWS_SQL = r"""
SELECT t.raw_id, TRY_CAST(t.pid AS BIGINT) AS product_id,
       regexp_replace(t.detail, '[\p{Z}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '') AS detail,
       CASE WHEN t.package IS NULL THEN NULL
            WHEN contains(t.package, 'can') THEN 'Can' ELSE 'Bottle' END AS package,
       CASE WHEN NOT regexp_full_match(coalesce(string_split(t.package, ' ')[1], ''), '[0-9]+(\.[0-9]+)?') THEN NULL
            WHEN string_split(t.package, ' ')[2] = 'Liter' THEN CAST(string_split(t.package, ' ')[1] AS DOUBLE)
            WHEN string_split(t.package, ' ')[2] = 'cm3' THEN CAST(string_split(t.package, ' ')[1] AS DOUBLE) / 1000.0
       END AS litter
FROM (SELECT product_id AS raw_id, detail, package,
             regexp_replace(product_id, '[\p{Z}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '') AS pid
      FROM products) t
WHERE regexp_full_match(t.pid, '[+-]?[0-9]+') AND TRY_CAST(t.pid AS BIGINT) IS NOT NULL
"""

PRODUCT_DIMENSION_SQL = "SELECT product_id, detail, package, litter FROM catalog_rows"


def customer_dimension_full(retail: DataFrame, wholesale: DataFrame) -> DataFrame:
    """Union both customer files by column name, tagged 'Retail' or 'Wholesale'.

    One row per record of either file; repeats and ids present in both files are
    kept.  Columns are the union of both files' columns in lower case, a column
    missing from one file being null for its rows; values are carried unchanged.
    """
    tagged_retail = retail.withColumn("customer_type", F.lit("Retail"))
    tagged_wholesale = wholesale.withColumn("customer_type", F.lit("Wholesale"))
    union = tagged_retail.unionByName(tagged_wholesale, allowMissingColumns=True)
    names = [c for c in union.columns if c != "customer_type"] + ["customer_type"]
    return union.select(*[F.col(c).alias(c.lower()) for c in names])


CUSTOMER_DIMENSION_FULL_SQL = """
SELECT CUSTOMER_ID AS customer_id, FULL_NAME AS full_name, BIRTH_DATE AS birth_date,
       EMAIL AS email, PHONE AS phone, CAST(NULL AS VARCHAR) AS tax_id,
       CAST(NULL AS DECIMAL(12,2)) AS credit_limit, 'Retail' AS customer_type
FROM customers_retail
UNION ALL
SELECT CUSTOMER_ID, FULL_NAME, BIRTH_DATE, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR),
       TAX_ID, CREDIT_LIMIT, 'Wholesale'
FROM customers_wholesale
"""


def customer_dimension(customers_full: DataFrame) -> DataFrame:
    """Slim customer dimension: id, name and type of every record of both files."""
    return customers_full.select("customer_id", "full_name", "customer_type")


CUSTOMER_DIMENSION_SQL = "SELECT customer_id, full_name, customer_type FROM customer_dimension_full"


def employee_dimension(employees: DataFrame, as_of: dt.date = STAFF_AGE_DATE) -> DataFrame:
    """Staff dimension: lower-case names, parsed birth date and age on ``as_of``.

    ``birth_date`` is the written date when it is a real day in the form
    yyyy-M-d, else null.  The age is the completed years on ``as_of``; with the
    default of 31 December 2009 it is 2009 minus the birth year.  Unknown ages
    stay null.
    """
    lowered = employees.select(*[F.col(c).alias(c.lower()) for c in employees.columns])
    birth = parse_year_first(F.col("birth_date"))
    return lowered.withColumn("birth_date", birth).withColumn(
        "age", completed_years(F.col("birth_date"), date_literal(as_of))
    )


EMPLOYEE_DIMENSION_SQL = """
SELECT employee_id, full_name, category, employment_date, birth_date, education_level, gender,
       CAST(2009 - year(birth_date) AS INTEGER) AS age
FROM (SELECT EMPLOYEE_ID AS employee_id, FULL_NAME AS full_name, CATEGORY AS category,
             EMPLOYMENT_DATE AS employment_date,
             CASE WHEN regexp_full_match(BIRTH_DATE, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                  THEN TRY_CAST(try_strptime(BIRTH_DATE, '%Y-%m-%d') AS DATE) END AS birth_date,
             EDUCATION_LEVEL AS education_level, GENDER AS gender
      FROM employees) e
"""


def region_dimension(regions: DataFrame) -> DataFrame:
    """Geography dimension: region, state, city and city code as text, unchanged."""
    return regions.select("region", "state", "city", "id")


REGION_DIMENSION_SQL = "SELECT region, state, city, id FROM regions"


def calendar_dimension(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, with calendar parts.

    ``week`` is the Monday of the week, ``month`` its first day, ``week_num`` the
    weekday with Monday 0 and Sunday 6, ``day_month`` a label such as '01-Jan'.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(date_literal(start), date_literal(end))).alias("date")
    )
    return days.select(
        "date",
        F.trunc("date", "week").alias("week"),
        F.trunc("date", "month").alias("month"),
        F.year("date").alias("year"),
        F.date_format("date", "EEEE").alias("day_name"),
        F.weekday("date").alias("week_num"),
        F.month("date").alias("month_num"),
        F.date_format("date", "dd-MMM").alias("day_month"),
    )


CALENDAR_DIMENSION_SQL = """
SELECT CAST(d AS DATE) AS date, CAST(date_trunc('week', d) AS DATE) AS week,
       CAST(date_trunc('month', d) AS DATE) AS month, CAST(year(d) AS INTEGER) AS year,
       strftime(d, '%A') AS day_name, CAST(isodow(d) - 1 AS INTEGER) AS week_num,
       CAST(month(d) AS INTEGER) AS month_num, strftime(d, '%d-%b') AS day_month
FROM range(DATE '2000-01-01', DATE '2010-01-01', INTERVAL 1 DAY) r(d)
"""
