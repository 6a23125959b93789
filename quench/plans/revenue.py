"""Revenue reports: every-price revenue as the source computes it, and as-of revenue.

The source joins each line to every price row of its product, whatever the
price date, so revenue counts a line once per price row.  Summing that fan-out
equals summing ``quantity x (sum of the product's prices)``, so the reports here
meet one row per product instead of materialising the fan-out; the corrected
reports price each line once at the price in effect on the sale date.

Reports sum the units of each product first (see :func:`units_sold`) and look up
prices for those sums.  The best-selling product then meets the price list with
one row per group of the report, not with every line it is on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quench.functions.aggregates import MONEY, sum_money_or_null, total_money, total_units
from quench.functions.dates import STAFF_AGE_DATE, completed_years, date_literal, parse_year_first
from quench.functions.dates import year_month
from quench.operators.asof import price_ranges, with_price_in_effect
from quench.operators.grouping import grouped_totals
from quench.operators.joins import fact_join, spread_join

ENERGY_DRINK = "Energy drink"


def price_totals(prices: DataFrame) -> DataFrame:
    """One row per product: the sum of all its price rows (repeats included)."""
    return prices.groupBy(F.col("PRODUCT_ID").alias("product_id")).agg(
        F.sum("PRICE").alias("price_sum")
    )


def catalog_rows(products: DataFrame, detail: str | None = None) -> DataFrame:
    """One row per product id: how many catalog rows it has (of one drink type if given)."""
    rows = products if detail is None else products.where(F.col("detail") == F.lit(detail))
    return rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("catalog_rows"))


def _lines(billing_detail: DataFrame) -> DataFrame:
    return billing_detail.select(
        F.col("BILLING_ID").alias("billing_id"),
        F.col("PRODUCT_ID").alias("product_id"),
        F.col("QUANTITY").alias("quantity"),
    )


def _headers(billing: DataFrame) -> DataFrame:
    return billing.select(
        F.col("BILLING_ID").alias("billing_id"),
        F.col("REGION").alias("region"),
        F.col("BRANCH_ID").alias("branch_id"),
        F.col("DATE").alias("date"),
        F.col("EMPLOYEE_ID").alias("employee_id"),
    )


def units_sold(
    billing: DataFrame, billing_detail: DataFrame, keys: list[str | Column], lines: DataFrame | None = None
) -> DataFrame:
    """Units and number of lines per ``keys`` (columns of the invoice) and product.

    ``lines`` replaces the lines of ``billing_detail``, where a report needs only some.
    """
    return units_of(fact_join(_lines(billing_detail) if lines is None else lines, _headers(billing), "billing_id"), keys)


def units_of(sales: DataFrame, keys: list[str | Column]) -> DataFrame:
    """:func:`units_sold` of lines that already carry their invoice's columns."""
    return sales.groupBy(*keys, "product_id").agg(
        F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("lines")
    )


def priced_units(
    billing: DataFrame, billing_detail: DataFrame, prices: DataFrame, keys: list[str], lines: DataFrame | None = None
) -> DataFrame:
    """Units per ``keys``, sale day and product with the price in effect on that day; others are left out."""
    sold = units_sold(billing, billing_detail, [*keys, F.col("date").cast("date").alias("date")], lines)
    return with_price_in_effect(sold, price_ranges(prices))


def _of_drink(billing_detail: DataFrame, products: DataFrame, drink: str) -> DataFrame:
    """Lines of one drink type; the catalog is used as it is, so that adaptive execution can split a hot product."""
    wanted = products.where(F.col("detail") == F.lit(drink)).select("product_id")
    return _lines(billing_detail).join(wanted, "product_id", "left_semi")


def energy_drink_monthly_revenue(
    billing: DataFrame, billing_detail: DataFrame, prices: DataFrame, products: DataFrame,
    drink: str = ENERGY_DRINK,
) -> DataFrame:
    """Monthly revenue of one drink type with every price row counted, as the source does.

    The fan-out of a line adds up to quantity x (sum of the product's prices) x
    (the product's catalog rows of that drink type).
    """
    lines = _of_drink(billing_detail, products, drink)
    month = year_month(F.col("date")).alias("year_month")
    return monthly_drink_revenue(units_sold(billing, billing_detail, [month], lines), prices, products, drink)


def monthly_drink_revenue(
    sold: DataFrame, prices: DataFrame, products: DataFrame, drink: str = ENERGY_DRINK
) -> DataFrame:
    """:func:`energy_drink_monthly_revenue` from units per ``year_month`` and product; other drinks' drop out."""
    factor = catalog_rows(products, drink).join(price_totals(prices), "product_id")
    revenue = F.col("quantity") * F.col("price_sum") * F.col("catalog_rows")
    priced = sold.join(factor, "product_id")
    return grouped_totals(priced, ["year_month"], extra=[total_money(revenue).alias("quantity_X_price")])


ENERGY_DRINK_MONTHLY_REVENUE_SQL = """
SELECT strftime(date, '%Y-%m') AS year_month,
       CAST(coalesce(sum(quantity * price), 0) AS DECIMAL(38,2)) AS quantity_X_price
FROM priced_sales_products WHERE detail = 'Energy drink' AND date IS NOT NULL
GROUP BY strftime(date, '%Y-%m')
"""


def employee_gender_age_revenue(
    billing: DataFrame, billing_detail: DataFrame, prices: DataFrame, employees: DataFrame
) -> DataFrame:
    """Revenue per employee gender and age, every price row counted and no catalog join."""
    return staff_revenue(units_sold(billing, billing_detail, ["employee_id"]), prices, employees)


def staff_revenue(sold: DataFrame, prices: DataFrame, employees: DataFrame) -> DataFrame:
    """:func:`employee_gender_age_revenue` from units per ``employee_id`` and product."""
    staff = employees.select("employee_id", "gender", "age")
    joined = sold.join(price_totals(prices), "product_id").join(staff, "employee_id")
    revenue = F.col("quantity") * F.col("price_sum")
    return grouped_totals(joined, ["gender", "age"], extra=[total_money(revenue).alias("quantity_X_price")])


EMPLOYEE_GENDER_AGE_REVENUE_SQL = """
SELECT gender, age, CAST(coalesce(sum(quantity_X_price), 0) AS DECIMAL(38,2)) AS quantity_X_price
FROM priced_sales_employee WHERE gender IS NOT NULL AND age IS NOT NULL GROUP BY gender, age
"""


def price_validity_ranges(prices: DataFrame) -> DataFrame:
    """Each price with the date it starts, the date the next one starts, and its change; null after a price of 0."""
    ranges = price_ranges(prices)
    change = F.lit(100.0) * (F.try_divide(F.col("price"), F.col("previous_price")) - F.lit(1))
    return ranges.select(
        "product_id", "valid_from", "valid_to", "price", change.cast("double").alias("change_pct")
    )


PRICE_VALIDITY_RANGES_SQL = """
SELECT product_id, valid_from, lead(valid_from) OVER w AS valid_to, price,
       CAST(100.0 * (CAST(price AS DOUBLE) / nullif(CAST(lag(price) OVER w AS DOUBLE), 0) - 1) AS DOUBLE) AS change_pct
FROM (SELECT DISTINCT PRODUCT_ID AS product_id, DATE AS valid_from, PRICE AS price FROM prices) p
WINDOW w AS (PARTITION BY product_id ORDER BY valid_from)
"""


def price_change_units_impact(
    billing: DataFrame, billing_detail: DataFrame, prices: DataFrame, days: int = 30
) -> DataFrame:
    """Units of a product sold in the ``days`` days before and after each change of its price.

    A change is a dated price that differs from the product's previous one.
    ``units_before`` counts sales dated in the ``days`` days before the change
    date and ``units_after`` those from the change date on, over ``days`` days.
    Each change is expanded into its own ``2 * days`` calendar days and joined
    to the daily units of its product on (product, day), so a product's sales
    days never meet all of its changes.
    """
    dated = prices.where(F.col("PRODUCT_ID").isNotNull() & F.col("DATE").isNotNull())
    changes = price_ranges(dated).where(
        F.col("previous_price").isNotNull() & (F.col("price") != F.col("previous_price"))
    ).select("product_id", F.col("valid_from").alias("change_date"), "previous_price", "price")
    window_days = changes.select(
        "*", F.explode(F.sequence(F.lit(-days), F.lit(days - 1))).alias("_offset")
    ).select(
        "*", F.date_add(F.col("change_date"), F.col("_offset")).alias("day")
    )
    sold = fact_join(_lines(billing_detail), _headers(billing), "billing_id")
    daily = sold.where(F.col("product_id").isNotNull() & F.col("date").isNotNull()).groupBy(
        "product_id", F.col("date").cast("date").alias("day")
    ).agg(F.sum("quantity").alias("_units"))
    joined = window_days.join(daily, ["product_id", "day"], "left")
    before = F.col("_offset") < 0
    return joined.groupBy("product_id", "change_date", "previous_price", "price").agg(
        total_units(F.when(before, F.col("_units"))).alias("units_before"),
        total_units(F.when(~before, F.col("_units"))).alias("units_after"),
    )


PRICE_CHANGE_UNITS_IMPACT_SQL = """
WITH ordered AS (
  SELECT product_id, valid_from, price, lag(price) OVER (PARTITION BY product_id ORDER BY valid_from) AS previous_price
  FROM (SELECT DISTINCT PRODUCT_ID AS product_id, DATE AS valid_from, PRICE AS price FROM prices
        WHERE PRODUCT_ID IS NOT NULL AND DATE IS NOT NULL) p),
changes AS (SELECT product_id, valid_from AS change_date, previous_price, price FROM ordered
            WHERE previous_price IS NOT NULL AND price <> previous_price),
daily AS (SELECT bd.PRODUCT_ID AS product_id, CAST(b.DATE AS DATE) AS day, sum(bd.QUANTITY) AS units
          FROM billing b JOIN billing_detail bd ON b.BILLING_ID = bd.BILLING_ID
          WHERE b.DATE IS NOT NULL AND bd.PRODUCT_ID IS NOT NULL GROUP BY 1, 2)
SELECT c.product_id, c.change_date, c.previous_price, c.price,
       CAST(coalesce(sum(CASE WHEN d.day < c.change_date THEN d.units END), 0) AS BIGINT) AS units_before,
       CAST(coalesce(sum(CASE WHEN d.day >= c.change_date THEN d.units END), 0) AS BIGINT) AS units_after
FROM changes c LEFT JOIN daily d ON d.product_id = c.product_id
  AND d.day >= CAST(c.change_date - INTERVAL 30 DAY AS DATE) AND d.day < CAST(c.change_date + INTERVAL 30 DAY AS DATE)
GROUP BY c.product_id, c.change_date, c.previous_price, c.price
"""


PRICE_IN_EFFECT_SQL = """
SELECT product_id, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to, price
FROM (SELECT DISTINCT PRODUCT_ID AS product_id, DATE AS valid_from, PRICE AS price FROM prices) p
"""

ASOF_LINES_SQL = """
SELECT b.BILLING_ID AS billing_id, b.REGION AS region, b.DATE AS date, b.EMPLOYEE_ID AS employee_id,
       bd.PRODUCT_ID AS product_id, bd.QUANTITY AS quantity, r.price
FROM billing b JOIN billing_detail bd ON b.BILLING_ID = bd.BILLING_ID
JOIN price_in_effect r ON r.product_id = bd.PRODUCT_ID AND CAST(b.DATE AS DATE) >= r.valid_from
 AND (r.valid_to IS NULL OR CAST(b.DATE AS DATE) < r.valid_to)
"""


def asof_price_monthly_revenue(
    billing: DataFrame, billing_detail: DataFrame, prices: DataFrame, products: DataFrame,
    drink: str = ENERGY_DRINK,
) -> DataFrame:
    """Monthly revenue of one drink type, each line priced at the price in effect."""
    lines = _of_drink(billing_detail, products, drink)
    priced = priced_units(billing, billing_detail, prices, [], lines)
    priced = priced.join(catalog_rows(products, drink), "product_id")
    monthly = priced.withColumn("year_month", year_month(F.col("date")))
    revenue = F.col("quantity") * F.col("price") * F.col("catalog_rows")
    return grouped_totals(monthly, ["year_month"], extra=[total_money(revenue).alias("quantity_X_price")])


ASOF_PRICE_MONTHLY_REVENUE_SQL = """
SELECT strftime(a.date, '%Y-%m') AS year_month,
       CAST(coalesce(sum(a.quantity * a.price), 0) AS DECIMAL(38,2)) AS quantity_X_price
FROM asof_lines a JOIN product_dimension p ON p.product_id = a.product_id
WHERE p.detail = 'Energy drink' GROUP BY strftime(a.date, '%Y-%m')
"""


def revenue_by_region_month(billing: DataFrame, billing_detail: DataFrame, prices: DataFrame) -> DataFrame:
    """Revenue and priced line count per invoice region and sale month, at as-of prices."""
    priced = priced_units(billing, billing_detail, prices, ["region"])
    monthly = priced.withColumn("year_month", year_month(F.col("date")))
    revenue = F.col("quantity") * F.col("price")
    return grouped_totals(
        monthly,
        ["region", "year_month"],
        extra=[total_money(revenue).alias("revenue"), F.sum("lines").alias("lines")],
    )


REVENUE_BY_REGION_MONTH_SQL = """
SELECT region, strftime(date, '%Y-%m') AS year_month,
       CAST(coalesce(sum(quantity * price), 0) AS DECIMAL(38,2)) AS revenue, CAST(count(*) AS BIGINT) AS lines
FROM asof_lines WHERE region IS NOT NULL GROUP BY region, strftime(date, '%Y-%m')
"""


def price_fanout_reconciliation(billing: DataFrame, billing_detail: DataFrame, prices: DataFrame) -> DataFrame:
    """Per sale month, every-price revenue against as-of revenue and their ratio."""
    sold = units_sold(billing, billing_detail, [F.col("date").cast("date").alias("date")])
    sold = sold.where(F.col("date").isNotNull()).join(price_totals(prices), "product_id")
    priced = with_price_in_effect(sold, price_ranges(prices), how="left")
    monthly = priced.withColumn("year_month", year_month(F.col("date")))
    totals = grouped_totals(
        monthly,
        ["year_month"],
        extra=[
            total_money(F.col("quantity") * F.col("price_sum")).alias("fanout_revenue"),
            total_money(F.col("quantity") * F.col("price")).alias("asof_revenue"),
        ],
    )
    ratio = F.when(
        F.col("asof_revenue") != 0,
        F.col("fanout_revenue").cast("double") / F.col("asof_revenue").cast("double"),
    )
    return totals.withColumn("ratio", ratio)


PRICE_FANOUT_RECONCILIATION_SQL = """
SELECT f.year_month, f.fanout_revenue, coalesce(a.asof_revenue, 0) AS asof_revenue,
       CASE WHEN coalesce(a.asof_revenue, 0) <> 0
            THEN CAST(f.fanout_revenue AS DOUBLE) / CAST(a.asof_revenue AS DOUBLE) END AS ratio
FROM (SELECT strftime(date, '%Y-%m') AS year_month,
             CAST(coalesce(sum(quantity * price), 0) AS DECIMAL(38,2)) AS fanout_revenue
      FROM priced_sales_extract WHERE date IS NOT NULL GROUP BY 1) f
LEFT JOIN (SELECT strftime(date, '%Y-%m') AS year_month,
                  CAST(coalesce(sum(quantity * price), 0) AS DECIMAL(38,2)) AS asof_revenue
           FROM asof_lines WHERE date IS NOT NULL GROUP BY 1) a ON a.year_month = f.year_month
"""


def invoice_summaries(
    billing: DataFrame, billing_detail: DataFrame, prices: DataFrame, products: DataFrame
) -> DataFrame:
    """Per invoice with lines: line count, units, liters, as-of revenue and the region.

    A repeated header counts once (its copies are identical); liters use one
    catalog row per product id; revenue is null when no line has a price.
    """
    headers = billing.groupBy(F.col("BILLING_ID").alias("billing_id")).agg(
        F.max("DATE").alias("date"), F.max("REGION").alias("region")
    )
    litres = products.groupBy("product_id").agg(F.max("litter").alias("litter"))
    lines = fact_join(_lines(billing_detail), headers, "billing_id")
    with_litter = spread_join(lines, litres, "product_id", spread_by="billing_id", how="left")
    priced = with_price_in_effect(with_litter, price_ranges(prices), how="left", spread_by="billing_id")
    return priced.groupBy("billing_id").agg(
        F.max("date").alias("date"),
        F.count(F.lit(1)).alias("lines"),
        total_units(F.col("quantity")).alias("quantity"),
        F.coalesce(F.sum((F.col("litter") * F.col("quantity")).cast("decimal(38,6)")), F.lit(0))
        .cast("double")
        .alias("liters"),
        sum_money_or_null(F.col("quantity") * F.col("price")).alias("revenue"),
        F.max("region").alias("region"),
    )


def invoice_totals(
    billing: DataFrame, billing_detail: DataFrame, prices: DataFrame, products: DataFrame
) -> DataFrame:
    """Per invoice with lines: line count, units, liters and revenue at the price in effect."""
    summaries = invoice_summaries(billing, billing_detail, prices, products)
    return summaries.select("billing_id", "date", "lines", "quantity", "liters", "revenue")


INVOICE_TOTALS_SQL = """
SELECT h.billing_id, h.date, CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(bd.QUANTITY), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(l.litter * bd.QUANTITY), 0) AS DOUBLE) AS liters,
       CAST(sum(bd.QUANTITY * r.price) AS DECIMAL(38,2)) AS revenue
FROM (SELECT BILLING_ID AS billing_id, max(DATE) AS date FROM billing GROUP BY BILLING_ID) h
JOIN billing_detail bd ON bd.BILLING_ID = h.billing_id
LEFT JOIN (SELECT product_id, max(litter) AS litter FROM product_dimension GROUP BY product_id) l
  ON l.product_id = bd.PRODUCT_ID
LEFT JOIN price_in_effect r ON r.product_id = bd.PRODUCT_ID AND CAST(h.date AS DATE) >= r.valid_from
 AND (r.valid_to IS NULL OR CAST(h.date AS DATE) < r.valid_to)
GROUP BY h.billing_id, h.date
"""


def invoice_value_quantiles_approx(summaries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of invoice revenue per region.

    ``percentile_approx`` keeps a mergeable quantile summary per region, so the
    rank error is at most count / ``accuracy`` and no region's invoices are
    gathered in one place.
    """
    priced = summaries.where(F.col("revenue").isNotNull() & F.col("region").isNotNull())
    quantiles = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    summary = priced.groupBy("region").agg(
        F.count(F.lit(1)).alias("invoices"), quantiles.alias("q")
    )
    return summary.select(
        "region",
        "invoices",
        F.col("q")[0].cast(MONEY).alias("p50"),
        F.col("q")[1].cast(MONEY).alias("p90"),
        F.col("q")[2].cast(MONEY).alias("p99"),
    )


def employee_monthly_revenue(
    billing: DataFrame, billing_detail: DataFrame, prices: DataFrame, employees: DataFrame
) -> DataFrame:
    """Revenue and units per employee per sale month at as-of prices, with raw gender."""
    priced = priced_units(billing, billing_detail, prices, ["employee_id"])
    staff = employees.select(F.col("EMPLOYEE_ID").alias("employee_id"), F.col("GENDER").alias("gender"))
    joined = priced.join(staff, "employee_id").withColumn("year_month", year_month(F.col("date")))
    totals = joined.where(F.col("year_month").isNotNull()).groupBy("employee_id", "year_month").agg(
        F.max("gender").alias("gender"),
        total_units(F.col("quantity")).alias("quantity"),
        total_money(F.col("quantity") * F.col("price")).alias("revenue"),
    )
    return totals


EMPLOYEE_MONTHLY_REVENUE_SQL = """
SELECT a.employee_id, strftime(a.date, '%Y-%m') AS year_month, max(e.GENDER) AS gender,
       CAST(coalesce(sum(a.quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(a.quantity * a.price), 0) AS DECIMAL(38,2)) AS revenue
FROM asof_lines a JOIN employees e ON e.EMPLOYEE_ID = a.employee_id
WHERE a.date IS NOT NULL GROUP BY a.employee_id, strftime(a.date, '%Y-%m')
"""


def employee_category_revenue(
    billing: DataFrame, billing_detail: DataFrame, prices: DataFrame, employees: DataFrame
) -> DataFrame:
    """Revenue and units per staff category and education level at the price in effect.

    Lines are first summed per selling employee, so only one row per employee
    meets the staff list; an employee listed more than once takes the greatest
    (category, education level) pair.  Staff without a category or an
    education level, and lines sold by unlisted staff, are left out.
    """
    per_employee = priced_units(billing, billing_detail, prices, ["employee_id"]).groupBy("employee_id").agg(
        F.sum("quantity").alias("_quantity"),
        F.sum(F.col("quantity") * F.col("price")).alias("_revenue"),
    )
    listed = employees.where(
        F.col("EMPLOYEE_ID").isNotNull() & F.col("CATEGORY").isNotNull() & F.col("EDUCATION_LEVEL").isNotNull()
    )
    staff = listed.groupBy(F.col("EMPLOYEE_ID").alias("employee_id")).agg(
        F.max(F.struct(F.col("CATEGORY").alias("category"), F.col("EDUCATION_LEVEL").alias("education_level"))).alias(
            "_role"
        )
    )
    joined = per_employee.join(staff, "employee_id")
    return joined.groupBy(
        F.col("_role.category").alias("category"), F.col("_role.education_level").alias("education_level")
    ).agg(
        F.count(F.lit(1)).alias("employees"),
        total_units(F.col("_quantity")).alias("quantity"),
        total_money(F.col("_revenue")).alias("revenue"),
    )


EMPLOYEE_CATEGORY_REVENUE_SQL = """
SELECT s.category, s.education_level, CAST(count(DISTINCT a.employee_id) AS BIGINT) AS employees,
       CAST(coalesce(sum(a.quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(a.quantity * a.price), 0) AS DECIMAL(38,2)) AS revenue
FROM asof_lines a
JOIN (SELECT EMPLOYEE_ID AS employee_id, max({'category': CATEGORY, 'education_level': EDUCATION_LEVEL}).category AS category,
             max({'category': CATEGORY, 'education_level': EDUCATION_LEVEL}).education_level AS education_level
      FROM employees WHERE EMPLOYEE_ID IS NOT NULL AND CATEGORY IS NOT NULL AND EDUCATION_LEVEL IS NOT NULL
      GROUP BY EMPLOYEE_ID) s ON s.employee_id = a.employee_id
GROUP BY s.category, s.education_level
"""


def employee_revenue(
    billing: DataFrame, billing_detail: DataFrame, prices: DataFrame, employees: DataFrame
) -> DataFrame:
    """Revenue per employee over the every-price lines, for employees with such lines.

    ``employees`` is the staff dimension; the result carries its gender, age and
    employment date beside the revenue.
    """
    sold = units_sold(billing, billing_detail, ["employee_id"]).join(price_totals(prices), "product_id")
    per_employee = sold.groupBy("employee_id").agg(
        total_money(F.col("quantity") * F.col("price_sum")).alias("revenue")
    )
    staff = employees.select("employee_id", "gender", "age", "employment_date")
    return per_employee.join(staff, "employee_id")


EMPLOYEE_REVENUE_SQL = """
SELECT e.employee_id, e.gender, e.age, e.employment_date,
       CAST(coalesce(sum(s.quantity_X_price), 0) AS DECIMAL(38,2)) AS revenue
FROM priced_sales_employee s JOIN employee_dimension e ON e.employee_id = s.employee_id
GROUP BY e.employee_id, e.gender, e.age, e.employment_date
"""


def employee_revenue_by_gender(per_employee: DataFrame) -> DataFrame:
    """Employees, mean revenue and the age-revenue correlation per gender (exact text)."""
    revenue = F.col("revenue").cast("double")
    age = F.col("age").cast("double")
    aged_revenue = F.when(F.col("age").isNotNull(), revenue)
    summary = per_employee.where(F.col("gender").isNotNull()).groupBy("gender").agg(
        F.count(F.lit(1)).alias("employees"),
        F.avg(revenue).alias("avg_revenue"),
        F.count(F.col("age")).alias("_aged"),
        F.var_pop(age).alias("_var_age"),
        F.var_pop(aged_revenue).alias("_var_revenue"),
        F.corr(age, aged_revenue).alias("_corr"),
    )
    corr = F.when(
        (F.col("_aged") >= 2) & (F.col("_var_age") > 0) & (F.col("_var_revenue") > 0), F.col("_corr")
    )
    return summary.select("gender", "employees", "avg_revenue", corr.cast("double").alias("age_revenue_corr"))


EMPLOYEE_REVENUE_BY_GENDER_SQL = """
SELECT gender, CAST(count(*) AS BIGINT) AS employees, avg(CAST(revenue AS DOUBLE)) AS avg_revenue,
       CASE WHEN count(age) >= 2 AND var_pop(CAST(age AS DOUBLE)) > 0
                 AND var_pop(CASE WHEN age IS NOT NULL THEN CAST(revenue AS DOUBLE) END) > 0
            THEN corr(CAST(age AS DOUBLE), CASE WHEN age IS NOT NULL THEN CAST(revenue AS DOUBLE) END) END
         AS age_revenue_corr
FROM employee_revenue WHERE gender IS NOT NULL GROUP BY gender
"""


def employee_tenure_revenue(per_employee: DataFrame, as_of: dt.date = STAFF_AGE_DATE) -> DataFrame:
    """Employees, revenue and mean revenue by completed years of service on ``as_of``."""
    hired = parse_year_first(F.col("employment_date"))
    service = completed_years(hired, date_literal(as_of))
    with_service = per_employee.withColumn("service_years", service)
    summary = with_service.where(F.col("service_years").isNotNull()).groupBy("service_years").agg(
        F.count(F.lit(1)).alias("employees"), total_money(F.col("revenue")).alias("revenue")
    )
    return summary.withColumn(
        "avg_revenue", F.col("revenue").cast("double") / F.col("employees").cast("double")
    )


EMPLOYEE_TENURE_REVENUE_SQL = """
SELECT service_years, CAST(count(*) AS BIGINT) AS employees,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(sum(revenue), 0) AS DOUBLE) / count(*) AS avg_revenue
FROM (SELECT revenue, CAST(2009 - year(CASE WHEN regexp_full_match(employment_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                       THEN CAST(try_strptime(employment_date, '%Y-%m-%d') AS DATE) END) AS INTEGER) AS service_years
      FROM employee_revenue) t
WHERE service_years IS NOT NULL GROUP BY service_years
"""


def september_peak_check(monthly: DataFrame) -> DataFrame:
    """Per year: the peak month, and September's revenue, rank and share of the year.

    Works on the monthly revenue rows (at most twelve per year), so the windows
    per year are tiny.
    """
    rows = monthly.select(
        F.substring("year_month", 1, 4).cast("int").alias("year"),
        "year_month",
        F.col("quantity_X_price").alias("revenue"),
    ).where(F.col("year").isNotNull())
    by_year = Window.partitionBy("year")
    ranked = rows.select(
        "year",
        "year_month",
        "revenue",
        F.rank().over(by_year.orderBy(F.col("revenue").desc())).alias("rank"),
        F.row_number().over(by_year.orderBy(F.col("revenue").desc(), F.col("year_month"))).alias("order"),
    )
    is_september = F.substring("year_month", 6, 2) == F.lit("09")
    summary = ranked.groupBy("year").agg(
        F.max(F.when(F.col("order") == 1, F.col("year_month"))).alias("peak_month"),
        F.coalesce(F.max(F.when(is_september, F.col("revenue"))), F.lit(0)).cast(MONEY).alias(
            "september_revenue"
        ),
        F.max(F.when(is_september, F.col("rank"))).cast("int").alias("september_rank"),
        F.sum("revenue").alias("_total"),
    )
    share = F.when(
        F.col("_total") != 0, F.col("september_revenue").cast("double") / F.col("_total").cast("double")
    )
    return summary.select(
        "year",
        "peak_month",
        "september_revenue",
        "september_rank",
        share.alias("september_share"),
        F.coalesce(F.col("september_rank") == 1, F.lit(False)).alias("is_peak"),
    )


SEPTEMBER_PEAK_CHECK_SQL = """
SELECT year, max(CASE WHEN rn = 1 THEN year_month END) AS peak_month,
       CAST(coalesce(max(CASE WHEN substr(year_month, 6, 2) = '09' THEN revenue END), 0) AS DECIMAL(38,2)) AS september_revenue,
       CAST(max(CASE WHEN substr(year_month, 6, 2) = '09' THEN rk END) AS INTEGER) AS september_rank,
       CASE WHEN sum(revenue) <> 0
            THEN CAST(coalesce(max(CASE WHEN substr(year_month, 6, 2) = '09' THEN revenue END), 0) AS DOUBLE)
                 / CAST(sum(revenue) AS DOUBLE) END AS september_share,
       coalesce(max(CASE WHEN substr(year_month, 6, 2) = '09' THEN rk END) = 1, false) AS is_peak
FROM (SELECT CAST(substr(year_month, 1, 4) AS INTEGER) AS year, year_month, quantity_X_price AS revenue,
             rank() OVER (PARTITION BY substr(year_month, 1, 4) ORDER BY quantity_X_price DESC) AS rk,
             row_number() OVER (PARTITION BY substr(year_month, 1, 4) ORDER BY quantity_X_price DESC, year_month) AS rn
      FROM energy_drink_monthly_revenue) t
GROUP BY year
"""


def branch_monthly_revenue(billing: DataFrame, billing_detail: DataFrame, prices: DataFrame) -> DataFrame:
    """Revenue, units and priced lines per branch and sale month, at the price in effect."""
    priced = priced_units(billing, billing_detail, prices, ["branch_id"])
    monthly = priced.withColumn("year_month", year_month(F.col("date")))
    return grouped_totals(
        monthly,
        ["branch_id", "year_month"],
        units=["quantity"],
        extra=[
            total_money(F.col("quantity") * F.col("price")).alias("revenue"),
            F.sum("lines").alias("lines"),
        ],
    )


BRANCH_MONTHLY_REVENUE_SQL = """
SELECT b.BRANCH_ID AS branch_id, strftime(a.date, '%Y-%m') AS year_month,
       CAST(coalesce(sum(a.quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(a.quantity * a.price), 0) AS DECIMAL(38,2)) AS revenue, CAST(count(*) AS BIGINT) AS lines
FROM asof_lines a JOIN (SELECT DISTINCT BILLING_ID, BRANCH_ID FROM billing) b ON b.BILLING_ID = a.billing_id
WHERE a.date IS NOT NULL GROUP BY b.BRANCH_ID, strftime(a.date, '%Y-%m')
"""


def branch_staff_productivity(billing: DataFrame, billing_detail: DataFrame, prices: DataFrame) -> DataFrame:
    """Per branch and sale month: revenue at the price in effect, selling staff and revenue per seller.

    ``employees`` counts the distinct known employees on the branch's priced
    lines that month; ``revenue`` counts every priced line, with or without a
    known seller.  Lines are summed per branch, month and employee first, so
    the distinct count is two partial aggregations rather than a set per group.
    """
    priced = priced_units(billing, billing_detail, prices, ["branch_id", "employee_id"]).withColumn("year_month", year_month(F.col("date")))
    keyed = priced.where(F.col("branch_id").isNotNull() & F.col("year_month").isNotNull())
    per_seller = keyed.groupBy("branch_id", "year_month", "employee_id").agg(
        F.sum(F.col("quantity") * F.col("price")).alias("_revenue")
    )
    totals = per_seller.groupBy("branch_id", "year_month").agg(
        F.count("employee_id").alias("employees"),
        total_money(F.col("_revenue")).alias("revenue"),
    )
    per_employee = F.when(
        F.col("employees") > 0, F.col("revenue").cast("double") / F.col("employees").cast("double")
    )
    return totals.withColumn("revenue_per_employee", per_employee)


BRANCH_STAFF_PRODUCTIVITY_SQL = """
SELECT branch_id, year_month, employees, revenue,
       CASE WHEN employees > 0 THEN CAST(revenue AS DOUBLE) / employees END AS revenue_per_employee
FROM (SELECT a.branch_id, strftime(a.date, '%Y-%m') AS year_month,
             CAST(count(DISTINCT a.employee_id) AS BIGINT) AS employees,
             CAST(coalesce(sum(a.quantity * a.price), 0) AS DECIMAL(38,2)) AS revenue
      FROM (SELECT l.*, b.BRANCH_ID AS branch_id FROM asof_lines l
            JOIN (SELECT DISTINCT BILLING_ID, BRANCH_ID FROM billing) b ON b.BILLING_ID = l.billing_id) a
      WHERE a.branch_id IS NOT NULL AND a.date IS NOT NULL
      GROUP BY a.branch_id, strftime(a.date, '%Y-%m')) t
"""


def price_per_liter_by_region_month(
    billing: DataFrame, billing_detail: DataFrame, prices: DataFrame, products: DataFrame
) -> DataFrame:
    """Revenue at the price in effect over liters sold, per invoice region and sale month.

    Only lines with both a price in effect and known liters per unit count, so
    revenue and liters cover the same lines; ``products`` is the product
    dimension, one liters figure per product id taken as its largest.
    """
    litres = products.where(F.col("litter").isNotNull()).groupBy("product_id").agg(
        F.max("litter").alias("litter")
    )
    priced = priced_units(billing, billing_detail, prices, ["region"]).join(litres, "product_id")
    monthly = priced.where(F.col("region").isNotNull() & F.col("date").isNotNull()).withColumn(
        "year_month", year_month(F.col("date"))
    )
    totals = monthly.groupBy("region", "year_month").agg(
        total_money(F.col("quantity") * F.col("price")).alias("revenue"),
        F.sum((F.col("litter") * F.col("quantity")).cast("decimal(38,6)")).alias("_liters"),
    )
    liters = F.coalesce(F.col("_liters"), F.lit(0)).cast("double")
    return totals.select(
        "region",
        "year_month",
        "revenue",
        liters.alias("liters"),
        F.when(F.col("_liters") > 0, F.col("revenue").cast("double") / F.col("_liters").cast("double")).alias(
            "price_per_liter"
        ),
    )


PRICE_PER_LITER_BY_REGION_MONTH_SQL = """
SELECT a.region, strftime(a.date, '%Y-%m') AS year_month,
       CAST(coalesce(sum(a.quantity * a.price), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(sum(l.litter * a.quantity), 0) AS DOUBLE) AS liters,
       CASE WHEN sum(l.litter * a.quantity) > 0
            THEN CAST(sum(a.quantity * a.price) AS DOUBLE) / sum(l.litter * a.quantity) END AS price_per_liter
FROM asof_lines a
JOIN (SELECT product_id, max(litter) AS litter FROM product_dimension WHERE litter IS NOT NULL GROUP BY product_id) l
  ON l.product_id = a.product_id
WHERE a.region IS NOT NULL AND a.date IS NOT NULL
GROUP BY a.region, strftime(a.date, '%Y-%m')
"""


