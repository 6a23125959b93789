"""Unit and liter reports over the enriched sales fact.

Every report here is one grouped sum (a partial and a final hash aggregate) over
the enriched fact, sometimes followed by a window over the already aggregated,
small result.  Null grouping keys are dropped and empty sums give 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quench.functions.aggregates import LITERS_DECIMAL, total_liters, total_units
from quench.functions.dates import year_month
from quench.functions.text import strip
from quench.operators.grouping import grouped_totals
from quench.plans.dimensions import calendar_dimension

ENERGY_DRINK = "Energy drink"


def region_ranking_report(enriched: DataFrame, order_by: str | None = None, rows: int | None = None) -> DataFrame:
    """Units and liters sold per invoice region (exact text; null regions left out).

    ``order_by`` ('quantity' or 'liters_sold') puts the highest first, equal ones
    by region, and ``rows`` keeps only so many; by default all rows come in any order.
    """
    report = grouped_totals(enriched, ["region"], units=["quantity"], liters=["liters_sold"])
    if order_by is not None:
        report = report.orderBy(F.col(order_by).desc(), "region")
    return report if rows is None else report.limit(rows)


REGION_RANKING_REPORT_SQL = """
SELECT region, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(liters_sold), 0) AS DOUBLE) AS liters_sold
FROM sales_enriched WHERE region IS NOT NULL GROUP BY region
"""


def units_by_drink(enriched: DataFrame) -> DataFrame:
    """Units sold per drink type (exact text); sales with a null region count too."""
    return grouped_totals(enriched, ["detail"], units=["quantity"])


UNITS_BY_DRINK_SQL = """
SELECT detail, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM sales_enriched WHERE detail IS NOT NULL GROUP BY detail
"""


def daily_customer_sales(enriched: DataFrame) -> DataFrame:
    """Units and liters per customer per sale day; null days and customers left out."""
    dated = enriched.withColumn("date", F.col("date").cast("date"))
    return grouped_totals(dated, ["date", "customer_id"], units=["quantity"], liters=["liters_sold"])


DAILY_CUSTOMER_SALES_SQL = """
SELECT CAST(date AS DATE) AS date, customer_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(liters_sold), 0) AS DOUBLE) AS liters_sold
FROM sales_enriched WHERE date IS NOT NULL AND customer_id IS NOT NULL
GROUP BY CAST(date AS DATE), customer_id
"""


def drink_age_liters_report(sales_ages: DataFrame) -> DataFrame:
    """Liters per drink type and customer age at the sale (age 0 when unknown)."""
    return grouped_totals(sales_ages, ["detail", "age"], liters=["liters_sold"])


DRINK_AGE_LITERS_REPORT_SQL = """
SELECT detail, age, CAST(coalesce(sum(liters_sold), 0) AS DOUBLE) AS liters_sold
FROM sales_customer_age WHERE detail IS NOT NULL GROUP BY detail, age
"""


def branch_daily_sales(enriched: DataFrame) -> DataFrame:
    """Units, liters and distinct invoices per branch per sale day."""
    dated = enriched.withColumn("date", F.col("date").cast("date"))
    return grouped_totals(
        dated,
        ["branch_id", "date"],
        units=["quantity"],
        liters=["liters_sold"],
        extra=[F.countDistinct("billing_id").alias("invoices")],
    )


BRANCH_DAILY_SALES_SQL = """
SELECT branch_id, CAST(date AS DATE) AS date, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(liters_sold), 0) AS DOUBLE) AS liters_sold,
       CAST(count(DISTINCT billing_id) AS BIGINT) AS invoices
FROM sales_enriched WHERE date IS NOT NULL AND branch_id IS NOT NULL
GROUP BY branch_id, CAST(date AS DATE)
"""


def customer_type_monthly_liters(sales_ages: DataFrame) -> DataFrame:
    """Units and liters per customer type and sale month."""
    monthly = sales_ages.withColumn("year_month", year_month(F.col("date")))
    return grouped_totals(
        monthly, ["customer_type", "year_month"], units=["quantity"], liters=["liters_sold"]
    )


CUSTOMER_TYPE_MONTHLY_LITERS_SQL = """
SELECT customer_type, strftime(date, '%Y-%m') AS year_month,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(liters_sold), 0) AS DOUBLE) AS liters_sold
FROM sales_customer_age WHERE date IS NOT NULL AND customer_type IS NOT NULL
GROUP BY customer_type, strftime(date, '%Y-%m')
"""


def product_monthly_units(enriched: DataFrame) -> DataFrame:
    """Units and liters per product per sale month, with the product's drink type."""
    monthly = enriched.withColumn("year_month", year_month(F.col("date")))
    totals = grouped_totals(
        monthly,
        ["product_id", "year_month"],
        units=["quantity"],
        liters=["liters_sold"],
        extra=[F.max("detail").alias("detail")],
    )
    return totals.select("product_id", "year_month", "detail", "quantity", "liters_sold")


PRODUCT_MONTHLY_UNITS_SQL = """
SELECT product_id, strftime(date, '%Y-%m') AS year_month, max(detail) AS detail,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(liters_sold), 0) AS DOUBLE) AS liters_sold
FROM sales_enriched WHERE date IS NOT NULL
GROUP BY product_id, strftime(date, '%Y-%m')
"""


def package_mix_by_region_month(enriched: DataFrame) -> DataFrame:
    """Units and liters in cans against bottles per region and sale month."""
    monthly = enriched.withColumn("year_month", year_month(F.col("date")))
    return grouped_totals(
        monthly, ["region", "year_month", "package"], units=["quantity"], liters=["liters_sold"]
    )


PACKAGE_MIX_BY_REGION_MONTH_SQL = """
SELECT region, strftime(date, '%Y-%m') AS year_month, package,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(liters_sold), 0) AS DOUBLE) AS liters_sold
FROM sales_enriched WHERE region IS NOT NULL AND date IS NOT NULL AND package IS NOT NULL
GROUP BY region, strftime(date, '%Y-%m'), package
"""


def energy_drink_share_by_region_month(enriched: DataFrame, drink: str = ENERGY_DRINK) -> DataFrame:
    """Share of one drink type in the liters sold per region and sale month."""
    monthly = enriched.withColumn("year_month", year_month(F.col("date")))
    energy = F.when(F.col("detail") == F.lit(drink), F.col("liters_sold"))
    totals = grouped_totals(
        monthly,
        ["region", "year_month"],
        extra=[
            total_liters(energy).alias("energy_liters"),
            total_liters(F.col("liters_sold")).alias("total_liters"),
        ],
    )
    share = F.when(F.col("total_liters") != 0, F.col("energy_liters") / F.col("total_liters"))
    return totals.withColumn("share", share.cast("double"))


ENERGY_DRINK_SHARE_BY_REGION_MONTH_SQL = """
SELECT region, year_month, energy_liters, total_liters,
       CASE WHEN total_liters <> 0 THEN energy_liters / total_liters END AS share
FROM (SELECT region, strftime(date, '%Y-%m') AS year_month,
             CAST(coalesce(sum(CASE WHEN detail = 'Energy drink' THEN liters_sold END), 0) AS DOUBLE) AS energy_liters,
             CAST(coalesce(sum(liters_sold), 0) AS DOUBLE) AS total_liters
      FROM sales_enriched WHERE region IS NOT NULL AND date IS NOT NULL
      GROUP BY region, strftime(date, '%Y-%m')) t
"""


def region_liters_share(enriched: DataFrame) -> DataFrame:
    """Each region's share of the liters sold in each year."""
    yearly = enriched.withColumn("year", F.year("date"))
    totals = grouped_totals(yearly, ["year", "region"], liters=["liters_sold"])
    # The window spans one year's handful of region rows, after aggregation.
    year_total = F.sum("liters_sold").over(Window.partitionBy("year"))
    share = F.when(year_total != 0, F.col("liters_sold") / year_total)
    return totals.withColumn("share", share.cast("double"))


REGION_LITERS_SHARE_SQL = """
SELECT year, region, liters_sold,
       CASE WHEN sum(liters_sold) OVER (PARTITION BY year) <> 0
            THEN liters_sold / sum(liters_sold) OVER (PARTITION BY year) END AS share
FROM (SELECT CAST(year(date) AS INTEGER) AS year, region,
             CAST(coalesce(sum(liters_sold), 0) AS DOUBLE) AS liters_sold
      FROM sales_enriched WHERE region IS NOT NULL AND date IS NOT NULL
      GROUP BY year(date), region) t
"""


def region_liters_year_over_year(shares: DataFrame) -> DataFrame:
    """Change of liters per region against the previous calendar year (no gap bridging)."""
    by_year = Window.partitionBy("region").orderBy("year")
    follows = F.lag("year").over(by_year) == F.col("year") - 1
    joined = shares.withColumn("previous_liters", F.when(follows, F.lag("liters_sold").over(by_year)))
    change = F.when(
        F.col("previous_liters").isNotNull() & (F.col("previous_liters") != 0),
        F.lit(100.0) * (F.col("liters_sold") / F.col("previous_liters") - F.lit(1.0)),
    )
    return joined.select(
        "region", "year", "liters_sold", "previous_liters", change.cast("double").alias("change_pct")
    )


REGION_LITERS_YEAR_OVER_YEAR_SQL = """
SELECT s.region, s.year, s.liters_sold, p.liters_sold AS previous_liters,
       CASE WHEN p.liters_sold IS NOT NULL AND p.liters_sold <> 0
            THEN 100.0 * (s.liters_sold / p.liters_sold - 1.0) END AS change_pct
FROM region_liters_share s LEFT JOIN region_liters_share p
  ON p.region = s.region AND p.year = s.year - 1
"""


def weekday_sales_profile(daily_fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Units, liters and days with sales by year and weekday, through the calendar."""
    joined = daily_fact.join(calendar.select("date", "year", "week_num", "day_name"), "date")
    return grouped_totals(
        joined,
        ["year", "week_num", "day_name"],
        units=["quantity"],
        liters=["liters_sold"],
        extra=[F.countDistinct("date").alias("days")],
    )


WEEKDAY_SALES_PROFILE_SQL = """
SELECT c.year, c.week_num, c.day_name, CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(f.liters_sold), 0) AS DOUBLE) AS liters_sold,
       CAST(count(DISTINCT f.date) AS BIGINT) AS days
FROM daily_sales_fact f JOIN calendar_dimension c ON f.date = c.date
GROUP BY c.year, c.week_num, c.day_name
"""


def weekday_profile_for(daily_fact: DataFrame) -> DataFrame:
    """The weekday profile against the mart's default 2000-2009 calendar."""
    return weekday_sales_profile(daily_fact, calendar_dimension(daily_fact.sparkSession))


def top_products_by_region(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most liters in each region over the whole period.

    Ties are broken by higher quantity, then smaller product id, so each region
    gives exactly min(k, products sold there) rows.  The window runs over the
    per (region, product) totals, bounded by the catalog size per region.
    """
    totals = grouped_totals(
        enriched, ["region", "product_id"], units=["quantity"], liters=["liters_sold"]
    )
    order = Window.partitionBy("region").orderBy(
        F.col("liters_sold").desc(), F.col("quantity").desc(), F.col("product_id").asc()
    )
    ranked = totals.withColumn("position", F.row_number().over(order))
    return ranked.where(F.col("position") <= k).select(
        "region", F.col("position").cast("int"), "product_id", "liters_sold", "quantity"
    )


TOP_PRODUCTS_BY_REGION_SQL = """
SELECT region, CAST(position AS INTEGER) AS position, product_id, liters_sold, quantity
FROM (SELECT region, product_id, liters_sold, quantity,
             row_number() OVER (PARTITION BY region ORDER BY liters_sold DESC, quantity DESC, product_id) AS position
      FROM (SELECT region, product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
                   CAST(coalesce(sum(CAST(liters_sold AS DECIMAL(38,6))), 0) AS DOUBLE) AS liters_sold
            FROM sales_enriched WHERE region IS NOT NULL GROUP BY region, product_id) t) r
WHERE position <= 10
"""


def product_rank_by_region_month(enriched: DataFrame) -> DataFrame:
    """Products ranked by liters within each region and sale month (1, 1, 3 on ties)."""
    monthly = enriched.withColumn("year_month", year_month(F.col("date")))
    totals = grouped_totals(
        monthly, ["region", "year_month", "product_id"], units=["quantity"], liters=["liters_sold"]
    )
    order = Window.partitionBy("region", "year_month").orderBy(F.col("liters_sold").desc())
    return totals.withColumn("rank", F.rank().over(order).cast("int"))


PRODUCT_RANK_BY_REGION_MONTH_SQL = """
SELECT region, year_month, product_id, quantity, liters_sold,
       CAST(rank() OVER (PARTITION BY region, year_month ORDER BY liters_sold DESC) AS INTEGER) AS rank
FROM (SELECT region, strftime(date, '%Y-%m') AS year_month, product_id,
             CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
             CAST(coalesce(sum(CAST(liters_sold AS DECIMAL(38,6))), 0) AS DOUBLE) AS liters_sold
      FROM sales_enriched WHERE region IS NOT NULL AND date IS NOT NULL
      GROUP BY region, strftime(date, '%Y-%m'), product_id) t
"""


def region_rolling_7day_units(enriched: DataFrame, days: int = 7) -> DataFrame:
    """Daily units and liters per region with sums over the trailing ``days`` calendar days.

    The range window orders the region's daily totals by day number, so days
    without sales add nothing; it runs on one row per region and day.
    """
    dated = enriched.withColumn("date", F.col("date").cast("date"))
    daily = grouped_totals(dated, ["region", "date"], units=["quantity"], liters=["liters_sold"])
    day_number = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    trailing = (
        Window.partitionBy("region").orderBy(day_number).rangeBetween(-(days - 1), Window.currentRow)
    )
    return daily.select(
        "region",
        "date",
        "quantity",
        "liters_sold",
        F.sum("quantity").over(trailing).cast("bigint").alias("units_7d"),
        F.sum(F.col("liters_sold").cast("decimal(38,6)")).over(trailing).cast("double").alias("liters_7d"),
    )


REGION_ROLLING_7DAY_UNITS_SQL = """
SELECT region, date, quantity, liters_sold,
       CAST(sum(quantity) OVER w AS BIGINT) AS units_7d, CAST(sum(liters_sold) OVER w AS DOUBLE) AS liters_7d
FROM (SELECT region, CAST(date AS DATE) AS date, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
             CAST(coalesce(sum(liters_sold), 0) AS DOUBLE) AS liters_sold
      FROM sales_enriched WHERE region IS NOT NULL AND date IS NOT NULL
      GROUP BY region, CAST(date AS DATE)) t
WINDOW w AS (PARTITION BY region ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""


def customer_running_liters(daily_sales: DataFrame) -> DataFrame:
    """Running units and liters per customer, day by day, over the daily customer table.

    The window is partitioned by customer over one row per customer and day, so
    even the walk-in customer's partition is bounded by the number of days.
    """
    running = (
        Window.partitionBy("customer_id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily_sales.select(
        "customer_id",
        "date",
        "quantity",
        "liters_sold",
        F.sum("quantity").over(running).cast("bigint").alias("cumulative_quantity"),
        F.sum(F.col("liters_sold").cast("decimal(38,6)")).over(running).cast("double").alias(
            "cumulative_liters"
        ),
    )


CUSTOMER_RUNNING_LITERS_SQL = """
SELECT customer_id, date, quantity, liters_sold,
       CAST(sum(quantity) OVER w AS BIGINT) AS cumulative_quantity,
       CAST(sum(liters_sold) OVER w AS DOUBLE) AS cumulative_liters
FROM daily_customer_sales
WINDOW w AS (PARTITION BY customer_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

AGE_BANDS = [
    (None, 18, "under 18"),
    (18, 25, "18-24"),
    (25, 35, "25-34"),
    (35, 45, "35-44"),
    (45, 55, "45-54"),
    (55, 65, "55-64"),
    (65, None, "65+"),
]
UNKNOWN_BAND = "unknown"


def age_band(age: Column, known: Column) -> Column:
    """Age band label; 'unknown' where ``known`` is false."""
    expr = F.when(~known, F.lit(UNKNOWN_BAND))
    for low, high, label in AGE_BANDS:
        if high is None:
            expr = expr.otherwise(F.lit(label))
        else:
            expr = expr.when(age < high, F.lit(label))
    return expr


def with_age_band(sales_ages: DataFrame) -> DataFrame:
    known = F.col("birth_date").isNotNull() & F.col("date").isNotNull()
    return sales_ages.withColumn("age_band", age_band(F.col("age"), known))


def drink_share_by_age_band(sales_ages: DataFrame) -> DataFrame:
    """Share of each drink type in the liters bought by each customer age band."""
    totals = grouped_totals(with_age_band(sales_ages), ["age_band", "detail"], liters=["liters_sold"])
    band_total = F.sum("liters_sold").over(Window.partitionBy("age_band"))
    share = F.when(band_total != 0, F.col("liters_sold") / band_total)
    return totals.withColumn("share", share.cast("double"))


AGE_BAND_SQL = """
CASE WHEN birth_date IS NULL OR date IS NULL THEN 'unknown'
     WHEN age < 18 THEN 'under 18' WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34'
     WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65+' END
"""

DRINK_SHARE_BY_AGE_BAND_SQL = f"""
SELECT age_band, detail, liters_sold,
       CASE WHEN sum(liters_sold) OVER (PARTITION BY age_band) <> 0
            THEN liters_sold / sum(liters_sold) OVER (PARTITION BY age_band) END AS share
FROM (SELECT {AGE_BAND_SQL} AS age_band, detail, CAST(coalesce(sum(liters_sold), 0) AS DOUBLE) AS liters_sold
      FROM sales_customer_age WHERE detail IS NOT NULL GROUP BY 1, 2) t
"""


def drink_age_band_month_share(sales_ages: DataFrame) -> DataFrame:
    """Share of each drink type in the liters bought by each customer age band, per sale month.

    Shows whether the drinks an age band prefers shift over time.  The share
    window runs over the already summed rows of one band and month.
    """
    dated = with_age_band(sales_ages).withColumn("year_month", year_month(F.col("date")))
    totals = grouped_totals(dated, ["age_band", "year_month", "detail"], liters=["liters_sold"])
    band_total = F.sum("liters_sold").over(Window.partitionBy("age_band", "year_month"))
    share = F.when(band_total != 0, F.col("liters_sold") / band_total)
    return totals.withColumn("share", share.cast("double"))


DRINK_AGE_BAND_MONTH_SHARE_SQL = f"""
SELECT age_band, year_month, detail, liters_sold,
       CASE WHEN sum(liters_sold) OVER (PARTITION BY age_band, year_month) <> 0
            THEN liters_sold / sum(liters_sold) OVER (PARTITION BY age_band, year_month) END AS share
FROM (SELECT {AGE_BAND_SQL} AS age_band, strftime(date, '%Y-%m') AS year_month, detail,
             CAST(coalesce(sum(liters_sold), 0) AS DOUBLE) AS liters_sold
      FROM sales_customer_age WHERE detail IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2, 3) t
"""


def drink_monthly_liters(enriched: DataFrame) -> DataFrame:
    """Units and liters per drink type (exact text) and sale month: each drink's seasonality."""
    monthly = enriched.withColumn("year_month", year_month(F.col("date")))
    return grouped_totals(monthly, ["detail", "year_month"], units=["quantity"], liters=["liters_sold"])


DRINK_MONTHLY_LITERS_SQL = """
SELECT detail, strftime(date, '%Y-%m') AS year_month, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(liters_sold), 0) AS DOUBLE) AS liters_sold
FROM sales_enriched WHERE detail IS NOT NULL AND date IS NOT NULL
GROUP BY detail, strftime(date, '%Y-%m')
"""


def calendar_daily_sales(daily_fact: DataFrame) -> DataFrame:
    """Every calendar day with its calendar parts, units, liters and invoices; 0 on quiet days.

    Sales are summed per day first, so the join meets one row per day.  Sales
    without a date or outside the calendar find no day and are left out.
    """
    daily = grouped_totals(
        daily_fact, ["date"], units=["quantity"], liters=["liters_sold"],
        extra=[F.countDistinct("billing_id").alias("invoices")],
    )
    calendar = calendar_dimension(daily_fact.sparkSession)
    return calendar.join(daily, "date", "left").fillna(0, ["quantity", "liters_sold", "invoices"])


CALENDAR_DAILY_SALES_SQL = """
SELECT c.*, CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(f.liters_sold), 0) AS DOUBLE) AS liters_sold, CAST(count(DISTINCT f.billing_id) AS BIGINT) AS invoices
FROM calendar_dimension c LEFT JOIN daily_sales_fact f ON f.date = c.date
GROUP BY ALL
"""


#: Zones from the widest to the narrowest; each level's zones lie within those of the one before.
ZONES = ["region", "state", "city"]


def branch_places(branches: DataFrame, regions: DataFrame) -> DataFrame:
    """Region, state and city of every branch whose city code is in the geography list, without white space around."""
    places = regions.dropDuplicates(["id"]).select("id", *(strip(F.col(z)).alias(z) for z in ZONES))
    located = branches.select(F.col("BRANCH_ID").alias("branch_id"), F.col("CITY_ID").alias("id"))
    return located.join(places, "id").drop("id")


def geography_sales_rollup(enriched: DataFrame, branches: DataFrame, regions: DataFrame) -> DataFrame:
    """Units and liters per sale month and zone of the geography list, ranked by liters within the parent zone.

    Sales are summed per branch and month before they meet the geography, and
    grouping sets then build the three levels.  Liters stay decimals until they
    are ranked, so ties are exact; tied zones share a rank and the next is skipped.
    Branches without a place are left out.
    """
    monthly = enriched.where(F.col("date").isNotNull()).groupBy("branch_id", year_month(F.col("date")).alias("year_month"))
    sold = monthly.agg(F.sum("quantity").alias("quantity"), F.sum(F.col("liters_sold").cast(LITERS_DECIMAL)).alias("liters"))
    placed = sold.join(branch_places(branches, regions), "branch_id")
    levels = [["year_month", *ZONES[: k + 1]] for k in range(len(ZONES))]
    zones = placed.groupingSets(levels, "year_month", *ZONES).agg(
        total_units(F.col("quantity")).alias("quantity"),
        F.coalesce(F.sum("liters"), F.lit(0)).alias("liters"),
        F.grouping_id("year_month", *ZONES).alias("_missing"),
    )
    level = F.when(F.col("_missing") == 3, "region").when(F.col("_missing") == 1, "state").otherwise("city")
    parents = [F.when(level != zone, F.col(zone)) for zone in ZONES[:-1]]  # the zones above the row's own
    within = Window.partitionBy("year_month", "_missing", *parents).orderBy(F.col("liters").desc())
    return zones.select(
        "year_month", level.alias("level"), *ZONES, "quantity", F.col("liters").cast("double").alias("liters_sold"),
        F.rank().over(within).alias("rank"),
    )


GEOGRAPHY_SALES_ROLLUP_SQL = r"""
WITH placed AS (
  SELECT strftime(s.date, '%Y-%m') AS year_month, trim(r.region, chr(32) || chr(9)) AS region,
         trim(r.state, chr(32) || chr(9)) AS state, trim(r.city, chr(32) || chr(9)) AS city,
         s.quantity, CAST(s.liters_sold AS DECIMAL(38,6)) AS liters
  FROM sales_enriched s JOIN branches b ON b.BRANCH_ID = s.branch_id
  JOIN (SELECT DISTINCT * FROM regions) r ON r.id = b.CITY_ID
  WHERE s.date IS NOT NULL),
zones AS (
  SELECT year_month, 'region' AS level, region, NULL AS state, NULL AS city, sum(quantity) AS q, sum(liters) AS l
  FROM placed GROUP BY year_month, region
  UNION ALL SELECT year_month, 'state', region, state, NULL, sum(quantity), sum(liters) FROM placed GROUP BY year_month, region, state
  UNION ALL SELECT year_month, 'city', region, state, city, sum(quantity), sum(liters) FROM placed GROUP BY year_month, region, state, city)
SELECT z.year_month, z.level, z.region, z.state, z.city, CAST(coalesce(z.q, 0) AS BIGINT) AS quantity,
       CAST(coalesce(z.l, 0) AS DOUBLE) AS liters_sold,
       CAST(1 + (SELECT count(*) FROM zones o WHERE o.year_month = z.year_month AND o.level = z.level
            AND (z.level = 'region' OR o.region = z.region) AND (z.level <> 'city' OR o.state = z.state)
            AND coalesce(o.l, 0) > coalesce(z.l, 0)) AS INTEGER) AS rank
FROM zones z
"""
