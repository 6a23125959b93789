"""Customer behaviour: purchase gaps, summaries, cohorts, active customers and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quench.functions.aggregates import total_liters, total_money, total_units
from quench.functions.dates import CALENDAR_END, CALENDAR_START, date_literal, year_month
from quench.operators.asof import price_ranges, with_price_in_effect
from quench.operators.joins import fact_join
from quench.operators.ordered import with_rows_below
from quench.operators.pairs import frequent_pairs
from quench.plans.revenue import INVOICE_TOTALS_SQL
from quench.session import ensure_checkpoint_dir

# Log2 of the HLL sketch's bucket count: relative standard error about 0.8%,
# and small groups are counted exactly by the sketch's list mode.
HLL_LG_K = 14


def customer_purchase_gaps(billing: DataFrame) -> DataFrame:
    """Per customer with two or more purchase days: day count, mean and largest gap.

    Purchase days are distinct first, so the window per customer runs over at
    most one row per calendar day, even for the walk-in customer.  The mean of
    consecutive gaps is the span over the number of gaps.
    """
    days = (
        billing.where(F.col("CUSTOMER_ID").isNotNull() & F.col("DATE").isNotNull())
        .select(F.col("CUSTOMER_ID").alias("customer_id"), F.col("DATE").cast("date").alias("day"))
        .distinct()
    )
    gap = F.datediff(F.col("day"), F.lag("day").over(Window.partitionBy("customer_id").orderBy("day")))
    gaps = days.withColumn("gap", gap)
    summary = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.min("day").alias("_first"),
        F.max("day").alias("_last"),
        F.max("gap").cast("int").alias("max_gap_days"),
    )
    mean_gap = F.datediff(F.col("_last"), F.col("_first")).cast("double") / (F.col("purchase_days") - 1)
    return summary.where(F.col("purchase_days") >= 2).select(
        "customer_id", "purchase_days", mean_gap.alias("mean_gap_days"), "max_gap_days"
    )


CUSTOMER_PURCHASE_GAPS_SQL = """
SELECT customer_id, CAST(count(*) AS BIGINT) AS purchase_days, avg(gap) AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM (SELECT customer_id, day, datediff('day', lag(day) OVER (PARTITION BY customer_id ORDER BY day), day) AS gap
      FROM (SELECT DISTINCT CUSTOMER_ID AS customer_id, CAST(DATE AS DATE) AS day FROM billing
            WHERE CUSTOMER_ID IS NOT NULL AND DATE IS NOT NULL) d) g
GROUP BY customer_id HAVING count(*) >= 2
"""


def customer_purchase_summary(enriched: DataFrame) -> DataFrame:
    """One row per buying customer: first and last sale time, invoices, units and liters."""
    return enriched.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("date").alias("first_purchase"),
        F.max("date").alias("last_purchase"),
        F.countDistinct("billing_id").alias("invoices"),
        total_units(F.col("quantity")).alias("quantity"),
        total_liters(F.col("liters_sold")).alias("liters_sold"),
    )


CUSTOMER_PURCHASE_SUMMARY_SQL = """
SELECT customer_id, min(date) AS first_purchase, max(date) AS last_purchase,
       CAST(count(DISTINCT billing_id) AS BIGINT) AS invoices,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(liters_sold), 0) AS DOUBLE) AS liters_sold
FROM sales_enriched WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def customer_cohort_retention(billing: DataFrame, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Monthly cohorts by first purchase, and how many of each buy in every later month.

    Works on distinct (customer, month) pairs, so a customer counts once per
    month however often they buy.
    """
    day = F.col("DATE").cast("date")
    in_range = (
        F.col("CUSTOMER_ID").isNotNull()
        & F.col("DATE").isNotNull()
        & (day >= date_literal(start))
        & (day <= date_literal(end))
    )
    active = (
        billing.where(in_range)
        .select(F.col("CUSTOMER_ID").alias("customer_id"), F.trunc(day, "month").alias("month"))
        .distinct()
    )
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    joined = active.join(first, "customer_id")
    months_after = F.months_between(F.col("month"), F.col("cohort")).cast("int")
    counts = joined.groupBy("cohort", months_after.alias("months_after")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    result = counts.join(sizes, "cohort")
    return result.select(
        year_month(F.col("cohort")).alias("cohort_month"),
        "months_after",
        "customers",
        "cohort_size",
        (F.col("customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


CUSTOMER_COHORT_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT CUSTOMER_ID AS customer_id, CAST(date_trunc('month', DATE) AS DATE) AS month FROM billing
  WHERE CUSTOMER_ID IS NOT NULL AND DATE IS NOT NULL
    AND CAST(DATE AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2009-12-31'),
first AS (SELECT customer_id, min(month) AS cohort FROM active GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY cohort)
SELECT strftime(f.cohort, '%Y-%m') AS cohort_month,
       CAST((year(a.month) - year(f.cohort)) * 12 + month(a.month) - month(f.cohort) AS INTEGER) AS months_after,
       CAST(count(*) AS BIGINT) AS customers, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       count(*) / s.cohort_size AS retention
FROM active a JOIN first f ON a.customer_id = f.customer_id JOIN sizes s ON s.cohort = f.cohort
GROUP BY f.cohort, months_after, s.cohort_size
"""


def monthly_active_customers_approx(billing: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct buying customers per region and sale month (HLL sketches).

    Each task keeps one fixed-size sketch per group and the sketches merge
    after the shuffle, so memory does not grow with the number of customers.
    """
    rows = billing.where(
        F.col("REGION").isNotNull() & F.col("CUSTOMER_ID").isNotNull() & F.col("DATE").isNotNull()
    )
    monthly = rows.select(
        F.col("REGION").alias("region"), year_month(F.col("DATE")).alias("year_month"), "CUSTOMER_ID"
    )
    sketches = monthly.groupBy("region", "year_month").agg(
        F.hll_sketch_agg("CUSTOMER_ID", lg_k).alias("_sketch")
    )
    return sketches.select(
        "region", "year_month", F.hll_sketch_estimate("_sketch").cast("bigint").alias("customers")
    )


MONTHLY_ACTIVE_CUSTOMERS_EXACT_SQL = """
SELECT REGION AS region, strftime(DATE, '%Y-%m') AS year_month, CAST(count(DISTINCT CUSTOMER_ID) AS BIGINT) AS customers
FROM billing WHERE REGION IS NOT NULL AND CUSTOMER_ID IS NOT NULL AND DATE IS NOT NULL
GROUP BY 1, 2
"""


def basket_product_pairs(billing_detail: DataFrame, min_invoices: int = 20) -> DataFrame:
    """Pairs of products bought together on at least ``min_invoices`` invoices."""
    pairs = frequent_pairs(billing_detail, "BILLING_ID", "PRODUCT_ID", min_invoices)
    return pairs.select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("groups").alias("invoices"),
        "support",
    )


BASKET_PRODUCT_PAIRS_SQL = """
WITH baskets AS (SELECT DISTINCT BILLING_ID, PRODUCT_ID FROM billing_detail WHERE PRODUCT_ID IS NOT NULL),
n AS (SELECT count(DISTINCT BILLING_ID) AS invoices FROM baskets)
SELECT a.PRODUCT_ID AS product_a, b.PRODUCT_ID AS product_b, CAST(count(*) AS BIGINT) AS invoices,
       count(*) / max(n.invoices) AS support
FROM baskets a JOIN baskets b ON a.BILLING_ID = b.BILLING_ID AND a.PRODUCT_ID < b.PRODUCT_ID, n
GROUP BY a.PRODUCT_ID, b.PRODUCT_ID HAVING count(*) >= 20
"""


def new_vs_returning_customers(billing: DataFrame, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Per sale month: buying customers, those buying for the first time, and returning ones.

    Sales dated outside the calendar (such as placeholders) and sales without a
    customer are left out; a customer counts once per month.
    """
    day = F.col("DATE").cast("date")
    in_range = (
        F.col("CUSTOMER_ID").isNotNull() & F.col("DATE").isNotNull()
        & (day >= date_literal(start)) & (day <= date_literal(end))
    )
    active = (
        billing.where(in_range)
        .select(F.col("CUSTOMER_ID").alias("customer_id"), F.trunc(day, "month").alias("month"))
        .distinct()
    )
    first = active.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    joined = active.join(first, "customer_id")
    is_new = (F.col("month") == F.col("first_month")).cast("bigint")
    summary = joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("customers"), F.sum(is_new).alias("new_customers")
    )
    return summary.select(
        year_month(F.col("month")).alias("year_month"),
        "customers",
        F.col("new_customers").cast("bigint"),
        (F.col("customers") - F.col("new_customers")).cast("bigint").alias("returning_customers"),
    )


NEW_VS_RETURNING_CUSTOMERS_SQL = """
WITH active AS (
  SELECT DISTINCT CUSTOMER_ID AS customer_id, CAST(date_trunc('month', DATE) AS DATE) AS month FROM billing
  WHERE CUSTOMER_ID IS NOT NULL AND DATE IS NOT NULL
    AND CAST(DATE AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2009-12-31'),
first AS (SELECT customer_id, min(month) AS first_month FROM active GROUP BY customer_id)
SELECT strftime(a.month, '%Y-%m') AS year_month, CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(CASE WHEN a.month = f.first_month THEN 1 ELSE 0 END) AS BIGINT) AS new_customers,
       CAST(sum(CASE WHEN a.month = f.first_month THEN 0 ELSE 1 END) AS BIGINT) AS returning_customers
FROM active a JOIN first f ON a.customer_id = f.customer_id
GROUP BY a.month
"""


def lapsed_customers_by_month(
    billing: DataFrame, days: int = 90, start=CALENDAR_START, end=CALENDAR_END
) -> DataFrame:
    """Customers by the month of their last purchase, and how many of them have lapsed.

    A customer has lapsed when the last purchase lies more than ``days`` days
    before the last sale date in the data.  Sales dated outside the calendar
    (such as placeholders) and sales without a customer are left out.  The last
    purchase is a partial maximum per customer and the last sale date a scalar
    over those maxima, so no group is gathered whole.
    """
    day = F.col("DATE").cast("date")
    in_range = (
        F.col("CUSTOMER_ID").isNotNull() & F.col("DATE").isNotNull()
        & (day >= date_literal(start)) & (day <= date_literal(end))
    )
    last = billing.where(in_range).groupBy(F.col("CUSTOMER_ID").alias("customer_id")).agg(
        F.max(day).alias("last_day")
    )
    end_day = last.agg(F.max("last_day")).scalar()
    lapsed = (F.datediff(end_day, F.col("last_day")) > days).cast("bigint")
    summary = last.groupBy(year_month(F.col("last_day")).alias("year_month")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum(lapsed).alias("lapsed_customers")
    )
    return summary.select("year_month", "customers", F.col("lapsed_customers").cast("bigint"))


LAPSED_CUSTOMERS_BY_MONTH_SQL = """
WITH last AS (
  SELECT CUSTOMER_ID AS customer_id, max(CAST(DATE AS DATE)) AS last_day FROM billing
  WHERE CUSTOMER_ID IS NOT NULL AND DATE IS NOT NULL
    AND CAST(DATE AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2009-12-31'
  GROUP BY CUSTOMER_ID),
e AS (SELECT max(last_day) AS end_day FROM last)
SELECT strftime(last_day, '%Y-%m') AS year_month, CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(CASE WHEN date_diff('day', last_day, e.end_day) > 90 THEN 1 ELSE 0 END) AS BIGINT)
         AS lapsed_customers
FROM last, e GROUP BY strftime(last_day, '%Y-%m')
"""


def basket_size_by_month(
    billing: DataFrame, billing_detail: DataFrame, retail: DataFrame, wholesale: DataFrame
) -> DataFrame:
    """Mean distinct products and units per invoice, by sale month and customer type.

    Invoices without a line, a date or a known customer are left out; repeated
    headers and customer records count once.  A customer in both files counts
    under both types.  Lines are summed per invoice and product first, so no
    invoice is gathered whole.
    """
    # An invoice seldom repeats a product, so summing before the shuffle would only fill the memory of the scans.
    lines = billing_detail.repartition("BILLING_ID", "PRODUCT_ID")
    products = lines.groupBy("BILLING_ID", "PRODUCT_ID").agg(F.sum("QUANTITY").alias("units"))
    baskets = products.groupBy("BILLING_ID").agg(
        F.count("PRODUCT_ID").alias("products"), F.coalesce(F.sum("units"), F.lit(0)).alias("units")
    )
    headers = billing.where(F.col("DATE").isNotNull()).select("BILLING_ID", "DATE", "CUSTOMER_ID").distinct()
    types = [
        records.select("CUSTOMER_ID").distinct().withColumn("customer_type", F.lit(name))
        for records, name in ((retail, "Retail"), (wholesale, "Wholesale"))
    ]
    sold = headers.join(baskets, "BILLING_ID").join(types[0].union(types[1]), "CUSTOMER_ID")
    return sold.groupBy(year_month(F.col("DATE")).alias("year_month"), "customer_type").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.avg("products").alias("mean_products"),
        F.avg("units").alias("mean_units"),
    )


BASKET_SIZE_BY_MONTH_SQL = """
SELECT strftime(h.DATE, '%Y-%m') AS year_month, t.customer_type, count(*) AS invoices,
       avg(b.products) AS mean_products, CAST(avg(b.units) AS DOUBLE) AS mean_units
FROM (SELECT DISTINCT BILLING_ID, DATE, CUSTOMER_ID FROM billing WHERE DATE IS NOT NULL) h
JOIN (SELECT BILLING_ID, count(DISTINCT PRODUCT_ID) AS products, coalesce(sum(QUANTITY), 0) AS units
      FROM billing_detail GROUP BY BILLING_ID) b USING (BILLING_ID)
JOIN (SELECT DISTINCT CUSTOMER_ID, 'Retail' AS customer_type FROM customers_retail
      UNION ALL SELECT DISTINCT CUSTOMER_ID, 'Wholesale' FROM customers_wholesale) t USING (CUSTOMER_ID)
GROUP BY ALL
"""


def customer_purchases(billing: DataFrame, billing_detail: DataFrame, prices: DataFrame) -> DataFrame:
    """Per customer with a dated invoice that has lines: last purchase, invoices, and revenue at the price in effect."""
    day = F.col("DATE").cast("date")
    headers = billing.where(
        F.col("CUSTOMER_ID").isNotNull() & (day >= date_literal(CALENDAR_START)) & (day <= date_literal(CALENDAR_END))
    ).dropDuplicates(["BILLING_ID"])
    headers = headers.select(F.col("BILLING_ID").alias("billing_id"), F.col("CUSTOMER_ID").alias("customer_id"), day.alias("date"))
    lines = billing_detail.select(
        F.col("BILLING_ID").alias("billing_id"), F.col("PRODUCT_ID").alias("product_id"), F.col("QUANTITY").alias("quantity")
    )
    sold = with_price_in_effect(
        fact_join(lines, headers, "billing_id"), price_ranges(prices), how="left", spread_by="billing_id"
    )
    invoices = sold.groupBy("billing_id", "customer_id", "date").agg(F.sum(F.col("quantity") * F.col("price")).alias("revenue"))
    return invoices.groupBy("customer_id").agg(
        F.max("date").alias("last_purchase"),
        F.count(F.lit(1)).alias("invoices"),
        total_money(F.col("revenue")).alias("revenue"),
    )


def customer_value_segments(purchases: DataFrame, scores: int = 5) -> DataFrame:
    """Scores from 1 to ``scores`` for how recently, how often and for how much each customer buys.

    A score is 1 plus the whole part of ``scores`` times the share of customers
    with a strictly lower value, so equal values have equal scores.  Ranks are
    exact and come from counts per distinct value (see
    :func:`quench.operators.ordered.with_rows_below`), never from an ordering
    of all customers in one task.
    """
    ensure_checkpoint_dir(purchases.sparkSession)
    values = {
        "recency_score": F.datediff("last_purchase", date_literal(CALENDAR_START)).cast("bigint"),
        "frequency_score": F.col("invoices"),
        "value_score": (F.col("revenue") * 100).cast("bigint"),
    }
    scored = purchases.withColumns({f"_{name}": value for name, value in values.items()}).checkpoint()
    customers = max(scored.count(), 1)
    for name in values:
        scored = with_rows_below(scored, f"_{name}", f"_below_{name}", "customer_id")
        scored = scored.withColumn(name, (F.expr(f"_below_{name} * {scores} div {customers}") + 1).cast("int"))
    return scored.select("customer_id", "last_purchase", "invoices", "revenue", *values)


CUSTOMER_VALUE_SEGMENTS_SQL = f"""
WITH customers AS (
  SELECT h.CUSTOMER_ID AS customer_id, CAST(max(t.date) AS DATE) AS last_purchase, CAST(count(*) AS BIGINT) AS invoices,
         CAST(coalesce(sum(t.revenue), 0) AS DECIMAL(38,2)) AS revenue
  FROM ({INVOICE_TOTALS_SQL}) t JOIN (SELECT DISTINCT BILLING_ID, CUSTOMER_ID FROM billing) h ON h.BILLING_ID = t.billing_id
  WHERE h.CUSTOMER_ID IS NOT NULL AND CAST(t.date AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2009-12-31'
  GROUP BY h.CUSTOMER_ID)
SELECT customer_id, last_purchase, invoices, revenue,
       CAST(1 + (rank() OVER (ORDER BY last_purchase) - 1) * 5 // (SELECT count(*) FROM customers) AS INTEGER) AS recency_score,
       CAST(1 + (rank() OVER (ORDER BY invoices) - 1) * 5 // (SELECT count(*) FROM customers) AS INTEGER) AS frequency_score,
       CAST(1 + (rank() OVER (ORDER BY revenue) - 1) * 5 // (SELECT count(*) FROM customers) AS INTEGER) AS value_score
FROM customers
"""
