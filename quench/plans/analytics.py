"""Answers to the business questions that need statistics or a learned model."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quench.functions.aggregates import total_liters
from quench.operators.stats import chi_square_independence, least_squares_two, seasonal_trend
from quench.plans.reports import AGE_BANDS, UNKNOWN_BAND, with_age_band
from quench.session import new_work_folder


def drink_age_independence_test(sales_ages: DataFrame) -> DataFrame:
    """Chi-square test that drink type and customer age band are independent.

    Cells count sales lines per (drink type, known age band).
    """
    banded = with_age_band(sales_ages).where(
        F.col("detail").isNotNull() & (F.col("age_band") != F.lit(UNKNOWN_BAND))
    )
    cells = banded.groupBy("detail", "age_band").agg(F.count(F.lit(1)).alias("n"))
    return chi_square_independence(cells, "detail", "age_band", "n")


def employee_revenue_regression(per_employee: DataFrame) -> DataFrame:
    """Least-squares fit of revenue per employee on age and a female indicator.

    Training rows: employees with a known age and gender exactly 'F' or 'M'.
    """
    rows = per_employee.where(F.col("age").isNotNull() & F.col("gender").isin("F", "M")).select(
        F.col("revenue").cast("double").alias("revenue"),
        F.col("age").cast("double").alias("age"),
        (F.col("gender") == F.lit("F")).cast("double").alias("female"),
    )
    return least_squares_two(rows, "revenue", "age", "female")


def customer_drink_mix(sales_ages: DataFrame) -> DataFrame:
    """Purchases per customer record and drink type, with the time of the latest one in each age band.

    One row per record and drink type, so the result grows with what customers
    buy and not with the number of types.  Lines of unknown type or age are left out.
    The times are separate columns, as Spark would sort all lines to find the latest
    pair of time and band.  Lines meet by customer before they are counted: few lines
    of one record lie together by invoice, so counts there would only take memory
    beside the joins.
    """
    known = with_age_band(sales_ages).where(
        F.col("detail").isNotNull() & (F.col("age_band") != F.lit(UNKNOWN_BAND))
    )
    known = known.select("customer_id", "customer_type", "detail", "date", "age_band")
    return known.repartition("customer_id", "customer_type").groupBy("customer_id", "customer_type", "detail").agg(
        F.count(F.lit(1)).alias("purchases"),
        *(F.max(F.when(F.col("age_band") == b, F.col("date"))).alias(f"latest_{i}") for i, (_, _, b) in enumerate(AGE_BANDS)),
    )


def age_group_from_drink_mix(sales_ages: DataFrame, test_fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Predict a customer's age band from the drink types they buy, with a naive Bayes model.

    The model is the number of training customers per band and of their
    purchases per band and drink type.  A customer's score for a band is the
    logarithm of the band's share plus, for each purchase, that of the drink
    type's share in the band; each type counts one purchase more than seen.
    Only bands of training customers are predicted.

    A hash of the customer id splits training and held-out sets, so an id in
    both customer files is in one of them only.  Returns one row per customer
    record with its actual and predicted band and its split, so held-out
    accuracy can be measured against always guessing the most common band.
    Without training customers nothing is predicted.
    """
    record = ["customer_id", "customer_type"]
    path = new_work_folder(sales_ages.sparkSession, "drink-mix")
    customer_drink_mix(sales_ages).write.parquet(path)  # training and scoring read the sales join's result
    mix = sales_ages.sparkSession.read.parquet(path)
    labels = [label for _, _, label in AGE_BANDS]
    times = [F.struct(F.col(f"latest_{i}").alias("at"), F.lit(b).alias("band")) for i, b in enumerate(labels)]
    customers = mix.groupBy(*record).agg(
        F.sum("purchases").alias("total"), *(F.max(f"latest_{i}").alias(f"latest_{i}") for i in range(len(labels)))
    ).select(*record, F.array_max(F.array(*times))["band"].alias("age_band"), "total")
    held_out = F.pmod(F.xxhash64("customer_id", F.lit(seed)), F.lit(1000)) < test_fraction * 1000
    train = customers.where(~held_out)

    seen = mix.join(train.select(*record, "age_band"), record)
    of_band = [F.sum(F.when(F.col("age_band") == b, F.col("purchases"))) for b in labels]
    weights = seen.groupBy("detail").agg(
        *(F.log1p(F.coalesce(n, F.lit(0))).alias(f"weight_{i}") for i, n in enumerate(of_band))
    )
    types = weights.count()
    bands = {r.age_band: r for r in train.groupBy("age_band").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total").alias("purchases")).collect()}  # one row per age band
    if not bands:
        empty = customers.select(*record, "age_band").limit(0)
        return empty.withColumn("predicted_band", F.col("age_band")).withColumn("split", F.lit("test"))

    # A type that no training customer bought says nothing about the band.
    evidence = mix.join(weights, "detail").groupBy(*record).agg(
        F.sum("purchases").alias("known"),
        *(F.sum(F.col("purchases") * F.col(f"weight_{i}")).alias(f"evidence_{i}") for i in range(len(labels))),
    )
    scores = [
        F.struct(
            (
                F.lit(math.log(bands[b].customers))
                + F.coalesce(F.col(f"evidence_{i}") - F.col("known") * math.log(bands[b].purchases + types), F.lit(0.0))
            ).alias("score"),
            F.lit(b).alias("band"),
        )
        for i, b in enumerate(labels)
        if b in bands
    ]
    best = F.array_max(F.array(*scores))["band"]
    return customers.join(evidence, record, "left").select(
        *record,
        "age_band",
        best.alias("predicted_band"),
        F.when(held_out, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Held-out accuracy of the band model and of always guessing the most common band."""
    test = predictions.where(F.col("split") == "test")
    counts = test.groupBy("age_band").agg(F.count(F.lit(1)).alias("n"))
    baseline = counts.agg((F.max("n") / F.sum("n")).alias("baseline_accuracy")).scalar()
    return test.agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg((F.col("age_band") == F.col("predicted_band")).cast("double")).alias("accuracy"),
    ).withColumn("baseline_accuracy", baseline)


def drink_liters_forecast(enriched: DataFrame, first_year: int = 2004, forecast_year: int = 2009) -> DataFrame:
    """Liters of each drink type per month of ``forecast_year``, forecast from the years before, beside those sold.

    The model has a level for each calendar month and one trend over all months
    from January of ``first_year``; months without sales count as 0 liters.  Drink
    types without a sale in the training years have no forecast.
    """
    years = forecast_year - first_year
    number = (F.year("date") - first_year) * 12 + F.month("date") - 1
    monthly = enriched.where("detail is not null").groupBy("detail", number.alias("month")).agg(
        total_liters(F.col("liters_sold")).alias("liters")
    ).where(F.col("month").between(0, 12 * years + 11))
    drinks = monthly.where(F.col("month") < 12 * years).select("detail").distinct()
    months = F.explode(F.sequence(F.lit(0), F.lit(12 * years + 11)))
    series = drinks.select("detail", months.alias("month")).join(monthly, ["detail", "month"], "left").fillna(0.0, ["liters"])
    series = series.withColumn("season", F.col("month") % 12)
    model = seasonal_trend(series.where(F.col("month") < 12 * years), ["detail"], "season", "month", "liters")
    ahead = series.where(F.col("month") >= 12 * years).join(model, ["detail", "season"])
    return ahead.select(
        "detail",
        F.format_string(f"{forecast_year}-%02d", F.col("season") + 1).alias("year_month"),
        "liters",
        (F.col("_value") + F.col("_slope") * (F.col("month") - F.col("_time"))).alias("forecast"),
    )


# With all 60 months present, the slope is a weighted sum of them, and January of 2009 lies 36 months after the mean January.
DRINK_LITERS_FORECAST_SQL = """
WITH monthly AS (
  SELECT detail, year(date) AS y, month(date) AS m, coalesce(sum(liters_sold), 0) AS liters
  FROM sales_enriched WHERE detail IS NOT NULL AND year(date) BETWEEN 2004 AND 2009 GROUP BY ALL),
slopes AS (SELECT detail, sum((y - 2006) * liters) / 1440 AS slope FROM monthly WHERE y < 2009 GROUP BY detail)
SELECT s.detail, strftime(make_date(2009, CAST(n.m AS INTEGER), 1), '%Y-%m') AS year_month,
       CAST(coalesce(sum(CASE WHEN l.y = 2009 THEN l.liters END), 0) AS DOUBLE) AS liters,
       coalesce(sum(CASE WHEN l.y < 2009 THEN l.liters END), 0) / 5 + 36 * s.slope AS forecast
FROM slopes s JOIN range(1, 13) n(m) ON true LEFT JOIN monthly l ON l.detail = s.detail AND l.m = n.m
GROUP BY s.detail, n.m, s.slope
"""
