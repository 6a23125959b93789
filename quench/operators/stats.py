"""Statistics computed from distributed aggregates.

Each test or fit first reduces the data to a handful of sufficient statistics
with one aggregation (partial aggregates per task, merged after a shuffle), and
finishes with column expressions on that single row.  Only the chi-square tail
probability needs a small vectorised Python function.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# Functions of this module run inside Python workers; shipping them by value
# means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _upper_gamma_regularized(a: float, x: float) -> float:
    """Q(a, x) = Gamma(a, x) / Gamma(a): a series below a + 1, a continued fraction above."""
    if x <= 0:
        return 1.0
    log_prefix = a * math.log(x) - x - math.lgamma(a)
    if x < a + 1.0:
        term = 1.0 / a
        total = term
        n = a
        for _ in range(10_000):
            n += 1.0
            term *= x / n
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(log_prefix))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return math.exp(log_prefix) * h


def chi_square_tail(statistic: float, degrees: int) -> float | None:
    """P(X >= statistic) for a chi-square variable with ``degrees`` degrees of freedom."""
    if statistic is None or degrees is None or degrees <= 0 or math.isnan(statistic):
        return None
    return _upper_gamma_regularized(degrees / 2.0, statistic / 2.0)


@F.pandas_udf(T.DoubleType())
def chi_square_p_value(statistic: pd.Series, degrees: pd.Series) -> pd.Series:
    return pd.Series(
        [chi_square_tail(s, int(d)) if pd.notna(s) and pd.notna(d) else None for s, d in zip(statistic, degrees)],
        dtype="float64",
    )


def chi_square_independence(cells: DataFrame, row: str, col: str, count: str) -> DataFrame:
    """Pearson chi-square test of independence from a table of non-zero cell counts.

    Uses statistic = N x (sum over non-zero cells of O^2 / (row total x column
    total) - 1), which equals the sum of (O - E)^2 / E over all cells, zero
    cells included, without building them.  One row: statistic, degrees,
    p_value, cramers_v, total.
    """
    row_totals = cells.groupBy(row).agg(F.sum(count).alias("_row_total"))
    col_totals = cells.groupBy(col).agg(F.sum(count).alias("_col_total"))
    joined = cells.join(row_totals, row).join(col_totals, col)
    ratio = F.col(count).cast("double") * F.col(count).cast("double") / (
        F.col("_row_total").cast("double") * F.col("_col_total").cast("double")
    )
    summary = joined.agg(
        F.sum(count).cast("bigint").alias("total"),
        F.countDistinct(row).alias("_rows"),
        F.countDistinct(col).alias("_cols"),
        F.sum(ratio).alias("_ratio"),
    )
    statistic = F.col("total").cast("double") * (F.col("_ratio") - F.lit(1.0))
    shaped = summary.select(
        F.greatest(statistic, F.lit(0.0)).alias("statistic"),
        ((F.col("_rows") - 1) * (F.col("_cols") - 1)).cast("bigint").alias("degrees"),
        F.least(F.col("_rows"), F.col("_cols")).alias("_small"),
        "total",
    )
    cramers = F.when(
        (F.col("total") > 0) & (F.col("_small") > 1),
        F.sqrt(F.col("statistic") / (F.col("total") * (F.col("_small") - 1))),
    )
    return shaped.select(
        "statistic",
        "degrees",
        chi_square_p_value(F.col("statistic"), F.col("degrees")).alias("p_value"),
        cramers.alias("cramers_v"),
        "total",
    )


def least_squares_two(df: DataFrame, y: str, x1: str, x2: str) -> DataFrame:
    """Ordinary least squares of ``y`` on an intercept, ``x1`` and ``x2``.

    Solves the centred normal equations from population (co)variances, which
    Spark accumulates stably per partition and merges.  One row per term
    ('intercept', x1, x2) with the coefficient, the fit's R^2 and the row
    count.  Coefficients are null when the predictors are collinear.
    """
    yd, ad, bd = (F.col(c).cast("double") for c in (y, x1, x2))
    s = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(yd).alias("my"),
        F.avg(ad).alias("ma"),
        F.avg(bd).alias("mb"),
        F.var_pop(ad).alias("saa"),
        F.var_pop(bd).alias("sbb"),
        F.covar_pop(ad, bd).alias("sab"),
        F.covar_pop(ad, yd).alias("say"),
        F.covar_pop(bd, yd).alias("sby"),
        F.var_pop(yd).alias("syy"),
    )
    det = F.col("saa") * F.col("sbb") - F.col("sab") * F.col("sab")
    solvable = det > F.lit(1e-12) * (F.col("saa") * F.col("sbb"))
    b1 = F.when(solvable, (F.col("say") * F.col("sbb") - F.col("sab") * F.col("sby")) / det)
    b2 = F.when(solvable, (F.col("saa") * F.col("sby") - F.col("sab") * F.col("say")) / det)
    fitted = s.select("n", "my", "ma", "mb", "say", "sby", "syy", b1.alias("b1"), b2.alias("b2"))
    intercept = F.col("my") - F.col("b1") * F.col("ma") - F.col("b2") * F.col("mb")
    r2 = F.when(F.col("syy") > 0, (F.col("b1") * F.col("say") + F.col("b2") * F.col("sby")) / F.col("syy"))
    terms = F.array(
        F.struct(F.lit("intercept").alias("term"), intercept.alias("coefficient")),
        F.struct(F.lit(x1).alias("term"), F.col("b1").alias("coefficient")),
        F.struct(F.lit(x2).alias("term"), F.col("b2").alias("coefficient")),
    )
    exploded = fitted.select(F.explode(terms).alias("t"), r2.alias("r2"), F.col("n").alias("rows"))
    return exploded.select(
        F.col("t.term").alias("term"),
        F.col("t.coefficient").cast("double").alias("coefficient"),
        F.col("r2").cast("double"),
        F.col("rows").cast("bigint"),
    )


def seasonal_trend(series: DataFrame, groups: list[str], level: str, time: str, value: str) -> DataFrame:
    """Ordinary least squares of ``value`` per group: one free level for each value of ``level``, and one slope in ``time``.

    Taking each level's means from its rows leaves a fit through the origin, so
    the slope follows from sums, which Spark adds up in parts.  Returns one row per
    group and level: ``groups``, ``level``, ``_time`` and ``_value`` (means of the
    level) and ``_slope``; the model's value at t is ``_value + _slope * (t - _time)``.
    The slope is null where no level has two times.
    """
    t, y = F.col(time).cast("double"), F.col(value).cast("double")
    levels = series.groupBy(*groups, level).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(t).alias("_time"), F.avg(y).alias("_value"),
        F.var_pop(t).alias("_tt"), F.covar_pop(t, y).alias("_ty"),
    )
    slopes = levels.groupBy(*groups).agg(
        F.try_divide(F.sum(F.col("_n") * F.col("_ty")), F.sum(F.col("_n") * F.col("_tt"))).alias("_slope")
    )
    return levels.join(slopes, groups).select(*groups, level, "_time", "_value", "_slope")


def share(part: Column, whole: Column) -> Column:
    return F.when(whole != 0, part / whole)
