"""Grouped totals with the mart's rules for null keys and empty sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quench.functions.aggregates import total_liters, total_money, total_units


def drop_null_keys(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Rows whose every grouping key is present; a null key never forms a group."""
    condition = None
    for key in keys:
        col = F.col(key) if isinstance(key, str) else key
        test = col.isNotNull()
        condition = test if condition is None else condition & test
    return df if condition is None else df.where(condition)


def grouped_totals(
    df: DataFrame,
    keys: Sequence[str],
    units: Sequence[str] = (),
    liters: Sequence[str] = (),
    money: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Sum measures per group, dropping null keys; an all-null group sums to 0.

    ``units`` are whole-number measures (bigint totals), ``liters`` are summed
    exactly and returned as doubles, ``money`` as decimal(38,2).  Spark runs the
    sum as a partial aggregate before the shuffle, so a hot key costs one row
    per map task, not one row per sale.
    """
    aggs = (
        [total_units(F.col(c)).alias(c) for c in units]
        + [total_liters(F.col(c)).alias(c) for c in liters]
        + [total_money(F.col(c)).alias(c) for c in money]
        + list(extra)
    )
    return drop_null_keys(df, keys).groupBy(*keys).agg(*aggs)
