"""Aggregate expressions with the mart's null rules.

Sums skip nulls and give 0 for a group without any non-null value.  Liters are
summed as decimals and returned as doubles, so totals do not depend on how the
rows are partitioned or ordered.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LITERS_DECIMAL = "decimal(38,6)"
MONEY = "decimal(38,2)"


def total_units(col: Column) -> Column:
    """Sum of a whole-number measure, 0 when nothing is summed."""
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def total_liters(col: Column) -> Column:
    """Exact sum of a liters measure as a double, 0 when nothing is summed."""
    return F.coalesce(F.sum(col.cast(LITERS_DECIMAL)), F.lit(0)).cast("double")


def total_money(col: Column) -> Column:
    """Sum of a money measure as decimal(38,2), 0 when nothing is summed."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


def sum_money_or_null(col: Column) -> Column:
    """Sum of a money measure as decimal(38,2), null when nothing is summed."""
    return F.sum(col).cast(MONEY)
