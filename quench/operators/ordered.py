"""Order-dependent operators that stay partitioned.

A running maximum or total over a whole table ordered by one key would, written
as a window without partitioning, pull every row into a single task.  Here the
keys are cut into blocks of equal width, the running value is taken within each
block, and that of all earlier blocks is carried in from a table with one row per
block, which is itself worked through in blocks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quench.operators.joins import spread_join

#: Keys in a block, and so its rows at most.
WIDTH = 1 << 16


def _prefix_before(
    df: DataFrame, key: str, value: str, out: str, width: int, levels: int,
    total: Callable[[str], Column], join: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``out``: ``total`` of ``value`` over all rows with a smaller ``key``, where ``join`` unites two totals."""
    block, highest, carried, local = (f"_{name}_{levels}" for name in ("block", "highest", "carried", "local"))
    blocked = df.withColumn(block, F.floor(F.col(key) / width))
    before = Window.partitionBy(block).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    highs = blocked.groupBy(block).agg(total(value).alias(highest))
    if levels > 1:
        highs = _prefix_before(highs, block, highest, carried, width, levels - 1, total, join)
    else:
        earlier = Window.orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
        highs = highs.withColumn(carried, total(highest).over(earlier))
    joined = blocked.withColumn(local, total(value).over(before)).join(highs.drop(highest), block, "left")
    return joined.withColumn(out, join(F.col(local), F.col(carried))).drop(block, local, carried)


def prefix_max_before(df: DataFrame, key: str, value: str, out: str, width: int = WIDTH, levels: int = 3) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over all rows with a smaller ``key``.

    Keys are distinct integers.  Null when no row has a smaller key.  Each level
    divides the number of blocks by ``width``; those of the last one are ordered
    together, a single one for any 64-bit key.
    """
    return _prefix_before(df, key, value, out, width, levels, F.max, F.greatest)


def prefix_sum_before(df: DataFrame, key: str, value: str, out: str, width: int = WIDTH, levels: int = 3) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows with a smaller ``key``, 0 when there is none.

    Keys are distinct integers, as for :func:`prefix_max_before`.
    """
    both = lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    return _prefix_before(df, key, value, out, width, levels, F.sum, both)


def with_rows_below(df: DataFrame, value: str, out: str, spread_by: str) -> DataFrame:
    """Add ``out``: how many rows of ``df`` have a strictly lower whole number in ``value``; it has no nulls.

    Rows are first counted for each distinct value, running totals are taken over
    these counts, and every row looks up its value.  ``spread_by`` names a column
    that spreads the rows of one frequent value over several tasks.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    below = prefix_sum_before(counts, value, "_rows", out).drop("_rows")
    return spread_join(df, below, value, spread_by)
