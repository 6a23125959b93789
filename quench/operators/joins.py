"""Join strategy for joins between two tables that both grow with the data.

Invoice headers and invoice lines (and tables derived from them) are joined
with a sort-merge join on the key: both sides are shuffled on the key and each
task merges one key range, spilling to disk when needed, and adaptive execution
splits a skewed key range over several tasks.  A broadcast would instead be
sized from the compressed file size, built on the driver and copied to every
executor, which does not hold once a side is larger than memory.  Joins to the
fixed catalogs (products, prices, staff) are left to the planner, which
broadcasts them only when their measured size is under
``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fact_join(left: DataFrame, right: DataFrame, on: str | list[str] | Column, how: str = "inner") -> DataFrame:
    """``left.join(right, on, how)`` as a sort-merge join on the key."""
    return left.join(right.hint("merge"), on, how)


def spread_join(
    rows: DataFrame, catalog: DataFrame, key: str, spread_by: str, how: str = "inner",
    slices: int = 8, condition: Column | None = None,
) -> DataFrame:
    """``rows.join(catalog, key, how)`` with the rows of each key spread over ``slices`` parts.

    A row's part comes from its ``spread_by`` value, and each catalog row is
    repeated for every part.  If the catalog is too large to broadcast, both
    sides are shuffled for this join alone, whatever made them, and adaptive
    execution can then split a part that is still large.  ``condition`` is an
    extra test on a row and its catalog entry.
    """
    parts = catalog.withColumnRenamed(key, "_key").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))
    )
    spread = rows.withColumn("_slice", F.pmod(F.xxhash64(spread_by), F.lit(slices)).cast("int"))
    same = (F.col(key) == F.col("_key")) & (F.col("_slice") == F.col("_part"))
    return spread.join(parts, same if condition is None else same & condition, how).drop("_key", "_part", "_slice")
