"""Counting pairs of items that occur together in the same group (market baskets).

The support threshold prunes first: an item on fewer than ``min_groups``
groups cannot be part of a pair that reaches it, so only frequent items enter
the self-join (the first step of Apriori).

A group's pairs are not produced under one join key.  Each group's distinct
frequent items are numbered in item order and cut into blocks of at most
``block_size`` items, and the self-join is keyed by the group and a pair of
blocks ``(i, j)`` with ``i <= j``.  An item in block ``i`` is copied once per
partner block, so a group of ``k`` items is copied ``ceil(k / block_size)``
times and every join key yields at most ``block_size ** 2`` pairs.  Ordinary
baskets fit in one block and are not copied; a basket holding a large part of
the catalog is spread over many keys, and so over many tasks, instead of being
expanded in one.  Each unordered pair is produced once per group that holds
it, and the pair counts are summed with a partial aggregate before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quench.operators.joins import fact_join

BLOCK_SIZE = 1024


def frequent_pairs(
    df: DataFrame, group: str, item: str, min_groups: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Unordered pairs (item_a < item_b) found together in at least ``min_groups`` groups.

    Returns ``item_a, item_b, groups, support`` where support is ``groups`` over
    the number of groups with at least one non-null item.
    """
    if block_size < 1:
        raise ValueError("block_size must be positive")
    # Partitioned once on the group: the distinct, the semi-join with the
    # frequent items and the numbering within each group reuse it.
    baskets = (
        df.where(F.col(item).isNotNull() & F.col(group).isNotNull())
        .select(group, item)
        .repartition(group)
        .distinct()
    )
    counts = baskets.groupBy(item).agg(F.count(F.lit(1)).alias("_groups"))
    frequent = counts.where(F.col("_groups") >= min_groups).select(item)
    kept = baskets.join(frequent, item, "left_semi")

    position = F.row_number().over(Window.partitionBy(group).orderBy(item)) - 1
    size = F.count(F.lit(1)).over(Window.partitionBy(group))
    placed = kept.select(
        group,
        item,
        F.floor(position / block_size).cast("int").alias("_block"),
        F.ceil(size / block_size).cast("int").alias("_blocks"),
    )
    # The lower block of a pair comes from the left, the higher from the right.
    left = placed.select(
        group,
        F.col(item).alias("item_a"),
        F.col("_block").alias("_i"),
        F.explode(F.sequence(F.col("_block"), F.col("_blocks") - 1)).alias("_j"),
    )
    right = placed.select(
        group,
        F.col(item).alias("item_b"),
        F.explode(F.sequence(F.lit(0), F.col("_block"))).alias("_i"),
        F.col("_block").alias("_j"),
    )
    # Items are numbered in item order, so within a block pair (i < j) every
    # left item is below every right item, and within one block the order
    # test keeps each unordered pair once.
    pairs = fact_join(left, right, [group, "_i", "_j"]).where(F.col("item_a") < F.col("item_b"))
    totals = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("groups"))
    all_groups = baskets.agg(F.countDistinct(group).alias("n")).scalar()
    return totals.where(F.col("groups") >= min_groups).withColumn(
        "support", F.col("groups").cast("double") / all_groups.cast("double")
    )
