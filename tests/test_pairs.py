"""Frequent pairs against a brute-force count, with baskets spread over several blocks."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from quench.operators.pairs import frequent_pairs


def brute_force(rows, min_groups):
    baskets = {}
    for group, item in rows:
        if group is not None and item is not None:
            baskets.setdefault(group, set()).add(item)
    item_groups = Counter(i for items in baskets.values() for i in items)
    frequent = {i for i, n in item_groups.items() if n >= min_groups}
    pairs = Counter(
        pair for items in baskets.values() for pair in itertools.combinations(sorted(items & frequent), 2)
    )
    return sorted(
        (a, b, n, n / len(baskets)) for (a, b), n in pairs.items() if n >= min_groups
    )


def made_up_baskets(seed):
    """Baskets made up for the test: one basket holds most of the items, lines repeat, keys go missing."""
    rng = random.Random(seed)
    rows = [(0, item) for item in range(40)] + [(0, 7), (0, 7)]
    for group in range(1, 60):
        rows += [(group, rng.randrange(40)) for _ in range(rng.randrange(1, 9))]
    rows += [(None, 3), (61, None), (62, 5), (62, 5)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("block_size", [1, 3, 7, 1024])
def test_pairs_match_brute_force(spark, block_size):
    rows = made_up_baskets(block_size)
    df = spark.createDataFrame(rows, "g bigint, i bigint")
    got = sorted(tuple(r) for r in frequent_pairs(df, "g", "i", 3, block_size).collect())
    expected = brute_force(rows, 3)
    assert [g[:3] for g in got] == [e[:3] for e in expected]
    assert all(g[3] == pytest.approx(e[3]) for g, e in zip(got, expected))


def test_large_basket_is_split_over_block_pairs(spark):
    # A single made-up basket of 10 items in blocks of 4 has blocks 0-2 and
    # 6 block pairs; 45 pairs come out once each.
    df = spark.createDataFrame([(1, i) for i in range(10)], "g bigint, i bigint")
    got = frequent_pairs(df, "g", "i", 1, block_size=4).collect()
    assert len(got) == 45
    assert all(r.groups == 1 and r.item_a < r.item_b for r in got)
