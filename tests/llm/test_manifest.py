"""The hash tree against one built level by level over the whole list, with tampered, repeated and null rows."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from quench.llm import manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][k : k + 2]) for k in range(0, len(found[-1]), 2)])
    return found


def siblings(tree: list[list[str]], at: int) -> str:
    found = ""
    for nodes in tree[:-1]:
        first = at - at % 2
        found += "".join(x for k, x in enumerate(nodes[first : first + 2], first) if k != at)
        at //= 2
    return found


@pytest.mark.parametrize("block_levels", [1, 3, 12])
def test_proofs_equal_those_of_a_plain_tree(spark, block_levels):
    sizes = {None: 3, "": 1, "de": 17, "en": 9, "é": 2}
    rows = [(100 * f + k, lang, digest(str(f), str(k // 2)), k % 3 == 0) for f, (lang, n) in enumerate(sizes.items()) for k in range(n)]
    made = spark.createDataFrame(rows, "id long, lang string, leaf string, tampered boolean").repartition(5)
    made = made.withColumn("claimed", F.when(F.col("tampered"), F.sha2("leaf", 256)).otherwise(F.col("leaf"))).withColumn("c0", F.lit(7))
    found = {r.id: r for r in manifest.prove(made, "lang", "id", levels=block_levels).collect()}
    trees = [levels([r[2] for r in own]) for _, own in groupby(rows, key=lambda r: r[1])]
    top = levels([tree[-1][0] for tree in trees])
    assert len(found) == len(rows)
    for key, _, leaf, tampered in rows:
        family, at = divmod(key, 100)
        row = found[key]
        assert (row.leaf, row.c0, row.subroot, row.root) == (leaf, 7, trees[family][-1][0], top[-1][0])
        assert row.proof_sha256 == digest(siblings(trees[family], at), siblings(top, family))
        assert (row.folded_root == row.root) != tampered
        if tampered:
            changed = [r[2] for r in rows if r[0] // 100 == family]
            changed[at] = digest(leaf)
            again = [levels(changed)[-1][0] if k == family else tree[-1][0] for k, tree in enumerate(trees)]
            assert row.folded_root == levels(again)[-1][0]


def test_one_leaf_and_none(spark):
    one = spark.createDataFrame([(1, None, "ab", "ab")], "id long, lang string, leaf string, claimed string")
    row = manifest.prove(one, "lang", "id").first()
    assert (row.subroot, row.root, row.folded_root, row.proof_sha256) == ("ab", "ab", "ab", digest())
    assert manifest.prove(one.where("id = 2"), "lang", "id").collect() == []


def test_row_digest_tells_null_from_empty(spark):
    made = spark.createDataFrame([(1, None, "é"), (1, "", "é")], "a long, b string, c string")
    found = [r[0] for r in made.select(manifest.row_digest([F.col(c) for c in made.columns])).collect()]
    assert found == [digest("1:1", "-", "2:é"), digest("1:1", "0:", "2:é")]
