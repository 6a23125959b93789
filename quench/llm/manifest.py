"""A Merkle tree over the rows of a dataset, with proofs that a row belongs to it.

Rows are leaves, in order within their group.  Runs of ``RUN`` nodes become
parents until one node a group is left, and the groups' nodes become the root in
the same way.  A parent keeps copies of its hash state from before each child.
To see what another value in one place would make of the root, the state from
before that place goes on with the value and the siblings to its right, so those
to the left are never hashed again.

The tree is built in blocks of consecutive nodes, each in one task, whose roots are
the nodes of the next storey.  On the way down, each block gets the rest of the
path from its own root to the top.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quench.llm.frames import stored

#: Children of a parent, and levels of the tree that one task builds.
RUN, LEVELS = 2, 12
#: Siblings to the left and right of a node and of each of its parents, as text in order.
PATH = "array<struct<left string, right string>>"
NODE = "family string, position long, n long, node string"
ABOVE = f"family string, position long, subroot string, path {PATH}"


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of the values in a row: each as its length in UTF-8 bytes, ``:`` and its text, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


class Tree:
    """Levels of a tree over ``nodes``, with the hash states of all parents before each child.

    It ends with one node, or after ``levels`` levels if that is given.
    """

    def __init__(self, nodes: list[str], levels: int | None = None):
        self.levels, self.states = [nodes], []
        while len(self.levels[-1]) > 1 if levels is None else len(self.states) < levels:
            states, parents = [], []
            for at in range(0, len(self.levels[-1]), RUN):
                state = hashlib.sha256()
                for child in self.levels[-1][at : at + RUN]:
                    states.append(state.copy())
                    state.update(child.encode())
                parents.append(state.hexdigest())
            self.states.append(states)
            self.levels.append(parents)

    def path(self, at: int) -> list[tuple[str, str]]:
        """Siblings to the left and right of leaf ``at`` and of its parents."""
        found = []
        for nodes in self.levels[:-1]:
            first = at - at % RUN
            found.append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + RUN])))
            at //= RUN
        return found

    def fold(self, at: int, leaf: str) -> str:
        """The top node if leaf ``at`` were ``leaf``."""
        for nodes, states in zip(self.levels, self.states, strict=False):
            state = states[at].copy()
            state.update("".join([leaf, *nodes[at + 1 : at - at % RUN + RUN]]).encode())
            leaf, at = state.hexdigest(), at // RUN
        return leaf


class Above:
    """The path from a block's root to the top of the tree, with the hash states before the nodes on it."""

    def __init__(self, path: list[dict]):
        self.siblings = "".join(step["left"] + step["right"] for step in path)
        self.steps = [(hashlib.sha256(step["left"].encode()), step["right"]) for step in path]

    def fold(self, node: str) -> str:
        for before, right in self.steps:
            state = before.copy()
            state.update((node + right).encode())
            node = state.hexdigest()
        return node


def numbered(rows: DataFrame, family: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``position`` in their family by ``order``, from 0, and ``n``, the rows of the family.

    Rows are sorted across all tasks and counted within each, and small tables of
    counts tell how many come before.  They are written once, so positions stay
    the same when a task is repeated.
    """
    names = rows.columns

    def run(batches):
        part, last, count = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            family_of = batch.column(family)
            values = family_of.dictionary_encode().indices.to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, int)
            if not len(starts):
                continue
            at = np.arange(len(values)) - np.repeat(starts, np.diff([*starts, len(values)]))
            if family_of[0].as_py() == last:
                at[: starts[1] if len(starts) > 1 else None] += count
            last, count = family_of[-1].as_py(), int(at[-1]) + 1
            made = [pa.array([part] * len(values), pa.int32()), pa.array(at, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], [*names, "_part", "_at"])

    fields = [*rows.schema, T.StructField("_part", T.IntegerType()), T.StructField("_at", T.LongType())]
    ordered = rows.repartitionByRange(family, *order).sortWithinPartitions(family, *order)
    placed = stored(ordered.mapInArrow(run, T.StructType(fields)), "numbered")
    whole = Window.partitionBy(family)
    counts = placed.groupBy(family, "_part").agg(F.count("*").alias("_n")).select(
        family, "_part", F.sum("_n").over(whole).alias("n"), (F.sum("_n").over(whole.orderBy("_part")) - F.col("_n")).alias("_before")
    )
    return placed.join(counts, [family, "_part"]).select(*names, (F.col("_before") + F.col("_at")).alias("position"), "n")


def _block(levels: int) -> Column:
    return F.expr(f"position div {RUN**levels}")


def _tree(nodes: pa.Table, levels: int) -> tuple[pa.Table, Tree]:
    """The nodes of a block in order, and its tree: up to the next storey, or to the top if the family has no more blocks."""
    nodes = nodes.sort_by("position")
    return nodes, Tree(nodes.column("node").to_pylist(), levels if nodes.column("n")[0].as_py() > RUN**levels else None)


def _roots(nodes: DataFrame, levels: int) -> DataFrame:
    """The next storey: the root of every block, as a node of the same family."""

    def run(nodes: pa.Table) -> pa.Table:
        nodes, tree = _tree(nodes, levels)
        family, position, n = (nodes.column(k)[0].as_py() for k in ("family", "position", "n"))
        return pa.table({"family": [family], "position": [position // RUN**levels], "n": [-(-n // RUN**levels)], "node": tree.levels[-1]})

    grouped = nodes.select("family", "position", "n", "node").withColumn("block", _block(levels)).groupBy("family", "block")
    return stored(grouped.applyInArrow(run, NODE), "nodes")


def _storeys(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` and every storey above, up to one node a family."""
    storeys = [nodes]
    while (storeys[-1].agg(F.max("n")).first()[0] or 1) > 1:
        storeys.append(_roots(storeys[-1], levels))
    return storeys


def _with_paths(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Path to the top of every node, given that of their blocks' roots; both with the last node of their family."""

    def run(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, tree = _tree(nodes, levels)
        subroot, rest = above.column("subroot")[0].as_py(), above.column("path")[0].as_py()
        steps = [[{"left": a, "right": b} for a, b in tree.path(k)] + rest for k in range(len(nodes))]
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return pa.table({
            "family": nodes.column("family"), "position": nodes.column("position"),
            "subroot": pa.array([subroot] * len(nodes), pa.string()), "path": pa.array(steps, kind),
        })

    return stored(_beside(nodes.select("family", "position", "n", "node"), above, levels).applyInArrow(run, ABOVE), "paths")


def _beside(nodes: DataFrame, above: DataFrame, levels: int):
    """Every block of ``nodes`` together with the row of ``above`` for its root."""
    blocks = nodes.withColumn("block", _block(levels)).groupBy("family", "block")
    return blocks.cogroup(above.withColumnRenamed("position", "block").groupBy("family", "block"))


def _above(storeys: list[DataFrame], last: DataFrame, levels: int) -> DataFrame:
    """Paths of the roots of all blocks of the lowest storey, from those of the last node of each family."""
    for nodes in reversed(storeys[1:-1]):
        last = _with_paths(nodes, last, levels)
    return last


def prove(
    leaves: DataFrame, family: str, order: str, leaf: str = "leaf", claimed: str = "claimed", levels: int = LEVELS
) -> DataFrame:
    """The tree over ``leaves`` and, for each, its proof and the root that its ``claimed`` digest leads to.

    Leaves of one ``family`` (null is one too) are in ascending order of ``order``, equal
    ones by digest; families are in bytewise order, null first.  Replaces ``claimed`` by
    ``subroot`` (the last node of the family), ``root``, ``proof_sha256`` (digest of all
    siblings on the way to the root) and ``folded_root``, which equals the root if
    and only if ``claimed`` equals the leaf.  Without leaves there are no rows.
    """
    own = [f for f in leaves.schema if f.name != claimed]
    data = leaves.select(
        *(F.col(f"`{f.name}`").alias(f"c{k}") for k, f in enumerate(own)), F.col(order).alias("order"),
        F.coalesce(F.concat(F.lit("="), F.col(family).cast("string")), F.lit("")).alias("family"),
        F.col(leaf).alias("node"), F.col(claimed).alias("claimed"),
    )
    data = stored(numbered(data, "family", ["order", "node"]).drop("order"), "leaves")
    storeys = _storeys(data, levels)
    last = storeys[-1].select(F.lit("").alias("family"), F.col("family").alias("member"), "node")
    last = stored(numbered(last, "family", ["member"]), "subroots")
    upper = _storeys(last, levels)
    top = upper[-1].first()
    crown = upper[-1].select("family", "position", F.lit("").alias("subroot"), F.array().cast(PATH).alias("path"))
    paths = _with_paths(last, _above(upper, crown, levels), levels).select("position", "path").join(last, "position")
    paths = paths.select(F.col("member").alias("family"), F.lit(0).cast("long").alias("position"), F.col("node").alias("subroot"), "path")

    def run(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, tree = _tree(nodes, levels)
        rest = Above(above.column("path")[0].as_py())
        proof = lambda k: hashlib.sha256(("".join(a + b for a, b in tree.path(k)) + rest.siblings).encode()).hexdigest()
        folded = [rest.fold(tree.fold(k, value)) for k, value in enumerate(nodes.column("claimed").to_pylist())]
        made = {"subroot": above.column("subroot")[0].as_py(), "root": top["node"]}
        columns = {f"c{k}": nodes.column(f"c{k}") for k in range(len(own))}
        columns |= {name: pa.array([value] * len(nodes), pa.string()) for name, value in made.items()}
        return pa.table(columns | {"proof_sha256": list(map(proof, range(len(nodes)))), "folded_root": folded})

    added = ["subroot", "root", "proof_sha256", "folded_root"]
    schema = T.StructType([T.StructField(f"c{k}", f.dataType) for k, f in enumerate(own)] + [T.StructField(n, T.StringType()) for n in added])
    proved = _beside(data, _above(storeys, paths, levels), levels).applyInArrow(run, schema)
    return proved.withColumnsRenamed({f"c{k}": f.name for k, f in enumerate(own)})
