"""Shards of nearly equal bytes, by a histogram sort.

Documents are ordered by a hash of their text, then by doc_id, so that equal
texts are neighbours.  Each round counts the exact bytes and rows between probes
over all partitions, and places new probes among the keys that lie around each
wanted boundary, until it is within tolerance or a single row or text is left
there.  Only then do documents move, once, each to its final place.

A shard is cut into parts, which tasks number on their own, as the counts tell
how many rows lie before each part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quench.llm.frames import free_name, stored

#: Probes around each boundary in a round, and around all of them unless two for each are more.
PROBES, ALL_PROBES = 64, 1 << 18
KEY = np.dtype([("hash", np.int64), ("id", np.int64)])
LEAST = -(2**63)
#: Keys as numbers: the distance between two hashes, and the end of all keys.
TEXT, END = 1 << 64, 1 << 128


def _number(key: tuple[int, int]) -> int:
    return (key[0] + 2**63 << 64) + key[1] + 2**63


def _key(number: int) -> tuple[int, int]:
    return (number >> 64) - 2**63, (number & 2**64 - 1) - 2**63


def _places(hashes: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each key the number of ``bounds``, which are sorted, that are not above it."""
    at = np.searchsorted(bounds["hash"], hashes, "left")
    end = np.searchsorted(bounds["hash"], hashes, "right")
    for k in np.flatnonzero(end > at):  # keys with the hash of a bound
        at[k] += np.searchsorted(bounds["id"][at[k] : end[k]], ids[k], "right")
    return at


def _histogram(keys: DataFrame, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and rows of ``keys`` (hash, id, size) below each bound and in all, and the extent of the keys up to there.

    The extent is the least and greatest hash and id between a bound and the one before it.
    """
    n = len(bounds) + 1
    ends = np.iinfo(np.int64)

    def count(batches):
        total = np.zeros((2, n), np.int64)
        low, high = np.full((2, n), ends.max), np.full((2, n), ends.min)
        for batch in batches:
            hashes, ids, sizes = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            place = _places(hashes, ids, bounds)
            np.add.at(total[0], place, sizes)
            total[1] += np.bincount(place, minlength=n)
            for k, values in enumerate((hashes, ids)):
                np.minimum.at(low[k], place, values)
                np.maximum.at(high[k], place, values)
        seen = np.flatnonzero(total[1])
        columns = (seen, *total[:, seen], *low[:, seen], *high[:, seen])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names)

    names = ["place", "bytes", "rows", "low_hash", "low_id", "high_hash", "high_id"]
    counts = keys.select("hash", "id", "size").mapInArrow(count, ", ".join(f"{x} long" for x in names))
    total, extent = np.zeros((2, n), np.int64), np.zeros((n, 4), np.int64)
    sums = [F.sum(x) for x in names[1:3]] + [F.min(x) for x in names[3:5]] + [F.max(x) for x in names[5:]]
    for place, size, rows, *keys_there in counts.groupBy("place").agg(*sums).collect():  # a row for each bound at most
        total[:, place], extent[place] = (size, rows), keys_there
    return np.cumsum(total, axis=1), extent


def _splitters(keys: DataFrame, targets: list[int], slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys below which the bytes in ``targets`` lie, within ``slack`` if rows allow, and the rows below each.

    Bounds lie between texts, and among the copies of one text only where both of its ends are further
    from the target than ``slack`` and a copy's size.
    """
    spans = dict.fromkeys(targets, (0, END, TEXT))  # where to look, and in which steps
    done: dict[int, tuple[int, int]] = {}
    while spans:
        probes = max(2, min(PROBES, ALL_PROBES // len(spans)))
        numbers = {
            low + (high - low) // step * k // probes * step for low, high, step in spans.values() for k in range(probes + 1)
        }
        numbers = sorted(numbers - {END})
        (size, rows), extent = _histogram(keys, np.array([_key(x) for x in numbers], KEY))
        numbers.append(END - 1)
        for target, (_, _, step) in list(spans.items()):
            at = int(np.searchsorted(size, target, "right"))  # the first bound above the target
            near = min(at - 1, at, key=lambda k: abs(size[k] - target))
            off, count = abs(size[near] - target), rows[at] - rows[at - 1]
            low_hash, low_id, high_hash, high_id = extent[at].tolist()
            copies = low_hash == high_hash
            whole = copies and (low_id == high_id or step == TEXT and off * count <= size[at] - size[at - 1])
            if off <= slack or count == 1 or whole:
                done[target] = numbers[near], int(rows[near])
                del spans[target]
            elif copies:
                spans[target] = _number((low_hash, low_id)), _number((high_hash, high_id)) + 1, 1
            else:
                spans[target] = _number((low_hash, LEAST)), _number((high_hash, LEAST)) + TEXT, TEXT
    return np.array([_key(done[t][0]) for t in targets], KEY), np.array([done[t][1] for t in targets], np.int64)


def shard_by_bytes(
    documents: DataFrame,
    shards: int,
    doc_id: str = "doc_id",
    text: str = "text",
    overhead: int = 16,
    tolerance: float = 0.002,
    part_bytes: int = 256 << 20,
) -> DataFrame:
    """``documents`` dealt into ``shards`` of nearly equal bytes, with size, shard and slot.

    A document's size is that of its text in UTF-8, null being empty, plus
    ``overhead``.  Boundaries lie within ``tolerance`` of a shard's share of the
    bytes, or at the nearest text.  Rows of a shard have the slots from 0 up to
    its number of rows, in the order of the shard's texts' hashes.  Equal texts
    share a shard, unless a boundary falls among so many copies that keeping them
    together would move it by more than the tolerance and a copy's size.  ``doc_id``
    is an integer; null counts as 0, and rows with equal id and text stay together.
    Columns named size, shard or slot are replaced.
    """
    rest = [c for c in documents.columns if c not in ("size", "shard", "slot")]
    hashed, number, at = (free_name(documents, x) for x in ("_hash", "_id", "_at"))
    sized = documents.select(
        *(f"`{c}`" for c in rest),
        F.xxhash64(F.coalesce(f"`{text}`", F.lit(""))).alias(hashed),
        F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit(0)).alias(number),
        (F.coalesce(F.octet_length(f"`{text}`"), F.lit(0)).cast("long") + overhead).alias("size"),
    )
    keys = stored(sized.select(F.col(hashed).alias("hash"), F.col(number).alias("id"), "size"), "keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    parts = -(-total // (shards * part_bytes)) or 1
    targets = [total * k // (shards * parts) for k in range(1, shards * parts)]
    bounds, below = _splitters(keys, targets, int(total / shards / parts * tolerance)) if total else (np.empty(0, KEY), [])
    below = np.concatenate([[0], below]).astype(np.int64)
    before = below - np.repeat(below[::parts], parts)  # rows of the shard before each of its parts

    def place(hashes, ids):
        import pandas as pd

        part = _places(hashes.to_numpy(), ids.to_numpy(), bounds)
        return pd.DataFrame({"part": part, "before": before[part]})

    placed = sized.withColumn(at, F.pandas_udf(place, "part long, before long")(hashed, number))
    order = Window.partitionBy(f"{at}.part").orderBy(hashed, number)
    return placed.select(
        *(f"`{c}`" for c in rest),
        "size",
        F.floor(F.col(f"{at}.part") / parts).cast("int").alias("shard"),
        (F.col(f"{at}.before") + F.row_number().over(order) - 1).alias("slot"),
    )
