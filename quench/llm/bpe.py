"""Byte-level BPE encoding and decoding with segment trees over byte positions.

A text is split by the vocabulary's pattern, and each piece is merged on its
own.  The leaves of a piece's tree stand for its byte positions and hold the
rank of the pair that starts there; every node holds the leftmost minimum of its
leaves, so the root names the next merge.  A merge changes the pairs of the live
neighbours only, three leaves, and each change climbs the tree in a logarithmic
number of steps.  Trees of many pieces are kept side by side in arrays and take
their merges together, and pieces seen before are looked up.
"""

from __future__ import annotations

import base64
import os
import sys

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quench.llm.frames import add_columns

#: Split pattern that belongs to the rank files.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces whose ids a worker remembers; with more, it forgets all and starts anew.
REMEMBERED = 400_000
#: Leaves of the trees that are merged together.
TREE_LEAVES = 1 << 15
NONE = np.int64(1) << 62


class ByteCodec:
    """Encoder and decoder for one vocabulary, given as the rank of each token's bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.pairs.tolist()], np.int64)
        self.known: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str, pattern: str = PATTERN) -> ByteCodec:
        """Read a rank file: a line for each token with its base64 bytes and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}, pattern)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def pieces(self, text: str) -> list[str]:
        """The matches of the split pattern in ``text``."""
        return regex.findall(self.pattern, text)

    def learn(self, pieces: list[list[str]]) -> dict[str, bytes]:
        """Ids of every piece in ``pieces`` as 32-bit integers, encoding those not remembered."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        by_bits: dict[int, list[str]] = {}
        for piece in set().union(*pieces).difference(self.known):
            raw = piece.encode()
            if (rank := self.ranks.get(raw)) is None:
                by_bits.setdefault((len(raw) - 1).bit_length(), []).append(piece)
            else:
                self.known[piece] = rank.to_bytes(4, sys.byteorder)
        for bits, same in by_bits.items():  # pieces whose trees have the same size
            step = max(1, TREE_LEAVES >> bits)
            for at in range(0, len(same), step):
                part = same[at : at + step]
                self.known.update(zip(part, self.merge([p.encode() for p in part], bits), strict=True))
        return self.known

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        pieces = [self.pieces(t) for t in texts]
        ids = self.learn(pieces).__getitem__
        return [np.frombuffer(b"".join(map(ids, p)), np.int32) for p in pieces]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair makes, or NONE; an id of -1 has no pairs."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (right >= 0) & (left >= 0), self.merged[at], NONE)

    def merge(self, pieces: list[bytes], bits: int) -> list[bytes]:
        """Ids of ``pieces`` of at most ``2 ** bits`` bytes, for ``bits`` over 0."""
        n, width = len(pieces), 1 << bits
        row = width + 1  # one place more than bytes: the neighbour of the outermost tokens
        lengths = np.fromiter(map(len, pieces), np.int64, n)
        ids = np.full((n, row), -1, np.int64)
        ids[:, :width][np.arange(width) < lengths[:, None]] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        rank = self._rank(ids[:, :-1], ids[:, 1:])
        tree = np.full((n, 2 * width), NONE)
        tree[:, width:] = np.where(rank < NONE, rank << bits | np.arange(width), NONE)
        for level in range(bits - 1, -1, -1):
            low = tree[:, 2 << level : 4 << level]
            tree[:, 1 << level : 2 << level] = np.minimum(low[:, ::2], low[:, 1::2])
        after = np.tile(np.arange(1, row + 1), n)
        before = np.tile(np.arange(-1, width), n)
        before[::row] = width
        ids, tree = ids.ravel(), tree.ravel()
        rows = np.arange(n)
        while True:
            best = tree.take(rows * (2 * width) + 1)
            alive = best < NONE
            rows, best = rows[alive], best[alive]
            if not len(rows):
                break
            place, root = rows * row, rows * (2 * width)
            at = best & (width - 1)
            gone = after.take(place + at)
            right, left = after.take(place + gone), before.take(place + at)
            merged = best >> bits
            ids[place + at], ids[place + gone] = merged, -1
            after[place + at], before[place + right] = right, at
            right_rank = self._rank(merged, ids.take(place + right))
            left_rank = self._rank(ids.take(place + left), merged)
            first = left == width  # no left neighbour: that update repeats the one of the pair itself
            leaf = np.concatenate([at, gone, np.where(first, at, left)])
            rank = np.concatenate([right_rank, np.full(len(rows), NONE), np.where(first, right_rank, left_rank)])
            root, node = np.tile(root, 3), leaf + width
            tree[root + node] = np.where(rank < NONE, rank << bits | leaf, NONE)
            for _ in range(bits):
                node >>= 1
                low = root + 2 * node
                tree[root + node] = np.minimum(tree.take(low), tree.take(low + 1))
        live = ids >= 0
        stops = (4 * np.cumsum(live.reshape(n, row).sum(axis=1))).tolist()
        out = ids[live].astype(np.int32).tobytes()
        return [out[a:b] for a, b in zip([0, *stops], stops, strict=False)]


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(documents: DataFrame, ranks_path: str, text: str = "text", decoded: bool = False) -> DataFrame:
    """``documents`` with ``ids``, the token ids of the whole text, in an array.

    With ``decoded``, the bytes that the ids stand for are added too.  A null or
    empty text has no ids.  Columns named ``ids`` or ``decoded`` are replaced.
    """
    codec = documents.sparkSession.sparkContext.broadcast(ByteCodec.load(ranks_path))

    def run(texts: pa.Array) -> list:
        ids = codec.value.encode(texts.fill_null("").to_pylist())
        stops = np.cumsum([0, *map(len, ids)])
        made = [pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(np.concatenate(ids)))]
        return made + [pa.array(map(codec.value.decode, ids), pa.binary())] * decoded

    return add_columns(documents, text, "ids array<int>" + ", decoded binary" * decoded, run)


def decode(encoded: DataFrame, ranks_path: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that the token ids stand for; null ids give no bytes."""
    codec = encoded.sparkSession.sparkContext.broadcast(ByteCodec.load(ranks_path))
    schema = [f for f in encoded.schema if f.name != "decoded"]

    def run(batches):
        for batch in batches:
            made = pa.array([codec.value.decode(np.array(x or [], np.int32)) for x in batch.column(ids).to_pylist()], pa.binary())
            kept = [f.name for f in schema]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in kept] + [made], [*kept, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*schema, T.StructField("decoded", T.BinaryType())]))
