"""Token counts of documents that are edited, without encoding them anew.

A document's pieces, which the tokenizer encodes one by one, are the leaves of a
tree in runs; every node holds the characters and tokens below it.  An edit is
found by the characters, and pieces are split anew from just before it until a
boundary agrees with an old one.  Only the pieces between are encoded, and only
the sums above them change.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quench.llm.bpe import ByteCodec
from quench.llm.frames import slices

#: Pieces in a run, on average; a run of four times as many makes the tree anew.
RUN = 32
#: Characters beyond its end that the split pattern looks at to end a piece.
AHEAD = 3


class CountTree:
    """Characters and tokens of a text by its pieces, kept up to date under edits."""

    def __init__(self, codec: ByteCodec, text: str, pieces: list[str] | None = None):
        self.codec, self.text, self.encoded = codec, text, 0
        self.pattern = regex.compile(codec.pattern)
        pieces = codec.pieces(text) if pieces is None else pieces
        self._build(*self._count(pieces))

    def _count(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        n = len(pieces)
        try:
            tokens = np.fromiter(map(len, map(self.codec.known.__getitem__, pieces)), np.int64, n) // 4
        except KeyError:
            tokens = np.fromiter(map(len, map(self.codec.learn([pieces]).__getitem__, pieces)), np.int64, n) // 4
        return np.fromiter(map(len, pieces), np.int64, n), tokens

    def _build(self, chars: np.ndarray, tokens: np.ndarray) -> None:
        at = np.arange(0, max(1, len(chars)), RUN)
        self.pieces, self.changed, self.count = (chars, tokens), {}, len(at)
        self.leaves = 1 << (len(at) - 1).bit_length()
        self.sums = np.zeros((2 * self.leaves, 2), np.int64)
        if len(chars):
            self.sums[self.leaves : self.leaves + len(at), 0] = np.add.reduceat(chars, at)
            self.sums[self.leaves : self.leaves + len(at), 1] = np.add.reduceat(tokens, at)
        level = self.leaves
        while level > 1:
            self.sums[level // 2 : level] = self.sums[level : 2 * level].reshape(-1, 2, 2).sum(axis=1)
            level //= 2

    @property
    def tokens(self) -> int:
        """Tokens of the whole text."""
        return int(self.sums[1, 1])

    def _run(self, run: int) -> tuple[np.ndarray, np.ndarray]:
        """Characters and tokens of the pieces in a run."""
        if run in self.changed:
            return self.changed[run]
        return tuple(x[run * RUN : run * RUN + RUN] for x in self.pieces)

    def _set(self, run: int, chars: np.ndarray, tokens: np.ndarray) -> None:
        self.changed[run] = chars, tokens
        node = run + self.leaves
        change = np.array([chars.sum(), tokens.sum()]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def _find(self, char: int) -> tuple[int, int]:
        """The run that holds place ``char`` of the text, and where this run begins."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if char >= start + self.sums[node, 0] and self.sums[node + 1, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.leaves, start

    def edit(self, start: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``start`` on by ``inserted``; ranges beyond the text are cut to it."""
        start = min(max(start, 0), len(self.text))
        removed = min(max(removed, 0), len(self.text) - start)
        self.text = self.text[:start] + inserted + self.text[start + removed :]
        grown = len(inserted) - removed
        # The last piece boundary that the edit can't have moved.
        first, begin = self._find(max(0, start - AHEAD))
        ends = begin + np.cumsum(self._run(first)[0])
        whole = int(np.searchsorted(ends, start - AHEAD, "right"))
        at = begin if whole == 0 else int(ends[whole - 1])
        # Pieces from there on, until one ends where an old piece behind the edit did.
        last, stop, pieces = first, at, []
        while True:
            before = stop - grown  # the same place in the old text, once behind the edit
            while before > (ends[-1] if len(ends) else begin) and last + 1 < self.count:
                begin, last = int(ends[-1]) if len(ends) else begin, last + 1
                ends = begin + np.cumsum(self._run(last)[0])
            cut = int(np.searchsorted(ends, before, "right"))
            if stop >= start + len(inserted) and (stop == len(self.text) or before == (ends[cut - 1] if cut else begin)):
                break
            found = self.pattern.match(self.text, stop)
            pieces.append(found[0])
            stop = found.end()
        self.encoded += stop - at
        chars, tokens = self._count(pieces)
        head, tail = self._run(first), self._run(last)
        chars = np.concatenate([head[0][:whole], chars, tail[0][cut:]])
        tokens = np.concatenate([head[1][:whole], tokens, tail[1][cut:]])
        for run in range(first + 1, last + 1):
            self._set(run, chars[:0], tokens[:0])
        self._set(first, chars, tokens)
        if len(chars) > 4 * RUN:
            self._build(*(np.concatenate([self._run(r)[k] for r in range(self.count)]) for k in (0, 1)))


def count_edited(documents: DataFrame, ranks_path: str, text: str = "text", edits: str = "edits") -> DataFrame:
    """``documents`` with the token counts of their texts before and after their edits.

    ``edits`` is an array of (start, removed, inserted): the place in characters, how
    many go, and the text that comes, each applied to the text that the one before
    left.  Adds tokens_before, tokens_after, edited_chars (length of the edited
    text) and encoded_chars (characters encoded for the edits).  A null text is
    empty, null edits are none, and null fields of an edit are 0 or empty.  Columns
    with these names are replaced.
    """
    codec = documents.sparkSession.sparkContext.broadcast(ByteCodec.load(ranks_path))
    new = ["tokens_before", "tokens_after", "edited_chars", "encoded_chars"]
    kept = [f for f in documents.schema if f.name not in new]

    def run(batches):
        for batch in batches:
            for part in slices(batch, text):
                texts = part.column(text).fill_null("").to_pylist()
                pieces = [codec.value.pieces(t) for t in texts]
                codec.value.learn(pieces)
                rows = []
                for t, p, changes in zip(texts, pieces, part.column(edits).to_pylist(), strict=True):
                    tree = CountTree(codec.value, t, p)
                    before = tree.tokens
                    for change in changes or []:
                        start, removed, inserted = (change or dict.fromkeys("abc")).values()
                        tree.edit(start or 0, removed or 0, inserted or "")
                    rows.append((before, tree.tokens, len(tree.text), tree.encoded))
                made = [pa.array(x, pa.int64()) for x in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(f.name) for f in kept] + made, [*(f.name for f in kept), *new])

    schema = T.StructType(kept + [T.StructField(n, T.LongType()) for n in new])
    return documents.mapInArrow(run, schema)
