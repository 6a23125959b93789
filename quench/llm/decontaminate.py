"""Benchmark passages in documents, by a prefix-filtered join of word windows.

A window is found in a document only if all of its words are, so one word of it
is enough to look for: its rarest over all documents, the prefix that full
containment needs.  Where that word occurs, the window's place in the document
is given; it must fit into the text, and its words are then compared in turn.

The benchmark is cut into blocks of bounded size.  Each is sent to all tasks and
held against all documents, which aren't shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quench.llm import words as w
from quench.llm.frames import add_columns

#: Bytes of benchmark text that one block holds, unless a single item is longer.
BLOCK_BYTES = 16 << 20
#: Places that windows may have, held against the text at once.
TRIED = 1 << 20


class Block:
    """Windows of a run of benchmark items, found by their rarest words."""

    def __init__(self, items: list[str], texts: list[str | None], size: int):
        self.items = items
        found = w.find(pa.array(texts, pa.string()), w.PLAIN_WORDS, lower=True)
        self.words = found.hashes
        hashes, owner, first = w.windows(found, size)
        once = ~w.same(w.within(hashes, owner))[1]  # an item may repeat a passage
        self.item, self.first = owner[once], first[once]
        self.length = np.minimum(np.diff(found.stops)[self.item], size)
        self.vocabulary = np.unique(self.words)
        self.counts = np.zeros(len(self.vocabulary), np.int64)

    def occurrences(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are words of the block, and their places in its vocabulary."""
        if not len(self.vocabulary):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        places = np.flatnonzero(self.vocabulary[at] == hashes)
        return places, at[places]

    def order(self, counts: dict[int, int]) -> None:
        """Choose each window's rarest word, given how often the words occur in the documents."""
        rank = np.array([counts.get(k, 0) for k in range(len(self.vocabulary))], np.int64)
        word = np.searchsorted(self.vocabulary, self.words)
        best = np.zeros(len(self.first), np.int64)
        for k in range(1, int(self.length.max(initial=0))):
            inside = np.flatnonzero(k < self.length)
            here = self.first[inside]
            rarer = rank[word[here + k]] < rank[word[here + best[inside]]]
            best[inside[rarer]] = k
        self.offset = best
        token = word[self.first + best]
        self.by_token = np.argsort(token, kind="stable")
        self.bounds = np.searchsorted(token[self.by_token], np.arange(len(self.vocabulary) + 1))

    def search(self, found: w.Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """First word in ``found`` and number of every occurrence of a window, in runs of bounded size."""
        places, token = self.occurrences(found.hashes)
        run = np.cumsum(self.bounds[token + 1] - self.bounds[token]) // TRIED
        edges = [*np.flatnonzero(np.diff(run, prepend=-1)), len(run)]
        for a, b in zip(edges, edges[1:], strict=False):
            yield self._match(found, places[a:b], token[a:b])

    def _match(self, found: w.Words, places: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of the windows whose rarest words stand at ``places``."""
        n = self.bounds[token + 1] - self.bounds[token]
        starts = np.repeat(places, n)
        window = self.by_token[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(self.bounds[token], n)]
        owner = found.texts[starts]
        starts = starts - self.offset[window]
        fits = (starts >= found.stops[owner]) & (starts + self.length[window] <= found.stops[owner + 1])
        starts, window = starts[fits], window[fits]
        for k in range(int(self.length.max(initial=0))):
            inside = k < self.length[window]
            at = np.where(inside, k, 0)
            equal = found.hashes[starts + at] == self.words[self.first[window] + at]
            starts, window = starts[equal], window[equal]
        return starts, window


def _blocks(benchmark: DataFrame, item_id: str, text: str, size: int) -> Iterator[Block]:
    """The items of ``benchmark`` in blocks, read one after the other."""
    items: list[str] = []
    texts: list[str | None] = []
    held = 0
    rows = benchmark.select(F.col(f"`{item_id}`").cast("string"), F.col(f"`{text}`")).where(F.col(f"`{text}`").isNotNull())
    for item, words in rows.toLocalIterator():
        if items and held + len(words) > BLOCK_BYTES:
            yield Block(items, texts, size)
            items, texts, held = [], [], 0
        items.append("" if item is None else item)
        texts.append(words)
        held += len(words)
    yield Block(items, texts, size)


def _with_counts(block: Block, documents: DataFrame, text: str) -> Block:
    """``block`` ordered by how often its words occur in all of ``documents``."""
    sent = documents.sparkSession.sparkContext.broadcast(block)

    def count(batches):
        total = np.zeros(len(sent.value.vocabulary), np.int64)
        for batch in batches:
            for at in range(0, len(batch), 500):
                found = w.find(batch.column(0).slice(at, 500), w.PLAIN_WORDS, lower=True)
                total += np.bincount(sent.value.occurrences(found.hashes)[1], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["word", "n"])

    counts = documents.select(f"`{text}`").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n"))
    block.order(dict(map(tuple, counts.collect())))  # a row for each word of the block at most
    return block


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    size: int = 10,
) -> DataFrame:
    """``documents`` with the words that occur in them as part of a benchmark passage.

    A passage is any run of ``size`` words of a benchmark item; an item with
    fewer words is one passage, and one without words is none.  Words are runs of
    ASCII letters, digits and characters beyond ASCII, and A-Z count as a-z.
    Adds n_words, n_hit (words in any occurrence of a passage), items (distinct
    ids, as text in ascending order, of items with an occurrence) and passages
    (ranges of word numbers from first up to last, itself not included).  A null
    text has no words.  Columns with these names are replaced.
    """
    context = documents.sparkSession.sparkContext
    blocks = [context.broadcast(_with_counts(b, documents, text)) for b in _blocks(benchmark, item_id, item_text, size)]

    def run(texts: pa.Array) -> list:
        found = w.find(texts, w.PLAIN_WORDS, lower=True)
        n = len(found.hashes)
        hit = np.zeros(n, bool)
        items: list[set[str]] = [set() for _ in texts]
        for block in (b.value for b in blocks):
            for starts, window in block.search(found):
                hit |= w.covered(starts, starts + block.length[window], n)
                owner = np.searchsorted(found.stops, starts, "right") - 1
                pairs = np.unique(np.stack([owner, block.item[window]]), axis=1)
                for doc, item in pairs.T.tolist():
                    items[doc].add(block.items[item])
        # Runs of hit words, cut where a text ends.
        edge = np.zeros(n + 1, bool)
        edge[found.stops] = True
        first = np.flatnonzero(hit & (edge[:-1] | ~np.concatenate([[False], hit[:-1]])))
        last = np.flatnonzero(hit & (edge[1:] | ~np.concatenate([hit[1:], [False]]))) + 1
        owner = np.searchsorted(found.stops, first, "right") - 1
        ranges = pa.StructArray.from_arrays(
            [pa.array(x - found.stops[owner], pa.int64()) for x in (first, last)], ["first", "last"]
        )
        return [
            pa.array(np.diff(found.stops), pa.int64()),
            pa.array(w.per_text(hit, found.stops), pa.int64()),
            pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32()), ranges),
        ]

    fields = "n_words long, n_hit long, items array<string>, passages array<struct<first: long, last: long>>"
    return add_columns(documents, text, fields, run)
