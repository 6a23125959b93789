"""A byte-level convolutional network that gives each text a probability of being good.

Learned filters slide over all bytes of a text.  The highest response of each
filter is taken in every chunk, chunks overlap by half and cover the whole text,
and the mean over its chunks goes through a hidden layer into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quench.llm.frames import add_columns, flat

#: Bytes that a filter sees, number of filters, and units of the hidden layer.
WIDTH, FILTERS, HIDDEN = 6, 16, 8
#: Half a chunk in bytes.
HALF = 256
#: Labelled texts that the network learns from, and chunks taken from each, spread evenly over the whole text.
SAMPLE, SAMPLE_CHUNKS = 4000, 8
EPOCHS, GROUP, RATE = 12, 64, 0.01
#: Halves whose responses are held at a time.
HALVES = 512


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Network:
    """``filters`` has a weight for each place in a filter, byte value and filter; 256 stands for what lies outside a text."""

    filters: np.ndarray  # (WIDTH, 257, FILTERS)
    hidden: np.ndarray  # (FILTERS + 1, HIDDEN)
    out: np.ndarray  # (HIDDEN + 1,)

    @classmethod
    def start(cls, rng: np.random.Generator) -> Network:
        """Small random weights; those of the outside stay zero."""
        filters = rng.normal(0, 0.3, (WIDTH, 257, FILTERS))
        filters[:, 256] = 0
        hidden = rng.normal(0, 0.5, (FILTERS + 1, HIDDEN))
        return cls(filters.astype(np.float32), hidden.astype(np.float32), rng.normal(0, 0.5, HIDDEN + 1).astype(np.float32))

    def head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden units and probability of each row of pooled responses."""
        units = np.tanh(pooled @ self.hidden[:-1] + self.hidden[-1])
        return units, _sigmoid(units @ self.out[:-1] + self.out[-1])

    def responses(self, halves: np.ndarray) -> np.ndarray:
        """Highest response of each filter in each half; a row has its bytes and the ``WIDTH - 1`` that follow."""
        total = self.filters[0].take(halves[:, :HALF], axis=0)
        for k in range(1, WIDTH):
            total += self.filters[k].take(halves[:, k : k + HALF], axis=0)
        return total.max(axis=1)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of each text; null and empty ones are a chunk of nothing."""
        rows, owner = halves_of(texts)
        best = np.concatenate([self.responses(rows[at : at + HALVES]) for at in range(0, len(rows), HALVES)])
        # Chunks are neighbouring halves of one text; a text of one half is a chunk alone.
        follows = np.concatenate([owner[1:] == owner[:-1], [False]])
        alone = ~follows & ~np.concatenate([[False], follows[:-1]])
        first = np.flatnonzero(follows | alone)
        chunks = np.maximum(best[first], best[first + follows[first]])
        pooled = np.add.reduceat(np.maximum(chunks, 0), np.searchsorted(owner[first], np.arange(len(texts))), axis=0)
        return self.head(pooled / np.bincount(owner[first])[:, None])[1]


def halves_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of every half chunk with the few that follow, and the text each belongs to; every text has one at least."""
    data, at = flat(texts)
    count = np.maximum(-(-np.diff(at) // HALF), 1)
    owner = np.repeat(np.arange(len(texts)), count)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    padded = np.concatenate([data, np.zeros(HALF + WIDTH, np.uint8)]).astype(np.int16)
    starts = at[owner] + place * HALF
    rows = np.lib.stride_tricks.sliding_window_view(padded, HALF + WIDTH - 1)[starts]
    rows[np.arange(HALF + WIDTH - 1) >= (at[owner + 1] - starts)[:, None]] = 256
    return rows, owner


def fit(chunks: np.ndarray, owner: np.ndarray, labels: np.ndarray, seed: int = 1) -> Network:
    """Learn from ``chunks`` (bytes of ``2 * HALF`` places and the few that follow) of the texts with ``labels`` 0 or 1.

    Each text counts as the mean over its chunks, as in :meth:`Network.score`.  The
    loss is the cross entropy, lowered by gradient steps with momentum and scaling.
    """
    rng = np.random.default_rng(seed)
    net = Network.start(rng)
    weights = [net.filters, net.hidden, net.out]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    stops = np.searchsorted(owner, np.arange(len(labels) + 1))
    if not len(labels):
        net.out[:] = 0
        return net
    share = np.clip(labels.mean(), 0.01, 0.99)
    net.out[-1] = np.log(share / (1 - share))
    for epoch in range(EPOCHS):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), GROUP):
            texts = order[at : at + GROUP]
            which = np.concatenate([np.arange(stops[t], stops[t + 1]) for t in texts])
            part = np.repeat(np.arange(len(texts)), np.diff(stops)[texts])
            rows, size = chunks[which], np.bincount(part)[:, None]
            total = net.filters[0].take(rows[:, : 2 * HALF], axis=0)
            for k in range(1, WIDTH):
                total += net.filters[k].take(rows[:, k : k + 2 * HALF], axis=0)
            place = total.argmax(axis=1)
            best = np.take_along_axis(total, place[:, None], axis=1)[:, 0]
            pooled = np.zeros((len(texts), FILTERS), np.float32)
            np.add.at(pooled, part, np.maximum(best, 0))
            pooled /= size
            units, score = net.head(pooled)
            off = ((score - labels[texts]) / len(texts)).astype(np.float32)
            to_units = off[:, None] * net.out[:-1] * (1 - units**2)
            to_best = (to_units @ net.hidden[:-1].T / size)[part] * (best > 0)
            slopes = [np.zeros_like(w) for w in weights]
            for k in range(WIDTH):
                seen = np.take_along_axis(rows, place + k, axis=1)
                np.add.at(slopes[0][k], (seen, np.arange(FILTERS)), to_best)
            slopes[0][:, 256] = 0
            slopes[1][:] = np.vstack([pooled.T @ to_units, to_units.sum(axis=0)])
            slopes[2][:] = np.append(units.T @ off, off.sum())
            step += 1
            rate = RATE * (1 - epoch / EPOCHS)
            for w, g, m, v in zip(weights, slopes, mean, square, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def _sampled_chunks(texts: pa.Array) -> list:
    """Up to ``SAMPLE_CHUNKS`` chunks of each text, the first and last among them, as numbers in a row."""
    rows, owner = halves_of(texts)
    stops, found, lengths = np.searchsorted(owner, np.arange(len(texts) + 1)), [], [0]
    for first, last in zip(stops, stops[1:], strict=False):
        starts = np.unique(np.linspace(first, max(last - 2, first), SAMPLE_CHUNKS).astype(int))
        second = np.minimum(starts + 1, last - 1)
        tail = np.where((starts + 1 < last)[:, None], rows[second], np.int16(256))
        found.append(np.hstack([rows[starts, :HALF], tail]).ravel())
        lengths.append(len(found[-1]))
    return [pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), pa.array(np.concatenate(found)))]


def train(documents: DataFrame, labels: DataFrame, label: str, doc_id: str = "doc_id", text: str = "text") -> Network:
    """Learn ``label`` (0 or 1) of ``labels`` from the texts of up to ``SAMPLE`` of its rows, drawn by a hash of their ids.

    Only the drawn texts' chunks reach the driver, about 35 MB at most.  Rows with a
    null label are left out.  Without labelled texts every score is one half.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("label"))
    drawn = known.orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE)
    texts = documents.select(F.col(f"`{doc_id}`").alias("_id"), F.col(f"`{text}`").alias("text")).join(F.broadcast(drawn), "_id")
    found = add_columns(texts, "text", "chunks array<smallint>", _sampled_chunks, keep=["_id", "label"]).toArrow().sort_by("_id")
    chunks = found.column("chunks").combine_chunks()
    size = 2 * HALF + WIDTH - 1
    values = chunks.flatten().to_numpy().reshape(-1, size) if len(found) else np.empty((0, size), np.int16)
    owner = np.repeat(np.arange(len(found)), np.array([len(c) // size for c in chunks], int))
    return fit(values, owner, found.column("label").to_numpy().astype(np.float32))


def classify(documents: DataFrame, network: Network, text: str = "text") -> DataFrame:
    """``documents`` with ``score``, the probability of label 1 by the whole text; null and empty texts have one too."""
    shared = documents.sparkSession.sparkContext.broadcast(network)
    return add_columns(documents, text, "score double", lambda texts: [pa.array(shared.value.score(texts).astype(float))])
