"""Words and word windows of many texts at once, as 64-bit hashes in numpy arrays.

Separators are ASCII, so words are found in the UTF-8 bytes.  Equal words have
equal hashes; two different ones share a hash with a chance of about 2**-60.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quench.llm.frames import flat

#: Bytes of words between white space.
TEXT_WORDS = np.ones(256, bool)
TEXT_WORDS[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of words made of ASCII letters, digits and everything beyond ASCII.
PLAIN_WORDS = np.arange(256) >= 0x80
PLAIN_WORDS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
#: Bytes of lines.
LINES = np.arange(256) != 0x0A

VALUES = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
LOWER = np.where((np.arange(256) >= 0x41) & (np.arange(256) <= 0x5A), np.arange(256) + 32, np.arange(256))
BASE = 0x9E3779B97F4A7C15 | 3  # the base less one is twice an odd number
SPAN = 1 << 17


class Words(NamedTuple):
    """Words of a run of texts: hash, byte range, and where each text's words begin, the end included."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    stops: np.ndarray

    @property
    def texts(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.stops) - 1), np.diff(self.stops))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n + 1, base % 2**64, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


_UP, _DOWN = _powers(BASE, SPAN), _powers(pow(BASE, -1, 2**64), SPAN)


def find(texts: pa.Array, inside: np.ndarray, lower: bool = False) -> Words:
    """The longest runs of bytes for which ``inside`` holds, in each text; null has none.

    With ``lower``, A-Z count as a-z.
    """
    data, at = flat(texts)
    word = np.zeros(len(data) + 1, bool)
    word[:-1] = inside[data]
    edge = np.zeros(len(data) + 1, bool)  # a text begins here, so no word crosses
    edge[at] = True
    starts = np.flatnonzero(word & (edge | ~np.concatenate([[False], word[:-1]])))
    ends = np.flatnonzero(word[:-1] & (edge[1:] | ~word[1:])) + 1
    values = VALUES[LOWER] if lower else VALUES
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + SPAN, "right")))
        part = values[data[first : ends[j - 1]]]
        up = _UP if len(part) <= SPAN else _powers(BASE, len(part))
        total = np.concatenate([[np.uint64(0)], np.cumsum(part * up[: len(part)])])
        hashes[i:j] = (total[ends[i:j] - first] - total[starts[i:j] - first]) * _DOWN[starts[i:j] - first]
        i = j
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, at))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and text index of every run of ``size`` words, and each run's first word.

    All words of a text with fewer make one run.
    """
    counts = np.diff(words.stops)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    texts = np.repeat(np.arange(len(counts)), n)
    first = np.arange(len(texts)) - np.repeat(np.cumsum(n) - n, n) + words.stops[texts]
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(texts), np.uint64)
    short = counts[texts] < size
    for k in range(size):
        part = padded[first + k]
        part[short & (k >= counts[texts])] = 0
        total = total * np.uint64(BASE) + part
    return mix(total), texts, first


def same(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the keys that occur twice or more, and of all but one of each."""
    order = np.argsort(keys)
    equal = keys[order[1:]] == keys[order[:-1]]
    often, extra = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    extra[order[1:][equal]] = True
    often[order[1:][equal]] = often[order[:-1][equal]] = True
    return often, extra


def within(keys: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Keys that are equal only within the same text."""
    return mix(keys + np.uint64(BASE) * texts.astype(np.uint64))


def covered(first: np.ndarray, last: np.ndarray, n: int) -> np.ndarray:
    """Mask of the places from 0 to ``n`` that lie in any range from ``first`` up to ``last``, itself not included."""
    return np.cumsum(np.bincount(first, minlength=n + 1) - np.bincount(last, minlength=n + 1))[:n] > 0


def per_text(mask: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """How many of each text's entries are set."""
    return np.diff(np.concatenate([[0], np.cumsum(mask)])[stops])
