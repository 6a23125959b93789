"""Languages of documents, and of the spans of documents that mix them.

Every word is scored in each language by the letters it holds, next to each
other in threes.  The scripts of its letters rule out languages that don't use
them.  The best labelling of a text's words pays a penalty for each change of
language, so that single words don't switch it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quench.llm import words as w
from quench.llm.frames import add_columns, flat

#: Letters: a-z, A-Z and everything beyond ASCII.
LETTERS = w.PLAIN_WORDS.copy()
LETTERS[0x30:0x3A] = False
#: Buckets for three neighbouring bytes of a word.
BUCKETS = 1 << 16
#: What a change of language costs, as a natural logarithm.
SWITCH = 12.0
#: First bytes in UTF-8 of the letters of each script.
SCRIPTS = {
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)], "greek": [0xCE, 0xCF],
    "cyrillic": [*range(0xD0, 0xD4)], "hebrew": [0xD6, 0xD7], "arabic": [*range(0xD8, 0xDC)], "indic": [0xE0],
    "east asian": [*range(0xE3, 0xEE)],
}
SCRIPT = np.zeros(256, np.int64)  # as bits
for _k, _bytes in enumerate(SCRIPTS.values()):
    SCRIPT[_bytes] = 1 << _k


def _features(texts: pa.Array) -> tuple[w.Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, the places of their bytes, each byte's bucket, and the scripts of each word."""
    data, _ = flat(texts)
    found = w.find(texts, LETTERS, lower=True)
    length = found.ends - found.starts
    at = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length) + np.repeat(found.starts, length)
    low = w.LOWER[data].astype(np.int64)
    first, last = np.zeros(len(data), bool), np.zeros(len(data), bool)
    first[found.starts], last[found.ends - 1] = True, True
    before = np.where(first[at], 0x20, low[at - 1])
    after = np.where(last[at], 0x20, low[np.minimum(at + 1, len(data) - 1)])
    bucket = ((before << 16 | low[at] << 8 | after) * 0x9E3779B1 >> 12) & (BUCKETS - 1)
    script = np.bitwise_or.reduceat(SCRIPT[data[at]], np.cumsum(length) - length) if len(length) else length
    return found, np.cumsum(length) - length, bucket, script


class LanguageModel:
    """Scores of letters in each language, and the scripts that it uses."""

    def __init__(self, languages: list[str], counts: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        smooth = counts + 0.2
        self.scores = np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32)
        self.scripts = scripts

    def label(self, texts: pa.Array) -> tuple[w.Words, np.ndarray]:
        """Words of ``texts`` and the language number of each, by Viterbi's algorithm."""
        found, starts, bucket, script = _features(texts)
        n = len(starts)
        if not n:
            return found, np.empty(0, np.int64)
        scores = np.stack([np.add.reduceat(s[bucket], starts) for s in self.scores], axis=1)
        barred = (script[:, None] & self.scripts) == 0
        scores[barred & ~barred.all(axis=1, keepdims=True)] -= 1000
        # All texts take their k-th word together, the longest ones first, as these last.
        counts = np.diff(found.stops)
        order = np.argsort(-counts, kind="stable")
        begins, counts = found.stops[:-1][order], counts[order]
        live = np.searchsorted(-counts, -np.arange(counts[0]), "left")  # texts with more than k words
        back = np.empty((n, len(self.languages)), np.int16)
        total = scores[begins[: live[0]]]
        ends = np.empty(live[0], np.int64)
        own = np.arange(len(self.languages))
        for k in range(1, counts[0]):
            m = live[k]
            ends[m : len(total)] = total[m:].argmax(axis=1)
            total, at = total[:m], begins[:m] + k
            best = total.argmax(axis=1)
            top = total[np.arange(m), best] - SWITCH
            back[at] = np.where(total >= top[:, None], own, best[:, None])
            total = np.maximum(total, top[:, None]) + scores[at]
        ends[: len(total)] = total.argmax(axis=1)
        labels = np.empty(n, np.int64)
        now = ends
        for k in range(counts[0] - 1, -1, -1):
            at = begins[: live[k]] + k
            labels[at] = now[: live[k]]
            if k:
                now[: live[k]] = back[at, now[: live[k]]]
        return found, labels


def train(
    documents: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id", sample: int = 10_000
) -> LanguageModel:
    """A model of the languages in ``lang``, from about ``sample`` labelled documents of each at most.

    The sample is drawn by a hash of ``doc_id``; a language with fewer documents gives all
    of them.  Rows without text or language are left out.
    """
    rows = documents.select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text"), F.col(f"`{doc_id}`").alias("id"))
    rows = rows.where("lang is not null and text is not null")
    share = rows.groupBy("lang").agg((F.lit(float(sample)) / F.count("*")).alias("share"))  # the model has a row for each too
    drawn = F.xxhash64("id").cast("double") / 2.0**64 + 0.5 < F.col("share")
    rows = rows.join(F.broadcast(share), "lang").where((F.col("share") >= 1) | drawn).select("lang", "text")

    def count(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                _, starts, bucket, script = _features(part.column("text"))
                langs, code = np.unique(np.array(part.column("lang").to_pylist(), object).astype(str), return_inverse=True)
                owner = code[np.repeat(np.arange(len(part)), np.diff(_.stops))]
                length = np.diff(np.append(starts, len(bucket)))
                for k, name in enumerate(langs):
                    here = total.setdefault(str(name), np.zeros(BUCKETS + 64, np.int64))
                    here[:BUCKETS] += np.bincount(bucket[np.repeat(owner == k, length)], minlength=BUCKETS)
                    for bit in range(len(SCRIPTS)):
                        here[BUCKETS + bit] += int((script[owner == k] >> bit & 1).sum())
        for name, counts in total.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen)), pa.array(seen), pa.array(counts[seen])], ["lang", "k", "n"])

    found = rows.mapInArrow(count, "lang string, k long, n long").groupBy("lang", "k").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS + 64))
    counts[found["lang"].map({x: k for k, x in enumerate(languages)}).to_numpy(int), found["k"].to_numpy(int)] = found["n"]
    used = counts[:, BUCKETS : BUCKETS + len(SCRIPTS)]
    often = used > 0.01 * used.sum(axis=1, keepdims=True)  # a script of single foreign words isn't the language's own
    return LanguageModel(languages, counts[:, :BUCKETS], (often << np.arange(len(SCRIPTS))).sum(axis=1))


def identify(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``documents`` with lang_pred, score and spans.

    Spans are runs of words in one language: lang, and the first and last byte in
    UTF-8, the latter not included.  lang_pred has the most bytes in words, and
    score is its share of them.  A text without a letter, or null, is ``und`` with
    score 0.  Columns with these names are replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> list:
        languages = sent.value.languages
        found, labels = sent.value.label(texts) if languages else (w.find(texts, LETTERS), None)
        n, owner = len(texts), found.texts
        if labels is None:
            return [pa.array(["und"] * n), pa.array([0.0] * n), pa.array([[]] * n, spans)]
        size = np.bincount(owner * len(languages) + labels, found.ends - found.starts, n * len(languages))
        size = size.reshape(n, len(languages))
        best, score = size.argmax(axis=1), size.max(axis=1) / np.maximum(size.sum(axis=1), 1)
        names = [languages[k] if s > 0 else "und" for k, s in zip(best, score, strict=True)]
        _, begins = flat(texts)
        for k in np.flatnonzero(score > 0):  # bytes beyond ASCII may be other characters than letters
            if not LETTERS[: 0x80][np.minimum(flat(texts.slice(k, 1))[0], 0x7F)].any():
                if not regex.search(r"\p{L}", texts[k].as_py()):
                    names[k], score[k] = "und", 0.0
        change = np.flatnonzero(np.diff(owner, prepend=-1) | np.diff(labels, prepend=-1))
        last = np.append(change[1:], len(labels)) - 1 if len(change) else change
        first, of = found.starts[change] - begins[owner[change]], owner[change]
        made = [pa.array([languages[k] for k in labels[change]], pa.string()), pa.array(first, pa.int64())]
        made.append(pa.array(found.ends[last] - begins[of], pa.int64()))
        ranges = pa.StructArray.from_arrays(made, ["lang", "first", "last"])
        stops = pa.array(np.searchsorted(of, np.arange(n + 1)), pa.int32())
        return [pa.array(names, pa.string()), pa.array(score), pa.ListArray.from_arrays(stops, ranges)]

    spans = pa.list_(pa.struct([("lang", pa.string()), ("first", pa.int64()), ("last", pa.int64())]))
    fields = "lang_pred string, score double, spans array<struct<lang: string, first: long, last: long>>"
    return add_columns(documents, text, fields, run)
