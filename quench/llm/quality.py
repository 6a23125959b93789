"""Quality of documents: base rules, and robust outliers among their statistics.

Documents of one language and source are held against each other.  The centre
and spread of their statistics come from the half of them whose covariance has
the least determinant, so that bad documents don't widen the limits by which
they are judged.  Concentration steps run over all documents at once: each takes
the closest share of every group by its current distances, and computes the next
centre and covariance from it, until the last step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quench.llm import words as w
from quench.llm.frames import add_columns, flat, stored

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _count(texts: pa.Array) -> list:
    data, at = flat(texts)
    found = w.find(texts, w.TEXT_WORDS)
    begins = w.TEXT_WORDS[data] & ((data & 0xC0) != 0x80)  # first bytes of the characters in words
    lines = w.find(texts, w.LINES)
    held = np.concatenate([[0], np.cumsum(w.TEXT_WORDS[data])])
    filled = held[lines.ends] > held[lines.starts]
    again = np.zeros(len(filled), bool)
    again[filled] = w.same(w.within(lines.hashes, lines.texts)[filled])[1]
    hashes, owner, first = w.windows(found, 5)
    often = first[w.same(w.within(hashes, owner))[0]]
    repeated = w.covered(often, often + 5, len(found.hashes))
    counts = [
        np.diff(found.stops), w.per_text(begins, at), w.per_text(SYMBOLS[data], at),
        w.per_text(again, lines.stops), w.per_text(repeated, found.stops),
    ]
    return [pa.array(x, pa.int64()) for x in counts]


def text_counts(documents: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``documents`` with counts over the whole text; words lie between white space, and null has none.

    n_words; word_chars, code points in words; n_symbols, characters of
    ``#*$%&|<>``; n_dup_lines, lines with a word that equal an earlier line;
    n_repeat_words, words in any run of five that the text holds twice or more.
    """
    return add_columns(documents, text, ", ".join(f"{c} long" for c in COUNTS), _count, keep)


#: Share of a group's documents that a concentration step takes, and the factor that makes their covariance that of a
#: normal distribution in four dimensions.  With half of them, bad documents may be nearly half of a group.
SHARE, CONSISTENCY = 0.5, 2.109
STEPS = 4
#: Words added to each text's, so that the ratios of short texts don't scatter more than those of long ones.
PRIOR_WORDS = 50
#: Documents of typical spread added to each group's, so that small groups have a covariance too.
PRIOR_DOCUMENTS = 50
#: Least spread of each feature: differences well below it say nothing about quality.
SPREAD = np.array([0.05, 0.05, 0.05, 0.1])
FEATURES = ["f0", "f1", "f2", "f3"]
PAIRS = [(i, j) for i in range(4) for j in range(i, 4)]


def _features() -> dict:
    """Transformed statistics: word length, symbols, repeated lines and repeated passages."""
    words = F.col("n_words") + PRIOR_WORDS
    return {
        "f0": F.log((F.col("word_chars") + 5 * PRIOR_WORDS) / words),
        "f1": F.sqrt(F.col("n_symbols") / words),
        "f2": F.sqrt(F.col("n_dup_lines") / words),
        "f3": F.col("n_repeat_words") / words,
    }


def _with_distance(rows: DataFrame, limits: DataFrame, groups: list[str]) -> DataFrame:
    """``rows`` with the squared Mahalanobis distance from the centre of their group; null where it has none."""
    limits = limits.withColumnsRenamed({g: f"_{g}" for g in groups})
    same = [rows[g].eqNullSafe(limits[f"_{g}"]) for g in groups]
    off = [F.col(f) - F.col("centre")[i] for i, f in enumerate(FEATURES)]
    distance = sum(off[i] * off[j] * F.col("inverse")[4 * i + j] for i in range(4) for j in range(4))
    return rows.join(limits, same, "left").withColumn("distance", distance).drop(*limits.columns)


def _limits(moments: DataFrame, groups: list[str]) -> DataFrame:
    """Centre and inverse covariance of each group from its sums.

    The covariance of a small group is drawn towards the typical one, which is taken
    within groups, so that differences between them don't widen any limits.
    """
    names = ["n", *FEATURES, *(f"p{i}{j}" for i, j in PAIRS)]
    within = [F.sum(F.col(f"p{i}{j}") - F.col(f"f{i}") * F.col(f"f{j}") / F.col("n")) for i, j in PAIRS]
    count, *scatter = (x or 0.0 for x in moments.agg(F.sum("n"), *within).first())

    def square(values):
        made = np.zeros((4, 4))
        for (i, j), x in zip(PAIRS, values, strict=True):
            made[i, j] = made[j, i] = x
        return made

    def solve(frames):
        typical = square(scatter) / max(count, 1)
        for frame in frames:
            found = []
            for row in frame[names].to_numpy(float):
                centre = row[1:5] / row[0]
                spread = square(row[5:]) / row[0] - np.outer(centre, centre)
                part = row[0] / (row[0] + PRIOR_DOCUMENTS)
                spread = CONSISTENCY * (part * spread + (1 - part) * typical) + np.diag(SPREAD**2)
                found.append((centre, np.linalg.inv(spread).ravel()))
            yield frame[groups].assign(centre=[x for x, _ in found], inverse=[x for _, x in found])

    vector = T.ArrayType(T.DoubleType())
    schema = moments.select(*groups).schema.add("centre", vector).add("inverse", vector)
    return stored(moments.mapInPandas(solve, schema), "limits")


def robust_limits(rows: DataFrame, groups: list[str]) -> DataFrame:
    """Centre and inverse covariance of each group of ``rows`` by minimum covariance determinant.

    ``rows`` has the columns of ``groups`` and f0 to f3.  The first step takes the
    documents closest to the medians of their group.  Distances are ordered to within 5 percent.
    """
    medians = F.array(*(F.percentile_approx(f, 0.5) for f in FEATURES))
    even = F.array(*(F.lit(float(x)) for x in np.diag(SPREAD**-2).ravel()))
    start = stored(rows.groupBy(*groups).agg(medians.alias("centre")).withColumn("inverse", even), "medians")
    measured = _with_distance(rows, start, groups)
    by_group = F.sum("n").over(Window.partitionBy(*groups))
    before = F.sum("n").over(Window.partitionBy(*groups).orderBy("ring")) - F.col("n")
    products = {f"p{i}{j}": F.sum(F.col(f"f{i}") * F.col(f"f{j}")) for i, j in PAIRS}
    names = ["n", *FEATURES, *products]
    for _ in range(STEPS):
        ring = F.least(F.floor(F.log(F.col("distance") + 0.01) * 20), F.lit(400))
        rings = measured.groupBy(*groups, ring.alias("ring")).agg(
            F.count("*").alias("n"), *(F.sum(f).alias(f) for f in FEATURES), *(v.alias(k) for k, v in products.items())
        )
        near = rings.withColumns({"_all": by_group, "_before": before}).where(F.col("_before") < SHARE * F.col("_all"))
        moments = stored(near.groupBy(*groups).agg(*(F.sum(n).alias(n) for n in names)), "moments")
        limits = _limits(moments, groups)
        measured = _with_distance(rows, limits, groups)
    return limits


def judge(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    groups: tuple[str, ...] = ("lang", "source"),
    cutoff: float = 36.0,
) -> DataFrame:
    """Counts of every document, base_failed and kept.

    A document fails the base rules with fewer than 10 words, or if more than a
    fifth of its words lie in repeated passages.  The others are kept unless their
    squared Mahalanobis distance exceeds ``cutoff``, which one of a few million
    does in a normal distribution.  Null is a group of its own.
    """
    keys = {f"g{k}": F.col(f"`{g}`").cast("string") for k, g in enumerate(groups)}
    rows = documents.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"), *(v.alias(k) for k, v in keys.items()))
    counted = text_counts(rows, "text", ["doc_id", *keys])
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    counted = stored(counted.withColumn("base_failed", failed).withColumns(_features()), "text-counts")
    limits = robust_limits(counted.where("not base_failed").select(*keys, *FEATURES), list(keys))
    judged = _with_distance(counted, limits, list(keys))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)
    return judged.select("doc_id", *COUNTS, "base_failed", kept.alias("kept"))
