"""Text statistics against plain counting, and outliers in groups that differ, on made-up texts."""

from __future__ import annotations

import random
import re

from quench.llm import quality

SCHEMA = "doc_id long, text string, lang string, source string"


def counts(text: str | None) -> tuple[int, ...]:
    """The five statistics, counted one by one."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    repeated = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(5)}
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_counting(spark):
    rng = random.Random(1)
    parts = ["a", "b", "é", "日本", " ", " ", "  ", "\n", "\n", "\t", "\x0b", "\xa0", "#", "|", "<x>", "a b a b a b\n", ""]
    texts = [None, "", "\n\n", *("".join(rng.choices(parts, k=rng.choice([3, 20, 120]))) for _ in range(800))]
    made = spark.createDataFrame([(k, t, 5) for k, t in enumerate(texts)], "doc_id long, text string, n_words int")
    found = {r.doc_id: tuple(r[c] for c in quality.COUNTS) for r in quality.text_counts(made).collect()}
    assert found == {k: counts(t) for k, t in enumerate(texts)}


def made_up(rng: random.Random, low: int, high: int) -> str:
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(low, high))) for _ in range(rng.randint(80, 160)))


def test_groups_are_judged_apart(spark):
    rng = random.Random(2)
    rows = [(k, made_up(rng, 3, 7), "en", "a") for k in range(4000)]  # ordinary texts of one language
    rows += [(k, made_up(rng, 8, 14) if k % 20 > 6 else made_up(rng, 2, 3), "de", "a") for k in range(4000, 5000)]  # 35 percent junk
    rows += [(k, made_up(rng, 8, 14) if k % 10 else made_up(rng, 2, 3), "fi", None) for k in range(5000, 5050)]  # few texts
    rows += [(5050, made_up(rng, 20, 30), "is", "a"), (5051, made_up(rng, 3, 7), None, None)]  # alone in their groups
    found = quality.judge(spark.createDataFrame(rows, SCHEMA).repartition(6)).where("not kept").collect()
    junk = {k for k in range(4000, 5000) if k % 20 <= 6} | set(range(5000, 5050, 10))
    assert {r.doc_id for r in found} == junk
