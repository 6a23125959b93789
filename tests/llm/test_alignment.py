"""The alignment of two tokenizers against both libraries over whole texts, and pair counts against plain counting."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from quench.llm import alignment, bpe

RANKS, MODEL = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
PARTS = [
    "a", " ", " ", "  ", "\n", "\t", "\r", ";", "'s", "word", "Über", "日本", "　", "\xa0", "<s>", "<|endoftext|>", "1234",
    "\x1c", "...", "the", "e", "​", "🙂", "\x00", "tion,", "###",
]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of odd parts, repeated ones, and some that the model changes."""
    rng = random.Random(1)
    made = ["".join(rng.choices(PARTS, k=rng.choice([1, 2, 3, 6, 12, 60]))) for _ in range(1500)]
    return [None, "", " ", "a▁b", "x" * 5000, "word " * 3000, *made, *made[:50]]


@pytest.fixture(scope="module")
def expected(texts):
    """For each text: groups as pairs of id lists, from whole texts."""
    tokenizer = Tokenizer.from_file(bpe.vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=bpe.vocabulary(MODEL))
    aligner = alignment.Aligner.load(bpe.vocabulary(RANKS), bpe.vocabulary(MODEL))
    found = []
    for text in texts:
        a = tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        spelled = [b"".join(table[k] for k in ids) for table, ids in ((aligner.bytes_a, a), (aligner.bytes_b, b))]
        groups, left, right, ends = [], [], [], [0, 0]
        if text and spelled == [f" {text}".encode()] * 2:
            b = iter(b)
            for token in a:
                left.append(token)
                ends[0] += len(aligner.bytes_a[token])
                while ends[1] < ends[0]:
                    right.append(next(b))
                    ends[1] += len(aligner.bytes_b[right[-1]])
                if ends[0] == ends[1]:
                    groups.append((left, right))
                    left, right = [], []
        found.append(groups)
    return found


@pytest.mark.parametrize("held", [50, 1 << 20])
def test_alignment_equals_that_of_whole_texts(spark, monkeypatch, texts, expected, held):
    monkeypatch.setattr(alignment, "HELD_PAIRS", held)  # few pairs at a time make several slices
    documents = spark.createDataFrame([(k, t, 7) for k, t in enumerate(texts)], "doc_id long, text string, codes long").repartition(4)
    if held == 50:
        documents = documents.where("doc_id < 12")
    found = {r.doc_id: r for r in alignment.align(documents, bpe.vocabulary(RANKS), bpe.vocabulary(MODEL)).collect()}
    links = [Counter((a, b) for left, right in groups for a in left for b in right) for groups in expected[: len(found)]]
    counts, best = Counter(pair for own in links for pair in own), defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    assert len(found) == (12 if held == 50 else len(texts))
    for k, own in enumerate(links):
        groups = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in expected[k])
        assert tuple(found[k]) == (
            k, sum(len(a) for a, _ in expected[k]), sum(len(b) for _, b in expected[k]), len(expected[k]), sum(own.values()),
            sum(n for pair, n in own.items() if counts[pair] == best[pair[0]]), sum(n * counts[pair] for pair, n in own.items()),
            hashlib.sha256(groups.encode()).hexdigest() if groups else "",
        )


def test_alignment_of_no_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align(none, bpe.vocabulary(RANKS), bpe.vocabulary(MODEL)).count() == 0
