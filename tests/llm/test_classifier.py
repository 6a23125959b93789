"""The convolutional classifier on made-up texts that it hasn't seen: long, short, empty and null ones."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from quench.llm import classifier

DOCUMENTS = "doc_id long, text string, score string"


def made_up(rng: random.Random, good: bool, words: int) -> str:
    """Words of random letters; those of bad texts end in marks."""
    marks = ["", "", "", ","] if good else ["", "##", "%%"]
    return " ".join("".join(rng.choices("abcdefghijkl", k=rng.randint(2, 8))) + rng.choice(marks) for _ in range(words))


@pytest.fixture(scope="module")
def network(spark):
    rng = random.Random(1)
    rows = [(k, made_up(rng, k % 4 > 0, rng.choice([20, 100, 400])), "old") for k in range(800)]
    labels = [(k, int(k % 4 > 0), None) for k in range(800)] + [(k, None, 1) for k in range(0, 800, 7)] + [(9999, 0, 0)]
    frames = spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    return classifier.train(*frames, "quality")


def test_unseen_texts_are_told_apart(spark, network):
    rng = random.Random(2)
    rows = [(k, made_up(rng, k % 2 > 0, rng.choice([20, 100, 2000])), "old") for k in range(300)]
    rows += [(300, None, None), (301, "", None), (302, "x", None)]
    found = {r.doc_id: r.score for r in classifier.classify(spark.createDataFrame(rows, DOCUMENTS), network).collect()}
    assert len(found) == 303 and all(0 <= score <= 1 for score in found.values())
    assert np.mean([(found[k] >= 0.5) == (k % 2 > 0) for k in range(300)]) > 0.97
    assert found[300] == found[301]


def test_every_part_of_a_long_text_counts(network):
    rng = random.Random(3)
    good, bad = made_up(rng, True, 3000), made_up(rng, False, 9000)
    scores = network.score(pa.array([good, f"{good} {bad}", f"{bad} {good}"]))
    assert scores[0] > 0.5 > max(scores[1:])


def test_scores_do_not_depend_on_the_texts_beside(network):
    rng = random.Random(4)
    texts = [made_up(rng, k % 2 > 0, k * 7) for k in range(40)] + ["é" * 511, "a" * 512, None]
    alone = [network.score(pa.array([t], pa.string()))[0] for t in texts]
    assert np.allclose(network.score(pa.array(texts)), alone, atol=1e-6)


def test_without_labels_scores_are_one_half(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    documents = spark.createDataFrame([(1, "text", "old")], DOCUMENTS)
    network = classifier.train(documents, none, "quality")
    assert classifier.classify(documents, network).first().score == 0.5
    assert classifier.classify(documents.where("doc_id = 2"), network).count() == 0
