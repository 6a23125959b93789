"""Each stage of the corpus pipeline on small made-up documents, and the whole of it on a small folder."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from quench.llm import bpe
from quench.llm.frames import shared_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark):
    """Invented documents in two languages with odd rows: 900 null, 901 without letters, 902 repeats 0, 903 holds the passage."""
    rng = random.Random(9)
    words = {"en": ["the", "house", "with", "river", "this", "thing", "which", "south"], "de": ["der", "schon", "nicht", "zeit", "auch", "jahr", "über"]}
    text = lambda lang, n=150: " ".join(rng.choice(words[lang]) + rng.choice(["", "", "er", "s", "ing"]) for _ in range(n))
    rows = [(k, text("en" if k % 2 else "de"), "en" if k % 2 else "de", "web") for k in range(200)]
    passage = text("en", 12)
    rows += [(900, None, "en", "web"), (901, "12 34 !! " * 20, "en", None), (902, rows[0][1], "de", "web")]
    rows += [(903, f"{text('en', 70)} {passage} {text('en', 70)}", None, "web")]
    path = shared_path(spark, "test-pipeline")
    frame = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], SCHEMA)
    frame.repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def _gone(before, after) -> set[int]:
    assert after.columns == before.columns
    return {r.doc_id for r in before.select("doc_id").exceptAll(after.select("doc_id")).collect()}


def test_language_stage_drops_texts_without_letters(spark, docs, folder):
    kept = pipeline.identified(spark, docs, folder)
    assert _gone(docs, kept) == {900, 901}
    assert {r.doc_id: r.lang for r in kept.collect()} == {k: "en" if k % 2 else "de" for k in [*range(200), 902, 903]}


def test_quality_stage_drops_empty_and_repetitive_texts(spark, docs, folder):
    assert _gone(docs, pipeline.well_formed(spark, docs, folder)) == {900, 901}


def test_duplicate_stage_keeps_one_copy(spark, docs, folder):
    assert _gone(docs, pipeline.distinct(spark, docs, folder)) == {902}


def test_benchmark_stage_drops_documents_with_passages(spark, docs, folder):
    assert _gone(docs, pipeline.uncontaminated(spark, docs, folder)) == {903}


def test_whole_pipeline_gives_the_ids_of_what_is_kept(spark, docs, folder):
    found = pipeline.run(spark, folder)
    text = bpe.decode(found, bpe.vocabulary("byte_bpe_multi_50k.tiktoken")).join(docs.select("doc_id", "text"), "doc_id")
    rows = text.select("doc_id", (F.col("decoded").cast("string") == F.col("text")).alias("same")).collect()
    assert {r.doc_id for r in rows} == set(range(200)) and all(r.same for r in rows)


def test_stages_take_empty_tables(spark, docs, folder):
    none = docs.where(F.lit(False))
    assert [stage(spark, none, folder).count() for _, stage in pipeline.STAGES] == [0] * 5
