"""From raw documents to token ids: each stage works on what the one before it kept.

Run it with ``run(spark, folder)``, where the folder holds the documents and benchmark tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quench.llm import bpe, decontaminate, language, near_dup, quality
from quench.llm.frames import read_table, stored


def _kept(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is in ``verdicts`` with kept set."""
    return docs.join(verdicts.where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the model knows; ``lang`` takes the language found.

    A text without letters goes.  Without any labelled document all rows go.
    """
    found = language.identify(docs, language.train(docs)).where("lang_pred <> 'und'")
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and aren't outliers of their language and source."""
    return _kept(docs, quality.judge(docs))


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id."""
    return _kept(docs, near_dup.near_duplicates(docs))


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = decontaminate.find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where("n_hit = 0").select(docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' ids, languages, sources and token ids."""
    encoded = bpe.encode(docs, bpe.vocabulary("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("language", identified),
    ("quality", well_formed),
    ("near duplicates", distinct),
    ("decontamination", uncontaminated),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
