"""Queries over a folder of corpus tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quench.llm import alignment, bpe, classifier, decontaminate, language, licenses, manifest, near_dup, quality, shards, token_files, warc
from quench.llm.frames import read_table, shared_path


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the bytes they decode to."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.encode(documents, bpe.vocabulary("byte_bpe_multi_50k.tiktoken"), decoded=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies, by sets of four-word shingles."""
    return near_dup.near_duplicates(read_table(spark, folder, "documents"), size=4)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document belong to passages of the benchmark, and to which items."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(documents, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
    

def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives say about every page after all pages were written to them."""
    path = shared_path(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    records = warc.read_archives(spark, path).where("type <> 'gap'")
    number = lambda name: F.substring_index(name, ":", -1).cast("long")
    return records.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest",
        F.col("type").alias("record_type"), number("refers_to").alias("refers_to"),
    )


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's ids, from the token files written for all documents."""
    path = shared_path(spark, "token-files")
    tokenizer = bpe.vocabulary("word_bpe_49k.json")
    token_files.write_tokens(read_table(spark, folder, "documents"), path, tokenizer, end_id=1)
    return token_files.checksums(spark, path)


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in 40 shards of nearly equal bytes."""
    placed = shards.shard_by_bytes(read_table(spark, folder, "documents").select("doc_id", "text"), 40)
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that never saw the held-out quarter."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(documents.where(~held_out))
    found = language.identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    return quality.judge(read_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document, the best match first."""
    return licenses.find_licenses(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers cover each other in every document, with corpus-wide counts of linked pairs."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return alignment.align(documents, bpe.vocabulary("byte_bpe_50k.tiktoken"), bpe.vocabulary("piece_bpe_32k.model"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a hash tree over all of them, and whether a check of its row against the root holds.

    The rows checked are the documents themselves, except that about one in seven claims a character more than it has.
    """
    documents = read_table(spark, folder, "documents")
    row = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaf = manifest.row_digest(row)
    claimed = F.when(tampered, manifest.row_digest([*row[:3], F.col("n_chars") + 1, row[4]])).otherwise(leaf)
    proved = manifest.prove(documents.select("doc_id", "lang", leaf.alias("leaf"), claimed.alias("claimed")), "lang", "doc_id")
    return proved.drop("lang").withColumn("verified", F.col("folded_root") == F.col("root"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that every document is of good quality, by a network that never saw the held-out third."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    network = classifier.train(documents, read_table(spark, folder, "labels").where(~held_out), "quality")
    scored = classifier.classify(documents, network)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
