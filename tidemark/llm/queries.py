"""Ready-made runs of the text operators over a folder of tables.

Each takes a session and the folder that holds ``documents``, ``pages``, ``benchmark`` and
``labels`` as Parquet, works on the whole table, and returns its result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, decontaminate, importance, licences, quality_classifier, quality_rules, simhash, toxicity, training_order, warc, word_bpe
from tidemark.llm.tables import table
from tidemark.sources.storage import cut_lineage, scratch_path


def held_out(parts: int, part: int) -> Column:
    """Documents whose labels are never learned from, so that scores can be judged on them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token shards in training order; where each document lies."""
    return training_order.write_shards(table(spark, folder, "documents"), scratch_path(spark, "shards"), bpe.rank_file(), key=20)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives and reads them back: each page's record, payload size and digest."""
    archives = scratch_path(spark, "archives")
    cut_lineage(warc.write_archives(table(spark, folder, "pages"), archives))
    page = lambda field: F.regexp_extract(F.col("headers")[field], r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return warc.read_archives(spark, archives).select(
        page("warc-record-id").alias("page_id"),
        F.when(F.col("record_type") == "revisit", F.col("headers")["http:content-length"].cast("long")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        "payload_digest", "record_type", page("warc-refers-to").alias("refers_to"), "file", "offset",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items."""
    leaks = decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return leaks.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"), F.min("first_word").alias("first_word"), F.max("equal_words").alias("equal_words"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    measured = cut_lineage(quality_rules.measure(table(spark, folder, "documents")).drop("text", "source", "n_chars"))
    judged = quality_rules.judge(measured, quality_rules.choose_cutoffs(measured, table(spark, folder, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def toxicity_model(docs: DataFrame, spark: SparkSession, folder: str) -> toxicity.Model:
    return toxicity.train(docs, table(spark, folder, "labels").where(~held_out(4, 2)))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score; those with held_out took no part in training."""
    docs = table(spark, folder, "documents")
    scored = toxicity.score(docs.select("doc_id", "text"), toxicity_model(docs, spark, folder))
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests."""
    return bpe.tokenize(table(spark, folder, "documents"), bpe.rank_file(), keep_ids=False)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; those with held_out took no part in training."""
    docs = table(spark, folder, "documents")
    model = quality_classifier.train(docs, table(spark, folder, "labels").where(~held_out(3, 1)))
    scored = quality_classifier.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draws a tenth of the documents, likelier the closer their words are to those of the benchmark."""
    return importance.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"), longest=1, buckets=10_000, percent=10, min_words=20, key="2024")


def word_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by the lower-case word vocabulary and decoded again: token count and digests."""
    return word_bpe.tokenize(table(spark, folder, "documents"), word_bpe.vocabulary_file(), keep_ids=False)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = table(spark, folder, "documents")
    return licences.find_licences(docs, licences.train(docs))
