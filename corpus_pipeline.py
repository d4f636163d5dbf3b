"""From raw documents to training tokens: filter, deduplicate, decontaminate, encode.

Each stage takes a session, the documents that the stage before it kept, and
the folder of the other tables.  Rows are followed by a number stored with them, so
null and repeated document ids do no harm, and repeated rows are judged each by itself.
Columns of any other name are kept as they are, and an empty table passes through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, decontaminate, quality_rules, simhash, toxicity
from tidemark.llm.queries import toxicity_model
from tidemark.llm.tables import numbered, table, without
from tidemark.sources.storage import cut_lineage, scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality rules reject; a null text counts as empty and is rejected."""
    rows = numbered(docs)
    measured = cut_lineage(quality_rules.measure(rows.select("_row", "doc.doc_id", "doc.lang", "doc.text")).drop("text"))
    judged = quality_rules.judge(measured, quality_rules.choose_cutoffs(measured, table(spark, folder, "labels")))
    return without(rows, judged.where("not kept"), "_row").select("doc.*")


def keep_civil(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops toxic documents; a null or empty text is not toxic."""
    scored = toxicity.score(docs.select("text", F.struct("*").alias("doc")), toxicity_model(docs, spark, folder))
    return scored.where("score < 0.3").select("doc.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first stored row of each group of near-duplicates; null and empty texts form one group."""
    rows = numbered(docs)
    groups = simhash.near_duplicates(rows.select("_row", "doc.text"), id_col="_row")
    return without(rows, groups.where("_row != component_id"), "_row").select("doc.*")


def keep_unleaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark passage; a null text holds none."""
    rows = numbered(docs)
    leaks = decontaminate.find_leaks(rows.select("_row", "doc.text"), table(spark, folder, "benchmark"), id_col="_row")
    return without(rows, leaks, "_row").select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document left."""
    return bpe.tokenize(docs, bpe.rank_file())


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", keep_civil),
    ("near-duplicates", keep_distinct),
    ("benchmark decontamination", keep_unleaked),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``; each stage's result is stored and read again by the next."""
    docs, store = table(spark, folder, "documents"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{store}/{number}")
        docs = spark.read.parquet(f"{store}/{number}")
    return docs
