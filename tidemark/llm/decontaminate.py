"""Finding benchmark passages in training texts, even where some words were changed.

A spaced seed is a window of words of which only fixed places count.  Two texts that
share a passage give equal hashes under some seed wherever the changed words
fall beside it or on places that it ignores.  Each shared hash is then verified: the
words around it are compared one by one, and enough of them must be equal in
one of the stretches that hold it.

Everything here is built from Spark SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.quality_rules import words

#: Places that count (1) and that don't (0).  Whichever two of 10 to 13 words are changed, or one of 7 to 9, one of
#: these still fits somewhere between the changes.
SEEDS = ("1111", "11101")
SPAN = min(map(len, SEEDS))
#: Shorter items are never looked for.
LEAST_WORDS = 7
#: Windows of benchmark text that are sent to all tasks at once with their items, about 50 bytes each.
BLOCK_WINDOWS = 1_000_000
#: Places of a text that are looked up as one row.
PLACES = 256


def windows(table: DataFrame, places: Column | None = None) -> DataFrame:
    """A row for each place in ``_words`` (or for each of ``places``) and each seed, with its ``hash`` and its place ``at``.

    At a text's end the longer seed is hashed without the word that is missing there.
    """
    placed = table.where(F.size("_words") >= SPAN).withColumn("at", F.explode(F.sequence(F.lit(0), F.size("_words") - SPAN) if places is None else places))
    hashes = [F.xxhash64(F.lit(n), *[F.get("_words", F.col("at") + k) for k, bit in enumerate(seed) if bit == "1"]) for n, seed in enumerate(SEEDS)]
    return placed.withColumn("hash", F.explode(F.array(*hashes)))


def pieces(docs: DataFrame, before: int, after: int) -> DataFrame:
    """Texts in pieces of ``PLACES`` places, each with the ``before`` words ahead of its first and the ``after`` words from its last.

    Adds ``_start``, where in the text a piece's ``_words`` begin, and ``_lead``, its first place in them.  Spark
    holds all that it finds for one row at once, so a row must not hold a long text.
    """
    size = F.size("_words")
    cut = F.transform(F.sequence(F.lit(0), size - SPAN, F.lit(PLACES)), lambda place: F.struct(
        F.greatest(place - before, F.lit(0)).alias("_start"), F.least(place, F.lit(before)).alias("_lead"),
        F.slice("_words", F.greatest(place - before, F.lit(0)) + 1, F.least(place, F.lit(before)) + PLACES - 1 + after).alias("_words"),
    ))
    return docs.select("_doc", F.inline(F.when(size >= SPAN, cut)))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, *, overlap: int = 13, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds a passage of.

    Returns ``id_col``, ``item_col``, ``first_word`` (where in the document the first such
    passage begins) and ``equal_words`` (the most equal words in a compared stretch).
    A passage counts if, of ``overlap`` words of the item in a row (of all its words, if
    it has fewer), a share of at least ``similarity`` stands in the document in the same
    places.  Case is ignored.  Items of fewer than 7 words prove nothing and are never found; nor
    are null or empty texts.  Repeated ids are reported once, null ids like any other.
    With the default ``overlap`` and ``similarity``, or stricter ones, no such passage is missed.

    The benchmark's items and their windows go to all tasks in blocks of bounded size, one
    pass over the documents for each block, so documents are never shuffled.
    """
    items = benchmark.select(F.col(item_col).alias("_item"), words(F.lower(item_text_col)).alias("_words")).where(F.size("_words") >= LEAST_WORDS).distinct()
    items = items.withColumn("_key", F.xxhash64("_item", "_words"))
    seeds = windows(items).select("hash", "_key", F.col("at").alias("_item_at"))
    items = items.select("_key", "_item", F.col("_words").alias("_item_words"))
    blocks = max(1, -(-seeds.count() // BLOCK_WINDOWS))
    # Every stretch that holds the seed lies within ``before`` words before it and ``overlap`` words from its beginning.
    before, length = max(0, overlap - SPAN), F.least(F.size("_item_words"), F.lit(overlap))
    cut = pieces(docs.select(F.col(id_col).alias("_doc"), words(F.lower(text_col)).alias("_words")), before, max(overlap, *map(len, SEEDS)))
    read = windows(cut, F.sequence("_lead", F.least(F.col("_lead") + PLACES - 1, F.size("_words") - SPAN)))
    # A hit keeps only those words, and the seed's place in them.
    ahead = F.least("at", F.lit(before))
    around = F.slice("_words", F.col("at") - ahead + 1, ahead + overlap)
    hits = []
    for block in range(blocks):
        here = F.pmod("_key", F.lit(blocks)) == block
        found = read.join(F.broadcast(seeds.where(here)), "hash").select("_doc", "_key", "_item_at", (F.col("_start") + F.col("at")).alias("at"), ahead.alias("_ahead"), around.alias("_around"))
        hits.append(found.join(F.broadcast(items.where(here)), "_key"))
    same = F.transform(
        F.sequence(F.lit(-before), F.lit(overlap - 1)),
        lambda i: F.coalesce(F.get("_around", F.col("_ahead") + i) == F.get("_item_words", F.col("_item_at") + i), F.lit(False)),
    )
    count = lambda flags: F.size(F.filter(flags, lambda equal: equal))
    near = reduce(DataFrame.unionByName, hits).select("_doc", "_item", "at", "_item_at", F.size("_item_words").alias("_length"), length.alias("_n"), same.alias("_same"))
    begins = F.sequence(F.greatest(F.lit(0), F.col("_item_at") - before), F.least("_item_at", F.col("_length") - F.col("_n")))
    stretches = F.transform(begins, lambda b: F.struct(
        (F.col("at") - F.col("_item_at") + b).alias("_first"), count(F.slice("_same", b - F.col("_item_at") + before + 1, F.col("_n"))).alias("_equal")
    ))
    return (
        near.where(count(F.col("_same")) >= F.col("_n") * similarity)
        .select("_doc", "_item", "_n", F.inline(stretches))
        .where(F.col("_equal") >= F.col("_n") * similarity)
        .groupBy(F.col("_doc").alias(id_col), F.col("_item").alias(item_col))
        .agg(F.greatest(F.min("_first"), F.lit(0)).alias("first_word"), F.max("_equal").alias("equal_words"))
    )
