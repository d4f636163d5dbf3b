"""Importance resampling of documents towards a target text.

A model of the target and one of the whole corpus count hashed word n-grams.
A document's weight is the mean gain of its n-grams, the logarithm of how much likelier
the target model finds each.  Documents are drawn without replacement by the Gumbel
trick: with a random number of the right distribution added to each weight, the highest
sums are the sample.

Hashing reads each text once.  Its words are joined by single spaces, and a running CRC-32
is kept at the end of each word.  CRCs are linear over exclusive-or: that of a text ``ab`` is
that of ``a``, shifted by the length of ``b``, exclusive-or that of ``b``.  So the CRC of any
n-gram follows from the running ones at its two ends, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.storage import cut_lineage, scratch_path

#: Bytes as words see them: A-Z in lower case, digits and everything beyond ASCII kept, all else a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
#: Bytes of hashed n-grams after which a task hands its rows on.
BATCH_BYTES = 4 << 20


def _apply(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit numbers, given by what it makes of each value of their four bytes."""
    parts = [tables[i][(crc >> np.uint32(8 * i)) & np.uint32(255)] for i in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


@cache
def _shift(power: int) -> np.ndarray:
    """The map that shifts a CRC by ``2**power`` bytes."""
    values = np.arange(256, dtype=np.uint32)
    if power:
        half = _shift(power - 1)
        return np.stack([_apply(half, half[i]) for i in range(4)])
    zero = crc32(b"\0", 0)
    # One byte on: the CRC of a text and a zero byte, less what the zero byte alone gives.
    return np.stack([np.array([crc32(b"\0", int(v) << 8 * i) ^ zero for v in values], dtype=np.uint32) for i in range(4)])


def shift(crc: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC shifted by as many bytes as its length says."""
    out = crc.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        chosen = np.flatnonzero(lengths >> power & 1)
        out[chosen] = _apply(_shift(power), out[chosen])
    return out


def hash_ngrams(text: bytes | None, longest: int) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the CRC-32 of each run of 1 to ``longest`` words."""
    words = (text or b"").translate(_WORD_BYTES).split()
    if not words:
        return 0, np.empty(0, dtype=np.uint32)
    spaced = [words[0], *[b" " + w for w in words[1:]]]
    ends = np.fromiter(accumulate(spaced, lambda crc, word: crc32(word, crc), initial=0), dtype=np.uint32, count=len(words) + 1)[1:]
    at = np.cumsum(np.fromiter(map(len, spaced), dtype=np.int64, count=len(words)))
    # The running CRC at the start of each word lies one space after the end of the word before.
    starts = np.concatenate([np.zeros(1, np.uint32), _apply(_shift(0), ends[:-1]) ^ np.uint32(crc32(b" "))])
    begin = np.concatenate([np.zeros(1, np.int64), at[:-1] + 1])
    found = []
    for n in range(1, min(longest, len(words)) + 1):
        last, first = slice(n - 1, None), slice(0, len(words) - n + 1)
        found.append(ends[last] ^ shift(starts[first], at[last] - begin[first]))
    return len(words), np.concatenate(found)


def hash_documents(docs: DataFrame, longest: int, buckets: int, id_col: str, text_col: str) -> DataFrame:
    """``id_col``, ``n_words``, ``n_features`` and ``hashed``, the bucket of each n-gram as unsigned 32-bit integers."""
    schema = T.StructType([docs.schema[id_col], T.StructField("n_words", T.LongType()), T.StructField("n_features", T.LongType()), T.StructField("hashed", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, words, features, hashed, held = 0, [], [], [], 0
            for i, text in enumerate(batch.column(1), 1):
                n, crcs = hash_ngrams(text.as_py(), longest)
                words.append(n)
                features.append(len(crcs))
                hashed.append((crcs % np.uint32(buckets)).tobytes())
                held += len(hashed[-1])
                if held > BATCH_BYTES or i == batch.num_rows:
                    columns = [batch.column(0).slice(first, i - first), pa.array(words, pa.int64()), pa.array(features, pa.int64()), pa.array(hashed, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)
                    first, words, features, hashed, held = i, [], [], [], 0

    return docs.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(run, schema)


def count_buckets(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many n-grams of all documents lie in each bucket; each task sends its own counts once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for row in batch.column(0):
                counts += np.bincount(np.frombuffer(row.as_buffer(), dtype=np.uint32), minlength=buckets)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["bucket", "n"])

    out = np.zeros(buckets, dtype=np.int64)
    for bucket, n in hashed.select("hashed").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the natural logarithm of how much likelier the target finds each bucket, floored; one is added to each count."""
    all_corpus, all_target, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([floor(1000 * log((t + 1) * (all_corpus + buckets) / ((s + 1) * (all_target + buckets)))) for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def rank_highest(scored: DataFrame, eligible: Column, draw: int, id_col: str) -> DataFrame:
    """Adds ``rank``, 1 to ``draw``, to the eligible rows of the highest ``score``, ties to the smaller id; null for all others.

    Scores are whole thousandths of a logarithm, so there are few different ones.  Counting rows
    by score gives the first rank of each, and rows are only sorted among those of equal score.
    """
    by_score = scored.where(eligible).groupBy("score").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("score")).collect()
    before = dict(zip([r.score for r in by_score], accumulate((r.n for r in by_score), initial=0)))
    least = min((score for score, n in before.items() if n < draw), default=None)
    if least is None:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    starts = scored.sparkSession.createDataFrame([(s, n) for s, n in before.items() if s >= least], "score long, before long")
    inside = F.coalesce(eligible & (F.col("score") >= least), F.lit(False))
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.col(id_col).asc_nulls_last(), F.desc("weight"), "n_features"))
    rank = F.col("before") + place
    drawn = scored.where(inside).join(F.broadcast(starts), "score").withColumn("rank", F.when(rank <= draw, rank)).drop("before")
    return drawn.unionByName(scored.where(~inside).withColumn("rank", F.lit(None).cast("long")))


def resample(
    docs: DataFrame,
    target: DataFrame,
    *,
    longest: int = 2,
    buckets: int = 10_000,
    percent: int = 10,
    min_words: int = 20,
    key: str = "0",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Draws ``percent`` of the documents with at least ``min_words`` words, likelier the closer they are to ``target``.

    Returns for every document ``id_col``, ``n_features`` (its n-grams), ``weight`` (floored mean
    gain in thousandths; 0 without n-grams), ``score`` (weight plus random part) and ``rank`` (1 is
    the highest score; null for those not drawn).  The random part depends on ``key`` and the
    id alone, so another run draws the same documents.

    Null texts have no words.  Null ids share one random part and come last among equal
    scores.  Repeated rows count and are drawn each by itself.  An empty target finds every bucket
    equally likely; an empty table gives no rows.  Other columns are ignored.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "hashed")
    hash_documents(docs, longest, buckets, id_col, text_col).write.parquet(path)
    hashed = spark.read.parquet(path)
    wanted = hash_documents(target.select(F.lit(0).alias("id"), text_col), longest, buckets, "id", text_col)
    gains = bucket_gains(count_buckets(hashed, buckets), count_buckets(wanted, buckets))

    schema = T.StructType([f for f in hashed.schema if f.name != "hashed"] + [T.StructField("weight", T.LongType())])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [gains[np.frombuffer(row.as_buffer(), dtype=np.uint32)] for row in batch.column(3)]
            weights = [int(g.sum()) // len(g) if len(g) else 0 for g in found]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weights, pa.int64())], names=schema.names)

    digest = F.sha2(F.concat(F.lit(f"{key}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scored = cut_lineage(hashed.mapInArrow(weigh, schema).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))))
    able = F.col("n_words") >= min_words
    ranked = rank_highest(scored, able, scored.where(able).count() * percent // 100, id_col)
    return ranked.select(id_col, "n_features", "weight", "score", "rank")
