"""Token shards in training order.

Training reads its data in one random order, front to back, and must be able to
stop and go on.  ``write_shards`` therefore fixes the order once:

* texts are encoded where they lie.  Each task joins its texts end to end, an end mark after
  each, and cuts the tokens into sequences of a fixed length.  Only tokens are stored and moved;
* every sequence gets a global slot from a keyed permutation of 0..n-1, a
  Feistel network whose result is mapped again while it lies beyond n-1 (cycle
  walking), so no shuffle list is ever held;
* the slots are dealt out in ranges of equal length, one to a shard, and written in order.  What one
  task sends to a shard is compressed together, since single sequences shrink less;
  All sequences take the same number of bytes, so slot times stride is the byte offset of a
  sequence in the shards taken together, and a reader resumes with one seek.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.llm import bpe, files
from tidemark.llm.tokens import BATCH_BYTES
from tidemark.sources.storage import scratch_path

ROUNDS = 6
#: How hard tokens are compressed while they are stored and moved, and bytes of tokens compressed together at most.
ZSTD_LEVEL, PACKED_BYTES = 5, 1 << 18


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """A keyed hash of 64-bit numbers (multiply, shift and exclusive-or, twice)."""
    x = (x + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def permute(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Maps 0..n-1 onto itself: each index to its place in the order that ``key`` names."""
    half = np.uint64(max(1, ((max(n, 2) - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = np.asarray(index, dtype=np.uint64).copy()
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for r in range(ROUNDS):
            left, right = right, left ^ (_mix(right, (key * ROUNDS + r) % 2**64) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def cut_sequences(docs: DataFrame, ranks: str, sequence_tokens: int, id_col: str, text_col: str) -> DataFrame:
    """The tokens of all texts in sequences of equal length.

    Returns ``part`` and ``number`` (the task that made a sequence, and its place there), ``tokens``, and
    the documents that begin in it: ``ids``, ``first_tokens`` (within the sequence) and ``counts`` (without the
    end mark).  The last sequence of a task is filled up with end marks.
    """
    longs = T.ArrayType(T.LongType())
    schema = T.StructType([
        T.StructField("part", T.LongType()), T.StructField("number", T.LongType()), T.StructField("tokens", T.BinaryType()),
        T.StructField("ids", T.ArrayType(docs.schema[id_col].dataType)), T.StructField("first_tokens", longs), T.StructField("counts", longs),
    ])
    kinds = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = bpe.load(ranks), TaskContext.get().partitionId()
        end, kind = len(encoder.ranks), token_type(len(encoder.ranks))
        stride, made, held = sequence_tokens * np.dtype(kind).itemsize, 0, bytearray()
        begun: list[tuple] = []  # documents not handed on yet: id, first token in ``held``, tokens

        def cut(count: int) -> pa.RecordBatch:
            nonlocal made, begun
            inside: list[list[tuple]] = [[] for _ in range(count)]
            for key, first, n in begun:
                if first < count * sequence_tokens:
                    inside[first // sequence_tokens].append((key, first % sequence_tokens, n))
            begun = [(key, first - count * sequence_tokens, n) for key, first, n in begun if first >= count * sequence_tokens]
            rows = [(part, made + i, bytes(held[i * stride : (i + 1) * stride]), *([d[c] for d in inside[i]] for c in range(3))) for i in range(count)]
            made += count
            del held[: count * stride]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kinds)], names=schema.names)

        for batch in batches:
            for key, encoded in zip(batch.column(0), encoder.encode_all(text.as_py() or "" for text in batch.column(1))):
                ids = np.frombuffer(encoded, dtype="<u4")
                begun.append((key.as_py(), len(held) * sequence_tokens // stride, len(ids)))
                held += np.append(ids, end).astype(kind).tobytes()
                if len(held) > max(stride, BATCH_BYTES):
                    yield cut(len(held) // stride)
        if held:
            held += np.full(-len(held) % stride // np.dtype(kind).itemsize, end, dtype=kind).tobytes()
            yield cut(len(held) // stride)
        encoder.forget()

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)


def count_sequences(sequences: DataFrame) -> tuple[np.ndarray, int]:
    """The number of the first sequence that each task made, and how many sequences there are.

    One count per task that made sequences reaches Spark's driver.
    """
    counts = dict(sorted(sequences.groupBy("part").agg(F.count(F.lit(1))).collect()))
    n, first = sum(counts.values()), np.zeros(max(counts, default=0) + 1, dtype=np.int64)
    first[list(counts)] = np.cumsum([0, *counts.values()])[:-1]
    return first, n


def assign_slots(sequences: DataFrame, key: int, counted: tuple[np.ndarray, int] | None = None) -> tuple[DataFrame, int]:
    """Adds ``sequence``, the number of each stored sequence, and ``slot``, its place in the training order; also returns how many there are.

    ``counted`` is the result of ``count_sequences``, if that is known.
    """
    first, n = counted or count_sequences(sequences)

    @F.pandas_udf(T.LongType())
    def number(part, place):
        return pd.Series(first[part.to_numpy()] + place.to_numpy())

    @F.pandas_udf(T.LongType())
    def slot(sequence):
        return pd.Series(permute(sequence.to_numpy(), n, key))

    return sequences.withColumn("sequence", number("part", "number")).withColumn("slot", slot("sequence")), n


def pack_sequences(sequences: DataFrame, per_shard: int, find_slots: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Puts sequences of the same shard together: ``shard``, ``slots``, and their compressed ``tokens`` in that order.

    ``find_slots`` gives the slots of sequences by ``part`` and ``number``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=ZSTD_LEVEL)
        for batch in batches:
            if not batch.num_rows:
                continue
            slots, tokens = find_slots(batch.column(0).to_numpy(), batch.column(1).to_numpy()), batch.column(2)
            order, most = slots.argsort(), max(1, PACKED_BYTES // len(tokens[0].as_buffer()))
            shards = np.split(order, np.flatnonzero(np.diff(slots[order] // per_shard)) + 1)
            groups = [shard[at : at + most] for shard in shards for at in range(0, len(shard), most)]
            packed = [codec.compress(b"".join(tokens.take(pa.array(group)).to_pylist()), asbytes=True) for group in groups]
            columns = [slots[group[0]] // per_shard for group in groups], [slots[group] for group in groups], packed
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.list_(pa.int64()), pa.binary()))], names=["shard", "slots", "tokens"])

    return sequences.select("part", "number", "tokens").mapInArrow(run, "shard int, slots array<long>, tokens binary")


def write_shards(
    docs: DataFrame,
    folder: str,
    ranks: str,
    *,
    key: int = 0,
    sequence_tokens: int = 2048,
    shard_bytes: int = 64 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Writes ``folder/shard-NNNNN.bin`` and returns where each document lies.

    Returns ``id_col``, ``sequence`` (the number of the sequence in which the document begins), ``slot`` (that
    sequence's place in the training order), ``first_token`` (within the sequence) and ``n_tokens`` (without
    the end mark), a row per input row.  A document that is longer than the rest of its sequence goes on in the next
    ones by number; ``permute`` gives their slots.  Ids are stored in 16 bits where the vocabulary allows
    it, else in 32.  Every shard but the last holds ``shard_bytes``, and a task holds one in memory.  A null text counts
    as empty: its document is a lone end mark.  An empty table writes nothing.
    """
    spark, store = docs.sparkSession, scratch_path(docs.sparkSession, "sequences")
    cut_sequences(docs, ranks, sequence_tokens, id_col, text_col).write.options(**{"compression": "zstd", "parquet.compression.codec.zstd.level": ZSTD_LEVEL}).parquet(store)
    sequences = spark.read.parquet(store)
    first, n = counted = count_sequences(sequences)
    stride = sequence_tokens * np.dtype(token_type(len(bpe.load(ranks).ranks))).itemsize
    per_shard = max(1, shard_bytes // stride)
    shards = max(1, -(-n // per_shard))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, shard, written = pa.Codec("zstd"), None, 0
        for batch in batches:
            for number, slots, packed in zip(*batch.columns):
                if shard is None:
                    shard = number.as_py()
                    held = np.empty((min(per_shard, n - shard * per_shard), stride), dtype=np.uint8)
                places = slots.values.to_numpy() - shard * per_shard
                held[places] = np.frombuffer(codec.decompress(packed.as_buffer(), len(places) * stride), dtype=np.uint8).reshape(-1, stride)
                written += len(places)
        if shard is not None:
            with files.finished_file(folder, f"shard-{shard:05d}.bin") as out:
                out.write(held)
            yield pa.RecordBatch.from_arrays([pa.array([shard]), pa.array([written])], names=["shard", "sequences"])

    dealt = pack_sequences(sequences, per_shard, lambda part, number: permute(first[part] + number, n, key)).repartitionById(shards, F.col("shard"))
    dealt.mapInArrow(write, "shard long, sequences long").write.format("noop").mode("overwrite").save()
    placed = assign_slots(sequences, key, counted)[0].select("sequence", "slot", F.inline(F.arrays_zip("ids", "first_tokens", "counts")))
    return placed.select(F.col("ids").alias(id_col), "sequence", "slot", F.col("first_tokens").alias("first_token"), F.col("counts").alias("n_tokens"))


def token_type(end: int) -> str:
    """How ids up to the end mark are stored."""
    return "<u2" if end < 2**16 else "<u4"


def read_sequences(folder: str, end: int, *, sequence_tokens: int = 2048, slot: int = 0) -> Iterator[np.ndarray]:
    """Reads sequences in training order, beginning with ``slot``."""
    kind = token_type(end)
    stride = sequence_tokens * np.dtype(kind).itemsize
    at = slot * stride
    for uri, size in files.list_files(folder, ".bin"):
        if at < size:
            store, path = files.locate(uri)
            with store.open_input_file(path) as source:
                for offset in range(at, size, stride):
                    yield np.frombuffer(source.read_at(stride, offset), dtype=kind)
        at = max(0, at - size)
