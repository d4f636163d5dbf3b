"""Hard negatives for training embeddings.

An anchor's positives are the rows of its own label that are most like it.  Its hard
negatives are rows of other labels that are nearly as much alike as a positive, but not
so much that their label must be doubted.  Likeness is the inner product of vectors of
whole numbers, so every run gives the same scores.

Anchors meet all rows.  Tasks hold the rows in blocks of bounded size and read the
anchors, stored once on shared storage, in batches past them.  Most rows are ruled
out by summaries.  Vectors are cut into segments, and each segment's mean and deviation
are kept.  The inner product of two segments of length ``m`` lies within ``m`` times the
product of their deviations of ``m`` times the product of their means.  The sum of these bounds
tells whether a row can matter to any anchor of the batch.  Rows that pass go through the bounds
of finer segments, and only what is left is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import files
from tidemark.sources.storage import cut_lineage, scratch_path

#: Rows that a task holds at once (as a power of two, too), and rows and anchors that are compared at once.
BITS = 15
BLOCK, TILE, BATCH = 1 << BITS, 1 << 11, 1 << 7
#: Numbers of segments, coarse to fine.
SEGMENTS = 4, 16
NONE = np.iinfo(np.int64).min
#: Scores are kept with the row's place in its block in one 64-bit number, so they are cut off here.
MOST = 2**47


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """A list column as rows of ``width`` numbers; shorter lists end in zeros."""
    lengths, flat = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def summarise(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, both times the root of its length."""
    parts = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % segments))).reshape(len(vectors), segments, -1)
    means = parts.mean(axis=2)
    return means * np.sqrt(parts.shape[2]), np.sqrt(((parts - means[:, :, None]) ** 2).sum(axis=2))


class Block:
    """Rows in the order of their ids, with their summaries."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.summaries = [summarise(self.vectors, s) for s in SEGMENTS]

    def possible(self, rows: np.ndarray, anchors: list[tuple[np.ndarray, np.ndarray]], low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Those of ``rows`` whose score with any anchor may lie between the anchor's ``low`` and ``high``."""
        for (mean, deviation), (row_mean, row_deviation) in zip(anchors, self.summaries):
            centre, spread = mean @ row_mean[rows].T, deviation @ row_deviation[rows].T
            spread += 1e-9 * (np.abs(centre) + spread) + 1e-6  # rounding
            rows = rows[((centre + spread >= low[:, None]) & (centre - spread <= high[:, None])).any(axis=0)]
        return rows

    def best(self, ids, labels, vectors, owner, low, high, same: bool, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` highest scores of each request, ties to the smaller id: request, row id and score.

        Request ``r`` asks for rows whose score with anchor ``owner[r]`` lies between ``low[r]`` and
        ``high[r]``, of the anchor's label (``same``) or of others.
        """
        summaries, found = [summarise(vectors, s) for s in SEGMENTS], np.full((len(owner), k), NONE)
        candidates = np.flatnonzero(np.isin(self.labels, labels)) if same else np.arange(len(self.ids))
        widest = np.full(len(ids), -np.inf)
        np.maximum.at(widest, owner, high)
        for start in range(0, len(candidates), TILE):
            # A full request needs no score below its worst.
            worst = found.min(axis=1)
            needed = np.maximum(low, np.where(worst == NONE, -np.inf, worst >> BITS))
            least = np.full(len(ids), np.inf)
            np.minimum.at(least, owner, needed)
            rows = self.possible(candidates[start : start + TILE], summaries, least, widest)
            if not len(rows):
                continue
            scores = np.clip(vectors @ self.vectors[rows].T, -MOST, MOST)
            scores[(labels[:, None] == self.labels[rows]) != same] = np.nan
            scores[ids[:, None] == self.ids[rows]] = np.nan
            scores = scores[owner]
            fits = (scores >= needed[:, None]) & (scores <= high[:, None])
            some = np.flatnonzero(fits.any(axis=1))
            keys = np.where(fits[some], scores[some], 0).astype(np.int64) * BLOCK + (BLOCK - 1 - rows)
            keys = np.concatenate([found[some], np.where(fits[some], keys, NONE)], axis=1)
            found[some] = np.partition(keys, keys.shape[1] - k, axis=1)[:, -k:]
        request, place = np.nonzero(found != NONE)
        keys = found[request, place]
        return request, self.ids[BLOCK - 1 - (keys & (BLOCK - 1))], keys >> BITS


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Block]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            if sum(b.num_rows for b in held) + part.num_rows > BLOCK:
                yield _block(held, width)
                held = []
            held.append(part)
    if held:
        yield _block(held, width)


def _block(held: list[pa.RecordBatch], width: int) -> Block:
    ids, labels = (np.concatenate([b.column(i).to_numpy() for b in held]) for i in (0, 1))
    return Block(ids, labels, np.concatenate([matrix(b.column(2), width) for b in held]))


def _read(folder: str) -> Iterator[pa.RecordBatch]:
    """The stored anchors, in batches."""
    for uri, _ in files.list_files(folder, ".parquet"):
        store, path = files.locate(uri)
        with store.open_input_file(path) as source:
            yield from pq.ParquetFile(source).iter_batches(BATCH)


def search(rows: DataFrame, anchors: DataFrame, width: int, *, same: bool, k: int) -> DataFrame:
    """For every request of ``anchors``, the ``k`` best rows: anchor_id, request_id, found_id and score.

    ``anchors`` has id, label, vector and ``requests``, an array of (request_id, low, high).
    """
    folder = scratch_path(rows.sparkSession, "anchors")
    anchors.select("id", "label", "vector", "requests.request_id", "requests.low", "requests.high").write.parquet(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, width):
            for batch in _read(folder):
                ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                owner = np.repeat(np.arange(len(ids)), np.diff(batch.column(3).offsets.to_numpy()))
                asked, low, high = (batch.column(i).flatten().to_numpy() for i in (3, 4, 5))
                request, found, score = block.best(ids, labels, matrix(batch.column(2), width), owner, low, high, same, k)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[owner[request]], asked[request], found, score)], names=["anchor_id", "request_id", "found_id", "score"])

    each = rows.select("id", "label", "vector").mapInArrow(run, "anchor_id long, request_id long, found_id long, score long")
    order = Window.partitionBy("anchor_id", "request_id").orderBy(F.desc("score"), "found_id")
    return each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(
    vectors: DataFrame,
    anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Hard negatives of the rows that meet the condition ``anchor``, for each of their best ``positives``.

    Components become whole numbers, ``floor(scale * x)``.  Returns anchor_id, positive_id, ``rank`` (from 1),
    negative_id, positive_score and negative_score: the best ``negatives`` rows of another label whose score is
    ``least_percent`` to ``most_percent`` of the positive's.  Equal scores go by the smaller id.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part.  Of rows that share an
    id, the one with the smallest label, then vector, stands for all.  A shorter vector counts as
    ending in zeros.  An anchor without positives, or a positive without negatives in range, gives no
    rows, and so does an empty table.  Other columns are ignored.  Scores are exact up to 2**47.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    valid = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite)
    row = F.struct(F.col(label_col).cast("long").alias("label"), whole.alias("vector"), anchor.alias("is_anchor"))
    parts = -(-vectors.count() // BLOCK)
    once = valid.select(F.col(id_col).cast("long").alias("id"), row.alias("row")).repartition(max(1, parts), "id").groupBy("id").agg(F.min("row").alias("row"))
    rows = cut_lineage(once.select("id", "row.*"))
    width = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    request = lambda i, low, high: F.struct(i.cast("long").alias("request_id"), low.cast("long").alias("low"), high.cast("long").alias("high"))

    anchors = rows.where("is_anchor").select("id", "label", "vector")
    widest = F.array(request(F.lit(0), F.lit(-MOST), F.lit(MOST)))
    # In the order of labels, a batch of anchors meets only the rows of a few.
    best = cut_lineage(search(rows, anchors.withColumn("requests", widest).orderBy("label"), width, same=True, k=positives))
    score = F.col("score")
    asked = request(F.col("found_id"), F.ceil(score * least_percent / 100), F.floor(score * most_percent / 100))
    asked = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(asked).alias("requests"))
    found = search(rows, anchors.join(asked, "id"), width, same=False, k=negatives)
    named = best.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.withColumnsRenamed({"request_id": "positive_id", "found_id": "negative_id", "score": "negative_score"}).join(named, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
