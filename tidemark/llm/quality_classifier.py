"""A quality classifier on averaged subword vectors.

Every word, and every run of 3 and 4 characters in it, has a learned vector, found
by hash in a table of fixed size.  A document is the average of the vectors of all
it contains, and a softmax over that average gives the class.  Vectors and
output weights are learned together by stochastic gradient descent.  A word that
follows itself has a vector of its own, whichever word it is.

The output is linear in the average, so scoring needs one number per table entry
and remembers it for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.samples import Memo, labelled_sample

#: Entries of the vector table; the last one is for a word that follows itself.
TABLE = 2**15
REPEATED = TABLE - 1
REMEMBERED = 400_000


class Model(NamedTuple):
    values: np.ndarray  # each entry's share in the difference of the two outputs
    bias: float


def entries(word: str) -> list[int]:
    """Table entries of a word and of the 3 and 4 character runs in it, its ends marked."""
    marked = f"<{word}>".encode("utf-32-le", "replace")
    size = len(marked)
    parts = [marked, *(marked[i : i + 12] for i in range(0, size - 11, 4)), *(marked[i : i + 16] for i in range(0, size - 15, 4))]
    return [crc32(p) % REPEATED for p in parts]


def document_entries(text: str | None, memo: Memo) -> tuple[np.ndarray, np.ndarray]:
    """Table entries in a text and each one's share of all."""
    words = (text or "").split()
    counts = np.bincount([e for w in words for e in memo[w]] or [0], minlength=TABLE).astype(np.float32) * bool(words)
    counts[REPEATED] += sum(map(eq, words, words[1:]))
    at = np.flatnonzero(counts)
    return at, counts[at] / max(counts.sum(), 1)


def train(docs: DataFrame, labels: DataFrame, *, sample: int = 3_000, size: int = 8, epochs: int = 12, rate: float = 8.0, seed: int = 7, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Learns from up to ``sample`` labelled documents; a document takes at most ``TABLE`` entries, whatever its length.

    Without labels every document scores one half.
    """
    texts = labelled_sample(docs, labels, label_col, sample, id_col=id_col, text_col=text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = Memo(entries, REMEMBERED)
        for batch in batches:
            pairs = [document_entries(t, memo) for t in batch.column(0).to_pylist()]
            columns = [pa.array([a.astype("<u2").tobytes() for a, _ in pairs], pa.binary()), pa.array([s.astype("<f4").tobytes() for _, s in pairs], pa.binary())]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(1)], names=["at", "share", "label"])

    rows = texts.mapInArrow(run, "at binary, share binary, label int").orderBy(F.xxhash64("at", "share"), "label").collect()
    read = [(np.frombuffer(r["at"], "<u2").astype(np.int64), np.frombuffer(r["share"], "<f4"), r["label"]) for r in rows]
    return fit(read, size, epochs, rate, seed)


def fit(documents: list[tuple[np.ndarray, np.ndarray, int]], size: int, epochs: int, rate: float, seed: int) -> Model:
    """Stochastic gradient descent over (entries, shares, class) of each document, the step falling to zero."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (TABLE, size)).astype(np.float32)
    output, bias = np.zeros((2, size), dtype=np.float32), np.zeros(2, dtype=np.float32)
    steps, done = epochs * len(documents), 0
    for _ in range(epochs):
        for d in random.permutation(len(documents)):
            at, share, label = documents[d]
            step = rate * (1 - done / steps)
            done += 1
            average = share @ vectors[at]
            raised = np.exp((z := output @ average + bias) - z.max())
            error = raised / raised.sum()
            error[label] -= 1
            back = error @ output
            output -= 0.1 * step * np.outer(error, average)
            bias -= 0.01 * step * error
            vectors[at] -= np.outer(step * share / max(float(share @ share), 1e-3) * 0.1, back)
    return Model(vectors @ (output[1] - output[0]), float(bias[1] - bias[0]))


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Adds ``score``, the probability that the whole text is of good quality, to every row of ``docs``.

    Null and empty texts get the score of an average of nothing.  All columns are kept.
    """
    values, bias = model.values.tolist(), model.bias

    @F.pandas_udf(T.DoubleType())
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def total(word: str) -> complex:
            """Sum and number of a word's entries as one complex number, so that adding up words takes one step each."""
            found = entries(word)
            return complex(sum(map(values.__getitem__, found)), len(found))

        memo = Memo(total, REMEMBERED)

        def one(text: str | None) -> float:
            words = (text or "").split()
            if not words:
                return bias
            again = sum(map(eq, words, words[1:]))
            both = sum(map(memo.__getitem__, words), complex(again * values[REPEATED], again))
            return bias + both.real / both.imag

        for texts in batches:
            yield pd.Series(1 / (1 + np.exp(-np.array([one(t) for t in texts], dtype=float))))

    return docs.withColumn("score", of(F.col(text_col)))
