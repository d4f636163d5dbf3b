"""Toxicity scores learned by weak supervision.

Many weak voters each look for one word (a lexicon entry) or for words with one
beginning (a pattern), and vote "toxic" or abstain.  A generative model of their votes
estimates how reliable each voter is and which voters only repeat each other,
without trusting any single label, and gives every sampled document a probability
of being toxic.  A linear classifier learned from those probabilities then
scores all documents.

Voters come from a short list of insults and from words and beginnings that
labelled toxic documents use far more than others, which covers other languages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.samples import Memo, labelled_sample

INSULTS = ("bastard", "clown", "disgusting", "dumb", "freak", "garbage", "idiot", "imbecile", "loser", "moron", "pathetic", "scum", "stupid", "trash", "vermin", "worthless")
#: Length of the beginnings that pattern voters look for.
STEM = 4
#: Evidence (log-likelihood ratio) that makes a word a voter, and that lets it be a feature of the classifier.
VOTER, FEATURE = 14.0, 10.0
#: Least share of toxic documents among those with a mark.
PURITY = 0.85
REMEMBERED = 300_000


class Model(NamedTuple):
    weights: dict[str, float]
    bias: float

    def score(self, found: set[str]) -> float:
        return float(1 / (1 + np.exp(-self.bias - sum(map(self.weights.__getitem__, found)))))


def marks(word: str) -> tuple[str, ...]:
    """What voters may look for in a word: the word without punctuation around it, and its beginning."""
    word = word.lower().strip(".,;:!?\"'()[]{}*#$%&|<>-_")
    return (word, f"{word[:STEM]}*") if len(word) >= STEM else (word,) if word else ()


def count_marks(sample: DataFrame) -> DataFrame:
    """In how many toxic and other documents each mark occurs, as (mark, toxic, other)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()

        def flush():
            seen = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_arrays([pa.array(seen, pa.string()), *[pa.array([c[m] for m in seen], pa.int64()) for c in (counts[1], counts[0])]], names=["mark", "toxic", "other"])
            counts[0].clear()
            counts[1].clear()

        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                counts[label].update({m for w in set(text.as_py().split()) for m in marks(w)})
                if len(counts[0]) + len(counts[1]) > REMEMBERED:
                    yield from flush()
        yield from flush()

    return sample.mapInArrow(run, "mark string, toxic long, other long").groupBy("mark").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def find_marks(texts: DataFrame, known: frozenset[str]) -> DataFrame:
    """Replaces ``text`` by ``found``, the marks among ``known`` that occur in it."""
    others = [f for f in texts.schema.fields if f.name != "text"]
    schema = T.StructType([*others, T.StructField("found", T.ArrayType(T.StringType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = Memo(lambda word: tuple(m for m in marks(word) if m in known), REMEMBERED)
        for batch in batches:
            found = [sorted({m for ms in map(memo.__getitem__, set((t.as_py() or "").split())) if ms for m in ms}) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in others], pa.array(found, pa.list_(pa.string()))], names=schema.names)

    return texts.mapInArrow(run, schema)


def label_model(votes: np.ndarray, rounds: int = 25) -> np.ndarray:
    """The probability of each row being toxic, from a 0/1 matrix of votes (documents by voters).

    Expectation maximisation alternates between each voter's rate of voting on
    toxic and on other documents and the documents' probabilities.  Voters come
    strongest first, and a voter that mostly repeats stronger ones counts for less:
    its weight is divided by one plus its correlations with them among toxic
    documents.  Documents without a vote are
    taken to be as rarely toxic as a single unseen case.
    """
    unseen, voted = 1 / (len(votes) + 2.0), votes.any(axis=1)
    posterior = np.where(voted, 0.9, unseen)
    for _ in range(rounds):
        toxic = (posterior @ votes + 0.1) / (posterior.sum() + 0.2)
        other = ((1 - posterior) @ votes + 0.1) / ((1 - posterior).sum() + 0.2)
        centred = (votes - toxic) * np.sqrt(posterior)[:, None]
        spread = np.sqrt((centred**2).sum(axis=0)) + 1e-9
        together = np.clip((centred.T @ centred) / spread / spread[:, None], 0, 1)
        together = np.triu(np.where(together < 0.3, 0, together), 1)
        weight = np.log(toxic / other) / (1 + together.sum(axis=0))
        prior = (posterior.sum() + 0.1) / (len(votes) + 0.2)
        posterior = np.where(voted, 1 / (1 + np.exp(-np.clip(np.log(prior / (1 - prior)) + votes @ weight, -30, 30))), unseen)
    return posterior


def train(docs: DataFrame, labels: DataFrame, *, sample: int = 10_000, voters: int = 600, features: int = 3_000, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Learns from up to ``sample`` labelled documents, ``voters`` voters and ``features`` features.

    Without labels of both kinds only the listed insults are voters.
    """
    texts = labelled_sample(docs, labels, label_col, sample, id_col=id_col, text_col=text_col)
    sizes = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    n, share = sum(sizes.values()), sizes.get(1, 0) / max(1, sum(sizes.values()))
    evidence = {f"{i}": VOTER for i in INSULTS}
    if 0 < share < 1:
        rate = F.col("toxic") / (F.col("toxic") + F.col("other"))
        log = lambda x: F.when(x > 0, F.log(x)).otherwise(0.0)
        ratio = F.col("toxic") * (log(rate) - F.lit(float(np.log(share)))) + F.col("other") * (log(1 - rate) - F.lit(float(np.log(1 - share))))
        best = count_marks(texts).where(rate > max(PURITY, share)).withColumn("evidence", ratio).where(F.col("evidence") >= FEATURE)
        evidence |= {r["mark"]: r["evidence"] for r in best.orderBy(F.desc("evidence"), "mark").limit(features).collect()}
    names = sorted(evidence, key=lambda m: (-evidence[m], m))
    at = {m: i for i, m in enumerate(names)}
    found = [r["found"] for r in find_marks(texts, frozenset(names)).select("found").collect()]
    seen = np.zeros((n, len(names)), dtype=np.float32)
    for row, hits in zip(seen, found):
        row[[at[m] for m in hits]] = 1
    voting = [i for i, m in enumerate(names) if evidence[m] >= VOTER][:voters]
    weights, bias = fit_linear(seen, label_model(seen[:, voting]))
    return Model({m: float(w) for m, w in zip(names, weights)}, float(bias))


def fit_linear(x: np.ndarray, target: np.ndarray, steps: int = 300, rate: float = 2.0, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities as targets, by gradient descent with momentum."""
    weights, bias = np.zeros(x.shape[1], dtype=np.float32), np.float32(-2)
    speed, bias_speed = np.zeros_like(weights), np.float32(0)
    for _ in range(steps if len(x) else 0):
        error = (1 / (1 + np.exp(-(x @ weights + bias))) - target).astype(np.float32)
        speed = 0.9 * speed - rate * (x.T @ error / len(x) + decay * weights)
        bias_speed = 0.9 * bias_speed - rate * error.mean()
        weights, bias = weights + speed, bias + bias_speed
    return weights, bias


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Adds ``score``, the probability that the whole text is toxic, to every row of ``docs``.

    Null and empty texts get the score of a text without any mark.  All columns
    are kept.
    """

    @F.pandas_udf(T.DoubleType())
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memo = Memo(lambda word: tuple(m for m in marks(word) if m in model.weights), REMEMBERED)
        for texts in batches:
            yield pd.Series([model.score({m for ms in map(memo.__getitem__, set((t or "").split())) if ms for m in ms}) for t in texts], dtype=float)

    return docs.withColumn("score", of(F.col(text_col)))
