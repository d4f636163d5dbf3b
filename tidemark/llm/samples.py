"""What the trained operators share: bounded labelled samples, and answers remembered per word."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.storage import cut_lineage


class Memo(dict):
    """A function's answers by argument, about ``limit`` of the latest used.

    Answers are kept in two halves.  When the newer one is full, the older one is forgotten and
    the newer takes its place, so whatever is asked for often stays.  Answers to long arguments are
    not kept, so that the memory used is bounded in bytes, too.
    """

    LONGEST = 40

    def __init__(self, answer: Callable, limit: int):
        super().__init__()
        self.answer, self.half, self.older = answer, limit // 2, {}

    def __missing__(self, key):
        found = self.older.get(key)
        if found is None:
            found = self.answer(key)
            if len(key) > self.LONGEST:
                return found
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, rows: int, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Text (``text``) and label (``label``, 0 or 1) of up to ``rows`` labelled documents, chosen by a hash of the id.

    The chosen ids are few by construction, so they go to every task and the
    documents are not shuffled.  Of documents that share an id, one is taken, by a hash of
    its text.  Null ids, texts and labels are left out.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label")).where("_id is not null and label in (0, 1)")
    chosen = known.distinct().orderBy(F.xxhash64("_id", F.lit(1)), "_id", "label").limit(rows)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).where("text is not null")
    one = F.min_by("text", F.xxhash64("text")).alias("text")
    return cut_lineage(texts.join(F.broadcast(chosen), "_id").groupBy("_id", "label").agg(one).select("text", "label"))
