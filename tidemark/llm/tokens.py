"""Running a tokenizer over a table of texts."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Bytes of token ids after which a task hands its rows on.
BATCH_BYTES = 4 << 20


class Tokenizer(Protocol):
    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""

    def decode(self, ids: bytes) -> bytes: ...


def digest_tokens(docs: DataFrame, load: Callable[[], Tokenizer], id_col: str, text_col: str, keep_ids: bool, done: Callable[[], None] = lambda: None) -> DataFrame:
    """Encodes every whole text and decodes the ids again.

    Returns ``id_col``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``
    (digests of the ids and of the decoded bytes) and, with ``keep_ids``,
    ``token_ids`` (little-endian unsigned 32-bit).  A null text counts as
    empty and has no tokens; null and repeated ids give a row each; other
    columns are ignored.  ``load`` makes the tokenizer in each task, and ``done`` is called
    when a task has read all its rows.
    """
    schema = T.StructType([
        docs.schema[id_col], T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType()), *[T.StructField("token_ids", T.BinaryType())] * keep_ids,
    ])
    kinds = to_arrow_schema(schema)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kinds)], names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load()
        for batch in batches:
            rows, held = [], 0
            for key, text in zip(batch.column(0), batch.column(1)):
                ids = tokenizer.encode(text.as_py() or "")
                digests = hashlib.sha256(ids).hexdigest(), hashlib.sha256(tokenizer.decode(ids)).hexdigest()
                rows.append((key.as_py(), len(ids) // 4, *digests, *[ids] * keep_ids))
                held += len(ids) * keep_ids
                if held > BATCH_BYTES:
                    yield batch_of(rows)
                    rows, held = [], 0
            if rows:
                yield batch_of(rows)
        done()

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)
