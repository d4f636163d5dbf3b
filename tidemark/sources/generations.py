"""Stored tables that grow by generations.

A refresh writes the rows that it made anew, and the keys that they belong to, into a
folder of its own.  Nothing stored before is changed.  Readers take each key's rows from the
latest generation that has the key, so a key whose rows are all gone leaves none behind.
A generation counts only once its entry is in the log of commits, which is written last and
in one piece: a refresh that stops halfway leaves the tables as they were, and several
tables of one refresh change together.  Earlier generations stay readable for comparison.

Of two writers that commit the same generation, the later one fails.  Nothing is ever deleted
here; ``unread`` lists the folders that only earlier states of the tables need.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.storage import put_text, read_texts


@dataclass(frozen=True)
class Entry:
    """What one generation holds of a table: all of it, or the rows of some keys."""

    name: str
    whole: bool
    schema: T.StructType


@dataclass(frozen=True)
class Commit:
    generation: int
    folder: str
    note: str
    tables: tuple[Entry, ...]

    def to_text(self) -> str:
        tables = [[t.name, t.whole, t.schema.jsonValue()] for t in self.tables]
        return json.dumps({"generation": self.generation, "folder": self.folder, "note": self.note, "tables": tables})

    @classmethod
    def from_text(cls, text: str) -> Commit:
        found = json.loads(text)
        return cls(**found | {"tables": tuple(Entry(name, whole, T.StructType.fromJson(schema)) for name, whole, schema in found["tables"])})


@dataclass(frozen=True)
class Change:
    """New rows of a table.

    With ``keys``, a DataFrame whose first column is the table's key, they replace all rows of those keys, and
    ``rows`` makes them from the stored keys.  Without, ``rows()`` is the whole new table.
    """

    rows: Callable[..., DataFrame]
    keys: DataFrame | None = None


class Generations:
    """Named tables under one folder, each with the column that it is keyed by."""

    def __init__(self, spark: SparkSession, root: str, keys: Mapping[str, str]):
        self.spark, self.root, self.keys = spark, root.rstrip("/"), dict(keys)

    def log(self) -> list[Commit]:
        """All commits, first to last."""
        return [Commit.from_text(text) for text in read_texts(self.spark, f"{self.root}/commits")]

    def commit(self, changes: Mapping[str, Change], note: str = "") -> int:
        """Stores one generation of the named tables and returns its number."""
        log, folder, tables = self.log(), uuid.uuid4().hex, []
        number = log[-1].generation + 1 if log else 1
        for name, change in changes.items():
            path = f"{self.root}/{folder}/{name}"
            if change.keys is None:
                rows = change.rows()
            else:
                key = F.col(change.keys.columns[0]).alias(self.keys[name])
                change.keys.select(key).distinct().withColumn("_generation", F.lit(number)).write.parquet(f"{path}/keys")
                rows = change.rows(self.spark.read.parquet(f"{path}/keys").drop("_generation"))
            rows.withColumn("_generation", F.lit(number)).write.parquet(f"{path}/rows")
            tables.append(Entry(name, change.keys is None, rows.schema))
        put_text(self.spark, f"{self.root}/commits", f"{number:08d}.json", Commit(number, folder, note, tuple(tables)).to_text())
        return number

    def _parts(self, name: str, upto: int | None) -> list[tuple[Commit, Entry]]:
        """The commits, up to one, that a table's rows come from, each with its entry for the table."""
        parts = [(c, t) for c in self.log() if upto is None or c.generation <= upto for t in c.tables if t.name == name]
        start = max((i for i, (_, t) in enumerate(parts) if t.whole), default=0)
        return parts[start:]

    def _replaced(self, name: str, parts: list[tuple[Commit, Entry]], schema: T.StructType) -> DataFrame:
        fields = T.StructType([schema[self.keys[name]], T.StructField("_generation", T.IntegerType())])
        return self.spark.read.schema(fields).parquet(*[f"{self.root}/{c.folder}/{name}/keys" for c, t in parts if not t.whole])

    def exists(self, name: str) -> bool:
        return bool(self._parts(name, None))

    def read(self, name: str, upto: int | None = None) -> DataFrame:
        """A table as it is now, or as it was after generation ``upto``."""
        parts = self._parts(name, upto)
        schema = parts[-1][1].schema
        fields = T.StructType([*schema, T.StructField("_generation", T.IntegerType())])
        rows = self.spark.read.schema(fields).parquet(*[f"{self.root}/{c.folder}/{name}/rows" for c, _ in parts])
        if all(t.whole for _, t in parts):
            return rows.drop("_generation")
        latest = self._replaced(name, parts, schema).groupBy(F.col(self.keys[name]).alias("_key")).agg(F.max("_generation").alias("_latest"))
        current = rows.join(latest, F.col(self.keys[name]).eqNullSafe(F.col("_key")), "left")
        return current.where("_latest is null or _generation = _latest").select(*schema.names)

    def unread(self) -> list[str]:
        """Folders of generations that no table is read from any more; their owner may delete them."""
        log = self.log()
        used = {c.folder for name in {t.name for c in log for t in c.tables} for c, _ in self._parts(name, None)}
        return [f"{self.root}/{c.folder}" for c in log if c.folder not in used]

    def compare(self, name: str, before: int, after: int) -> DataFrame:
        """Row counts of a table after two generations, and how many rows were removed and added between them.

        Rows are compared over all columns, NULL equal to NULL, and repeats are counted.  Only rows whose keys
        were replaced in between are compared.
        """
        old, new = self.read(name, before), self.read(name, after)
        parts = [p for p in self._parts(name, after) if p[0].generation > before]
        some = [F.lit(0).cast("long").alias(c) for c in ("removed", "added")]
        counts = [df.select(F.lit(int(df is old)).alias("old")).groupBy("old").agg(F.count(F.lit(1)).alias("n")) for df in (old, new)]
        totals = counts[0].unionByName(counts[1]).agg(*[F.coalesce(F.sum(F.when(F.col("old") == flag, F.col("n"))), F.lit(0)).alias(c) for flag, c in ((1, "rows_before"), (0, "rows_after"))], *some)
        if not parts:
            return totals
        if not any(t.whole for _, t in parts):
            key = self.keys[name]
            touched = self._replaced(name, parts, new.schema).select(F.col(key).alias("_key")).distinct()
            old, new = (df.join(touched, F.col(key).eqNullSafe(F.col("_key")), "left_semi") for df in (old, new))
        columns = new.columns
        net = old.withColumn("_net", F.lit(-1)).unionByName(new.withColumn("_net", F.lit(1))).groupBy(*columns).agg(F.sum("_net").alias("_net"))
        moved = net.agg(*[F.coalesce(F.sum(F.greatest(F.col("_net") * sign, F.lit(0))), F.lit(0)).alias(c) for sign, c in ((-1, "removed"), (1, "added"))])
        none = [F.lit(0).cast("long").alias(c) for c in ("rows_before", "rows_after")]
        return totals.unionByName(moved.select(*none, "*")).agg(*[F.sum(c).alias(c) for c in ("rows_before", "rows_after", "removed", "added")])


def publish_table(df: DataFrame, root: str, layer: str, name: str) -> DataFrame:
    """Stores ``df`` as the table ``<root>/<layer>/<name>``, replaced in full.

    The former table stays readable until the new one is complete.  Returns the stored rows, so later steps read
    them instead of computing them again; they are also exposed as a temp view ``<name>``.
    """
    store = Generations(df.sparkSession, f"{root.rstrip('/')}/{layer}/{name}", {})
    store.commit({name: Change(lambda: df)})
    stored = store.read(name)
    stored.createOrReplaceTempView(name)
    return stored
