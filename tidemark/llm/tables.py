"""Reading the text tables, and dropping rows of large tables by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.storage import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def numbered(docs: DataFrame) -> DataFrame:
    """A number for each row in ``_row``, and all of the row's columns in ``doc``, where their names can't clash with others.

    The rows are stored with their numbers and read from there.  Numbers made anew in
    each scan could differ, since files are split by the cores that are there at that moment.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("_row"), F.struct("*").alias("doc")), "numbered")


def without(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is not in ``dropped``.

    The keys are stored first, so Spark knows their size and sends them to every task if they are few.
    """
    return rows.join(stored(dropped.select(key).distinct(), "dropped"), key, "left_anti")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to shared storage once and read from there."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
