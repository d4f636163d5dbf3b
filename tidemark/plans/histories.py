"""Append-only histories of all feeds, and what each stored version changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import incremental, sequence
from tidemark.plans.expenses import Feeds
from tidemark.spec import FEEDS, FeedSpec


def land(spark: SparkSession, root: str, batch: Feeds) -> None:
    """Appends the captured versions of a batch that are not stored yet, as they were delivered, one table per feed.

    Batches may come in any split and order and more than once.
    """
    for spec in FEEDS.values():
        incremental.append_unseen(spark, f"{root}/{spec.name}", batch.of(spec).select(*spec.schema.names), [spec.key, spec.capture_time, spec.sequence], spec.capture_time)


def versions(stored: DataFrame, spec: FeedSpec) -> DataFrame:
    """Each stored version with the time it held until, its number, and the columns whose values it changed."""
    before = {f"_before_{c}": c for c in spec.attributes}
    order = [(spec.capture_time, False), (spec.sequence, False)]
    paired = sequence.by_weight(stored, spec.key, lambda rows, ordered: ordered(
        rows, spec.key, order, sequence.day_bucket(F.col(spec.capture_time)), lags=before, leads={"valid_to": spec.capture_time}, number="version_number",
    ))
    # ``concat_ws`` leaves out the columns that stayed as they were.
    changed = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.col(f"_before_{c}")), F.lit(c)) for c in spec.attributes])
    return paired.select(
        F.lit(spec.name).alias("feed"), F.col(spec.key).alias("entity_id"), F.col(spec.capture_time).alias("valid_from"), "valid_to", "version_number",
        spec.sequence, spec.business_time, F.col(spec.deleted_at).isNotNull().alias("is_deleted"), F.when(F.col("version_number") > 1, changed).alias("changed_columns"),
    )


def read(spark: SparkSession, root: str) -> DataFrame:
    """All versions stored under ``root``, of every feed."""
    return reduce(DataFrame.unionByName, [versions(spark.read.schema(s.schema).parquet(f"{root}/{s.name}"), s) for s in FEEDS.values()])
