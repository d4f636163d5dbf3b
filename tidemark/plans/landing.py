"""Landing the change feeds: typed raw tables, load reports and quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.expenses import Feeds
from tidemark.sources.feeds import read_feed
from tidemark.sources.generations import publish_table
from tidemark.spec import FEEDS, FeedSpec


def load_report(table: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rows, distinct keys, tombstones and the capture-time range of one landed table."""
    return table.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(spec.key).alias("keys"),
        F.count_if(F.col(spec.deleted_at).isNotNull()).alias("tombstones"),
        F.min(spec.capture_time).alias("min_extracted_at"),
        F.max(spec.capture_time).alias("max_extracted_at"),
    ).select(F.lit(spec.name).alias("feed"), "*")


def load_raw_feeds(spark: SparkSession, feed_dir: str, root: str, fmt: str = "parquet") -> DataFrame:
    """Reads each feed with its declared types, stores it as ``raw.<feed>`` and reports the stored rows."""
    reports = []
    for spec in FEEDS.values():
        stored = publish_table(read_feed(spark, feed_dir, spec, fmt), root, "raw", spec.name)
        reports.append(load_report(stored, spec))
    return reduce(DataFrame.unionByName, reports).select(
        "feed", F.col("rows").cast("long"), F.col("keys").cast("long"), F.col("tombstones").cast("long"),
        "min_extracted_at", "max_extracted_at",
    )


def required(spec: FeedSpec) -> tuple[str, str, str]:
    """Columns that every row of a feed must fill, in the order in which they are reported."""
    return spec.key, spec.capture_time, spec.business_time


def quarantine_feeds(feeds: Feeds, root: str) -> DataFrame:
    """Stores each feed's complete rows and its quarantined rows apart, and returns the quarantined ones.

    ``<root>/accepted/<feed>`` holds the accepted rows and ``<root>/quarantined/<feed>`` the
    others with a ``reason``, the first required column that is NULL.
    """
    found = []
    for spec in FEEDS.values():
        reason = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in required(spec)])
        checked = feeds.of(spec).withColumn("reason", reason)
        publish_table(checked.where("reason is null").drop("reason"), root, "accepted", spec.name)
        stored = publish_table(checked.where("reason is not null"), root, "quarantined", spec.name)
        found.append(stored.select(F.lit(spec.name).alias("feed"), F.col(spec.key).alias("entity_id"), spec.sequence, spec.capture_time, "reason"))
    return reduce(DataFrame.unionByName, found)
