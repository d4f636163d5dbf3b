"""Data-quality checks over change feeds and models.

Each check returns the violating rows (an empty result is a pass) or, for the
test suites, one row per test with its failure count.  All checks are grouped
aggregations or anti joins with map-side combine; none collects rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.spec import FeedSpec


def null_counts(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``model``, ``column_name`` and the number of rows where it is NULL.

    A single aggregation pass counts every column, then ``stack`` turns the
    counts into rows.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.select(
        F.lit(model).alias("model"),
        F.expr(f"stack({len(columns)}, {pairs}) as (column_name, failures)"),
    ).select("model", "column_name", F.col("failures").cast(T.LongType()))


def duplicate_keys(df: DataFrame, model: str, key: str) -> DataFrame:
    """Non-NULL key values occurring more than once: ``model``, ``key_value``, ``occurrences``."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(model).alias("model"), "key_value", "occurrences")
    )


def missing_parents(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent key (exact match)."""
    parents = parent.select(F.col(pk).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return child.where(F.col(fk).isNotNull()).join(parents, F.col(fk) == F.col("_parent_key"), "left_anti")


def duplicate_rows(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rows delivered more than once, all columns compared with NULL equal to NULL."""
    return (
        feed.groupBy(*feed.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(
            F.lit(spec.name).alias("feed"), F.col(spec.key).alias("entity_id"),
            spec.sequence, spec.capture_time, "copies",
        )
    )


def distinct_versions(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per distinct version, projected to the key, both clocks and the log position.

    Rows equal in (key, capture time, log position) are copies, so distinct
    projected rows are exactly the distinct feed rows, without shuffling the
    wide text columns.
    """
    return feed.select(spec.key, spec.business_time, spec.capture_time, spec.sequence).dropDuplicates()


def version_ties(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Times shared by two or more distinct versions of one key, per clock."""
    rows = distinct_versions(feed, spec)
    out = None
    for clock in (spec.business_time, spec.capture_time):
        ties = (
            rows.where(F.col(clock).isNotNull())
            .groupBy(F.col(spec.key).alias("entity_id"), F.col(clock).alias("tied_at"))
            .agg(F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") > 1)
            .select(F.lit(spec.name).alias("feed"), "entity_id", F.lit(clock).alias("clock"), "tied_at", "versions")
        )
        out = ties if out is None else out.unionByName(ties)
    return out


def whole_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero; NULL if either is NULL."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return ((micros - (micros % 1_000_000)) / 1_000_000).cast(T.LongType())


def late_captures(feed: DataFrame, spec: FeedSpec, max_lag_seconds: int = 3600) -> DataFrame:
    """Late captures and keys whose two clocks disagree on the latest version.

    ``late``: a distinct row captured more than ``max_lag_seconds`` after its
    business time.  ``clock_disagreement``: the key's latest row in capture
    order is not its last row in business order; the capture-latest row is
    reported.  Both latest rows come from one grouped aggregation of ordered
    structs, so a key with many versions is combined map-side.
    """
    upd, ext, seq = F.col(spec.business_time), F.col(spec.capture_time), F.col(spec.sequence)
    rows = distinct_versions(feed, spec)
    micros = F.timestamp_diff("MICROSECOND", upd, ext)
    lag = whole_seconds(upd, ext)
    late = rows.where(upd.isNotNull() & (micros > F.lit(max_lag_seconds * 1_000_000).cast(T.LongType()))).select(
        F.lit(spec.name).alias("feed"), F.lit("late").alias("kind"), F.col(spec.key).alias("entity_id"),
        upd.alias("updated_at"), ext.alias("_sdc_extracted_at"), lag.alias("lag"),
    )
    latest = rows.groupBy(spec.key).agg(
        F.max(F.struct(ext.alias("e"), upd.alias("u"), seq.alias("s"))).alias("cap"),
        F.max(F.struct(upd.isNull().alias("n"), upd.alias("u"), ext.alias("e"), seq.alias("s"))).alias("bus"),
    )
    cap_lag = whole_seconds(F.col("cap.u"), F.col("cap.e"))
    disagree = latest.where(
        (F.col("cap.e") != F.col("bus.e")) | (F.col("cap.s") != F.col("bus.s"))
    ).select(
        F.lit(spec.name).alias("feed"), F.lit("clock_disagreement").alias("kind"),
        F.col(spec.key).alias("entity_id"), F.col("cap.u").alias("updated_at"),
        F.col("cap.e").alias("_sdc_extracted_at"), cap_lag.alias("lag"),
    )
    return late.unionByName(disagree)
