"""Generic change-data-capture operators.

Each function takes a typed feed (one row per captured version) and a
``FeedSpec`` naming its key and clocks, and returns a lazy DataFrame.  The
plans use only windows partitioned by the entity key, grouped aggregations
and equi-joins, so Catalyst plans one shuffle per key and keeps partial
aggregation and whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import as_text, capture_order, changed, is_deleted
from tidemark.operators import sequence
from tidemark.spec import FeedSpec


def stage(feed: DataFrame, spec: FeedSpec, keep_sequence: bool = False) -> DataFrame:
    """Projects a feed to its leading and time columns, cast to the declared types.

    Every version is kept: no row is filtered, trimmed or deduplicated.
    ``keep_sequence`` also carries the log position, which the ordering
    operators use as their last tie-breaker.
    """
    columns = spec.staged_columns + ([spec.sequence] if keep_sequence else [])
    return feed.select(*[F.col(c).cast(spec.type_of(c)).alias(c) for c in columns])


def current_state(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Latest captured version of each key, tombstones kept and flagged.

    Latest means greatest capture time, then greatest business time (NULL
    lowest), then greatest log position.  ``row_number() = 1`` lets Spark plan
    a partial top-1 before the shuffle, so a key with many versions is reduced
    map-side instead of arriving whole at one task.
    """
    w = Window.partitionBy(spec.key).orderBy(*capture_order(spec, descending=True))
    return (
        feed.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(
            *spec.leading_names, "created_at", "updated_at", spec.capture_time,
            is_deleted(spec).alias("is_deleted"),
        )
    )


def current_by_sequence(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Latest version of each key by source commit order (log position).

    Among rows sharing the greatest log position, the latest capture wins.  A
    version captured late can therefore never override a later commit.
    """
    w = Window.partitionBy(spec.key).orderBy(F.col(spec.sequence).desc(), F.col(spec.capture_time).desc())
    return (
        feed.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(
            *spec.leading_names, "created_at", "updated_at", spec.capture_time,
            is_deleted(spec).alias("is_deleted"),
        )
    )


def state_as_of(feed: DataFrame, spec: FeedSpec, as_of: Column) -> DataFrame:
    """Current state as it was known at capture time ``as_of`` (time travel).

    Only rows captured at or before ``as_of`` count; the filter is on the
    capture column so it reaches the Parquet scan.
    """
    return current_state(feed.where(F.col(spec.capture_time) <= as_of), spec)


def history(feed: DataFrame, spec: FeedSpec, keep_sequence: bool = False) -> DataFrame:
    """Version history as validity intervals (type-2), one row per feed row.

    ``valid_from`` is the business time of the version and ``valid_to`` the
    business time of the next version in business order (NULL on the last).
    ``version_number`` counts versions from 1 in capture order.  The versions of a
    heavy key are spread over tasks by day (see ``tidemark.operators.sequence``).  Exact copies tie on every order
    column; using the version number as the final business-order tie-breaker
    gives the lower number to the copy that comes first, so the zero-length
    interval lands on it.
    """
    ext, upd, seq = spec.capture_time, spec.business_time, spec.sequence

    def intervals(rows: DataFrame, order) -> DataFrame:
        numbered = order(rows, spec.key, [(ext, False), (upd, True), (seq, False)], sequence.day_bucket(F.col(ext)), number="version_number")
        return order(
            numbered, spec.key, [(upd, True), (ext, False), (seq, False), ("version_number", False)],
            sequence.day_bucket(F.col(upd)), leads={"valid_to": upd},
        )

    out = sequence.by_weight(feed, spec.key, intervals)
    columns = [
        *[F.col(c) for c in spec.leading_names],
        F.col("created_at"),
        F.col(upd).alias("valid_from"),
        F.col("valid_to"),
        F.col(ext),
        F.col("version_number"),
        is_deleted(spec).alias("is_deleted"),
    ]
    if keep_sequence:
        columns.append(F.col(seq))
    return out.select(*columns)


def captured(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every captured version with its business time as ``valid_from``, for operators that need no intervals.

    Change logs, milestones and as-of lookups find neighbouring versions
    themselves, so this skips the windows of ``history`` and costs a scan.
    Versions without a key are dropped, as there.
    """
    return feed.where(F.col(spec.key).isNotNull()).select(
        *spec.leading_names, "created_at", F.col(spec.business_time).alias("valid_from"), spec.capture_time,
        is_deleted(spec).alias("is_deleted"), spec.sequence,
    )


def business_pairs(hist: DataFrame, spec: FeedSpec, columns: Sequence[str]) -> DataFrame:
    """Adds ``_prev_<c>`` for each column: its value on the key's previous version in business order."""
    order = [("valid_from", True), (spec.capture_time, False), (spec.sequence, False)]
    lags = {f"_prev_{c}": c for c in columns}
    return sequence.by_weight(hist, spec.key, lambda rows, ordered: ordered(rows, spec.key, order, sequence.day_bucket(F.col("valid_from")), lags=lags))


def with_end(versions: DataFrame, spec: FeedSpec) -> DataFrame:
    """Adds ``valid_to``, the business time of the key's next version, to captured versions; NULL on the last."""
    order = [("valid_from", True), (spec.capture_time, False), (spec.sequence, False)]
    return sequence.by_weight(versions, spec.key, lambda rows, ordered: ordered(rows, spec.key, order, sequence.day_bucket(F.col("valid_from")), leads={"valid_to": "valid_from"}))


def ever_deleted(hist: DataFrame, key: str) -> DataFrame:
    """Adds ``was_ever_deleted``: true on every version of a key that has any tombstone.

    The flag comes from a grouped aggregation joined back by key, so a key
    with many versions is combined map-side rather than held in one window.
    """
    flags = hist.groupBy(key).agg(F.bool_or("is_deleted").alias("was_ever_deleted"))
    return hist.join(flags, key, "left")


def milestones(hist: DataFrame, key: str, predicates: Mapping[str, Column], time: str = "valid_from") -> DataFrame:
    """Earliest ``time`` at which a non-tombstone version satisfies each predicate.

    One row per key.  A grouped aggregation with partial (map-side) combine, so
    it needs no more than one shuffle and none when the input is already
    partitioned by ``key``.
    """
    live = ~F.col("is_deleted")
    return hist.groupBy(key).agg(
        *[F.min(F.when(pred & live, F.col(time))).alias(name) for name, pred in predicates.items()]
    )


def distinct_rows(feed: DataFrame) -> DataFrame:
    """Removes exact redeliveries: one row per distinct row, NULL equal to NULL."""
    return feed.dropDuplicates()


def change_log(
    hist: DataFrame,
    spec: FeedSpec,
    fields: Sequence[str],
    *,
    added_ids: Sequence[Column] | None = None,
    deleted: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Field-level change log over a history with ``valid_from``, ``is_deleted`` and the log position.

    Each version is paired with the previous version of its key in business
    order.  It emits a row per tracked field that changed null-safely (not on
    a first version), one ``added`` row per id in ``added_ids`` on a first
    version (no previous, or a previous with NULL ``valid_from``), and one
    ``deleted`` row when a tombstone follows a live version or nothing.  All
    events of a version come from a single pass: the lags are computed over
    one shared window and the events exploded with ``inline``, however many
    fields are tracked.

    Returns ``carry`` columns, ``entity_id``, ``changed_field``,
    ``previous_value``, ``current_value`` and ``valid_from``.
    """
    base = hist.select(*{spec.key, *carry, *fields, "valid_from", "is_deleted", spec.capture_time, spec.sequence})
    paired = business_pairs(base, spec, [*fields, "valid_from", "is_deleted"])

    first = F.col("_prev_valid_from").isNull()
    null_text = F.lit(None).cast("string")

    def event(cond: Column, entity_id: Column, name: str, prev: Column, cur: Column) -> Column:
        return F.when(
            cond,
            F.struct(
                entity_id.alias("entity_id"),
                F.lit(name).alias("changed_field"),
                prev.alias("previous_value"),
                cur.alias("current_value"),
            ),
        )

    key = F.col(spec.key)
    events = []
    for name in fields:
        dtype = spec.type_of(name)
        cur, prev = F.col(name), F.col(f"_prev_{name}")
        events.append(event(~first & changed(cur, prev), key, name, as_text(prev, dtype), as_text(cur, dtype)))
    for entity_id in added_ids if added_ids is not None else [key]:
        events.append(event(first, entity_id, "added", null_text, null_text))
    if deleted:
        became = F.col("is_deleted") & ~F.coalesce(F.col("_prev_is_deleted"), F.lit(False))
        events.append(event(became, key, "deleted", null_text, null_text))

    fired = F.filter(F.array(*events), lambda e: e.isNotNull())
    return paired.select(*carry, "valid_from", F.inline(fired)).select(
        *carry, "entity_id", "changed_field", "previous_value", "current_value", "valid_from"
    )


def value_loss(hist: DataFrame, spec: FeedSpec, attributes: Sequence[str] | None = None) -> DataFrame:
    """Updates that turn a filled attribute into NULL, tombstones skipped.

    Returns ``entity_id``, ``column_name``, ``previous_value`` (as text) and
    ``valid_from`` of the version that lost the value.
    """
    attributes = list(attributes or spec.attributes)
    base = hist.select(spec.key, "valid_from", "is_deleted", spec.capture_time, spec.sequence, *attributes)
    paired = business_pairs(base, spec, attributes)
    losses = [
        F.when(
            F.col(f"_prev_{c}").isNotNull() & F.col(c).isNull(),
            F.struct(F.lit(c).alias("column_name"), as_text(F.col(f"_prev_{c}"), spec.type_of(c)).alias("previous_value")),
        )
        for c in attributes
    ]
    return (
        paired.where(~F.col("is_deleted"))
        .select(F.col(spec.key).alias("entity_id"), "valid_from", F.inline(F.filter(F.array(*losses), lambda e: e.isNotNull())))
        .select("entity_id", "column_name", "previous_value", "valid_from")
    )
