"""As-of lookup: attach to each left row the latest right row at or before its time.

For every left row with key ``k`` and time ``t`` it finds the right row of
``k`` that is greatest in (time, *order) among those with time <= t.  Over a
history whose intervals tile time (each version valid until the next one in
business order) this is exactly the version whose interval contains ``t``:
zero-length intervals are skipped because a later tied version wins.

The plan never pairs a left row with every right row of its key.  Each
(key, time) of the left side is looked up once, however many rows share it, and
the answers are joined back by equality, where adaptive execution splits a pair
that holds very many rows.  For the lookup, the distinct pairs and the
right rows are unioned and ordered, and the latest right row is carried
forward with ``last(..., ignorenulls)``.  The window is partitioned by key
*and* a time bucket, so a key with very many times is spread over as many
tasks as it has buckets.  The state entering each bucket comes from a small
per-(key, bucket) summary of the right side, carried across buckets by a
window over that summary alone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_bucket(t: Column, days: int) -> Column:
    """Bucket number of a date or timestamp: whole ``days``-day periods since 1970-01-01."""
    return F.floor(F.unix_date(F.to_date(t)) / F.lit(days)).cast("long")


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    *,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    payload: Mapping[str, str],
    right_order: Sequence[str] = (),
    bucket_days: int = 1,
) -> DataFrame:
    """Returns every left row (all its columns) plus ``payload`` columns of the matched right row.

    ``payload`` maps output names to right columns.  Left rows with a NULL key
    or time, and right rows with a NULL time, never match; unmatched left rows
    get NULL payload.  ``right_order`` breaks ties between right rows with the
    same time (the greatest wins); (time, *order) should identify a right row
    within its key, or the rows sharing it should carry the same payload.
    """
    rkey, rtime = F.col(right_key), F.col(right_time)
    rank = F.struct(rtime.alias("_t"), *[F.col(c).alias(f"_o{i}") for i, c in enumerate(right_order)])
    found = F.struct(rank.alias("_rank"), *[F.col(src).alias(out) for out, src in payload.items()])

    rights = right.where(rkey.isNotNull() & rtime.isNotNull()).select(
        rkey.alias("_k"), day_bucket(rtime, bucket_days).alias("_b"), rank.alias("_r"), found.alias("_p"),
    )
    lkey, ltime = F.col(left_key), F.col(left_time)
    lefts = left.where(lkey.isNotNull() & ltime.isNotNull()).select(lkey.alias("_k"), ltime.alias("_lt")).distinct()
    lefts = lefts.withColumn("_b", day_bucket(F.col("_lt"), bucket_days))

    # State entering each bucket: the latest right row of any earlier bucket.
    last_in_bucket = rights.groupBy("_k", "_b").agg(F.max("_p").alias("_last"))
    wanted = lefts.select("_k", "_b").distinct().withColumn("_wanted", F.lit(True))
    buckets = last_in_bucket.join(wanted, ["_k", "_b"], "full_outer")
    before = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        buckets.withColumn("_in", F.last("_last", ignorenulls=True).over(before))
        .where(F.col("_wanted") & F.col("_in").isNotNull())
        .select("_k", "_b", F.col("_in._rank").alias("_r"), F.col("_in").alias("_p"))
    )

    null_rank = F.lit(None).cast(rights.schema["_r"].dataType)
    null_found = F.lit(None).cast(rights.schema["_p"].dataType)
    known = rights.unionByName(carried).select("_k", "_b", F.col("_r._t").alias("_at"), F.lit(0).alias("_side"), "_r", "_p")
    asked = lefts.select("_k", "_b", F.col("_lt").alias("_at"), F.lit(1).alias("_side"), null_rank.alias("_r"), null_found.alias("_p"))
    upto = (
        Window.partitionBy("_k", "_b")
        .orderBy(F.col("_at").asc(), F.col("_side").asc(), F.col("_r").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    answers = (
        known.unionByName(asked)
        .withColumn("_hit", F.last("_p", ignorenulls=True).over(upto))
        .where((F.col("_side") == 1) & F.col("_hit").isNotNull())
        .select("_k", F.col("_at").alias("_lt"), "_hit")
    )
    matched = left.join(answers, (lkey == F.col("_k")) & (ltime == F.col("_lt")), "left")
    return matched.select(*left.columns, *[F.col(f"_hit.{o}").alias(o) for o in payload])
