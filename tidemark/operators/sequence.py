"""Previous-row, next-row and row-number columns over each key's rows in order, safe for hot keys.

A window partitioned by the key alone puts all rows of a key into one task, however
many there are.  ``by_weight`` therefore finds the few keys that hold a large share of the rows,
in one pass over the key column, and treats only those apart; all others take the plain
window and one shuffle.

For heavy keys, windows are partitioned by key *and* a time bucket that
rises along the order, so a key spreads over as many tasks as it has days.  A small
per-(key, bucket) summary holds each bucket's first and last row and its row
count, and a window over that summary stitches the bucket edges and numbering
together.  The result is that of the plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bucket for rows whose bucketing time is NULL: after every real bucket.
LAST_BUCKET = 10**12


def day_bucket(t: Column) -> Column:
    """Days since 1970 of a timestamp; NULL times fall in the last bucket."""
    days = F.date_diff(t.cast("date"), F.lit("1970-01-01").cast("date"))
    return F.coalesce(days.cast(T.LongType()), F.lit(LAST_BUCKET))


def _sort(order: Sequence[tuple[str, bool]]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if nulls_last else F.col(c).asc_nulls_first() for c, nulls_last in order]


def _rank(order: Sequence[tuple[str, bool]]) -> Column:
    """A struct whose natural ordering equals ``order`` (all ascending)."""
    fields = []
    for i, (c, nulls_last) in enumerate(order):
        flag = F.col(c).isNull() if nulls_last else F.col(c).isNotNull()
        fields += [flag.alias(f"_n{i}"), F.col(c).alias(f"_v{i}")]
    return F.struct(*fields)


#: A key is heavy if it holds more than one in this many rows, so there are at most as many heavy keys.
HEAVY_SHARE = 1000


def heavy_keys(df: DataFrame, key: str) -> list:
    """The keys that hold more than one in ``HEAVY_SHARE`` rows.

    A sketch of bounded size counts them in one pass over the key column.  Its small error only moves a key
    near the limit to the other side.
    """
    top = df.where(F.col(key).isNotNull()).agg(F.expr(f"approx_top_k(`{key}`, {HEAVY_SHARE}, {10 * HEAVY_SHARE})").alias("_top"), F.count(F.lit(1)).alias("_all"))
    return [r[0] for r in top.select("_all", F.inline("_top")).where(F.col("count") * HEAVY_SHARE > F.col("_all")).select("item").collect()]


def by_weight(df: DataFrame, key: str, make: Callable[[DataFrame, Callable], DataFrame]) -> DataFrame:
    """``make(rows, order)`` over all rows with a key, where ``order`` is ``ordered`` with only the heavy keys spread."""
    return make(df.where(F.col(key).isNotNull()), partial(ordered, heavy=heavy_keys(df, key)))


def in_one_window(
    df: DataFrame, key: str, order: Sequence[tuple[str, bool]], bucket: Column, *, lags: Mapping[str, str] = {}, leads: Mapping[str, str] = {}, number: str | None = None
) -> DataFrame:
    """As ``ordered`` where no key is heavy: all rows of a key in one task; ``bucket`` is not needed."""
    w = Window.partitionBy(key).orderBy(*_sort(order))
    columns = {out: F.lag(src).over(w) for out, src in lags.items()} | {out: F.lead(src).over(w) for out, src in leads.items()}
    return df.withColumns(columns | ({number: F.row_number().over(w).cast(T.LongType())} if number else {}))


def ordered(
    df: DataFrame,
    key: str,
    order: Sequence[tuple[str, bool]],
    bucket: Column,
    *,
    lags: Mapping[str, str] = {},
    leads: Mapping[str, str] = {},
    number: str | None = None,
    weight: str | None = None,
    heavy: Sequence | None = None,
) -> DataFrame:
    """Adds ``lags`` (previous row's values), ``leads`` (next row's) and ``number`` (position from 1).

    ``order`` lists (column, nulls_last) pairs, all ascending, and ``bucket``
    must never decrease along that order within a key.  Rows with a NULL key
    are dropped.  With ``weight``, a row stands for as many rows as that column says, and
    ``number`` is the position of the last of them.  With ``heavy``, only those keys are spread over
    their buckets.
    """
    if heavy == [] and not weight:
        return in_one_window(df.where(F.col(key).isNotNull()), key, order, bucket, lags=lags, leads=leads, number=number)
    spread = F.lit(True) if heavy is None else F.col(key).isin(heavy)
    w = Window.partitionBy(key, "_b").orderBy(*_sort(order))
    inner = {f"_in_{out}": F.lag(src).over(w) for out, src in lags.items()}
    inner.update({f"_in_{out}": F.lead(src).over(w) for out, src in leads.items()})
    inner["_rn"] = F.row_number().over(w)
    if weight:
        inner["_in_number"] = F.sum(weight).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = df.where(F.col(key).isNotNull()).withColumn("_b", F.when(spread, bucket).otherwise(0))
    rows = placed.withColumns(inner)

    rank = _rank(order)
    last = F.struct(rank.alias("r"), *[F.col(src).alias(out) for out, src in lags.items()])
    first = F.struct(rank.alias("r"), *[F.col(src).alias(out) for out, src in leads.items()])
    summary = placed.where(spread).groupBy(key, "_b").agg(
        F.max(last).alias("_last"), F.min(first).alias("_first"), F.count(F.lit(1)).alias("_n"),
        *([F.sum(weight).alias("_weight")] if weight else []),
    )
    across = Window.partitionBy(key).orderBy("_b")
    edges = summary.select(
        key, "_b", "_n",
        F.lag("_last").over(across).alias("_prev_last"),
        F.lead("_first").over(across).alias("_next_first"),
        F.coalesce(F.sum("_weight" if weight else "_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    joined = rows.join(edges, [key, "_b"], "left")
    cols = {out: F.when(F.col("_rn") == 1, F.col(f"_prev_last.{out}")).otherwise(F.col(f"_in_{out}")) for out in lags}
    cols.update({out: F.when(F.col("_rn") == F.col("_n"), F.col(f"_next_first.{out}")).otherwise(F.col(f"_in_{out}")) for out in leads})
    if number:
        cols[number] = (F.coalesce("_offset", F.lit(0)) + F.col("_in_number" if weight else "_rn")).cast(T.LongType())
    return joined.withColumns(cols).select(*df.columns, *cols.keys())
