"""Column expressions shared by the change-feed operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.spec import FeedSpec


def is_deleted(spec: FeedSpec) -> Column:
    """True on a tombstone version, false otherwise; never NULL."""
    return F.col(spec.deleted_at).isNotNull()


def capture_order(spec: FeedSpec, descending: bool = False) -> list[Column]:
    """Capture order: capture time, then business time (NULL lowest), then log position."""
    if descending:
        return [
            F.col(spec.capture_time).desc(),
            F.col(spec.business_time).desc_nulls_last(),
            F.col(spec.sequence).desc(),
        ]
    return [
        F.col(spec.capture_time).asc(),
        F.col(spec.business_time).asc_nulls_last(),
        F.col(spec.sequence).asc(),
    ]


def business_order(spec: FeedSpec, time: str | None = None) -> list[Column]:
    """Business order: business time ascending with NULL last, then capture time, then log position."""
    return [
        F.col(time or spec.business_time).asc_nulls_last(),
        F.col(spec.capture_time).asc(),
        F.col(spec.sequence).asc(),
    ]


def changed(current: Column, previous: Column) -> Column:
    """Null-safe inequality: NULL to a value and a value to NULL are changes."""
    return ~current.eqNullSafe(previous)


def as_text(column: Column, dtype: T.DataType) -> Column:
    """Renders a value as audit text.

    Money keeps its two decimals ('142.50'), booleans become 'true'/'false'
    and timestamps 'yyyy-MM-dd HH:mm:ss' with a fraction only when non-zero.
    """
    if isinstance(dtype, T.StringType):
        return column
    return column.cast("string")


def money_sum(column: str | Column) -> Column:
    """Exact decimal sum widened to decimal(38,2); NULL over no values."""
    col = F.col(column) if isinstance(column, str) else column
    return F.sum(col).cast(T.DecimalType(38, 2))
