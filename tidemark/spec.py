"""Feed specifications: the schema and the clocks of each change feed.

A change feed holds one row per captured version of an entity, each row the
full state of the entity at that change.  Every feed ends with the same five
bookkeeping columns written by the capture tool.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STRING = T.StringType()
MONEY = T.DecimalType(20, 2)
NTZ = T.TimestampNTZType()

# The five columns every captured row ends with, in this order.
CAPTURE_COLUMNS = (
    T.StructField("created_at", NTZ),
    T.StructField("updated_at", NTZ),
    T.StructField("_sdc_extracted_at", NTZ),
    T.StructField("_sdc_deleted_at", NTZ),
    T.StructField("_sdc_lsn", T.LongType()),
)

# The four time columns carried into the staged models.
TIME_COLUMNS = ("created_at", "updated_at", "_sdc_extracted_at", "_sdc_deleted_at")


@dataclass(frozen=True)
class FeedSpec:
    """Describes one change feed.

    ``leading`` are the entity's own columns, key first.  ``business_time`` is
    the clock set by the source, ``capture_time`` the clock set by the capture
    tool, ``deleted_at`` marks tombstones and ``sequence`` is the position in
    the source's change log, used as the last tie-breaker.
    """

    name: str
    entity: str
    leading: tuple[T.StructField, ...]
    business_time: str = "updated_at"
    capture_time: str = "_sdc_extracted_at"
    deleted_at: str = "_sdc_deleted_at"
    sequence: str = "_sdc_lsn"
    tracked: tuple[str, ...] = field(default=())

    @property
    def key(self) -> str:
        return self.leading[0].name

    @property
    def attributes(self) -> list[str]:
        """Leading columns other than the key."""
        return [f.name for f in self.leading[1:]]

    @property
    def leading_names(self) -> list[str]:
        return [f.name for f in self.leading]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(list(self.leading) + list(CAPTURE_COLUMNS))

    @property
    def staged_columns(self) -> list[str]:
        return self.leading_names + list(TIME_COLUMNS)

    def type_of(self, column: str) -> T.DataType:
        return self.schema[column].dataType


def _s(name: str, dtype: T.DataType = STRING) -> T.StructField:
    return T.StructField(name, dtype)


EMPLOYEES = FeedSpec(
    name="raw_employees",
    entity="employee",
    leading=(
        _s("employee_id"), _s("full_name"), _s("email"), _s("department"),
        _s("cost_centre"), _s("employment_status"), _s("manager_id"),
    ),
    tracked=("full_name", "email", "department", "cost_centre", "employment_status", "manager_id"),
)

SUPPLIERS = FeedSpec(
    name="raw_suppliers",
    entity="supplier",
    leading=(
        _s("supplier_id"), _s("supplier_name"), _s("category"), _s("country"),
        _s("is_active", T.BooleanType()), _s("vat_number"),
    ),
    tracked=("supplier_name", "category", "country", "is_active", "vat_number"),
)

CLAIMS = FeedSpec(
    name="raw_expense_claims",
    entity="claim",
    leading=(
        _s("claim_id"), _s("employee_id"), _s("supplier_id"), _s("total_amount", MONEY),
        _s("currency"), _s("status"), _s("submitted_at", NTZ),
    ),
    tracked=("status", "total_amount"),
)

LINE_ITEMS = FeedSpec(
    name="raw_expense_line_items",
    entity="line_item",
    leading=(
        _s("line_item_id"), _s("claim_id"), _s("description"), _s("amount", MONEY),
        _s("currency"), _s("category"), _s("receipt_url"),
    ),
    tracked=("amount", "category", "description", "receipt_url"),
)

FEEDS: dict[str, FeedSpec] = {s.name: s for s in (EMPLOYEES, SUPPLIERS, CLAIMS, LINE_ITEMS)}

FX_RATES_SCHEMA = T.StructType([
    T.StructField("currency", STRING),
    T.StructField("rate_date", T.DateType()),
    T.StructField("gbp_per_unit", T.DecimalType(18, 8)),
    T.StructField("published_at", NTZ),
])
