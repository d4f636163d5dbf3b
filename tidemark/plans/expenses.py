"""The expense-claims model: staging, current state, history, dimensions,
the claim fact and the field-level audit log.

Every model is a function from DataFrames to a DataFrame, composed from the
generic operators in ``tidemark.operators``.  Nothing is collected to the
driver; the marts are stored as Parquet tables replaced in full.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import cdc
from tidemark.sources.feeds import read_feed
from tidemark.sources.generations import publish_table
from tidemark.sources.storage import publish_view
from tidemark.spec import CLAIMS, EMPLOYEES, LINE_ITEMS, SUPPLIERS, FeedSpec

AUDIT_COLUMNS = [
    "claim_id", "entity_type", "entity_id", "changed_field", "previous_value", "current_value",
    "valid_from", "first_approved_at", "changed_after_first_approval", "is_approved_to_paid",
]

FACT_COLUMNS = [
    "claim_id", "employee_id", "employee_name", "employee_department", "supplier_id", "supplier_name",
    "supplier_category", "total_amount", "currency", "latest_status", "submitted_at", "updated_at",
    "approved_at", "paid_at", "is_awaiting_payment", "is_deleted",
]


@dataclass(frozen=True)
class Feeds:
    """The four raw change feeds, typed as declared."""

    employees: DataFrame
    suppliers: DataFrame
    claims: DataFrame
    line_items: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str, fmt: str = "parquet") -> "Feeds":
        return cls(
            employees=read_feed(spark, root, EMPLOYEES, fmt),
            suppliers=read_feed(spark, root, SUPPLIERS, fmt),
            claims=read_feed(spark, root, CLAIMS, fmt),
            line_items=read_feed(spark, root, LINE_ITEMS, fmt),
        )

    def of(self, spec: FeedSpec) -> DataFrame:
        return {
            EMPLOYEES.name: self.employees,
            SUPPLIERS.name: self.suppliers,
            CLAIMS.name: self.claims,
            LINE_ITEMS.name: self.line_items,
        }[spec.name]


# Staging: every version, projected and typed; the log position is dropped.
def staged(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    return cdc.stage(feed, spec)


def current(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """The ``int_*_current`` model of a feed."""
    return cdc.current_state(cdc.stage(feed, spec, keep_sequence=True), spec)


def versions(feed: DataFrame, spec: FeedSpec, keep_sequence: bool = False) -> DataFrame:
    """The ``int_*_history`` model of a feed."""
    return cdc.history(cdc.stage(feed, spec, keep_sequence=True), spec, keep_sequence=keep_sequence)


def captured(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every captured version of a feed, typed, without validity intervals."""
    return cdc.captured(cdc.stage(feed, spec, keep_sequence=True), spec)


def dim_employees(employees_current: DataFrame) -> DataFrame:
    """Current attributes of every employee; ``is_terminated`` replaces the status."""
    return employees_current.select(
        "employee_id", "full_name", "email", "department", "cost_centre",
        (F.col("employment_status") == F.lit("terminated")).alias("is_terminated"),
        "manager_id", "created_at", "updated_at", "is_deleted",
    )


def dim_suppliers(suppliers_current: DataFrame) -> DataFrame:
    """Current attributes of every supplier; ``category`` becomes ``supplier_category``."""
    return suppliers_current.select(
        "supplier_id", "supplier_name", F.col("category").alias("supplier_category"), "country",
        "is_active", "vat_number", "created_at", "updated_at", "is_deleted",
    )


def claim_milestones(claim_versions: DataFrame) -> DataFrame:
    """First submission, approval, rejection and payment of each claim (tombstones ignored)."""
    status = F.col("status")
    return cdc.milestones(
        claim_versions,
        "claim_id",
        {
            "first_submitted_at": status == "submitted",
            "first_approved_at": status == "approved",
            "first_rejected_at": status == "rejected",
            "first_paid_at": status == "paid",
        },
    )


def claims_with_milestones(claims_current: DataFrame, claim_versions: DataFrame) -> DataFrame:
    """One row per current claim with its first approval and payment: the claim fact without its dimensions.

    Both sides are partitioned by claim, so the join needs no shuffle of its own.
    """
    status = F.col("status")
    marks = cdc.milestones(claim_versions, "claim_id", {"approved_at": status == "approved", "paid_at": status == "paid"})
    return claims_current.join(marks, "claim_id", "left").select(
        "claim_id", "employee_id", "supplier_id", "total_amount", "currency", status.alias("latest_status"),
        "submitted_at", "updated_at", "approved_at", "paid_at",
        ((status == "approved") & F.col("paid_at").isNull()).alias("is_awaiting_payment"), "is_deleted",
    )


def fct_expense_claims(
    claims_current: DataFrame,
    claim_versions: DataFrame,
    employees_dim: DataFrame,
    suppliers_dim: DataFrame,
) -> DataFrame:
    """One row per current claim with current employee and supplier attributes and milestones.

    The dimension joins are left equi-joins that adaptive execution turns into
    broadcasts when a dimension is small at run time and splits when one
    employee or supplier holds a large share of the claims.
    """
    employees = employees_dim.select(
        "employee_id", F.col("full_name").alias("employee_name"), F.col("department").alias("employee_department")
    )
    suppliers = suppliers_dim.select("supplier_id", "supplier_name", "supplier_category")
    return (
        claims_with_milestones(claims_current, claim_versions)
        .join(employees, "employee_id", "left")
        .join(suppliers, "supplier_id", "left")
        .select(*FACT_COLUMNS)
    )


def line_changes(line_versions: DataFrame, parent_added: bool = True) -> DataFrame:
    """Line field changes, additions and deletions as audit rows.

    A new line yields two ``added`` rows: one under its own id and one under
    its claim's id, both typed ``line_item``.  ``parent_added=False`` keeps
    only the first.
    """
    added = [F.col("line_item_id"), F.col("claim_id")] if parent_added else [F.col("line_item_id")]
    return cdc.change_log(
        line_versions,
        LINE_ITEMS,
        ["amount", "category", "description", "receipt_url"],
        added_ids=added,
        carry=["claim_id"],
    ).withColumn("entity_type", F.lit("line_item"))


def flag_after_approval(changes: DataFrame, first_approved: DataFrame) -> DataFrame:
    """Attaches each claim's first approval (left join) and flags later changes and the approved-to-paid step.

    The approved-to-paid flag follows SQL's three-valued logic.
    """
    return changes.join(first_approved, "claim_id", "left").select(
        "claim_id", "entity_type", "entity_id", "changed_field", "previous_value", "current_value",
        "valid_from", "first_approved_at",
        (F.col("first_approved_at").isNotNull() & (F.col("valid_from") > F.col("first_approved_at"))).alias(
            "changed_after_first_approval"
        ),
        (
            (F.col("changed_field") == "status")
            & (F.col("previous_value") == "approved")
            & (F.col("current_value") == "paid")
        ).alias("is_approved_to_paid"),
    )


def first_approvals(claim_versions: DataFrame) -> DataFrame:
    return cdc.milestones(claim_versions, "claim_id", {"first_approved_at": F.col("status") == "approved"})


def claim_changes(claim_versions: DataFrame) -> DataFrame:
    """Status and amount changes and deletions of claims as audit rows."""
    return cdc.change_log(
        claim_versions, CLAIMS, ["status", "total_amount"], added_ids=[], carry=["claim_id"]
    ).withColumn("entity_type", F.lit("claim"))


def claim_audit_rows(claim_versions: DataFrame) -> DataFrame:
    """The claims' own rows of the audit log."""
    return flag_after_approval(claim_changes(claim_versions), first_approvals(claim_versions))


def fct_expense_claim_audit_log(claim_versions: DataFrame, line_versions: DataFrame, parent_added: bool = True) -> DataFrame:
    """Field-level audit log of claims and their lines, from their captured versions.

    All changes meet the claims' first approvals in one join by claim, where
    adaptive execution splits a claim that holds many of them.
    """
    changes = claim_changes(claim_versions).unionByName(line_changes(line_versions, parent_added))
    return flag_after_approval(changes, first_approvals(claim_versions))


@dataclass
class Model:
    """The expense model over four feeds, built lazily."""

    feeds: Feeds

    def staged(self, spec: FeedSpec) -> DataFrame:
        return staged(self.feeds.of(spec), spec)

    def current(self, spec: FeedSpec) -> DataFrame:
        return current(self.feeds.of(spec), spec)

    def history(self, spec: FeedSpec, keep_sequence: bool = False) -> DataFrame:
        return versions(self.feeds.of(spec), spec, keep_sequence)

    def captured(self, spec: FeedSpec) -> DataFrame:
        return captured(self.feeds.of(spec), spec)

    def dim_employees(self) -> DataFrame:
        return dim_employees(self.current(EMPLOYEES))

    def dim_suppliers(self) -> DataFrame:
        return dim_suppliers(self.current(SUPPLIERS))

    def claims_with_milestones(self) -> DataFrame:
        return claims_with_milestones(self.current(CLAIMS), self.captured(CLAIMS))

    def claim_fact(self) -> DataFrame:
        return fct_expense_claims(self.current(CLAIMS), self.captured(CLAIMS), self.dim_employees(), self.dim_suppliers())

    def audit_log(self, parent_added: bool = True) -> DataFrame:
        return fct_expense_claim_audit_log(self.captured(CLAIMS), self.captured(LINE_ITEMS), parent_added)

    def milestones(self) -> DataFrame:
        return claim_milestones(self.captured(CLAIMS))


def publish_views(model: Model) -> None:
    """Publishes the staging, current and history models as temporary views."""
    for spec, short in ((EMPLOYEES, "employees"), (SUPPLIERS, "suppliers"), (CLAIMS, "expense_claims"), (LINE_ITEMS, "expense_line_items")):
        publish_view(model.staged(spec), f"stg_{short}")
        publish_view(model.current(spec), f"int_{short}_current")
        publish_view(model.history(spec), f"int_{short}_history")


def build_marts(model: Model, root: str) -> dict[str, DataFrame]:
    """Full rebuild: publishes the views, then stores the four marts in dependency order.

    The dimensions are stored before the claim fact, which then reads the
    stored dimensions rather than recomputing them.
    """
    publish_views(model)
    employees = publish_table(model.dim_employees(), root, "marts", "dim_employees")
    suppliers = publish_table(model.dim_suppliers(), root, "marts", "dim_suppliers")
    fact = publish_table(
        fct_expense_claims(model.current(CLAIMS), model.captured(CLAIMS), employees, suppliers),
        root, "marts", "fct_expense_claims",
    )
    audit = publish_table(model.audit_log(), root, "marts", "fct_expense_claim_audit_log")
    return {
        "dim_employees": employees,
        "dim_suppliers": suppliers,
        "fct_expense_claims": fact,
        "fct_expense_claim_audit_log": audit,
    }
