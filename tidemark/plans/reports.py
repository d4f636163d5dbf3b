"""Finance and compliance reports over the claim fact and the audit log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import money_sum

SPEND_STATUSES = ("approved", "paid")


def _status_spend(prefix_amount: str = "_amount") -> list:
    status = F.col("latest_status")
    return [
        money_sum(F.when(status == "approved", F.col("total_amount"))).alias(f"approved{prefix_amount}"),
        F.max(F.when(status == "approved", F.col("approved_at"))).alias("approved_at"),
        money_sum(F.when(status == "paid", F.col("total_amount"))).alias(f"paid{prefix_amount}"),
        F.max(F.when(status == "paid", F.col("paid_at"))).alias("paid_at"),
    ]


def live(fact: DataFrame, include_deleted: bool) -> DataFrame:
    """The fact, without deleted claims unless ``include_deleted`` (the default everywhere)."""
    return fact if include_deleted else fact.where(~F.col("is_deleted"))


def spend_by_department(fact: DataFrame, include_deleted: bool = True) -> DataFrame:
    """Approved and paid spend per (claim update time, department), as the finance report groups them.

    The group is the full ``updated_at`` timestamp, not a day: this is the
    report as originally specified.  ``spend_by_department_mtd`` is the
    month-to-date view.
    """
    return (
        live(fact, include_deleted).where(F.col("latest_status").isin(*SPEND_STATUSES))
        .groupBy(F.col("updated_at").alias("date"), "employee_department")
        .agg(*_status_spend())
    )


def spend_by_department_mtd(fact: DataFrame, as_of: dt.date, include_deleted: bool = True) -> DataFrame:
    """Month-to-date approved and paid spend per department as of ``as_of``.

    Keeps claims last updated from the first of ``as_of``'s month up to the
    end of ``as_of``; a half-open range on a plain column, so the filter can
    be pushed to the scan of a stored fact.
    """
    start = dt.datetime(as_of.year, as_of.month, 1)
    end = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())
    updated = F.col("updated_at")
    return (
        live(fact, include_deleted).where(F.col("latest_status").isin(*SPEND_STATUSES))
        .where((updated >= F.lit(str(start)).cast("timestamp_ntz")) & (updated < F.lit(str(end)).cast("timestamp_ntz")))
        .groupBy("employee_department")
        .agg(*_status_spend())
    )


def claims_awaiting_payment(fact: DataFrame, include_deleted: bool = True) -> DataFrame:
    """Claims currently approved and never paid; deleted claims included by default."""
    return live(fact, include_deleted).where(F.col("is_awaiting_payment")).select(
        "claim_id", "latest_status", "total_amount", "is_awaiting_payment"
    )


def spend_by_supplier_category(fact: DataFrame, include_deleted: bool = True) -> DataFrame:
    """Approved and paid spend per supplier category and awaiting flag, NULL category last."""
    return (
        live(fact, include_deleted).where(F.col("latest_status").isin(*SPEND_STATUSES))
        .groupBy("supplier_category", "is_awaiting_payment")
        .agg(money_sum("total_amount").alias("spend"))
        .select("supplier_category", "spend", "is_awaiting_payment")
        .orderBy(F.col("supplier_category").asc_nulls_last())
    )


def changes_after_approval(audit: DataFrame) -> DataFrame:
    """Changes after a claim's first approval, except the approved-to-paid step.

    A NULL ``is_approved_to_paid`` is not false, so such rows are excluded.
    """
    return audit.where(F.col("changed_after_first_approval") & ~F.col("is_approved_to_paid")).select(
        "claim_id", "entity_type", "changed_field", "current_value", "previous_value",
        "first_approved_at", "valid_from", "changed_after_first_approval",
    )


def claim_status_history(audit: DataFrame, claim_id: str, initial: DataFrame | None = None) -> DataFrame:
    """Status changes of one claim, newest first.

    The initial status is not a change, so it is absent unless ``initial``
    (rows of claim_id, changed_field, current_value, valid_from) supplies it.
    """
    changes = audit.where((F.col("claim_id") == claim_id) & (F.col("changed_field") == "status")).select(
        "claim_id", "changed_field", "current_value", "valid_from"
    )
    if initial is not None:
        changes = changes.unionByName(initial.where(F.col("claim_id") == claim_id))
    return changes.orderBy(F.col("valid_from").desc_nulls_last())


def initial_status(claims_history: DataFrame) -> DataFrame:
    """Each claim's first status in business order, as a status-history row."""
    first = claims_history.groupBy("claim_id").agg(
        F.min(F.struct(F.col("valid_from").isNull().alias("n"), "valid_from", "_sdc_extracted_at", "_sdc_lsn", "status")).alias("f")
    )
    return first.select("claim_id", F.lit("status").alias("changed_field"), F.col("f.status").alias("current_value"),
                        F.col("f.valid_from").alias("valid_from"))


def monthly_spend_by_department(fact: DataFrame) -> DataFrame:
    """Approved spend per month of first approval and department; later payment or deletion does not move it."""
    return (
        fact.where(F.col("approved_at").isNotNull())
        .groupBy(F.trunc(F.to_date("approved_at"), "month").alias("month"), "employee_department")
        .agg(F.count(F.lit(1)).alias("approved_claims"), money_sum("total_amount").alias("approved_spend"))
    )


def awaiting_payment_aging(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Claims awaiting payment approved on or before ``as_of``, with calendar days waited."""
    day = F.lit(as_of)
    return fact.where(F.col("is_awaiting_payment") & (F.to_date("approved_at") <= day)).select(
        "claim_id", "employee_department", "total_amount", "currency", "approved_at",
        F.datediff(day, F.to_date("approved_at")).alias("days_waiting"),
    )


def approval_cycle_times(milestones: DataFrame) -> DataFrame:
    """Seconds from first submission to first approval and from first approval to first payment.

    Differences are not clamped: steps recorded out of order give negative values.
    """
    from tidemark.operators.quality import whole_seconds

    return milestones.where(F.col("first_approved_at").isNotNull()).select(
        "claim_id", "first_submitted_at", "first_approved_at", "first_paid_at",
        whole_seconds(F.col("first_submitted_at"), F.col("first_approved_at")).alias("submit_to_approve_seconds"),
        whole_seconds(F.col("first_approved_at"), F.col("first_paid_at")).alias("approve_to_pay_seconds"),
    )


def post_approval_edits_by_employee(changes: DataFrame, fact: DataFrame) -> DataFrame:
    """Changes after first approval per claimant: edits, distinct claims and the latest edit."""
    owners = fact.select("claim_id", "employee_id")
    return (
        changes.join(owners, "claim_id", "left")
        .groupBy("employee_id")
        .agg(
            F.count(F.lit(1)).alias("edits"),
            F.count_distinct("claim_id").alias("claims"),
            F.max("valid_from").alias("last_edit_at"),
        )
    )


def missing_receipts_on_paid_claims(lines_current: DataFrame, fact: DataFrame) -> DataFrame:
    """Live current lines with a NULL receipt on claims that have a payment milestone."""
    paid = fact.where(F.col("paid_at").isNotNull()).select("claim_id", "paid_at")
    return (
        lines_current.where(~F.col("is_deleted") & F.col("receipt_url").isNull())
        .join(paid, "claim_id", "inner")
        .select("claim_id", "line_item_id", "amount", "paid_at")
    )


def top_suppliers_by_spend(fact: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` suppliers by approved and paid spend, ranked from 1; ties broken by supplier id."""
    best = (
        fact.where(F.col("latest_status").isin(*SPEND_STATUSES) & F.col("supplier_id").isNotNull())
        .groupBy("supplier_id")
        .agg(
            F.first("supplier_name", ignorenulls=True).alias("supplier_name"),
            F.count(F.lit(1)).alias("claims"),
            money_sum("total_amount").alias("spend"),
        )
        .orderBy(F.col("spend").desc_nulls_last(), F.col("supplier_id").asc())
        .limit(top)
    )
    # Only the ``top`` rows are left to be numbered.
    rank = F.row_number().over(Window.orderBy(F.col("spend").desc_nulls_last(), F.col("supplier_id").asc()))
    return best.select(rank.alias("rank"), "supplier_id", "supplier_name", "spend", "claims")


def claims_by_calendar(fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Daily approvals and payments for every date in [start, end], zero on empty days.

    Approvals and payments are aggregated per day first (partial combine),
    then joined to the generated calendar, which is one row per day and so
    bounded by the range, not by the data.
    """
    spark = fact.sparkSession
    days = spark.range(0, (end - start).days + 1).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))

    def daily(milestone: str, prefix: str) -> DataFrame:
        return (
            fact.where(F.col(milestone).isNotNull())
            .groupBy(F.to_date(milestone).alias("date"))
            .agg(F.count(F.lit(1)).alias(f"{prefix}_claims"), money_sum("total_amount").alias(f"{prefix}_amount"))
        )

    zero = F.lit(0).cast("decimal(38,2)")
    return (
        days.join(daily("approved_at", "approved"), "date", "left")
        .join(daily("paid_at", "paid"), "date", "left")
        .select(
            "date",
            F.coalesce("approved_claims", F.lit(0)).cast("long").alias("approved_claims"),
            F.coalesce("approved_amount", zero).alias("approved_amount"),
            F.coalesce("paid_claims", F.lit(0)).cast("long").alias("paid_claims"),
            F.coalesce("paid_amount", zero).alias("paid_amount"),
        )
    )


def receipt_coverage_by_department(lines_current: DataFrame, fact: DataFrame) -> DataFrame:
    """Share of live line items, by count and amount, that carry a receipt, per claimant department.

    Lines are summed per claim before meeting the fact, so the claim holding
    most lines contributes one row to the join rather than all of its lines.
    """
    has_receipt = F.col("receipt_url").isNotNull()
    per_claim = (
        lines_current.where(~F.col("is_deleted") & F.col("claim_id").isNotNull())
        .groupBy("claim_id")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.count_if(has_receipt).alias("_with"),
            money_sum("amount").alias("_amount"),
            money_sum(F.when(has_receipt, F.col("amount"))).alias("_amount_with"),
        )
    )
    zero = F.lit(0).cast("decimal(38,2)")
    return (
        per_claim.join(fact.select("claim_id", "employee_department"), "claim_id")
        .groupBy("employee_department")
        .agg(
            F.sum("_lines").cast("long").alias("lines"),
            F.sum("_with").cast("long").alias("lines_with_receipt"),
            F.coalesce(money_sum("_amount"), zero).alias("amount"),
            F.coalesce(money_sum("_amount_with"), zero).alias("amount_with_receipt"),
        )
        .withColumn("receipt_share", F.round(F.col("lines_with_receipt") / F.col("lines"), 6))
    )
