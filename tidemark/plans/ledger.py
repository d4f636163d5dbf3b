"""Claims as the books see them: exports to an accounting package, monthly balances, and what changed since approval."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import changed
from tidemark.operators import cdc, sequence
from tidemark.plans.timelines import in_force
from tidemark.spec import CLAIMS, LINE_ITEMS

#: What the accounting package holds of a claim.
BOOKED = ("employee_id", "supplier_id", "total_amount", "currency", "status")
#: What makes a line another one than was approved.
LINE_DETAILS = ("amount", "currency", "category", "description", "receipt_url")


def accounting_export(claims: DataFrame) -> DataFrame:
    """Daily instructions to create, update or void claims in an accounting package.

    A claim is booked while its latest captured version is live and approved or paid.  Only the state at the end of each
    day counts, so changes undone within a day give no row, and a claim has at most one row a day
    before its days are compared.  A void carries the values that were booked.
    """
    booked = F.col(CLAIMS.deleted_at).isNull() & F.coalesce(F.col("status").isin("approved", "paid"), F.lit(False))
    order = F.struct(CLAIMS.capture_time, CLAIMS.business_time, CLAIMS.sequence)
    days = claims.groupBy("claim_id", F.to_date(CLAIMS.capture_time).alias("export_date")).agg(
        F.max_by(F.when(booked, F.struct(*BOOKED)), order).alias("_now")
    )
    pairs = days.withColumn("_before", F.lag("_now").over(Window.partitionBy("claim_id").orderBy("export_date")))
    now, before = F.col("_now"), F.col("_before")
    action = (
        F.when(before.isNull(), "create").when(now.isNull(), "void").otherwise("update")
    )
    return pairs.where(changed(now, before)).select(
        "export_date", "claim_id", action.alias("action"), F.inline(F.array(F.coalesce(now, before)))
    )


def payables_roll_forward(claims: DataFrame, milestones: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """How the balance of approved but unpaid claims moved each month, per currency.

    ``claims`` are captured versions; ``first`` and ``last`` name the first and last month.  Each change of a claim's owed
    amount is one or two entries (a changed currency leaves one and enters another), and months are sums of
    entries, so only one row per currency and month is ordered to carry balances forward.
    """
    paid_at = milestones.select("claim_id", "first_paid_at")
    versions = in_force(claims, CLAIMS, ["status", "total_amount", "currency", "is_deleted"]).join(paid_at, "claim_id", "left")
    # The first payment is itself a version, so no version in force begins before it and ends after it.
    owed = (F.col("status") == "approved") & ~F.col("is_deleted") & (F.col("first_paid_at").isNull() | (F.col("valid_from") < F.col("first_paid_at")))
    state = F.when(owed, F.struct(F.coalesce("total_amount", F.lit(0)).cast("decimal(38,2)").alias("amount"), "currency"))
    moves = sequence.ordered(
        versions.select("claim_id", "valid_from", "first_paid_at", state.alias("_now")), "claim_id", [("valid_from", False)],
        sequence.day_bucket(F.col("valid_from")), lags={"_before": "_now"}, heavy=sequence.heavy_keys(claims, "claim_id"),
    ).where(changed(F.col("_now"), F.col("_before")))

    now, before = F.col("_now"), F.col("_before")
    entering = F.when(now.isNotNull(), F.struct(now["currency"].alias("currency"), F.when(before.isNull(), "approved").otherwise("edited").alias("kind"), now["amount"].alias("amount"), F.lit(1).alias("claims")))
    ceased = F.when(F.col("valid_from") == F.col("first_paid_at"), "paid").otherwise("withdrawn")
    leaving = F.when(before.isNotNull(), F.struct(before["currency"].alias("currency"), F.when(now.isNull(), ceased).otherwise("edited").alias("kind"), (-before["amount"]).cast("decimal(38,2)").alias("amount"), F.lit(-1).alias("claims")))
    earlier = F.add_months(F.lit(first), -1)  # stands for all time before the first month
    month = F.greatest(F.trunc("valid_from", "month"), earlier).alias("month")
    entries = moves.select(month, F.inline(F.filter(F.array(entering, leaving), lambda e: e.isNotNull()))).where(F.col("month") <= F.lit(last))

    kinds = ("approved", "edited", "paid", "withdrawn")
    total = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("amount"))), F.lit(0)).cast("decimal(38,2)").alias(kind)
    sums = entries.groupBy("currency", "month").agg(*map(total, kinds), F.sum("claims").alias("_net"), F.count_if(F.col("claims") > 0).alias("_entered"))
    months = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("month")
    grid = sums.unionByName(sums.select("currency").distinct().select("currency", months), allowMissingColumns=True)
    monthly = grid.groupBy("currency", "month").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (*kinds, "_net", "_entered")])
    upto = Window.partitionBy("currency").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = F.col("approved") + F.col("edited") + F.col("paid") + F.col("withdrawn")
    carried = monthly.withColumns({"_change": change, "closing": F.sum(change).over(upto), "open_claims": F.sum("_net").over(upto)})
    money = lambda value, name: value.cast("decimal(38,2)").alias(name)
    return carried.where((F.col("month") >= F.lit(first)) & ((F.col("open_claims") - F.col("_net") > 0) | (F.col("_entered") > 0))).select(
        "month", "currency", money(F.col("closing") - F.col("_change"), "opening"), money(F.col("approved"), "approved"), money(F.col("edited"), "edited"),
        money(-F.col("paid"), "paid"), money(-F.col("withdrawn"), "withdrawn"), money(F.col("closing"), "closing"), "open_claims",
    )


def approved_versus_now(milestones: DataFrame, claims: DataFrame, claims_current: DataFrame, lines: DataFrame, lines_current: DataFrame) -> DataFrame:
    """What stood on each claim at its first approval, and what stands there now.

    ``claims`` and ``lines`` are captured versions.  A line that has moved to another claim since is removed
    here and, if that claim was approved too, added there.
    """
    approved = milestones.where("first_approved_at is not null").select("claim_id", "first_approved_at")
    then = "valid_from <= first_approved_at and (valid_to is null or first_approved_at < valid_to)"
    details = F.struct(*LINE_DETAILS)
    totals = cdc.with_end(claims.select("claim_id", "total_amount", "valid_from", CLAIMS.capture_time, CLAIMS.sequence), CLAIMS)
    totals = approved.join(totals, "claim_id").where(then).select("claim_id", "first_approved_at", F.col("total_amount").alias("approved_total"))
    before = cdc.with_end(lines, LINE_ITEMS).join(approved, "claim_id").where(then).where("not is_deleted").select("claim_id", "line_item_id", details.alias("_then"))
    after = lines_current.where("not is_deleted").join(approved, "claim_id", "left_semi").select("claim_id", "line_item_id", details.alias("_now"))
    was, now = F.col("_then"), F.col("_now")
    amount = lambda side: F.coalesce(F.sum(side["amount"]), F.lit(0)).cast("decimal(38,2)")
    compared = before.join(after, ["claim_id", "line_item_id"], "full").groupBy("claim_id").agg(
        amount(was).alias("approved_lines_amount"), amount(now).alias("current_lines_amount"),
        F.count_if(was.isNull()).alias("lines_added"), F.count_if(now.isNull()).alias("lines_removed"),
        F.count_if(was.isNotNull() & now.isNotNull() & changed(was, now)).alias("lines_changed"),
    )
    current = claims_current.select("claim_id", F.col("total_amount").alias("current_total"))
    none = {"approved_lines_amount": 0, "current_lines_amount": 0, "lines_added": 0, "lines_removed": 0, "lines_changed": 0}
    return totals.join(current, "claim_id", "left").join(compared, "claim_id", "left").select(
        "claim_id", "first_approved_at", "approved_total", "current_total",
        *[F.coalesce(c, F.lit(n)).cast("decimal(38,2)" if c.endswith("amount") else "long").alias(c) for c, n in none.items()],
    )
