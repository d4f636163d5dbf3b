"""Point-in-time lookups: attributes as they were when something happened.

All of them use the skew-safe ``as_of_join`` instead of an interval join, so a
hot key (one employee filing many claims, one claim holding many lines, one
currency used by most claims) is split across tasks by time bucket.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import money_sum
from tidemark.operators.asof import as_of_join
from tidemark.plans import reports

BUSINESS_TIE_BREAKERS = ("_sdc_extracted_at", "_sdc_lsn")


def department_as_of_approval(fact: DataFrame, employees_history: DataFrame) -> DataFrame:
    """Each approved claim with the department its employee had at first approval.

    ``employees_history`` must carry the log position (the business-order tie-breaker).
    """
    approved = fact.where(F.col("approved_at").isNotNull()).select(
        "claim_id", "employee_id", "approved_at", F.col("employee_department").alias("current_department")
    )
    found = as_of_join(
        approved, employees_history,
        left_key="employee_id", right_key="employee_id", left_time="approved_at", right_time="valid_from",
        right_order=BUSINESS_TIE_BREAKERS, payload={"department_at_approval": "department"},
    )
    return found.select("claim_id", "employee_id", "approved_at", "department_at_approval", "current_department")


def supplier_category_as_of_approval(fact: DataFrame, suppliers_history: DataFrame) -> DataFrame:
    """Each approved claim with its supplier's category at first approval."""
    approved = fact.where(F.col("approved_at").isNotNull()).select(
        "claim_id", "supplier_id", "approved_at", F.col("supplier_category").alias("current_category")
    )
    found = as_of_join(
        approved, suppliers_history,
        left_key="supplier_id", right_key="supplier_id", left_time="approved_at", right_time="valid_from",
        right_order=BUSINESS_TIE_BREAKERS, payload={"category_at_approval": "category"},
    )
    return found.select("claim_id", "supplier_id", "approved_at", "category_at_approval", "current_category")


def spend_by_department_as_of_approval(fact: DataFrame, departments: DataFrame) -> DataFrame:
    """Approved and paid spend per department in force at approval."""
    status = F.col("latest_status")
    return (
        departments.select("claim_id", "department_at_approval")
        .join(fact.select("claim_id", "latest_status", "total_amount"), "claim_id")
        .where(status.isin(*reports.SPEND_STATUSES))
        .groupBy("department_at_approval")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            money_sum(F.when(status == "approved", F.col("total_amount"))).alias("approved_amount"),
            money_sum(F.when(status == "paid", F.col("total_amount"))).alias("paid_amount"),
        )
    )


def line_versions_with_claim_status(lines_history: DataFrame, claims_history: DataFrame) -> DataFrame:
    """Each line version with the status its claim had at the line version's ``valid_from``."""
    lines = lines_history.select("line_item_id", "version_number", "claim_id", "valid_from")
    found = as_of_join(
        lines, claims_history,
        left_key="claim_id", right_key="claim_id", left_time="valid_from", right_time="valid_from",
        right_order=BUSINESS_TIE_BREAKERS, payload={"claim_status": "status"},
    )
    return found.select("line_item_id", "version_number", "claim_id", "valid_from", "claim_status")


def in_pounds(amounts: DataFrame, rates: DataFrame, on: str) -> DataFrame:
    """Adds ``rate_date``, ``gbp_per_unit`` and ``amount_gbp`` to rows with a currency and a total amount.

    The rate is the one for the latest ``rate_date`` on or before the date ``on``,
    its latest publication among non-NULL rates.  GBP converts at exactly 1
    and skips the lookup, so the dominant currency never reaches the join.
    """
    gbp = F.col("currency") == "GBP"
    foreign = as_of_join(
        amounts.where(~gbp | F.col("currency").isNull()), rates.where(F.col("gbp_per_unit").isNotNull()),
        left_key="currency", right_key="currency", left_time=on, right_time="rate_date",
        right_order=("published_at",), payload={"rate_date": "rate_date", "gbp_per_unit": "gbp_per_unit"},
    )
    pounds = amounts.where(gbp).withColumns({
        "rate_date": F.lit(None).cast(T.DateType()), "gbp_per_unit": F.lit(1).cast(T.DecimalType(18, 8)),
    })
    # With 17 digits in the rate, the product keeps all of its 10 decimals and is rounded only once.
    amount = F.round(F.col("total_amount") * F.col("gbp_per_unit").cast(T.DecimalType(17, 8)), 2).cast(T.DecimalType(38, 2))
    return foreign.unionByName(pounds).withColumn("amount_gbp", amount)


def claims_fx_converted(fact: DataFrame, rates: DataFrame) -> DataFrame:
    """Each claim's total in pounds at the rate in force on its approval date (else its update date)."""
    claims = fact.select("claim_id", "currency", "total_amount", F.to_date(F.coalesce("approved_at", "updated_at")).alias("_on"))
    return in_pounds(claims, rates, "_on").drop("_on")


def line_item_fact(lines: DataFrame, fact: DataFrame, rates: DataFrame) -> DataFrame:
    """Each current line item with what the claim fact knows of its claim, and its amount in pounds.

    The rate is that of the claim's first approval, or of the line's last update where there is none.  Lines keep their row
    whatever claim they name.
    """
    claims = fact.select(
        "claim_id", "employee_id", "employee_department", "supplier_id", "supplier_category", "latest_status", "approved_at", "paid_at",
        F.col("is_deleted").alias("claim_is_deleted"),
    )
    placed = lines.join(claims, "claim_id", "left").select(
        "line_item_id", "claim_id", "description", F.col("amount").alias("total_amount"), "currency", "category",
        F.col("receipt_url").isNotNull().alias("has_receipt"), "updated_at", "is_deleted", *claims.columns[1:],
        F.to_date(F.coalesce("approved_at", "updated_at")).alias("_on"),
    )
    return in_pounds(placed, rates, "_on").withColumnRenamed("total_amount", "amount").drop("_on", "rate_date", "gbp_per_unit")


def spend_by_department_in_gbp(fact: DataFrame, converted: DataFrame, as_of: dt.date) -> DataFrame:
    """Month-to-date approved and paid spend per department in pounds, with the count left unconverted."""
    start = dt.datetime(as_of.year, as_of.month, 1)
    end = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())
    updated, status = F.col("updated_at"), F.col("latest_status")
    kept = fact.where(
        status.isin(*reports.SPEND_STATUSES)
        & (updated >= F.lit(str(start)).cast("timestamp_ntz"))
        & (updated < F.lit(str(end)).cast("timestamp_ntz"))
    ).select("claim_id", "employee_department", "latest_status")
    return (
        kept.join(converted.select("claim_id", "amount_gbp"), "claim_id", "left")
        .groupBy("employee_department")
        .agg(
            money_sum(F.when(status == "approved", F.col("amount_gbp"))).alias("approved_gbp"),
            money_sum(F.when(status == "paid", F.col("amount_gbp"))).alias("paid_gbp"),
            F.count_if(F.col("amount_gbp").isNull()).cast("long").alias("unconverted"),
        )
    )
