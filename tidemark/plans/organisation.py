"""Reporting lines: management chains, manager cycles and spend per reporting tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import money_sum
from tidemark.operators import hierarchy
from tidemark.plans.reports import SPEND_STATUSES


def manager_walks(employees_current: DataFrame) -> DataFrame:
    """Every current employee's walk up its manager links (deleted employees included)."""
    return hierarchy.walk(employees_current.select("employee_id", "manager_id"), "employee_id", "manager_id")


def management_chain(walks: DataFrame) -> DataFrame:
    return hierarchy.chain_summary(walks).select(
        F.col("node").alias("employee_id"), "depth", F.col("top").alias("top_manager_id"), "in_cycle"
    )


def check_manager_cycles(walks: DataFrame) -> DataFrame:
    return hierarchy.cycles(walks).select(F.col("node").alias("employee_id"), "cycle_id", "cycle_length")


def spend_by_management_subtree(walks: DataFrame, fact: DataFrame) -> DataFrame:
    """Team size and approved-and-paid spend of each employee's whole reporting tree.

    Spend is summed per claimant first, so each tree member contributes one
    row however many claims it filed; the per-tree sum is then a grouped
    aggregation with map-side combine, even for the top of the organisation.
    """
    own = (
        fact.where(F.col("latest_status").isin(*SPEND_STATUSES) & F.col("employee_id").isNotNull())
        .groupBy(F.col("employee_id").alias("member"))
        .agg(money_sum("total_amount").alias("_spend"))
    )
    zero = F.lit(0).cast(T.DecimalType(38, 2))
    return (
        hierarchy.subtree_members(walks)
        .join(own, "member", "left")
        .groupBy(F.col("ancestor").alias("employee_id"))
        .agg(
            F.count(F.lit(1)).alias("team_size"),
            F.coalesce(money_sum("_spend"), zero).alias("spend"),
        )
    )
