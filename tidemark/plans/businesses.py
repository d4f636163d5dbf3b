"""Supplier records that stand for one business."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import money_sum
from tidemark.operators.components import connected_components
from tidemark.plans import reports


def _lower(text: Column) -> Column:
    """Lower case for A to Z only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def supplier_links(suppliers: DataFrame) -> DataFrame:
    """Links suppliers of which any versions share a VAT number, or name and country.

    Each supplier is linked to the smallest id with the same mark, so a mark shared by very many suppliers gives
    one link each, not one per pair.  Missing or empty values link nothing.
    """
    vat, name = _lower(F.replace("vat_number", F.lit(" "), F.lit(""))), _lower(F.trim("supplier_name"))
    marks = F.array(
        F.when(vat != "", F.struct(vat.alias("a"), F.lit(None).cast("string").alias("b"))),
        F.when((name != "") & (F.col("country") != ""), F.struct(name.alias("a"), F.col("country").alias("b"))),
    )
    marked = suppliers.select("supplier_id", F.explode(F.filter(marks, lambda m: m.isNotNull())).alias("mark")).distinct()
    first = marked.groupBy("mark").agg(F.min("supplier_id").alias("first"))
    return marked.join(first, "mark").where("supplier_id != first").select(F.col("supplier_id").alias("a"), F.col("first").alias("b"))


def supplier_master(suppliers: DataFrame, claims_current: DataFrame) -> DataFrame:
    """Each supplier with its business, named by the smallest id in it, and the business's approved and paid spend.

    ``suppliers`` are all captured versions.  Claims are summed per supplier before they meet the businesses.
    """
    groups = connected_components(supplier_links(suppliers)).select(F.col("node").alias("supplier_id"), F.col("component").alias("_master"))
    spend = claims_current.where(F.col("status").isin(*reports.SPEND_STATUSES)).groupBy("supplier_id").agg(money_sum("total_amount").alias("_spend"))
    members = suppliers.select("supplier_id").distinct().join(groups, "supplier_id", "left").join(spend, "supplier_id", "left").select(
        "supplier_id", F.coalesce("_master", "supplier_id").alias("master_id"), "_spend"
    )
    totals = members.groupBy("master_id").agg(F.count(F.lit(1)).alias("suppliers"), money_sum("_spend").alias("spend"))
    return members.join(totals, "master_id").select("supplier_id", "master_id", "suppliers", "spend")
