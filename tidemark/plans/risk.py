"""Rejection risk: score claims awaiting a decision by their chance of rejection.

A logistic regression is learned from claims whose history already holds a
decision: the label is whether the first decision was a rejection (rejected
before, or without, any approval).  Features are built with joins and
grouped aggregations over the claim fact, the claim milestones and the
current line items: amount, currency, line count and missing receipts,
supplier category, department, and the claimant's share of first-decision
rejections over their other claims.  Training and scoring run on Spark ML,
which fits over the partitioned rows with tree aggregation; nothing is
collected to the driver but the model coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMERIC = [
    "log_amount", "foreign_currency", "lines", "missing_receipts", "line_categories", "no_supplier",
    "claimant_reject_rate", "claimant_claims",
]
CATEGORICAL = ["supplier_category", "employee_department"]


def claim_features(fact: DataFrame, milestones: DataFrame, lines_current: DataFrame) -> DataFrame:
    """One row per claim with model features, the label and whether a first decision exists."""
    live = ~F.col("is_deleted")
    rejected, approved = F.col("first_rejected_at"), F.col("first_approved_at")
    per_claim = milestones.select(
        "claim_id",
        (rejected.isNotNull() & (approved.isNull() | (rejected < approved))).cast("int").alias("_rejected"),
        (rejected.isNotNull() | approved.isNotNull()).cast("int").alias("_decided"),
    )
    lines = (
        lines_current.where(live)
        .groupBy("claim_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("receipt_url").isNull()).alias("missing_receipts"),
            F.count_distinct("category").alias("line_categories"),
        )
    )
    base = (
        fact.select("claim_id", "employee_id", "total_amount", "currency", "latest_status", "supplier_id",
                    "supplier_category", "employee_department")
        .join(per_claim, "claim_id", "left")
        .join(lines, "claim_id", "left")
    )
    label = F.coalesce(F.col("_rejected"), F.lit(0))
    decided = F.coalesce(F.col("_decided"), F.lit(0)) == 1
    base = base.withColumn("label", label.cast("double")).withColumn("decided", decided)
    # Leave-one-out rejection rate of the claimant over decided claims.  Totals per
    # claimant come from a grouped aggregation (combined map-side, so a claimant
    # with many claims is never gathered into one task) joined back by claimant.
    own = F.when(F.col("decided"), F.col("label")).otherwise(F.lit(0.0))
    totals = base.groupBy("employee_id").agg(
        F.sum(F.col("decided").cast("double")).alias("_all_decided"),
        F.sum(own).alias("_all_rejected"),
        F.count(F.lit(1)).alias("_all_claims"),
    )
    base = base.join(totals, base["employee_id"].eqNullSafe(totals["employee_id"]), "left").drop(totals["employee_id"])
    n_decided = F.col("_all_decided") - F.col("decided").cast("double")
    n_rejected = F.col("_all_rejected") - own
    return base.select(
        "claim_id", "employee_id", "supplier_id", "total_amount", "latest_status", "label", "decided",
        F.log1p(F.greatest(F.coalesce(F.col("total_amount").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
        (F.coalesce(F.col("currency"), F.lit("")) != "GBP").cast("double").alias("foreign_currency"),
        F.coalesce("lines", F.lit(0)).cast("double").alias("lines"),
        F.coalesce("missing_receipts", F.lit(0)).cast("double").alias("missing_receipts"),
        F.coalesce("line_categories", F.lit(0)).cast("double").alias("line_categories"),
        F.col("supplier_id").isNull().cast("double").alias("no_supplier"),
        F.when(n_decided > 0, (n_rejected + 1) / (n_decided + 2)).otherwise(F.lit(0.5)).alias("claimant_reject_rate"),
        F.log1p(F.col("_all_claims").cast("double")).alias("claimant_claims"),
        F.coalesce("supplier_category", F.lit("(none)")).alias("supplier_category"),
        F.coalesce("employee_department", F.lit("(none)")).alias("employee_department"),
    )


def pipeline(max_iter: int = 50, reg: float = 0.01) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_oh" for c in CATEGORICAL], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def _pending() -> Column:
    """Claims submitted and awaiting a decision, for the first time or after an earlier one."""
    return F.coalesce(F.col("latest_status") == "submitted", F.lit(False))


def fit(features: DataFrame):
    """Fits the rejection model on claims that hold a decision and await no other."""
    return pipeline().fit(features.where(F.col("decided") & ~_pending()))


def score(model, features: DataFrame) -> DataFrame:
    """Rejection probability for claims currently submitted and awaiting a decision.

    None of them takes part in training, not even a claim submitted again after a decision.
    """
    return model.transform(features.where(_pending())).select(
        "claim_id", "employee_id", "supplier_id", "total_amount",
        vector_to_array("probability")[1].alias("rejection_risk"),
    )


def held_out_auc(features: DataFrame, test_fraction: float = 0.25, seed: int = 7) -> float:
    """Area under the ROC curve on a held-out share of decided claims (split by claim hash)."""
    decided = features.where(F.col("decided") & ~_pending())
    bucket = F.pmod(F.xxhash64("claim_id", F.lit(seed)), F.lit(100))
    train = decided.where(bucket >= int(test_fraction * 100))
    test = decided.where(bucket < int(test_fraction * 100))
    model = pipeline().fit(train)
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(model.transform(test))
