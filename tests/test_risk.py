"""The rejection model learns a signal planted in made-up claims, measured on held-out claims."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tidemark.plans import risk


def test_learns_planted_signal(spark):
    rng = random.Random(3)
    t = dt.datetime(2024, 1, 1)
    fact, milestones, lines = [], [], []
    for i in range(3000):
        cid = f"C{i}"
        missing = rng.randint(0, 3)
        rejected = missing >= 2 if rng.random() > 0.1 else missing < 2
        status = "submitted" if i % 10 == 0 else ("rejected" if rejected else "approved")
        fact.append((cid, f"E{i % 40}", 100.0 + i % 50, "GBP", status, "S1", "travel", "Ops"))
        if status != "submitted" or i % 20 == 0:  # half of the pending claims were decided before and submitted again
            milestones.append((cid, t if rejected else None, None if rejected else t))
        for j in range(3):
            lines.append((cid, False, None if j < missing else "https://r.example.test", "travel"))
    fact_df = spark.createDataFrame(
        fact, "claim_id string, employee_id string, total_amount double, currency string, latest_status string, "
        "supplier_id string, supplier_category string, employee_department string",
    ).withColumn("total_amount", F.col("total_amount").cast("decimal(20,2)"))
    ms = spark.createDataFrame(milestones, "claim_id string, first_rejected_at timestamp, first_approved_at timestamp")
    ln = spark.createDataFrame(lines, "claim_id string, is_deleted boolean, receipt_url string, category string")
    features = risk.claim_features(fact_df, ms, ln).cache()
    assert risk.held_out_auc(features) > 0.8
    model = risk.fit(features)
    assert model.stages[-1].summary.predictions.where("latest_status = 'submitted'").isEmpty()
    scored = risk.score(model, features)
    assert scored.count() == 300
    assert scored.where("rejection_risk < 0 or rejection_risk > 1").count() == 0
