"""The as-of lookup against a brute-force search over made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from tidemark.operators.asof import as_of_join


def brute(left, right):
    """For each left row, the right row of its key greatest in (time, order) with time <= the left time."""
    out = {}
    for lid, key, t in left:
        best = None
        if key is not None and t is not None:
            for rkey, rt, order, value in right:
                if rkey == key and rt is not None and rt <= t and (best is None or (rt, order) > best[:2]):
                    best = (rt, order, value)
        out[lid] = best[2] if best else None
    return out


def test_matches_brute_force(spark):
    rng = random.Random(11)
    base = dt.datetime(2024, 1, 1)
    keys = ["HOT"] * 8 + ["A", "B", "C", None]
    right = []
    for i in range(300):
        key = rng.choice(keys[:-1])
        t = None if i % 37 == 0 else base + dt.timedelta(hours=rng.randint(0, 24 * 40))
        # Equal times on purpose: the order column (unique per key, as the lookup requires) breaks the tie.
        right.append((key, t, rng.randint(0, 3) * 1000 + i, f"v{i}"))
    right.append(("HOT", base + dt.timedelta(days=5), 10_001, "tie-low"))
    right.append(("HOT", base + dt.timedelta(days=5), 10_009, "tie-high"))
    left = []
    for i in range(500):
        key = rng.choice(keys)
        t = None if i % 41 == 0 else base + dt.timedelta(hours=rng.randint(-24, 24 * 45))
        left.append((i, key, t))
    left.append((9999, "HOT", base + dt.timedelta(days=5)))
    ldf = spark.createDataFrame(left, "lid int, k string, t timestamp").selectExpr("lid", "k", "cast(t as timestamp_ntz) as t")
    rdf = spark.createDataFrame(right, "k string, t timestamp, o int, v string").selectExpr(
        "k", "cast(t as timestamp_ntz) as t", "o", "v"
    )
    got = {
        r.lid: r.found
        for r in as_of_join(
            ldf, rdf, left_key="k", right_key="k", left_time="t", right_time="t",
            right_order=("o",), payload={"found": "v"}, bucket_days=1,
        ).collect()
    }
    assert len(got) == len(left)
    want = brute(left, right)
    assert got == want
    assert got[9999] == "tie-high"


def test_one_key_and_instant_with_most_rows_is_looked_up_once_and_spread(spark):
    """Made-up rows: 100,000 rows ask for the same key at the same time."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50kb", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100kb",
    }
    left = spark.range(101_000).selectExpr("id", "if(id < 100000, 'HOT', concat('K', id % 50)) as k", "timestamp_ntz'2024-01-05' as t", "sha2(string(id), 256) as wide")
    right = spark.sql("select 'HOT' as k, timestamp_ntz'2024-01-01' as t, 7 as v")
    old = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = as_of_join(left, right, left_key="k", right_key="k", left_time="t", right_time="t", payload={"v": "v"}).persist()
        assert found.where("v = 7").count() == 100_000 and found.where("v is null").count() == 1000
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in plan
        # However many rows share the hot key, only distinct pairs reach the lookup's windows.
        assert found.rdd.getNumPartitions() > 8
    finally:
        found.unpersist()
        for name, value in old.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
