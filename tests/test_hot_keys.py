"""Windows split by day give exactly the plain window's result."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators import sequence


def test_matches_plain_window_on_a_hot_key(spark):
    # One key holds most rows, spread over many days, with ties and NULL times; made up for the test.
    rows = [("HOT", None if i % 97 == 0 else f"2024-01-{1 + i // 16:02d} {i % 24:02d}:{i * 7 % 60:02d}:00", i % 5) for i in range(400)]
    rows += [("COLD", "2024-01-01 00:00:00", 1), ("COLD", "2024-01-01 00:00:00", 2)]
    df = spark.createDataFrame(rows, "k string, t string, s int").selectExpr("k", "cast(t as timestamp_ntz) as t", "s")
    split = sequence.ordered(df, "k", [("t", True), ("s", False)], sequence.day_bucket(df["t"]), lags={"prev_t": "t", "prev_s": "s"}, leads={"next_t": "t"}, number="n")
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_last(), "s")
    plain = df.select("*", F.lag("t").over(w).alias("prev_t"), F.lag("s").over(w).alias("prev_s"), F.lead("t").over(w).alias("next_t"), F.row_number().over(w).cast("long").alias("n"))
    assert [tuple(r) for r in split.orderBy("k", "n").collect()] == [tuple(r) for r in plain.orderBy("k", "n").collect()]


def test_only_heavy_keys_are_treated_apart(spark, monkeypatch):
    # Made-up rows: one key holds a third, two thousand keys hold one row each.
    df = spark.range(3000).selectExpr("if(id < 1000, 'HOT', concat('K', id)) as k", "timestamp_ntz'2024-01-01' + make_dt_interval(0, cast(id % 90 as int), cast(id as int)) as t").unionByName(
        spark.sql("select cast(null as string) as k, timestamp_ntz'2024-01-01' as t")
    )
    monkeypatch.setattr(sequence, "HEAVY_SHARE", 100)
    assert sequence.heavy_keys(df, "k") == ["HOT"]
    buckets = F.when(F.col("k") == "HOT", sequence.day_bucket(F.col("t"))).otherwise(F.raise_error(F.lit("only heavy keys have buckets")).cast("long"))
    out = sequence.by_weight(df, "k", lambda rows, order: order(rows, "k", [("t", True)], buckets, lags={"before": "t"}, leads={"after": "t"}, number="n"))
    w = Window.partitionBy("k").orderBy("t")
    plain = df.where("k is not null").select("*", F.lag("t").over(w).alias("before"), F.lead("t").over(w).alias("after"), F.row_number().over(w).cast("long").alias("n"))
    assert out.exceptAll(plain).count() == 0 and out.count() == 3000
