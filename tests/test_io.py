"""Sources and sinks: typed CSV and Parquet round trips, strict parsing, stored marts."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tests.fixture import feed_rows, write_feeds
from tidemark.plans import jobs
from tidemark.sources.feeds import read_table, write_csv
from tidemark.sources.generations import publish_table
from tidemark.spec import CLAIMS, EMPLOYEES, LINE_ITEMS, SUPPLIERS


@pytest.mark.parametrize("spec", [CLAIMS, LINE_ITEMS, SUPPLIERS], ids=lambda s: s.name)
def test_csv_round_trip_keeps_types_and_nulls(spark, scratch_dir, spec):
    rows = feed_rows()[spec.name]
    df = spark.createDataFrame(rows, spec.schema)
    path = os.path.join(scratch_dir, f"{spec.name}.csv")
    write_csv(df, path)
    back = read_table(spark, path, spec.schema, "csv")
    assert back.schema == spec.schema
    assert Counter(rows_of_spark(back)) == Counter(rows_of_spark(df))


def test_csv_with_a_bad_value_fails_the_load(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad.csv")
    header = ",".join(CLAIMS.schema.names)
    with open(path, "w") as f:
        f.write(header + "\n")
        f.write("C1,E1,S1,not-money,GBP,draft,,2024-01-01 00:00:00,2024-01-01 00:00:00,2024-01-01 00:00:05,,1\n")
    with pytest.raises(Exception):
        read_table(spark, path, CLAIMS.schema, "csv").collect()


def test_a_csv_file_without_line_breaks_in_fields_is_shared_by_many_tasks(spark, scratch_dir):
    # Made-up claims, with quotes, commas and empty text.
    rows = [(f"C{i}", 'a "b", c', "" if i % 2 else None, None, "GBP", "paid", None, *[dt.datetime(2024, 1, 1)] * 3, None, i) for i in range(2000)]
    df, path = spark.createDataFrame(rows, CLAIMS.schema), os.path.join(scratch_dir, "claims.csv")
    write_csv(df.coalesce(1), path)
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20kb")
        shared, whole = (read_table(spark, path, CLAIMS.schema, line_breaks=breaks) for breaks in (False, True))
        assert shared.rdd.getNumPartitions() > 3 and whole.rdd.getNumPartitions() == 1
        assert Counter(rows_of_spark(shared)) == Counter(rows_of_spark(whole)) == Counter(rows_of_spark(df))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_published_table_is_replaced_in_full(spark, scratch_dir):
    df = spark.createDataFrame(feed_rows()[CLAIMS.name], CLAIMS.schema)
    publish_table(df, scratch_dir, "marts", "t")
    stored = publish_table(df.limit(3), scratch_dir, "marts", "t")
    assert stored.count() == 3
    assert spark.table("t").count() == 3


def test_marts_from_csv_equal_those_from_parquet(spark, scratch_dir):
    """Text with blanks, quotes, commas, backslashes and line breaks, made up for the test, comes through unchanged."""
    odd = [" a ", "", None, '"', 'x","y', "\\", "\\N", '\\"', "one\ntwo", "one\r\ntwo", "\r", "Žluťoučký 日本", "#x", "null", "\t"]
    rows = feed_rows()
    start = dt.datetime(2023, 3, 20, 8, 0, 0, 123456)
    rows[LINE_ITEMS.name] += [
        ("L-odd", "C-edited", text, Decimal("1.10"), "GBP", text, text, start, start + dt.timedelta(hours=n), start + dt.timedelta(hours=n), None, 5000 + n)
        for n, text in enumerate(odd)
    ]
    folder = write_feeds(spark, rows)
    for spec in (EMPLOYEES, SUPPLIERS, CLAIMS, LINE_ITEMS):
        feed = spark.read.parquet(f"{folder}/{spec.name}.parquet")
        write_csv(feed.select(F.lit("not needed").alias("extra"), *reversed(feed.columns)), f"{scratch_dir}/{spec.name}.csv")
    found = Counter(map(tuple, jobs.expense_marts_from_csv(spark, scratch_dir).collect()))
    assert found == Counter(map(tuple, jobs.fct_expense_claim_audit_log(spark, folder).collect()))
    assert any(r[4] == "one\r\ntwo" for r in found.elements())
