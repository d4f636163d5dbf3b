"""Stored generations against plain lists of rows, on small made-up tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.fixture import feed_rows, write_feeds
from tidemark.sources.generations import Change, Generations
from tidemark.plans import expenses, jobs, maintenance
from tidemark.plans.expenses import Feeds

SCHEMA = "k string, v int"


def bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture()
def store(spark, scratch_dir):
    return Generations(spark, scratch_dir, {"t": "k"})


def put(spark, store, keys, rows):
    """Replaces the rows of ``keys``, or the whole table."""
    made = spark.createDataFrame(rows, SCHEMA)
    return store.commit({"t": Change(lambda *_: made, None if keys is None else spark.createDataFrame([(k,) for k in keys], "k string"))})


def test_a_key_shows_the_rows_of_its_latest_generation(spark, store):
    first = put(spark, store, None, [("a", 1), ("a", 1), ("b", 2), (None, 3)])
    second = put(spark, store, ["b", None, "c"], [("c", 4), (None, 5)])
    assert bag(store.read("t")) == Counter([("a", 1), ("a", 1), ("c", 4), (None, 5)])
    third = put(spark, store, ["a"], [("a", 1), ("a", None)])
    assert bag(store.read("t", second)) == Counter([("a", 1), ("a", 1), ("c", 4), (None, 5)])
    assert tuple(store.compare("t", first, second).first()) == (4, 4, 2, 2)
    assert tuple(store.compare("t", second, third).first()) == (4, 4, 1, 1)
    assert tuple(store.compare("t", first, third).first()) == (4, 4, 3, 3)
    assert tuple(store.compare("t", third, third).first()) == (4, 4, 0, 0)
    last = put(spark, store, None, [("z", 9)])
    assert bag(store.read("t")) == Counter([("z", 9)]) and tuple(store.compare("t", third, last).first()) == (4, 1, 4, 1)


def test_an_empty_table_and_a_stopped_write_do_no_harm(spark, store):
    @F.udf("int")
    def broken(_):
        raise RuntimeError("stopped")

    def stop(keys):
        with pytest.raises(Exception, match="stopped"):
            rows = spark.createDataFrame([("a", 1)], SCHEMA)
            store.commit({"t": Change(lambda *_: rows.select("k", broken("v").alias("v")), keys)})

    stop(None)
    assert not store.exists("t")
    put(spark, store, None, [])
    assert store.read("t").count() == 0 and store.read("t").columns == ["k", "v"]
    put(spark, store, ["a"], [("a", 2)])
    stop(spark.createDataFrame([("a",)], "k string"))
    assert bag(store.read("t")) == Counter([("a", 2)])


def test_a_moved_line_leaves_no_row_under_its_former_claim(spark, scratch_dir):
    """A first version captured late moves a line from claim A to B, and A has no other change."""
    at = lambda day: dt.datetime(2024, 1, day)
    line = lambda claim, updated, captured, lsn: ("L", claim, "taxi", None, "GBP", "travel", None, at(1), at(updated), at(captured), None, lsn)
    feeds = Feeds.read(spark, write_feeds(spark, feed_rows()))
    lines = spark.createDataFrame([line("A", 5, 6, 2), line("B", 2, 9, 1)], feeds.line_items.schema)
    feeds = Feeds(feeds.employees, feeds.suppliers, feeds.claims.limit(0), lines)
    stores = maintenance.AuditStores(spark, f"{scratch_dir}/stream")
    for n, day in enumerate((6, 9)):
        maintenance.refresh_audit_log(stores, feeds.claims, lines.where(F.dayofmonth("_sdc_extracted_at") == day), f"batch-{n}")
    store = maintenance.mart_store(spark, f"{scratch_dir}/daily")
    maintenance.refresh_daily(store, feeds, "fct_expense_claim_audit_log")
    full = bag(expenses.Model(feeds).audit_log())
    assert bag(stores.audit.read()) == bag(store.read("fct_expense_claim_audit_log")) == full
    assert {row[0] for row in full} == {"B"}


def test_nightly_refresh_reports_what_changed(spark, scratch_dir, monkeypatch):
    folder = write_feeds(spark, feed_rows())
    monkeypatch.setattr(jobs, "store_root", lambda _: scratch_dir)
    feeds = Feeds.read(spark, folder)
    times = sorted(r[0] for r in feeds.claims.select("_sdc_extracted_at").collect())
    cutoff = times[len(times) // 2].replace(microsecond=0)
    known = Feeds(*[f.where(F.col("_sdc_extracted_at") < F.lit(str(cutoff)).cast("timestamp_ntz")) for f in (feeds.employees, feeds.suppliers, feeds.claims, feeds.line_items)])
    expected = []
    for mart in maintenance.MARTS:
        before, after = bag(maintenance.whole(mart, known).rows()), bag(maintenance.whole(mart, feeds).rows())
        expected.append((mart, before.total(), after.total(), (before - after).total(), (after - before).total()))
    assert sum(row[4] for row in expected) > 0
    for _ in range(2):  # the second call finds nothing new
        assert sorted(map(tuple, jobs.nightly_marts_refresh(spark, folder, cutoff).collect())) == sorted(expected)


def test_refreshes_of_empty_feeds(spark, scratch_dir):
    feeds = Feeds.read(spark, write_feeds(spark, feed_rows()))
    none = Feeds(*[f.limit(0) for f in (feeds.employees, feeds.suppliers, feeds.claims, feeds.line_items)])
    for mart in ("fct_expense_claims", "fct_expense_claim_audit_log"):
        assert maintenance.refresh_daily(maintenance.mart_store(spark, f"{scratch_dir}/{mart}"), none, mart).count() == 0
