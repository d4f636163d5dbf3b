"""Laws the operators must keep: order and repeats do not matter, batches equal a rebuild, replays change nothing."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tests.conftest import data_dir
from tests.fixture import feed_rows, write_feeds, write_one
from tidemark.operators import cdc
from tidemark.plans import expenses, histories, maintenance
from tidemark.plans.expenses import Feeds, Model
from tidemark.spec import CLAIMS, EMPLOYEES, LINE_ITEMS, SUPPLIERS


def _bag(df):
    return Counter(rows_of_spark(df))


def test_current_state_ignores_order_and_repeats(spark):
    feed = Feeds.read(spark, data_dir("sf0.001")).claims
    shuffled = feed.unionByName(feed.limit(200)).repartition(7, "updated_at")
    base = expenses.current(feed, CLAIMS)
    assert _bag(expenses.current(shuffled, CLAIMS)) == _bag(base)
    assert base.count() == feed.select("claim_id").distinct().count()


def test_history_intervals_tile_by_brute_force(spark):
    feed = Feeds.read(spark, data_dir("odd")).claims
    hist = expenses.versions(feed, CLAIMS, keep_sequence=True).toPandas()
    assert len(hist) == feed.count()
    for _, g in hist.groupby("claim_id"):
        g = g.assign(_null=g.valid_from.isna()).sort_values(
            ["_null", "valid_from", "_sdc_extracted_at", "_sdc_lsn", "version_number"]
        )
        expected_to = list(g.valid_from.iloc[1:]) + [pd.NaT]
        for got, want in zip(g.valid_to, expected_to):
            assert (pd.isna(got) and pd.isna(want)) or got == want
        by_capture = g.assign(_unull=g.valid_from.isna()).sort_values(
            ["_sdc_extracted_at", "_unull", "valid_from", "_sdc_lsn", "version_number"]
        )
        assert list(by_capture.version_number) == list(range(1, len(g) + 1))


def day(spec):
    return F.to_date(spec.capture_time)


def _split_by_day(df, spec):
    days = sorted(r[0] for r in df.select(F.to_date(spec.capture_time)).distinct().collect())
    return days


def test_incremental_audit_log_equals_rebuild_for_any_split(spark, scratch_dir):
    feeds = Feeds.read(spark, write_feeds(spark, feed_rows()))
    full = _bag(Model(feeds).audit_log())
    days = sorted(set(_split_by_day(feeds.claims, CLAIMS)) | set(_split_by_day(feeds.line_items, LINE_ITEMS)))
    for n, groups in enumerate([[days], [days[:3], days[3:6], days[6:]], [[d] for d in days]]):
        stores = maintenance.AuditStores(spark, os.path.join(scratch_dir, f"split{n}"))
        for number, group in enumerate(groups):
            picked = F.lit(False)
            for d in group:
                picked = picked | (F.col("_d") == F.lit(d))
            claims = feeds.claims.withColumn("_d", day(CLAIMS)).where(picked).drop("_d")
            lines = feeds.line_items.withColumn("_d", day(LINE_ITEMS)).where(picked).drop("_d")
            maintenance.refresh_audit_log(stores, claims, lines, f"batch-{number}")
        assert _bag(stores.audit.read().select(*expenses.AUDIT_COLUMNS)) == full
    # Replaying the last batch changes nothing.
    maintenance.refresh_audit_log(stores, claims, lines, f"batch-{number}")
    assert _bag(stores.audit.read().select(*expenses.AUDIT_COLUMNS)) == full


def test_one_day_in_two_batches_and_a_replayed_backfill_day_equal_a_rebuild(spark, scratch_dir):
    feeds = Feeds.read(spark, write_feeds(spark, feed_rows()))
    first, *_, last = _split_by_day(feeds.claims, CLAIMS)
    on = lambda spec, d: feeds.of(spec).where(day(spec) == F.lit(d))
    stores = maintenance.AuditStores(spark, scratch_dir)
    for spec in (CLAIMS, LINE_ITEMS):
        stores.feeds[spec.name].backfill(feeds.of(spec).where(day(spec) != F.lit(last)), day(spec).cast("string"))
    nothing = feeds.claims.limit(0), feeds.line_items.limit(0)
    # The last day comes as claims first and lines later; then a day of the backfill is delivered again.
    maintenance.refresh_audit_log(stores, on(CLAIMS, last), nothing[1], f"{last}-a")
    maintenance.refresh_audit_log(stores, nothing[0], on(LINE_ITEMS, last), f"{last}-b")
    maintenance.refresh_audit_log(stores, on(CLAIMS, first), on(LINE_ITEMS, first), str(first))
    assert stores.feed(CLAIMS).count() == feeds.claims.count()
    assert _bag(stores.audit.read().select(*expenses.AUDIT_COLUMNS)) == _bag(Model(feeds).audit_log())


@pytest.mark.parametrize("mart", list(maintenance.MARTS))
def test_marts_kept_by_daily_runs_equal_a_rebuild(spark, scratch_dir, mart):
    feeds = Feeds.read(spark, write_feeds(spark, feed_rows()))
    store = maintenance.mart_store(spark, scratch_dir)
    days = sorted({d for s in maintenance.SOURCES[mart] for d in _split_by_day(feeds.of(s), s)})
    assert len(days) > 1
    for d in days[len(days) // 2 :]:
        maintenance.refresh_marts(maintenance.mart_store(spark, scratch_dir), feeds, dt.datetime.combine(d, dt.time()), [mart])
    assert maintenance.refresh_marts(store, feeds, marts=[mart])
    full = maintenance.whole(mart, feeds).rows()
    assert store.read(mart).columns == full.columns and _bag(store.read(mart)) == _bag(full)
    # Nothing is new, so nothing changes.
    assert not maintenance.refresh_marts(maintenance.mart_store(spark, scratch_dir), feeds, marts=[mart])


def test_history_stream_survives_splits_replays_and_restarts(spark, scratch_dir):
    rows = feed_rows()[CLAIMS.name]
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    store, checkpoint = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "ck")
    write_one(spark, CLAIMS, rows[:7], os.path.join(landing, "raw_expense_claims-1.parquet"))
    write_one(spark, CLAIMS, rows[7:], os.path.join(landing, "raw_expense_claims-2.parquet"))
    maintenance.append_claim_history(spark, landing, "raw_expense_claims*.parquet", store, checkpoint)
    # A redelivered file and a late version arrive; the stream restarts from its checkpoint.
    write_one(spark, CLAIMS, rows[3:9], os.path.join(landing, "raw_expense_claims-3.parquet"))
    stored = maintenance.append_claim_history(spark, landing, "raw_expense_claims*.parquet", store, checkpoint)
    assert stored.count() == len({(r[0], r[9], r[11]) for r in rows})
    assert stored.select("claim_id", "valid_from", "_sdc_lsn").distinct().count() == stored.count()
    closed = maintenance.closed_claim_history(stored)
    assert closed.where(F.col("valid_to").isNull()).count() == len({r[0] for r in rows})


def _employee_log(feed):
    hist = cdc.history(cdc.stage(feed, EMPLOYEES, True), EMPLOYEES, True)
    return cdc.change_log(hist, EMPLOYEES, list(EMPLOYEES.tracked))


def test_change_log_ignores_exact_copies(spark):
    feed = Feeds.read(spark, data_dir("sf0.001")).employees.where(F.col("updated_at").isNotNull())
    assert _bag(_employee_log(feed.unionByName(feed))) == _bag(_employee_log(feed))


def test_histories_do_not_depend_on_how_the_feeds_land(spark, scratch_dir):
    feeds = Feeds.read(spark, write_feeds(spark, feed_rows()))
    part = lambda n: Feeds(*[f.where(F.col("_sdc_lsn") % 3 == n) for f in (feeds.employees, feeds.suppliers, feeds.claims, feeds.line_items)])
    histories.land(spark, f"{scratch_dir}/once", feeds)
    for n in (2, 0, 2, 1, 0):  # later parts first, some delivered again
        histories.land(spark, f"{scratch_dir}/parts", part(n))
    once, parts = (_bag(histories.read(spark, f"{scratch_dir}/{name}")) for name in ("once", "parts"))
    assert once == parts and len(once) == sum(map(len, feed_rows().values()))
