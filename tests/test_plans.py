"""Physical plans: built-in expressions only, no pair explosion, pruned and pushed-down scans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.operators import cdc
from tidemark.plans import jobs, lookups
from tidemark.plans.expenses import Feeds, Model
from tidemark.spec import CLAIMS, EMPLOYEES, LINE_ITEMS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def model(spark) -> Model:
    return Model(Feeds.read(spark, data_dir("sf0.001")))


def test_models_use_no_python_and_no_pair_joins(spark):
    m = model(spark)
    for df in (m.claim_fact(), m.audit_log(), m.current(LINE_ITEMS), m.history(CLAIMS)):
        text = plan(df)
        assert not any(n in text for n in PYTHON_NODES + PAIR_NODES), text


def test_audit_log_scans_each_feed_for_changes_days_and_approvals_only(spark):
    text = plan(model(spark).audit_log())
    assert text.count("raw_expense_line_items.parquet") == 2
    assert text.count("raw_expense_claims.parquet") == 3


def test_reports_without_dimensions_read_claims_only(spark):
    text = plan(jobs.claims_by_calendar(spark, data_dir("sf0.001")))
    assert "raw_employees" not in text and "raw_suppliers" not in text


def test_current_state_limits_before_the_shuffle(spark):
    text = plan(model(spark).current(CLAIMS))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_time_travel_filter_reaches_the_scan(spark):
    staged = cdc.stage(model(spark).feeds.claims, CLAIMS, keep_sequence=True)
    df = cdc.state_as_of(staged, CLAIMS, F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz"))
    assert "PushedFilters: [IsNotNull(_sdc_extracted_at), LessThanOrEqual(_sdc_extracted_at" in plan(df)


def test_milestones_read_only_the_columns_they_need(spark):
    text = plan(model(spark).milestones())
    assert "ReadSchema: struct<claim_id:string,status:string,updated_at:timestamp_ntz,_sdc_deleted_at:timestamp_ntz>" in text


def test_as_of_join_partitions_by_key_and_time_bucket(spark):
    m = model(spark)
    df = lookups.department_as_of_approval(m.claim_fact(), m.captured(EMPLOYEES))
    text = plan(df)
    assert not any(n in text for n in PAIR_NODES + PYTHON_NODES)
    assert "_b" in text
