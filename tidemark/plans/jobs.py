"""Runnable jobs: each takes a SparkSession and the folder holding the landed
feeds and returns the job's result as a DataFrame.

Jobs that store tables write them under the session's warehouse folder
(``<warehouse>/tidemark``) and return the stored rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import cdc
from tidemark.plans import businesses, checks, deliveries, expenses, histories, landing, ledger, lookups, maintenance, organisation, reports, risk, sketches, timelines
from tidemark.plans.expenses import Feeds, Model
from tidemark.operators.incremental import KeyedTable
from tidemark.sources.feeds import read_fx_rates, read_table, write_csv
from tidemark.streaming import feeds as streams
from tidemark.sources.generations import publish_table
from tidemark.sources.storage import cut_lineage, publish_view, warehouse
from tidemark.spec import CLAIMS, EMPLOYEES, LINE_ITEMS, SUPPLIERS

# Default as-of day for month-to-date and aging reports: a month end inside the captured span.
DEFAULT_AS_OF = dt.date(2025, 6, 30)
# The running card statement: a claim with versions across the whole span.
DEFAULT_CLAIM = "CLM-000000000000"
# Default capture time for time travel over the claim feed.
DEFAULT_STATE_AS_OF = dt.datetime(2024, 12, 31, 23, 59, 59)


CURRENT_CLAIM_COLUMNS = [
    "claim_id", "employee_id", "supplier_id", "total_amount", "currency", "status", "submitted_at",
    "created_at", "updated_at", "_sdc_extracted_at", "is_deleted",
]
SNAPSHOT_COLUMNS = [
    "claim_id", "employee_id", "supplier_id", "total_amount", "currency", "status", "submitted_at",
    "created_at", "updated_at", "_sdc_extracted_at", "is_deleted", "valid_from", "valid_to",
]


def store_root(spark: SparkSession) -> str:
    return f"{warehouse(spark)}/tidemark"


def model(spark: SparkSession, feed_dir: str) -> Model:
    return Model(Feeds.read(spark, feed_dir))


def _view(df: DataFrame, name: str) -> DataFrame:
    return publish_view(df, name)


# Staging, published as views.
def stg_employees(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _view(model(spark, feed_dir).staged(EMPLOYEES), "stg_employees")


def stg_suppliers(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _view(model(spark, feed_dir).staged(SUPPLIERS), "stg_suppliers")


def stg_expense_claims(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _view(model(spark, feed_dir).staged(CLAIMS), "stg_expense_claims")


def stg_expense_line_items(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _view(model(spark, feed_dir).staged(LINE_ITEMS), "stg_expense_line_items")


# Current state.
def int_employees_current(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _view(model(spark, feed_dir).current(EMPLOYEES), "int_employees_current")


def int_suppliers_current(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _view(model(spark, feed_dir).current(SUPPLIERS), "int_suppliers_current")


def int_expense_claims_current(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _view(model(spark, feed_dir).current(CLAIMS), "int_expense_claims_current")


def int_expense_line_items_current(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _view(model(spark, feed_dir).current(LINE_ITEMS), "int_expense_line_items_current")


# Version history.
def int_employees_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _view(model(spark, feed_dir).history(EMPLOYEES), "int_employees_history")


def int_suppliers_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _view(model(spark, feed_dir).history(SUPPLIERS), "int_suppliers_history")


def int_expense_claims_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _view(model(spark, feed_dir).history(CLAIMS), "int_expense_claims_history")


def int_expense_line_items_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _view(model(spark, feed_dir).history(LINE_ITEMS), "int_expense_line_items_history")


# Marts, stored as tables replaced in full.
def dim_employees(spark: SparkSession, feed_dir: str) -> DataFrame:
    return publish_table(model(spark, feed_dir).dim_employees(), store_root(spark), "marts", "dim_employees")


def dim_suppliers(spark: SparkSession, feed_dir: str) -> DataFrame:
    return publish_table(model(spark, feed_dir).dim_suppliers(), store_root(spark), "marts", "dim_suppliers")


def fct_expense_claims(spark: SparkSession, feed_dir: str) -> DataFrame:
    return publish_table(model(spark, feed_dir).claim_fact(), store_root(spark), "marts", "fct_expense_claims")


def fct_expense_claim_audit_log(spark: SparkSession, feed_dir: str) -> DataFrame:
    return publish_table(
        model(spark, feed_dir).audit_log(), store_root(spark), "marts", "fct_expense_claim_audit_log"
    )


def expense_marts_full_rebuild(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rebuilds every model and stores the four marts; returns each mart's stored row count."""
    marts = expenses.build_marts(model(spark, feed_dir), store_root(spark))
    counts = None
    for name, table in marts.items():
        part = table.groupBy().count().select(F.lit(name).alias("mart"), F.col("count").alias("rows"))
        counts = part if counts is None else counts.unionByName(part)
    return counts


def claim_milestones(spark: SparkSession, feed_dir: str) -> DataFrame:
    return model(spark, feed_dir).milestones()


# Reports over the claim fact.
def spend_by_department(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.spend_by_department(model(spark, feed_dir).claim_fact())


def spend_by_department_mtd(spark: SparkSession, feed_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reports.spend_by_department_mtd(model(spark, feed_dir).claim_fact(), as_of)


def claims_awaiting_payment(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.claims_awaiting_payment(model(spark, feed_dir).claims_with_milestones())


def spend_by_supplier_category(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.spend_by_supplier_category(model(spark, feed_dir).claim_fact())


# Reports over the audit log.
def changes_after_approval(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.changes_after_approval(model(spark, feed_dir).audit_log())


def claim_status_history(
    spark: SparkSession, feed_dir: str, claim_id: str = DEFAULT_CLAIM, include_initial: bool = False
) -> DataFrame:
    """Status changes of one claim; only the claim side of the audit log can hold them."""
    versions = model(spark, feed_dir).captured(CLAIMS).where(F.col("claim_id") == claim_id)
    initial = reports.initial_status(versions) if include_initial else None
    return reports.claim_status_history(expenses.claim_audit_rows(versions), claim_id, initial)


# Data-quality checks.
def check_not_null(spark: SparkSession, feed_dir: str) -> DataFrame:
    return checks.check_not_null(model(spark, feed_dir))


def check_unique(spark: SparkSession, feed_dir: str) -> DataFrame:
    return checks.check_unique(model(spark, feed_dir))


def check_relationships(spark: SparkSession, feed_dir: str) -> DataFrame:
    return checks.check_relationships(model(spark, feed_dir))


def expense_data_tests(spark: SparkSession, feed_dir: str) -> DataFrame:
    return checks.expense_data_tests(model(spark, feed_dir))


def check_orphans(spark: SparkSession, feed_dir: str) -> DataFrame:
    return checks.check_orphans(model(spark, feed_dir))


def check_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    return checks.check_reconciliation(model(spark, feed_dir))


def check_value_loss(spark: SparkSession, feed_dir: str) -> DataFrame:
    return checks.check_value_loss(model(spark, feed_dir))


def check_version_ties(spark: SparkSession, feed_dir: str) -> DataFrame:
    return checks.check_version_ties(model(spark, feed_dir))


def check_late_captures(spark: SparkSession, feed_dir: str, lag_seconds: int = 3600) -> DataFrame:
    return checks.check_late_captures(model(spark, feed_dir), lag_seconds)


def check_duplicate_versions(spark: SparkSession, feed_dir: str) -> DataFrame:
    return checks.check_duplicate_versions(model(spark, feed_dir))


def check_manager_references(spark: SparkSession, feed_dir: str) -> DataFrame:
    return checks.check_manager_references(model(spark, feed_dir))


# Feed-level operators.
def claims_current_by_commit_order(spark: SparkSession, feed_dir: str) -> DataFrame:
    return cdc.current_by_sequence(cdc.stage(model(spark, feed_dir).feeds.claims, CLAIMS, keep_sequence=True), CLAIMS)


def claims_state_as_of(spark: SparkSession, feed_dir: str, as_of: dt.datetime = DEFAULT_STATE_AS_OF) -> DataFrame:
    staged = cdc.stage(model(spark, feed_dir).feeds.claims, CLAIMS, keep_sequence=True)
    return cdc.state_as_of(staged, CLAIMS, F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz"))


def history_deleted_flag(spark: SparkSession, feed_dir: str) -> DataFrame:
    return cdc.ever_deleted(model(spark, feed_dir).history(CLAIMS), "claim_id").select(
        "claim_id", "version_number", "valid_from", "valid_to", "status", "is_deleted", "was_ever_deleted"
    )


def dedupe_redeliveries(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Removes exact redeliveries from the claim feed and stores the result as a table."""
    claims = model(spark, feed_dir).feeds.claims
    return publish_table(cdc.distinct_rows(claims), store_root(spark), "clean", "raw_expense_claims_distinct")


def employee_change_log(spark: SparkSession, feed_dir: str) -> DataFrame:
    return cdc.change_log(model(spark, feed_dir).captured(EMPLOYEES), EMPLOYEES, list(EMPLOYEES.tracked)).select(
        F.col("entity_id").alias("employee_id"), "changed_field", "previous_value", "current_value", "valid_from"
    )


def supplier_change_log(spark: SparkSession, feed_dir: str) -> DataFrame:
    return cdc.change_log(model(spark, feed_dir).captured(SUPPLIERS), SUPPLIERS, list(SUPPLIERS.tracked)).select(
        F.col("entity_id").alias("supplier_id"), "changed_field", "previous_value", "current_value", "valid_from"
    )


# Lifecycle reports.
def monthly_spend_by_department(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.monthly_spend_by_department(model(spark, feed_dir).claim_fact())


def awaiting_payment_aging(spark: SparkSession, feed_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reports.awaiting_payment_aging(model(spark, feed_dir).claim_fact(), as_of)


def approval_cycle_times(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.approval_cycle_times(model(spark, feed_dir).milestones())


def post_approval_edits_by_employee(spark: SparkSession, feed_dir: str) -> DataFrame:
    m = model(spark, feed_dir)
    return reports.post_approval_edits_by_employee(reports.changes_after_approval(m.audit_log()), m.current(CLAIMS))


def missing_receipts_on_paid_claims(spark: SparkSession, feed_dir: str) -> DataFrame:
    m = model(spark, feed_dir)
    return reports.missing_receipts_on_paid_claims(m.current(LINE_ITEMS), m.claims_with_milestones())


def top_suppliers_by_spend(spark: SparkSession, feed_dir: str, top: int = 20) -> DataFrame:
    return reports.top_suppliers_by_spend(model(spark, feed_dir).claim_fact(), top)


def claims_by_calendar(
    spark: SparkSession, feed_dir: str, start_date: dt.date = dt.date(2022, 1, 1), end_date: dt.date = dt.date(2025, 12, 31)
) -> DataFrame:
    return reports.claims_by_calendar(model(spark, feed_dir).claims_with_milestones(), start_date, end_date)


# Point-in-time lookups.
def department_as_of_approval(spark: SparkSession, feed_dir: str) -> DataFrame:
    m = model(spark, feed_dir)
    return lookups.department_as_of_approval(m.claim_fact(), m.captured(EMPLOYEES))


def supplier_category_as_of_approval(spark: SparkSession, feed_dir: str) -> DataFrame:
    m = model(spark, feed_dir)
    return lookups.supplier_category_as_of_approval(m.claim_fact(), m.captured(SUPPLIERS))


def spend_by_department_as_of_approval(spark: SparkSession, feed_dir: str) -> DataFrame:
    m = model(spark, feed_dir)
    fact = m.claim_fact()
    departments = lookups.department_as_of_approval(fact, m.captured(EMPLOYEES))
    return lookups.spend_by_department_as_of_approval(fact, departments)


def line_versions_with_claim_status(spark: SparkSession, feed_dir: str) -> DataFrame:
    m = model(spark, feed_dir)
    return lookups.line_versions_with_claim_status(m.history(LINE_ITEMS), m.captured(CLAIMS))


def claims_fx_converted(spark: SparkSession, feed_dir: str) -> DataFrame:
    return lookups.claims_fx_converted(model(spark, feed_dir).claims_with_milestones(), read_fx_rates(spark, feed_dir))


def spend_by_department_in_gbp(spark: SparkSession, feed_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    m = model(spark, feed_dir)
    converted = lookups.claims_fx_converted(m.claims_with_milestones(), read_fx_rates(spark, feed_dir))
    return lookups.spend_by_department_in_gbp(m.claim_fact(), converted, as_of)


# Claims over time.
def claim_state_timeline(spark: SparkSession, feed_dir: str) -> DataFrame:
    m = model(spark, feed_dir)
    return timelines.claim_state_timeline(m.captured(CLAIMS), m.captured(EMPLOYEES), m.captured(SUPPLIERS))


def month_end_accruals(
    spark: SparkSession, feed_dir: str, first: dt.date = dt.date(2022, 1, 1), last: dt.date = dt.date(2025, 12, 1)
) -> DataFrame:
    m = model(spark, feed_dir)
    return timelines.month_end_accruals(m.captured(CLAIMS), m.milestones(), m.captured(EMPLOYEES), read_fx_rates(spark, feed_dir), first, last)


def approved_spend_restatements(spark: SparkSession, feed_dir: str) -> DataFrame:
    m = model(spark, feed_dir)
    departments = m.dim_employees().select("employee_id", F.col("department").alias("employee_department"))
    restated = reports.monthly_spend_by_department(m.claims_with_milestones().join(departments, "employee_id", "left"))
    return timelines.approved_spend_restatements(m.captured(CLAIMS), m.captured(EMPLOYEES), restated)


def claim_status_paths(spark: SparkSession, feed_dir: str) -> DataFrame:
    return timelines.claim_status_paths(model(spark, feed_dir).captured(CLAIMS))


def repeated_expense_lines(spark: SparkSession, feed_dir: str, days: int = 7) -> DataFrame:
    m = model(spark, feed_dir)
    return timelines.repeated_expense_lines(m.current(LINE_ITEMS), m.current(CLAIMS), days)


def expense_report_pack(
    spark: SparkSession, feed_dir: str, as_of: dt.date = DEFAULT_AS_OF, include_deleted: bool = False, parent_added: bool = False
) -> DataFrame:
    """Stores the five finance and compliance reports as tables; returns their rows and money per subject."""
    m = model(spark, feed_dir)
    pack = timelines.report_pack(cut_lineage(m.claim_fact()), cut_lineage(m.audit_log()), as_of, include_deleted, parent_added)
    stored = {name: publish_table(report, store_root(spark), "reports", name) for name, report in pack.items()}
    return reduce(DataFrame.unionByName, [timelines.pack_summary(name, report) for name, report in stored.items()])


def expense_marts_from_csv(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stores the four marts built from feeds delivered as CSV files; returns the audit log.

    The files are parsed once, into typed raw tables from which the marts are built.
    """
    feeds = Feeds.read(spark, feed_dir, "csv")
    landed = [publish_table(feeds.of(s), store_root(spark), "raw_csv", s.name) for s in (EMPLOYEES, SUPPLIERS, CLAIMS, LINE_ITEMS)]
    return expenses.build_marts(Model(Feeds(*landed)), store_root(spark))["fct_expense_claim_audit_log"]


def fct_expense_line_items(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stores the line-item fact, replaced in full."""
    m = model(spark, feed_dir)
    fact = lookups.line_item_fact(m.current(LINE_ITEMS), m.claim_fact(), read_fx_rates(spark, feed_dir))
    return publish_table(fact, store_root(spark), "marts", "fct_expense_line_items")


# The books.
def accounting_export(spark: SparkSession, feed_dir: str) -> DataFrame:
    return ledger.accounting_export(model(spark, feed_dir).feeds.claims)


def payables_roll_forward(
    spark: SparkSession, feed_dir: str, first: dt.date = dt.date(2022, 1, 1), last: dt.date = dt.date(2025, 12, 1)
) -> DataFrame:
    m = model(spark, feed_dir)
    return ledger.payables_roll_forward(m.captured(CLAIMS), m.milestones(), first, last)


def approved_versus_now(spark: SparkSession, feed_dir: str) -> DataFrame:
    m = model(spark, feed_dir)
    return ledger.approved_versus_now(m.milestones(), m.captured(CLAIMS), m.current(CLAIMS), m.captured(LINE_ITEMS), m.current(LINE_ITEMS))


def supplier_master(spark: SparkSession, feed_dir: str) -> DataFrame:
    m = model(spark, feed_dir)
    return businesses.supplier_master(m.feeds.suppliers, m.current(CLAIMS))


def csv_deliveries(spark: SparkSession, landing_dir: str, include_deleted: bool = False) -> DataFrame:
    """Takes in the monthly CSV files that are new in ``landing_dir``; claims awaiting payment after each month's."""
    store = deliveries.delivery_store(spark, _state_root(spark, landing_dir, "csv_deliveries"))
    deliveries.take_in(store, landing_dir)
    return deliveries.awaiting_by_month(store, include_deleted)


# Sketches: approximate answers within stated error bounds.
def approx_claim_amount_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    return sketches.amount_quantiles(model(spark, feed_dir).claim_fact())


def approx_distinct_claimants_by_supplier(spark: SparkSession, feed_dir: str) -> DataFrame:
    return sketches.distinct_claimants(model(spark, feed_dir).current(CLAIMS))


def approx_capture_latency_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    return sketches.capture_latency_quantiles(model(spark, feed_dir).feeds)


# Reporting lines.
def management_chain(spark: SparkSession, feed_dir: str) -> DataFrame:
    return organisation.management_chain(organisation.manager_walks(model(spark, feed_dir).current(EMPLOYEES)))


def check_manager_cycles(spark: SparkSession, feed_dir: str) -> DataFrame:
    return organisation.check_manager_cycles(organisation.manager_walks(model(spark, feed_dir).current(EMPLOYEES)))


def spend_by_management_subtree(spark: SparkSession, feed_dir: str) -> DataFrame:
    m = model(spark, feed_dir)
    return organisation.spend_by_management_subtree(organisation.manager_walks(m.current(EMPLOYEES)), m.claim_fact())


# Incremental upkeep.  Each job keeps its state under a folder of its own per feed folder.
def _tag(feed_dir: str) -> str:
    """A short name for a feed folder, so state kept for different folders never mixes."""
    return hashlib.sha1(feed_dir.rstrip("/").encode()).hexdigest()[:12]


def _state_root(spark: SparkSession, feed_dir: str, job: str) -> str:
    return f"{store_root(spark)}/incremental/{_tag(feed_dir)}/{job}"


def _claim_history(spark: SparkSession, feed_dir: str, job: str) -> DataFrame:
    """Streams the landed claim files into the append-only history store that ``job`` keeps and returns it."""
    root = _state_root(spark, feed_dir, job)
    stored = maintenance.append_claim_history(
        spark, feed_dir, f"{CLAIMS.name}*.parquet", f"{root}/store", f"{root}/stream-checkpoint", files_per_batch=None
    )
    return stored.select(*maintenance.CLOSED_HISTORY_COLUMNS[:-2])


def incremental_history_append(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Streams the landed claim files into the append-only history store and returns it."""
    return _claim_history(spark, feed_dir, "claim_history")


def append_only_histories(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Adds what has landed since the last call to the stored histories of all feeds; every version with what it changed."""
    root = _state_root(spark, feed_dir, "histories")
    histories.land(spark, root, model(spark, feed_dir).feeds)
    return histories.read(spark, root)


def close_intervals(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The append-only claim history with validity ends; its store is its own, so it may run beside ``incremental_history_append``."""
    return maintenance.closed_claim_history(_claim_history(spark, feed_dir, "closed_claim_history"))


def snapshot_scd2(spark: SparkSession, feed_dir: str) -> DataFrame:
    path = f"{_state_root(spark, feed_dir, 'claim_snapshot')}/snapshot"
    return maintenance.snapshot_history(spark, model(spark, feed_dir).feeds.claims, path).select(
        *SNAPSHOT_COLUMNS
    )


def incremental_audit_log(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The stored audit log, kept by daily runs; another call goes on from the last."""
    store = maintenance.mart_store(spark, _state_root(spark, feed_dir, "daily_audit_log"))
    return maintenance.refresh_daily(store, model(spark, feed_dir).feeds, "fct_expense_claim_audit_log")


def incremental_claim_fact_refresh(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The stored claim fact, kept by daily runs; another call goes on from the last."""
    store = maintenance.mart_store(spark, _state_root(spark, feed_dir, "daily_claim_fact"))
    return maintenance.refresh_daily(store, model(spark, feed_dir).feeds, "fct_expense_claims")


def nightly_marts_refresh(spark: SparkSession, feed_dir: str, cutoff: dt.datetime = dt.datetime(2025, 7, 1)) -> DataFrame:
    """Brings the four stored marts up to date and reports what changed since the run that ended at ``cutoff``.

    A first run stores the marts as of ``cutoff``; the next one takes in all rows captured since.  Another
    call goes on from there.
    """
    root, feeds = _state_root(spark, feed_dir, f"nightly-{cutoff:%Y%m%dT%H%M%S}"), model(spark, feed_dir).feeds
    maintenance.refresh_marts(maintenance.mart_store(spark, root), feeds, cutoff)
    maintenance.refresh_marts(maintenance.mart_store(spark, root), feeds)
    return maintenance.mart_changes(maintenance.mart_store(spark, root), cutoff)


# Streaming jobs over the landed feed files.
def streaming_current_state(spark: SparkSession, feed_dir: str) -> DataFrame:
    root = _state_root(spark, feed_dir, "stream_current_claims")
    table = KeyedTable(spark, f"{root}/table", "claim_id")
    stream = streams.read_stream(spark, feed_dir, CLAIMS, files_per_batch=None)
    streams.run_upserts(streams.current_state_stream(stream, CLAIMS), table, streams.shape_current(CLAIMS), f"{root}/checkpoint")
    return table.read().select(*CURRENT_CLAIM_COLUMNS)


def streaming_awaiting_payment(spark: SparkSession, feed_dir: str) -> DataFrame:
    root = _state_root(spark, feed_dir, "stream_awaiting_payment")
    table = KeyedTable(spark, f"{root}/table", "claim_id")
    stream = streams.read_stream(spark, feed_dir, CLAIMS, files_per_batch=None)
    streams.run_upserts(streams.awaiting_stream(stream, CLAIMS), table, streams.shape_awaiting(CLAIMS), f"{root}/checkpoint")
    return table.read().where(F.col("is_awaiting_payment")).select(
        "claim_id", "latest_status", "total_amount", "is_awaiting_payment"
    )


def streaming_capture_quality(spark: SparkSession, feed_dir: str) -> DataFrame:
    root = _state_root(spark, feed_dir, "stream_capture_counts")
    sources = {s.name: (streams.read_stream(spark, feed_dir, s, files_per_batch=None), s) for s in (EMPLOYEES, SUPPLIERS, CLAIMS, LINE_ITEMS)}
    streams.count_captures(sources, f"{root}/counts", f"{root}/checkpoint")
    return streams.capture_quality(spark, f"{root}/counts")


def streaming_audit_log(spark: SparkSession, feed_dir: str) -> DataFrame:
    root = _state_root(spark, feed_dir, "stream_audit_log")
    stores = maintenance.AuditStores(spark, f"{root}/state")
    streams.audit_log_stream(
        spark, streams.read_stream(spark, feed_dir, CLAIMS, files_per_batch=None), streams.read_stream(spark, feed_dir, LINE_ITEMS, files_per_batch=None),
        stores, f"{root}/checkpoint",
    )
    return stores.audit.read().select(*expenses.AUDIT_COLUMNS)


def claim_rejection_risk(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rejection probability of each claim awaiting a decision, learned from decided claims."""
    m = model(spark, feed_dir)
    features = cut_lineage(risk.claim_features(m.claim_fact(), m.milestones(), m.current(LINE_ITEMS)))
    fitted = risk.fit(features)
    return risk.score(fitted, features)


# Landing.
def load_raw_feeds(spark: SparkSession, feed_dir: str, fmt: str = "parquet") -> DataFrame:
    """Lands the four feeds as typed raw tables, replaced in full, and reports what was loaded."""
    return landing.load_raw_feeds(spark, feed_dir, store_root(spark), fmt)


def validate_feed_quarantine(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Splits each feed into accepted rows and quarantined rows failing its required-column tests."""
    return landing.quarantine_feeds(model(spark, feed_dir).feeds, store_root(spark))


def check_supplier_vat_duplicates(spark: SparkSession, feed_dir: str) -> DataFrame:
    return checks.check_supplier_vat_duplicates(model(spark, feed_dir))


def receipt_coverage_by_department(spark: SparkSession, feed_dir: str) -> DataFrame:
    m = model(spark, feed_dir)
    return reports.receipt_coverage_by_department(m.current(LINE_ITEMS), m.claim_fact())


# Round trips through the sources and sinks.
def csv_feed_roundtrip(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Writes the claim feed as header CSV and reads it back with its declared types."""
    path = f"{store_root(spark)}/roundtrip/{_tag(feed_dir)}/raw_expense_claims.csv"
    write_csv(model(spark, feed_dir).feeds.claims, path)
    return read_table(spark, path, CLAIMS.schema, "csv")


def mart_roundtrip(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stores the claim fact as a table and reads the stored rows back."""
    return publish_table(model(spark, feed_dir).claim_fact(), store_root(spark), "roundtrip", "fct_expense_claims")
