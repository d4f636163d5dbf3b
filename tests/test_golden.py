"""Results worked out by hand on the small made-up feeds."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from tests.compare import rows_of_spark
from tests.fixture import feed_rows, mar, write_feeds
from tidemark.plans import jobs, reports
from tidemark.plans.expenses import Feeds, Model


@pytest.fixture(scope="module")
def feeds(spark):
    return write_feeds(spark, feed_rows())


def test_row_counts(spark, feeds):
    expected = {"employees": (6, 3, 0), "suppliers": (3, 2, 0), "expense_claims": (11, 3, 1), "expense_line_items": (8, 4, 1)}
    for name, (versions, keys, deleted) in expected.items():
        current = getattr(jobs, f"int_{name}_current")(spark, feeds)
        assert (current.count(), current.where("is_deleted").count()) == (keys, deleted)
        assert getattr(jobs, f"stg_{name}")(spark, feeds).count() == getattr(jobs, f"int_{name}_history")(spark, feeds).count() == versions


def test_claim_fact(spark, feeds):
    columns = ("claim_id", "employee_department", "supplier_category", "total_amount", "latest_status", "approved_at", "paid_at", "is_awaiting_payment", "is_deleted")
    assert {tuple(r) for r in jobs.fct_expense_claims(spark, feeds).select(*columns).collect()} == {
        ("C-edited", "Research", "crossings", Decimal("71.75"), "paid", mar(6, "10:00:00"), mar(8, "10:00:00"), False, False),
        ("C-unpaid", "Legal", "rooms", Decimal("405.00"), "approved", mar(9, "12:00:00"), None, True, False),
        ("C-dropped", "Research", None, Decimal("9.99"), "draft", None, None, False, True),
    }


def test_audit_log(spark, feeds):
    """All ten kinds of event; a change counts as late only after the claim's first approval."""
    log = jobs.fct_expense_claim_audit_log(spark, feeds)
    kinds = Counter((r.entity_type, r.changed_field, r.entity_id == r.claim_id) for r in log.collect())
    assert kinds == {
        ("claim", "status", True): 6, ("claim", "total_amount", True): 1, ("claim", "deleted", True): 1,
        ("line_item", "added", True): 4, ("line_item", "added", False): 4, ("line_item", "deleted", False): 1,
        ("line_item", "amount", False): 1, ("line_item", "category", False): 1, ("line_item", "description", False): 1, ("line_item", "receipt_url", False): 1,
    }
    late = log.where("changed_after_first_approval").select("entity_id", "changed_field", "previous_value", "current_value", "is_approved_to_paid")
    assert {tuple(r) for r in late.collect()} == {
        ("C-edited", "total_amount", "70.25", "71.75", False), ("C-edited", "status", "approved", "paid", True),
        ("L-deck", "amount", "70.25", "71.75", False), ("L-deck", "description", "deck seat", "cabin seat", False),
    }
    assert Model(Feeds.read(spark, feeds)).audit_log(parent_added=False).count() == 21 - 4


def test_reports(spark, feeds):
    spend = {("Research", None, Decimal("71.75")), ("Legal", Decimal("405.00"), None)}
    assert {(r.employee_department, r.approved_amount, r.paid_amount) for r in jobs.spend_by_department(spark, feeds).collect()} == spend
    assert {(r.employee_department, r.approved_amount, r.paid_amount) for r in jobs.spend_by_department_mtd(spark, feeds, dt.date(2023, 3, 9)).collect()} == spend
    assert jobs.spend_by_department_mtd(spark, feeds, dt.date(2023, 2, 28)).count() == 0
    assert [tuple(r) for r in jobs.claims_awaiting_payment(spark, feeds).collect()] == [("C-unpaid", "approved", Decimal("405.00"), True)]
    assert [tuple(r) for r in jobs.spend_by_supplier_category(spark, feeds).collect()] == [("crossings", Decimal("71.75"), False), ("rooms", Decimal("405.00"), True)]
    assert jobs.changes_after_approval(spark, feeds).count() == 3
    assert [tuple(r)[1:] for r in jobs.post_approval_edits_by_employee(spark, feeds).select("employee_id", "edits", "claims", "last_edit_at").collect()] == [(3, 1, mar(7, "11:00:00"))]
    assert [tuple(r) for r in jobs.top_suppliers_by_spend(spark, feeds).collect()] == [
        (1, "S-inn", "Mountain Inn", Decimal("405.00"), 1), (2, "S-ferry", "Island Ferries", Decimal("71.75"), 1),
    ]
    assert reports.claims_awaiting_payment(Model(Feeds.read(spark, feeds)).claim_fact(), include_deleted=False).count() == 1


def test_status_history(spark, feeds):
    steps = lambda **options: [r.current_value for r in jobs.claim_status_history(spark, feeds, "C-unpaid", **options).collect()]
    assert steps() == ["approved", "submitted", "rejected", "submitted"]
    assert steps(include_initial=True) == ["approved", "submitted", "rejected", "submitted", "draft"]


def test_checks(spark, feeds):
    for check in (jobs.check_unique, jobs.check_relationships, jobs.check_reconciliation, jobs.check_version_ties, jobs.validate_feed_quarantine):
        assert check(spark, feeds).count() == 0
    # The claim without a supplier fails the one test that asks for a supplier.
    assert sorted(r.test_name for r in jobs.expense_data_tests(spark, feeds).collect() if not r.passed) == ["not_null:fct_expense_claims.supplier_id"]
    assert [(r.kind, r.claim_id, r.line_item_id) for r in jobs.check_orphans(spark, feeds).collect()] == [("line_without_claim", "C-missing", "L-stray")]
    assert sorted((r.entity_id, r.column_name) for r in jobs.check_value_loss(spark, feeds).collect()) == [("E-nomad", "manager_id"), ("L-room", "receipt_url")]


def test_round_trips(spark, feeds):
    raw = Feeds.read(spark, feeds).claims
    assert Counter(rows_of_spark(jobs.csv_feed_roundtrip(spark, feeds))) == Counter(rows_of_spark(raw))
    assert Counter(rows_of_spark(jobs.mart_roundtrip(spark, feeds))) == Counter(rows_of_spark(jobs.fct_expense_claims(spark, feeds)))
