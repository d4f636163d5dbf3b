"""Edge cases the small fixture does not reach."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests.fixture import write_feeds
from tidemark.plans import jobs
from tidemark.spec import CLAIMS, EMPLOYEES, LINE_ITEMS, SUPPLIERS

T0 = dt.datetime(2024, 3, 1, 9, 0, 0)


def t(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


class Rows:
    """Builds feed rows with explicit clocks; lsn increases per row."""

    def __init__(self):
        self.lsn = 0
        self.feeds = {s.name: [] for s in (EMPLOYEES, SUPPLIERS, CLAIMS, LINE_ITEMS)}

    def add(self, spec, leading, updated, captured=None, deleted=False, lsn=None):
        self.lsn += 1
        captured = captured or (updated + dt.timedelta(seconds=2) if updated else T0)
        row = (*leading, T0, updated, captured, captured if deleted else None, lsn or self.lsn)
        self.feeds[spec.name].append(row)
        return row

    def claim(self, cid, status, amount, hours, **kw):
        return self.add(CLAIMS, (cid, "EMP-1", "SUP-1", Decimal(amount) if amount else None, "GBP", status, None), t(hours) if hours is not None else None, **kw)

    def line(self, lid, cid, amount, hours, desc="Item", receipt="https://r.example.test/x", **kw):
        return self.add(LINE_ITEMS, (lid, cid, desc, Decimal(amount), "GBP", "misc", receipt), t(hours), **kw)


def build(spark, rows: Rows) -> str:
    rows.add(EMPLOYEES, ("EMP-1", "Made Up", "m@example.test", "Ops", "CC", "active", None), t(-100))
    rows.add(SUPPLIERS, ("SUP-1", "Made Up Ltd", "misc", "GB", True, None), t(-100))
    return write_feeds(spark, rows.feeds)


def test_late_approval_capture_keeps_current_by_capture_time(spark):
    r = Rows()
    r.claim("C1", "draft", "10.00", 0)
    r.claim("C1", "paid", "10.00", 2, captured=t(2.1))
    r.claim("C1", "approved", "10.00", 1, captured=t(5))
    fact = jobs.fct_expense_claims(spark, build(spark, r)).collect()[0]
    assert fact.latest_status == "approved" and fact.paid_at == t(2) and fact.is_awaiting_payment is False


def test_equal_capture_times_take_later_business_time(spark):
    r = Rows()
    r.claim("C1", "draft", "10.00", 0, captured=t(3))
    r.claim("C1", "submitted", "10.00", 1, captured=t(3))
    assert jobs.int_expense_claims_current(spark, build(spark, r)).collect()[0].status == "submitted"


def test_exact_copy_gives_zero_length_interval_and_no_audit_row(spark):
    r = Rows()
    r.claim("C1", "draft", "10.00", 0)
    copy = r.claim("C1", "submitted", "10.00", 1)
    r.feeds[CLAIMS.name].append(copy)
    feeds = build(spark, r)
    hist = sorted(jobs.int_expense_claims_history(spark, feeds).collect(), key=lambda x: x.version_number)
    assert [(h.version_number, h.valid_from, h.valid_to) for h in hist] == [(1, t(0), t(1)), (2, t(1), t(1)), (3, t(1), None)]
    log = jobs.fct_expense_claim_audit_log(spark, feeds).collect()
    assert [(x.changed_field, x.current_value) for x in log] == [("status", "submitted")]


def test_tombstoned_approval_still_awaits_and_counts(spark):
    r = Rows()
    r.claim("C1", "approved", "10.00", 0)
    r.claim("C1", "approved", "10.00", 1, deleted=True)
    feeds = build(spark, r)
    assert [x.claim_id for x in jobs.claims_awaiting_payment(spark, feeds).collect()] == ["C1"]
    assert jobs.spend_by_supplier_category(spark, feeds).collect()[0].spend == Decimal("10.00")


def test_approval_only_on_tombstone_is_no_milestone(spark):
    r = Rows()
    r.claim("C1", "submitted", "10.00", 0)
    r.claim("C1", "approved", "10.00", 1, deleted=True)
    assert jobs.fct_expense_claims(spark, build(spark, r)).collect()[0].approved_at is None


def test_status_to_null_has_null_transition_flag_and_is_not_reported(spark):
    r = Rows()
    r.claim("C1", "approved", "10.00", 0)
    r.claim("C1", None, "10.00", 1)
    feeds = build(spark, r)
    log = [x for x in jobs.fct_expense_claim_audit_log(spark, feeds).collect() if x.changed_field == "status"]
    assert len(log) == 1 and log[0].is_approved_to_paid is None and log[0].changed_after_first_approval is True
    assert jobs.changes_after_approval(spark, feeds).count() == 0


def test_line_edit_at_approval_instant_is_not_after(spark):
    r = Rows()
    r.claim("C1", "approved", "10.00", 1)
    r.line("L1", "C1", "10.00", 0)
    r.line("L1", "C1", "12.00", 1)
    assert jobs.changes_after_approval(spark, build(spark, r)).count() == 0


def test_delete_restore_delete_gives_two_deletions(spark):
    r = Rows()
    r.line("L1", "C1", "10.00", 0, deleted=True)
    r.line("L1", "C1", "10.00", 1)
    r.line("L1", "C1", "10.00", 2, deleted=True)
    log = jobs.fct_expense_claim_audit_log(spark, build(spark, r)).collect()
    fields = sorted(x.changed_field for x in log)
    assert fields == ["added", "added", "deleted", "deleted"]


def test_two_lines_added_at_one_instant_give_identical_claim_rows(spark):
    r = Rows()
    r.line("L1", "C1", "1.00", 0)
    r.line("L2", "C1", "2.00", 0)
    log = jobs.fct_expense_claim_audit_log(spark, build(spark, r)).collect()
    claim_rows = [tuple(x) for x in log if x.entity_id == "C1"]
    assert len(claim_rows) == 2 and claim_rows[0] == claim_rows[1]


def test_description_change_and_unlogged_supplier_change(spark):
    r = Rows()
    r.line("L1", "C1", "1.00", 0, desc="Lunch")
    r.line("L1", "C1", "1.00", 1, desc=" lunch ")
    r.claim("C1", "draft", "1.00", 0)
    r.add(CLAIMS, ("C1", "EMP-1", "SUP-2", Decimal("1.00"), "GBP", "draft", None), t(1))
    log = jobs.fct_expense_claim_audit_log(spark, build(spark, r)).collect()
    assert [(x.previous_value, x.current_value) for x in log if x.changed_field == "description"] == [("Lunch", " lunch ")]
    assert not [x for x in log if x.entity_type == "claim"]


def test_employee_move_after_approval(spark):
    r = Rows()
    r.claim("C1", "approved", "10.00", 0)
    r.add(EMPLOYEES, ("EMP-1", "Made Up", "m@example.test", "Sales", "CC", "active", None), t(5))
    feeds = build(spark, r)
    row = jobs.department_as_of_approval(spark, feeds).collect()[0]
    assert (row.department_at_approval, row.current_department) == ("Ops", "Sales")


def test_empty_feeds_give_empty_results_with_schemas(spark):
    feeds = write_feeds(spark, {s.name: [] for s in (EMPLOYEES, SUPPLIERS, CLAIMS, LINE_ITEMS)})
    fact = jobs.fct_expense_claims(spark, feeds)
    assert fact.count() == 0 and fact.columns[0] == "claim_id"
    assert jobs.fct_expense_claim_audit_log(spark, feeds).count() == 0
    assert jobs.spend_by_department(spark, feeds).count() == 0


def test_vat_numbers_match_across_spellings(spark):
    r = Rows()
    r.add(SUPPLIERS, ("SUP-7", "Made Up A", "misc", "GB", True, "gb 123 456"), t(0))
    r.add(SUPPLIERS, ("SUP-8", "Made Up B", "misc", "GB", True, "GB123456"), t(0))
    r.add(SUPPLIERS, ("SUP-9", "Made Up C", "misc", "GB", True, "GB999"), t(0))
    rows = jobs.check_supplier_vat_duplicates(spark, build(spark, r)).collect()
    assert sorted((x.vat_key, x.supplier_id, x.suppliers) for x in rows) == [
        ("GB123456", "SUP-7", 2), ("GB123456", "SUP-8", 2),
    ]
