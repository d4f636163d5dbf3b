"""Reports on how claims moved over time."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from tests.compare import duck, rows_of_duck, rows_of_spark, same_rows
from tests.conftest import data_dir
from tidemark.plans import jobs
from tidemark.plans import timelines_sql as ref

CASES = {
    "claim_state_timeline": (jobs.claim_state_timeline, ref.CLAIM_STATE_TIMELINE),
    "month_end_accruals": (jobs.month_end_accruals, ref.MONTH_END_ACCRUALS),
    "approved_spend_restatements": (jobs.approved_spend_restatements, ref.APPROVED_SPEND_RESTATEMENTS),
    "claim_status_paths": (jobs.claim_status_paths, ref.CLAIM_STATUS_PATHS),
    "repeated_expense_lines": (jobs.repeated_expense_lines, ref.REPEATED_EXPENSE_LINES),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    ok, message = same_rows(rows_of_spark(job(spark, data_dir(folder))), rows_of_duck(duck(data_dir(folder)), sql))
    assert ok, message


def test_report_pack_counts_live_claims_only(spark):
    folder = data_dir("odd")
    rows = {(r["report"], r["subject"]): (r["rows"], r["amount"]) for r in jobs.expense_report_pack(spark, folder).collect()}
    fact = jobs.fct_expense_claims(spark, folder).collect()
    gone = {r["claim_id"] for r in fact if r["is_deleted"]}

    waiting = {("claims_awaiting_payment", r["claim_id"]): (1, r["total_amount"]) for r in fact if r["is_awaiting_payment"] and not r["is_deleted"]}
    assert {k: v for k, v in rows.items() if k[0] == "claims_awaiting_payment"} == waiting

    audit = [r for r in jobs.fct_expense_claim_audit_log(spark, folder).collect() if r["claim_id"] not in gone]
    status = Counter(r["claim_id"] for r in audit if r["changed_field"] == "status")
    assert {k[1]: v[0] for k, v in rows.items() if k[0] == "claim_status_history"} == status
    late = Counter(
        r["claim_id"] for r in audit
        if r["changed_after_first_approval"] and r["is_approved_to_paid"] is False and not (r["changed_field"] == "added" and r["entity_id"] == r["claim_id"])
    )
    assert {k[1]: v[0] for k, v in rows.items() if k[0] == "changes_after_approval"} == late

    spend = defaultdict(int)
    for r in fact:
        if not r["is_deleted"] and r["latest_status"] in ("approved", "paid") and r["updated_at"] and dt.datetime(2025, 6, 1) <= r["updated_at"] < dt.datetime(2025, 7, 1):
            spend[r["employee_department"]] += r["total_amount"] or 0
    assert {k[1]: v[1] or 0 for k, v in rows.items() if k[0] == "spend_by_department_mtd"} == spend
