"""The books, the line-item fact and the supplier master, against plain SQL and the laws they keep."""

from __future__ import annotations

import pytest

from tests.compare import duck, rows_of_duck, rows_of_spark, same_rows
from tests.conftest import data_dir
from tidemark.plans import businesses, jobs
from tidemark.plans import ledger_sql as ref

CASES = {
    "accounting_export": (jobs.accounting_export, ref.ACCOUNTING_EXPORT),
    "payables_roll_forward": (jobs.payables_roll_forward, ref.PAYABLES_ROLL_FORWARD),
    "approved_versus_now": (jobs.approved_versus_now, ref.APPROVED_VERSUS_NOW),
    "fct_expense_line_items": (jobs.fct_expense_line_items, ref.FCT_EXPENSE_LINE_ITEMS),
    "supplier_master": (jobs.supplier_master, ref.SUPPLIER_MASTER),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    ok, message = same_rows(rows_of_spark(job(spark, data_dir(folder))), rows_of_duck(duck(data_dir(folder)), sql))
    assert ok, message


def test_exports_applied_in_order_leave_the_booked_claims(spark):
    folder, books = data_dir("sf0.001"), {}
    for row in sorted(jobs.accounting_export(spark, folder).collect(), key=lambda r: r["export_date"]):
        assert (row["claim_id"] in books) == (row["action"] != "create")
        books[row["claim_id"]] = tuple(row[3:])
        if row["action"] == "void":
            del books[row["claim_id"]]
    current = jobs.int_expense_claims_current(spark, folder).where("not is_deleted and status in ('approved', 'paid')")
    assert books == {r["claim_id"]: tuple(r[c] for c in ("employee_id", "supplier_id", "total_amount", "currency", "status")) for r in current.collect()}


def test_balances_roll_forward(spark):
    rows = jobs.payables_roll_forward(spark, data_dir("sf0.001")).collect()
    assert rows and all(r["opening"] + r["approved"] + r["edited"] - r["paid"] - r["withdrawn"] == r["closing"] for r in rows)


def test_suppliers_are_linked_through_others(spark):
    # Made-up suppliers: c shares a number with b and a name with d; e and f have no values to share.
    rows = [
        ("b", "One", "GB", "gb 12"), ("c", "Two", "GB", "GB1 2"), ("c", " Three ", "DE", None), ("d", "three", "DE", "  "),
        ("e", " ", "DE", " "), ("f", "", "DE", ""), ("g", "Three", "FR", None), ("h", "three", None, None),
    ]
    suppliers = spark.createDataFrame(rows, "supplier_id string, supplier_name string, country string, vat_number string")
    claims = spark.createDataFrame([("b", "paid", 2), ("d", "approved", 3), ("d", "draft", 9), ("e", "draft", 9), ("z", "paid", 9)], "supplier_id string, status string, total_amount int")
    found = {tuple(r) for r in businesses.supplier_master(suppliers, claims.withColumn("total_amount", claims.total_amount.cast("decimal(20,2)"))).collect()}
    assert found == {(s, "b", 3, 5) for s in "bcd"} | {(s, s, 1, None) for s in "efgh"}
