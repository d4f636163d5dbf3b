"""Compares a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import decimal
import math
from collections import Counter

import duckdb
import pyarrow as pa

TABLES = ("raw_employees", "raw_suppliers", "raw_expense_claims", "raw_expense_line_items", "fx_rates")


def duck(feed_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{feed_dir}/{t}.parquet')")
    con.register("fct_expense_claims", pa.Table.from_pylist(claim_fact(con), FACT))
    return con


_TEXT, _TIME = pa.string(), pa.timestamp("us")
FACT = pa.schema([
    ("claim_id", _TEXT), ("employee_id", _TEXT), ("employee_name", _TEXT), ("employee_department", _TEXT), ("supplier_id", _TEXT), ("supplier_name", _TEXT),
    ("supplier_category", _TEXT), ("total_amount", pa.decimal128(20, 2)), ("currency", _TEXT), ("latest_status", _TEXT), ("submitted_at", _TIME), ("updated_at", _TIME),
    ("approved_at", _TIME), ("paid_at", _TIME), ("is_awaiting_payment", pa.bool_()), ("is_deleted", pa.bool_()),
])


def claim_fact(con: duckdb.DuckDBPyConnection) -> list[dict]:
    """The claim fact by a plain walk over all captured rows, one after the other."""

    def rows(table):
        found = con.execute(f"from {table}")
        names = [c[0] for c in found.description]
        return [dict(zip(names, row)) for row in found.fetchall()]

    def newest(found, key):
        place = lambda r: (r["_sdc_extracted_at"], r["updated_at"] is not None, r["updated_at"] or r["_sdc_extracted_at"], r["_sdc_lsn"])
        out = {}
        for row in found:
            if row[key] not in out or place(row) > place(out[row[key]]):
                out[row[key]] = row
        return out

    captured, first = rows("raw_expense_claims"), {"approved": {}, "paid": {}}
    for row in captured:
        times, at = first.get(row["status"]), row["updated_at"]
        if times is not None and at and not row["_sdc_deleted_at"]:
            times[row["claim_id"]] = min(at, times.get(row["claim_id"], at))
    people, firms, fact = newest(rows("raw_employees"), "employee_id"), newest(rows("raw_suppliers"), "supplier_id"), []
    for claim, row in newest(captured, "claim_id").items():
        person, firm, status, paid = people.get(row["employee_id"], {}), firms.get(row["supplier_id"], {}), row["status"], first["paid"].get(claim)
        fact.append({c: row.get(c) for c in FACT.names} | {
            "employee_name": person.get("full_name"), "employee_department": person.get("department"),
            "supplier_name": firm.get("supplier_name"), "supplier_category": firm.get("category"), "latest_status": status,
            "approved_at": first["approved"].get(claim), "paid_at": paid, "is_deleted": row["_sdc_deleted_at"] is not None,
            "is_awaiting_payment": False if paid else None if status is None else status == "approved",
        })
    return fact


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral() else v
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def same_rows(spark_rows: list[tuple], duck_rows: list[tuple]) -> tuple[bool, str]:
    a, b = Counter(spark_rows), Counter(duck_rows)
    if a == b:
        return True, f"{len(spark_rows)} rows equal"
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, f"spark {len(spark_rows)} vs duck {len(duck_rows)}; spark only {only_a}; duck only {only_b}"
