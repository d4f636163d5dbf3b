"""Incremental upkeep of the expense model: append-only history, snapshot
history, and refreshes of the marts that touch only what new rows change.

Every refresh equals a full rebuild over the same rows; the tests check that
for several splits into batches and for replays.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import incremental
from tidemark.sources.generations import Change, Generations
from tidemark.operators.incremental import FeedStore, KeyedTable
from tidemark.plans import expenses
from tidemark.sources.storage import cut_lineage
from tidemark.spec import CLAIMS, EMPLOYEES, FEEDS, LINE_ITEMS, SUPPLIERS, FeedSpec

CLOSED_HISTORY_COLUMNS = [
    "claim_id", "employee_id", "supplier_id", "total_amount", "currency", "status", "submitted_at",
    "created_at", "updated_at", "valid_from", "_sdc_lsn", "is_deleted", "valid_to", "version_number",
]


def append_claim_history(spark: SparkSession, landing: str, pattern: str, store: str, checkpoint: str, files_per_batch: int | None = 1) -> DataFrame:
    """Runs the claim history stream over the landing folder and returns the stored versions."""
    incremental.stream_history(spark, landing, store, checkpoint, CLAIMS, pattern=pattern, files_per_batch=files_per_batch)
    return incremental.read_history_store(spark, store)


def closed_claim_history(stored: DataFrame) -> DataFrame:
    """Validity end and version number over stored append-only claim history."""
    return incremental.close_intervals(stored, "claim_id").select(*CLOSED_HISTORY_COLUMNS)


# Snapshot history.
def snapshot_history(spark: SparkSession, claims: DataFrame, path: str, daily: int = 3) -> DataFrame:
    """Type-2 claim history from daily current-state extracts, stored at ``path``.

    The first run applies all days but the last ``daily`` in one step, which equals applying them one by one.  All
    later days, in this run or in another, are applied one at a time to the stored snapshot.
    """
    store = Generations(spark, path, {"snapshot": "claim_id"})
    extracts, log = incremental.daily_extracts(claims, CLAIMS), store.log()
    days = [r[0] for r in claims.select(F.to_date(CLAIMS.capture_time).alias("day")).distinct().orderBy("day").collect()]
    if not log:
        first = days[-daily - 1] if len(days) > daily else dt.date.min
        backfill = incremental.snapshot_backfill(extracts.where(F.col("extract_day") <= F.lit(first)), CLAIMS)
        store.commit({"snapshot": Change(lambda: backfill)}, note=str(first))
        log = store.log()
    for day in days:
        if str(day) > log[-1].note:
            apply_snapshot_day(store, extracts.where(F.col("extract_day") == F.lit(day)), str(day))
    return store.read("snapshot")


def apply_snapshot_day(store: Generations, extract: DataFrame, day: str) -> None:
    """Applies one day's extract to the stored snapshot (idempotent); only the rows of its claims are written."""
    stored = store.read("snapshot")
    change = Change(lambda keys: incremental.snapshot_apply(of_keys(stored, "claim_id", keys), extract, CLAIMS), extract.select("claim_id"))
    store.commit({"snapshot": change}, note=day)


# Refreshes of the marts.
MARTS = {"dim_employees": "employee_id", "dim_suppliers": "supplier_id", "fct_expense_claims": "claim_id", "fct_expense_claim_audit_log": "claim_id"}
#: The feeds that each mart is made from.
SOURCES = {
    "dim_employees": (EMPLOYEES,), "dim_suppliers": (SUPPLIERS,), "fct_expense_claims": (EMPLOYEES, SUPPLIERS, CLAIMS),
    "fct_expense_claim_audit_log": (CLAIMS, LINE_ITEMS),
}


def of_keys(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``column`` is among the first column of ``keys``, NULL included."""
    return rows.join(keys.select(F.col(keys.columns[0]).alias("_key")), F.col(column).eqNullSafe(F.col("_key")), "left_semi")


def audit_touched_claims(lines: DataFrame, batch_claims: DataFrame, batch_lines: DataFrame) -> DataFrame:
    """Claims whose audit rows a batch can change: its own claims and every claim ever named by a touched line."""
    ever = of_keys(lines, "line_item_id", batch_lines.select("line_item_id").distinct()).select("claim_id")
    return batch_claims.select("claim_id").unionByName(ever).distinct()


def audit_rows(claims: DataFrame, lines: DataFrame, keys: DataFrame) -> DataFrame:
    """The audit rows of the claims in ``keys``; a line that moved is followed through all its claims."""
    related = of_keys(lines, "claim_id", keys).select("line_item_id").distinct()
    rows = expenses.fct_expense_claim_audit_log(
        expenses.captured(of_keys(claims, "claim_id", keys), CLAIMS), expenses.captured(of_keys(lines, "line_item_id", related), LINE_ITEMS)
    )
    return of_keys(rows, "claim_id", keys)


def fact_touched_claims(fact: DataFrame, batch: expenses.Feeds) -> DataFrame:
    """Claims whose fact row a batch can change: new versions, or a new version of the employee or supplier stored with them."""
    by_employee = of_keys(fact, "employee_id", batch.employees.select("employee_id").distinct())
    by_supplier = of_keys(fact, "supplier_id", batch.suppliers.select("supplier_id").distinct())
    return batch.claims.select("claim_id").unionByName(by_employee.select("claim_id")).unionByName(by_supplier.select("claim_id")).distinct()


def fact_rows(feeds: expenses.Feeds, keys: DataFrame) -> DataFrame:
    """The fact rows of the claims in ``keys``."""
    claims = of_keys(feeds.claims, "claim_id", keys)
    current = expenses.current(claims, CLAIMS)
    employees = of_keys(feeds.employees, "employee_id", claims.select("employee_id").distinct())
    suppliers = of_keys(feeds.suppliers, "supplier_id", claims.select("supplier_id").distinct())
    return expenses.fct_expense_claims(
        current, expenses.captured(claims, CLAIMS),
        expenses.dim_employees(expenses.current(employees, EMPLOYEES)), expenses.dim_suppliers(expenses.current(suppliers, SUPPLIERS)),
    )


def mart_store(spark: SparkSession, root: str) -> Generations:
    return Generations(spark, root, MARTS)


def refresh_marts(store: Generations, feeds: expenses.Feeds, upto: dt.datetime | None = None, marts: Sequence[str] = tuple(MARTS)) -> bool:
    """Brings stored marts up to date with the feed rows captured before ``upto`` (all, if not given).

    The first run builds the marts.  A later one, in another session or on another day, goes on where
    the last one ended: it finds the rows captured since, recomputes the keys that they touch and
    stores those as a new generation.  Returns whether there were any; without new rows nothing
    changes.  A run takes for granted that all rows captured before its end have landed.
    """
    log = store.log()
    since, moment = log[-1].note if log else None, lambda t: F.lit(str(t)).cast("timestamp_ntz")
    specs = {spec.name: spec for mart in marts for spec in SOURCES[mart]}.values()
    captured = {s: F.col(s.capture_time) for s in FEEDS.values()}
    known = {s: feeds.of(s).where(captured[s] < moment(upto)) if upto else feeds.of(s) for s in captured}
    batch = {s: known[s].where(captured[s] >= moment(since)) if since else known[s] for s in captured}
    latest = reduce(DataFrame.unionByName, [batch[s].agg(F.max(s.capture_time).alias("t")) for s in specs]).agg(F.max("t")).first()[0]
    if latest is None and log:
        return False
    end = upto or (latest or dt.datetime.min) + dt.timedelta(microseconds=1)
    known, batch = (expenses.Feeds(*[rows[s] for s in (EMPLOYEES, SUPPLIERS, CLAIMS, LINE_ITEMS)]) for rows in (known, batch))
    store.commit({mart: (extension(store, mart, known, batch) if log else whole(mart, known)) for mart in marts}, note=str(end))
    return True


def whole(mart: str, feeds: expenses.Feeds) -> Change:
    m = expenses.Model(feeds)
    return Change({"dim_employees": m.dim_employees, "dim_suppliers": m.dim_suppliers, "fct_expense_claims": m.claim_fact, "fct_expense_claim_audit_log": m.audit_log}[mart])


def extension(store: Generations, mart: str, known: expenses.Feeds, batch: expenses.Feeds) -> Change:
    """The keys of a mart that ``batch`` touches, and how their rows follow from all ``known`` rows."""
    if mart == "dim_employees":
        return Change(lambda keys: expenses.dim_employees(expenses.current(of_keys(known.employees, "employee_id", keys), EMPLOYEES)), batch.employees.select("employee_id"))
    if mart == "dim_suppliers":
        return Change(lambda keys: expenses.dim_suppliers(expenses.current(of_keys(known.suppliers, "supplier_id", keys), SUPPLIERS)), batch.suppliers.select("supplier_id"))
    if mart == "fct_expense_claims":
        return Change(lambda keys: fact_rows(known, keys), fact_touched_claims(store.read(mart), batch))
    return Change(lambda keys: audit_rows(known.claims, known.line_items, keys), audit_touched_claims(known.line_items, batch.claims, batch.line_items))


def mart_changes(store: Generations, since: dt.datetime) -> DataFrame:
    """What has changed in each stored mart since the run that ended at ``since``: its rows then and now, and those removed and added."""
    log = store.log()
    before = next(c.generation for c in log if c.note == str(since))
    return reduce(DataFrame.unionByName, [store.compare(mart, before, log[-1].generation).select(F.lit(mart).alias("mart"), "*") for mart in store.keys])


def refresh_daily(store: Generations, feeds: expenses.Feeds, mart: str, days: int = 3) -> DataFrame:
    """Keeps one mart by daily runs: a first one up to the last ``days`` capture days, then one for each.  Returns the stored mart."""
    last = reduce(DataFrame.unionByName, [feeds.of(s).agg(F.max(s.capture_time).alias("t")) for s in SOURCES[mart]]).agg(F.max("t")).first()[0]
    midnight = dt.datetime.combine(last or dt.datetime(1970, 1, 1), dt.time()) + dt.timedelta(days=1)
    for back in range(days, -1, -1):
        refresh_marts(store, feeds, midnight - dt.timedelta(days=back), [mart])
    return store.read(mart)


class AuditStores:
    """Landed claim and line rows, and the audit log made from them, for feeds that arrive as a stream."""

    def __init__(self, spark: SparkSession, root: str):
        self.feeds = {s.name: FeedStore(spark, f"{root}/feeds/{s.name}", s) for s in (CLAIMS, LINE_ITEMS)}
        self.audit = KeyedTable(spark, f"{root}/marts/fct_expense_claim_audit_log", "claim_id")

    def feed(self, spec: FeedSpec) -> DataFrame:
        return self.feeds[spec.name].read()


def refresh_audit_log(stores: AuditStores, batch_claims: DataFrame, batch_lines: DataFrame, batch_id: str) -> None:
    """Lands a batch and recomputes the audit rows of the claims it touches."""
    stores.feeds[CLAIMS.name].land(batch_claims, batch_id)
    stores.feeds[LINE_ITEMS.name].land(batch_lines, batch_id)
    claims, lines = stores.feed(CLAIMS), stores.feed(LINE_ITEMS)
    if stores.audit.exists():
        keys = cut_lineage(audit_touched_claims(lines, batch_claims, batch_lines))
        stores.audit.replace(keys, audit_rows(claims, lines, keys))
    else:
        stores.audit.overwrite(expenses.fct_expense_claim_audit_log(expenses.captured(claims, CLAIMS), expenses.captured(lines, LINE_ITEMS)))
