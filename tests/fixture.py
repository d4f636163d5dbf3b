"""A small set of change feeds, made up for the tests (March 2023, all amounts GBP).

Each version's capture
follows its business time by a few seconds, in the same order, and the log
position increases in commit order.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
from decimal import Decimal

from pyspark.sql import SparkSession

from tidemark.spec import CLAIMS, EMPLOYEES, LINE_ITEMS, SUPPLIERS, FeedSpec


def mar(day: int, hms: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2023-03-{day:02d} {hms}")


class _Log:
    """Hands out log positions in commit order."""

    def __init__(self):
        self.n = 1000

    def next(self) -> int:
        self.n += 1
        return self.n


def _versions(log: _Log, versions: list[tuple], lag_seconds: int = 3) -> list[tuple]:
    """Appends created_at, updated_at, capture time, delete time and log position to each version.

    Each item is (leading values, updated_at, deleted).
    """
    created = versions[0][1]
    out = []
    for leading, updated, deleted in versions:
        captured = updated + dt.timedelta(seconds=lag_seconds)
        out.append((*leading, created, updated, captured, captured if deleted else None, log.next()))
    return out


def employees(log: _Log) -> list[tuple]:
    def person(key, name, department, status="active", manager="E-boss"):
        return key, name, f"{key.lower()}@mail.test", department, f"cc-{department.lower()}", status, manager

    return [
        *_versions(log, [(person("E-boss", "Ruth Amsel", "Board", manager=None), mar(1, "08:00:00"), False)]),
        *_versions(log, [
            (person("E-nomad", "Ivo Falk", "Design"), mar(1, "08:00:00"), False),
            (person("E-nomad", "Ivo Falk", "Research"), mar(2, "08:00:00"), False),
            (person("E-nomad", "Ivo Falk", "Research", manager=None), mar(3, "08:00:00"), False),
        ]),
        *_versions(log, [
            (person("E-leaver", "Una Pike", "Legal"), mar(1, "08:00:00"), False),
            (person("E-leaver", "Una Pike", "Legal", status="terminated"), mar(4, "08:00:00"), False),
        ]),
    ]


def suppliers(log: _Log) -> list[tuple]:
    return [
        *_versions(log, [
            (("S-ferry", "Island Ferries", "boats", "NO", True, "NO77"), mar(1, "07:00:00"), False),
            (("S-ferry", "Island Ferries", "crossings", "NO", True, "NO77"), mar(2, "07:00:00"), False),
        ]),
        *_versions(log, [(("S-inn", "Mountain Inn", "rooms", "AT", True, None), mar(1, "07:00:00"), False)]),
    ]


def claims(log: _Log) -> list[tuple]:
    """One claim edited while approved, one rejected first and still unpaid, one deleted draft."""

    def versions(key, employee, supplier, *steps):
        submitted, out = None, []
        for status, amount, updated, deleted in steps:
            submitted = updated if status == "submitted" else submitted
            out.append(((key, employee, supplier, Decimal(amount), "GBP", status, submitted), updated, deleted))
        return _versions(log, out)

    return [
        *versions(
            "C-edited", "E-nomad", "S-ferry",
            ("submitted", "70.25", mar(5, "10:00:00"), False), ("approved", "70.25", mar(6, "10:00:00"), False),
            ("approved", "71.75", mar(7, "10:00:00"), False), ("paid", "71.75", mar(8, "10:00:00"), False),
        ),
        *versions(
            "C-unpaid", "E-leaver", "S-inn",
            ("draft", "405.00", mar(5, "11:00:00"), False), ("submitted", "405.00", mar(5, "12:00:00"), False), ("rejected", "405.00", mar(6, "12:00:00"), False),
            ("submitted", "405.00", mar(7, "12:00:00"), False), ("approved", "405.00", mar(9, "12:00:00"), False),
        ),
        *versions("C-dropped", "E-nomad", None, ("draft", "9.99", mar(5, "13:00:00"), False), ("draft", "9.99", mar(5, "14:00:00"), True)),
    ]


def lines(log: _Log) -> list[tuple]:
    """Every kind of line change: each field, a deletion, and a line whose claim never came."""

    def line(key, claim, text, amount, category, receipt, updated, deleted=False):
        return (key, claim, text, Decimal(amount), "GBP", category, receipt), updated, deleted

    return [
        *_versions(log, [
            line("L-deck", "C-edited", "deck seat", "70.25", "sea", "r/1", mar(5, "10:00:01")),
            line("L-deck", "C-edited", "deck seat", "71.75", "sea", "r/1", mar(7, "10:00:01")),
            line("L-deck", "C-edited", "cabin seat", "71.75", "sea", "r/1", mar(7, "11:00:00")),
        ]),
        *_versions(log, [
            line("L-room", "C-unpaid", "two nights", "405.00", "rooms", "r/2", mar(5, "11:00:01")),
            line("L-room", "C-unpaid", "two nights", "405.00", "lodging", None, mar(6, "09:00:00")),
        ]),
        *_versions(log, [
            line("L-pen", "C-dropped", "pen", "9.99", "desk", "r/3", mar(5, "13:00:01")),
            line("L-pen", "C-dropped", "pen", "9.99", "desk", "r/3", mar(5, "14:00:01"), True),
        ]),
        *_versions(log, [line("L-stray", "C-missing", "map", "3.00", "desk", "r/4", mar(5, "15:00:00"))]),
    ]


def feed_rows() -> dict[str, list[tuple]]:
    log = _Log()
    return {
        EMPLOYEES.name: employees(log),
        SUPPLIERS.name: suppliers(log),
        CLAIMS.name: claims(log),
        LINE_ITEMS.name: lines(log),
    }


def write_feeds(spark: SparkSession, rows: dict[str, list[tuple]], root: str | None = None) -> str:
    """Writes each feed as one Parquet file ``<root>/<feed>.parquet`` and returns ``root``."""
    root = root or tempfile.mkdtemp(prefix="tidemark-feeds-")
    specs: dict[str, FeedSpec] = {s.name: s for s in (EMPLOYEES, SUPPLIERS, CLAIMS, LINE_ITEMS)}
    for name, data in rows.items():
        write_one(spark, specs[name], data, os.path.join(root, f"{name}.parquet"))
    return root


def write_one(spark: SparkSession, spec: FeedSpec, data: list[tuple], path: str) -> None:
    staging = tempfile.mkdtemp(prefix="tidemark-part-")
    spark.createDataFrame(data, spec.schema).coalesce(1).write.mode("overwrite").parquet(staging + "/out")
    part = [f for f in os.listdir(staging + "/out") if f.endswith(".parquet")][0]
    shutil.copyfile(os.path.join(staging, "out", part), path)
