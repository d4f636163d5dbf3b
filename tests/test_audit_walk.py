"""The audit log and its reports against a plain walk over every entity's versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests.conftest import data_dir
from tidemark.plans import jobs
from tidemark.plans.expenses import Feeds
from tidemark.spec import CLAIMS, LINE_ITEMS


def all_true(*values):
    """SQL's AND: false wins, then unknown."""
    return False if False in values else None if None in values else True


def versions(rows, key):
    """Each entity's versions by business time (missing last), capture and log position."""
    found = defaultdict(list)
    for row in rows:
        found[row[key]].append(row)
    for group in found.values():
        group.sort(key=lambda r: (r.updated_at is None, r.updated_at or r._sdc_extracted_at, r._sdc_extracted_at, r._sdc_lsn))
    return found


def walk(claims, lines):
    approved, events = {}, []
    for kind, rows, key, fields in (
        ("claim", claims, "claim_id", ("status", "total_amount")),
        ("line_item", lines, "line_item_id", ("amount", "category", "description", "receipt_url")),
    ):
        for entity, group in versions(rows, key).items():
            before = None
            for now in group:
                said = []
                if before is None or before.updated_at is None:
                    said += [(now.claim_id, "added", None, None), (entity, "added", None, None)] if kind == "line_item" else []
                else:
                    said += [(entity, f, before[f], now[f]) for f in fields if before[f] != now[f]]
                if now._sdc_deleted_at and not (before and before._sdc_deleted_at):
                    said.append((entity, "deleted", None, None))
                events += [(now.claim_id, kind, who, what, *(None if v is None else str(v) for v in values), now.updated_at) for who, what, *values in said]
                if kind == "claim" and now.status == "approved" and not now._sdc_deleted_at and now.updated_at:
                    approved[entity] = min(now.updated_at, approved.get(entity, now.updated_at))
                before = now
    for claim, kind, who, what, old, new, at in events:
        first = approved.get(claim)
        paid = all_true(what == "status", None if old is None else old == "approved", None if new is None else new == "paid")
        yield claim, kind, who, what, old, new, at, first, all_true(first is not None, None if None in (first, at) else at > first), paid


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def walked(spark, request):
    feeds = Feeds.read(spark, data_dir(request.param))
    return data_dir(request.param), Counter(walk(feeds.of(CLAIMS).collect(), feeds.of(LINE_ITEMS).collect()))


COLUMNS = ("claim_id", "entity_type", "entity_id", "changed_field", "previous_value", "current_value", "valid_from", "first_approved_at", "changed_after_first_approval", "is_approved_to_paid")


@pytest.mark.parametrize("job", [jobs.fct_expense_claim_audit_log, jobs.incremental_audit_log, jobs.streaming_audit_log])
def test_audit_log(spark, walked, job):
    folder, expected = walked
    assert Counter(tuple(r) for r in job(spark, folder).select(*COLUMNS).collect()) == expected


def test_changes_after_approval(spark, walked):
    folder, events = walked
    late = Counter(e for e in events.elements() if e[8] and e[9] is False)
    found = jobs.changes_after_approval(spark, folder).select("claim_id", "entity_type", "changed_field", "previous_value", "current_value", "valid_from")
    assert Counter(tuple(r) for r in found.collect()) == Counter((e[0], e[1], *e[3:7]) for e in late.elements())
    claimant = {r.claim_id: r.employee_id for r in jobs.fct_expense_claims(spark, folder).collect()}
    edits = {r.employee_id: r.edits for r in jobs.post_approval_edits_by_employee(spark, folder).collect()}
    assert edits == Counter(claimant.get(e[0]) for e in late.elements())
