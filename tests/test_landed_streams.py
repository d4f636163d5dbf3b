"""Streams over feeds that land as folders of several files."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from tests.compare import rows_of_spark
from tests.fixture import feed_rows, write_feeds, write_one
from tidemark.plans import jobs
from tidemark.spec import CLAIMS, LINE_ITEMS


def land(spark, folder: str, part: int) -> None:
    """Adds every third row of the claim and line feeds as one more file in each feed's folder."""
    for spec in (CLAIMS, LINE_ITEMS):
        target = os.path.join(folder, f"{spec.name}.parquet")
        os.makedirs(target, exist_ok=True)
        write_one(spark, spec, feed_rows()[spec.name][part::3], os.path.join(target, f"part-{part}.parquet"))


@pytest.mark.parametrize("job", [
    jobs.incremental_history_append, jobs.close_intervals, jobs.streaming_audit_log, jobs.streaming_awaiting_payment, jobs.streaming_current_state,
])
def test_streams_read_the_files_in_a_feeds_folder(spark, scratch_dir, job):
    land(spark, scratch_dir, 0)
    land(spark, scratch_dir, 1)
    job(spark, scratch_dir)
    land(spark, scratch_dir, 2)
    whole = job(spark, write_feeds(spark, feed_rows()))
    assert whole.count() > 0 and Counter(rows_of_spark(job(spark, scratch_dir))) == Counter(rows_of_spark(whole))
