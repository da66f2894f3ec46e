"""Tests for small-file compaction, using synthetic transactions."""

from __future__ import annotations

from datetime import datetime

from nightledger.operators.frames import create_local_df
from nightledger.schemas import TRANSACTION_SCHEMA
from nightledger.storage.tables import TransactionTable
from tests.support import assert_same_rows


def test_compacts_to_one_file_per_day_without_shuffle(spark, tmp_path):
    table = TransactionTable(spark, tmp_path)
    days = (datetime(2024, 1, 1), datetime(2024, 1, 2), None)
    rows = [(str(n), days[n % 3], *[None] * 5) for n in range(12)]
    for batch in (rows[:6], rows[6:]):
        table.append(create_local_df(spark, batch, TRANSACTION_SCHEMA))
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "compaction")
    try:
        assert table.compact()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_same_rows(table.read(), rows)
    assert len(table.read().inputFiles()) == len(days)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert {
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup("compaction")
    } == {1}
