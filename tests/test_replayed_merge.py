"""Tests that a restarted load skips batches that are already committed. The card data is synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest

from nightledger.operators.frames import create_local_df
from nightledger.plans import loading
from nightledger.schemas import CARDS, OPEN_END
from nightledger.storage.warehouse import Warehouse
from tests.support import assert_same_rows


def test_committed_batch_is_not_merged_again(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, tmp_path)
    run_time = datetime(2024, 3, 1)
    staged_df = create_local_df(
        spark, [("K", "A", run_time), (None, "A", run_time)], CARDS.staging_schema
    )
    loading.load_changes(
        warehouse, CARDS, staged_df, staged_df.select("card_num").dropna(), run_time
    )
    monkeypatch.setattr(
        loading,
        "merge_changes",
        lambda *_, **__: pytest.fail("the batch was merged again"),
    )
    loading.load_changes(
        warehouse, CARDS, staged_df, staged_df.select("card_num").dropna(), run_time
    )
    assert_same_rows(
        warehouse.read(CARDS.history_table), [("K", "A", run_time, OPEN_END, False)]
    )
    assert warehouse.rejects(CARDS.staging_table).read().count() == 1
