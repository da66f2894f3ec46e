"""Tests that loads avoid unnecessary shuffles. The IDs and cards are synthetic."""

from __future__ import annotations

import re
from datetime import datetime

from nightledger.operators.appending import unseen_rows
from nightledger.operators.frames import create_local_df
from nightledger.operators.history import merge_changes
from nightledger.schemas import CARDS, OPEN_END, TRANSACTION_SCHEMA
from nightledger.storage.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    new_session,
    count_shuffles,
)


def batch(spark, *ids: int):
    return create_local_df(
        spark, [(str(n), *[None] * 6) for n in ids], TRANSACTION_SCHEMA
    )


def test_deduplication_shuffles_batch_once(spark_as_at_scale):
    new_rows_df = unseen_rows(
        batch(spark_as_at_scale, 2, 3, 3), batch(spark_as_at_scale, 1, 2), "trans_id"
    )
    assert count_shuffles(new_rows_df, "card_num") == 1
    assert re.search(
        r"row_number\(\), 1, Partial\n\n\(\d+\) Exchange",
        get_physical_plan(new_rows_df),
    )
    assert_same_rows(new_rows_df, batch(spark_as_at_scale, 3))


def test_id_index_is_not_built_when_batch_fits_bloom_filter(spark, tmp_path):
    session = new_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"})
    warehouse = Warehouse(session, tmp_path)
    warehouse.transactions.append(batch(session, 1, 2))
    assert_same_rows(
        warehouse.transaction_ids.unseen_rows(batch(session, 2, 3, 3)),
        batch(session, 3),
    )
    assert not (tmp_path / "index").exists()


def test_small_change_batch_uses_broadcast_join_with_large_history(spark):
    session = new_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"})
    run_time = datetime(2024, 3, 1)
    versions = [
        (str(n), "old", datetime(2020, 1, 1), OPEN_END, False) for n in range(5000)
    ]
    history_df = create_local_df(session, versions, CARDS.history_schema)
    staged_df = create_local_df(session, [("7", "new", run_time)], CARDS.staging_schema)
    merged_df = merge_changes(
        history_df, staged_df, history_df.select("card_num"), CARDS, run_time
    ).history
    assert "SortMergeJoin" not in get_physical_plan(merged_df)
    assert merged_df.count() == 5001
