from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from nightledger.operators.frames import create_local_df
from nightledger.operators.history import merge_changes, merge_snapshots, repair_history
from nightledger.plans.loading import load_changes
from nightledger.plans.maintenance import repair_stored_history
from nightledger.quality.histories import compare_with_sources
from nightledger.queries import audits_sql
from nightledger.queries.warehouse import resync_histories
from nightledger.replay.capture import Capture
from nightledger.schemas import (
    CARDS,
    CLIENTS,
    OPEN_END,
    SOURCE_DIMENSIONS,
    TERMINALS,
    build_schema,
)
from nightledger.storage.scratch import checkpointed
from nightledger.storage.warehouse import Warehouse
from tests.support import assert_same_rows, to_multiset, database_of, loaded_database_of

pytestmark = pytest.mark.usefixtures("side_by_side")

RUN_TIME = datetime(2024, 1, 31, 23, 59)


def start_of_day(day: int) -> datetime:
    return datetime(2024, 1, day)


def end_of_previous_day(day: int) -> datetime:
    return start_of_day(day) - timedelta(seconds=1)


def run_merge(spark, dimension, history, staged, source_keys):
    return merge_changes(
        create_local_df(spark, history, dimension.history_schema),
        create_local_df(spark, staged, dimension.staging_schema),
        create_local_df(
            spark, [(key,) for key in source_keys], build_schema(dimension.entity[0])
        ),
        dimension,
        RUN_TIME,
    )


def test_merge_handles_all_change_types_and_is_idempotent(spark):
    history = [
        (card, "A", start_of_day(5), OPEN_END, card == "back")
        for card in ("same", "moved", "gone", "back", "stale")
    ]
    staged = [
        ("new", "A", start_of_day(6)),
        ("same", "A", start_of_day(6)),
        ("moved", "B", start_of_day(6)),
        ("moved", None, start_of_day(8)),
        ("back", "A", start_of_day(7)),
        ("stale", "B", start_of_day(4)),
        (None, "A", start_of_day(9)),
    ]
    source_keys = ["new", "same", "moved", "back", "stale"]
    expected = [
        ("new", "A", start_of_day(6), OPEN_END, False),
        ("same", "A", start_of_day(5), OPEN_END, False),
        ("moved", "A", start_of_day(5), end_of_previous_day(6), False),
        ("moved", "B", start_of_day(6), end_of_previous_day(8), False),
        ("moved", None, start_of_day(8), OPEN_END, False),
        ("gone", "A", start_of_day(5), end_of_previous_day(9), False),
        ("gone", "A", start_of_day(9), OPEN_END, True),
        ("back", "A", start_of_day(5), end_of_previous_day(7), True),
        ("back", "A", start_of_day(7), OPEN_END, False),
        ("stale", "A", start_of_day(5), OPEN_END, False),
    ]
    merged_df, rejected_df = run_merge(spark, CARDS, history, staged, source_keys)
    assert_same_rows(merged_df, expected)
    expected_rejects = [("stale", "older than the open version"), (None, "no key")]
    assert_same_rows(rejected_df.select("card_num", "reason"), expected_rejects)
    assert_same_rows(
        run_merge(spark, CARDS, expected, staged, source_keys).history, expected
    )


def test_load_is_idempotent_but_reapplies_identical_batch_after_another_load(
    spark, tmp_path_factory
):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("replayed"))
    duplicate_open_versions = [
        ("K", "A", start_of_day(day), OPEN_END, False) for day in (2, 8)
    ]
    warehouse.replaced("cards_hist").replace(
        create_local_df(spark, duplicate_open_versions, CARDS.history_schema)
    )

    def load_batch(staged: list[tuple], source_keys: str) -> list[Counter]:
        source_keys_df = create_local_df(
            spark, [(key,) for key in source_keys], build_schema(CARDS.entity[0])
        )
        load_changes(
            warehouse,
            CARDS,
            create_local_df(spark, staged, CARDS.staging_schema),
            source_keys_df,
            RUN_TIME,
        )
        return [
            to_multiset(warehouse.read("cards_hist")),
            to_multiset(warehouse.rejects("stg_cards").read()),
        ]

    batch = [
        ("K", "B", start_of_day(5)),
        ("L", "A", start_of_day(3)),
        ("L", "B", start_of_day(4)),
    ]
    history, rejects = load_batch(batch, "KL")
    assert list(rejects) == [("K", "B", start_of_day(5), "older than the open version")]
    assert load_batch(batch, "KL") == [history, rejects]

    load_batch([], "KL")
    load_batch([("M", "A", start_of_day(9))], "KLM")
    assert ("M", "A", RUN_TIME, OPEN_END, True) in load_batch([], "KL")[0]


def test_resync_fixes_all_source_mismatches_without_changing_other_keys(spark, unruly):
    capture = Capture(spark, unruly)
    mismatched_keys = defaultdict(set)
    for history_table, key, *_ in (
        database_of(unruly).sql(audits_sql.SOURCE_MISMATCHES).fetchall()
    ):
        mismatched_keys[history_table].add(key)
    resynced_df = checkpointed(resync_histories(spark, unruly))
    for dimension in SOURCE_DIMENSIONS:
        history_df = resynced_df.where(f"history = '{dimension.history_table}'").select(
            dimension.history_schema.fieldNames()
        )
        history_df = history_df.withColumn(
            "effective_to", history_df.effective_to.cast("timestamp_ntz")
        )
        rows, source_df = to_multiset(history_df), capture.sources(dimension)
        loaded = to_multiset(
            loaded_database_of(unruly).sql(f"FROM {dimension.history_table}").fetchall()
        )
        assert (
            {row[0] for row in rows}
            == mismatched_keys[dimension.history_table]
            != set()
        )
        assert all(
            rows[row] == loaded[row]
            for row in loaded
            if row[0] in {r[0] for r in rows} and row[-2] != OPEN_END
        )
        assert all(
            row[-3] >= capture.run_time for row in rows - loaded if row[-2] == OPEN_END
        )
        remaining_mismatches = compare_with_sources(
            [(dimension, source_df, history_df)]
        ).collect()
        assert mismatched_keys[dimension.history_table].isdisjoint(
            row.business_key for row in remaining_mismatches
        )


def test_empty_batch_soft_deletes_at_later_of_run_time_and_version_start(spark):
    future_time = RUN_TIME + timedelta(days=1)
    history = [
        ("old", "A", start_of_day(5), OPEN_END, False),
        ("future", "A", future_time, OPEN_END, False),
    ]
    assert_same_rows(
        run_merge(spark, CARDS, history, [], []).history,
        [
            ("old", "A", start_of_day(5), RUN_TIME - timedelta(seconds=1), False),
            ("old", "A", RUN_TIME, OPEN_END, True),
            ("future", "A", future_time, OPEN_END, True),
        ],
    )


def test_null_to_blank_creates_new_version_for_cards_but_not_clients(spark):
    stored_client = (
        "C",
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        start_of_day(5),
        OPEN_END,
        False,
    )
    blank_client = (
        "C",
        "",
        "",
        "",
        datetime(1899, 1, 1).date(),
        "",
        None,
        "",
        start_of_day(6),
    )
    assert_same_rows(
        run_merge(spark, CLIENTS, [stored_client], [blank_client], ["C"]).history,
        [stored_client],
    )
    assert (
        run_merge(
            spark,
            CARDS,
            [("K", None, start_of_day(5), OPEN_END, False)],
            [("K", "", start_of_day(6))],
            ["K"],
        ).history.count()
        == 2
    )


def test_bulk_snapshot_merge_matches_incremental_merges(spark):
    rng = random.Random(0)
    history_rows = [
        (
            f"T{n}",
            "ATM",
            "A",
            None,
            start_of_day(rng.choice([1, 2, 3])),
            OPEN_END,
            n % 5 == 0,
        )
        for n in range(150)
    ]
    history_df = create_local_df(spark, history_rows, TERMINALS.history_schema)
    snapshot_rows = [
        (f"T{rng.randrange(200)}", "ATM", rng.choice("AAB"), None, start_of_day(day))
        for day in [2, 3, 4] * 200
    ]
    staged_df = create_local_df(spark, snapshot_rows, TERMINALS.staging_schema)

    bulk_merged_df = checkpointed(
        merge_snapshots(history_df, staged_df, TERMINALS).history
    )
    for day in (2, 3, 4, 30):
        history_df = checkpointed(
            merge_snapshots(
                history_df, staged_df.where(f"day(update_dt) = {day}"), TERMINALS
            ).history
        )
    assert_same_rows(history_df, bulk_merged_df)
    assert_same_rows(
        merge_snapshots(bulk_merged_df, staged_df, TERMINALS).history, bulk_merged_df
    )


def test_repair_produces_contiguous_history_and_is_idempotent(spark, unruly):
    repaired_df = checkpointed(
        repair_history(Capture(spark, unruly).histories.clients, CLIENTS).history
    )
    versions = repaired_df.orderBy("client_id", "effective_from").collect()
    for version, next_version in zip(versions, [*versions[1:], None]):
        has_next = (
            next_version is not None and next_version.client_id == version.client_id
        )
        assert version.effective_to == (
            next_version.effective_from - timedelta(seconds=1) if has_next else OPEN_END
        )
    rerun_df, rejected_df = repair_history(repaired_df, CLIENTS)
    assert_same_rows(rerun_df, versions)
    assert rejected_df.isEmpty()


def test_repair_quarantines_invalid_rows(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("repair")
    invalid_rows = {
        "no key": (None, "A", start_of_day(1), OPEN_END, False),
        "ends before it starts": ("K", "A", start_of_day(2), start_of_day(1), False),
    }
    warehouse = Warehouse(spark, base_dir / "warehouse")
    warehouse.replaced("cards_hist").replace(
        create_local_df(spark, invalid_rows.values(), CARDS.history_schema)
    )
    repair_stored_history(warehouse, CARDS, f"{base_dir}/aside")
    quarantined_df = spark.read.parquet(f"{base_dir}/aside").drop("write")
    assert_same_rows(
        quarantined_df, [(*row, reason) for reason, row in invalid_rows.items()]
    )
