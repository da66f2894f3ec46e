"""Micro-batch tests that feed streams a few synthetic rows or files at a time, including malformed ones."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nightledger import schemas
from nightledger.fraud.report import build_full_report
from nightledger.fraud.rules import Rule
from nightledger.operators.frames import create_local_df
from nightledger.operators.history import merge_snapshots
from nightledger.plans.reporting import ReportSettings
from nightledger.replay.capture import Capture
from nightledger.schemas import OPEN_END, TERMINALS
from nightledger.sources.feeds import TERMINAL_FEED
from nightledger.storage.tables import AppendTable, DailyTable
from nightledger.storage.warehouse import Warehouse, get_seed_paths
from nightledger.streaming import alerts, loads, reports
from nightledger.streaming.ingestion import IngestionTables
from nightledger.streaming.runner import Progress
from tests.support import (
    assert_same_rows,
    make_drop_folder,
    list_file_names,
    write_capture,
)
from tests.workbooks import build_workbook

pytestmark = pytest.mark.usefixtures("side_by_side")

ALWAYS_VALID = (datetime(2020, 1, 1), OPEN_END, False)
NOON = datetime(2024, 3, 1, 12)
# Card K belongs to passport PK, and so on. All contracts have expired.
SEED_TABLES = {
    "cards_hist": [(card, card, *ALWAYS_VALID) for card in "KL"],
    "accounts_hist": [
        (card, ALWAYS_VALID[0].date(), card, *ALWAYS_VALID) for card in "KL"
    ],
    "clients_hist": [
        (card, None, None, None, None, f"P{card}", None, None, *ALWAYS_VALID)
        for card in "KL"
    ],
    "terminals_hist": [
        (city, "POS", city, None, *ALWAYS_VALID) for city in ("home", "away")
    ],
}


def make_transaction(
    card: str,
    minute: int = 0,
    terminal: str = "home",
    result: str = "success",
    at: datetime = NOON,
) -> tuple:
    return (
        f"{card}{minute}",
        at + timedelta(minutes=minute),
        card,
        "payment",
        Decimal(1),
        result,
        terminal,
    )


class InputStream:
    """A Parquet-backed streaming source that tests append rows to."""

    def __init__(self, spark, folder: Path, schema=schemas.TRANSACTION_SCHEMA) -> None:
        folder.mkdir()
        self._folder = str(folder)
        self.stream: DataFrame = spark.readStream.schema(schema).parquet(self._folder)

    def send(
        self, rows: list[tuple], start_query: Callable[[], StreamingQuery]
    ) -> None:
        create_local_df(
            self.stream.sparkSession, rows, self.stream.schema
        ).write.parquet(self._folder, mode="append")
        start_query().awaitTermination()


def test_corrected_file_redelivered_under_same_name_is_loaded_once(
    spark, tmp_path_factory
):
    folder = tmp_path_factory.mktemp("redelivery")
    first_delivery = {
        "transactions_a.csv": b"h\n1;;5\n\xff",
        "transactions_10:30.gz": "h\n2\r;;7\n",
        "notes.txt": "x",
    }
    second_delivery = {
        "transactions_a.csv": "h\n1;;5\n",
        "transactions_10:30.gz": b"\x1f\x8b\x08",
    }
    for files in (first_delivery, second_delivery, {}):
        ingestion = IngestionTables(
            make_drop_folder(spark, folder, files), folder / "ingestion"
        )
        ingestion.start().awaitTermination()
    expected = [
        ("transactions_a.csv", 1, "rejected", 0, 0, "the file is not valid UTF-8"),
        ("transactions_a.csv", 2, "accepted", 1, 5, None),
        ("transactions_10:30.gz", 1, "accepted", 1, 7, None),
        ("transactions_10:30.gz", 2, "rejected", 0, 0, "the file is unreadable"),
        ("notes.txt", 1, "ignored", 0, 0, None),
    ]
    assert_same_rows(ingestion.deliveries(), expected)
    assert list_file_names(folder / "drop") == ["notes.txt", "transactions_10:30.gz"]


def test_multipart_snapshots_match_batch_load_with_multiple_open_versions(
    spark, tmp_path_factory
):
    folder = tmp_path_factory.mktemp("snapshots")
    history_rows = [
        (name, "POS", "old", None, *ALWAYS_VALID)
        for name in ("north", "south", "twice")
    ]
    history_rows.append(
        ("twice", "POS", "old", None, datetime(2024, 3, 2, 12), OPEN_END, False)
    )
    history_df = create_local_df(spark, history_rows, TERMINALS.history_schema)
    warehouse = Warehouse(spark, folder / "warehouse")
    staged_rows = []
    warehouse.replaced("terminals_hist").replace(history_df)
    for day, names in (
        (1, ["north"]),
        (1, ["south", "twice"]),
        (2, ["north", "twice"]),
    ):
        snapshot_rows = [[name, "POS", "new"] for name in names]
        staged_rows += [(*row, None, datetime(2024, 3, day)) for row in snapshot_rows]
        drop_folder = make_drop_folder(
            spark,
            folder,
            {
                f"terminals_{names[0]}_0{day}032024.xlsx": build_workbook(
                    [["id"], *snapshot_rows]
                )
            },
        )
        loads.start_load(
            drop_folder, TERMINAL_FEED, warehouse, Progress(folder / "progress")
        ).awaitTermination()
    batch_result = merge_snapshots(
        history_df,
        create_local_df(spark, staged_rows, TERMINALS.staging_schema),
        TERMINALS,
    )
    assert_same_rows(warehouse.read("terminals_hist"), batch_result.history)
    assert_same_rows(
        warehouse.rejects("stg_terminals").read().drop("file_name"),
        batch_result.rejected,
    )


def test_single_row_batch_screens_only_affected_card(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("report")
    warehouse = Warehouse(
        spark,
        folder / "warehouse",
        get_seed_paths(write_capture(folder / "stored", **SEED_TABLES)),
    )
    source = InputStream(spark, folder / "inbox")

    def start_query() -> StreamingQuery:
        return reports.start_fraud_report(
            source.stream, warehouse, Progress(folder / "progress")
        )

    source.send(
        [
            make_transaction("K"),
            make_transaction("L"),
            make_transaction("M", at=datetime(9999, 12, 31, 23, 59, 59)),
        ],
        start_query,
    )
    # Clear the account history so that any rescreened card has no contract and loses its existing hits.
    warehouse.replaced("accounts_hist").replace(
        warehouse.read("accounts_hist").where("false")
    )
    source.send([make_transaction("K", 5, "away")], start_query)
    expected = [(None, "different cities"), ("PL", "outdated contract")]
    assert_same_rows(warehouse.report.read().select("passport", "event_type"), expected)


def test_backdated_blacklist_entries_and_terminal_moves_update_reported_days(
    spark, tmp_path_factory
):
    folder = tmp_path_factory.mktemp("continuous")
    seed_folder = write_capture(
        folder / "stored",
        **SEED_TABLES,
        fact_transactions=[
            make_transaction("K"),
            make_transaction("K", 5, "away"),
            make_transaction("L"),
        ],
    )
    warehouse = Warehouse(spark, folder / "warehouse", get_seed_paths(seed_folder))
    late_files = {
        "passport_blacklist_03032024.xlsx": build_workbook(
            [["date"], ["2024-02-01", "PL"]]
        ),
        "terminals_01032024.xlsx": build_workbook(
            [["id"], ["home", "POS", "home"], ["away", "POS", "home"]]
        ),
    }
    for files, label in (
        ({"transactions.txt": "h\n9;2024-03-03 10:00:00"}, "different"),
        (late_files, "blacklist"),
    ):
        drop_folder = make_drop_folder(spark, folder, files)
        loads.start_warehouse_load(
            drop_folder, warehouse, Progress(folder / "progress")
        ).awaitTermination()
        assert {
            row.event_type.split()[0] for row in warehouse.report.read().collect()
        } == {"outdated", label}
    backfilled_df = build_full_report(
        warehouse.transactions.read(), ReportSettings().screening(warehouse)
    )
    assert_same_rows(warehouse.report.read(), backfilled_df)
    watermark_days = {
        name: watermark.day
        for name, watermark in warehouse.marks().items()
        if watermark.year == 2024
    }
    assert watermark_days == {
        "fact_transactions": 3,
        "fact_blacklist": 3,
        "terminals_hist": 1,
        "fraud_report": 1,
    }


def test_new_blacklist_entry_reads_only_matching_passport_bucket(
    spark, tmp_path_factory
):
    folder = tmp_path_factory.mktemp("blacklist")
    histories = Capture(
        spark, write_capture(folder / "stored", **SEED_TABLES)
    ).histories
    transaction_source = InputStream(spark, folder / "uses")
    blacklist_source = InputStream(spark, folder / "entries", schemas.BLACKLIST_SCHEMA)
    table = AppendTable(spark, folder / "alerts", schemas.ALERT_SCHEMA)
    config = Progress(folder / "progress")

    def start_query() -> StreamingQuery:
        return alerts.start_blacklist_alerts(
            transaction_source.stream,
            blacklist_source.stream,
            histories,
            table,
            f"{folder}/state",
            config,
        )

    transaction_source.send([make_transaction("L")], start_query)
    for file in (folder / "state" / "uses").rglob("part-*"):
        file.write_bytes(b"whoever opens this fails")
    transaction_source.send([make_transaction("K")], start_query)
    blacklist_source.send([("PK", datetime(2024, 1, 1))], start_query)
    assert_same_rows(table.read().select("card_num", "passport"), [("K", "PK")])


def test_single_row_batch_recomputes_only_affected_terminal(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("spikes")
    source = InputStream(spark, folder / "inbox")
    config = Progress(folder / "progress")
    spikes = DailyTable(
        spark, folder / "spikes", reports.REJECT_COUNT_SCHEMA, "window_day"
    )

    def make_query_starter(min_rejects: int) -> Callable[[], StreamingQuery]:
        return lambda: reports.start_reject_spikes(
            source.stream, spikes, f"{folder}/state", config, min_rejects
        )

    source.send(
        [make_transaction("K", 0, terminal, "reject") for terminal in ("home", "away")],
        make_query_starter(1),
    )
    # With this higher threshold, any recomputed terminal loses its spikes.
    source.send([make_transaction("K", 1, "home", "reject")], make_query_starter(9))
    assert_same_rows(spikes.read().select("terminal"), [("away",)] * 2)


def test_future_dated_row_does_not_evict_card_state(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("future")
    screening = Capture(
        spark, write_capture(folder / "stored", **SEED_TABLES)
    ).screening
    source = InputStream(spark, folder / "inbox")
    config = Progress(folder / "progress")
    table = AppendTable(spark, folder / "alerts", schemas.ALERT_SCHEMA)
    rule = Rule.DIFFERENT_CITIES

    def start_query() -> StreamingQuery:
        return alerts.start_behaviour_alerts(
            source.stream, screening, rule, table, f"{folder}/state", config
        )

    future_batch = [make_transaction("L", at=datetime(2094, 3, 1))]
    for batch in (
        [make_transaction("K")],
        future_batch,
        [make_transaction("K", 5, "away"), make_transaction("L", 5)],
        [make_transaction("L", 9, "away")],
    ):
        source.send(batch, start_query)
    assert_same_rows(table.read().select("trans_id"), [("K5",), ("L9",)])


def test_batch_screens_each_card_only_on_affected_days(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("days")
    warehouse = Warehouse(
        spark,
        folder / "warehouse",
        get_seed_paths(write_capture(folder / "stored", **SEED_TABLES)),
    )
    source = InputStream(spark, folder / "inbox")
    next_day = datetime(2024, 3, 2)
    last_second = next_day - timedelta(seconds=1)

    def start_query() -> StreamingQuery:
        return reports.start_fraud_report(
            source.stream, warehouse, Progress(folder / "progress")
        )

    source.send(
        [
            make_transaction("K"),
            make_transaction("K", at=next_day),
            make_transaction("L"),
            make_transaction("L", at=last_second),
        ],
        start_query,
    )
    # Clear the account history so that any rescreened (card, day) pair has no contract and loses its existing hits.
    warehouse.replaced("accounts_hist").replace(
        warehouse.read("accounts_hist").where("false")
    )
    source.send(
        [
            make_transaction("K", 5, "away"),
            make_transaction("L", 0, "away", at=next_day),
        ],
        start_query,
    )
    city_change_hits = [(NOON + timedelta(minutes=5), None), (next_day, None)]
    unchanged_hits = [(next_day, "PK"), (NOON, "PL"), (last_second, "PL")]
    assert_same_rows(
        warehouse.report.read().select("event_dt", "passport"),
        city_change_hits + unchanged_hits,
    )
