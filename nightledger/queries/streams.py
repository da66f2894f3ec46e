"""Streaming jobs run against a replayed capture.

Input is delivered in batches. For each batch, the job restarts from its checkpoint, processes
the available data and stops. Each query returns the job's output table after the final batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from nightledger import schemas
from nightledger.fraud.rules import Rule
from nightledger.functions.literals import literal
from nightledger.functions.times import file_date
from nightledger.operators.frames import union_all
from nightledger.queries.warehouse import read_history_for_pandas
from nightledger.replay.arrivals import ArrivalBatches
from nightledger.replay.capture import Capture
from nightledger.replay.sandbox import Sandbox
from nightledger.sources.drop_folder import DropFolder
from nightledger.sources.feeds import (
    BLACKLIST_FEED,
    FEEDS,
    TERMINAL_FEED,
    TRANSACTION_FEED,
    Feed,
)
from nightledger.storage.tables import AppendTable, DailyTable
from nightledger.storage.warehouse import STORED_TABLES, Warehouse
from nightledger.streaming import alerts, loads, reports
from nightledger.streaming.ingestion import IngestionTables
from nightledger.streaming.runner import Progress

_IN_ORDER = (0, 1, 2)
_OUT_OF_ORDER = (0, 2, 1)


def stream_ingest_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each accepted transaction file exactly once across restarts and return the ingested rows."""
    sandbox = Sandbox(Capture(spark, data_dir))
    ingestion = IngestionTables(sandbox.drop, sandbox.path("ingestion"))
    for _ in _replay_file_batches(sandbox, TRANSACTION_FEED):
        ingestion.start().awaitTermination()
    return ingestion.rows.read().drop("batch")


def stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily transaction files as they arrive and return the rows appended to the fact table."""
    return _load_feed(
        Capture(spark, data_dir), TRANSACTION_FEED
    ).transactions.read_appended()


def stream_blacklist_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily blacklist workbooks as they arrive and return the appended passports."""
    return _load_feed(
        Capture(spark, data_dir), BLACKLIST_FEED
    ).blacklist.read_appended()


def stream_terminals_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge daily snapshots as they arrive and return the resulting terminal history."""
    return read_history_for_pandas(
        _load_feed(Capture(spark, data_dir), TERMINAL_FEED), schemas.TERMINALS
    )


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files from all three feeds as they arrive, keeping each day's fraud report up to date."""
    sandbox = Sandbox(Capture(spark, data_dir))
    sandbox.load_source_histories()
    for drop_folder in _replay_file_batches(sandbox, *FEEDS):
        loads.start_warehouse_load(
            drop_folder, sandbox.warehouse, _progress(sandbox)
        ).awaitTermination()
    return sandbox.warehouse.report.read()


def stream_fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the daily fraud report up to date as transactions arrive out of order."""
    sandbox = Sandbox(
        Capture(spark, data_dir), stored=STORED_TABLES - {schemas.FACT_TRANSACTIONS}
    )
    for stream in _replay_transaction_batches(sandbox, _OUT_OF_ORDER):
        reports.start_fraud_report(
            stream, sandbox.warehouse, _progress(sandbox)
        ).awaitTermination()
    return sandbox.warehouse.report.read()


def stream_document_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit expired-passport, blacklist and expired-contract alerts as transactions arrive."""
    sandbox = Sandbox(Capture(spark, data_dir))
    table = _alert_table(sandbox)
    for stream in _replay_transaction_batches(sandbox, _OUT_OF_ORDER):
        alerts.start_document_alerts(
            stream, sandbox.capture.screening, table, _progress(sandbox)
        ).awaitTermination()
    return table.read()


def stream_blacklist_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts by joining the transaction and blacklist streams, regardless of which side arrives first."""
    sandbox = Sandbox(Capture(spark, data_dir))
    capture = sandbox.capture
    table = _alert_table(sandbox)
    blacklist_batches = ArrivalBatches(capture.blacklist, "entry_dt", len(_IN_ORDER))
    for stream, batch_index in zip(
        _replay_transaction_batches(sandbox, _IN_ORDER), reversed(_IN_ORDER)
    ):
        blacklist_batches.deliver(batch_index)
        alerts.start_blacklist_alerts(
            stream,
            blacklist_batches.stream(),
            capture.histories,
            table,
            sandbox.path("state"),
            _progress(sandbox),
        ).awaitTermination()
    return table.read()


def stream_different_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert as soon as a card is used in a different city within an hour of its previous transaction."""
    return _stream_behaviour_alerts(
        Sandbox(Capture(spark, data_dir)), Rule.DIFFERENT_CITIES
    )


def stream_amount_guessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert as soon as a withdrawal succeeds after consecutive rejected attempts with decreasing amounts."""
    return _stream_behaviour_alerts(
        Sandbox(Capture(spark, data_dir)), Rule.AMOUNT_GUESSING
    )


def stream_terminal_reject_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20-minute windows in which a terminal has a high rejection rate, suggesting card testing or a fault."""
    sandbox = Sandbox(Capture(spark, data_dir))
    spikes = DailyTable(
        spark, sandbox.path("spikes"), reports.REJECT_COUNT_SCHEMA, "window_day"
    )
    for stream in _replay_transaction_batches(sandbox, _OUT_OF_ORDER):
        reports.start_reject_spikes(
            stream, spikes, sandbox.path("state"), _progress(sandbox)
        ).awaitTermination()
    return spikes.read().drop("window_day")


def _load_feed(capture: Capture, feed: Feed) -> Warehouse:
    sandbox = Sandbox(capture)
    for drop_folder in _replay_file_batches(sandbox, feed):
        loads.start_load(
            drop_folder, feed, sandbox.warehouse, _progress(sandbox)
        ).awaitTermination()
    return sandbox.warehouse


def _stream_behaviour_alerts(sandbox: Sandbox, rule: Rule) -> DataFrame:
    table = _alert_table(sandbox)
    screening = sandbox.capture.screening
    state_path = sandbox.path("state")
    for stream in _replay_transaction_batches(sandbox, _IN_ORDER):
        alerts.start_behaviour_alerts(
            stream, screening, rule, table, state_path, _progress(sandbox)
        ).awaitTermination()
    return table.read()


def _replay_transaction_batches(
    sandbox: Sandbox, batch_order: Sequence[int]
) -> Iterator[DataFrame]:
    """Deliver the stored transactions one batch at a time, yielding the streaming DataFrame after each batch."""
    batches = ArrivalBatches(
        sandbox.capture.transactions, "trans_date", len(batch_order)
    )
    for batch_index in batch_order:
        batches.deliver(batch_index)
        yield batches.stream()


def _replay_file_batches(sandbox: Sandbox, *feeds: Feed) -> Iterator[DropFolder]:
    """Deliver the files for ``feeds`` in date order, undated files last, yielding the drop folder after each date."""
    date_expr = file_date("file_name")
    feed_filter = " OR ".join(feed.owns_name for feed in feeds)
    file_names = union_all(
        sandbox.capture.raw(feed).where(feed.owns_name).select("file_name")
        for feed in feeds
    ).distinct()
    for (day,) in sorted(
        file_names.selectExpr(date_expr).distinct().collect(),
        key=lambda row: (row[0] is None, row[0]),
    ):
        date_filter = f"{date_expr} = {literal(day)}" if day else f"{date_expr} IS NULL"
        sandbox.deliver_files(
            {feed.kind for feed in feeds}, where=f"({feed_filter}) AND {date_filter}"
        )
        yield sandbox.drop


def _alert_table(sandbox: Sandbox) -> AppendTable:
    return AppendTable(sandbox.spark, sandbox.path("alerts"), schemas.ALERT_SCHEMA)


def _progress(sandbox: Sandbox) -> Progress:
    return Progress(sandbox.path("progress"))
