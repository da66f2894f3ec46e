"""Streaming loads from the drop folder into the warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from nightledger.fraud.mart import get_client_accounts, get_account_cards
from nightledger.operators.frames import aggregate, collect_distinct_days, union_all
from nightledger.operators.history import merge_snapshots
from nightledger.operators.periods import IS_OPEN
from nightledger.operators.skew import skew_aware_join, filter_by_keys
from nightledger.plans.loading import load_blacklist, load_transactions, store_revision
from nightledger.plans.marks import advance_watermarks
from nightledger.plans.reporting import ReportSettings
from nightledger.schemas import FLAG, TERMINALS, TEXT, TIME, build_schema
from nightledger.session import run_concurrently
from nightledger.sources.drop_folder import DropFolder
from nightledger.sources.feeds import (
    BLACKLIST_FEED,
    FEEDS,
    TERMINAL_FEED,
    TRANSACTION_FEED,
    Feed,
)
from nightledger.storage.scratch import materialize_to_parquet
from nightledger.storage.tables import OverwriteTable
from nightledger.storage.warehouse import Warehouse
from nightledger.streaming.ingestion import start_multi_feed_ingest
from nightledger.streaming.reports import IncrementalReportUpdater
from nightledger.streaming.runner import Progress

# Holds both terminal history versions (null update_dt) and snapshot rows (non-null update_dt).
_SNAPSHOT_STATE_SCHEMA = build_schema(
    *TERMINALS.history_schema, update_dt=TIME, file_name=TEXT, just_arrived=FLAG
)


def start_load(
    drop: DropFolder, feed: Feed, warehouse: Warehouse, progress: Progress
) -> StreamingQuery:
    """Load a feed into the warehouse in micro-batches, with the same semantics as the nightly run.

    Rows are deduplicated by transaction id or passport, keeping the row from the earliest batch.
    Terminal workbooks must arrive in date order; those for a single date may span several batches.
    """
    load_batch = partial(_load_feeds, warehouse, progress)
    return start_multi_feed_ingest(
        drop, [feed], warehouse.streamed_files(feed.prefix), load_batch, progress
    )


def start_warehouse_load(
    drop: DropFolder,
    warehouse: Warehouse,
    progress: Progress,
    settings: ReportSettings = ReportSettings(),
) -> StreamingQuery:
    """Load all three feeds as in :func:`start_load`, keeping the watermarks and daily reports up to date.

    The first batch backfills the report for all stored days. Later batches screen only the cards affected
    by their transactions, blacklist entries and terminal changes.
    """
    updater = IncrementalReportUpdater(warehouse, progress.state_path("hits"), settings)

    def load_batch(staged: Mapping[Feed, DataFrame], tag: str) -> None:
        _load_feeds(warehouse, progress, staged, tag)
        affected_df = (
            _get_affected_transactions(warehouse, staged, tag)
            if updater.has_begun()
            else warehouse.transactions.read()
        )
        days = updater.revise(affected_df, tag)
        advance_watermarks(
            warehouse, {feed.staging_table: df for feed, df in staged.items()}, days
        )

    return start_multi_feed_ingest(
        drop, FEEDS, warehouse.streamed_files("all"), load_batch, progress
    )


def _load_feeds(
    warehouse: Warehouse, progress: Progress, staged: Mapping[Feed, DataFrame], tag: str
) -> None:
    snapshot_state = OverwriteTable(
        warehouse.spark, progress.state_path("snapshots"), _SNAPSHOT_STATE_SCHEMA
    )
    loaders = {
        TRANSACTION_FEED: load_transactions,
        BLACKLIST_FEED: load_blacklist,
        TERMINAL_FEED: partial(_load_snapshot_rows, snapshot_state),
    }
    run_concurrently(
        warehouse.spark,
        [partial(loaders[feed], warehouse, df, tag) for feed, df in staged.items()],
    )


def _load_snapshot_rows(
    state: OverwriteTable, warehouse: Warehouse, staged: DataFrame, tag: str
) -> None:
    """Merge possibly partial snapshots into the terminal history.

    The state holds the snapshot rows for the latest dates and the history from before they were applied.
    Each new part is combined with those rows and merged into that base history, so terminals listed
    in one part are not treated as deleted by another.
    """
    if not (days := collect_distinct_days(staged, "update_dt")):
        return
    if not state.has_write(tag):
        incoming_df = staged.selectExpr("*", "true AS just_arrived")
        state.replace(
            union_all(
                [
                    _get_merge_base(state, warehouse, days[0]).drop("just_arrived"),
                    incoming_df,
                ]
            ),
            tag,
        )
    state_df = state.read()
    history_df = state_df.where("update_dt IS NULL").select(
        TERMINALS.history_schema.fieldNames()
    )
    revision = merge_snapshots(
        history_df, state_df.where("update_dt IS NOT NULL"), TERMINALS
    )
    store_revision(
        warehouse,
        TERMINALS,
        revision._replace(rejected=revision.rejected.where("just_arrived")),
        tag,
    )


def _get_merge_base(
    state: OverwriteTable, warehouse: Warehouse, first_new_day: date
) -> DataFrame:
    history_table = warehouse.replaced(TERMINALS.history_table)
    if not state.exists() or state.latest_write()[1] != history_table.latest_write()[1]:
        return history_table.read()
    state_df = state.read()
    if first_new_day <= collect_distinct_days(state_df, "update_dt")[-1]:
        return state_df
    # Earlier snapshots are complete, but a terminal keeps all its open versions until a snapshot
    # is dated at or after the latest version's effective_from.
    latest_snapshot_ts = state_df.selectExpr("max(update_dt)").scalar()
    pending_keys_df = (
        state_df.where(IS_OPEN)
        .where(col("effective_from") > latest_snapshot_ts)
        .select(TERMINALS.key)
        .distinct()
    )
    retained_df = filter_by_keys(
        state_df.where("update_dt IS NULL"), pending_keys_df, TERMINALS.key
    )
    return union_all(
        [
            retained_df,
            skew_aware_join(
                history_table.read(), pending_keys_df, TERMINALS.key, "left_anti"
            ),
        ]
    )


def _get_affected_transactions(
    warehouse: Warehouse, staged: Mapping[Feed, DataFrame], tag: str
) -> DataFrame:
    """The (card_num, trans_date) of the transactions that the batch brought, or that it may have put in a new light."""
    affected_dfs = [staged.get(TRANSACTION_FEED, warehouse.transactions.read_days([]))]
    entries_df = warehouse.blacklist.read_tagged(tag)
    if days := collect_distinct_days(entries_df, "entry_dt"):
        histories = warehouse.histories()
        cards_df = get_account_cards(
            get_client_accounts(
                filter_by_keys(histories.clients, entries_df, "passport_num"), histories
            ),
            histories,
        )
        affected_dfs.append(
            filter_by_keys(
                warehouse.transactions.read_since(days[0]),
                materialize_to_parquet(cards_df),
                "card_num",
            )
        )
    if TERMINAL_FEED in staged:
        changes_df = materialize_to_parquet(
            _get_city_changes(warehouse.replaced(TERMINALS.history_table), tag)
        )
        if days := collect_distinct_days(changes_df, "since"):
            affected_dfs.append(
                filter_by_keys(
                    warehouse.transactions.read_since(days[0]), changes_df, "terminal"
                )
            )
    return union_all(df.select("card_num", "trans_date") for df in affected_dfs)


def _get_city_changes(history_table: OverwriteTable, tag: str) -> DataFrame:
    """Return each ``terminal`` whose city history changed in write ``tag`` and the first affected time (``since``)."""
    boundaries_df = union_all(
        history_df.selectExpr(
            "*",
            f"stack(2, effective_from, {sign}, effective_to, {-sign}) AS (moment, step)",
        )
        for history_df, sign in (
            (history_table.read(), 1),
            (history_table.read(without=tag), -1),
        )
    )
    changes_df = aggregate(
        boundaries_df, ["terminal_id", "terminal_city", "moment"], "sum(step) AS step"
    ).where("step != 0")
    return aggregate(changes_df, ["terminal_id AS terminal"], "min(moment) AS since")
