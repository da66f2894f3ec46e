"""Idempotent loads from staging into the history and fact tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from nightledger.operators.appending import unseen_rows
from nightledger.operators.frames import compute_fingerprint
from nightledger.operators.history import (
    HistoryRevision,
    merge_changes,
    merge_snapshots,
)
from nightledger.schemas import (
    SOURCE_DIMENSIONS,
    STG_BLACKLIST,
    STG_TRANSACTIONS,
    TERMINALS,
    Dimension,
)
from nightledger.session import run_concurrently
from nightledger.storage.tables import AppendTable
from nightledger.storage.warehouse import Warehouse


def load_staged(warehouse: Warehouse, run_time: datetime) -> None:
    """Merge the staging layer into the four history tables and append it to the two fact tables."""
    run_concurrently(
        warehouse.spark,
        [
            *(
                partial(load_source_changes, warehouse, dimension, run_time)
                for dimension in SOURCE_DIMENSIONS
            ),
            partial(load_terminals, warehouse, warehouse.read(TERMINALS.staging_table)),
            partial(load_transactions, warehouse, warehouse.read(STG_TRANSACTIONS)),
            partial(load_blacklist, warehouse, warehouse.read(STG_BLACKLIST)),
        ],
    )


def load_source_changes(
    warehouse: Warehouse, dimension: Dimension, run_time: datetime
) -> None:
    """Merge a source dimension's staging table and key snapshot into its history."""
    staged = warehouse.read(dimension.staging_table)
    source_keys = warehouse.read(dimension.keys_table)
    load_changes(warehouse, dimension, staged, source_keys, run_time)


def load_changes(
    warehouse: Warehouse,
    dimension: Dimension,
    staged: DataFrame,
    source_keys: DataFrame,
    run_time: datetime,
) -> None:
    """Merge changed rows into a dimension's history and soft-delete keys missing from ``source_keys``."""
    merge = partial(
        merge_changes,
        staged=staged,
        source_keys=source_keys,
        dimension=dimension,
        run_time=run_time,
    )
    _merge_idempotently(
        warehouse, dimension, merge, compute_fingerprint(staged, source_keys)
    )


def load_terminals(warehouse: Warehouse, staged: DataFrame) -> None:
    """Merge daily snapshots into the terminal history."""
    _merge_idempotently(
        warehouse,
        TERMINALS,
        partial(merge_snapshots, staged=staged, dimension=TERMINALS),
        compute_fingerprint(staged),
    )


def store_revision(
    warehouse: Warehouse,
    dimension: Dimension,
    revision: HistoryRevision,
    tag: str | None = None,
) -> None:
    """Overwrite the history table with the merged history and log the rejected rows."""
    run_concurrently(
        warehouse.spark,
        [
            partial(
                warehouse.replaced(dimension.history_table).replace,
                revision.history,
                tag,
            ),
            partial(
                warehouse.rejects(dimension.staging_table).append,
                revision.rejected,
                tag,
            ),
        ],
    )


def load_transactions(
    warehouse: Warehouse, staged: DataFrame, tag: str | None = None
) -> None:
    """Append new transactions, deduplicated by ``trans_id`` across all days. Reject rows with a null ID."""
    id_index = warehouse.transaction_ids
    _load_facts(
        id_index.table,
        id_index.unseen_rows,
        warehouse.rejects(STG_TRANSACTIONS),
        staged,
        tag,
    )


def load_blacklist(
    warehouse: Warehouse, staged: DataFrame, tag: str | None = None
) -> None:
    """Append each newly blacklisted passport with its earliest date. Reject rows with a null passport number."""
    filter_new_rows = partial(
        unseen_rows, stored=warehouse.blacklist.read(), key="passport_num"
    )
    _load_facts(
        warehouse.blacklist,
        filter_new_rows,
        warehouse.rejects(STG_BLACKLIST),
        staged,
        tag,
    )


def _merge_idempotently(
    warehouse: Warehouse,
    dimension: Dimension,
    merge: Callable[[DataFrame], HistoryRevision],
    batch: str,
) -> None:
    """Merge a batch, tagging both writes with the ``batch`` fingerprint so that a replay skips completed writes.

    Only the most recently written batch counts as a replay. After a different batch, the same rows are treated as new.
    """
    history = warehouse.replaced(dimension.history_table)
    reject_log = warehouse.rejects(dimension.staging_table)
    write_number, tag = history.latest_write()
    tag = tag if tag.startswith(batch) else f"{batch}-{write_number}"
    if history.has_write(tag) and reject_log.has_write(tag):
        # Storing the revision again writes no data but refreshes the views, which a crash may have left stale.
        revision = HistoryRevision(history.read(), reject_log.read())
    else:
        merged, rejected = merge(history.read(without=tag))
        revision = HistoryRevision(
            merged, _exclude_logged_rejects(rejected, reject_log)
        )
    store_revision(warehouse, dimension, revision, tag)


def _load_facts(
    fact_table: AppendTable,
    filter_new_rows: Callable[[DataFrame], DataFrame],
    reject_log: AppendTable,
    staged: DataFrame,
    tag: str | None,
) -> None:
    columns = fact_table.schema.fieldNames()
    null_key_rows = staged.where(f"{columns[0]} IS NULL").selectExpr(
        "*", "'no key' AS reason"
    )
    run_concurrently(
        fact_table.spark,
        [
            lambda: fact_table.append(
                filter_new_rows(staged.selectExpr(*columns)), tag
            ),
            # Streaming loads detect replays by tag, which avoids reading the reject log for every micro-batch.
            lambda: reject_log.append(
                (
                    null_key_rows
                    if tag
                    else _exclude_logged_rejects(null_key_rows, reject_log)
                ),
                tag,
            ),
        ],
    )


def _exclude_logged_rejects(rejected: DataFrame, reject_log: AppendTable) -> DataFrame:
    """Drop rejects logged by an earlier load, since an uncorrected source row is extracted again every night."""
    if not reject_log.exists():
        return rejected
    row_struct = f"struct({', '.join(reject_log.schema.fieldNames())}) AS content"
    return rejected.selectExpr("*", row_struct).join(
        reject_log.read().distinct().selectExpr(row_struct), "content", "left_anti"
    )
