"""Load the staging layer with the current run's file rows, source changes and key snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nightledger.schemas import SOURCE_DIMENSIONS, TERMINALS, Dimension
from nightledger.session import run_concurrently
from nightledger.sources.database import Database
from nightledger.sources.drop_folder import DropFolder
from nightledger.sources.extracts import (
    SourceSystem,
    extract_changed_rows,
    extract_key_snapshot,
)
from nightledger.sources.feeds import FEEDS, TERMINAL_FEED, Feed
from nightledger.sources.intake import FeedBatch, audit_files
from nightledger.storage.warehouse import Warehouse


def refresh_staging(
    drop: DropFolder, sources: SourceSystem, warehouse: Warehouse
) -> None:
    """Overwrite the six staging tables, the four key snapshots and the file audit."""
    watermarks = warehouse.marks()
    extract_tasks = (
        partial(
            stage_source,
            sources(dimension),
            warehouse,
            dimension,
            watermarks[dimension.history_table],
        )
        for dimension in SOURCE_DIMENSIONS
    )
    run_concurrently(
        warehouse.spark, [partial(stage_files, drop, warehouse), *extract_tasks]
    )


def stage_files(
    drop: DropFolder, warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Validate the drop folder's files and overwrite each feed's staging table with rows from its accepted files.

    The folder is listed once, so a file that arrives mid-run is deferred entirely to the next run.
    """
    files = drop.list_files()
    batches = run_concurrently(
        warehouse.spark, [partial(drop.intake, feed, files) for feed in feeds]
    )
    warehouse.file_audit.replace(audit_files(drop.listing(files), batches))
    audit = warehouse.file_audit.read()
    run_concurrently(
        warehouse.spark,
        [partial(_stage_feed, batch, audit, warehouse) for batch in batches],
    )


def stage_source(
    source: DataFrame, warehouse: Warehouse, dimension: Dimension, mark: datetime
) -> None:
    """Overwrite a dimension's staging table and key snapshot.

    The keys are read after the changes, so a row inserted between the reads cannot be staged and appear deleted.
    """
    warehouse.replaced(dimension.staging_table).replace(
        extract_changed_rows(source, dimension, mark)
    )
    warehouse.replaced(dimension.keys_table).replace(
        extract_key_snapshot(source, dimension)
    )


def stage_source_in_database(
    source: DataFrame, staging: Database, dimension: Dimension, mark: datetime
) -> None:
    """Equivalent of :func:`stage_source` for a database-backed staging layer."""
    staging.replace(
        dimension.staging_table, extract_changed_rows(source, dimension, mark)
    )
    staging.replace(dimension.keys_table, extract_key_snapshot(source, dimension))


def _stage_feed(intake: FeedBatch, audit: DataFrame, warehouse: Warehouse) -> None:
    table = warehouse.replaced(intake.feed.staging_table)
    table.replace(intake.rows(audit))
    if intake.feed is TERMINAL_FEED:
        staged_df = table.read()
        latest_df = staged_df.where(
            col("update_dt") == staged_df.selectExpr("max(update_dt)").scalar()
        )
        warehouse.replaced(TERMINALS.keys_table).replace(
            extract_key_snapshot(latest_df, TERMINALS)
        )
