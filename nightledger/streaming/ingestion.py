"""Streaming ingestion from the drop folder, processing each file delivery exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nightledger.functions.literals import literal
from nightledger.functions.money import total
from nightledger.operators.frames import aggregate, over, union_all
from nightledger.schemas import (
    COUNT,
    FILE_AUDIT_SCHEMA,
    STAGING_SCHEMAS,
    STG_TRANSACTIONS,
    build_schema,
)
from nightledger.session import run_concurrently
from nightledger.sources.drop_folder import DropFolder
from nightledger.sources.feeds import TRANSACTION_FEED, Feed
from nightledger.sources.intake import IS_ACCEPTED, audit_files
from nightledger.storage.scratch import materialize_to_parquet
from nightledger.storage.tables import AppendTable
from nightledger.streaming.runner import Progress, parse_batch_number, start_batches


def start_multi_feed_ingest(
    drop: DropFolder,
    feeds: Sequence[Feed],
    audit_table: AppendTable,
    write_batch: Callable[[Mapping[Feed, DataFrame], str], None],
    config: Progress,
) -> StreamingQuery:
    """Validate new files, call ``write_batch(dfs_by_feed, tag)``, log results to ``audit_table``, then archive.

    A file redelivered under the same name is validated again. Rejected files stay in the drop folder,
    as do files that match no feed, which are logged as ignored.
    """

    def process_batch(batch: DataFrame, tag: str) -> None:
        files = batch.collect()
        if not files:
            return
        new_files_df = drop.listing(files)
        if audit_table.has_write(tag):
            drop.archive(
                audit_table.read()
                .join(new_files_df, ["path", "modified_ns"], "left_semi")
                .where(IS_ACCEPTED)
            )
            return
        matched_feeds = [
            feed
            for feed in feeds
            if any(file.file_name.startswith(feed.prefix) for file in files)
        ]
        intakes = run_concurrently(
            drop.spark,
            [partial(drop.intake, feed, files) for feed in matched_feeds or feeds],
        )
        # A file overwritten before it was read is deferred to the next batch.
        audit_df = materialize_to_parquet(
            audit_files(new_files_df.intersect(drop.listing()), intakes)
        )
        if matched_feeds:
            write_batch({intake.feed: intake.rows(audit_df) for intake in intakes}, tag)
        audit_table.append(_with_batch_number(audit_df, tag), tag)
        drop.archive(audit_df.where(IS_ACCEPTED))

    return start_batches(drop.arrivals(), config, process_batch)


def start_ingest(
    drop: DropFolder,
    feed: Feed,
    audit_table: AppendTable,
    write_batch: Callable[[DataFrame, str], None],
    config: Progress,
) -> StreamingQuery:
    """Run :func:`start_multi_feed_ingest` for one feed, passing its accepted rows to ``write_batch(df, tag)``."""
    return start_multi_feed_ingest(
        drop, [feed], audit_table, lambda dfs, tag: write_batch(dfs[feed], tag), config
    )


class IngestionTables:
    """Two tables under ``path``: rows from accepted transaction files and an audit log of every delivery."""

    def __init__(self, drop: DropFolder, path: str) -> None:
        self._drop, self._path = drop, path
        staging_schema = STAGING_SCHEMAS[STG_TRANSACTIONS]
        self.rows = AppendTable(
            drop.spark, f"{path}/rows", build_schema(*staging_schema, batch=COUNT)
        )
        self.audit = AppendTable(
            drop.spark, f"{path}/audit", build_schema(*FILE_AUDIT_SCHEMA, batch=COUNT)
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint."""

        def write_batch(df: DataFrame, tag: str) -> None:
            self.rows.append(_with_batch_number(df, tag), tag)

        config = Progress(f"{self._path}/progress", interval)
        return start_ingest(
            self._drop, TRANSACTION_FEED, self.audit, write_batch, config
        )

    def deliveries(self) -> DataFrame:
        """Return each file's deliveries, numbered from 1, with validation result and loaded row count and amount."""
        summary_df = aggregate(
            union_all([self.audit.read(), self.rows.read()]),
            ["file_name", "batch"],
            "max(status) AS status",
            "count_if(status IS NULL) AS loaded_rows",
            f"{total('amt')} AS loaded_amt",
            "max(reason) AS reason",
        )
        delivery_expr = f"row_number() {over(['file_name'], ['batch'])} AS delivery"
        return summary_df.selectExpr(
            "file_name", delivery_expr, "status", "loaded_rows", "loaded_amt", "reason"
        )


def _with_batch_number(df: DataFrame, tag: str) -> DataFrame:
    return df.selectExpr("*", f"{literal(parse_batch_number(tag))} AS batch")
