"""Command-line interface to create a warehouse, load it nightly or continuously, and maintain it."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from nightledger.plans.housekeeping import obsolete_folders, compact_and_vacuum
from nightledger.plans.maintenance import describe_tables, resync_history
from nightledger.plans.nightly import run_nightly_load
from nightledger.plans.reporting import (
    ReportSettings,
    backfill_report,
    write_latest_report,
)
from nightledger.schemas import SOURCE_DIMENSIONS
from nightledger.session import build_session
from nightledger.sources.database import Database
from nightledger.sources.drop_folder import DropFolder
from nightledger.sources.extracts import SourceSystem, parquet_sources
from nightledger.sources.feeds import FEEDS
from nightledger.storage.scratch import scratch_scope
from nightledger.storage.tables import TARGET_FILE_BYTES
from nightledger.storage.warehouse import Warehouse, get_seed_paths
from nightledger.streaming.loads import start_load, start_warehouse_load
from nightledger.streaming.runner import Progress

_FEEDS = {feed.prefix: feed for feed in FEEDS}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. On failure, the process exits with a traceback and a non-zero status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    seed_paths = get_seed_paths(options.seed) if options.seed else None
    options.run(
        Warehouse(spark or build_session(), options.warehouse, seed_paths), options
    )


def _create(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Create missing tables with their initial watermarks."""
    warehouse.create()


def _nightly(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load incoming files and source changes, and write the report for the loaded days."""
    drop_folder = DropFolder(warehouse.spark, options.drop, options.archive)
    run_nightly_load(
        drop_folder,
        _build_source_system(warehouse.spark, options),
        warehouse,
        options.run_time,
        _build_report_settings(options),
    )


def _watch(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load files as they arrive: either all feeds, keeping the report up to date, or a single feed."""
    drop_folder = DropFolder(warehouse.spark, options.drop, options.archive)
    stream_config = Progress(
        f"{warehouse.root}/progress/{options.feed or 'all'}", options.interval
    )
    if options.feed:
        start_load(
            drop_folder, _FEEDS[options.feed], warehouse, stream_config
        ).awaitTermination()
    else:
        start_warehouse_load(
            drop_folder, warehouse, stream_config, _build_report_settings(options)
        ).awaitTermination()


def _resync(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load the source rows that the nightly extracts have missed."""
    sources = _build_source_system(warehouse.spark, options)
    with scratch_scope(warehouse.spark):
        for dimension in SOURCE_DIMENSIONS:
            resync_history(warehouse, dimension, sources(dimension), options.run_time)


def _publish(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Register all tables as SQL views in the Spark catalog. Later loads keep the views up to date."""
    warehouse.publish(options.database)


def _report(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Regenerate the report starting from the latest loaded day."""
    write_latest_report(warehouse, _build_report_settings(options))


def _backfill(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rebuild the report for every stored day."""
    backfill_report(warehouse, _build_report_settings(options))


def _status(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Show each table's size and watermark."""
    describe_tables(warehouse).orderBy("table_name").show(truncate=False)


def _tidy(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Compact small files, then list the folders no longer referenced by any table."""
    for folder in compact_and_vacuum(warehouse, options.file_megabytes << 20):
        print(folder)


def _obsolete(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """List obsolete table, audit and scratch folders for a retention job to remove."""
    for folder in obsolete_folders(warehouse):
        print(folder)


def _build_source_system(
    spark: SparkSession, options: argparse.Namespace
) -> SourceSystem:
    if not options.sources.startswith("jdbc:"):
        return parquet_sources(spark, options.sources)
    jdbc_options = (
        json.loads(options.jdbc_options.read_text()) if options.jdbc_options else {}
    )
    return Database(
        spark, options.sources, jdbc_options, prefix=options.table_prefix
    ).source


def _build_report_settings(options: argparse.Namespace) -> ReportSettings:
    return ReportSettings(look_back=timedelta(seconds=options.look_back))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="nightledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler in (
        _create,
        _nightly,
        _watch,
        _report,
        _backfill,
        _resync,
        _publish,
        _status,
        _tidy,
        _obsolete,
    ):
        command = subparsers.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        command.set_defaults(run=handler, seed=None)
        command.add_argument(
            "--warehouse", required=True, help="folder of the warehouse"
        )
        if handler is _create:
            command.add_argument(
                "--seed",
                help="folder of exported tables, <table>.parquet, that it starts from",
            )
        if handler in (_nightly, _watch, _report, _backfill):
            command.add_argument(
                "--look-back",
                type=int,
                default=1,
                help="seconds before midnight that a day sees",
            )
        if handler in (_nightly, _watch):
            command.add_argument(
                "--drop", required=True, help="folder of the dropped files"
            )
            command.add_argument(
                "--archive", required=True, help="folder to which loaded files move"
            )
        if handler is _watch:
            command.add_argument(
                "--feed",
                choices=_FEEDS,
                help="what the files' names start with (default: all)",
            )
            command.add_argument(
                "--interval",
                help="such as '1 minute' (default: load what is there, then stop)",
            )
        if handler is _publish:
            command.add_argument(
                "--database",
                required=True,
                help="name of the database that holds the views",
            )
        if handler is _tidy:
            command.add_argument(
                "--file-megabytes",
                type=int,
                default=TARGET_FILE_BYTES >> 20,
                help="size of merged files",
            )
        if handler in (_nightly, _resync):
            _add_source_options(command)
    return parser


def _add_source_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--sources",
        required=True,
        help="JDBC URL, or folder with source_<dimension>.parquet",
    )
    command.add_argument(
        "--jdbc-options",
        type=Path,
        help="JSON file of JDBC options, such as user and password",
    )
    command.add_argument(
        "--table-prefix",
        default="",
        help="what precedes the source tables' names, such as a schema",
    )
    command.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now().replace(microsecond=0),
        help="the time given to deletes when nothing else changed (default: now)",
    )
