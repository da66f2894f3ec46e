"""Warehouse load and repair queries."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from nightledger import schemas
from nightledger.functions.times import format_timestamp
from nightledger.operators.frames import create_local_df, union_all
from nightledger.plans.loading import load_blacklist, load_transactions
from nightledger.plans.maintenance import (
    count_published_rows,
    describe_tables,
    rebuild_transactions,
    repair_stored_history,
    resync_history,
)
from nightledger.plans.nightly import Step
from nightledger.plans.reporting import backfill_report
from nightledger.replay.capture import Capture
from nightledger.replay.sandbox import Sandbox
from nightledger.schemas import Dimension
from nightledger.session import run_concurrently
from nightledger.sources.feeds import BLACKLIST_FEED, TRANSACTION_FEED
from nightledger.storage.scratch import materialize_to_parquet
from nightledger.storage.warehouse import Warehouse


def nightly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly load end to end from input files and source tables, and return its report rows."""
    sandbox = Sandbox(Capture(spark, data_dir))
    sandbox.deliver_files()
    return sandbox.warehouse.report.read_days(sandbox.run_nightly_load())


def nightly_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target table's row count and watermark after a simulated failure, a restart and a rerun."""
    sandbox = Sandbox(Capture(spark, data_dir))
    sandbox.deliver_files()
    sandbox.run_nightly_load_until(Step.LOAD)
    sandbox.run_nightly_load()
    sandbox.run_nightly_load()
    return describe_tables(sandbox.warehouse, schemas.TARGET_SCHEMAS).drop("latest_dt")


def warehouse_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty warehouse, run the initial load and return each table's row count and watermark."""
    sandbox = Sandbox(Capture(spark, data_dir), stored=())
    sandbox.warehouse.create()
    sandbox.deliver_files()
    sandbox.run_nightly_load()
    return describe_tables(sandbox.warehouse).drop("latest_dt")


def advance_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven watermarks before and after the nightly run. The next run resumes from the new values."""
    sandbox = Sandbox(Capture(spark, data_dir))
    schema = schemas.build_schema(table_name=schemas.TEXT, previous_dt=schemas.TIME)
    previous_watermarks = create_local_df(
        spark, sandbox.warehouse.marks().items(), schema
    )
    sandbox.deliver_files()
    sandbox.run_nightly_load()
    watermarks = sandbox.warehouse.read(schemas.LOAD_WATERMARKS).join(
        previous_watermarks, "table_name"
    )
    return watermarks.select(
        "schema_name", "table_name", "previous_dt", "max_update_dt"
    )


def load_clients_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge this run's changes and deletes into the client history. Null and empty values compare as equal."""
    return _load_history(Capture(spark, data_dir), schemas.CLIENTS)


def load_accounts_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge this run's changes and deletes into the account history."""
    return _load_history(Capture(spark, data_dir), schemas.ACCOUNTS)


def load_cards_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge this run's new, reassigned and deleted cards into the card history."""
    return _load_history(Capture(spark, data_dir), schemas.CARDS)


def load_terminals_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending daily snapshots into the terminal history. Terminals missing from a snapshot are marked deleted."""
    return _load_history(Capture(spark, data_dir), schemas.TERMINALS)


def load_transaction_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one staged row per new transaction ID and return the full fact table."""
    sandbox = Sandbox(Capture(spark, data_dir))
    load_transactions(sandbox.warehouse, sandbox.capture.staged(TRANSACTION_FEED))
    return sandbox.warehouse.transactions.read()


def load_blacklist_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one staged row per new passport and return the full blacklist."""
    sandbox = Sandbox(Capture(spark, data_dir))
    load_blacklist(sandbox.warehouse, sandbox.capture.staged(BLACKLIST_FEED))
    return sandbox.warehouse.blacklist.read()


def rebuild_transaction_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the fact table, deduplicated by ID and partitioned by day, and return per-day rebuild statistics."""
    sandbox = Sandbox(Capture(spark, data_dir))
    return rebuild_transactions(
        sandbox.capture.transactions, sandbox.path("rebuilt"), sandbox.path("set_aside")
    )


def repair_clients_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the client history with no gaps or overlaps and one open version per client."""
    sandbox = Sandbox(Capture(spark, data_dir))
    repair_stored_history(sandbox.warehouse, schemas.CLIENTS, sandbox.path("set_aside"))
    return read_history_for_pandas(sandbox.warehouse, schemas.CLIENTS)


def resync_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resync the clients, accounts and cards missed by the incremental extract and return all their versions."""
    sandbox = Sandbox(Capture(spark, data_dir))

    def load_and_resync(dimension: Dimension) -> DataFrame:
        sandbox.load_history(dimension)
        source = sandbox.capture.sources(dimension)
        run_time = sandbox.capture.run_time
        versions = resync_history(sandbox.warehouse, dimension, source, run_time)
        return versions.selectExpr(f"'{dimension.history_table}' AS history", "*")

    resynced_df = union_all(
        run_concurrently(
            spark, [partial(load_and_resync, dim) for dim in schemas.SOURCE_DIMENSIONS]
        )
    )
    scd_columns = (
        "effective_from",
        f"{format_timestamp('effective_to')} AS effective_to",
        "deleted_flg",
    )
    return resynced_df.selectExpr(
        "* EXCEPT (effective_from, effective_to, deleted_flg)", *scd_columns
    )


def warehouse_sql_tables(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Count rows per day in each target table of ``database`` via SQL after two backfills, then after a nightly run."""
    sandbox = Sandbox(Capture(spark, data_dir))
    database = database or f"nightledger_{uuid.uuid4().hex}"
    sandbox.warehouse.publish(database)
    backfill_report(sandbox.warehouse)
    backfill_report(sandbox.warehouse)
    counts_by_phase = {
        "backfilled": materialize_to_parquet(count_published_rows(spark, database))
    }
    sandbox.deliver_files()
    sandbox.run_nightly_load()
    counts_by_phase["loaded"] = count_published_rows(spark, database)
    return union_all(
        counts.selectExpr(f"'{phase}' AS phase", "*")
        for phase, counts in counts_by_phase.items()
    )


def _load_history(capture: Capture, dimension: Dimension) -> DataFrame:
    sandbox = Sandbox(capture)
    sandbox.load_history(dimension)
    return read_history_for_pandas(sandbox.warehouse, dimension)


def read_history_for_pandas(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Read a history table with ``effective_to`` as a string, as the sentinel end date overflows pandas timestamps."""
    return warehouse.read(dimension.history_table).withColumn(
        "effective_to", expr(format_timestamp("effective_to"))
    )
