"""Audit queries for the history tables, source tables and transaction feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nightledger.quality import histories, transactions
from nightledger.replay.capture import Capture
from nightledger.replay.sandbox import Sandbox
from nightledger.schemas import (
    CLIENTS,
    FACT_TRANSACTIONS,
    SOURCE_DIMENSIONS,
    STAGING_SCHEMAS,
    STG_TRANSACTIONS,
)
from nightledger.session import run_concurrently
from nightledger.sources.feeds import TRANSACTION_FEED
from nightledger.storage.scratch import checkpointed
from nightledger.storage.tables import OverwriteTable


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with overlapping versions, gaps, null bounds, or zero or multiple open versions."""
    return histories.find_integrity_violations(Capture(spark, data_dir).histories)


def dimension_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates, deletes and restores that the current load applies to the four dimensions."""
    capture = Capture(spark, data_dir)
    return histories.list_changes(capture.histories, capture.merged_histories())


def client_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client attribute change with its timestamp and old and new values."""
    return histories.list_attribute_changes(
        Capture(spark, data_dir).read(CLIENTS.history_table), CLIENTS
    )


def daily_dimension_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, changed and deleted keys per dimension for every day with transactions."""
    capture = Capture(spark, data_dir)
    return histories.count_daily_keys(
        capture.histories, capture.transactions.selectExpr("to_date(trans_date)")
    )


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source keys that are still missing or different in the warehouse after the current load."""
    capture = Capture(spark, data_dir)
    merge_results = run_concurrently(
        spark, [partial(capture.merged, dimension) for dimension in SOURCE_DIMENSIONS]
    )
    return histories.compare_with_sources(
        (dimension, capture.sources(dimension), merge_result.history)
        for dimension, merge_result in zip(SOURCE_DIMENSIONS, merge_results)
    )


def unresolved_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions with no valid card, terminal, account or client, by day and reason."""
    capture = Capture(spark, data_dir)
    return transactions.find_unresolved_references(
        capture.transactions, capture.histories
    )


def transaction_feed_reconciliation(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Count new, resent, late and conflicting rows per accepted file, and write the conflicts to ``path``."""
    capture = Capture(spark, data_dir)
    classified_df = checkpointed(
        transactions.classify_arrivals(
            capture.staged(TRANSACTION_FEED), capture.transactions
        )
    )
    conflicts_table = OverwriteTable(
        spark,
        path or Sandbox(capture).path("conflicts"),
        STAGING_SCHEMAS[STG_TRANSACTIONS],
    )
    conflicts_table.replace(classified_df.where("arrival = 'conflicting'"))
    return transactions.count_arrivals_per_file(
        classified_df, capture.marks[FACT_TRANSACTIONS].date()
    )
