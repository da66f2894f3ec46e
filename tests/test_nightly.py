"""End-to-end tests for the nightly load's outputs and failure recovery."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from nightledger import schemas
from nightledger.plans.housekeeping import compact_and_vacuum_with_stats
from nightledger.plans.nightly import Step, run_nightly_load
from nightledger.plans.reporting import write_latest_report
from nightledger.queries import audits, fraud, fraud_sql, ingestion_sql, warehouse
from nightledger.replay.capture import Capture
from nightledger.replay.sandbox import Sandbox
from nightledger.sources.extracts import parquet_sources
from nightledger.storage.warehouse import STORED_TABLES, Warehouse
from tests import workbooks
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_multiset,
    database_of,
    list_file_names,
    loaded_database_of,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

EXPECTED_REPORT_SQL = f"""
SELECT * FROM ({fraud_sql.BACKFILLED_REPORT})
WHERE report_dt IN (SELECT trans_date::DATE FROM ({ingestion_sql.STAGED_TRANSACTIONS}))"""

EXPECTED_TABLE_SQL = {
    **{
        name: f"SELECT * FROM {name}"
        for name in (*STORED_TABLES, "stg_terminals", "stg_blacklist")
    },
    **{
        dimension.staging_table: ingestion_sql.changed_rows_sql(dimension)
        for dimension in schemas.SOURCE_DIMENSIONS
    },
    **{
        dimension.keys_table: f"""SELECT DISTINCT {dimension.key} FROM ({ingestion_sql.cleaned_source_sql(dimension)})
                                  WHERE {dimension.key} IS NOT NULL"""
        for dimension in schemas.SOURCE_DIMENSIONS
    },
    "stg_terminals_del": """SELECT DISTINCT terminal_id FROM stg_terminals
                            WHERE terminal_id IS NOT NULL AND update_dt = (SELECT max(update_dt) FROM stg_terminals)""",
    "stg_transactions": ingestion_sql.STAGED_TRANSACTIONS,
    "fraud_report": EXPECTED_REPORT_SQL,
    "load_marks": "SELECT * FROM range(7)",
}
WATERMARK_CANDIDATE_SQL = {
    **{
        dimension.history_table: f"SELECT max(effective_from) FROM {dimension.history_table} WHERE NOT deleted_flg"
        for dimension in schemas.DIMENSIONS
    },
    "fact_transactions": f"SELECT max(trans_date::DATE) FROM ({ingestion_sql.STAGED_TRANSACTIONS})",
    "fact_blacklist": "SELECT max(update_dt) FROM stg_blacklist",
    "fraud_report": f"SELECT max(report_dt) FROM ({EXPECTED_REPORT_SQL})",
}


def query_scalar_after_load(capture_dir: str, query: str):
    return loaded_database_of(capture_dir).sql(query).fetchall()[0][0]


def count_rows_after_load(capture_dir: str, table: str) -> int:
    return query_scalar_after_load(
        capture_dir, f"SELECT count(*) FROM ({EXPECTED_TABLE_SQL[table]})"
    )


def get_watermarks_after_load(capture_dir: str) -> dict[str, datetime]:
    return {
        name: query_scalar_after_load(
            capture_dir,
            f"SELECT greatest({ingestion_sql.watermark_sql(name)}, ({candidate_sql}))",
        )
        for name, candidate_sql in WATERMARK_CANDIDATE_SQL.items()
    }


def assert_fully_loaded(target_warehouse: Warehouse, capture_dir: str) -> None:
    for name in schemas.TARGET_SCHEMAS:
        assert_matches_sql(
            target_warehouse.read(name),
            loaded_database_of(capture_dir),
            EXPECTED_TABLE_SQL[name],
        )
    assert target_warehouse.marks() == get_watermarks_after_load(capture_dir)


def read_reject_logs(target_warehouse: Warehouse) -> dict[str, Counter]:
    return {
        name: to_multiset(target_warehouse.rejects(name).read())
        for name in schemas.STAGING_SCHEMAS
        if not name.endswith("_del")
    }


def get_local_path(sandbox: Sandbox, name: str) -> Path:
    return Path(sandbox.path(name).removeprefix("file:"))


def test_nightly_load_reports_staged_dates(spark, sample):
    assert_matches_sql(
        warehouse.nightly_load(spark, sample),
        loaded_database_of(sample),
        EXPECTED_REPORT_SQL,
    )


def test_advance_watermarks_returns_old_and_new_values(spark, unruly):
    before = Capture(spark, unruly).marks
    expected = [
        ("public", name, before[name], watermark)
        for name, watermark in get_watermarks_after_load(unruly).items()
    ]
    assert before["accounts_hist"] == datetime(1899, 1, 1)
    assert_same_rows(warehouse.advance_watermarks(spark, unruly), expected)


def test_restarted_load_matches_uninterrupted_load(spark, sample):
    expected = [
        (name, count_rows_after_load(sample, name), watermark)
        for name, watermark in get_watermarks_after_load(sample).items()
    ]
    assert_same_rows(warehouse.nightly_load_restart(spark, sample), expected)


def test_interrupted_runs_do_not_lose_or_duplicate_data(spark, unruly):
    sandbox = Sandbox(Capture(spark, unruly))
    sandbox.deliver_files()
    delivered_files = list_file_names(get_local_path(sandbox, "drop"))

    sandbox.run_nightly_load_until(Step.LOAD)
    assert list_file_names(get_local_path(sandbox, "drop")) == delivered_files
    assert sandbox.warehouse.marks() == sandbox.capture.marks
    assert sandbox.warehouse.report.read().isEmpty()
    reject_logs = read_reject_logs(sandbox.warehouse)
    assert (
        len(reject_logs) == 6
        and reject_logs["stg_transactions"]
        and reject_logs["stg_clients"]
    )

    sandbox.run_nightly_load_until(Step.MARK)
    assert_fully_loaded(sandbox.warehouse, unruly)
    accepted_files = sorted(
        row.file_name for row in sandbox.warehouse.loaded_files.read().collect()
    )
    sandbox.drop.archive(
        sandbox.warehouse.loaded_files.read().where("file_name LIKE '%north%'")
    )

    assert sandbox.run_nightly_load() == []
    assert_fully_loaded(sandbox.warehouse, unruly)
    assert read_reject_logs(sandbox.warehouse) == reject_logs
    assert list_file_names(get_local_path(sandbox, "archive")) == accepted_files
    assert list_file_names(get_local_path(sandbox, "drop")) == sorted(
        set(delivered_files) - set(accepted_files)
    )

    compaction_stats = compact_and_vacuum_with_stats(sandbox.warehouse).collect()
    assert sum(row.files_after for row in compaction_stats) < sum(
        row.files_before for row in compaction_stats
    )
    assert_fully_loaded(sandbox.warehouse, unruly)
    assert read_reject_logs(sandbox.warehouse) == reject_logs
    tables = sandbox.warehouse.all_tables()
    assert not any(table.obsolete_folders() or table.compact() for table in tables)


def test_failed_step_raises_without_archiving_files_or_advancing_watermarks(
    spark, unruly
):
    sandbox = Sandbox(Capture(spark, unruly))
    sandbox.deliver_files()
    missing_sources = parquet_sources(spark, sandbox.path("nowhere"))
    with pytest.raises(AnalysisException):
        run_nightly_load(
            sandbox.drop, missing_sources, sandbox.warehouse, sandbox.capture.run_time
        )
    assert list_file_names(get_local_path(sandbox, "archive")) == []
    assert sandbox.warehouse.marks() == sandbox.capture.marks


@pytest.fixture(scope="module")
def without_warehouse(sample, tmp_path_factory) -> str:
    """Copy the sample's input files and source tables into a capture with empty warehouse tables."""
    capture_dir = tmp_path_factory.mktemp("first")
    for name in (
        "drop_lines",
        "drop_workbooks",
        "source_clients",
        "source_accounts",
        "source_cards",
        *STORED_TABLES,
    ):
        table = pq.read_table(f"{sample}/{name}.parquet")
        pq.write_table(
            table.schema.empty_table() if name in STORED_TABLES else table,
            capture_dir / f"{name}.parquet",
        )
    return str(capture_dir)


def test_initial_load_populates_all_tables(spark, sample, without_warehouse):
    watermarks = get_watermarks_after_load(without_warehouse)
    expected = [
        (name, count_rows_after_load(without_warehouse, name), watermarks.get(name))
        for name in EXPECTED_TABLE_SQL
    ]
    assert len(expected) == 18
    assert_same_rows(warehouse.warehouse_first_load(spark, sample), expected)


@pytest.mark.parametrize("night", ["sample", "unruly"])
def test_restatement_matches_diff_of_full_reports(nights, night):
    spark, capture_dir = nights[night]
    report_sql = f"{fraud_sql.BACKFILLED_REPORT} AND report_dt <= {ingestion_sql.watermark_sql('fact_transactions')}"
    before, after = (
        to_multiset(get_database(capture_dir).sql(report_sql).fetchall())
        for get_database in (database_of, loaded_database_of)
    )
    expected = [
        (*row, before[row], after[row])
        for row in before | after
        if before[row] != after[row]
    ]
    assert expected
    assert_same_rows(fraud.fraud_report_restatement(spark, capture_dir), expected)


def test_latest_report_overwrites_only_affected_dates(spark, sample):
    target_warehouse = Sandbox(Capture(spark, sample)).warehouse
    old_rows = [
        (None, None, None, None, "stale", date(2024, 2, day)) for day in (26, 27, 28)
    ]
    target_warehouse.report.replace_days(
        spark.createDataFrame(old_rows, schemas.REPORT_SCHEMA), []
    )
    write_latest_report(target_warehouse)
    assert_same_rows(
        target_warehouse.report.read(),
        [old_rows[0], *database_of(sample).sql(fraud_sql.LATEST_REPORT).fetchall()],
    )


def test_latest_report_advances_its_watermark(spark, sample):
    target_warehouse = Sandbox(
        Capture(spark, sample), stored=STORED_TABLES - {"load_marks"}
    ).warehouse
    target_warehouse.raise_marks({"fact_transactions": datetime(2024, 2, 27)})
    write_latest_report(target_warehouse)
    assert target_warehouse.marks()["fraud_report"] == datetime(2024, 2, 27)


def test_sql_tables_reflect_backfills_and_nightly_load(spark, unruly):
    staged_dates_sql = (
        f"SELECT DISTINCT trans_date::DATE FROM ({ingestion_sql.STAGED_TRANSACTIONS})"
    )
    reported_days = {
        day for (day,) in database_of(unruly).sql(staged_dates_sql).fetchall()
    }
    time_cols = {
        name: "effective_from" for name in STORED_TABLES if name.endswith("_hist")
    }
    table_dates_sql = " UNION ALL ".join(
        f"SELECT '{name}', {time_col}::DATE FROM {name}"
        for name, time_col in (
            time_cols
            | {"fact_transactions": "trans_date", "fact_blacklist": "entry_dt"}
        ).items()
    )
    table_dates_sql += f" UNION ALL SELECT 'fraud_report', report_dt FROM ({fraud_sql.BACKFILLED_REPORT})"
    before, after = (
        to_multiset(get_database(unruly).sql(table_dates_sql).fetchall())
        for get_database in (database_of, loaded_database_of)
    )
    for name, day in before | after:
        if name == "fraud_report" and day not in reported_days:
            after[name, day] = before[name, day]
    counts_by_phase = {"backfilled": before, "loaded": +after}
    expected = [
        (phase, *key, count)
        for phase, counts in counts_by_phase.items()
        for key, count in counts.items()
    ]
    assert_same_rows(warehouse.warehouse_sql_tables(spark, unruly), expected)


def test_reconciliation_exports_conflicting_rows(spark, unruly, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("conflicts"))
    files_with_conflicts = (
        audits.transaction_feed_reconciliation(spark, unruly, path)
        .where("conflicting_rows > 0")
        .collect()
    )
    assert files_with_conflicts
    exported_counts_df = spark.read.parquet(path).groupBy("file_name").count()
    assert_same_rows(
        exported_counts_df,
        [(row.file_name, row.conflicting_rows) for row in files_with_conflicts],
    )
