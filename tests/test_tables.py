from __future__ import annotations

import shutil
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from nightledger import schemas
from nightledger.operators.frames import create_local_df
from nightledger.schemas import COUNT, DATE, build_schema
from nightledger.session import run_concurrently
from nightledger.storage.folders import Folder
from nightledger.storage.scratch import (
    list_orphaned_scratch_folders,
    scratch_scope,
    materialize_to_parquet,
)
from nightledger.storage.tables import (
    AppendTable,
    DailyTable,
    PartitionedTable,
    OverwriteTable,
    TransactionTable,
)
from nightledger.storage.warehouse import Warehouse
from tests.support import assert_same_rows, get_physical_plan

SCHEMA = build_schema(number=COUNT, day=DATE)
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, SCHEMA)


def test_table_can_be_overwritten_by_plan_that_reads_it(spark, tmp_path, rows):
    table = OverwriteTable(spark, tmp_path / "a table", SCHEMA)
    table.replace(rows((1, MONDAY)))
    original_df = table.read()
    table.replace(original_df.selectExpr("number + 1 AS number", "day"))
    assert_same_rows(table.read(), [(2, MONDAY)])
    assert_same_rows(original_df, [(1, MONDAY)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = OverwriteTable(spark, tmp_path, SCHEMA)
    table.replace(rows((1, MONDAY)))
    failing_df = spark.range(8).selectExpr(
        "if(id = 7, raise_error('full'), id) AS number", "date(NULL) AS day"
    )
    with pytest.raises(PySparkException, match="full"):
        table.replace(failing_df)
    assert_same_rows(table.read(), [(1, MONDAY)])


def test_files_without_success_marker_are_ignored(spark, tmp_path, rows):
    table = AppendTable(spark, tmp_path, SCHEMA)
    writer_without_marker = rows((1, MONDAY)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_marker.parquet(f"{tmp_path}/write=000000001-first")
    assert not table.exists()
    table.append(rows((1, MONDAY), (2, MONDAY)), "first")
    assert_same_rows(table.read(), [(1, MONDAY), (2, MONDAY)])


def test_append_is_idempotent_per_tag(spark, tmp_path, rows):
    table = AppendTable(spark, tmp_path, SCHEMA)
    for number, tag in enumerate(["batch-0", "batch-1", "batch-1"]):
        table.append(rows((number, None)), tag)
    assert_same_rows(table.read(), [(0, None), (1, None)])
    assert_same_rows(table.read(without="batch-1"), [(0, None)])
    assert_same_rows(table.read_tagged("batch-1"), [(1, None)])


def test_replace_days_overwrites_clears_or_preserves_partitions(spark, tmp_path, rows):
    table = DailyTable(spark, tmp_path, SCHEMA, "day")
    table.replace_days(rows((1, MONDAY), (2, TUESDAY), (3, WEDNESDAY)), [])
    table.replace_days(rows((4, TUESDAY), (4, TUESDAY)), [TUESDAY, WEDNESDAY])
    assert_same_rows(table.read(), [(1, MONDAY), (4, TUESDAY), (4, TUESDAY)])
    assert_same_rows(table.read_days([WEDNESDAY]), [])
    table.replace_days(rows(), table.days())
    assert_same_rows(table.read(), [])


def test_only_writes_that_no_reader_needs_are_obsolete(spark, tmp_path, rows):
    overwrite_table = OverwriteTable(spark, tmp_path / "replaced", SCHEMA)
    append_table = AppendTable(spark, tmp_path / "appended", SCHEMA)
    daily_table = DailyTable(spark, tmp_path / "daily", SCHEMA, "day")
    for tag, day in (("a", MONDAY), ("b", TUESDAY), ("c", TUESDAY)):
        overwrite_table.replace(rows((1, day)), tag)
        append_table.append(rows((1, day)), tag)
        daily_table.replace_days(rows((1, day)), [], tag)
    (tmp_path / "appended" / "write=000000004-d").mkdir()
    obsolete_tags = [
        [folder[-1] for folder in table.obsolete_folders()]
        for table in (overwrite_table, append_table, daily_table)
    ]
    assert obsolete_tags == [["a"], ["d"], ["b"]]


def test_compaction_writes_one_file_per_day_and_keeps_appends_idempotent(
    spark, tmp_path, rows
):
    table = PartitionedTable(spark, tmp_path, SCHEMA, "day")
    table.append(rows((1, MONDAY), (2, TUESDAY), (3, None)), "batch-1")
    for number in range(2, 1001):
        shutil.copytree(
            tmp_path / "write=000000001-batch-1",
            tmp_path / f"write={number:09d}-batch-{number}",
        )
    assert table.compact() and not table.compact()
    assert len(table.obsolete_folders()) == 1000
    assert len(table.read_divisions([MONDAY]).inputFiles()) == 1

    shutil.rmtree(tmp_path / "write=000000007-batch-7")
    table.append(rows((1, MONDAY)), "batch-7")
    table.append(rows((4, TUESDAY)), "batch-1001")
    monday_files = table.read_divisions([MONDAY]).inputFiles()
    assert (
        table.compact() and table.read_divisions([MONDAY]).inputFiles() == monday_files
    )
    assert_same_rows(
        table.read(), [(1, MONDAY), (2, TUESDAY), (3, None)] * 1000 + [(4, TUESDAY)]
    )


def test_incomplete_compaction_is_ignored(spark, tmp_path, rows):
    table = AppendTable(spark, tmp_path, SCHEMA)
    table.append(rows((1, MONDAY)))
    table.compact()
    next(tmp_path.glob("*.compacted/_SUCCESS")).unlink()
    table.append(rows((2, MONDAY)))
    assert_same_rows(table.read(), [(1, MONDAY), (2, MONDAY)])


def test_only_folders_created_by_current_run_are_removed(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    (tmp_path / "found").mkdir()
    folder.make_own("made")
    with pytest.raises(FileExistsError):
        folder.make_own("found")
    assert folder.remove_own("made") and not folder.remove_own("found")
    assert [entry.name for entry in tmp_path.iterdir()] == ["found"]


def test_scratch_files_are_deleted_on_scope_exit(spark, rows):
    with scratch_scope(spark):
        (materialized_df,) = run_concurrently(
            spark, [lambda: materialize_to_parquet(rows((1, MONDAY)))]
        )
        file = Path(urlparse(materialized_df.inputFiles()[0]).path)
        assert any(
            folder.endswith(file.parents[1].name)
            for folder in list_orphaned_scratch_folders(spark)
        )
    assert not file.parents[1].exists()


def test_large_batch_is_deduplicated_without_shuffling_stored_ids(
    spark_as_at_scale, tmp_path
):
    def make_batch(*ids: int):
        return create_local_df(
            spark_as_at_scale,
            [(str(n), *[None] * 6) for n in ids],
            schemas.TRANSACTION_SCHEMA,
        )

    make_batch(1, 2).write.parquet(f"{tmp_path}/seed")
    warehouse = Warehouse(
        spark_as_at_scale,
        tmp_path / "a warehouse",
        {"fact_transactions": f"{tmp_path}/seed"},
    )
    index = warehouse.transaction_ids
    warehouse.transactions.append(index.unseen_rows(make_batch(2, 3, 3)))
    # The index does not include that append yet, as would be the case after a crash.
    unseen_df = index.unseen_rows(make_batch(1, 3, 4))
    assert_same_rows(unseen_df, make_batch(4))
    plan_lines = (
        get_physical_plan(unseen_df).split("== Initial Plan ==")[1].splitlines()
    )
    scan_index = next(
        i for i, line in enumerate(plan_lines) if "nightledger_keys" in line
    )
    assert (
        "Join LeftSemi" in plan_lines[scan_index - 1]
        or "Join LeftSemi" in plan_lines[scan_index - 2]
        and "Filter" in plan_lines[scan_index - 1]
    )
    assert "fact_transactions" not in get_physical_plan(unseen_df)

    index.compact()
    assert len(index.obsolete_folders()) == 1
    assert_same_rows(index.unseen_rows(make_batch(1, 2, 3, 5)), make_batch(5))


def test_plain_sql_reads_only_committed_writes(spark, tmp_path):
    def make_report(*days: date):
        return create_local_df(
            spark,
            [(None, "P", None, None, "rule", day) for day in days],
            schemas.REPORT_SCHEMA,
        )

    Warehouse(spark, tmp_path / "a warehouse").publish("published")
    reader_session = spark.newSession()
    table = Warehouse(spark, tmp_path / "a warehouse").report
    for name, schema in schemas.WAREHOUSE_SCHEMAS.items():
        assert (
            reader_session.table(f"published.{name}").dtypes
            == create_local_df(spark, [], schema).dtypes
        )
    table.replace_days(make_report(MONDAY, TUESDAY, WEDNESDAY), [])
    table.replace_days(make_report(TUESDAY), [TUESDAY, WEDNESDAY])
    with pytest.raises(PySparkException, match="full"):
        table.replace_days(
            materialize_to_parquet(make_report(MONDAY)).where(
                "raise_error('full') IS NULL"
            ),
            [MONDAY],
        )
    assert_same_rows(
        reader_session.sql("SELECT * FROM published.fraud_report"),
        make_report(MONDAY, TUESDAY),
    )


def test_transactions_are_read_by_day_from_seed_and_appends(spark, tmp_path):
    def make_transactions(*timestamps):
        values = [
            (str(timestamp), timestamp, "K", "payment", Decimal(1), "success", "T")
            for timestamp in timestamps
        ]
        return create_local_df(spark, values, schemas.TRANSACTION_SCHEMA)

    monday_end = datetime(2024, 1, 1, 23, 59, 59)
    tuesday_start = datetime(2024, 1, 2)
    tuesday_night = datetime(2024, 1, 2, 23)
    make_transactions(monday_end, tuesday_start, None).write.parquet(f"{tmp_path}/seed")
    table = TransactionTable(spark, tmp_path / "facts", seed=f"{tmp_path}/seed")
    table.append(make_transactions(monday_end, tuesday_night, None))
    assert_same_rows(
        table.read(),
        make_transactions(
            monday_end, tuesday_start, None, monday_end, tuesday_night, None
        ),
    )
    assert_same_rows(
        table.read_days([TUESDAY]), make_transactions(tuesday_start, tuesday_night)
    )
    assert_same_rows(
        table.read_since(TUESDAY), make_transactions(tuesday_start, tuesday_night)
    )
    assert_same_rows(table.read_days([]), [])


def test_create_is_idempotent_and_watermarks_never_decrease(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.create()
    assert sorted(folder.name for folder in tmp_path.iterdir()) == sorted(
        schemas.WAREHOUSE_SCHEMAS
    )
    assert list(warehouse.marks().values()) == [datetime(1899, 1, 1)] * 7

    warehouse.blacklist.append(
        create_local_df(spark, [("P1", None)], schemas.BLACKLIST_SCHEMA)
    )
    warehouse.raise_marks({"cards_hist": datetime(2024, 3, 10, 2, 30)})
    warehouse.raise_marks({"cards_hist": datetime(2020, 1, 1), "clients_hist": None})
    warehouse.create()
    assert warehouse.marks()["cards_hist"] == datetime(2024, 3, 10, 2, 30)
    assert_same_rows(warehouse.blacklist.read(), [("P1", None)])
