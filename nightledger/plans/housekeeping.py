"""Compaction and vacuum jobs that keep warehouse reads fast. Do not run them concurrently with a load."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from nightledger import schemas
from nightledger.operators.frames import create_local_df
from nightledger.plans.maintenance import describe_tables
from nightledger.session import run_concurrently
from nightledger.storage.folders import Folder
from nightledger.storage.scratch import list_orphaned_scratch_folders
from nightledger.storage.tables import TARGET_FILE_BYTES
from nightledger.storage.warehouse import Warehouse


def compact_and_vacuum(
    warehouse: Warehouse, target_file_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact small files to about ``target_file_bytes`` and vacuum obsolete folders. Table contents are unchanged.

    Only folders that the library created during the current run are deleted. Obsolete folders from
    earlier runs are no longer read, and are returned for a retention job to delete.
    """
    if warehouse.transactions.compact(target_file_bytes):
        warehouse.transaction_ids.compact()
    run_concurrently(
        warehouse.spark,
        [partial(table.compact, target_file_bytes) for table in warehouse.all_tables()],
    )
    warehouse.refresh_views()
    for parent, _, name in (
        folder.rpartition("/") for folder in _list_obsolete_folders(warehouse)
    ):
        Folder(warehouse.spark, parent).remove_own(name)
    return obsolete_folders(warehouse)


def obsolete_folders(warehouse: Warehouse) -> list[str]:
    """List the superseded and incomplete writes of all tables, audits and logs, plus orphaned scratch folders."""
    return [
        *_list_obsolete_folders(warehouse),
        *list_orphaned_scratch_folders(warehouse.spark),
    ]


def compact_and_vacuum_with_stats(
    warehouse: Warehouse, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Run :func:`compact_and_vacuum` and return each table's ``row_count`` and data file counts before and after.

    The file counts include obsolete files.
    """
    files_before = {
        name: warehouse.table(name).stored_files() for name in schemas.WAREHOUSE_SCHEMAS
    }
    compact_and_vacuum(warehouse, target_file_bytes)
    file_counts = [
        (name, count, warehouse.table(name).stored_files())
        for name, count in files_before.items()
    ]
    schema = schemas.build_schema(
        table_name=schemas.TEXT, files_before=schemas.COUNT, files_after=schemas.COUNT
    )
    row_counts = describe_tables(warehouse).select("table_name", "row_count")
    return row_counts.join(
        create_local_df(warehouse.spark, file_counts, schema), "table_name"
    )


def _list_obsolete_folders(warehouse: Warehouse) -> list[str]:
    stores = [*warehouse.all_tables(), warehouse.transaction_ids]
    return [folder for store in stores for folder in store.obsolete_folders()]
