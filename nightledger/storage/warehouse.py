"""Warehouse tables and the watermarks that track each target's load progress."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from nightledger import schemas
from nightledger.functions.literals import is_in, literal
from nightledger.operators.frames import create_local_df
from nightledger.schemas import Histories
from nightledger.session import run_concurrently
from nightledger.storage.folders import Folder
from nightledger.storage.key_index import KeyIndex
from nightledger.storage.tables import (
    AppendTable,
    DailyTable,
    OverwriteTable,
    Table,
    TransactionTable,
)

SCHEMA_NAME = "public"
# The tables that carry state from one run to the next.
STORED_TABLES = frozenset(
    {*schemas.TARGET_SCHEMAS, schemas.LOAD_WATERMARKS} - {schemas.FRAUD_REPORT}
)


def get_seed_paths(
    export_dir: str, table_names: Iterable[str] = STORED_TABLES
) -> dict[str, str]:
    """Return the paths of tables exported to ``export_dir`` as ``<table>.parquet``."""
    return {name: f"{export_dir}/{name}.parquet" for name in table_names}


def get_watermarks(watermarks_df: DataFrame) -> dict[str, datetime]:
    """Return the watermark of each of the seven targets, defaulting to the initial watermark."""
    stored_rows = watermarks_df.where(
        is_in("table_name", schemas.TARGET_SCHEMAS)
    ).collect()
    defaults = dict.fromkeys(schemas.TARGET_SCHEMAS, schemas.INITIAL_WATERMARK)
    return defaults | {row.table_name: row.max_update_dt for row in stored_rows}


class Warehouse:
    """Provides access to the tables under ``root``.

    ``seeds`` maps table names to existing Parquet data (histories, facts and watermarks) to start from.
    The warehouse behaves as a writable copy of that data without copying or modifying its files.
    :meth:`create` persists the seed paths, so they only need to be passed once.
    """

    def __init__(
        self, spark: SparkSession, root: str, seeds: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self.root = str(root)
        self._given_seeds = seeds

    @cached_property
    def _seeds(self) -> Mapping[str, str]:
        return (
            dict(self._recorded_seeds.read().collect())
            if self._given_seeds is None
            else self._given_seeds
        )

    @property
    def _recorded_seeds(self) -> OverwriteTable:
        schema = schemas.build_schema(table_name=schemas.TEXT, path=schemas.TEXT)
        return OverwriteTable(self.spark, f"{self.root}/audit/seeds", schema)

    @property
    def transactions(self) -> TransactionTable:
        name = schemas.FACT_TRANSACTIONS
        return TransactionTable(
            self.spark, f"{self.root}/{name}", **self._options(name)
        )

    @property
    def transaction_ids(self) -> KeyIndex:
        return KeyIndex(self.transactions, "trans_id", f"{self.root}/index/trans_id")

    @property
    def blacklist(self) -> AppendTable:
        name = schemas.FACT_BLACKLIST
        return AppendTable(
            self.spark,
            f"{self.root}/{name}",
            schemas.BLACKLIST_SCHEMA,
            **self._options(name),
        )

    @property
    def report(self) -> DailyTable:
        name = schemas.FRAUD_REPORT
        return DailyTable(
            self.spark,
            f"{self.root}/{name}",
            schemas.REPORT_SCHEMA,
            "report_dt",
            **self._options(name),
        )

    @property
    def file_audit(self) -> OverwriteTable:
        """The validation result for each file found by the latest staging step."""
        return OverwriteTable(
            self.spark, f"{self.root}/audit/files", schemas.FILE_AUDIT_SCHEMA
        )

    @property
    def loaded_files(self) -> OverwriteTable:
        """The files loaded by the latest completed run."""
        return OverwriteTable(
            self.spark, f"{self.root}/audit/loaded_files", schemas.FILE_SCHEMA
        )

    def streamed_files(self, feed: str) -> AppendTable:
        """Return the audit table of file validation results for a streaming feed."""
        return AppendTable(
            self.spark, f"{self.root}/audit/streamed/{feed}", schemas.FILE_AUDIT_SCHEMA
        )

    def rejects(self, staging_table: str) -> AppendTable:
        """Return the log of a staging table's rejected rows and their rejection reasons."""
        schema = schemas.build_schema(
            *schemas.STAGING_SCHEMAS[staging_table], reason=schemas.TEXT
        )
        return AppendTable(self.spark, f"{self.root}/rejects/{staging_table}", schema)

    def replaced(self, name: str) -> OverwriteTable:
        """Return an overwrite table: a staging, key snapshot, history or watermark table."""
        return OverwriteTable(
            self.spark,
            f"{self.root}/{name}",
            schemas.WAREHOUSE_SCHEMAS[name],
            **self._options(name),
        )

    def table(self, name: str) -> Table:
        match name:
            case schemas.FACT_TRANSACTIONS:
                return self.transactions
            case schemas.FACT_BLACKLIST:
                return self.blacklist
            case schemas.FRAUD_REPORT:
                return self.report
        return self.replaced(name)

    def all_tables(self) -> list[Table]:
        """Return the eighteen warehouse tables, followed by the audit and reject tables."""
        return [
            *map(self.table, schemas.WAREHOUSE_SCHEMAS),
            self.file_audit,
            self.loaded_files,
            *map(
                self.streamed_files,
                Folder(self.spark, f"{self.root}/audit/streamed").matching("*"),
            ),
            *map(self.rejects, schemas.STAGING_SCHEMAS),
        ]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def histories(self) -> Histories:
        return Histories.read_with(self.read)

    def marks(self) -> dict[str, datetime]:
        return get_watermarks(self.read(schemas.LOAD_WATERMARKS))

    def raise_marks(self, candidates: Mapping[str, datetime | None]) -> None:
        """Advance each watermark to its candidate value and persist all seven. Watermarks never move backwards."""
        rows = [
            (SCHEMA_NAME, name, max(current, candidates.get(name) or current))
            for name, current in self.marks().items()
        ]
        self.replaced(schemas.LOAD_WATERMARKS).replace(
            create_local_df(self.spark, rows, schemas.WATERMARK_SCHEMA).coalesce(1)
        )

    def create(self) -> None:
        """Create any missing warehouse tables, preserving existing rows and watermarks."""
        if self._seeds and not self._recorded_seeds.exists():
            seed_paths = [
                (name, Folder(self.spark, path).uri)
                for name, path in self._seeds.items()
            ]
            self._recorded_seeds.replace(
                create_local_df(self.spark, seed_paths, self._recorded_seeds.schema)
            )
        data_tables = [*schemas.STAGING_SCHEMAS, *schemas.TARGET_SCHEMAS]
        run_concurrently(self.spark, (self.table(name).create for name in data_tables))
        if not self.table(schemas.LOAD_WATERMARKS).exists():
            self.raise_marks({})

    def publish(self, database: str) -> None:
        """Register the warehouse tables as Spark catalog views in ``database`` so they can be queried with SQL.

        The database name is persisted, so any later job that writes to a table also refreshes its view.
        """
        if not database.isidentifier():
            raise ValueError(f"{database!r} is not a plain name")
        self._databases.make(database)
        self.refresh_views()

    def refresh_views(self) -> None:
        """Recreate all views. Required in sessions without a persistent catalog."""
        for name in schemas.WAREHOUSE_SCHEMAS:
            self._define_views(name, self.table(name))

    @cached_property
    def _databases(self) -> Folder:
        return Folder(self.spark, f"{self.root}/catalog")

    def _define_views(self, name: str, table: Table) -> None:
        for database in self._databases.matching("*"):
            location = literal(f"{self._databases.uri}/{database}")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}"
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {database}.{name} AS {table.select_statement()}"
            )

    def _options(self, name: str) -> dict:
        return {
            "seed": self._seeds.get(name),
            "after_write": partial(self._define_views, name),
        }
