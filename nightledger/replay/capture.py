"""Read a capture: a snapshot of all inputs to one nightly run, stored as Parquet tables in one folder."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType

from nightledger import schemas
from nightledger.fraud.rules import Screening
from nightledger.operators.history import (
    HistoryRevision,
    merge_changes,
    merge_snapshots,
)
from nightledger.schemas import COUNT, TEXT, Dimension, Histories, build_schema
from nightledger.session import run_concurrently
from nightledger.sources.extracts import (
    SourceSystem,
    extract_changed_rows,
    extract_key_snapshot,
    parquet_sources,
)
from nightledger.sources.feeds import CSV, TERMINAL_FEED, Feed
from nightledger.sources.intake import FeedBatch
from nightledger.storage.scratch import materialize_to_parquet
from nightledger.storage.warehouse import get_watermarks

DROP_LINES = "drop_lines"
DROP_WORKBOOKS = "drop_workbooks"
DEFAULT_RUN_TIME = datetime(2024, 3, 1, 23, 59)

CAPTURED_SCHEMAS = {
    DROP_LINES: build_schema(file_name=TEXT, line_no=COUNT, line=TEXT),
    DROP_WORKBOOKS: build_schema(file_name=TEXT, content=BinaryType()),
    **{
        dimension.source_table: dimension.source_schema
        for dimension in schemas.SOURCE_DIMENSIONS
    },
    **{
        dimension.history_table: dimension.history_schema
        for dimension in schemas.DIMENSIONS
    },
    schemas.FACT_TRANSACTIONS: schemas.TRANSACTION_SCHEMA,
    schemas.FACT_BLACKLIST: schemas.BLACKLIST_SCHEMA,
    schemas.LOAD_WATERMARKS: schemas.WATERMARK_SCHEMA,
}


class Capture:
    """Read-only view of the input files, source tables and warehouse in ``folder`` before the run at ``run_time``."""

    def __init__(
        self, spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
    ) -> None:
        self.spark = spark
        self.folder = str(folder)
        self.run_time = run_time

    def read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(CAPTURED_SCHEMAS[table_name]).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    @property
    def transactions(self) -> DataFrame:
        return self.read(schemas.FACT_TRANSACTIONS)

    @property
    def blacklist(self) -> DataFrame:
        return self.read(schemas.FACT_BLACKLIST)

    @property
    def sources(self) -> SourceSystem:
        return parquet_sources(self.spark, self.folder)

    @cached_property
    def histories(self) -> Histories:
        return Histories.read_with(self.read)

    @cached_property
    def marks(self) -> dict[str, datetime]:
        return get_watermarks(self.read(schemas.LOAD_WATERMARKS))

    @property
    def screening(self) -> Screening:
        return Screening(self.histories, self.blacklist)

    def raw(self, feed: Feed) -> DataFrame:
        """Return the same raw data as ``DropFolder.read``, without writing the files."""
        if feed.kind == CSV:
            return self.read(DROP_LINES).selectExpr(
                "file_name", "array(line_no) AS position", "line"
            )
        # Workbooks are compressed, so size-based partitioning would produce too few tasks.
        return self.read(DROP_WORKBOOKS).repartition(
            self.spark.sparkContext.defaultParallelism, "file_name"
        )

    def staged(self, feed: Feed) -> DataFrame:
        """Return the rows that the run would stage from ``feed``."""
        return FeedBatch(self.raw(feed), feed).rows()

    def extracted(self, dimension: Dimension) -> tuple[DataFrame, DataFrame]:
        """Return the changed rows and key snapshot that the run would stage from the dimension's source table."""
        source = self.sources(dimension)
        return extract_changed_rows(
            source, dimension, self.marks[dimension.history_table]
        ), extract_key_snapshot(source, dimension)

    def merged(self, dimension: Dimension) -> HistoryRevision:
        """Return the history revision that the run would produce for ``dimension``."""
        history = self.read(dimension.history_table)
        if dimension is schemas.TERMINALS:
            return merge_snapshots(history, self.staged(TERMINAL_FEED), dimension)
        return merge_changes(
            history, *self.extracted(dimension), dimension, self.run_time
        )

    def merged_histories(self) -> Histories:
        """Write all four merged dimension histories to scratch space and return them."""

        def merge(dimension: Dimension) -> tuple[str, DataFrame]:
            return dimension.name, materialize_to_parquet(
                self.merged(dimension).history
            )

        merge_tasks = [partial(merge, dimension) for dimension in schemas.DIMENSIONS]
        return Histories(**dict(run_concurrently(self.spark, merge_tasks)))
