"""Streaming data source for file arrivals in a folder.

Spark's built-in file source tracks files by name, so it misses a corrected file that is redelivered
under the same name. This source identifies files by name, size and modification time. Each offset is
a full folder listing, which stays small because loaded files are archived.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from nightledger.schemas import FILE_SCHEMA
from nightledger.sources.files import list_dropped_files


def stream_file_arrivals(
    spark: SparkSession, folder_uri: str, by_kind: bool
) -> DataFrame:
    """Return a streaming DataFrame with one ``FILE_SCHEMA`` row per file delivery."""
    # Use a unique name: Spark rejects one already registered by another thread or session.
    source_name = f"arriving_files_{uuid.uuid4().hex}"

    class FileArrivalSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> StructType:
            return FILE_SCHEMA

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return _ListingReader(folder_uri, by_kind)

    # Without this, an availableNow query stops after replaying an uncommitted batch.
    spark.conf.set("spark.sql.streaming.triggerAvailableNowWrapper.enabled", True)
    spark.dataSource.register(FileArrivalSource)
    return spark.readStream.format(source_name).load()


class _ListingReader(DataSourceStreamReader):
    def __init__(self, folder_uri: str, by_kind: bool) -> None:
        self._folder_uri = folder_uri
        self._by_kind = by_kind

    def initialOffset(self) -> dict:
        return {"files": []}

    def latestOffset(self) -> dict:
        return {"files": list_dropped_files(self._folder_uri, self._by_kind)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        seen_files = set(map(tuple, start["files"]))
        return [
            InputPartition(
                [file for file in map(tuple, end["files"]) if file not in seen_files]
            )
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        yield from partition.value
