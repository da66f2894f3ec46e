"""Bucketed key index for deduplicating large batches against an append-only table without shuffling its keys.

The index is updated lazily: before each use it catches up on writes that are not yet indexed. It may
contain duplicate keys but never a key that is missing from the table, so a crash at any point is safe.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from nightledger.functions.literals import literal
from nightledger.operators.appending import deduplicate_new_keys, unseen_rows
from nightledger.operators.bloom import PREFILTER_CAPACITY
from nightledger.operators.skew import (
    is_broadcast_enabled,
    find_skewed_keys,
    hide_partitioning,
)
from nightledger.storage.folders import Folder
from nightledger.storage.tables import AppendTable

_KEYS_PER_BUCKET = 2_000_000
_LAST_INDEXED_WRITE_PREFIX = "_reached="


class KeyIndex:
    """An index on the string column ``key`` of ``table``, stored under ``path``.

    Each generation is a ``<number>-<buckets>`` folder with a marker recording the last indexed write.
    """

    def __init__(self, table: AppendTable, key: str, path: str) -> None:
        self.table, self.key = table, key
        self._folder = Folder(table.spark, path)

    def unseen_rows(self, batch_df: DataFrame) -> DataFrame:
        """Return the first row for each key in ``batch_df`` that is not already in the table.

        The index is neither used nor built if the batch's keys, or a Bloom filter of them, can be
        broadcast. With a Bloom filter, only the stored keys that pass it are shuffled.
        """
        batch_size = batch_df.count()
        if is_broadcast_enabled(batch_df) and batch_size <= PREFILTER_CAPACITY:
            return unseen_rows(batch_df, self.table.read(), self.key, batch_size)
        generation = self._up_to_date(batch_size)
        batch_keys_df = hide_partitioning(
            batch_df.select(self.key).distinct(), self.key
        )
        if batch_size <= _KEYS_PER_BUCKET * _parse_bucket_count(generation):
            batch_keys_df = batch_keys_df.hint("shuffle_hash")
        with self._in_catalog(generation) as table_name:
            existing_keys_df = (
                batch_df.sparkSession.table(table_name)
                .join(batch_keys_df, self.key, "left_semi")
                .distinct()
            )
        return deduplicate_new_keys(batch_df, existing_keys_df, self.key)

    def compact(self) -> None:
        """Rebuild the index, if it exists, with one file per bucket and a bucket count sized for the current table."""
        if self._markers():
            self._build()

    def obsolete_folders(self) -> list[str]:
        active_generations = [
            marker.partition("/")[0] for marker in self._markers()[-1:]
        ]
        return [
            f"{self._folder.uri}/{name}"
            for name in self._folder.matching("[0-9]*")
            if name not in active_generations
        ]

    def _markers(self) -> list[str]:
        return self._folder.matching(f"[0-9]*/{_LAST_INDEXED_WRITE_PREFIX}*")

    def _up_to_date(self, batch_size: int) -> str:
        if not (markers := self._markers()):
            return self._build(batch_size)
        generation, _, last_indexed_write = markers[-1].partition(
            f"/{_LAST_INDEXED_WRITE_PREFIX}"
        )
        if self.table.latest_write()[0] > int(last_indexed_write):
            self._take_in(
                generation, self.table.read_appended(after=int(last_indexed_write))
            )
        return generation

    def _build(self, batch_size: int = 0) -> str:
        table_df = self.table.read()
        generation_number = (
            max(
                (
                    int(name.partition("-")[0])
                    for name in self._folder.matching("[0-9]*")
                ),
                default=0,
            )
            + 1
        )
        generation = f"{generation_number:09d}-{(table_df.count() + batch_size) // _KEYS_PER_BUCKET + 2}"
        self._folder.make_own(generation)
        self._take_in(generation, table_df)
        return generation

    def _take_in(self, generation: str, df: DataFrame) -> None:
        keys_df = df.select(self.key).dropna()
        # Deduplication reuses the bucketing shuffle. Only skewed keys justify an extra shuffle beforehand.
        if skewed_keys := find_skewed_keys(keys_df, self.key):
            keys_df = keys_df.where(f"NOT {skewed_keys.condition}").union(
                keys_df.where(skewed_keys.condition).distinct()
            )
        with self._in_catalog(generation) as table_name:
            keys_df.repartition(
                _parse_bucket_count(generation), self.key
            ).distinct().write.insertInto(table_name)
        self._folder.make(
            f"{generation}/{_LAST_INDEXED_WRITE_PREFIX}{self.table.latest_write()[0]:09d}"
        )

    @contextmanager
    def _in_catalog(self, generation: str) -> Iterator[str]:
        """Temporarily register a generation as a bucketed table and yield its name.

        Spark reads bucketing metadata only from the catalog. The table is external, so dropping it keeps the files.
        """
        table_name = f"nightledger_keys_{uuid.uuid4().hex}"
        self.table.spark.sql(f"""
            CREATE TABLE {table_name} ({self.key} STRING) USING parquet
            CLUSTERED BY ({self.key}) INTO {_parse_bucket_count(generation)} BUCKETS
            LOCATION {literal(f"{self._folder.uri}/{generation}")}""")
        try:
            yield table_name
        finally:
            self.table.spark.sql(f"DROP TABLE {table_name}")


def _parse_bucket_count(generation: str) -> int:
    return int(generation.partition("-")[2])
