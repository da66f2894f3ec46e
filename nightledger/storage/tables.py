"""Parquet tables with atomic commits, readable during a write and after a job failure.

Each write goes to a new directory ``write=<number>-<tag>`` and is committed once Spark creates its
``_SUCCESS`` marker. Files are never overwritten, so a query can read the table it replaces, and
partial output is never visible. Each table supports one writer at a time.

A table can be partitioned by a column (``division``), such as the date. Each write then has one
subdirectory per partition. The *active directories* (``_pieces``) hold the table's current rows.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from datetime import date
from functools import partial
from itertools import chain, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, spark_partition_id
from pyspark.sql.types import StructType

from nightledger.functions.literals import is_in, literal
from nightledger.functions.times import start_of_day
from nightledger.operators.frames import create_local_df, union_all
from nightledger.schemas import TRANSACTION_SCHEMA
from nightledger.session import run_concurrently
from nightledger.storage.folders import Folder, escape_glob

TARGET_FILE_BYTES = 128 << 20

_MIN_ROWS_PER_FILE = 25_000
_WRITE_PREFIX = "write="
_COMPACTED = ".compacted"
# Holds an empty marker directory for each tag that must be retained after its write is deleted.
_KEPT_TAGS = "_tags"
_DATA_FILE_GLOB = "part-*"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Table(ABC):
    """Base class for Parquet tables with atomic commits.

    ``seed`` is the path of existing Parquet data to use as the initial contents. ``after_write`` is
    called with the table after each write completes.
    """

    division: str | None = None

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        seed: str | None = None,
        after_write: Callable[[Table], None] = lambda table: None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, path)
        self._seed = seed
        self._after_write = after_write

    def read(self, without: str | None = None) -> DataFrame:
        """Read the current snapshot, excluding the write tagged ``without``. Later writes do not affect it."""
        active_dirs = self._pieces(without=without)
        if not self._shows_seed(active_dirs):
            return self._scan(active_dirs)
        return (
            union_all([self._seed_rows(), self._scan(active_dirs)])
            if active_dirs
            else self._seed_rows()
        )

    def select_statement(self) -> str:
        """Build a SQL query that reads the current snapshot by path, with no dependency on this library."""
        active_dirs = self._pieces()
        nonempty_dirs = self._file_counts(chain(*active_dirs.values()))
        columns = {name: name for name in self.schema.fieldNames()}
        selects = [
            f"SELECT {', '.join(self._typed(dict.fromkeys(columns, 'NULL')))} WHERE false"
        ]
        if self._shows_seed(active_dirs):
            seed_uri = Folder(self.spark, self._seed).uri
            selects.append(
                f"SELECT {', '.join(self._typed(columns))} FROM parquet.`{seed_uri}`"
            )
        if nonempty_dirs:
            columns[self.division] = (
                "regexp_extract(_metadata.file_path, '=([^/=]*)/[^/]*$', 1)"
            )
            path_glob = (
                f"{escape_glob(self._folder.uri)}/{_glob_alternation(nonempty_dirs)}"
            )
            selects.append(
                f"SELECT {', '.join(self._typed(columns))} FROM parquet.`{path_glob}`"
            )
        return " UNION ALL ".join(selects)

    def exists(self) -> bool:
        return bool(self._seed) or any(self._finished_writes())

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._write(create_local_df(self.spark, [], self.schema))

    def has_write(self, tag: str) -> bool:
        """Return whether a write with this tag was ever committed."""
        tagged_writes = (
            name for name in self._all_writes() if _parse_write_tag(name) == tag
        )
        return any(self._finished_writes(tagged_writes)) or self._folder.has(
            f"{_KEPT_TAGS}/{tag}"
        )

    def latest_write(self) -> tuple[int, str]:
        """Return the number and tag of the latest committed write, or ``(0, "")`` if there is none."""
        return next(
            (
                (_parse_write_number(name), _parse_write_tag(name))
                for name in self._finished_writes()
            ),
            (0, ""),
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> bool:
        """Compact small files to about ``target_bytes`` each in one commit. Return whether any were compacted.

        The tags of all committed writes are retained, even after their directories are deleted.
        """
        for name in self._finished_among(self._all_writes()):
            self._folder.make(f"{_KEPT_TAGS}/{_parse_write_tag(name)}")
        candidates = {
            partition: dirs
            for partition, dirs in self._pieces().items()
            if not _is_compacted(dirs[-1])
        }
        target_counts = {
            partition: sum(map(self._folder.bytes_in, dirs)) // target_bytes + 1
            for partition, dirs in candidates.items()
        }
        fragmented = self._scattered(candidates, target_counts)
        if not fragmented:
            return False

        def compact_partition(partition: str) -> DataFrame:
            df = self._scan({partition: fragmented[partition]}).selectExpr(
                *self._stored_columns()
            )
            return _resize_partitions(df, target_counts[partition])

        def write_partition(write_dir: str, partition: str) -> None:
            compact_partition(partition).drop(self.division).write.parquet(
                f"{self._folder.uri}/{write_dir}/{self.division}={partition}"
            )

        write_dir = self._begin_write(f"{self._compaction_tag()}{_COMPACTED}")
        if self.division:
            # Already partitioned on disk, so one job per partition avoids a shuffle. Commit only after all succeed.
            run_concurrently(
                self.spark,
                [
                    partial(write_partition, write_dir, partition)
                    for partition in fragmented
                ],
            )
            self._finish_write(
                write_dir, self._scan({}).selectExpr(*self._stored_columns())
            )
        else:
            self._finish_write(write_dir, compact_partition(""))
        self._after_write(self)
        return True

    def obsolete_folders(self) -> list[str]:
        """List uncommitted writes and superseded writes and partitions. Delete them only while no job is running."""
        active_dirs = set(chain(*self._pieces().values()))
        retained_writes = set(self._needed_writes())
        partition_dirs = (
            chain(*self._divide(retained_writes).values()) if self.division else ()
        )
        obsolete = (set(self._all_writes()) - retained_writes) | (
            set(partition_dirs) - active_dirs
        )
        return [f"{self._folder.uri}/{name}" for name in sorted(obsolete)]

    def stored_files(self) -> int:
        """Count the data files in the table directory, including obsolete ones."""
        return len(
            self._folder.matching(
                f"{_WRITE_PREFIX}*/{'*/' if self.division else ''}{_DATA_FILE_GLOB}"
            )
        )

    @abstractmethod
    def _pieces(
        self, partitions: Collection | None = None, without: str | None = None
    ) -> dict[str, list[str]]:
        """Map ``partitions`` (default: all) to active directories, oldest first. The key is ``""`` if unpartitioned."""

    def _shows_seed(self, active_dirs: Mapping[str, list[str]]) -> bool:
        return bool(self._seed)

    def _needed_writes(self) -> Iterable[str]:
        return (
            data_dir.partition("/")[0] for data_dir in chain(*self._pieces().values())
        )

    def _scattered(
        self, candidates: Mapping[str, list[str]], target_counts: Mapping[str, int]
    ) -> Mapping[str, list[str]]:
        file_counts = self._file_counts(chain(*candidates.values()))
        return {
            partition: dirs
            for partition, dirs in candidates.items()
            if file_counts[dirs[0]] > target_counts[partition]
        }

    def _compaction_tag(self) -> str:
        return uuid.uuid4().hex

    def _all_writes(self) -> list[str]:
        return self._folder.matching(f"{_WRITE_PREFIX}*")

    def _finished_writes(
        self, candidates: Iterable[str] | None = None
    ) -> Iterator[str]:
        """Yield committed writes, newest first. Evaluated lazily because each check is a file system call."""
        writes = sorted(
            self._all_writes() if candidates is None else candidates, reverse=True
        )
        return (name for name in writes if self._folder.has(f"{name}/_SUCCESS"))

    def _finished_among(self, writes: Collection[str]) -> list[str]:
        return [marker.partition("/")[0] for marker in self._inside(writes, "_SUCCESS")]

    def _inside(self, dirs: Collection[str], pattern: str) -> list[str]:
        return (
            self._folder.matching(f"{_glob_alternation(dirs)}/{pattern}")
            if dirs
            else []
        )

    def _divide(
        self, writes: Collection[str], partitions: Collection | None = None
    ) -> dict[str, list[str]]:
        """Group the data directories of ``writes`` by partition value, oldest first."""
        if not self.division:
            return {"": sorted(writes)} if writes else {}
        dirs_by_partition = defaultdict(list)
        for data_dir in self._inside(
            writes,
            f"{self.division}={'*' if partitions is None else _glob_alternation(partitions)}",
        ):
            dirs_by_partition[data_dir.rpartition("=")[2]].append(data_dir)
        return dict(dirs_by_partition)

    def _file_counts(self, dirs: Iterable[str]) -> Counter[str]:
        return Counter(
            file.rpartition("/")[0]
            for file in self._inside(list(dirs), _DATA_FILE_GLOB)
        )

    def _typed(self, exprs: Mapping[str, str]) -> list[str]:
        return [
            f"CAST({exprs[field.name]} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        ]

    def _stored_columns(self) -> list[str]:
        return self._typed({name: name for name in self.schema.fieldNames()})

    def _write(
        self,
        df: DataFrame,
        tag: str | None = None,
        claimed: Collection = (),
        scanned: bool = False,
    ) -> None:
        """Write ``df`` unless ``tag`` is already committed, making batch replays idempotent."""
        if not (tag and self.has_write(tag)):
            df = df.selectExpr(*self._stored_columns())
            if self.division and not (
                scanned and _can_write_without_shuffle(df, self.division)
            ):
                df = df.hint("rebalance", col(self.division))
            self._finish_write(self._begin_write(tag or uuid.uuid4().hex, claimed), df)
        self._after_write(self)

    def _begin_write(self, tag: str, claimed: Collection = ()) -> str:
        write_dir = f"{_WRITE_PREFIX}{max(map(_parse_write_number, self._all_writes()), default=0) + 1:09d}-{tag}"
        self._folder.make_own(write_dir)
        for partition in claimed:
            self._folder.make(f"{write_dir}/{self.division}={partition}")
        return write_dir

    def _finish_write(self, write_dir: str, df: DataFrame) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(
            f"{self._folder.uri}/{write_dir}", mode="append", partitionBy=self.division
        )

    def _scan(self, dirs_by_partition: Mapping[str, list[str]]) -> DataFrame:
        if not dirs_by_partition:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self._folder.uri
        )
        paths = (
            f"{self._folder.uri}/{data_dir}"
            for data_dir in chain(*dirs_by_partition.values())
        )
        return reader.parquet(*paths).selectExpr(*self.schema.fieldNames())

    def _seed_rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._seed)


def _resize_partitions(df: DataFrame, num_files: int) -> DataFrame:
    """Resize a file scan to ``num_files`` partitions, shuffling only if it has fewer."""
    return (
        df.coalesce(num_files)
        if num_files == 1 or num_files <= df.rdd.getNumPartitions()
        else df.repartition(num_files)
    )


def _can_write_without_shuffle(df: DataFrame, partition_column: str) -> bool:
    """Return whether writing one file per task and partition value gives enough rows per file on average."""
    rows_per_file_df = df.groupBy(spark_partition_id(), partition_column).count()
    return (rows_per_file_df.agg(avg("count")).first()[0] or 0) >= _MIN_ROWS_PER_FILE


def _glob_alternation(names: Iterable) -> str:
    return f"{{{','.join(map(str, names))}}}"


def _parse_write_number(piece: str) -> int:
    return int(piece.removeprefix(_WRITE_PREFIX).partition("-")[0])


def _parse_write_tag(piece: str) -> str:
    return piece.partition("/")[0].partition("-")[2].removesuffix(_COMPACTED)


def _is_compacted(piece: str) -> bool:
    return piece.partition("/")[0].endswith(_COMPACTED)


class OverwriteTable(Table):
    """A table in which each write replaces the previous contents."""

    def replace(self, df: DataFrame, tag: str | None = None) -> None:
        self._write(df, tag)

    def _pieces(
        self, partitions: Collection | None = None, without: str | None = None
    ) -> dict[str, list[str]]:
        return self._divide(
            list(
                islice(
                    (
                        name
                        for name in self._finished_writes()
                        if _parse_write_tag(name) != without
                    ),
                    1,
                )
            )
        )

    def _shows_seed(self, active_dirs: Mapping[str, list[str]]) -> bool:
        return bool(self._seed) and not active_dirs

    def _needed_writes(self) -> Iterable[str]:
        """Return the latest write and, until the next compaction, the previous one, which a batch replay needs."""
        return islice(
            self._finished_writes(),
            1 if self._folder.has(f"{_KEPT_TAGS}/{self.latest_write()[1]}") else 2,
        )

    def _compaction_tag(self) -> str:
        """Reuse the latest tag, since the compacted data still belongs to the same batch."""
        return self.latest_write()[1]


class AppendTable(Table):
    """An append-only table. A compaction supersedes all earlier appends."""

    def append(
        self, df: DataFrame, tag: str | None = None, scanned: bool = False
    ) -> None:
        """Append ``df``. A direct file scan (``scanned``) is counted first and shuffled only to avoid small files."""
        self._write(df, tag, scanned=scanned)

    def read_appended(self, after: int = 0) -> DataFrame:
        """Read the writes numbered above ``after``, excluding the seed. Rows compacted since then count as new."""
        new_dirs = {
            partition: [d for d in dirs if _parse_write_number(d) > after]
            for partition, dirs in self._pieces().items()
        }
        return self._scan(
            {partition: dirs for partition, dirs in new_dirs.items() if dirs}
        )

    def read_tagged(self, tag: str) -> DataFrame:
        """Read the rows appended under ``tag``, provided that write's directory still exists."""
        tagged_writes = self._finished_writes(
            name for name in self._all_writes() if _parse_write_tag(name) == tag
        )
        return self._scan(self._divide(list(tagged_writes)))

    def _pieces(
        self, partitions: Collection | None = None, without: str | None = None
    ) -> dict[str, list[str]]:
        compactions, appends = self._compactions_and_appends()
        dirs_by_partition = self._divide(
            [
                *compactions,
                *(name for name in appends if _parse_write_tag(name) != without),
            ],
            partitions,
        )
        return {
            partition: dirs[max(sum(map(_is_compacted, dirs)) - 1, 0) :]
            for partition, dirs in dirs_by_partition.items()
        }

    def _compactions_and_appends(self) -> tuple[list[str], list[str]]:
        """Return all committed compactions and the appends since the latest one. Earlier appends are not checked."""
        writes = self._all_writes()
        compactions = self._finished_among(list(filter(_is_compacted, writes)))
        return compactions, self._finished_among(
            [name for name in writes if name > max(compactions[-1:], default="")]
        )

    def _needed_writes(self) -> Iterable[str]:
        return [*super()._needed_writes(), *self._compactions_and_appends()[1]]

    def _scattered(
        self, candidates: Mapping[str, list[str]], target_counts: Mapping[str, int]
    ) -> Mapping[str, list[str]]:
        return candidates


class PartitionedTable(AppendTable):
    """An append-only table partitioned by a low-cardinality column, such as a date or hash bucket."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_column: str
    ) -> None:
        super().__init__(spark, path, schema)
        self.division = partition_column

    def read_divisions(
        self, partitions: Collection, without: str | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but scan only the given partitions."""
        return self._scan(self._pieces(partitions, without))


class TransactionTable(AppendTable):
    """An append-only table of transactions, partitioned by transaction date."""

    division = "trans_day"

    def __init__(self, spark: SparkSession, path: str, **options) -> None:
        super().__init__(spark, path, TRANSACTION_SCHEMA, **options)

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the transactions for ``days``, pruning all other partitions."""
        return self._with_seed(
            self._pieces(days),
            min(days, default=date.max),
            is_in("to_date(trans_date)", days),
        )

    def read_since(self, start_date: date) -> DataFrame:
        """Read the transactions on or after ``start_date``, pruning earlier partitions."""
        selected_dirs = {
            day: dirs
            for day, dirs in self._pieces().items()
            if day != _NULL_PARTITION and day >= str(start_date)
        }
        return self._with_seed(selected_dirs, start_date)

    def _stored_columns(self) -> list[str]:
        return [*super()._stored_columns(), f"to_date(trans_date) AS {self.division}"]

    def _with_seed(
        self,
        dirs_by_partition: Mapping[str, list[str]],
        start_date: date,
        seed_filter: str = "true",
    ) -> DataFrame:
        if not self._seed:
            return self._scan(dirs_by_partition)
        seed_df = self._seed_rows().where(
            f"trans_date >= {literal(start_of_day(start_date))} AND {seed_filter}"
        )
        return union_all([self._scan(dirs_by_partition), seed_df])


class DailyTable(Table):
    """A table partitioned by ``day_column``, where each write overwrites only the partitions it covers."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day_column: str,
        **options,
    ) -> None:
        super().__init__(spark, path, schema, **options)
        self.division = day_column

    def replace_days(
        self, df: DataFrame, days: Collection[date], tag: str | None = None
    ) -> None:
        """Atomically overwrite the partitions present in ``df`` and clear any others listed in ``days``."""
        self._write(df, tag, claimed=days)

    def days(self) -> list[date]:
        """List the dates of all partitions ever written, including cleared ones."""
        return sorted(self.day_tags())

    def day_tags(self) -> dict[date, str]:
        """Map each partition date to the tag of its latest write."""
        return {
            date.fromisoformat(day): _parse_write_tag(data_dir)
            for day, (data_dir,) in self._pieces().items()
        }

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows for ``days``, pruning all other partitions."""
        return self._scan(self._pieces(days))

    def _pieces(
        self, partitions: Collection | None = None, without: str | None = None
    ) -> dict[str, list[str]]:
        writes = self._finished_among(
            [name for name in self._all_writes() if _parse_write_tag(name) != without]
        )
        return {
            day: dirs[-1:] for day, dirs in self._divide(writes, partitions).items()
        }
