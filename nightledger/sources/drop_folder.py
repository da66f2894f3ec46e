"""The drop folder (landing zone) for files delivered by offices."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import ArrayType, BinaryType

from nightledger.functions.literals import is_in
from nightledger.operators.frames import create_local_df, union_all
from nightledger.operators.skew import find_skewed_keys, rows_per_task
from nightledger.schemas import COUNT, FILE_SCHEMA, TEXT, build_schema
from nightledger.sources import files
from nightledger.sources.arrivals import stream_file_arrivals
from nightledger.sources.feeds import CSV, XLSX, Feed
from nightledger.sources.files import MULTIPART_SUFFIX, PART_PREFIX
from nightledger.sources.intake import FeedBatch
from nightledger.storage.folders import Folder

_RAW_SCHEMAS = {
    CSV: build_schema(file_name=TEXT, position=ArrayType(COUNT), line=TEXT),
    XLSX: build_schema(file_name=TEXT, content=BinaryType()),
}
_BINARY_FILE_COLUMNS = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# File names that Hadoop cannot open, or would decompress by extension regardless of content.
_SPECIAL_FILE_NAME_PATTERN = re.compile(
    r":|\.(bz2|deflate|gz|gzip|lz4|lzo|passthrough|snappy|zst|zstd)$", re.IGNORECASE
)


class DropFolder:
    """Manages incoming files under ``path`` and moves them to ``archive`` once loaded.

    Files ending in ``.xlsx`` are read as workbooks and all others as text. With ``by_kind``, the
    subfolder (``xlsx`` or ``csv``) determines the format instead, regardless of extension.

    A text file too large for one writer may arrive as a ``<name>.parts`` folder, whose ``part-<number>``
    files are read as one file. Files must be delivered atomically, for example by renaming into place.
    """

    def __init__(
        self, spark: SparkSession, path: str, archive: str, by_kind: bool = False
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self._archive = Folder(spark, archive)
        self._by_kind = by_kind

    def list_files(self) -> list[tuple]:
        """List the current files as ``FILE_SCHEMA`` rows, including empty files that a Spark scan skips."""
        return files.list_dropped_files(self._folder.uri, self._by_kind)

    def listing(self, file_entries: Sequence[tuple] | None = None) -> DataFrame:
        """Return ``file_entries`` as a DataFrame, defaulting to the current folder listing."""
        return create_local_df(
            self.spark,
            self.list_files() if file_entries is None else file_entries,
            FILE_SCHEMA,
        )

    def arrivals(self) -> DataFrame:
        """Stream the rows of :meth:`listing`. A file redelivered under the same name is emitted again."""
        return stream_file_arrivals(self.spark, self._folder.uri, self._by_kind)

    def intake(
        self, feed: Feed, file_entries: Sequence[tuple] | None = None
    ) -> FeedBatch:
        """Read and validate a feed's files, rejecting unreadable files without affecting the rest.

        Spark's built-in readers fail the job on an unreadable file, so fall back to reading each file individually.
        """
        try:
            return FeedBatch(self.read(feed, file_entries), feed)
        except (Py4JJavaError, PySparkException) as error:
            if "FAILED_READ_FILE" not in str(error):
                raise
        return FeedBatch(self.read(feed, file_entries, one_by_one=True), feed)

    def read(
        self,
        feed: Feed,
        file_entries: Sequence[tuple] | None = None,
        one_by_one: bool = False,
    ) -> DataFrame:
        """Read the raw content of a feed's files in ``file_entries``, defaulting to the current folder listing.

        Returns (file_name, content) for workbooks and (file_name, position, line) for text files.
        Both LF and CRLF line endings are supported. A null line marks an unreadable file.
        """
        feed_files = [
            (name, path)
            for kind, name, path, *_ in (
                self.list_files() if file_entries is None else file_entries
            )
            if kind == feed.kind and name.startswith(feed.prefix)
        ]
        fallback_files = {
            file
            for file in feed_files
            if one_by_one or _SPECIAL_FILE_NAME_PATTERN.search(file[0])
        }
        reader_groups = (
            (self._scan, set(feed_files) - fallback_files),
            (self._read_in_tasks, fallback_files),
        )
        raw_dfs = [
            reader(feed, sorted(selected_files))
            for reader, selected_files in reader_groups
            if selected_files
        ]
        raw_df = (
            union_all(raw_dfs)
            if raw_dfs
            else create_local_df(self.spark, [], _RAW_SCHEMAS[feed.kind])
        )
        line_without_cr = expr(
            "if(endswith(line, chr(13)), left(line, length(line) - 1), line)"
        )
        return (
            raw_df.withColumn("line", line_without_cr) if feed.kind == CSV else raw_df
        )

    def archive(self, listing_df: DataFrame) -> None:
        """Move the files in a :meth:`listing` DataFrame to a new archive subfolder. Runs on the executors."""
        target_uri = f"{self._archive.uri}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        paths_df = listing_df.select("path", "file_size", "modified_ns")
        _execute_tasks(
            paths_df.mapInArrow(
                partial(files.move_files, self._folder.uri, target_uri), "files bigint"
            )
        )

    def put(self, chunks_df: DataFrame) -> None:
        """Write files on the executors from (file_kind, file_name, piece_no, content) rows.

        Text chunks must contain whole lines. A text file with too many chunks for one task is split into part files.
        """
        skewed_keys = find_skewed_keys(
            chunks_df.where(f"file_kind = '{CSV}'"), "file_kind, file_name"
        )
        subfolder_expr = "concat(file_kind, '/')" if self._by_kind else "''"
        part_expr = f"if({skewed_keys.condition}, concat('{MULTIPART_SUFFIX}/{PART_PREFIX}', piece_no div {rows_per_task(chunks_df)}), '')"
        sorted_df = (
            chunks_df.selectExpr(
                f"concat({subfolder_expr}, file_name, {part_expr}) AS path",
                "piece_no",
                "content",
            )
            .repartition("path")
            .sortWithinPartitions("path", "piece_no")
        )
        _execute_tasks(
            sorted_df.mapInArrow(
                partial(files.write_files, self._folder.uri), "files bigint"
            )
        )

    def _scan(self, feed: Feed, selected_files: list[tuple[str, str]]) -> DataFrame:
        """Read with Spark's built-in readers, which open only the files that match the name filter."""
        folder = (
            f"{self._folder.uri}/{feed.kind}" if self._by_kind else self._folder.uri
        )
        reader = self.spark.read.option("ignoreMissingFiles", True)
        name_filter = is_in("file_name", (name for name, _ in selected_files))
        if feed.kind == XLSX:
            workbooks_df = reader.load(
                folder,
                "binaryFile",
                _BINARY_FILE_COLUMNS,
                pathGlobFilter=f"{feed.prefix}*",
            )
            return workbooks_df.selectExpr(
                _decode_file_name("_metadata.file_name"), "content"
            ).where(name_filter)

        has_multipart = any(not path.endswith(name) for name, path in selected_files)
        paths = (
            [folder, f"{folder}/{feed.prefix}*{MULTIPART_SUFFIX}"]
            if has_multipart
            else folder
        )
        lines_df = reader.load(
            paths,
            "text",
            "line string",
            pathGlobFilter=f"{{{feed.prefix},{PART_PREFIX}}}*",
            lineSep="\n",
        )
        is_part = f"startswith(_metadata.file_name, '{PART_PREFIX}')"
        multipart_name_expr = f"regexp_extract(_metadata.file_path, '/([^/]*){MULTIPART_SUFFIX}/[^/]*$', 1)"
        annotated_df = lines_df.selectExpr(
            _decode_file_name(
                f"if({is_part}, {multipart_name_expr}, _metadata.file_name)"
            ),
            f"if({is_part}, try_cast(regexp_substr(_metadata.file_name, '[0-9]+') AS BIGINT), 0L) AS part",
            "_metadata.file_block_start AS block_start",
            "line",
        )
        # This sort key captures line order without a shuffle, even when a file is split across tasks.
        position_expr = (
            "array(part, block_start, monotonically_increasing_id()) AS position"
        )
        return annotated_df.where(name_filter).selectExpr(
            "file_name", position_expr, "line"
        )

    def _read_in_tasks(
        self, feed: Feed, selected_files: list[tuple[str, str]]
    ) -> DataFrame:
        paths_df = create_local_df(
            self.spark, selected_files, build_schema(file_name=TEXT, path=TEXT)
        )
        if feed.kind == XLSX:
            return paths_df.mapInArrow(
                partial(files.read_contents, self._folder.uri), _RAW_SCHEMAS[XLSX]
            )
        schema = "file_name string, position array<bigint>, line binary"
        lines_df = paths_df.mapInArrow(
            partial(files.read_lines, self._folder.uri), schema
        )
        return lines_df.withColumn("line", col("line").cast("string"))


def _decode_file_name(name_expr: str) -> str:
    """Return SQL that decodes a URI-encoded file name from Spark, preserving literal plus signs."""
    return f"url_decode(replace({name_expr}, '+', '%2B')) AS file_name"


def _execute_tasks(df: DataFrame) -> None:
    df.write.save(format="noop", mode="append")
