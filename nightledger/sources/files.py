"""PyArrow helpers to list, read, write and move files where Spark's built-in readers and writers cannot."""

from __future__ import annotations

import codecs
import gzip
import io
import itertools
import posixpath
import zlib
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs

from nightledger.sources.feeds import CSV, XLSX

MULTIPART_SUFFIX = ".parts"
PART_PREFIX = "part-"

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_GZIP_MAGIC = b"\x1f\x8b"
_LINE_STRUCT = pa.struct(
    {"file_name": pa.string(), "position": pa.list_(pa.int64()), "line": pa.binary()}
)
_LINES_PER_BATCH = 50_000


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")


def _inside(folder: str, relative_path: str) -> str:
    if any(segment in ("", ".", "..") for segment in relative_path.split("/")):
        raise ValueError(f"{relative_path!r} does not name a file inside {folder}")
    return f"{folder}/{relative_path}"


def _file_count_batch(file_count: int) -> pa.RecordBatch:
    return pa.record_batch({"files": pa.array([file_count], pa.int64())})


def list_dropped_files(folder_uri: str, by_kind: bool) -> list[tuple]:
    """List (kind, name, path, size, mtime) for all files, including empty ones. A missing folder lists as empty."""
    (filesystem, folder), file_entries = resolve_filesystem(folder_uri), []
    for subfolder in (CSV, XLSX) if by_kind else ("",):
        for entry in filesystem.get_file_info(
            fs.FileSelector(f"{folder}/{subfolder}", allow_not_found=True)
        ):
            if entry.is_file or entry.base_name.endswith(MULTIPART_SUFFIX):
                name = (
                    entry.base_name
                    if entry.is_file
                    else entry.base_name.removesuffix(MULTIPART_SUFFIX)
                )
                kind = subfolder or (XLSX if name.lower().endswith(f".{XLSX}") else CSV)
                file_entries.append(
                    (
                        kind,
                        name,
                        posixpath.join(subfolder, entry.base_name),
                        entry.size,
                        entry.mtime_ns,
                    )
                )
    return sorted(file_entries)


def read_lines(
    folder_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map (file_name, path) batches to (file_name, position, line). An unreadable file ends with a null line."""
    filesystem, folder = resolve_filesystem(folder_uri)
    lines = (
        (entry["file_name"], [line_number], line)
        for batch in batches
        for entry in batch.to_pylist()
        for line_number, line in enumerate(
            _read_lines(filesystem, _inside(folder, entry["path"]))
        )
    )
    for chunk in itertools.batched(lines, _LINES_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, _LINE_STRUCT))


def _read_lines(filesystem: fs.FileSystem, path: str) -> Iterator[bytes | None]:
    """Yield the lines of a single or multipart file, detecting gzip by magic bytes rather than extension."""
    try:
        part_paths = [path]
        if filesystem.get_file_info(path).type == fs.FileType.Directory:
            entries = filesystem.get_file_info(fs.FileSelector(path))
            part_paths = [
                entry.path
                for entry in entries
                if entry.base_name.startswith(PART_PREFIX)
            ]
        for part_path in sorted(part_paths, key=lambda name: (len(name), name)):
            with io.BufferedReader(
                filesystem.open_input_stream(part_path, compression=None)
            ) as file:
                stream = (
                    gzip.open(file) if file.peek().startswith(_GZIP_MAGIC) else file
                )
                for line in itertools.chain(
                    [stream.readline().removeprefix(codecs.BOM_UTF8)], stream
                ):
                    yield line.removesuffix(b"\n")
    except (OSError, EOFError, zlib.error):
        yield None


def read_contents(
    folder_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map (file_name, path) batches to (file_name, content). An unreadable file yields empty content."""
    filesystem, folder = resolve_filesystem(folder_uri)
    for entry in (row for batch in batches for row in batch.to_pylist()):
        try:
            with filesystem.open_input_stream(
                _inside(folder, entry["path"]), compression=None
            ) as file:
                content = file.read()
        except OSError:
            content = b""
        yield pa.record_batch({"file_name": [entry["file_name"]], "content": [content]})


def move_files(
    source_uri: str, target_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Move the files given as (path, file_size, modified_ns) to another folder on the same filesystem.

    Files that are missing or have changed since they were listed are skipped, so task retries are safe.
    """
    (filesystem, source_folder), (_, target_folder) = resolve_filesystem(
        source_uri
    ), resolve_filesystem(target_uri)
    moved_count = 0
    for entry in (row for batch in batches for row in batch.to_pylist()):
        file_info = filesystem.get_file_info(_inside(source_folder, entry["path"]))
        is_unchanged = (file_info.size, file_info.mtime_ns) == (
            entry["file_size"],
            entry["modified_ns"],
        )
        if file_info.type != fs.FileType.NotFound and is_unchanged:
            destination = _inside(target_folder, entry["path"])
            filesystem.create_dir(destination.rpartition("/")[0])
            filesystem.move(file_info.path, destination)
            moved_count += 1
    yield _file_count_batch(moved_count)


def write_files(
    folder_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write consecutive (path, content) rows with the same path to one file, a chunk at a time."""
    filesystem, folder = resolve_filesystem(folder_uri)
    chunks = (
        chunk
        for batch in batches
        for chunk in zip(batch["path"].to_pylist(), batch["content"].to_pylist())
    )
    written_count = 0
    for path, file_chunks in itertools.groupby(chunks, itemgetter(0)):
        destination = _inside(folder, path)
        filesystem.create_dir(destination.rpartition("/")[0])
        with filesystem.open_output_stream(
            destination, compression=None, buffer_size=1 << 20
        ) as file:
            for _, content in file_chunks:
                file.write(content)
        written_count += 1
    yield _file_count_batch(written_count)
