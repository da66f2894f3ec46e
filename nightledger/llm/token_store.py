"""On-disk token id storage, with each document compressed independently using a shared zstandard dictionary.

The dictionary captures patterns common across documents, so even short documents compress well and
support random access. A store has this directory layout::

    dictionary.zdict     the dictionary, trained on serialised id arrays
    shards/<name>.tok    the documents in ascending order of doc_id
    manifest/            Parquet, one row per shard; the store is committed once this is complete

Shard files are little-endian throughout and contain::

    header   magic, bytes per id (2 or 4), SHA-256 of the dictionary
    frames   one checksummed zstandard frame per document
    index    doc_id, its non-null flag, frame offset and size, token count
    footer   document count

Each task attempt writes to unique file names, and only files from successful attempts are added to the
manifest. At worst, a lost executor leaves an orphan file that is never read.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exists, lit, substring, xxhash64

from nightledger.llm.documents import (
    DOC_ID,
    broadcast_model,
    sliced_udf,
    salt_skewed_ids,
)
from nightledger.llm.ragged import (
    to_binary_array,
    iter_bounded_slices,
    lengths_to_bounds,
    flatten_bytes,
    find_run_bounds,
)
from nightledger.llm.tokenizing import (
    ID_TYPE,
    SLICE_BYTES,
    VALID_TEXT,
    DocumentTokenizer,
)
from nightledger.sources.files import resolve_filesystem
from nightledger.storage.folders import Folder

_MAGIC = b"NLTOKEN1"
_HEADER = np.dtype([("magic", "V8"), ("id_bytes", "u1"), ("dictionary_sha256", "V32")])
_FOOTER = np.dtype("<i8")
_INDEX_ENTRY = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<i8"),
        ("size", "<u4"),
        ("n_tokens", "<u4"),
    ]
)
_MANIFEST_COLUMNS = "task bigint, part bigint, file string, n_tokens bigint, first_id bigint, last_id bigint"
_DOCUMENT_COLUMNS = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
_TOKENS_PER_READ = 1 << 21


@dataclass(frozen=True)
class StoreSettings:
    """Write settings. The dictionary trains on up to ``sample_documents`` documents, ``sample_tokens`` ids each."""

    dictionary_bytes: int = 112_640
    sample_documents: int = 2_000
    sample_tokens: int = 4_096
    level: int = 3
    shard_bytes: int = 256 << 20


class TokenStore:
    """A token store rooted at ``path``, which must be accessible from the executors."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)

    def write(
        self,
        docs: DataFrame,
        tokenizer: DocumentTokenizer,
        settings: StoreSettings = StoreSettings(),
    ) -> None:
        """Tokenize each text in full and store its ids. Stores are write-once, but an incomplete write can be retried.

        A null or empty text is stored as just the end id. Null doc_ids sort first, rows with duplicate
        doc_ids are all stored in a deterministic order based on their text, and other columns are
        ignored. Empty input produces a store with no shards.
        """
        if self._folder.has("manifest"):
            raise FileExistsError(f"{self._folder.uri} already holds a token store")
        texts = docs.selectExpr(DOC_ID, f"{VALID_TEXT} AS text")
        storage_dtype = np.dtype("<u2" if tokenizer.largest_id < 1 << 16 else "<u4")
        files = _StoreFiles(self._folder.uri)
        files.begin(_train_dictionary(texts, tokenizer, storage_dtype, settings))
        broadcast_tokenizer = broadcast_model(self.spark, tokenizer)

        def tokenize_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in batches:
                for row_slice in iter_bounded_slices(batch["text"], SLICE_BYTES):
                    id_arrays = _unpack_id_arrays(
                        broadcast_tokenizer.value.encode(batch["text"][row_slice]),
                        storage_dtype,
                    )
                    yield from zip(batch["doc_id"][row_slice].to_pylist(), id_arrays)

        def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            documents = tokenize_batches(batches)
            for part, first_doc in enumerate(documents):
                shard = files.write_shard(
                    chain([first_doc], documents), storage_dtype, settings
                )
                yield pa.record_batch(
                    {"task": [TaskContext.get().partitionId()], "part": [part], **shard}
                )

        sort_keys = [col("doc_id"), xxhash64("text"), col("serial")]
        sorted_texts = (
            salt_skewed_ids(texts)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .drop("serial")
        )
        staging_dir = f"manifest-{uuid.uuid4().hex}"
        sorted_texts.mapInArrow(write_shards, _MANIFEST_COLUMNS).write.parquet(
            f"{self._folder.uri}/{staging_dir}"
        )
        self._folder.rename(staging_dir, "manifest")

    def read(self, doc_ids: Collection[int] | None = None) -> DataFrame:
        """Read (doc_id, start, n_tokens, token_ids) rows, where ``start`` is the document's global token offset.

        If ``doc_ids`` is given, shards are pruned by id range and only the matching frames are read.
        """
        manifest = self.spark.read.schema(_MANIFEST_COLUMNS).parquet(
            f"{self._folder.uri}/manifest"
        )
        shards = manifest.selectExpr(
            "*", "sum(n_tokens) OVER (ORDER BY task, part) - n_tokens AS start"
        )
        requested_ids = None if doc_ids is None else sorted(doc_ids)
        if requested_ids is not None:
            ids_col = lit(requested_ids).cast("array<bigint>")
            shards = shards.where(
                exists(
                    ids_col,
                    lambda doc_id: doc_id.between(col("first_id"), col("last_id")),
                )
            )
        files = _StoreFiles(self._folder.uri)

        def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
                yield from files.read_shard(
                    shard["file"], shard["start"], requested_ids
                )

        partitioned_shards = shards.select("file", "start").repartition(
            max(shards.count(), 1)
        )
        return partitioned_shards.mapInArrow(read_shards, _DOCUMENT_COLUMNS)


def _unpack_id_arrays(
    packed_ids: pa.Array | pa.ChunkedArray, storage_dtype: np.dtype
) -> list[np.ndarray]:
    packed, bounds = flatten_bytes(packed_ids)
    return np.split(
        packed.view(ID_TYPE).astype(storage_dtype), bounds[1:] // ID_TYPE.itemsize
    )[:-1]


def _train_dictionary(
    texts: DataFrame,
    tokenizer: DocumentTokenizer,
    storage_dtype: np.dtype,
    settings: StoreSettings,
) -> bytes:
    sample_modulus = texts.count() // settings.sample_documents + 1
    encode = sliced_udf(texts.sparkSession, tokenizer.encode, "binary", SLICE_BYTES)
    sample = texts.where(f"pmod(xxhash64(text), {sample_modulus}) = 0").distinct()
    sample = sample.orderBy(xxhash64("text")).limit(settings.sample_documents)
    ids = sample.select(
        substring(encode(col("text")), 1, settings.sample_tokens * ID_TYPE.itemsize)
    ).toArrow()
    examples = [
        array.tobytes() for array in _unpack_id_arrays(ids.column(0), storage_dtype)
    ]
    try:
        dictionary = zstandard.train_dictionary(
            settings.dictionary_bytes, examples, k=256, d=8, level=settings.level
        )
    except zstandard.ZstdError:
        # Too few examples to train on, so fall back to using them as a raw content dictionary.
        return b"".join(examples)[: settings.dictionary_bytes]
    return dictionary.as_bytes()


@dataclass(frozen=True)
class _StoreFiles:
    """Reader and writer for the dictionary and shard files of the store at ``uri``."""

    uri: str

    def begin(self, dictionary: bytes) -> None:
        fs, root = resolve_filesystem(self.uri)
        fs.create_dir(f"{root}/shards")
        with fs.open_output_stream(f"{root}/dictionary.zdict") as file:
            file.write(dictionary)

    def write_shard(
        self,
        documents: Iterator[tuple[int | None, np.ndarray]],
        storage_dtype: np.dtype,
        settings: StoreSettings,
    ) -> dict[str, pa.Array]:
        """Write one shard, consuming ``documents`` until it is full, and return its manifest row."""
        dictionary, digest = self._dictionary()
        compressor = zstandard.ZstdCompressor(
            settings.level, dictionary, write_checksum=True, write_dict_id=False
        )
        (fs, root), name = (
            resolve_filesystem(self.uri),
            f"shards/{uuid.uuid4().hex}.tok",
        )
        entries, offset = [], _HEADER.itemsize
        with fs.open_output_stream(f"{root}/{name}", buffer_size=1 << 20) as file:
            file.write(
                np.array((_MAGIC, storage_dtype.itemsize, digest), _HEADER).tobytes()
            )
            for doc_id, ids in documents:
                size = file.write(compressor.compress(ids))
                entries.append(
                    (doc_id or 0, doc_id is not None, offset, size, len(ids))
                )
                offset += size
                if (
                    offset + len(entries) * _INDEX_ENTRY.itemsize
                    >= settings.shard_bytes
                ):
                    break
            index = np.array(entries, _INDEX_ENTRY)
            file.write(index.tobytes() + np.array(len(index), _FOOTER).tobytes())
        doc_ids = index["doc_id"][index["has_id"]].tolist() or [None]
        return {
            "file": pa.array([name]),
            "n_tokens": pa.array([index["n_tokens"].sum()], pa.int64()),
            "first_id": pa.array(doc_ids[:1], pa.int64()),
            "last_id": pa.array(doc_ids[-1:], pa.int64()),
        }

    def read_shard(
        self, name: str, start: int, doc_ids: list[int] | None
    ) -> Iterator[pa.RecordBatch]:
        dictionary, digest = self._dictionary()
        decompress = zstandard.ZstdDecompressor(dictionary).decompress
        fs, root = resolve_filesystem(self.uri)
        with fs.open_input_file(f"{root}/{name}") as file:
            magic, id_bytes, header_digest = np.frombuffer(
                file.read_at(_HEADER.itemsize, 0), _HEADER
            ).item()
            if (magic, header_digest) != (_MAGIC, digest):
                raise ValueError(
                    f"{name} was not written with the dictionary of {self.uri}"
                )
            index_end = file.size() - _FOOTER.itemsize
            num_documents = np.frombuffer(
                file.read_at(_FOOTER.itemsize, index_end), _FOOTER
            ).item()
            index_bytes = num_documents * _INDEX_ENTRY.itemsize
            index = np.frombuffer(
                file.read_at(index_bytes, index_end - index_bytes), _INDEX_ENTRY
            )
            starts = start + lengths_to_bounds(index["n_tokens"])[:-1]
            rows = np.arange(len(index))
            if doc_ids is not None:
                rows = rows[index["has_id"] & np.isin(index["doc_id"], doc_ids)]
            run_bounds = find_run_bounds(
                rows - np.arange(len(rows)), starts[rows] // _TOKENS_PER_READ
            )
            for run in np.split(rows, run_bounds[1:])[:-1]:
                entries, frame_bounds = index[run], lengths_to_bounds(
                    index["size"][run]
                )
                frames = np.frombuffer(
                    file.read_at(frame_bounds[-1], entries["offset"][0]), np.uint8
                )
                ids = np.frombuffer(
                    b"".join(map(decompress, np.split(frames, frame_bounds[1:-1]))),
                    f"<u{id_bytes}",
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            entries["doc_id"].copy(), mask=~entries["has_id"]
                        ),
                        "start": starts[run],
                        "n_tokens": entries["n_tokens"].astype(np.int64),
                        "token_ids": to_binary_array(
                            ids.astype(ID_TYPE), lengths_to_bounds(entries["n_tokens"])
                        ),
                    }
                )

    def _dictionary(self) -> tuple[zstandard.ZstdCompressionDict, bytes]:
        fs, root = resolve_filesystem(self.uri)
        with fs.open_input_file(f"{root}/dictionary.zdict") as file:
            content = file.read()
        return zstandard.ZstdCompressionDict(content), hashlib.sha256(content).digest()
