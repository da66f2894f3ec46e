"""A corpus stored in numbered shards that can be resized with minimal data movement.

A shard is a sequence of documents, stored as size-bounded Parquet *parts* listed in order in a
manifest. Resharding solves a minimum-cost flow (:mod:`nightledger.llm.flow`), splits the outgoing
blocks off the ends of their shards, and rewrites only the parts that overlap a block, without a
shuffle. The new manifest references all other parts in place and is written last. Nothing is
overwritten, so the old layout stays readable and a failed run is safe to retry.

A document's size is the UTF-8 byte length of its text (zero if null) plus :data:`ROW_OVERHEAD`.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, struct
from pyspark.sql.types import StructType

from nightledger.llm.documents import TEXT_BYTES, TEXT_KEY, salt_skewed_ids
from nightledger.llm.flow import Transfer, plan_transfers
from nightledger.operators.frames import aggregate, create_local_df, over
from nightledger.storage.folders import Folder

ROW_OVERHEAD = 16

_ROW_SIZE_EXPR = f"CAST(length({TEXT_BYTES}) AS BIGINT) + {ROW_OVERHEAD}"
_MANIFEST_COLUMNS = (
    "shard int, name string, folder string, rows bigint, bytes bigint, "
    "least_place bigint, least_start bigint, first_slot bigint, first_byte bigint"
)
_MAX_BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class ShardPart:
    """A contiguous range of a shard's documents, starting at ``first_slot`` and ``first_byte``.

    The stored ``place`` and ``start`` columns are read relative to their minimums, so a part can
    change position within a shard without its files being rewritten.
    """

    shard: int
    name: str
    folder: str
    rows: int
    bytes: int
    least_place: int
    least_start: int
    first_slot: int = 0
    first_byte: int = 0


def compute_equal_capacities(total_bytes: int, num_shards: int) -> dict[int, int]:
    return {shard: (total_bytes + shard) // num_shards for shard in range(num_shards)}


class ShardedCorpus:
    """A shard layout defined by the manifest under ``path``. Only part metadata is held in memory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)

    @classmethod
    def create(
        cls, docs: DataFrame, shard_col: Column, path: str, part_bytes: int = 64 << 20
    ) -> ShardedCorpus:
        """Write every row, with all its columns, to the shard given by ``shard_col`` (shard 0 if null).

        Large shards are hash-partitioned into parts of about ``part_bytes``, written by separate tasks.
        Null ids and duplicate rows are preserved, and empty input produces no parts.
        """
        corpus = cls(docs.sparkSession, path)
        keyed = docs.select(
            "doc_id",
            coalesce(shard_col.cast("int"), lit(0)).alias("shard"),
            expr(f"{_ROW_SIZE_EXPR} AS size"),
            expr(f"{TEXT_KEY} AS text_key"),
            struct("*").alias("document"),
        )
        salted = salt_skewed_ids(keyed).selectExpr(
            "shard", "size", "xxhash64(doc_id, text_key, serial) AS lot", "document"
        )
        part_counts = aggregate(
            salted, ["shard"], f"sum(size) DIV {part_bytes} + 1 AS parts"
        ).collect()
        bucketed = corpus._attach(
            salted, part_counts, "shard int, parts bigint"
        ).selectExpr("*", "pmod(lot, parts) AS rank")
        window = over(
            ["shard", "rank"], ["document.doc_id", "lot"], "ROWS UNBOUNDED PRECEDING"
        )
        offset_exprs = (
            f"count(*) {window} - 1 AS place",
            f"sum(size) {window} - size AS start",
        )
        corpus._store(
            bucketed.selectExpr(
                "shard", "shard AS origin", "rank", *offset_exprs, "size", "document"
            )
        )
        return corpus

    @cached_property
    def parts(self) -> list[ShardPart]:
        manifest = self.spark.read.schema(_MANIFEST_COLUMNS).parquet(
            f"{self._folder.uri}/manifest"
        )
        return sorted(
            (ShardPart(*row) for row in manifest.collect()),
            key=lambda part: (part.shard, part.first_slot),
        )

    def sizes(self) -> Counter[int]:
        """Return the size of each shard in bytes."""
        sizes = Counter()
        for part in self.parts:
            sizes[part.shard] += part.bytes
        return sizes

    def read(self) -> DataFrame:
        """Return (shard, slot, size, document) rows. Slots are contiguous from 0, and ``document`` is a struct."""
        return self._rows(self.parts).select("shard", "slot", "size", "document")

    def reshard(
        self,
        capacities: Mapping[int, int],
        path: str,
        zones: Mapping[int, str] | None = None,
    ) -> tuple[ShardedCorpus, list[Transfer]]:
        """Write a layout to ``path`` with shards sized to ``capacities`` in bytes. Return it and the transfers.

        Documents are never split, so a shard can deviate from its capacity by about the largest document's size.
        The new layout still references the unchanged parts of this one.
        """
        sizes = self.sizes()
        transfers = plan_transfers(sizes, self._at_document_bounds(capacities), zones)
        blocks = _group_blocks_by_part(self.parts, sizes, transfers)
        affected = self._rows([part for part in self.parts if part.name in blocks])
        routed = self._attach(
            affected,
            blocks.items(),
            "name string, blocks array<struct<end bigint, target int>>",
        )
        resharded = ShardedCorpus(self.spark, path)
        resharded._store(
            routed.selectExpr(
                "filter(blocks, block -> offset + size DIV 2 < block.end)[0].target AS shard",
                "shard AS origin",
                "first_slot AS rank",
                "place",
                "start",
                "size",
                "document",
            ),
            untouched=[part for part in self.parts if part.name not in blocks],
        )
        return resharded, transfers

    def _at_document_bounds(self, capacities: Mapping[int, int]) -> dict[int, int]:
        """Align each shrinking shard's capacity to a document boundary so that rounding errors cancel out."""
        split_parts = [
            part
            for part in self.parts
            if 0 < capacities.get(part.shard, 0) - part.first_byte < part.bytes
        ]
        df = self._attach(
            self._rows(split_parts), capacities.items(), "shard int, capacity bigint"
        )
        boundary_docs = df.where(
            "offset < capacity AND capacity < offset + size"
        ).select("shard", "offset", "size")
        aligned = dict(capacities)
        excess = 0
        sizes = self.sizes()
        for shard, offset, size in sorted(boundary_docs.collect()):
            aligned[shard] = (
                offset + size
                if 2 * (capacities[shard] - excess - offset) > size
                else offset
            )
            excess += aligned[shard] - capacities[shard]
        if excess < 0:
            aligned[
                max(aligned, key=lambda shard: aligned[shard] - sizes[shard])
            ] -= excess
        return aligned

    def _rows(self, parts: Sequence[ShardPart]) -> DataFrame:
        stored = self.spark.read.parquet(
            f"{self._folder.uri}/schema", *(part.folder for part in parts)
        )
        joined = self._attach(
            stored.drop("shard"), map(astuple, parts), _MANIFEST_COLUMNS, key="name"
        )
        return joined.selectExpr(
            "*",
            "place - least_place + first_slot AS slot",
            "start - least_start + first_byte AS offset",
        )

    def _attach(
        self,
        df: DataFrame,
        metadata: Iterable[Sequence],
        schema_ddl: str,
        key: str | None = None,
    ) -> DataFrame:
        """Join per-shard or per-part ``metadata`` to ``df``. The join key defaults to the first metadata column."""
        metadata = list(metadata)
        lookup = create_local_df(self.spark, metadata, StructType.fromDDL(schema_ddl))
        return df.join(
            broadcast(lookup) if len(metadata) <= _MAX_BROADCAST_ROWS else lookup,
            key or lookup.columns[0],
        )

    def _store(self, df: DataFrame, untouched: Sequence[ShardPart] = ()) -> None:
        """Write one part per (shard, origin, rank) in ``df``. Within a shard, retained rows precede incoming rows."""
        if self._folder.has("manifest"):
            raise FileExistsError(f"{self._folder.uri} already holds a sharded corpus")
        attempt_id = uuid.uuid4().hex
        root = f"{self._folder.uri}/parts-{attempt_id}"
        named = df.selectExpr(
            "*", f"concat_ws('-', shard, origin, rank, '{attempt_id}') AS name"
        )
        named.withColumn("part", col("name")).write.partitionBy("part").parquet(
            root, compression="zstd"
        )
        named.where("false").write.parquet(f"{self._folder.uri}/schema", mode="append")
        part_stats = aggregate(
            self.spark.read.schema(named.schema).parquet(root),
            ["shard", "origin != shard", "origin", "rank", "name"],
            "count(*)",
            "sum(size)",
            "min(place)",
            "min(start)",
        )
        new_parts = [
            ShardPart(row.shard, row.name, f"{root}/part={row.name}", *row[-4:])
            for row in sorted(part_stats.collect())
        ]
        manifest_rows = map(astuple, _recompute_part_offsets([*untouched, *new_parts]))
        manifest = create_local_df(
            self.spark, manifest_rows, StructType.fromDDL(_MANIFEST_COLUMNS)
        )
        manifest.coalesce(1).write.parquet(f"{self._folder.uri}/manifest-{attempt_id}")
        self._folder.rename(f"manifest-{attempt_id}", "manifest")


def _recompute_part_offsets(parts: Iterable[ShardPart]) -> list[ShardPart]:
    """Return the parts with row and byte offsets updated to be contiguous within each shard."""
    row_offsets = Counter()
    byte_offsets = Counter()
    updated_parts = []
    for part in parts:
        updated_parts.append(
            replace(
                part,
                first_slot=row_offsets[part.shard],
                first_byte=byte_offsets[part.shard],
            )
        )
        row_offsets[part.shard] += part.rows
        byte_offsets[part.shard] += part.bytes
    return updated_parts


def _group_blocks_by_part(
    parts: Iterable[ShardPart], sizes: Counter[int], transfers: Sequence[Transfer]
) -> dict[str, list[tuple[int, int]]]:
    """Map each part affected by a transfer to its overlapping blocks, as (end offset in shard, target shard)."""
    retained_bytes = sizes.copy()
    blocks = defaultdict(list)
    for source, target, size in reversed(transfers):
        blocks[source].append((retained_bytes[source], target))
        retained_bytes[source] -= size
    blocks_by_shard = {
        shard: [(retained_bytes[shard], shard), *reversed(outgoing)]
        for shard, outgoing in blocks.items()
    }
    blocks_by_part = {}
    for part in parts:
        if (end := part.first_byte + part.bytes) > retained_bytes[part.shard]:
            shard_blocks = blocks_by_shard[part.shard]
            first = bisect_right(
                shard_blocks, part.first_byte, key=lambda block: block[0]
            )
            blocks_by_part[part.name] = shard_blocks[
                first : bisect_left(shard_blocks, end, key=lambda block: block[0]) + 1
            ]
    return blocks_by_part
