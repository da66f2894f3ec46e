"""Exact deduplication by exchanging Golomb-coded fingerprints (Sanders, Schlag and Müller, 2013).

1. Each partition sorts its text fingerprints and sends each to the owner of its key range, at about
   three bytes per row. A fingerprint that occurs multiple times in a partition is sent twice.
2. Each owner replies to every message with a bitmap of the fingerprints it received more than once.
3. The bitmaps are routed back to the partitions, which rescan their rows. Only the texts of these
   *duplicate candidates* are shuffled, for a byte-for-byte comparison. No other text is shuffled.

Step 3 zips two RDDs because a DataFrame join would shuffle the texts. The input is read more than
once, so its partitioning must be deterministic, as it is for any table.
"""

from __future__ import annotations

import base64
import hashlib
import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from nightledger.llm.documents import DOC_ID, TEXT_BYTES, TEXT_KEY, filter_documents
from nightledger.llm.golomb import KEY_COLUMNS, KeySpace, pack_bits, unpack_bits
from nightledger.operators.frames import aggregate
from nightledger.operators.skew import skew_aware_join
from nightledger.storage.scratch import materialize_to_parquet

_ROWS_PER_OWNER = 1_000_000
_MESSAGE_COLUMNS = f"sender int, sender_rows int, {KEY_COLUMNS}"
_SCREENED_COLUMNS = "doc_id bigint, text_key bigint, text_sha256 string, suspect binary"


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[bytes], bytes] = bytes.lower,
    spare_bits: int = 8,
) -> DataFrame:
    """Return (doc_id, text_key, keep_id, group_size, kept, text_sha256) for each row of ``docs``.

    Texts are duplicates if their UTF-8 bytes match after ``normalise``, which by default lower-cases A-Z only.
    In each group, the row with the largest doc_id is ``kept``. At most one unique text in
    ``2 ** spare_bits`` is a false-positive candidate, which adds shuffle cost but does not affect the result.

    Null text is treated as empty. Exactly one row is kept among identical rows, and a row with a null id is kept
    only if its group has no non-null id. Other columns are ignored, and empty input gives an empty result.
    """
    screened_df = materialize_to_parquet(
        _screen(docs, normalise, spare_bits).selectExpr(
            "*", "monotonically_increasing_id() AS row_id"
        )
    )
    candidates_df = screened_df.where("suspect IS NOT NULL")
    dedup_keys = ["text_sha256", "suspect"]
    groups_df = aggregate(
        candidates_df,
        dedup_keys,
        "count(*) AS size",
        "max(struct(doc_id, text_key, row_id)) AS last",
    )
    verified_df = skew_aware_join(candidates_df, groups_df, dedup_keys)
    return verified_df.unionByName(
        screened_df.where("suspect IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        "text_key",
        "coalesce(last.doc_id, doc_id) AS keep_id",
        "coalesce(size, 1) AS group_size",
        "coalesce(last.row_id, row_id) = row_id AS kept",
        "text_sha256",
    )


def drop_exact_copies(
    docs: DataFrame, normalise: Callable[[bytes], bytes] = bytes.lower
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all their columns."""
    return filter_documents(docs, find_exact_duplicates(docs, normalise))


def _screen(
    docs: DataFrame, normalise: Callable[[bytes], bytes], spare_bits: int
) -> DataFrame:
    """Return every row with its digest. ``suspect`` is the normalised text for duplicate candidates, otherwise null."""
    spark, num_rows = docs.sparkSession, docs.count()
    if not num_rows:
        return spark.createDataFrame([], _SCREENED_COLUMNS)
    # With JSON, both sides of the zip come straight from the JVM. Pickled rows would need an extra Python process per side.
    rows_rdd = docs.selectExpr(
        DOC_ID, f"{TEXT_KEY} AS text_key", f"{TEXT_BYTES} AS text"
    ).toJSON()
    num_senders = rows_rdd.getNumPartitions()
    num_owners = max(
        num_rows // _ROWS_PER_OWNER + 1,
        min(num_senders, spark.sparkContext.defaultParallelism),
    )
    exchange = _DedupExchange(
        KeySpace.sized(num_rows, num_senders, num_owners, spare_bits), normalise
    )
    messages_df = materialize_to_parquet(
        spark.createDataFrame(
            rows_rdd.mapPartitionsWithIndex(exchange.send), _MESSAGE_COLUMNS
        )
    )
    bitmaps_df = messages_df.groupBy("owner").applyInArrow(
        lambda messages: exchange.answer(messages),
        "sender int, owner bigint, bitmap binary",
    )
    responses_by_sender = messages_df.join(bitmaps_df, ["sender", "owner"]).groupBy(
        "sender"
    )
    duplicates_df = responses_by_sender.applyInArrow(
        lambda messages: exchange.receive(messages),
        "sender int, sender_rows int, repeated array<bigint>",
    )
    # zip needs equal row counts, so put each partition's duplicate fingerprints in its first row and pad with nulls.
    padding_expr = "explode(array_prepend(array_repeat(CAST(NULL AS ARRAY<BIGINT>), sender_rows - 1), repeated)) AS repeated"
    responses_rdd = (
        duplicates_df.repartitionById(num_senders, "sender")
        .selectExpr(padding_expr)
        .toJSON()
    )
    return spark.createDataFrame(
        rows_rdd.zip(responses_rdd).mapPartitions(exchange.screen),
        _SCREENED_COLUMNS,
        verifySchema=False,
    )


@dataclass(frozen=True)
class _DedupExchange:
    """The sender-side and owner-side steps of the fingerprint exchange, in execution order."""

    space: KeySpace
    normalise: Callable[[bytes], bytes]

    def send(self, sender: int, rows: Iterable[str]) -> Iterator[tuple]:
        fingerprints = np.fromiter(
            (self._fingerprint(self._normal_text(json.loads(row))) for row in rows),
            np.int64,
        )
        distinct, counts = np.unique(fingerprints, return_counts=True)
        messages, _ = self.space.encode(np.repeat(distinct, np.minimum(counts, 2)))
        for message in zip(*(column.to_pylist() for column in messages.values())):
            yield sender, len(fingerprints), *message

    def answer(self, messages: pa.Table) -> pa.Table:
        fingerprints, bounds = self.space.decode(messages)
        _, inverse, counts = np.unique(
            fingerprints, return_inverse=True, return_counts=True
        )
        return messages.select(["sender", "owner"]).append_column(
            "bitmap", pack_bits(counts[inverse] > 1, bounds)
        )

    def receive(self, messages: pa.Table) -> pa.Table:
        """Return a partition's globally duplicated fingerprints, given its messages and their response bitmaps."""
        fingerprints, bounds = self.space.decode(messages)
        duplicates = fingerprints[unpack_bits(messages["bitmap"], bounds)]
        return (
            messages.select(["sender", "sender_rows"])
            .slice(0, 1)
            .append_column("repeated", pa.array([duplicates]))
        )

    def screen(self, zipped_rows: Iterable[tuple[str, str]]) -> Iterator[tuple]:
        duplicates: set[int] = set()
        for row, response in (map(json.loads, pair) for pair in zipped_rows):
            duplicates.update(response.get("repeated") or ())
            normalised_text = self._normal_text(row)
            candidate_text = (
                normalised_text
                if self._fingerprint(normalised_text) in duplicates
                else None
            )
            yield row.get("doc_id"), row["text_key"], hashlib.sha256(
                normalised_text
            ).hexdigest(), candidate_text

    def _normal_text(self, row: dict) -> bytes:
        return self.normalise(base64.b64decode(row["text"]))

    def _fingerprint(self, normalised_text: bytes) -> int:
        return xxhash.xxh3_64_intdigest(normalised_text) >> (64 - self.space.bits)
