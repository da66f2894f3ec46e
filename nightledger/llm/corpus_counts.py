"""Join document n-grams to their corpus-wide counts.

This follows the standard relational plan: explode, count by key, join by key, regroup by document.
One row per n-gram would make the shuffles many times larger than the corpus, so documents are
hash-partitioned into *batches* of a few megabytes, and each row holds a batch's Golomb-coded distinct
keys for one key partition, the *owner*. An owner receives each n-gram at most once per batch, however
frequent it is. Batches and owners both grow in number with the corpus, while their size stays bounded.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nightledger.llm.documents import (
    TEXT_KEY,
    measure_corpus,
    select_texts,
    salt_skewed_ids,
)
from nightledger.llm.golomb import (
    COUNT_COLUMNS,
    KEY_COLUMNS,
    KeySpace,
    decode_counts,
    encode_counts,
)
from nightledger.llm.ragged import lookup_sorted, reduce_segments, find_run_bounds

BATCH_BYTES_CONF = "spark.nightledger.corpusBatchBytes"

_DEFAULT_BATCH_BYTES = 6 << 20
_JOINED_COLUMNS = f"batch bigint, owner bigint, {COUNT_COLUMNS}"


@dataclass(frozen=True)
class Batches:
    """Document ``rows`` of (doc_id, text, text_key, batch), hash-partitioned into ``count`` batches."""

    rows: DataFrame
    count: int
    text_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> Batches:
        spark = docs.sparkSession
        text_bytes = measure_corpus(docs).text_bytes
        batch_bytes = int(spark.conf.get(BATCH_BYTES_CONF, str(_DEFAULT_BATCH_BYTES)))
        min_parallel_batches = min(
            spark.sparkContext.defaultParallelism, 16 * text_bytes // batch_bytes
        )
        num_batches = max(text_bytes // batch_bytes + 1, min_parallel_batches)
        keyed_df = salt_skewed_ids(select_texts(docs)).selectExpr(
            "*", f"{TEXT_KEY} AS text_key"
        )
        batch_expr = f"pmod(xxhash64(doc_id, text_key, serial), {num_batches}) AS batch"
        return cls(
            keyed_df.selectExpr("doc_id", "text", "text_key", batch_expr),
            num_batches,
            text_bytes,
        )

    def explode(
        self, key_space: KeySpace, count_keys: Callable[[pa.ChunkedArray], tuple]
    ) -> DataFrame:
        """Return rows of (batch, owner, keys, counts). ``count_keys`` returns a :func:`tally` of a batch's texts."""

        def encode_batch(batch: pa.Table) -> pa.Table:
            keys, counts = count_keys(batch["text"])
            encoded_keys, bounds = key_space.encode(keys)
            batch_ids = pa.repeat(batch["batch"][0], len(bounds) - 1)
            return pa.table(
                {"batch": batch_ids, **encoded_keys, **encode_counts(counts, bounds)}
            )

        return self.rows.groupBy("batch").applyInArrow(
            encode_batch, f"batch bigint, {KEY_COLUMNS}, {COUNT_COLUMNS}"
        )

    def regroup(
        self,
        joined_df: DataFrame,
        summarise: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``summarise`` with each batch and the counts of its distinct keys from ``joined_df``."""

        def summarise_batch(batch: pa.Table, responses: pa.Table) -> pa.Table:
            sorted_batch = batch.sort_by(
                [("doc_id", "ascending"), ("text_key", "ascending")]
            )
            return summarise(
                sorted_batch, decode_counts(responses.sort_by("owner")) - 1
            )

        return (
            self.rows.groupBy("batch")
            .cogroup(joined_df.groupBy("batch"))
            .applyInArrow(summarise_batch, schema)
        )


def tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order, and their counts."""
    sorted_keys = np.sort(keys, axis=None)
    run_bounds = find_run_bounds(sorted_keys)
    return sorted_keys[run_bounds[:-1]], np.diff(run_bounds)


def join_leave_one_out_counts(exploded_df: DataFrame, key_space: KeySpace) -> DataFrame:
    """Return each exploded key's count in all *other* batches. The aggregation and the join share one shuffle."""

    def join_partition(messages: pa.Table) -> pa.Table:
        (keys, bounds), counts = key_space.decode(messages), decode_counts(messages)
        return _encode_count_responses(
            messages, _CountTable(keys, counts).counts_of(keys) - counts, bounds
        )

    return exploded_df.groupBy("owner").applyInArrow(join_partition, _JOINED_COLUMNS)


def join_counts(
    exploded_df: DataFrame, training_df: DataFrame, key_space: KeySpace
) -> DataFrame:
    """Return each exploded key's count in a training corpus, which must be exploded with the same ``key_space``."""

    def join_partition(messages: pa.Table, training: pa.Table) -> pa.Table:
        keys, bounds = key_space.decode(messages)
        return _encode_count_responses(
            messages,
            _CountTable(
                key_space.decode(training)[0], decode_counts(training)
            ).counts_of(keys),
            bounds,
        )

    return (
        exploded_df.groupBy("owner")
        .cogroup(training_df.groupBy("owner"))
        .applyInArrow(join_partition, _JOINED_COLUMNS)
    )


class _CountTable:
    """One hash partition of the count table, summed from the batches' partial counts."""

    def __init__(self, keys: np.ndarray, partial_counts: np.ndarray) -> None:
        order = np.argsort(keys)
        run_bounds = find_run_bounds(keys[order])
        self._keys = keys[order[run_bounds[:-1]]]
        self._counts = np.append(
            reduce_segments(np.add, partial_counts[order], run_bounds), 0
        )

    def counts_of(self, keys: np.ndarray) -> np.ndarray:
        return self._counts[lookup_sorted(self._keys, keys)]


def _encode_count_responses(
    messages: pa.Table, counts: np.ndarray, bounds: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "batch": messages["batch"],
            "owner": messages["owner"],
            **encode_counts(counts + 1, bounds),
        }
    )
