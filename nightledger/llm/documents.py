"""Shared helpers for reading documents, broadcasting models and applying keep/drop decisions."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from nightledger.llm.ragged import iter_bounded_slices
from nightledger.operators.frames import aggregate
from nightledger.operators.skew import find_skewed_keys
from nightledger.storage.scratch import materialize_to_parquet

DOC_ID = "CAST(doc_id AS BIGINT) AS doc_id"
TEXT_BYTES = "CAST(coalesce(CAST(text AS STRING), '') AS BINARY)"
# Distinguishes rows with a duplicate or null doc_id.
TEXT_KEY = f"xxhash64({TEXT_BYTES})"

_SKEWED_ID_THRESHOLD = 1000


class CorpusSize(NamedTuple):
    documents: int
    text_bytes: int


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` (as UTF-8 bytes) to avoid column name collisions. Null text becomes empty."""
    return docs.selectExpr(DOC_ID, f"{TEXT_BYTES} AS text")


def measure_corpus(docs: DataFrame) -> CorpusSize:
    return CorpusSize(
        *select_texts(docs)
        .selectExpr("count(*)", "coalesce(sum(octet_length(text)), 0)")
        .first()
    )


def salt_skewed_ids(df: DataFrame) -> DataFrame:
    """Add a ``serial`` salt column that numbers the rows of skewed doc_id values, including null.

    Hashing with the salt distributes even identical rows evenly. Salted rows are materialized so that
    task retries partition them the same way. All other rows get 0 and are not materialized.
    """
    skewed_keys = find_skewed_keys(df, "doc_id", _SKEWED_ID_THRESHOLD)
    unsalted_df = df.where(f"NOT {skewed_keys.condition}").selectExpr(
        "*", "0L AS serial"
    )
    if not skewed_keys:
        return unsalted_df
    salted_df = df.where(skewed_keys.condition).selectExpr(
        "*", "monotonically_increasing_id() AS serial"
    )
    return unsalted_df.union(materialize_to_parquet(salted_df))


class _PickleByValue:
    """Wrapper that unpickles to the wrapped value, including its code, which a plain broadcast would omit."""

    def __init__(self, value: Any) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker unpickles it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def release_memory() -> None:
    """Release unused allocator memory. Workers outlive tasks and would otherwise hold it into later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sliced_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that applies ``func`` to slices of about ``slice_bytes``, never splitting a binary value."""
    broadcast_func = broadcast_model(spark, func)

    def apply(values: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [
                broadcast_func.value(values[chunk])
                for chunk in iter_bounded_slices(values, slice_bytes)
            ]
        )
        release_memory()
        return results

    return arrow_udf(apply, return_type)


def filter_documents(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked as kept, given one (doc_id, text_key, kept) decision per row.

    Rows with the same id and text are indistinguishable: if any of them is dropped, at most one is kept.
    """
    key_decisions_df = aggregate(
        decisions_df,
        ["doc_id", "text_key"],
        "bool_and(kept) AS all_stay",
        "bool_or(kept) AS one_stays",
    )
    drop_keys_df = materialize_to_parquet(key_decisions_df.where("NOT all_stay"))
    join_condition = expr(
        "doc.doc_id <=> loser.doc_id AND xxhash64(coalesce(CAST(doc.text AS STRING), '')) = loser.text_key"
    )
    unaffected_df = docs.alias("doc").join(
        drop_keys_df.alias("loser"), join_condition, "left_anti"
    )
    duplicate_keys_df = drop_keys_df.where("one_stays")
    if duplicate_keys_df.isEmpty():
        return unaffected_df
    duplicates_df = docs.alias("doc").join(
        duplicate_keys_df.alias("loser"), join_condition, "left_semi"
    )
    keyed_df = duplicates_df.selectExpr(
        "doc_id", f"{TEXT_KEY} AS text_key", "struct(*) AS row"
    )
    return unaffected_df.union(
        aggregate(keyed_df, ["doc_id", "text_key"], "any_value(row) AS row").select(
            "row.*"
        )
    )
