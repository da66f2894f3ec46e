"""Key-based deduplication for append-only tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nightledger.operators.bloom import bloom_prefilter
from nightledger.operators.frames import over, top_n_per_group
from nightledger.operators.skew import (
    find_skewed_keys,
    can_broadcast_keys,
    filter_by_keys,
    split_excess_rows,
)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per non-null ``key``, ordered by the other columns left to right, ascending, nulls last."""
    return top_n_per_group(
        df.where(f"{key} IS NOT NULL"), [key], _get_dedup_order(df, key), 1
    ).drop("place")


def mark_first_per_key(df: DataFrame, key: str) -> DataFrame:
    """Add an ``is_first`` flag that is true for exactly the rows :func:`deduplicate_by_key` would keep.

    Rows with a null key and the excess rows of skewed keys are not shuffled.
    """
    keyed_df = df.where(f"{key} IS NOT NULL")
    order_by = _get_dedup_order(df, key)
    candidates, excess_df = split_excess_rows(
        keyed_df, find_skewed_keys(keyed_df, key), order_by, keep=1
    )
    flagged_df = candidates.selectExpr(
        "*", f"row_number() {over([key], order_by)} = 1 AS is_first"
    )
    return flagged_df.unionByName(
        excess_df.unionByName(df.where(f"{key} IS NULL")).selectExpr(
            "*", "false AS is_first"
        )
    )


def find_stored_matches(
    batch: DataFrame, stored: DataFrame, key: str, batch_size: int | None = None
) -> DataFrame:
    """Return the distinct ``stored`` rows whose ``key`` appears in ``batch``.

    If the batch's keys are small enough to broadcast, ``stored`` is scanned without a shuffle. Otherwise
    it is prefiltered with a Bloom filter of the keys before shuffling. Omitting ``batch_size``
    triggers a count of ``batch``.
    """
    batch_size = batch.count() if batch_size is None else batch_size
    if can_broadcast_keys(batch, batch_size):
        return stored.join(
            batch.select(key).distinct().hint("broadcast"), key, "left_semi"
        ).distinct()
    return filter_by_keys(
        bloom_prefilter(stored, batch, key, batch_size), batch, key
    ).distinct()


def unseen_rows(
    batch: DataFrame, stored: DataFrame, key: str, batch_size: int | None = None
) -> DataFrame:
    """Deduplicate ``batch`` and drop keys already in ``stored``. Only the ``key`` column of ``stored`` is read."""
    existing_keys = find_stored_matches(batch, stored.select(key), key, batch_size)
    return deduplicate_new_keys(batch, existing_keys, key)


def deduplicate_new_keys(
    batch: DataFrame, existing_keys: DataFrame, key: str
) -> DataFrame:
    """Apply :func:`deduplicate_by_key`, then exclude ``existing_keys``, which must be distinct.

    Deduplication removes any key skew before the join, so both steps share one shuffle.
    """
    # Avoid an anti join: Spark would push it below the deduplication, sending all rows of a skewed key to one task.
    flagged_df = deduplicate_by_key(batch, key).join(
        existing_keys.selectExpr(key, "true AS is_seen"), key, "left"
    )
    return flagged_df.where("is_seen IS NULL").drop("is_seen")


def _get_dedup_order(df: DataFrame, key: str) -> list[str]:
    return [f"{column} NULLS LAST" for column in df.columns if column != key]
