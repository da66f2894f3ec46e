"""Approximate aggregations using mergeable sketches, so tasks shuffle small summaries instead of rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from nightledger.operators.frames import aggregate
from nightledger.operators.periods import VALIDITY_COLUMNS, join_as_of

# 2^14 registers: a standard error of 0.8%.
_HLL_PRECISION = 14
# A rank error of about 0.02% at 99% confidence.
_KLL_SIZE = 16_384
# Merge sketches for low-cardinality keys in two stages, so no single task merges one from every input file.
_MERGE_GROUP = "spark_partition_id() div 256 AS merge_group"


def build_card_sketches(transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of active cards per city and day."""
    card_txns = transactions.where("card_num IS NOT NULL AND trans_date IS NOT NULL")
    cities = terminals.selectExpr(
        "terminal_id AS terminal", "terminal_city", *VALIDITY_COLUMNS
    ).dropna()
    return aggregate(
        join_as_of(card_txns, cities, "terminal", "trans_date", "inner"),
        ["terminal_city", "to_date(trans_date) AS trans_day"],
        f"hll_sketch_agg(xxhash64(card_num), {_HLL_PRECISION}) AS sketch",
    )


def estimate_active_cards(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct cards per city. A day may have several sketches."""
    card_counts = aggregate(
        sketches.selectExpr("*", "explode(sequence(0, 6)) AS age"),
        ["terminal_city", "date_add(trans_day, age) AS trans_day"],
        "hll_sketch_estimate(hll_union_agg(if(age = 0, sketch, NULL), true)) AS cards_day",
        "hll_sketch_estimate(hll_union_agg(sketch, true)) AS cards_week",
    )
    return card_counts.where("cards_day > 0")


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of amounts per operation type and result.

    The sketch stores integer cents, so each estimate is an amount present in the data.
    """
    keys = ["oper_type", "oper_result"]
    cents = transactions.where("amt IS NOT NULL").selectExpr(
        *keys, "bigint(amt * 100) AS cents", _MERGE_GROUP
    )
    partial = aggregate(
        cents,
        [*keys, "merge_group"],
        f"kll_sketch_agg_bigint(cents, {_KLL_SIZE}) AS sketch",
    )
    return aggregate(
        partial, keys, f"kll_merge_agg_bigint(sketch, {_KLL_SIZE}) AS sketch"
    ).selectExpr(
        *keys,
        "kll_sketch_get_n_bigint(sketch) AS transactions",
        *(
            f"CAST(kll_sketch_get_quantile_bigint(sketch, {percent / 100}D) * 0.01 AS DECIMAL(18, 2)) AS p{percent}"
            for percent in (50, 90, 99)
        ),
    )


def find_frequent_rejects(
    transactions: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find all cards and terminals with at least ``min_share`` of all rejects, and none below half that share."""
    # The sketch's count error is under 3.5 / max_items_tracked of the rows, i.e. a fifth of min_share.
    max_items_tracked = math.ceil(17.5 / min_share)
    reject_keys = transactions.where("oper_result = 'reject'").selectExpr(
        "stack(2, 'card', card_num, 'terminal', terminal) AS (key_kind, key_value)",
        _MERGE_GROUP,
    )
    partial = aggregate(
        reject_keys,
        ["key_kind", "merge_group"],
        "count(*) AS all_rejects",
        f"approx_top_k_accumulate(key_value, {max_items_tracked}) AS sketch",
    )
    merged = aggregate(
        partial,
        ["key_kind"],
        "sum(all_rejects) AS all_rejects",
        f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch",
    )
    # At most this many values can each reach half of min_share.
    top_k = math.ceil(2 / min_share)
    return (
        merged.selectExpr(
            "*",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (key_value, rejects)",
        )
        .where(
            f"key_value IS NOT NULL AND rejects >= {0.75 * min_share}D * all_rejects"
        )
        .select("key_kind", "key_value", "rejects")
    )
