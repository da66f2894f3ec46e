"""Exact per-key medians that scale to skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nightledger.operators.frames import aggregate, over, union_all
from nightledger.operators.sequences import FRAME_THROUGH_CURRENT_ROW
from nightledger.operators.skew import find_skewed_keys
from nightledger.storage.scratch import checkpointed

# Values in a bucket differ by about 0.1%, and the full decimal(18,2) range needs fewer than 40,000 buckets.
_BUCKETS_PER_LOG_UNIT = 1000


def with_median_and_mad(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Add each key's ``group_size``, the ``median`` of ``value``, and its median absolute deviation as ``spread``.

    The key must be non-null and the value non-negative. Even-sized groups use the lower median.
    """
    skewed = find_skewed_keys(rows, key)
    strategies = [(rows.where(f"NOT {skewed.condition}"), _median_by_sorting)]
    if skewed:
        strategies.append((rows.where(skewed.condition), _median_by_histogram))
    return union_all(
        with_median(
            with_median(df, key, value, "median").drop("group_size"),
            key,
            f"abs({value} - median)",
            "spread",
        )
        for df, with_median in strategies
    )


def _median_by_sorting(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    window_spec = ([key], ["measure"])
    group_window = over(
        *window_spec, "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    ranked = rows.selectExpr("*", f"{value} AS measure").selectExpr(
        "*",
        f"row_number() {over(*window_spec)} AS place",
        f"count(*) {group_window} AS group_size",
    )
    median_expr = (
        f"max(if(place = (group_size + 1) div 2, measure, NULL)) {group_window}"
    )
    return ranked.selectExpr(*rows.columns, "group_size", f"{median_expr} AS {name}")


def _median_by_histogram(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Find the histogram bucket that contains the median, then the exact value within it.

    Only counts are shuffled, and each broadcast has one row per skewed key.
    """
    bucketed = rows.selectExpr(
        key,
        f"{value} AS measure",
        f"floor(log1p({value}) * {_BUCKETS_PER_LOG_UNIT}) AS band",
    )
    histogram = aggregate(bucketed, [key, "band"], "count(*) AS size").selectExpr(
        "*",
        f"sum(size) {over([key], ['band'], FRAME_THROUGH_CURRENT_ROW)} - size AS below",
        f"sum(size) {over([key])} AS group_size",
    )
    median_ranks = histogram.selectExpr(
        key, "band", "size", "group_size", "(group_size + 1) div 2 - below AS wanted"
    )
    candidates = bucketed.join(
        median_ranks.where("wanted BETWEEN 1 AND size").hint("broadcast"), [key, "band"]
    )
    value_counts = aggregate(
        candidates, [key, "group_size", "wanted", "measure"], "count(*) AS copies"
    ).selectExpr(
        "*",
        f"sum(copies) {over([key], ['measure'], FRAME_THROUGH_CURRENT_ROW)} AS reached",
    )
    medians = value_counts.where("wanted > reached - copies AND wanted <= reached")
    return rows.join(
        checkpointed(medians.selectExpr(key, "group_size", f"measure AS {name}")).hint(
            "broadcast"
        ),
        key,
    )
