"""Per-key window calculations that avoid sorting a skewed key in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import Literal

from pyspark.sql import DataFrame

from nightledger.functions.literals import literal
from nightledger.functions.times import period_number
from nightledger.operators.frames import descending, over, top_n_per_group
from nightledger.operators.skew import SkewedKeys, rows_per_task

FRAME_THROUGH_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# Each duration divides a day evenly, so no slice spans midnight.
_SLICE_SECONDS = (3600, 600, 60, 10, 1)
_ROWS_PER_SLICE = 1_000_000
_MAX_SPLIT_POINTS = 10_000


def _choose_slice_duration(skewed: SkewedKeys) -> timedelta:
    """Return the longest slice duration that fits in a task even if the largest key's rows all fall on one day."""
    candidates = (
        seconds
        for seconds in _SLICE_SECONDS
        if skewed.most_rows * seconds <= _ROWS_PER_SLICE * 86_400
    )
    return timedelta(seconds=next(candidates, _SLICE_SECONDS[-1]))


def sample_split_points(
    df: DataFrame, skewed_timestamps: SkewedKeys, order: Sequence[str]
) -> list[tuple[datetime, str]]:
    """Sample split points for the rows of ``skewed_timestamps``, which time slicing alone cannot divide.

    The points come from the first two columns of ``order``, a timestamp and a string.
    The choice of split points does not affect results.
    """
    if not skewed_timestamps:
        return []
    candidates = df.where(skewed_timestamps.condition).selectExpr(
        order[0], f"coalesce({order[1]}, '')"
    )
    sampled = candidates.sample(min(1.0, 4 / rows_per_task(df)), seed=0).selectExpr(
        "*", "xxhash64(*) AS lot"
    )
    return sorted(
        {
            (timestamp, tiebreaker)
            for timestamp, tiebreaker, _ in sampled.orderBy("lot").take(
                _MAX_SPLIT_POINTS
            )
        }
    )


def slice_skewed_keys(
    df: DataFrame,
    skewed: SkewedKeys,
    order: Sequence[str],
    behind: int,
    lane: str | None = None,
    cuts: Sequence[tuple[datetime, str]] = (),
) -> DataFrame:
    """Prepare ``df`` for a ``lag`` over windows partitioned by the key and ``slice``.

    ``order`` must start with a non-null timestamp. An unskewed key forms a single slice. A skewed key
    is split into time slices, each padded with copies of the ``behind`` preceding rows, regardless of
    their age. These overlap rows are flagged as ``borrowed``; drop them after applying the window.

    ``lane`` is an expression that divides a key's rows into subgroups. When given, each slice also gets
    the ``behind`` preceding rows of each subgroup and one row from the subgroup's next slice, so that
    ``lead`` finds the day on which the subgroup continues. Each split point in ``cuts`` also starts a new slice.
    """
    sliced = df.selectExpr(
        "*", f"{slice_id_expr(skewed, order, cuts)} AS slice", "false AS borrowed"
    )
    if not skewed:
        return sliced

    subgroup_keys = [skewed.key, lane] if lane else [skewed.key]
    last_rows = top_n_per_group(
        sliced.where(skewed.condition),
        ["slice", *subgroup_keys],
        descending(order),
        behind,
    )
    target_slices = [
        f"lead(slice, {offset}) {over([skewed.key], order)}"
        for offset in range(1, behind + 1)
    ]
    if lane:
        target_slices += [
            f"lead(slice, {offset}) {over(subgroup_keys, order)}"
            for offset in range(1, behind + 1)
        ]
        target_slices.append(f"lag(slice) {over(subgroup_keys, order)}")
    overlap_rows = last_rows.selectExpr(
        *df.columns, "slice AS home", f"array({', '.join(target_slices)}) AS borrowers"
    ).selectExpr(
        *df.columns,
        "explode(array_except(borrowers, array(home, NULL))) AS slice",
        "true AS borrowed",
    )
    return sliced.unionByName(overlap_rows)


def slice_id_expr(
    skewed: SkewedKeys, order: Sequence[str], cuts: Sequence[tuple[datetime, str]] = ()
) -> str:
    """Return SQL for the slice ID that :func:`slice_skewed_keys` assigns to an original row. Unskewed keys get 0."""
    if not skewed:
        return "0L"
    slice_id = period_number(order[0], _choose_slice_duration(skewed))
    if cuts:
        slice_id += f" + {_split_index_expr(order, cuts)}"
    return f"if({skewed.condition}, {slice_id}, 0L)"


def _split_index_expr(
    order: Sequence[str], cuts: Sequence[tuple[datetime, str]]
) -> str:
    """Return SQL that counts the split points at or before a row by binary search. ``cuts`` must be sorted."""
    split_points = ", ".join(
        f"struct({literal(timestamp)} AS moment, {literal(tiebreaker)} AS text)"
        for timestamp, tiebreaker in cuts
    )
    sort_key = f"struct({order[0]} AS moment, coalesce({order[1]}, '') AS text)"
    steps = ", ".join(
        str(1 << power) for power in reversed(range(len(cuts).bit_length()))
    )
    search_lambda = f"(passed, step) -> if(get(array({split_points}), passed + step - 1) <= {sort_key}, passed + step, passed)"
    return f"aggregate(array({steps}), 0, {search_lambda})"


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    agg_func: Literal["sum", "max"],
    value: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the running sum or maximum of ``value`` per key, excluding the current row.

    Expects one row per key and ``time_col``. The first row gets 0 for a sum and null for a maximum.
    Each day is aggregated separately, and only the daily totals share a single window partition per key.
    """
    combine_template = (
        "coalesce({}, 0) + coalesce({}, 0)" if agg_func == "sum" else "greatest({}, {})"
    )
    day_keys = [*keys, f"to_date({time_col})"]
    within_days = df.selectExpr(
        "*",
        f"{agg_func}({value}) {over(day_keys, [time_col], FRAME_BEFORE_CURRENT_ROW)} AS earlier_today",
        f"lead(true) {over(day_keys, [time_col])} IS NULL AS ends_day",
    )
    day_end_window = over(
        [*keys, f"if(ends_day, NULL, to_date({time_col}))"],
        [time_col],
        FRAME_BEFORE_CURRENT_ROW,
    )
    day_total = combine_template.format("earlier_today", value)
    across_days = within_days.selectExpr(
        "*",
        f"if(ends_day, {agg_func}({day_total}) {day_end_window}, NULL) AS earlier_days",
    )
    running_expr = combine_template.format(
        "earlier_today", f"max(earlier_days) {over(day_keys)}"
    )
    return across_days.selectExpr(*df.columns, f"{running_expr} AS {output_col}")
