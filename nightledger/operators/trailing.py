"""Per-key sums over trailing time windows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from nightledger.functions.times import MICROSECOND, period_number
from nightledger.operators.frames import aggregate, over, union_all
from nightledger.operators.skew import find_skewed_keys


class TrailingSum(NamedTuple):
    """A sum of the SQL expression ``value`` over a lookback window of length ``reach``."""

    value: str
    reach: timedelta


def with_trailing_sums(
    df: DataFrame, key: str, time_col: str, sums: Mapping[str, TrailingSum]
) -> DataFrame:
    """Add a column per entry of ``sums``, and ``idle_micros``, the time since the key's previous timestamp.

    Each window includes only rows with the same key and a strictly earlier ``time_col``.
    Both ``key`` and ``time_col`` must be non-null.
    """
    skewed = find_skewed_keys(df, key)
    value_exprs = (f"{spec.value} AS {name}_value" for name, spec in sums.items())
    events = df.selectExpr(
        "*", f"{period_number(time_col, MICROSECOND)} AS tick", *value_exprs
    )
    unskewed_rows = events.where(f"NOT {skewed.condition}").selectExpr(
        "*", f"xxhash64({key}) AS sequence"
    )
    results = [
        unskewed_rows.selectExpr(
            *df.columns, *_trailing_sum_exprs(["sequence", key], sums)
        )
    ]
    if skewed:
        skewed_rows = events.where(skewed.condition)
        with_sums = skewed_rows.join(
            _trailing_sums_for_skewed_keys(skewed_rows, key, sums), [key, "tick"]
        )
        results.append(with_sums.selectExpr(*df.columns, *sums, "idle_micros"))
    return union_all(results)


def _trailing_sum_exprs(
    partition_cols: Sequence[str], sums: Mapping[str, TrailingSum]
) -> list[str]:
    """Express each sum as the difference of two running totals, since a sliding frame is recomputed for every row."""

    def window_older_than(micros: int) -> str:
        return over(
            partition_cols,
            ["tick"],
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND {micros + 1}L PRECEDING",
        )

    def running_total(name: str, micros: int) -> str:
        return f"coalesce(sum({name}_value) {window_older_than(micros)}, 0)"

    sum_exprs = [
        f"{running_total(name, 0)} - {running_total(name, lookback // MICROSECOND)} AS {name}"
        for name, (_, lookback) in sums.items()
    ]
    return [*sum_exprs, f"tick - max(tick) {window_older_than(0)} AS idle_micros"]


def _trailing_sums_for_skewed_keys(
    df: DataFrame, key: str, sums: Mapping[str, TrailingSum]
) -> DataFrame:
    """Compute trailing sums for each distinct timestamp of each skewed key.

    Rows are pre-aggregated by timestamp before the shuffle, then split into time slices. Each slice
    is padded with the preceding lookback window and the last timestamp before the slice.
    """
    lookback_micros = max(spec.reach for spec in sums.values()) // MICROSECOND
    slice_micros = 2 * lookback_micros
    totals = aggregate(
        df, [key, "tick"], *(f"sum({name}_value) AS {name}_value" for name in sums)
    )
    sliced = totals.selectExpr(
        "*",
        f"explode(sequence(tick div {slice_micros}, (tick + {lookback_micros}) div {slice_micros})) AS slice",
    )
    last_timestamps = aggregate(
        df, [key, f"tick div {slice_micros} AS home"], "max(tick) AS tick"
    ).selectExpr(key, "tick", f"lead(home) {over([key], ['home'])} AS slice")
    return (
        union_all([sliced, last_timestamps.where("slice IS NOT NULL")])
        .selectExpr(key, "tick", "slice", *_trailing_sum_exprs(["slice", key], sums))
        .where(f"tick div {slice_micros} = slice")
    )
