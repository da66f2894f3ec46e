"""Temporal joins and merges on validity periods, from ``effective_from`` to ``effective_to``, both inclusive."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nightledger.functions.literals import literal
from nightledger.functions.times import MICROSECOND, SECOND, period_number
from nightledger.operators.frames import aggregate, over, union_all
from nightledger.operators.sequences import (
    FRAME_BEFORE_CURRENT_ROW,
    with_running_aggregate,
)
from nightledger.operators.skew import (
    SkewedKeys,
    find_skewed_keys,
    fits_broadcast,
    skew_aware_join,
    hide_partitioning,
)
from nightledger.schemas import OPEN_END
from nightledger.storage.scratch import checkpointed

VALIDITY_COLUMNS = ("effective_from", "effective_to")
IS_OPEN = f"effective_to <=> {literal(OPEN_END)}"
IS_ACTIVE = f"{IS_OPEN} AND NOT deleted_flg"
HAS_DURATION = "effective_from <= effective_to"

SKEWED_VERSIONS_SETTING = "spark.nightledger.crowdedKeyVersions"

_DEFAULT_SKEWED_VERSIONS = 1000
# Widths range from about a minute to more than the full timestamp range.
_BIN_WIDTHS_SECONDS = tuple(64**power for power in range(1, 9))


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    how: Literal["left", "inner", "left_anti"] = "left",
) -> DataFrame:
    """Join each row to the versions of its ``key`` that were valid at ``time_col`` (a point-in-time join).

    This is an equi-join with the bounds as a residual condition: Spark broadcasts ``versions`` if
    it is small enough, and otherwise shuffles both sides and splits skewed partitions.
    Each row is compared with every version of its key, so when the history is too large to broadcast,
    keys with very many versions are also joined on time bins.
    """
    skewed = not fits_broadcast(versions) and _find_version_skewed_keys(versions, key)
    if not skewed:
        return _join_on_validity(df, versions, [key], time_col, how)

    unskewed_result = _join_on_validity(
        *(side.where(f"NOT {skewed.condition}") for side in (df, versions)),
        [key],
        time_col,
        how,
    )
    skewed_rows = checkpointed(df.where(skewed.condition))
    matched = _join_by_time_bins(
        skewed_rows, versions.where(skewed.condition), key, time_col
    )
    unmatched = skew_aware_join(
        skewed_rows,
        matched.select(key, time_col).distinct(),
        [key, time_col],
        "left_anti",
    )
    skewed_results = {
        "inner": [matched],
        "left": [matched, unmatched],
        "left_anti": [unmatched],
    }[how]
    return union_all([unskewed_result, *skewed_results])


def clip_to_time_range(
    histories: Iterable[DataFrame], df: DataFrame, time_col: str
) -> list[DataFrame]:
    """Clip each history to the range of ``time_col`` in ``df``. As-of joins from ``df`` match the same versions."""
    # Collect as strings because a timestamp may be outside Python's datetime range.
    time_range = df.selectExpr(
        f"string(min({time_col}))", f"string(max({time_col}))"
    ).first()
    min_time, max_time = (
        f"CAST({literal(bound) if bound else 'NULL'} AS TIMESTAMP_NTZ)"
        for bound in time_range
    )
    overlaps = f"effective_to >= {min_time} AND effective_from <= {max_time}"
    clipped_bounds = {
        "effective_from": expr(f"greatest(effective_from, {min_time})"),
        "effective_to": expr(f"least(effective_to, {max_time})"),
    }
    return [
        history.where(overlaps).withColumns(clipped_bounds) for history in histories
    ]


def join_as_of_unskewed(
    df: DataFrame, versions: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Run a left :func:`join_as_of` on ``keys`` known to have few versions each, scanning ``versions`` only once.

    If the join shuffles, a later window or grouping by :func:`sort_prefix_hash` and ``keys`` reuses that shuffle.
    """
    return _join_on_validity(df, versions, keys, time_col, "left", hashed=True)


def sort_prefix_hash(keys: Sequence[str]) -> str:
    """Return a SQL hash to sort by ahead of ``keys``, avoiding most row comparisons when keys share a prefix."""
    return f"xxhash64({', '.join(keys)})"


def has_version_skew(histories: Mapping[str, DataFrame]) -> bool:
    """Return whether any key has very many versions. ``histories`` maps each key column name to its history."""
    keys = (
        versions.selectExpr(f"concat('{key} ', {key}) AS key")
        for key, versions in histories.items()
    )
    return bool(_find_version_skewed_keys(union_all(keys), "key"))


def _find_version_skewed_keys(versions: DataFrame, key: str) -> SkewedKeys:
    max_versions = int(
        versions.sparkSession.conf.get(
            SKEWED_VERSIONS_SETTING, str(_DEFAULT_SKEWED_VERSIONS)
        )
    )
    return find_skewed_keys(versions.where(f"{key} IS NOT NULL"), key, max_versions)


def _join_on_validity(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    how: str,
    hashed: bool = False,
) -> DataFrame:
    key_aliases = {key: f"version_{key}" for key in keys}
    hash_exprs = (
        {sort_prefix_hash(keys): sort_prefix_hash(list(key_aliases.values()))}
        if hashed
        else {}
    )
    keys_match = " AND ".join(
        f"{left} = {right}" for left, right in (hash_exprs | key_aliases).items()
    )
    join_condition = expr(
        f"{keys_match} AND {time_col} >= effective_from AND {time_col} <= effective_to"
    )
    return df.join(versions.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values(), *VALIDITY_COLUMNS
    )


def _join_by_time_bins(
    df: DataFrame, versions: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Run an inner as-of join as a binned range join with multiple bin widths.

    Each version is assigned to the one or two bins it overlaps at the smallest width that exceeds its duration.
    Each row probes its own bin at every width, so it is compared with few non-matching versions.
    """
    widths = f"array({', '.join(map(literal, _BIN_WIDTHS_SECONDS))})"
    start_sec, end_sec, event_sec = (
        period_number(column, SECOND) for column in (*VALIDITY_COLUMNS, time_col)
    )
    binned_versions = (
        versions.where(HAS_DURATION)
        .selectExpr(
            "*",
            f"array_min(filter({widths}, width -> width > {end_sec} - {start_sec})) AS width",
        )
        .selectExpr(
            "*",
            f"explode(sequence({start_sec} div width, {end_sec} div width)) AS cell",
        )
    )
    binned_rows = df.selectExpr("*", f"explode({widths}) AS width").selectExpr(
        "*", f"{event_sec} div width AS cell"
    )
    return _join_on_validity(
        binned_rows, binned_versions, [key, "width", "cell"], time_col, "inner"
    ).drop("width", "cell")


def intersect_periods(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join periods on ``key`` and return the overlap of each pair. Assumes ``right`` has few periods per key."""
    renamed = right.withColumnsRenamed(
        {key: "other_key", "effective_from": "other_from", "effective_to": "other_to"}
    )
    join_condition = f"{key} = other_key AND effective_from <= other_to AND other_from <= effective_to"
    joined = left.where(HAS_DURATION).join(
        renamed.where("other_from <= other_to"), expr(join_condition), how
    )
    return _select_overlaps(joined, left.columns + right.columns)


def split_periods_by_versions(
    periods: DataFrame, versions: DataFrame, key: str, skew_aware: bool = False
) -> DataFrame:
    """Split ``periods`` at the boundaries of their key's ``versions`` and add the version columns.

    Assumes a string ``key`` with few versions per key. Time not covered by a version is kept with nulls, so one
    left :func:`join_as_of` to the result is equivalent to joining to ``periods`` and then to ``versions``.
    ``skew_aware`` lets Spark split skewed partitions at the cost of an extra shuffle.
    """
    gap_filled = _fill_gaps(versions, key)
    # Null keys never match, so salt them to spread those periods across all tasks.
    join_condition = f"""coalesce({key}, string(xxhash64({", ".join(periods.columns)}))) = other_key AND {key} IS NOT NULL
        AND greatest(effective_from, other_from) <= least(effective_to, other_to)"""
    joined = periods.where(HAS_DURATION).join(
        hide_partitioning(gap_filled, "other_key") if skew_aware else gap_filled,
        expr(join_condition),
        "left",
    )
    return _select_overlaps(joined, periods.columns + versions.columns)


def _fill_gaps(versions: DataFrame, key: str) -> DataFrame:
    """Add null-valued rows for the gaps before, between and after each key's versions. A null bound is unbounded."""
    microsecond = literal(MICROSECOND)
    window_spec = ([key], ["effective_from"])
    with_previous_end = versions.where(
        f"{key} IS NOT NULL AND {HAS_DURATION}"
    ).selectExpr(
        "*",
        f"max(effective_to) {over(*window_spec, FRAME_BEFORE_CURRENT_ROW)} AS reached",
        f"lead(true) {over(*window_spec)} IS NULL AS is_last",
    )
    segments_expr = f"""stack(3,
        true, true, effective_from, effective_to,
        false, reached IS NULL OR reached + {microsecond} < effective_from, reached + {microsecond}, effective_from - {microsecond},
        false, is_last, greatest(reached, effective_to) + {microsecond}, NULL) AS (is_version, occurs, other_from, other_to)"""
    attributes = (
        f"if(is_version, {name}, NULL) AS {name}"
        for name in versions.columns
        if name not in (key, *VALIDITY_COLUMNS)
    )
    segments = with_previous_end.selectExpr("*", segments_expr).where("occurs")
    return segments.selectExpr(
        f"{key} AS other_key", *attributes, "other_from", "other_to"
    )


def _select_overlaps(pairs: DataFrame, columns: Sequence[str]) -> DataFrame:
    return pairs.selectExpr(
        *(
            column
            for column in dict.fromkeys(columns)
            if column not in VALIDITY_COLUMNS
        ),
        "greatest(effective_from, other_from) AS effective_from",
        "least(effective_to, other_to) AS effective_to",
    )


def intersect_histories(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run :func:`intersect_periods`, avoiding a Cartesian product for keys with very many periods on both sides.

    Two periods overlap if one starts within the other, so such keys are handled by two binned range joins.
    """
    skewed = _find_version_skewed_keys(right, key)
    if not skewed:
        return intersect_periods(left, right, key)

    def join_on_period_start(
        inner: DataFrame, outer: DataFrame, condition: str
    ) -> DataFrame:
        starts = inner.where(f"{skewed.condition} AND {HAS_DURATION}")
        starts = starts.withColumnsRenamed(
            {"effective_from": "inner_from", "effective_to": "inner_to"}
        )
        outer_periods = outer.selectExpr(
            "*", "effective_from AS outer_from", "effective_to AS outer_to"
        )
        matched = _join_by_time_bins(
            starts, outer_periods.where(skewed.condition), key, "inner_from"
        ).where(condition)
        return matched.selectExpr(
            "*",
            "inner_from AS effective_from",
            "least(inner_to, outer_to) AS effective_to",
        )

    unskewed_result = intersect_periods(
        *(side.where(f"NOT {skewed.condition}") for side in (left, right)), key
    )
    skewed_results = [
        join_on_period_start(left, right, "true"),
        join_on_period_start(right, left, "inner_from > outer_from"),
    ]
    return union_all([unskewed_result, *skewed_results]).select(unskewed_result.columns)


def merge_periods(
    periods: DataFrame, keys: Sequence[str], max_gap: timedelta = timedelta(0)
) -> DataFrame:
    """Merge each key's periods that overlap or are at most ``max_gap`` apart."""
    periods = periods.where(HAS_DURATION)
    skewed = find_skewed_keys(periods, ", ".join(keys))
    merged = _merge_periods_by_keys(
        periods.where(f"NOT {skewed.condition}"), keys, max_gap
    )
    return (
        merged.unionByName(
            _merge_periods_by_day(periods.where(skewed.condition), keys, max_gap)
        )
        if skewed
        else merged
    )


def _merge_periods_by_day(
    periods: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Merge periods within each day, then across days.

    Once periods contained in earlier ones are dropped, only a day's first and last periods can merge across days.
    """
    longest_per_start = aggregate(
        periods, [*keys, "effective_from"], "max(effective_to) AS effective_to"
    )
    non_nested = (
        with_running_aggregate(
            longest_per_start, keys, "effective_from", "max", "effective_to", "reached"
        )
        .where("reached IS NULL OR effective_to > reached")
        .selectExpr("*", "to_date(effective_from) AS day")
    )
    day_window = over([*keys, "day"], ["effective_from"])
    daily_periods = _merge_periods_by_keys(
        non_nested, [*keys, "day"], max_gap
    ).selectExpr(
        "*",
        f"if(lag(true) {day_window} AND lead(true) {day_window}, day, NULL) AS inner_day",
    )
    return _merge_periods_by_keys(daily_periods, [*keys, "inner_day"], max_gap).drop(
        "inner_day"
    )


def _merge_periods_by_keys(
    periods: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    previous_end = (
        f"max(effective_to) {over(keys, ['effective_from'], FRAME_BEFORE_CURRENT_ROW)}"
    )
    islands = periods.selectExpr(
        "*", f"effective_from > {previous_end} + {literal(max_gap)} AS after_gap"
    ).selectExpr("*", f"count_if(after_gap) {over(keys, ['effective_from'])} AS gaps")
    bounds = (
        "min(effective_from) AS effective_from",
        "max(effective_to) AS effective_to",
    )
    return aggregate(islands, [*keys, "gaps"], *bounds).drop("gaps")
