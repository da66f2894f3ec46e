"""Data quality checks for the SCD Type 2 dimensions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from nightledger.functions.text import strip_string_columns
from nightledger.operators.frames import aggregate, over, union_all
from nightledger.operators.periods import (
    VALIDITY_COLUMNS,
    HAS_DURATION,
    IS_ACTIVE,
    IS_OPEN,
)
from nightledger.operators.sequences import (
    FRAME_BEFORE_CURRENT_ROW,
    FRAME_THROUGH_CURRENT_ROW,
    slice_skewed_keys,
    with_running_aggregate,
)
from nightledger.operators.skew import find_skewed_keys, skew_aware_join
from nightledger.schemas import DIMENSIONS, Dimension, Histories
from nightledger.sources.extracts import CHANGE_TIME
from nightledger.storage.scratch import checkpointed

_KEY = ["history", "business_key"]


def _union_histories(histories: Histories) -> DataFrame:
    """Union the four history tables without their attribute columns so a single job can audit them all."""
    return union_all(
        history.selectExpr(
            f"'{dimension.history_table}' AS history",
            f"{dimension.key} AS business_key",
            *VALIDITY_COLUMNS,
            "deleted_flg",
        )
        for dimension, history in histories.by_dimension()
    )


def find_integrity_violations(histories: Histories) -> DataFrame:
    """Return one row per key and ``problem`` that would drop or duplicate transactions in the mart."""
    is_valid = f"business_key IS NOT NULL AND {HAS_DURATION}"
    per_start_df = aggregate(
        _union_histories(histories),
        [*_KEY, f"if({is_valid}, effective_from, NULL) AS start"],
        f"max(if({is_valid}, effective_to, NULL)) AS end",
        "count(*) AS versions",
        f"count_if({IS_OPEN}) AS open",
        "bool_or(effective_from IS NULL OR effective_to IS NULL) AS unbounded",
        "bool_or(effective_to < effective_from) AS inverted",
    )
    problem_conditions = {
        "null_bound": "bool_or(unbounded)",
        "inverted": "bool_or(inverted)",
        "no_open": "sum(open) = 0",
        "several_open": "sum(open) > 1",
        "overlap": "bool_or(start <= reached OR (start IS NOT NULL AND versions > 1))",
        "gap": "bool_or(start > reached + INTERVAL 1 SECOND)",
    }
    problems_sql = ", ".join(
        f"if({condition}, '{problem}', NULL)"
        for problem, condition in problem_conditions.items()
    )
    per_key_df = aggregate(
        with_running_aggregate(per_start_df, _KEY, "start", "max", "end", "reached"),
        _KEY,
        f"if(business_key IS NULL, array('null_key'), array_compact(array({problems_sql}))) AS problems",
        "sum(versions) AS versions",
    )
    return per_key_df.selectExpr(*_KEY, "explode(problems) AS problem", "versions")


def list_changes(stored: Histories, merged: Histories) -> DataFrame:
    """Return the versions added by a load, each classified as an insert, update, delete or restore."""
    merged_df = checkpointed(_union_histories(merged).where("business_key IS NOT NULL"))
    tombstones = merged_df.where("deleted_flg")
    event_dfs = [
        merged_df.selectExpr(*_KEY, "effective_from AS changed_at", "deleted_flg"),
        _union_histories(stored).selectExpr(
            *_KEY, "effective_from AS changed_at", "true AS was_stored"
        ),
        tombstones.selectExpr(
            *_KEY, "effective_to + INTERVAL 1 SECOND AS changed_at", "true AS revives"
        ),
    ]
    flag_exprs = (
        f"bool_or({flag}) AS {flag}"
        for flag in ("deleted_flg", "was_stored", "revives")
    )
    new_versions = aggregate(
        union_all(event_dfs), [*_KEY, "changed_at"], *flag_exprs
    ).where("changed_at IS NOT NULL AND deleted_flg IS NOT NULL AND was_stored IS NULL")
    first_versions = aggregate(merged_df, _KEY, "min(effective_from) AS first_at")
    return skew_aware_join(new_versions, first_versions, _KEY).selectExpr(
        *_KEY,
        "changed_at",
        """CASE WHEN deleted_flg THEN 'delete'
                WHEN changed_at = first_at THEN 'insert'
                WHEN revives THEN 'restore'
                ELSE 'update' END AS action""",
    )


def list_attribute_changes(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per attribute change in a history table, with its timestamp and old and new values."""
    key = dimension.key
    tracked_columns = [*dimension.attributes, "deleted_flg"]
    versions = history.where(f"{key} IS NOT NULL AND effective_from IS NOT NULL")
    order_by = [*VALIDITY_COLUMNS, *tracked_columns]
    with_previous_df = slice_skewed_keys(
        versions, find_skewed_keys(versions, key), order_by, behind=1
    ).selectExpr(
        "*",
        f"lag(struct({', '.join(tracked_columns)})) {over([key, 'slice'], order_by)} AS previous",
    )
    comparisons_sql = ", ".join(
        f"""struct('{name}' AS attribute, string(previous.{name}) AS old_value, string({name}) AS new_value,
                   {dimension.comparable(name)} <=> {dimension.comparable(name, f"previous.{name}")} AS unchanged)"""
        for name in tracked_columns
    )
    return (
        with_previous_df.where("previous IS NOT NULL AND NOT borrowed")
        .selectExpr(
            key, "effective_from AS changed_at", f"inline(array({comparisons_sql}))"
        )
        .where("NOT unchanged")
        .drop("unchanged")
    )


def count_daily_keys(histories: Histories, days: DataFrame) -> DataFrame:
    """Count active, changed and deleted keys per history table for each date in the single-column ``days``.

    A key counts as active on a day if it is active at 23:59:59. To avoid a cross join of keys and days,
    each key emits +1 when it becomes active and -1 when it becomes inactive, and a running sum gives the count.
    """
    versions = _union_histories(histories).where(
        "business_key IS NOT NULL AND effective_from IS NOT NULL"
    )
    active_intervals = aggregate(
        versions.where("NOT deleted_flg AND effective_to IS NOT NULL"),
        [*_KEY, "to_date(effective_from + INTERVAL '0.999999' SECOND) AS first_day"],
        "max(to_date(effective_to + INTERVAL 1 SECOND)) AS gone_day",
    )
    previous_max_end_sql = (
        f"max(gone_day) {over(_KEY, ['first_day'], FRAME_BEFORE_CURRENT_ROW)}"
    )
    deltas = (
        active_intervals.selectExpr(
            "history",
            f"greatest(first_day, {previous_max_end_sql}) AS first_day",
            "gone_day",
        )
        .where("first_day < gone_day")
        .selectExpr(
            "history", "stack(2, first_day, 1, gone_day, -1) AS (census_day, move)"
        )
    )
    version_starts = versions.selectExpr(
        *_KEY, "to_date(effective_from) AS census_day", "deleted_flg"
    ).distinct()
    table_names_sql = ", ".join(
        f"'{dimension.history_table}'" for dimension in DIMENSIONS
    )
    dates = days.toDF("census_day").dropna().distinct()
    requested_days = dates.selectExpr(
        "census_day", f"explode(array({table_names_sql})) AS history", "true AS asked"
    )
    daily_counts = aggregate(
        union_all([deltas, version_starts, requested_days]),
        ["history", "census_day"],
        "coalesce(sum(move), 0L) AS move",
        "count_if(NOT deleted_flg) AS changed_keys",
        "count_if(deleted_flg) AS deleted_keys",
        "count(asked) > 0 AS asked",
    )
    live_keys_sql = f"sum(move) {over(['history'], ['census_day'], FRAME_THROUGH_CURRENT_ROW)} AS live_keys"
    totals = daily_counts.selectExpr(
        "census_day", "history", live_keys_sql, "changed_keys", "deleted_keys", "asked"
    )
    return totals.where("asked").drop("asked")


def compare_with_sources(
    tables: Iterable[tuple[Dimension, DataFrame, DataFrame]],
) -> DataFrame:
    """For each (dimension, source, history), return the source keys whose active version is missing or different.

    An incremental load misses these rows because their change timestamp is null or behind the watermark.
    """
    return union_all(_compare_with_source(*table) for table in tables)


def _compare_with_source(
    dimension: Dimension, source: DataFrame, history: DataFrame
) -> DataFrame:
    key = dimension.key
    cleaned_df = source.selectExpr(
        *strip_string_columns(dimension.entity),
        f"{CHANGE_TIME} AS source_dt",
        "true AS in_source",
    )
    active_df = history.where(IS_ACTIVE).selectExpr(
        *dimension.columns, "false AS in_source"
    )
    comparison_df = aggregate(
        union_all([cleaned_df, active_df]),
        [key, *map(dimension.comparable, dimension.attributes)],
        "bool_or(in_source) AS in_source",
        "bool_or(NOT in_source) AS is_live",
        "max(source_dt) AS source_dt",
    )
    per_key_df = aggregate(
        comparison_df,
        [f"{key} AS business_key"],
        """CASE WHEN NOT bool_or(is_live) THEN 'missing'
                WHEN bool_or(in_source) AND NOT bool_or(in_source AND is_live) THEN 'different' END AS problem""",
        "max(source_dt) AS source_dt",
    )
    return per_key_df.where(
        "business_key IS NOT NULL AND problem IS NOT NULL"
    ).selectExpr(f"'{dimension.history_table}' AS history", "*")
