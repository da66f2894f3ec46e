"""Slowly changing dimension (SCD) Type 2 history with soft deletes.

A merge treats each key's open versions and staged rows as change events, adds a tombstone if the key
is missing from the source, and builds versions from those events. Closed versions pass through unchanged.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, greatest, when

from nightledger.functions.literals import literal
from nightledger.functions.times import start_of_day
from nightledger.operators.frames import (
    aggregate,
    collect_distinct_days,
    over,
    union_all,
)
from nightledger.operators.periods import IS_OPEN
from nightledger.operators.skew import skew_aware_join
from nightledger.schemas import OPEN_END, Dimension
from nightledger.storage.scratch import materialize_to_parquet

# Precedence for events with the same key and timestamp. The highest value wins.
_STORED, _NOT_IN_SNAPSHOT, _STAGED, _NOT_IN_SOURCE = range(4)

_OPENED_AT = "max(if(staged, NULL, effective_from)) AS opened_at"


class HistoryRevision(NamedTuple):
    """The full updated history and the rejected input rows, each with a rejection ``reason``."""

    history: DataFrame
    rejected: DataFrame


def merge_changes(
    history: DataFrame,
    staged: DataFrame,
    source_keys: DataFrame,
    dimension: Dimension,
    run_time: datetime,
) -> HistoryRevision:
    """Merge incremental changes and soft-delete keys that are missing from ``source_keys``.

    Deletes take effect at the batch's latest ``update_dt``, or at ``run_time`` if the batch is
    empty, but never earlier than the key's last event.
    """
    key = dimension.key
    events = _build_change_events(history, staged, dimension)
    key_stats = aggregate(
        union_all([events, source_keys.selectExpr(key, "true AS in_source")]),
        [key],
        _OPENED_AT,
        "max(effective_from) AS last_at",
        "count(effective_from) AS events",
        "count(in_source) = 0 AS vanished",
    )
    # Most keys have one event and are still in the source. They skip the sort, and also the shuffle if few keys change.
    changed_keys = materialize_to_parquet(key_stats.where("events > 1 OR vanished"))
    passthrough_versions = skew_aware_join(
        events, changed_keys, key, "left_anti"
    ).selectExpr(
        *dimension.columns,
        "effective_from",
        f"{literal(OPEN_END)} AS effective_to",
        "deleted_flg",
    )
    batch_end = staged.selectExpr(
        f"coalesce(max(update_dt), {literal(run_time)})"
    ).scalar()
    deleted_at = when(
        expr("vanished AND effective_from = last_at"), greatest(batch_end, "last_at")
    )
    updated_versions = _apply_change_events(
        skew_aware_join(events, changed_keys, key),
        dimension,
        deleted_at,
        _NOT_IN_SOURCE,
    )
    closed_versions = history.where(f"NOT ({_event_predicate(dimension)})")
    return HistoryRevision(
        union_all([closed_versions, passthrough_versions, updated_versions]),
        _find_rejected_rows(staged, changed_keys, dimension),
    )


def merge_snapshots(
    history: DataFrame, staged: DataFrame, dimension: Dimension
) -> HistoryRevision:
    """Merge full daily snapshots. Staged rows with the same ``update_dt`` (a midnight) form one complete snapshot.

    A key is soft-deleted at the first snapshot it is missing from. If there are no snapshots, nothing is deleted.
    """
    events = _build_change_events(history, staged, dimension)
    key_stats = materialize_to_parquet(
        aggregate(events.where("NOT staged"), [dimension.key], _OPENED_AT)
    )
    snapshot_literals = ", ".join(
        literal(start_of_day(day)) for day in collect_distinct_days(staged, "update_dt")
    )
    # Each current event gets a candidate tombstone at the next snapshot. A row in that snapshot takes precedence.
    deleted_at = expr(f"""if(staged OR effective_from = opened_at,
        array_min(filter(CAST(array({snapshot_literals}) AS ARRAY<TIMESTAMP_NTZ>),
                         taken -> if(staged, taken > effective_from, taken >= effective_from))),
        NULL)""")
    updated_versions = _apply_change_events(
        skew_aware_join(events, key_stats, dimension.key, "left"),
        dimension,
        deleted_at,
        _NOT_IN_SNAPSHOT,
    )
    closed_versions = history.where(f"NOT ({_event_predicate(dimension)})")
    return HistoryRevision(
        union_all([closed_versions, updated_versions]),
        _find_rejected_rows(staged, key_stats, dimension),
    )


def repair_history(history: DataFrame, dimension: Dimension) -> HistoryRevision:
    """Rebuild a corrupt history from ``effective_from`` so each key has no gaps, no overlaps and one open version."""
    validated_df = history.selectExpr(
        "*",
        f"""CASE WHEN {dimension.key} IS NULL THEN 'no key'
                 WHEN effective_from IS NULL THEN 'no start'
                 WHEN effective_to < effective_from THEN 'ends before it starts' END AS reason""",
    )
    deduplicated_df = aggregate(
        validated_df.where("reason IS NULL"),
        [dimension.key, "effective_from"],
        f"max(struct(deleted_flg, {', '.join(dimension.attributes)})) AS winner",
    )
    events = deduplicated_df.selectExpr(dimension.key, "effective_from", "winner.*")
    return HistoryRevision(
        build_versions(events, dimension), validated_df.where("reason IS NOT NULL")
    )


def build_versions(events: DataFrame, dimension: Dimension) -> DataFrame:
    """Build SCD Type 2 versions from events that are unique per key and ``effective_from``.

    Events that repeat the previous state are dropped. Each version ends one second before the next, and
    the last stays open. Events are windowed per day first, and only boundary rows are compared across days:
    the first, which may duplicate the previous day's state, the second, which would replace it, and the last.
    """
    key = dimension.key
    state_expr = f"struct(deleted_flg, {', '.join(map(dimension.comparable, dimension.attributes))})"
    day_window = over([key, "day"], ["effective_from"])
    daily_versions = (
        events.selectExpr(
            "*", f"{state_expr} AS state", "to_date(effective_from) AS day"
        )
        .selectExpr("*", f"state <=> lag(state) {day_window} AS repeats")
        .where("NOT repeats")
        .selectExpr(
            "*",
            f"row_number() {day_window} AS place",
            f"lead(effective_from) {day_window} AS next_today",
        )
        .selectExpr("*", "if(place <= 2 OR next_today IS NULL, NULL, day) AS inner_day")
    )
    boundary_window = over([key, "inner_day"], ["effective_from"])
    next_start = f"coalesce(next_today, lead(effective_from) {boundary_window})"
    return (
        daily_versions.selectExpr(
            "*",
            f"place = 1 AND state <=> lag(state) {boundary_window} AS repeats_earlier_day",
        )
        .where("NOT repeats_earlier_day")
        .selectExpr(
            *dimension.columns,
            "effective_from",
            f"coalesce({next_start} - INTERVAL 1 SECOND, {literal(OPEN_END)}) AS effective_to",
            "deleted_flg",
        )
    )


def _event_predicate(dimension: Dimension) -> str:
    return f"{IS_OPEN} AND {dimension.key} IS NOT NULL AND effective_from IS NOT NULL"


def _build_change_events(
    history: DataFrame, staged: DataFrame, dimension: Dimension
) -> DataFrame:
    stored_events = history.where(_event_predicate(dimension)).selectExpr(
        *dimension.columns, "effective_from", "deleted_flg", "false AS staged"
    )
    staged_events = staged.where(
        f"{dimension.key} IS NOT NULL AND update_dt IS NOT NULL"
    ).selectExpr(
        *dimension.columns,
        "update_dt AS effective_from",
        "false AS deleted_flg",
        "true AS staged",
    )
    return stored_events.unionByName(staged_events)


def _apply_change_events(
    events: DataFrame,
    dimension: Dimension,
    deleted_at: Column,
    deletion_precedence: int,
) -> DataFrame:
    """Add a tombstone for each event with a ``deleted_at``, resolve ties by precedence and build the versions."""
    candidates = (
        events.where("NOT staged OR opened_at IS NULL OR effective_from >= opened_at")
        .withColumn("deleted_at", deleted_at)
        .selectExpr(
            *dimension.columns,
            "deleted_flg",
            "staged",
            f"""stack(2, effective_from, if(staged, {_STAGED}, {_STORED}), deleted_at, {deletion_precedence})
                AS (effective_from, precedence)""",
        )
        .where("effective_from IS NOT NULL")
    )
    deduplicated_df = aggregate(
        candidates,
        [dimension.key, "effective_from"],
        f"max(struct(precedence, staged, deleted_flg, {', '.join(dimension.attributes)})) AS winner",
    )
    resolved_events = deduplicated_df.selectExpr(
        dimension.key,
        *(f"winner.{attribute}" for attribute in dimension.attributes),
        "effective_from",
        f"winner.deleted_flg OR winner.precedence = {deletion_precedence} AS deleted_flg",
    )
    return build_versions(resolved_events, dimension)


def _find_rejected_rows(
    staged: DataFrame, key_stats: DataFrame, dimension: Dimension
) -> DataFrame:
    validated_df = skew_aware_join(staged, key_stats, dimension.key, "left").selectExpr(
        *staged.columns,
        f"""CASE WHEN {dimension.key} IS NULL THEN 'no key'
                 WHEN update_dt IS NULL THEN 'no change time'
                 WHEN update_dt < opened_at THEN 'older than the open version' END AS reason""",
    )
    return validated_df.where("reason IS NOT NULL")
