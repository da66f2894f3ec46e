"""The daily fraud report: rule hits visible to a single day's run."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from nightledger.fraud.mart import filter_valid_since
from nightledger.fraud.rules import BEHAVIOUR_RULES, Screening
from nightledger.functions.literals import is_in, literal
from nightledger.functions.times import DAY, SECOND, start_of_day
from nightledger.schemas import ALERT_SCHEMA, REPORT_SCHEMA

# Lookback window before midnight. Setting it to the city limit captures every pattern that spans midnight.
LOOK_BACK = SECOND


def get_lookback_start(day: date, look_back: timedelta = LOOK_BACK) -> datetime:
    """Return the earliest transaction timestamp that can affect the report for ``day``."""
    if not timedelta(0) <= look_back <= DAY:
        raise ValueError("the look-back must lie between zero and one day")
    return max(start_of_day(day), datetime.min + look_back) - look_back


def build_full_report(
    transactions: DataFrame, screening: Screening, look_back: timedelta = LOOK_BACK
) -> DataFrame:
    """Build the report for all days in one pass, matching the output of each day's nightly run."""
    return (
        screening.hits(transactions)
        .where(_visible_in_daily_run_expr(look_back))
        .selectExpr(*REPORT_SCHEMA.fieldNames())
    )


def build_report_for_days(
    transactions: DataFrame,
    screening: Screening,
    days: Collection[date],
    look_back: timedelta = LOOK_BACK,
) -> DataFrame:
    """Return the :func:`build_full_report` rows for ``days``, plus ``card_num``. Only relevant rows are joined."""
    start = get_lookback_start(min(days, default=date.max), look_back)
    on_report_day = is_in("to_date(trans_date)", days)
    in_lookback = is_in(f"to_date(trans_date + {literal(look_back)})", days)
    window_transactions = transactions.where(
        f"trans_date >= {literal(start)} AND ({on_report_day} OR {in_lookback})"
    )
    hits = (
        _prune_screening_since(screening, start)
        .hits(window_transactions)
        .where(_visible_in_daily_run_expr(look_back))
    )
    return hits.where(is_in("report_dt", days)).selectExpr(
        *REPORT_SCHEMA.fieldNames(), "card_num"
    )


def build_report_since(
    transactions: DataFrame,
    screening: Screening,
    day: date,
    look_back: timedelta = LOOK_BACK,
) -> DataFrame:
    """Build the report from ``day`` onwards, treating the whole range as a single period."""
    start = get_lookback_start(day, look_back)
    hits = _prune_screening_since(screening, start).hits(
        transactions.where(f"trans_date >= {literal(start)}")
    )
    return hits.where(
        f"report_dt >= {literal(day)} AND superseded_on IS NULL"
    ).selectExpr(*REPORT_SCHEMA.fieldNames())


def find_lookback_misses(
    transactions: DataFrame, screening: Screening, look_back: timedelta = LOOK_BACK
) -> DataFrame:
    """Return hits that the daily report misses only because their pattern began before the lookback window."""
    settings = screening.settings
    max_span = max(settings.city_limit, settings.guessing_limit)
    # Away from midnight only withdrawals matter, because a later one supersedes an amount-guessing sequence.
    near_midnight = f"to_date(trans_date - {literal(max_span + SECOND)}) < to_date(trans_date + {literal(max_span)})"
    hits = screening.hits(
        transactions.where(f"{near_midnight} OR {settings.words.is_withdrawal}"),
        BEHAVIOUR_RULES,
    )
    missed_hits = hits.where(
        f"{_visible_in_daily_run_expr(max_span)} AND NOT ({_visible_in_daily_run_expr(look_back)})"
    )
    return missed_hits.selectExpr(*ALERT_SCHEMA.fieldNames())


def _visible_in_daily_run_expr(look_back: timedelta) -> str:
    """Return a predicate for patterns fully inside a daily run's window and not superseded by a same-day withdrawal."""
    in_window = f"began_at >= CAST(report_dt AS TIMESTAMP_NTZ) - {literal(look_back)}"
    return f"{in_window} AND NOT superseded_on <=> report_dt"


def _prune_screening_since(screening: Screening, start: datetime) -> Screening:
    return replace(screening, histories=filter_valid_since(screening.histories, start))
