"""Clients whose different cards turn up in different cities, which a rule per card cannot see.

A transaction's *witness* is a recent one of the same client with another card and another city.
Pairing a client's transactions would be quadratic. Instead each second and each minute is reduced
to at most five *sightings*, chosen so that they hold the latest witness of any transaction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from nightledger.functions.literals import literal
from nightledger.functions.times import MINUTE, period_number
from nightledger.operators.frames import aggregate, over, top_n_per_group
from nightledger.storage.scratch import checkpointed

_NEWEST_FIRST = ("trans_date DESC", "card_num", "terminal_city")
_CARD_USE_STRUCT = "struct(trans_date, card_num, terminal_city)"


def find_cross_card_matches(mart: DataFrame, lookback_minutes: int = 60) -> DataFrame:
    """Find mart rows with a match 0 to ``lookback_minutes`` earlier. ``witness_dt`` is the latest match's timestamp."""
    lookback = lookback_minutes * MINUTE
    transactions = checkpointed(
        mart.where("client IS NOT NULL AND terminal_city IS NOT NULL").selectExpr(
            "client",
            "trans_id",
            "trans_date",
            "card_num",
            "terminal_city",
            f"{period_number('trans_date', MINUTE)} AS minute",
            f"{period_number('trans_date', lookback)} AS period",
        )
    )
    latest_match_expr = f"""array_max(filter(sightings, other ->
        other.card_num != card_num AND other.terminal_city != terminal_city
        AND other.trans_date <= trans_date AND other.trans_date >= trans_date - {literal(lookback)})).trans_date"""
    candidates = checkpointed(_filter_candidate_uses(transactions))
    with_lookback = candidates.join(
        _collect_lookback_uses(candidates, lookback_minutes), ["client", "minute"]
    )
    return with_lookback.selectExpr(
        "client",
        "trans_id",
        "trans_date",
        "card_num",
        "terminal_city",
        f"{latest_match_expr} AS witness_dt",
    ).where("witness_dt IS NOT NULL")


def _filter_candidate_uses(transactions: DataFrame) -> DataFrame:
    """Keep transactions in pairs of adjacent periods where the client has at least two cards and two cities."""
    period_pairs = aggregate(
        transactions.selectExpr(
            "*", "explode(array(period, period + 1)) AS later_period"
        ),
        ["client", "later_period"],
        "min(card_num) != max(card_num) AND min(terminal_city) != max(terminal_city) AS contested",
    )
    periods = period_pairs.where("contested").selectExpr(
        "client", "explode(array(later_period - 1, later_period)) AS period"
    )
    return transactions.join(periods, ["client", "period"], "left_semi")


def _collect_lookback_uses(transactions: DataFrame, lookback_minutes: int) -> DataFrame:
    """Collect ``sightings`` per client and minute: up to five per second of that minute and per lookback minute."""
    by_second = checkpointed(
        _select_representative_uses(
            transactions.drop("trans_id").distinct(), ["client", "minute", "trans_date"]
        )
    )
    by_minute = _select_representative_uses(by_second, ["client", "minute"])
    combined = by_second.selectExpr("*", "true AS exact").unionByName(
        by_minute.selectExpr("*", "false AS exact")
    )
    summaries = aggregate(
        combined,
        ["client", "period", "minute"],
        f"collect_list(if(exact, {_CARD_USE_STRUCT}, NULL)) AS of_seconds",
        f"collect_list(if(exact, NULL, {_CARD_USE_STRUCT})) AS of_minute",
    )
    window = over(
        ["client", "later_period"],
        ["minute"],
        f"RANGE BETWEEN {lookback_minutes} PRECEDING AND 1 PRECEDING",
    )
    return (
        summaries.selectExpr("*", "explode(array(period, period + 1)) AS later_period")
        .selectExpr(
            "*",
            f"concat(of_seconds, flatten(collect_list(of_minute) {window})) AS sightings",
        )
        .where("period = later_period")
        .select("client", "minute", "sightings")
    )


def _select_representative_uses(
    transactions: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Select at most five transactions per group that include the group's latest match for any card and city.

    For each card, the latest rows from two cities suffice, since a transaction is in only one city.
    Likewise, two cards suffice per city. A transaction then shares its card or city with at most
    four rows, so a fifth is guaranteed to match.
    """
    selected = transactions.repartition("client", "minute")
    for extra_keys, limit in (
        (["card_num", "terminal_city"], 1),
        (["card_num"], 2),
        (["terminal_city"], 2),
        ([], 5),
    ):
        selected = top_n_per_group(
            selected, [*group_keys, *extra_keys], _NEWEST_FIRST, limit
        ).drop("place")
    return selected
