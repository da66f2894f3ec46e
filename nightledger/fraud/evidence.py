"""Evidence columns for the two time-based rules, derived from each card's preceding transactions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame

from nightledger.fraud.mart import (
    MART_COLUMNS,
    TRANSACTION_ORDER,
    build_mart,
    get_card_partition_keys,
)
from nightledger.functions.literals import literal
from nightledger.operators.frames import over, union_all
from nightledger.operators.periods import sort_prefix_hash
from nightledger.operators.sequences import (
    sample_split_points,
    slice_skewed_keys,
    slice_id_expr,
)
from nightledger.operators.skew import SkewedKeys, find_skewed_keys, split_excess_rows
from nightledger.schemas import Histories

GUESSING_RUN_LENGTH = 4
HOLDER_COLUMNS = ("passport_num", "fio", "phone")
# Identical for rows with the same card, timestamp and id. Grouping by a superset of these avoids another shuffle.
SEQUENCE_KEYS = ("sequence", "card_num", "slice")


@dataclass(frozen=True)
class FeedLabels:
    """The exact values the feed uses for the withdrawal operation type and the two operation results."""

    withdrawal: str = "withdraw"
    success: str = "success"
    reject: str = "reject"

    @property
    def is_withdrawal(self) -> str:
        return f"oper_type <=> {literal(self.withdrawal)}"


def build_mart_with_evidence(
    transactions: DataFrame,
    histories: Histories,
    labels: FeedLabels | None,
    skewed_cards: SkewedKeys | None = None,
) -> DataFrame:
    """Build the mart with the card's ``last_use_at``, also set as ``moved_since`` if the city has changed.

    If ``labels`` is given, also add ``guessing_since`` (the start of the run of decreasing amounts that
    the row completes), that run's ``guessing_holder``, and the card's ``next_withdrawal_on`` date.
    Pass ``skewed_cards`` if already computed. Transactions with a null card are treated as one card.
    The output retains the ``SEQUENCE_KEYS`` it was shuffled by.
    """
    dated_txns = transactions.where("trans_date IS NOT NULL")
    if skewed_cards is None:
        skewed_cards = find_skewed_keys(dated_txns, "card_num")
    skewed_timestamps = _find_heavy_subkeys(
        dated_txns, skewed_cards, "card_num, trans_date"
    )
    skewed_duplicates = _find_heavy_subkeys(
        dated_txns, skewed_timestamps, ", ".join(dated_txns.columns)
    )
    # Split points cannot separate duplicates of a transaction. Two are enough to interrupt a pattern.
    # The remaining duplicates never complete one, and each is preceded by another duplicate.
    retained_txns, excess_txns = split_excess_rows(
        dated_txns, skewed_duplicates, order=[], keep=2
    )
    split_points = sample_split_points(
        retained_txns, skewed_timestamps, TRANSACTION_ORDER
    )
    mart = _add_sequence_evidence(
        retained_txns, histories, labels, skewed_cards, split_points
    )
    if not skewed_duplicates:
        return mart
    excess_txns = excess_txns.selectExpr(
        "*", f"{slice_id_expr(skewed_cards, TRANSACTION_ORDER, split_points)} AS slice"
    )
    excess_mart = build_mart(excess_txns, histories).selectExpr(
        "*", _sequence_key_expr(skewed_cards), "trans_date AS last_use_at"
    )
    return union_all([mart, excess_mart])


def within_time_limit(since_column: str, limit: timedelta) -> str:
    """Return a SQL predicate that checks whether ``trans_date`` is at most ``limit`` after ``since_column``."""
    return f"trans_date <= {since_column} + {literal(limit)}"


def _find_heavy_subkeys(
    dated_txns: DataFrame, skewed_keys: SkewedKeys, subkey: str
) -> SkewedKeys:
    """Find skewed values of ``subkey`` within ``skewed_keys``. Skip the scan if ``skewed_keys`` is empty."""
    return (
        find_skewed_keys(dated_txns.where(skewed_keys.condition), subkey)
        if skewed_keys
        else skewed_keys
    )


def _sequence_key_expr(skewed_cards: SkewedKeys) -> str:
    return f"{sort_prefix_hash(get_card_partition_keys(skewed_cards))} AS sequence"


def _add_sequence_evidence(
    dated_txns: DataFrame,
    histories: Histories,
    labels: FeedLabels | None,
    skewed_cards: SkewedKeys,
    split_points: Sequence[tuple[datetime, str]],
) -> DataFrame:
    lookback_rows, is_withdrawal = (
        (GUESSING_RUN_LENGTH - 1, labels.is_withdrawal) if labels else (1, None)
    )
    sliced = slice_skewed_keys(
        dated_txns,
        skewed_cards,
        TRANSACTION_ORDER,
        lookback_rows,
        is_withdrawal,
        split_points,
    )
    mart = build_mart(sliced, histories, skewed_cards).selectExpr(
        "*", _sequence_key_expr(skewed_cards)
    )

    window = over(SEQUENCE_KEYS, MART_COLUMNS)
    lag_exprs = (
        f"lag(trans_date) {window} AS last_use_at",
        f"lag(terminal_city) {window} AS last_city",
    )
    moved_since = "if(terminal_city != last_city, last_use_at, NULL) AS moved_since"
    base_columns = [column for column in mart.columns if column != "borrowed"]
    return (
        mart.selectExpr(
            "*",
            *lag_exprs,
            *(_adjacent_withdrawal_exprs(window, labels) if labels else []),
        )
        .where("NOT borrowed")
        .selectExpr(
            *base_columns,
            "last_use_at",
            moved_since,
            *(_guessing_evidence_exprs(labels) if labels else []),
        )
    )


def _adjacent_withdrawal_exprs(window: str, labels: FeedLabels) -> list[str]:
    """Build withdrawal lag/lead SQL. Skipping other operations as nulls lets the guessing and city rules share a sort."""
    attempt = f"if({labels.is_withdrawal}, struct(trans_date, amt, oper_result, {', '.join(HOLDER_COLUMNS)}), NULL)"
    return [
        *(
            f"lag({attempt}, {offset}) IGNORE NULLS {window} AS earlier_{offset}"
            for offset in range(1, GUESSING_RUN_LENGTH)
        ),
        f"lead(if({labels.is_withdrawal}, trans_date, NULL)) IGNORE NULLS {window} AS next_withdrawal_at",
    ]


def _guessing_evidence_exprs(labels: FeedLabels) -> list[str]:
    def attempt_exprs(column: str) -> list[str]:
        """Return references to ``column`` in the current and three previous withdrawals, newest first."""
        return [
            column,
            *(f"earlier_{offset}.{column}" for offset in range(1, GUESSING_RUN_LENGTH)),
        ]

    results = attempt_exprs("oper_result")
    # The oldest attempt only sets the starting amount. Its result does not matter.
    conditions = [
        labels.is_withdrawal,
        f"{results[0]} = {literal(labels.success)}",
        *(f"{result} = {literal(labels.reject)}" for result in results[1:-1]),
        *(f"{newer} < {older}" for newer, older in pairwise(attempt_exprs("amt"))),
    ]
    holder_fields = ", ".join(
        f"greatest({', '.join(attempt_exprs(column))}) AS {column}"
        for column in HOLDER_COLUMNS
    )
    return [
        f"if({' AND '.join(conditions)}, {attempt_exprs('trans_date')[-1]}, NULL) AS guessing_since",
        f"struct({holder_fields}) AS guessing_holder",
        "to_date(next_withdrawal_at) AS next_withdrawal_on",
    ]
