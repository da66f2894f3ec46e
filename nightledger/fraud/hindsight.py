"""Rescreen previously reported days using data from the latest load."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame

from nightledger.fraud.mart import (
    get_client_accounts,
    build_mart,
    get_account_cards,
    prune_histories_by_cards,
)
from nightledger.fraud.report import build_full_report
from nightledger.fraud.rules import Screening
from nightledger.functions.literals import literal
from nightledger.functions.money import total
from nightledger.functions.times import DAY, start_of_day
from nightledger.operators.frames import aggregate, union_all
from nightledger.operators.periods import HAS_DURATION
from nightledger.operators.skew import skew_aware_join, filter_by_keys
from nightledger.schemas import Histories
from nightledger.storage.scratch import materialize_to_parquet


def rescreen(
    transactions: DataFrame, screening: Screening, blacklist_entries: DataFrame
) -> DataFrame:
    """Summarise each newly blacklisted passport's transactions after its entry date, which may be backdated.

    The mart is built only for cards that were ever linked to one of these passports.
    """
    histories = screening.histories
    holders = filter_by_keys(histories.clients, blacklist_entries, "passport_num")
    cards = materialize_to_parquet(
        get_account_cards(get_client_accounts(holders, histories), histories).select(
            "card_num"
        )
    )
    mart = build_mart(filter_by_keys(transactions, cards, "card_num"), histories)
    matches = skew_aware_join(mart, blacklist_entries, "passport_num").where(
        "trans_date > entry_dt"
    )
    return aggregate(
        union_all([blacklist_entries, matches]),
        ["passport_num", "entry_dt"],
        "count(trans_date) AS transactions",
        "count(DISTINCT card_num) AS cards",
        f"{total('amt', where=f'oper_result = {literal(screening.settings.words.success)}')} AS success_amt",
        "min(trans_date) AS first_dt",
        "max(trans_date) AS last_dt",
    )


def restate_report(
    stored: DataFrame,
    appended: DataFrame,
    before: Screening,
    after: Screening,
    last_day: date,
) -> DataFrame:
    """Return report rows up to ``last_day`` whose count changed in a load, with ``rows_before`` and ``rows_after``.

    The load added ``appended`` to the ``stored`` transactions and changed the screening from ``before`` to ``after``.
    Every rule is evaluated per card, so only the cards affected by the load are rescreened.
    """
    cutoff = start_of_day(last_day) + DAY
    stored, late_txns = (
        df.where(f"trans_date < {literal(cutoff)}") for df in (stored, appended)
    )
    cards = materialize_to_parquet(
        union_all(
            [
                late_txns.select("card_num"),
                _find_affected_cards(stored, before, after, cutoff),
            ]
        ).distinct()
    )
    # Transactions with a null card are treated as one card. Add them explicitly, as null join keys never match.
    affected_txns = materialize_to_parquet(
        union_all(
            [
                filter_by_keys(stored, cards, "card_num"),
                stored.where("card_num IS NULL"),
            ]
        )
    )
    before, after = (
        replace(
            screening, histories=prune_histories_by_cards(screening.histories, cards)
        )
        for screening in (before, after)
    )
    return _diff_row_counts(
        build_full_report(affected_txns, before),
        build_full_report(affected_txns.unionByName(late_txns), after),
    )


def _find_affected_cards(
    stored: DataFrame, before: Screening, after: Screening, cutoff: datetime
) -> DataFrame:
    """Find cards linked to a changed blacklist entry or to a dimension version that differs prior to ``cutoff``."""

    def clip_to_cutoff(history: DataFrame) -> DataFrame:
        versions = history.where(
            f"{HAS_DURATION} AND effective_from < {literal(cutoff)}"
        )
        return versions.selectExpr(
            "* EXCEPT (effective_to)",
            f"least(effective_to, {literal(cutoff)}) AS effective_to",
        )

    changed = Histories(
        *(
            _diff_row_counts(clip_to_cutoff(old), clip_to_cutoff(new))
            for old, new in zip(before.histories, after.histories)
        )
    )
    blacklist_clients = filter_by_keys(
        after.histories.clients,
        _diff_row_counts(before.blacklist, after.blacklist),
        "passport_num",
    )
    accounts = union_all(
        [
            changed.accounts,
            get_client_accounts(
                union_all([changed.clients, blacklist_clients]), after.histories
            ),
        ]
    )
    terminal_txns = filter_by_keys(
        stored, changed.terminals.selectExpr("terminal_id AS terminal"), "terminal"
    )
    return union_all(
        [changed.cards, get_account_cards(accounts, after.histories), terminal_txns]
    ).select("card_num")


def _diff_row_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row whose count differs between the two DataFrames, with both counts."""
    combined = union_all(
        [
            before.selectExpr("*", "true AS is_old"),
            after.selectExpr("*", "false AS is_old"),
        ]
    )
    count_exprs = (
        "count_if(is_old) AS rows_before",
        "count_if(NOT is_old) AS rows_after",
    )
    return aggregate(combined, before.columns, *count_exprs).where(
        "rows_before != rows_after"
    )
