"""Boundary tests for the fraud rules. The cardholder is synthetic, and each card is named after its test case."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from nightledger import schemas
from nightledger.fraud.evidence import FeedLabels
from nightledger.fraud.mart import build_mart
from nightledger.fraud.report import build_report_for_days, build_full_report
from nightledger.fraud.rules import (
    BEHAVIOUR_RULES,
    DOCUMENT_RULES,
    Rule,
    RuleSettings,
    Screening,
    explode_hits,
)
from nightledger.operators.frames import create_local_df
from nightledger.operators.skew import find_skewed_keys
from nightledger.replay.capture import Capture
from nightledger.schemas import OPEN_END, Histories
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

DAY = date(2024, 1, 20)
ALWAYS_VALID = (datetime(2020, 1, 1), OPEN_END, False)


def timestamp_at(seconds: float) -> datetime:
    return datetime(2024, 1, 20) + timedelta(seconds=seconds)


def make_transaction(
    card, seconds, terminal="T-A", kind="payment", amount=1, result="success"
) -> tuple:
    return (
        f"{card}@{seconds}",
        timestamp_at(seconds),
        card,
        kind,
        amount and Decimal(amount),
        result,
        terminal,
    )


def make_guessing_attempts(
    card, seconds=(0, 1, 2, 1200), amounts=(4, 3, 2, 1), results="rrrs", kind="withdraw"
) -> list[tuple]:
    outcomes = ({"r": "reject", "s": "success"}[code] for code in results)
    return [
        make_transaction(card, second, None, kind, *attempt)
        for second, *attempt in zip(seconds, amounts, outcomes)
    ]


@pytest.fixture(scope="module")
def screening(spark) -> Screening:
    versions = {
        "clients_hist": [("C", "Doe", "Jo", None, None, "P", DAY, "+0", *ALWAYS_VALID)],
        "accounts_hist": [("A", DAY, "C", *ALWAYS_VALID)],
        "cards_hist": [
            ("expiring", "A", *ALWAYS_VALID),
            ("moved", "first", timestamp_at(0), timestamp_at(9), False),
            ("moved", "second", timestamp_at(10), OPEN_END, True),
        ],
        "terminals_hist": [
            ("T-A", "ATM", "A", None, *ALWAYS_VALID),
            ("T-B", "ATM", "B", None, *ALWAYS_VALID),
        ],
    }
    histories = Histories.read_with(
        lambda name: create_local_df(
            spark, versions[name], schemas.TARGET_SCHEMAS[name]
        )
    )
    return Screening(
        histories,
        create_local_df(
            spark,
            [("P", timestamp_at(0)), ("P", timestamp_at(1)), ("P", None)],
            schemas.BLACKLIST_SCHEMA,
        ),
    )


@pytest.fixture(scope="module")
def transactions(spark):
    return lambda *rows: create_local_df(spark, rows, schemas.TRANSACTION_SCHEMA)


def test_mart_joins_point_in_time_version_even_if_deleted(screening, transactions):
    mart_df = build_mart(
        transactions(*(make_transaction("moved", second) for second in (-1, 0, 9, 10))),
        screening.histories,
    )
    assert_same_rows(
        mart_df.select("trans_date", "account", "fio"),
        [
            (timestamp_at(-1), None, "  "),
            (timestamp_at(0), "first", "  "),
            (timestamp_at(9), "first", "  "),
            (timestamp_at(10), "second", "  "),
        ],
    )


def test_document_rules_fire_strictly_after_cutoff_and_once_per_blacklist_entry(
    screening, transactions
):
    hits_df = screening.hits(
        transactions(*(make_transaction("expiring", second) for second in (0, 1, 2))),
        DOCUMENT_RULES,
    )
    expected = [
        (timestamp_at(second), rule.label, "Doe Jo ")
        for second in (1, 2)
        for rule in DOCUMENT_RULES
    ]
    second_entry_hit = (timestamp_at(2), "blacklist passport", "Doe Jo ")
    assert_same_rows(
        hits_df.select("event_dt", "event_type", "fio"), [*expected, second_entry_hit]
    )


def test_different_cities(screening, transactions):
    df = transactions(
        *(make_transaction("an hour", 0), make_transaction("an hour", 3600, "T-B")),
        *(
            make_transaction("over an hour", 0),
            make_transaction("over an hour", 3601, "T-B"),
        ),
        *(
            make_transaction("unknown between", 0),
            make_transaction("unknown between", 1, None),
            make_transaction("unknown between", 2, "T-B"),
        ),
        *(make_transaction(None, 5), make_transaction(None, 5, "T-B")),
    )
    hits_df = screening.hits(df, [Rule.DIFFERENT_CITIES]).select(
        "card_num", "event_dt", "terminal_city"
    )
    assert_same_rows(
        hits_df, [("an hour", timestamp_at(3600), "B"), (None, timestamp_at(5), "B")]
    )


def test_amount_guessing(screening, transactions):
    df = transactions(
        *make_guessing_attempts("twenty minutes"),
        *make_guessing_attempts("oldest succeeds", results="srrs"),
        *make_guessing_attempts("payment between"),
        make_transaction("payment between", 600),
        *make_guessing_attempts("hidden later"),
        make_transaction("hidden later", 5000, kind="withdraw"),
        *make_guessing_attempts("too slow", seconds=(0, 1, 2, 1201)),
        *make_guessing_attempts("only three")[1:],
        *make_guessing_attempts("equal amounts", amounts=(4, 3, 3, 1)),
        *make_guessing_attempts("unknown amount", amounts=(None, 3, 2, 1)),
        *make_guessing_attempts("early success", results="rsrs"),
        *make_guessing_attempts("capitals", kind="WITHDRAW"),
    )
    expected_latest = [("twenty minutes",), ("oldest succeeds",), ("payment between",)]
    assert_same_rows(screening.latest_guesses(df).select("card_num"), expected_latest)
    assert_same_rows(
        screening.hits(df, [Rule.AMOUNT_GUESSING]).select("card_num"),
        [*expected_latest, ("hidden later",)],
    )
    uppercase_screening = replace(
        screening, settings=RuleSettings(words=FeedLabels(withdrawal="WITHDRAW"))
    )
    assert_same_rows(
        uppercase_screening.latest_guesses(df).select("card_num"), [("capitals",)]
    )


def test_daily_report_respects_look_back_and_ignores_later_days(
    screening, transactions
):
    df = transactions(
        *(
            make_transaction("last second", -1),
            make_transaction("last second", 10, "T-B"),
        ),
        *(make_transaction("earlier", -2), make_transaction("earlier", 20, "T-B")),
        *make_guessing_attempts("withdraws next day"),
        make_transaction("withdraws next day", 86_400, kind="withdraw"),
    )
    assert_same_rows(
        build_full_report(df, screening).select("event_dt"),
        [(timestamp_at(10),), (timestamp_at(1200),)],
    )
    long_look_back_df = build_report_for_days(
        df, screening, [DAY], look_back=timedelta(hours=1)
    )
    assert_same_rows(
        long_look_back_df.select("event_dt"),
        [(timestamp_at(10),), (timestamp_at(20),), (timestamp_at(1200),)],
    )


@pytest.mark.parametrize(
    "most_rows", [10**8, 10**9, 10**12], ids=["ten minutes", "a minute", "a second"]
)
def test_hits_do_not_depend_on_slice_width_of_skewed_cards(spark, unruly, most_rows):
    capture = Capture(spark, unruly)
    skewed_keys = replace(
        find_skewed_keys(capture.transactions, "card_num", limit=1), most_rows=most_rows
    )
    sliced_hits_df = explode_hits(
        capture.screening.judge(capture.transactions, BEHAVIOUR_RULES, skewed_keys),
        BEHAVIOUR_RULES,
    )
    assert_same_rows(
        sliced_hits_df, capture.screening.hits(capture.transactions, BEHAVIOUR_RULES)
    )
