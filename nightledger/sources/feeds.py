"""Definitions of the three file feeds and their field parsing and validation rules."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from nightledger.functions.literals import literal
from nightledger.functions.money import parse_amount
from nightledger.functions.text import at_most
from nightledger.functions.times import (
    parse_date_serial,
    parse_day_or_timestamp,
    parse_timestamp,
)
from nightledger.schemas import STG_BLACKLIST, STG_TRANSACTIONS, TERMINALS

CSV = "csv"
XLSX = "xlsx"


@dataclass(frozen=True)
class Field:
    """A feed column and its parsing rules.

    ``parse`` maps a SQL expression for a trimmed string to one for the typed value, which is null for
    invalid input. ``breach`` is the error message for that case. ``parse_number`` replaces ``parse`` for
    numeric spreadsheet cells. ``header`` is the column name in source files, if different from ``name``.
    """

    name: str
    parse: Callable[[str], str]
    breach: str
    header: str | None = None
    parse_number: Callable[[str], str] | None = None


@dataclass(frozen=True)
class Feed:
    """A file feed, matched by format (``kind``) and file name ``prefix``. ``fields`` are in file column order.

    For a ``dated`` feed, each file name ends in a date that is used as ``update_dt`` for its rows.
    """

    prefix: str
    kind: str
    staging_table: str
    fields: tuple[Field, ...]
    dated: bool = False

    @property
    def owns_name(self) -> str:
        return f"startswith(file_name, {literal(self.prefix)})"


def _text_field(name: str, characters: int, header: str | None = None) -> Field:
    return Field(
        name,
        partial(at_most, characters=characters),
        f"is longer than {characters} characters",
        header,
    )


TRANSACTION_FEED = Feed(
    "transaction",
    CSV,
    STG_TRANSACTIONS,
    (
        _text_field("trans_id", 20, header="transaction_id"),
        Field(
            "trans_date",
            parse_timestamp,
            "is not a date and time",
            header="transaction_date",
        ),
        Field("amt", parse_amount, "is not an amount", header="amount"),
        _text_field("card_num", 20),
        _text_field("oper_type", 20),
        _text_field("oper_result", 20),
        _text_field("terminal", 10),
    ),
)
TERMINAL_FEED = Feed(
    "terminals",
    XLSX,
    TERMINALS.staging_table,
    (
        _text_field("terminal_id", 10),
        _text_field("terminal_type", 20),
        _text_field("terminal_city", 20),
        _text_field("terminal_address", 100),
    ),
    dated=True,
)
BLACKLIST_FEED = Feed(
    "passport_blacklist",
    XLSX,
    STG_BLACKLIST,
    (
        Field(
            "entry_dt",
            parse_day_or_timestamp,
            "is not a date",
            header="date",
            parse_number=parse_date_serial,
        ),
        _text_field("passport_num", 20, header="passport"),
    ),
    dated=True,
)
FEEDS = (TRANSACTION_FEED, TERMINAL_FEED, BLACKLIST_FEED)
