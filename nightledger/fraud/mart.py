"""The transaction mart: transactions enriched with point-in-time card, terminal, account and client attributes."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from nightledger.functions.literals import literal
from nightledger.functions.text import full_name
from nightledger.operators.bloom import bloom_prefilter
from nightledger.operators.frames import aggregate, union_all
from nightledger.operators.periods import (
    VALIDITY_COLUMNS,
    has_version_skew,
    clip_to_time_range,
    split_periods_by_versions,
    intersect_periods,
    join_as_of,
    join_as_of_unskewed,
)
from nightledger.operators.skew import (
    SkewedKeys,
    find_skewed_keys,
    fits_broadcast,
    filter_by_keys,
)
from nightledger.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    TERMINALS,
    TRANSACTION_SCHEMA,
    Dimension,
    Histories,
)
from nightledger.storage.scratch import materialize_to_parquet

# Sorting by all of these, nulls first, orders rows within the same second deterministically.
MART_COLUMNS = (
    "trans_date",
    "trans_id",
    "card_num",
    "oper_type",
    "oper_result",
    "account",
    "terminal",
    "amt",
    "terminal_city",
    "client",
    "valid_to",
    "fio",
    "passport_num",
    "passport_valid_to",
    "phone",
)
# A card's last n mart rows always come from its last n transactions in this order.
TRANSACTION_ORDER = tuple(
    column for column in MART_COLUMNS if column in TRANSACTION_SCHEMA.fieldNames()
)

# Each dimension, its join key in the mart, and the attributes it adds.
DIMENSION_JOINS: tuple[tuple[Dimension, str, tuple[str, ...]], ...] = (
    (CARDS, "card_num", ("account",)),
    (TERMINALS, "terminal", ("terminal_city",)),
    (ACCOUNTS, "account", ("client", "valid_to")),
    (
        CLIENTS,
        "client",
        (f"{full_name()} AS fio", "passport_num", "passport_valid_to", "phone"),
    ),
)
_HOLDER_JOIN_KEYS = ("card_num", "account", "client")
# Above this many transactions per card version, most cards are active, so pruning is skipped.
_PRUNING_USES_PER_VERSION = 2


def build_mart(
    transactions: DataFrame,
    histories: Histories,
    skewed_cards: SkewedKeys | None = None,
) -> DataFrame:
    """Build one row per timestamped transaction and combination of matching versions, including deleted versions.

    Unmatched transactions are kept with null attributes. Extra columns that the caller added to the
    transactions or to a history are passed through after the mart columns.

    Large card, account and client histories are pre-joined, so joining the transactions to all three takes one
    shuffle. They are joined one by one only if a key has very many versions, which would be replicated for each
    of its cards. Pass ``skewed_cards`` if the transactions come from ``slice_skewed_keys``, so that a window
    over card and slice can reuse that shuffle.
    """
    enriched = dated_txns = transactions.where("trans_date IS NOT NULL")
    passthrough_columns = [
        column for column in transactions.columns if column not in MART_COLUMNS
    ]
    lookups = {}
    for dimension, join_key, attributes in DIMENSION_JOINS:
        history = getattr(histories, dimension.name)
        extra_columns = [
            column
            for column in history.columns
            if column not in dimension.history_schema.fieldNames()
        ]
        lookups[join_key] = history.selectExpr(
            f"{dimension.key} AS {join_key}",
            *attributes,
            *extra_columns,
            *VALIDITY_COLUMNS,
        )
        passthrough_columns += extra_columns

    # Shuffle by card last, and defer broadcast joins until afterwards to keep the shuffled rows narrow.
    if not fits_broadcast(lookups["terminal"]):
        enriched = join_as_of(
            enriched, lookups.pop("terminal"), "terminal", "trans_date"
        )
    partition_keys = get_card_partition_keys(skewed_cards)
    if all(fits_broadcast(lookups[join_key]) for join_key in _HOLDER_JOIN_KEYS):
        enriched = (
            enriched if skewed_cards is None else enriched.repartition(*partition_keys)
        )
    elif not has_version_skew(
        {join_key: lookups[join_key] for join_key in _HOLDER_JOIN_KEYS}
    ):
        if skewed_cards:
            lookups["card_num"] = _replicate_cards_per_slice(
                lookups["card_num"], dated_txns.where(skewed_cards.condition)
            )
        holders = _build_holder_periods(
            {join_key: lookups.pop(join_key) for join_key in _HOLDER_JOIN_KEYS}
        )
        enriched = join_as_of_unskewed(enriched, holders, partition_keys, "trans_date")
    for join_key, versions in lookups.items():
        enriched = join_as_of(enriched, versions, join_key, "trans_date")
    # With no matching client, the full name is just the two spaces separating its three parts.
    columns = (
        "coalesce(fio, '  ') AS fio" if column == "fio" else column
        for column in MART_COLUMNS
    )
    return enriched.selectExpr(*columns, *passthrough_columns)


def get_card_partition_keys(skewed_cards: SkewedKeys | None) -> list[str]:
    """Return the columns used to partition the mart's transactions by card."""
    return ["card_num", "slice"] if skewed_cards else ["card_num"]


def _replicate_cards_per_slice(cards: DataFrame, skewed_txns: DataFrame) -> DataFrame:
    """Add ``slice`` to the card versions, replicating a skewed card's versions to each slice they overlap in time."""
    time_bounds = (
        "min(trans_date) AS effective_from",
        "max(trans_date) AS effective_to",
    )
    slices = materialize_to_parquet(
        aggregate(skewed_txns, ["card_num", "slice"], *time_bounds)
    )
    return intersect_periods(cards, slices, "card_num", "left").fillna({"slice": 0})


def _build_holder_periods(lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Join card, account and client histories, splitting card versions at each account or client change."""
    cards, accounts, clients = (lookups[join_key] for join_key in _HOLDER_JOIN_KEYS)
    foreign_keys = union_all(
        [cards.selectExpr("account AS link"), accounts.selectExpr("client AS link")]
    )
    is_skewed = bool(find_skewed_keys(foreign_keys.dropna(), "link"))
    return split_periods_by_versions(
        split_periods_by_versions(cards, accounts, "account", is_skewed),
        clients,
        "client",
        is_skewed,
    )


def can_broadcast_histories(histories: Histories) -> bool:
    """Return whether all histories are small enough to broadcast, so that the mart needs no shuffle."""
    return all(map(fits_broadcast, histories))


def filter_valid_since(histories: Histories, start: datetime) -> Histories:
    """Keep the versions that can match transactions at or after ``start``."""
    return Histories(
        *(history.where(f"effective_to >= {literal(start)}") for history in histories)
    )


def prune_histories_by_time(histories: Histories, transactions: DataFrame) -> Histories:
    """Clip large histories to the time range of ``transactions`` without changing the resulting mart."""
    return (
        histories
        if can_broadcast_histories(histories)
        else Histories(*clip_to_time_range(histories, transactions, "trans_date"))
    )


def prune_histories_by_cards(histories: Histories, card_keys: DataFrame) -> Histories:
    """If ``card_keys`` is small, prune most other cards with a Bloom filter. The mart for its cards is unchanged."""
    if (
        can_broadcast_histories(histories)
        or (row_count := card_keys.count())
        > _PRUNING_USES_PER_VERSION * histories.cards.count()
    ):
        return histories
    return histories._replace(
        cards=materialize_to_parquet(
            bloom_prefilter(histories.cards, card_keys, "card_num", row_count)
        )
    )


def get_client_accounts(clients: DataFrame, histories: Histories) -> DataFrame:
    """Return the account versions for any ``client_id`` in ``clients``."""
    return filter_by_keys(
        histories.accounts, clients.selectExpr("client_id AS client"), "client"
    )


def get_account_cards(accounts: DataFrame, histories: Histories) -> DataFrame:
    """Return the card versions for any ``account`` in ``accounts``."""
    return filter_by_keys(histories.cards, accounts, "account")
