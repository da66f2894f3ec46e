"""The five fraud detection rules.

Each rule is computed as a column in a single pass over the mart, so evaluating all five costs one
set of joins and one shuffle by card, and the mart is never materialized.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from enum import Enum
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from nightledger.fraud.evidence import (
    GUESSING_RUN_LENGTH,
    HOLDER_COLUMNS,
    FeedLabels,
    build_mart_with_evidence,
    within_time_limit,
)
from nightledger.fraud.mart import (
    TRANSACTION_ORDER,
    get_client_accounts,
    build_mart,
    get_account_cards,
    can_broadcast_histories,
    prune_histories_by_time,
)
from nightledger.functions.literals import literal
from nightledger.functions.times import MICROSECOND
from nightledger.operators.frames import (
    aggregate,
    descending,
    over,
    top_n_per_group,
    union_all,
)
from nightledger.operators.periods import intersect_periods, join_as_of
from nightledger.operators.sequences import FRAME_THROUGH_CURRENT_ROW
from nightledger.operators.skew import SkewedKeys, fits_broadcast, filter_by_keys
from nightledger.schemas import CLIENTS, Histories
from nightledger.storage.scratch import materialize_to_parquet


class Rule(Enum):
    """A fraud rule with its report label (spelled as downstream consumers expect) and hit count column."""

    EXPIRED_PASSPORT = ("outdated passport", "passport_hits")
    BLACKLISTED_PASSPORT = ("blacklist passport", "blacklist_hits")
    EXPIRED_CONTRACT = ("outdated contract", "contract_hits")
    DIFFERENT_CITIES = ("different cities", "city_hits")
    AMOUNT_GUESSING = ("suspicious ammounts", "guessing_hits")

    def __init__(self, label: str, column: str) -> None:
        self.label = label
        self.column = column


DOCUMENT_RULES = (
    Rule.EXPIRED_PASSPORT,
    Rule.BLACKLISTED_PASSPORT,
    Rule.EXPIRED_CONTRACT,
)
BEHAVIOUR_RULES = (Rule.DIFFERENT_CITIES, Rule.AMOUNT_GUESSING)
ALL_RULES = tuple(Rule)


@dataclass(frozen=True)
class RuleSettings:
    """Rule time limits (both inclusive) and the feed's labels for operation types and results."""

    city_limit: timedelta = timedelta(hours=1)
    guessing_limit: timedelta = timedelta(minutes=20)
    words: FeedLabels = FeedLabels()


@dataclass(frozen=True)
class Screening:
    """Evaluates fraud rules on transactions using the dimension histories and the passport blacklist.

    ``blacklist`` is required only for the blacklist rule.
    """

    histories: Histories
    blacklist: DataFrame | None = None
    settings: RuleSettings = RuleSettings()

    def judge(
        self,
        transactions: DataFrame,
        rules: Collection[Rule] = ALL_RULES,
        skewed_cards: SkewedKeys | None = None,
    ) -> DataFrame:
        """Return every mart row with one hit count column per rule.

        If ``rules`` includes a behaviour rule, rows come from :func:`build_mart_with_evidence`. In that case, unless
        ``skewed_cards`` is given, the transactions are scanned first to find the skewed cards and the time range.
        """
        histories = self.histories
        needs_blacklist = Rule.BLACKLISTED_PASSPORT in rules
        document_rules_only = set(rules) <= set(DOCUMENT_RULES)
        if skewed_cards is None and not document_rules_only:
            histories = prune_histories_by_time(histories, transactions)
        # Broadcast a small blacklist. Intersect a large one with the client versions to avoid shuffling the mart.
        broadcast_blacklist = needs_blacklist and fits_broadcast(self._listings)
        if needs_blacklist and not broadcast_blacklist:
            clients = intersect_periods(
                histories.clients, self._listings, "passport_num", "left"
            )
            histories = histories._replace(clients=clients)
        if document_rules_only:
            mart = build_mart(transactions, histories)
        else:
            feed_labels = self.settings.words if Rule.AMOUNT_GUESSING in rules else None
            mart = build_mart_with_evidence(
                transactions, histories, feed_labels, skewed_cards
            )
        if broadcast_blacklist:
            mart = join_as_of(mart, self._listings, "passport_num", "trans_date")
        count_exprs = {
            Rule.EXPIRED_PASSPORT: "if(trans_date > passport_valid_to, 1L, 0L)",
            Rule.BLACKLISTED_PASSPORT: "coalesce(listings, 0L)",
            Rule.EXPIRED_CONTRACT: "if(trans_date > valid_to, 1L, 0L)",
            Rule.DIFFERENT_CITIES: f"if({within_time_limit('moved_since', self.settings.city_limit)}, 1L, 0L)",
            Rule.AMOUNT_GUESSING: f"if({within_time_limit('guessing_since', self.settings.guessing_limit)}, 1L, 0L)",
        }
        return mart.selectExpr(
            "*", *(f"{count_exprs[rule]} AS {rule.column}" for rule in rules)
        )

    def hits(
        self, transactions: DataFrame, rules: Collection[Rule] = ALL_RULES
    ) -> DataFrame:
        """Return one row per hit, including every amount-guessing sequence.

        Reports can filter on two columns: ``began_at`` is the timestamp of the pattern's first transaction,
        and ``superseded_on`` is the date of the withdrawal that followed an amount-guessing sequence.
        """
        if set(rules) == {Rule.AMOUNT_GUESSING}:
            transactions = transactions.where(self.settings.words.is_withdrawal)
        elif set(rules) <= set(DOCUMENT_RULES) and not can_broadcast_histories(
            self.histories
        ):
            transactions = filter_by_keys(
                transactions, self._cards_at_risk(transactions, rules), "card_num"
            )
        return explode_hits(self.judge(transactions, rules), rules)

    def latest_guesses(self, transactions: DataFrame) -> DataFrame:
        """Return amount-guessing hits among each card's last four withdrawals. Only those rows are joined."""
        withdrawals = transactions.where(
            f"{self.settings.words.is_withdrawal} AND trans_date IS NOT NULL"
        )
        latest = top_n_per_group(
            withdrawals,
            ["card_num"],
            descending(TRANSACTION_ORDER),
            GUESSING_RUN_LENGTH,
        ).drop("place")
        rules = [Rule.AMOUNT_GUESSING]
        return explode_hits(
            self.judge(latest, rules, SkewedKeys("card_num")), rules
        ).where("superseded_on IS NULL")

    def anonymous(self, rules: Collection[Rule] = ALL_RULES) -> Screening:
        """Return a copy that nulls out the PII columns ``rules`` do not use, for jobs that need no cardholder details.

        These columns are part of the mart's sort key, so Spark would shuffle and sort them even if never selected.
        They only break ties between rows with the same transaction, city, account and client, so hits are unchanged.
        """
        rule_by_column = {
            "passport_num": Rule.BLACKLISTED_PASSPORT,
            "passport_valid_to": Rule.EXPIRED_PASSPORT,
        }
        clients = self.histories.clients
        unused_columns = (
            name for name in CLIENTS.attributes if rule_by_column.get(name) not in rules
        )
        masked = clients.withColumns(
            {
                name: lit(None).cast(clients.schema[name].dataType)
                for name in unused_columns
            }
        )
        return replace(self, histories=self.histories._replace(clients=masked))

    @cached_property
    def _listings(self) -> DataFrame:
        """Blacklist periods, materialized so that their actual size is known."""
        return materialize_to_parquet(_build_blacklist_periods(self._entries()))

    def _entries(self) -> DataFrame:
        if self.blacklist is None:
            raise ValueError("the blacklist rule needs a blacklist")
        return self.blacklist.where("passport_num IS NOT NULL AND entry_dt IS NOT NULL")

    def _cards_at_risk(
        self, transactions: DataFrame, rules: Collection[Rule]
    ) -> DataFrame:
        """Return cards ever linked to a blacklisted or expired document. Other cards can skip the mart's shuffles."""
        clients = self.histories.clients
        accounts = self.histories.accounts
        last_day = transactions.selectExpr("to_date(max(trans_date))").scalar()
        candidate_clients, candidate_accounts = [], []
        if Rule.EXPIRED_PASSPORT in rules:
            candidate_clients.append(
                clients.where(col("passport_valid_to") <= last_day)
            )
        if Rule.BLACKLISTED_PASSPORT in rules:
            candidate_clients.append(
                filter_by_keys(clients, self._entries(), "passport_num")
            )
        if Rule.EXPIRED_CONTRACT in rules:
            candidate_accounts.append(accounts.where(col("valid_to") <= last_day))
        if candidate_clients:
            candidate_accounts.append(
                get_client_accounts(union_all(candidate_clients), self.histories)
            )
        return get_account_cards(union_all(candidate_accounts), self.histories)


def _build_blacklist_periods(entries: DataFrame) -> DataFrame:
    """Build periods covering all time for each blacklisted passport, with the running entry count as ``listings``."""
    one_microsecond = literal(MICROSECOND)
    changes = entries.selectExpr(
        "passport_num",
        f"stack(2, {literal(datetime.min)}, 0, entry_dt + {one_microsecond}, 1) AS (effective_from, added)",
    )
    window = (["passport_num"], ["effective_from"])
    return aggregate(
        changes, ["passport_num", "effective_from"], "sum(added) AS added"
    ).selectExpr(
        "passport_num",
        "effective_from",
        f"coalesce(lead(effective_from) {over(*window)} - {one_microsecond}, {literal(datetime.max)}) AS effective_to",
        f"sum(added) {over(*window, FRAME_THROUGH_CURRENT_ROW)} AS listings",
    )


def explode_hits(evaluated_mart: DataFrame, rules: Collection[Rule]) -> DataFrame:
    """Explode the output of :meth:`Screening.judge` into one row per hit."""
    start_columns = {
        Rule.DIFFERENT_CITIES: "moved_since",
        Rule.AMOUNT_GUESSING: "guessing_since",
    }
    rule_structs = []
    for rule in rules:
        is_guessing_rule = rule is Rule.AMOUNT_GUESSING
        rule_structs.append(
            f"""struct(
            {literal(rule.label)} AS event_type,
            {rule.column} AS hits,
            {"guessing_holder" if is_guessing_rule else f"struct({', '.join(HOLDER_COLUMNS)})"} AS holder,
            {start_columns.get(rule, "trans_date")} AS began_at,
            {"next_withdrawal_on" if is_guessing_rule else "CAST(NULL AS DATE)"} AS superseded_on)"""
        )
    return (
        evaluated_mart.where(" OR ".join(f"{rule.column} > 0" for rule in rules))
        .selectExpr("*", f"inline(array({', '.join(rule_structs)}))")
        .selectExpr("*", "explode(array_repeat(true, CAST(hits AS INT))) AS hit")
        .selectExpr(
            "trans_id",
            "card_num",
            "trans_date AS event_dt",
            "holder.passport_num AS passport",
            "holder.fio",
            "holder.phone",
            "event_type",
            "to_date(trans_date) AS report_dt",
            "client",
            "terminal",
            "terminal_city",
            "amt",
            "began_at",
            "superseded_on",
        )
    )
