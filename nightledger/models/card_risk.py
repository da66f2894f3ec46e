"""Predict how likely a card is to trigger the city-change or amount-guessing fraud rule in the next week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from nightledger.fraud.rules import BEHAVIOUR_RULES, Screening
from nightledger.functions.literals import literal
from nightledger.models.classifier import train_classifier, with_score
from nightledger.operators.frames import aggregate

HORIZON = timedelta(days=7)

# Metric names and the predicates counted for them, per card and day.
_ACTIVITY_METRICS = {
    "uses": "true",
    "withdrawals": "oper_type = 'withdraw'",
    "rejects": "oper_result = 'reject'",
    "night_uses": "hour(trans_date) < 6",
    "moves": "moved_since IS NOT NULL",
    "city_hits": "city_hits > 0",
    "guessing_hits": "guessing_hits > 0",
}
# Counts decay to 1/e over this many days, which keeps them comparable across short and long histories.
_MEMORY_DAYS = 14
_FEATURES = (
    *(f"log1p({metric})" for metric in _ACTIVITY_METRICS),
    *(
        f"{metric} / (uses + 2)"
        for metric in ("withdrawals", "rejects", "night_uses", "moves")
    ),
    "log1p(hit_days)",
)


def aggregate_daily_activity(
    transactions: DataFrame, screening: Screening
) -> DataFrame:
    """Aggregate activity metrics per card and day. A day's metrics never depend on later data."""
    screened = screening.anonymous(BEHAVIOUR_RULES).judge(
        transactions.where("card_num IS NOT NULL"), BEHAVIOUR_RULES
    )
    count_exprs = (
        f"count_if({condition}) AS {metric}"
        for metric, condition in _ACTIVITY_METRICS.items()
    )
    return aggregate(screened, ["card_num", "to_date(trans_date) AS day"], *count_exprs)


def train_card_model(daily_activity: DataFrame, as_of: date, path: str) -> None:
    """Train on labels from the last full week before ``as_of`` and save the model to the new directory ``path``."""
    examples = _build_card_examples(daily_activity, as_of - HORIZON)
    train_classifier(examples, _FEATURES, "flagged", f"{path}/classifier")


def score_cards(daily_activity: DataFrame, as_of: date, path: str) -> DataFrame:
    """Return the ``score`` and ``flagged`` label for the week starting ``as_of``, for each card used before then."""
    return with_score(
        _build_card_examples(daily_activity, as_of), _FEATURES, f"{path}/classifier"
    ).select("card_num", "flagged", "score")


def _build_card_examples(daily_activity: DataFrame, as_of: date) -> DataFrame:
    age_days = f"datediff({literal(as_of)}, day)"
    weighted = daily_activity.selectExpr(
        "*",
        f"if({age_days} > 0, exp(-{age_days} / {_MEMORY_DAYS}), NULL) AS weight",
        "city_hits + guessing_hits > 0 AS hit",
    )
    cards = aggregate(
        weighted,
        ["card_num"],
        *(f"sum(weight * {metric}) AS {metric}" for metric in _ACTIVITY_METRICS),
        "sum(weight * int(hit)) AS hit_days",
        f"bool_or(hit AND day >= {literal(as_of)} AND day < {literal(as_of + HORIZON)}) AS flagged",
    )
    return cards.where("uses IS NOT NULL")
