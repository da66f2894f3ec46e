"""Predict rejection probability from a transaction's attributes and its card's and terminal's reject rates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from nightledger.models.classifier import train_classifier, with_score
from nightledger.operators.frames import aggregate
from nightledger.session import run_concurrently

_TARGET_ENCODING_KEYS = ("card_num", "terminal")
# Folds are assigned by day. Training rows use out-of-fold encodings to avoid target leakage.
_FOLDS = 5
# Smoothing strength: pseudo-observations at the global reject rate added to each encoding.
_PRIOR_ROWS = 20

_LOG_AMOUNT = "log1p(greatest(amt, 0))"
_IS_WITHDRAWAL = "int(lower(trim(oper_type)) <=> 'withdraw')"
_FEATURES = (
    _IS_WITHDRAWAL,
    "lower(trim(oper_type)) <=> 'deposit'",
    _LOG_AMOUNT,
    f"{_IS_WITHDRAWAL} * {_LOG_AMOUNT}",
    "coalesce(amt, 0) <= 0",
    "hour(trans_date) < 6",
    *(f"{key}_record" for key in _TARGET_ENCODING_KEYS),
)


def label_transactions(transactions: DataFrame) -> DataFrame:
    """Filter to dated transactions that succeeded or were rejected, and add the ``rejected`` label."""
    completed_df = transactions.where(
        "trans_date IS NOT NULL AND oper_result IN ('success', 'reject')"
    )
    return completed_df.selectExpr("*", "oper_result = 'reject' AS rejected")


def train_reject_model(labeled_df: DataFrame, path: str) -> None:
    """Train on the output of :func:`label_transactions` and save the model to the new directory ``path``."""
    examples = labeled_df.selectExpr(
        "*", f"pmod(unix_date(to_date(trans_date)), {_FOLDS}) AS fold"
    )
    global_rate = examples.selectExpr(
        "(count_if(rejected) + 1) / (count(*) + 2)"
    ).first()[0]
    run_concurrently(
        labeled_df.sparkSession,
        [
            partial(_save_target_encodings, examples, key, global_rate, path)
            for key in _TARGET_ENCODING_KEYS
        ],
    )
    encoded_df = _join_target_encodings(examples, "fold", path)
    train_classifier(encoded_df, _FEATURES, "rejected", f"{path}/classifier")


def score_rejects(transactions: DataFrame, path: str) -> DataFrame:
    """Add ``score`` to dated transactions using the model saved at ``path``. Their own outcomes are not used."""
    scored_df = with_score(
        _join_target_encodings(transactions, str(_FOLDS), path),
        _FEATURES,
        f"{path}/classifier",
    )
    return scored_df.selectExpr(*transactions.columns, "score")


def _save_target_encodings(
    examples: DataFrame, key: str, usual: float, path: str
) -> None:
    """Write the log ratio of each key's smoothed reject rate to the global rate ``usual``.

    The ``ratios`` array holds one out-of-fold value per fold, followed by the value over all folds.
    """
    ratio_exprs = (
        f"""ln((count_if(rejected AND fold != {fold}) / {usual}D + {_PRIOR_ROWS})
               / (count_if(fold != {fold}) + {_PRIOR_ROWS}))"""
        for fold in range(_FOLDS + 1)
    )
    encodings = aggregate(
        examples.where(f"{key} IS NOT NULL"),
        [key],
        f"array({', '.join(ratio_exprs)}) AS ratios",
    )
    encodings.write.parquet(f"{path}/{key}_records")


def _join_target_encodings(df: DataFrame, fold_expr: str, path: str) -> DataFrame:
    for key in _TARGET_ENCODING_KEYS:
        encodings = df.sparkSession.read.schema(
            f"{key} string, ratios array<double>"
        ).parquet(f"{path}/{key}_records")
        df = df.join(encodings, key, "left").selectExpr(
            *df.columns, f"coalesce(ratios[{fold_expr}], 0) AS {key}_record"
        )
    return df
