"""Model training and scoring on a capture.

Models are saved to ``path``, which defaults to a scratch directory. An existing model is reused without retraining.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightledger.functions.literals import literal
from nightledger.functions.times import start_of_day
from nightledger.models import card_risk, novelty, reject_risk, segments
from nightledger.models.classifier import is_trained, save_evaluation
from nightledger.replay.capture import Capture
from nightledger.storage.folders import Folder
from nightledger.storage.scratch import checkpointed, scratch_path

DEFAULT_CUTOFF_DATE = date(2024, 2, 21)


def reject_risk_model(
    spark: SparkSession,
    data_dir: str,
    cut: date = DEFAULT_CUTOFF_DATE,
    path: str | None = None,
) -> DataFrame:
    """Predict the rejection probability of transactions on or after ``cut``, using a model trained on earlier ones."""
    labelled_df = reject_risk.label_transactions(Capture(spark, data_dir).transactions)
    path = path or scratch_path(spark, "reject-model")
    if not is_trained(spark, path):
        reject_risk.train_reject_model(
            labelled_df.where(f"trans_date < {literal(start_of_day(cut))}"), path
        )
    scored_df = reject_risk.score_rejects(
        labelled_df.where(f"trans_date >= {literal(start_of_day(cut))}"), path
    )
    return save_evaluation(
        scored_df.select("trans_id", "trans_date", "card_num", "rejected", "score"),
        "rejected",
        path,
    )


def card_fraud_risk_model(
    spark: SparkSession,
    data_dir: str,
    cut: date = DEFAULT_CUTOFF_DATE,
    path: str | None = None,
) -> DataFrame:
    """Predict each card's probability of suspicious behaviour in the week from ``cut``, training on earlier data."""
    capture = Capture(spark, data_dir)
    daily_activity = checkpointed(
        card_risk.aggregate_daily_activity(capture.transactions, capture.screening)
    )
    path = path or scratch_path(spark, "card-model")
    if not is_trained(spark, path):
        card_risk.train_card_model(daily_activity, cut, path)
    return save_evaluation(
        card_risk.score_cards(daily_activity, cut, path), "flagged", path
    )


def card_behaviour_segments(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Build each card's usage profile and assign it to one of five segments."""
    profiles = checkpointed(
        segments.build_usage_profiles(Capture(spark, data_dir).transactions)
    )
    path = path or scratch_path(spark, "segments")
    if not Folder(spark, path).has("_SUCCESS"):
        segments.train_segments(profiles, path)
    return segments.assign_segments(profiles, path)


def novel_fraud_discovery(
    spark: SparkSession, data_dir: str, per_day: int | None = None
) -> DataFrame:
    """Return transactions not flagged by any rule, most anomalous first, or only the top ``per_day`` for each day."""
    capture = Capture(spark, data_dir)
    scored_df = novelty.score_novelty(capture.transactions, capture.screening)
    return (
        scored_df.orderBy("surprise", ascending=False)
        if per_day is None
        else novelty.get_top_anomalies(scored_df, per_day)
    )
