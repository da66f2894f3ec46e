"""Tests that evaluate the models on held-out data."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from nightledger.models.classifier import evaluate_classifier
from nightledger.operators.skew import SKEW_THRESHOLD_SETTING
from nightledger.queries import fraud_sql, models
from nightledger.replay.capture import CAPTURED_SCHEMAS
from nightledger.schemas import OPEN_END
from tests.support import assert_same_rows, database_of, new_session, write_capture

pytestmark = pytest.mark.usefixtures("side_by_side")

CUTOFF = "TIMESTAMP '2024-02-21'"


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.fixture(scope="module")
def other_future(sample, tmp_path_factory) -> str:
    """Copy the sample capture, swapping success and reject results at or after the cutoff."""
    tables = {
        name: database_of(sample).sql(f"SELECT * FROM {name}").fetchall()
        for name in CAPTURED_SCHEMAS
    }
    flip_expr = (
        "CASE oper_result WHEN 'reject' THEN 'success' WHEN 'success' THEN 'reject' END"
    )
    result_expr = f"if(trans_date >= {CUTOFF}, {flip_expr}, oper_result)"
    flipped_sql = (
        f"SELECT * REPLACE ({result_expr} AS oper_result) FROM fact_transactions"
    )
    tables["fact_transactions"] = database_of(sample).sql(flipped_sql).fetchall()
    return write_capture(tmp_path_factory.mktemp("future"), **tables)


def test_reject_risk_model_predicts_rejections(spark, largest):
    scored_df = models.reject_risk_model(spark, largest)
    holdout_sql = f"""SELECT trans_id, trans_date, card_num, oper_result = 'reject' FROM fact_transactions
                   WHERE trans_date >= {CUTOFF} AND oper_result IN ('success', 'reject')"""
    assert_same_rows(
        scored_df.drop("score"), database_of(largest).sql(holdout_sql).fetchall()
    )
    scored_pdf = scored_df.select("rejected", "score").toPandas()
    assert scored_pdf.score.between(0, 1).all()
    assert compute_roc_auc(scored_pdf.rejected, scored_pdf.score) >= 0.72
    assert scored_pdf.score.mean() == pytest.approx(
        scored_pdf.rejected.mean(), abs=0.01
    )


def test_card_fraud_risk_model_predicts_flagged_cards(spark, largest):
    scored_df = models.card_fraud_risk_model(spark, largest)
    labels_sql = f"""
        SELECT DISTINCT card_num, EXISTS (
            FROM (({fraud_sql.CITY_CHANGES}) UNION ALL ({fraud_sql.ALL_AMOUNT_GUESSING_HITS})) h
            WHERE h.card_num = f.card_num AND report_dt BETWEEN '2024-02-21' AND '2024-02-27')
        FROM fact_transactions f WHERE card_num IS NOT NULL AND trans_date < {CUTOFF}"""
    assert_same_rows(
        scored_df.drop("score"), database_of(largest).sql(labels_sql).fetchall()
    )
    scored_pdf = scored_df.toPandas()
    assert scored_pdf.score.between(0, 1).all()
    assert compute_roc_auc(scored_pdf.flagged, scored_pdf.score) >= 0.68


@pytest.mark.parametrize(
    "query",
    [models.reject_risk_model, models.card_fraud_risk_model],
    ids=lambda q: q.__name__,
)
def test_holdout_labels_do_not_leak_into_scores(spark, sample, other_future, query):
    scores = [
        sorted(query(spark, capture_dir).toPandas().score)
        for capture_dir in (sample, other_future)
    ]
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)


def test_score_defaults_to_one_half_without_training_data(spark, unruly):
    assert models.reject_risk_model(
        spark, unruly
    ).toPandas().score.unique() == pytest.approx([0.5])


def test_classifier_metrics_match_pandas_reference(spark):
    scored_df = (
        spark.range(2000)
        .selectExpr("round(rand(1), 2) AS score")
        .selectExpr("*", "rand(2) < score AS label")
    )
    scored_pdf = scored_df.toPandas()
    expected = (
        2000,
        scored_pdf.label.mean(),
        scored_pdf.score.mean(),
        compute_roc_auc(scored_pdf.label, scored_pdf.score),
    )
    assert tuple(evaluate_classifier(scored_df, "label").first()) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_clustering_converges_to_compact_segments(spark, data_root, scale):
    capture_dir = str(data_root / scale)
    cards_pdf = (
        models.card_behaviour_segments(spark, capture_dir)
        .toPandas()
        .sort_values("card_num")
        .set_index("card_num")
    )
    expected_features = database_of(capture_dir).sql("""
        SELECT card_num, count(*) FILTER (oper_type = 'withdraw') / count(*),
               count(*) FILTER (oper_type = 'deposit') / count(*), avg((hour(trans_date) < 6)::INT), avg(ln(amt))
        FROM fact_transactions WHERE card_num IS NOT NULL AND trans_date IS NOT NULL AND amt > 0
        GROUP BY ALL HAVING count(*) >= 5 ORDER BY card_num""")
    segments = cards_pdf.pop("segment")
    np.testing.assert_allclose(
        cards_pdf.to_numpy(), [row[1:] for row in expected_features.fetchall()]
    )

    scaled_pdf = (cards_pdf - cards_pdf.mean()) / cards_pdf.std(ddof=0)
    squared_distances = (
        (
            scaled_pdf.to_numpy()[:, None]
            - scaled_pdf.groupby(segments).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assert sorted(segments.unique()) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(cards_pdf)), segments].sum()
        <= 0.4 * (scaled_pdf**2).to_numpy().sum()
    )


def test_identical_cards_form_one_segment(spark, tmp_path_factory):
    rows = [
        ("1", datetime(2024, 1, 1), card, None, Decimal("0.1"), None, None)
        for card in "ABC" * 5
    ]
    capture_dir = write_capture(
        tmp_path_factory.mktemp("identical"), fact_transactions=rows
    )
    segments_df = models.card_behaviour_segments(spark, capture_dir)
    assert_same_rows(
        segments_df.select("card_num", "segment"), [("A", 0), ("B", 0), ("C", 0)]
    )


def test_injected_anomalies_rank_highest_unless_flagged_by_a_rule(
    spark, tmp_path_factory
):
    rng = random.Random(0)
    first_day = datetime(2024, 1, 1)

    def make_payment(
        trans_id: str,
        card: int,
        day: int,
        hour: float = 14,
        multiplier: int = 1,
        terminal: str = "home",
    ) -> tuple:
        amount = Decimal(rng.randrange(80, 120) * multiplier)
        return (
            trans_id,
            first_day + timedelta(days=day, hours=hour),
            f"K{card}",
            "payment",
            amount,
            "success",
            terminal,
        )

    rows = [
        make_payment("usual", card, day)
        for card in range(40)
        for day in range(25)
        if day != 9 or card > 3
    ]
    rows += [
        make_payment("amount", 1, 9, multiplier=500),
        make_payment("hour", 2, 9, hour=3),
    ]
    rows += [
        make_payment("city", 3, 9, terminal="away"),
        make_payment("caught", 4, 9, 14.5, 500, "away"),
    ]
    rows.append(make_payment("pace", 5, 9, hour=14.1))
    terminals = [
        (city, "POS", city, None, datetime(2020, 1, 1), OPEN_END, False)
        for city in ("home", "away")
    ]
    rows.append((None,) * 7)
    capture_dir = write_capture(
        tmp_path_factory.mktemp("planted"),
        fact_transactions=rows,
        terminals_hist=terminals,
    )

    ranked_df = models.novel_fraud_discovery(spark, capture_dir, per_day=20)
    top_rows = ranked_df.where("trans_day = '2024-01-10'").orderBy("place").collect()
    assert [row.place for row in top_rows] == list(range(1, 21))
    assert {row.trans_id for row in top_rows[:4] if row.lead == row.trans_id} == {
        "amount",
        "hour",
        "city",
        "pace",
    }
    assert "caught" not in {row.trans_id for row in top_rows}


def test_all_unflagged_transactions_are_ranked_regardless_of_skew_threshold(
    spark, tmp_path_factory
):
    def make_payment(
        trans_id: str,
        amount: int | None = 100,
        card: str | None = "K",
        day: int | None = 28,
    ) -> tuple:
        timestamp = day and datetime(2024, 1, day, 14)
        return (
            trans_id,
            timestamp,
            card,
            "payment",
            None if amount is None else Decimal(amount),
            "success",
            "T",
        )

    rows = [make_payment(f"usual {day}", 90 + day, day=day) for day in range(1, 26)] + [
        make_payment("copied", day=26)
    ] * 50
    rows += [
        make_payment("negative", -100),
        make_payment("zero", 0, day=29),
        make_payment("no amount", None, day=30),
    ]
    rows += [make_payment("no card", card=None), make_payment("no time", day=None)]
    capture_dir = write_capture(tmp_path_factory.mktemp("odd"), fact_transactions=rows)
    low_threshold_rows, high_threshold_rows = (
        models.novel_fraud_discovery(
            new_session(spark, {SKEW_THRESHOLD_SETTING: threshold}), capture_dir
        ).collect()
        for threshold in ("3", "1000000")
    )
    assert_same_rows(low_threshold_rows, high_threshold_rows)
    assert {row.trans_id for row in low_threshold_rows} == {row[0] for row in rows}
    assert {row.trans_id for row in low_threshold_rows[:4]} == {
        "negative",
        "zero",
        "no amount",
        "no time",
    }


def test_saved_model_is_reused_and_metrics_are_persisted(
    spark, sample, unruly, tmp_path_factory
):
    model_path = str(tmp_path_factory.mktemp("model"))
    scored_df = models.reject_risk_model(spark, sample, path=model_path)
    metrics = spark.read.parquet(f"{model_path}/quality").first()
    assert metrics.examples == scored_df.count() and metrics.auc > 0.7
    # This capture has no training data, so its scores only vary if the saved model is reused.
    assert (
        models.reject_risk_model(spark, unruly, path=model_path)
        .toPandas()
        .score.nunique()
        > 1
    )
