"""Tests for the number of shuffles in the anomaly ranking query plan."""

from __future__ import annotations

from nightledger.queries.models import novel_fraud_discovery
from tests.support import count_shuffles


def test_transactions_are_shuffled_once_for_scoring_and_once_for_ranking(
    spark_as_at_scale, unruly
):
    assert (
        count_shuffles(novel_fraud_discovery(spark_as_at_scale, unruly), "trans_id")
        == 2
    )
