"""Tests that estimates match exact counts within their stated error bounds."""

from __future__ import annotations
from collections import Counter

import pytest

from nightledger.analytics.estimates import find_frequent_rejects
from nightledger.fraud.insights import sample_for_review
from nightledger.operators.bloom import (
    build_bloom_filter,
    extend_bloom_filter,
    might_contain,
)
from nightledger.queries import fraud, fraud_sql
from tests.support import assert_same_rows, database_of, new_session

pytestmark = pytest.mark.usefixtures("side_by_side")

ACTIVE_CARDS_SQL = """
WITH uses AS (
    SELECT DISTINCT terminal_city, trans_date::DATE AS day, card_num
    FROM fact_transactions JOIN terminals_hist
      ON terminal = terminal_id AND trans_date BETWEEN effective_from AND effective_to
    WHERE card_num IS NOT NULL AND terminal_city IS NOT NULL)
SELECT terminal_city, today, count(DISTINCT card_num) FILTER (day = today), count(DISTINCT card_num)
FROM (SELECT DISTINCT terminal_city, day AS today FROM uses) JOIN uses USING (terminal_city)
WHERE day BETWEEN today - 6 AND today GROUP BY ALL"""

parametrize_datasets = pytest.mark.parametrize("night", ["largest", "unruly"])


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    # Of 300,000 rejections, card n has 150 * n for n up to 5. Disabling AQE leaves some partitions empty.
    session = new_session(spark, {"spark.sql.adaptive.enabled": "false"})
    rejects_df = session.range(300_000).selectExpr(
        "string(if(id % 2000 < 15, ceil((sqrt(8 * (id % 2000) + 9) - 1) / 2), -id)) AS card_num",
        "string(NULL) AS terminal",
        "'reject' AS oper_result",
    )
    estimates = {
        int(card): count
        for _, card, count in find_frequent_rejects(rejects_df).collect()
    }
    assert {4, 5} <= estimates.keys() <= {2, 3, 4, 5}
    assert all(abs(count - 150 * card) <= 150 for card, count in estimates.items())


def test_extended_bloom_filter_is_compact_and_has_no_false_negatives(
    spark, tmp_path_factory
):
    folder = tmp_path_factory.mktemp("bloom") / "filter"
    values_df = spark.range(200_000).selectExpr("string(id) AS value", "id")
    initial_filter = build_bloom_filter(
        values_df.where("id < 100000"), "value", capacity=200_000
    )
    extend_bloom_filter(
        initial_filter, values_df.where("id >= 100000"), "value"
    ).write.parquet(str(folder))
    assert sum(file.stat().st_size for file in folder.iterdir()) < 3 * 200_000
    stored_filter = spark.read.parquet(str(folder))
    assert (
        might_contain(stored_filter, values_df, "value", "maybe")
        .where("NOT maybe")
        .isEmpty()
    )


def test_review_sample_meets_quota_for_every_stratum(spark, sample):
    statement = f"SELECT DISTINCT report_dt, event_type, trans_id FROM ({fraud_sql.ALL_HITS}) WHERE trans_id NOT NULL"
    flagged = set(database_of(sample).sql(statement).fetchall())
    stratum_sizes = Counter(row[:2] for row in flagged)
    sampled = fraud.review_sample(spark, sample).collect()
    assert len({row[:3] for row in sampled} & flagged) == len(sampled)
    assert Counter(row[:2] for row in sampled) == {
        stratum: min(size, 10) for stratum, size in stratum_sizes.items()
    }
    assert all(
        row[3:] == (stratum_sizes[row[:2]], max(stratum_sizes[row[:2]] / 10, 1))
        for row in sampled
    )


def test_review_sample_is_order_independent_and_unbiased(spark):
    # On each of 400 days, transaction ID n has n + 1 rule hits.
    hits_df = spark.range(400 * 20).selectExpr(
        "date_from_unix_date(int(id div 20)) AS report_dt",
        "'rule' AS event_type",
        "string(id % 20) AS trans_id",
        "explode(sequence(0, id % 20)) AS copy",
    )
    sampled = sample_for_review(hits_df).collect()
    assert_same_rows(sample_for_review(hits_df.repartition(5)), sampled)
    sample_counts = Counter(row.trans_id for row in sampled)
    assert len(sample_counts) == 20 and all(
        160 < count < 240 for count in sample_counts.values()
    )
