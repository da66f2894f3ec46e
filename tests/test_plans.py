"""Tests for the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql.functions import expr

from nightledger.fraud.mart import TRANSACTION_ORDER, build_mart
from nightledger.fraud.report import build_report_for_days
from nightledger.fraud.rules import Rule
from nightledger.operators.appending import find_stored_matches, unseen_rows
from nightledger.operators.bloom import bloom_prefilter
from nightledger.operators.frames import aggregate, over
from nightledger.operators.periods import VALIDITY_COLUMNS
from nightledger.operators.sequences import sample_split_points, slice_skewed_keys
from nightledger.operators.skew import find_skewed_keys, skew_aware_join
from nightledger.replay.capture import Capture
from nightledger.schemas import CLIENTS, DIMENSIONS, TERMINALS, Histories
from nightledger.sources.extracts import extract_changed_rows
from nightledger.storage.tables import TransactionTable
from tests.support import assert_same_rows, get_physical_plan, new_session

ROW_COUNT = 240_000


@pytest.fixture(scope="module")
def lopsided(spark):
    """One day of skewed transactions (a third on card 0 at terminal 0), in a session with low AQE skew thresholds."""
    session = new_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        },
    )
    return session.range(ROW_COUNT, numPartitions=8).selectExpr(
        "sha(string(id)) AS trans_id",
        "TIMESTAMP_NTZ'2024-01-01' + INTERVAL 1 SECOND * pmod(hash(id), 86400) AS trans_date",
        "string(if(id % 3 = 0, 0, id % 999)) AS card_num",
        "if(id % 2 = 0, 'withdraw', 'payment') AS oper_type",
        "CAST(id AS DECIMAL(18, 2)) AS amt",
        "'success' AS oper_result",
        "card_num AS terminal",
    )


def count_plan_nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def count_skew_joins(df) -> int:
    checksum = df.selectExpr("bit_xor(xxhash64(*))")
    checksum.collect()
    return get_physical_plan(checksum).split("== Initial Plan ==")[0].count("skew=true")


def test_all_five_rules_share_one_scan_and_shuffle_without_python_udfs(spark, sample):
    capture = Capture(spark, sample)
    plan = get_physical_plan(capture.screening.hits(capture.transactions))
    tables = ["transactions", "listings", *capture.histories]
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
        count_plan_nodes(plan, "Window"),
    ) == (len(tables), 1, 1)
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("night", ["sample", "unruly"])
def test_blacklist_rule_does_not_materialize_client_history(nights, night):
    capture = Capture(*nights[night])
    screened_df = capture.screening.judge(
        capture.transactions, [Rule.BLACKLISTED_PASSPORT]
    )
    assert set(capture.histories.clients.inputFiles()) <= set(screened_df.inputFiles())


def test_daily_report_reads_only_current_and_previous_day_partitions(
    spark, sample, tmp_path
):
    capture = Capture(spark, sample)
    table = TransactionTable(spark, tmp_path)
    day = date(2024, 2, 27)
    table.append(capture.transactions)
    transactions_df = table.read_days([date(2024, 2, 26), day])
    assert {file.split("/")[-2] for file in transactions_df.inputFiles()} == {
        "trans_day=2024-02-26",
        "trans_day=2024-02-27",
    }
    plan = get_physical_plan(
        build_report_for_days(transactions_df, capture.screening, [day])
    )
    assert "GreaterThanOrEqual(effective_to,2024-02-26T23:59:59)" in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample):
    capture = Capture(spark, sample)
    extract_plan = get_physical_plan(
        extract_changed_rows(capture.sources(CLIENTS), CLIENTS, capture.run_time)
    )
    assert "PushedFilters: [Or(GreaterThan(update_dt," in extract_plan
    append_plan = get_physical_plan(
        unseen_rows(
            spark.sql("SELECT '1' AS trans_id, 1 AS amt"),
            capture.transactions,
            "trans_id",
        )
    )
    assert re.findall("ReadSchema: (.*)", append_plan) == ["struct<trans_id:string>"]


def test_large_batch_joins_only_stored_rows_passing_bloom_filter(lopsided):
    batch_df = lopsided.where("amt % 100 = 0")
    candidates_df = bloom_prefilter(lopsided, batch_df, "trans_id", ROW_COUNT // 100)
    assert ROW_COUNT // 100 <= candidates_df.count() < ROW_COUNT // 70
    assert "hashpartitioning(trans_id" not in get_physical_plan(candidates_df)
    matches_df = find_stored_matches(batch_df, lopsided, "trans_id")
    assert count_plan_nodes(get_physical_plan(matches_df), "BroadcastHashJoin") == 1
    assert_same_rows(matches_df, batch_df)


def test_skewed_card_is_split_into_small_slices_with_little_overlap(lopsided):
    skewed_keys = find_skewed_keys(lopsided, "card_num")
    sliced_df = slice_skewed_keys(
        lopsided, skewed_keys, TRANSACTION_ORDER, behind=3, lane="oper_type"
    )
    sizes_df = aggregate(
        sliced_df,
        ["card_num", "slice"],
        "count(*) AS size",
        "count_if(borrowed) AS borrowed",
    )
    max_size, original_count, overlap_count = sizes_df.selectExpr(
        "max(size)", "sum(size - borrowed)", "sum(borrowed)"
    ).first()
    assert len(skewed_keys.hashes) == 1
    assert (
        max_size < ROW_COUNT / 60
        and original_count == ROW_COUNT
        and overlap_count < 200
    )


def test_skewed_timestamp_is_split_by_transaction_id(lopsided):
    df = lopsided.withColumn("trans_date", expr("TIMESTAMP_NTZ'2024-01-01'"))
    split_points = sample_split_points(
        df, find_skewed_keys(df, "card_num, trans_date"), TRANSACTION_ORDER
    )
    sliced_df = slice_skewed_keys(
        df,
        find_skewed_keys(df, "card_num"),
        TRANSACTION_ORDER,
        behind=1,
        cuts=split_points,
    )
    assert (
        aggregate(sliced_df, ["card_num", "slice"], "count(*) AS size")
        .selectExpr("max(size)")
        .first()[0]
        < ROW_COUNT / 6
    )

    def compute_lag_checksum(transactions_df, *keys: str) -> int:
        lagged_df = transactions_df.selectExpr(
            "*", f"lag(trans_id) {over(keys, TRANSACTION_ORDER)} AS before"
        )
        return (
            lagged_df.where("NOT borrowed")
            .selectExpr("bit_xor(xxhash64(trans_id, before))")
            .first()[0]
        )

    assert compute_lag_checksum(sliced_df, "card_num", "slice") == compute_lag_checksum(
        sliced_df.where("NOT borrowed"), "card_num"
    )


def test_every_mart_join_splits_skewed_partitions(lopsided):
    versions_df = lopsided.sparkSession.range(999).selectExpr(
        *(
            f"string(id) AS {key}"
            for key in ("card_num", "terminal_id", "account", "client", "client_id")
        ),
        *(
            f"'' AS {name}"
            for name in (*CLIENTS.attributes, *TERMINALS.attributes, "valid_to")
        ),
        "TIMESTAMP_NTZ'2020-01-01' AS effective_from",
        "TIMESTAMP_NTZ'2999-12-31' AS effective_to",
    )
    histories = Histories(
        *(
            versions_df.select(*dimension.columns, *VALIDITY_COLUMNS)
            for dimension in DIMENSIONS
        )
    )
    # Transactions are joined twice: once to terminals, and once to the combined card, account and client data.
    assert count_skew_joins(build_mart(lopsided, histories)) == 2


def test_merge_partitions_by_key_and_day_instead_of_key_alone(
    spark_as_at_scale, unruly
):
    plan = get_physical_plan(Capture(spark_as_at_scale, unruly).merged(CLIENTS).history)
    for secondary_key in ("effective_from", "day", "inner_day"):
        assert re.search(rf"hashpartitioning\(client_id#\d+, {secondary_key}#", plan)


def test_join_to_aggregate_splits_skew_only_with_skew_aware_join(lopsided):
    summary_df = aggregate(lopsided, ["card_num"], "count(*) AS uses")
    assert count_skew_joins(lopsided.join(summary_df, "card_num")) == 0
    assert count_skew_joins(skew_aware_join(lopsided, summary_df, "card_num")) == 1
