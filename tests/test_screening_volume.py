"""Tests that screening and table writes avoid shuffling unneeded data. All test data is synthetic."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from nightledger.fraud import insights
from nightledger.fraud.mart import build_mart, prune_histories_by_time
from nightledger.fraud.report import build_report_for_days, build_full_report
from nightledger.fraud.rules import Rule, Screening
from nightledger.models.card_risk import aggregate_daily_activity
from nightledger.operators.frames import create_local_df
from nightledger.queries import fraud, fraud_sql
from nightledger.replay.capture import Capture
from nightledger.schemas import (
    ALERT_SCHEMA,
    CLIENTS,
    HIT_SCHEMA,
    OPEN_END,
    TRANSACTION_SCHEMA,
)
from nightledger.storage.tables import AppendTable, TransactionTable
from nightledger.streaming.alerts import start_behaviour_alerts
from nightledger.streaming.runner import Progress
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    database_of,
    get_physical_plan,
    new_session,
    write_capture,
)

NOON = datetime(2024, 3, 1, 12)
LATER = NOON + timedelta(minutes=5)
TICK = timedelta(microseconds=1)
# The second and third periods each overlap the transaction time range at exactly one instant.
PERIODS = [
    (datetime(2020, 1, 1), NOON - 2 * TICK, False),
    (NOON - TICK, NOON, False),
    (LATER, LATER + TICK, False),
    (LATER + 2 * TICK, OPEN_END, False),
    (None, OPEN_END, False),
    (NOON, None, False),
]


@pytest.fixture(scope="module")
def capture(spark, tmp_path_factory) -> Capture:
    folder = write_capture(
        tmp_path_factory.mktemp("volume"),
        cards_hist=[("K", "A", *period) for period in PERIODS],
        accounts_hist=[("A", None, "C", *period) for period in PERIODS],
        clients_hist=[
            ("C", "Doe", "J", "J", None, f"P{n}", None, "0", *period)
            for n, period in enumerate(PERIODS)
        ],
        terminals_hist=[
            (city, "POS", city, None, *period)
            for city in ("home", "away")
            for period in PERIODS
        ],
        fact_transactions=[
            make_transaction("K", NOON, "home"),
            make_transaction("K", LATER, "away"),
        ],
        fact_blacklist=[("P2", NOON)],
    )
    return Capture(
        new_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), folder
    )


def make_transaction(card: str, at: datetime, terminal: str) -> tuple:
    return f"{card} {terminal}", at, card, "payment", Decimal(1), "success", terminal


def count_time_filtered_scans(plan: str) -> int:
    bounds = (
        "GreaterThanOrEqual(effective_to,2024-03-01T12:00)",
        "LessThanOrEqual(effective_from,2024-03-01T12:05)",
    )
    return sum(all(bound in line for bound in bounds) for line in plan.splitlines())


def get_scanned_pii_columns(df) -> set[str]:
    return set(
        re.findall(
            r"(\w+):", " ".join(re.findall("ReadSchema: .*", get_physical_plan(df)))
        )
    ) & set(CLIENTS.attributes)


def test_large_histories_are_pruned_to_transaction_time_range(capture):
    pruned_histories = prune_histories_by_time(capture.histories, capture.transactions)
    assert_same_rows(
        pruned_histories.cards,
        [("K", "A", NOON, NOON, False), ("K", "A", LATER, LATER, False)],
    )
    assert_same_rows(
        build_mart(capture.transactions, pruned_histories),
        build_mart(capture.transactions, capture.histories),
    )


def test_pruning_handles_empty_input_and_out_of_range_timestamps(capture):
    assert (
        prune_histories_by_time(
            capture.histories, capture.transactions.where("false")
        ).cards.count()
        == 0
    )
    out_of_range_df = capture.spark.sql(
        "VALUES TIMESTAMP_NTZ'-0044-03-15', TIMESTAMP_NTZ'+12024-01-01' AS far(trans_date)"
    )
    assert_same_rows(
        prune_histories_by_time(capture.histories, out_of_range_df).cards,
        [("K", "A", *period) for period in PERIODS[:4]],
    )


def test_batch_report_pushes_time_range_into_history_scans(capture):
    assert (
        count_time_filtered_scans(
            get_physical_plan(
                build_report_for_days(
                    capture.transactions, capture.screening, [NOON.date()]
                )
            )
        )
        == 4
    )


@pytest.mark.parametrize(("rows", "files"), [(100_000, 4), (100, 1)])
def test_scanned_batch_is_shuffled_only_to_avoid_small_files(
    capture, tmp_path, rows, files
):
    batch_df = capture.spark.range(rows, numPartitions=4).selectExpr(
        "string(id) AS trans_id",
        "TIMESTAMP_NTZ'2024-03-01' AS trans_date",
        *(f"NULL AS {column}" for column in capture.transactions.columns[2:]),
    )
    table = TransactionTable(capture.spark, tmp_path)
    table.append(batch_df, "batch", scanned=True)
    stored_df = table.read_days([date(2024, 3, 1)])
    assert (stored_df.count(), len(stored_df.inputFiles())) == (rows, files)


def test_batch_is_screened_only_with_state_inside_look_back_window(capture, tmp_path):
    screened_ids = []

    class ScreeningSpy(Screening):
        def judge(self, transactions, rules):
            screened_ids.append({row.trans_id for row in transactions.collect()})
            return super().judge(transactions, rules)

    spark = capture.spark
    input_path = f"{tmp_path}/inbox"
    config = Progress(tmp_path / "progress")
    alerts = AppendTable(spark, tmp_path / "alerts", ALERT_SCHEMA)
    first_batch = [
        make_transaction("K", NOON - timedelta(hours=1), "home"),
        make_transaction("L", NOON - timedelta(hours=2), "home"),
    ]
    for batch in (
        first_batch,
        [make_transaction("K", NOON, "away"), make_transaction("L", NOON, "away")],
    ):
        create_local_df(spark, batch, TRANSACTION_SCHEMA).write.parquet(
            input_path, mode="append"
        )
        stream = spark.readStream.schema(TRANSACTION_SCHEMA).parquet(input_path)
        start_behaviour_alerts(
            stream,
            ScreeningSpy(capture.histories),
            Rule.DIFFERENT_CITIES,
            alerts,
            f"{tmp_path}/state",
            config,
        ).awaitTermination()
    assert screened_ids == [{"K home", "L home"}, {"K home", "K away", "L away"}]
    assert_same_rows(alerts.read().select("trans_id"), [("K away",)])


def test_backtest_reads_no_pii(capture):
    result = fraud.fraud_threshold_backtest(capture.spark, capture.folder)
    assert get_scanned_pii_columns(result) == set()
    assert_matches_sql(
        result, database_of(capture.folder), fraud_sql.HITS_PER_THRESHOLD
    )


def test_review_sample_reads_no_names_or_phones(capture, monkeypatch):
    monkeypatch.setattr(insights, "checkpointed", lambda df: df)
    result = fraud.review_sample(capture.spark, capture.folder)
    assert get_scanned_pii_columns(result) == {"passport_num", "passport_valid_to"}
    assert_same_rows(
        result.select("event_type"), [("blacklist passport",), ("different cities",)]
    )


def test_backfill_pushes_time_range_into_history_scans(capture):
    result = build_full_report(capture.transactions, capture.screening)
    assert count_time_filtered_scans(get_physical_plan(result)) == 4
    assert_matches_sql(result, database_of(capture.folder), fraud_sql.BACKFILLED_REPORT)


def test_terminal_hotspots_read_no_pii(capture):
    result = fraud.terminal_fraud_hotspots(capture.spark, capture.folder)
    assert get_scanned_pii_columns(result) == set()
    assert_matches_sql(result, database_of(capture.folder), fraud_sql.TERMINAL_HOTSPOTS)


def test_fraud_cases_read_no_names_or_phones(capture, monkeypatch):
    monkeypatch.setattr(insights, "checkpointed", lambda df: df)
    result = fraud.fraud_cases(capture.spark, capture.folder)
    assert get_scanned_pii_columns(result) == {"passport_num", "passport_valid_to"}
    assert_matches_sql(result, database_of(capture.folder), fraud_sql.CASES)


def test_client_profiles_read_no_names_or_phones(capture):
    result = fraud.client_fraud_profile(capture.spark, capture.folder)
    assert get_scanned_pii_columns(result) == {"passport_num", "passport_valid_to"}
    assert_matches_sql(result, database_of(capture.folder), fraud_sql.CLIENT_PROFILES)


def test_fraud_summary_reads_no_names_or_phones(capture):
    result = fraud.fraud_summary(capture.spark, capture.folder)
    assert get_scanned_pii_columns(result) == {"passport_num", "passport_valid_to"}
    assert_matches_sql(result, database_of(capture.folder), fraud_sql.HIT_TOTALS)


def test_hits_query_pushes_time_range_into_history_scans(capture):
    result = capture.screening.hits(capture.transactions).select(
        HIT_SCHEMA.fieldNames()
    )
    assert count_time_filtered_scans(get_physical_plan(result)) == 4
    assert_matches_sql(result, database_of(capture.folder), fraud_sql.ALL_HITS)


def test_city_rule_pushes_time_range_into_history_scans(capture):
    result = fraud.fraud_different_cities(capture.spark, capture.folder)
    assert count_time_filtered_scans(get_physical_plan(result)) == 4
    assert_matches_sql(result, database_of(capture.folder), fraud_sql.CITY_CHANGES)


def test_daily_card_activity_reads_no_pii(capture):
    activity_df = aggregate_daily_activity(capture.transactions, capture.screening)
    assert get_scanned_pii_columns(activity_df) == set()
    assert_same_rows(activity_df.select("card_num", "uses", "city_hits"), [("K", 2, 1)])
