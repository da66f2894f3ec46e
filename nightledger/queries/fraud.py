"""Queries for the transaction mart, fraud rules, fraud report and downstream analytics on rule hits."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nightledger import schemas
from nightledger.fraud import cross_card, hindsight, insights, networks
from nightledger.fraud.mart import build_mart
from nightledger.fraud.report import find_lookback_misses
from nightledger.fraud.rules import Rule, Screening
from nightledger.operators.appending import unseen_rows
from nightledger.plans.reporting import backfill_report, write_latest_report
from nightledger.replay.capture import Capture
from nightledger.replay.sandbox import Sandbox
from nightledger.session import run_concurrently
from nightledger.sources.feeds import BLACKLIST_FEED, TRANSACTION_FEED
from nightledger.storage.scratch import materialize_to_parquet
from nightledger.storage.tables import DailyTable


def transaction_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its card, terminal, account and client as of the transaction time."""
    capture = Capture(spark, data_dir)
    return build_mart(capture.transactions, capture.histories)


def fraud_expired_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions made after the holder's passport expired."""
    return _get_alerts(Capture(spark, data_dir), Rule.EXPIRED_PASSPORT)


def fraud_blacklisted_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions made after the holder's passport was blacklisted, with one row per blacklist entry."""
    return _get_alerts(Capture(spark, data_dir), Rule.BLACKLISTED_PASSPORT)


def fraud_expired_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions made after the account's contract expired."""
    return _get_alerts(Capture(spark, data_dir), Rule.EXPIRED_CONTRACT)


def fraud_different_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions made within an hour of the card's previous transaction but in a different city."""
    return _get_alerts(Capture(spark, data_dir), Rule.DIFFERENT_CITIES)


def fraud_amount_guessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards whose last four withdrawals try ever smaller amounts within twenty minutes until one succeeds."""
    capture = Capture(spark, data_dir)
    return capture.screening.latest_guesses(capture.transactions).selectExpr(
        *schemas.ALERT_SCHEMA.fieldNames()
    )


def fraud_amount_guessing_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all amount-guessing sequences, including those the nightly rule misses because of a later withdrawal."""
    return _get_alerts(Capture(spark, data_dir), Rule.AMOUNT_GUESSING)


def latest_withdrawal_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's last four withdrawals as parallel lists, as evidence for amount-guessing hits."""
    return insights.build_withdrawal_sequences(Capture(spark, data_dir).transactions)


def fraud_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five rules on every stored transaction and write detailed hits, partitioned by day, for investigation."""
    sandbox = Sandbox(Capture(spark, data_dir))
    table = DailyTable(
        spark, sandbox.path("fraud_hits"), schemas.HIT_SCHEMA, "report_dt"
    )
    table.replace_days(_hits(sandbox.capture), table.days())
    return table.read()


def fraud_report_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fraud report from the latest loaded day onward and return the written rows."""
    return write_latest_report(Sandbox(Capture(spark, data_dir)).warehouse)


def fraud_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the fraud report for every stored day, matching the output of each day's nightly run."""
    warehouse = Sandbox(Capture(spark, data_dir)).warehouse
    backfill_report(warehouse)
    return warehouse.report.read()


def fraud_report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how this load's late transactions, backdated blacklist entries and history changes affect past reports."""
    capture = Capture(spark, data_dir)
    merged_histories, new_transactions, new_blacklist_entries = run_concurrently(
        spark,
        [
            capture.merged_histories,
            partial(_get_new_transactions, capture),
            partial(_get_new_blacklist_entries, capture),
        ],
    )
    updated_screening = Screening(
        merged_histories, capture.blacklist.unionByName(new_blacklist_entries)
    )
    last_day = capture.marks[schemas.FACT_TRANSACTIONS].date()
    return hindsight.restate_report(
        capture.transactions,
        new_transactions,
        capture.screening,
        updated_screening,
        last_day,
    )


def fraud_midnight_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hits that the daily report misses because its lookback window starts only one second before midnight."""
    capture = Capture(spark, data_dir)
    return find_lookback_misses(capture.transactions, capture.screening)


def blacklist_rescreen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity by holders of newly blacklisted passports since their blacklist entry dates."""
    capture = Capture(spark, data_dir)
    return hindsight.rescreen(
        capture.transactions, capture.screening, _get_new_blacklist_entries(capture)
    )


def fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hits by rule, day and city, with subtotals, for management reporting."""
    return insights.summarise_hits(_get_anonymous_hits(Capture(spark, data_dir)))


def client_fraud_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per active client with their activity and hits per rule."""
    capture = Capture(spark, data_dir)
    return insights.build_client_profiles(capture.transactions, capture.screening)


def terminal_fraud_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terminals in each city by number of flagged cards."""
    capture = Capture(spark, data_dir)
    return insights.find_terminal_hotspots(capture.transactions, capture.screening)


def fraud_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each card's hits into cases that close after a day with no hits."""
    return insights.sessionize_hits(_get_anonymous_hits(Capture(spark, data_dir)))


def fraud_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that the two time-window rules would raise at five thresholds each."""
    capture = Capture(spark, data_dir)
    return insights.backtest_limits(capture.transactions, capture.screening)


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of ten flagged transactions per day and rule for manual review."""
    return insights.sample_for_review(_get_anonymous_hits(Capture(spark, data_dir)))


def client_different_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions made within an hour of another of the client's cards being used in a different city."""
    return cross_card.find_cross_card_matches(transaction_mart(spark, data_dir))


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients connected by shared passports, phones or accounts to find fraud rings and duplicate identities."""
    histories = Capture(spark, data_dir).histories
    return networks.group_linked_clients(histories.clients, histories.accounts)


def blacklist_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops from clients to the nearest blacklisted client via shared passports, phones or accounts."""
    capture = Capture(spark, data_dir)
    return networks.compute_blacklist_distance(
        capture.histories.clients, capture.histories.accounts, capture.blacklist
    )


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk scores from amount-guessing cards to all cards and terminals over the card-terminal graph."""
    capture = Capture(spark, data_dir)
    return networks.propagate_risk(capture.transactions, capture.screening)


def _hits(capture: Capture) -> DataFrame:
    return capture.screening.hits(capture.transactions)


def _get_anonymous_hits(capture: Capture) -> DataFrame:
    return capture.screening.anonymous().hits(capture.transactions)


def _get_alerts(capture: Capture, rule: Rule) -> DataFrame:
    return capture.screening.hits(capture.transactions, [rule]).selectExpr(
        *schemas.ALERT_SCHEMA.fieldNames()
    )


def _get_new_transactions(capture: Capture) -> DataFrame:
    staged_df = capture.staged(TRANSACTION_FEED).selectExpr(
        *schemas.TRANSACTION_SCHEMA.fieldNames()
    )
    return materialize_to_parquet(
        unseen_rows(staged_df, capture.transactions, "trans_id")
    )


def _get_new_blacklist_entries(capture: Capture) -> DataFrame:
    staged_df = capture.staged(BLACKLIST_FEED).selectExpr(
        *schemas.BLACKLIST_SCHEMA.fieldNames()
    )
    return materialize_to_parquet(
        unseen_rows(staged_df, capture.blacklist, "passport_num")
    )
