"""Streaming fraud alerts that share their rule implementations with the batch jobs."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nightledger.fraud.evidence import GUESSING_RUN_LENGTH
from nightledger.fraud.mart import TRANSACTION_ORDER, build_mart
from nightledger.fraud.rules import DOCUMENT_RULES, Rule, Screening, explode_hits
from nightledger.functions.literals import literal
from nightledger.functions.times import SECOND, period_number
from nightledger.operators.frames import descending, top_n_per_group, union_all
from nightledger.operators.skew import skew_aware_join
from nightledger.schemas import (
    ALERT_SCHEMA,
    COUNT,
    TEXT,
    TIME,
    TRANSACTION_SCHEMA,
    Histories,
    build_schema,
)
from nightledger.session import run_concurrently
from nightledger.storage.scratch import materialize_to_parquet
from nightledger.storage.tables import AppendTable, PartitionedTable, OverwriteTable
from nightledger.streaming.runner import Progress, start_batches

_PASSPORT_BUCKET = "pmod(xxhash64(passport_num), 32) AS bucket"


def start_document_alerts(
    transactions: DataFrame,
    screening: Screening,
    alerts_table: AppendTable,
    config: Progress,
) -> StreamingQuery:
    """Stream expired-passport, blacklist and expired-contract alerts. Micro-batches may arrive in any order."""

    def process_batch(batch: DataFrame, tag: str) -> None:
        alerts_table.append(screening.hits(batch, DOCUMENT_RULES), tag)

    return start_batches(transactions, config, process_batch)


def start_behaviour_alerts(
    transactions: DataFrame,
    screening: Screening,
    rule: Rule,
    alerts_table: AppendTable,
    state_path: str,
    config: Progress,
) -> StreamingQuery:
    """Stream different-cities or amount-guessing alerts. Micro-batches must arrive in event-time order.

    State is bounded: it holds each card's last few transactions and evicts them once no later transaction
    can fall within the rule's time window. The eviction watermark is the batch's earliest event time,
    capped at the median event time in the state so that future-dated rows do not advance it.
    """
    settings = screening.settings
    rule_filter, rows_per_card, limit = {
        Rule.DIFFERENT_CITIES: ("true", 1, settings.city_limit),
        Rule.AMOUNT_GUESSING: (
            settings.words.is_withdrawal,
            GUESSING_RUN_LENGTH - 1,
            settings.guessing_limit,
        ),
    }[rule]
    state = OverwriteTable(alerts_table.spark, state_path, TRANSACTION_SCHEMA)

    def process_batch(batch: DataFrame, tag: str) -> None:
        combined_df = union_all(
            [batch.selectExpr("*", "true AS arrived"), state.read(without=tag)]
        )
        in_window_df, next_state_df = _prune_card_state(
            combined_df, limit, rows_per_card
        )
        hits_df = explode_hits(
            screening.judge(in_window_df, [rule]).where("arrived"), [rule]
        )
        run_concurrently(
            alerts_table.spark,
            [
                partial(alerts_table.append, hits_df, tag),
                partial(state.replace, next_state_df, tag),
            ],
        )

    return start_batches(
        transactions.where(f"trans_date IS NOT NULL AND {rule_filter}"),
        config,
        process_batch,
    )


def start_blacklist_alerts(
    transactions: DataFrame,
    blacklist_entries: DataFrame,
    histories: Histories,
    alerts_table: AppendTable,
    state_path: str,
    config: Progress,
) -> StreamingQuery:
    """Join the transaction and blacklist streams, appending one alert per match once both sides have arrived.

    Each transaction is joined to its cardholder once and stored as a candidate alert. State for both sides
    is bucketed by passport, and a batch reads only the buckets its rows hash to. New transactions are joined
    to all entries, and new entries only to earlier transactions, so each pair is matched exactly once.
    """
    spark = alerts_table.spark
    candidate_state = PartitionedTable(
        spark, f"{state_path}/uses", build_schema(*ALERT_SCHEMA, bucket=COUNT), "bucket"
    )
    entry_schema = build_schema(passport=TEXT, entry_dt=TIME, bucket=COUNT)
    entry_state = PartitionedTable(
        spark, f"{state_path}/entries", entry_schema, "bucket"
    )

    def append_to_state(
        df: DataFrame, table: PartitionedTable, tag: str
    ) -> tuple[DataFrame, list[int]]:
        df = materialize_to_parquet(df)
        table.append(df, tag)
        return df, [row.bucket for row in df.select("bucket").distinct().collect()]

    def process_batch(batch: DataFrame, tag: str) -> None:
        entries_df = batch.where("passport_num IS NOT NULL AND entry_dt IS NOT NULL")
        entries_df = entries_df.selectExpr(
            "passport_num AS passport", "entry_dt", _PASSPORT_BUCKET
        )
        join_sides = (
            (_build_candidate_alerts(batch, histories), candidate_state),
            (entries_df, entry_state),
        )
        (new_candidates_df, candidate_buckets), (new_entries_df, entry_buckets) = (
            run_concurrently(
                spark, [partial(append_to_state, *side, tag) for side in join_sides]
            )
        )
        join_inputs = (
            (new_candidates_df, entry_state.read_divisions(candidate_buckets)),
            (
                candidate_state.read_divisions(entry_buckets, without=tag),
                new_entries_df,
            ),
        )
        matches_df = union_all(
            skew_aware_join(left, right.drop("bucket"), "passport")
            for left, right in join_inputs
        )
        alerts_table.append(matches_df.where("event_dt > entry_dt"), tag)

    return start_batches(
        union_all([transactions, blacklist_entries]), config, process_batch
    )


def _build_candidate_alerts(batch: DataFrame, histories: Histories) -> DataFrame:
    mart_df = build_mart(batch.select(TRANSACTION_SCHEMA.fieldNames()), histories)
    return mart_df.where("passport_num IS NOT NULL").selectExpr(
        "trans_id",
        "card_num",
        "trans_date AS event_dt",
        "passport_num AS passport",
        "fio",
        "phone",
        f"{literal(Rule.BLACKLISTED_PASSPORT.label)} AS event_type",
        "to_date(trans_date) AS report_dt",
        _PASSPORT_BUCKET,
    )


def _prune_card_state(
    df: DataFrame, limit: timedelta, rows_per_card: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows needed to evaluate this batch and the state to retain for later batches.

    The state keeps each card's latest ``rows_per_card`` unexpired rows. State rows dated after the end of
    the batch are evicted first.
    """
    event_sec = period_number("trans_date", SECOND)
    batch_start, watermark, batch_end = df.selectExpr(
        f"min({event_sec}) FILTER (WHERE arrived)",
        f"least(min({event_sec}) FILTER (WHERE arrived), percentile_approx({event_sec}, 0.5) FILTER (WHERE arrived IS NULL))",
        f"max({event_sec}) FILTER (WHERE arrived)",
    ).first()
    if batch_end is None:
        return df, df
    in_window_df, unexpired_df = (
        df.where(f"{event_sec} >= {start - limit // SECOND - 1}")
        for start in (batch_start, watermark)
    )
    return in_window_df, top_n_per_group(
        unexpired_df,
        ["card_num"],
        [f"{event_sec} > {batch_end}", *descending(TRANSACTION_ORDER)],
        rows_per_card,
    )
