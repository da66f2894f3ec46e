"""Streaming reports that are updated incrementally, with no limit on late-arriving transactions.

Each micro-batch recomputes only the affected cards or terminals, and only for the affected days.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nightledger.fraud.mart import prune_histories_by_cards
from nightledger.fraud.report import build_report_for_days
from nightledger.fraud.rules import Screening
from nightledger.functions.literals import is_in, literal
from nightledger.functions.money import total
from nightledger.functions.times import DAY, period_start
from nightledger.operators.bloom import bloom_prefilter
from nightledger.operators.frames import aggregate, collect_distinct_days, union_all
from nightledger.operators.skew import skew_aware_join, filter_by_keys
from nightledger.plans.reporting import ReportSettings
from nightledger.schemas import (
    COUNT,
    DATE,
    MONEY_TOTAL,
    REPORT_SCHEMA,
    TEXT,
    TIME,
    build_schema,
)
from nightledger.storage.scratch import materialize_to_parquet
from nightledger.storage.tables import DailyTable, PartitionedTable
from nightledger.storage.warehouse import Warehouse
from nightledger.streaming.runner import Progress, start_batches

REJECT_COUNT_SCHEMA = build_schema(
    terminal=TEXT,
    window_start=TIME,
    transactions=COUNT,
    rejects=COUNT,
    rejected_amt=MONEY_TOTAL,
    window_day=DATE,
)

# Slide interval of the sliding windows. Each window is two slide intervals long.
_WINDOW_SLIDE = timedelta(minutes=10)
# Null-safe join key: all transactions with a null card number are treated as one card.
_CARD_HASH = "xxhash64(card_num) AS card"


class IncrementalReportUpdater:
    """Updates the fraud report per card and day, which is safe because every rule is scoped to a single card.

    The state table at ``state_path`` holds the report plus each hit's card number. A day is fully recomputed
    if it is missing from the state or another job has since rewritten its report.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        state_path: str,
        settings: ReportSettings = ReportSettings(),
    ) -> None:
        self._warehouse = warehouse
        self._settings = settings
        self._hits = DailyTable(
            warehouse.spark,
            state_path,
            build_schema(*REPORT_SCHEMA, card_num=TEXT),
            "report_dt",
        )

    def has_begun(self) -> bool:
        return self._hits.exists()

    def revise(self, changed_df: DataFrame, tag: str) -> list[date]:
        """Recompute the cards and days affected by the transactions in ``changed_df``, and return those days."""
        if not self._hits.has_write(tag):
            self._screen(changed_df, tag)
        days = [day for day, day_tag in self._hits.day_tags().items() if day_tag == tag]
        if days:
            self._warehouse.report.replace_days(self._hits.read_days(days), days, tag)
        return days

    def _screen(self, changed_df: DataFrame, tag: str) -> None:
        synced_days = dict(
            self._hits.day_tags().items() & self._warehouse.report.day_tags().items()
        )
        # Fully recomputed days do not need to track individual cards.
        affected_keys_df = materialize_to_parquet(
            changed_df.selectExpr(
                _CARD_HASH,
                f"explode(array({', '.join(self._days_of_a_row)})) AS report_dt",
            )
            .selectExpr(
                f"if({is_in('report_dt', synced_days)}, card, NULL) AS card",
                "report_dt",
            )
            .distinct()
        )
        if not (days := collect_distinct_days(affected_keys_df, "report_dt")):
            return
        incremental_days = [day for day in days if day in synced_days]
        full_refresh_days = [day for day in days if day not in synced_days]
        screening = self._settings.screening(self._warehouse)
        if incremental_days:
            hits_df = self._revised(
                screening,
                affected_keys_df.where("card IS NOT NULL"),
                incremental_days,
                full_refresh_days,
            )
        else:
            hits_df = build_report_for_days(
                self._settings.in_view(self._warehouse, full_refresh_days),
                screening,
                full_refresh_days,
                self._settings.look_back,
            )
        self._hits.replace_days(hits_df, days, tag)

    def _revised(
        self,
        screening: Screening,
        affected_keys_df: DataFrame,
        incremental_days: list[date],
        full_refresh_days: list[date],
    ) -> DataFrame:
        """Return all hits for the given days, recomputing ``full_refresh_days`` and the affected keys in one pass."""
        refresh_condition = " OR ".join(
            is_in(day_expr, full_refresh_days) for day_expr in self._days_of_a_row
        )
        transactions_df = materialize_to_parquet(
            self._bearing_on(affected_keys_df, incremental_days).where(
                f"NOT ({refresh_condition})"
            )
        )
        if full_refresh_days:
            transactions_df = transactions_df.unionByName(
                self._settings.in_view(self._warehouse, full_refresh_days).where(
                    refresh_condition
                )
            )
        screening = replace(
            screening,
            histories=prune_histories_by_cards(screening.histories, transactions_df),
        )
        recomputed_df = build_report_for_days(
            transactions_df,
            screening,
            incremental_days + full_refresh_days,
            self._settings.look_back,
        ).selectExpr("*", _CARD_HASH)
        # An unaffected (card, day) key may have been recomputed from partial input, so keep its existing hits.
        flagged_df = skew_aware_join(
            recomputed_df,
            affected_keys_df.selectExpr("*", "true AS is_touched"),
            affected_keys_df.columns,
            "left",
        )
        existing_df = self._hits.read_days(incremental_days).selectExpr("*", _CARD_HASH)
        unchanged_df = skew_aware_join(
            existing_df, affected_keys_df, affected_keys_df.columns, "left_anti"
        )
        return union_all(
            [
                flagged_df.where(
                    f"is_touched OR {is_in('report_dt', full_refresh_days)}"
                ),
                unchanged_df,
            ]
        )

    def _bearing_on(
        self, affected_keys_df: DataFrame, days: Collection[date]
    ) -> DataFrame:
        """Bloom-filter transactions to the affected cards and days without a shuffle. May keep false positives."""
        date_ranges = (
            "report_dt - 1, report_dt",
            "report_dt, report_dt",
            "report_dt, report_dt + 1",
        )
        filter_keys_df = affected_keys_df.selectExpr(
            f"explode(array({', '.join(f'xxhash64(card, {r})' for r in date_ranges)})) AS span"
        )
        transactions_df = self._settings.in_view(self._warehouse, days)
        keyed_df = transactions_df.selectExpr(
            "*", _CARD_HASH, f"xxhash64(card, {', '.join(self._days_of_a_row)}) AS span"
        )
        return bloom_prefilter(
            keyed_df,
            filter_keys_df,
            "span",
            len(date_ranges) * affected_keys_df.count(),
        ).select(transactions_df.columns)

    @property
    def _days_of_a_row(self) -> tuple[str, str]:
        """SQL expressions for a transaction's date and the last report date whose lookback window includes it."""
        return (
            "to_date(trans_date)",
            f"to_date(trans_date + {literal(self._settings.look_back)})",
        )


def start_fraud_report(
    transactions: DataFrame,
    warehouse: Warehouse,
    config: Progress,
    settings: ReportSettings = ReportSettings(),
) -> StreamingQuery:
    """Append each micro-batch as is to the fact table and update the report for the affected cards and days."""
    updater = IncrementalReportUpdater(warehouse, config.state_path("hits"), settings)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        warehouse.transactions.append(batch_df, tag, scanned=True)
        updater.revise(batch_df, tag)

    return start_batches(transactions, config, process_batch)


def start_reject_spikes(
    transactions: DataFrame,
    spikes_table: DailyTable,
    state_path: str,
    config: Progress,
    min_rejects: int = 3,
    min_reject_rate: float = 0.5,
) -> StreamingQuery:
    """Maintain a table of the 20-minute sliding windows in which a terminal meets both reject thresholds.

    The state table holds each micro-batch's counts per terminal and 10-minute bucket. A late-arriving
    successful transaction can retract a spike.
    """
    state_table = PartitionedTable(
        spikes_table.spark, state_path, REJECT_COUNT_SCHEMA, "window_day"
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        events_df = batch_df.selectExpr(
            "terminal",
            f"{period_start('trans_date', _WINDOW_SLIDE)} AS window_start",
            "1L AS transactions",
            "if(oper_result = 'reject', 1L, 0L) AS rejects",
            "if(oper_result = 'reject', amt, NULL) AS rejected_amt",
        )
        counts_df = materialize_to_parquet(_sum_window_counts(events_df))
        state_table.append(counts_df, tag)

        days = collect_distinct_days(
            counts_df, "window_start", f"window_start - {literal(_WINDOW_SLIDE)}"
        )
        state_df = state_table.read_divisions(
            {*days, *(day + DAY for day in days if day < date.max)}
        )
        windowed_df = filter_by_keys(state_df, counts_df, "terminal").selectExpr(
            "* EXCEPT (window_start)",
            f"explode(array(window_start, window_start - {literal(_WINDOW_SLIDE)})) AS window_start",
        )
        spike_condition = (
            f"rejects >= {min_rejects} AND rejects >= {min_reject_rate} * transactions"
        )
        updated_df = (
            _sum_window_counts(windowed_df)
            .where(is_in("window_day", days))
            .where(spike_condition)
        )
        unchanged_df = skew_aware_join(
            spikes_table.read_days(days),
            counts_df.select("terminal").distinct(),
            "terminal",
            "left_anti",
        )
        spikes_table.replace_days(union_all([unchanged_df, updated_df]), days, tag)

    return start_batches(
        transactions.where("terminal IS NOT NULL AND trans_date IS NOT NULL"),
        config,
        process_batch,
    )


def _sum_window_counts(counts_df: DataFrame) -> DataFrame:
    return aggregate(
        counts_df,
        ["terminal", "window_start"],
        "sum(transactions) AS transactions",
        "sum(rejects) AS rejects",
        f"{total('rejected_amt')} AS rejected_amt",
        "to_date(window_start) AS window_day",
    )
