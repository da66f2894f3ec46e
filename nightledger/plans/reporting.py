"""Fraud report write jobs. Each job overwrites whole daily partitions, so reruns are idempotent."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from nightledger.fraud.report import (
    LOOK_BACK,
    build_report_for_days,
    build_full_report,
    build_report_since,
    get_lookback_start,
)
from nightledger.fraud.rules import RuleSettings, Screening
from nightledger.schemas import FACT_TRANSACTIONS, FRAUD_REPORT
from nightledger.storage.scratch import scratch_scope
from nightledger.storage.warehouse import Warehouse


@dataclass(frozen=True)
class ReportSettings:
    """Fraud rule settings and the lookback window before midnight for each daily report."""

    rules: RuleSettings = RuleSettings()
    look_back: timedelta = LOOK_BACK

    def screening(self, warehouse: Warehouse) -> Screening:
        return Screening(warehouse.histories(), warehouse.blacklist.read(), self.rules)

    def in_view(self, warehouse: Warehouse, days: Collection[date]) -> DataFrame:
        """Read the transactions for ``days`` and for the dates on which their lookback windows start."""
        return warehouse.transactions.read_days(
            {*days, *(get_lookback_start(day, self.look_back).date() for day in days)}
        )


def write_latest_report(
    warehouse: Warehouse, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Write the report from the latest loaded day onward, advance its watermark, and return the written rows."""
    start_day = warehouse.marks()[FACT_TRANSACTIONS].date()
    transactions = warehouse.transactions.read_since(
        get_lookback_start(start_day, settings.look_back).date()
    )
    report = warehouse.report
    with scratch_scope(warehouse.spark):
        report_df = build_report_since(
            transactions, settings.screening(warehouse), start_day, settings.look_back
        )
        report.replace_days(
            report_df, [day for day in report.days() if day >= start_day]
        )
    written_df = report.read_days({day for day in report.days() if day >= start_day})
    warehouse.raise_marks({FRAUD_REPORT: _get_latest_report_day(written_df)})
    return written_df


def write_report_days(
    warehouse: Warehouse,
    days: Collection[date],
    settings: ReportSettings = ReportSettings(),
) -> None:
    """Write the report for each of ``days``, matching the output of that day's nightly run."""
    if days:
        report_df = build_report_for_days(
            settings.in_view(warehouse, days),
            settings.screening(warehouse),
            days,
            settings.look_back,
        )
        warehouse.report.replace_days(report_df, days)


def backfill_report(
    warehouse: Warehouse, settings: ReportSettings = ReportSettings()
) -> None:
    """Rebuild the report for every stored day."""
    with scratch_scope(warehouse.spark):
        report_df = build_full_report(
            warehouse.transactions.read(),
            settings.screening(warehouse),
            settings.look_back,
        )
        warehouse.report.replace_days(report_df, warehouse.report.days())


def _get_latest_report_day(report_df: DataFrame) -> datetime | None:
    return report_df.selectExpr("CAST(max(report_dt) AS TIMESTAMP_NTZ)").first()[0]
