"""Card and account activity metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from nightledger.functions.money import total
from nightledger.operators.frames import aggregate, over
from nightledger.operators.medians import with_median_and_mad
from nightledger.operators.periods import join_as_of, merge_periods
from nightledger.operators.sequences import FRAME_THROUGH_CURRENT_ROW
from nightledger.operators.trailing import TrailingSum, with_trailing_sums

_VELOCITY_FEATURES = {
    "rejects_20m": TrailingSum(
        "if(oper_result = 'reject', 1L, 0L)", timedelta(minutes=20)
    ),
    "count_1h": TrailingSum("1L", timedelta(hours=1)),
    "amt_24h": TrailingSum("amt", timedelta(hours=24)),
}


def compute_card_velocities(transactions: DataFrame) -> DataFrame:
    """Compute per-card velocity features and idle time for each transaction with a card number and timestamp."""
    card_txns = transactions.where("card_num IS NOT NULL AND trans_date IS NOT NULL")
    return with_trailing_sums(
        card_txns, "card_num", "trans_date", _VELOCITY_FEATURES
    ).selectExpr(
        "trans_id",
        "card_num",
        "trans_date",
        "rejects_20m",
        "count_1h",
        "CAST(amt_24h AS DECIMAL(28, 2)) AS amt_24h",
        "idle_micros div 1000000 AS idle_seconds",
    )


def compute_daily_turnover(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute each account's daily successful inflow, outflow and running net, using an as-of join to its cards."""
    successful_txns = transactions.where(
        "oper_result = 'success' AND oper_type IN ('deposit', 'payment', 'withdraw') AND amt IS NOT NULL"
    )
    # Merge overlapping versions to avoid double-counting an account's transactions.
    card_periods = merge_periods(
        cards.where("card_num IS NOT NULL AND account IS NOT NULL"),
        ["card_num", "account"],
    )
    is_deposit = "oper_type = 'deposit'"
    daily_totals = aggregate(
        join_as_of(successful_txns, card_periods, "card_num", "trans_date", "inner"),
        ["account", "to_date(trans_date) AS trans_day"],
        "count(*) AS transactions",
        f"{total('amt', where=is_deposit)} AS money_in",
        f"{total('amt', where=f'NOT {is_deposit}')} AS money_out",
    )
    running_net = f"sum(money_in - money_out) {over(['account'], ['trans_day'], FRAME_THROUGH_CURRENT_ROW)}"
    return daily_totals.selectExpr(
        "*", f"CAST({running_net} AS DECIMAL(38, 2)) AS running_net"
    )


def find_amount_outliers(
    transactions: DataFrame, mad_threshold: int = 20, min_rows: int = 10
) -> DataFrame:
    """Find transactions more than ``mad_threshold`` median absolute deviations above their card's median amount."""
    columns = ["trans_id", "trans_date", "card_num", "amt"]
    positive_txns = transactions.where("card_num IS NOT NULL AND amt > 0").selectExpr(
        *columns
    )
    return (
        with_median_and_mad(positive_txns, "card_num", "amt")
        .where(
            f"group_size >= {min_rows} AND spread > 0 AND amt > median + {mad_threshold} * spread"
        )
        .selectExpr(
            *columns,
            "median AS median_amt",
            "CAST(spread AS DECIMAL(18, 2)) AS spread_amt",
        )
    )
