"""Aggregate, rank, sessionize and sample fraud rule hits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nightledger.fraud.evidence import (
    GUESSING_RUN_LENGTH,
    FeedLabels,
    within_time_limit,
)
from nightledger.fraud.rules import ALL_RULES, BEHAVIOUR_RULES, Rule, Screening
from nightledger.functions.literals import literal
from nightledger.functions.money import total
from nightledger.functions.times import DAY, period_number
from nightledger.operators.frames import (
    aggregate,
    descending,
    create_local_df,
    over,
    top_n_per_group,
    union_all,
)
from nightledger.operators.sequences import FRAME_THROUGH_CURRENT_ROW
from nightledger.schemas import COUNT, build_schema
from nightledger.storage.scratch import checkpointed


def build_withdrawal_sequences(
    transactions: DataFrame, words: FeedLabels = FeedLabels()
) -> DataFrame:
    """Return each card's withdrawal count and the timestamps, amounts and results of its last four, newest first."""
    withdrawals = transactions.where(
        f"{words.is_withdrawal} AND trans_date IS NOT NULL"
    )
    newest_first = descending(["trans_date", "trans_id", "oper_result", "amt"])
    latest = top_n_per_group(
        withdrawals, ["card_num"], newest_first, GUESSING_RUN_LENGTH
    )
    attempt = "struct(place, trans_date, amt, oper_result)"
    sequences = aggregate(
        latest, ["card_num"], f"sort_array(collect_list({attempt})) AS run"
    )
    counts = aggregate(
        withdrawals, ["card_num AS counted_card"], "count(*) AS withdrawals"
    )
    return sequences.join(counts, expr("card_num <=> counted_card")).selectExpr(
        "card_num",
        "withdrawals",
        "run.trans_date AS dates",
        "run.amt AS amounts",
        "run.oper_result AS results",
    )


def summarise_hits(hits: DataFrame) -> DataFrame:
    """Roll up hits, cards, clients and amounts by rule, day and city. ``grain`` identifies the aggregation level."""
    levels = ["event_type", "report_dt", "terminal_city"]
    per_card = aggregate(
        hits, [*levels, "card_num", "client"], "count(*) AS hits", "sum(amt) AS amt"
    )
    # A rollup over empty input has no grand total, so always add a placeholder row with zero hits.
    placeholder = create_local_df(hits.sparkSession, [(0,)], build_schema(hits=COUNT))
    agg_exprs = (
        "element_at(array('city', 'day', 'rule', 'all'), bit_count(grouping_id()) + 1) AS grain",
        "sum(hits) AS hits",
        "count(DISTINCT card_num) AS cards",
        "count(DISTINCT client) AS clients",
        f"{total('amt')} AS hit_amt",
    )
    totals = (
        union_all([per_card, placeholder]).rollup(*levels).agg(*map(expr, agg_exprs))
    )
    return totals.select("grain", *levels, "hits", "cards", "clients", "hit_amt").where(
        "hits > 0 OR grain = 'all'"
    )


def build_client_profiles(transactions: DataFrame, screening: Screening) -> DataFrame:
    """Build one row of activity metrics and per-rule hit counts for each client with transactions."""
    hit_columns = [rule.column for rule in ALL_RULES]
    sum_exprs = [f"sum({column}) AS {column}" for column in hit_columns]
    screened = screening.anonymous().judge(transactions).where("client IS NOT NULL")
    per_card_and_day = aggregate(
        screened.selectExpr(
            "*", f"if({' + '.join(hit_columns)} > 0, trans_date, NULL) AS hit_dt"
        ),
        ["client", "card_num", "to_date(hit_dt) AS hit_day"],
        "count(*) AS transactions",
        *sum_exprs,
        "min(hit_dt) AS first_hit_dt",
        "max(hit_dt) AS last_hit_dt",
    )
    return aggregate(
        per_card_and_day,
        ["client"],
        "sum(transactions) AS transactions",
        "count(DISTINCT card_num) AS cards",
        *sum_exprs,
        "count(DISTINCT hit_day) AS hit_days",
        "min(first_hit_dt) AS first_hit_dt",
        "max(last_hit_dt) AS last_hit_dt",
    )


def find_terminal_hotspots(
    transactions: DataFrame, screening: Screening, top_n: int = 10
) -> DataFrame:
    """Find each city's top terminals by number of cards flagged for a city change or amount guessing."""
    screened = screening.anonymous(BEHAVIOUR_RULES).judge(transactions, BEHAVIOUR_RULES)
    hits = " + ".join(rule.column for rule in BEHAVIOUR_RULES)
    terminal_stats = aggregate(
        screened.where("terminal_city IS NOT NULL"),
        ["terminal_city", "terminal"],
        f"count(DISTINCT if({hits} > 0, card_num, NULL)) AS hit_cards",
        f"sum({hits}) AS hits",
        "count(*) AS transactions",
    )
    rank_order = ["hit_cards DESC", "hits DESC", "terminal"]
    return top_n_per_group(
        terminal_stats.where("hits > 0"), ["terminal_city"], rank_order, top_n
    ).selectExpr(
        "terminal_city",
        "place",
        "terminal",
        "hit_cards",
        "hits",
        "transactions",
        "hits / transactions AS hit_rate",
    )


def sessionize_hits(hits: DataFrame, session_gap: timedelta = DAY) -> DataFrame:
    """Group each card's hits into sessions. A new session starts after more than ``session_gap`` without a hit.

    Hits in the same time bucket of that length always share a session, so only the buckets need sorting.
    """
    card_hits = checkpointed(
        hits.where("card_num IS NOT NULL").selectExpr(
            "card_num",
            "event_dt",
            "trans_id",
            "event_type",
            f"{period_number('event_dt', session_gap)} AS period",
        )
    )
    periods = aggregate(
        card_hits,
        ["card_num", "period"],
        "min(event_dt) AS first_dt",
        "max(event_dt) AS last_dt",
    )
    window_spec = (["card_num"], ["period"])
    continues_session = (
        f"first_dt <= lag(last_dt) {over(*window_spec)} + {literal(session_gap)}"
    )
    session_starts = periods.selectExpr(
        "*", f"if({continues_session}, NULL, first_dt) AS opening"
    ).selectExpr(
        "card_num",
        "period",
        f"max(opening) {over(*window_spec, FRAME_THROUGH_CURRENT_ROW)} AS opened_at",
    )
    return aggregate(
        card_hits.join(session_starts, ["card_num", "period"]),
        ["card_num", "opened_at"],
        "max(event_dt) AS closed_at",
        "count(*) AS hits",
        "count(DISTINCT trans_id) AS transactions",
        "array_join(sort_array(collect_set(event_type)), ',') AS event_types",
    )


def backtest_limits(
    transactions: DataFrame,
    screening: Screening,
    city_minutes: Sequence[int] = (15, 30, 60, 120, 240),
    guessing_minutes: Sequence[int] = (5, 10, 20, 40, 60),
) -> DataFrame:
    """Count hits and flagged cards for the two time-based rules under each time limit, in a single pass."""
    scenarios = [
        (Rule.DIFFERENT_CITIES, "moved_since", minutes) for minutes in city_minutes
    ]
    scenarios += [
        (Rule.AMOUNT_GUESSING, "guessing_since", minutes)
        for minutes in guessing_minutes
    ]
    count_exprs, result_exprs = [], []
    for index, (rule, since_column, minutes) in enumerate(scenarios):
        count_exprs.append(
            f"count_if({within_time_limit(since_column, timedelta(minutes=minutes))}) AS hits_{index}"
        )
        result_exprs.append(f"""struct(
            {literal(rule.label)} AS event_type,
            {minutes} AS limit_minutes,
            coalesce(sum(hits_{index}), 0L) AS hits,
            count(if(hits_{index} > 0, card_num, NULL)) AS cards)""")
    screened = screening.anonymous(BEHAVIOUR_RULES).judge(transactions, BEHAVIOUR_RULES)
    evidence = screened.where("coalesce(moved_since, guessing_since) IS NOT NULL")
    per_card = aggregate(evidence, ["card_num"], *count_exprs)
    return per_card.selectExpr(
        f"array({', '.join(result_exprs)}) AS outcomes"
    ).selectExpr("inline(outcomes)")


def sample_for_review(
    hits: DataFrame, per_stratum: int = 10, seed: int = 0
) -> DataFrame:
    """Sample flagged transaction ids uniformly, stratified by day and rule, with each row's sampling ``weight``.

    Sampling is hash-based, so it is deterministic for the same hits and ``seed``.
    """
    stratum = ["report_dt", "event_type"]
    flagged = checkpointed(
        hits.where("trans_id IS NOT NULL").select(*stratum, "trans_id").distinct()
    )
    sampled = top_n_per_group(
        flagged,
        stratum,
        [f"xxhash64({seed}, report_dt, event_type, trans_id)", "trans_id"],
        per_stratum,
    )
    return sampled.join(
        aggregate(flagged, stratum, "count(*) AS stratum_size"), stratum
    ).selectExpr(
        *stratum,
        "trans_id",
        "stratum_size",
        f"stratum_size / least(stratum_size, {per_stratum}) AS weight",
    )
