"""Novelty detection for transactions that are unusual for their card but trigger no fraud rule.

The model is unsupervised. It estimates each card's distribution of amounts, hours, operation types,
idle times and cities, and smooths cards with little history towards the global distribution. A
transaction's surprisal (``surprise``) for a feature is its negative log-likelihood under that distribution.

Every transaction is scored. Zero, negative and null amounts each form their own class, as do null
timestamps. Transactions with a null card number are treated as a single card.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nightledger.fraud.evidence import SEQUENCE_KEYS
from nightledger.fraud.rules import ALL_RULES, Screening
from nightledger.operators.frames import aggregate, top_n_per_group, union_all
from nightledger.operators.periods import sort_prefix_hash
from nightledger.storage.scratch import materialize_to_parquet

# Categorical features. Each maps a transaction to one of up to five classes, indexed from 0.
_CLASSES = {
    "sign": "CASE WHEN amt > 0 THEN 0 WHEN amt = 0 THEN 1 WHEN amt < 0 THEN 2 ELSE 3 END",
    "hour": "coalesce(hour(trans_date) div 6, 4)",
    "operation": "coalesce(array_position(array('payment', 'withdraw', 'deposit'), lower(trim(oper_type))), 0)",
    "pace": """CASE WHEN idle < INTERVAL 10 MINUTE THEN 0 WHEN idle < INTERVAL 2 HOUR THEN 1
                    WHEN idle < INTERVAL 12 HOUR THEN 2 ELSE 3 END""",
}
_CLASS_COUNT = 5
# Smoothing strength: pseudo-observations from the global distribution added to each card's history.
_PRIOR_ROWS = 5
_SCORE_COMPONENTS = ("amount", *_CLASSES, "city")
_OUTPUT_COLUMNS = ("trans_id", "trans_date", "card_num", "oper_type", "amt", "terminal")


def score_novelty(transactions: DataFrame, screening: Screening) -> DataFrame:
    """Score each distinct transaction that no rule flagged.

    ``surprise`` is the total surprisal, and ``lead`` names the feature that contributes most to it.
    """
    scored_df = _compute_surprisal(
        materialize_to_parquet(_enrich_transactions(transactions, screening))
    )
    return scored_df.where("NOT caught").selectExpr(
        "to_date(trans_date) AS trans_day",
        *_OUTPUT_COLUMNS,
        "terminal_city",
        f"round({' + '.join(f'{feature}_surprise' for feature in _SCORE_COMPONENTS)}, 6) AS surprise",
        f"greatest({', '.join(f'''struct({c}_surprise AS size, '{c}' AS name)''' for c in _SCORE_COMPONENTS)}).name AS lead",
        *(f"{feature}_surprise" for feature in _SCORE_COMPONENTS),
    )


def get_top_anomalies(scored_df: DataFrame, daily_limit: int) -> DataFrame:
    """Return each day's top transactions from :func:`score_novelty`, at most one per card, ranked in ``place``."""
    order_by = ["surprise DESC", *_OUTPUT_COLUMNS]
    top_per_card = top_n_per_group(
        scored_df, ["trans_day", "card_num"], order_by, 1
    ).drop("place")
    return top_n_per_group(top_per_card, ["trans_day"], order_by, daily_limit).select(
        "trans_day", "place", *scored_df.columns[1:]
    )


def _enrich_transactions(transactions: DataFrame, screening: Screening) -> DataFrame:
    """Deduplicate transactions and add the terminal city, the ``pace`` class and a ``caught`` flag for rule hits."""
    caught_expr = (
        f"count_if({' + '.join(rule.column for rule in ALL_RULES)} > 0) > 0 AS caught"
    )
    idle_expr = "max(coalesce(trans_date - last_use_at, INTERVAL 1 DAY)) AS idle"
    keys = list(dict.fromkeys([*SEQUENCE_KEYS, "trans_date", *_OUTPUT_COLUMNS]))
    dated_df = aggregate(
        screening.judge(transactions),
        keys,
        "max(terminal_city) AS terminal_city",
        idle_expr,
        caught_expr,
    )
    undated_df = (
        transactions.where("trans_date IS NULL").select(*_OUTPUT_COLUMNS).distinct()
    )
    combined_df = union_all(
        [
            dated_df,
            undated_df.selectExpr("*", "INTERVAL 1 DAY AS idle", "false AS caught"),
        ]
    )
    return combined_df.select(
        *_OUTPUT_COLUMNS, "terminal_city", expr(f"{_CLASSES['pace']} AS pace"), "caught"
    )


def _add_class_columns(df: DataFrame) -> DataFrame:
    """Add ``log_amt`` and any missing class columns. They are derived per row to avoid storing or shuffling them."""
    class_exprs = (
        f"int({expression}) AS {feature}"
        for feature, expression in _CLASSES.items()
        if feature not in df.columns
    )
    return df.selectExpr("*", "if(amt > 0, ln(amt), NULL) AS log_amt", *class_exprs)


def _join_summary(df: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join ``summary`` on ``keys`` with null-safe equality, in a form that lets Spark split skewed partitions."""
    aliases = {key: f"summary_{key}" for key in keys}
    key_condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    hash_condition = (
        f"{sort_prefix_hash(keys)} = {sort_prefix_hash(list(aliases.values()))}"
    )
    return df.join(
        summary.withColumnsRenamed(aliases),
        expr(f"{hash_condition} AND {key_condition}"),
    ).drop(*aliases.values())


def _compute_surprisal(transactions: DataFrame) -> DataFrame:
    """Add per-feature surprisal using leave-one-out card statistics, so a transaction cannot bias its own baseline."""
    agg_exprs = [
        "count(*) AS uses",
        "count(log_amt) AS amounts",
        # Sum as decimals so the result does not depend on row order.
        "double(sum(CAST(log_amt AS DECIMAL(18, 12)))) AS amt_sum",
        "double(sum(CAST(log_amt * log_amt AS DECIMAL(18, 12)))) AS amt_squares",
    ] + [
        f"array({', '.join(f'count_if({feature} = {class_id})' for class_id in range(_CLASS_COUNT))}) AS {feature}_uses"
        for feature in _CLASSES
    ]
    global_stats = _add_class_columns(transactions).selectExpr(*agg_exprs).first()
    global_mean = (global_stats.amt_sum or 0) / max(global_stats.amounts, 1)
    global_mean_square = (global_stats.amt_squares or 0) / max(global_stats.amounts, 1)

    card_city_keys = ["card_num", "terminal_city"]
    card_stats = aggregate(_add_class_columns(transactions), ["card_num"], *agg_exprs)
    # A null city gets a null count and therefore zero surprisal.
    city_counts = aggregate(
        transactions, card_city_keys, "nullif(count(terminal_city), 0) AS visits"
    )
    smoothed_row_count, smoothed_amount_count = (
        f"({count_col} - 1 + {_PRIOR_ROWS})" for count_col in ("uses", "amounts")
    )
    mean = f"(amt_sum - log_amt + {_PRIOR_ROWS} * {global_mean}D) / {smoothed_amount_count}"
    mean_square = f"(amt_squares - log_amt * log_amt + {_PRIOR_ROWS} * {global_mean_square}D) / {smoothed_amount_count}"
    surprisal_exprs = {
        # Use a heavy-tailed Student's t (4 degrees of freedom) so an outlier amount does not dominate the score.
        "amount": f"2.5D * log1p(pow(log_amt - {mean}, 2) / (4 * greatest({mean_square} - pow({mean}, 2), 0.01D)))",
        "city": "-ln((visits - 0.5D) / (uses - 0.5D))",
    }
    for feature in _CLASSES:
        priors = ", ".join(
            f"{(count + 1) / (global_stats.uses + _CLASS_COUNT)}D"
            for count in global_stats[f"{feature}_uses"]
        )
        likelihood = f"({feature}_uses[{feature}] - 1 + {_PRIOR_ROWS} * array({priors})[{feature}]) / {smoothed_row_count}"
        surprisal_exprs[feature] = f"-ln({likelihood})"
    joined_df = _add_class_columns(
        _join_summary(
            transactions,
            _join_summary(city_counts, card_stats, ["card_num"]),
            card_city_keys,
        )
    )
    score_exprs = (
        f"round(coalesce({expression}, 0), 6) AS {feature}_surprise"
        for feature, expression in surprisal_exprs.items()
    )
    return joined_df.selectExpr(*transactions.columns, *score_exprs)
