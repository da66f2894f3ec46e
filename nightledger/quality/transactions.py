"""Data quality checks for stored and incoming transactions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from nightledger.fraud.mart import DIMENSION_JOINS, build_mart
from nightledger.functions.literals import literal
from nightledger.functions.money import total
from nightledger.operators.appending import find_stored_matches
from nightledger.operators.frames import aggregate, union_all
from nightledger.operators.periods import VALIDITY_COLUMNS, join_as_of
from nightledger.operators.skew import skew_aware_join, hide_partitioning
from nightledger.schemas import TRANSACTION_SCHEMA, Dimension, Histories
from nightledger.storage.scratch import checkpointed


def find_unresolved_references(
    transactions: DataFrame, histories: Histories
) -> DataFrame:
    """Count mart rows with no valid card, terminal, account or client at transaction time, by day and reason."""
    flagged_histories = {
        dimension.name: history.selectExpr(
            "*", f"deleted_flg AS {_reference_name(dimension)}_deleted"
        )
        for dimension, history in histories.by_dimension()
    }
    references_sql = ", ".join(
        f"struct('{_reference_name(dimension)}' AS link, {join_key} AS key, {_reference_name(dimension)}_deleted AS deleted)"
        for dimension, join_key, _ in DIMENSION_JOINS
    )
    candidates = (
        build_mart(transactions, Histories(**flagged_histories))
        .selectExpr("trans_date", "amt", f"inline(array({references_sql}))")
        .where("deleted IS NOT FALSE")
        .selectExpr("*", "concat(link, ':', key) AS target")
    )
    versions = union_all(
        history.selectExpr(
            f"concat('{_reference_name(dimension)}:', {dimension.key}) AS target",
            *VALIDITY_COLUMNS,
            "deleted_flg",
        )
        for dimension, history in histories.by_dimension()
    )
    # A deleted version may overlap a non-deleted one, in which case the reference is still valid.
    unresolved_df = join_as_of(
        candidates,
        versions.where("NOT deleted_flg"),
        "target",
        "trans_date",
        "left_anti",
    )
    per_key_df = aggregate(
        hide_partitioning(unresolved_df, "target"),
        ["to_date(trans_date) AS trans_day", "link", "target", "deleted"],
        "count(*) AS transactions",
        "sum(amt) AS amt",
    )
    known_keys = (
        versions.select("target").distinct().selectExpr("target", "true AS known")
    )
    reason_sql = """CASE WHEN target IS NULL THEN 'no_key'
                     WHEN known IS NULL THEN 'unknown'
                     WHEN deleted IS NULL THEN 'no_version'
                     ELSE 'deleted' END AS reason"""
    return aggregate(
        per_key_df.join(known_keys, "target", "left"),
        ["trans_day", "link", reason_sql],
        "sum(transactions) AS transactions",
        "count(target) AS distinct_keys",
        f"{total('amt')} AS total_amt",
    )


def _reference_name(dimension: Dimension) -> str:
    return dimension.name.removesuffix("s")


def classify_arrivals(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Add an ``arrival`` column classifying each staged row as no_id, new, resent or conflicting."""
    content_sql = f"struct({', '.join(TRANSACTION_SCHEMA.fieldNames())}) AS content"
    stored_matches = checkpointed(find_stored_matches(staged, stored, "trans_id"))
    stored_ids = (
        stored_matches.select("trans_id")
        .distinct()
        .selectExpr("trans_id", "true AS id_stored")
    )
    return (
        skew_aware_join(
            staged.selectExpr("*", content_sql), stored_ids, "trans_id", "left"
        )
        .join(
            stored_matches.selectExpr(content_sql, "true AS row_stored"),
            "content",
            "left",
        )
        .selectExpr(
            *staged.columns,
            """CASE WHEN trans_id IS NULL THEN 'no_id'
                    WHEN row_stored THEN 'resent'
                    WHEN id_stored THEN 'conflicting'
                    ELSE 'new' END AS arrival""",
        )
    )


def count_arrivals_per_file(
    classified_df: DataFrame, last_loaded_day: date
) -> DataFrame:
    """Count rows per file by arrival type. New rows for days that are already loaded also count as late."""
    return aggregate(
        classified_df,
        ["file_name"],
        "count(*) AS staged_rows",
        *(
            f"count_if(arrival = '{arrival_type}') AS {arrival_type}_rows"
            for arrival_type in ("no_id", "new", "resent", "conflicting")
        ),
        f"count_if(arrival = 'new' AND to_date(trans_date) <= {literal(last_loaded_day)}) AS late_rows",
    )
