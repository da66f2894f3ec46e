"""Incremental extraction from the source system, whose tables hold only the current state."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from nightledger.functions.literals import literal
from nightledger.functions.text import strip_string_columns
from nightledger.functions.times import round_to_second
from nightledger.schemas import Dimension

CHANGE_TIME = "CAST(coalesce(update_dt, create_dt) AS TIMESTAMP_NTZ)"

# Returns the source table for a dimension.
SourceSystem = Callable[[Dimension], DataFrame]


def parquet_sources(spark: SparkSession, folder: str) -> SourceSystem:
    """Return a reader for source tables exported as ``source_<dimension>.parquet`` under ``folder``."""

    def read_source_table(dimension: Dimension) -> DataFrame:
        return spark.read.schema(dimension.source_schema).parquet(
            f"{folder}/{dimension.source_table}.parquet"
        )

    return read_source_table


def extract_changed_rows(
    source_df: DataFrame, dimension: Dimension, watermark: datetime
) -> DataFrame:
    """Return rows created or updated after ``watermark``, with strings trimmed and change times rounded to seconds."""
    # Avoid coalesce() in the filter: it prevents predicate pushdown to Parquet and databases.
    change_filter = f"update_dt > {literal(watermark)} OR (update_dt IS NULL AND create_dt > {literal(watermark)})"
    trimmed_columns = strip_string_columns(dimension.entity)
    return source_df.where(change_filter).selectExpr(
        *trimmed_columns, f"{round_to_second(CHANGE_TIME)} AS update_dt"
    )


def extract_key_snapshot(source_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the source's distinct, trimmed business keys. Stored keys missing from this snapshot were deleted."""
    key = dimension.key
    return (
        source_df.where(f"{key} IS NOT NULL")
        .selectExpr(*strip_string_columns(dimension.entity[:1]))
        .distinct()
    )
