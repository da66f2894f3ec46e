"""DataFrame helpers for building query plans from SQL expressions."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and can read it without a Python worker."""
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and aggregate with ``agg_exprs``, both given as SQL expressions."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, agg_exprs))


def over(
    partition_by: Sequence[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    """Build the ``OVER`` clause of a window function."""
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(partition_by)} {order_clause} {frame})"


def descending(columns: Iterable[str]) -> list[str]:
    """Return ``DESC`` sort expressions for ``columns``. Nulls sort last, exactly reversing the ascending order."""
    return [f"{column} DESC" for column in columns]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number in ``place``.

    Spark also applies the limit map-side, so only the top rows of a large group are shuffled.
    """
    return df.selectExpr("*", f"row_number() {over(keys, order_by)} AS place").where(
        f"place <= {n}"
    )


def collect_distinct_days(df: DataFrame, *timestamp_exprs: str) -> list[date]:
    """Collect the sorted, distinct dates across ``timestamp_exprs``, limited to the years 1 to 9999."""
    days = df.selectExpr(
        f"explode(array({', '.join(f'to_date({expression})' for expression in timestamp_exprs)})) AS day"
    )
    return sorted(
        row.day
        for row in days.where("year(day) BETWEEN 1 AND 9999").distinct().collect()
    )


def compute_fingerprint(*dfs: DataFrame) -> str:
    """Return a content hash of ``dfs`` that is independent of row order."""
    hashes = union_all(
        df.selectExpr(f"xxhash64({index}, to_json(struct(*))) AS hash")
        for index, df in enumerate(dfs)
    )
    totals = hashes.selectExpr(
        "count(*)", "sum(CAST(hash AS DECIMAL(38)))", "bit_xor(hash)"
    ).first()
    return hashlib.sha256(repr(tuple(totals)).encode()).hexdigest()[:32]
