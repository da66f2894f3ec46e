"""Detection and handling of skewed keys, the few keys with too many rows for one task.

Operators process unskewed keys with a regular shuffle and split skewed keys across tasks. Both
paths are exact, so classifying a key as skewed affects performance but never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType

from nightledger.functions.literals import is_in
from nightledger.operators.frames import aggregate, top_n_per_group
from nightledger.storage.scratch import checkpointed

SKEW_THRESHOLD_SETTING = "spark.nightledger.heavyKeyRows"

_DEFAULT_SKEW_THRESHOLD = 50_000
# Any key beyond this cap holds less than 1 / _MAX_SKEWED_KEYS of the rows and is treated as unskewed.
_MAX_SKEWED_KEYS = 10_000
_SAMPLED_ROWS_PER_SKEWED_KEY = 100
_KEY_BYTES = 40


@dataclass(frozen=True)
class SkewedKeys:
    """Hashes of up to 10,000 skewed values of ``key`` (one or more SQL columns) and the row count of the largest."""

    key: str
    hashes: tuple[int, ...] = ()
    most_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def condition(self) -> str:
        """SQL predicate that is true for rows with a skewed key and false for all others."""
        return is_in(f"xxhash64({self.key})", self.hashes)


def rows_per_task(rows: DataFrame) -> int:
    """Return the session's row count threshold above which a key is split across tasks."""
    return int(
        rows.sparkSession.conf.get(SKEW_THRESHOLD_SETTING, str(_DEFAULT_SKEW_THRESHOLD))
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the broadcast threshold. Does not trigger a job."""
    return int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    ) <= _get_broadcast_threshold(rows)


def can_broadcast_keys(rows: DataFrame, key_count: int) -> bool:
    """Return whether ``key_count`` feed keys, whose length is bounded, fit the session's broadcast threshold."""
    return key_count * _KEY_BYTES <= _get_broadcast_threshold(rows)


def is_broadcast_enabled(rows: DataFrame) -> bool:
    """Return whether automatic broadcast joins are enabled in the session of ``rows``."""
    return _get_broadcast_threshold(rows) > 0


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def find_skewed_keys(rows: DataFrame, key: str, limit: int | None = None) -> SkewedKeys:
    """Estimate from a small sample which values of ``key``, including null, have more than ``limit`` rows."""
    limit = limit or rows_per_task(rows)
    fraction = min(1.0, _SAMPLED_ROWS_PER_SKEWED_KEY / limit)
    sample = rows.selectExpr(f"xxhash64({key}) AS hash").sample(fraction, seed=0)
    key_counts = aggregate(
        sample, ["hash"], f"CAST(count(*) / {fraction} AS BIGINT) AS size"
    )
    top_keys = (
        key_counts.where(f"size > {limit}")
        .orderBy("size", ascending=False)
        .take(_MAX_SKEWED_KEYS)
    )
    return SkewedKeys(
        key, tuple(row.hash for row in top_keys), top_keys[0].size if top_keys else 0
    )


def split_excess_rows(
    rows: DataFrame, skewed: SkewedKeys, order: Sequence[str], keep: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into ``(retained, excess)``, where the excess is all but each skewed key's first ``keep`` rows.

    Excess rows are never shuffled. The broadcast has ``keep`` rows per skewed key.
    """
    if not skewed:
        return rows, rows.where("false")
    skewed_rows = checkpointed(
        rows.where(skewed.condition).selectExpr(
            "*", "monotonically_increasing_id() AS row_id"
        )
    )
    top_rows = checkpointed(
        top_n_per_group(skewed_rows, [skewed.key], [*order, "row_id"], keep)
    )
    excess = skewed_rows.join(
        top_rows.select("row_id").hint("broadcast"), "row_id", "left_anti"
    )
    return rows.where(f"NOT {skewed.condition}").unionByName(
        top_rows.select(rows.columns)
    ), excess.drop("row_id")


def skew_aware_join(
    rows: DataFrame, other: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that AQE can split skewed partitions. The first join key must be a string or an integer.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing downstream
    relies on the join's partitioning. A plain join next to an aggregation or another join on the same
    key reuses their shuffle instead, which leaves a skewed key in a single task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return hide_partitioning(
        hide_partitioning(rows, keys[0]).join(
            hide_partitioning(other, keys[0]), keys, how
        ),
        keys[0],
    )


def filter_by_keys(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` whose ``key`` occurs in ``lookup`` (a semi join). Either side may be skewed."""
    return skew_aware_join(
        rows, lookup.select(key).distinct(), key, "left_semi"
    ).selectExpr(*rows.columns)


def hide_partitioning(rows: DataFrame, key: str) -> DataFrame:
    """Apply a no-op expression to ``key`` so that Spark no longer treats ``rows`` as partitioned by it."""
    identity_expr = (
        f"{key} | 0"
        if isinstance(rows.schema[key].dataType, IntegralType)
        else f"concat({key}, '')"
    )
    return rows.withColumn(key, expr(identity_expr))
