"""K-means segmentation of cards by usage profile."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from nightledger.operators.frames import aggregate, create_local_df
from nightledger.schemas import build_schema
from nightledger.session import run_concurrently

_FEATURES = {
    "withdraw_share": "avg(int(oper_type <=> 'withdraw'))",
    "deposit_share": "avg(int(oper_type <=> 'deposit'))",
    "night_share": "avg(int(hour(trans_date) < 6))",
    "mean_log_amt": "avg(ln(amt))",
}
_VECTOR = ArrayType(DoubleType())
_MODEL_SCHEMA = build_schema(segment=IntegerType(), scaling=_VECTOR, centre=_VECTOR)
# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def build_usage_profiles(
    transactions: DataFrame, min_transactions: int = 5
) -> DataFrame:
    """Compute usage features for each card with at least ``min_transactions`` dated, positive-amount transactions."""
    valid_df = transactions.where(
        "card_num IS NOT NULL AND trans_date IS NOT NULL AND amt > 0"
    )
    feature_exprs = (
        f"{expression} AS {name}" for name, expression in _FEATURES.items()
    )
    return (
        aggregate(valid_df, ["card_num"], *feature_exprs, "count(*) AS uses")
        .where(f"uses >= {min_transactions}")
        .drop("uses")
    )


def train_segments(
    profiles: DataFrame, path: str, num_segments: int = 5, num_runs: int = 4
) -> None:
    """Fit k-means on features scaled to unit variance, and save the scale factors and centroids to a new ``path``.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``num_runs`` fits is kept.
    """
    spark = profiles.sparkSession
    stddevs = profiles.selectExpr(
        *(f"stddev_pop({name})" for name in _FEATURES)
    ).first()
    scale_factors = [
        1 / stddev if (stddev or 0) > _MIN_STDDEV else 0.0 for stddev in stddevs
    ]
    centroids = [[0.0] * len(_FEATURES)]
    if any(scale_factors):
        train_df = profiles.select(
            array_to_vector(
                expr(f"array({', '.join(_scaled_feature_exprs(scale_factors))})")
            ).alias("features")
        )
        fit_jobs = [
            partial(
                KMeans(k=num_segments, seed=seed, maxIter=60, tol=1e-2).fit, train_df
            )
            for seed in range(num_runs)
        ]
        best_model = min(
            run_concurrently(spark, fit_jobs),
            key=lambda model: model.summary.trainingCost,
        )
        centroids = sorted(
            centroid.tolist() for centroid in best_model.clusterCenters()
        )
    model_rows = [
        (segment, scale_factors, centroid) for segment, centroid in enumerate(centroids)
    ]
    create_local_df(spark, model_rows, _MODEL_SCHEMA).coalesce(1).write.parquet(path)


def assign_segments(profiles: DataFrame, path: str) -> DataFrame:
    """Assign each card the ``segment`` of its nearest centroid in the model saved at ``path``."""
    distance_exprs = []
    for segment, scale_factors, centroid in (
        profiles.sparkSession.read.schema(_MODEL_SCHEMA).parquet(path).collect()
    ):
        squared_distance = " + ".join(
            f"pow({feature} - ({coord}D), 2)"
            for feature, coord in zip(_scaled_feature_exprs(scale_factors), centroid)
        )
        distance_exprs.append(
            f"struct({squared_distance} AS distance, {segment} AS segment)"
        )
    return profiles.selectExpr(
        "*", f"array_min(array({', '.join(distance_exprs)})).segment AS segment"
    )


def _scaled_feature_exprs(scale_factors: list[float]) -> list[str]:
    return [f"{name} * {factor}D" for name, factor in zip(_FEATURES, scale_factors)]
