"""Logistic regression training, scoring and evaluation shared by both risk models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from nightledger.operators.frames import aggregate, create_local_df, union_all
from nightledger.schemas import FLAG, build_schema
from nightledger.storage.folders import Folder
from nightledger.storage.scratch import checkpointed
from nightledger.storage.tables import OverwriteTable

# Number of score bins used to compute ROC AUC. Scores in the same bin count as ties.
_SCORE_LEVELS = 10_000


def train_classifier(
    examples: DataFrame, features: Sequence[str], label_col: str, path: str
) -> None:
    """Fit a logistic regression and save it to ``path``, which must not exist yet.

    ``features`` are SQL expressions that must never be null. ``label_col`` is a boolean column.
    """
    feature_cols = [f"input_{index}" for index in range(len(features))]
    feature_exprs = (
        f"double({feature}) AS {name}" for feature, name in zip(features, feature_cols)
    )
    # Add one all-zero example per class so the fit is defined even if the data is missing a class.
    dummy_df = create_local_df(
        examples.sparkSession, [(False,), (True,)], build_schema(outcome=FLAG)
    )
    padded_df = checkpointed(
        union_all(
            [examples.selectExpr(f"{label_col} AS outcome", *feature_exprs), dummy_df]
        ).fillna(0)
    )
    train_df = padded_df.withColumns(
        {"label": expr("double(outcome)"), "features": _as_vector(feature_cols)}
    )
    LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4).fit(train_df).save(path)


def is_trained(spark: SparkSession, path: str) -> bool:
    """Return whether the directory ``path`` contains a fully written model."""
    return Folder(spark, path).has("classifier/data/_SUCCESS")


def with_score(df: DataFrame, features: Sequence[str], path: str) -> DataFrame:
    """Add a ``score`` column with the positive-class probability from the model saved at ``path``."""
    model = (
        LogisticRegressionModel.load(path).setPredictionCol("").setRawPredictionCol("")
    )
    scored_df = model.transform(df.withColumn("features", _as_vector(features)))
    return scored_df.select(
        *df.columns, vector_to_array(col("probability"))[1].alias("score")
    )


def evaluate_classifier(scored_df: DataFrame, label_col: str) -> DataFrame:
    """Return one row of metrics: ``examples``, ``positive_share``, ``mean_score`` and ``auc`` (null if undefined)."""
    score_bins = aggregate(
        scored_df,
        [f"floor(score * {_SCORE_LEVELS}) AS level"],
        f"double(count_if({label_col})) AS positives",
        f"double(count_if(NOT {label_col})) AS negatives",
        "sum(score) AS score",
    )
    return score_bins.selectExpr(
        "*", "sum(negatives) OVER (ORDER BY level) - negatives / 2 AS outranked"
    ).selectExpr(
        "bigint(coalesce(sum(positives + negatives), 0)) AS examples",
        "sum(positives) / sum(positives + negatives) AS positive_share",
        "sum(score) / sum(positives + negatives) AS mean_score",
        "try_divide(sum(positives * outranked), sum(positives) * sum(negatives)) AS auc",
    )


def save_evaluation(scored_df: DataFrame, label_col: str, path: str) -> DataFrame:
    """Write the holdout ``scores`` and ``quality`` metrics tables under the model's ``path`` and return the scores."""
    scores_table = OverwriteTable(
        scored_df.sparkSession, f"{path}/scores", scored_df.schema
    )
    scores_table.replace(scored_df)
    metrics = evaluate_classifier(scores_table.read(), label_col)
    OverwriteTable(scored_df.sparkSession, f"{path}/quality", metrics.schema).replace(
        metrics
    )
    return scores_table.read()


def _as_vector(features: Sequence[str]) -> Column:
    return array_to_vector(
        expr(f"array({', '.join(f'double({feature})' for feature in features)})")
    )
