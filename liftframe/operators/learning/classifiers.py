"""Binary user classifiers, trained with Spark ML and evaluated on a holdout set."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from liftframe.functions.clock import WEEK
from liftframe.functions.columns import alias_columns
from liftframe.operators.frames import repartition_deterministically
from liftframe.operators.learning.features import (
    is_held_out,
    build_purchase_features,
    build_traffic_features,
)
from liftframe.operators.model.outcomes import USER_ATTRIBUTES
from liftframe.sources.workspace import materialize, run_concurrently, write_table

CLASSIFICATION_THRESHOLD = 0.5

_NUM_HASH_FEATURES = 256
_SCORE_DIGITS = 4


def purchase_propensity(
    users: DataFrame,
    events: DataFrame,
    orders: DataFrame,
    cutoff: datetime,
    output_dir: str,
    horizon: timedelta = 2 * WEEK,
) -> DataFrame:
    """Predict the probability of a purchase within the horizon for each user seen before the cutoff."""
    features = build_purchase_features(users, events, orders, cutoff, horizon)
    dataset = features.withColumn("held_out", is_held_out())
    estimator = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4)
    return train_and_score(dataset, "bought", estimator, output_dir)


def bot_classifier(
    events: DataFrame, page_loads: DataFrame, labels: DataFrame, output_dir: str
) -> DataFrame:
    """Train a random forest on the bot labels and score every account that has events."""
    dataset = (
        build_traffic_features(events, page_loads)
        .join(labels.select("user_id", "is_bot"), "user_id", "left")
        .withColumn("held_out", F.isnotnull("is_bot") & is_held_out())
    )
    estimator = RandomForestClassifier(
        numTrees=30, maxDepth=5, minInstancesPerNode=2, seed=0
    )
    scored = train_and_score(dataset, "is_bot", estimator, output_dir)
    return scored.withColumn("flagged", F.col("score") >= CLASSIFICATION_THRESHOLD)


def train_and_score(
    dataset: DataFrame, label_col: str, estimator: Estimator, output_dir: str
) -> DataFrame:
    """Train a binary classifier on the labelled users who are not ``held_out``, and score all users.

    Features are the numeric columns and any user attributes. The model and its holdout metrics
    are written to ``model`` and ``held_out_quality`` under ``output_dir``.
    """
    dataset = materialize(dataset)
    labelled = dataset.filter(F.isnotnull(label_col))
    training = labelled.filter(~F.col("held_out")).withColumn(
        "label", F.col(label_col).cast("double")
    )
    model = _fit_pipeline(training, estimator)
    metrics = held_out_quality(score(labelled.filter("held_out"), model), label_col)
    run_concurrently(
        dataset.sparkSession,
        lambda: model.write().overwrite().save(f"{output_dir}/model"),
        lambda: write_table(metrics, output_dir, "held_out_quality"),
    )
    return score(dataset, model).select("user_id", label_col, "held_out", "score")


def score(dataset: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the positive-class probability as ``score``, using a model from :func:`train_and_score`."""
    return model.transform(dataset).withColumn(
        "score", vector_to_array("probability")[1]
    )


def held_out_quality(scored: DataFrame, label_col: str) -> DataFrame:
    """Return one row of metrics: user count, actual and predicted rate, accuracy and ROC AUC.

    Scores are rounded first, so at most 10,001 distinct values need to be ranked.
    """
    score_bins = scored.groupBy(F.round("score", _SCORE_DIGITS).alias("score")).agg(
        *alias_columns(yes=F.count_if(label_col), no=F.count_if(~F.col(label_col)))
    )
    positives = F.col("yes")
    negatives = F.col("no")
    bin_score = F.col("score")
    num_users = F.sum(positives + negatives)
    return score_bins.withColumn(
        "beaten", F.sum(negatives).over(Window.orderBy(bin_score)) - negatives / 2
    ).agg(
        *alias_columns(
            users=F.zeroifnull(num_users),
            actual_rate=F.sum(positives) / num_users,
            predicted_rate=F.sum((positives + negatives) * bin_score) / num_users,
            accuracy=F.sum(
                F.when(bin_score >= CLASSIFICATION_THRESHOLD, positives).otherwise(
                    negatives
                )
            )
            / num_users,
            area_under_roc=F.try_divide(
                F.sum(positives * F.col("beaten")),
                F.sum(positives) * F.sum(negatives * 1.0),
            ),
        )
    )


def _fit_pipeline(training: DataFrame, estimator: Estimator) -> PipelineModel:
    num_users, num_positives = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_positives in (0, num_users):
        return _build_base_rate_pipeline((num_positives + 1) / (num_users + 2)).fit(
            training
        )
    return _build_pipeline(training, estimator).fit(
        repartition_deterministically(training, "user_id", num_users)
    )


def _build_pipeline(training: DataFrame, estimator: Estimator) -> Pipeline:
    numeric_cols = [
        field.name
        for field in training.drop("label").schema
        if isinstance(field.dataType, NumericType)
    ]
    # Counts and amounts are heavily skewed, so log-transform them, treating nulls as 0.
    log_exprs = ", ".join(
        f"log1p(greatest({name}, 0)) AS log_{name}" for name in numeric_cols
    )
    stages = [SQLTransformer(statement=f"SELECT *, {log_exprs} FROM __THIS__")]
    feature_cols = [f"log_{name}" for name in numeric_cols]
    if attribute_cols := [name for name in USER_ATTRIBUTES if name in training.columns]:
        stages.append(
            FeatureHasher(
                inputCols=attribute_cols,
                outputCol="profile",
                numFeatures=_NUM_HASH_FEATURES,
            )
        )
        feature_cols.append("profile")
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    return Pipeline(stages=[*stages, assembler, estimator])


def _build_base_rate_pipeline(base_rate: float) -> Pipeline:
    """Build a fallback that predicts a smoothed base rate when the training set is missing a class."""
    statement = (
        f"SELECT *, {1 - base_rate}D AS rate_no, {base_rate}D AS rate_yes FROM __THIS__"
    )
    assembler = VectorAssembler(
        inputCols=["rate_no", "rate_yes"], outputCol="probability"
    )
    return Pipeline(stages=[SQLTransformer(statement=statement), assembler])
