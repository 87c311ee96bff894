"""Per-experiment logistic regression models of the treatment effect.

All features are categorical, so Spark first aggregates each experiment into *cells*: user and
conversion counts per combination of feature values. These are sufficient statistics for the
likelihood and do not grow with the number of users. The experiments are then fitted in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftframe.functions.columns import to_indicator, alias_columns
from liftframe.functions.estimates import TwoProportionComparison, confidence_interval
from liftframe.functions.numerics import fit_two_arms, sigmoid
from liftframe.operators.frames import (
    arm_column_names,
    arm_difference,
    sum_across_arms,
    join_null_safe,
    repartition_across_cores,
    sum_by_arm,
)
from liftframe.operators.inference.decision import pair_arms
from liftframe.operators.learning.features import MEMBER_FEATURES, is_held_out
from liftframe.operators.model.outcomes import USER_ATTRIBUTES
from liftframe.sources.workspace import materialize, write_table

# Treatment interactions are regularized 25 times as strongly as main effects. Device is exempt,
# so that scores stay calibrated to the observed rate for every arm and device.
_INTERACTION_SCALES = [
    1.0 if feature == "device" else 0.2 for feature in MEMBER_FEATURES
]
_UPLIFT_BINS = 5

_ODDS_RATIO_SCHEMA = """
    experiment_id string, users long, odds_ratio double, control_rate double, treatment_rate double
"""


def adjusted_odds_ratio(
    units: DataFrame, covariates: Sequence[str] = USER_ATTRIBUTES
) -> DataFrame:
    """Estimate the covariate-adjusted treatment odds ratio with ridge logistic regression.

    Each arm's rate is the mean predicted probability if all the experiment's units were in that arm.
    """
    count_cols = [arm_column_names("users"), arm_column_names("conversions")]

    def fit_experiment(pdf: pd.DataFrame) -> pd.DataFrame:
        users, conversions = (pdf[arm_cols].to_numpy().T for arm_cols in count_cols)
        if not users.sum(axis=1).all():
            return pd.DataFrame()
        log_odds = fit_two_arms(pdf[list(covariates)], users, conversions)
        odds_ratio = np.exp(log_odds[1, 0] - log_odds[0, 0])
        rates = np.average(sigmoid(log_odds), axis=1, weights=users.sum(axis=0))
        return pd.DataFrame(
            [(pdf["experiment_id"].iloc[0], users.sum(), odds_ratio, *rates)]
        )

    cells = pair_arms(units, ["experiment_id", *covariates])
    return cells.groupBy("experiment_id").applyInPandas(
        fit_experiment, _ODDS_RATIO_SCHEMA
    )


def aggregate_feature_cells(
    members: DataFrame, feature_cols: Sequence[str], held_out_share: float
) -> DataFrame:
    """Count training (``learn_``) and holdout (``check_``) users and conversions per cell and arm."""
    holdout = to_indicator(is_held_out(held_out_share))
    converted = to_indicator(F.col("converted"))
    return sum_by_arm(
        members,
        ["experiment_id", *feature_cols],
        learn_users=1 - holdout,
        learn_conversions=(1 - holdout) * converted,
        check_users=holdout,
        check_conversions=holdout * converted,
    )


def uplift_scores(
    members: DataFrame, output_dir: str, min_users: int = 200
) -> DataFrame:
    """Predict each member's conversion probability in both arms from their features at assignment.

    Experiments need at least ``min_users`` in each arm. Scores come from a model fitted on all
    members. A second model is fitted with 25% of them held out, and the ``validation`` table in
    ``output_dir`` compares observed and predicted lift on that holdout set.
    """
    members = materialize(members)
    cells = materialize(
        _score_cells(
            aggregate_feature_cells(members, MEMBER_FEATURES, held_out_share=0.25),
            min_users,
        )
    )
    write_table(_validate_uplift(cells), output_dir, "validation")
    join_keys = ["experiment_id", *MEMBER_FEATURES]
    return join_null_safe(
        members, cells.select(*join_keys, *arm_column_names("score")), join_keys
    ).select(
        "experiment_id",
        "user_id",
        "variant",
        "converted",
        *arm_column_names("score"),
        arm_difference("score").alias("uplift"),
    )


def _score_cells(cells: DataFrame, min_users: int) -> DataFrame:
    """Add each cell's scores from the full fit and ``predicted`` lift from the training-only fit."""
    train_cols = [
        arm_column_names("learn_users"),
        arm_column_names("learn_conversions"),
    ]
    holdout_cols = [
        arm_column_names("check_users"),
        arm_column_names("check_conversions"),
    ]

    def fit_experiment(pdf: pd.DataFrame) -> pd.DataFrame:
        train_users, train_conversions = (
            pdf[arm_cols].to_numpy().T for arm_cols in train_cols
        )
        holdout_users, holdout_conversions = (
            pdf[arm_cols].to_numpy().T for arm_cols in holdout_cols
        )
        if (train_users + holdout_users).sum(axis=1).min() < min_users:
            return pd.DataFrame()
        fit_log_odds = partial(
            fit_two_arms, pdf[list(MEMBER_FEATURES)], interactions=_INTERACTION_SCALES
        )
        full_scores = sigmoid(
            fit_log_odds(
                train_users + holdout_users, train_conversions + holdout_conversions
            )
        )
        train_scores = sigmoid(fit_log_odds(train_users, train_conversions))
        return pdf.assign(
            control_score=full_scores[0],
            treatment_score=full_scores[1],
            predicted=train_scores[1] - train_scores[0],
        )

    score_schema = "control_score double, treatment_score double, predicted double"
    by_experiment = repartition_across_cores(cells, "experiment_id").groupBy(
        "experiment_id"
    )
    return by_experiment.applyInPandas(
        fit_experiment, f"{cells.schema.toDDL()}, {score_schema}"
    )


def _validate_uplift(cells: DataFrame) -> DataFrame:
    """Compare predicted and observed lift on the holdout set, by quantile of predicted lift."""
    count_cols = arm_column_names("check_users", "check_conversions")
    users = sum_across_arms("check_users")
    experiment_window = Window.partitionBy("experiment_id")
    cumulative_share = F.sum(users).over(
        experiment_window.orderBy("predicted")
    ) / F.sum(users).over(experiment_window)
    observed = TwoProportionComparison("check_conversions", "check_users")
    return (
        cells.where(users > 0)
        .withColumn("band", F.ceil(cumulative_share * _UPLIFT_BINS).cast("int"))
        .groupBy("experiment_id", "band")
        .agg(
            (F.sum(users * F.col("predicted")) / F.sum(users)).alias("predicted_lift"),
            *[F.sum(name).alias(name) for name in count_cols],
        )
        .select(
            "experiment_id",
            "band",
            *alias_columns(
                users=users,
                predicted_lift="predicted_lift",
                observed_lift=observed.lift,
            ),
            *confidence_interval(observed.lift, F.sqrt(observed.variance)),
        )
    )
