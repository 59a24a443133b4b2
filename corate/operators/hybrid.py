"""Comparison and blending of the neighbourhood and factor models."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.metrics import mae
from corate.operators import factors, predict
from corate.operators.factors import FactorModel
from corate.operators.neighbors import NeighborhoodModel, fit_neighborhood
from corate.operators.ratings import (
    RATING_COLUMNS,
    HIGHEST_RATING,
    LOWEST_RATING,
    mean_rating,
    user_means,
)
from corate.operators.splits import Split
from corate.plans.joins import lookup_join
from corate.plans.parallel import run_concurrently

_SCORES = ("cf_score", "mf_score")


def fit_both_models(train: DataFrame) -> tuple[NeighborhoodModel, FactorModel]:
    """Fit the neighbourhood and factor models concurrently on the same ratings."""
    neighborhood, factor_model = run_concurrently(
        train.sparkSession,
        lambda: fit_neighborhood(train),
        lambda: factors.fit(train).materialized(),
    )
    return neighborhood, factor_model


def score_with_both_models(
    neighborhood: NeighborhoodModel, factor_model: FactorModel, df: DataFrame
) -> DataFrame:
    """Add ``cf_score`` and ``mf_score`` to the distinct rows that have a defined neighbourhood score."""
    scored = predict.score_rows(neighborhood, df).withColumnRenamed(
        "predicted_score", "cf_score"
    )
    return factors.score_rows(
        factor_model, scored.where(F.isnotnull("cf_score")), "mf_score"
    )


def compare_by_activity(
    neighborhood: NeighborhoodModel, factor_model: FactorModel, split: Split
) -> DataFrame:
    """Return the test MAE of both models and the train-mean baseline, grouped by users' training rating counts."""
    scored = score_with_both_models(neighborhood, factor_model, split.test)
    n = F.col("n_ratings")
    activity_band = (
        F.when(n < 5, "1-4")
        .when(n < 20, "5-19")
        .when(n < 100, "20-99")
        .otherwise("100+")
    )
    return (
        lookup_join(
            scored, user_means(split.train).select("user_id", "n_ratings"), "user_id"
        )
        .groupBy(activity_band.alias("activity_band"))
        .agg(
            F.count("*").alias("n_rows"),
            mae("cf_score").alias("cf_mae"),
            mae("mf_score").alias("mf_mae"),
            mae(mean_rating(split.train)).alias("baseline_mae"),
        )
    )


def blend(
    neighborhood: NeighborhoodModel, factor_model: FactorModel, split: Split
) -> DataFrame:
    """Fit ``a + b * cf_score + c * mf_score`` on validation and apply it to test. Both scores are clipped first."""
    clipped_scores = {
        name: F.expr(f"least(greatest({name}, {LOWEST_RATING}D), {HIGHEST_RATING}D)")
        for name in _SCORES
    }
    validation, test = (
        score_with_both_models(neighborhood, factor_model, df).withColumns(
            clipped_scores
        )
        for df in (split.validation, split.test)
    )
    a, b, c = _solve_least_squares(validation)
    return test.select(
        *RATING_COLUMNS,
        *_SCORES,
        (a + b * F.col("cf_score") + c * F.col("mf_score")).alias("blended_score"),
    )


def _solve_least_squares(scored: DataFrame) -> list[float]:
    """Solve the normal equations for the blend coefficients. Empty input falls back to averaging the two scores."""
    features = ["1", *_SCORES]
    moments = scored.selectExpr(
        *[f"avg({x} * {y})" for x in features for y in [*features, "rating"]]
    ).first()
    if moments[0] is None:
        return [0.0, 0.5, 0.5]
    augmented_matrix = np.array(moments).reshape(3, 4)
    return np.linalg.lstsq(
        augmented_matrix[:, :3], augmented_matrix[:, 3], rcond=1e-12
    )[0].tolist()
