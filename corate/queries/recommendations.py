"""Predictions and recommendations from the neighbourhood model."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.jobs import full_refresh, neighborhood, publishing
from corate.operators import baselines, catalog, predict, recommend
from corate.operators.neighbors import fit_neighborhood
from corate.operators.ratings import distinct_pairs
from corate.operators.similarity import rating_cells, strong_pairs
from corate.plans.parallel import run_concurrently
from corate.plans.scratch import materialize
from corate.queries.inputs import Inputs

# Requests at or after this timestamp are published in a second run.
SECOND_RUN_START = datetime(2025, 3, 17, tzinfo=UTC)


def predict_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a score for each candidate pair from the item's five nearest neighbours."""
    inputs = Inputs(spark, data_dir)
    return predict.predict_selected(
        fit_neighborhood(inputs.ratings), inputs.table("candidate_pairs")
    )


def rank_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's candidates by score, using the default limit and threshold."""
    return recommend.rank_scores(predict_selected(spark, data_dir))


def predict_rated_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score candidate pairs, excluding neighbours the user hasn't rated so they don't dilute the score."""
    inputs = Inputs(spark, data_dir)
    return predict.predict_rated_only(
        fit_neighborhood(inputs.ratings), inputs.table("candidate_pairs")
    )


def predict_from_rated_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score candidate pairs using the five most similar items among those the user has rated."""
    inputs = Inputs(spark, data_dir)
    cells = rating_cells(inputs.ratings)
    pairs = materialize(distinct_pairs(inputs.table("candidate_pairs")))
    return predict.predict_from_rated_neighbors(
        cells, strong_pairs(cells, threshold=0.0, wishes=pairs), pairs
    )


def job_recommend_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate recommendations from the saved model, applying each request's limit and threshold."""
    inputs = Inputs(spark, data_dir)
    neighborhood.load_or_build(inputs.storage, inputs.ratings)
    return neighborhood.answer_requests(
        inputs.storage, inputs.table("recommend_requests")
    )


def job_publish_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the requested recommendations in two runs and return each user's latest list from the output folder."""
    inputs = Inputs(spark, data_dir)
    neighborhood.load_or_build(inputs.storage, inputs.ratings, keep_matrix=False)
    in_first_run = F.col("requested_at") < SECOND_RUN_START
    for run_filter in (in_first_run, ~in_first_run):
        publishing.publish_lists(
            inputs.storage, inputs.table("recommend_requests").where(run_filter)
        )
    return publishing.read_lists(inputs.storage)


def job_present_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write recommendations and read them back enriched with each item's titles, site score and genres."""
    inputs = Inputs(spark, data_dir)
    _, metadata = run_concurrently(
        spark,
        partial(
            neighborhood.load_or_build,
            inputs.storage,
            inputs.ratings,
            keep_matrix=False,
        ),
        lambda: materialize(catalog.extract_page_metadata(inputs.table("item_pages"))),
    )
    neighborhood.answer_requests(inputs.storage, inputs.table("recommend_requests"))
    return neighborhood.read_results_with_metadata(inputs.storage, metadata)


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate default recommendations for all users in one batch and store them for per-user lookup."""
    inputs = Inputs(spark, data_dir)
    return neighborhood.recommend_to_all(
        inputs.storage, fit_neighborhood(inputs.ratings)
    )


def recommend_with_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten items among those with at least one neighbour the user has rated."""
    return recommend.recommend_with_evidence(
        fit_neighborhood(Inputs(spark, data_dir).ratings)
    )


def recommend_similarity_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate recommendations, excluding neighbours below each request's similarity threshold from scoring."""
    inputs = Inputs(spark, data_dir)
    return recommend.recommend_above_floor(
        fit_neighborhood(inputs.ratings), inputs.table("recommend_requests")
    )


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's ratings that contribute to each result of ``recommend_with_evidence``."""
    model = fit_neighborhood(Inputs(spark, data_dir).ratings)
    return predict.explain(model, materialize(recommend.recommend_with_evidence(model)))


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often each item is recommended with how often it is rated."""
    model = fit_neighborhood(Inputs(spark, data_dir).ratings)
    return recommend.exposure(model, recommend.recommend_with_evidence(model))


def item_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top ten users by predicted score, excluding users who have already rated it."""
    return recommend.item_audience(fit_neighborhood(Inputs(spark, data_dir).ratings))


def cold_start_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top-rated items for requests from users with no rating history."""
    inputs = Inputs(spark, data_dir)
    return baselines.cold_start_lists(
        inputs.ratings, inputs.table("recommend_requests")
    )


def import_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh: import and merge files, rebuild the model and publish all users' lists with item titles."""
    inputs = Inputs(spark, data_dir)
    lines = inputs.table("rating_lines")
    pages = inputs.table("item_pages")
    return full_refresh.import_and_recommend(
        inputs.storage, "import", lines, pages, inputs.ratings
    )
