"""Queries that run each streaming job until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession

from corate.jobs import neighborhood
from corate.queries.inputs import Inputs
from corate.streaming.catalog import ItemCatalog
from corate.streaming.ratings import CurrentRatings, FileIngest, ItemActivity, UserMeans
from corate.streaming.serving import (
    PredictionErrorMonitor,
    RequestServer,
    SimilarItemRecommender,
)


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the import files and return a load report for each."""
    inputs = Inputs(spark, data_dir)
    return FileIngest(inputs.storage).catch_up(inputs.stream("rating_lines"))


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating state for each user-item pair in the event stream."""
    inputs = Inputs(spark, data_dir)
    return CurrentRatings(inputs.storage).catch_up(inputs.stream("rating_events"))


def stream_user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's mean rating after applying all events to the snapshot."""
    inputs = Inputs(spark, data_dir)
    return UserMeans(inputs.storage, inputs.ratings).catch_up(
        inputs.stream("rating_events")
    )


def stream_item_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event counts and mean rating by item and day."""
    inputs = Inputs(spark, data_dir)
    return ItemActivity(inputs.storage).catch_up(inputs.stream("rating_events"))


def stream_item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metadata and fetch counts for each fetched item."""
    inputs = Inputs(spark, data_dir)
    return ItemCatalog(inputs.storage).catch_up(inputs.stream("item_pages"))


def stream_serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per recommendation request."""
    inputs = Inputs(spark, data_dir)
    neighborhood.load_or_build(inputs.storage, inputs.ratings, keep_matrix=False)
    return RequestServer(inputs.storage).catch_up(inputs.stream("recommend_requests"))


def stream_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's daily prediction error on incoming ratings."""
    inputs = Inputs(spark, data_dir)
    neighborhood.load_or_build(inputs.storage, inputs.ratings, keep_matrix=False)
    return PredictionErrorMonitor(inputs.storage).catch_up(
        inputs.stream("rating_events")
    )


def stream_similar_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each high rating, suggest similar items that the user hasn't rated."""
    inputs = Inputs(spark, data_dir)
    neighborhood.load_or_build(inputs.storage, inputs.ratings, keep_matrix=False)
    return SimilarItemRecommender(inputs.storage).catch_up(
        inputs.stream("rating_events")
    )
