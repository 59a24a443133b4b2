"""Queries for ingesting, validating, merging and splitting ratings."""

from pyspark.sql import DataFrame, SparkSession

from corate.jobs import ingest
from corate.jobs.options import dispatch_submissions
from corate.operators import ratings, splits
from corate.queries.inputs import Inputs


def job_ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines of rating CSV files into a typed table, quarantining invalid lines."""
    data = Inputs(spark, data_dir)
    return ingest.ingest_lines(data.storage, data.table("rating_lines"))


def rejected_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined import lines with their rejection reasons, so that they can be fixed."""
    data = Inputs(spark, data_dir)
    ingest.validate_lines(data.storage, data.table("rating_lines"))
    return ingest.read_quarantine(data.storage)


def job_sample_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random sample of exactly a fifth of the rows, capped at the default sample size."""
    data = Inputs(spark, data_dir)
    sample_size = min(ingest.DEFAULT_SAMPLE_SIZE, data.ratings.count() // 5)
    return ingest.sample_ratings(data.storage, data.ratings, sample_size)


def job_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job that each recorded submission dispatches to, or its rejection reason."""
    return dispatch_submissions(Inputs(spark, data_dir).table("job_submissions"))


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls, duplicates and out-of-range ratings that would distort a model build."""
    return ratings.quality_report(Inputs(spark, data_dir).ratings)


def dedup_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ratings by user and item, since duplicates can push similarities above 1."""
    return ratings.dedup_ratings(Inputs(spark, data_dir).ratings)


def merge_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply insert, update and delete events to the ratings table and return the result."""
    data = Inputs(spark, data_dir)
    return ingest.merge_events(data.storage, data.table("rating_events"), data.ratings)


def merge_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the import files into the ratings table and return the result."""
    data = Inputs(spark, data_dir)
    return ingest.upsert_rating_lines(
        data.storage, data.table("rating_lines"), data.ratings
    )


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's number of ratings and mean rating."""
    return ratings.user_means(Inputs(spark, data_dir).ratings)


def centered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with its deviation from the user's mean."""
    return ratings.centered_ratings(Inputs(spark, data_dir).ratings)


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rated items and the number of remaining recommendation candidates."""
    return ratings.user_history(Inputs(spark, data_dir).ratings)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag about 20% of each user's ratings as held out, with a minimum of one per user."""
    return splits.holdout_split(
        ratings.centered_ratings(Inputs(spark, data_dir).ratings)
    )


def mf_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ratings deterministically into 60% train, 20% validation and 20% test."""
    return splits.three_way_split(Inputs(spark, data_dir).ratings)


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each split, and the cold-start rows that a model fitted on the training set cannot score."""
    return splits.split_counts(splits.Split.of(Inputs(spark, data_dir).ratings))
