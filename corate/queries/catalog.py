"""Queries for item metadata extracted from stored pages, on its own and joined with ratings."""

from pyspark.sql import DataFrame, SparkSession

from corate.operators import catalog, new_items
from corate.queries.inputs import Inputs


def page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each item's titles, site score and genres from its latest page that has a title block."""
    return catalog.extract_page_metadata(Inputs(spark, data_dir).table("item_pages"))


def user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating count, mean rating and affinity per genre."""
    return catalog.user_genre_profile(
        Inputs(spark, data_dir).ratings, page_metadata(spark, data_dir)
    )


def genre_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated items in each genre, with their titles."""
    return catalog.genre_top_items(
        Inputs(spark, data_dir).ratings, page_metadata(spark, data_dir)
    )


def job_recommend_new_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten cold-start items (those with no ratings) to each user, based on genre preferences."""
    return new_items.recommend_new_items(
        Inputs(spark, data_dir).ratings, page_metadata(spark, data_dir)
    )


def item_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item's mean rating with its site score, including items that appear in only one source."""
    data = Inputs(spark, data_dir)
    return catalog.item_rating_summary(data.ratings, data.table("item_pages"))
