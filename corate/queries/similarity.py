"""Queries for the item-to-item similarity matrix, its variants and derived tables."""

from pyspark.sql import DataFrame, SparkSession

from corate.jobs import exchange, neighborhood
from corate.operators import changes, item_graph, neighbors, similarity, sizing
from corate.operators.neighbors import UNDEFINED_SIMILARITY_FILL
from corate.operators.ratings import dedup_ratings
from corate.plans.parallel import run_concurrently
from corate.plans.scratch import materialize
from corate.queries.inputs import Inputs


def item_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the L2 norm of each item's centred rating vector, used in the similarity denominator."""
    return similarity.item_norms(_load_cells(spark, data_dir))


def pair_numerators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-rater count and the dot product of centred ratings for each co-rated item pair."""
    return similarity.pair_numerators(_load_cells(spark, data_dir))


def job_build_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the neighbourhood model, and return its similarity matrix."""
    inputs = Inputs(spark, data_dir)
    return neighborhood.build(inputs.storage, inputs.ratings).similarity


def describe_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the saved model's three artefacts."""
    inputs = Inputs(spark, data_dir)
    return neighborhood.describe(
        neighborhood.load_or_build(inputs.storage, inputs.ratings)
    )


def preview_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return twenty rows from each of the saved model's three artefacts and log their schemas."""
    inputs = Inputs(spark, data_dir)
    return neighborhood.preview(
        neighborhood.load_or_build(inputs.storage, inputs.ratings)
    )


def model_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the model as gzipped CSV, reload it and return the similarity matrix."""
    inputs = Inputs(spark, data_dir)
    folder = exchange.export_model(
        inputs.storage,
        neighborhood.build(inputs.storage, inputs.ratings).artifacts(),
        gzip=True,
    )
    return exchange.load_export(spark, folder)["similarity"]


def refresh_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the similarity matrix from the deduplicated snapshot, then refresh it with the rating events."""
    inputs = Inputs(spark, data_dir)
    neighborhood.build(
        inputs.storage, materialize(dedup_ratings(inputs.ratings)), refreshable=True
    )
    return neighborhood.refresh(
        inputs.storage, inputs.table("rating_events")
    ).similarity


def item_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar items for each item."""
    return neighbors.nearest_items(_load_cells(spark, data_dir))


def item_topn_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five neighbours per item that meet the similarity threshold."""
    return neighbors.rank_pairs(similarity.strong_pairs(_load_cells(spark, data_dir)))


def topk_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the serving table of each item's five ranked neighbours, as used for prediction."""
    inputs = Inputs(spark, data_dir)
    return neighborhood.publish_neighbor_lists(inputs.storage, inputs.ratings)


def neighbor_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the serving neighbours before and after the rating events, for review before publishing a refresh."""
    inputs = Inputs(spark, data_dir)

    def find_neighbors(ratings: DataFrame) -> DataFrame:
        cells = similarity.rating_cells(materialize(ratings))
        return neighbors.nearest_items(cells, undefined=UNDEFINED_SIMILARITY_FILL)

    merged = changes.current_rows(
        changes.merge_events(inputs.ratings, inputs.table("rating_events"))
    )
    old, new = run_concurrently(
        spark,
        lambda: find_neighbors(dedup_ratings(inputs.ratings)),
        lambda: find_neighbors(merged),
    )
    return neighbors.neighbor_changes(old, new)


def similarity_corater_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard adjusted cosine similarity, normalised over co-raters, for pairs with at least three of them."""
    return similarity.corater_similarity(_load_cells(spark, data_dir))


def similarity_capped_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the similarity matrix from a deterministic sample of at most 50 items per user to reduce cost."""
    sampled_ratings = materialize(
        similarity.cap_histories(Inputs(spark, data_dir).ratings)
    )
    return similarity.item_similarity(similarity.rating_cells(sampled_ratings))


def approx_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly similar pairs by hashing and then verifying the candidates, without building the full matrix."""
    return similarity.estimate_strong_pairs(_load_cells(spark, data_dir))


def approx_model_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the neighbourhood model without building it."""
    return sizing.estimate_model_size(Inputs(spark, data_dir).ratings)


def approx_model_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of user activity, item popularity and similarity, for tuning caps and thresholds."""
    return sizing.model_quantiles(_load_cells(spark, data_dir))


def similar_item_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of highly similar items, such as the seasons of a series."""
    cells = _load_cells(spark, data_dir)
    return item_graph.connected_components(
        cells.select("item_id").distinct(), similarity.strong_pairs(cells)
    )


def multi_hop_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top ten related items within four hops in the neighbour graph."""
    return item_graph.related_items(
        neighbors.nearest_items(_load_cells(spark, data_dir))
    )


def _load_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.rating_cells(Inputs(spark, data_dir).ratings)
