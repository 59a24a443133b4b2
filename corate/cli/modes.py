"""The eight modes of ``corate run``. See ``corate.jobs.options`` for how a mode is selected."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.jobs import evaluation, factors, ingest, neighborhood
from corate.jobs.options import JobOptions
from corate.operators.catalog import extract_page_metadata, with_metadata
from corate.operators.evaluate import HoldoutSummary
from corate.plans.joins import lookup_join
from corate.sources import filesystem
from corate.sources.storage import Storage
from corate.sources.tables import has_table, read_table


class Listing(NamedTuple):
    """A result that the CLI prints in full. A plain DataFrame is truncated to its first rows."""

    rows: DataFrame


Report = DataFrame | Listing | HoldoutSummary | str


def load_or_ingest_ratings(storage: Storage) -> DataFrame:
    """Return the ratings table, first ingesting the CSV files under ``input/ratings`` if it does not exist."""
    if not storage.ratings.exists() and filesystem.exists(
        storage.spark, storage.rating_files
    ):
        ingest.ingest_files(storage, storage.rating_files)
    return ingest.read_ratings(storage)


def _build_neighborhood(storage: Storage, options: JobOptions) -> Report:
    return neighborhood.describe(
        neighborhood.build(storage, load_or_ingest_ratings(storage))
    )


def _describe_neighborhood(storage: Storage, options: JobOptions) -> Report:
    return neighborhood.describe(neighborhood.load(storage))


def _recommend_by_neighbors(storage: Storage, options: JobOptions) -> Report:
    recommendations_df = neighborhood.recommend_to_user(
        storage, options.user_id, options.result_limit, options.threshold
    )
    return _format_recommendations(storage, recommendations_df)


def _prepare_and_evaluate(storage: Storage, options: JobOptions) -> Report:
    centered_df = neighborhood.load(storage).centered_ratings
    return _compute_holdout_metrics(
        evaluation.prepare(
            storage, centered_df, options.user_id if options.has_user else None
        ),
        options,
    )


def _evaluate_stored(storage: Storage, options: JobOptions) -> Report:
    return _compute_holdout_metrics(evaluation.load(storage), options)


def _build_factors(storage: Storage, options: JobOptions) -> Report:
    return factors.build(storage, load_or_ingest_ratings(storage))


def _evaluate_factors(storage: Storage, options: JobOptions) -> Report:
    return factors.evaluate(storage, load_or_ingest_ratings(storage))


def _recommend_by_factors(storage: Storage, options: JobOptions) -> Report:
    return _format_recommendations(
        storage, factors.recommend_to_user(storage, options.user_id)
    )


MODES: dict[str, Callable[[Storage, JobOptions], Report]] = {
    "build_cf": _build_neighborhood,
    "describe_model": _describe_neighborhood,
    "recommend_cf": _recommend_by_neighbors,
    "evaluate_cf": _prepare_and_evaluate,
    "evaluate_cf_stored": _evaluate_stored,
    "build_mf": _build_factors,
    "evaluate_mf": _evaluate_factors,
    "recommend_mf": _recommend_by_factors,
}


def _compute_holdout_metrics(
    holdout_eval: evaluation.Evaluation, options: JobOptions
) -> HoldoutSummary:
    return (
        holdout_eval.user_error(options.user_id)
        if options.has_user
        else holdout_eval.summary()
    )


def _format_recommendations(storage: Storage, recommendations_df: DataFrame) -> Listing:
    """Sort saved recommendations and join item metadata, if available. Only recommended items' pages are parsed."""
    if has_table(storage.spark, storage.input_folder, "item_pages"):
        pages_df = read_table(storage.spark, storage.input_folder, "item_pages")
        recommendations_df = with_metadata(
            recommendations_df,
            extract_page_metadata(
                lookup_join(
                    pages_df, recommendations_df.select("item_id"), "item_id", "semi"
                )
            ),
        )
    return Listing(
        recommendations_df.orderBy(F.desc_nulls_first("predicted_score"), "item_id")
    )
