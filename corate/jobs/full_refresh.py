"""Resumable end-to-end pipeline from import files to recommendations with item titles for all users."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from corate.jobs import ingest, neighborhood
from corate.operators.catalog import extract_page_metadata, with_metadata
from corate.operators.recommend import recommend_with_evidence
from corate.plans.scratch import scratch_scope
from corate.sources import lists, schemas
from corate.sources.storage import Storage
from corate.sources.versions import Version, VersionedFolder

TITLED_LISTS_SCHEMA = f"{schemas.USER_LISTS}, title string"


def import_and_recommend(
    storage: Storage,
    run_id: str,
    lines_df: DataFrame,
    pages_df: DataFrame,
    snapshot_df: DataFrame | None = None,
) -> DataFrame:
    """Validate and upsert import lines, rebuild the model, and publish recommendations with titles for all users.

    Each stage publishes its output atomically and then checkpoints that version under ``runs/<run_id>``. Rerunning with
    the same ``run_id`` skips checkpointed stages and retries the rest, which is safe because every stage is idempotent.
    """

    def run_stage(
        name: str, output_folder: VersionedFolder, stage_fn: Callable[[], object]
    ) -> Version:
        def run_and_checkpoint(checkpoint: Version) -> None:
            with scratch_scope(storage.spark):
                stage_fn()
            checkpoint.write_notes(version=output_folder.current().number)

        version_number = (
            storage.folder("runs", run_id, name)
            .ensure(run_and_checkpoint)
            .read_notes()["version"]
        )
        return next(
            version
            for version in output_folder.versions()
            if version.number == version_number
        )

    def publish_recommendations() -> None:
        model = neighborhood.SavedModel.read(model_version)
        titles_df = extract_page_metadata(pages_df).select("item_id", "title")
        recommendations_df = with_metadata(recommend_with_evidence(model), titles_df)
        lists.publish_user_lists(
            storage.titled_lists, recommendations_df, model.user_means.count()
        )

    ratings_version = run_stage(
        "merge",
        storage.ratings,
        lambda: ingest.upsert_rating_lines(storage, lines_df, snapshot_df),
    )
    ratings_df = ratings_version.read("rows", schemas.RATINGS)
    model_version = run_stage(
        "model",
        storage.neighborhood_model,
        lambda: neighborhood.build(storage, ratings_df),
    )
    return lists.read_user_lists(
        run_stage("lists", storage.titled_lists, publish_recommendations),
        TITLED_LISTS_SCHEMA,
    )
