"""Build, save, refresh and serve the item-to-item model."""

import logging
import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.errors import NotPublishedError
from corate.operators import changes, neighbors, recommend, similarity
from corate.operators.catalog import with_metadata
from corate.operators.neighbors import N_NEIGHBORS, NeighborhoodModel
from corate.operators.ratings import (
    USER_ITEM_KEY,
    centered_ratings,
    user_means,
    with_user_means,
)
from corate.operators.requests import DEFAULT_LIMIT, DEFAULT_THRESHOLD
from corate.plans.parallel import hash_bucket
from corate.plans.scratch import materialize, scratch_scope, write_table
from corate.plans.tiles import Grid
from corate.sources import lists, schemas
from corate.sources.layout import cluster_for_write
from corate.sources.storage import Storage
from corate.sources.tables import create_small_df
from corate.sources.versions import Version

# The three artifacts that define a model, mapped to their value columns. Cells and neighbors are derived for serving.
ARTIFACTS = {
    "centered_ratings": "normalized_rating",
    "user_means": "average_rating",
    "similarity": "similarity",
}
# Number of hash buckets for the items of an imported or incrementally refreshed matrix.
MATRIX_BLOCKS = 256
# Approximate number of item pairs refreshed at a time, which bounds scratch space usage.
PAIRS_PER_SLICE = 50_000_000
PREVIEW_ROWS = 20
_TILE = ("low_block", "high_block")
_SUMS = ("numerator", "n_coraters")
_PREVIEW_SCHEMA = "user_id bigint, item_id bigint, other_item_id bigint, rating int, model_value double"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SavedModel(NeighborhoodModel):
    """The serving tables of a published model version, with access to the artifacts they were derived from."""

    version: Version

    @classmethod
    def read(cls, version: Version) -> "SavedModel":
        return cls(
            version.read("user_means", schemas.USER_MEANS),
            version.read("cells", schemas.CELLS),
            version.read("neighbors", schemas.NEIGHBORS),
            version,
        )

    @property
    def centered_ratings(self) -> DataFrame:
        return self.version.read("centered_ratings", schemas.CENTERED_RATINGS)

    @property
    def similarity(self) -> DataFrame:
        """The upper triangle of the similarity matrix. Raises ``NotPublishedError`` if it was not saved."""
        return self._tiles().drop(*_TILE)

    def similarity_around(self, item_id: int) -> DataFrame:
        """Read only the matrix tiles that contain the given item's pairs."""
        tiles = self._tiles()
        block = hash_bucket(
            self.version.read_notes()["n_blocks"], F.lit(item_id).cast("bigint")
        )
        return tiles.where(
            (F.col("low_block") == block) | (F.col("high_block") == block)
        ).drop(*_TILE)

    def artifacts(self) -> dict[str, DataFrame]:
        """Return the ``ARTIFACTS`` saved in this version, keyed by name."""
        return {
            name: getattr(self, name) for name in ARTIFACTS if self.version.has(name)
        }

    def _tiles(self) -> DataFrame:
        if not self.version.has("similarity"):
            raise NotPublishedError(
                f"the model in {self.version.uri} was built without keeping its matrix"
            )
        return _read_matrix(
            self.version, f"{schemas.SIMILARITY}, low_block int, high_block int"
        )


def build(
    storage: Storage,
    ratings: DataFrame,
    keep_matrix: bool = True,
    refreshable: bool = False,
) -> SavedModel:
    """Build the model and publish it as the current version.

    Saving the full matrix is optional, as it is by far the largest table and recommendations don't read it. A
    ``refreshable`` matrix also stores its intermediate sums, so that even the first ``refresh`` is incremental.
    """
    with storage.neighborhood_model.publish() as draft:
        return write_model(draft, ratings, keep_matrix, refreshable)


def write_model(
    draft: Version,
    ratings: DataFrame,
    keep_matrix: bool = True,
    refreshable: bool = False,
) -> SavedModel:
    """Compute the model from ``ratings`` and write its tables to a draft version."""
    cells = _write_ratings(draft, ratings)
    if keep_matrix:
        write_matrix_from_cells(draft, cells, refreshable)
    else:
        draft.write("neighbors", _cluster_by_item(neighbors.neighbor_lists(cells)))
    return SavedModel.read(draft)


def write_matrix_from_cells(
    draft: Version, cells: DataFrame, refreshable: bool = False
) -> None:
    """Compute and write the similarity matrix. It is produced tile by tile, so clustering it needs no shuffle."""
    grid = Grid.of(cells)
    matrix = neighbors.similarity_with_candidate_flags(
        cells, grid=grid, refreshable=refreshable
    )
    write_matrix(draft, matrix, grid.n_parts, is_tiled=grid.min_pieces == 1)


def write_matrix(
    draft: Version,
    matrix: DataFrame,
    n_blocks: int = MATRIX_BLOCKS,
    is_tiled: bool = False,
) -> None:
    """Write a similarity matrix and the neighbor lists derived from it.

    Items are hashed into blocks and rows are clustered by block pair (tile), so one item's pairs span few files.
    """
    tiled = matrix.withColumns(_tile_key_columns(n_blocks))
    _finalize_matrix(
        draft,
        draft.write(
            "similarity",
            _encode_similarity(tiled if is_tiled else _cluster_by_tile(tiled)),
        ),
        n_blocks,
    )


def load(storage: Storage) -> SavedModel:
    """Load the latest saved model. Raises an error if none exists."""
    return SavedModel.read(storage.neighborhood_model.current())


def load_or_build(
    storage: Storage, ratings: DataFrame, keep_matrix: bool = True
) -> SavedModel:
    """Load the saved model, or build one if none exists."""
    return (
        load(storage)
        if storage.neighborhood_model.exists()
        else build(storage, ratings, keep_matrix)
    )


def load_or_center_ratings(storage: Storage, ratings: DataFrame) -> DataFrame:
    """Return the saved model's centered ratings. Without a model, save them separately and compute no similarities."""
    if storage.neighborhood_model.exists():
        return load(storage).centered_ratings
    version = storage.centered_ratings.ensure(
        lambda draft: draft.write("rows", centered_ratings(ratings))
    )
    return version.read("rows", schemas.CENTERED_RATINGS)


def refresh(storage: Storage, events: DataFrame) -> SavedModel:
    """Apply rating events to the saved model and replace its tables atomically. The result equals a full rebuild.

    Timestamped ratings are saved with the model, so replayed or late-arriving events cannot overwrite newer data. A
    matrix without intermediate sums is fully recomputed once and stores them from then on.
    """
    previous_model = load(storage)
    was_refreshed = previous_model.version.has("stamped_ratings")
    stored_ratings = (
        previous_model.version.read("stamped_ratings", schemas.TIMESTAMPED_RATINGS)
        if was_refreshed
        else previous_model.centered_ratings
    )
    with storage.neighborhood_model.publish() as draft:
        merged = draft.write(
            "stamped_ratings",
            changes.merge_events(stored_ratings, events).drop("origin"),
        )
        cells = _write_ratings(draft, changes.current_rows(merged))
        if not previous_model.version.has("similarity"):
            draft.write("neighbors", _cluster_by_item(neighbors.neighbor_lists(cells)))
        elif previous_model.version.read_notes()["has_sums"]:
            _write_refreshed_matrix(draft, previous_model, cells)
        else:
            write_matrix_from_cells(draft, cells, refreshable=True)
    return SavedModel.read(draft)


def describe(model: SavedModel) -> DataFrame:
    """Log each artifact's schema and return one row of summary statistics per artifact."""
    summaries = []
    for name, table in model.artifacts().items():
        log.info("Schema of %s:\n%s", name, table.schema.treeString())
        value_col = ARTIFACTS[name]
        summaries.append(
            table.agg(
                F.lit(name).alias("artifact"),
                F.count("*").alias("n_rows"),
                F.count_if(F.isnull(value_col)).alias("n_undefined"),
                F.min(value_col).alias("min_value"),
                F.max(value_col).alias("max_value"),
            )
        )
    return reduce(DataFrame.union, summaries)


def preview(model: SavedModel, n: int = PREVIEW_ROWS) -> DataFrame:
    """Log each artifact's schema and return up to ``n`` rows per artifact in a common schema."""
    previews = []
    empty_df = create_small_df(model.version.spark, [], _PREVIEW_SCHEMA)
    for name, table in model.artifacts().items():
        log.info("Schema of %s:\n%s", name, table.schema.treeString())
        renames = {
            ARTIFACTS[name]: "model_value",
            "item_1_id": "item_id",
            "item_2_id": "other_item_id",
        }
        sample = empty_df.unionByName(
            table.withColumnsRenamed(renames).limit(n), allowMissingColumns=True
        )
        numbered = sample.agg(F.collect_list(F.struct("*")).alias("rows")).select(
            F.posexplode("rows")
        )
        previews.append(
            numbered.select(
                F.lit(name).alias("artifact"),
                (F.col("pos") + 1).alias("row_no"),
                "col.*",
            )
        )
    return reduce(DataFrame.union, previews)


def get_similar_items(
    storage: Storage, item_id: int, n: int = N_NEIGHBORS, threshold: float | None = None
) -> DataFrame:
    """Return the ``n`` items most similar to ``item_id`` from the saved matrix."""
    return neighbors.similar_to(
        load(storage).similarity_around(item_id), item_id, n, threshold
    )


def publish_neighbor_lists(
    storage: Storage, ratings: DataFrame, k: int = N_NEIGHBORS
) -> DataFrame:
    """Overwrite the neighbor list table served by downstream systems, without storing the matrix."""
    with storage.neighbor_lists.publish() as draft:
        return draft.write(
            "neighbors", neighbors.neighbor_lists(similarity.rating_cells(ratings), k)
        )


def recommend_to_user(
    storage: Storage,
    user_id: int,
    limit: int = DEFAULT_LIMIT,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Write one user's recommendations as a single sorted CSV file under ``out/<user_id>/``."""
    ranked = recommend.recommend_to_user(load(storage), user_id, limit, threshold)
    return lists.publish_single_list(storage.user_list(user_id), ranked)


def answer_requests(storage: Storage, requests: DataFrame) -> DataFrame:
    """Generate recommendations for a table of requests from the saved model, overwriting previous CSV results."""
    return lists.publish_csv(
        storage.request_lists, recommend.answer_requests(load(storage), requests)
    )


def read_results_with_metadata(storage: Storage, metadata: DataFrame) -> DataFrame:
    """Read the saved request results and join them with item metadata."""
    return with_metadata(
        lists.read_csv(storage.request_lists, schemas.REQUEST_LISTS), metadata
    )


def recommend_to_all(
    storage: Storage,
    model: NeighborhoodModel,
    limit: int = DEFAULT_LIMIT,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Recompute and overwrite the stored recommendations for all users."""
    ranked = recommend.recommend(model, limit, threshold)
    return lists.publish_user_lists(
        storage.all_user_lists, ranked, model.user_means.count()
    )


def _write_ratings(draft: Version, ratings: DataFrame) -> DataFrame:
    """Write user means, centered ratings and cells, and return the cells. Serving tables are clustered by user."""
    centered = with_user_means(
        ratings,
        draft.write("user_means", cluster_for_write(user_means(ratings), "user_id")),
    )
    cells_by_user = cluster_for_write(similarity.to_cells(centered), *USER_ITEM_KEY)
    return draft.write_all(
        cells=cells_by_user, centered_ratings=centered.drop("average_rating")
    )[0]


def _write_refreshed_matrix(
    draft: Version, previous_model: SavedModel, cells: DataFrame
) -> None:
    """Incrementally update the previous matrix one block range at a time, releasing scratch space after each."""
    matrix = _read_matrix(
        previous_model.version, f"{schemas.REFRESHABLE_SIMILARITY}, high_block int"
    )
    n_blocks = previous_model.version.read_notes()["n_blocks"]
    n_slices = math.ceil(matrix.count() / PAIRS_PER_SLICE) or 1
    refresh_slice = similarity.make_similarity_refresher(previous_model.cells, cells)
    high_block = _tile_key_columns(n_blocks)["high_block"]
    # The tiles form a triangle, so the cumulative pair count grows quadratically with high_block.
    bounds = {round(n_blocks * math.sqrt(i / n_slices)) for i in range(n_slices + 1)}
    for start, end in pairwise(sorted(bounds)):
        with scratch_scope(draft.spark):
            stored_slice = matrix.where(F.col("high_block").between(start, end - 1))
            tiled = refresh_slice(
                stored_slice, high_block.between(start, end - 1)
            ).withColumns(_tile_key_columns(MATRIX_BLOCKS))
            write_table(
                _encode_similarity(_cluster_by_tile(tiled)),
                draft.path("similarity"),
                append=True,
            )
    _finalize_matrix(
        draft, draft.read("similarity", _encode_similarity(tiled).schema), MATRIX_BLOCKS
    )


def _finalize_matrix(draft: Version, saved_matrix: DataFrame, n_blocks: int) -> None:
    draft.write(
        "neighbors",
        _cluster_by_item(
            neighbors.neighbor_lists_from_matrix(
                _decode_similarity(saved_matrix).drop(*_TILE, *_SUMS)
            )
        ),
    )
    draft.write_notes(
        n_blocks=n_blocks, has_sums=set(_SUMS) <= set(saved_matrix.columns)
    )


def _encode_similarity(matrix: DataFrame) -> DataFrame:
    """Move similarities to the 32-bit fixed-point column ``billionths`` where lossless, which is nearly always."""
    value = F.col("similarity")
    scaled = F.rint(value * 1e9).try_cast("int")
    billionths = F.when(scaled / 1e9 == value, scaled)
    return matrix.withColumn("billionths", billionths).withColumn(
        "similarity", F.when(F.isnull("billionths"), value)
    )


def _decode_similarity(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn(
        "similarity", F.coalesce(F.col("billionths") / 1e9, "similarity")
    ).drop("billionths")


def _read_matrix(version: Version, schema: str) -> DataFrame:
    return _decode_similarity(version.read("similarity", f"{schema}, billionths int"))


def _tile_key_columns(n_blocks: int) -> dict[str, Column]:
    blocks = [hash_bucket(n_blocks, item_col) for item_col in similarity.ITEM_PAIR_KEY]
    return {"low_block": F.least(*blocks), "high_block": F.greatest(*blocks)}


def _cluster_by_tile(tiled: DataFrame) -> DataFrame:
    return cluster_for_write(materialize(tiled), *_TILE, "item_1_id")


def _cluster_by_item(neighbor_lists: DataFrame) -> DataFrame:
    return cluster_for_write(neighbor_lists, "item_id")
