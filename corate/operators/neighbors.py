"""Item nearest neighbours and the neighbourhood model used for predictions."""

import math
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.functions.numbers import round_half_up
from corate.kernels.screens import TopKCandidateFilter, PairFilter, screened
from corate.operators.ratings import user_means
from corate.operators.similarity import (
    item_similarity,
    rating_cells,
    refreshable_similarity,
)
from corate.plans.ranking import top_k
from corate.plans.scratch import materialize
from corate.plans.tiles import Grid
from corate.sources.layout import key_pushdown_filter

N_NEIGHBORS = 5
# Predictions fill undefined similarities with this value, so they rank above negative ones.
UNDEFINED_SIMILARITY_FILL = 0.0
_CANDIDATE_COLUMN = "is_contender"


@dataclass(frozen=True)
class NeighborhoodModel:
    """The three materialized tables needed for predictions.

    An item's neighbours do not depend on the user, so ``neighbors`` replaces the full similarity matrix.
    """

    user_means: DataFrame
    cells: DataFrame
    neighbors: DataFrame

    def for_user(self, user_id: int) -> "NeighborhoodModel":
        """Filter the model to one user. The predicate is pushed down to the scans."""
        return self._where(F.col("user_id") == user_id)

    def for_users(self, users: DataFrame) -> "NeighborhoodModel":
        """Filter the model to a superset of the materialized ``users``. For a few users, little extra data is read."""
        return self._where(key_pushdown_filter(users, "user_id"))

    def _where(self, user_filter: Column) -> "NeighborhoodModel":
        return replace(
            self,
            user_means=self.user_means.where(user_filter),
            cells=self.cells.where(user_filter),
        )


def fit_neighborhood(ratings: DataFrame, k: int = N_NEIGHBORS) -> NeighborhoodModel:
    """Build a model directly from ratings, without materializing the similarity matrix."""
    means = materialize(user_means(ratings))
    return fit_neighborhood_from_cells(means, rating_cells(ratings, means), k)


def fit_neighborhood_from_cells(
    means: DataFrame, cells: DataFrame, k: int = N_NEIGHBORS
) -> NeighborhoodModel:
    """Build a model from materialized user means and rating cells."""
    return NeighborhoodModel(means, cells, materialize(neighbor_lists(cells, k)))


def nearest_items(
    cells: DataFrame, k: int = N_NEIGHBORS, undefined: float | None = None
) -> DataFrame:
    """Return each item's ``k`` most similar items as ``item_id, neighbor_id, neighbor_rank, similarity``.

    Undefined similarities are filled with ``undefined``, or dropped if it is None. Pairs that cannot reach the top
    ``k`` are pruned in the task that computes them, so the full matrix is neither materialized nor shuffled.
    """
    return rank_pairs(
        item_similarity(cells, _top_k_candidate_filter(k, undefined)), k, undefined
    )


def rank_pairs(
    similarity: DataFrame, k: int = N_NEIGHBORS, undefined: float | None = None
) -> DataFrame:
    """Return the same result as ``nearest_items`` from precomputed pair similarities."""
    filled = similarity.withColumn(
        "similarity", F.coalesce("similarity", F.lit(undefined))
    )
    edges = directed_edges(filled.where(F.isnotnull("similarity")))
    ranked = top_k(edges, ["item_id"], similarity_sort_order(), k, "neighbor_rank")
    return ranked.select("item_id", "neighbor_id", "neighbor_rank", "similarity")


def neighbor_lists(cells: DataFrame, k: int = N_NEIGHBORS) -> DataFrame:
    """Return one row per item with its ordered ``neighbors`` and ``similarity_sum``, the divisor of its predictions."""
    return _collect_neighbor_lists(nearest_items(cells, k, UNDEFINED_SIMILARITY_FILL))


def similarity_with_candidate_flags(
    cells: DataFrame,
    k: int = N_NEIGHBORS,
    grid: Grid | None = None,
    refreshable: bool = False,
) -> DataFrame:
    """Return the full similarity matrix, flagging the few candidate pairs that ``neighbor_lists_from_matrix`` needs."""
    similarity_fn = refreshable_similarity if refreshable else item_similarity
    return similarity_fn(
        cells,
        _top_k_candidate_filter(k, UNDEFINED_SIMILARITY_FILL),
        mark_as=_CANDIDATE_COLUMN,
        grid=grid,
    )


def neighbor_lists_from_matrix(
    similarity: DataFrame, k: int = N_NEIGHBORS
) -> DataFrame:
    """Build ``neighbor_lists`` from a materialized similarity matrix.

    Existing candidate flags are reused and must have been computed for this ``k``. Otherwise pairs are filtered here.
    """
    if _CANDIDATE_COLUMN in similarity.columns:
        candidates = similarity.where(_CANDIDATE_COLUMN)
    else:
        pair_filter = _top_k_candidate_filter(k, UNDEFINED_SIMILARITY_FILL)
        candidates = similarity.mapInArrow(
            partial(screened, screen=pair_filter), similarity.schema
        )
    return _collect_neighbor_lists(rank_pairs(candidates, k, UNDEFINED_SIMILARITY_FILL))


def similar_to(
    similarity: DataFrame,
    item_id: int,
    n: int = N_NEIGHBORS,
    threshold: float | None = None,
) -> DataFrame:
    """Return the ``n`` items most similar to ``item_id``, best first, optionally only those at or above ``threshold``."""
    item_pairs = similarity.where(
        (F.col("item_1_id") == item_id) | (F.col("item_2_id") == item_id)
    )
    meets_threshold = F.col("similarity") >= (
        -math.inf if threshold is None else threshold
    )
    edges = directed_edges(item_pairs.where(meets_threshold)).where(
        F.col("item_id") == item_id
    )
    return (
        edges.orderBy(*similarity_sort_order())
        .limit(n)
        .select("neighbor_id", "similarity")
    )


def neighbor_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two ``nearest_items`` results, returning the neighbours that entered, left or changed rank."""
    join_keys = ["item_id", "neighbor_id"]
    joined = old.select(*join_keys, F.col("neighbor_rank").alias("old_rank")).join(
        new.select(*join_keys, F.col("neighbor_rank").alias("new_rank")),
        join_keys,
        "full",
    )
    change_kind = (
        F.when(F.isnull("old_rank"), "entered")
        .when(F.isnull("new_rank"), "left")
        .otherwise("moved")
    )
    return joined.where(~F.col("old_rank").eqNullSafe(F.col("new_rank"))).withColumn(
        "change_kind", change_kind
    )


def directed_edges(similarity: DataFrame) -> DataFrame:
    """Emit each upper-triangle pair in both directions, so matching an item on either side becomes an equi-join."""
    both_directions = F.array(
        F.struct(
            F.col("item_1_id").alias("item_id"), F.col("item_2_id").alias("neighbor_id")
        ),
        F.struct(
            F.col("item_2_id").alias("item_id"), F.col("item_1_id").alias("neighbor_id")
        ),
    )
    return similarity.select(F.inline(both_directions), "similarity")


def similarity_sort_order() -> list[Column]:
    return [F.desc("similarity"), F.asc("neighbor_id")]


def _collect_neighbor_lists(ranked_neighbors: DataFrame) -> DataFrame:
    sorted_neighbors = F.sort_array(
        F.collect_list(F.struct("neighbor_rank", "neighbor_id", "similarity"))
    )
    return ranked_neighbors.groupBy("item_id").agg(
        F.transform(
            sorted_neighbors, lambda neighbor: neighbor.dropFields("neighbor_rank")
        ).alias("neighbors"),
        round_half_up(F.sum("similarity")).alias("similarity_sum"),
    )


def _top_k_candidate_filter(k: int, undefined: float | None) -> PairFilter:
    return TopKCandidateFilter(
        "similarity", k, null_as=-math.inf if undefined is None else undefined
    )
