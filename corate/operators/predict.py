"""Neighbourhood scores for selected user-item pairs.

A score is the user's mean plus the similarity-weighted average of the user's centred ratings of the item's neighbours.
It is not clipped to the rating scale, and it is null (*undefined*) where the weights sum to 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.functions.numbers import SCORE_DIGITS, round_half_up
from corate.operators.neighbors import (
    N_NEIGHBORS,
    NeighborhoodModel,
    directed_edges,
    similarity_sort_order,
)
from corate.operators.ratings import USER_ITEM_KEY, distinct_pairs
from corate.operators.similarity import ITEM_PAIR_KEY
from corate.plans.joins import many_to_many_join, lookup_join
from corate.plans.ranking import top_k
from corate.plans.scratch import materialize

# Number of 64-bit words in the bitmask of a user's rated items.
MASK_WORDS = 8


def score(
    weighted: str | Column = "weighted", divisor: str | Column = "divisor"
) -> Column:
    """Return the score expression. The input must include the user's ``average_rating``."""
    return round_half_up(
        F.col("average_rating") + F.try_divide(weighted, divisor), SCORE_DIGITS
    )


def weighted_sum(condition: Column | None = None) -> Column:
    """Sum similarity times centred rating, optionally only where ``condition`` holds. Unrated neighbours add 0."""
    term = F.col("similarity") * F.col("centered")
    return F.coalesce(
        F.sum(term if condition is None else F.when(condition, term)), F.lit(0.0)
    )


def with_neighbors(
    model: NeighborhoodModel, df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Explode each row into one row per neighbour of its item, with the user's rating of that neighbour, if any.

    Rows with an unknown user or an item without neighbours are dropped, or kept with nulls if ``how`` is "left".
    """
    with_means = lookup_join(
        df, model.user_means.select("user_id", "average_rating"), "user_id", how
    )
    edges = (
        lookup_join(with_means, model.neighbors, "item_id", how)
        .select(
            *with_means.columns,
            "similarity_sum",
            F.posexplode_outer("neighbors").alias("index", "neighbor"),
        )
        .select(
            *with_means.columns,
            "similarity_sum",
            (F.col("index") + 1).alias("neighbor_rank"),
            "neighbor.*",
        )
    )
    return lookup_join(
        edges, _as_neighbor_ratings(model.cells), ["user_id", "neighbor_id"], "left"
    )


def with_rated_neighbors(model: NeighborhoodModel, df: DataFrame) -> DataFrame:
    """Explode each row into one row per neighbour of its item that the user has rated, with that rating.

    A per-user bitmask of rated items acts as a single-hash Bloom filter that drops nearly all unrated neighbours
    before the shuffle. The join removes the remaining false positives.
    """
    word_sql = f"int(pmod(xxhash64({{}}) >> 6, {MASK_WORDS}))"
    bit_sql = "(1L << int(xxhash64({}) & 63))"
    item_bits = model.cells.selectExpr(
        "user_id",
        f"{word_sql.format('item_id')} AS word",
        f"{bit_sql.format('item_id')} AS bit",
    )
    mask_words = [F.expr(f"bit_or(if(word = {i}, bit, 0L))") for i in range(MASK_WORDS)]
    masks = materialize(
        item_bits.groupBy("user_id").agg(F.array(*mask_words).alias("mask"))
    )
    edges = (
        lookup_join(lookup_join(df, masks, "user_id"), model.neighbors, "item_id")
        .select(
            *df.columns,
            "mask",
            "similarity_sum",
            F.posexplode("neighbors").alias("index", "neighbor"),
        )
        .where(
            f"(mask[{word_sql.format('neighbor.neighbor_id')}] & {bit_sql.format('neighbor.neighbor_id')}) != 0"
        )
        .select(
            *df.columns,
            "similarity_sum",
            (F.col("index") + 1).alias("neighbor_rank"),
            "neighbor.*",
        )
    )
    return lookup_join(
        edges, _as_neighbor_ratings(model.cells), ["user_id", "neighbor_id"]
    )


def score_terms(
    model: NeighborhoodModel, df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the inputs of ``score`` to distinct rows: ``weighted``, ``divisor`` and ``average_rating``."""
    # Unrated neighbours contribute nothing, so drop them before aggregating. Keep rank 1 so the input row isn't lost.
    terms = with_neighbors(model, df, how).where(
        "centered IS NOT NULL OR coalesce(neighbor_rank, 1) = 1"
    )
    return terms.groupBy(*df.columns).agg(*score_aggregations())


def score_aggregations() -> list[Column]:
    """Return the aggregations that reduce a user-item pair's neighbour rows to the inputs of ``score``."""
    return [
        weighted_sum().alias("weighted"),
        F.max("similarity_sum").alias("divisor"),
        F.max("average_rating").alias("average_rating"),
    ]


def score_rows(model: NeighborhoodModel, df: DataFrame) -> DataFrame:
    """Add ``predicted_score`` to distinct user-item rows, dropping those the model cannot score."""
    return score_terms(model, df).select(*df.columns, score().alias("predicted_score"))


def predict_selected(model: NeighborhoodModel, pairs: DataFrame) -> DataFrame:
    """Score each distinct pair, even if already rated. Unrated neighbours count in the divisor and damp the score."""
    return score_rows(model, distinct_pairs(pairs))


def predict_rated_only(model: NeighborhoodModel, pairs: DataFrame) -> DataFrame:
    """Score each distinct pair, dividing only by the similarities of the ``n_rated`` neighbours that the user rated."""
    neighbors = with_neighbors(model, distinct_pairs(pairs))
    sums = neighbors.groupBy(*USER_ITEM_KEY).agg(
        F.count("centered").cast("int").alias("n_rated"),
        weighted_sum().alias("weighted"),
        round_half_up(
            F.sum(F.when(F.isnotnull("centered"), F.col("similarity")))
        ).alias("divisor"),
        F.max("average_rating").alias("average_rating"),
    )
    return sums.select(*USER_ITEM_KEY, "n_rated", score().alias("predicted_score"))


def predict_from_rated_neighbors(
    cells: DataFrame, similarity: DataFrame, pairs: DataFrame, k: int = N_NEIGHBORS
) -> DataFrame:
    """Score each distinct pair from the ``k`` items with the highest positive similarity among those the user rated.

    Pairs with no such item fall back to the user's mean. ``cells`` must be materialized. ``similarity`` is either a
    materialized matrix or one computed for just these pairs, which is far cheaper as it needs no materializing or joining.
    """
    positive_similarity = similarity.where("similarity > 0")
    user_stats = cells.groupBy("user_id").agg(
        F.count("*").alias("n_rated"), F.max("average_rating").alias("average_rating")
    )
    pairs_with_stats = lookup_join(
        distinct_pairs(pairs), materialize(user_stats), "user_id"
    )
    if "user_id" in similarity.columns:
        known_pairs = lookup_join(
            pairs_with_stats, materialize(cells.select("item_id").distinct()), "item_id"
        )
        neighbor_id = F.expr(
            "if(item_id = item_1_id, item_2_id, item_1_id) AS neighbor_id"
        )
        rated_neighbors = positive_similarity.select(
            *USER_ITEM_KEY, neighbor_id, "similarity", "centered"
        )
    else:
        edge_flags = cells.selectExpr("item_id", "0 AS edge").union(
            directed_edges(positive_similarity).selectExpr("item_id", "1")
        )
        item_degrees = materialize(
            edge_flags.groupBy("item_id").agg(F.sum("edge").alias("n_similar"))
        )
        known_pairs = materialize(
            lookup_join(pairs_with_stats, item_degrees, "item_id")
        )
        rated_neighbors = _join_rated_similar_items(
            known_pairs, cells, positive_similarity
        )

    top_neighbors = top_k(
        rated_neighbors, USER_ITEM_KEY, similarity_sort_order(), k, "neighbor_rank"
    )
    sums = top_neighbors.groupBy(*USER_ITEM_KEY).agg(
        F.count("*").cast("int").alias("n_neighbors"),
        weighted_sum().alias("weighted"),
        F.sum("similarity").alias("divisor"),
    )
    scored = known_pairs.join(sums, USER_ITEM_KEY, "left").fillna(
        {"n_neighbors": 0, "weighted": 0.0, "divisor": 1.0}
    )
    return scored.select(
        *USER_ITEM_KEY, "n_neighbors", score().alias("predicted_score")
    )


def explain(model: NeighborhoodModel, recommendations: DataFrame) -> DataFrame:
    """Return the neighbour ratings behind each recommendation and how much each adds to the user's mean."""
    rated_neighbors = with_rated_neighbors(
        model, recommendations.select(*USER_ITEM_KEY)
    )
    contribution = round_half_up(
        F.try_divide(F.col("similarity") * F.col("centered"), "similarity_sum")
    )
    return rated_neighbors.select(
        *USER_ITEM_KEY,
        "neighbor_id",
        "similarity",
        "neighbor_rating",
        contribution.alias("contribution"),
    )


def _join_rated_similar_items(
    pairs: DataFrame, cells: DataFrame, similarity: DataFrame
) -> DataFrame:
    """For each pair, intersect the user's ``n_rated`` rated items with the item's ``n_similar`` similar items.

    Each pair expands the smaller set and looks its entries up in the other. This limits join fan-out on skewed keys:
    neither a popular item's matrix row nor a heavy user's history is replicated for every pair that involves it.
    """
    history = _as_neighbor_ratings(cells).drop("neighbor_rating")
    history_is_shorter = F.col("n_rated") <= F.col("n_similar")
    pair_key_columns = {
        "item_1_id": F.least("item_id", "neighbor_id"),
        "item_2_id": F.greatest("item_id", "neighbor_id"),
    }
    history_rows = many_to_many_join(
        history, pairs.where(history_is_shorter).select(*USER_ITEM_KEY), "user_id"
    ).withColumns(pair_key_columns)
    matrix_rows = many_to_many_join(
        directed_edges(similarity),
        pairs.where(~history_is_shorter).select(*USER_ITEM_KEY),
        "item_id",
    )
    history_matches = lookup_join(history_rows, similarity, ITEM_PAIR_KEY).drop(
        *ITEM_PAIR_KEY
    )
    return history_matches.unionByName(
        lookup_join(matrix_rows, history, ["user_id", "neighbor_id"])
    )


def _as_neighbor_ratings(cells: DataFrame) -> DataFrame:
    return cells.selectExpr(
        "user_id", "item_id AS neighbor_id", "rating AS neighbor_rating", "centered"
    )
