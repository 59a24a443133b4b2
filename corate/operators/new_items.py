"""Cold-start recommendations for unrated items, based on their genres and each user's genre preferences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.functions.arrays import make_struct
from corate.functions.numbers import SIMILARITY_DIGITS, round_half_up
from corate.kernels.sparse_scores import SearchConfig
from corate.operators.catalog import genre_means
from corate.operators.ratings import USER_ITEM_KEY, drop_incomplete_ratings, user_means
from corate.operators.requests import DEFAULT_LIMIT, DEFAULT_THRESHOLD
from corate.plans.joins import lookup_join
from corate.plans.ranking import top_k
from corate.plans.scratch import materialize, ensure_materialized
from corate.plans.sparse_search import search_candidates


def recommend_new_items(
    ratings: DataFrame,
    metadata: DataFrame,
    limit: int = DEFAULT_LIMIT,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return each user's top items among those that have no ratings and belong to a genre the user has rated.

    The score averages the user's mean rating in each of the item's distinct genres, falling back to the user's overall
    mean for unrated genres. Joining on a popular genre would pair most users with most new items, so a candidate search
    selects the few pairs to score. Ties are broken by ascending item id.
    """
    metadata = ensure_materialized(metadata)
    unrated = metadata.join(
        drop_incomplete_ratings(ratings).select("item_id").distinct(), "item_id", "anti"
    )
    items = materialize(
        unrated.select("item_id", "title", F.array_distinct("genres").alias("genres"))
    )
    overall_means = materialize(
        user_means(ratings).selectExpr("user_id", "average_rating AS base")
    )
    user_genre_means = materialize(genre_means(ratings, metadata).drop("n_ratings"))

    def make_entry(genre: Column, value: Column) -> Column:
        return make_struct(key=F.xxhash64(genre), value=value)

    genre_affinity = make_entry(F.col("genre"), F.col("average_rating") - F.col("base"))
    queries = user_genre_means.join(overall_means, "user_id").groupBy(
        F.col("user_id").alias("id"), "base"
    )
    queries = queries.agg(
        F.collect_list(genre_affinity).alias("entries"), F.lit(limit).alias("depth")
    )
    genre_weights = F.transform(
        "genres", lambda genre: make_entry(genre, 1 / F.size("genres"))
    )
    targets = items.select(F.col("item_id").alias("id"), genre_weights.alias("entries"))
    candidates = search_candidates(
        queries, targets, SearchConfig(SIMILARITY_DIGITS)
    ).selectExpr("id AS user_id", "match_id AS item_id")

    candidate_genres = lookup_join(
        lookup_join(candidates, overall_means, "user_id"),
        items.drop("title"),
        "item_id",
    )
    candidate_genres = candidate_genres.select(
        *USER_ITEM_KEY, "base", F.explode("genres").alias("genre")
    )
    genre_scores = lookup_join(
        candidate_genres, user_genre_means, ["user_id", "genre"], "left"
    )
    scores = genre_scores.groupBy(*USER_ITEM_KEY).agg(
        round_half_up(F.avg(F.coalesce("average_rating", "base"))).alias(
            "predicted_score"
        )
    )
    sort_order = [F.desc("predicted_score"), "item_id"]
    ranked = top_k(
        scores.where(F.col("predicted_score") >= threshold),
        ["user_id"],
        sort_order,
        limit,
        "item_rank",
    )
    return lookup_join(ranked, items.drop("genres"), "item_id").select(
        *USER_ITEM_KEY, "item_rank", "predicted_score", "title"
    )
