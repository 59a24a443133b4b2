"""Batch neighbourhood-based recommendations.

A user's candidates are all unrated items that have neighbours. ``votes`` scores the candidates that can affect the
result, and this module ranks them.

In the *standard order*, null scores sort first and the limit is applied before the threshold, so null scores count
towards the limit. ``recommend_with_evidence`` and ``recommend_above_floor`` drop null scores before ranking instead.
In all functions, a limit or threshold of 0 or less is disabled.
"""

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.errors import UnknownUserError
from corate.operators import requests as request_rules
from corate.operators import votes
from corate.operators.neighbors import NeighborhoodModel
from corate.operators.ratings import USER_ITEM_KEY
from corate.operators.requests import DEFAULT_LIMIT, DEFAULT_THRESHOLD
from corate.plans.joins import lookup_join
from corate.plans.parallel import expand_positions
from corate.plans.ranking import rank_within, top_k
from corate.plans.scratch import materialize

LIST_COLUMNS = [*USER_ITEM_KEY, "item_rank", "predicted_score"]


def rank_scores(
    scores: DataFrame, limit: int = DEFAULT_LIMIT, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Rank scored user-item pairs into per-user recommendation lists in the standard order."""
    if threshold > 0:
        # Scores below the threshold rank last, so unlike null scores they can be filtered out before the limit.
        top_scores = _top_k_per_user(
            scores.where(
                F.isnull("predicted_score") | (F.col("predicted_score") >= threshold)
            ),
            limit,
        )
        scores = top_scores.where(F.isnotnull("predicted_score")).drop("item_rank")
    return _top_k_per_user(scores, limit)


def recommend(
    model: NeighborhoodModel,
    limit: int = DEFAULT_LIMIT,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Recommend unrated items to every user, in the standard order."""
    option_columns = {
        "depth": F.lit(_effective_limit(limit)),
        "threshold": F.lit(_effective_threshold(threshold)),
    }
    model_with_options = replace(
        model, user_means=model.user_means.withColumns(option_columns)
    )
    return rank_scores(votes.top_score_candidates(model_with_options), limit, threshold)


def recommend_to_user(
    model: NeighborhoodModel,
    user_id: int,
    limit: int = DEFAULT_LIMIT,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Recommend items to a single user.

    Raises ``UnknownUserError`` for an unknown user, unlike the batch functions, which return no rows for that user.
    """
    user_model = model.for_user(user_id)
    if user_model.user_means.isEmpty():
        raise UnknownUserError(
            f"user {user_id} has no ratings in the neighbourhood model"
        )
    return recommend(user_model, limit, threshold)


def answer_requests(model: NeighborhoodModel, requests: DataFrame) -> DataFrame:
    """Return recommendations for each request in the standard order, using its own limit and threshold.

    Each user's candidates are ranked once, using the largest limit and lowest threshold among that user's requests.
    """
    servable = _filter_servable_requests(model, requests)
    user_bounds = materialize(_aggregate_request_bounds(servable, ["user_id"]))
    cells = materialize(
        lookup_join(model.cells, user_bounds.select("user_id"), "user_id", "semi")
    )
    return _rank_for_requests(
        servable,
        votes.top_score_candidates(replace(model, user_means=user_bounds, cells=cells)),
        ["user_id"],
    )


def recommend_with_evidence(
    model: NeighborhoodModel,
    limit: int = DEFAULT_LIMIT,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return each user's top unrated items among those with a rated neighbour and a score that meets the threshold."""
    scores = votes.scores_with_evidence(
        model, _effective_limit(limit), _effective_threshold(threshold)
    )
    return _top_k_per_user(
        scores.where(F.col("predicted_score") >= _effective_threshold(threshold)), limit
    )


def recommend_above_floor(model: NeighborhoodModel, requests: DataFrame) -> DataFrame:
    """Return each request's top items with evidence, scored only from neighbours that meet its ``similarity_floor``."""
    group_keys = ["user_id", "similarity_floor"]
    floor = F.greatest("similarity_floor", F.lit(votes.MIN_SIMILARITY_FLOOR))
    servable = _filter_servable_requests(model, requests).withColumn(
        "similarity_floor", floor
    )
    scores = votes.scores_above_floors(
        model, _aggregate_request_bounds(servable, group_keys)
    )
    return _rank_for_requests(
        servable, scores.where(F.isnotnull("predicted_score")), group_keys
    )


def item_audience(
    model: NeighborhoodModel,
    limit: int = DEFAULT_LIMIT,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return each item's top users and audience size, the number of users predicted with evidence to like it."""
    limit = _effective_limit(limit)
    audience, audience_sizes = votes.audience_scores(
        model, limit, _effective_threshold(threshold)
    )
    top_users = top_k(
        audience,
        ["item_id"],
        [F.desc("predicted_score"), "user_id"],
        limit,
        "user_rank",
    )
    return top_users.join(audience_sizes, "item_id").select(
        "item_id", "user_id", "user_rank", "predicted_score", "audience_size"
    )


def exposure(model: NeighborhoodModel, recommendations: DataFrame) -> DataFrame:
    """Compare how often each rated item is recommended with how many users rated it."""
    recommendation_stats = materialize(
        recommendations.groupBy("item_id").agg(
            F.count("*").alias("n_lists"),
            F.count_if(F.col("item_rank") == 1).alias("n_first"),
            F.avg("predicted_score").alias("average_score"),
        )
    )
    n_lists_served = recommendation_stats.agg(F.sum("n_first")).first()[0] or 0
    rater_counts = model.cells.groupBy("item_id").agg(F.count("*").alias("n_raters"))
    list_share = F.try_divide("n_lists", F.lit(n_lists_served)).alias("list_share")
    item_stats = rater_counts.join(recommendation_stats, "item_id", "left").fillna(
        0, ["n_lists", "n_first"]
    )
    return item_stats.select(
        "item_id", "n_raters", "n_lists", "n_first", list_share, "average_score"
    )


def _effective_limit(limit: int) -> int:
    return limit if limit > 0 else request_rules.UNLIMITED


def _effective_threshold(threshold: float) -> float:
    return threshold if threshold > 0 else -math.inf


def _score_sort_order() -> list[Column]:
    return [F.desc_nulls_first("predicted_score"), F.asc("item_id")]


def _top_k_per_user(scores: DataFrame, limit: int) -> DataFrame:
    return top_k(
        scores, ["user_id"], _score_sort_order(), _effective_limit(limit), "item_rank"
    ).select(*LIST_COLUMNS)


def _filter_servable_requests(
    model: NeighborhoodModel, requests: DataFrame
) -> DataFrame:
    valid_requests = request_rules.with_defaults(requests).where(
        request_rules.has_valid_user()
    )
    return materialize(
        lookup_join(
            valid_requests,
            model.user_means.select("user_id", "average_rating"),
            "user_id",
        )
    )


def _aggregate_request_bounds(requests: DataFrame, group_keys: list[str]) -> DataFrame:
    """Return the user's mean, the largest requested ``depth`` and the lowest requested ``threshold`` per group."""
    lowest_threshold = F.when(F.count("threshold") == F.count("*"), F.min("threshold"))
    return requests.groupBy(*group_keys, "average_rating").agg(
        F.max("result_limit").alias("depth"), lowest_threshold.alias("threshold")
    )


def _rank_for_requests(
    requests: DataFrame, candidates: DataFrame, group_keys: list[str]
) -> DataFrame:
    """Rank the candidates once per group, then apply each request's limit and threshold to that ranking."""
    ranking = materialize(
        rank_within(candidates, group_keys, _score_sort_order(), "position")
    )
    candidate_counts = ranking.groupBy(*group_keys).agg(
        F.count("*").alias("length"),
        F.count_if(F.isnull("predicted_score")).alias("n_undefined"),
    )
    positions = expand_positions(
        lookup_join(requests, candidate_counts, group_keys),
        F.least("result_limit", "length"),
        "position",
    )
    results = lookup_join(positions, ranking, [*group_keys, "position"]).where(
        request_rules.meets_threshold("predicted_score")
    )
    rank = F.col("position") - F.when(F.isnull("threshold"), 0).otherwise(
        F.col("n_undefined")
    )
    return results.withColumn("item_rank", rank.cast("int")).select(
        "request_id", *LIST_COLUMNS
    )
