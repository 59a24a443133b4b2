"""Baseline predictors and rankings, used to benchmark models and to serve cold-start users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.metrics import mae, rmse
from corate.functions.numbers import round_half_up
from corate.operators import requests as request_rules
from corate.operators.ratings import (
    USER_ITEM_KEY,
    drop_incomplete_ratings,
    item_means,
    mean_rating,
    union_entities,
    user_means,
)
from corate.operators.requests import DEFAULT_LIMIT
from corate.operators.splits import Split
from corate.plans.joins import lookup_join, prepare_lookup_join
from corate.plans.parallel import expand_positions
from corate.plans.ranking import number_rows, top_k
from corate.plans.scratch import materialize

# Number of pseudo-ratings at the global mean (Bayesian average), so that a few extreme ratings don't dominate.
DAMPING = 10
# Number of iterations to run as one query before materializing the result to truncate the lineage.
_ITERATIONS_PER_QUERY = 3


def damped_scores(ratings: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Return ``item_id, damped_score``: each item's mean rating, shrunk towards the global mean."""
    damped_mean = (F.sum("rating") + damping * mean_rating(ratings)) / (
        F.count("*") + damping
    )
    return (
        drop_incomplete_ratings(ratings)
        .groupBy("item_id")
        .agg(round_half_up(damped_mean).alias("damped_score"))
    )


def cold_start_lists(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Recommend the top-rated items to users without ratings, applying each request's limit and threshold."""
    ranked_items, n_items = number_rows(
        damped_scores(ratings), [F.desc("damped_score"), "item_id"], "position"
    )
    known_users = drop_incomplete_ratings(ratings).select("user_id").distinct()
    cold_start_requests = lookup_join(
        request_rules.with_defaults(requests), known_users, "user_id", "anti"
    )
    positions = expand_positions(
        cold_start_requests, F.least("result_limit", F.lit(n_items)), "position"
    )
    recommendations = lookup_join(positions, ranked_items, "position").where(
        request_rules.meets_threshold("damped_score")
    )
    return recommendations.select(
        "request_id",
        "item_id",
        F.col("position").cast("int").alias("item_rank"),
        "damped_score",
    )


def most_rated_lists(
    pairs: DataFrame, users: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Recommend the most-rated items each user has not rated. ``pairs`` must hold distinct rated user-item pairs."""
    ranked_items, n_items = number_rows(
        pairs.groupBy("item_id").count(), [F.desc("count"), "item_id"], "position"
    )
    user_counts = users.select("user_id").join(
        pairs.groupBy("user_id").count(), "user_id", "left"
    )
    n_candidates = F.least(F.coalesce("count", F.lit(0)) + limit, F.lit(n_items))
    candidates = lookup_join(
        expand_positions(user_counts, n_candidates, "position"),
        ranked_items.drop("count"),
        "position",
    )
    unrated = lookup_join(
        candidates, pairs.select(*USER_ITEM_KEY), USER_ITEM_KEY, "anti"
    )
    return top_k(unrated, ["user_id"], ["position"], limit, "item_rank").select(
        *USER_ITEM_KEY, "item_rank"
    )


def compare_baselines(split: Split) -> DataFrame:
    """Return the test MAE and RMSE of the global, user and item mean predictors, fitted on the known ratings."""
    global_mean = mean_rating(split.known)
    predictions = split.test.withColumn("global_mean", global_mean)
    for name, key, compute_means in (
        ("user_mean", "user_id", user_means),
        ("item_mean", "item_id", item_means),
    ):
        predictions = lookup_join(
            predictions,
            compute_means(split.known).select(key, F.col("average_rating").alias(name)),
            key,
            "left",
        )
    reports = [
        F.struct(
            F.lit(name).alias("predictor"),
            F.count("*").alias("n_test"),
            F.count_if(F.isnull(name) & F.lit(name != "global_mean")).alias(
                "n_fallback"
            ),
            mae(F.coalesce(name, global_mean)).alias("mae"),
            rmse(F.coalesce(name, global_mean)).alias("rmse"),
        )
        for name in ("global_mean", "user_mean", "item_mean")
    ]
    return predictions.agg(F.array(*reports).alias("reports")).select(
        F.inline("reports")
    )


def fit_biases(
    ratings: DataFrame, sweeps: int = 10, damping: float = DAMPING
) -> DataFrame:
    """Fit item and user biases as damped offsets from the global mean, using alternating updates with items first."""
    deviation = F.sum("rating") - F.count("*") * mean_rating(ratings)
    pair_stats = materialize(
        drop_incomplete_ratings(ratings)
        .groupBy(*USER_ITEM_KEY)
        .agg(F.count("*").alias("n"), deviation.alias("deviation"))
    )
    bias = F.sum(F.col("deviation") - F.col("n") * F.col("bias")) / (
        F.sum("n") + damping
    )

    def update_biases(key: str, with_other_bias: DataFrame) -> DataFrame:
        return with_other_bias.groupBy(key).agg(
            F.sum("n").alias("n_ratings"), bias.alias("bias")
        )

    # Materialize the first sweep to get the size of both bias tables, which is the same in every sweep.
    item_biases = materialize(
        update_biases("item_id", pair_stats.withColumn("bias", F.lit(0.0)))
    )
    join_item_biases = prepare_lookup_join(pair_stats, item_biases, "item_id")
    user_biases = materialize(update_biases("user_id", join_item_biases(item_biases)))
    join_user_biases = prepare_lookup_join(pair_stats, user_biases, "user_id")
    for sweep in range(2, sweeps + 1):
        item_biases = update_biases("item_id", join_user_biases(user_biases))
        if (sweeps - sweep) % _ITERATIONS_PER_QUERY == 0:
            item_biases = materialize(item_biases)
        user_biases = update_biases("user_id", join_item_biases(item_biases))
    return union_entities(user_biases, item_biases).withColumn(
        "bias", round_half_up(F.col("bias"))
    )
