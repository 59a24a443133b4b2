"""Estimates for sizing a build and choosing its caps and thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.operators.ratings import rated_pairs
from corate.operators.similarity import sampled_similarity
from corate.plans.joins import lookup_join
from corate.plans.scratch import materialize

PERCENTILES = (10, 50, 90, 95, 99)
# 2**11 registers give a HyperLogLog sketch a standard error of 2.3%.
_SKETCH_BITS = 11
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000
# At this sample size the standard error of a rank is below 0.0004, which keeps the total error within 0.002.
N_SAMPLED_PAIRS = 1_600_000


def estimate_model_size(ratings: DataFrame) -> DataFrame:
    """Count the users, items, cells, co-ratings and similarity rows of a build, in time linear in the ratings.

    Only ``n_item_pairs`` is approximate. An item's matrix row is the union of its raters' histories, so merging their
    HyperLogLog sketches estimates the row's cardinality without generating any pairs (Cohen, 1997).
    """
    pairs = materialize(rated_pairs(ratings))
    sketch = F.hll_sketch_agg("item_id", _SKETCH_BITS)
    user_sketches = materialize(
        pairs.groupBy("user_id").agg(
            F.count("*").alias("length"), sketch.alias("history")
        )
    )
    n_users, n_rated_pairs, n_coratings = user_sketches.selectExpr(
        "count(*)",
        "coalesce(sum(length), 0)",
        "coalesce(sum(length * (length - 1) div 2), 0)",
    ).first()
    neighbor_counts = (
        lookup_join(pairs, user_sketches.select("user_id", "history"), "user_id")
        .groupBy("item_id")
        .agg(
            (F.hll_sketch_estimate(F.hll_union_agg("history")) - 1).alias("n_partners")
        )
    )
    return neighbor_counts.selectExpr(
        f"{n_users}L AS n_users",
        "count(*) AS n_items",
        f"{n_rated_pairs}L AS n_rated_pairs",
        f"{n_coratings}L AS n_coratings",
        "coalesce(sum(n_partners) div 2, 0) AS n_item_pairs",
    )


def model_quantiles(
    cells: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    n_pairs: int = N_SAMPLED_PAIRS,
) -> DataFrame:
    """Estimate quantiles of ratings per user, ratings per item and non-null similarity, using mergeable sketches.

    However large the full matrix is, only a uniform sample of ``n_pairs`` to ``2 * n_pairs`` of its rows is computed.
    """
    similarity = sampled_similarity(
        cells, max(estimate_model_size(cells).first()["n_item_pairs"] // n_pairs, 1)
    )
    values_by_metric = {
        "ratings_per_user": cells.groupBy("user_id").agg(
            F.sum("n_rows").cast("double").alias("value")
        ),
        "ratings_per_item": cells.groupBy("item_id").agg(
            F.sum("n_rows").cast("double").alias("value")
        ),
        "similarity": similarity.selectExpr("similarity AS value"),
    }
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    quantile_structs = F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "estimate")
    per_user, per_item, per_pair = (
        df.agg(estimates.alias("estimate")).select(
            F.lit(metric).alias("metric"), F.inline(quantile_structs)
        )
        for metric, df in values_by_metric.items()
    )
    return per_user.union(per_item).union(per_pair)
