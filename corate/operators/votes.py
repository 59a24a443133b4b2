"""Score all of a user's candidate items at once, without a cross join between users and the catalogue.

Each rating contributes a *vote* to every item that lists the rated item as a neighbour, and an item's votes are
aggregated into its score. Items without votes all get the same score (the user's mean or null), so only the first few
can appear in a top-N list. For hub items, which would generate too many votes, ``hubs`` selects the relevant ones.

Votes are aggregated within user partitions (``lanes``). They are only produced as join rows for items that list a hub,
and for users with too many votes for a single task.
"""

import math
import sys
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.functions.numbers import SCORE_DIGITS, round_half_up
from corate.kernels.sparse_scores import COUNT_MARGIN
from corate.operators.hubs import MIN_LISTINGS, Hubs, similarity_sum_above_floor
from corate.operators.neighbors import NeighborhoodModel
from corate.operators.predict import score, score_aggregations
from corate.operators.ratings import USER_ITEM_KEY
from corate.plans.joins import many_to_many_join, lookup_join
from corate.plans.lanes import Lanes
from corate.plans.parallel import expand_positions
from corate.plans.ranking import number_rows
from corate.plans.scratch import materialize

# Finite substitute for a similarity floor of minus infinity; it selects the same neighbours.
MIN_SIMILARITY_FLOOR = -sys.float_info.max
# A user's load is their rating count, where a rating of a frequently listed item counts once per listing.
MAX_LOAD_IN_LANE = 200_000
# Number of positions in the default item order (used for items without votes) that are replicated to every lane.
BLANKS_PER_LANE = 65_536


def opinions(cells: DataFrame) -> DataFrame:
    """Return the ratings side of the vote join, keyed by ``neighbor_id``."""
    return cells.selectExpr(
        "user_id", "item_id AS neighbor_id", "centered", "average_rating"
    )


def links(neighbors: DataFrame) -> DataFrame:
    """Materialize the edge side of the vote join: one row per ``neighbor_id`` and ``item_id`` that lists it.

    Each item also gets a self-edge flagged ``is_rated``, so aggregation can drop rated items without another join.
    """
    self_edge = F.struct(
        F.col("item_id").alias("neighbor_id"),
        F.lit(None).cast("double").alias("similarity"),
    )
    edges = neighbors.select(
        "*", F.inline(F.array_append("neighbors", self_edge))
    ).drop("neighbors")
    return materialize(edges.withColumn("is_rated", F.isnull("similarity")))


def clear_zero_sum_lists(neighbors: DataFrame) -> DataFrame:
    """Empty the neighbour lists whose similarities sum to 0, since those items' scores are always undefined."""
    return neighbors.withColumn(
        "neighbors", F.expr("if(similarity_sum = 0, array(), neighbors)")
    )


def aggregate_votes(
    votes: DataFrame, group_keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Aggregate votes into a ``predicted_score`` for each unrated item."""
    return (
        _sum_votes(votes, group_keys)
        .where(~F.col("is_rated"))
        .select(*group_keys, "item_id", "predicted_score")
    )


def scores_with_evidence(
    model: NeighborhoodModel, limit: int, threshold: float = -math.inf
) -> DataFrame:
    """Return non-null scores for unrated items that have a rated neighbour.

    The result includes at least each user's top ``limit`` scores that meet ``threshold``, and may include more.
    """
    votes, hubs = _votes_with_evidence(model)
    lanes, join_scores = _evidence_without_hubs(model, hubs, limit, threshold)
    if hubs:
        join_scores.append(
            aggregate_votes(
                hubs.complete_lists(
                    votes, model.user_means.withColumn("depth", F.lit(limit))
                )
            )
        )
    return reduce(DataFrame.union, join_scores, lanes.leading())


def scores_above_floors(model: NeighborhoodModel, users: DataFrame) -> DataFrame:
    """Compute ``scores_with_evidence`` using only the neighbours that meet a minimum similarity.

    ``users`` has distinct ``user_id, similarity_floor`` rows, with the ``average_rating`` and the requested ``depth``.
    """
    group_keys = ["user_id", "similarity_floor"]
    lists, hubs = _split_off_hubs(
        model, model.neighbors.withColumn("similarities", F.col("neighbors.similarity"))
    )
    is_eligible = F.col("is_rated") | (F.col("similarity") >= F.col("similarity_floor"))
    ratings = many_to_many_join(
        opinions(model.cells), users.select(*group_keys), "user_id"
    )
    votes = many_to_many_join(ratings, links(lists), "neighbor_id").where(is_eligible)
    votes = hubs.complete_lists(votes, users).where(is_eligible) if hubs else votes
    return aggregate_votes(
        votes.withColumn(
            "similarity_sum",
            similarity_sum_above_floor("similarities", "similarity_floor"),
        ),
        group_keys,
    )


def audience_scores(
    model: NeighborhoodModel, limit: int, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return at least the top ``limit`` scores for each item, and each item's audience size.

    Both cover only scores that are based on a rated neighbour and meet ``threshold``.
    """
    votes, hubs = _votes_with_evidence(model)
    lanes, join_scores = _evidence_without_hubs(model, hubs, limit, threshold)
    scores = materialize(
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            join_scores,
            lanes.keenest(),
        )
    )
    scores = scores.where(F.col("predicted_score") >= threshold).fillna({"n_users": 1})
    members = scores.select(*USER_ITEM_KEY, "predicted_score")
    sizes = scores.groupBy("item_id").agg(F.sum("n_users").alias("audience_size"))
    if not hubs:
        return members, sizes
    hub_members, hub_sizes = _audience_scores_with_hubs(
        model, votes, hubs, limit, threshold
    )
    return members.union(hub_members), sizes.union(hub_sizes)


def _audience_scores_with_hubs(
    model: NeighborhoodModel, votes: DataFrame, hubs: Hubs, limit: int, threshold: float
) -> tuple[DataFrame, DataFrame]:
    meets_threshold = F.col("predicted_score") >= threshold
    scale = 10**SCORE_DIGITS
    min_raw_score = (
        (math.ceil(round(threshold * scale, 3)) - 0.5) / scale
        if math.isfinite(threshold)
        else threshold
    )
    votes, counts = hubs.complete_audiences(
        votes, model.user_means, limit, min_raw_score
    )
    hub_vote_sum = F.sum(
        F.when(F.col("is_hub"), F.col("similarity") * F.col("centered"))
    ).alias("of_hubs")
    pairs = materialize(_sum_votes(votes, ["user_id"], hub_vote_sum))
    is_member = ~F.col("is_rated") & meets_threshold
    # The hub search counted each pair using hub votes only; correct its counts with the fully scored pairs.
    was_counted = (
        F.col("average_rating") + F.try_divide("of_hubs", "divisor")
        >= min_raw_score + COUNT_MARGIN
    )
    corrections = pairs.groupBy("item_id").agg(
        F.count_if(is_member) - F.count_if(was_counted)
    )
    sizes = (
        counts.union(corrections)
        .groupBy("item_id")
        .agg(F.sum("n_counted").alias("audience_size"))
    )
    return pairs.where(is_member).select(*USER_ITEM_KEY, "predicted_score"), sizes


def top_score_candidates(model: NeighborhoodModel) -> DataFrame:
    """Return scores that include each user's top ``depth`` unrated items, nulls first, down to ``threshold``.

    ``model.user_means`` must have both of those columns. Items without votes have the same default order for every
    user: undefined scores first, then by id. The first few items in that order get a blank (placeholder) vote, which
    scores them without affecting any real votes. Items that list a hub are handled by the hub search instead.
    """
    votes, hubs = _votes_with_evidence(model)
    default_order = [F.col("similarity_sum") != 0, F.col("item_id")]
    ordered_items, n_items = number_rows(
        _lists_without_hubs(model, hubs), default_order, "position"
    )
    targets = links(ordered_items)

    # Without votes, a defined score equals the user's mean, so skip those items when the mean is below the threshold.
    n_undefined = model.neighbors.where("similarity_sum = 0").count()
    is_mean_below_threshold = round_half_up(
        F.col("average_rating"), SCORE_DIGITS
    ) < F.col("threshold")
    max_position = F.when(is_mean_below_threshold, n_undefined).otherwise(n_items)

    lanes, overflow_model = _assign_lanes(model, targets, max_position)
    scores = lanes.leading()
    if overflow_model:
        # Blank votes use the same join as real votes, with a position as the join key instead of the rated neighbour.
        scan_depth = F.least("reach", max_position).alias("reach")
        users = materialize(
            _with_scan_depth(overflow_model, targets, n_items).select(
                "user_id", "average_rating", scan_depth
            )
        )
        blanks = expand_positions(users, F.col("reach"), "neighbor_id")
        positions = ordered_items.selectExpr(
            "position AS neighbor_id", "item_id", "similarity_sum", "false AS is_rated"
        )
        ratings = _union_blank_votes(
            opinions(overflow_model.cells), blanks.drop("reach")
        )
        overflow_votes = many_to_many_join(
            ratings,
            _union_blank_votes(targets, positions),
            ["is_blank", "neighbor_id"],
            then_by="user_id",
        )
        scores = scores.union(aggregate_votes(overflow_votes))
    return (
        scores.union(
            aggregate_votes(
                hubs.complete_lists(votes, model.user_means, needs_evidence=False)
            )
        )
        if hubs
        else scores
    )


def _evidence_without_hubs(
    model: NeighborhoodModel, hubs: Hubs | None, depth: int, threshold: float
) -> tuple[Lanes, list[DataFrame]]:
    """For items that list no hub, return the lanes and the join-based scores of any users too large for a lane."""
    users = model.user_means.withColumns(
        {"depth": F.lit(depth), "threshold": F.lit(threshold)}
    )
    targets = links(_lists_without_hubs(model, hubs))
    lanes, overflow_model = _assign_lanes(replace(model, user_means=users), targets)
    return lanes, (
        [
            aggregate_votes(
                many_to_many_join(
                    opinions(overflow_model.cells), targets, "neighbor_id"
                )
            )
        ]
        if overflow_model
        else []
    )


def _assign_lanes(
    model: NeighborhoodModel, targets: DataFrame, max_position: Column | None = None
) -> tuple[Lanes, NeighborhoodModel | None]:
    """Partition users into lanes, and return the lanes plus a model of the users too large for one, if any.

    A user's blank votes cover ``depth`` positions plus one per real vote for a leading position, capped at
    ``max_position``.
    """
    if max_position is None:
        targets = targets.withColumn("position", F.lit(None).cast("bigint"))
        max_position = F.lit(0)
    is_in_prefix = F.col("position") <= BLANKS_PER_LANE
    item_counts = targets.groupBy(F.col("neighbor_id").alias("item_id")).agg(
        F.count_if(is_in_prefix).alias("n_early"),
        F.when(F.count("*") > MIN_LISTINGS, F.count("*")).alias("load"),
    )
    relevant_counts = materialize(item_counts.where("n_early > 0 OR load IS NOT NULL"))
    rated_items = lookup_join(
        model.cells.select(*USER_ITEM_KEY), relevant_counts, "item_id", "left"
    ).fillna({"load": 1})
    user_totals = rated_items.groupBy("user_id").agg(
        F.sum("n_early").alias("n_early"), F.sum("load").alias("load")
    )
    users = model.user_means.join(user_totals, "user_id", "left").fillna(
        0, ["n_early", "load"]
    )
    scan_depth = F.least(
        F.least("depth", max_position) + F.col("n_early"), max_position
    ).alias("reach")
    users = materialize(
        users.select(
            "user_id", "average_rating", "depth", "threshold", "load", scan_depth
        )
    )

    fits_in_lane = (F.col("load") <= MAX_LOAD_IN_LANE) & (
        F.col("reach") <= BLANKS_PER_LANE
    )
    total_load, n_overflow_users = users.agg(
        F.sum(F.when(fits_in_lane, F.col("load"))), F.count_if(~fits_in_lane)
    ).first()
    cells, overflow_model = model.cells, None
    if n_overflow_users:
        overflow_users = materialize(users.where(~fits_in_lane).drop("load", "reach"))
        overflow_ids = overflow_users.select("user_id")
        overflow_model = replace(
            model,
            user_means=overflow_users,
            cells=materialize(lookup_join(cells, overflow_ids, "user_id", "semi")),
        )
        cells = lookup_join(cells, overflow_ids, "user_id", "anti")
    blanks = targets.where(F.col("is_rated") & is_in_prefix)
    return (
        Lanes.of(
            users.where(fits_in_lane), opinions(cells), total_load or 0, targets, blanks
        ),
        overflow_model,
    )


def _sum_votes(
    votes: DataFrame, group_keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    sums = votes.groupBy(*group_keys, "item_id").agg(
        *score_aggregations(), F.max("is_rated").alias("is_rated"), *extra_aggs
    )
    return sums.withColumn("predicted_score", score())


def _split_off_hubs(
    model: NeighborhoodModel, lists: DataFrame
) -> tuple[DataFrame, Hubs | None]:
    hubs = Hubs.of(replace(model, neighbors=lists))
    return hubs.others if hubs else lists, hubs


def _votes_with_evidence(
    model: NeighborhoodModel,
) -> tuple[DataFrame, Hubs] | tuple[None, None]:
    """Return the non-hub votes for items that list a hub, and the hubs, or ``(None, None)`` if there are no hubs."""
    lists, hubs = _split_off_hubs(model, clear_zero_sum_lists(model.neighbors))
    return (
        hubs
        and many_to_many_join(
            opinions(model.cells), links(lists.where("lists_hub")), "neighbor_id"
        ),
        hubs,
    )


def _lists_without_hubs(model: NeighborhoodModel, hubs: Hubs | None) -> DataFrame:
    return (
        hubs.others.where("NOT lists_hub")
        if hubs
        else clear_zero_sum_lists(model.neighbors)
    )


def _with_scan_depth(
    model: NeighborhoodModel, targets: DataFrame, n_items: int
) -> DataFrame:
    """Add ``reach``: how far to scan the default item order to find ``depth`` items without a vote from the user.

    It equals ``depth`` plus the user's vote count in a prefix of the order long enough to hold both. Votes are counted
    once per item for a few prefix lengths, then summed over each user's rated items, so no vote rows are generated.
    """
    prefix_lengths = [
        4**power for power in range(2, 32) if 4 ** (power - 1) < n_items or power == 2
    ]
    count_cols = [f"within_{length}" for length in prefix_lengths]
    count_aggs = [
        F.expr(f"count_if(position <= {length}) AS {name}")
        for length, name in zip(prefix_lengths, count_cols)
    ]
    item_counts = targets.groupBy(F.col("neighbor_id").alias("item_id")).agg(
        *count_aggs
    )
    rated_items = lookup_join(
        model.cells.select(*USER_ITEM_KEY), item_counts, "item_id"
    )
    user_counts = rated_items.groupBy("user_id").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    depth = f"least(depth, {n_items}L)"
    when_clauses = " ".join(
        f"WHEN {depth} + {name} <= {length} THEN {name}"
        for length, name in zip(prefix_lengths, count_cols)
    )
    scan_depth = F.expr(
        f"{depth} + CASE {when_clauses} ELSE coalesce({count_cols[-1]}, 0) END"
    )
    return model.user_means.join(user_counts, "user_id", "left").withColumn(
        "reach", scan_depth
    )


def _union_blank_votes(real_df: DataFrame, blank_df: DataFrame) -> DataFrame:
    real_df = real_df.withColumn("is_blank", F.lit(False))
    blank_df = blank_df.withColumn("is_blank", F.lit(True))
    return real_df.unionByName(blank_df, allowMissingColumns=True)
