"""Skew handling for *hubs*: popular items that appear in many other items' neighbour lists.

A *vote* is one neighbour rating's contribution to a user-item score. Joining every rater of a hub to every item that
lists it would approach a cross join of users and items. Hub votes are therefore generated only for pairs that can
affect the result: those with a non-hub vote, and the top candidates among the rest, found by a search over the sparse
hub weights. The number of hubs is unbounded. All scores are then aggregated from their votes in the same way, so the
choice of hubs affects performance but not results.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.functions.arrays import make_struct
from corate.functions.numbers import SCORE_DIGITS, round_half_up
from corate.functions.vectors import total
from corate.kernels.sparse_scores import SearchConfig
from corate.operators.neighbors import NeighborhoodModel
from corate.plans.joins import lookup_join
from corate.plans.scratch import materialize
from corate.plans.sparse_search import search_candidates

# A hub appears in at least MIN_LISTINGS neighbour lists and has at least MIN_RATERS raters. For any other item, one of
# these thresholds bounds the fan-out per rating or per listing, so the total vote count is linear in the model size.
MIN_LISTINGS = 200
MIN_RATERS = 500


def similarity_sum_above_floor(similarities_col: str, floor_col: str) -> Column:
    """Return the score divisor: the sum of the neighbour similarities at or above the floor."""
    return round_half_up(
        total(
            F.filter(
                similarities_col, lambda similarity: similarity >= F.col(floor_col)
            )
        )
    )


@dataclass(frozen=True)
class Hubs:
    """A model's neighbour lists, split into non-hub ``neighbors`` and ``hubs``, and the ratings of those hubs."""

    lists: DataFrame
    opinions: DataFrame

    @classmethod
    def of(cls, model: NeighborhoodModel) -> "Hubs | None":
        """Detect the model's hubs, returning None if there are none."""
        edges = model.neighbors.select(
            "item_id", F.explode("neighbors.neighbor_id").alias("neighbor_id")
        )
        frequent_neighbors = (
            edges.groupBy("neighbor_id")
            .count()
            .where(F.col("count") >= MIN_LISTINGS)
            .drop("count")
        )
        if frequent_neighbors.isEmpty():
            return None
        ratings = model.cells.selectExpr(
            "user_id", "item_id AS neighbor_id", "centered"
        )
        rater_counts = (
            lookup_join(ratings, frequent_neighbors, "neighbor_id", "semi")
            .groupBy("neighbor_id")
            .count()
        )
        hub_ids = materialize(
            rater_counts.where(F.col("count") >= MIN_RATERS).drop("count")
        )
        if hub_ids.isEmpty():
            return None
        hub_edges = lookup_join(edges, hub_ids, "neighbor_id", "semi")
        hub_ids_by_item = hub_edges.groupBy("item_id").agg(
            F.collect_set("neighbor_id").alias("ids")
        )
        hubs = F.filter(
            "neighbors", lambda entry: F.array_contains("ids", entry["neighbor_id"])
        )
        split_columns = {
            "hubs": hubs,
            "neighbors": F.array_except("neighbors", hubs),
            "lists_hub": F.isnotnull("ids"),
        }
        lists = (
            model.neighbors.join(hub_ids_by_item, "item_id", "left")
            .withColumns(split_columns)
            .drop("ids")
        )
        return cls(
            materialize(lists),
            materialize(lookup_join(ratings, hub_ids, "neighbor_id", "semi")),
        )

    @property
    def others(self) -> DataFrame:
        """The neighbour lists without hubs. Votes derived from them must keep the ``lists_hub`` flag."""
        return self.lists.drop("hubs")

    def complete_lists(
        self, votes: DataFrame, users: DataFrame, needs_evidence: bool = True
    ) -> DataFrame:
        """Add the hub votes needed for the top ``depth`` items of each ``user_id, average_rating, depth`` row."""
        keys = (
            ["user_id", "similarity_floor"]
            if "similarity_floor" in users.columns
            else ["user_id"]
        )
        votes = materialize(votes)
        users = materialize(users.select(*keys, "average_rating", "depth"))
        how = "inner" if needs_evidence else "left"
        queries = _extend_search_depth(users, votes, keys).join(
            self._user_entries(), "user_id", how
        )
        queries = queries.withColumnsRenamed(
            {"user_id": "id", "average_rating": "base", "similarity_floor": "level"}
        )
        items = self._listing() if len(keys) == 1 else self._listing_by_floor()
        candidates = search_candidates(
            queries,
            _with_hub_weights(items),
            SearchConfig(SCORE_DIGITS, needs_evidence),
        )
        return self._with_hub_votes(
            votes,
            candidates.toDF("user_id", "similarity_floor", "item_id", "_"),
            users,
            keys,
        )

    def complete_audiences(
        self, votes: DataFrame, users: DataFrame, limit: int, count_from: float
    ) -> tuple[DataFrame, DataFrame]:
        """Add the hub votes needed for each item's top ``limit`` users.

        Also returns ``item_id, n_counted`` rows: the number of users whose hub-only score clearly reaches ``count_from``.
        """
        votes = materialize(votes)
        users = users.select("user_id", "average_rating")
        queries = _with_hub_weights(
            _extend_search_depth(
                self._listing().withColumn("depth", F.lit(limit)), votes, ["item_id"]
            )
        )
        raters = users.join(self._user_entries(), "user_id").toDF(
            "id", "base", "entries"
        )
        candidates = materialize(
            search_candidates(
                queries, raters, SearchConfig(SCORE_DIGITS, count_from=count_from)
            )
        )
        candidates = candidates.toDF("item_id", "_", "user_id", "n_counted")
        counts = candidates.where(F.isnull("user_id")).select("item_id", "n_counted")
        return (
            self._with_hub_votes(
                votes, candidates.where(F.isnotnull("user_id")), users, ["user_id"]
            ),
            counts,
        )

    def _with_hub_votes(
        self,
        votes: DataFrame,
        candidates: DataFrame,
        users: DataFrame,
        keys: Sequence[str],
    ) -> DataFrame:
        pairs = (
            votes.where("lists_hub")
            .select(*keys, "item_id")
            .union(candidates.select(*keys, "item_id"))
            .distinct()
        )
        pairs = lookup_join(pairs, users.select(*keys, "average_rating"), keys)
        edges = (
            lookup_join(pairs, self._listing(), "item_id")
            .select("*", F.inline("hubs"))
            .drop("hubs")
        )
        hub_votes = lookup_join(
            edges, self.opinions, ["user_id", "neighbor_id"], "left"
        )
        flags = {"is_rated": F.lit(False), "is_hub": F.lit(True)}
        return votes.unionByName(hub_votes.withColumns(flags), allowMissingColumns=True)

    def _user_entries(self) -> DataFrame:
        entry = make_struct(key=F.col("neighbor_id"), value=F.col("centered"))
        return self.opinions.groupBy("user_id").agg(
            F.collect_list(entry).alias("entries")
        )

    def _listing(self) -> DataFrame:
        return self.lists.where("lists_hub").drop("neighbors")

    def _listing_by_floor(self) -> DataFrame:
        """Expand each neighbour list into one variant per similarity floor interval ``(above, up_to]``.

        A list changes only when the floor crosses one of its similarities, so it has at most one variant for each.
        """
        variants = self._listing().withColumn(
            "up_to", F.explode(F.array_distinct("similarities"))
        )
        next_lower = F.array_max(
            F.filter("similarities", lambda similarity: similarity < F.col("up_to"))
        )
        return variants.withColumns(
            {
                "above": F.coalesce(next_lower, F.lit(-math.inf)),
                "hubs": F.filter(
                    "hubs", lambda hub: hub["similarity"] >= F.col("up_to")
                ),
                "similarity_sum": similarity_sum_above_floor("similarities", "up_to"),
            }
        ).where("size(hubs) > 0 AND similarity_sum != 0")


def _with_hub_weights(items: DataFrame) -> DataFrame:
    def to_weight_entry(hub: Column) -> Column:
        return make_struct(
            key=hub["neighbor_id"], value=hub["similarity"] / F.col("similarity_sum")
        )

    return items.withColumns(
        {"id": F.col("item_id"), "entries": F.transform("hubs", to_weight_entry)}
    )


def _extend_search_depth(
    queries: DataFrame, votes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Increase each query's depth by its non-hub vote count, since those pairs may occupy slots in the results."""
    vote_counts = votes.where("lists_hub").groupBy(*keys).count()
    depth = F.least("depth", F.lit(2**31)) + F.coalesce("count", F.lit(0))
    return (
        queries.join(vote_counts, list(keys), "left")
        .withColumn("depth", depth)
        .drop("count")
    )
