"""Recommendations do not depend on which items are classified as hubs."""

import random
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from corate.operators import hubs, recommend, votes
from corate.operators.neighbors import NeighborhoodModel
from corate.plans import sparse_search
from corate.plans.scratch import materialize
from corate.queries import recommendations, recommendations_sql
from corate.sources import schemas
from corate.sources.tables import create_small_df
from tests import odd_tables
from tests.support import (
    assert_same_table,
    in_background,
    rows,
    run_sql,
    get_selected_params,
)

REFERENCE_SQL = {
    recommendations.recommend_all_users: recommendations_sql.ALL_USER_LISTS,
    recommendations.job_recommend_cf: recommendations_sql.REQUEST_RECOMMENDATIONS,
    recommendations.recommend_with_evidence: recommendations_sql.LISTS_WITH_EVIDENCE,
    recommendations.recommend_similarity_floor: recommendations_sql.RECOMMENDATIONS_ABOVE_FLOOR,
    recommendations.item_audience: recommendations_sql.AUDIENCES,
}
N_HUBS = 40


@dataclass
class ReferenceModel:
    """In-memory model of each user's mean and centred ratings, and each item's neighbour similarities."""

    users: dict[int, tuple[float, dict[int, float]]]
    items: dict[int, dict[int, float]]

    def model(self, spark) -> NeighborhoodModel:
        cells = [
            (user, item, 1, mean + centered, centered, centered**2, mean)
            for user, (mean, ratings) in self.users.items()
            for item, centered in ratings.items()
        ]
        neighbor_rows = [
            (item, list(neighbors.items()), round(sum(neighbors.values()), 9))
            for item, neighbors in self.items.items()
        ]
        tables = [
            (
                [(user, mean) for user, (mean, _) in self.users.items()],
                schemas.USER_MEANS,
            ),
            (cells, schemas.CELLS),
            (neighbor_rows, schemas.NEIGHBORS),
        ]
        return NeighborhoodModel(
            *[materialize(create_small_df(spark, *table)) for table in tables]
        )

    def ranked(self, user: int, min_similarity: float = -9) -> list[tuple[int, float]]:
        """Return (item, score) for every unrated item with evidence, in descending score order."""
        (mean, ratings), scores = self.users[user], {}
        for item in self.items.keys() - ratings.keys():
            neighbors = {
                neighbor: weight
                for neighbor, weight in self.items[item].items()
                if weight >= min_similarity
            }
            if neighbors.keys() & ratings.keys() and sum(neighbors.values()):
                score = mean + sum(
                    weight * ratings.get(neighbor, 0)
                    for neighbor, weight in neighbors.items()
                ) / sum(neighbors.values())
                scores[item] = float(
                    Decimal(repr(score)).quantize(Decimal("1e-6"), ROUND_HALF_UP)
                )
        return sorted(scores.items(), key=lambda pair: (-pair[1], pair[0]))


@pytest.fixture(scope="module", autouse=True)
def low_limits():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(hubs, "MIN_LISTINGS", 5)
        patch.setattr(hubs, "MIN_RATERS", 1)
        patch.setattr(sparse_search, "TARGETS_PER_BLOCK", 600)
        yield


class TestQueries:
    @pytest.fixture(scope="class")
    @staticmethod
    def hub_dir(tmp_path_factory):
        """Duplicate a few of the COLLECTOR user's ratings so those items become neighbours of most of the catalogue."""
        folder = tmp_path_factory.mktemp("hubs")
        odd_tables.write_all(folder)
        duplicates = [
            (odd_tables.COLLECTOR, *item_rating)
            for item_rating in [(odd_tables.BLOCKBUSTER, 10), (4, 1), (9, 7)]
        ]
        odd_tables.write(
            folder / "ratings.parquet",
            "ratings",
            odd_tables.ratings() + 100 * duplicates,
        )
        return str(folder)

    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, hub_dir):
        queries = [params["query"] for params in get_selected_params(request)]
        with in_background(
            lambda query: query(spark, hub_dir).toArrow(), queries
        ) as futures:
            yield futures

    @pytest.mark.parametrize("query", REFERENCE_SQL)
    def test_matches_reference_sql(self, results, hub_dir, query):
        assert_same_table(
            results[query].result(), run_sql(REFERENCE_SQL[query], hub_dir)
        )


class TestFortyHubs:
    @pytest.fixture(scope="class")
    @staticmethod
    def made():
        """Build a reference model from exact binary fractions, so floating-point sums are order-independent."""
        rng = random.Random(0)

        def sample_items(n_hubs: int, value_fn) -> dict[int, float]:
            return {
                item: value_fn()
                for item in [
                    *rng.sample(range(N_HUBS), n_hubs),
                    rng.randrange(N_HUBS, 1200),
                ]
            }

        means = {user: rng.randint(20, 32) / 4 for user in range(1, 161)}
        users = {
            user: (mean, sample_items(1 + user % 20, lambda: rng.randint(-8, 8) / 4))
            for user, mean in means.items()
        }
        return ReferenceModel(
            users,
            {
                item: sample_items(4, lambda: rng.randint(-8, 64) / 64)
                for item in range(1200)
            },
        )

    @pytest.fixture(scope="class")
    @staticmethod
    def model(spark, made):
        return made.model(spark)

    def test_matches_reference_across_similarity_thresholds(self, spark, made, model):
        user_thresholds = [
            (user, step / 8) for user in range(1, 41) for step in range(-2, 8)
        ]
        requests = [
            (
                request_id,
                user,
                0.0,
                1 + request_id % 7,
                min_similarity,
                odd_tables.at(0),
            )
            for request_id, (user, min_similarity) in enumerate(user_thresholds)
        ]
        requests_df = create_small_df(
            spark, requests, schemas.INPUT_TABLES["recommend_requests"]
        )
        actual_df = recommend.recommend_above_floor(model, requests_df)
        assert rows(
            actual_df,
            "request_id",
            "user_id",
            "item_rank",
            "item_id",
            "predicted_score",
        ) == [
            (request_id, user, rank, item, score)
            for request_id, user, _, limit, min_similarity, _ in requests
            for rank, (item, score) in enumerate(
                made.ranked(user, min_similarity)[:limit], start=1
            )
        ]

    def test_audience_sizes(self, made, model):
        liked_items = [
            item
            for user in made.users
            for item, score in made.ranked(user)
            if score >= 6
        ]
        sizes = rows(
            recommend.item_audience(model, limit=1), "item_id", "audience_size"
        )
        assert [item for item, size in sizes for _ in range(size)] == sorted(
            liked_items
        )

    def test_prunes_most_votes(self, made, model):
        non_hub_votes, hub_votes = votes._votes_with_evidence(model)
        assert {hub for (hub,) in rows(hub_votes.opinions, "neighbor_id")} >= set(
            range(N_HUBS)
        )
        generated_votes_df = hub_votes.complete_lists(
            non_hub_votes, model.user_means.withColumn("depth", F.lit(3))
        ).where("centered IS NOT NULL")
        n_possible_votes = sum(
            len(neighbors.keys() & ratings)
            for _, ratings in made.users.values()
            for neighbors in made.items.values()
        )
        assert generated_votes_df.count() < 0.15 * n_possible_votes


@pytest.mark.parametrize("min_listings", [5, 99])
def test_score_rounded_half_up_ranks_first(spark, monkeypatch, min_listings):
    monkeypatch.setattr(hubs, "MIN_LISTINGS", min_listings)
    weights = dict.fromkeys(range(10, 25), 0.007812) | {99: 0.0078125}
    items = {
        item: {1: weight, 100 + item: 1 - weight} for item, weight in weights.items()
    }
    reference = ReferenceModel({1: (7.0, {1: 1.0})}, items)
    actual_df = recommend.recommend_with_evidence(reference.model(spark), limit=2)
    assert rows(actual_df, "item_rank", "item_id", "predicted_score") == [
        (1, 99, 7.007813),
        (2, 10, 7.007812),
    ]
