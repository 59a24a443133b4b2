"""Votes are aggregated within user partitions (lanes), and results do not depend on the partitioning."""

import random
from itertools import groupby

import pytest

from corate.operators import recommend, votes
from corate.plans import lanes
from tests.support import rows, setting, count_shuffled_rows
from tests.test_hubs import ReferenceModel

N_RATED, N_ITEMS = 40, 800


@pytest.fixture(scope="module")
def made():
    """Build a reference model from exact binary fractions, so floating-point sums are order-independent."""
    rng = random.Random(1)

    def sample_items(count: int, value_fn) -> dict[int, float]:
        return {item: value_fn() for item in rng.sample(range(N_RATED), count)}

    users = {
        user: (
            5 + user % 9 / 4,
            sample_items(user % 30, lambda: rng.randint(-8, 8) / 4),
        )
        for user in range(1, 201)
    }
    items = {
        item: sample_items(4, lambda: rng.randint(1, 8) / 8) for item in range(N_ITEMS)
    }
    return ReferenceModel(users, items | {N_ITEMS: {1: 0.5, 2: -0.5}})


@pytest.fixture(scope="module")
def model(spark, made):
    return made.model(spark)


@pytest.fixture
def few_rows_are_shuffled(spark, made, model):
    n_votes = sum(
        len(neighbors.keys() & ratings)
        for _, ratings in made.users.values()
        for neighbors in made.items.values()
    )
    n_shuffled_before = count_shuffled_rows(spark)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield lambda: count_shuffled_rows(spark) - n_shuffled_before < n_votes / 5


def reference_recommendations(made: ReferenceModel, limit: int) -> list[tuple]:
    recommendations = []
    for user, (mean, ratings) in made.users.items():
        scores = dict.fromkeys(set(range(N_ITEMS)) - ratings.keys(), mean) | dict(
            made.ranked(user)
        )
        ranked = [
            (N_ITEMS, None),
            *sorted(scores.items(), key=lambda pair: (-pair[1], pair[0])),
        ]
        recommendations += [
            (user, rank, *pair) for rank, pair in enumerate(ranked[:limit], start=1)
        ]
    return recommendations


def test_recommend_does_not_shuffle_votes(made, model, few_rows_are_shuffled):
    actual_df = recommend.recommend(model, limit=4, threshold=0)
    assert rows(
        actual_df, "user_id", "item_rank", "item_id", "predicted_score"
    ) == reference_recommendations(made, 4)
    assert few_rows_are_shuffled()


def test_users_exceeding_lane_capacity_get_same_recommendations(
    made, model, monkeypatch
):
    monkeypatch.setattr(votes, "MAX_LOAD_IN_LANE", 8)
    monkeypatch.setattr(votes, "BLANKS_PER_LANE", 20)
    monkeypatch.setattr(lanes, "OPINIONS_PER_LANE", 40)
    monkeypatch.setattr(lanes, "_LANES_PER_MASK", 2)
    actual_df = recommend.recommend(model, limit=4, threshold=0)
    assert rows(
        actual_df, "user_id", "item_rank", "item_id", "predicted_score"
    ) == reference_recommendations(made, 4)


def test_recommend_with_evidence_shuffles_votes_only_for_heavy_users(
    made, model, monkeypatch, few_rows_are_shuffled
):
    monkeypatch.setattr(votes, "MAX_LOAD_IN_LANE", 28)
    actual_df = recommend.recommend_with_evidence(model, limit=3, threshold=6.5)
    assert rows(actual_df, "user_id", "item_rank", "item_id", "predicted_score") == [
        (user, rank, item, score)
        for user in made.users
        for rank, (item, score) in enumerate(made.ranked(user)[:3], start=1)
        if score >= 6.5
    ]
    assert few_rows_are_shuffled()


def test_audience_size_includes_users_whose_scores_are_not_shuffled(
    made, model, monkeypatch, few_rows_are_shuffled
):
    monkeypatch.setattr(votes, "MAX_LOAD_IN_LANE", 28)
    qualifying_scores = sorted(
        (item, -score, user)
        for user in made.users
        for item, score in made.ranked(user)
        if score >= 6
    )
    audiences = [
        list(members)
        for _, members in groupby(qualifying_scores, key=lambda member: member[0])
    ]
    actual_df = recommend.item_audience(model, limit=2)
    assert rows(
        actual_df, "item_id", "user_rank", "user_id", "predicted_score", "audience_size"
    ) == [
        (item, rank, user, -negated_score, len(members))
        for members in audiences
        for rank, (item, negated_score, user) in enumerate(members[:2], start=1)
    ]
    assert few_rows_are_shuffled()
