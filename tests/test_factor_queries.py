"""Tests for factor model queries on edge-case data, checked against a NumPy reference and held-out ratings."""

import math
from collections import Counter, defaultdict
from itertools import groupby, pairwise, product

import numpy as np
import pytest

from corate.operators.factors import Fitting, Spec
from corate.queries import factors, ratings_sql
from corate.queries.index import discover_queries
from corate.queries.shared_sql import CENTERED, MATRIX, SCORES, SPLIT
from corate.sources.schemas import RATINGS
from corate.sources.tables import create_small_df
from tests import brute_force, odd_tables
from tests.brute_force import to_factor_dict, assert_same_factors, assert_same_matches
from tests.support import in_background, rows, run_sql

QUERIES = [
    query
    for query in discover_queries().values()
    if query.__module__ == factors.__name__
]
ALL_RATINGS = odd_tables.get_non_null_ratings()
RATED_PAIRS = {row[:2] for row in ALL_RATINGS}
TRAIN, VALIDATION, TEST = brute_force.split(ALL_RATINGS)
PARAM_GRID = list(product((8, 12), (0.1, 10.0), (10, 20)))

NEIGHBORHOOD_SCORES_SQL = f"""
WITH {SPLIT}, rated AS (FROM train), {CENTERED}, {MATRIX},
wanted AS (SELECT DISTINCT user_id, item_id FROM split WHERE split_name <> 'train'), {SCORES}
FROM scores WHERE predicted_score IS NOT NULL
"""


def close_to(expected):
    return pytest.approx(expected, rel=1e-3, abs=2e-3)


def mean_rating(ratings):
    return np.mean([rating for _, _, rating in ratings])


def constant_baseline_mae(prediction, ratings):
    return np.mean([abs(prediction - rating) for _, _, rating in ratings])


def fetch_sql_rows(sql, data_dir):
    return list(zip(*run_sql(sql, data_dir).to_pydict().values()))


def split_factors_by_entity(result):
    """Return user and item factors from rows that start with ``entity, entity_id`` and end with ``factors``."""
    return [
        to_factor_dict([(row[1], row[-1]) for row in result if row[0] == entity])
        for entity in ("user", "item")
    ]


@pytest.fixture(scope="module")
def result(spark, odd_dir):
    with in_background(lambda query: rows(query(spark, odd_dir)), QUERIES) as futures:
        yield lambda query: futures[query].result()


@pytest.fixture(scope="module")
def fitted(spark):
    """Return a function that fits ALS in NumPy using the same initial factors as the library."""
    initial_factors = {}

    def fit(ratings, rank=8, reg_lambda=0.1, iterations=10):
        cache_key = tuple(ratings), rank
        if cache_key not in initial_factors:
            vectors = Fitting.of(
                create_small_df(spark, ratings, RATINGS), [Spec(rank)]
            ).start()
            initial_factors[cache_key] = to_factor_dict(
                vectors.select("id", "factors").distinct().collect()
            )
        return brute_force.run_als(
            ratings, initial_factors[cache_key], iterations, reg_lambda
        )

    return fit


@pytest.fixture(scope="module")
def saved(result):
    return split_factors_by_entity(result(factors.mf_fit_factors))


@pytest.fixture(scope="module")
def best_of_grid(fitted):
    return min(
        PARAM_GRID,
        key=lambda params: brute_force.errors(
            VALIDATION, *fitted(TRAIN, *params)
        ).mean(),
    )


def test_fitted_factors_match_reference(saved, fitted):
    for actual, expected in zip(saved, fitted(ALL_RATINGS)):
        assert_same_factors(actual, expected)
    assert brute_force.errors(ALL_RATINGS, *saved).mean() < 0.6 * constant_baseline_mae(
        mean_rating(ALL_RATINGS), ALL_RATINGS
    )


def test_grid_search_matches_separate_fits(result, fitted, best_of_grid):
    trials = result(factors.job_build_mf)
    assert [trial[:4] for trial in trials] == [
        (index, *params) for index, params in enumerate(PARAM_GRID, start=1)
    ]
    for params, (*_, n_validation, validation_mae, is_best, test_mae) in zip(
        PARAM_GRID, trials
    ):
        model = fitted(TRAIN, *params)
        errors = brute_force.errors(VALIDATION, *model)
        assert (n_validation, validation_mae) == (len(errors), close_to(errors.mean()))
        assert is_best == (params == best_of_grid)
        assert test_mae == (
            close_to(brute_force.errors(TEST, *model).mean()) if is_best else None
        )


def test_improvement_over_mean_baseline(result, fitted, best_of_grid):
    errors = brute_force.errors(TEST, *fitted(TRAIN, *best_of_grid))
    mean = mean_rating(TRAIN + VALIDATION)
    baseline = constant_baseline_mae(mean, TEST)
    improvement = 100 * (1 - errors.mean() / baseline)
    expected = (
        *best_of_grid,
        len(TEST),
        len(errors),
        mean,
        baseline,
        errors.mean(),
        improvement,
    )
    assert result(factors.job_evaluate_mf) == [close_to(expected)]
    assert improvement > 20


def test_requested_recommendations_use_best_model(result, fitted, best_of_grid):
    users, items = fitted(TRAIN, *best_of_grid)
    requesters = {
        request[1]: users[request[1]]
        for request in odd_tables.recommend_requests()
        if request[1] in users
    }
    actual = result(factors.job_recommend_mf)
    expected = brute_force.brute_force_top_k(requesters, items, RATED_PAIRS, 50)
    assert [(*row[:2], row[3]) for row in actual] == [
        (*row[:2], close_to(row[3])) for row in expected
    ]
    assert all(
        score == close_to(users[user] @ items[item]) for user, _, item, score in actual
    )
    assert len({(user, item) for user, _, item, _ in actual} - RATED_PAIRS) == len(
        actual
    )


def test_predicts_selected_pairs(result, saved):
    users, items = saved
    known = sorted(
        {
            (user, item)
            for user, item in odd_tables.candidate_pairs()
            if user in users and item in items
        }
    )
    expected = [
        (user, item, pytest.approx(users[user] @ items[item])) for user, item in known
    ]
    assert result(factors.mf_predict_selected) == expected


def test_ranks_candidates_by_score(result):
    scored = sorted(
        result(factors.mf_predict_selected), key=lambda row: (row[0], -row[2], row[1])
    )
    ranked = [
        enumerate(list(group), start=1)
        for _, group in groupby(scored, lambda row: row[0])
    ]
    assert result(factors.mf_rank_selected) == [
        (user, rank, *rest) for recs in ranked for rank, (user, *rest) in recs
    ]


def test_predictions_on_test_split(result, fitted):
    users, items = fitted(TRAIN)

    def compute_expected(user, item, rating):
        if user not in users or item not in items:
            return False, None, None
        return (
            True,
            close_to(users[user] @ items[item]),
            close_to(abs(users[user] @ items[item] - rating)),
        )

    assert result(factors.mf_test_predictions) == [
        (*row, *compute_expected(*row)) for row in TEST
    ]


@pytest.mark.parametrize(
    "query", [factors.mf_recommend_all_users, factors.mf_recommend_approx]
)
def test_recommendations_for_all_users(result, saved, query):
    """The whole catalog fits in the candidate set, so approximate recommendations must also be exact."""
    assert_same_matches(
        result(query), brute_force.brute_force_top_k(*saved, RATED_PAIRS, 10)
    )


def test_full_recall_when_candidates_cover_catalog(result, saved):
    assert result(factors.mf_approx_recall) == [
        (rank, len(saved[0]), 1.0, 0.0) for rank in range(1, 11)
    ]


def test_similar_items(result, saved):
    unit_vectors = {
        item: vector / np.linalg.norm(vector) for item, vector in saved[1].items()
    }
    expected = brute_force.brute_force_top_k(
        unit_vectors, unit_vectors, {(item, item) for item in unit_vectors}, 5
    )
    assert_same_matches(result(factors.mf_similar_items), expected)


def test_ranking_metrics(result, fitted):
    train_val = TRAIN + VALIDATION
    relevant = {(user, item) for user, item, rating in TEST if rating >= 6}
    hits = defaultdict(list)
    for user, rank, item, _ in brute_force.brute_force_top_k(
        *fitted(train_val), {row[:2] for row in train_val}, 10
    ):
        hits[user] += [rank] * ((user, item) in relevant)

    def dcg(ranks):
        return sum(1 / math.log2(rank + 1) for rank in ranks)

    metrics = [
        (
            len(hits[user]) / 10,
            len(hits[user]) / n,
            dcg(hits[user]) / dcg(range(1, min(n, 10) + 1)),
        )
        for user, n in Counter(user for user, _ in relevant).items()
    ]
    assert result(factors.mf_ranking_metrics) == [
        ("factors", len(metrics), *map(close_to, np.mean(metrics, axis=0)))
    ]


def test_learning_curve(result, fitted):
    curve = result(factors.mf_resumable_training)
    assert [point[0] for point in curve] == list(range(1, 21))
    for iteration, *metrics in curve:
        model = fitted(TRAIN, iterations=iteration)
        train_errors, validation_errors = (
            brute_force.errors(split, *model) for split in (TRAIN, VALIDATION)
        )
        objective = brute_force.compute_objective(TRAIN, *model)
        assert metrics == close_to(
            [
                objective,
                train_errors.mean(),
                len(validation_errors),
                validation_errors.mean(),
            ]
        )
    assert all(current[1] <= previous[1] for previous, current in pairwise(curve))


def test_folds_in_new_users(result, saved, odd_dir):
    existing_users, items = saved
    merged = [
        row[:3] for row in fetch_sql_rows(ratings_sql.RATINGS_AFTER_EVENTS, odd_dir)
    ]
    new_rows = [
        (user, item, rating)
        for user, item, rating in merged
        if user not in existing_users and item in items
    ]
    folded = result(factors.mf_fold_in_users)
    for actual, expected in zip(
        split_factors_by_entity(folded),
        (brute_force.solve_user_factors(new_rows, items), items),
    ):
        assert_same_factors(actual, expected)
    counts = Counter(("user", row[0]) for row in new_rows) + Counter(
        ("item", row[1]) for row in new_rows
    )
    assert new_rows and all(
        n_ratings == counts[entity, entity_id]
        for entity, entity_id, n_ratings, _ in folded
    )


def test_warm_start_refresh(result, saved, odd_dir):
    merged = [
        row[:3] for row in fetch_sql_rows(ratings_sql.RATINGS_AFTER_EVENTS, odd_dir)
    ]
    refreshed = result(factors.mf_warm_refresh)
    users, items = split_factors_by_entity(refreshed)
    assert items.keys() == {item for _, item, _ in merged}
    assert_same_factors(users, brute_force.solve_user_factors(merged, items))
    assert brute_force.errors(
        merged, users, items
    ).mean() < 0.6 * constant_baseline_mae(mean_rating(merged), merged)
    previous_factors = dict(zip(("user", "item"), saved))
    assert all(
        is_new == (entity_id not in previous_factors[entity])
        for entity, entity_id, is_new, _ in refreshed
    )


def test_model_comparison_by_user_activity(result, fitted, odd_dir):
    users, items = fitted(TRAIN)
    neighborhood_scores = {
        row[:2]: row[2] for row in fetch_sql_rows(NEIGHBORHOOD_SCORES_SQL, odd_dir)
    }
    n_train = Counter(user for user, _, _ in TRAIN)
    bands = defaultdict(list)
    for user, item, rating in TEST:
        if (user, item) in neighborhood_scores:
            band = (
                "1-4"
                if n_train[user] < 5
                else "5-19" if n_train[user] < 20 else "20-99"
            )
            predictions = np.array(
                [
                    neighborhood_scores[user, item],
                    users[user] @ items[item],
                    mean_rating(TRAIN),
                ]
            )
            bands[band].append(np.abs(predictions - rating))
    expected = [
        (band, len(bands[band]), *map(close_to, np.mean(bands[band], axis=0)))
        for band in sorted(bands)
    ]
    assert result(factors.compare_cf_mf) == expected


def test_blend_matches_least_squares_fit_on_validation_split(result, fitted, odd_dir):
    users, items = fitted(TRAIN)
    features = {
        (user, item): np.clip([1, score, users[user] @ items[item]], 1, 10)
        for user, item, score in fetch_sql_rows(NEIGHBORHOOD_SCORES_SQL, odd_dir)
    }
    validation, test = (
        [row for row in split if row[:2] in features] for split in (VALIDATION, TEST)
    )
    weights = np.linalg.lstsq(
        [features[row[:2]] for row in validation], [row[2] for row in validation]
    )[0]
    expected = [
        (*row, *map(close_to, [*features[row[:2]][1:], features[row[:2]] @ weights]))
        for row in test
    ]
    assert result(factors.blend_cf_mf) == expected
