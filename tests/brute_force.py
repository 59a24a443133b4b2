"""NumPy reference implementation of the matrix factorization model, computed one user or item at a time."""

import hashlib
from collections import defaultdict

import numpy as np

Factors = dict[int, np.ndarray]


def split(ratings: list[tuple]) -> tuple[list[tuple], list[tuple], list[tuple]]:
    """Split ratings deterministically into train, validation and test sets."""

    def hash_fraction(row: tuple) -> float:
        return (
            int(hashlib.md5(f"{row[0]}:{row[1]}:42".encode()).hexdigest()[:8], 16)
            / 2**32
        )

    train = [row for row in ratings if hash_fraction(row) < 0.6]
    held_out = sorted(set(ratings) - set(train))
    return (
        train,
        [row for row in held_out if hash_fraction(row) < 0.8],
        [row for row in held_out if hash_fraction(row) >= 0.8],
    )


def solve_user_factors(
    ratings: list[tuple], item_factors: Factors, reg_lambda: float = 0.1
) -> Factors:
    histories = defaultdict(list)
    for user, item, rating in ratings:
        histories[user].append([*item_factors[item], rating])
    user_factors = {}
    for user, history in histories.items():
        features = np.array(history)[:, :-1]
        targets = np.array(history)[:, -1]
        ridge = reg_lambda * len(history) * np.eye(features.shape[1])
        user_factors[user] = np.linalg.solve(
            features.T @ features + ridge, features.T @ targets
        )
    return user_factors


def solve_item_factors(
    ratings: list[tuple], user_factors: Factors, reg_lambda: float = 0.1
) -> Factors:
    return solve_user_factors(
        [(item, user, rating) for user, item, rating in ratings],
        user_factors,
        reg_lambda,
    )


def run_als(
    ratings: list[tuple],
    item_factors: Factors,
    iterations: int,
    reg_lambda: float = 0.1,
) -> tuple[Factors, Factors]:
    for _ in range(iterations):
        item_factors = solve_item_factors(
            ratings, solve_user_factors(ratings, item_factors, reg_lambda), reg_lambda
        )
    return solve_user_factors(ratings, item_factors, reg_lambda), item_factors


def errors(
    ratings: list[tuple], user_factors: Factors, item_factors: Factors
) -> np.ndarray:
    """Return the absolute prediction errors for ratings whose user and item both have factors."""
    scorable = [
        row for row in ratings if row[0] in user_factors and row[1] in item_factors
    ]
    return np.abs(
        [
            user_factors[user] @ item_factors[item] - rating
            for user, item, rating in scorable
        ]
    )


def compute_objective(
    ratings: list[tuple],
    user_factors: Factors,
    item_factors: Factors,
    reg_lambda: float = 0.1,
) -> float:
    l2_penalty = sum(
        user_factors[user] @ user_factors[user]
        + item_factors[item] @ item_factors[item]
        for user, item, _ in ratings
    )
    return (
        np.square(errors(ratings, user_factors, item_factors)).sum()
        + reg_lambda * l2_penalty
    )


def brute_force_top_k(
    queries: Factors, vectors: Factors, excluded: set[tuple], k: int
) -> list[tuple]:
    """Score every non-excluded pair and return the top ``k`` per query as sorted ``query, rank, match, score`` rows."""
    results = []
    for query, query_vector in sorted(queries.items()):
        scores = {
            match: round(query_vector @ vector, 9)
            for match, vector in vectors.items()
            if (query, match) not in excluded
        }
        ranked = sorted(scores, key=lambda match: (-scores[match], match))[:k]
        results += [
            (query, rank, match, scores[match])
            for rank, match in enumerate(ranked, start=1)
        ]
    return results


def assert_same_matches(actual: list[tuple], expected: list[tuple]) -> None:
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3] for row in actual], [row[3] for row in expected], atol=1e-8
    )


def assert_same_factors(actual: Factors, expected: Factors) -> None:
    """Assert that factors match, allowing for float32 rounding error accumulated over a few iterations."""
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected], list(expected.values()), atol=2e-3
    )


def to_factor_dict(pairs) -> Factors:
    """Convert ``id, factors`` rows to a dict, asserting that ids are unique."""
    factors = {key: np.array(values) for key, values in pairs}
    assert len(factors) == len(pairs)
    return factors
