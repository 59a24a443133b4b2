"""Tests that compare samples and approximate results with exact values."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from corate.errors import SampleSizeError
from corate.operators import splits
from corate.operators.similarity import (
    rating_cells,
    sampled_similarity,
    minhash_signatures,
)
from corate.queries import ratings, similarity
from corate.queries.similarity_sql import SIMILARITY_MATRIX
from corate.sources.schemas import RATINGS
from corate.sources.tables import read_table, create_small_df
from tests import odd_tables
from tests.support import rows, run_sql


def generate_series_ratings() -> list[tuple]:
    """Return the edge-case ratings plus enough similarly rated series seasons to exercise sampling and sketches."""
    rng = random.Random(3)
    records = odd_tables.ratings()
    for user in range(1000, 4000):
        for series in {int(300 * rng.random() ** 4) for _ in range(4)}:
            base_rating = rng.randint(3, 8)
            records += [
                (user, 1000 + 3 * series + season, base_rating + rng.randint(-1, 1))
                for season in range(3)
            ]
    return records


SERIES_RATINGS = generate_series_ratings()
NON_NULL_RATINGS = [row for row in SERIES_RATINGS if None not in row]


@pytest.fixture(scope="module")
def series_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("series")
    odd_tables.write_all(data_dir, empty=True)
    odd_tables.write(data_dir / "ratings.parquet", "ratings", SERIES_RATINGS)
    return str(data_dir)


@pytest.fixture(scope="module")
def matrix(series_dir):
    return {
        (a, b): value
        for a, b, value in zip(
            *run_sql(SIMILARITY_MATRIX, series_dir).to_pydict().values()
        )
    }


def test_approx_similar_pairs_recall_and_accuracy(spark, series_dir, matrix):
    estimates = {
        (a, b): value
        for a, b, value in rows(similarity.approx_similar_pairs(spark, series_dir))
    }
    similar_pairs = [
        pair for pair, value in matrix.items() if value is not None and value >= 0.6
    ]
    assert np.mean([pair in estimates for pair in similar_pairs]) >= 0.99
    errors = np.abs([estimate - matrix[pair] for pair, estimate in estimates.items()])
    assert min(estimates.values()) >= 0.5
    assert errors.max() < 2e-9


def test_minhash_prunes_most_pairs_for_heavy_user(spark):
    heavy_user_rows = [(-1, item, 3 + item % 5) for item in range(900)]
    other_rows = [
        (user, (user * 7 + n * (1 + user % 97)) % 900, 3 + 4 * n)
        for user in range(12_000)
        for n in range(2)
    ]
    cells = rating_cells(create_small_df(spark, other_rows + heavy_user_rows, RATINGS))

    def count_item_pairs(df) -> int:
        return (
            df.groupBy("user_id")
            .count()
            .selectExpr("sum(count * (count - 1) div 2)")
            .first()[0]
        )

    assert count_item_pairs(minhash_signatures(cells, 48)) < 0.25 * count_item_pairs(
        cells
    )


def test_sampled_similarity_is_exact_and_representative(spark, series_dir, matrix):
    sample = rows(
        sampled_similarity(
            rating_cells(read_table(spark, series_dir, "ratings")), one_in=4
        )
    )
    assert len(sample) == pytest.approx(len(matrix) / 4, rel=0.02)
    assert [value for _, _, value in sample] == pytest.approx(
        [matrix[a, b] for a, b, _ in sample], abs=2e-9
    )
    non_null_values = np.array(
        [value for value in matrix.values() if value is not None]
    )
    for quantile in (0.1, 0.5, 0.9, 0.99):
        estimate = np.quantile(
            [value for _, _, value in sample if value is not None], quantile
        )
        assert (
            (non_null_values < estimate).mean() - 0.015
            <= quantile
            <= (non_null_values <= estimate).mean() + 0.015
        )


def test_approx_model_size(spark, series_dir, matrix):
    pairs = {row[:2] for row in NON_NULL_RATINGS}
    user_counts = Counter(user for user, _ in pairs).values()
    exact = (
        len(user_counts),
        len({item for _, item in pairs}),
        len(pairs),
        sum(math.comb(n, 2) for n in user_counts),
    )
    assert rows(similarity.approx_model_size(spark, series_dir)) == [
        (*exact, pytest.approx(len(matrix), rel=0.05))
    ]


def test_approx_model_quantiles(spark, series_dir, matrix):
    values = {
        "ratings_per_item": np.array(
            list(Counter(item for _, item, _ in NON_NULL_RATINGS).values())
        ),
        "ratings_per_user": np.array(
            list(Counter(user for user, _, _ in NON_NULL_RATINGS).values())
        ),
        "similarity": np.array(
            [value for value in matrix.values() if value is not None]
        ),
    }
    quantiles = rows(similarity.approx_model_quantiles(spark, series_dir))
    assert [row[:2] for row in quantiles] == [
        (metric, pct) for metric in values for pct in (10, 50, 90, 95, 99)
    ]
    for metric, pct, estimate in quantiles:
        lower_rank = (values[metric] < estimate - 2e-9).mean()
        upper_rank = (values[metric] <= estimate + 2e-9).mean()
        assert (
            lower_rank < upper_rank
            and lower_rank - 0.002 <= pct / 100 <= upper_rank + 0.002
        )


def test_estimates_handle_empty_input(spark, empty_dir):
    assert rows(similarity.approx_model_size(spark, empty_dir)) == [(0, 0, 0, 0, 0)]
    for query in (
        similarity.approx_model_quantiles,
        similarity.approx_similar_pairs,
        ratings.job_sample_ratings,
    ):
        assert query(spark, empty_dir).isEmpty()


def test_sample_is_uniform_20_percent_including_duplicates_and_nulls(spark, tmp_path):
    table = (
        SERIES_RATINGS
        + [(1, 1, 1)] * 20_000
        + [(None, None, None)] * 2_000
        + [(None, 5, 5), (5, None, 5)] * 1_000
    )
    odd_tables.write(tmp_path / "ratings.parquet", "ratings", table)
    sample = rows(ratings.job_sample_ratings(spark, str(tmp_path)))
    assert len(sample) == len(table) // 5
    assert Counter(sample) <= Counter(table)
    for column in range(3):
        sample_counts = Counter(row[column] for row in sample)
        for value, count in Counter(row[column] for row in table).items():
            assert count < 500 or abs(sample_counts[value] - count / 5) < 4 * math.sqrt(
                count / 5
            )


def test_sample_depends_only_on_rows_and_seed(spark, series_dir, monkeypatch):
    ratings_df = read_table(spark, series_dir, "ratings")
    sample = rows(splits.sample_exact(ratings_df, 1000))
    assert rows(splits.sample_exact(ratings_df.repartition(5), 1000)) == sample
    assert rows(splits.sample_exact(ratings_df, 1000, seed=1)) != sample
    monkeypatch.setattr(splits, "SAMPLE_MARGIN", 0.02)
    assert rows(splits.sample_exact(ratings_df, 1000)) == sample


def test_sample_size_must_be_between_zero_and_row_count(odd_ratings):
    n_rows = odd_ratings.count()
    assert splits.sample_exact(odd_ratings, 0).isEmpty()
    assert rows(splits.sample_exact(odd_ratings, n_rows)) == rows(odd_ratings)
    for size in (-1, n_rows + 1):
        with pytest.raises(SampleSizeError):
            splits.sample_exact(odd_ratings, size)
