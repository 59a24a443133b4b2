"""Compare executor-side kernels with direct computations on generated input."""

from collections import defaultdict
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corate.kernels import least_squares, screens, tiles
from corate.kernels.arrays import drop_local_duplicates
from corate.kernels.bundles import bundle_by, deserialize_bundles
from corate.kernels.least_squares import Spec
from corate.kernels.sparse_scores import SearchConfig, find_top_candidates

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
rng_strategy = st.integers(0, 2**32).map(np.random.default_rng)
cells = st.dictionaries(
    st.tuples(st.integers(0, 5), st.integers(-6, 6)), st.integers(-4, 4), min_size=1
)


@deterministic_settings
@given(cells, st.booleans(), st.sampled_from([1, 7, 10_000]))
def test_tile_sums(cells, is_diagonal, products_per_step):
    def get_side(item):
        return 0 if is_diagonal else item % 2 * 2 - 1

    batch = pa.RecordBatch.from_pylist(
        [
            {
                "side": get_side(item),
                "user_id": user,
                "item_id": item,
                "value": float(value),
                "one": 1.0,
            }
            for (user, item), value in cells.items()
        ]
    )
    sums = {"product": ("value", "value"), "first": ("value", "one")}
    with patch.object(tiles, "PRODUCTS_PER_STEP", products_per_step):
        actual = pa.Table.from_batches(
            tiles.tile_sums(pa.Table.from_batches(bundle_by([batch], ["side"])), sums)
        )

    expected = defaultdict(lambda: np.zeros(2))
    for ((user_a, item_a), x), ((user_b, item_b), y) in combinations(
        sorted(cells.items()), 2
    ):
        if user_a == user_b and (is_diagonal or get_side(item_a) != get_side(item_b)):
            expected[item_a, item_b] += [x * y, x]
    assert sorted(zip(*actual.to_pydict().values())) == sorted(
        (*pair, *total) for pair, total in expected.items()
    )


@deterministic_settings
@given(rng_strategy, st.integers(2, 40), st.integers(1, 6), st.sampled_from([3, 1000]))
def test_candidate_mask_keeps_top_k_pairs_per_item_including_ties(
    rng, n_items, k, n_levels
):
    item_1_ids, item_2_ids = rng.permutation(
        np.transpose(np.triu_indices(n_items, 1))
    ).T
    scores = rng.integers(-n_levels, n_levels, len(item_1_ids)) / n_levels
    pairs = pa.record_batch(
        {
            "item_1_id": item_1_ids,
            "item_2_id": item_2_ids,
            "score": pa.array(scores, mask=scores == 0),
        }
    )
    candidate_mask = screens.top_k_candidate_mask(pairs, "score", k, null_as=0.0)
    for item in range(n_items):
        item_mask = (item_1_ids == item) | (item_2_ids == item)
        assert candidate_mask[
            item_mask & (scores >= np.sort(scores[item_mask])[-k:][0])
        ].all()


def test_candidate_mask_prunes_most_pairs():
    item_1_ids, item_2_ids = np.triu_indices(500, 1)
    scores = np.random.default_rng(0).random(len(item_1_ids))
    pairs = pa.record_batch(
        {"item_1_id": item_1_ids, "item_2_id": item_2_ids, "score": scores}
    )
    assert screens.top_k_candidate_mask(pairs, "score", 5, null_as=0.0).mean() < 0.03


@deterministic_settings
@given(
    rng_strategy,
    st.lists(st.integers(1, 20), min_size=1, max_size=6),
    st.integers(1, 9),
)
def test_solves_ridge_regressions_for_two_models_in_one_batch(rng, lengths, rank):
    specs = [Spec(rank, 0.1), Spec(2, 10.0)]
    observations = np.column_stack(
        [rng.integers(1, 4, sum(lengths)), rng.normal(size=(sum(lengths), rank + 3))]
    )
    solutions = least_squares.solve(
        least_squares.build_normal_equations(observations, np.array(lengths), specs),
        specs,
    )
    for factors, group in zip(
        solutions, np.split(observations, np.cumsum(lengths)[:-1]), strict=True
    ):
        repeated = np.repeat(group, group[:, 0].astype(int), axis=0)
        for spec, factor_slice in zip(specs, (slice(rank), slice(rank, None))):
            features = repeated[:, 2:][:, factor_slice]
            ridge = spec.reg_lambda * len(repeated) * np.eye(spec.rank)
            expected = np.linalg.solve(
                features.T @ features + ridge, features.T @ repeated[:, 1]
            )
            assert factors[factor_slice] == pytest.approx(expected, abs=1e-5)


@deterministic_settings
@given(rng_strategy, st.integers(1, 300), st.integers(1, 12), st.booleans())
def test_sparse_search_returns_top_candidates_and_counts_scores_above_threshold(
    rng, n_targets, n_keys, needs_shared_key
):
    """Values are multiples of 0.25 and scores round to integers, producing many ties and rounding midpoints."""

    def generate_vectors(count: int, **field_choices) -> list[dict]:
        return [
            {
                "id": vector_id,
                "base": rng.integers(8) / 4,
                "entries": [
                    {"key": key, "value": rng.integers(-8, 9) / 4}
                    for key in set(rng.integers(n_keys, size=3))
                ],
            }
            | {
                name: rng.choice(values).item()
                for name, values in field_choices.items()
            }
            for vector_id in rng.permutation(count)
        ]

    queries = generate_vectors(6, level=[0.0, 1.0], depth=[1, 3, 400])
    targets = generate_vectors(n_targets, above=[-1.0] * 9 + [0.0], up_to=[1.0])
    actual = find_top_candidates(
        *map(pa.Table.from_pylist, (queries, targets)),
        SearchConfig(0, needs_shared_key, 1.5),
    ).to_pylist()
    for query in queries:
        query_values, scores = {
            entry["key"]: entry["value"] for entry in query["entries"]
        }, {}
        for target in targets:
            terms = [
                query_values[entry["key"]] * entry["value"]
                for entry in target["entries"]
                if entry["key"] in query_values
            ]
            if target["above"] < query["level"] and (terms or not needs_shared_key):
                scores[target["id"]] = query["base"] + target["base"] + sum(terms)
        candidate_ids = {
            row["match_id"] for row in actual if row["id"] == query["id"]
        } - {None}
        for rounding_offset in (0.49, 0.5):
            top_ids = sorted(
                scores,
                key=lambda match: (-np.floor(scores[match] + rounding_offset), match),
            )[: query["depth"]]
            assert (
                {*top_ids, *(match for match in scores if scores[match] == 1.5)}
                <= candidate_ids
                <= scores.keys()
            )
        n_above_threshold = sum(
            row["n_counted"] or 0 for row in actual if row["id"] == query["id"]
        )
        assert n_above_threshold == sum(score > 1.5 for score in scores.values())


def test_bundles_preserve_rows_and_nulls():
    batch = pa.record_batch({"key": [1, 2, 1], "value": [0.5, 1.5, None]})
    bundles = pa.Table.from_batches(
        bundle_by([batch, batch[:0], batch[:1]], ["key"])
    ).sort_by("key")
    assert bundles["n_bundled"].to_pylist() == [3, 1]
    assert deserialize_bundles(bundles["bundle"])["value"].to_pylist() == [
        0.5,
        None,
        0.5,
        1.5,
    ]
    assert not list(bundle_by([batch[:0]], ["key"]))


def test_drops_local_duplicates():
    batch = pa.record_batch({"id": [7, 3, 7]})
    assert pa.Table.from_batches(drop_local_duplicates([batch, batch], "id"))[
        "id"
    ].to_pylist() == [3, 7]
