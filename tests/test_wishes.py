"""Check that candidate user-item pairs are joined to their similarities in the tasks that compute the matrix."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from corate.kernels import tiles as tile_kernel
from corate.kernels.bundles import bundle_by
from corate.kernels.wishes import tile_links
from corate.operators import predict, similarity
from corate.plans import tiles
from corate.plans.scratch import materialize
from corate.queries import recommendations
from corate.queries.recommendations_sql import SCORES_FROM_RATED_NEIGHBORS
from corate.sources.tables import read_table
from tests.support import assert_matches_sql, setting, count_shuffled_rows
from tests.test_tiles import LIMIT_OVERRIDES


@pytest.mark.parametrize("limits", LIMIT_OVERRIDES.values(), ids=LIMIT_OVERRIDES)
def test_scores_are_independent_of_tiling(spark, odd_dir, limits, monkeypatch):
    for name, value in limits.items():
        monkeypatch.setattr(tiles, name, value)
    scores = recommendations.predict_from_rated_neighbors(spark, odd_dir)
    assert_matches_sql(scores, SCORES_FROM_RATED_NEIGHBORS, odd_dir)


def test_scores_from_materialized_matrix_match_reference_sql(
    spark, odd_dir, odd_ratings
):
    cells = similarity.rating_cells(odd_ratings)
    pairs = read_table(spark, odd_dir, "candidate_pairs")
    scores = predict.predict_from_rated_neighbors(
        cells, materialize(similarity.item_similarity(cells)), pairs
    )
    assert_matches_sql(scores, SCORES_FROM_RATED_NEIGHBORS, odd_dir)


@pytest.mark.parametrize("max_cells", [40, 1000])
def test_tile_links_joins_each_candidate_to_corated_items_in_user_history(
    max_cells, monkeypatch
):
    monkeypatch.setattr(tile_kernel, "MAX_UNPACKED_CELLS", max_cells)
    monkeypatch.setattr(tile_kernel, "PRODUCTS_PER_STEP", 16)
    randrange = random.Random(0).randrange
    ratings = {(randrange(20), randrange(30)): randrange(-3, 4) / 2 for _ in range(120)}
    candidates = {(randrange(22), randrange(32)) for _ in range(80)}
    cells = [(*pair, value, value) for pair, value in ratings.items()] + [
        (*pair, 0.0, None) for pair in candidates
    ]
    columns = dict(zip(["user_id", "item_id", "value", "centered"], zip(*cells)))
    columns |= {
        "side": [0] * len(cells),
        "part": [item % 3 for item in columns["item_id"]],
    }
    tile = pa.Table.from_batches(
        bundle_by([pa.record_batch(columns)], ["side", "part"], "user_id")
    )

    dot_products = Counter()
    for (user, item_1), (other_user, item_2) in combinations(sorted(ratings), 2):
        if user == other_user:
            dot_products[item_1, item_2] += (
                ratings[user, item_1] * ratings[user, item_2]
            )
    expected = [
        (*item_pair, dot_product, user, item, ratings[user, sum(item_pair) - item])
        for item_pair, dot_product in dot_products.items()
        for user, item in candidates
        if item in item_pair and (user, sum(item_pair) - item) in ratings
    ]
    actual = pa.Table.from_batches(tile_links(tile, {"total": ("value", "value")}))
    assert sorted(zip(*actual.to_pydict().values())) == sorted(expected)


def test_avoids_shuffling_matrix_or_per_candidate_history(spark, tmp_path):
    pairs = spark.range(2000).selectExpr("id DIV 500 AS user_id", "id % 500 AS item_id")
    pairs.selectExpr("*", "pmod(hash(user_id, item_id), 10) AS rating").write.parquet(
        f"{tmp_path}/ratings.parquet"
    )
    pairs.where("item_id < 100").write.parquet(f"{tmp_path}/candidate_pairs.parquet")
    shuffled_before = count_shuffled_rows(spark)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        scores = recommendations.predict_from_rated_neighbors(
            spark, str(tmp_path)
        ).collect()
    assert [row.n_neighbors for row in scores] == [5] * 400
    assert count_shuffled_rows(spark) - shuffled_before < 30_000
