"""Check that the similarity matrix is independent of how it is partitioned into tiles."""

from functools import partial
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corate.kernels import screens
from corate.kernels import tiles as tile_kernel
from corate.kernels.bundles import bundle_by
from corate.operators import neighbors, similarity
from corate.plans import tiles
from corate.plans.scratch import materialize
from corate.queries import similarity_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    rows,
    count_shuffled_rows,
)

LIMIT_OVERRIDES = {
    "blocks in parts": {"CELLS_PER_PART": 100},
    "some tiles cut": {"CELLS_PER_TILE": 500},
    "all tiles cut": {"PRODUCTS_PER_TILE": 300, "FEW_BLOCKS": 3},
    "many blocks": {
        "PRODUCTS_PER_TILE": 300,
        "FEW_BLOCKS": 3,
        "MIN_BLOCK_ITEMS": 1,
        "MAX_TASKS": 4,
    },
}


@pytest.fixture(scope="module")
def cells(odd_ratings):
    return similarity.rating_cells(odd_ratings)


@pytest.mark.parametrize("limits", LIMIT_OVERRIDES.values(), ids=LIMIT_OVERRIDES)
def test_matrix_and_neighbors_are_independent_of_tiling(
    cells, odd_dir, limits, monkeypatch
):
    for name, value in limits.items():
        monkeypatch.setattr(tiles, name, value)
    matrix = materialize(neighbors.similarity_with_candidate_flags(cells))
    assert_matches_sql(
        matrix.select(*similarity.ITEM_PAIR_KEY, "similarity"),
        similarity_sql.SIMILARITY_MATRIX,
        odd_dir,
    )
    assert_matches_sql(
        neighbors.neighbor_lists_from_matrix(matrix),
        similarity_sql.NEIGHBOR_LISTS,
        odd_dir,
    )


def test_grid_size_scales_with_pair_count(spark, monkeypatch):
    monkeypatch.setattr(tiles, "PRODUCTS_PER_TILE", 10_000)
    hot_user_grid = tiles.Grid.of(
        spark.range(2000).selectExpr("0L AS user_id", "id AS item_id")
    )
    n_tasks = hot_user_grid.n_blocks**2 / 2 * hot_user_grid.min_pieces
    assert 2000 * 1999 / 2 / n_tasks <= tiles.PRODUCTS_PER_TILE
    hot_item_grid = tiles.Grid.of(
        spark.range(2000).selectExpr("id AS user_id", "0L AS item_id")
    )
    assert hot_item_grid.n_blocks < 5


def test_oversized_parts_are_multiplied_in_user_batches(cells, odd_dir, monkeypatch):
    monkeypatch.setattr(tile_kernel, "MAX_UNPACKED_CELLS", 100)
    assert_matches_sql(
        similarity.item_similarity(cells), similarity_sql.SIMILARITY_MATRIX, odd_dir
    )


def test_cell_replication_does_not_grow_with_user_count(spark):
    small_df, large_df = (
        spark.range(n).selectExpr("id DIV 500 AS user_id", "id AS item_id")
        for n in (100_000, 1_000_000)
    )
    assert tiles.Grid.of(large_df).n_blocks == tiles.Grid.of(small_df).n_blocks


def test_bundle_uses_under_six_bytes_per_cell():
    randint = np.random.default_rng(0).integers
    n = 100_000
    cells = {
        "side": randint(1, size=n),
        "user_id": randint(10**6, size=n),
        "item_id": randint(10**5, size=n),
    }
    [bundled] = bundle_by(
        [pa.record_batch(cells | {"value": randint(1000, size=n) / 7})],
        ["side"],
        "user_id",
    )
    assert bundled["bundle"].nbytes < 6 * n


@pytest.mark.parametrize(("max_piles", "share"), [(1 << 20, 0.1), (3000, 1)])
def test_top_k_filter_prunes_across_batches_without_dropping_neighbors(
    max_piles, share, monkeypatch
):
    monkeypatch.setattr(screens, "MAX_PILES", max_piles)
    item_1_ids, item_2_ids = np.triu_indices(600, 1)
    scores = np.random.default_rng(0).random(len(item_1_ids))
    pair_batches = pa.table(
        {"item_1_id": item_1_ids, "item_2_id": item_2_ids, "score": scores}
    ).to_batches(200)
    candidate_filter = screens.TopKCandidateFilter("score", 5, null_as=0.0)
    for _ in range(2):
        is_candidate = np.concatenate(
            [candidate_filter(batch) for batch in pair_batches]
        )
        assert is_candidate.mean() < share
        for item_mask in (
            (item_1_ids == item) | (item_2_ids == item) for item in range(600)
        ):
            assert is_candidate[item_mask][np.argsort(scores[item_mask])[-5:]].all()


def test_only_hot_item_pairs_are_shuffled(spark, monkeypatch):
    long_tail = spark.range(9000).selectExpr(
        "id DIV 9 AS user_id", "pmod(xxhash64(id), 300) + 1 AS item_id"
    )
    pairs = long_tail.union(spark.range(9000).selectExpr("id", "0L"))
    cells = similarity.rating_cells(
        pairs.selectExpr("*", "int(pmod(xxhash64(user_id, item_id), 10)) AS rating")
    )
    unsplit_matrix = materialize(similarity.item_similarity(cells))
    monkeypatch.setattr(tiles, "CELLS_PER_TILE", 8000)
    threshold_filter = partial(screens.reaches, score="similarity", bar=2)
    matrix = materialize(
        similarity.item_similarity(cells, threshold_filter, mark_as="was_shuffled")
    )
    assert_same_rows(matrix.drop("was_shuffled"), unsplit_matrix)
    assert rows(matrix.where("was_shuffled").select("item_1_id").distinct()) == [(0,)]


def test_shuffled_rows_do_not_grow_with_block_count(spark):
    cells = materialize(
        spark.range(6000).selectExpr("id DIV 20 AS user_id", "id % 997 AS item_id")
    )

    def measure_shuffled_rows(n_blocks: int) -> int:
        grid = tiles.Grid(n_blocks, min_pieces=1, max_pieces=1, parts_per_block=4)
        pairs = tiles.pair_sums(
            cells, {"one": F.lit(1)}, {"n": ("one", "one")}, grid=grid
        )
        partition_totals = pairs.groupBy(F.spark_partition_id()).sum("n").collect()
        assert len(partition_totals) == n_blocks * (n_blocks + 1) // 2
        assert sum(total for _, total in partition_totals) == 300 * 20 * 19 // 2
        shuffled_before = count_shuffled_rows(spark)
        materialize(pairs)
        return count_shuffled_rows(spark) - shuffled_before

    assert measure_shuffled_rows(2) == measure_shuffled_rows(5) == 0


def test_matrix_is_unchanged_when_tiles_exceed_scan_limit(cells, odd_dir, monkeypatch):
    monkeypatch.setattr(tiles, "CELLS_PER_TILE", 500)
    monkeypatch.setattr(tiles, "MAX_SCANS", 2)
    assert_matches_sql(
        similarity.item_similarity(cells), similarity_sql.SIMILARITY_MATRIX, odd_dir
    )


def test_unpacked_parts_are_reused_across_part_pairs(monkeypatch):
    user, item = np.divmod(np.arange(1200), 12)
    cells = {
        "side": np.where(item < 6, -1, 1),
        "part": item,
        "user_id": user,
        "item_id": item,
        "one": np.ones(1200),
    }
    tile = pa.Table.from_batches(bundle_by([pa.record_batch(cells)], ["side", "part"]))
    monkeypatch.setattr(tile_kernel, "MAX_UNPACKED_CELLS", 400)
    with patch.object(
        tile_kernel, "from_bundle", wraps=tile_kernel.from_bundle
    ) as from_bundle_spy:
        pairs = pa.Table.from_batches(
            tile_kernel.tile_sums(tile, {"n": ("one", "one")})
        )
    assert pairs["n"].to_pylist() == [100] * 36
    assert from_bundle_spy.call_count == 6 + 2 * 6
