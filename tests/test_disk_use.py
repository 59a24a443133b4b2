"""Tests that a job's peak disk usage is bounded by its largest step rather than the sum of all steps."""

import time
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest

from corate.jobs import full_refresh, neighborhood
from corate.kernels.shards import Shard, pack
from corate.operators import factors, predict
from corate.operators.splits import Split
from corate.plans import scratch, shards
from corate.plans.parallel import run_concurrently
from corate.sources import schemas
from corate.sources.tables import read_table, create_small_df
from tests.support import rows, setting, count_shuffled_rows
from tests.test_hubs import ReferenceModel


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_materialize_removes_shuffle_files_and_restores_config(spark):
    files_before = list_shuffle_files(spark)
    dfs = run_concurrently(
        spark,
        *[
            partial(scratch.materialize, spark.range(n).repartition(3))
            for n in (10, 20)
        ],
    )
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files(spark) - files_before
    assert spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING, None) is None
    assert [df.count() for df in dfs] == [10, 20]


def test_materialize_preserves_explicit_shuffle_cleanup_setting(spark):
    with setting(spark, scratch.SHUFFLE_CLEANUP_SETTING, "false"):
        scratch.materialize(spark.range(1))
        assert spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING, None) == "false"
    spark.conf.unset(scratch.SHUFFLE_CLEANUP_SETTING)


def test_large_fit_checkpoints_every_iteration_without_changing_factors(
    spark, monkeypatch
):
    ratings = spark.range(200).selectExpr(
        "id % 23 AS user_id", "id % 17 AS item_id", "int(id % 10) AS rating"
    )
    expected = rows(factors.fit(ratings, iterations=3).item_factors)
    checkpoints = []

    def save_checkpoint(df):
        checkpoints.append(scratch.materialize(df))
        return checkpoints[-1]

    monkeypatch.setattr(shards, "SHARDS_PER_QUERY", 0)
    monkeypatch.setattr(shards, "rolling_store", lambda: save_checkpoint)
    assert rows(factors.fit(ratings, iterations=3).item_factors) == expected
    assert len(checkpoints) == 3


def create_ring_model(spark):
    """Build a 100-user model where user i rated only item i and each item's neighbors are the next 50, modulo 100."""
    neighbors = {
        item: {(item + offset) % 100: 0.5 for offset in range(1, 51)}
        for item in range(100)
    }
    return ReferenceModel(
        {user: (5.0, {user: 2.0}) for user in range(100)}, neighbors
    ).model(spark)


def test_explanations_do_not_shuffle_unrated_neighbors(spark):
    model = create_ring_model(spark)
    pairs = spark.range(10_000).selectExpr(
        "id div 100 AS user_id", "id % 100 AS item_id"
    )
    shuffled_before = count_shuffled_rows(spark)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        actual = rows(predict.explain(model, pairs))
    expected = [
        (user, (user - offset) % 100, user, 0.5, 7.0, 0.04)
        for user in range(100)
        for offset in range(1, 51)
    ]
    assert actual == sorted(expected)
    assert count_shuffled_rows(spark) - shuffled_before < 100_000


def test_checkpoint_deduplicates_items_across_shards(spark):
    ratings = spark.range(200).selectExpr(
        "id % 23 AS user_id", "id % 17 AS item_id", "int(id % 10) AS rating"
    )
    fitting = factors.Fitting.of(ratings, [factors.DEFAULT_SPEC])
    vectors = fitting.shards.iterate(fitting.start(), 1)
    assert vectors.count() > 17 == spark.read.parquet(*vectors.inputFiles()).count()


def test_holdout_ratings_are_excluded_from_partial_aggregates():
    ratings = {
        "user_id": [1, 2, 3, 1, 2],
        "item_id": [7, 7, 7, 8, 8],
        "rating": [5] * 5,
        "weight": [0, 2, 0, 0, 0],
    }
    packed = pack(pa.table(ratings | {"shard": [0] * 5, "is_split": [False] * 5}))
    vectors = pa.table(
        {
            "id": [7, 8],
            "factors": [[1.0] * 8] * 2,
            "is_user": [False] * 2,
            "is_primary": [True] * 2,
        }
    )
    partial_aggregates = (
        Shard(packed, vectors, [factors.DEFAULT_SPEC]).item_shares().to_pylist()
    )
    assert {row["id"]: row["terms"][::10] for row in partial_aggregates} == {
        7: [2],
        8: [0],
    }


@pytest.fixture
def scratch_tables(spark):
    """Return a function that counts the intermediate tables created by the test that still exist."""
    checkpoint_dir = Path(scratch.get_checkpoint_folder(spark))
    dirs_before = set(checkpoint_dir.glob("*/*/"))
    return lambda: len(set(checkpoint_dir.glob("*/*/")) - dirs_before)


@pytest.fixture
def few_ratings(spark):
    return spark.range(200).selectExpr(
        "id % 23 AS user_id", "id % 17 AS item_id", "int(id % 10) AS rating"
    )


def test_saved_matrix_is_compact_and_round_trips(spark, storage, few_ratings):
    edge_cases = [
        (-1, index, value)
        for index, value in enumerate([None, 0.0, -1.0, 1 / 3, 2.5, -1e30])
    ]
    base_df = spark.range(50_000, numPartitions=1).selectExpr(
        "id div 250", "200 + id % 250", "round(rand(0) - 0.5, 9)"
    )
    matrix = scratch.materialize(
        create_small_df(spark, edge_cases, schemas.SIMILARITY)
        .union(base_df)
        .coalesce(1)
    )
    with storage.neighborhood_model.publish() as draft:
        neighborhood._write_ratings(draft, few_ratings)
        neighborhood.write_matrix(draft, matrix, n_blocks=1, is_tiled=True)
    assert rows(neighborhood.load(storage).similarity) == rows(matrix)
    assert (
        sum(
            file.stat().st_size
            for file in Path(draft.path("similarity")).glob("*.parquet")
        )
        < 6 * 50_000
    )


def test_matrix_saved_as_plain_doubles_still_loads(spark, storage, few_ratings):
    with storage.neighborhood_model.publish() as draft:
        neighborhood._write_ratings(draft, few_ratings)
        draft.write_all(
            similarity=create_small_df(spark, [(1, 2, 0.25)], schemas.SIMILARITY),
            neighbors=spark.range(0),
        )
    assert rows(neighborhood.load(storage).similarity) == [(1, 2, 0.25)]


def test_full_refresh_cleans_up_intermediate_tables(
    spark, storage, odd_dir, odd_ratings, scratch_tables
):
    lines, pages = (
        read_table(spark, odd_dir, name) for name in ("rating_lines", "item_pages")
    )
    assert not full_refresh.import_and_recommend(
        storage, "run", lines, pages, odd_ratings
    ).isEmpty()
    assert scratch_tables() == 0


def test_scoring_shuffles_unrated_neighbors_only_once(spark):
    model = create_ring_model(spark)
    pairs = spark.range(10_000).selectExpr(
        "id div 100 AS user_id", "id % 100 AS item_id"
    )
    shuffled_before = count_shuffled_rows(spark)
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "16"),
    ):
        scores = rows(predict.predict_selected(model, pairs), "predicted_score")
    assert scores == [(5.0,)] * 5000 + [(5.04,)] * 5000
    assert count_shuffled_rows(spark) - shuffled_before < 60 * len(scores)
