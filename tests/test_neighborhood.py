"""Test the item-to-item model and its persistence on a dataset small enough to verify by hand."""

import logging
from pathlib import Path

import pytest

from corate.errors import NotPublishedError, UnknownUserError
from corate.jobs import evaluation, neighborhood
from corate.operators import item_graph, ratings, recommend, similarity
from corate.sources import schemas
from corate.sources.storage import Storage
from corate.sources.tables import create_small_df
from tests.odd_tables import at
from tests.support import assert_same_rows, rows

USER_HISTORIES = {
    1: {10: 9, 20: 5, 30: 7, 40: 3},
    2: {10: 8, 20: 6, 30: 4},
    3: {10: 2, 20: 9, 40: 7},
    4: {10: 5, 50: 5},
    5: {50: 6, 60: 6},
    6: {20: 4, 30: 9},
    7: {70: 8},
}


def approx_score(value):
    return pytest.approx(value, abs=2e-6)


def collect_ranked_items(recommendations_df):
    return [
        (item, score)
        for _, item, score in rows(
            recommendations_df, "item_rank", "item_id", "predicted_score"
        )
    ]


def create_events_df(spark, *changes):
    """Build rating events from ``(user, item, rating, hour)`` tuples; a rating of None is a removal."""
    events = [
        (
            hour,
            user,
            item,
            "remove" if rating is None else "rate",
            rating,
            at(hour),
            at(hour),
        )
        for user, item, rating, hour in changes
    ]
    return create_small_df(spark, events, schemas.INPUT_TABLES["rating_events"])


@pytest.fixture(scope="module")
def table(spark):
    values = [
        (user, item, rating)
        for user, history in USER_HISTORIES.items()
        for item, rating in history.items()
    ]
    return create_small_df(spark, values, schemas.RATINGS)


@pytest.fixture(scope="module")
def built(spark, table, tmp_path_factory):
    storage = Storage(spark, str(tmp_path_factory.mktemp("built")))
    neighborhood.build(storage, table)
    return storage


@pytest.fixture(scope="module")
def model(built):
    return neighborhood.load(built)


def test_norms_include_all_raters_and_zero_norm_gives_null_similarity(model):
    assert rows(model.similarity) == [
        (10, 20, approx_score(-0.69098)),
        (10, 30, approx_score(-0.055364)),
        (10, 40, approx_score(-0.763386)),
        (10, 50, None),
        (20, 30, approx_score(-0.53621)),
        (20, 40, approx_score(0.470679)),
        (30, 40, approx_score(-0.282843)),
        (50, 60, None),
    ]


@pytest.mark.parametrize(
    ("item", "options", "expected"),
    [
        (20, {}, [40, 30, 10]),
        (20, {"n": 2}, [40, 30]),
        (20, {"threshold": 0.4}, [40]),
        (50, {}, []),
        (99, {}, []),
    ],
)
def test_get_similar_items(built, item, options, expected):
    assert [
        row.neighbor_id
        for row in neighborhood.get_similar_items(built, item, **options).collect()
    ] == expected


def test_unseen_items(table):
    assert rows(ratings.unseen_items(table, 2)) == [(40,), (50,), (60,), (70,)]


def test_unlimited_recommendations_include_all_unrated_items_with_neighbors(model):
    recommendations_df = recommend.recommend(model, limit=0, threshold=0)
    assert collect_ranked_items(recommendations_df.where("user_id = 5")) == [
        (10, 6),
        (20, 6),
        (30, 6),
        (40, 6),
    ]
    assert collect_ranked_items(recommendations_df.where("user_id = 6")) == [
        (50, None),
        (60, None),
        (40, 9.773048),
        (10, 5.447467),
    ]


def test_null_scores_count_toward_limit_unless_evidence_is_required(model):
    assert recommend.recommend_to_user(model, 2, limit=2).isEmpty()
    assert collect_ranked_items(
        recommend.recommend_with_evidence(model.for_user(2), limit=2)
    ) == [(40, 7.669858)]


def test_preview_returns_rows_and_logs_schema_for_each_artifact(model, caplog):
    with caplog.at_level(logging.INFO, "corate"):
        preview_rows = rows(neighborhood.preview(model, 8))
    artifact_rows = {
        "centered_ratings": [
            (user, item, None, *values)
            for user, item, *values in rows(model.centered_ratings)
        ],
        "similarity": [
            (None, item_1, item_2, None, value)
            for item_1, item_2, value in rows(model.similarity)
        ],
        "user_means": [
            (user, None, None, None, mean) for user, mean in rows(model.user_means)
        ],
    }
    assert [row[:2] for row in preview_rows] == [
        (name, n + 1)
        for name in artifact_rows
        for n in range(min(8, len(artifact_rows[name])))
    ]
    assert len(
        {row[2:] for row in preview_rows if row[2:] in artifact_rows[row[0]]}
    ) == len(preview_rows)
    assert "normalized_rating: double" in caplog.text


def test_recommend_to_user_overwrites_single_sorted_file(built):
    assert neighborhood.recommend_to_user(built, 6, limit=0, threshold=0).count() == 4
    neighborhood.recommend_to_user(built, 6, threshold=5)
    [file] = Path(built.root, "out", "6").rglob("*.csv")
    assert file.read_text().splitlines() == [
        "item_id,predicted_score",
        "40,9.773048",
        "10,5.447467",
    ]


def test_unknown_user_raises_error(built):
    with pytest.raises(UnknownUserError, match="99"):
        neighborhood.recommend_to_user(built, 99)


def test_rebuild_replaces_model_and_can_omit_similarity_matrix(storage, table, model):
    with pytest.raises(NotPublishedError):
        neighborhood.load(storage)
    initial_model = neighborhood.load_or_build(storage, table.where("user_id = 1"))
    assert neighborhood.load_or_build(storage, table).version == initial_model.version

    neighborhood.build(storage, table, keep_matrix=False)
    rebuilt_model = neighborhood.load(storage)
    assert_same_rows(rebuilt_model.neighbors, model.neighbors)
    assert rows(neighborhood.describe(rebuilt_model), "artifact", "n_rows") == [
        ("centered_ratings", 17),
        ("user_means", 7),
    ]
    with pytest.raises(NotPublishedError, match="matrix"):
        neighborhood.get_similar_items(storage, 10)


def test_single_user_evaluation_holds_out_only_that_user_and_preserves_model(
    built, model
):
    prepared = evaluation.prepare(built, model.centered_ratings, only_user=1)
    assert {user for (user,) in rows(prepared.held_out, "user_id")} == {1}
    assert_same_rows(
        prepared.held_out.union(prepared.model.centered_ratings), model.centered_ratings
    )
    assert neighborhood.load(built).version == model.version
    assert (
        evaluation.load_or_prepare(built, model.centered_ratings).model.version
        == prepared.model.version
    )


def test_related_item_stays_marked_direct_when_indirect_path_is_stronger(spark):
    edges = [(1, 9, 0.1), (1, 2, 0.9), (2, 3, 0.9), (2, 4, 0.5), (3, 9, 0.9)]
    neighbors_df = create_small_df(
        spark, edges, "item_id bigint, neighbor_id bigint, similarity double"
    )
    related_df = item_graph.related_items(neighbors_df, n=3).where("item_id = 1")
    assert rows(related_df, "related_id", "strength", "is_direct") == [
        (2, 0.9, True),
        (3, 0.81, False),
        (9, 0.729, True),
    ]


def test_connected_components_handles_long_paths_and_large_star_graphs(spark):
    path_nodes = [i * 37 % 101 for i in range(101)]
    edges = [tuple(sorted(pair)) for pair in zip(path_nodes, path_nodes[1:])] + [
        (item, 300) for item in range(200, 300)
    ]
    items_df = spark.range(302).toDF("item_id")
    components_df = item_graph.connected_components(
        items_df, create_small_df(spark, edges, "item_1_id bigint, item_2_id bigint")
    )
    expected = {item: (item, 1) for item in range(302)}
    expected |= dict.fromkeys(range(101), (0, 101)) | dict.fromkeys(
        range(200, 301), (200, 101)
    )
    assert rows(components_df) == [
        (item, *component) for item, component in expected.items()
    ]
