"""The matrix factorisation model clearly outperforms the mean baseline on the sample tables."""

import pandas as pd
import pytest

from corate.queries import factors, ratings_sql, similarity_sql
from corate.queries.shared_sql import COMPLETE_RATINGS, PAIR_RANDOM_DRAW
from tests import brute_force
from tests.support import in_background, run_sql, get_selected_params

USER_ITEM_KEY = ["user_id", "item_id"]


@pytest.fixture(scope="module")
def data_dir(samples_root):
    return f"{samples_root}/sf0.01"


@pytest.fixture(scope="module")
def sql(data_dir):
    return lambda statement: run_sql(statement, data_dir).to_pandas()


@pytest.fixture(scope="module")
def ratings(sql):
    return sql(
        f"WITH {COMPLETE_RATINGS} SELECT *, {PAIR_RANDOM_DRAW} AS draw FROM complete"
    )


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    queries = [params["query"] for params in get_selected_params(request)]
    with in_background(
        lambda query: query(spark, data_dir).toArrow().to_pandas(), queries
    ) as futures:
        yield futures


@pytest.fixture
def result(results, query):
    return results[query].result()


def mean_baseline_mae(train_df: pd.DataFrame, test_df: pd.DataFrame) -> float:
    return (test_df.rating - train_df.rating.mean()).abs().mean()


def filter_scorable_ratings(
    test_df: pd.DataFrame, train_df: pd.DataFrame
) -> pd.DataFrame:
    return test_df[
        test_df.user_id.isin(train_df.user_id) & test_df.item_id.isin(train_df.item_id)
    ].drop_duplicates()


def relative_mae(factors_df: pd.DataFrame, ratings_df: pd.DataFrame) -> float:
    """Return the ratio of the factor model's MAE to the mean baseline's MAE on scorable ratings."""
    entity_dfs = (
        factors_df[factors_df.entity == entity] for entity in ("user", "item")
    )
    user_factors, item_factors = (
        brute_force.to_factor_dict(df[["entity_id", "factors"]].values)
        for df in entity_dfs
    )
    ratings_df = ratings_df[
        ratings_df.user_id.isin(user_factors) & ratings_df.item_id.isin(item_factors)
    ]
    errors = brute_force.errors(
        ratings_df[[*USER_ITEM_KEY, "rating"]].values.tolist(),
        user_factors,
        item_factors,
    )
    return errors.mean() / mean_baseline_mae(ratings_df, ratings_df)


@pytest.mark.parametrize("query", [factors.job_build_mf])
def test_best_grid_search_model_beats_baseline(result, ratings):
    [best], train_df = result[result.is_best].itertuples(), ratings[ratings.draw < 0.6]
    assert best.reg_lambda == 0.1
    assert best.validation_mae <= 0.8 * mean_baseline_mae(
        train_df,
        filter_scorable_ratings(ratings[ratings.draw.between(0.6, 0.8)], train_df),
    )
    assert best.test_mae <= 0.8 * mean_baseline_mae(
        train_df, filter_scorable_ratings(ratings[ratings.draw >= 0.8], train_df)
    )


@pytest.mark.parametrize("query", [factors.job_evaluate_mf])
def test_evaluation_reports_improvement_over_baseline(result):
    assert result.improvement_pct[0] >= 20


@pytest.mark.parametrize(
    "query",
    [
        factors.job_recommend_mf,
        factors.mf_recommend_all_users,
        factors.mf_recommend_approx,
    ],
)
def test_top_recommendations_have_above_average_ratings(result, ratings):
    item_means = ratings.groupby("item_id").rating.mean()
    assert (
        item_means[result[result.item_rank <= 5].item_id].mean() > ratings.rating.mean()
    )
    assert (
        result.merge(ratings, on=USER_ITEM_KEY).empty
        and not result.duplicated(USER_ITEM_KEY).any()
    )


@pytest.mark.parametrize("query", [factors.mf_approx_recall])
def test_approximate_recommendations_meet_minimum_recall(result, ratings):
    assert ratings.item_id.nunique() > factors.factor_search.Approximation.shortlist
    assert (
        set(result.n_lists) == {ratings.user_id.nunique()}
        and result.recall.mean() >= 0.9
    )


@pytest.mark.parametrize("query", [factors.mf_resumable_training])
def test_final_training_iteration_beats_baseline(result, ratings):
    train_df = ratings[ratings.draw < 0.6]
    baseline = mean_baseline_mae(
        train_df,
        filter_scorable_ratings(ratings[ratings.draw.between(0.6, 0.8)], train_df),
    )
    assert result.sort_values("iteration").validation_mae.iloc[-1] <= 0.8 * baseline


@pytest.mark.parametrize("query", [factors.mf_fit_factors])
def test_fitted_factors_beat_baseline(result, ratings):
    assert relative_mae(result, ratings) <= 0.6


@pytest.mark.parametrize(
    "query, most", [(factors.mf_warm_refresh, 0.6), (factors.mf_fold_in_users, 1)]
)
def test_updated_factors_beat_baseline(result, sql, most):
    assert relative_mae(result, sql(ratings_sql.RATINGS_AFTER_EVENTS)) < most


@pytest.mark.parametrize(
    "query", [factors.mf_predict_selected, factors.mf_rank_selected]
)
def test_selected_pair_prediction_quality(result, ratings):
    rated_df = result.merge(ratings, on=USER_ITEM_KEY)
    assert (
        rated_df.predicted_score - rated_df.rating
    ).abs().mean() <= 0.6 * mean_baseline_mae(ratings, rated_df)
    unrated_df = result.merge(ratings, on=USER_ITEM_KEY, how="left").query(
        "rating.isna()"
    )
    summed_means = sum(
        unrated_df[key].map(ratings.groupby(key).rating.mean()) for key in USER_ITEM_KEY
    )
    assert unrated_df.predicted_score.rank().corr(summed_means.rank()) >= 0.3


@pytest.mark.parametrize("query", [factors.mf_test_predictions])
def test_holdout_predictions_beat_baseline(result, ratings):
    assert result.abs_error.mean() <= 0.8 * mean_baseline_mae(
        ratings[ratings.draw < 0.6], result[result.is_scored]
    )


@pytest.mark.parametrize("query", [factors.mf_similar_items])
def test_factor_neighbors_have_above_average_similarity(result, sql):
    similarity_df = sql(similarity_sql.SIMILARITY_MATRIX)
    edges_df = result[["item_id", "neighbor_id"]]
    pairs_df = pd.DataFrame(
        {"item_1_id": edges_df.min(axis=1), "item_2_id": edges_df.max(axis=1)}
    )
    assert (
        pairs_df.merge(similarity_df, how="left").similarity.fillna(0).mean()
        > similarity_df.similarity.mean()
    )


@pytest.mark.parametrize("query", [factors.compare_cf_mf])
def test_mf_beats_baseline_in_each_active_user_band(result):
    bands_df = result[(result.activity_band != "1-4") & (result.n_rows >= 200)]
    assert len(bands_df) and (bands_df.mf_mae <= 0.8 * bands_df.baseline_mae).all()


@pytest.mark.parametrize("query", [factors.blend_cf_mf])
def test_blend_rmse_is_within_tolerance_of_best_component(result):
    cf_rmse, mf_rmse, blend_rmse = (
        ((result[f"{name}_score"] - result.rating) ** 2).mean() ** 0.5
        for name in ("cf", "mf", "blended")
    )
    assert blend_rmse <= 1.03 * min(cf_rmse, mf_rmse)
