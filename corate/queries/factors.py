"""Matrix factorisation: training, evaluation, serving and updating."""

from pyspark.sql import DataFrame, SparkSession

from corate.jobs import factors as jobs
from corate.operators import changes, factor_search, factors, hybrid, list_quality
from corate.operators.ratings import union_entities
from corate.operators.splits import Split
from corate.plans.scratch import materialize
from corate.queries.inputs import Inputs


def job_build_mf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train eight models, save the one with the lowest validation error, and report the results for all of them."""
    data = Inputs(spark, data_dir)
    return jobs.build(data.storage, data.ratings)


def job_evaluate_mf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the best model's improvement over the mean-rating baseline."""
    data = Inputs(spark, data_dir)
    return jobs.evaluate(data.storage, data.ratings)


def job_recommend_mf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 50 unrated items to each requesting user, using the saved best model."""
    data = Inputs(spark, data_dir)
    jobs.load_or_build(data.storage, data.ratings)
    return jobs.answer_requests(data.storage, data.table("recommend_requests"))


def mf_fit_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model on all ratings and return its user and item factors after saving and reloading them."""
    data = Inputs(spark, data_dir)
    model = jobs.fit(data.storage, data.ratings)
    return union_entities(model.user_factors, model.item_factors)


def mf_predict_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candidate pair with the factor model."""
    data = Inputs(spark, data_dir)
    return factors.predict_selected(
        factors.fit(data.ratings).materialized(), data.table("candidate_pairs")
    )


def mf_rank_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 50 candidate items, ranked by the factor model's score."""
    data = Inputs(spark, data_dir)
    model = factors.fit(data.ratings).materialized()
    return factors.rank_selected(
        model, data.table("candidate_pairs"), jobs.REQUEST_LIST_LENGTH
    )


def mf_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test rating with its prediction from a model fitted on the training set."""
    split = Split.of(Inputs(spark, data_dir).ratings)
    return factors.prediction_errors(
        factors.fit(split.train).materialized(), split.test
    )


def mf_recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's exact top ten unrated items and store them for per-user lookup."""
    data = Inputs(spark, data_dir)
    jobs.load_or_fit(data.storage, data.ratings)
    return jobs.recommend_to_all(data.storage)


def mf_recommend_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's top ten unrated items from a shortlist for similar users, not the full catalogue."""
    data = Inputs(spark, data_dir)
    jobs.load_or_fit(data.storage, data.ratings)
    return jobs.recommend_to_all(data.storage, exact=False)


def mf_approx_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare approximate with exact recommendations at each rank, to assess whether the recall is acceptable."""
    data = Inputs(spark, data_dir)
    model = jobs.load_or_fit(data.storage, data.ratings)
    exact = factor_search.recommend(model, model.history)
    return list_quality.retrieval_loss(
        exact, factor_search.recommend_approximately(model, model.history)
    )


def mf_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics for the factor model's top-ten recommendations against relevant held-out items."""
    return list_quality.factor_ranking_metrics(
        Split.of(Inputs(spark, data_dir).ratings)
    )


def mf_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's five nearest neighbors in the latent factor space."""
    return factor_search.similar_items(factors.fit(Inputs(spark, data_dir).ratings))


def mf_resumable_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with checkpoints so that an interrupted run can resume, and return the learning curve."""
    data = Inputs(spark, data_dir)
    return jobs.train_resumably(data.storage, "curve", data.ratings)


def mf_fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factors for users who joined after training, using the saved item factors."""
    data = Inputs(spark, data_dir)
    jobs.load_or_fit(data.storage, data.ratings)
    return jobs.fold_in_users(data.storage, data.table("rating_events"))


def mf_warm_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the rating events, warm-start the saved model for three more iterations, and return its factors."""
    data = Inputs(spark, data_dir)
    jobs.load_or_fit(data.storage, data.ratings)
    merged = changes.current_rows(
        changes.merge_events(data.ratings, data.table("rating_events"))
    )
    return jobs.warm_refresh(data.storage, materialize(merged))


def compare_cf_mf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the neighborhood and factor models' errors on the same test set, by user activity level."""
    split = Split.of(Inputs(spark, data_dir).ratings)
    return hybrid.compare_by_activity(*hybrid.fit_both_models(split.train), split)


def blend_cf_mf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a blend of the neighborhood and factor models on the validation set and use it to score the test set."""
    split = Split.of(Inputs(spark, data_dir).ratings)
    return hybrid.blend(*hybrid.fit_both_models(split.train), split)
