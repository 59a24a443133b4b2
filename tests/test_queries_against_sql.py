"""Check every query that can be expressed in SQL against its brute-force reference SQL."""

import pytest

from corate.queries import (
    catalog,
    catalog_sql,
    ratings,
    ratings_sql,
    recommendations,
    recommendations_sql,
    similarity,
    similarity_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_table, in_background, run_sql, get_selected_params

REFERENCE_SQL = {
    ratings.job_ingest_ratings: ratings_sql.VALID_LINES,
    ratings.rejected_rating_lines: ratings_sql.REJECTED_LINES,
    ratings.job_dispatch: ratings_sql.DISPATCHED_JOBS,
    ratings.ratings_quality_report: ratings_sql.QUALITY_REPORT,
    ratings.dedup_ratings: ratings_sql.DEDUPLICATED_RATINGS,
    ratings.merge_rating_events: ratings_sql.RATINGS_AFTER_EVENTS,
    ratings.merge_rating_files: ratings_sql.RATINGS_AFTER_IMPORTS,
    ratings.user_means: ratings_sql.USER_MEANS,
    ratings.centered_ratings: ratings_sql.CENTERED_RATINGS,
    ratings.user_history: ratings_sql.USER_HISTORIES,
    ratings.holdout_split: ratings_sql.HOLDOUT_SPLIT,
    ratings.mf_split: ratings_sql.THREE_WAY_SPLIT,
    ratings.split_counts: ratings_sql.SPLIT_COUNTS,
    similarity.item_norms: similarity_sql.ITEM_NORMS,
    similarity.pair_numerators: similarity_sql.PAIR_NUMERATORS,
    similarity.job_build_cf: similarity_sql.SIMILARITY_MATRIX,
    similarity.describe_model: similarity_sql.MODEL_SUMMARY,
    similarity.model_csv_round_trip: similarity_sql.EXPORTED_MATRIX,
    similarity.refresh_similarity: similarity_sql.REFRESHED_MATRIX,
    similarity.item_topn: similarity_sql.MOST_SIMILAR_ITEMS,
    similarity.item_topn_threshold: similarity_sql.STRONGLY_SIMILAR_ITEMS,
    similarity.topk_neighbors: similarity_sql.NEIGHBOR_LISTS,
    similarity.neighbor_changes: similarity_sql.NEIGHBOR_CHANGES,
    similarity.similarity_corater_norm: similarity_sql.CORATER_SIMILARITY,
    similarity.similarity_capped_users: similarity_sql.CAPPED_MATRIX,
    similarity.similar_item_groups: similarity_sql.ITEM_GROUPS,
    similarity.multi_hop_neighbors: similarity_sql.RELATED_ITEMS,
    recommendations.predict_selected: recommendations_sql.SELECTED_SCORES,
    recommendations.rank_selected: recommendations_sql.SELECTED_LISTS,
    recommendations.predict_rated_only: recommendations_sql.RATED_ONLY_SCORES,
    recommendations.predict_from_rated_neighbors: recommendations_sql.SCORES_FROM_RATED_NEIGHBORS,
    recommendations.job_recommend_cf: recommendations_sql.REQUEST_RECOMMENDATIONS,
    recommendations.job_publish_results: recommendations_sql.PUBLISHED_LISTS,
    recommendations.job_present_recommendations: recommendations_sql.RECOMMENDATIONS_WITH_METADATA,
    recommendations.recommend_all_users: recommendations_sql.ALL_USER_LISTS,
    recommendations.recommend_with_evidence: recommendations_sql.LISTS_WITH_EVIDENCE,
    recommendations.recommend_similarity_floor: recommendations_sql.RECOMMENDATIONS_ABOVE_FLOOR,
    recommendations.explain_recommendations: recommendations_sql.EXPLANATIONS,
    recommendations.recommendation_exposure: recommendations_sql.EXPOSURE,
    recommendations.item_audience: recommendations_sql.AUDIENCES,
    recommendations.cold_start_fallback: recommendations_sql.COLD_START_LISTS,
    recommendations.import_to_recommendations: recommendations_sql.TITLED_LISTS_AFTER_IMPORTS,
    catalog.page_metadata: catalog_sql.PAGE_METADATA,
    catalog.user_genre_profile: catalog_sql.GENRE_PROFILES,
    catalog.genre_top_items: catalog_sql.GENRE_TOP_ITEMS,
    catalog.job_recommend_new_items: catalog_sql.NEW_ITEM_LISTS,
    catalog.item_rating_summary: catalog_sql.ITEM_SUMMARIES,
    streams.stream_ingest_files: streams_sql.LOAD_REPORTS,
    streams.stream_current_ratings: streams_sql.CURRENT_RATINGS,
    streams.stream_user_means: streams_sql.CURRENT_USER_MEANS,
    streams.stream_item_activity: streams_sql.ITEM_ACTIVITY,
    streams.stream_item_catalog: streams_sql.ITEM_CATALOG,
    streams.stream_serve_requests: streams_sql.RESPONSES,
    streams.stream_prediction_error: streams_sql.DAILY_ERRORS,
    streams.stream_similar_suggestions: streams_sql.SUGGESTIONS,
}

# Together, these queries cover every join, ranking and tiling step with an alternative plan for large inputs.
SIZE_DEPENDENT_QUERIES = [
    ratings.user_history,
    ratings.split_counts,
    similarity.pair_numerators,
    similarity.similarity_corater_norm,
    similarity.similarity_capped_users,
    similarity.similar_item_groups,
    similarity.multi_hop_neighbors,
    recommendations.predict_from_rated_neighbors,
    recommendations.job_recommend_cf,
    recommendations.recommend_similarity_floor,
    recommendations.cold_start_fallback,
    catalog.user_genre_profile,
    streams.stream_user_means,
]


def run_selected_queries(request, spark, data_dir):
    queries = [params["query"] for params in get_selected_params(request)]
    return in_background(lambda query: query(spark, data_dir).toArrow(), queries)


class TestSampleTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def sample_results(request, spark, sample_dir):
        with run_selected_queries(request, spark, sample_dir) as results:
            yield results

    @pytest.mark.parametrize("query", REFERENCE_SQL)
    def test_matches_reference_sql(self, sample_results, sample_dir, query):
        assert_same_table(
            sample_results[query].result(), run_sql(REFERENCE_SQL[query], sample_dir)
        )


class TestOddRows:
    @pytest.fixture(scope="class")
    @staticmethod
    def odd_results(request, spark, odd_dir):
        with run_selected_queries(request, spark, odd_dir) as results:
            yield results

    @pytest.mark.parametrize("query", REFERENCE_SQL)
    def test_matches_reference_sql(self, odd_results, odd_dir, query):
        expected = run_sql(REFERENCE_SQL[query], odd_dir)
        assert len(expected) > 0
        assert_same_table(odd_results[query].result(), expected)


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def empty_results(request, spark, empty_dir):
        with run_selected_queries(request, spark, empty_dir) as results:
            yield results

    @pytest.mark.parametrize("query", REFERENCE_SQL)
    def test_matches_reference_sql(self, empty_results, empty_dir, query):
        assert_same_table(
            empty_results[query].result(), run_sql(REFERENCE_SQL[query], empty_dir)
        )
