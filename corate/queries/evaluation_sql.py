"""DuckDB reference SQL for ``corate.queries.evaluation``."""

from corate.queries.shared_sql import (
    CENTERED,
    COMPLETE_RATINGS,
    DEDUPLICATED,
    EVIDENCE_LISTS,
    HOLDOUT,
    MATRIX,
    MEANS,
    MERGED_EVENTS,
    PAIR_RANDOM_DRAW,
    SCORE,
    SCORES,
    SPLIT,
)

_ORIGINAL_CENTERING_CTE = f"{MEANS}, centered AS (FROM rated)"
_ERROR_METRICS = "avg(abs(predicted_score - rating)) AS mae, sqrt(avg((predicted_score - rating) ** 2)) AS rmse"


def _holdout_outcomes_sql(centering_cte: str) -> str:
    return f"""
    WITH {HOLDOUT}, rated AS (FROM holdout WHERE NOT held_out), {centering_cte}, {MATRIX},
    wanted AS (SELECT DISTINCT user_id, item_id FROM holdout WHERE held_out), {SCORES}
    SELECT user_id, item_id, rating,
        CASE WHEN user_id NOT IN (SELECT user_id FROM means) THEN 'no_history'
            WHEN item_id NOT IN (SELECT item_id FROM neighbors) THEN 'no_neighbors'
            WHEN predicted_score IS NULL THEN 'undefined'
            ELSE 'scored'
        END AS outcome,
        predicted_score
    FROM holdout LEFT JOIN scores USING (user_id, item_id) WHERE held_out
    """


HOLDOUT_OUTCOMES = _holdout_outcomes_sql(_ORIGINAL_CENTERING_CTE)

HOLDOUT_ERRORS_BY_USER = f"""
SELECT user_id, count(*) AS n_holdout,
    count(*) FILTER (outcome IN ('scored', 'undefined')) AS n_predicted,
    count(*) FILTER (outcome = 'undefined') AS n_undefined,
    CASE WHEN bool_and(outcome = 'scored') THEN avg(abs(predicted_score - rating)) END AS mae
FROM ({HOLDOUT_OUTCOMES}) GROUP BY user_id
"""

ERRORS_BY_CENTERING = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS centering, count(*) AS n_holdout, count(predicted_score) AS n_scored,
        count(*) FILTER (outcome = 'undefined') AS n_undefined, avg(abs(predicted_score - rating)) AS mae
    FROM ({_holdout_outcomes_sql(centering_cte)})
    """
    for name, centering_cte in (
        ("original", _ORIGINAL_CENTERING_CTE),
        ("recentered", CENTERED),
    )
)

BASELINE_ERRORS = f"""
WITH {SPLIT},
guesses AS (
    SELECT 'global_mean' AS predictor, rating, (SELECT avg(rating) FROM known) AS guess FROM test
    UNION ALL SELECT 'user_mean', rating, (SELECT avg(rating) FROM known WHERE user_id = test.user_id) FROM test
    UNION ALL SELECT 'item_mean', rating, (SELECT avg(rating) FROM known WHERE item_id = test.item_id) FROM test
),
predictions AS (SELECT *, coalesce(guess, (SELECT avg(rating) FROM known)) AS predicted_score FROM guesses)
SELECT predictor, count(rating) AS n_test,
    count(rating) FILTER (guess IS NULL AND predictor <> 'global_mean') AS n_fallback, {_ERROR_METRICS}
FROM (VALUES ('global_mean'), ('user_mean'), ('item_mean')) AS names(predictor) LEFT JOIN predictions USING (predictor)
GROUP BY predictor
"""

_BIAS_ITERATIONS = ",".join(f"""
    items_{iteration} AS MATERIALIZED (
        SELECT item_id, count(*) AS n_ratings, sum(deviation - bias) / (count(*) + 10) AS bias
        FROM deviations JOIN users_{iteration - 1} USING (user_id) GROUP BY item_id
    ),
    users_{iteration} AS MATERIALIZED (
        SELECT user_id, count(*) AS n_ratings, sum(deviation - bias) / (count(*) + 10) AS bias
        FROM deviations JOIN items_{iteration} USING (item_id) GROUP BY user_id
    )""" for iteration in range(1, 11))

BIASES = f"""
WITH {COMPLETE_RATINGS},
deviations AS (SELECT user_id, item_id, rating - avg(rating) OVER () AS deviation FROM complete),
users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM complete),
{_BIAS_ITERATIONS}
SELECT 'user' AS entity, user_id AS entity_id, n_ratings, round(bias, 9) AS bias FROM users_10
UNION ALL SELECT 'item', item_id, n_ratings, round(bias, 9) FROM items_10
"""

ERRORS_BY_NEIGHBOR_COUNT = f"""
WITH {SPLIT}, rated AS (FROM train), {CENTERED}, {MATRIX},
sizes AS (SELECT unnest([1, 2, 5, 10, 20, 50]) AS n_neighbors),
scores AS (
    SELECT n_neighbors, rating, count(opinion) AS n_rated, {SCORE} AS predicted_score
    FROM validation JOIN means USING (user_id)
    JOIN (FROM ranked_edges JOIN sizes ON neighbor_rank <= n_neighbors) USING (item_id)
    LEFT JOIN opinions USING (user_id, neighbor_id)
    GROUP BY n_neighbors, user_id, item_id, rating
),
errors AS (
    SELECT n_neighbors, count(predicted_score) AS n_scored, count(predicted_score) FILTER (n_rated > 0) AS n_supported,
        avg(abs(predicted_score - rating)) AS mae
    FROM sizes LEFT JOIN scores USING (n_neighbors) GROUP BY ALL
)
SELECT *, mae IS NOT NULL AND row_number() OVER (ORDER BY round(mae, 9) NULLS LAST, n_neighbors) = 1 AS is_best
FROM errors
"""

ERRORS_BY_FOLD = " UNION ALL ".join(f"""
    SELECT {fold} AS fold, count(*) AS n_test, count(predicted_score) AS n_scored, {_ERROR_METRICS}
    FROM (
        WITH {COMPLETE_RATINGS},
        rated AS (FROM complete WHERE floor(5 * {PAIR_RANDOM_DRAW}) <> {fold}),
        test AS (SELECT DISTINCT * FROM complete WHERE floor(5 * {PAIR_RANDOM_DRAW}) = {fold}),
        wanted AS (SELECT DISTINCT user_id, item_id FROM test),
        {CENTERED}, {MATRIX}, {SCORES}
        FROM test LEFT JOIN scores USING (user_id, item_id)
    )
    """ for fold in range(5))

RANKING_METRICS = f"""
WITH {SPLIT}, rated AS (FROM known), {CENTERED}, {MATRIX}, {EVIDENCE_LISTS},
relevant AS (SELECT DISTINCT user_id, item_id FROM test WHERE rating >= 6),
names AS (SELECT unnest(['neighborhood', 'most_rated']) AS recommender),
listed AS (
    SELECT 'neighborhood' AS recommender, user_id, item_id, item_rank FROM lists
    UNION ALL
    SELECT 'most_rated', user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY n_raters DESC, item_id) AS n
    FROM (FROM (SELECT DISTINCT user_id FROM relevant), norms) ANTI JOIN rated USING (user_id, item_id)
    QUALIFY n <= 10
),
by_user AS (
    SELECT recommender, user_id, count(*) AS n_relevant, count(item_rank) AS hits,
        coalesce(sum(1 / log2(item_rank + 1)), 0) AS gain
    FROM (FROM names, relevant) LEFT JOIN listed USING (recommender, user_id, item_id) GROUP BY ALL
)
SELECT recommender, count(user_id) AS n_users,
    avg(hits / 10) AS precision_at_10,
    avg(hits / n_relevant) AS recall_at_10,
    avg(gain / list_sum([1 / log2(n + 1) FOR n IN generate_series(1, least(10, n_relevant))])) AS ndcg_at_10
FROM names LEFT JOIN by_user USING (recommender) GROUP BY ALL
"""


def _test_scores_sql(ratings_table: str) -> str:
    return f"""
    WITH rated AS (FROM {ratings_table}), {CENTERED}, {MATRIX}, wanted AS (SELECT user_id, item_id FROM test), {SCORES}
    FROM scores
    """


_EARLY_EVENTS = (
    "(FROM rating_events WHERE event_time < TIMESTAMPTZ '2025-03-24 00:00:00+00')"
)

PROMOTION_REPORT = f"""
WITH old AS (WITH {COMPLETE_RATINGS}, {DEDUPLICATED} FROM deduplicated),
newer AS (WITH {MERGED_EVENTS.replace("rating_events", _EARLY_EVENTS)} FROM merged),
newest AS (WITH {MERGED_EVENTS} FROM merged),
test AS (FROM newest ANTI JOIN old USING (user_id, item_id) ANTI JOIN newer USING (user_id, item_id)),
figures AS (
    SELECT count(*) AS n_test, count(a.predicted_score) AS n_old, count(b.predicted_score) AS n_newer,
        count(a.predicted_score + b.predicted_score) AS n_common,
        avg(abs(a.predicted_score - rating)) FILTER (b.predicted_score IS NOT NULL) AS old_mae,
        avg(abs(b.predicted_score - rating)) FILTER (a.predicted_score IS NOT NULL) AS newer_mae,
        coalesce(round(newer_mae, 9) <= round(old_mae, 9), false) AS wins
    FROM test LEFT JOIN ({_test_scores_sql("old")}) AS a USING (user_id, item_id)
    LEFT JOIN ({_test_scores_sql("newer")}) AS b USING (user_id, item_id)
)
SELECT 'current' AS model_name, (SELECT count(*) FROM old) AS n_ratings, n_test, n_old AS n_scored, n_common,
    old_mae AS mae, NOT wins AS is_published
FROM figures
UNION ALL SELECT 'candidate', (SELECT count(*) FROM newer), n_test, n_newer, n_common, newer_mae, wins FROM figures
"""
