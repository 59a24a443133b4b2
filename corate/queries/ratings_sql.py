"""DuckDB reference SQL for ``corate.queries.ratings``."""

from corate.queries.shared_sql import (
    COMPLETE_RATINGS,
    DEDUPLICATED,
    HOLDOUT,
    MERGED_EVENTS,
    MERGED_FILES,
    PARSED_LINES,
    SPLIT,
)

VALID_LINES = f"WITH {PARSED_LINES} SELECT file_name, line_no, user_id, item_id, rating FROM parsed WHERE reason IS NULL"

REJECTED_LINES = f"WITH {PARSED_LINES} SELECT file_name, line_no, raw_line, reason FROM parsed WHERE reason IS NOT NULL"

DISPATCHED_JOBS = r"""
WITH options AS (
    SELECT submission_id,
        coalesce(args[1] IN ('true', 'nostop'), false) AS is_local,
        coalesce(args[2] = 'true', true) AS factors,
        coalesce(args[3] = 'true', false) AS regenerate,
        coalesce(args[4] = 'true', false) AS evaluate,
        coalesce(args[5], '') AS root,
        coalesce(args[6], '-1') AS user_text,
        coalesce(args[7], '6') AS threshold_text,
        coalesce(args[8], '10') AS limit_text,
        coalesce(args[9], '0.5') AS ceil_text,
        regexp_full_match(user_text, '[+-]?[0-9]+') AND try_cast(user_text AS BIGINT) IS NOT NULL
            AND regexp_full_match(limit_text, '[+-]?[0-9]+') AND try_cast(limit_text AS INTEGER) IS NOT NULL
            AND regexp_full_match(threshold_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND regexp_full_match(ceil_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS parses
    FROM job_submissions
)
SELECT submission_id,
    CASE WHEN NOT parses THEN 'bad_number'
        WHEN NOT is_local AND root = '' THEN 'missing_root'
        WHEN evaluate AND factors THEN 'evaluate_mf'
        WHEN evaluate AND regenerate THEN 'evaluate_cf'
        WHEN evaluate THEN 'evaluate_cf_stored'
        WHEN factors AND regenerate THEN 'build_mf'
        WHEN factors THEN 'recommend_mf'
        WHEN regenerate THEN 'build_cf'
        WHEN try_cast(user_text AS BIGINT) > 0 THEN 'recommend_cf'
        ELSE 'describe_model'
    END AS job_mode,
    CASE WHEN parses THEN try_cast(user_text AS BIGINT) END AS user_id,
    CASE WHEN parses THEN try_cast(threshold_text AS DOUBLE) END AS threshold,
    CASE WHEN parses THEN try_cast(limit_text AS INTEGER) END AS result_limit
FROM options
"""

QUALITY_REPORT = f"""
WITH {COMPLETE_RATINGS}
SELECT count(*) AS n_rows,
    count(*) - count(user_id) AS n_null_user,
    count(*) - count(item_id) AS n_null_item,
    count(*) - count(rating) AS n_null_rating,
    (SELECT count(*) FROM complete) AS n_complete,
    (SELECT count(*) FROM complete WHERE rating NOT BETWEEN 1 AND 10) AS n_off_scale,
    (SELECT count(*) - count(DISTINCT (user_id, item_id, rating)) FROM complete) AS n_extra_copies,
    (SELECT count(*) FROM (
        SELECT 1 FROM complete GROUP BY user_id, item_id HAVING count(DISTINCT rating) > 1
    )) AS n_conflicting_pairs,
    (SELECT count(*) FROM complete
        WHERE least(user_id, item_id) < -2147483648 OR greatest(user_id, item_id) > 2147483647) AS n_wide_ids,
    (SELECT count(*) FROM (
        SELECT 1 FROM complete GROUP BY user_id HAVING count(DISTINCT item_id) > 1 AND count(DISTINCT rating) = 1
    )) AS n_flat_users
FROM ratings
"""

DEDUPLICATED_RATINGS = f"""
WITH {COMPLETE_RATINGS}
SELECT user_id, item_id, max(rating) AS rating, count(*) AS n_rows, count(DISTINCT rating) AS n_values
FROM complete GROUP BY ALL
"""

RATINGS_AFTER_EVENTS = f"WITH {MERGED_EVENTS} SELECT * FROM merged"

RATINGS_AFTER_IMPORTS = f"WITH {COMPLETE_RATINGS}, {DEDUPLICATED}, {PARSED_LINES}, {MERGED_FILES} SELECT * FROM merged"

USER_MEANS = f"""
WITH {COMPLETE_RATINGS} SELECT user_id, count(*) AS n_ratings, avg(rating) AS average_rating FROM complete GROUP BY ALL
"""

CENTERED_RATINGS = f"""
WITH {COMPLETE_RATINGS} SELECT *, rating - avg(rating) OVER (PARTITION BY user_id) AS normalized_rating FROM complete
"""

USER_HISTORIES = f"""
WITH {COMPLETE_RATINGS},
pairs AS (SELECT DISTINCT user_id, item_id FROM complete),
catalog AS (
    SELECT a.item_id, bool_or(a.item_id <> b.item_id) AS scorable
    FROM pairs AS a JOIN pairs AS b USING (user_id) GROUP BY ALL
),
histories AS (SELECT user_id, list(item_id ORDER BY item_id) AS rated_items FROM pairs GROUP BY ALL)
SELECT *,
    (SELECT count(*) FROM catalog WHERE NOT list_contains(rated_items, item_id)) AS n_unseen,
    (SELECT count(*) FROM catalog WHERE NOT list_contains(rated_items, item_id) AND scorable) AS n_candidates
FROM histories
"""

HOLDOUT_SPLIT = f"WITH {HOLDOUT} SELECT * FROM holdout"

THREE_WAY_SPLIT = f"WITH {SPLIT} SELECT * FROM split"

SPLIT_COUNTS = f"""
WITH {SPLIT},
flagged AS (
    SELECT *,
        user_id NOT IN (SELECT user_id FROM train) AS cold_user,
        item_id NOT IN (SELECT item_id FROM train) AS cold_item
    FROM split
)
SELECT split_name, count(rating) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
    avg(rating) AS average_rating,
    count(*) FILTER (cold_user) AS n_cold_user,
    count(*) FILTER (cold_item) AS n_cold_item,
    count(*) FILTER (NOT cold_user AND NOT cold_item) AS n_scorable
FROM (VALUES ('train'), ('validation'), ('test')) AS names(split_name) LEFT JOIN flagged USING (split_name)
GROUP BY ALL
"""
