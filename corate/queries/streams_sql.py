"""DuckDB SQL queries that reproduce the final results of ``corate.queries.streams``."""

from corate.queries.recommendations_sql import REQUEST_RECOMMENDATIONS
from corate.queries.shared_sql import (
    COMPLETE_RATINGS,
    EVENTS,
    MERGED_EVENTS,
    MODEL,
    PAGES,
    PARSED_LINES,
    SCORES,
)

LOAD_REPORTS = f"""
WITH {PARSED_LINES}
SELECT file_name, count(line_no) AS n_lines, count(line_no) - count(reason) AS n_good, count(reason) AS n_rejected,
    count(DISTINCT user_id) FILTER (reason IS NULL) AS n_users
FROM (SELECT DISTINCT file_name FROM rating_lines) LEFT JOIN parsed USING (file_name)
GROUP BY ALL
"""

CURRENT_RATINGS = f"""
WITH {EVENTS}
SELECT user_id, item_id, event_id, event_time, event_kind = 'remove' AS is_removed,
    CASE WHEN event_kind = 'rate' THEN rating END AS rating
FROM deciding
"""

CURRENT_USER_MEANS = f"""
WITH {MERGED_EVENTS} SELECT user_id, count(*) AS n_ratings, avg(rating) AS average_rating FROM merged GROUP BY ALL
"""

ITEM_ACTIVITY = f"""
WITH {EVENTS}
SELECT item_id, event_day,
    count(*) FILTER (event_kind = 'rate') AS n_rated,
    count(*) FILTER (event_kind = 'remove') AS n_removed,
    avg(rating) FILTER (event_kind = 'rate') AS average_rating,
    count(*) FILTER (epoch_us(received_at) - epoch_us(event_time) > 3600000000) AS n_late
FROM usable GROUP BY ALL
"""

ITEM_CATALOG = f"""
WITH {PAGES},
fetches AS (
    SELECT item_id, count(*) AS n_fetches, count(*) FILTER (coalesce(block, '') = '') AS n_failed
    FROM blocks GROUP BY ALL
)
SELECT * FROM fetches LEFT JOIN metadata USING (item_id)
"""

RESPONSES = f"""
WITH answers AS (SELECT request_id, list(item_id ORDER BY item_rank) AS items FROM ({REQUEST_RECOMMENDATIONS}) GROUP BY ALL),
{COMPLETE_RATINGS}
SELECT request_id, user_id,
    CASE WHEN user_id IS NULL OR user_id <= 0 THEN 'bad_user'
        WHEN user_id NOT IN (SELECT user_id FROM complete) THEN 'unknown_user'
        WHEN items IS NULL THEN 'empty'
        ELSE 'served'
    END AS outcome,
    coalesce(items, []) AS item_ids
FROM recommend_requests LEFT JOIN answers USING (request_id)
"""

DAILY_ERRORS = f"""
WITH {MODEL}, {EVENTS},
unseen AS (FROM usable ANTI JOIN rated USING (user_id, item_id) WHERE event_kind = 'rate'),
wanted AS (SELECT DISTINCT user_id, item_id FROM unseen),
{SCORES}
SELECT event_day, count(*) AS n_events, count(predicted_score) AS n_scored, avg(abs(predicted_score - rating)) AS mae
FROM unseen LEFT JOIN scores USING (user_id, item_id)
GROUP BY ALL
"""

SUGGESTIONS = f"""
WITH {MODEL}, {EVENTS}
SELECT event_id, user_id, item_id, neighbor_id AS suggested_id, similarity
FROM usable JOIN most_similar USING (item_id) ANTI JOIN opinions USING (user_id, neighbor_id)
WHERE event_kind = 'rate' AND rating >= 6 AND similarity >= 0.5
"""
