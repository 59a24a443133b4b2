"""DuckDB reference SQL for ``corate.queries.catalog``."""

from corate.queries.shared_sql import COMPLETE_RATINGS, DAMPED_SCORES, PAGES

_GENRES = f"{PAGES}, genres AS (SELECT item_id, title, unnest(list_distinct(genres)) AS genre FROM metadata)"

PAGE_METADATA = f"WITH {PAGES} SELECT * EXCLUDE (fetch_id) FROM metadata"

GENRE_PROFILES = f"""
WITH {COMPLETE_RATINGS}, {_GENRES}
SELECT user_id, genre, count(*) AS n_ratings, avg(rating) AS average_rating,
    round(avg(rating) - any_value(overall), 9) AS affinity
FROM (SELECT *, avg(rating) OVER (PARTITION BY user_id) AS overall FROM complete) JOIN genres USING (item_id)
GROUP BY user_id, genre
"""

GENRE_TOP_ITEMS = f"""
WITH {COMPLETE_RATINGS}, {DAMPED_SCORES}, {_GENRES}
SELECT genre, item_id, row_number() OVER (PARTITION BY genre ORDER BY damped_score DESC, item_id)::INTEGER AS item_rank,
    title, damped_score
FROM damped JOIN genres USING (item_id)
QUALIFY item_rank <= 10
"""

ITEM_SUMMARIES = f"""
WITH {COMPLETE_RATINGS}, {PAGES},
means AS (SELECT item_id, count(*) AS n_ratings, avg(rating) AS average_rating FROM complete GROUP BY ALL),
fetched AS (SELECT DISTINCT item_id, true AS was_fetched FROM item_pages)
SELECT item_id,
    CASE WHEN fetch_id IS NOT NULL THEN 'resolved'
        WHEN was_fetched THEN 'unresolved'
        ELSE 'not_fetched'
    END AS page_state,
    title, avg_score, coalesce(n_ratings, 0) AS n_ratings, average_rating,
    round(average_rating - nullif(avg_score, 0), 9) AS score_gap
FROM means FULL JOIN fetched USING (item_id) LEFT JOIN metadata USING (item_id)
"""

NEW_ITEM_LISTS = f"""
WITH {COMPLETE_RATINGS}, {_GENRES},
overall AS (SELECT user_id, avg(rating) AS base FROM complete GROUP BY ALL),
tastes AS (SELECT user_id, genre, avg(rating) AS liking FROM complete JOIN genres USING (item_id) GROUP BY ALL),
scores AS (
    SELECT user_id, item_id, round(avg(coalesce(liking, base)), 9) AS predicted_score, title
    FROM (FROM overall, (FROM genres ANTI JOIN complete USING (item_id))) LEFT JOIN tastes USING (user_id, genre)
    GROUP BY user_id, item_id, title HAVING count(liking) > 0
)
SELECT user_id, item_id,
    row_number() OVER (PARTITION BY user_id ORDER BY predicted_score DESC, item_id)::INTEGER AS item_rank,
    predicted_score, title
FROM scores WHERE predicted_score >= 6
QUALIFY item_rank <= 10
"""
