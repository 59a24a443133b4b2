"""DuckDB SQL equivalents of the queries in ``corate.queries.recommendations``."""

from corate.queries.shared_sql import (
    CENTERED,
    COMPLETE_RATINGS,
    DAMPED_SCORES,
    DEDUPLICATED,
    EVIDENCE_LISTS,
    MATRIX,
    MERGED_FILES,
    MODEL,
    PAGES,
    PARSED_LINES,
    REQUESTS,
    SCORE,
    SCORES,
)

_CANDIDATES = f"{MODEL}, wanted AS (SELECT DISTINCT * FROM candidate_pairs), {SCORES}"

_DEFAULT_LISTS = """
SELECT user_id, item_id,
    row_number() OVER (PARTITION BY user_id ORDER BY predicted_score DESC, item_id)::INTEGER AS item_rank,
    predicted_score
FROM (
    FROM scores
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY predicted_score DESC NULLS FIRST, item_id) <= 10
)
WHERE predicted_score >= 6
"""

SELECTED_SCORES = f"WITH {_CANDIDATES} SELECT * FROM scores"

SELECTED_LISTS = f"WITH {_CANDIDATES} {_DEFAULT_LISTS}"

RATED_ONLY_SCORES = f"""
WITH {_CANDIDATES},
supported AS (
    SELECT user_id, item_id, count(*) AS n_rated, {SCORE} AS predicted_score
    FROM terms WHERE opinion IS NOT NULL GROUP BY user_id, item_id
)
SELECT user_id, item_id, coalesce(n_rated, 0)::INTEGER AS n_rated, supported.predicted_score
FROM scores LEFT JOIN supported USING (user_id, item_id)
"""

SCORES_FROM_RATED_NEIGHBORS = f"""
WITH {MODEL},
wanted AS (SELECT DISTINCT * FROM candidate_pairs SEMI JOIN norms USING (item_id)),
nearest AS (
    FROM wanted JOIN opinions USING (user_id) JOIN edges USING (item_id, neighbor_id) WHERE similarity > 0
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY similarity DESC, neighbor_id) <= 5
)
SELECT user_id, item_id, count(similarity)::INTEGER AS n_neighbors,
    coalesce({SCORE}, round(any_value(average_rating), 6)) AS predicted_score
FROM wanted JOIN means USING (user_id) LEFT JOIN nearest USING (user_id, item_id)
GROUP BY user_id, item_id
"""

REQUEST_RECOMMENDATIONS = f"""
WITH {MODEL}, {REQUESTS},
wanted AS (
    SELECT user_id, item_id FROM (SELECT DISTINCT user_id FROM requests WHERE user_id > 0), norms
    EXCEPT SELECT user_id, item_id FROM rated
),
{SCORES},
limited AS (
    FROM requests JOIN scores USING (user_id)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY predicted_score DESC NULLS FIRST, item_id) <= longest
)
SELECT request_id, user_id, item_id,
    row_number() OVER (
        PARTITION BY request_id ORDER BY predicted_score DESC NULLS FIRST, item_id
    )::INTEGER AS item_rank,
    predicted_score
FROM limited WHERE lowest IS NULL OR predicted_score >= lowest
"""

RECOMMENDATIONS_WITH_METADATA = f"""
WITH {PAGES} SELECT * EXCLUDE (fetch_id) FROM ({REQUEST_RECOMMENDATIONS}) JOIN metadata USING (item_id)
"""

ALL_USER_LISTS = f"""
WITH {MODEL},
wanted AS (SELECT user_id, item_id FROM means, norms EXCEPT SELECT user_id, item_id FROM rated),
{SCORES}
{_DEFAULT_LISTS}
"""

LISTS_WITH_EVIDENCE = f"WITH {MODEL}, {EVIDENCE_LISTS} SELECT * FROM lists"

RECOMMENDATIONS_ABOVE_FLOOR = f"""
WITH {MODEL}, {REQUESTS},
wanted AS (
    SELECT DISTINCT request_id, item_id
    FROM requests JOIN opinions USING (user_id) JOIN neighbors USING (neighbor_id)
    ANTI JOIN rated USING (user_id, item_id)
    WHERE user_id > 0 AND similarity >= weakest
),
scores AS (
    SELECT request_id, user_id, item_id, lowest, longest, {SCORE} AS predicted_score
    FROM wanted JOIN requests USING (request_id) JOIN means USING (user_id) JOIN neighbors USING (item_id)
    LEFT JOIN opinions USING (user_id, neighbor_id)
    WHERE similarity >= weakest
    GROUP BY request_id, user_id, item_id, lowest, longest
)
SELECT request_id, user_id, item_id,
    row_number() OVER (PARTITION BY request_id ORDER BY predicted_score DESC, item_id)::INTEGER AS item_rank,
    predicted_score
FROM scores WHERE predicted_score >= coalesce(lowest, predicted_score)
QUALIFY item_rank <= longest
"""

EXPLANATIONS = f"""
WITH {MODEL}, {EVIDENCE_LISTS}
SELECT user_id, item_id, neighbor_id, similarity, neighbor_rating,
    round(
        similarity * (neighbor_rating - average_rating) / sum(similarity) OVER (PARTITION BY user_id, item_id), 9
    ) AS contribution
FROM terms SEMI JOIN lists USING (user_id, item_id)
QUALIFY neighbor_rating IS NOT NULL
"""

EXPOSURE = f"""
WITH {MODEL}, {EVIDENCE_LISTS}
SELECT item_id, n_raters, count(user_id) AS n_lists, count(*) FILTER (item_rank = 1) AS n_first,
    count(user_id) / (SELECT nullif(count(DISTINCT user_id), 0) FROM lists) AS list_share,
    avg(predicted_score) AS average_score
FROM norms LEFT JOIN lists USING (item_id)
GROUP BY item_id, n_raters
"""

AUDIENCES = f"""
WITH {MODEL}, {EVIDENCE_LISTS}
SELECT item_id, user_id,
    row_number() OVER (PARTITION BY item_id ORDER BY predicted_score DESC, user_id)::INTEGER AS user_rank,
    predicted_score, count(*) OVER (PARTITION BY item_id) AS audience_size
FROM scores WHERE predicted_score >= 6
QUALIFY user_rank <= 10
"""

COLD_START_LISTS = f"""
WITH {COMPLETE_RATINGS}, {DAMPED_SCORES}, {REQUESTS}
SELECT request_id, item_id,
    row_number() OVER (PARTITION BY request_id ORDER BY damped_score DESC, item_id)::INTEGER AS item_rank, damped_score
FROM (FROM requests ANTI JOIN complete USING (user_id)), damped
WHERE lowest IS NULL OR damped_score >= lowest
QUALIFY item_rank <= longest
"""

TITLED_LISTS_AFTER_IMPORTS = f"""
WITH {COMPLETE_RATINGS}, {DEDUPLICATED}, {PARSED_LINES}, {MERGED_FILES},
rated AS (FROM merged), {CENTERED}, {MATRIX}, {EVIDENCE_LISTS}, {PAGES}
SELECT lists.*, title FROM lists JOIN metadata USING (item_id)
"""

PUBLISHED_LISTS = f"""
SELECT user_id, item_id, request_id, item_rank, predicted_score
FROM ({REQUEST_RECOMMENDATIONS}) SEMI JOIN (
    FROM recommend_requests
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY requested_at DESC, request_id DESC) = 1
) USING (request_id)
"""
