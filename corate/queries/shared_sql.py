"""Common table expressions (CTEs) shared by the SQL queries.

These are naive implementations, including self-joins, so they are only suitable for small tables.
"""

COMPLETE_RATINGS = """complete AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
)"""

PAIR_RANDOM_DRAW = "(('0x' || substr(md5(user_id || ':' || item_id || ':42'), 1, 8))::BIGINT / 4294967296)"

# Requires the `complete` CTE.
DEDUPLICATED = "deduplicated AS (SELECT user_id, item_id, max(rating) AS rating FROM complete GROUP BY ALL)"

SPLIT = f"""{COMPLETE_RATINGS},
drawn AS (SELECT *, {PAIR_RANDOM_DRAW} AS draw FROM complete),
train AS (SELECT * EXCLUDE (draw) FROM drawn WHERE draw < 0.6),
validation AS (SELECT DISTINCT * EXCLUDE (draw) FROM drawn WHERE draw >= 0.6 AND draw < 0.8),
test AS (SELECT DISTINCT * EXCLUDE (draw) FROM drawn WHERE draw >= 0.8),
known AS (FROM train UNION ALL FROM validation),
split AS (
    SELECT *, 'train' AS split_name FROM train
    UNION ALL SELECT *, 'validation' FROM validation
    UNION ALL SELECT *, 'test' FROM test
)"""

HOLDOUT = f"""{COMPLETE_RATINGS},
drawn AS (
    SELECT DISTINCT *, rating - avg(rating) OVER (PARTITION BY user_id) AS normalized_rating, {PAIR_RANDOM_DRAW} AS draw
    FROM complete
),
rates AS (
    SELECT user_id, min(tenths / 10) AS holdout_rate
    FROM drawn JOIN range(2, 11) AS ladder(tenths) ON draw < tenths / 10
    GROUP BY ALL
),
holdout AS (SELECT * EXCLUDE (draw), draw < holdout_rate AS held_out FROM drawn JOIN rates USING (user_id))"""

PARSED_LINES = r"""fields AS (
    SELECT *,
        regexp_replace(raw_line, '\r$', '') AS body,
        [regexp_replace(field, '(?s)^"(.*)"$', '\1') FOR field IN string_split(body, ',')] AS fields
    FROM rating_lines WHERE line_no <> 1
),
parsed AS (
    SELECT file_name, line_no, raw_line,
        try_cast(fields[1] AS BIGINT) AS user_id,
        try_cast(fields[2] AS BIGINT) AS item_id,
        try_cast(fields[3] AS INTEGER) AS rating,
        CASE WHEN replace(body, ' ', '') = '' THEN 'blank'
            WHEN len(fields) <> 3 THEN 'field_count'
            WHEN list_contains(fields, '') THEN 'missing_value'
            WHEN NOT list_bool_and([regexp_full_match(field, '[+-]?[0-9]+') FOR field IN fields]) THEN 'not_integer'
            WHEN user_id IS NULL OR item_id IS NULL OR rating IS NULL THEN 'too_large'
        END AS reason
    FROM fields
)"""

# Requires the `deduplicated` and `parsed` CTEs.
MERGED_FILES = """last_lines AS (
    FROM parsed WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY file_name DESC, line_no DESC) = 1
),
merged AS (
    SELECT user_id, item_id, coalesce(new.rating, old.rating) AS rating, file_name AS source_file,
        CASE WHEN file_name IS NULL THEN 'kept' WHEN old.rating IS NULL THEN 'inserted' ELSE 'updated' END AS origin
    FROM deduplicated AS old FULL JOIN last_lines AS new USING (user_id, item_id)
)"""

EVENTS = """usable AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(event_time))::DATE AS event_day
    FROM rating_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND event_time IS NOT NULL
        AND (event_kind = 'remove' OR (event_kind = 'rate' AND rating IS NOT NULL))
),
deciding AS (
    FROM usable QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY event_time DESC, event_id DESC) = 1
)"""

MERGED_EVENTS = f"""{COMPLETE_RATINGS}, {DEDUPLICATED}, {EVENTS},
merged AS (
    SELECT user_id, item_id, coalesce(new.rating, old.rating) AS rating,
        CASE WHEN event_id IS NULL THEN 'kept' WHEN old.rating IS NULL THEN 'inserted' ELSE 'updated' END AS origin
    FROM deduplicated AS old FULL JOIN deciding AS new USING (user_id, item_id)
    WHERE event_kind IS DISTINCT FROM 'remove'
)"""

# Requires the `rated` CTE, which holds the model's training data.
MEANS = (
    "means AS (SELECT user_id, avg(rating) AS average_rating FROM rated GROUP BY ALL)"
)
CENTERED = f"""{MEANS},
centered AS (
    SELECT user_id, item_id, rating, rating - average_rating AS normalized_rating FROM rated JOIN means USING (user_id)
)"""

# Requires the `centered` CTE.
MATRIX = """norms AS (
    SELECT item_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters,
        sqrt(sum(normalized_rating * normalized_rating)) AS norm
    FROM centered GROUP BY ALL
),
products AS (
    SELECT user_id, a.item_id AS item_1_id, b.item_id AS item_2_id, a.normalized_rating * b.normalized_rating AS product
    FROM centered AS a JOIN centered AS b USING (user_id)
    WHERE a.item_id < b.item_id
),
matrix AS (
    SELECT item_1_id, item_2_id, round(sum(product) / nullif(any_value(a.norm * b.norm), 0), 9) AS similarity
    FROM products JOIN norms AS a ON a.item_id = item_1_id JOIN norms AS b ON b.item_id = item_2_id
    GROUP BY ALL
),
edges AS (
    SELECT item_1_id AS item_id, item_2_id AS neighbor_id, similarity FROM matrix
    UNION ALL SELECT item_2_id, item_1_id, similarity FROM matrix
),
most_similar AS (
    SELECT item_id, neighbor_id,
        row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, neighbor_id)::INTEGER AS neighbor_rank,
        similarity
    FROM edges WHERE similarity IS NOT NULL
    QUALIFY neighbor_rank <= 5
),
ranked_edges AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, neighbor_id)::INTEGER AS neighbor_rank
    FROM (SELECT item_id, neighbor_id, coalesce(similarity, 0) AS similarity FROM edges)
),
neighbors AS (FROM ranked_edges WHERE neighbor_rank <= 5),
opinions AS (
    SELECT user_id, item_id AS neighbor_id, avg(rating) AS neighbor_rating, avg(normalized_rating) AS opinion
    FROM centered GROUP BY ALL
)"""

MODEL = f"{COMPLETE_RATINGS}, rated AS (FROM complete), {CENTERED}, {MATRIX}"

SCORE = """round(
    any_value(average_rating) + sum(similarity * coalesce(opinion, 0)) / nullif(round(sum(similarity), 9), 0), 6
)"""

# Requires the model CTEs and `wanted`, which holds the distinct pairs to score.
SCORES = f"""terms AS (
    FROM wanted JOIN means USING (user_id) JOIN neighbors USING (item_id)
    LEFT JOIN opinions USING (user_id, neighbor_id)
),
scores AS (SELECT user_id, item_id, {SCORE} AS predicted_score FROM terms GROUP BY user_id, item_id)"""

# Requires the model CTEs.
EVIDENCE_LISTS = f"""wanted AS (
    SELECT user_id, item_id FROM opinions JOIN neighbors USING (neighbor_id) EXCEPT SELECT user_id, item_id FROM rated
),
{SCORES},
lists AS (
    SELECT user_id, item_id,
        row_number() OVER (PARTITION BY user_id ORDER BY predicted_score DESC, item_id)::INTEGER AS item_rank,
        predicted_score
    FROM scores WHERE predicted_score >= 6
    QUALIFY item_rank <= 10
)"""

REQUESTS = """requests AS (
    SELECT request_id, user_id,
        CASE WHEN threshold IS NULL THEN 6 WHEN threshold > 0 AND NOT isnan(threshold) THEN threshold END AS lowest,
        CASE WHEN result_limit <= 0 THEN 9223372036854775807 ELSE coalesce(result_limit, 10) END AS longest,
        CASE WHEN similarity_ceil IS NULL OR isnan(similarity_ceil) THEN 0.5 ELSE similarity_ceil END AS weakest
    FROM recommend_requests
)"""

# Requires the `complete` CTE.
DAMPED_SCORES = """damped AS (
    SELECT item_id, round((sum(rating) + 10 * (SELECT avg(rating) FROM complete)) / (count(*) + 10), 9) AS damped_score
    FROM complete GROUP BY item_id
)"""


def _extract_text_sql(html_expr: str) -> str:
    text_expr = f"regexp_replace({html_expr}, '<[^>]*>', '', 'g')"
    for entity, character in (
        ("&lt;", "<"),
        ("&gt;", ">"),
        ("&quot;", '"'),
        ("&#x27;", "''"),
        ("&amp;", "&"),
    ):
        text_expr = f"replace({text_expr}, '{entity}', '{character}')"
    return text_expr


# Regular expressions cannot parse arbitrary nesting; these assume that a field's div contains no nested div.
PAGES = rf"""blocks AS (
    SELECT *,
        regexp_extract(html, '(?s)<div[^>]* class="([^"]* )?h1-title( [^"]*)?"[^>]*>.*?</div>') AS block,
        regexp_extract(block, '(?s)<h1 class="title-name h1_bold_none">(.*?)</h1>', 1) AS heading,
        regexp_extract(block, '(?s)<p class="title-english title-inherit">(.*?)</p>', 1) AS subheading,
        regexp_extract(html, '(?s)<div[^>]* class="(?:[^"]* )?score-label(?: [^"]*)?"[^>]*>(.*?)</div>', 1) AS score,
        coalesce(
            nullif(regexp_extract(html, '(?s)<span[^>]*>Genres:</span>.*?</div>'), ''),
            regexp_extract(html, '(?s)<span[^>]*>Genre:</span>.*?</div>')
        ) AS facts
    FROM item_pages
),
metadata AS (
    SELECT item_id, fetch_id, {_extract_text_sql("heading")} AS title, {_extract_text_sql("subheading")} AS title_english,
        coalesce(try_cast({_extract_text_sql("score")} AS DOUBLE), 0) AS avg_score,
        [{_extract_text_sql("link")} FOR link IN regexp_extract_all(facts, '(?s)<a\b[^>]*>(.*?)</a>', 1)] AS genres
    FROM blocks WHERE block <> ''
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)"""
