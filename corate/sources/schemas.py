"""Explicit schema definitions. This library never uses schema inference."""

RATINGS = "user_id bigint, item_id bigint, rating int"
RATING_LINES = "file_name string, line_no bigint, raw_line string"

INPUT_TABLES = {
    "ratings": RATINGS,
    "rating_lines": RATING_LINES,
    "rating_events": (
        "event_id bigint, user_id bigint, item_id bigint, event_kind string, rating int, "
        "event_time timestamp, received_at timestamp"
    ),
    "item_pages": "fetch_id bigint, item_id bigint, url string, fetched_at timestamp, http_status int, html string",
    "recommend_requests": (
        "request_id bigint, user_id bigint, threshold double, result_limit int, similarity_ceil double, "
        "requested_at timestamp"
    ),
    "candidate_pairs": "user_id bigint, item_id bigint",
    "job_submissions": "submission_id bigint, submitted_at timestamp, args array<string>",
}

IMPORTED_RATINGS = f"file_name string, line_no bigint, {RATINGS}"
REJECTED_LINES = f"{RATING_LINES}, reason string"
# The stored table tracks each rating's source event; a deleted rating is kept as a tombstone row with a null rating.
TIMESTAMPED_RATINGS = f"{RATINGS}, event_time timestamp, event_id bigint"

USER_MEANS = "user_id bigint, average_rating double"
CENTERED_RATINGS = f"{RATINGS}, normalized_rating double"
CELLS = (
    "user_id bigint, item_id bigint, n_rows bigint, rating double, centered double, squares double, "
    "average_rating double"
)
SIMILARITY = "item_1_id bigint, item_2_id bigint, similarity double"
REFRESHABLE_SIMILARITY = f"{SIMILARITY}, numerator double, n_coraters double"
NEIGHBORS = "item_id bigint, neighbors array<struct<neighbor_id:bigint,similarity:double>>, similarity_sum double"

USER_FACTORS = "user_id bigint, factors array<float>"
ITEM_FACTORS = "item_id bigint, factors array<float>"
HISTORY = "user_id bigint, item_id bigint"

SINGLE_LIST = "item_id bigint, predicted_score double"
USER_LISTS = "user_id bigint, item_id bigint, item_rank int, predicted_score double"
REQUEST_LISTS = f"request_id bigint, {USER_LISTS}"
PAGE_FIELDS = (
    "title string, title_english string, avg_score double, genres array<string>"
)
