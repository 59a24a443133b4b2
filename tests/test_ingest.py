"""Jobs that modify the stored ratings are restartable and idempotent."""

import pytest

from corate.jobs import ingest
from corate.queries import ratings_sql
from corate.sources.tables import read_table
from tests.support import assert_matches_sql, rows

COLUMNS = ["user_id", "item_id", "rating"]


def test_ingest_overwrites_table_and_quarantines_malformed_lines(storage, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    # The malformed line is synthetic test data.
    (folder / "a.csv").write_bytes(b'\xef\xbb\xbf1,2,3\r\n"4","5","6"\r\n7;8;9\r\n')
    assert rows(
        ingest.ingest_files(storage, str(folder), header=False, columns=["rating"])
    ) == [(3,), (6,)]
    assert rows(ingest.ingest_files(storage, str(folder))) == [("a.csv", 2, 4, 5, 6)]
    assert rows(ingest.read_ratings(storage)) == [(4, 5, 6)]
    assert rows(ingest.read_quarantine(storage)) == [
        ("a.csv", 3, "7;8;9\r", "field_count")
    ]


def test_merge_events_is_order_independent_and_idempotent(
    spark, storage, odd_dir, odd_ratings
):
    events_df = read_table(spark, odd_dir, "rating_events")
    for predicate in ("event_id % 2 = 1", "event_id % 2 = 0", "event_id % 3 = 0"):
        ingest.merge_events(storage, events_df.where(predicate), odd_ratings)
    expected_sql = (
        f"SELECT {', '.join(COLUMNS)} FROM ({ratings_sql.RATINGS_AFTER_EVENTS})"
    )
    assert_matches_sql(ingest.read_ratings(storage), expected_sql, odd_dir)


def test_upsert_rating_lines_is_idempotent(spark, storage, odd_dir, odd_ratings):
    lines_df = read_table(spark, odd_dir, "rating_lines")
    first_result = rows(
        ingest.upsert_rating_lines(storage, lines_df, odd_ratings), *COLUMNS
    )
    assert rows(ingest.upsert_rating_lines(storage, lines_df), *COLUMNS) == first_result
