"""Tests for publishing recommendation lists across runs, and for model promotion and rollback."""

from pathlib import Path

import pytest
from corate.jobs import neighborhood, publishing
from corate.queries.recommendations_sql import PUBLISHED_LISTS
from corate.sources.tables import read_table
from tests.odd_tables import at
from tests.support import assert_matches_sql, rows


def test_publish_keeps_only_latest_lists_across_runs(
    spark, storage, odd_dir, odd_ratings
):
    neighborhood.build(storage, odd_ratings, keep_matrix=False)
    requests = read_table(spark, odd_dir, "recommend_requests")
    for run_filter in ("request_id % 2 = 1", "request_id % 2 = 0"):
        publishing.publish_lists(storage, requests.where(run_filter))
    assert_matches_sql(publishing.read_lists(storage), PUBLISHED_LISTS, odd_dir)

    files_before = sorted(Path(storage.published_lists).rglob("*"))
    publishing.publish_lists(
        storage, requests.selectExpr("* EXCEPT (threshold)", "99999D AS threshold")
    )
    assert publishing.read_lists(storage).isEmpty()
    assert sorted(Path(storage.published_lists).rglob("*")) == files_before
