"""Check that streaming results are independent of micro-batch boundaries and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from corate.jobs import neighborhood
from corate.queries import ratings_sql, streams_sql
from corate.sources.storage import Storage
from corate.sources.tables import create_small_df, stream_table
from corate.streaming.catalog import ItemCatalog
from corate.streaming.ratings import CurrentRatings, FileIngest, ItemActivity, UserMeans
from corate.streaming.serving import (
    PredictionErrorMonitor,
    RequestServer,
    SimilarItemRecommender,
)
from corate.streaming.tables import UpsertTable
from tests import odd_tables
from tests.support import assert_matches_sql, in_background, rows, get_selected_params

REFERENCE_SQL = {
    RequestServer: streams_sql.RESPONSES,
    FileIngest: streams_sql.LOAD_REPORTS,
    UserMeans: streams_sql.CURRENT_USER_MEANS,
    PredictionErrorMonitor: streams_sql.DAILY_ERRORS,
    SimilarItemRecommender: streams_sql.SUGGESTIONS,
    CurrentRatings: streams_sql.CURRENT_RATINGS,
    ItemActivity: streams_sql.ITEM_ACTIVITY,
    ItemCatalog: streams_sql.ITEM_CATALOG,
}


@pytest.fixture(scope="class")
def restarted_jobs(request, spark, odd_ratings, tmp_path_factory):
    """Run each job on three randomized micro-batches, restarting after the second is written but not committed."""
    root = tmp_path_factory.mktemp("streams")
    storage = Storage(spark, str(root))
    neighborhood.build(storage, odd_ratings, keep_matrix=False)

    def run_with_restart(job_type):
        class FailingJob(job_type):
            def write_batch(self, batch, batch_id):
                super().write_batch(batch, batch_id)
                if batch_id == 1:
                    raise RuntimeError("stopped by the test")

        table_name = job_type.input_table
        input_dir = root / "input" / job_type.name
        records = getattr(odd_tables, table_name)()
        random.Random(0).shuffle(records)
        for part in range(3):
            odd_tables.write(
                input_dir / f"{table_name}.parquet" / f"{part}.parquet",
                table_name,
                records[part::3],
            )
        stream = stream_table(spark, str(input_dir), table_name, files_per_batch=1)
        job_args = (storage, odd_ratings) if job_type is UserMeans else (storage,)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            FailingJob(*job_args).catch_up(stream)
        job = job_type(*job_args)
        job.catch_up(stream)
        return job

    with in_background(
        run_with_restart,
        dict.fromkeys(params["job_type"] for params in get_selected_params(request)),
    ) as jobs:
        yield jobs


class TestBatchesAndRestarts:
    @pytest.mark.parametrize("job_type", REFERENCE_SQL)
    def test_matches_reference_sql(self, restarted_jobs, odd_dir, job_type):
        assert_matches_sql(
            restarted_jobs[job_type].result().result(), REFERENCE_SQL[job_type], odd_dir
        )

    @pytest.mark.parametrize("job_type", [FileIngest])
    def test_writes_each_line_exactly_once(self, restarted_jobs, odd_dir, job_type):
        job = restarted_jobs[job_type].result()
        assert_matches_sql(job.ratings.read(), ratings_sql.VALID_LINES, odd_dir)
        assert_matches_sql(job.quarantine.read(), ratings_sql.REJECTED_LINES, odd_dir)


def test_batch_replay_and_compaction_preserve_totals(spark, storage):
    schema = "key int, total bigint"
    table = UpsertTable(storage.folder("totals"), schema, ["key"], compact_every=2)
    table.seed(create_small_df(spark, [(9, 100)], schema))
    for batch_id in (0, 1, 1, 2, 2):
        table.add(batch_id, create_small_df(spark, [(batch_id, 1), (5, 10)], schema))
    assert rows(table.read()) == [(0, 1), (1, 1), (2, 1), (5, 30), (9, 100)]
    assert table.superseded() == [
        version.uri for version in table.folder.versions()[:2]
    ]
