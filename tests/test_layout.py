"""Lookups of a few keys read only the buckets that can contain them.

The tests deliberately corrupt the data in all non-matching files but keep their footers, so scanning one would fail.
"""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from corate.jobs import neighborhood
from corate.operators.predict import predict_selected
from corate.sources import schemas
from corate.sources.storage import Storage
from corate.sources.tables import create_small_df
from corate.streaming.serving import SimilarItemRecommender
from corate.streaming.tables import UpsertTable
from tests.support import rows, setting

USER, ITEM = 20, 221


def corrupt_non_matching_files(folder: str, value: int, *columns: str) -> None:
    files = list(Path(folder).glob("*.parquet"))
    non_matching_files = [
        file
        for file in files
        if not any(value in pq.read_table(file)[name].to_pylist() for name in columns)
    ]
    assert len(non_matching_files) >= len(files) / 2
    for file in non_matching_files:
        corrupt_parquet_file(file)


def corrupt_parquet_file(file: Path) -> None:
    content = file.read_bytes()
    footer_size = 8 + int.from_bytes(content[-8:-4], "little")
    file.write_bytes(
        content[:4]
        + b"\xff" * (len(content) - 4 - footer_size)
        + content[-footer_size:]
    )


@pytest.fixture(scope="module", autouse=True)
def many_unchecked_files(spark):
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "6"),
    ):
        spark.conf.set("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        spark.conf.set("fs.file.impl.disable.cache", "true")
        yield
        for key in ("fs.file.impl", "fs.file.impl.disable.cache"):
            spark.conf.unset(key)


@pytest.fixture(scope="module")
def built(spark, odd_ratings, tmp_path_factory):
    storage = Storage(spark, str(tmp_path_factory.mktemp("laid_out")))
    neighborhood.build(storage, odd_ratings)
    return storage


def test_user_lookup_and_small_batch_read_only_matching_buckets(spark, built):
    model = neighborhood.load(built)
    job = SimilarItemRecommender(built)
    batch_df = create_small_df(
        spark,
        [(1, USER, 1), (2, USER, ITEM)],
        "event_id bigint, user_id bigint, item_id bigint",
    )
    expected = rows(predict_selected(model, batch_df))
    for table in ("cells", "user_means"):
        corrupt_non_matching_files(model.version.path(table), USER, "user_id")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        model.cells.collect()
    assert rows(predict_selected(model.for_user(USER), batch_df)) == expected
    assert not neighborhood.recommend_to_user(built, USER, threshold=0).isEmpty()
    job.write_batch(batch_df, 0)
    assert (2, USER, ITEM, 222, 1.0) in rows(job.result())


def test_item_lookup_reads_only_matching_tiles(built):
    model = neighborhood.load(built)
    item_pairs_df = model.similarity.where("1 IN (item_1_id, item_2_id)")
    expected = rows(item_pairs_df.selectExpr("item_1_id + item_2_id - 1", "similarity"))
    corrupt_non_matching_files(
        model.version.path("similarity"), 1, "item_1_id", "item_2_id"
    )
    assert rows(neighborhood.get_similar_items(built, 1, n=1000)) == expected


def test_small_batch_reads_only_matching_upsert_table_buckets(
    spark, storage, odd_ratings
):
    table = UpsertTable(
        storage.folder("ratings"), schemas.RATINGS, ["user_id", "item_id"]
    )
    table.seed(odd_ratings.dropna().dropDuplicates(["user_id", "item_id"]))
    corrupt_non_matching_files(table.folder.current().path("rows"), 220, "user_id")
    assert rows(
        table.previous(0, create_small_df(spark, [(220, ITEM)], schemas.HISTORY))
    ) == [(220, ITEM, 9)]
