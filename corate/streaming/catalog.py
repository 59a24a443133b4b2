"""Streaming job that keeps item metadata up to date."""

from pyspark.sql import DataFrame

from corate.operators.catalog import streaming_item_catalog
from corate.sources.schemas import PAGE_FIELDS
from corate.sources.storage import Storage
from corate.streaming.job import StreamJob
from corate.streaming.tables import UpsertTable


class ItemCatalog(StreamJob):
    """Upserts each item's latest successfully resolved page, so failed or stale fetches never replace valid metadata."""

    name = "item_catalog"
    input_table = "item_pages"

    def __init__(self, storage: Storage):
        super().__init__(storage)
        schema = f"item_id bigint, n_fetches bigint, n_failed bigint, fetch_id bigint, {PAGE_FIELDS}"
        self.table = UpsertTable(self.folder("items"), schema, ["item_id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # A micro-batch often has only a few files, so repartition to spread the expensive parsing across all cores.
        num_partitions = self.storage.spark.sparkContext.defaultParallelism
        return streaming_item_catalog(stream_df.repartition(num_partitions, "fetch_id"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.table.read()
