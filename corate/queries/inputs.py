"""Input tables and scratch storage for a query."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from corate.plans.scratch import new_scratch_path
from corate.session import apply_defaults
from corate.sources.storage import Storage
from corate.sources.tables import read_table, stream_table

# Maximum number of files per micro-batch when a stream processes a backlog.
FILES_PER_BATCH = 1000


class Inputs:
    """Access to the tables in a data directory, and a fresh storage root for one query's results."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = apply_defaults(spark)
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.data_dir, name, FILES_PER_BATCH)

    @cached_property
    def ratings(self) -> DataFrame:
        return self.table("ratings")

    @cached_property
    def storage(self) -> Storage:
        return Storage(self.spark, new_scratch_path(self.spark))
