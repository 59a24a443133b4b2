"""Helpers for task sizing, partitioning and running Spark jobs concurrently."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from itertools import batched

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.plans.scratch import scratch_scope
from corate.sources import filesystem

# A Parquet row group cannot be split, so an input below this many bytes per core may leave cores idle.
_BYTES_PER_CORE = 16 << 20
# Maximum number of consecutive positions exploded from one row; longer ranges are chunked and shuffled first.
POSITIONS_PER_STEP = 8192
# Steps that each process a full table run concurrently only while their combined row count stays within this limit.
MAX_CONCURRENT_ROWS = 32_000_000


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, size: float, size_per_task: float) -> int:
    """Return the number of tasks needed to use every core and keep each task within ``size_per_task``."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(size / size_per_task))


def hash_bucket(n_buckets: int | Column, *columns: str | Column) -> Column:
    """Hash the columns to an int in ``[0, n_buckets)``. The result is deterministic, so it is stable across retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_buckets)).cast("int")


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs have enough splits."""
    spark, files = df.sparkSession, df.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        len(files) < n_cores
        and sum(filesystem.size(spark, file) for file in files)
        < n_cores * _BYTES_PER_CORE
    )
    return df.repartition(n_cores, *keys) if is_small else df


def expand_positions(
    df: DataFrame, last_position: Column, output_col: str
) -> DataFrame:
    """Repeat each distinct row with ``output_col`` from 1 to ``last_position``, splitting long ranges across tasks."""
    chunk_size = F.lit(POSITIONS_PER_STEP).cast("bigint")
    chunks_df = (
        df.withColumn("_last", last_position.cast("bigint"))
        .where("_last > 0")
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(1).cast("bigint"), "_last", chunk_size)),
        )
        # Set the partition count explicitly, or AQE would coalesce this small input into one task before the explode.
        .repartition(shuffle_partitions(df.sparkSession), *df.columns, "_first")
    )
    positions = F.sequence("_first", F.least("_last", F.col("_first") + chunk_size - 1))
    return chunks_df.select(*df.columns, F.explode(positions).alias(output_col))


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps that submit Spark jobs in threads, so one's small stages overlap another's large ones."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def run_with_bounded_concurrency(
    spark: SparkSession, n_rows: int, *steps: Callable[[], object]
) -> list:
    """Call ``run_concurrently`` in batches to limit disk usage. Each step reads ``n_rows`` and returns plain values.

    Large steps saturate the cluster and run sequentially. A step's intermediate tables are deleted when it finishes.
    """
    scoped_steps = [scratch_scope(spark)(step) for step in steps]
    batches = batched(scoped_steps, max(MAX_CONCURRENT_ROWS // max(n_rows, 1), 1))
    return [result for batch in batches for result in run_concurrently(spark, *batch)]
