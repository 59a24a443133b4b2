"""Rank rows without moving a whole table or a skewed group into one task. Every ``order`` must be free of ties."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corate.plans.joins import is_balanced, lookup_join
from corate.plans.scratch import materialize, ensure_materialized

Order = Sequence[str | Column]


def top_k(
    df: DataFrame, group_keys: Sequence[str], order: Order, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in the int column ``rank_col``.

    For a small ``k``, Spark limits each group to ``k`` rows per map task, so a skewed group is never shuffled in full.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return df.withColumn(rank_col, _row_number(group_keys, order)).where(
            F.col(rank_col) <= k
        )
    return (
        rank_within(df, group_keys, order, rank_col)
        .where(F.col(rank_col) <= k)
        .withColumn(rank_col, F.col(rank_col).cast("int"))
    )


def rank_within(
    df: DataFrame, group_keys: Sequence[str], order: Order, rank_col: str
) -> DataFrame:
    """Add a 1-based rank within each group, splitting skewed groups across tasks. Group keys must not be null."""
    df = ensure_materialized(df)
    if is_balanced(df, group_keys):
        return df.withColumn(rank_col, _row_number(group_keys, order).cast("bigint"))
    sorted_df = _range_partition_and_sort(df, [*group_keys, *order])
    segment_keys = ["_slice", *group_keys]
    segments_df = sorted_df.groupBy(*segment_keys).agg(
        F.max("_row").alias("last_row"), F.count("*").alias("n_rows")
    )
    last_rank = F.sum("n_rows").over(Window.partitionBy(*group_keys).orderBy("_slice"))
    offsets_df = segments_df.select(
        *segment_keys, (last_rank - F.col("last_row")).alias("_shift")
    )
    return lookup_join(sorted_df, offsets_df, segment_keys).select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias(rank_col)
    )


def number_rows(df: DataFrame, order: Order, output_col: str) -> tuple[DataFrame, int]:
    """Add a global 1-based row number, and also return the row count. Collects one summary row per partition."""
    sorted_df = _range_partition_and_sort(df, order)
    partition_stats = sorted(
        sorted_df.groupBy("_slice").agg(F.max("_row"), F.count("*")).collect()
    )
    cumulative_counts = list(accumulate(count for _, _, count in partition_stats))
    offsets = {
        partition_id: end - last_row
        for (partition_id, last_row, _), end in zip(partition_stats, cumulative_counts)
    }
    offset_literals = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    position = F.expr(f"_row + array({offset_literals})[_slice]")
    return sorted_df.select(*df.columns, position.alias(output_col)), max(
        cumulative_counts, default=0
    )


def _row_number(group_keys: Sequence[str], order: Order) -> Column:
    return F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order))


def _range_partition_and_sort(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition and sort the rows, adding a partition id and row ids that are consecutive within each partition.

    The result is materialized because range bounds are sampled and could change on recomputation.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
