"""Top-k search over sparse vectors, without joining queries and targets on their keys.

A join would pair all queries and targets that share a hot key. Instead, targets are hashed into large blocks, and each
tile (one target block and one query bucket) returns only its top candidates. ``kernels.sparse_scores`` defines the row
schemas and scoring.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from corate.kernels.sparse_scores import (
    RESULT_SCHEMA,
    SearchConfig,
    find_top_candidates,
)
from corate.plans.parallel import hash_bucket, task_count
from corate.plans.scratch import materialize

TARGETS_PER_BLOCK = 65_536
QUERIES_PER_TILE = 50_000

_QUERY_DEFAULTS = {"base": 0.0, "level": 0.0}
_TARGET_DEFAULTS = {"base": 0.0, "above": -math.inf, "up_to": math.inf}


def search_candidates(
    queries: DataFrame, targets: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return candidate matches (``id, level, match_id``) and partial counts to be summed (``id, level, n_counted``).

    The candidates include every query's top matches. They are returned without scores so that the caller can score all
    pairs consistently. The base and level input columns are optional.
    """
    queries = materialize(
        _with_defaults(queries, _QUERY_DEFAULTS, "id", "entries", "depth")
    )
    targets = materialize(_with_defaults(targets, _TARGET_DEFAULTS, "id", "entries"))
    n_blocks = max(math.ceil(targets.count() / TARGETS_PER_BLOCK), 1)
    n_buckets = math.ceil(
        task_count(queries.sparkSession, queries.count() * n_blocks, QUERIES_PER_TILE)
        / n_blocks
    )

    def group_by_tile(
        df: DataFrame, first_tile: Column, count: int, step: int
    ) -> GroupedData:
        tiles = F.explode(
            F.sequence(first_tile, first_tile + (count - 1) * step, F.lit(step))
        )
        return (
            df.withColumn("tile", tiles)
            .repartitionById(n_blocks * n_buckets, "tile")
            .groupBy("tile")
        )

    def search_tile(query_bucket: pa.Table, target_block: pa.Table) -> pa.Table:
        return find_top_candidates(query_bucket, target_block, config)

    query_groups = group_by_tile(
        queries, hash_bucket(n_buckets, "id"), n_blocks, n_buckets
    )
    target_groups = group_by_tile(
        targets, hash_bucket(n_blocks, "id") * n_buckets, n_buckets, 1
    )
    return query_groups.cogroup(target_groups).applyInArrow(
        search_tile, from_arrow_schema(RESULT_SCHEMA)
    )


def _with_defaults(
    df: DataFrame, defaults: dict[str, float], *required: str
) -> DataFrame:
    optional = [
        name if name in df.columns else F.lit(value).alias(name)
        for name, value in defaults.items()
    ]
    return df.select(*required, *optional)
