"""Distributed data flow for alternating least squares (ALS).

Ratings are sharded by user once. Each iteration then has two stages:

1. Each shard receives its item vectors, solves for its users, and emits partial terms for each item's regression.
2. The partial terms are shuffled by item, summed and solved, and each vector is sent back to the contributing shards.

A shard's partial terms for an item are never larger than one set of normal equations, so a popular item costs one small
row per shard rather than one per rating. A user too large for one shard is split across all shards and solved the same
way as items.

``pyspark.ml``'s ALS is not used because it supports only 32-bit ids, cannot warm-start from saved factors, and gathers
all ratings of an item in one task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from corate.errors import OptionError
from corate.kernels.least_squares import Spec
from corate.kernels.shards import Shard, pack, solve_and_route_factors
from corate.plans.joins import lookup_join
from corate.plans.parallel import hash_bucket, task_count
from corate.plans.scratch import materialize, rolling_store

# A task holds a few dozen values per rating, plus one per latent factor.
VALUES_PER_SHARD = 1 << 25
_VALUES_PER_RATING = 24
# Maximum number of iterations in one query before the result is checkpointed to truncate the lineage.
ITERATIONS_PER_QUERY = 5
# A query retains shuffle files for all its iterations, so it runs fewer if they would exceed this many full shards.
SHARDS_PER_QUERY = 25

_PACKED_SCHEMA = (
    "shard int, user_ids array<bigint>, item_ids array<bigint>, bundle binary"
)
_PARTIAL_TERMS_SCHEMA = "shard int, id bigint, is_summed boolean, terms array<float>"
_FACTOR_UPDATES_SCHEMA = "shards array<int>, id bigint, factors array<float>"
_ERRORS_SCHEMA = "model bigint, objective double, n_train double, train_error double, n_validation bigint, validation_error double"
VECTORS_SCHEMA = (
    "shard int, id bigint, factors array<float>, is_primary boolean, is_user boolean"
)


@dataclass(frozen=True)
class ShardedRatings:
    """Ratings packed into shards for ALS training.

    The training state is a ``VECTORS_SCHEMA`` table with one copy of an item's factors per shard that rates the item.
    User factors are solved from it, unless a row provides them explicitly.
    """

    packed: DataFrame
    n_shards: int
    has_split_users: bool
    specs: tuple[Spec, ...]
    iterations_per_query: int

    @classmethod
    def of(
        cls, rows: DataFrame, n_rows: int, specs: Sequence[Spec]
    ) -> "ShardedRatings":
        """Shard at most ``n_rows`` distinct rows of ``user_id, item_id, rating, weight``."""
        rows_per_shard = VALUES_PER_SHARD / (
            _VALUES_PER_RATING + sum(spec.rank for spec in specs)
        )
        n_shards = task_count(rows.sparkSession, n_rows, rows_per_shard)
        flagged_df = rows.withColumn("is_split", F.lit(False))
        has_split_users = False
        if n_rows > rows_per_shard:
            flagged_df, has_split_users = _flag_long_histories(
                materialize(rows), longest=rows_per_shard / 4
            )
        shard_id = hash_bucket(
            n_shards, "user_id", F.when(F.col("is_split"), F.col("item_id"))
        )
        packed = _group_by_partition_id(
            flagged_df.withColumn("shard", shard_id), "shard", n_shards
        ).applyInArrow(pack, _PACKED_SCHEMA)
        iteration_budget = int(SHARDS_PER_QUERY * rows_per_shard / max(n_rows, 1))
        # With split users, each step reads its input three times, so chaining steps would grow the plan exponentially.
        iterations_per_query = (
            1
            if has_split_users
            else min(max(iteration_budget, 1), ITERATIONS_PER_QUERY)
        )
        return cls(
            materialize(packed),
            n_shards,
            has_split_users,
            tuple(specs),
            iterations_per_query,
        )

    def start(
        self,
        init_expr: Column,
        item_factors: DataFrame | None = None,
        user_factors: DataFrame | None = None,
    ) -> DataFrame:
        """Initialize vectors from the given factors, using ``init_expr``, an expression of ``id``, for other items."""
        items = self._members("item_ids")
        if item_factors is not None:
            items = lookup_join(
                items, item_factors.withColumnRenamed("item_id", "id"), "id", "left"
            )
            init_expr = F.coalesce("factors", init_expr)
        vectors = items.withColumns({"factors": init_expr, "is_user": F.lit(False)})
        if user_factors is not None:
            users = lookup_join(
                self._members("user_ids"),
                user_factors.withColumnRenamed("user_id", "id"),
                "id",
            )
            vectors = vectors.unionByName(users.withColumn("is_user", F.lit(True)))
        return vectors.withColumn("is_primary", F.lit(False))

    def step(self, vectors: DataFrame) -> DataFrame:
        """Run one ALS iteration and return the updated vectors."""
        return _replicate_to_shards(self._solve_items(vectors), are_users=False)

    def iterate(self, vectors: DataFrame, iterations: int) -> DataFrame:
        """Run ALS iterations and return the updated vectors, each stored once and replicated to its shards on read."""
        if iterations < 1:
            raise OptionError("training needs at least one iteration")
        checkpoint = rolling_store()
        for iteration in range(1, iterations + 1):
            factor_updates = self._solve_items(vectors)
            if iteration == iterations or iteration % self.iterations_per_query == 0:
                factor_updates = checkpoint(factor_updates)
                if (
                    self.n_shards
                    > factor_updates.sparkSession.sparkContext.defaultParallelism
                ):
                    # Spark would read this small table in too few tasks for the fan-out that follows.
                    factor_updates = factor_updates.repartition(self.n_shards, "id")
            vectors = _replicate_to_shards(factor_updates, are_users=False)
        return vectors

    def user_factors(self, vectors: DataFrame) -> DataFrame:
        """Return ``user_id, factors`` rows, solved from the item vectors."""
        return self._in_shards(
            self._with_split_users(vectors),
            Shard.users,
            "user_id bigint, factors array<float>",
        )

    @staticmethod
    def item_factors(vectors: DataFrame) -> DataFrame:
        """Return ``item_id, factors`` rows from vectors produced by a ``step``."""
        return vectors.where("is_primary").selectExpr("id AS item_id", "factors")

    def errors(self, vectors: DataFrame) -> DataFrame:
        """Return the objective and the training and validation MAE for each ``model``, indexed from 0."""
        error_terms = self._in_shards(
            self._with_split_users(vectors), Shard.errors, _ERRORS_SCHEMA
        )
        return error_terms.groupBy("model").agg(
            F.sum("objective").alias("objective"),
            F.try_divide(F.sum("train_error"), F.sum("n_train")).alias("train_mae"),
            F.sum("n_validation").alias("n_validation"),
            F.try_divide(F.sum("validation_error"), F.sum("n_validation")).alias(
                "validation_mae"
            ),
        )

    def _members(self, ids: str) -> DataFrame:
        # Aliasing creates a new column, which avoids an ambiguous reference when cogrouping with the packed shards.
        return self.packed.select(
            F.col("shard").alias("shard"), F.explode(ids).alias("id")
        )

    def _with_split_users(self, vectors: DataFrame) -> DataFrame:
        """Add vectors for split users, which no single shard can solve, unless they are already provided."""
        if not self.has_split_users:
            return vectors
        user_vectors = _replicate_to_shards(
            self._solve(
                self._in_shards(vectors, Shard.split_user_shares, _PARTIAL_TERMS_SCHEMA)
            ),
            are_users=True,
        )
        return vectors.unionByName(
            user_vectors.join(vectors.where("is_user"), ["shard", "id"], "anti")
        )

    def _in_shards(
        self, vectors: DataFrame, shard_fn: Callable[[Shard], pa.Table], schema: str
    ) -> DataFrame:
        specs = self.specs
        grouped_ratings = _group_by_partition_id(
            self.packed.select("shard", "bundle"), "shard", self.n_shards
        )
        grouped_vectors = _group_by_partition_id(vectors, "shard", self.n_shards)
        return grouped_ratings.cogroup(grouped_vectors).applyInArrow(
            lambda packed, shard_vectors: shard_fn(Shard(packed, shard_vectors, specs)),
            schema,
        )

    def _solve_items(self, vectors: DataFrame) -> DataFrame:
        return self._solve(
            self._in_shards(
                self._with_split_users(vectors),
                Shard.item_shares,
                _PARTIAL_TERMS_SCHEMA,
            )
        )

    def _solve(self, partial_terms: DataFrame) -> DataFrame:
        specs = self.specs
        blocks = _group_by_partition_id(
            partial_terms.withColumn("block", hash_bucket(self.n_shards, "id")),
            "block",
            self.n_shards,
        )
        return blocks.applyInArrow(
            lambda block: solve_and_route_factors(block, specs), _FACTOR_UPDATES_SCHEMA
        )


def _replicate_to_shards(factor_updates: DataFrame, are_users: bool) -> DataFrame:
    """Replicate each vector to its destination shards, marking the first replica as primary."""
    replicas = factor_updates.select(
        F.posexplode("shards").alias("copy", "shard"), "id", "factors"
    )
    return replicas.withColumns(
        {"is_primary": F.col("copy") == 0, "is_user": F.lit(are_users)}
    ).drop("copy")


def _group_by_partition_id(
    df: DataFrame, partition_col: str, n_partitions: int
) -> GroupedData:
    return df.repartitionById(n_partitions, partition_col).groupBy(partition_col)


def _flag_long_histories(rows: DataFrame, longest: float) -> tuple[DataFrame, bool]:
    """Flag users with more than ``longest`` rows as ``is_split``, and also return whether any were flagged."""
    heavy_users = rows.groupBy("user_id").count().where(F.col("count") > longest)
    split_users = materialize(
        heavy_users.select("user_id", F.lit(True).alias("is_split"))
    )
    return (
        lookup_join(rows, split_users, "user_id", "left").fillna({"is_split": False}),
        not split_users.isEmpty(),
    )
