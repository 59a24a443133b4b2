"""Aggregate votes within user partitions, so that individual votes are never shuffled.

Joining ratings (``opinions``) to neighbour edges (``links``) produces one row per vote, all of which must then be
shuffled by user. Instead, users are hash-partitioned into *lanes* of bounded size. Each lane receives its users'
ratings and one copy of the edges of the items they rated, all packed into binary bundles, and returns only the
candidate scores. The row schemas are defined in ``kernels.tallies``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from corate.functions.numbers import SCORE_DIGITS, round_half_up
from corate.kernels import tallies
from corate.kernels.bundles import bundle_by
from corate.kernels.tallies import ScoringPartition
from corate.plans.joins import many_to_many_join
from corate.plans.parallel import hash_bucket, task_count
from corate.plans.scratch import materialize

# Each rating takes about 200 bytes of task memory, including its share of the edges.
OPINIONS_PER_LANE = 3_000_000
_LANES_PER_MASK = 64


@dataclass(frozen=True)
class Lanes:
    """Bundled scoring inputs, keyed by lane (user partition)."""

    parcels: DataFrame
    n_lanes: int

    @classmethod
    def of(
        cls,
        users: DataFrame,
        opinions: DataFrame,
        n_ratings: int,
        links: DataFrame,
        blanks: DataFrame,
    ) -> "Lanes":
        """Hash-partition users and their ratings into lanes.

        ``opinions`` is read twice. The small ``blanks`` table is replicated to every lane.
        """
        n_lanes = task_count(users.sparkSession, n_ratings, OPINIONS_PER_LANE)
        opinions = opinions.withColumn("lane", hash_bucket(n_lanes, "user_id"))
        tables = {
            "users": users.withColumn("lane", hash_bucket(n_lanes, "user_id")),
            "opinions": opinions,
            "links": _replicate_to_rater_lanes(links, opinions, n_lanes),
            "blanks": blanks.withColumn(
                "lane", F.explode(F.sequence(F.lit(0), F.lit(n_lanes - 1)))
            ),
        }
        return cls(
            reduce(
                DataFrame.union,
                [_bundle_by_lane(name, rows) for name, rows in tables.items()],
            ),
            n_lanes,
        )

    def leading(self) -> DataFrame:
        """``user_id, item_id, predicted_score`` rows that include each user's first ``depth`` down to ``threshold``."""
        return self._in_lanes(ScoringPartition.leading, tallies.SCORES_SCHEMA)

    def keenest(self) -> DataFrame:
        """Like ``leading``, but for each item's top users. ``n_users`` sums to the number who meet the threshold."""
        return self._in_lanes(ScoringPartition.keenest, tallies.AUDIENCES_SCHEMA)

    def _in_lanes(
        self,
        score_fn: Callable[[ScoringPartition], Iterator[pa.RecordBatch]],
        schema: pa.Schema,
    ) -> DataFrame:
        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition = ScoringPartition(pa.Table.from_batches(batches), SCORE_DIGITS)
            pa.default_memory_pool().release_unused()
            yield pa.RecordBatch.from_pylist([], schema)
            yield from score_fn(partition)

        lanes = self.parcels.repartitionById(self.n_lanes, "lane").groupBy("lane")
        scores = lanes.applyInArrow(score_partition, from_arrow_schema(schema))
        return scores.withColumn(
            "predicted_score", round_half_up(F.col("score"), SCORE_DIGITS)
        ).drop("score")


def _replicate_to_rater_lanes(
    links: DataFrame, opinions: DataFrame, n_lanes: int
) -> DataFrame:
    """Replicate each edge to the lanes that contain a rating of its neighbour, tracking those lanes in bitmasks."""
    lanes = opinions.selectExpr(
        "neighbor_id", "lane", f"lane % {_LANES_PER_MASK} AS bit"
    )
    masks = lanes.groupBy("neighbor_id", F.expr("lane - bit AS first")).agg(
        F.expr("bit_or(1L << bit) AS mask")
    )
    bits = F.explode(F.lit(list(range(min(n_lanes, _LANES_PER_MASK)))))
    exploded_links = many_to_many_join(
        links, materialize(masks), "neighbor_id"
    ).withColumn("bit", bits)
    return exploded_links.where("getbit(mask, bit) = 1").withColumn(
        "lane", F.col("first") + F.col("bit")
    )


def _bundle_by_lane(table_name: str, rows: DataFrame) -> DataFrame:
    fields = from_arrow_schema(tallies.TABLE_SCHEMAS[table_name])
    typed_df = rows.select(
        "lane", *[F.col(field.name).cast(field.dataType) for field in fields]
    )
    bundle_fn = partial(bundle_by, keys=["lane"], order=fields[0].name)
    return typed_df.mapInArrow(
        bundle_fn, "lane int, n_bundled bigint, bundle binary"
    ).withColumn("table", F.lit(table_name))
