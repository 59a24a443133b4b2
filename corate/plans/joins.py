"""Equi-joins that broadcast a side only when it is measured to be small, and salt hot keys otherwise.

The right side is read twice, once to measure its size, so materialize it first if it is expensive to compute. A fact
table that must be shuffled is materialized here, to avoid computing it once for hot-key sampling and again for the join.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.plans.parallel import hash_bucket, shuffle_partitions
from corate.plans.scratch import ensure_materialized
from corate.plans.sizes import fits_broadcast
from corate.sources.tables import create_small_df

SAMPLE_RATE = 0.02
# Keys with fewer rows are not worth salting, regardless of their share of the data.
MIN_HOT_ROWS = 5_000

Keys = str | Sequence[str]


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with one row per key. ``how`` is inner, left, semi or anti."""
    return prepare_lookup_join(fact_df, lookup_df, on, how)(lookup_df)


def prepare_lookup_join(
    fact_df: DataFrame, reference_df: DataFrame, on: Keys, how: str = "inner"
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable ``lookup_join`` for iterative jobs.

    The join strategy is chosen once, assuming that every lookup table is the same size as ``reference_df``.
    """
    keys = _as_list(on)
    if fits_broadcast(reference_df):
        return lambda lookup_df: fact_df.join(F.broadcast(lookup_df), keys, how)
    fact_df = ensure_materialized(fact_df)
    if fits_broadcast(fact_df):
        # The broadcast semi join filters the lookup table in a single scan, leaving at most one row per fact row.
        fact_keys = F.broadcast(fact_df.select(*keys).distinct())
        return lambda lookup_df: fact_df.join(
            lookup_df.join(fact_keys, keys, "semi"), keys, how
        )
    salt = _Salt.of(fact_df, keys, "_salt")
    salted_df = salt.scatter(fact_df)
    return lambda lookup_df: _shuffle_join(
        salted_df, salt.repeat(lookup_df), keys + salt.columns, how
    ).drop(*salt.columns)


def many_to_many_join(
    fact_df: DataFrame, right_df: DataFrame, on: Keys, then_by: str | None = None
) -> DataFrame:
    """Inner join where a key may have many rows on both sides. Hot keys are salted on each side to span several tasks.

    ``then_by`` names a ``fact_df`` column that all downstream steps group by. If it is not skewed and ``right_df`` is
    broadcast, ``fact_df`` is repartitioned by it before the join fans out, so those steps need no shuffle.
    """
    keys = _as_list(on)
    if fits_broadcast(right_df):
        return (
            _repartition_unless_skewed(fact_df, then_by) if then_by else fact_df
        ).join(F.broadcast(right_df), keys)
    fact_df = ensure_materialized(fact_df)
    if fits_broadcast(fact_df):
        return F.broadcast(fact_df).join(right_df, keys)
    fact_salt = _Salt.of(fact_df, keys, "_across")
    right_salt = _Salt.of(right_df, keys, "_down")
    salt_cols = fact_salt.columns + right_salt.columns
    return _shuffle_join(
        right_salt.repeat(fact_salt.scatter(fact_df)),
        fact_salt.repeat(right_salt.scatter(right_df)),
        keys + salt_cols,
    ).drop(*salt_cols)


def is_balanced(df: DataFrame, keys: Keys) -> bool:
    """Return whether every key's rows fit in a single task, based on sampled key counts."""
    return not _hot_key_split_counts(df, F.xxhash64(*_as_list(keys)))


def fill_missing_groups(report_df: DataFrame, key: str, groups: Sequence) -> DataFrame:
    """Return a report row for each of a small, fixed set of groups, with ``n_`` counts of 0 for groups without data."""
    groups_df = report_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(groups))).alias(key)
    )
    count_cols = [column for column in report_df.columns if column.startswith("n_")]
    return groups_df.join(
        F.broadcast(report_df.where(F.col(key).isin(*groups))), key, "left"
    ).fillna(0, count_cols)


@dataclass(frozen=True)
class _Salt:
    """An extra join key that splits one side's hot keys into salt buckets. A no-op if there are no hot keys."""

    name: str
    key_hash: Column
    pieces: dict[int, int]

    @classmethod
    def of(cls, df: DataFrame, keys: list[str], name: str) -> "_Salt":
        dtypes = dict(df.dtypes)
        key_hash = F.xxhash64(*[F.col(key).cast(dtypes[key]) for key in keys])
        return cls(name, key_hash, _hot_key_split_counts(df, key_hash))

    @property
    def columns(self) -> list[str]:
        return [self.name] if self.pieces else []

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row of the skewed side to one salt bucket of its key."""
        # The partition id separates duplicate rows and, unlike a random salt, is stable across task retries.
        return self._with_salt(
            df,
            lambda n_buckets: hash_bucket(
                n_buckets, *df.columns, F.spark_partition_id()
            ),
        )

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row of the other side to every salt bucket of its key."""
        return self._with_salt(
            df, lambda n_buckets: F.explode(F.sequence(F.lit(0), n_buckets - 1))
        )

    def _with_salt(
        self, df: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        if not self.pieces:
            return df
        hot_keys_df = create_small_df(
            df.sparkSession,
            list(self.pieces.items()),
            "_key_hash bigint, _n_pieces int",
        )
        joined_df = df.join(
            F.broadcast(hot_keys_df), self.key_hash == F.col("_key_hash"), "left"
        )
        return joined_df.select(
            *df.columns, salt_fn(F.coalesce("_n_pieces", F.lit(1))).alias(self.name)
        )


def _hot_key_split_counts(df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Return the number of salt buckets for each key hash that would fill over a quarter of a shuffle partition.

    There can be at most four such keys per partition, which bounds the data that is collected and broadcast.
    """
    max_hot_keys = 4 * shuffle_partitions(df.sparkSession)
    sample_df = df.select(key_hash.alias("key")).sample(SAMPLE_RATE, seed=0)
    # The rollup's grand total, with a null key, sorts first.
    counts = (
        sample_df.rollup("key")
        .count()
        .orderBy(F.desc("count"), "key")
        .limit(max_hot_keys + 1)
        .collect()
    )
    if not counts:
        return {}
    bucket_size = max(counts[0]["count"] / max_hot_keys, MIN_HOT_ROWS * SAMPLE_RATE)
    return {
        key: math.ceil(count / bucket_size)
        for key, count in counts[1:]
        if count > bucket_size
    }


def _repartition_unless_skewed(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key``, unless one of its values has too many rows for a single task."""
    return (
        df.repartition(shuffle_partitions(df.sparkSession), key)
        if is_balanced(df, key)
        else df
    )


def _shuffle_join(
    left_df: DataFrame, right_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join: both sides were measured to be large, whatever Spark estimates from file sizes."""
    return left_df.join(right_df.hint("merge"), keys, how)


def _as_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)
