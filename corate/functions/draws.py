"""Deterministic, hash-based pseudo-random values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def user_item_hash_fraction(seed: int = DEFAULT_SEED) -> Column:
    """Hash the row's user and item to a value in [0, 1), using the first 32 bits of the MD5 of ``user:item:seed``.

    The value is independent of row order, partitioning and other rows, so splits are stable across retries and as
    new ratings arrive.
    """
    digest = F.md5(F.concat_ws(":", "user_id", "item_id", F.lit(seed)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / 2.0**32


def fast_hash_fraction(*columns: str | Column) -> Column:
    """Hash columns to a value in [0, 1) with the cheaper xxHash64. Use when no other system has to reproduce it."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53
