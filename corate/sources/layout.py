"""Table clustering and predicate pushdown for data skipping on key lookups.

A clustered table is sorted by its key across all files, so each file, row group and page covers a contiguous key
range. Parquet stores min/max statistics for these ranges, so a key filter reads only those that may contain a match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# Above this many keys, a filter would read most key ranges anyway.
MAX_PUSHDOWN_KEYS = 10_000


def cluster_for_write(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition and sort by ``keys`` for writing. Secondary keys let a skewed first key span several files."""
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def key_pushdown_filter(df: DataFrame, key: str) -> Column:
    """Build a Parquet pushdown filter on the ``key`` values of a materialized ``df``; match all rows if too many."""
    distinct_keys = df.select(key).where(F.isnotnull(key)).distinct()
    values = [
        value for (value,) in distinct_keys.limit(MAX_PUSHDOWN_KEYS + 1).collect()
    ]
    if len(values) > MAX_PUSHDOWN_KEYS:
        return F.lit(True)
    if values and isinstance(df.schema[key].dataType, IntegralType):
        # A SQL expression takes one JVM call, whereas ``isin`` makes several per value.
        return F.expr(f"{key} IN ({', '.join(map(str, values))})")
    return F.col(key).isin(values)
