"""Defaults and validation rules for recommendation requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 6.0
DEFAULT_LIMIT = 10
DEFAULT_SIMILARITY_FLOOR = 0.5
UNLIMITED = 2**63 - 1


def with_defaults(requests: DataFrame) -> DataFrame:
    """Fill in defaults and normalise each request's options.

    A ``threshold`` of NaN, 0 or less becomes null, and a ``result_limit`` of 0 or less becomes ``UNLIMITED``. Despite
    its name, the input column ``similarity_ceil`` is a minimum similarity, so it is renamed to ``similarity_floor``.
    """
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    limit = F.coalesce("result_limit", F.lit(DEFAULT_LIMIT))
    default_floor = F.lit(DEFAULT_SIMILARITY_FLOOR)
    return requests.select(
        "request_id",
        "user_id",
        F.when((threshold > 0) & ~F.isnan(threshold), threshold).alias("threshold"),
        F.when(limit > 0, limit).otherwise(UNLIMITED).alias("result_limit"),
        F.nanvl(F.coalesce("similarity_ceil", default_floor), default_floor).alias(
            "similarity_floor"
        ),
    )


def meets_threshold(score: str) -> Column:
    """Check that a score meets the row's resolved ``threshold``. A null threshold accepts any score, even null."""
    return F.isnull("threshold") | (F.col(score) >= F.col("threshold"))


def has_valid_user() -> Column:
    """Check that ``user_id`` is non-null and positive. In a request, an id of 0 or less means "no user"."""
    return F.coalesce(F.col("user_id") > 0, F.lit(False))
