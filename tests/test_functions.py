"""Tests for column expressions that replace slower Spark built-ins."""

import math

import pytest
from pyspark.sql import functions as F

from corate.functions.numbers import round_half_up


@pytest.mark.parametrize("digits", [6, 9])
def test_round_half_up_matches_spark_on_ties_and_extremes(spark, digits):
    on_and_near_ties = spark.range(-50_000, 50_000).select(
        (F.col("id") * 1237 / 4 / 10**digits).alias("value")
    )
    extremes = [0.0, -1e-300, 7.0078125, 1e6 + 5e-7, 1e300, math.inf, math.nan, None]
    values_df = on_and_near_ties.union(
        spark.range(1).select(F.explode(F.lit(extremes)))
    )
    assert values_df.where(
        ~round_half_up(F.col("value"), digits).eqNullSafe(F.round("value", digits))
    ).isEmpty()
