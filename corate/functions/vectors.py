"""Vector arithmetic on array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(values: Column) -> Column:
    """Sum an array of doubles, returning 0 for an empty array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: str, right: str, length: int) -> Column:
    """Compute the double-precision dot product of two array columns, unrolled to stay in whole-stage codegen."""
    return F.expr(
        " + ".join(
            f"double({left}[{index}]) * {right}[{index}]" for index in range(length)
        )
    )
