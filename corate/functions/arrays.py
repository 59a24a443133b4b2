"""Helpers for array column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``. Inlined in a lambda, it is re-evaluated per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def index_range(count: Column, step: int = 1) -> Column:
    """Return the integers in [0, ``count``) in increments of ``step``; empty if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1, F.lit(step))).otherwise(
        F.array().cast("array<int>")
    )


def make_struct(**fields: Column) -> Column:
    """Build a struct column, using the keyword names as field names."""
    return F.struct(*[value.alias(name) for name, value in fields.items()])
