"""Array column expressions for operators that run entirely in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from corate.functions.arrays import bind_once, index_range

_SCAN_BLOCK_SIZE = 256


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an int array with ``combine``, starting from 0.

    Appending to an array copies it, so the scan runs in blocks, each seeded with the total of the preceding blocks.
    """

    def scan_block(block: Column, initial: Column) -> Column:
        totals = F.aggregate(
            block,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(_last_element(acc), x)),
        )
        return F.slice(totals, 1, F.size(block))

    def scan_all_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        return F.flatten(F.zip_with(blocks, scan_block(totals, F.lit(0)), scan_block))

    return bind_once(
        bind_once(values, lambda arr: windows(arr, _SCAN_BLOCK_SIZE, _SCAN_BLOCK_SIZE)),
        scan_all_blocks,
    )


def windows(values: Column, width: int, step: int) -> Column:
    """Return sliding windows of ``width`` elements, ``step`` apart, stopping at the first that reaches the end.

    ``values`` is evaluated repeatedly, so it must be a cheap expression.
    """
    count = F.least(F.size(values), F.greatest(F.size(values) - width + step, F.lit(1)))
    return F.transform(
        index_range(count, step), lambda start: F.slice(values, start + 1, width)
    )


def _last_element(values: Column) -> Column:
    return F.element_at(values, -1)
