"""Column expressions for rounding and parsing numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Round similarities before ranking so that floating-point summation order cannot reorder neighbours.
SIMILARITY_DIGITS = 9
SCORE_DIGITS = 6

# Number formats accepted in options, import lines and pages. These regexes behave the same in Python and Java.
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def round_half_up(value: Column, digits: int = SIMILARITY_DIGITS) -> Column:
    """Round half up, as a faster equivalent of ``F.round``.

    ``F.round`` converts every double via a decimal string, which costs more than computing a similarity. Plain
    arithmetic gives the same result except near ties and for very large values, so only those fall back to ``F.round``.
    """
    scale = 10.0**digits
    scaled = value * scale
    nearest = F.rint(scaled)
    use_fast_path = (F.abs(scaled - nearest) < 0.499) & (F.abs(scaled) < 1e12)
    # Adding 0.0 normalises -0.0 to 0.0.
    return F.when(use_fast_path, nearest / scale + 0.0).otherwise(
        F.round(value, digits)
    )


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches ``pattern``. Avoids ``$``, which also accepts a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_number(text: Column, pattern: str, data_type: str) -> Column:
    """Cast text to ``data_type``, returning null if it does not match ``pattern`` or does not fit the type."""
    return F.when(is_full_match(text, pattern), text.try_cast(data_type))
