"""Parsing and validation of rating CSV lines, with a rejection reason for each invalid line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.numbers import INTEGER_PATTERN, is_full_match
from corate.operators.ratings import RATING_COLUMNS, all_not_null

_FIELD_TYPES = {"user_id": "bigint", "item_id": "bigint", "rating": "int"}
_NUMBER_FIELD_PATTERN = f'(?:{INTEGER_PATTERN}|"{INTEGER_PATTERN}")'


def parse_lines(lines: DataFrame, header: bool = True) -> DataFrame:
    """Parse ``file_name, line_no, raw_line`` rows. With ``header``, line 1 of each file is always skipped.

    A valid line has three integers, each optionally double-quoted, and an optional trailing carriage return. It is
    parsed into ``user_id, item_id, rating``. Invalid lines keep their ``raw_line`` and get a rejection ``reason``.
    """
    text = F.col("text")
    data_lines = lines.where("line_no != 1") if header else lines
    fields = F.when(
        is_full_match(text, ",".join([_NUMBER_FIELD_PATTERN] * 3)),
        F.split(F.replace(text, F.lit('"')), ","),
    )
    parsed = (
        data_lines.withColumn("text", F.regexp_replace("raw_line", r"\r\z", ""))
        .withColumn("digits", fields)
        .withColumns(
            {
                name: F.col("digits")[i].try_cast(dtype)
                for i, (name, dtype) in enumerate(_FIELD_TYPES.items())
            }
        )
    )
    reason = (
        F.when(all_not_null(*RATING_COLUMNS), None)
        .when(is_full_match(text, " *"), "blank")
        .when(~is_full_match(text, "[^,]*,[^,]*,[^,]*"), "field_count")
        .when(text.rlike(r'(\A|,)("")?(,|\z)'), "missing_value")
        .when(F.isnull("digits"), "not_integer")
        .otherwise("too_large")
    )
    rejected_text = F.when(~all_not_null(*RATING_COLUMNS), F.col("raw_line"))
    return parsed.select(
        "file_name",
        "line_no",
        *RATING_COLUMNS,
        rejected_text.alias("raw_line"),
        reason.alias("reason"),
    )


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid ratings from ``parse_lines``, with their source file and line number."""
    return parsed.where(F.isnull("reason")).select(
        "file_name", "line_no", *RATING_COLUMNS
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines from ``parse_lines``, with their raw text and rejection reason."""
    return parsed.where(F.isnotnull("reason")).select(
        "file_name", "line_no", "raw_line", "reason"
    )
