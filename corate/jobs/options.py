"""Entry point options and the rules that select a job mode from them.

The same option definitions and rules drive both ``JobOptions``, for a single submission, and ``dispatch_submissions``,
for a DataFrame of submissions.
"""

import operator
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.errors import OptionError
from corate.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, parse_number
from corate.operators.requests import (
    DEFAULT_LIMIT,
    DEFAULT_SIMILARITY_FLOOR,
    DEFAULT_THRESHOLD,
)

# The values that enable each flag, matched exactly.
FLAG_TRUE_VALUES = {
    "local": ("true", "nostop"),
    "factors": ("true",),
    "regenerate": ("true",),
    "evaluate": ("true",),
}
NUMERIC_OPTION_TYPES = {
    "user_id": "bigint",
    "threshold": "double",
    "result_limit": "int",
    "similarity_ceil": "double",
}
_INTEGER_BITS = {"bigint": 64, "int": 32}

# The first mode whose conditions all hold is chosen.
MODE_RULES = (
    ("evaluate_mf", ("evaluate", "factors")),
    ("evaluate_cf", ("evaluate", "regenerate")),
    ("evaluate_cf_stored", ("evaluate",)),
    ("build_mf", ("factors", "regenerate")),
    ("recommend_mf", ("factors",)),
    ("build_cf", ("regenerate",)),
    ("recommend_cf", ("has_user",)),
    ("describe_model", ()),
)

# Option aliases accepted in configuration files.
CONFIG_ALIASES = {
    "is_running_locally": "local",
    "use_mllib": "factors",
    "regen_ranking": "regenerate",
    "run_evaluation": "evaluate",
    "bucket_name": "storage_root",
    "number_of_results": "result_limit",
}


@dataclass(frozen=True)
class JobOptions:
    """The job's positional arguments, in order, with their defaults."""

    local: bool = False
    factors: bool = True
    regenerate: bool = False
    evaluate: bool = False
    storage_root: str = ""
    user_id: int = -1
    threshold: float = DEFAULT_THRESHOLD
    result_limit: int = DEFAULT_LIMIT
    similarity_ceil: float = DEFAULT_SIMILARITY_FLOOR

    def __post_init__(self):
        if not self.local and not self.storage_root:
            raise OptionError("a storage root is required unless the job runs locally")

    @classmethod
    def from_args(cls, args: Sequence[str | None]) -> "JobOptions":
        """Parse positional arguments. Missing or None arguments use their defaults, and extra ones are ignored."""
        raw_options = {
            field.name: raw_value
            for field, raw_value in zip(fields(cls), args)
            if raw_value is not None
        }
        return cls(
            **{
                name: _parse_option(name, raw_value)
                for name, raw_value in raw_options.items()
            }
        )

    @classmethod
    def from_config(cls, config: Mapping[str, object]) -> "JobOptions":
        """Parse named options from strings or JSON values. Unknown keys are ignored so other tools can share the file."""
        raw_options = {
            CONFIG_ALIASES.get(key, key): (
                str(value).lower() if isinstance(value, bool) else str(value)
            )
            for key, value in config.items()
            if value is not None
        }
        return cls.from_args([raw_options.get(field.name) for field in fields(cls)])

    @property
    def has_user(self) -> bool:
        return self.user_id > 0

    @property
    def mode(self) -> str:
        """The job mode selected by these options."""
        return next(
            mode
            for mode, conditions in MODE_RULES
            if all(getattr(self, name) for name in conditions)
        )


def dispatch_submissions(submissions: DataFrame) -> DataFrame:
    """Resolve each submission's ``args`` to a job mode or a rejection reason, without running any job."""
    option_columns = {}
    for position, field in enumerate(fields(JobOptions)):
        raw_value = F.get("args", position)
        option_columns[field.name] = F.when(
            F.isnull(raw_value), field.default
        ).otherwise(_parse_option_column(field.name, raw_value))
    options = submissions.withColumns(option_columns).withColumn(
        "has_user", F.col("user_id") > 0
    )

    has_invalid_number = reduce(operator.or_, map(F.isnull, NUMERIC_OPTION_TYPES))
    mode = F.when(has_invalid_number, "bad_number").when(
        ~F.col("local") & (F.col("storage_root") == ""), "missing_root"
    )
    for name, conditions in MODE_RULES:
        mode = mode.when(
            reduce(operator.and_, map(F.col, conditions), F.lit(True)), name
        )
    resolved = [
        F.when(~has_invalid_number, F.col(name)).alias(name)
        for name in ("user_id", "threshold", "result_limit")
    ]
    return options.select("submission_id", mode.alias("job_mode"), *resolved)


def _parse_option(name: str, raw_value: str) -> bool | int | float | str:
    if name in FLAG_TRUE_VALUES:
        return raw_value in FLAG_TRUE_VALUES[name]
    if name not in NUMERIC_OPTION_TYPES:
        return raw_value
    bits = _INTEGER_BITS.get(NUMERIC_OPTION_TYPES[name])
    if bits is None and re.fullmatch(DECIMAL_PATTERN, raw_value):
        return float(raw_value)
    if (
        bits
        and re.fullmatch(INTEGER_PATTERN, raw_value)
        and -(2 ** (bits - 1)) <= int(raw_value) < 2 ** (bits - 1)
    ):
        return int(raw_value)
    raise OptionError(
        f"{name} must be a number of type {NUMERIC_OPTION_TYPES[name]}, not {raw_value!r}"
    )


def _parse_option_column(name: str, raw_value: Column) -> Column:
    if name in FLAG_TRUE_VALUES:
        return raw_value.isin(*FLAG_TRUE_VALUES[name])
    if name not in NUMERIC_OPTION_TYPES:
        return raw_value
    return parse_number(
        raw_value,
        (
            INTEGER_PATTERN
            if NUMERIC_OPTION_TYPES[name] in _INTEGER_BITS
            else DECIMAL_PATTERN
        ),
        NUMERIC_OPTION_TYPES[name],
    )
