"""Deterministic splits and samples of ratings. All rows of a user-item pair are assigned to the same split."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.errors import OptionError, SampleSizeError
from corate.functions.draws import (
    DEFAULT_SEED,
    user_item_hash_fraction,
    fast_hash_fraction,
)
from corate.operators.ratings import (
    RATING_COLUMNS,
    USER_ITEM_KEY,
    drop_incomplete_ratings,
)
from corate.plans.joins import lookup_join, fill_missing_groups
from corate.plans.parallel import expand_positions
from corate.plans.scratch import materialize

SPLIT_NAMES = ("train", "validation", "test")
TRAIN_SHARE = 0.6
VALIDATION_SHARE = 0.5
HOLDOUT_RATE = 0.2
# In standard deviations. If the cutoff falls outside the margin, sampling retries with a wider one; the result is the same.
SAMPLE_MARGIN = 6.0


@dataclass(frozen=True)
class Split:
    """A materialised train/validation/test split."""

    rows: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame, **options) -> "Split":
        """Split and materialise the ratings, passing ``options`` to ``three_way_split``."""
        return cls(materialize(three_way_split(ratings, **options)))

    @property
    def train(self) -> DataFrame:
        return self._part("train")

    @property
    def validation(self) -> DataFrame:
        return self._part("validation")

    @property
    def test(self) -> DataFrame:
        return self._part("test")

    @property
    def known(self) -> DataFrame:
        """The train and validation rows, i.e. all data that may be used before testing."""
        return self._part("train", "validation")

    def _part(self, *names: str) -> DataFrame:
        return self.rows.where(F.col("split_name").isin(*names)).select(*RATING_COLUMNS)


def three_way_split(
    ratings: DataFrame,
    train_share: float = TRAIN_SHARE,
    validation_share: float = VALIDATION_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split_name``. ``validation_share`` is a fraction of the non-train rows, and the remainder goes to test.

    Train keeps duplicate rows; validation and test are deduplicated.
    """
    _validate_shares(train_share, validation_share)
    rows = drop_incomplete_ratings(ratings)
    hash_fraction = user_item_hash_fraction(seed)
    train = rows.where(hash_fraction < train_share).withColumn(
        "split_name", F.lit("train")
    )
    split_name = F.when(
        hash_fraction < train_share + (1 - train_share) * validation_share, "validation"
    ).otherwise("test")
    return train.union(
        rows.where(hash_fraction >= train_share)
        .distinct()
        .withColumn("split_name", split_name)
    )


def split_counts(split: Split) -> DataFrame:
    """Return the size of each split and its counts of cold-start rows, which a model fitted on train cannot score."""
    rows = split.rows
    for key in USER_ITEM_KEY:
        rows = lookup_join(
            rows,
            split.train.select(key, F.lit(True).alias(f"knows_{key}")).distinct(),
            key,
            "left",
        )
    counts = rows.groupBy("split_name").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.avg("rating").alias("average_rating"),
        F.count_if(F.isnull("knows_user_id")).alias("n_cold_user"),
        F.count_if(F.isnull("knows_item_id")).alias("n_cold_item"),
        F.count_if(F.col("knows_user_id") & F.col("knows_item_id")).alias("n_scorable"),
    )
    return fill_missing_groups(counts, "split_name", SPLIT_NAMES)


def holdout_split(
    centered: DataFrame,
    rate: float = HOLDOUT_RATE,
    step: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Mark about ``rate`` of each user's distinct centred ratings as ``held_out``.

    A user's ``holdout_rate`` increases by ``step`` until at least one rating is held out. The final rate is computed
    directly from the user's smallest hash fraction.
    """
    _validate_shares(rate)
    deduplicated = centered.groupBy(*RATING_COLUMNS).agg(
        F.max("normalized_rating").alias("normalized_rating")
    )
    hashed = materialize(deduplicated.withColumn("draw", user_item_hash_fraction(seed)))
    n_steps = F.greatest(F.floor((F.min("draw") - rate) / step), F.lit(0))
    lower, upper = (F.round(rate + (n_steps + offset) * step, 9) for offset in (0, 1))
    user_rate = F.least(
        F.when(F.min("draw") < lower, lower).otherwise(upper), F.lit(1.0)
    )
    with_holdout_rate = lookup_join(
        hashed,
        hashed.groupBy("user_id").agg(user_rate.alias("holdout_rate")),
        "user_id",
    )
    return with_holdout_rate.withColumn(
        "held_out", F.col("draw") < F.col("holdout_rate")
    ).drop("draw")


def sample_exact(rows: DataFrame, size: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement. Duplicates and rows with nulls are all eligible.

    The sample is the rows with the smallest hash fractions, which depend only on row values, not on partitioning or
    order. The cutoff is known to within a few standard deviations, so only the rows in that interval are sorted and
    those above it are rejected immediately (Meng, 2013).
    """
    n_rows = rows.count()
    if not 0 <= size <= n_rows:
        raise SampleSizeError(f"cannot draw {size} rows from a table of {n_rows}")
    margin = SAMPLE_MARGIN * (math.sqrt(size) + 1)
    while True:
        lower, upper = (
            (size + offset) / max(n_rows, 1) for offset in (-margin, margin)
        )
        candidates = materialize(_filter_by_draw(rows, upper, seed))
        is_accepted = F.col("_draw") < lower
        n_accepted, n_candidates = candidates.agg(
            F.count_if(is_accepted), F.count("*")
        ).first()
        if n_accepted <= size <= n_candidates:
            remainder = (
                candidates.where(~is_accepted)
                .orderBy("_draw", *rows.columns)
                .limit(size - n_accepted)
            )
            return candidates.where(is_accepted).union(remainder).drop("_draw")
        margin *= 4


def _validate_shares(*shares: float) -> None:
    if not all(0 <= share <= 1 for share in shares):
        raise OptionError("a share of the ratings must be from 0 to 1")


def _filter_by_draw(rows: DataFrame, upper_bound: float, seed: int) -> DataFrame:
    """Return the rows whose ``_draw`` is below ``upper_bound``. Duplicates are numbered so each hashes independently."""

    def hash_row(duplicate_index: Column) -> Column:
        # The hash function skips nulls, so include each column's null flag too.
        return fast_hash_fraction(
            F.lit(seed),
            *rows.columns,
            *map(F.isnull, rows.columns),
            duplicate_index.cast("bigint"),
        )

    row_counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    candidates = row_counts.where(
        (F.col("_copies") > 1) | (hash_row(F.lit(1)) < upper_bound)
    )
    expanded = expand_positions(candidates, F.col("_copies"), "_copy")
    return expanded.select(
        *rows.columns, hash_row(F.col("_copy")).alias("_draw")
    ).where(F.col("_draw") < upper_bound)
