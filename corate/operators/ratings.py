"""Cleaning, profiling and centring a table of ``user_id, item_id, rating``.

Unless a function says otherwise, rows with a null are ignored, while repeated rows and off-scale scores count as they
are. ``quality_report`` shows how much of either there is, and ``dedup_ratings`` removes the repeats.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.plans.joins import lookup_join
from corate.plans.scratch import materialize

USER_ITEM_KEY = ["user_id", "item_id"]
RATING_COLUMNS = [*USER_ITEM_KEY, "rating"]
LOWEST_RATING, HIGHEST_RATING = 1, 10


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike ``dropna``, it is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def drop_incomplete_ratings(ratings: DataFrame) -> DataFrame:
    """Select the three rating columns and drop rows with a null in any of them."""
    return ratings.where(all_not_null(*RATING_COLUMNS)).select(*RATING_COLUMNS)


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-item pairs that have a rating."""
    return drop_incomplete_ratings(ratings).select(*USER_ITEM_KEY).distinct()


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Return the distinct non-null user-item pairs of any table."""
    return pairs.where(all_not_null(*USER_ITEM_KEY)).select(*USER_ITEM_KEY).distinct()


def mean_rating(ratings: DataFrame) -> Column:
    """Return the global mean rating as a literal column, or null if there are no ratings."""
    return F.lit(drop_incomplete_ratings(ratings).agg(F.avg("rating")).first()[0]).cast(
        "double"
    )


def user_means(ratings: DataFrame) -> DataFrame:
    """Return ``user_id, n_ratings, average_rating`` per user. Predictions are centred on these means."""
    return _means(ratings, "user_id")


def item_means(ratings: DataFrame) -> DataFrame:
    """Return ``item_id, n_ratings, average_rating`` per item."""
    return _means(ratings, "item_id")


def _means(ratings: DataFrame, key: str) -> DataFrame:
    return (
        drop_incomplete_ratings(ratings)
        .groupBy(key)
        .agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("average_rating"))
    )


def centered_ratings(ratings: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """Add ``normalized_rating``, the rating minus the user's mean, to remove user bias."""
    return with_user_means(ratings, means).drop("average_rating")


def with_user_means(ratings: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """Add the user's ``average_rating`` and the mean-centred ``normalized_rating`` to each rating."""
    if means is None:
        means = user_means(ratings)
    joined = lookup_join(
        drop_incomplete_ratings(ratings),
        means.select("user_id", "average_rating"),
        "user_id",
    )
    return joined.withColumn(
        "normalized_rating", F.col("rating") - F.col("average_rating")
    )


def dedup_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate to one row per user and item, keeping the highest rating because the table has no timestamps."""
    rating_counts = drop_incomplete_ratings(ratings).groupBy(*RATING_COLUMNS).count()
    return rating_counts.groupBy(*USER_ITEM_KEY).agg(
        F.max("rating").alias("rating"),
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_values"),
    )


def unseen_items(ratings: DataFrame, user_id: int) -> DataFrame:
    """Return the items that have ratings, but none from the given user."""
    by_item = (
        drop_incomplete_ratings(ratings)
        .groupBy("item_id")
        .agg(F.bool_or(F.col("user_id") == user_id).alias("seen"))
    )
    return by_item.where(~F.col("seen")).select("item_id")


def user_history(ratings: DataFrame) -> DataFrame:
    """Return each user's sorted ``rated_items``, with counts of their unseen items and scorable unseen items.

    An item is scorable if one of its raters also rated another item. The counts are subtracted from catalogue totals,
    so unseen items are never enumerated. The array grows with the user's history; nothing else depends on it.
    """
    pairs = materialize(rated_pairs(ratings))
    with_history_length = lookup_join(
        pairs, pairs.groupBy("user_id").count(), "user_id"
    )
    items = materialize(
        with_history_length.groupBy("item_id").agg(
            (F.max("count") > 1).alias("scorable")
        )
    )
    n_items, n_scorable = items.agg(F.count("*"), F.count_if("scorable")).first()

    histories = pairs.groupBy("user_id").agg(
        F.sort_array(F.collect_list("item_id")).alias("rated_items")
    )
    # Every item in a multi-item history is scorable, so checking the first item is sufficient.
    histories = lookup_join(
        histories.withColumn("item_id", F.col("rated_items")[0]), items, "item_id"
    )
    history_length = F.size("rated_items").cast("bigint")
    return histories.select(
        "user_id",
        "rated_items",
        (n_items - history_length).alias("n_unseen"),
        (n_scorable - F.when(F.col("scorable"), history_length).otherwise(0)).alias(
            "n_candidates"
        ),
    )


def quality_report(ratings: DataFrame) -> DataFrame:
    """Return a single-row summary of the data quality issues that distort the models.

    Counts nulls, duplicates, out-of-range ratings, ids that overflow a 32-bit integer and users with constant ratings.
    The table is scanned once and rolled up from distinct rows to user-item pairs, then users, then the total.
    """
    is_complete = all_not_null(*RATING_COLUMNS)
    has_id_overflow = (
        F.col("user_id").try_cast("int").isNull()
        | F.col("item_id").try_cast("int").isNull()
    )
    count_conditions = {
        "n_rows": F.lit(True),
        "n_null_user": F.isnull("user_id"),
        "n_null_item": F.isnull("item_id"),
        "n_null_rating": F.isnull("rating"),
        "n_complete": is_complete,
        "n_off_scale": is_complete
        & ~F.col("rating").between(LOWEST_RATING, HIGHEST_RATING),
        "n_wide_ids": is_complete & has_id_overflow,
    }
    rating = F.when(is_complete, F.col("rating"))
    pair_stats = (
        ratings.groupBy(*RATING_COLUMNS)
        .count()
        .groupBy(*USER_ITEM_KEY)
        .agg(
            *[
                F.sum(F.when(condition, F.col("count"))).alias(name)
                for name, condition in count_conditions.items()
            ],
            F.count(rating).alias("n_values"),
            F.min(rating).alias("lowest"),
            F.max(rating).alias("highest"),
        )
    )
    has_constant_ratings = (F.count("lowest") > 1) & (
        F.min("lowest") == F.max("highest")
    )
    user_stats = pair_stats.groupBy("user_id").agg(
        *[F.sum(name).alias(name) for name in count_conditions if name != "n_wide_ids"],
        F.sum(F.col("n_complete") - F.col("n_values")).alias("n_extra_copies"),
        F.count_if(F.col("n_values") > 1).alias("n_conflicting_pairs"),
        F.sum("n_wide_ids").alias("n_wide_ids"),
        has_constant_ratings.cast("bigint").alias("n_flat_users"),
    )
    return user_stats.agg(
        *[
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in user_stats.columns[1:]
        ]
    )


def union_entities(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union a per-user and a per-item table with the same value columns, keyed by ``entity, entity_id``."""
    value_columns = [column for column in users.columns if column != "user_id"]
    return users.selectExpr(
        "'user' AS entity", "user_id AS entity_id", *value_columns
    ).union(
        items.selectExpr("'item' AS entity", "item_id AS entity_id", *value_columns)
    )
