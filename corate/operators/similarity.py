"""Adjusted-cosine similarity between items.

The functions operate on *cells*, the entries of the sparse user-item matrix, with one row per rated pair:

==================  ======================================================
``n_rows``          number of ratings the user gave the item
``rating``          mean of those ratings
``centered``        mean of their centred values
``squares``         sum of their squared centred values
``average_rating``  the user's mean, denormalised to save a scoring join
==================  ======================================================

Pre-aggregating duplicates keeps every result exact and makes downstream cost independent of the number of duplicates.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.functions.draws import DEFAULT_SEED, user_item_hash_fraction
from corate.functions.numbers import round_half_up
from corate.kernels.screens import PairFilter, reaches
from corate.operators.ratings import (
    USER_ITEM_KEY,
    drop_incomplete_ratings,
    rated_pairs,
    user_means,
    with_user_means,
)
from corate.plans.joins import many_to_many_join, lookup_join
from corate.plans.parallel import hash_bucket
from corate.plans.ranking import top_k
from corate.plans.scratch import materialize
from corate.plans.tiles import SumSpecs, pair_sums

ITEM_PAIR_KEY = ["item_1_id", "item_2_id"]
STRONG_SIMILARITY_THRESHOLD = 0.5
# A norm over co-raters below this value is floating-point noise.
_MIN_NORM = 1e-9
_INCREMENTAL_SUMS = {"numerator": ("total", "total"), "n_coraters": ("one", "one")}


def rating_cells(ratings: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """Build and materialise the cells of a ratings table."""
    return materialize(to_cells(with_user_means(ratings, means)))


def cells_from_centered(centered: DataFrame, means: DataFrame) -> DataFrame:
    """Build cells from already centred ratings. ``means`` may differ from the means used to centre them."""
    return to_cells(
        lookup_join(centered, means.select("user_id", "average_rating"), "user_id")
    )


def to_cells(centered: DataFrame) -> DataFrame:
    """Aggregate centred ratings into cells. The input must include the user's ``average_rating``."""
    value = F.col("normalized_rating")
    return centered.groupBy(*USER_ITEM_KEY).agg(
        F.count("*").alias("n_rows"),
        F.avg("rating").alias("rating"),
        F.avg(value).alias("centered"),
        F.sum(value * value).alias("squares"),
        F.max("average_rating").alias("average_rating"),
    )


def item_norms(cells: DataFrame) -> DataFrame:
    """Compute the L2 norm of each item's centred vector over all its raters, with its rating and rater counts."""
    return cells.groupBy("item_id").agg(
        F.sum("n_rows").alias("n_ratings"),
        F.count("*").alias("n_raters"),
        F.sqrt(F.sum("squares")).alias("norm"),
    )


def pair_numerators(cells: DataFrame) -> DataFrame:
    """Compute the co-rater count, the number of rating products and their sum for each co-rated item pair."""
    values = {"one": F.lit(1), "n_rows": F.col("n_rows"), "total": _centered_total()}
    sums = {
        "n_coraters": ("one", "one"),
        "n_products": ("n_rows", "n_rows"),
        "numerator": ("total", "total"),
    }
    return pair_sums(cells, values, sums).select(
        *ITEM_PAIR_KEY,
        F.col("n_coraters").cast("bigint"),
        F.col("n_products").cast("bigint"),
        round_half_up(F.col("numerator")).alias("numerator"),
    )


def item_similarity(
    cells: DataFrame, screen: PairFilter | None = None, **options
) -> DataFrame:
    """Compute the upper triangle of the similarity matrix: one row per co-rated pair, null if either norm is 0.

    The norms cover all raters of each item, not only the co-raters, which down-weights pairs with little overlap. If
    only a few pairs are needed, pass ``screen`` to filter them inside the tasks that compute them; see ``pair_sums``.
    """
    return _cosine_similarities(cells, {}, {}, screen=screen, **options)


def strong_pairs(
    cells: DataFrame,
    threshold: float = STRONG_SIMILARITY_THRESHOLD,
    wishes: DataFrame | None = None,
) -> DataFrame:
    """Return the item pairs whose similarity is at least ``threshold``.

    If ``wishes`` is given, ``pair_sums`` matches the pairs to its rows in the same pass.
    """
    return item_similarity(
        cells, _min_similarity_filter(threshold), wishes=wishes
    ).where(F.col("similarity") >= threshold)


def estimate_strong_pairs(
    cells: DataFrame,
    threshold: float = STRONG_SIMILARITY_THRESHOLD,
    n_hashes: int = 48,
    min_collisions: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Find nearly all pairs whose similarity is at least ``threshold``, with their exact similarities.

    Only candidate pairs whose ``minhash_signatures`` collide on at least ``min_collisions`` hashes are verified. A pair
    with a similarity of 0.6 typically collides on a quarter of the hashes or more, so the defaults miss under 1% of
    such pairs.
    """
    signatures = materialize(minhash_signatures(cells, n_hashes, seed))
    collisions = pair_sums(
        signatures,
        {"one": F.lit(1)},
        {"n": ("one", "one")},
        screen=partial(reaches, score="n", bar=min_collisions),
    )
    verified = similarity_for_pairs(
        cells, collisions.where(F.col("n") >= min_collisions).select(*ITEM_PAIR_KEY)
    )
    return verified.where(F.col("similarity") >= threshold)


def minhash_signatures(
    cells: DataFrame, n_hashes: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute a weighted MinHash signature for each item (Moulton and Jiang, 2018).

    All items use the same hash functions to sample raters in proportion to their squared centred values. Returns
    ``item_id`` and, as ``user_id``, a hash of the hash function's index and the sampled rater. More similar items
    collide more often. A very active user is sampled by few of their items, so most of that user's pairs are never
    generated.
    """
    weighted = cells.select(
        *USER_ITEM_KEY, (_centered_total() ** 2).alias("weight")
    ).where("weight > 0")
    sampling_key_sql = "-ln((shiftrightunsigned(xxhash64(user_id, {0}, {1}), 11) + 0.5D) / 9007199254740992D) / weight"
    hashes_sql = ", ".join(
        f"xxhash64({i}, min_by(user_id, {sampling_key_sql.format(i, seed)}))"
        for i in range(n_hashes)
    )
    signatures = weighted.groupBy("item_id").agg(
        F.expr(f"array({hashes_sql}) AS draws")
    )
    return signatures.selectExpr("item_id", "explode(draws) AS user_id")


def similarity_for_pairs(cells: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute the exact similarity of the given distinct item pairs, joining from the item with fewer raters."""
    items = materialize(
        item_norms(cells).select(
            "item_id", F.struct("n_raters", "item_id", "norm").alias("item")
        )
    )
    for join_key, struct_name in zip(ITEM_PAIR_KEY, ("first", "second")):
        pairs = lookup_join(pairs, items.toDF(join_key, struct_name), join_key)
    ordered_id_exprs = (
        "least(first, second).item_id AS item_id",
        "greatest(first, second).item_id AS other_id",
    )
    pairs = materialize(
        pairs.selectExpr(
            *ITEM_PAIR_KEY, *ordered_id_exprs, "first.norm * second.norm AS norms"
        )
    )
    values = cells.select(*USER_ITEM_KEY, _centered_total().alias("value"))
    other_values = values.toDF("user_id", "other_id", "other")
    coratings = lookup_join(
        many_to_many_join(values, pairs, "item_id"),
        other_values,
        ["user_id", "other_id"],
    )
    cosine = F.try_divide(F.sum(F.col("value") * F.col("other")), F.max("norms"))
    return coratings.groupBy(*ITEM_PAIR_KEY).agg(
        round_half_up(cosine).alias("similarity")
    )


def sampled_similarity(
    cells: DataFrame, one_in: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample ``1 / one_in`` of the similarity rows, computing only that fraction of the products.

    Items are hashed into buckets and each user id is salted with the bucket, so only items in the same bucket are
    paired. Norms still cover all raters.
    """
    bucket = hash_bucket(one_in, "item_id", F.lit(seed))
    return item_similarity(
        cells
        if one_in == 1
        else cells.withColumn("user_id", F.xxhash64("user_id", bucket))
    )


def corater_similarity(cells: DataFrame, min_coraters: int = 3) -> DataFrame:
    """Compute standard adjusted cosine, normalised over co-raters only, for pairs with at least ``min_coraters``."""
    values = {
        "one": F.lit(1),
        "value": F.col("centered"),
        "square": F.col("centered") * F.col("centered"),
    }
    sums = {
        "n_coraters": ("one", "one"),
        "product": ("value", "value"),
        "squares_1": ("square", "one"),
        "squares_2": ("one", "square"),
    }
    pairs = pair_sums(
        cells,
        values,
        sums,
        screen=partial(reaches, score="n_coraters", bar=min_coraters),
    )
    norm_1 = F.sqrt("squares_1")
    norm_2 = F.sqrt("squares_2")
    cosine = F.when(
        F.least(norm_1, norm_2) >= _MIN_NORM, F.try_divide("product", norm_1 * norm_2)
    )
    return pairs.where(F.col("n_coraters") >= min_coraters).select(
        *ITEM_PAIR_KEY,
        F.col("n_coraters").cast("bigint"),
        round_half_up(cosine).alias("similarity"),
    )


def cap_histories(
    ratings: DataFrame, max_items: int = 50, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Downsample each user's history to ``max_items`` distinct items. Opt-in, as it trades accuracy for build time."""
    heavy_users = materialize(
        user_means(ratings).where(F.col("n_ratings") > max_items).select("user_id")
    )
    heavy_user_ratings = lookup_join(
        drop_incomplete_ratings(ratings), heavy_users, "user_id", "semi"
    )
    hashed_pairs = rated_pairs(heavy_user_ratings).withColumn(
        "draw", user_item_hash_fraction(seed)
    )
    sampled_pairs = materialize(
        top_k(
            hashed_pairs, ["user_id"], ["draw", "item_id"], max_items, "place"
        ).select(*USER_ITEM_KEY)
    )
    return lookup_join(
        drop_incomplete_ratings(ratings), heavy_users, "user_id", "anti"
    ).unionByName(lookup_join(heavy_user_ratings, sampled_pairs, USER_ITEM_KEY, "semi"))


def refreshable_similarity(
    cells: DataFrame, screen: PairFilter | None = None, **options
) -> DataFrame:
    """Compute ``item_similarity`` plus the ``numerator`` and ``n_coraters`` sums needed for an incremental refresh."""
    return _cosine_similarities(
        cells, _incremental_values(), _INCREMENTAL_SUMS, screen=screen, **options
    )


def changed_cells(
    old_cells: DataFrame, new_cells: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the materialised old and new cells of every user with at least one changed cell."""
    compare_columns = [*USER_ITEM_KEY, "n_rows", "centered"]
    snapshots = old_cells.select(*compare_columns), new_cells.select(*compare_columns)
    changed_rows = (
        snapshots[0]
        .union(snapshots[1])
        .groupBy(*compare_columns)
        .count()
        .where("count = 1")
    )
    changed_users = materialize(changed_rows.select("user_id").distinct())
    return tuple(
        materialize(lookup_join(snapshot, changed_users, "user_id", "semi"))
        for snapshot in snapshots
    )


def refresh_similarity(
    matrix: DataFrame, old_cells: DataFrame, new_cells: DataFrame
) -> DataFrame:
    """Incrementally update a ``refreshable_similarity`` matrix built from ``old_cells`` to match ``new_cells``."""
    return make_similarity_refresher(old_cells, new_cells)(matrix, F.lit(True))


def make_similarity_refresher(
    old_cells: DataFrame, new_cells: DataFrame
) -> Callable[[DataFrame, Column], DataFrame]:
    """Return a function that refreshes one slice of the matrix, given the slice and the pair predicate that defines it.

    Only the changed users' products are computed: their old products are subtracted from the sums and their new ones
    added. Only pairs between their items are shuffled; all other pairs are just divided by the new norms.
    """
    before, after = changed_cells(old_cells, new_cells)
    affected_items = (
        before.union(after).select("item_id", F.lit(True).alias("touched")).distinct()
    )
    items = materialize(
        _norms(new_cells)
        .join(affected_items, "item_id", "left")
        .fillna({"touched": False})
    )

    def join_item_metadata(pairs: DataFrame) -> DataFrame:
        for i, join_key in enumerate(ITEM_PAIR_KEY):
            pairs = lookup_join(
                pairs, items.toDF(join_key, f"norm_{i}", f"touched_{i}"), join_key
            )
        return pairs.selectExpr(
            "*", "norm_0 * norm_1 AS norms", "touched_0 AND touched_1 AS touched"
        )

    old_sums, new_sums = (
        pair_sums(cells, _incremental_values(), _INCREMENTAL_SUMS)
        for cells in (before, after)
    )
    deltas = materialize(
        old_sums.withColumns({name: -F.col(name) for name in _INCREMENTAL_SUMS}).union(
            new_sums
        )
    )

    def refresh_slice(matrix: DataFrame, in_slice: Column) -> DataFrame:
        existing = join_item_metadata(matrix.select(*new_sums.columns))
        terms = existing.where("touched").unionByName(
            join_item_metadata(deltas.where(in_slice))
        )
        updated_sums = terms.groupBy(*ITEM_PAIR_KEY, "norms").agg(
            *[F.sum(name).alias(name) for name in _INCREMENTAL_SUMS]
        )
        pairs = updated_sums.where("n_coraters > 0").union(
            existing.where("NOT touched").select(*updated_sums.columns)
        )
        return pairs.select(
            *ITEM_PAIR_KEY,
            round_half_up(F.try_divide("numerator", "norms")).alias("similarity"),
            *_INCREMENTAL_SUMS,
        )

    return refresh_slice


def _incremental_values() -> dict[str, Column]:
    return {"total": _centered_total(), "one": F.lit(1)}


def _centered_total() -> Column:
    return F.col("centered") * F.col("n_rows")


def _norms(cells: DataFrame) -> DataFrame:
    return item_norms(cells).select("item_id", "norm")


def _min_similarity_filter(threshold: float) -> PairFilter:
    return partial(reaches, score="similarity", bar=threshold)


def _cosine_similarities(
    cells: DataFrame, extra_values: dict[str, Column], extra_sums: SumSpecs, **options
) -> DataFrame:
    """Compute cosine similarities, dividing cells by their item's norm first to avoid two joins on the much larger matrix."""
    values = {"value": _centered_total(), **extra_values}
    sums = {"similarity": ("value", "value"), **extra_sums}
    products = pair_sums(
        cells, values, sums, _norms(cells).toDF("item_id", "value"), **options
    )
    return products.withColumn("similarity", round_half_up(F.col("similarity")))
