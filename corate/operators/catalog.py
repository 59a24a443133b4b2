"""Item metadata parsed from stored pages, and reports that join it with ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.functions.numbers import round_half_up
from corate.functions.pages import page_fields, has_title_block
from corate.operators.baselines import damped_scores
from corate.operators.ratings import drop_incomplete_ratings, item_means, user_means
from corate.plans.joins import lookup_join
from corate.plans.parallel import repartition_if_small
from corate.plans.ranking import top_k
from corate.plans.scratch import materialize, ensure_materialized

METADATA_COLUMNS = ["title", "title_english", "avg_score", "genres"]


def item_catalog(pages: DataFrame) -> DataFrame:
    """Return one row per fetched item with its fetch counts and the fields of its latest successful fetch, or nulls.

    The latest fetches are selected by key first and only their pages are parsed, so a frequently fetched item costs
    little more than any other.
    """
    items = materialize(_aggregate_fetches(pages))
    latest_pages = lookup_join(
        pages.select("fetch_id", "html"),
        items.select("latest.fetch_id").dropna(),
        "fetch_id",
        "semi",
    )
    parsed_pages = materialize(
        repartition_if_small(latest_pages, "fetch_id").select(
            "fetch_id", page_fields(F.col("html")).alias("page")
        )
    )
    resolved_items = items.where(F.isnotnull("latest")).join(
        parsed_pages, F.col("latest.fetch_id") == F.col("fetch_id")
    )
    all_items = resolved_items.unionByName(
        items.where(F.isnull("latest")), allowMissingColumns=True
    )
    return all_items.select("item_id", "n_fetches", "n_failed", "fetch_id", "page.*")


def streaming_item_catalog(pages: DataFrame) -> DataFrame:
    """Streaming version of ``item_catalog``. Pages are parsed on arrival because any of them may be the latest."""
    items = _aggregate_fetches(pages, page_fields(F.col("html")).alias("page"))
    return items.select(
        "item_id", "n_fetches", "n_failed", "latest.fetch_id", "latest.page.*"
    )


def extract_page_metadata(pages: DataFrame) -> DataFrame:
    """Return the title, English title, site score and genres of every item with a successful fetch."""
    return (
        item_catalog(pages)
        .where(F.isnotnull("fetch_id"))
        .select("item_id", *METADATA_COLUMNS)
    )


def with_metadata(recommendations: DataFrame, metadata: DataFrame) -> DataFrame:
    """Join metadata to recommendations. Items without metadata are dropped, and the others keep their ranks."""
    metadata_columns = [column for column in metadata.columns if column != "item_id"]
    return lookup_join(
        recommendations, ensure_materialized(metadata), "item_id"
    ).select(*recommendations.columns, *metadata_columns)


def genre_means(ratings: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return ``user_id, genre, n_ratings, average_rating``. Each item's genres are deduplicated first."""
    genres = ensure_materialized(metadata).select(
        "item_id", F.array_distinct("genres").alias("genres")
    )
    return (
        lookup_join(drop_incomplete_ratings(ratings), genres, "item_id")
        .select("user_id", F.explode("genres").alias("genre"), "rating")
        .groupBy("user_id", "genre")
        .agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("average_rating"))
    )


def user_genre_profile(ratings: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return each user's mean rating per genre and its ``affinity``: the genre mean minus the user's overall mean."""
    by_genre = genre_means(ratings, metadata)
    overall_means = user_means(ratings).selectExpr(
        "user_id", "average_rating AS overall"
    )
    affinity = round_half_up(F.col("average_rating") - F.col("overall"))
    return (
        lookup_join(by_genre, overall_means, "user_id")
        .withColumn("affinity", affinity)
        .drop("overall")
    )


def genre_top_items(ratings: DataFrame, metadata: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` items per genre by damped mean rating."""
    scored = damped_scores(ratings).join(metadata, "item_id")
    genre_items = scored.select(
        F.explode(F.array_distinct("genres")).alias("genre"),
        "item_id",
        "title",
        "damped_score",
    )
    ranked = top_k(
        genre_items, ["genre"], [F.desc("damped_score"), "item_id"], n, "item_rank"
    )
    return ranked.select("genre", "item_id", "item_rank", "title", "damped_score")


def item_rating_summary(ratings: DataFrame, pages: DataFrame) -> DataFrame:
    """Reconcile ratings with pages, reporting items missing from either side and mean rating minus site score."""
    items = item_catalog(pages).join(item_means(ratings), "item_id", "full")
    page_state = (
        F.when(F.isnull("n_fetches"), "not_fetched")
        .when(F.isnull("fetch_id"), "unresolved")
        .otherwise("resolved")
    )
    return items.select(
        "item_id",
        page_state.alias("page_state"),
        "title",
        "avg_score",
        F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"),
        "average_rating",
        # A site score of 0 means the score is missing.
        round_half_up(
            F.col("average_rating") - F.nullif("avg_score", F.lit(0.0))
        ).alias("score_gap"),
    )


def _aggregate_fetches(pages: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return per-item fetch counts and a ``latest`` struct with the last successful fetch's id and ``extra_columns``.

    A fetch is successful if its page has a title block.
    """
    successful_fetch = F.when(
        has_title_block(F.col("html")),
        F.struct("fetched_at", "fetch_id", *extra_columns),
    )
    return (
        pages.select("item_id", successful_fetch.alias("fetch"))
        .groupBy("item_id")
        .agg(
            F.count("*").alias("n_fetches"),
            F.count_if(F.isnull("fetch")).alias("n_failed"),
            F.max("fetch").alias("latest"),
        )
    )
