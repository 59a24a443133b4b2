"""Streaming jobs that serve the saved neighbourhood model, pinned to the version loaded at job creation."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.metrics import absolute_error
from corate.jobs import neighborhood
from corate.operators import changes
from corate.operators.predict import predict_selected
from corate.operators.ratings import USER_ITEM_KEY
from corate.operators.recommend import answer_requests
from corate.operators.requests import DEFAULT_THRESHOLD, has_valid_user
from corate.operators.similarity import STRONG_SIMILARITY_THRESHOLD
from corate.plans.joins import lookup_join
from corate.plans.scratch import materialize
from corate.sources.layout import key_pushdown_filter
from corate.sources.storage import Storage
from corate.streaming.job import StreamJob
from corate.streaming.tables import AppendTable, UpsertTable


class RequestServer(StreamJob):
    """Writes one response per request. Requests that cannot be served are flagged in ``outcome`` instead of raising."""

    name = "responses"
    input_table = "recommend_requests"

    def __init__(self, storage: Storage):
        super().__init__(storage)
        self.model = neighborhood.load(storage)
        schema = (
            "request_id bigint, user_id bigint, outcome string, item_ids array<bigint>"
        )
        self.table = AppendTable(self.folder("responses"), schema)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        ranked_item_ids = F.sort_array(
            F.collect_list(F.struct("item_rank", "item_id"))
        )["item_id"]
        model = self.model.for_users(batch_df)
        recs = (
            answer_requests(model, batch_df)
            .groupBy("request_id")
            .agg(ranked_item_ids.alias("item_ids"))
        )
        outcome = (
            F.when(~has_valid_user(), "bad_user")
            .when(F.isnull("average_rating"), "unknown_user")
            .when(F.isnull("item_ids"), "empty")
            .otherwise("served")
        )
        responses = lookup_join(batch_df, model.user_means, "user_id", "left").join(
            recs, "request_id", "left"
        )
        item_ids = F.coalesce("item_ids", F.array())
        self.table.append(
            batch_id, responses.withColumns({"outcome": outcome, "item_ids": item_ids})
        )

    def result(self) -> DataFrame:
        return self.table.read()


class PredictionErrorMonitor(StreamJob):
    """Tracks the daily mean absolute error on unseen ratings, to indicate when the model needs retraining."""

    name = "prediction_error"
    input_table = "rating_events"

    def __init__(self, storage: Storage):
        super().__init__(storage)
        self.model = neighborhood.load(storage)
        schema = "event_day date, n_events bigint, n_scored bigint, total_error double"
        self.table = UpsertTable(self.folder("days"), schema, ["event_day"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return changes.rate_events(stream_df).select(
            *USER_ITEM_KEY, "rating", changes.event_day()
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        model = self.model.for_users(batch_df)
        model = replace(
            model,
            neighbors=model.neighbors.where(key_pushdown_filter(batch_df, "item_id")),
        )
        unseen = materialize(
            lookup_join(
                batch_df, model.cells.select(*USER_ITEM_KEY), USER_ITEM_KEY, "anti"
            )
        )
        scored = lookup_join(
            unseen, materialize(predict_selected(model, unseen)), USER_ITEM_KEY, "left"
        )
        daily_metrics = scored.groupBy("event_day").agg(
            F.count("*").alias("n_events"),
            F.count("predicted_score").alias("n_scored"),
            F.sum(absolute_error()).alias("total_error"),
        )
        self.table.add(batch_id, materialize(daily_metrics))

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .withColumn("mae", F.try_divide("total_error", "n_scored"))
            .drop("total_error")
        )


class SimilarItemRecommender(StreamJob):
    """When a user rates an item highly, recommends strongly similar items that the user hasn't rated."""

    name = "suggestions"
    input_table = "rating_events"

    def __init__(
        self,
        storage: Storage,
        min_rating: float = DEFAULT_THRESHOLD,
        min_similarity: float = STRONG_SIMILARITY_THRESHOLD,
    ):
        super().__init__(storage)
        self.model = neighborhood.load(storage)
        self.liked = min_rating
        self.min_similarity = min_similarity
        schema = "event_id bigint, user_id bigint, item_id bigint, suggested_id bigint, similarity double"
        self.table = AppendTable(self.folder("suggestions"), schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return changes.rate_events(
            stream_df.where(F.col("rating") >= self.liked)
        ).select("event_id", *USER_ITEM_KEY)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates = (
            lookup_join(
                batch_df,
                self.model.neighbors.where(key_pushdown_filter(batch_df, "item_id")),
                "item_id",
            )
            .select(
                *batch_df.columns,
                F.inline("neighbors").alias("suggested_id", "similarity")
            )
            .where(F.col("similarity") >= self.min_similarity)
        )
        rated_items = self.model.for_users(batch_df).cells.selectExpr(
            "user_id", "item_id AS suggested_id"
        )
        self.table.append(
            batch_id, lookup_join(candidates, rated_items, rated_items.columns, "anti")
        )

    def result(self) -> DataFrame:
        return self.table.read()
