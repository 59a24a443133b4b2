"""Streaming jobs that maintain ratings and their aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corate.operators import changes, imports
from corate.operators.ratings import USER_ITEM_KEY
from corate.plans.joins import lookup_join
from corate.plans.parallel import repartition_if_small
from corate.plans.scratch import materialize
from corate.sources import schemas
from corate.sources.csv import number_lines
from corate.sources.storage import Storage
from corate.streaming.job import StreamJob
from corate.streaming.tables import AppendTable, UpsertTable

LATE_EVENT_THRESHOLD = "INTERVAL 1 HOUR"


class FileIngest(StreamJob):
    """Appends valid CSV lines to a ratings table, quarantines invalid ones, and maintains a load report per file.

    Accepts the output of ``sources.csv.stream_lines``, or pre-numbered lines split arbitrarily across batches.
    """

    name = "file_ingest"
    input_table = "rating_lines"

    def __init__(self, storage: Storage):
        super().__init__(storage)
        self.ratings = AppendTable(self.folder("ratings"), schemas.IMPORTED_RATINGS)
        self.quarantine = AppendTable(self.folder("quarantine"), schemas.REJECTED_LINES)
        count_fields = (
            "n_lines bigint, n_good bigint, n_rejected bigint, n_users bigint"
        )
        self.report = UpsertTable(
            self.folder("report"), f"file_name string, {count_fields}", ["file_name"]
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = batch_df if "line_no" in batch_df.columns else number_lines(batch_df)
        parsed = materialize(
            imports.parse_lines(repartition_if_small(lines, "file_name", "line_no"))
        )
        self.ratings.append(batch_id, imports.valid_lines(parsed))
        self.quarantine.append(batch_id, imports.rejected_lines(parsed))

        files = batch_df.select("file_name").distinct()
        line_counts = parsed.groupBy("file_name").agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.isnull("reason")).alias("n_good"),
            F.count("reason").alias("n_rejected"),
        )
        user_counts = (
            self._new_users(batch_id, files, parsed)
            .groupBy("file_name")
            .agg(F.count("*").alias("n_users"))
        )
        increments = (
            files.join(line_counts, "file_name", "left")
            .join(user_counts, "file_name", "left")
            .fillna(0)
        )
        self.report.add(batch_id, materialize(increments))

    def result(self) -> DataFrame:
        return self.report.read()

    def _new_users(
        self, batch_id: int, files: DataFrame, parsed: DataFrame
    ) -> DataFrame:
        """Return the distinct users in each file's valid lines, excluding those counted in its earlier batches."""
        users = imports.valid_lines(parsed).select("file_name", "user_id").distinct()
        seen_files = self.report.previous(batch_id, files).select("file_name")
        if seen_files.isEmpty():
            return users
        previous_ratings = lookup_join(
            self.ratings.read(before_batch=batch_id), seen_files, "file_name", "semi"
        )
        return users.join(
            previous_ratings.select(*users.columns).distinct(), users.columns, "anti"
        )


class CurrentRatings(StreamJob):
    """Upserts the latest event per user-item pair. Deletes stay as tombstones, so stale events cannot undo them."""

    name = "current_ratings"
    input_table = "rating_events"

    def __init__(self, storage: Storage):
        super().__init__(storage)
        self.table = UpsertTable(
            self.folder("ratings"), schemas.TIMESTAMPED_RATINGS, USER_ITEM_KEY
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return changes.deciding_events(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        is_removed = F.isnull("rating").alias("is_removed")
        return self.table.read().select(
            *USER_ITEM_KEY, "event_id", "event_time", is_removed, "rating"
        )


class UserMeans(StreamJob):
    """Incrementally updates each user's mean rating, starting from a snapshot.

    Means are stored as an integer count and sum. Each change is applied as a delta, so history is never re-aggregated.
    """

    name = "user_means"
    input_table = "rating_events"

    def __init__(self, storage: Storage, snapshot: DataFrame):
        super().__init__(storage)
        self.snapshot = snapshot
        self.ratings = UpsertTable(
            self.folder("ratings"), schemas.TIMESTAMPED_RATINGS, USER_ITEM_KEY
        )
        self.totals = UpsertTable(
            self.folder("totals"),
            "user_id bigint, n_ratings bigint, total bigint",
            ["user_id"],
        )

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        if not self.totals.folder.exists():
            by_user = self.ratings.seed(changes.stamped(self.snapshot)).groupBy(
                "user_id"
            )
            self.totals.seed(
                by_user.agg(
                    F.count("rating").alias("n_ratings"), F.sum("rating").alias("total")
                )
            )
        return super().start(stream_df, trigger_interval)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        latest = materialize(changes.deciding_events(batch_df))
        previous = self.ratings.previous(batch_id, latest)
        joined = changes.as_struct(latest, "new").join(
            changes.as_struct(previous, "old"), USER_ITEM_KEY, "left"
        )
        updates = materialize(joined.where(changes.supersedes("new", "old")))
        deltas = updates.groupBy("user_id").agg(
            F.expr("count(new.rating) - count(old.rating) AS n_ratings"),
            F.expr(
                "coalesce(sum(new.rating), 0) - coalesce(sum(old.rating), 0) AS total"
            ),
        )
        self.ratings.upsert(batch_id, updates.select(*USER_ITEM_KEY, "new.*"))
        self.totals.add(batch_id, materialize(deltas))

    def result(self) -> DataFrame:
        user_totals = self.totals.read().where("n_ratings > 0")
        return user_totals.selectExpr(
            "user_id", "n_ratings", "total / n_ratings AS average_rating"
        )


class ItemActivity(StreamJob):
    """Counts events per item and event date, deduplicating redelivered events."""

    name = "item_activity"
    input_table = "rating_events"

    def __init__(self, storage: Storage):
        super().__init__(storage)
        metric_fields = (
            "n_rated bigint, n_removed bigint, average_rating double, n_late bigint"
        )
        schema = f"item_id bigint, event_day date, {metric_fields}"
        self.table = UpsertTable(self.folder("days"), schema, ["item_id", "event_day"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        events = changes.each_once(changes.usable_events(stream_df))
        return events.groupBy("item_id", changes.event_day()).agg(
            F.count("rating").alias("n_rated"),
            F.count_if(F.isnull("rating")).alias("n_removed"),
            F.avg("rating").alias("average_rating"),
            F.count_if(
                F.col("received_at")
                > F.col("event_time") + F.expr(LATE_EVENT_THRESHOLD)
            ).alias("n_late"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.table.read()
