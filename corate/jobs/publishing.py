"""Maintain a plain directory of CSV files containing only each user's current recommendation list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.jobs import neighborhood
from corate.operators.recommend import answer_requests
from corate.operators.requests import has_valid_user
from corate.plans.joins import lookup_join
from corate.plans.parallel import hash_bucket, task_count
from corate.plans.ranking import top_k
from corate.plans.scratch import materialize
from corate.sources.csv import load_csv, rewrite_files
from corate.sources.lists import USERS_PER_BUCKET
from corate.sources.storage import Storage
from corate.sources.tables import create_small_df

PUBLISHED_LISTS_SCHEMA = "user_id bigint, item_id bigint, request_id bigint, item_rank int, predicted_score double"
_REQUEST_VERSION_SCHEMA = (
    "user_id bigint, stamp struct<requested_at:timestamp,request_id:bigint>"
)


def publish_lists(storage: Storage, requests: DataFrame) -> None:
    """Upsert each user's published recommendations from their latest request, using the saved model.

    Users with no request, or whose published list came from a newer request, are left unchanged. The lists are first
    committed as a ledger version, and then only the affected users' CSV files are rewritten. Runs are therefore
    idempotent, safe to retry after a failure, and may execute in any order.
    """
    spark = storage.spark
    model = neighborhood.load(storage)
    ledger = storage.publication_ledger
    if ledger.exists():
        current_version = ledger.current()
        request_versions = current_version.read("stamps", _REQUEST_VERSION_SCHEMA)
        lists = current_version.read("lists", PUBLISHED_LISTS_SCHEMA)
        n_files = current_version.read_notes()["n_files"]
    else:
        request_versions, lists = (
            create_small_df(spark, [], schema)
            for schema in (_REQUEST_VERSION_SCHEMA, PUBLISHED_LISTS_SCHEMA)
        )
        n_files = task_count(spark, model.user_means.count(), USERS_PER_BUCKET)

    valid_requests = lookup_join(
        requests.where(has_valid_user()),
        model.user_means.select("user_id"),
        "user_id",
        "semi",
    )
    versioned_requests = valid_requests.withColumn(
        "stamp", F.struct("requested_at", "request_id")
    )
    latest_requests = top_k(
        versioned_requests, ["user_id"], [F.desc("stamp")], 1, "place"
    )
    latest_requests = latest_requests.join(
        request_versions.toDF("user_id", "before"), "user_id", "left"
    )
    accepted_requests = materialize(
        latest_requests.where("before IS NULL OR stamp >= before")
    )
    affected_users = accepted_requests.select("user_id")
    with ledger.publish() as draft:
        _, lists = draft.write_all(
            stamps=request_versions.join(affected_users, "user_id", "anti").union(
                accepted_requests.select("user_id", "stamp")
            ),
            lists=lookup_join(lists, affected_users, "user_id", "anti").unionByName(
                answer_requests(model, accepted_requests)
            ),
        )
        draft.write_notes(n_files=n_files)

    file_name = F.format_string(
        "lists-%05d.csv", hash_bucket(n_files, "user_id")
    ).alias("file_name")
    affected_files = materialize(affected_users.select(file_name).distinct())
    rows = lookup_join(
        lists.select("*", file_name), affected_files, "file_name", "semi"
    )
    rewrite_files(
        rows,
        affected_files,
        lists.columns,
        ["user_id", "item_rank"],
        storage.published_lists,
    )


def read_lists(storage: Storage) -> DataFrame:
    """Read all CSV files in the published directory, as a downstream consumer would."""
    return load_csv(storage.spark, storage.published_lists, PUBLISHED_LISTS_SCHEMA)
