"""Helpers for reading the corpus tables and for keying, deduplicating and filtering their rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.plans.parallel import task_count
from corate.plans.scratch import materialize
from corate.session import apply_defaults
from corate.sources import filesystem

# 8 MB of ids, or about 50 MB as a hash table.
MAX_BROADCAST_IDS = 1_000_000
_DOCS_PER_KEY_FILE = 250_000

# Both the JVM and its Python workers retain several times the memory of the largest Arrow batch they have exchanged.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"

Materializer = Callable[[DataFrame], DataFrame]


def configure_text_session(spark: SparkSession) -> SparkSession:
    """Apply the library defaults and an Arrow batch size suited to long rows, unless the session sets its own."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return apply_defaults(spark)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``documents``, ``benchmark`` or ``conversations`` from ``<folder>/<name>.parquet``."""
    return configure_text_session(spark).read.parquet(
        filesystem.join_uri(filesystem.escape_glob(folder), f"{name}.parquet")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a key for joining results back to document rows. It also works when ids are null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep the row with the lexicographically greatest text for each id.

    Only the ids are shuffled unless there are duplicates.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    row = F.struct(*[docs[f"`{name}`"] for name in docs.columns])
    max_row = F.max_by(row, F.struct("text", F.to_json(row)))
    return materialize(docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*"))


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Keep (``semi``) or drop (``anti``) the rows whose ``doc_id`` is in the materialized table ``ids``."""
    filtered = docs.join(broadcast_if_small(ids.select("doc_id")), "doc_id", how)
    return filtered.select(*[f"`{name}`" for name in docs.columns])


def make_key_materializer(spark: SparkSession, n_docs: int) -> Materializer:
    """Return a materializer for tables that hold a few keys for each of ``n_docs`` documents.

    Shuffle partitions are sized for the texts, so writing one file per partition would produce small files that cost
    more to create than to fill.
    """
    n_files = task_count(spark, n_docs, _DOCS_PER_KEY_FILE)
    return lambda keys: materialize(keys.repartition(n_files))


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Broadcast a materialized table of up to ``MAX_BROADCAST_IDS`` keys; leave larger ones to a shuffle join."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_IDS else keys
