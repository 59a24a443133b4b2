"""Synthetic text data for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.sources.tables import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score count key start stop words spans runs shard bucket band rank row n_words n_chars kept component_id "
    "registers item_id length piece labels fingerprint held_out guess position part"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "12345 !!!",
    "\x00 \u00a0 é\u0301 😀 中文 \u212a",
    "x" * 30_000,
    "la " * 3_000,
]


def words(n_words: int, seed: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [
        "w" + "".join(chr(ord("g") + int(d)) for d in str(rng.randrange(vocabulary)))
        for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: int, vocabulary: int = 5000) -> str:
    return " ".join(words(n_words, seed, vocabulary))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("other") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns that collide with internal column names."""
    return with_conflicting_columns(
        create_small_df(spark, list(rows), "doc_id bigint, text string").repartition(3)
    )
