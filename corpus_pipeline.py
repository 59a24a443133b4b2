"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the previous
stage's full output. All but the last return the columns of ``documents``. Edge cases are handled as documented by each
stage's operator: the first stage drops texts without letters, and the second drops rows with a null or duplicate id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm import decontamination, language_id, near_duplicates, packing, secrets
from corate.llm.corpus import configure_text_session, read_corpus_table
from corate.llm.queries import WORD_TOKENIZER_FILE
from corate.llm.subwords import tokenizer_path
from corate.plans.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not in any of the corpus's labelled languages."""
    configure_text_session(spark)
    return language_id.keep_known_languages(docs, language_id.learn_languages(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. No documents are dropped."""
    return secrets.redact_secrets(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences. Return a row per chunk with its position, token ids and checksum."""
    chunks = packing.pack_documents(docs, tokenizer_path(WORD_TOKENIZER_FILE))
    return packing.with_checksums(chunks)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
