"""Predefined queries that run the text operators on full tables. Each takes ``(spark, data_dir)`` and returns a report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm import (
    decontamination,
    language_id,
    language_model,
    licenses,
    near_duplicates,
    packing,
    repeated_spans,
    secrets,
)
from corate.llm.corpus import deduplicate_by_id, read_corpus_table, select_texts
from corate.llm.subwords import tokenizer_path
from corate.llm.word_baseline import word_frequency_scores

WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (five-word shingles, Jaccard >= 0.75) and whether it is kept."""
    return near_duplicates.find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(*tables)


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in spans of 20 or more that repeat earlier text, and hash the remaining words."""
    cleaned = repeated_spans.remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents")
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of pattern matches, and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return secrets.find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secrets.PATTERN_KINDS
        ],
        F.sha2(format_spans(filter_spans(*secrets.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return packing.with_checksums(
        packing.pack_documents(docs, tokenizer_path(WORD_TOKENIZER_FILE))
    ).drop("ids")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document. The ``base`` columns cover only exact phrase matches."""
    return licenses.scan_licenses(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("bigint").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% of documents marked ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    predictions = language_id.identify_languages(
        docs, language_id.learn_languages(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under word-frequency and attention models trained without ``held_out`` rows."""
    docs = deduplicate_by_id(
        select_texts(read_corpus_table(spark, data_dir, "documents"))
    )
    held_out = _in_fold(2, of=7)
    baseline = word_frequency_scores(docs, docs.where(~held_out))
    tokenized = language_model.tokenize(docs, tokenizer_path(WORD_TOKENIZER_FILE))
    scores = language_model.score(
        tokenized, language_model.train(tokenized.where(~held_out))
    )
    columns = [*baseline.columns[1:], "score", "n_subwords", "perplexity"]
    return baseline.join(scores, "doc_id").select(
        "doc_id", held_out.alias("held_out"), *columns
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
