"""Unigram score with add-one (Laplace) smoothing, used as a baseline for language model scores.

Words are counted by their 64-bit hashes. The most frequent words are broadcast and looked up map-side. Only the
remaining words need a join, and none of them accounts for more than a millionth of the training tokens.
"""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.llm import corpus
from corate.llm.kernels import ragged
from corate.llm.kernels.words import split_words
from corate.plans.scratch import materialize

# 16 MB of hashes and counts.
MAX_BROADCAST_WORDS = 1_000_000
_SLICES_PER_AGGREGATION = 16


def word_frequency_scores(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """Score documents by the sum of ``log10((c + 1) / (N + V + 1))`` over their tokens.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end-of-sequence (EOS) token appended. Over all
    training ``examples``, ``c`` is the token's count, ``N`` the total token count and ``V`` the vocabulary size.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``train_tokens`` (N) and ``base_score``. A
    null text has only the EOS token. Rows with a null id are not scored, and duplicate ids are deduplicated by keeping
    the greatest text. If ``examples`` is empty every score is 0, and empty ``docs`` returns no rows.
    """
    partial_counts = (
        corpus.select_texts(examples)
        .select("text")
        .mapInArrow(_count_words, "word bigint, n bigint")
    )
    counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    # Histogram of word counts, with one row per power-of-two bucket.
    histogram = (
        counts.groupBy(F.length(F.bin("n")).alias("bits"))
        .agg(F.count("*"), F.sum("n"))
        .collect()
    )
    n_eos_tokens = examples.count()
    n_train_tokens = sum(n_tokens for _, _, n_tokens in histogram) + n_eos_tokens
    vocab_size = sum(n_words for _, n_words, _ in histogram) + (n_eos_tokens > 0)
    threshold_bits = min(
        b
        for b in range(63)
        if sum(n for bits, n, _ in histogram if bits > b) <= MAX_BROADCAST_WORDS
    )
    frequent_words = counts.where(F.col("n") >= 1 << threshold_bits).toArrow()
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        (frequent_words["word"].to_numpy(), frequent_words["n"].to_numpy())
    )

    def score_frequent_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = pd.Index(broadcast_counts.value[0])
        word_log_counts = np.append(np.log10(broadcast_counts.value[1] + 1.0), 0)
        for batch in ragged.split_batches_by_bytes(batches, "text"):
            word_hashes, offsets = _hash_words(batch)
            positions = index.get_indexer(word_hashes)
            n_missing = ragged.list_sums(positions < 0, offsets)
            missing_words = pa.ListArray.from_arrays(
                ragged.lengths_to_offsets(n_missing).astype(np.int32),
                word_hashes[positions < 0],
            )
            columns = [
                batch["doc_id"],
                np.diff(offsets),
                n_missing,
                ragged.list_sums(word_log_counts[positions], offsets),
                missing_words,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "n_words", "n_missing", "log_counts", "rest"]
            )

    schema = "doc_id bigint, n_words bigint, n_missing bigint, log_counts double, rest array<bigint>"
    frequent_scores = materialize(
        corpus.deduplicate_by_id(corpus.select_texts(docs)).mapInArrow(
            score_frequent_words, schema
        )
    )
    unmatched_words = frequent_scores.select("doc_id", F.explode("rest").alias("word"))
    rare_scores = unmatched_words.join(
        counts.where(F.col("n") < 1 << threshold_bits), "word"
    )
    rare_scores = rare_scores.groupBy("doc_id").agg(
        F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("log_rare")
    )
    n_tokens = F.col("n_words") + 1
    log_counts = F.col("log_counts") + F.col("log_rare") + math.log10(n_eos_tokens + 1)
    return (
        frequent_scores.join(rare_scores, "doc_id", "left")
        .fillna(0, ["n_rare", "log_rare"])
        .select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (
                F.col("n_words")
                - F.col("n_missing")
                + F.col("n_rare")
                + int(n_eos_tokens > 0)
            ).alias("n_known"),
            F.lit(n_train_tokens).cast("bigint").alias("train_tokens"),
            (log_counts - n_tokens * math.log10(n_train_tokens + vocab_size + 1)).alias(
                "base_score"
            ),
        )
    )


def _hash_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(batch["text"]))
    return words.hashes().view(np.int64), words.offsets


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hash_arrays = (
        _hash_words(batch)[0]
        for batch in ragged.split_batches_by_bytes(batches, "text")
    )
    for word_hashes in map(
        np.concatenate, batched(hash_arrays, _SLICES_PER_AGGREGATION)
    ):
        word_hashes.sort()
        offsets = ragged.run_offsets(word_hashes)
        yield pa.record_batch(
            {"word": word_hashes[offsets[:-1]], "n": np.diff(offsets)}
        )
