"""Score documents with a causal self-attention language model trained on the corpus.

Subword unigram and bigram counts over all training documents set the priors of the output layer. The network is then
trained by local gradient descent with model averaging: in each pass, tasks start from the same weights and train on
separate shards, and Spark averages their updates. The number of shards scales with the corpus.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm import corpus
from corate.llm.kernels import ragged
from corate.llm.kernels.attention import (
    AttentionModel,
    Scorer,
    ModelShape,
    Vocabulary,
    Weights,
)
from corate.llm.subwords import SubwordTokenizer
from corate.plans.parallel import hash_bucket
from corate.plans.scratch import materialize

# Number of weight updates that one task averages in the tree reduction.
_FAN_IN = 8
# Number of partial counts packed into each shuffled row. Rows for the same index range are summed as a stream.
_COUNTS_PER_ROW = 2048
_WEIGHTS_SCHEMA = "shard bigint, n_tokens bigint, changed binary, changes binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for gradient descent.

    Together, the ``passes`` cover a fraction ``share`` of the training tokens. Each pass processes at least one shard
    of ``shard_tokens``, so a small corpus is repeated. A ``share`` of 1 is a full epoch, regardless of corpus size.
    """

    share: float = 1.0
    passes: int = 4
    shard_tokens: int = 400_000
    rate: float = 0.02


@dataclass(frozen=True)
class Tokenized:
    """A materialized DataFrame of ``doc_id`` and binary-packed subword ``ids``, with the vocabulary size."""

    frame: DataFrame
    n_ids: int

    def where(self, condition) -> "Tokenized":
        return Tokenized(self.frame.where(condition), self.n_ids)

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(self.n_ids)


def tokenize(docs: DataFrame, tokenizer_file: str) -> Tokenized:
    """Tokenize full texts once for both training and scoring. All rows are kept, and null text is treated as empty."""
    tokenizer = SubwordTokenizer(docs.sparkSession, tokenizer_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.split_batches_by_bytes(
            batches, "text", ragged.LONG_SLICE_BYTES
        ):
            ids, offsets = tokenizer.encoder.encode(batch["text"])
            ids = ragged.pack(ids.astype(np.min_scalar_type(tokenizer.n_ids)), offsets)
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return Tokenized(
        materialize(
            corpus.select_texts(docs).mapInArrow(
                encode_batches, "doc_id bigint, ids binary"
            )
        ),
        tokenizer.n_ids,
    )


def train(
    examples: Tokenized,
    shape: ModelShape = ModelShape(),
    training: TrainingConfig = TrainingConfig(),
) -> AttentionModel:
    """Train a language model on tokenized examples.

    Duplicate texts count toward the priors but are deduplicated for gradient descent. Empty input produces a model that
    predicts a uniform distribution.
    """
    eos_id = examples.n_ids
    counts = _count_occurrences(
        examples, lambda ids, offsets: np.insert(ids, offsets[1:], eos_id), eos_id + 1
    )
    vocabulary = Vocabulary.from_counts(counts, shape.side)
    model = AttentionModel(
        shape,
        vocabulary.with_pairs(
            _count_occurrences(examples, vocabulary.pair_numbering(), shape.side**4)
        ),
    )
    n_shards = max(math.ceil(counts.sum() / training.shard_tokens), 1)
    shards_per_pass = max(math.ceil(training.share * n_shards / training.passes), 1)
    sharded_df = examples.frame.select(
        hash_bucket(n_shards, "ids").cast("bigint").alias("shard"), "ids"
    )
    for pass_idx in range(training.passes):
        pass_df = sharded_df.where(
            F.pmod(F.col("shard") - pass_idx * shards_per_pass, F.lit(n_shards))
            < shards_per_pass
        ).distinct()
        pass_df = pass_df.withColumn(
            "shard",
            F.pmod(F.col("shard") - pass_idx * shards_per_pass, F.lit(n_shards)),
        )
        learning_rate = training.rate * (1 - pass_idx / training.passes)
        updates_df = _train_shards(
            pass_df,
            examples.dtype,
            _BroadcastModel(sharded_df.sparkSession, model),
            learning_rate,
            pass_idx,
        )
        model.weights = _apply_average_update(
            updates_df, shards_per_pass, model.weights
        )
    return model


def score(docs: Tokenized, model: AttentionModel) -> DataFrame:
    """Return ``doc_id``, ``n_subwords``, ``score`` (log10 probability) and ``perplexity`` for each document.

    Texts are never truncated. The end-of-sequence token counts as a subword, so an empty text has one. Rows with null
    or duplicate IDs are scored normally, and empty input produces no rows.
    """
    broadcast_model = _BroadcastModel(docs.frame.sparkSession, model)
    dtype = docs.dtype

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(broadcast_model.load())
        for batch in ragged.split_batches_by_bytes(batches, "ids"):
            ids, offsets = ragged.unpack(batch["ids"], dtype)
            n_subwords = np.diff(offsets) + 1
            log_probs = ragged.list_sums(
                scorer.log_probabilities(ids, offsets),
                ragged.lengths_to_offsets(n_subwords),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_subwords": n_subwords,
                    "score": log_probs / np.log(10),
                }
            )

    scored_df = docs.frame.mapInArrow(
        score_batches, "doc_id bigint, n_subwords bigint, score double"
    )
    return scored_df.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_subwords"))
    )


class _BroadcastModel:
    """A model broadcast as plain arrays. The broadcast size depends only on the vocabulary and model shape."""

    def __init__(self, spark: SparkSession, model: AttentionModel):
        self._shape = model.shape
        self._arrays = spark.sparkContext.broadcast(
            (tuple(model.vocabulary), model.weights)
        )

    def load(self) -> AttentionModel:
        vocabulary, weights = self._arrays.value
        return AttentionModel(self._shape, Vocabulary(*vocabulary), weights)


def _count_occurrences(
    examples: Tokenized,
    index_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    size: int,
) -> np.ndarray:
    """Count how often ``index_fn(ids, offsets)`` produces each index in ``range(size)`` across all examples."""
    dtype = examples.dtype
    schema = "first bigint, counts binary"

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in ragged.split_batches_by_bytes(batches, "ids"):
            np.add.at(counts, index_fn(*ragged.unpack(batch["ids"], dtype)), 1)
        chunk_offsets = np.append(np.arange(0, size, _COUNTS_PER_ROW), size)
        yield pa.record_batch(
            {"first": chunk_offsets[:-1], "counts": ragged.pack(counts, chunk_offsets)}
        )

    def merge_counts(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(chunk.as_buffer(), np.int64)
            for batch in batches
            for chunk in batch["counts"]
        )
        yield pa.record_batch({"first": [key[0].as_py()], "counts": [total.tobytes()]})

    partial_counts_df = examples.frame.select("ids").mapInArrow(count_partition, schema)
    totals = np.zeros(size, np.int64)
    for start, chunk in (
        partial_counts_df.groupBy("first").applyInArrow(merge_counts, schema).collect()
    ):
        totals[start : start + _COUNTS_PER_ROW] = np.frombuffer(chunk, np.int64)
    return totals


def _train_shards(
    shards: DataFrame,
    dtype: np.dtype,
    broadcast_model: _BroadcastModel,
    rate: float,
    seed: int,
) -> DataFrame:
    """Return each shard's sparse weight update. Embeddings of subwords not in the shard are neither copied nor sent."""

    def train_shard(shard: pa.Table) -> pa.Table:
        ids, offsets = ragged.unpack(
            shard.sort_by("ids")["ids"].combine_chunks(), dtype
        )
        model, ids, has_token = broadcast_model.load().narrowed(ids)
        initial_weights = _flatten_weights(model.weights)
        model.train(ids, offsets, rate, seed)
        update_mask = {
            name: np.ones(values.shape, bool) for name, values in model.weights.items()
        }
        update_mask = _flatten_weights(
            update_mask | {"embeddings": has_token.repeat(model.shape.width)}
        )
        return _encode_update_row(
            shard["shard"][0].as_py(),
            len(ids) + len(shard),
            update_mask,
            _flatten_weights(model.weights) - initial_weights,
        )

    return shards.groupBy("shard").applyInArrow(train_shard, _WEIGHTS_SCHEMA)


def _apply_average_update(
    updates_df: DataFrame, n_updates: int, weights: Weights
) -> Weights:
    """Apply the token-weighted mean of the shard updates, computed with a tree reduction."""
    n_weights = sum(values.size for values in weights.values())

    def merge_updates(group: pa.Table) -> pa.Table:
        group = group.sort_by("n_tokens")
        token_counts = group["n_tokens"].to_pylist()
        mean_update = np.zeros(n_weights, np.float32)
        for row in group.to_pylist():
            _apply_update_row(mean_update, row, row["n_tokens"] / sum(token_counts))
        changed = mean_update != 0
        return _encode_update_row(
            group["shard"][0].as_py(), sum(token_counts), changed, mean_update[changed]
        )

    while n_updates > 1:
        groups = updates_df.withColumn(
            "shard", F.floor(F.col("shard") / _FAN_IN)
        ).groupBy("shard")
        updates_df = groups.applyInArrow(merge_updates, _WEIGHTS_SCHEMA)
        n_updates = math.ceil(n_updates / _FAN_IN)
    rows = updates_df.collect()
    if not rows:
        return weights
    updated_weights = _flatten_weights(weights)
    _apply_update_row(updated_weights, rows[0].asDict())
    flat_tensors = np.split(
        updated_weights, np.cumsum([values.size for values in weights.values()])
    )
    return {
        name: tensor.reshape(values.shape)
        for (name, values), tensor in zip(weights.items(), flat_tensors)
    }


def _flatten_weights(weights: Weights) -> np.ndarray:
    return np.concatenate([values.ravel() for values in weights.values()])


def _encode_update_row(
    shard: int, n_tokens: int, changed: np.ndarray, changes: np.ndarray
) -> pa.Table:
    packed = {
        "changed": [np.packbits(changed).tobytes()],
        "changes": [changes.tobytes()],
    }
    return pa.table({"shard": [shard], "n_tokens": [n_tokens]} | packed)


def _apply_update_row(weights: np.ndarray, row: dict, share: float = 1.0) -> None:
    """Add a sparse update from ``_encode_update_row``, scaled by ``share``, to ``weights`` in place."""
    changed = np.unpackbits(
        np.frombuffer(row["changed"], np.uint8), count=len(weights)
    ).view(bool)
    np.add.at(
        weights,
        np.flatnonzero(changed),
        np.frombuffer(row["changes"], np.float32) * share,
    )
