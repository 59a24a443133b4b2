"""Pack documents into training sequences without splitting any document that fits in one sequence.

Pieces are hash-partitioned into pools of a few thousand, so every pool has the same length distribution regardless of
the corpus's ordering, sources or duplicates. Each pool is packed by bin completion, and the tokens are shuffled once.
Rounding each pool up to whole sequences wastes about half a sequence per pool.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.llm import corpus
from corate.llm.kernels import ragged
from corate.llm.kernels.bins import search_bin_completion
from corate.llm.subwords import SubwordTokenizer
from corate.plans.parallel import hash_bucket

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    pool_pieces: int = 8192,
    extra_steps: int = 2000,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and bin-pack them into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, into full pieces and a remainder. The expected pool size is at
    most ``pool_pieces``. The search may evaluate one bin completion per piece in the pool plus ``extra_steps`` more,
    and the result is never worse than best-fit packing.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), its ``start`` in the document, ``length``, ``ids``
    (little-endian uint32), ``sequence_id`` and its ``offset`` in that sequence (contiguous from 0). Pieces of equal
    length are placed in id order. Null or empty text produces only the end id. Rows with a null id are ignored, and
    duplicate ids are deduplicated by keeping the maximum text. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence needs room for at least one id")
    docs = corpus.deduplicate_by_id(corpus.select_texts(docs))
    tokenizer = SubwordTokenizer(docs.sparkSession, tokenizer_file)
    # Every token covers at least one byte, so the byte length is an upper bound on the token count.
    max_pieces = docs.agg(F.sum(F.octet_length("text") / capacity + 1)).first()[0] or 1

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in ragged.split_batches_by_bytes(
            batches, "text", ragged.LONG_SLICE_BYTES
        ):
            token_ids, offsets = tokenizer.encoder.encode(batch["text"])
            yield _split_into_pieces(
                batch["doc_id"],
                np.insert(token_ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
                capacity,
            )

    def pack_pool(pool: pa.Table) -> pa.Table:
        return _assign_to_sequences(pool, capacity, len(pool) + extra_steps)

    pool_id = hash_bucket(math.ceil(max_pieces / pool_pieces), "doc_id", "piece")
    pools = (
        docs.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)
        .withColumn("pool", pool_id)
        .groupBy("pool")
    )
    return pools.applyInArrow(
        pack_pool, f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and, for attention masking, its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so that a data loader can verify each piece, and make ``ids`` the last column."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, n_tokens: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-n_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(n_tokens)), n_pieces)
    piece_indices = ragged.concat_ranges(0, n_pieces)
    lengths = np.minimum(n_tokens[doc_indices] - piece_indices * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": ragged.pack(
                token_ids.astype("<u4", copy=False), ragged.lengths_to_offsets(lengths)
            ),
        }
    )


def _assign_to_sequences(pool: pa.Table, capacity: int, max_steps: int) -> pa.Table:
    """Assign each piece in a pool a ``sequence_id`` and ``offset``, and return the pieces in sequence order."""
    lengths = pool["length"].to_pylist()
    rows_by_length = defaultdict(list)
    for row in np.lexsort([pool["piece"].to_numpy(), pool["doc_id"].to_numpy()])[
        ::-1
    ].tolist():
        rows_by_length[lengths[row]].append(row)
    bins = search_bin_completion(lengths, capacity, max_steps)
    packed = pool.take(
        [rows_by_length[length].pop() for bin_lengths in bins for length in bin_lengths]
    )
    bin_offsets = ragged.lengths_to_offsets([len(bin_lengths) for bin_lengths in bins])
    sequence_indices = ragged.parent_indices(bin_offsets)
    token_offsets = ragged.lengths_to_offsets(packed["length"].to_numpy())
    packed = packed.append_column(
        "sequence_id", pa.array(sequence_indices + (pool["pool"][0].as_py() << 32))
    )
    return packed.append_column(
        "offset",
        pa.array(token_offsets[:-1] - token_offsets[bin_offsets[sequence_indices]]),
    ).drop_columns("pool")
