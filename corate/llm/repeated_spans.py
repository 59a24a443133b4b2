"""Substring deduplication by matching statistics against suffix automata of reference shards.

The corpus is matched against itself, and streaming every document through the automata of the whole corpus would be
quadratic. The reference is therefore sharded in two ways, so a passage is only checked against automata it can match:

* The most frequent passages form a few size-bounded shards, whose automata are broadcast. Documents are matched
  against them map-side, so a passage shared by a third of the corpus is never shuffled.
* Every other window is routed by its *anchor* (minimizer), the minimum hash of its shorter word n-grams. Equal windows
  have equal anchors and so reach the same shard, where passages are added to an incremental automaton in corpus order.
  Windows whose anchor occurs only once are not routed, which skips most of the text.

Hashes are only used for routing. The automata compare the actual words to decide what is removed.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corate.llm import corpus
from corate.llm.kernels import ragged
from corate.llm.kernels.automaton import SuffixAutomaton
from corate.llm.kernels.words import (
    WordSpans,
    find_sorted,
    ngram_hashes,
    sliding_minima,
    split_words,
)
from corate.plans.parallel import hash_bucket, shuffle_partitions
from corate.plans.scratch import materialize

# These tuning constants balance the load and bound the broadcast size. They do not affect results.
# One in PROBE_EVERY documents is sampled; an anchor or window is frequent at MIN_PROBE_HITS occurrences in the sample.
PROBE_EVERY, MIN_PROBE_HITS = 64, 3
BROADCAST_SHARDS = 2
BROADCAST_SHARD_WORDS = 100_000
BROADCAST_SHARD_BYTES = 2 << 20
MAX_POPULAR_ANCHORS = 250_000
# Anchors with at most this many occurrences use the shard of their first region, which avoids fragmenting passages.
MAX_COPIES_PER_REGION, REGION_BITS = 512, 9

_SPAN_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "stop": pa.int64()}
)
_PASSAGE_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "passage": pa.binary(),
    }
)
_PASSAGE_DDL = "shard bigint, doc_id bigint, start bigint, passage binary"


def remove_repeated_spans(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` consecutive words that also occurs earlier in the corpus.

    Earlier means starting in a document with a smaller id, or at a lower position in the same one, so the first
    occurrence is kept. Texts of any length are processed in full, split on ASCII whitespace and compared without
    normalization. Null text is treated as empty. Rows with a null id are ignored, and duplicate ids are deduplicated
    by keeping the greatest text.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, the maximal removed ``spans`` as word
    positions with exclusive stops, and the ``text`` with those spans removed and all other whitespace preserved.
    Empty input returns no rows.
    """
    steps = _Steps(min_words)
    spark = docs.sparkSession
    docs = corpus.deduplicate_by_id(corpus.select_texts(docs))
    frequent_index = spark.sparkContext.broadcast(
        _build_frequent_passage_index(docs, steps)
    )
    runs = docs.mapInArrow(
        partial(steps.stream_and_key, frequent_index),
        "doc_id bigint, start int, stop int, key bigint",
    )
    routes = materialize(_route_runs_to_shards(runs))

    passages = docs.join(routes, "doc_id").mapInArrow(steps.cut_passages, _PASSAGE_DDL)
    shards = passages.repartition(
        shuffle_partitions(spark), "shard"
    ).sortWithinPartitions("shard", "doc_id", "start")
    shard_matches = shards.mapInArrow(
        steps.stream_shards, "doc_id bigint, start bigint, stop bigint"
    )
    broadcast_matches = (
        routes.select("doc_id", F.inline("runs")).where("shard is null").drop("shard")
    )
    matches_by_doc = shard_matches.union(broadcast_matches).groupBy("doc_id")
    repeated_runs = matches_by_doc.agg(
        F.collect_list(F.struct("start", "stop")).alias("runs")
    )
    spans_ddl = "spans array<struct<start:bigint,stop:bigint>>"
    schema = (
        f"doc_id bigint, n_words bigint, n_removed bigint, {spans_ddl}, text string"
    )
    return docs.join(repeated_runs, "doc_id", "left").mapInArrow(steps.remove, schema)


def _build_frequent_passage_index(
    docs: DataFrame, steps: "_Steps"
) -> tuple[np.ndarray, list[dict]]:
    """Return the most frequent anchors, sorted, and automata of the most frequent passages. Both are size-bounded."""
    sampled_docs = materialize(docs.where(hash_bucket(PROBE_EVERY, "doc_id") == 0))
    schema = "doc_id bigint, start int, hash bigint, anchor bigint, opens boolean"
    windows = sampled_docs.mapInArrow(steps.list_windows, schema)
    anchors = (
        windows.where("opens")
        .groupBy("anchor")
        .count()
        .where(F.col("count") >= MIN_PROBE_HITS)
    )
    anchors = (
        anchors.orderBy(F.desc("count"), "anchor")
        .limit(MAX_POPULAR_ANCHORS)
        .toArrow()["anchor"]
        .to_numpy()
    )
    if not len(anchors):
        return anchors, []
    first_occurrences = windows.groupBy("hash").agg(
        F.count("*").alias("count"),
        F.min("doc_id").alias("doc_id"),
        F.min_by("start", "doc_id").alias("start"),
    )
    frequent_windows = first_occurrences.where(
        F.col("count") >= MIN_PROBE_HITS
    ).orderBy(F.desc("count"), "doc_id", "start")
    shard = hash_bucket(BROADCAST_SHARDS, F.lit("shard"), "doc_id").cast("bigint")
    run = F.struct("start", (F.col("start") + 1).alias("stop"), shard.alias("shard"))
    routes = frequent_windows.limit(
        BROADCAST_SHARDS * BROADCAST_SHARD_WORDS // 2
    ).groupBy("doc_id")
    routes = routes.agg(F.sort_array(F.collect_list(run)).alias("runs"))
    passages = sampled_docs.join(routes, "doc_id").mapInArrow(
        steps.cut_passages, _PASSAGE_DDL
    )
    automata = (
        passages.groupBy("shard")
        .applyInArrow(_build_bounded_automaton, "automaton binary")
        .collect()
    )
    return np.sort(anchors), [pickle.loads(row.automaton) for row in automata]


def _build_bounded_automaton(passages: pa.Table) -> pa.Table:
    """Build and serialize one broadcast shard's automaton. Passages that do not fit fall back to the routed shards."""
    automaton = SuffixAutomaton()
    n_words = 0
    n_bytes = 0
    for row in passages.sort_by("doc_id").to_pylist():
        words = row["passage"].split()
        if (
            n_words + len(words) <= BROADCAST_SHARD_WORDS
            and n_bytes + len(row["passage"]) <= BROADCAST_SHARD_BYTES
        ):
            automaton.add(words, row["doc_id"])
            n_words = n_words + len(words)
            n_bytes = n_bytes + len(row["passage"])
    return pa.table({"automaton": [pickle.dumps(vars(automaton))]})


def _route_runs_to_shards(runs: DataFrame) -> DataFrame:
    """Return each document's candidate duplicate runs with their shards. The shard is null for known duplicates."""
    is_known_duplicate = F.col("key").isNull()
    # No key skew: windows with a frequent anchor are keyed by their own hash, and frequent windows have a null key.
    key_window = Window.partitionBy("key")
    runs = runs.withColumns(
        {
            "known": is_known_duplicate,
            "key": F.coalesce("key", F.xxhash64("doc_id", "start")),
        }
    )
    region = F.shiftleft("doc_id", 16).bitwiseXOR(F.shiftright("start", REGION_BITS))
    runs = runs.repartition("key").select(
        "*",
        F.count("*").over(key_window).alias("n_copies"),
        F.min(region).over(key_window).alias("region"),
    )
    shard = F.when(
        F.col("n_copies") <= MAX_COPIES_PER_REGION, F.col("region")
    ).otherwise(F.col("key"))
    run = F.struct("start", "stop", F.when(~F.col("known"), shard).alias("shard"))
    return (
        runs.where("known or n_copies > 1")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(run)).alias("runs"))
    )


class _Windows(NamedTuple):
    """The sliding word windows of a batch.

    For each window, ``rows`` is its row index, ``starts`` and ``firsts`` are the index of its first word within the
    row and within the batch, and ``opens`` is whether it starts a new anchor run.
    """

    words: WordSpans
    word_hashes: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    firsts: np.ndarray
    anchors: np.ndarray
    opens: np.ndarray


@dataclass(frozen=True)
class _Steps:
    """The ``mapInArrow`` stages. A *run* ``start, stop`` is a range of windows, each indexed by its first word."""

    width: int

    def __post_init__(self):
        if self.width < 1:
            raise ValueError("a span needs at least one word")

    def list_windows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in ragged.split_batches_by_bytes(batches, "text"):
            windows = self._windows(batch)
            doc_ids = batch["doc_id"].to_numpy()[windows.rows]
            starts = windows.starts.astype(np.int32)
            columns = [
                doc_ids,
                starts,
                self._own_hashes(windows),
                windows.anchors,
                windows.opens,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "start", "hash", "anchor", "opens"]
            )

    def stream_and_key(
        self, frequent_index: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Split texts into runs of windows sharing a key; it is null if a broadcast automaton has an earlier match."""
        frequent_anchors = frequent_index.value[0]
        automata = [SuffixAutomaton(**fields) for fields in frequent_index.value[1]]
        for batch in ragged.split_batches_by_bytes(batches, "text"):
            windows = self._windows(batch)
            doc_ids = batch["doc_id"].to_numpy()[windows.rows]
            keys = windows.anchors
            is_run_start = windows.opens
            is_frequent = find_sorted(frequent_anchors, keys[is_run_start])[0][
                np.cumsum(is_run_start) - 1
            ]
            is_duplicate = np.zeros(len(keys), bool)
            for start, stop in zip(
                *ragged.find_true_runs(is_frequent, windows.offsets)
            ):
                words = windows.words.passage(
                    windows.firsts[start], windows.firsts[stop - 1] + self.width
                ).split()
                for automaton in automata:
                    match_lengths, source_doc_ids = np.array(automaton.match(words))[
                        :, self.width - 1 :
                    ]
                    is_duplicate[start:stop] |= (match_lengths >= self.width) & (
                        source_doc_ids < doc_ids[start]
                    )
            keys = np.where(is_frequent, self._own_hashes(windows), keys)
            run_starts = np.flatnonzero(
                ragged.run_start_mask(windows.rows, is_duplicate)
                | (is_run_start | is_frequent) & ~is_duplicate
            )
            starts = windows.starts[run_starts].astype(np.int32)
            stops = starts + np.diff(run_starts, append=len(keys)).astype(np.int32)
            keys = pa.array(keys[run_starts], mask=is_duplicate[run_starts])
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[run_starts],
                    "start": starts,
                    "stop": stops,
                    "key": keys,
                }
            )

    def cut_passages(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Extract the text of the routed runs, merging adjacent runs for the same shard into one passage."""
        for batch in ragged.split_batches_by_bytes(batches, "text"):
            words, runs = split_words(batch["text"]), batch["runs"].flatten()
            is_routed = runs.field("shard").is_valid()
            rows = _parent_row_indices(batch["runs"])[
                is_routed.to_numpy(zero_copy_only=False)
            ]
            starts, stops, shards = (
                column.to_numpy().astype(np.int64)
                for column in runs.filter(is_routed).flatten()
            )
            merged_offsets = ragged.run_offsets(
                rows, shards, starts - ragged.lengths_to_offsets(stops - starts)[:-1]
            )
            first_runs = merged_offsets[:-1]
            last_runs = merged_offsets[1:] - 1
            rows = rows[first_runs]
            shards = shards[first_runs]
            starts = starts[first_runs]
            stops = stops[last_runs]
            row_offsets = words.offsets[rows]
            passages = list(
                map(
                    words.passage,
                    row_offsets + starts,
                    row_offsets + stops + self.width - 1,
                )
            )
            yield pa.record_batch(
                [shards, batch["doc_id"].take(rows), starts, passages],
                schema=_PASSAGE_SCHEMA,
            )

    def stream_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Match each passage against all earlier text in its shard and yield the duplicate runs."""
        current_shard, automaton = None, None
        for batch in batches:
            matches = []
            for shard, rows in groupby(batch.to_pylist(), lambda row: row["shard"]):
                if shard != current_shard:
                    current_shard = shard
                    automaton = SuffixAutomaton()
                for row in rows:
                    is_duplicate = (
                        np.array(
                            automaton.add(row["passage"].split())[self.width - 1 :]
                        )
                        >= self.width
                    )
                    runs = np.add(
                        ragged.find_true_runs(is_duplicate, 0), row["start"]
                    ).T.tolist()
                    matches += [
                        {"doc_id": row["doc_id"], "start": start, "stop": stop}
                        for start, stop in runs
                    ]
            yield pa.RecordBatch.from_pylist(matches, _SPAN_SCHEMA)

    def remove(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.split_batches_by_bytes(batches, "text"):
            words = split_words(batch["text"])
            byte_offsets = ragged.unpack(batch["text"])[1]
            row_offsets = words.offsets[_parent_row_indices(batch["runs"])]
            starts, stops = (
                column.to_numpy() for column in batch["runs"].flatten().flatten()
            )
            is_removed = np.zeros(len(words.starts), bool)
            is_removed[
                ragged.concat_ranges(
                    row_offsets + starts, stops - starts + self.width - 1
                )
            ] = True
            starts, stops = ragged.find_true_runs(is_removed, words.offsets)
            keep_mask = np.ones(len(words.data), bool)
            for byte_start, byte_stop in zip(
                words.starts[starts], words.ends[stops - 1]
            ):
                keep_mask[byte_start:byte_stop] = False
            span_offsets = np.searchsorted(starts, words.offsets)
            cumulative_removed_bytes = ragged.lengths_to_offsets(
                words.ends[stops - 1] - words.starts[starts]
            )[span_offsets]
            row_offsets = words.offsets[ragged.parent_indices(span_offsets)]
            spans = pa.StructArray.from_arrays(
                [starts - row_offsets, stops - row_offsets], ["start", "stop"]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(words.offsets),
                    "n_removed": ragged.list_sums(stops - starts, span_offsets),
                    "spans": pa.ListArray.from_arrays(
                        span_offsets.astype(np.int32), spans
                    ),
                    "text": ragged.pack(
                        words.data[keep_mask], byte_offsets - cumulative_removed_bytes
                    ).view(pa.string()),
                }
            )

    def _windows(self, batch: pa.RecordBatch) -> _Windows:
        words = split_words(batch["text"])
        window_counts = np.maximum(np.diff(words.offsets) - self.width + 1, 0)
        offsets = ragged.lengths_to_offsets(window_counts)
        first_words = ragged.concat_ranges(words.offsets[:-1], window_counts)
        rows = ragged.parent_indices(offsets)
        word_hashes = words.hashes()
        ngrams_per_window = self.width - max(2 * self.width // 5, 1) + 1
        ngrams = ngram_hashes(word_hashes, self.width - ngrams_per_window + 1).view(
            np.int64
        )
        anchors = sliding_minima(ngrams, ngrams_per_window)[first_words]
        # Start a new run when the same anchor enters the window again, so a self-repeating text yields multiple runs.
        is_run_start = ragged.run_start_mask(rows, anchors) | (
            ngrams[first_words + ngrams_per_window - 1] == anchors
        )
        return _Windows(
            words,
            word_hashes,
            offsets,
            rows,
            first_words - words.offsets[rows],
            first_words,
            anchors,
            is_run_start,
        )

    def _own_hashes(self, windows: _Windows) -> np.ndarray:
        return ngram_hashes(windows.word_hashes, self.width).view(np.int64)[
            windows.firsts
        ]


def _parent_row_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each element of a list column."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
