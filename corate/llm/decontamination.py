"""Benchmark decontamination that also detects questions whose numbers, names or units were changed.

Documents and benchmark items are split into token windows. Each window is hashed twice, once verbatim and once as a
template with typed placeholders (slots), and the two sides are joined on the hash. Windows that match at the same
offset form an alignment. An alignment counts only if its slots are consistent: a value repeated in the item must map to
a repeated value in the document, and vice versa. This holds for a reparameterized question but not for common phrasing.
If a window has too few literal (non-slot) tokens, its template is widened until it contains enough of them.

A fixed-size Bloom filter prunes nearly all document windows before the join. It has no false negatives, and the
benchmark itself is neither collected nor broadcast, so it can be arbitrarily large.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.llm import corpus
from corate.llm.kernels import ragged
from corate.llm.kernels.templates import Canonicalizer, Tokens
from corate.plans.scratch import materialize

# The Bloom filter has 2 ** 21 64-bit words (16 MB). Each window sets two bits in a single word.
FILTER_WORD_BITS = 21
_WINDOW_SCHEMA = "row struct<doc_id:bigint,text_hash:bigint>, n_tokens bigint, first bigint, hash bigint, slots array<bigint>"


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document leaks a benchmark item.

    An item is leaked when consistent windows cover at least ``min_tokens`` or ``min_coverage`` of its tokens. Items
    shorter than ``window`` must match in full, and items shorter than ``min_item_tokens`` are ignored as weak evidence.
    ``min_consistency`` is below 1 because two different parameters can have the same value by chance.
    A template needs literal tokens, not necessarily adjacent, for half a window or half of a shorter item. An item with
    fewer in total, such as a row of numbers, has no distinctive wording and only matches with its original values.
    """

    window: int = 8
    min_item_tokens: int = 6
    min_tokens: int = 13
    min_coverage: float = 0.7
    min_consistency: float = 0.8


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Report whether each row leaks an item of ``benchmark(item_id, text)``.

    Returns ``doc_id``, ``contaminated`` and ``n_items``, plus the ``item_id``, token ``coverage`` and
    ``n_changed_slots`` of the item with the highest coverage (ties go to the smallest id). The last three are null, 0
    and 0 for a clean row. Texts are never truncated, and case and punctuation are ignored. Null and empty texts on
    either side match nothing, and duplicate items count once. Rows with a null or duplicate id are handled like any
    other. An empty benchmark marks all rows clean, and empty ``docs`` produces an empty result.
    """
    best_match = F.min_by(
        F.struct("item_id", "coverage", "n_changed_slots"),
        F.struct(-F.col("coverage"), "item_id"),
    )
    per_row = (
        _find_leaks(docs, benchmark, rule)
        .groupBy("row")
        .agg(F.count("*").alias("n_items"), best_match.alias("best"))
    )
    joined = (
        corpus.select_texts(docs)
        .select(corpus.row_key().alias("row"))
        .join(per_row, "row", "left")
    )
    report = joined.select(
        "row.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        "n_items",
        "best.*",
    )
    return report.fillna(0, ["n_items", "coverage", "n_changed_slots"])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, preserving all columns."""
    leak_keys = materialize(_find_leaks(docs, benchmark, rule).select("row").distinct())
    return docs.join(
        corpus.broadcast_if_small(leak_keys),
        corpus.row_key() == leak_keys["row"],
        "anti",
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return ``row, item_id, coverage, n_changed_slots`` for each pair of document and leaked item."""

    def select_keyed_texts(df: DataFrame) -> DataFrame:
        return corpus.select_texts(df).select(corpus.row_key().alias("row"), "text")

    extractor = _WindowExtractor(rule)
    items = select_keyed_texts(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    ).distinct()
    item_windows = materialize(items.mapInArrow(extractor.of_items, _WINDOW_SCHEMA))
    widths = sorted(
        width for (width,) in item_windows.select(F.size("slots")).distinct().collect()
    )
    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(item_windows))
    doc_windows = (
        select_keyed_texts(docs)
        .mapInArrow(partial(extractor.of_documents, bloom, widths), _WINDOW_SCHEMA)
        .drop("n_tokens")
    )
    matches = doc_windows.join(
        item_windows.toDF("item", "n_tokens", "item_first", "hash", "item_slots"),
        "hash",
    )

    tokens = matches.select(
        "*", F.posexplode(F.arrays_zip("item_slots", "slots")).alias("step", "filling")
    )
    shift = (F.col("first") - F.col("item_first")).alias("shift")
    is_slot = (F.col("filling.item_slots") != 0) & (F.col("filling.slots") != 0)
    alignments = tokens.groupBy("row", "item", "n_tokens", shift).agg(
        F.collect_set(F.col("item_first") + F.col("step")).alias("covered"),
        F.collect_set(F.when(is_slot, F.col("filling"))).alias("fillings"),
    )
    n_changed = F.size(
        F.filter("fillings", lambda pair: pair["item_slots"] != pair["slots"])
    )
    consistent = alignments.where(
        _slot_consistency(F.col("fillings")) >= rule.min_consistency
    )
    covered = consistent.withColumn("n_changed", n_changed).withColumn(
        "at", F.explode("covered")
    )
    pairs = covered.groupBy("row", "item", "n_tokens").agg(
        F.size(F.collect_set("at")).alias("n_covered"),
        F.max("n_changed").alias("n_changed_slots"),
    )
    coverage = F.col("n_covered") / F.col("n_tokens")
    return pairs.where(
        (F.col("n_covered") >= rule.min_tokens) | (coverage >= rule.min_coverage)
    ).select(
        "row",
        F.col("item.doc_id").alias("item_id"),
        coverage.alias("coverage"),
        "n_changed_slots",
    )


def _slot_consistency(slot_pairs: Column) -> Column:
    """Return 1 if the distinct slot value pairs map one-to-one, and less for each value with multiple mappings."""
    n_values = F.least(
        *[
            F.size(F.array_distinct(slot_pairs[side]))
            for side in ("item_slots", "slots")
        ]
    )
    return F.coalesce(F.try_divide(n_values, F.size(slot_pairs)), F.lit(1.0))


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    word_index = F.shiftrightunsigned("hash", 64 - FILTER_WORD_BITS).alias("word")
    bitmask = F.expr(
        "shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(shiftright(hash, 6) & 63))"
    )
    nonzero_words = (
        windows.groupBy(word_index).agg(F.bit_or(bitmask).alias("bits")).toArrow()
    )
    bloom = np.zeros(1 << FILTER_WORD_BITS, np.int64)
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom.view(np.uint64)


def _probe_bloom_filter(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    words = bloom.take((hashes >> 64 - FILTER_WORD_BITS).view(np.int64))
    candidates = np.flatnonzero(words)
    words = words[candidates]
    hashes = hashes[candidates]
    return candidates[(words >> (hashes & 63)) & (words >> (hashes >> 6 & 63)) & 1 > 0]


@dataclass(frozen=True)
class _WindowExtractor:
    """Extracts hashed token windows from Arrow batches of ``row, text``."""

    rule: ContaminationRule
    canonicalizer: Canonicalizer = field(default_factory=Canonicalizer)

    def of_items(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.split_batches_by_bytes(batches, "text"):
            tokens = self.canonicalizer.tokens(batch["text"])
            lengths = np.diff(tokens.offsets)
            widths = np.repeat(
                np.minimum(lengths, self.rule.window)
                * (lengths >= self.rule.min_item_tokens),
                lengths,
            )
            for width in np.unique(widths[widths > 0]).tolist():
                for as_template, hashes in enumerate(tokens.window_hashes(width)):
                    starts = np.flatnonzero(widths[: len(hashes)] == width)
                    yield self._windows(
                        batch, tokens, hashes[starts], starts, width, bool(as_template)
                    )
            hashes, starts, spans = self._wide_templates(tokens)
            # Keep only templates that start and end at a literal token or a text boundary. They cover the whole item,
            # and emitting one per slot would be quadratic in the length of a run of slots.
            bounds = (starts, starts), (starts + spans - 1, starts + spans)
            keep = np.logical_and(
                *[
                    (tokens.slot_types[pos] == 0) | np.isin(edge, tokens.offsets)
                    for pos, edge in bounds
                ]
            )
            yield self._windows(
                batch, tokens, hashes[keep], starts[keep], spans[keep], True
            )

    def of_documents(
        self, bloom: Broadcast, widths: list[int], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        narrow_widths = [width for width in widths if width <= self.rule.window]
        for batch in ragged.split_batches_by_bytes(batches, "text"):
            tokens = self.canonicalizer.tokens(batch["text"])
            for width in narrow_widths:
                for as_template, hashes in enumerate(tokens.window_hashes(width)):
                    starts = _probe_bloom_filter(bloom.value, hashes)
                    yield self._windows(
                        batch, tokens, hashes[starts], starts, width, bool(as_template)
                    )
            if narrow_widths != widths:
                hashes, starts, spans = self._wide_templates(tokens)
                hits = _probe_bloom_filter(bloom.value, hashes)
                yield self._windows(
                    batch, tokens, hashes[hits], starts[hits], spans[hits], True
                )

    def _wide_templates(
        self, tokens: Tokens
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return tokens.wide_templates(
            self.rule.window, n_plain=(self.rule.window + 1) // 2
        )

    def _windows(
        self,
        batch: pa.RecordBatch,
        tokens: Tokens,
        hashes: np.ndarray,
        starts: np.ndarray,
        widths: np.ndarray | int,
        as_template: bool,
    ) -> pa.RecordBatch:
        """Build a batch of the windows that fit within one text. Templates also need a slot and enough literal tokens."""
        rows = np.searchsorted(tokens.offsets, starts, side="right") - 1
        widths = np.broadcast_to(widths, starts.shape)
        in_bounds = starts + widths <= tokens.offsets[rows + 1]
        rows = rows[in_bounds]
        hashes = hashes[in_bounds]
        starts = starts[in_bounds]
        widths = widths[in_bounds]
        slots = tokens.slot_values(starts, widths)
        offsets = ragged.lengths_to_offsets(widths)
        windows = pa.record_batch(
            {
                "row": batch["row"].take(rows),
                "n_tokens": np.diff(tokens.offsets)[rows],
                "first": starts - tokens.offsets[rows],
                "hash": hashes.view(np.int64),
                "slots": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), slots),
            }
        )
        if not as_template:
            return windows
        n_literals = np.diff(ragged.lengths_to_offsets(slots == 0)[offsets])
        return windows.filter(
            (n_literals < widths)
            & (2 * n_literals >= np.minimum(widths, self.rule.window))
        )
