"""Near-duplicate detection with HyperMinHash.

1. Sketch every document. Link documents with identical shingle sets immediately and continue with one representative.
2. Assign documents to buckets by locality-sensitive hashing (LSH) of register bands.
3. Compare each bucket member with the bucket's leader, one of its shortest members. This links most of a group of
   near duplicates, however large, in time linear in the group's size.
4. For large buckets that still span several components, find the shingles shared across components. Prune documents
   with too few of them to gain a link, which removes most of those that only share boilerplate.
5. Compare the remaining members outside a bucket's largest component with all other members, in tiles of bounded size.
   Members of large buckets carry their cross-group shingles, so a tile emits only one verified link per component pair.

Each comparison filters on the collision-corrected estimate, then verifies on the full sets. Bucket size is not capped.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.functions.draws import fast_hash_fraction
from corate.llm import corpus
from corate.llm.components import LINK_SCHEMA, connected_components
from corate.llm.corpus import Materializer
from corate.llm.kernels import hyperminhash, ragged
from corate.llm.kernels.hyperminhash import N_REGISTERS
from corate.plans.parallel import hash_bucket, shuffle_partitions
from corate.plans.scratch import materialize

# Maximum probability that a pair exactly at the threshold shares no band. It is far lower for more similar pairs.
MISS_PROBABILITY = 2e-6
# Above this bucket size, counting shingles is cheaper than comparing pairs. The value does not affect results.
CROWD = 32
# Target limits on the number of bucket members and cross-group shingles along one side of a tile.
TILE_SIDE, TILE_SIDE_SHINGLES = 256, 1 << 20
# Number of seeds for leader selection across bands, so that one poor leader does not leave a whole group unlinked.
_N_LEADER_SAMPLES = 4
_PAIRS_PER_CHUNK = 4096


def find_near_duplicates(
    docs: DataFrame, percent: int = 75, shingle_words: int = 5
) -> DataFrame:
    """Group documents into connected components, linking pairs with a Jaccard similarity of at least ``percent``%.

    Each document is represented by its set of word shingles, split on ASCII whitespace with A-Z lowercased. A text
    shorter than a shingle forms one shingle; a null or blank text has none and is never linked. Texts are never
    truncated. Rows with a null id are ignored, and duplicate ids are deduplicated by keeping the maximum text.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and
    ``kept`` (whether ``doc_id`` equals ``component_id``). Empty input returns no rows.
    """
    rule = _Rule(percent, shingle_words)
    docs = corpus.deduplicate_by_id(corpus.select_texts(docs))
    schema = "doc_id bigint, n_shingles bigint, set_digest binary, registers binary"
    sketches = materialize(docs.mapInArrow(rule.sketch, schema))
    materialize_keys = corpus.make_key_materializer(docs.sparkSession, sketches.count())
    non_empty = sketches.where("n_shingles > 0")
    exact_links = materialize_keys(_link_exact_duplicates(non_empty, materialize_keys))
    members = materialize_keys(
        _find_collision_buckets(
            corpus.filter_by_ids(non_empty, exact_links, "anti"),
            rule.band_width,
            materialize_keys,
        )
    )

    candidate_ids = materialize_keys(members.select("doc_id").distinct())
    candidate_sketches = corpus.filter_by_ids(
        non_empty.drop("set_digest"), candidate_ids, "semi"
    )
    candidate_texts = materialize(corpus.filter_by_ids(docs, candidate_ids, "semi"))

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        # Materialize the input and output, because each Python operator in a stage needs its own worker process.
        return materialize_keys(
            _join_both_sides(materialize_keys(pairs), candidate_texts).mapInArrow(
                rule.confirm, LINK_SCHEMA
            )
        )

    non_leaders = members.where("doc_id != leader_id")
    leader_pairs = non_leaders.select(
        "doc_id", F.col("leader_id").alias("other_id")
    ).distinct()
    screened_pairs = _join_both_sides(leader_pairs, candidate_sketches).mapInArrow(
        rule.screen_pairs, LINK_SCHEMA
    )
    groups = connected_components(verify_pairs(screened_pairs), materialize_keys)

    unresolved = _find_unresolved_members(
        non_leaders, groups, candidate_texts, rule, materialize_keys
    )
    tile_pairs = _tiles(unresolved, candidate_sketches, materialize_keys).mapInArrow(
        rule.screen_tiles, LINK_SCHEMA
    )
    components = connected_components(
        exact_links.union(groups).union(verify_pairs(tile_pairs)), materialize_keys
    )
    component_id = F.coalesce("component_id", "doc_id")
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` component, preserving all columns."""
    docs = corpus.deduplicate_by_id(docs)
    duplicate_ids = (
        find_near_duplicates(docs, percent, shingle_words)
        .where("not kept")
        .select("doc_id")
    )
    return corpus.filter_by_ids(docs, materialize(duplicate_ids), "anti")


def _link_exact_duplicates(
    sketches: DataFrame, materialize_keys: Materializer
) -> DataFrame:
    """Link each document to the smallest id whose shingle set has the same 128-bit digest."""
    representatives = sketches.groupBy("set_digest").agg(
        F.min("doc_id").alias("other_id"), F.count("*").alias("n_docs")
    )
    linked = sketches.join(
        materialize_keys(representatives.where("n_docs > 1")), "set_digest"
    )
    return linked.where("doc_id != other_id").select("doc_id", "other_id")


def _find_collision_buckets(
    sketches: DataFrame, band_width: int, materialize_keys: Materializer
) -> DataFrame:
    """Return ``bucket, doc_id, leader_id`` for buckets with multiple members. A bucket's low bits encode its band."""
    band = F.col("band")
    band_hash = F.xxhash64(
        F.substring("registers", band * 2 * band_width + 1, 2 * band_width)
    )
    banded = sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(N_REGISTERS // band_width - 1)))
    )
    banded = banded.select(
        band_hash.bitwiseAND(-N_REGISTERS).bitwiseOR(band).alias("bucket"),
        "doc_id",
        "n_shingles",
    )
    # Add jitter so that sizes within about 10% of each other are ordered pseudo-randomly.
    jittered_log_size = (
        F.log("n_shingles")
        + fast_hash_fraction(F.pmod("bucket", F.lit(_N_LEADER_SAMPLES)), "doc_id") / 10
    )
    leaders = banded.groupBy("bucket").agg(
        F.min_by("doc_id", jittered_log_size).alias("leader_id"),
        F.count("*").alias("n_members"),
    )
    return banded.join(
        materialize_keys(leaders.where("n_members > 1")), "bucket"
    ).select("bucket", "doc_id", "leader_id")


def _join_both_sides(pairs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join ``lookup`` on both ``doc_id`` and ``other_id``, prefixing the latter's columns with ``other_``."""
    other_lookup = lookup.toDF(
        *[
            "other_id" if name == "doc_id" else f"other_{name}"
            for name in lookup.columns
        ]
    )
    return pairs.join(other_lookup, "other_id").join(lookup, "doc_id")


def _find_multi_group_buckets(
    members: DataFrame, weight: Column, materialize_keys: Materializer
) -> DataFrame:
    """Return buckets that span several groups, with their total weight and their largest group's id and weight."""
    groups = members.groupBy("bucket", "group_id").agg(F.sum(weight).alias("weight"))
    buckets = groups.groupBy("bucket").agg(
        F.sum("weight").alias("whole"),
        F.max_by("group_id", F.struct("weight", "group_id")).alias("largest_id"),
        F.max("weight").alias("largest"),
    )
    return materialize_keys(buckets.where("whole > largest"))


def _find_unresolved_members(
    non_leaders: DataFrame,
    groups: DataFrame,
    texts: DataFrame,
    rule: "_Rule",
    materialize_keys: Materializer,
) -> DataFrame:
    """Return ``bucket, doc_id, group_id`` for members that could still link to another group in their bucket.

    Large buckets with the same largest group are merged into one. Their members carry their cross-group shingles in
    ``crossing``, which are the only shingles they can share with a member of another group.
    """
    group_id = F.coalesce("component_id", "doc_id").alias("group_id")
    members = materialize_keys(
        non_leaders.join(groups, "doc_id", "left").select("bucket", "doc_id", group_id)
    )
    members = materialize_keys(
        members.join(
            _find_multi_group_buckets(members, F.lit(1), materialize_keys), "bucket"
        )
    )
    large_buckets = members.where(F.col("whole") > CROWD)
    large_buckets = materialize_keys(
        large_buckets.select(
            F.xxhash64("largest_id").alias("bucket"), "doc_id", "group_id"
        ).distinct()
    )
    candidates = _find_cross_group_shingles(
        materialize(texts.join(large_buckets.drop("bucket").distinct(), "doc_id")),
        rule,
        materialize_keys,
    )
    small_buckets = members.where(F.col("whole") <= CROWD).select(
        *large_buckets.columns
    )
    return materialize_keys(
        large_buckets.join(candidates, "doc_id").unionByName(
            small_buckets, allowMissingColumns=True
        )
    )


def _find_cross_group_shingles(
    docs: DataFrame, rule: "_Rule", materialize_keys: Materializer
) -> DataFrame:
    """Return ``doc_id, crossing`` for documents that share enough shingles with other groups to link to one.

    Common shingles are pre-aggregated per batch, and only shingles exclusive to one group are joined back.
    """
    schema = (
        "shingle bigint, first_group bigint, last_group bigint, doc_ids array<bigint>"
    )
    shingles = materialize_keys(docs.mapInArrow(rule.count_shingles, schema))
    cross_group_flags = shingles.groupBy("shingle").agg(
        (F.min("first_group") < F.max("last_group")).alias("crosses")
    )
    exclusive_shingles = shingles.where("first_group = last_group").join(
        materialize_keys(cross_group_flags.where("crosses")), "shingle", "anti"
    )
    per_doc = exclusive_shingles.select(
        "shingle", F.explode("doc_ids").alias("doc_id")
    ).groupBy("doc_id")
    annotated_docs = docs.join(
        per_doc.agg(F.collect_list("shingle").alias("staying")), "doc_id", "left"
    )
    return materialize_keys(
        annotated_docs.mapInArrow(
            rule.keep_crossing, "doc_id bigint, crossing array<bigint>"
        )
    )


def _tiles(
    members: DataFrame, sketches: DataFrame, materialize_keys: Materializer
) -> DataFrame:
    """Partition members of multi-group buckets into sorted tiles of two blocks each, keyed by ``bucket, low, high``.

    The blocks of a bucket's largest group are numbered last and are never paired with each other.
    """
    weight = F.greatest(
        F.array_size("crossing"), F.lit(TILE_SIDE_SHINGLES // TILE_SIDE)
    )
    members = members.join(
        _find_multi_group_buckets(members, weight, materialize_keys), "bucket"
    ).join(sketches, "doc_id")
    total_size, largest_size = (
        F.col(name) / TILE_SIDE_SHINGLES for name in ("whole", "largest")
    )
    n_mixed_blocks = F.ceil(total_size - largest_size)
    n_largest_blocks = F.when(total_size > 1, F.ceil(largest_size)).otherwise(0)
    in_largest_blocks = (F.col("group_id") == F.col("largest_id")) & (
        n_largest_blocks > 0
    )
    block = F.when(
        in_largest_blocks, n_mixed_blocks + hash_bucket(n_largest_blocks, "doc_id")
    ).otherwise(hash_bucket(n_mixed_blocks, "doc_id"))
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest_blocks, n_mixed_blocks).otherwise(
            n_mixed_blocks + n_largest_blocks
        )
        - 1,
    )
    replicated = members.withColumn("block", block).withColumn(
        "partner", F.explode(partner_blocks)
    )
    tile_keys = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    # Two rows in a tile are compared only if their sides differ.
    side = F.when(F.col("block") == F.col("partner"), F.col("group_id")).otherwise(
        F.col("block")
    )
    return (
        replicated.withColumns(tile_keys)
        .select(
            "bucket",
            *tile_keys,
            side.alias("side"),
            "group_id",
            "crossing",
            *sketches.columns,
        )
        .repartition(shuffle_partitions(members.sparkSession), "bucket", *tile_keys)
        .sortWithinPartitions("bucket", *tile_keys, "side")
    )


@dataclass(frozen=True)
class _Rule:
    """Near-duplicate matching criteria and the Arrow batch functions that apply them."""

    percent: int
    shingle_words: int

    def __post_init__(self):
        if not 10 <= self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 10 to 100, and a shingle needs a word"
            )

    @property
    def band_width(self) -> int:
        """The maximum number of registers per band that keeps the false negative rate within ``MISS_PROBABILITY``."""
        similarity = self.percent / 100
        return max(
            n
            for n in range(1, 33)
            if (1 - similarity**n) ** (N_REGISTERS // n) <= MISS_PROBABILITY
        )

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.split_batches_by_bytes(batches, "text"):
            shingles, offsets = hyperminhash.hash_shingles(
                batch["text"], self.shingle_words
            )
            digests = [
                xxhash.xxh3_128_digest(doc_shingles)
                for doc_shingles in np.split(shingles, offsets[1:-1])
            ]
            registers = ragged.pack(
                hyperminhash.sketch(shingles, offsets),
                np.arange(len(offsets)) * N_REGISTERS,
            )
            columns = [batch["doc_id"], np.diff(offsets), digests, registers]
            yield pa.record_batch(
                columns, names=["doc_id", "n_shingles", "set_digest", "registers"]
            )

    def count_shingles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each distinct shingle in a batch with its min and max group id, plus its doc ids if those are equal."""
        for batch in ragged.split_batches_by_bytes(batches, "text"):
            shingles, offsets = hyperminhash.hash_shingles(
                batch["text"], self.shingle_words
            )
            order = np.argsort(shingles)
            ids, groups = (
                batch[name].to_numpy()[ragged.parent_indices(offsets)[order]]
                for name in ("doc_id", "group_id")
            )
            runs = ragged.run_offsets(shingles[order])
            min_group, max_group = (
                ufunc.reduceat(groups, runs[:-1]) for ufunc in (np.minimum, np.maximum)
            )
            n_doc_ids = np.diff(runs) * (min_group == max_group)
            doc_ids = pa.ListArray.from_arrays(
                ragged.lengths_to_offsets(n_doc_ids),
                ids[ragged.concat_ranges(runs[:-1], n_doc_ids)],
            )
            distinct_shingles = shingles[order[runs[:-1]]].view(np.int64)
            yield pa.record_batch(
                {
                    "shingle": distinct_shingles,
                    "first_group": min_group,
                    "last_group": max_group,
                    "doc_ids": doc_ids,
                }
            )

    def keep_crossing(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in ragged.split_batches_by_bytes(batches, "text"):
            shingles, offsets = hyperminhash.hash_shingles(
                batch["text"], self.shingle_words
            )
            is_cross_group = ~np.isin(
                shingles.view(np.int64), batch["staying"].flatten().to_numpy()
            )
            n_cross_group = ragged.list_sums(is_cross_group, offsets)
            cross_group_shingles = pa.ListArray.from_arrays(
                ragged.lengths_to_offsets(n_cross_group),
                shingles[is_cross_group].view(np.int64),
            )
            is_candidate = 100 * n_cross_group >= self.percent * np.diff(offsets)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "crossing": cross_group_shingles}
            ).filter(is_candidate)

    def screen_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in ragged.split_batches_by_bytes(batches, "registers"):
            registers = _unpack_registers(batch["registers"]), _unpack_registers(
                batch["other_registers"]
            )
            sizes = batch["n_shingles"].to_numpy(), batch["other_n_shingles"].to_numpy()
            yield batch.select(["doc_id", "other_id"]).filter(
                hyperminhash.may_reach_threshold(*registers, *sizes, self.percent)
            )

    def screen_tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit large-bucket pairs only if they link a new pair of groups, and other pairs in their first shared band."""
        for batch in ragged.rebatch_by_group(batches, "bucket", "low", "high"):
            names = "bucket", "group_id", "doc_id", "n_shingles"
            buckets, groups, ids, sizes = (batch[name].to_numpy() for name in names)
            registers = _unpack_registers(batch["registers"])
            cross_group_shingles = batch["crossing"].to_numpy(zero_copy_only=False)
            in_large_bucket = (
                batch["crossing"].is_valid().to_numpy(zero_copy_only=False)
            )
            linked_groups = set()
            for pairs in self._pairs_within_reach(batch):
                pairs = pairs[
                    :,
                    hyperminhash.may_reach_threshold(
                        *registers[pairs], *sizes[pairs], self.percent
                    ),
                ]
                first_band = hyperminhash.first_matching_band(
                    *registers[pairs], self.band_width
                )
                emit_mask = ~in_large_bucket[pairs[0]] & (
                    first_band == buckets[pairs[0]] % N_REGISTERS
                )
                for pair_index in np.flatnonzero(in_large_bucket[pairs[0]]):
                    pair = pairs[:, pair_index]
                    if frozenset(
                        groups[pair]
                    ) not in linked_groups and self._are_linked(
                        *cross_group_shingles[pair], sizes[pair].sum()
                    ):
                        linked_groups.add(frozenset(groups[pair]))
                        emit_mask[pair_index] = True
                if emit_mask.any():
                    yield pa.record_batch(
                        list(ids[pairs[:, emit_mask]]), names=["doc_id", "other_id"]
                    )

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.split_batches_by_bytes(batches, "text"):
            sides = [
                hyperminhash.hash_shingles(batch[name], self.shingle_words)
                for name in ("text", "other_text")
            ]
            pairs = zip(
                *(np.split(shingles, offsets[1:-1]) for shingles, offsets in sides)
            )
            is_match = [
                self._are_linked(left, right, len(left) + len(right))
                for left, right in pairs
            ]
            yield batch.select(["doc_id", "other_id"]).filter(is_match)

    def _are_linked(self, left: np.ndarray, right: np.ndarray, total_size: int) -> bool:
        return self._is_enough(
            len(np.intersect1d(left, right, assume_unique=True)), total_size
        )

    def _is_enough(self, n_shared, total_size):
        return 100 * n_shared >= self.percent * (total_size - n_shared)

    def _pairs_within_reach(self, tiles: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield chunks of row pairs from different sides of a tile that differ in group and pass the size filter."""
        names = "bucket", "low", "high", "side", "group_id", "n_shingles"
        *tile_keys, sides, groups, sizes = (tiles[name].to_numpy() for name in names)
        max_overlap = pc.coalesce(
            tiles["crossing"].value_lengths(), tiles["n_shingles"]
        ).to_numpy()
        next_side_start = _run_ends(*tile_keys, sides)
        n_partners = _run_ends(*tile_keys) - next_side_start
        for rows in ragged.chunk_by_size(n_partners, _PAIRS_PER_CHUNK):
            left = np.repeat(np.arange(rows.start, rows.stop), n_partners[rows])
            pairs = np.stack(
                [left, ragged.concat_ranges(next_side_start[rows], n_partners[rows])]
            )
            passes_size_filter = self._is_enough(
                max_overlap[pairs].min(axis=0), sizes[pairs].sum(axis=0)
            )
            yield pairs[:, passes_size_filter & (groups[pairs[0]] != groups[pairs[1]])]


def _unpack_registers(column: pa.Array) -> np.ndarray:
    return ragged.unpack(column, np.uint16)[0].reshape(-1, N_REGISTERS)


def _run_ends(*columns: np.ndarray) -> np.ndarray:
    """Return, for each row, the exclusive end index of its run of equal rows."""
    offsets = ragged.run_offsets(*columns)
    return np.repeat(offsets[1:], np.diff(offsets))
