"""Compute sums over the common raters of every item pair, without a self-join on the user.

A self-join produces one row per user and item pair, all of a user's rows in one task, and then shuffles them. Instead,
items are hashed into blocks, and each pair of blocks is a *tile* of the item-by-item matrix. A cell (one user's value
for one item) is routed to the tiles of its block, and each tile is one sparse matrix product that yields final sums:

* Only cells are transferred, in compressed batches (*bundles*), and no intermediate pair rows are produced.
* A shuffle would replicate the cells once per block, and the number of blocks grows with the input. Large blocks are
  therefore materialized once, and each tile's task reads the two it needs. The block count is still kept as low as
  cores and memory allow.
* A task keeps its bundles compressed, and multiplies one sub-block (*part*) of each block at a time.
* A very active user's items are spread across all blocks, so that user's work is evenly distributed over the tiles.
* A tile that is oversized due to popular items is split by user, and only split tiles need their partial sums merged.
  The most popular items get a dedicated block, which limits the partial sums to pairs that involve those items.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, combinations_with_replacement
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from corate.kernels.bundles import bundle_by
from corate.kernels.screens import PairFilter, screened
from corate.kernels.tiles import (
    PAIR_KEY_COLUMNS,
    SumSpecs,
    iter_tiles,
    pair_schema,
    tile_sums,
)
from corate.kernels.wishes import (
    CENTERED_COLUMN,
    LINK_SCHEMA,
    piece_links,
    piece_sums,
    tile_links,
)
from corate.plans.joins import lookup_join
from corate.plans.parallel import hash_bucket, task_count
from corate.plans.scratch import materialize

# Products are streamed through a task, so this bounds its runtime, not its memory.
PRODUCTS_PER_TILE = 256_000_000
# A cell takes about 6 bytes in a bundle, and about ten times that while its part is being multiplied.
CELLS_PER_TILE = 64_000_000
CELLS_PER_PART = 3_000_000
# An item is popular (a hot key) if its cells exceed this fraction of a tile's capacity.
POPULAR_ITEM_SHARE = 1 / 8
# Smaller blocks would shuffle a cell about once per product; splitting tiles by user is cheaper.
MIN_BLOCK_ITEMS = 256
# Up to this many blocks, a cell is replicated to all tiles of its block. With more, it is cheaper to look up which
# blocks its user has items in.
FEW_BLOCKS = 32
MAX_TASKS = 200_000
# Each tile that reads its blocks directly adds a scan to the query plan. Above this limit, fall back to a shuffle.
MAX_SCANS = 1024

# Sentinel ``lane`` (user hash bucket) for item divisor rows, which every split of a tile needs.
_ALL_LANES = -1

Kernel = Callable[[pa.Table], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class Grid:
    """Partitioning layout: the number of item blocks and parts, and the minimum and maximum splits per tile.

    Any ``popular`` items form one additional block. Each takes up a large fraction of a tile, so there are few of them.
    """

    n_blocks: int
    min_pieces: int
    max_pieces: int
    parts_per_block: int = 1
    popular: tuple[int, ...] = ()

    @property
    def n_parts(self) -> int:
        return self.n_blocks * self.parts_per_block

    @classmethod
    def of(cls, cells: DataFrame, is_request: Column | None = None) -> "Grid":
        """Size the grid from the exact number of products, computed from the length of each user's history."""
        length = F.count("*")
        n_requests = F.lit(0) if is_request is None else F.count_if(is_request)
        products = (length - n_requests).cast("double") * (length + n_requests - 1) / 2
        user_stats = cells.groupBy("user_id").agg(
            length.alias("length"), products.alias("products")
        )
        totals = user_stats.agg(F.sum("length"), F.sum("products")).first()
        n_cells, n_products = (total or 0 for total in totals)
        n_tiles = task_count(cells.sparkSession, n_products, PRODUCTS_PER_TILE)
        # A cell is replicated at most once per block and once per paired cell; aim for tiles two thirds full on average.
        blocks_for_cells = min(
            3 * n_cells / CELLS_PER_TILE, math.sqrt(6 * n_products / CELLS_PER_TILE)
        )
        n_blocks = math.ceil(max(math.sqrt(2 * n_tiles), blocks_for_cells))
        if n_blocks > FEW_BLOCKS:
            n_items = cells.agg(F.approx_count_distinct("item_id")).first()[0]
            n_blocks = min(n_blocks, max(FEW_BLOCKS, n_items // MIN_BLOCK_ITEMS))
        min_splits = math.ceil(2 * n_tiles / n_blocks**2)
        max_splits = max(min_splits, math.ceil(n_cells / CELLS_PER_TILE))
        # With many blocks, a tile receives only the cells whose user also has items in the other block.
        cells_per_side = min(n_cells / n_blocks, CELLS_PER_TILE / 2)
        popular = _find_popular_items(cells) if min_splits == 1 < max_splits else ()
        return cls(
            n_blocks,
            min_splits,
            max_splits,
            max(math.ceil(cells_per_side / CELLS_PER_PART), 1),
            popular,
        )

    def places(self) -> dict[str, Column]:
        """Return the column expressions that assign each ``item_id`` to a ``block`` and a ``part``."""
        part = hash_bucket(self.n_parts, "item_id")
        if not self.popular:
            return {"block": part % self.n_blocks, "part": part}
        is_popular = F.col("item_id").isin(*self.popular)
        return {
            "block": F.when(is_popular, self.n_blocks).otherwise(part % self.n_blocks),
            "part": F.when(
                is_popular, self.n_parts + part % self.parts_per_block
            ).otherwise(part),
        }


class _TileSplit(NamedTuple):
    """One of the ``n_pieces`` splits, by user, of the tile for blocks ``low`` and ``high``."""

    low: int
    high: int
    number: int
    n_pieces: int


class _TiledBundles(NamedTuple):
    """Bundles with a ``tile`` column, either contiguous by tile or partitioned by their ``task`` column."""

    bundles: DataFrame

    def multiply(
        self,
        kernel: Kernel,
        schema: pa.Schema,
        screen: PairFilter | None = None,
        mark_as: str | None = None,
    ) -> DataFrame:
        def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for pairs in map(kernel, iter_tiles(batches)):
                yield from screened(pairs, screen, mark_as) if screen else pairs

        output_schema = from_arrow_schema(
            schema.append(pa.field(mark_as, pa.bool_())) if mark_as else schema
        )
        if "task" in self.bundles.columns:
            return self.bundles.groupBy("task", "tile").applyInArrow(
                apply_kernel, output_schema
            )
        return self.bundles.mapInArrow(apply_kernel, output_schema)


def pair_sums(
    cells: DataFrame,
    values: Mapping[str, Column],
    sums: SumSpecs,
    divisors: DataFrame | None = None,
    screen: PairFilter | None = None,
    mark_as: str | None = None,
    grid: Grid | None = None,
    wishes: DataFrame | None = None,
) -> DataFrame:
    """Return one row per item pair with a common user: ``item_1_id < item_2_id`` and a double for each of ``sums``.

    :param cells: a materialized table with one row per ``user_id`` and ``item_id``.
    :param values: named numeric expressions evaluated per cell. A null propagates to every sum that includes it.
    :param sums: for each output column, the values of the first and second item whose products are summed.
    :param divisors: one row per ``item_id``, whose columns divide the values of the same name. Division by 0 gives null.
    :param screen: a filter applied to final pair sums within each task. Pairs from split tiles always pass.
    :param mark_as: if set, keep all pairs and flag those that pass ``screen`` in a boolean column of this name.
    :param grid: a precomputed grid for ``cells``, if available.
    :param wishes: prediction requests, as materialized distinct ``user_id, item_id`` rows. If given, a pair is emitted
        once per request for one of its items by a user who rated the other, with the request's columns and the
        ``centered`` value of that user's cell.
    """
    if wishes is not None:
        cells = cells.unionByName(
            wishes.select("user_id", "item_id"), allowMissingColumns=True
        )
        values = {
            name: F.when(F.isnull(CENTERED_COLUMN), 0).otherwise(value)
            for name, value in values.items()
        }
        values[CENTERED_COLUMN] = F.col(CENTERED_COLUMN)
    grid = grid or Grid.of(cells, None if wishes is None else F.isnull(CENTERED_COLUMN))
    entries = cells.select(
        hash_bucket(grid.max_pieces, "user_id").alias("lane"),
        "user_id",
        "item_id",
        *[value.cast("double").alias(name) for name, value in values.items()],
    )
    if divisors is not None:
        entries = entries.unionByName(
            divisors.withColumn("lane", F.lit(_ALL_LANES)), allowMissingColumns=True
        )
    unsplit_tiles, splits = _tiles(entries.withColumns(grid.places()), grid)
    kernel = partial(tile_sums, sums=sums)
    schema = pair_schema(sums)
    if wishes is not None:
        kernel = partial(tile_links, sums=sums)
        schema = pa.unify_schemas([schema, LINK_SCHEMA])
    results = (
        [unsplit_tiles.multiply(kernel, schema, screen, mark_as)]
        if unsplit_tiles
        else []
    )
    if splits:
        merged_sums = (
            _merge_split_sums(splits, sums)
            if wishes is None
            else _merge_split_links(splits, sums)
        )
        results.append(
            merged_sums.withColumn(mark_as, F.lit(True)) if mark_as else merged_sums
        )
    return reduce(DataFrame.unionByName, results)


def _tiles(
    entries: DataFrame, grid: Grid
) -> tuple[_TiledBundles | None, _TiledBundles | None]:
    """Return the bundles of the unsplit tiles and of the tiles split by user. At least one of the two is not None."""
    n_blocks = grid.n_blocks + bool(grid.popular)
    records = (
        _address_to_all_blocks(entries, n_blocks)
        if n_blocks <= FEW_BLOCKS
        else _address_to_user_blocks(entries, n_blocks)
    )
    n_tasks = min(n_blocks * (n_blocks + 1) // 2, MAX_TASKS)
    if grid.max_pieces == grid.parts_per_block == 1:
        return _shuffle_tiles(_route_to_tiles(records, n_blocks), n_tasks), None

    records = materialize(
        records, partition_by=["block"] if n_blocks <= FEW_BLOCKS else []
    )
    if n_blocks <= FEW_BLOCKS and (splits := _plan_tile_splits(records, grid)):
        unsplit_tiles, split_tiles = (
            [split for split in splits if (split.n_pieces > 1) == is_split]
            for is_split in (False, True)
        )
        return _scan_tiles(records, unsplit_tiles), _scan_tiles(records, split_tiles)

    routed = _route_to_tiles(records, n_blocks)
    n_splits = F.greatest(
        F.ceil(F.sum("n_bundled") / CELLS_PER_TILE), F.lit(grid.min_pieces)
    )
    oversized = materialize(
        routed.groupBy("tile").agg(n_splits.alias("n_pieces")).where("n_pieces > 1")
    )
    total_splits = oversized.agg(F.sum("n_pieces")).first()[0]
    if not total_splits:
        return _shuffle_tiles(routed, n_tasks), None
    split_tiles = _shuffle_tiles(
        _split_tiles(lookup_join(routed, oversized, "tile"), grid),
        min(total_splits, MAX_TASKS),
        scatter=True,
    )
    return (
        None
        if grid.min_pieces > 1
        else _shuffle_tiles(lookup_join(routed, oversized, "tile", "anti"), n_tasks)
    ), split_tiles


def _plan_tile_splits(bundles: DataFrame, grid: Grid) -> list[_TileSplit]:
    """Return the splits of all tiles, or an empty list if there are more than ``MAX_SCANS``.

    Diagonal tiles are half the work, so they are ordered last.
    """
    sizes = dict(bundles.groupBy("block").agg(F.sum("n_bundled")).collect())
    tiles = sorted(
        combinations_with_replacement(sorted(sizes), 2),
        key=lambda tile: (tile[0] == tile[1], tile[1]),
    )
    split_counts = [
        max(math.ceil(sum(map(sizes.get, set(tile))) / CELLS_PER_TILE), grid.min_pieces)
        for tile in tiles
    ]
    if sum(split_counts) > MAX_SCANS:
        return []
    return [
        _TileSplit(*tile, index, count)
        for tile, count in zip(tiles, split_counts)
        for index in range(count)
    ]


def _scan_tiles(
    bundles: DataFrame, splits: Sequence[_TileSplit]
) -> _TiledBundles | None:
    """Read each split into its own partition from the partition directories of its two blocks."""

    def scan_split(
        tile: int, low: int, high: int, index: int, n_splits: int
    ) -> DataFrame:
        split_bundles = bundles.where(
            f"block IN ({low}, {high}) AND (lane = {_ALL_LANES} OR lane % {n_splits} = {index})"
        )
        side = f"tinyint(signum(2 * block - {low + high})) AS side"
        return split_bundles.selectExpr(
            f"{tile} AS tile", side, "part", "n_bundled", "bundle"
        )

    if not splits:
        return None
    # Spark would run a union of only single-partition inputs as one task. Adding an empty scan prevents that.
    scans = [
        scan_split(tile, *split).coalesce(1) for tile, split in enumerate(splits)
    ] + [scan_split(-1, -1, -1, 0, 1)]
    while len(scans) > 1:
        scans = [reduce(DataFrame.union, pair) for pair in batched(scans, 2)]
    return _TiledBundles(scans[0])


def _find_popular_items(cells: DataFrame) -> tuple[int, ...]:
    items = (
        cells.groupBy("item_id")
        .count()
        .where(F.col("count") > POPULAR_ITEM_SHARE * CELLS_PER_TILE)
    )
    return tuple(sorted(item_id for item_id, _ in items.collect()))


def _address_to_all_blocks(entries: DataFrame, n_blocks: int) -> DataFrame:
    """Bundle the cells and set ``partners`` to all blocks."""
    return _bundle_by_keys(entries, ["block", "part", "lane"]).withColumn(
        "partners", _index_sequence(n_blocks)
    )


def _address_to_user_blocks(entries: DataFrame, n_blocks: int) -> DataFrame:
    """Set each cell's ``partners`` to the blocks of its user's items. Bundling is deferred until tiles are assigned."""
    entries = materialize(entries)
    user_blocks = entries.groupBy("user_id").agg(
        F.collect_set("block").alias("partners"), F.count("*").alias("n_items")
    )
    with_partners = lookup_join(
        entries,
        materialize(user_blocks.where("n_items > 1").drop("n_items")),
        "user_id",
    )
    divisors = entries.where(F.col("lane") == _ALL_LANES).withColumn(
        "partners", _index_sequence(n_blocks)
    )
    return (
        with_partners.unionByName(divisors)
        .withColumn("n_bundled", F.lit(1))
        .sortWithinPartitions("block", "part")
    )


def _index_sequence(count: int | Column) -> Column:
    return F.sequence(F.lit(0), F.lit(count) - 1)


def _route_to_tiles(records: DataFrame, n_blocks: int) -> DataFrame:
    """Replicate each record to every ``tile`` that needs it. Diagonal tiles are half the work, so they are ordered last."""
    low = F.least("block", "partner")
    high = F.greatest("block", "partner").cast("bigint")
    n_off_diagonal = F.lit(n_blocks * (n_blocks - 1) // 2).cast("bigint")
    tile = (
        F.when(low == high, n_off_diagonal).otherwise(
            F.shiftright(high * (high - 1), 1)
        )
        + low
    )
    return (
        records.withColumn("partner", F.explode("partners"))
        .withColumns(
            {
                "tile": tile,
                "side": F.signum(F.col("block") - F.col("partner")).cast("tinyint"),
            }
        )
        .drop("block", "partner", "partners")
    )


def _shuffle_tiles(
    routed: DataFrame, n_tasks: int, scatter: bool = False
) -> _TiledBundles:
    """Distribute tiles across tasks round-robin, or by hash if ``scatter`` is set."""
    bundle_keys = ["tile", "side", "part"]
    bundles = (
        routed
        if "bundle" in routed.columns
        else _bundle_by_keys(routed.drop("lane", "n_bundled"), bundle_keys)
    )
    task = (
        hash_bucket(n_tasks, "tile")
        if scatter
        else F.pmod("tile", F.lit(n_tasks)).cast("int")
    )
    return _TiledBundles(
        bundles.withColumn("task", task).repartitionById(n_tasks, "task")
    )


def _split_tiles(routed: DataFrame, grid: Grid) -> DataFrame:
    """Divide each tile into ``n_pieces`` splits by user hash bucket (``lane``)."""
    user_buckets = F.when(
        F.col("lane") == _ALL_LANES, _index_sequence(F.col("n_pieces"))
    ).otherwise(F.array("lane"))
    routed = routed.withColumn("lane", F.explode(user_buckets))
    split_id = F.col("tile") * grid.max_pieces + F.col("lane") % F.col("n_pieces")
    return routed.withColumn("tile", split_id).drop("n_pieces")


def _merge_split_sums(
    splits: _TiledBundles, sums: SumSpecs, kernel: Callable = tile_sums
) -> DataFrame:
    partial_sums = splits.multiply(partial(kernel, sums=sums), pair_schema(sums))
    totals = [
        F.when(F.count(name) == F.count("*"), F.sum(name)).alias(name) for name in sums
    ]
    return partial_sums.groupBy(*PAIR_KEY_COLUMNS).agg(*totals)


def _merge_split_links(splits: _TiledBundles, sums: SumSpecs) -> DataFrame:
    """Join the links of split tiles to the merged sums, since each split has only partial sums."""
    links = splits.multiply(
        piece_links, pa.unify_schemas([pair_schema({}), LINK_SCHEMA])
    )
    totals = materialize(_merge_split_sums(splits, sums, piece_sums))
    return lookup_join(links, totals, PAIR_KEY_COLUMNS).select(
        *totals.columns, *LINK_SCHEMA.names
    )


def _bundle_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    schema = (
        df.select(*keys)
        .schema.toNullable()
        .add("n_bundled", "long")
        .add("bundle", "binary")
    )
    return df.mapInArrow(partial(bundle_by, keys=keys, order="user_id"), schema)
