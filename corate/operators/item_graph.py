"""Graph algorithms on the item similarity graph."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corate.functions.numbers import round_half_up
from corate.plans.joins import many_to_many_join, lookup_join
from corate.plans.ranking import top_k
from corate.plans.scratch import materialize, rolling_store


def connected_components(items: DataFrame, item_pairs: DataFrame) -> DataFrame:
    """Label each item with the ``group_id`` (smallest item id) and ``group_size`` of its connected component.

    ``item_pairs`` must have ``item_1_id < item_2_id``. Alternating large-star and small-star steps (Kiveris et al.,
    2014) turn each component into a star rooted at its smallest node. The number of steps grows only logarithmically
    with path length, the edge count never increases, and no step collects a whole component.
    """
    checkpoint = rolling_store()
    edges = checkpoint(
        item_pairs.selectExpr("item_2_id AS node", "item_1_id AS parent")
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    members = edges.selectExpr("node AS item_id", "parent AS group_id")
    sizes = members.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    labeled = items.join(members, "item_id", "left").withColumn(
        "group_id", F.coalesce("group_id", "item_id")
    )
    with_sizes = lookup_join(labeled, sizes, "group_id", "left").fillna(
        {"group_size": 1}
    )
    return with_sizes.select("item_id", "group_id", "group_size")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "inline(array(struct(node, parent AS other), struct(parent AS node, node AS other)))"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node that has a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("smallest"))
    )
    return nodes.where("smallest < node AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_parents = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("smallest")
    )
    return lookup_join(edges, min_parents, "parent", "left").selectExpr(
        "node", "coalesce(smallest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    joined = lookup_join(edges, min_parents, "node")
    return joined.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    ).distinct()


def related_items(neighbors: DataFrame, max_hops: int = 4, n: int = 10) -> DataFrame:
    """Return each item's top ``n`` related items by path strength, within ``max_hops`` edges of positive similarity.

    A path's strength is the product of its similarities, each capped at 1. Extending a path never increases its
    strength, so a path that already ranks below ``n`` other destinations cannot reach the top ``n`` and is pruned.
    """
    edges = materialize(
        neighbors.where("similarity > 0").selectExpr(
            "item_id AS via", "neighbor_id", "least(similarity, 1D) AS weight"
        )
    )
    paths = edges.selectExpr(
        "via AS item_id",
        "neighbor_id AS related_id",
        "weight AS strength",
        "true AS is_direct",
    )
    strength_window = Window.partitionBy("item_id").orderBy(
        round_half_up(F.col("strength")).desc()
    )
    checkpoint = rolling_store()
    for _ in range(max_hops - 1):
        extended_paths = many_to_many_join(
            paths.withColumnRenamed("related_id", "via"), edges, "via"
        ).selectExpr(
            "item_id",
            "neighbor_id AS related_id",
            "strength * weight AS strength",
            "false AS is_direct",
        )
        best_paths = (
            paths.union(extended_paths.where("related_id != item_id"))
            .repartition("item_id")
            .groupBy("item_id", "related_id")
            .agg(
                F.max("strength").alias("strength"),
                F.max("is_direct").alias("is_direct"),
            )
        )
        ranked_paths = best_paths.withColumn("place", F.rank().over(strength_window))
        # Keep weak direct edges, because a longer, stronger path may still bring the item back into the top n.
        paths = checkpoint(
            ranked_paths.where((F.col("place") <= n) | F.col("is_direct")).drop("place")
        )
    rounded = paths.withColumn("strength", round_half_up(F.col("strength")))
    ranked = top_k(
        rounded, ["item_id"], [F.desc("strength"), "related_id"], n, "related_rank"
    )
    return ranked.select(
        "item_id", "related_id", "related_rank", "strength", "is_direct"
    )
