"""Distributed connected components over a graph of ids, without collecting the graph or any single component."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.llm.corpus import Materializer
from corate.plans.scratch import materialize

LINK_SCHEMA = "doc_id bigint, other_id bigint"


def connected_components(
    edges: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Label every id in ``edges(doc_id, other_id)`` with a ``component_id``, the smallest id reachable from it.

    Each iteration links every id to the smallest id connected to it within the same batch, then repoints it to its
    grandparent (pointer jumping), which halves the length of chains. The rows of a high-degree parent are only
    aggregated and joined, which Spark distributes across tasks. The loop converges when every id has one parent and
    no parent has a parent of its own.
    """
    edges = edges.select("doc_id", "other_id").mapInArrow(
        _contract_to_stars, LINK_SCHEMA
    )
    while True:
        stars = materializer(
            edges.repartition("doc_id")
            .sortWithinPartitions("doc_id")
            .mapInArrow(_contract_to_stars, LINK_SCHEMA)
        )
        parent_markers = stars.select(
            F.col("other_id").alias("doc_id"),
            F.lit(None).cast("bigint").alias("other_id"),
        )
        parent = F.min("other_id")
        not_converged = parent.isNotNull() & (
            (parent != F.max("other_id")) | (F.count("other_id") < F.count("*"))
        )
        nodes = (
            stars.union(parent_markers)
            .groupBy("doc_id")
            .agg(parent.alias("parent"), not_converged.alias("unsettled"))
        )
        nodes = materializer(
            nodes.select(
                "doc_id",
                F.coalesce("parent", "doc_id").alias("component_id"),
                "unsettled",
            )
        )
        if nodes.where("unsettled").isEmpty():
            return nodes.drop("unsettled")
        parents = nodes.select(F.col("doc_id").alias("other_id"), "component_id")
        edges = stars.join(parents, "other_id").select(
            "doc_id", F.col("component_id").alias("other_id")
        )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch's edges with edges from every id to the smallest id connected to it within that batch."""
    for batch in batches:
        ids, endpoints = np.unique(
            [batch["doc_id"].to_numpy(), batch["other_id"].to_numpy()],
            return_inverse=True,
        )
        left, right = endpoints.reshape(2, -1)
        roots = np.arange(len(ids))
        while (left != right).any():
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            left, right = roots[left], roots[right]
        is_child = ids != ids[roots]
        yield pa.record_batch(
            {"doc_id": ids[is_child], "other_id": ids[roots[is_child]]}
        )
