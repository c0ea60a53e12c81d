"""Connected components of an edge list, computed by alternating star contraction.

Each iteration connects the smaller neighbours of every node to their minimum, then reparents
children to their grandparent (Kiveris et al., "Connected Components in MapReduce and Beyond").
Tasks contract a whole partition rather than one node's edges, which saves most iterations.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.skew import salted_join
from shelfline.session import materialize_to_parquet

_FOREST_SCHEMA = "node long, parent long"


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's component. Nodes are numbered from 0."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges with a star forest that has the same connected components."""
    edges = [np.stack([col.to_numpy() for col in batch.columns]) for batch in batches]
    if edges:
        nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
        roots = nodes[find_component_roots(len(nodes), *endpoints.reshape(2, -1))]
        is_child = roots != nodes
        yield pa.record_batch({"node": nodes[is_child], "parent": roots[is_child]})


def _contract_edges_per_batch(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _contract_edges([batch])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``parent``, the smallest node in its component.

    ``edges`` must have two non-null long columns. Edges are contracted once before the first
    shuffle, so a high-degree node does not send all of its edges to one task.
    """
    forest = edges.mapInArrow(_contract_edges_per_batch, _FOREST_SCHEMA)
    while True:
        forest = materialize_to_parquet(
            forest.repartition("node").mapInArrow(_contract_edges, _FOREST_SCHEMA)
        )
        as_child = forest.select(F.col("node").alias("id"), "parent")
        as_parent = forest.select(
            F.col("parent").alias("id"), F.lit(None).alias("parent")
        )
        unconverged = materialize_to_parquet(
            as_child.unionByName(as_parent)
            .groupBy("id")
            .agg(
                F.min("parent").alias("lowest"),
                F.max("parent").alias("highest"),
                F.count_if(F.col("parent").isNull()).alias("members"),
            )
            .filter("lowest < highest OR (lowest IS NOT NULL AND members > 0)")
            .select(F.col("id").alias("parent"), "lowest", "members")
        )
        if unconverged.isEmpty():
            return forest.distinct()
        with_grandparent = salted_join(
            forest, unconverged, "parent", F.col("node"), "left"
        )
        forest = with_grandparent.select(
            "node", F.coalesce("lowest", "parent").alias("parent")
        )


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in the component of each ``node``."""
    children = materialize_to_parquet(
        connected_components(edges).join(nodes.select("node", "first_id"), "node")
    )
    roots = nodes.select(
        F.col("node").alias("parent"), F.col("first_id").alias("own_id")
    )
    components = materialize_to_parquet(
        children.groupBy("parent")
        .agg(F.min("first_id").alias("first_id"), F.count("*").alias("members"))
        .join(roots, "parent")
        .select(
            "parent", "members", F.least("first_id", "own_id").alias("component_id")
        )
    )
    assignments = (
        salted_join(children, components, "parent", F.col("node"))
        .select("node", "component_id")
        .union(components.select("parent", "component_id"))
    )
    return nodes.join(assignments, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    )
