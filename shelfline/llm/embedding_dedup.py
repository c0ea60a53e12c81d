"""Find near-duplicate embeddings with an exact subspace pigeonhole join (see ``subspaces``).

Each block is range-joined on a grid that gets finer as a label's row count grows. Oversized cells
are split into tiles of bounded size. A tile returns edge counts and a spanning forest instead of
pairs, so even a large cluster of near-duplicates adds only a few rows per vector and tile.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.components import find_component_roots, with_component_id
from shelfline.llm.subspaces import Subspaces
from shelfline.llm.tables import column, materialise_with_row_ids
from shelfline.llm.vectors import is_finite, to_padded_matrix
from shelfline.operators.frames import broadcast_if_small
from shelfline.operators.skew import salted_join
from shelfline.session import materialize_to_parquet

SIMILARITY_THRESHOLD = 0.93
BLOCK_WIDTH = 8
# Target number of vectors per home cell, and maximum average number per side of a tile.
CELL_ROWS, TILE_ROWS = 2_048, 4_096


class _SubspacesCache(dict):
    """Lazily populated cache of ``Subspaces``, keyed by vector dimension."""

    def __init__(self, block_width: int, threshold: float):
        self._settings = block_width, threshold

    def __missing__(self, dimensions: int) -> Subspaces:
        return self.setdefault(dimensions, Subspaces(dimensions, *self._settings))


def _assign_cells(
    nodes: DataFrame, subspaces_cache: _SubspacesCache, cell_rows: int
) -> DataFrame:
    """Assign each node a comparison group (``scope``) and its grid cells (``places``)."""
    scoped = nodes.withColumn(
        "kind", F.struct("content.label", F.size("content.vector"))
    )
    scopes = materialise_with_row_ids(
        scoped.groupBy("kind").agg(F.count("*").alias("members")), "scope"
    )
    depth = F.greatest(F.ceil(F.log2(F.col("members") / cell_rows)), F.lit(0))
    node_vectors = scoped.select(
        "kind", "node", F.col("members").alias("copies"), "content.vector"
    )
    inputs = salted_join(node_vectors, scopes, "kind", F.col("node")).select(
        "scope",
        "node",
        "copies",
        "vector",
        F.size("vector").alias("size"),
        depth.alias("depth"),
    )

    def assign_batch(batch: pa.RecordBatch, size: int, depth: int) -> pa.RecordBatch:
        subspaces = subspaces_cache[size]
        rotated = subspaces.rotate(to_padded_matrix(batch["vector"], size))
        by_block = [
            subspaces.cells(rotated, block, depth)
            for block in range(len(subspaces.blocks))
        ]
        blocks = np.repeat(
            np.arange(len(by_block)), [len(rows) for rows, *_ in by_block]
        )
        rows, cells, is_home = map(np.concatenate, zip(*by_block))
        assignments = pa.StructArray.from_arrays(
            [blocks, cells, is_home], ["block", "cell", "home"]
        )
        offsets = np.append(0, np.cumsum(np.bincount(rows)))
        by_row = pa.ListArray.from_arrays(
            offsets, assignments.take(np.argsort(rows, kind="stable"))
        )
        return batch.append_column("places", by_row)

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1_024):
                chunk = batch.slice(start, 1_024)
                sizes = chunk["size"].to_numpy()
                depths = chunk["depth"].to_numpy()
                for size, depth in set(zip(sizes.tolist(), depths.tolist())):
                    yield assign_batch(
                        chunk.filter((sizes == size) & (depths == depth)), size, depth
                    )

    placeholder = F.lit(None).cast("array<struct<block long, cell long, home boolean>>")
    return inputs.mapInArrow(
        assign_partition, inputs.withColumn("places", placeholder).schema
    )


def _build_tiles(assigned: DataFrame, tile_rows: int) -> DataFrame:
    """Hash each cell's rows into buckets (``side``) and create a tile for every bucket pair."""
    exploded = assigned.select(
        "scope", "node", "copies", "vector", F.inline("places")
    ).withColumn("place", F.struct("scope", "block", "cell"))
    oversized = broadcast_if_small(
        exploded.groupBy("place").count().filter(F.col("count") > tile_rows)
    )
    num_buckets = F.coalesce(F.ceil(F.col("count") / tile_rows), F.lit(1))
    return (
        exploded.join(oversized, "place", "left")
        .withColumn("side", F.pmod(F.xxhash64("node"), num_buckets))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
        .withColumns(
            {"low": F.least("side", "facing"), "high": F.greatest("side", "facing")}
        )
        .drop("place", "count", "facing")
    )


def _join_tiles(tiles: DataFrame, subspaces_cache: _SubspacesCache) -> DataFrame:
    """Return the match count and local component ``root`` of each matched ``node`` per tile."""

    def join_tile(tile: pa.Table) -> pa.Table:
        nodes, copies, is_home, bucket = (
            tile[name].to_numpy() for name in ("node", "copies", "home", "side")
        )
        first_row = tile.slice(0, 1).to_pylist()[0]
        size = len(first_row["vector"])
        is_diagonal = first_row["low"] == first_row["high"]

        def is_candidate(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
            return (~is_home[dst] | (src < dst)) & (
                is_diagonal | (bucket[src] != bucket[dst])
            )

        degrees = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        vectors = to_padded_matrix(tile["vector"], size)
        home_rows = np.flatnonzero(is_home)
        for src, dst in subspaces_cache[size].links(
            vectors, first_row["block"], home_rows, is_candidate
        ):
            np.add.at(degrees, src, copies[dst])
            np.add.at(degrees, dst, copies[src])
            roots = find_component_roots(len(tile), roots[src], roots[dst])[roots]
        return pa.table({"node": nodes, "root": nodes[roots], "links": degrees}).filter(
            degrees > 0
        )

    grouped = tiles.groupBy("scope", "block", "cell", "low", "high")
    return grouped.applyInArrow(join_tile, "node long, root long, links long")


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    label_col: str | None = "label",
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_width: int = BLOCK_WIDTH,
    cell_rows: int = CELL_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cluster near-duplicates and return each row's id, ``n_links``, ``component_id`` and ``kept``.

    Two rows match if their labels are equal and their double-precision cosine similarity is at
    least ``threshold``; there are no false negatives. Without ``label_col``, all rows are compared.
    A component is identified by its smallest id, and the row with that id is kept.

    A row has no matches if its label or vector is null, or its vector is empty, zero or contains a
    null or non-finite value. Vectors of different dimensions never match. Duplicate rows match each
    other. A row with a null id can match but is never kept. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("The threshold is a cosine")
    label = column(label_col) if label_col else F.lit(0)
    vector = column(vector_col)
    is_valid = (
        label.isNotNull() & is_finite(vector) & F.exists(vector, lambda x: x != 0)
    )
    content = F.when(is_valid, F.struct(label.alias("label"), vector.alias("vector")))
    rows = vectors.select(column(id_col).alias("id"), content.alias("content"))
    valid_rows = rows.filter("content IS NOT NULL")

    # Collapse exact duplicates into a single node for the remaining steps.
    distinct = valid_rows.groupBy("content").agg(
        F.min("id").alias("first_id"), F.count("*").alias("members")
    )
    nodes = materialise_with_row_ids(distinct, "node")
    subspaces_cache = _SubspacesCache(block_width, threshold)
    assigned = materialize_to_parquet(_assign_cells(nodes, subspaces_cache, cell_rows))
    matches = materialize_to_parquet(
        _join_tiles(_build_tiles(assigned, tile_rows), subspaces_cache)
    )
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = with_component_id(nodes, matches.select("node", "root"))
    groups = materialize_to_parquet(components.join(degrees, "node", "left"))

    n_links = F.coalesce("links", F.lit(0)) + F.col("members") - 1
    clustered_rows = salted_join(valid_rows, groups, "content", F.col("id"))
    invalid_rows = rows.filter("content IS NULL").select("id", F.lit(0), "id")
    is_canonical = F.coalesce(F.col("id") == F.col("component_id"), F.lit(False))
    return (
        clustered_rows.select("id", n_links.alias("n_links"), "component_id")
        .union(invalid_rows)
        .select(
            F.col("id").alias(id_col),
            "n_links",
            "component_id",
            is_canonical.alias("kept"),
        )
    )
