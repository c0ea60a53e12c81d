"""Exact top-k maximum inner product search, with vectors bucketed by norm.

A query q whose current k-th best score is t needs a cosine similarity of at least t / (|q| l) from
a bucket with maximum norm l. If this local threshold exceeds 1, the bucket is pruned. A high
threshold restricts each coordinate of a candidate's direction to a narrow range; with a low one,
only norm-based pruning applies. The remaining candidates are scored exactly (Teflioudi et al.,
"LEMP: Fast Retrieval of Large Entries in a Matrix Product").
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shelfline.llm.tables import column
from shelfline.llm.vectors import is_finite, length, to_padded_matrix
from shelfline.operators.frames import (
    broadcast_if_small,
    create_local_df,
    with_column_computed_once,
)
from shelfline.operators.ranking import top_n_per_group
from shelfline.session import materialize_to_parquet

# Maximum rows per candidate shard and per query block. Each task searches one shard for one block.
SHARD_ROWS, BLOCK_ROWS = 32_768, 4_096
# A bucket holds norms down to this fraction of its maximum, subject to (min, max) row counts.
BUCKET_RATIO, BUCKET_ROWS = 0.9, (32, 512)
FOCUS_COORDINATES = 3
# Widen bounds by this much so that rounding errors never prune a true result.
_TOLERANCE = 1e-7


def _bucket_by_norm(norms: np.ndarray) -> Iterator[slice]:
    """Yield bucket slices over ``norms``, which must be sorted in descending order."""
    start = 0
    while start < len(norms):
        similar_count = np.count_nonzero(
            norms[start:][: BUCKET_ROWS[1]] >= norms[start] * BUCKET_RATIO
        )
        yield (bucket := slice(start, start + max(similar_count, BUCKET_ROWS[0])))
        start = bucket.stop


def _split_norms_and_directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the norms and unit directions. A zero vector gets a zero direction."""
    norms = np.linalg.norm(vectors.astype(np.float64), axis=1)
    return norms, vectors / np.where(norms > 0, norms, 1)[:, None]


def feasible_range(
    coordinate: np.ndarray, cosine: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the coordinate bounds a unit vector must meet to reach ``cosine`` with another."""
    axis_angle = np.arccos(np.clip(coordinate, -1, 1))
    max_angle = np.arccos(np.clip(cosine, -1, 1))
    low = np.cos(np.minimum(axis_angle + max_angle, np.pi))
    high = np.cos(np.maximum(axis_angle - max_angle, 0))
    return low - _TOLERANCE, high + _TOLERANCE


def _products(queries: np.ndarray, vectors: np.ndarray, bound: float) -> np.ndarray:
    """Compute inner products whose magnitude is at most ``bound``, keeping integers exact."""
    if queries.dtype.kind == "f" or bound < 2.0**52:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(
            queries.dtype
        )
    exact = queries.astype(object) @ vectors.astype(object).T
    return np.clip(exact, -(2**63) + 1, 2**63 - 1).astype(np.int64)


def search_buckets(
    queries: np.ndarray,
    query_ids: np.ndarray,
    thresholds: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, id and score of each query's top ``k`` that meet its threshold."""
    query_norms, query_directions = _split_norms_and_directions(queries)
    focus_dims = np.argsort(-np.abs(query_directions), axis=1)[:, :FOCUS_COORDINATES]
    focus_values = np.take_along_axis(query_directions, focus_dims, axis=1)
    norms, directions = _split_norms_and_directions(vectors)
    order = np.lexsort((ids, -norms))
    thresholds = thresholds.copy()
    kth_ids = np.full(len(queries), np.iinfo(np.int64).max)
    top_k = np.zeros(0, np.int64), ids[:0], thresholds[:0]

    for bucket in _bucket_by_norm(norms[order]):
        candidates = order[bucket]
        upper_bounds = query_norms * norms[candidates[0]] * (1 + _TOLERANCE)
        active = np.flatnonzero(upper_bounds >= thresholds)
        if not len(active):
            break
        threshold = thresholds[active, None]
        feasible = (
            np.outer(query_norms[active], norms[candidates] * (1 + _TOLERANCE))
            >= threshold
        )
        # Coordinate pruning only pays off if the threshold fixes the first focus coordinate's sign.
        min_cosine = np.divide(
            threshold,
            upper_bounds[active, None],
            out=np.zeros(threshold.shape),
            where=threshold > 0,
        )
        prunable = np.flatnonzero(
            (min_cosine**2 + focus_values[active, :1] ** 2 > 1 + _TOLERANCE).any(axis=1)
        )
        low, high = feasible_range(focus_values[active[prunable]], min_cosine[prunable])
        values = directions[candidates].T[focus_dims[active[prunable]]]
        feasible[prunable] &= (
            (values >= low[..., None]) & (values <= high[..., None])
        ).all(axis=1)

        active = active[feasible.any(axis=1)]
        candidates = candidates[feasible.any(axis=0)]
        scores = _products(queries[active], vectors[candidates], upper_bounds.max())
        threshold = thresholds[active, None]
        wins_tiebreak = ids[candidates] <= kth_ids[active, None]
        qualifies = (scores > threshold) | ((scores == threshold) & wins_tiebreak)
        qualifies &= ids[candidates] != query_ids[active, None]
        if len(candidates) > k:
            qualifies &= (
                scores
                >= np.partition(np.where(qualifies, scores, threshold), -k)[:, [-k]]
            )
        rows, columns = np.nonzero(qualifies)
        matches = active[rows], ids[candidates[columns]], scores[rows, columns]

        query_indices, match_ids, scores = map(np.concatenate, zip(top_k, matches))
        ranking = np.lexsort((match_ids, -scores, query_indices))
        ranks = np.arange(len(ranking)) - np.searchsorted(
            query_indices[ranking], query_indices[ranking]
        )
        selected = ranking[ranks < k]
        kth = ranking[ranks == k - 1]
        top_k = query_indices[selected], match_ids[selected], scores[selected]
        thresholds[query_indices[kth]], kth_ids[query_indices[kth]] = (
            scores[kth],
            match_ids[kth],
        )
    return top_k


def _shard_by_norm(
    vectors: DataFrame, shard_rows: int
) -> tuple[DataFrame, list[tuple], int]:
    """Assign each vector a ``shard``, largest norms first, without a global sort.

    Norms are grouped into geometric bins; a few thousand cover the whole double range. Returns the
    sharded vectors, each bin's maximum norm and last shard, and the maximum vector dimension.
    """
    binned = vectors.withColumn("length", length(F.col("vector"))).withColumn(
        "class",
        F.floor(F.log(F.greatest("length", F.lit(1e-300))) / math.log(BUCKET_RATIO)),
    )
    aggregations = F.count("*").alias("rows"), F.max("length"), F.max(F.size("vector"))
    bin_stats = sorted(binned.groupBy("class").agg(*aggregations).collect())
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    shard_rows = min(
        shard_rows,
        max(sum(stats.rows for stats in bin_stats) // cores + 1, BUCKET_ROWS[1]),
    )
    bin_offsets = []
    bin_limits = []
    offset = 0
    max_dim = 0
    for bin_id, row_count, max_norm, dim in bin_stats:
        bin_offsets.append({"class": bin_id, "before": offset, "rows": row_count})
        offset = offset + row_count
        max_dim = max(max_dim, dim)
        bin_limits.append((max_norm, (offset - 1) // shard_rows))
    offsets_df = create_local_df(
        vectors.sparkSession, bin_offsets, "class long, before long, rows long"
    )
    # This spreads even duplicate rows across shards. Materialize to keep the assignment stable.
    position = F.col("before") + F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), F.col("rows")
    )
    sharded = binned.join(F.broadcast(offsets_df), "class").select(
        F.floor(position / shard_rows).alias("shard"), "id", "vector"
    )
    return materialize_to_parquet(sharded), bin_limits, max_dim


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, candidate id and ``score`` for each query's top ``k`` matches.

    The shard with the largest norms is searched first. Each query uses its k-th score there as a
    threshold, then probes only the shards whose norms are large enough to meet it. Neither input
    is broadcast or collected.

    Ids are integers. A query never matches its own id, and ties go to the smaller id. Integer
    vectors give exact scores, clamped to the long range; other vectors are multiplied as doubles.
    Rows with a null id or vector, or a null or non-finite component, are dropped. Vectors with
    fewer dimensions are zero-padded. Duplicate candidate rows count separately, while queries are
    deduplicated by id, keeping the smallest vector. Other columns are ignored, and the result is
    empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    element_types = (
        df.schema[vector_col].dataType.elementType for df in (queries, candidates)
    )
    is_integral = all(isinstance(dtype, IntegralType) for dtype in element_types)
    score_type, min_score = (
        ("long", -(2**63) + 1) if is_integral else ("double", -math.inf)
    )

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        vector_id = column(id_col).cast("long")
        vector = column(vector_col).cast(f"array<{score_type}>")
        valid_df = df.filter(vector_id.isNotNull() & is_finite(vector))
        return valid_df.select(vector_id.alias("id"), vector.alias("vector"))

    sharded, bin_limits, max_dim = _shard_by_norm(
        select_valid_vectors(candidates), shard_rows
    )
    # Query components beyond the largest candidate dimension do not affect scores.
    truncated = F.slice(F.min("vector"), 1, max_dim).alias("vector")
    unique_queries = materialize_to_parquet(
        select_valid_vectors(queries).groupBy("id").agg(truncated)
    )
    num_blocks = max(1, math.ceil(unique_queries.count() / block_rows))
    unique_queries = unique_queries.withColumn(
        "block", F.pmod(F.xxhash64("id"), F.lit(num_blocks))
    )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        query_ids = block["id"].to_numpy()
        query_indices, ids, scores = search_buckets(
            to_padded_matrix(block["vector"], max_dim),
            query_ids,
            block["floor"].to_numpy(),
            to_padded_matrix(shard["vector"], max_dim),
            shard["id"].to_numpy(),
            k,
        )
        return pa.table(
            {"query_id": query_ids[query_indices], "id": ids, "score": scores}
        )

    def search_shards(probes: DataFrame) -> DataFrame:
        """Search each shard, replicating it only to the query blocks that probe it."""
        tiles = probes.select("block", "shard").distinct().toDF("block", "shard")
        return (
            probes.groupBy("block", "shard")
            .cogroup(
                sharded.join(broadcast_if_small(tiles), "shard").groupBy(
                    "block", "shard"
                )
            )
            .applyInArrow(search_tile, f"query_id long, id long, score {score_type}")
        )

    default_threshold = F.lit(min_score).cast(score_type)
    initial_matches = materialize_to_parquet(
        search_shards(
            unique_queries.withColumns(
                {"shard": F.lit(0).cast("long"), "floor": default_threshold}
            )
        )
    )
    thresholds = initial_matches.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )
    max_norms, last_shards = (
        F.lit(list(values)) for values in zip((0.0, 0), *bin_limits)
    )
    feasible_shards = F.zip_with(
        max_norms,
        last_shards,
        lambda norm, shard: F.when(
            norm * F.col("length") * (1 + _TOLERANCE) >= F.col("floor"), shard
        ),
    )
    remaining_probes = (
        with_column_computed_once(unique_queries, "length", length(F.col("vector")))
        .join(thresholds, "id", "left")
        .withColumn("floor", F.coalesce("floor", default_threshold))
        .withColumn("last", F.array_max(feasible_shards).cast("long"))
        .filter("last > 0")
        .withColumn("shard", F.explode(F.sequence(F.lit(1), "last")))
    )
    matches = initial_matches.unionByName(search_shards(remaining_probes))
    return top_n_per_group(matches, ["query_id"], [F.desc("score"), "id"], k).select(
        "query_id", F.col("position").alias("rank"), F.col("id").alias(id_col), "score"
    )
