"""Tests comparing top-k search and embedding deduplication with brute-force results."""

import math
from collections import Counter

import numpy as np
import pytest

from shelfline.llm import top_k
from shelfline.llm.embedding_dedup import find_near_duplicate_vectors
from shelfline.llm.subspaces import Subspaces
from shelfline.llm.top_k import search_buckets, find_top_inner_products
from tests.llm.corpus import components, with_conflicting_columns


def reference_top_k(queries, candidates, k):
    rows = []
    for query_id, query in queries:
        scores = (
            (sum(a * b for a, b in zip(query, vector)), candidate_id)
            for candidate_id, vector in candidates
            if candidate_id != query_id
        )
        top_matches = sorted(scores, key=lambda entry: (-entry[0], entry[1]))[:k]
        rows += [
            (query_id, rank, candidate_id, score)
            for rank, (score, candidate_id) in enumerate(top_matches, 1)
        ]
    return sorted(rows)


@pytest.mark.parametrize(("dimensions", "skew"), [(2, 0.0), (3, 1.5), (16, 2.0)])
def test_pruning_computes_fewer_inner_products_with_exact_results(
    monkeypatch, dimensions, skew
):
    rng = np.random.default_rng(dimensions)
    pair_counts = []
    original_products = top_k._products
    directions = rng.normal(size=(3_000, dimensions))
    scales = 500 * rng.lognormal(0, skew, 3_000) / np.linalg.norm(directions, axis=1)
    vectors = (directions * scales[:, None]).astype(np.int64)
    ids = np.arange(3_000)

    def products_spy(queries, candidates, bound):
        pair_counts.append(len(queries) * len(candidates))
        return original_products(queries, candidates, bound)

    monkeypatch.setattr(top_k, "_products", products_spy)
    rows = list(enumerate(vectors.tolist()))
    for n in range(12):
        _, actual_ids, _ = search_buckets(
            vectors[[n]], ids[[n]], np.array([-(2**62)]), vectors, ids, 5
        )
        assert actual_ids.tolist() == [
            row[2] for row in reference_top_k([rows[n]], rows, 5)
        ]
    assert sum(pair_counts) < 12 * 3_000 / 4


def test_search_over_many_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = (
        (rng.normal(size=(500, 4)) * rng.lognormal(1, 1, (500, 1))).astype(int).tolist()
    )
    vectors += [[9] * 4] * 200 + [
        [0] * 4,
        [],
        [3],
        [-1] * 6,
        [2**30 + 1] * 3,
        [2**30 + 3] * 3,
    ]
    rows = [*enumerate(vectors), (7, vectors[7])]
    queries = rows[:500:20] + rows[699:]
    schema = "vec_id long, embedding array<long>"
    input_dfs = (spark.createDataFrame(data, schema) for data in (queries, rows))
    result_df = find_top_inner_products(*input_dfs, k=5, shard_rows=60, block_rows=12)
    assert sorted(result_df.collect()) == reference_top_k(queries, rows, 5)


def test_search_skips_invalid_rows_and_returns_all_when_fewer_than_k(spark):
    valid_rows = [(1, [1.0, 0.5]), (2, [-2.0, 0.0]), (3, [0.0, 0.0])]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan, 1.0]),
        (7, [math.inf]),
        (None, [1.0]),
    ]
    schema = "vec_id long, embedding array<float>"
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(valid_rows + invalid_rows, schema), "score", "id"
    )
    result_df = find_top_inner_products(vectors_df.union(vectors_df), vectors_df, 5)
    assert sorted(result_df.collect()) == reference_top_k(valid_rows, valid_rows, 5)
    assert find_top_inner_products(vectors_df, vectors_df.limit(0), 5).collect() == []
    assert find_top_inner_products(vectors_df.limit(0), vectors_df, 5).collect() == []


def embeddings(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )


@pytest.mark.parametrize(
    ("dimensions", "cell_rows", "tile_rows"), [(64, 999, 999), (9, 16, 70)]
)
def test_groups_match_brute_force(spark, dimensions, cell_rows, tile_rows):
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(40, dimensions))[
        np.minimum(rng.integers(60, size=600), 39)
    ]
    vectors = (centres + rng.normal(0, 0.29, centres.shape)) * rng.lognormal(
        size=(600, 1)
    )
    vectors[500:] = vectors[rng.integers(5, size=100)]
    labels = rng.integers(2, size=600)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(600, dtype=bool)
    )
    group_ids = [
        min(group) for group in components(600, np.argwhere(adjacency).tolist())
    ]
    expected = [
        (n, adjacency[n].sum(), group_id, n == group_id)
        for n, group_id in enumerate(group_ids)
    ]
    embeddings_df = embeddings(
        spark, list(zip(range(600), vectors.tolist(), labels.tolist()))
    )
    result_df = find_near_duplicate_vectors(
        embeddings_df, block_width=4, cell_rows=cell_rows, tile_rows=tile_rows
    )
    assert sorted(result_df.collect()) == expected


def test_fine_grid_prunes_most_candidate_pairs():
    subspaces = Subspaces(64, 8, 0.93)
    rotated = subspaces.rotate(np.random.default_rng(1).normal(size=(2_000, 64)))
    _, cells, is_home_cell = subspaces.cells(rotated, 0, 16)
    num_candidate_pairs = np.bincount(cells, minlength=1 << 16)[
        cells[is_home_cell]
    ].sum()
    assert is_home_cell.sum() == 2_000 and num_candidate_pairs < 0.05 * 2_000**2 / 2


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0], 1),
    ]
    expected = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, [1e300, 1e300], 1),
        *[(31, [1e-300, 1e-300], 1)] * 2,
        (None, [1.0, 1.1], 1),
    ]
    expected += [(30, 3, 30, True), *[(31, 3, 30, False)] * 2, (None, 3, 30, False)]
    rows += [(n, [1.0, -1.0], 1) for n in range(100, 2_600)]
    expected += [(n, 2_499, 100, n == 100) for n in range(100, 2_600)]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(embeddings(spark, rows), "kept", "id", "content")
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_empty_table_has_no_groups(spark):
    assert (
        find_near_duplicate_vectors(embeddings(spark, []), label_col=None).collect()
        == []
    )
