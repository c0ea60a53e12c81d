import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from shelfline.llm import hamming
from shelfline.llm.components import connected_components
from shelfline.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    generate_text,
    with_conflicting_columns,
)

ALL_BITS = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64(" ".join(words[i : i + 3]).encode(), 42).intdigest()
        for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_fingerprint_matches_reference():
    for text in [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "so so so so so",
        generate_text(1, 300),
        generate_text(2, 70_000),
    ]:
        assert fingerprint((text or "").encode()) & ALL_BITS == reference_fingerprint(
            text
        )


def test_threshold_allocation_minimises_cost_for_fixed_budget():
    costs = np.random.default_rng(1).random((3, 5, 40)).cumsum(axis=1)
    actual = hamming.allocate_thresholds(costs) + 1
    allocations = [units for units in product(range(5), repeat=3) if sum(units) == 4]
    for query in range(40):
        expected = min(
            allocations, key=lambda units: costs[range(3), units, query].sum()
        )
        assert tuple(actual[:, query]) == expected


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(2).integers(2, size=(2_000, 64))
    bits[:, [17, 40, 63]] = bits[:, [3]]
    partitions = hamming.group_correlated_bits(bits.T @ bits, len(bits), 3)
    assert sorted(sum(partitions, [])) == list(range(64))
    assert any({3, 17, 40, 63} <= set(partition) for partition in partitions)


def test_bit_partition_count_decreases_as_corpus_grows():
    assert [
        hamming.choose_partition_count(num_rows, 2) for num_rows in (10**6, 10**10)
    ] == [3, 2]


def test_non_selective_bit_partition_is_not_probed(spark):
    values = np.random.default_rng(3).integers(-(2**40), 2**40, 3_000)
    layout = hamming.fit_layout(spark.createDataFrame(values, ["value"]), 2)
    thresholds = hamming.allocate_thresholds(layout.costs(values))
    assert (thresholds[0] == -1).all() and (thresholds.sum(axis=0) == 0).all()


@pytest.mark.parametrize(("distance", "crowding"), [(0, 8), (2, 8), (2, 0.1), (4, 8)])
def test_hamming_pairs_match_brute_force(spark, distance, crowding):
    rng = random.Random(distance)
    values = {0, ALL_BITS}
    for centre in [0, ALL_BITS, *(rng.getrandbits(64) for _ in range(6))]:
        for _ in range(70):
            flipped_bits = rng.sample(range(64), rng.randrange(4))
            values.add(centre ^ sum(1 << bit for bit in flipped_bits))
    signed_values = np.sort(np.array(list(values), np.uint64).view(np.int64))
    expected = {
        (larger, smaller)
        for smaller, larger in combinations(signed_values.tolist(), 2)
        if ((smaller ^ larger) & ALL_BITS).bit_count() <= distance
    }
    pairs_df = hamming.find_hamming_pairs(
        spark.createDataFrame(signed_values, ["value"]), distance, crowding
    )
    assert set(map(tuple, pairs_df.collect())) == expected


def test_connected_components_of_path_and_skewed_star_across_partitions(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    path = random.Random(4).sample(range(-40, 0), 40)
    edges = [*zip(path, path[1:]), *((5, leaf) for leaf in range(1, 5_000)), (1, 0)]
    edges_df = spark.createDataFrame(edges, "one long, other long").repartition(6)
    actual = connected_components(edges_df).collect()
    assert sorted(actual) == [(n, -40) for n in range(-39, 0)] + [
        (n, 0) for n in range(1, 5_000)
    ]


@pytest.fixture(scope="module")
def rows():
    long_text = generate_text(5, 3_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{long_text} {generate_text(n, n)}" for n in range(25)),
        long_text.upper(),
        generate_text(6, 50),
    ]
    edge_case_rows = [
        (None, generate_text(6, 50)),
        (None, generate_text(7, 50)),
        (None, generate_text(8, 50)),
        (3, "one"),
    ]
    hot_key_rows = [(n, "hot") for n in range(100, 2_600)]
    return [
        *enumerate(texts),
        *edge_case_rows,
        (4, generate_text(9, 50)),
        *hot_key_rows,
    ]


def reference_groups(rows) -> list[tuple[int, frozenset[int]]]:
    """Return each row's fingerprint and all fingerprints in its near-duplicate group."""
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    nodes = sorted(set(fingerprints))
    pairs = combinations(range(len(nodes)), 2)
    edges = [
        (src, dst) for src, dst in pairs if (nodes[src] ^ nodes[dst]).bit_count() <= 2
    ]
    groups = components(len(nodes), edges)
    return [(fp, frozenset(groups[nodes.index(fp)])) for fp in fingerprints]


def test_groups_match_brute_force(spark, rows):
    groups = reference_groups(rows)
    min_id_by_group = {}
    for (doc_id, _), (_, group) in zip(rows, groups):
        if doc_id is not None:
            min_id_by_group[group] = min(doc_id, min_id_by_group.get(group, doc_id))
    assert max(map(len, min_id_by_group)) > 2
    expected = [
        (row[0], fp, min_id_by_group.get(group))
        for row, (fp, group) in zip(rows, groups)
    ]
    result_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows), "node", "fingerprint")
    )
    assert Counter(
        (doc_id, fp & ALL_BITS, group_id)
        for doc_id, fp, group_id in result_df.collect()
    ) == Counter(expected)


def test_keeps_exactly_one_row_per_group(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows), "document", "copy")
    deduplicated_df = drop_near_duplicates(docs)
    group_by_row = {row: group for row, (_, group) in zip(rows, reference_groups(rows))}
    retained_rows = [(row.doc_id, row.text) for row in deduplicated_df.collect()]
    assert deduplicated_df.columns == docs.columns and (100, "hot") in retained_rows
    assert Counter(map(group_by_row.get, retained_rows)) == Counter(
        set(group_by_row.values())
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_drop_near_duplicates_shuffles_texts_once(spark, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    drop_near_duplicates(documents(spark, [(1, "text")])).explain()
    text_branch_plan = capsys.readouterr().out.partition("Scan")[0]
    assert text_branch_plan.count("Exchange") == 1
