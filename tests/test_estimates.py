"""Tests comparing approximate aggregates to exact results, and basket pairs to brute-force counts."""

import itertools
import random
import re
from collections import Counter

import pytest

from shelfline.operators import baskets as pairing
from shelfline.operators.baskets import find_co_purchases
from shelfline.queries import demand
from shelfline.queries.common_sql import DAILY_DEMAND, DATED_LINES, DATED_ORDERS
from shelfline.schemas import ORDERS
from tests import awkward
from tests.comparison import connect
from tests.shop import collect_sorted_rows


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_dir, shop):
    if request.param == "sample":
        return data_dir / "sf0.1"
    awkward.fill(shop)
    return shop.base


def test_approx_distinct_counts_per_day_and_overall(spark, folder):
    exact_result = connect(folder).sql(f"""
        SELECT business_date, count(*), count(DISTINCT order_id), count(DISTINCT pos_id),
               len(list_distinct(flatten(list([item.sku FOR item IN items]))))
        FROM {DATED_ORDERS} GROUP BY ROLLUP (business_date) ORDER BY 1 NULLS FIRST
    """)
    approx_rows = collect_sorted_rows(demand.approx_input_profile(spark, str(folder)))
    for actual, expected in zip(approx_rows, exact_result.fetchall(), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.04)


def test_approx_store_counts_per_sku_and_week(spark, folder):
    exact_result = connect(folder).sql(f"""
        SELECT date_trunc('week', business_date)::DATE, sku, coalesce(sum(quantity), 0),
               count(DISTINCT pos_id)
        FROM {DATED_LINES} WHERE sku IS NOT NULL GROUP BY ALL ORDER BY ALL
    """)
    approx_rows = collect_sorted_rows(demand.approx_store_reach(spark, str(folder)))
    for actual, expected in zip(approx_rows, exact_result.fetchall(), strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.1)


def test_approx_percentiles_are_within_rank_error_bound(spark, folder):
    exact_result = connect(folder).sql(f"""
        SELECT category, list(total_demand ORDER BY total_demand)
        FROM {DAILY_DEMAND} JOIN products ON product_id = sku GROUP BY 1 ORDER BY 1 NULLS FIRST
    """)
    approx_rows = collect_sorted_rows(
        demand.approx_demand_percentiles(spark, str(folder))
    )
    for row, (category, values) in zip(
        approx_rows, exact_result.fetchall(), strict=True
    ):
        count = len(values)
        assert row[:3] == (category, count, sum(value > 2000 for value in values))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.001 * count + 1
            )


@pytest.mark.parametrize("short_size", [1, 4, 12])
def test_pair_counts_are_exact_for_any_basket_size_threshold(shop, short_size):
    rng = random.Random(4)
    skus = [f"S{n:02d}" for n in range(40)]
    weights = [1 / n for n in range(1, 41)]
    sizes = [3] * 30 + [9, 60]
    baskets = [rng.choices(skus, weights, k=rng.choice(sizes)) for _ in range(300)]
    orders = (
        (None, None, None, [(sku, 1, 1.0) for sku in basket], "any")
        for basket in baskets
    )
    shop.add("pos_orders", *orders)
    pair_counts = Counter(
        pair for b in baskets for pair in itertools.combinations(sorted(set(b)), 2)
    )
    pairs_df = find_co_purchases(
        shop.inputs.history(ORDERS), min_baskets=6, short_size=short_size
    )
    assert collect_sorted_rows(pairs_df, "sku_a", "sku_b", "pair_baskets") == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 6
    )


@pytest.mark.parametrize("broadcast_rows", [1, 100])
def test_pair_counting_does_not_shuffle_sku_strings(
    shop, monkeypatch, settings, shuffled_columns, broadcast_rows
):
    monkeypatch.setattr(pairing, "MAX_BROADCAST_ROWS", broadcast_rows)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    baskets = ["aB", "Ba", "éB", "BéC", "BCx", "B"]
    orders = (
        (None, None, None, [(sku, 1, 1.0) for sku in basket], "any")
        for basket in baskets
    )
    shop.add("pos_orders", *orders)
    pairs_df = find_co_purchases(
        shop.inputs.history(ORDERS), min_baskets=2, short_size=2
    )
    shuffles = shuffled_columns(pairs_df)
    assert shuffles and not any({"sku_a", "sku_b"} & columns for columns in shuffles)
    assert collect_sorted_rows(pairs_df) == [
        ("B", "C", 2, 6, 2, 1.0),
        ("B", "a", 2, 6, 2, 1.0),
        ("B", "é", 2, 6, 2, 1.0),
    ]


def test_baskets_and_pairs_are_shuffled_as_codes_without_extra_columns(
    shop, settings, shuffled_columns
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shop.add(
        "pos_orders", *[(None, None, None, [(sku, 1, 1.0) for sku in "AB"], "any")] * 10
    )
    shuffles = shuffled_columns(find_co_purchases(shop.inputs.history(ORDERS)))
    assert {"basket", "code"} in shuffles and {"rarer", "other", "count"} in shuffles
    assert not any("long_baskets" in columns for columns in shuffles)


@pytest.mark.parametrize("broadcast_rows", [1, 100])
def test_pair_counts_include_long_baskets_and_ignore_nulls_and_duplicates(
    shop, monkeypatch, broadcast_rows
):
    def collect_pairs() -> list[tuple]:
        return collect_sorted_rows(
            find_co_purchases(shop.inputs.history(ORDERS), min_baskets=3, short_size=2)
        )

    monkeypatch.setattr(pairing, "MAX_BROADCAST_ROWS", broadcast_rows)
    items_without_skus = None, [], [None], [(None, 1, 1.0)]
    shop.add(
        "pos_orders",
        *(("same", None, None, items, "any") for items in items_without_skus),
    )
    assert collect_pairs() == []
    # (A, B) needs a long basket to reach min_baskets, (C, D) does not, and (A, C) is in no long basket.
    baskets = [
        "AB",
        ["B", None, "A", "A"],
        "ABx",
        "CD",
        "CD",
        "CD",
        "Cyz",
        "AC",
        "AC",
        "A",
    ]
    orders = (
        ("same", None, None, [(sku, 1, 1.0) for sku in basket], "any")
        for basket in baskets
    )
    shop.add("pos_orders", *orders)
    assert collect_pairs() == [
        ("A", "B", 3, 6, 3, 30 / 18),
        ("C", "D", 3, 6, 3, 30 / 18),
    ]


def test_partition_count_scales_with_pair_count(shop, monkeypatch, capsys):
    monkeypatch.setattr(pairing, "PAIRS_PER_TASK", 10, raising=False)
    shop.add(
        "pos_orders",
        *[(None, None, None, [(sku, 1, 1.0) for sku in "ABCDE"], "any")] * 500,
    )
    find_co_purchases(shop.inputs.history(ORDERS)).explain()
    partition_counts = re.findall(
        r"hashpartitioning\(basket#\d+L, (\d+)\)", capsys.readouterr().out
    )
    assert max(map(int, partition_counts)) >= 500
