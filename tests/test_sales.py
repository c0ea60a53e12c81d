"""Tests for the sales mart and promotions, with manually calculated expected results."""

import datetime as dt
import math
import re
from collections import Counter
from decimal import Decimal

import pytest

from shelfline.cli import main
from shelfline.operators import revenue
from shelfline.operators.revenue import checked_lines
from shelfline.operators.skew import ROWS_PER_SALT_BUCKET
from shelfline.plans import mart
from shelfline.queries.demand import promotion_lift
from shelfline.schemas import ORDERS
from tests.shop import MON, THU, TUE, WED, collect_sorted_rows

SUN = MON - dt.timedelta(1)
LAST_MON = MON - dt.timedelta(7)


def order(order_id: str | None, day: object, *items: tuple | None, store="P1") -> tuple:
    return order_id, store, None, list(items), f"pos_1_{day}.json"


def test_every_line_is_accepted_or_rejected_and_rerun_is_idempotent(shop):
    shop.product("A", category="Dairy")
    shop.product("B", category=None)
    valid_items = ("A", 1, 2.0), ("A", 1, 2.0), ("B", 3, 1.0)
    invalid_items = (
        None,
        ("a", 1, 1.0),
        ("A", 0, 1.0),
        ("A", 1, math.nan),
        ("A", 1, math.inf),
    )
    shop.add(
        "pos_orders",
        *(order("resent", day, *valid_items) for day in (MON, SUN, SUN, "final")),
        *[order(None, MON, ("B", 1, 0.5), store=None)] * 2,
        order("faulty", TUE, *invalid_items),
    )
    assert (
        main(["sales-mart", "--base", str(shop.base), "--lake", str(shop.lake_path)])
        == 0
    )
    assert collect_sorted_rows(mart.build_sales_mart(shop.inputs, shop.lake)) == [
        ("CATEGORY", LAST_MON, None, None, 1, 1, 3, 3.0),
        ("CATEGORY", LAST_MON, None, "Dairy", 1, 2, 2, 4.0),
        ("CATEGORY", MON, None, None, 2, 2, 2, 1.0),
        ("STORE", LAST_MON, "P1", None, 1, 3, 5, 7.0),
        ("STORE", MON, None, None, 2, 2, 2, 1.0),
        ("STORE_CATEGORY", LAST_MON, "P1", None, 1, 1, 3, 3.0),
        ("STORE_CATEGORY", LAST_MON, "P1", "Dairy", 1, 2, 2, 4.0),
        ("STORE_CATEGORY", MON, None, None, 2, 2, 2, 1.0),
        ("TOTAL", None, None, None, 3, 5, 7, 8.0),
        ("WEEK", LAST_MON, None, None, 1, 3, 5, 7.0),
        ("WEEK", MON, None, None, 2, 2, 2, 1.0),
    ]
    assert (
        collect_sorted_rows(shop.lake.sales.read(), "business_date")
        == [(SUN,)] * 3 + [(MON,)] * 2
    )
    assert Counter(
        collect_sorted_rows(shop.lake.set_aside_lines.read(), "business_date", "reason")
    ) == {
        (None, "undated_file"): 3,
        (SUN, "repeated_order"): 3,
        (MON, "repeated_order"): 3,
        (TUE, "unknown_sku"): 2,
        (TUE, "invalid_quantity"): 1,
        (TUE, "invalid_price"): 2,
    }


def test_missing_lines_fail_reconciliation_and_preserve_existing_mart(
    shop, monkeypatch
):
    shop.product("A")
    shop.add(
        "pos_orders",
        *[order("resent", MON, ("A", 2, 1.0))] * (2 * ROWS_PER_SALT_BUCKET + 1),
    )
    mart.build_sales_mart(shop.inputs, shop.lake)
    monkeypatch.setattr(
        mart, "checked_lines", lambda *tables: checked_lines(*tables).limit(5)
    )
    with pytest.raises(mart.MartReconciliationError):
        mart.build_sales_mart(shop.inputs, shop.lake)
    assert collect_sorted_rows(shop.lake.sales.read(), "quantity") == [(2,)]
    assert shop.lake.set_aside_lines.read().count() == 2 * ROWS_PER_SALT_BUCKET


@pytest.mark.parametrize("broadcast_rows", [1, 3, 100])
def test_shuffles_orders_once_without_shuffling_lines_for_any_catalogue_size(
    shop, monkeypatch, settings, shuffled_columns, broadcast_rows
):
    monkeypatch.setattr(revenue, "MAX_BROADCAST_ROWS", broadcast_rows, raising=False)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for sku, category in ("A", "Dairy"), ("B", None), ("C", "Bakery"):
        shop.product(sku, category=category)
    item_a, item_b, item_c, unknown_item = ((sku, 1, 1.0) for sku in "ABCX")
    shop.add(
        "pos_orders",
        order("resent", TUE, item_a, item_b),
        order("resent", MON, item_a, item_b),
        order("resent", WED, item_b, item_a),
        order("other", "final", item_a),
        order(None, THU, item_c, unknown_item, None, item_c),
    )
    lines_df = checked_lines(shop.inputs.history(ORDERS), shop.inputs.products())
    shuffles = shuffled_columns(lines_df)
    assert not any("price" in columns for columns in shuffles)
    assert sum("order_id" in columns for columns in shuffles) == 1
    assert collect_sorted_rows(
        lines_df, "business_date", "item_index", "sku", "category", "reason"
    ) == [
        (None, 0, "A", "Dairy", "undated_file"),
        (MON, 0, "A", "Dairy", None),
        (MON, 1, "B", None, None),
        (TUE, 0, "A", "Dairy", "repeated_order"),
        (TUE, 1, "B", None, "repeated_order"),
        (WED, 0, "B", None, None),
        (WED, 1, "A", "Dairy", None),
        (THU, 0, "C", "Bakery", None),
        (THU, 1, "X", None, "unknown_sku"),
        (THU, 2, None, None, "unknown_sku"),
        (THU, 3, "C", "Bakery", None),
    ]


def test_high_volume_day_is_split_across_tasks_without_double_counting_orders(
    shop, monkeypatch
):
    monkeypatch.setattr(revenue, "LINES_PER_TASK", 500, raising=False)
    shop.product("A", category="Dairy")
    shop.product("B", category="Bakery")
    items = ("A", 1, 2.0), ("A", 1, 2.0), ("B", 3, 1.0)
    shop.add(
        "pos_orders", *(order(str(n), MON, *items[: 2 + n % 2]) for n in range(2000))
    )
    totals_df = mart.build_sales_mart(shop.inputs, shop.lake).filter(
        "level IN ('CATEGORY', 'TOTAL')"
    )
    assert collect_sorted_rows(totals_df, "category", "order_count", "line_count") == [
        (None, 2000, 5000),
        ("Bakery", 1000, 1000),
        ("Dairy", 2000, 4000),
    ]
    assert len(shop.files("tables/sales")) > 1


def test_empty_mart_still_writes_rejected_lines(shop):
    shop.add("pos_orders", order("undated", "final", ("A", 1, 1.0)))
    assert collect_sorted_rows(mart.build_sales_mart(shop.inputs, shop.lake)) == []
    rejected_rows = collect_sorted_rows(
        shop.lake.set_aside_lines.read(), "business_date", "sku", "reason"
    )
    assert rejected_rows == [(None, "A", "undated_file")]


def test_history_and_sales_are_each_scanned_once(shop, settings, executed_plans):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    shop.product("A")
    shop.add("pos_orders", *(order("resent", day, ("A", 1, 1.0)) for day in (MON, TUE)))
    plans = executed_plans(lambda: mart.build_sales_mart(shop.inputs, shop.lake))

    def count_plans_scanning(path_pattern: str) -> int:
        return sum(
            bool(re.search(f"Location: .*{path_pattern}", plan)) for plan in plans
        )

    numbered_orders_dir = re.search(r"shelfline-[0-9a-f]{32}", plans[0])[0]
    assert count_plans_scanning("pos_orders.parquet") == 1
    assert count_plans_scanning("tables/sales/_staging-[0-9a-f]+/business_date") == 1
    assert count_plans_scanning("tables/sales/business_date") == 0
    # Three queries scan the numbered orders: to count lines, find duplicates and write lines.
    assert count_plans_scanning(numbered_orders_dir) == 3


def test_reconciles_empty_orders_and_lines_with_null_keys(shop):
    shop.product("A")
    assert collect_sorted_rows(mart.build_sales_mart(shop.inputs, shop.lake)) == []
    shop.add(
        "pos_orders",
        order("empty", MON),
        ("unlisted", None, None, None, f"pos_1_{MON}.json"),
    )
    assert collect_sorted_rows(mart.build_sales_mart(shop.inputs, shop.lake)) == []
    shop.add("pos_orders", order(None, "final", None), order(None, MON, (None, 1, 1.0)))
    shop.sell(TUE, A=2)
    totals_df = mart.build_sales_mart(shop.inputs, shop.lake)
    assert (
        collect_sorted_rows(totals_df, "order_count", "line_count", "revenue")
        == [(1, 1, 3.0)] * 5
    )
    rejected_rows = collect_sorted_rows(
        shop.lake.set_aside_lines.read(), "business_date", "sku", "reason"
    )
    assert rejected_rows == [(None, None, "undated_file"), (MON, None, "unknown_sku")]


def test_duplicate_product_id_fails_reconciliation_and_preserves_weekly_totals(shop):
    shop.product("A")
    shop.sell(MON, A=2)
    totals_before = collect_sorted_rows(mart.build_sales_mart(shop.inputs, shop.lake))
    shop.product("A")
    with pytest.raises(
        mart.MartReconciliationError, match="Of 1 lines, 2 were accepted"
    ):
        mart.build_sales_mart(shop.inputs, shop.lake)
    assert collect_sorted_rows(shop.lake.weekly_revenue.read()) == totals_before


def test_promotion_requires_most_sales_below_price_threshold_in_whole_cents(shop):
    for sku in "ABC":
        shop.product(sku, price=Decimal("10.00"))
    shop.product("unpriced", price=None)
    common_items = ("B", 1, 1.0), ("unpriced", 1, 0.01)
    shop.add(
        "pos_orders",
        order(
            None, MON, ("A", 30, 8.994), ("A", -2, 10.0), ("C", 5, 1.0), *common_items
        ),
        order(None, TUE, ("A", 20, 5.0), ("C", 0, 1.0), *common_items),
        order(None, WED, ("A", 3, 8.995), ("A", 5, 5.0), *common_items),
        order(None, THU, ("A", 4, 5.0), *common_items),
        order(None, "final", ("A", 99, 5.0)),
    )
    assert collect_sorted_rows(shop.run(promotion_lift)) == [
        ("A", MON, TUE, 2, 48, 8.0, 3.0),
        ("A", THU, THU, 1, 4, 8.0, 0.5),
        ("B", MON, THU, 4, 4, None, None),
        ("C", MON, MON, 1, 5, 0.0, None),
    ]
    assert collect_sorted_rows(shop.run(promotion_lift, 0.5), "sku") == [("B",), ("C",)]
