"""Boundary tests for each threshold, with manually calculated expected results."""

import datetime as dt
from decimal import Decimal

from shelfline.queries import (
    alerts,
    demand,
    file_tracking,
    master,
    planning,
    purchasing,
    stock,
)
from tests.shop import MON, THU, TUE, WED, collect_sorted_rows

FRI = THU + dt.timedelta(1)


def add_sales_and_stock(shop, day=MON, **figures: tuple[int, int]) -> None:
    """Add sales and a stock snapshot from a (units sold, units on hand) pair per SKU."""
    shop.sell(day, **{sku: sold for sku, (sold, _) in figures.items()})
    shop.count(day, **{sku: on_hand for sku, (_, on_hand) in figures.items()})


def test_line_priorities(shop):
    for sku in "ABCDEF":
        shop.product(sku)
    add_sales_and_stock(shop, A=(1000, 99), B=(1000, 100), C=(1000, 299), D=(1000, 300))
    add_sales_and_stock(shop, E=(10_000, 5000), F=(10_001, 5000))
    assert collect_sorted_rows(
        shop.run(planning.line_priorities), "sku", "order_quantity", "priority"
    ) == [
        ("A", 901, "CRITICAL"),
        ("B", 900, "HIGH"),
        ("C", 701, "HIGH"),
        ("D", 700, "MEDIUM"),
        ("E", 5000, "MEDIUM"),
        ("F", 5001, "HIGH"),
    ]


def test_rounds_up_to_moq_multiples(shop):
    for sku, moq in {"A": 50, "B": 50, "C": 0}.items():
        shop.product(sku, case_size=24, moq=moq)
    shop.product("D", case_size=24, supplier=None)
    add_sales_and_stock(shop, A=(50, 0), B=(51, 0), C=(25, 0), D=(24, 0))
    assert collect_sorted_rows(
        shop.run(planning.moq_multiple_plan).drop("business_date", "rule_id")
    ) == [
        ("A", 50, 50, 3, 72, 72, 0),
        ("B", 51, 100, 5, 120, 72, 48),
        ("C", 25, 25, 2, 48, 48, 0),
        ("D", 24, 24, 1, 24, 24, 0),
    ]


def test_value_based_exceptions(shop):
    shop.supplier()
    for sku in "ABCDEFGH":
        shop.product(sku)
    shop.product("I", supplier=None)
    for sku, price in {
        "J": Decimal("100.00"),
        "K": Decimal("100.01"),
        "L": None,
    }.items():
        shop.product(sku, price=price)
    add_sales_and_stock(
        shop,
        A=(100, 9),
        B=(100, 10),
        C=(100, 19),
        D=(100, 20),
        E=(100, 29),
        F=(100, 30),
    )
    add_sales_and_stock(
        shop,
        G=(2000, 1000),
        H=(2001, 1000),
        I=(2, 1),
        J=(200, 100),
        K=(200, 100),
        L=(200, 100),
    )
    exceptions_df = shop.run(alerts.alternative_exception_rules)
    assert collect_sorted_rows(
        exceptions_df, "exception_id", "sku", "type", "severity"
    ) == [
        ("EXC-20260302-001", "A", "CRITICAL_STOCK", "CRITICAL"),
        ("EXC-20260302-002", "H", "HIGH_DEMAND", "HIGH"),
        ("EXC-20260302-003", "B", "LOW_STOCK", "HIGH"),
        ("EXC-20260302-004", "C", "LOW_STOCK", "HIGH"),
        ("EXC-20260302-005", "D", "LOW_STOCK", "HIGH"),
        ("EXC-20260302-006", "E", "LOW_STOCK", "HIGH"),
        ("EXC-20260302-007", "I", "MISSING_SUPPLIER", "HIGH"),
        ("EXC-20260302-008", "K", "HIGH_VALUE_ORDER", "MEDIUM"),
        ("EXC-20260302-009", "A", "DEMAND_STOCK_GAP", "MEDIUM"),
        ("EXC-20260302-010", "B", "DEMAND_STOCK_GAP", "MEDIUM"),
        ("EXC-20260302-011", "C", "DEMAND_STOCK_GAP", "MEDIUM"),
    ]


def test_health_bands(shop):
    shop.add("feed_sources", *((f"pos_{n}", "orders", f"P{n}") for n in range(14)))
    shop.add("products", *((f"S{n}", "No supplier", None, 1, None) for n in range(31)))
    # Every line raises a missing-supplier exception; out-of-stock lines also raise a critical one.
    cases = {MON: (14, 9, 0), TUE: (13, 9, 1), WED: (12, 28, 2), THU: (15, 28, 3)}
    for day, (file_count, line_count, stockout_count) in cases.items():
        add_sales_and_stock(
            shop,
            day,
            **{f"S{n}": (2, int(n >= stockout_count)) for n in range(line_count)},
        )
        shop.add(
            "pos_orders",
            *((None, None, None, [], f"x{n}_{day}") for n in range(file_count - 2)),
        )
    assert collect_sorted_rows(shop.run(alerts.run_health_bands)) == [
        (MON, 14, 14, "HEALTHY", 9, "HEALTHY", 0, "HEALTHY"),
        (TUE, 13, 14, "WARNING", 10, "WARNING", 1, "WARNING"),
        (WED, 12, 14, "CRITICAL", 30, "WARNING", 2, "WARNING"),
        (THU, 15, 14, "HEALTHY", 31, "CRITICAL", 3, "CRITICAL"),
    ]


def test_order_values(shop):
    products = {
        "A": ("X", "100.00"),
        "B": ("Y", "100.00"),
        "C": ("Y", "0.01"),
        "D": ("Z", None),
    }
    for supplier in "XYZ":
        shop.supplier(supplier)
    for sku, (supplier, price) in products.items():
        shop.product(sku, supplier=supplier, price=price and Decimal(price))
    add_sales_and_stock(shop, A=(100, 0), B=(100, 0), C=(1, 0), D=(7, 0))
    assert collect_sorted_rows(shop.run(purchasing.order_values)) == [
        (MON, "X", 1, 0, Decimal("10000.00"), False),
        (MON, "Y", 2, 0, Decimal("10000.01"), True),
        (MON, "Z", 1, 1, Decimal("0.00"), False),
    ]


def test_order_headers(shop):
    for sku, supplier in {"A": "A-001", "B": "B-001", "C": "7", "D": ""}.items():
        shop.supplier(supplier)
        shop.product(sku, supplier=supplier)
    add_sales_and_stock(shop, A=(2000, 0), B=(2001, 0), C=(5000, 0), D=(5001, 0))
    headers_df = shop.run(purchasing.purchase_order_headers)
    assert collect_sorted_rows(
        headers_df, "order_id", "requested_delivery_date", "priority", "total_units"
    ) == [
        ("ORD-20260302-001-001", WED, "NORMAL", 2000),
        ("ORD-20260302-001-002", WED, "MEDIUM", 2001),
        ("ORD-20260302-7-001", WED, "MEDIUM", 5000),
        ("ORD-20260302-UNK-001", WED, "HIGH", 5001),
    ]


def test_abc_classes(shop):
    for sku in "PQRST":
        shop.product(sku)
    shop.product("U", price=None)
    shop.sell(MON, P=70, Q=10, R=10, S=5, T=5, U=99)
    classes_df = shop.run(demand.abc_classes)
    assert collect_sorted_rows(
        classes_df, "position", "product_id", "cumulative_value", "abc_class"
    ) == [
        (1, "P", 70, "A"),
        (2, "Q", 80, "A"),
        (3, "R", 90, "B"),
        (4, "S", 95, "B"),
        (5, "T", 100, "C"),
        (6, "U", 100, "C"),
    ]


def test_last_known_stock(shop):
    for day in (MON, TUE, THU):
        shop.sell(day, A=1)
    shop.count(TUE, "W1", A=5, B=1)
    shop.count(TUE, "W2", A=20)
    shop.count(THU, "W1", A=7)
    shop.count(FRI, "W2", A=999)
    assert collect_sorted_rows(shop.run(stock.last_known_stock)) == [
        (TUE, "A", 25, 0, 0),
        (TUE, "B", 1, 0, 0),
        (THU, "A", 27, 20, 2),
    ]


def test_stockout_periods(shop):
    shop.count(MON, A=0, B=0)
    shop.count(TUE, A=-1)
    shop.count(WED, A=1, B=0)
    shop.sell(TUE, A=4, B=9)
    shop.sell(WED, A=8)
    assert collect_sorted_rows(shop.run(stock.stockout_spells)) == [
        ("A", MON, TUE, 2, 4, False),
        ("B", MON, MON, 1, 0, False),
        ("B", WED, WED, 1, 0, True),
    ]


def test_misnamed_files(shop):
    suffixes = (
        f"{MON}.json",
        f"{MON}.JSON",
        f"{MON}.old.json",
        "20260303.json",
        "2026-02-30.json",
    )
    for suffix in suffixes:
        shop.receive(f"pos_1_{suffix}", "[é]")
    assert collect_sorted_rows(shop.run(file_tracking.misnamed_files).drop("feed")) == [
        ("pos_1_2026-02-30.json", "NO_DATE", None, 4),
        (f"pos_1_{MON}.JSON", "WRONG_EXTENSION", MON, 4),
        (f"pos_1_{MON}.old.json", "IRREGULAR_NAME", MON, 4),
        ("pos_1_20260303.json", "NO_DATE", TUE, 4),
    ]


def test_master_data_audit_finds_duplicate_keys_and_missing_values(shop):
    shop.supplier()
    shop.product("sound")
    shop.add(
        "suppliers",
        *[("twice", "Twin", None, None)] * 2,
        ("nameless", None, None, None),
    )
    shop.product("caseless", case_size=None, moq=None)
    assert collect_sorted_rows(shop.run(master.master_data_audit)) == [
        ("products", "caseless", "missing_value", "ERROR"),
        ("replenishment_rules", "2", "missing_value", "ERROR"),
        ("suppliers", "nameless", "missing_value", "ERROR"),
        ("suppliers", "twice", "repeated_key", "ERROR"),
    ]
