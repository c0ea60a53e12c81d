"""Boundary tests for plans, orders and exceptions, with manually calculated expected results."""

import datetime as dt

from shelfline.operators.exceptions import describe_exceptions
from shelfline.policy import Thresholds
from shelfline.queries import alerts, planning, purchasing
from tests.shop import MON, THU, TUE, WED, collect_sorted_rows


def test_computes_net_demand_and_order_quantities(shop):
    # SKU -> ((demand, stock, safety stock, case size, MOQ), expected (net demand, cases, units)).
    cases = {
        "partial_case": ((520, 150, 100, 24, 50), (470, 20, 480)),
        "exact_cases": ((100, 10, 6, 24, 1), (96, 4, 96)),
        "one_unit_over": ((100, 9, 6, 24, 1), (97, 5, 120)),
        "one_unit_short": ((10, 14, 5, 24, 1), (1, 1, 24)),
        "minimum_binds": ((5, 0, 0, 24, 50), (5, 1, 50)),
        "negative_stock": ((0, -3, 0, 2, 1), (3, 2, 4)),
        "null_quantities": ((None, None, 4, 1, 1), (4, 4, 4)),
        "just_covered": ((10, 15, 5, 24, 1), None),
        "no_case_size": ((10, 0, 0, 0, 1), None),
    }
    for sku, ((demand, stock, safety_stock, case_size, moq), _) in cases.items():
        shop.product(sku, case_size, moq=moq, safety=safety_stock)
        shop.sell(MON, **{sku: demand})
        shop.count(MON, **{sku: stock})
    plan_df = shop.run(planning.history_plan)
    assert collect_sorted_rows(
        plan_df, "sku", "net_demand", "cases_needed", "order_quantity"
    ) == sorted((sku, *expected) for sku, (_, expected) in cases.items() if expected)


def test_plans_only_known_sold_skus_on_days_with_sales_and_stock(shop):
    shop.supplier()
    shop.product("unsold", safety=100)
    shop.product("no_rule", supplier=None)
    shop.product("two_rules")
    shop.rule("two_rules", "gone")
    shop.sell(MON, no_rule=1, two_rules=2, unknown=3)
    shop.count(MON, unsold=1)
    shop.sell(TUE, no_rule=1)
    plan_df = shop.run(planning.history_plan)
    assert collect_sorted_rows(
        plan_df, "business_date", "sku", "supplier_id", "supplier_name", "net_demand"
    ) == [
        (MON, "no_rule", None, None, 1),
        (MON, "two_rules", "SUP-001", "Acme", 2),
        (MON, "two_rules", "gone", None, 2),
    ]


def test_open_orders_count_until_due_date(shop):
    shop.supplier(lead_days=3)
    shop.product("A", case_size=10)
    for day, demand in {MON: 25, TUE: 30, WED: 31, THU: 25}.items():
        shop.sell(day, A=demand)
        shop.count(day)
    plan_df = shop.run(planning.plan_net_of_open_orders)
    assert collect_sorted_rows(
        plan_df, "business_date", "open_units", "adjusted_quantity"
    ) == [
        (MON, 0, 30),
        (TUE, 30, 0),
        (WED, 30, 10),
        (THU, 10, 20),
    ]


def test_trailing_week_has_six_day_lookback(shop):
    shop.product("A")
    sunday = MON + dt.timedelta(6)
    next_monday = MON + dt.timedelta(7)
    shop.sell(MON, A=50)
    for day in (sunday, next_monday):
        shop.sell(day)
        shop.count(day, A=8)
    plan_df = shop.run(planning.trailing_week_plan)
    assert collect_sorted_rows(
        plan_df, "business_date", "total_demand", "net_demand"
    ) == [(sunday, 50, 42)]


def test_order_ids_and_priorities(shop):
    units_by_supplier = {"A-001": 2000, "B-001": 2001, "": 5000, "UNK": 5001, "S7": 1}
    for supplier, units in units_by_supplier.items():
        shop.supplier(supplier)
        shop.product(f"from {supplier}", supplier=supplier)
        shop.sell(MON, **{f"from {supplier}": units})
    shop.count(MON)
    export_df = shop.run(purchasing.export_supplier_orders)
    assert collect_sorted_rows(
        export_df, "supplier_id", "order_id", "priority", "requested_delivery_date"
    ) == [
        ("", "ORD-20260302-UNK-001", "MEDIUM", WED),
        ("A-001", "ORD-20260302-001-001", "NORMAL", WED),
        ("B-001", "ORD-20260302-001-002", "MEDIUM", WED),
        ("S7", "ORD-20260302-S7-001", "NORMAL", WED),
        ("UNK", "ORD-20260302-UNK-002", "HIGH", WED),
    ]


def test_exception_thresholds_are_exclusive(shop):
    # (demand, stock, safety stock) -> expected (exception type, severity) pairs.
    cases = {
        (2000, 1999, 0): [],
        (2001, 2000, 0): [("HIGH_DEMAND", "HIGH")],
        (3000, 2999, 0): [("HIGH_DEMAND", "HIGH")],
        (3001, 3000, 0): [("HIGH_DEMAND", "CRITICAL")],
        (9000, 9000, 0): [],
        (1000, 300, 0): [],
        (1000, 299, 0): [("LOW_STOCK", "HIGH")],
        (1000, 100, -600): [("LOW_STOCK", "HIGH")],
        (1000, 99, -700): [("LOW_STOCK", "CRITICAL")],
        (10, 0, 0): [("LOW_STOCK", "CRITICAL")],
        (0, 0, 5000): [],
        (0, 0, 5001): [("HIGH_VALUE_ORDER", "MEDIUM")],
        (100, 100, 300): [],
        (100, 100, 301): [("DEMAND_STOCK_GAP", "MEDIUM")],
    }
    shop.supplier()
    for demand, stock, safety_stock in cases:
        sku = str((demand, stock, safety_stock))
        shop.product(sku, safety=safety_stock)
        shop.sell(MON, **{sku: demand})
        shop.count(MON, **{sku: stock})
    assert collect_sorted_rows(
        shop.run(alerts.exception_details), "sku", "type", "severity"
    ) == sorted(
        (str(case), *exception)
        for case, exceptions in cases.items()
        for exception in exceptions
    )


def test_exception_messages_use_configured_thresholds(shop):
    shop.product("A", supplier=None)
    shop.sell(MON, A=16)
    shop.count(MON, A=1)
    thresholds = Thresholds(
        high_demand=10, critical_stock_ratio=0.05, high_value_units=14
    )
    exceptions_df = describe_exceptions(shop.run(planning.history_plan), thresholds)
    assert collect_sorted_rows(exceptions_df, "description", "severity") == [
        ("Demand of 16 units exceeds threshold of 10", "CRITICAL"),
        ("Net demand is 15.0x available stock", "MEDIUM"),
        ("No supplier assigned to this SKU", "HIGH"),
        ("Order of 15 units is high-value", "MEDIUM"),
        ("Stock at 6.2% of demand (low < 30%)", "HIGH"),
    ]
