"""Tests for exported files, read back without Spark."""

import csv
import io
import json

import pytest
from shelfline.plans.outputs import (
    export_one_supplier,
    export_orders,
    report_exceptions,
)
from shelfline.plans.planning import MissingPlanError, load_plan, plan_from_history
from tests.awkward import TEXTS
from tests.shop import MON, TUE, WED, collect_sorted_rows


def plan(shop, dates=None):
    return plan_from_history(shop.inputs, shop.lake, dates)


def documents(shop, directory: str) -> list[dict]:
    return [json.loads(content) for content in shop.files(directory).values()]


def test_plan_csv_round_trips_edge_case_strings(shop):
    texts = [
        *TEXTS,
        "",
        '"',
        '""',
        "\r",
        "\n",
        "\r\n",
        "\t",
        "\\N",
        '\\"',
        "\0",
        "y" * 30_000,
    ]
    texts.append("sku")
    for text in texts:
        shop.supplier(text, text)
        shop.product(text, supplier=text, name=text, category=text)
    shop.product("nulls", supplier=None, category=None)
    shop.sell(MON, nulls=1, **dict.fromkeys(texts, 1))
    shop.count(MON)
    saved_rows = collect_sorted_rows(plan(shop).rows)
    assert len(saved_rows) == len(texts) + 1
    assert collect_sorted_rows(load_plan(shop.lake).rows) == saved_rows


def test_plan_is_sorted_by_descending_demand_across_part_files(shop, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sales = {f"S{n}": n * 37 % 101 + 1 for n in range(100)}
    shop.add("products", *((sku, sku, None, 1, None) for sku in sales))
    for day in (MON, TUE):
        shop.sell(day, **sales)
        shop.count(day)
    plan(shop)
    part_files = shop.files(
        f"output/replenishment/business_date={TUE}/file=replenishment_{TUE}.csv"
    )
    rows = [
        row
        for part in part_files.values()
        for row in csv.DictReader(io.StringIO(part.decode()))
    ]
    assert len(part_files) > 1
    assert [int(row["total_demand"]) for row in rows] == sorted(
        sales.values(), reverse=True
    )


def test_empty_plan_overwrites_partition_and_is_not_treated_as_missing(shop):
    shop.product("A")
    for day in (MON, TUE):
        shop.sell(day, A=5)
        shop.count(day)
    plan(shop)
    shop.count(MON, A=9)
    shop.count(TUE, A=9)
    assert plan(shop, [TUE, WED]).failures.keys() == {WED}
    assert collect_sorted_rows(
        load_plan(shop.lake, [MON, TUE]).rows, "business_date"
    ) == [(MON,)]
    [header] = shop.files(f"output/replenishment/business_date={TUE}").values()
    assert header.startswith(b"sku,rule_id,") and header.count(b"\n") == 1
    with pytest.raises(MissingPlanError, match=str(WED)):
        load_plan(shop.lake, [TUE, WED])

    assert not report_exceptions(shop.lake, load_plan(shop.lake, [TUE])).has_critical
    [report] = documents(shop, "logs/exceptions/report")
    assert (report["summary"]["total_skus_analyzed"], report["exceptions"]) == (0, [])


def test_order_document_path_and_content(shop):
    shop.supplier("SUP-009", "Søn Im/Ex")
    shop.product("B", 12, "SUP-009", category=None)
    shop.product("A", 24, "SUP-009", moq=50)
    shop.product("C", supplier=None)
    shop.sell(MON, A=5, B=30, C=1)
    shop.count(MON, B=2)
    assert export_orders(shop.lake, plan(shop)).skipped_rows == 1

    [(path, content)] = shop.files("output/orders").items()
    assert path.startswith(
        f"business_date={MON}/order_{MON}_Søn_Im-Ex_"
    ) and path.endswith(".json")
    order = json.loads(content.decode("utf-8"))
    assert order["metadata"].pop("generation_timestamp")
    items = [tuple(item.values()) for item in order.pop("items")]
    assert items == [
        (1, "A", "Product A", "Pantry", 50, 1, 24, 5.0, 0.0, 5.0),
        (2, "B", "Product B", None, 36, 3, 12, 28.0, 2.0, 30.0),
    ]
    assert order == {
        "order_id": "ORD-20260302-009-001",
        "supplier_id": "SUP-009",
        "supplier_name": "Søn Im/Ex",
        "order_date": "2026-03-02",
        "requested_delivery_date": "2026-03-04",
        "status": "PENDING",
        "priority": "NORMAL",
        "summary": {"total_line_items": 2, "total_units": 86, "total_cases": 4},
        "metadata": {
            "generated_by": "shelfline",
            "pipeline_version": "1.0",
            "source_file": "replenishment_2026-03-02.csv",
        },
    }


def test_document_spanning_tasks_and_batches_is_written_as_single_file(shop, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    shop.supplier()
    for sku in "EDCBA":
        shop.product(sku)
    shop.sell(MON, **dict.fromkeys("EDCBA", 1))
    shop.count(MON)
    saved_plan = plan(shop)
    export_orders(shop.lake, saved_plan)
    report_exceptions(shop.lake, saved_plan)

    [order], [report] = documents(shop, "output/orders"), documents(
        shop, "logs/exceptions/report"
    )
    for entries in (order["items"], report["exceptions"]):
        assert "".join(entry["sku"] for entry in entries) == "ABCDE"
    assert order["summary"]["total_units"] == report["summary"]["total_exceptions"] == 5
    assert list(shop.files("logs/exceptions")) == [
        f"digest/business_date={MON}/exception_digest_{MON}.txt",
        f"report/business_date={MON}/exception_report_{MON}.json",
    ]


def test_supplier_name_is_truncated_only_to_fit_file_name_limit(shop):
    for sku, name in {"A": "n" * 200, "B": "é" * 200}.items():
        shop.supplier(sku, name)
        shop.product(sku, supplier=sku)
    shop.sell(MON, A=1, B=1)
    shop.count(MON)
    export_orders(shop.lake, plan(shop))
    order_files = shop.files(f"output/orders/business_date={MON}")
    assert [name.split("_")[2] for name in order_files] == ["n" * 200, "é" * 105]


def test_single_supplier_export_preserves_other_suppliers_orders(shop):
    for supplier_id, name in {
        "A-001": "Other",
        "B-001": "Twin",
        "C-001": "Twin",
    }.items():
        shop.supplier(supplier_id, name)
        shop.product(supplier_id[0], supplier=supplier_id)
    shop.sell(MON, A=5, B=5, C=5)
    shop.count(MON)
    export_orders(shop.lake, plan(shop))
    assert len(shop.files("output/orders")) == 3

    shop.count(MON, A=1, B=1, C=5)
    export_one_supplier(shop.lake, plan(shop), shop.inputs.master().suppliers, "Twin")
    orders = documents(shop, "output/orders")
    assert sorted(
        (order["order_id"], order["summary"]["total_units"]) for order in orders
    ) == [
        ("ORD-20260302-001-001", 5),
        ("ORD-20260302-001-002", 4),
    ]


def test_exception_report_and_digest(shop):
    shop.supplier()
    shop.product("A", name="Tea")
    shop.sell(MON, A=3500)
    shop.count(MON, A=700)
    assert report_exceptions(shop.lake, plan(shop)).has_critical

    [report] = documents(shop, "logs/exceptions/report")
    assert report["summary"]["by_severity"] == {
        "CRITICAL": 1,
        "HIGH": 1,
        "MEDIUM": 1,
        "LOW": 0,
    }
    exception_types = [exception["type"] for exception in report["exceptions"]]
    assert exception_types == ["HIGH_DEMAND", "LOW_STOCK", "DEMAND_STOCK_GAP"]

    [digest] = shop.files("logs/exceptions/digest").values()
    recommendations = [
        f"Recommendation: {entry['recommendation']}" for entry in report["exceptions"]
    ]
    assert [block.splitlines() for block in digest.decode().split("\n\n")] == [
        ["# Exceptions of 2026-03-02"],
        [
            "## Totals",
            "SKUs Analyzed: 1",
            "Total Exceptions: 3",
            "Total Demand: 3,500 units",
            "Total Order Quantity: 2,800 units",
        ],
        ["## Severities", "CRITICAL: 1", "HIGH: 1", "MEDIUM: 1"],
        ["## Types", "HIGH_DEMAND: 1", "LOW_STOCK: 1", "DEMAND_STOCK_GAP: 1"],
        ["## Act on these today"],
        [
            "[CRITICAL] HIGH_DEMAND",
            "SKU: A - Tea",
            "Description: Demand of 3500 units exceeds threshold of 2000",
            "Supplier: Acme",
            recommendations[0],
        ],
        [
            "[HIGH] LOW_STOCK",
            "SKU: A - Tea",
            "Description: Stock at 20.0% of demand (low < 30%)",
            "Supplier: Acme",
            recommendations[1],
        ],
    ]
