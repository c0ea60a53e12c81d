"""Tests for streaming queries across micro-batches, restarts and batch replays."""

import datetime as dt
import re

import pytest

from shelfline.plans.zones import archive_valid_dates
from shelfline.schemas import FILE_KEY, STORED_FILE_SCHEMA
from shelfline.streaming import files, orders, stock
from shelfline.streaming.runner import Streams
from tests.shop import (
    MON,
    NOON,
    TUE,
    WED,
    make_order_json,
    collect_sorted_rows,
    make_stock_csv,
)


@pytest.fixture
def streams(shop) -> Streams:
    return Streams(shop.inputs, shop.lake)


def delete_last_commit(shop) -> None:
    """Delete the latest checkpoint commit to simulate a crash after a batch's output is written."""
    [commits_dir] = shop.lake_path.glob("checkpoints/*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


def test_each_line_is_written_exactly_once(shop):
    runner = Streams(shop.inputs, shop.lake, files_per_batch=1)
    shop.sell(TUE, A=1)
    shop.sell(TUE, A=1)
    orders.flatten_orders(runner)
    delete_last_commit(shop)
    shop.sell(MON, A=2)
    lines_df = orders.flatten_orders(runner)
    assert collect_sorted_rows(lines_df, "business_date", "quantity") == [
        (MON, 2),
        (TUE, 1),
        (TUE, 1),
    ]


def test_order_deduplication_state_survives_restart(shop, streams):
    shop.add(
        "pos_orders", ("o1", "P1", None, [], "first"), (None, "P1", None, [], "first")
    )
    orders.unique_orders(streams)
    shop.add(
        "pos_orders", ("o1", "P1", None, [], "again"), (None, "P1", None, [], "again")
    )
    shop.add("pos_orders", ("o1", "P1", None, None, "reused"))
    assert collect_sorted_rows(
        orders.unique_orders(streams), "order_id", "source_file"
    ) == [
        (None, "again"),
        (None, "first"),
        ("o1", "first"),
        ("o1", "reused"),
    ]


def test_alerts_are_raised_downgraded_and_cleared(shop, streams):
    shop.sell(MON, rising=1500, lowered=3001, withdrawn=2001, steady=2001)
    orders.demand_alerts(streams)
    delete_last_commit(shop)
    shop.sell(MON, rising=1501, lowered=-1, withdrawn=-1)
    assert collect_sorted_rows(
        orders.demand_alerts(streams), "sku", "total_demand", "severity"
    ) == [
        ("lowered", 3000, "HIGH"),
        ("rising", 3001, "CRITICAL"),
        ("steady", 2001, "HIGH"),
    ]


def test_late_orders_are_counted_in_their_event_time_window(shop, streams):
    def make_order(event_time: str) -> tuple:
        return None, None, event_time, [("A", 2, 1.0)], "any"

    shop.add(
        "pos_orders",
        make_order("2026-03-08T02:10:00"),
        make_order("2026-03-08T23:00:00"),
    )
    orders.hourly_traffic(streams)
    delete_last_commit(shop)
    shop.add("pos_orders", make_order("2026-03-08T02:59:59"))
    assert collect_sorted_rows(orders.hourly_traffic(streams)) == [
        (None, dt.datetime(2026, 3, 8, 2), 2, 4),
        (None, dt.datetime(2026, 3, 8, 23), 1, 2),
    ]


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_current_stock_uses_latest_snapshot_per_warehouse(
    shop, streams, settings, adaptive
):
    settings({"spark.sql.adaptive.enabled": adaptive})
    for warehouse in ("continued", "replaced", "late", "emptied"):
        shop.count(TUE, warehouse, A=1, B=1)
    stock.current_stock(streams)
    shop.count(TUE, "continued", A=10)
    shop.count(WED, "replaced", B=5)
    shop.count(MON, "late", A=7, C=7)
    shop.count(WED, "emptied")
    stock.current_stock(streams)
    delete_last_commit(shop)
    shop.count(TUE, "emptied", A=3)
    assert collect_sorted_rows(stock.current_stock(streams)) == [
        ("continued", "A", TUE, 11),
        ("continued", "B", TUE, 1),
        ("late", "A", TUE, 1),
        ("late", "B", TUE, 1),
        ("replaced", "B", WED, 5),
    ]


def test_findings_are_recorded_once_per_file(shop, streams):
    shop.receive(f"pos_1_{MON}.json", make_order_json(A=0, B=0))
    files.validate_arrivals(streams)
    delete_last_commit(shop)
    shop.receive(f"pos_2_{MON}.json", make_order_json())
    assert collect_sorted_rows(files.validate_arrivals(streams)) == [
        ("orders", MON, 2, 1, 2, 1, False)
    ]
    assert shop.lake.arrival_findings.read().count() == 3


def test_plan_updates_incrementally_as_files_arrive(shop, streams):
    def run_plan() -> list:
        return collect_sorted_rows(
            files.incremental_plan(streams), "business_date", "order_quantity"
        )

    shop.supplier()
    shop.product("A")
    shop.receive_day(MON, A=5)
    shop.receive_day(TUE, A=6)
    shop.receive(f"pos_1_{WED}.json", make_order_json(A=7))
    assert run_plan() == [(MON, 5), (TUE, 6)]
    monday_files = shop.files(f"output/orders/business_date={MON}")

    shop.receive(f"wh_2_{TUE}.csv", "")
    shop.receive(f"wh_1_{WED}.csv", make_stock_csv(A=3))
    assert run_plan() == [(MON, 5), (WED, 4)]
    delete_last_commit(shop)
    assert run_plan() == [(MON, 5), (WED, 4)]
    assert shop.lake.orders.partitions() == [MON, WED]
    assert shop.files(f"output/orders/business_date={MON}") == monday_files
    assert shop.lake.planned_files.read().count() == 7

    files_before = shop.files("output")
    run_plan()
    assert shop.files("output") == files_before


def test_late_file_updates_plan_for_archived_date(shop, streams):
    shop.product("A")
    shop.receive_day(MON, A=5)
    files.incremental_plan(streams)
    archive_valid_dates(shop.inputs, shop.lake)
    shop.receive(f"pos_2_{MON}.json", make_order_json(A=2))
    assert collect_sorted_rows(files.incremental_plan(streams), "order_quantity") == [
        (7,)
    ]


def test_each_file_is_stored_and_parsed_once_across_batches(shop, monkeypatch):
    parsed_files = []
    original_file_sums = files.file_sums

    def spy_file_sums(batch_df):
        parsed_files.extend(collect_sorted_rows(batch_df, "file_name"))
        return original_file_sums(batch_df)

    monkeypatch.setattr(files, "file_sums", spy_file_sums)
    existing_files = [("stock", f"wh_1_{MON}.csv", MON, NOON, make_stock_csv(A=1))]
    shop.lake.raw.upsert(
        shop.spark.createDataFrame(existing_files, STORED_FILE_SCHEMA), FILE_KEY, [MON]
    )
    shop.product("A")
    for store in range(3):
        shop.receive(f"pos_{store}_{MON}.json", make_order_json(A=5))
    plan_df = files.incremental_plan(Streams(shop.inputs, shop.lake, files_per_batch=1))
    assert collect_sorted_rows(plan_df, "order_quantity") == [(14,)]
    assert (
        sorted(parsed_files) == collect_sorted_rows(shop.lake.raw.read(), "file_name")
        and len(parsed_files) == 4
    )
    assert not [
        path for path in shop.lake_path.glob("**/_superseded/**/*") if path.is_file()
    ]


def test_batch_is_listed_once_and_file_sums_are_pruned_by_feed(
    shop, streams, executed_plans
):
    shop.product("A")
    shop.receive_day(MON, A=5)
    plans = executed_plans(lambda: files.incremental_plan(streams))
    plan_trees = (re.split("Initial Plan|\n\n", plan)[0] for plan in plans)
    batch_scans = [
        count for tree in plan_trees if (count := tree.count("InMemoryTableScan"))
    ]
    # One listing query per feed, then one query to parse both feeds and one to store both.
    assert batch_scans == [1, 1, 2, 2]
    [replenishment_query_plan] = (
        plan for plan in plans if "replenishment_rules" in plan
    )
    assert set(
        re.findall(r"PartitionFilters: .*feed#\d+ = (\w+)", replenishment_query_plan)
    ) == {"orders", "stock"}


def test_plan_includes_duplicate_files_and_ignores_misnamed_files_and_null_skus(
    shop, streams
):
    shop.product("A")
    shop.receive("pos_1_final.json", make_order_json(A=100))
    shop.add("order_files", (None, NOON, make_order_json(A=100)))
    assert collect_sorted_rows(files.incremental_plan(streams)) == []
    assert shop.lake.planned_files.partitions() == []
    shop.receive_day(MON, A=5)
    shop.receive(f"pos_1_{MON}.json", make_order_json(A=5))
    shop.receive(f"pos_2_{MON}.json", make_order_json(A=7).replace('"A"', "null"))
    shop.add("order_files", (f"pos_1_{TUE}.json", None, None))
    assert collect_sorted_rows(
        files.incremental_plan(streams), "business_date", "total_demand"
    ) == [(MON, 10)]
    assert collect_sorted_rows(shop.lake.planned_files.read(), "business_date") == [
        (MON,)
    ] * 4 + [(TUE,)]


def test_resumes_from_legacy_file_sums_not_partitioned_by_feed(
    shop, streams, monkeypatch
):
    shop.product("A")
    shop.receive_day(MON, A=5)
    legacy_lake = streams.rolling_lake()
    legacy_lake.file_sums = legacy_lake.table(
        "tables/file_sums", legacy_lake.file_sums.schema
    )
    with monkeypatch.context() as patch:
        patch.setattr(Streams, "rolling_lake", lambda _: legacy_lake)
        files.incremental_plan(streams)
    shop.receive(f"pos_2_{MON}.json", make_order_json(A=2))
    assert collect_sorted_rows(files.incremental_plan(streams), "order_quantity") == [
        (7,)
    ]


def test_stock_batch_rewrites_only_affected_warehouses(shop, streams):
    for warehouse in range(40):
        shop.count(MON, f"W{warehouse}", A=1)
    stock.current_stock(streams)
    files_before = shop.files("tables/current_stock")
    shop.count(TUE, "W7", A=2)
    stock.current_stock(streams)
    assert len(files_before.items() & shop.files("tables/current_stock").items()) == 39


def test_file_corrected_by_another_job_is_reaggregated(shop, streams):
    shop.product("A")
    shop.receive_day(MON, A=5)
    files.incremental_plan(streams)
    corrected_files = [
        ("stock", f"wh_1_{MON}.csv", MON, NOON + dt.timedelta(1), make_stock_csv(A=4))
    ]
    shop.lake.raw.upsert(
        shop.spark.createDataFrame(corrected_files, STORED_FILE_SCHEMA), FILE_KEY, [MON]
    )
    shop.receive(f"pos_2_{MON}.json", make_order_json(A=2))
    assert collect_sorted_rows(files.incremental_plan(streams), "order_quantity") == [
        (3,)
    ]
