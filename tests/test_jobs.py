"""Tests for batch job reruns, restarts and failures. The malformed input files are synthetic."""

import datetime as dt

import pytest

from shelfline.plans import catalog, daily, outputs, publishing, validation, zones
from shelfline.plans.corrections import reprocess_corrections
from shelfline.plans.loading import merge_history, upsert_rules
from shelfline.plans.nightly import NightlyRun
from shelfline.plans.planning import (
    MissingPlanError,
    plan_from_files,
    plan_from_history,
)
from shelfline.schemas import FILE_KEY, ORDERS
from shelfline.sinks import documents
from shelfline.sinks.lake import Lake
from shelfline.sources.inputs import Inputs
from tests.shop import (
    MON,
    NOON,
    THU,
    TUE,
    WED,
    make_order_json,
    collect_sorted_rows,
    make_stock_csv,
)


@pytest.fixture(autouse=True)
def catalogue(shop):
    shop.supplier()
    shop.product("A")


def read_outputs_for_day(shop, day) -> dict:
    output_files = {**shop.files("output"), **shop.files("logs/exceptions")}
    return {path: content for path, content in output_files.items() if str(day) in path}


def fail(*_):
    raise OSError("disk full")


def test_daily_rerun_preserves_other_dates_and_clears_failed_date_outputs(shop):
    shop.receive_day(MON, A=5)
    shop.receive_day(TUE, A=7)
    first_run_df = daily.run_daily(shop.inputs, shop.lake)
    assert collect_sorted_rows(first_run_df, "status", "plan_units") == [
        ("SUCCESS", 5),
        ("SUCCESS", 7),
    ]
    monday_outputs = read_outputs_for_day(shop, MON)
    assert len(monday_outputs) == len(read_outputs_for_day(shop, TUE)) == 4

    shop.receive(f"pos_2_{TUE}.json", make_order_json(A=0))
    rerun_df = daily.run_daily(shop.inputs, shop.lake, [TUE, WED])
    stage_columns = ("stages.validation", "stages.export")
    assert collect_sorted_rows(
        rerun_df, "status", "errors", "plan_units", *stage_columns
    ) == [
        ("INVALID", 1, None, "FAILED", "SKIPPED"),
        ("MISSING_INPUT", 0, None, "SUCCESS", "SKIPPED"),
    ]
    assert collect_sorted_rows(shop.lake.findings.read(), "rule") == [
        ("invalid_quantity",)
    ]
    assert (read_outputs_for_day(shop, MON), read_outputs_for_day(shop, TUE)) == (
        monday_outputs,
        {},
    )


def test_stage_failure_is_recorded_and_leaves_nothing_to_publish(shop, monkeypatch):
    shop.receive_day(MON, A=500)
    daily.run_daily(shop.inputs, shop.lake)
    shop.receive(f"wh_2_{MON}.csv", make_stock_csv(A=495))
    monkeypatch.setattr(documents, "write_orders", fail)
    with pytest.raises(OSError):
        daily.run_daily(shop.inputs, shop.lake)
    summary_df = shop.lake.run_summaries.read()
    assert collect_sorted_rows(
        summary_df, "status", "stages.export", "stages.exceptions"
    ) == [("FAILED", "FAILED", "SUCCESS")]
    assert read_outputs_for_day(shop, MON) == {}
    assert publishing.publish(shop.lake, Lake.scratch(shop.spark)) == []


def test_publish_requires_full_export_and_report_for_current_plan(shop):
    shop.supplier("SUP-002", "Other")
    shop.product("B", supplier="SUP-002")
    shop.receive_day(MON, A=5, B=5)
    target_lake = Lake.scratch(shop.spark)
    plan = plan_from_files(shop.inputs, shop.lake)
    outputs.report_exceptions(shop.lake, plan)
    outputs.export_one_supplier(
        shop.lake, plan, shop.inputs.master().suppliers, "Other"
    )
    assert publishing.publish(shop.lake, target_lake) == []

    outputs.export_orders(shop.lake, plan)
    assert outputs.get_completed_dates(shop.lake) == [MON]
    plan_from_files(shop.inputs, shop.lake)
    assert (
        publishing.publish(shop.lake, target_lake) == []
        and not target_lake.root.exists()
    )


def test_replay_skips_validation_and_preserves_failed_date_outputs(shop):
    shop.receive_day(MON, A=5, B=-1)
    shop.receive_day(WED, A=7)
    daily.replay(shop.inputs, shop.lake, [WED])
    wednesday_outputs = read_outputs_for_day(shop, WED)
    shop.receive(f"wh_2_{WED}.csv", "")
    assert collect_sorted_rows(
        daily.replay(shop.inputs, shop.lake), "business_date", "status"
    ) == [
        (MON, "SUCCESS"),
        (TUE, "MISSING_INPUT"),
        (WED, "UNREADABLE"),
    ]
    assert wednesday_outputs and read_outputs_for_day(shop, WED) == wednesday_outputs


def test_load_failures_report_reason_per_date(shop):
    shop.receive_day(MON, A=5)
    shop.receive(f"pos_2_{MON}.json", "[")
    shop.receive(f"pos_1_{TUE}.json", "[]")
    shop.receive_day(WED, A=5)
    assert plan_from_files(shop.inputs, shop.lake, [MON, TUE]).failures == {
        MON: f"pos_2_{MON}.json is unreadable",
        TUE: "1 order and 0 stock files",
    }
    assert shop.lake.plans.partitions() == []


def test_failed_nightly_stage_is_isolated_and_can_be_retried(shop, monkeypatch, caplog):
    shop.receive_day(MON, A=5, **dict.fromkeys("BCDEFGH", 0))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(documents, "write_orders", fail)
        NightlyRun(shop.inputs, shop.lake).run()
    assert caplog.text.count("Quality error") == 5
    assert shop.files("logs/exceptions") and not shop.files("output/orders")

    retry_run = NightlyRun(shop.inputs, shop.lake, [MON])
    assert collect_sorted_rows(retry_run.records["summary"].read(), "status") == [
        ("FAILED",)
    ]
    retry_run.export()
    retry_run.export()
    assert len(shop.files("output/orders")) == 1
    assert collect_sorted_rows(retry_run.summary()) == [
        (MON, 1, 1, False, "SUCCESS", 8, 5, 0, 1, 1, 1)
    ]


def test_rebuild_requires_only_saved_plan(shop, tmp_path):
    shop.sell(MON, A=5)
    shop.count(MON)
    plan_from_history(shop.inputs, shop.lake)
    missing_inputs = Inputs(shop.spark, str(tmp_path / "absent"))
    metrics_df = outputs.rebuild_outputs(
        missing_inputs, shop.lake, [MON], skip_demand=True
    )
    assert (
        collect_sorted_rows(metrics_df, "exported_units") == [(5,)]
        and len(read_outputs_for_day(shop, MON)) == 4
    )
    with pytest.raises(MissingPlanError):
        outputs.rebuild_outputs(missing_inputs, shop.lake, [TUE], skip_demand=True)


def test_only_fully_computed_dates_are_published(shop, tmp_path, monkeypatch):
    for day in (MON, TUE):
        shop.sell(day, A=5)
        shop.count(day)
    staging_lake = Lake(shop.spark, str(tmp_path / "work 100%"))
    publishing.compute_outputs(shop.inputs, staging_lake, [MON, TUE, WED])
    assert publishing.publish(staging_lake, shop.lake, [MON, TUE, WED]) == [MON, TUE]
    published_files = shop.files("")
    assert len(published_files) == 8

    shop.sell(TUE, A=1)
    monkeypatch.setattr(documents, "write_orders", fail)
    with pytest.raises(OSError):
        publishing.compute_outputs(shop.inputs, staging_lake, [TUE])
    assert publishing.publish(staging_lake, shop.lake) == [MON]
    assert shop.files("") == published_files


def test_corrections_remove_stale_orders_and_are_idempotent(shop):
    for day in (MON, TUE):
        shop.sell(day, A=5)
        shop.count(day)
    publishing.compute_outputs(shop.inputs, shop.lake)
    monday_outputs = read_outputs_for_day(shop, MON)
    shop.receive(f"wh_1_{TUE}.csv", make_stock_csv(A=9))
    shop.receive(f"pos_1_{MON}.json", "[")
    shop.receive_day(THU, A=1)

    changes_df = reprocess_corrections(shop.inputs, shop.lake)
    assert collect_sorted_rows(changes_df) == [(TUE, "A", 1, "REMOVED", 5, None)]
    assert not shop.files(f"output/orders/business_date={TUE}")
    assert read_outputs_for_day(shop, MON) == monday_outputs
    assert collect_sorted_rows(reprocess_corrections(shop.inputs, shop.lake)) == []
    assert collect_sorted_rows(shop.lake.processed.read(), "content") == [
        (make_stock_csv(A=9),)
    ]
    assert collect_sorted_rows(shop.inputs.archive(), "file_name") == [
        (f"wh_1_{TUE}.csv",)
    ]


def test_merge_rewrites_only_partitions_with_readable_incoming_files(shop):
    shop.sell(MON, A=1)
    shop.sell(TUE, A=2)
    shop.add("pos_orders", ("kept", "P2", None, [("A", 3, 1.0)], f"pos_2_{TUE}.json"))
    shop.add("pos_orders", ("undated", "P2", None, [("A", 4, 1.0)], "pos_2_final.json"))
    shop.receive(f"pos_1_{TUE}.json", make_order_json(A=20))
    shop.receive(f"pos_1_{MON}.json", "not json")
    merge_history(shop.inputs, shop.lake, ORDERS)
    monday_files = shop.files(f"tables/pos_orders/business_date={MON}")
    merge_history(shop.inputs, shop.lake, ORDERS)

    assert (
        monday_files
        and shop.files(f"tables/pos_orders/business_date={MON}") == monday_files
    )
    assert collect_sorted_rows(shop.inputs.history(ORDERS), "items.quantity") == [
        ([n],) for n in (1, 3, 4, 20)
    ]
    assert collect_sorted_rows(shop.inputs.orders([TUE, WED]), "items.quantity") == [
        ([3],),
        ([20],),
    ]
    unreadable_df = shop.lake.unreadable_files(ORDERS).latest()
    assert collect_sorted_rows(unreadable_df, "file_name") == [(f"pos_1_{MON}.json",)]


def test_reads_return_last_committed_rows_after_interrupted_merge(shop):
    shop.sell(MON, A=1)
    shop.receive(f"pos_2_{MON}.json", make_order_json(A=100))
    merge_history(shop.inputs, shop.lake, ORDERS)
    # Simulate a merge interrupted after the first of its two renames.
    shop.lake.history(ORDERS).supersede(f"business_date={MON}")
    for dates in ([MON], None):
        assert collect_sorted_rows(shop.inputs.orders(dates), "items.quantity") == [
            ([1],),
            ([100],),
        ]


def test_upsert_rules_is_idempotent_and_quarantines_invalid_changes(shop):
    shop.supplier("SUP-002")
    shop.add(
        "rule_changes",
        (1, NOON, "A", "SUP-002", 5, 5),
        (2, NOON, "A", "SUP-002", None, None),
        (3, NOON, "a", None, 1, 1),
    )
    for _ in range(2):
        upsert_rules(shop.inputs, shop.lake)
        rules_df = shop.inputs.master().rules
        assert collect_sorted_rows(rules_df) == [
            (1, "A", "SUP-001", 1, 0),
            (2, "A", "SUP-002", 1, 0),
        ]
    assert collect_sorted_rows(
        shop.lake.rejected_changes.latest(), "change_id", "broken_constraint"
    ) == [(3, "unknown_product,unknown_supplier")]


def test_land_files_upserts_by_file_name(shop, tmp_path):
    shop.receive_day(MON, A=1)
    for _ in range(2):
        zones.land_files(shop.inputs, shop.lake)
    assert len(list(shop.lake_path.glob("raw/**/*.parquet"))) == 2
    stock_dir = tmp_path / "later/raw/stock"
    stock_dir.mkdir(parents=True)
    (stock_dir / f"wh_1_{MON}.csv").write_bytes("é\r\n".encode())
    (stock_dir / "wh_1_final.csv").write_text("x")
    report_df = zones.land_files(Inputs(shop.spark, str(tmp_path / "later")), shop.lake)
    assert collect_sorted_rows(report_df, "status", "landed_bytes") == [
        ("LANDED", 4),
        ("SKIPPED", None),
    ]
    assert collect_sorted_rows(shop.lake.raw.read(), "content") == [
        (make_order_json(A=1),),
        ("é\r\n",),
    ]


def test_archiving_resumes_after_failure_and_includes_late_arriving_files(
    shop, monkeypatch
):
    shop.receive_day(MON, A=1)
    shop.receive_day(TUE, A=-1)
    shop.receive(f"pos_2_{MON}.json.tmp", "[")
    zones.land_files(shop.inputs, shop.lake)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(zones, "archive_listing", fail)
        zones.archive_valid_dates(shop.inputs, shop.lake)
    zones.archive_valid_dates(shop.inputs, shop.lake)

    late_file = f"pos_3_{MON}.json"
    shop.receive(late_file, "[]")
    shop.lake.raw.upsert(
        shop.inputs.inbox().filter(f"file_name = '{late_file}'"), FILE_KEY, [MON]
    )
    listing_df = zones.archive_valid_dates(shop.inputs, shop.lake)
    expected_files = [(f"pos_1_{MON}.json",), (late_file,), (f"wh_1_{MON}.csv",)]
    assert collect_sorted_rows(listing_df, "file_name") == expected_files
    assert (
        collect_sorted_rows(shop.lake.processed.read(), "file_name") == expected_files
    )
    assert collect_sorted_rows(shop.lake.raw.read(), "file_name") == [
        (f"pos_1_{TUE}.json",),
        (f"pos_2_{MON}.json.tmp",),
        (f"wh_1_{TUE}.csv",),
    ]


def test_empty_feed_fails_validation(shop):
    shop.receive(f"pos_1_{MON}.json", "[]")
    assert validation.check_sources(shop.inputs, shop.lake).empty_feeds == ["stock"]
    assert validation.check_readiness(shop.inputs) == [f"no stock file for {MON}"]
    result_df = validation.validate_feeds(shop.inputs, shop.lake, run_date=THU)
    assert collect_sorted_rows(result_df, "errors", "passed") == [(1, False)]
    findings_df = shop.lake.quality_findings.read()
    assert collect_sorted_rows(findings_df, "run_date", "feed", "rule") == [
        (THU, "stock", "no_files")
    ]


def test_catalog_is_shared_across_sessions_and_backed_by_lake(shop):
    shop.sell(MON, A=5)
    shop.count(MON, A=2)
    for _ in range(2):
        catalog.register(shop.inputs, shop.lake, "analysts")
    other_session = shop.spark.newSession()
    other_session.sql("INSERT INTO analysts.orders SELECT * FROM analysts.orders")
    net_demand_df = other_session.table("analysts.net_demand_calculation")
    assert collect_sorted_rows(net_demand_df, "product_name", "net_demand") == [
        ("Product A", 8)
    ]
    other_session.sql("DROP SCHEMA analysts CASCADE")
    assert shop.inputs.orders().count() == 2
