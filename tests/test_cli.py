"""Tests for CLI date arguments, options and exit codes."""

import pytest

from shelfline.cli import main
from shelfline.sinks.lake import Lake
from tests.shop import MON, TUE, WED, make_order_json, collect_sorted_rows


@pytest.fixture
def run(shop):
    shop.supplier()
    shop.product("A")

    def run_cli(*args: object) -> int:
        return main(
            [*map(str, args), "--base", str(shop.base), "--lake", str(shop.lake_path)]
        )

    return run_cli


def test_daily_check_only_and_skip_validation_options(shop, run):
    shop.receive_day(MON, A=5, B=0)
    assert run("daily", "--as-of", TUE, "--check-only") == 0
    assert run("daily", "--range", MON, TUE, "--check-only") == 1
    assert not shop.lake_path.exists()
    assert run("validate") == 1
    assert run("daily", "--date", MON) == 1
    assert run("daily", "--date", MON, "--skip-validation") == 0
    assert shop.lake.orders.partitions() == [MON]


def test_publish_includes_daily_run_findings(shop, run, tmp_path):
    shop.receive_day(MON, A=5)
    shop.receive(f"pos_2_{MON}.json", make_order_json())
    assert run("daily", "--date", MON) == 0
    assert (
        run(
            "publish",
            "--range",
            MON,
            TUE,
            "--only",
            "publish",
            "--to",
            tmp_path / "out",
        )
        == 1
    )
    target_lake = Lake(shop.spark, str(tmp_path / "out"))
    assert target_lake.orders.partitions() == [MON]
    assert collect_sorted_rows(target_lake.findings.read(), "rule") == [
        ("empty_items",)
    ]


def test_replay_uses_lookback_window_and_fails_if_any_date_fails(shop, run, capsys):
    shop.receive_day(MON, A=5)
    shop.receive_day(WED, A=5)
    assert run("replay", "--days", 2, "--as-of", WED) == 1
    assert "1 of 2 days succeeded" in capsys.readouterr().out
    assert shop.lake.plans.partitions() == [MON]


def test_runs_stages_individually(shop, run):
    shop.receive_day(MON, A=5)
    assert run("export-orders", "--date", MON) == 1
    assert run("nightly", "--stage", "sources", "--date", MON, TUE) == 1
    assert run("nightly", "--stage", "sources", "--date", MON) == 0
    assert run("plan", "--all-dates") == 0
    assert run("export-orders", "--date", MON, "--supplier", "Acme") == 0
    assert run("report-exceptions", "--date", MON) == 1
    assert shop.files("output/orders") and shop.files("logs/exceptions")
    assert run("report-exceptions", "--date", MON, "--critical-stock-ratio", 0) == 0


def test_merge_and_query_require_only_raw_files(spark, tmp_path):
    orders_dir = tmp_path / "raw/orders"
    orders_dir.mkdir(parents=True)
    (orders_dir / f"pos_1_{MON}.json").write_text(make_order_json(A=5))
    path_args = ["--base", str(tmp_path), "--lake", str(tmp_path / "elsewhere")]
    assert main(["merge", "orders", *path_args]) == 0
    assert (
        main(["query", "demand_by_sku", "--save", str(tmp_path / "result"), *path_args])
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        (MON, "A", 5, 1, 1)
    ]


def test_plan_from_lake_reads_archived_files(shop, run):
    shop.receive_day(MON, A=5)
    assert run("land") == run("archive", "--date", MON) == 0
    shop.receive(f"pos_2_{MON}.json", make_order_json(A=100))
    assert run("plan", "--date", MON, "--from-lake") == 0
    assert collect_sorted_rows(shop.lake.plans.read(), "order_quantity") == [(5,)]


def test_query_and_sql_commands(shop, run, tmp_path, capsys):
    assert run("query", "product_sourcing", "--save", tmp_path / "result") == 0
    assert collect_sorted_rows(
        shop.spark.read.parquet(str(tmp_path / "result")), "product_id"
    ) == [("A",)]
    assert run("sql", "SELECT upper(supplier_name) FROM suppliers") == 0
    assert "ACME" in capsys.readouterr().out
