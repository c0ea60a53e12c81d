"""Tests for raw file directories, JDBC master data, SQL views and the shared folder."""

import os
from types import SimpleNamespace

import pytest

from shelfline.queries import master
from shelfline.schemas import MASTER_TABLES
from shelfline.session import new_scratch_path, get_shared_folder
from shelfline.sinks.lake import Lake
from shelfline.sources import views
from shelfline.sources.database import SETTING_PREFIX
from shelfline.sources.inputs import Inputs
from shelfline.streaming.files import validate_arrivals
from shelfline.streaming.runner import Streams
from tests.shop import MON, TUE, make_order_json, collect_sorted_rows, make_stock_csv


@pytest.fixture
def loose(tmp_path):
    contents = {
        f"orders/pos_1_{MON}.json": make_order_json(A=1),
        f"orders/{TUE}/pos é+%41_{TUE}.json": make_order_json(A=2),
        f"orders/{TUE}/pos é+%42_{TUE}.json": "",
        f"stock/{MON}/wh_1_{MON}.csv": make_stock_csv(A=3),
    }
    for name, content in contents.items():
        path = tmp_path / "loose/raw" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content)
    return tmp_path / "loose"


def test_raw_file_stream_processes_each_empty_file_once(spark, loose):
    runner = Streams(Inputs(spark, str(loose)), Lake.scratch(spark))
    validate_arrivals(runner)
    (loose / f"raw/stock/wh_2_{MON}.csv").touch()
    assert collect_sorted_rows(
        validate_arrivals(runner), "feed", "business_date", "files_checked"
    ) == [
        ("orders", MON, 1),
        ("orders", TUE, 2),
        ("stock", MON, 2),
    ]
    assert collect_sorted_rows(runner.lake.arrival_findings.read(), "feed") == [
        ("orders",),
        ("stock",),
    ]


def test_reads_only_files_for_requested_dates(spark, loose):
    input_files = Inputs(spark, str(loose)).inbox(dates=[MON]).inputFiles()
    assert len(input_files) == 2 and all(str(MON) in path for path in input_files)


def test_reads_master_data_from_configured_database(shop, spark, settings, tmp_path):
    shop.supplier()
    shop.product("A", 6, moq=12, safety=3)
    shop.product("B", supplier=None)
    expected = collect_sorted_rows(shop.run(master.master_data))

    # Derby runs embedded and in memory, so it needs no server or port.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:master;create=true"
    for name in MASTER_TABLES:
        df = shop.inputs.table(name).coalesce(1)
        column_types = ", ".join(
            f"{c} VARCHAR(99)" for c, dtype in df.dtypes if dtype == "string"
        )
        df.fillna("").write.option("createTableColumnTypes", column_types).jdbc(
            url, name
        )
    partition_options = {
        "partitionColumn": "rule_id",
        "lowerBound": 0,
        "upperBound": 9,
        "numPartitions": 3,
    }
    settings({f"{SETTING_PREFIX}url": url})
    settings(
        {
            f"{SETTING_PREFIX}replenishment_rules.{key}": v
            for key, v in partition_options.items()
        }
    )

    missing_path = str(tmp_path / "no tables")
    assert collect_sorted_rows(master.master_data(spark, missing_path)) == expected
    assert Inputs(spark, missing_path).master().rules.rdd.getNumPartitions() == 3


def test_product_sourcing_applies_category_filter_and_limit(shop):
    shop.supplier()
    for sku, category in {"C": "Tea", "B": "Tea", "A": "Milk"}.items():
        shop.product(sku, category=category)
    assert collect_sorted_rows(
        shop.run(master.product_sourcing, "Tea", 1), "product_id"
    ) == [("B",)]


def test_register_all_replaces_existing_views(shop, spark):
    views.register_all(shop.inputs)
    shop.product("A")
    shop.sell(MON, A=5)
    shop.count(MON, A=2)
    shop.receive_day(TUE, A=9)
    views.register_all(shop.inputs)
    assert collect_sorted_rows(
        spark.table("net_demand_calculation"), "date", "net_demand"
    ) == [(str(MON), 3)]
    pending_orders_sql = """
        SELECT product_name, quantity
        FROM (SELECT inline(items) FROM inbox_orders) JOIN products ON product_id = sku
    """
    assert collect_sorted_rows(spark.sql(pending_orders_sql)) == [("Product A", 9)]


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
