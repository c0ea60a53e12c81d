"""Tests for the physical plan properties that determine how the queries scale."""

import re

import pytest

from shelfline.operators.file_quality import inspect_feed, explode_findings
from shelfline.plans.intake import Intake
from shelfline.plans.loading import merge_history
from shelfline.queries import alerts, demand, file_tracking, master, planning, stock
from shelfline.schemas import ORDERS
from tests.shop import MON, TUE


@pytest.fixture
def explain(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "query",
    [
        planning.trailing_week_plan,
        planning.plan_net_of_open_orders,
        planning.unsold_below_safety,
        alerts.run_health_bands,
        demand.smoothed_demand,
        demand.safety_stock_review,
        stock.last_known_stock,
        file_tracking.missing_daily_files,
    ],
)
def test_uses_only_equi_joins_and_no_python_udfs(shop, explain, settings, query):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas|Arrow", explain(shop.run(query))
    )


def test_product_supplier_pairs_broadcasts_suppliers_without_shuffle(
    shop, explain, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    exchanges = re.findall(
        r"\w*Exchange", explain(shop.run(master.product_supplier_pairs))
    )
    assert exchanges == ["BroadcastExchange"]


def test_raw_file_scan_reads_size_without_content(spark, tmp_path, explain):
    (tmp_path / "raw/orders").mkdir(parents=True)
    (tmp_path / "raw/orders/pos_1.json").write_text("[]")
    for query in (file_tracking.misnamed_files, file_tracking.pending_files):
        plan = explain(query(spark, str(tmp_path)))
        assert "length:bigint" in plan and "content:binary" not in plan


def test_steps_after_parsing_prune_columns_and_push_down_filters(shop, explain):
    intake = Intake.parse(shop.inputs.deliveries(), validate=True)
    assert "quantities" not in explain(intake.findings())
    assert "EqualTo(feed,orders)" in explain(intake.quantities(ORDERS, [MON]))


def test_demand_and_stock_share_one_shuffle_after_partial_aggregation(shop, explain):
    plan = explain(shop.run(alerts.exception_details))
    assert (
        len(re.findall(r"Exchange hashpartitioning\(business_date#\d+, sku", plan)) == 1
    )
    assert "partial_sum(quantity#" in plan
    assert plan.count("pos_orders.parquet") == 1


@pytest.mark.parametrize("query", [planning.history_plan, demand.daily_demand_view])
def test_prunes_unused_columns_and_nested_fields(shop, explain, query):
    [scan] = (
        line for line in explain(shop.run(query)).splitlines() if "pos_orders" in line
    )
    assert (
        "items:array<struct<sku:string,quantity:bigint>>" in scan
        and "order_id" not in scan
    )


def test_top_n_limit_is_applied_before_shuffle(shop, explain):
    assert re.search(
        r"WindowGroupLimit .* Partial", explain(shop.run(planning.top_reorders))
    )


def test_each_file_is_parsed_once(shop, explain):
    findings_df = explode_findings(
        inspect_feed(shop.inputs.checkable((ORDERS,)), ORDERS)
    )
    assert explain(findings_df).count("from_json(ArrayType") == 1


def test_date_filter_is_pushed_down_to_scan(shop, explain):
    shop.sell(MON, A=1)
    shop.sell(TUE, A=1)
    assert f"StringContains(source_file,{MON})" in explain(shop.inputs.orders([MON]))
    merge_history(shop.inputs, shop.lake, ORDERS)
    [input_file] = shop.inputs.orders([MON]).inputFiles()
    assert f"business_date={MON}" in input_file
