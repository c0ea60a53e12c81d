"""Purchase order queries over the loaded history."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import purchase_orders
from shelfline.operators.purchase_orders import ORDER_KEY, TOTAL_COLUMNS
from shelfline.plans.outputs import export_one_supplier, export_orders
from shelfline.plans.planning import compute_plan_from_history
from shelfline.queries.planning import history_plan
from shelfline.sinks.lake import Lake
from shelfline.sources.inputs import Inputs


def export_supplier_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Write one purchase order per supplier and day, and return them with their lines nested."""
    export = export_orders(
        Lake.scratch(spark), compute_plan_from_history(Inputs(spark, folder))
    )
    return export.orders.nested()


def single_supplier_orders(
    spark: SparkSession, folder: str, supplier_name: str = "Zelquorin Trading"
) -> DataFrame:
    """Write the purchase orders for one supplier and return their headers."""
    inputs = Inputs(spark, folder)
    lake = Lake.scratch(spark)
    plan = compute_plan_from_history(inputs)
    headers = export_one_supplier(lake, plan, inputs.master().suppliers, supplier_name)
    return headers.select(*ORDER_KEY, "order_id", "priority", *TOTAL_COLUMNS)


def purchase_order_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return all purchase order headers: IDs, dates, priorities and totals, without line items."""
    return purchase_orders.build_order_headers(history_plan(spark, folder))


def purchase_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return all purchase order lines as a flat table, numbered within each order."""
    return purchase_orders.flat_orders(history_plan(spark, folder))


def export_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile daily exports with the plan: exported and skipped totals, orders by priority."""
    return purchase_orders.export_summary(history_plan(spark, folder))


def supplier_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the line count and units to order per supplier name and day."""
    return purchase_orders.supplier_totals(history_plan(spark, folder))


def lead_time_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's expected delivery date based on its supplier's lead time."""
    return purchase_orders.expected_deliveries(
        history_plan(spark, folder, "lead_time_days")
    )


def order_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's value at list prices, flagging orders that need manager approval."""
    return purchase_orders.order_values(history_plan(spark, folder, "price"))
