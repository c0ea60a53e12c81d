"""Replenishment plan queries over the loaded history, including reports and plan variants."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import replenishment
from shelfline.operators.replenishment import PLAN_KEY
from shelfline.plans.planning import plan_from_history
from shelfline.sinks.lake import Lake
from shelfline.sources.inputs import Inputs


def history_plan(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    """Return the full-history plan as a lazy DataFrame, with any ``extra`` master data columns."""
    inputs = Inputs(spark, folder)
    return replenishment.plan_history(
        inputs.orders(), inputs.stock(), inputs.master(), *extra
    )


def replenishment_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily reorder quantities per SKU and supplier, and save the plan by date."""
    return plan_from_history(Inputs(spark, folder), Lake.scratch(spark)).rows


def top_reorders(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the largest reorders per day."""
    return replenishment.largest_reorders(history_plan(spark, folder), count)


def trailing_week_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Build the plan from rolling seven-day demand and each day's stock."""
    inputs = Inputs(spark, folder)
    qty_cols = [
        "total_demand",
        "available_stock",
        "net_demand",
        "cases_needed",
        "order_quantity",
    ]
    plan = replenishment.plan_trailing_days(
        inputs.orders(), inputs.stock(), inputs.master()
    )
    return plan.select(*PLAN_KEY, "supplier_id", *qty_cols)


def moq_multiple_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Build the plan for suppliers that sell only in multiples of the minimum order quantity."""
    return replenishment.round_to_moq_multiples(history_plan(spark, folder))


def line_priorities(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each plan line a priority based on its stock cover and size."""
    lines = replenishment.with_line_priority(history_plan(spark, folder))
    return lines.select(
        *PLAN_KEY, "total_demand", "available_stock", "order_quantity", "priority"
    )


def plan_net_of_open_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Deduct open orders from the plan to avoid reordering for the same shortage."""
    return replenishment.deduct_open_orders(
        history_plan(spark, folder, "lead_time_days")
    )


def unsold_below_safety(spark: SparkSession, folder: str) -> DataFrame:
    """Find products below safety stock that the plan omits because they had no sales that day."""
    inputs = Inputs(spark, folder)
    return replenishment.find_unsold_below_safety_stock(
        inputs.orders(), inputs.stock(), inputs.master()
    )
