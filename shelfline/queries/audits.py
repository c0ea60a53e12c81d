"""Data profiling and quality checks for the loaded history."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import history_checks, metrics
from shelfline.schemas import ORDERS, STOCK
from shelfline.sources.inputs import Inputs


def input_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of orders, lines, stores, warehouses, SKUs and units."""
    inputs = Inputs(spark, folder)
    return metrics.input_profile(inputs.orders(), inputs.stock())


def strict_order_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Count unknown SKUs and invalid timestamps, quantities and prices per loaded order file."""
    inputs = Inputs(spark, folder)
    return history_checks.validate_order_history(
        inputs.history(ORDERS), inputs.products()
    )


def strict_stock_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid or stale dates, invalid quantities and unknown SKUs per loaded stock file."""
    inputs = Inputs(spark, folder)
    return history_checks.validate_stock_history(
        inputs.history(STOCK), inputs.products()
    )


def unknown_sku_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return demand the plan drops for SKUs not in the catalogue, with a likely product match."""
    inputs = Inputs(spark, folder)
    return history_checks.find_unknown_sku_demand(inputs.orders(), inputs.products())


def repeated_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate orders and the number of units by which they inflate demand."""
    return history_checks.find_duplicate_orders(Inputs(spark, folder).history(ORDERS))


def demand_dating_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between demand by file date and by sale date due to late-arriving orders."""
    return history_checks.find_demand_date_mismatches(Inputs(spark, folder).orders())
