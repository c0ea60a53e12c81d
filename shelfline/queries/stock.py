"""Warehouse stock level queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import stock_levels
from shelfline.operators.demand import daily_stock
from shelfline.sources.inputs import Inputs


def stock_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily stock per SKU, summed across all warehouses."""
    return daily_stock(Inputs(spark, folder).stock())


def stock_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's stock records, numbered in warehouse and SKU order."""
    return stock_levels.stock_listing(Inputs(spark, folder).stock())


def last_known_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Return stock per SKU and day, forward-filling missing warehouse snapshots."""
    inputs = Inputs(spark, folder)
    return stock_levels.last_known_stock(inputs.orders(), inputs.stock())


def days_of_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many days each SKU's stock would last at its trailing 7-day sales rate."""
    inputs = Inputs(spark, folder)
    return stock_levels.days_of_cover(inputs.orders(), inputs.stock())


def stockout_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each SKU's periods of consecutive stockout days, with total demand per period."""
    inputs = Inputs(spark, folder)
    return stock_levels.find_stockout_periods(inputs.orders(), inputs.stock())
