"""Streaming jobs, each of which runs until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.quantities import item_count, item_units
from shelfline.sinks.lake import Lake
from shelfline.sources.inputs import Inputs
from shelfline.streaming import files, orders, stock
from shelfline.streaming.runner import Streams


def stream_incremental_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Update the plan incrementally, recomputing only the dates that receive new files."""
    return files.incremental_plan(_create_streams(spark, folder))


def stream_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate incoming files and maintain a validation result per feed and day."""
    return files.validate_arrivals(_create_streams(spark, folder))


def stream_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten incoming orders into a table of order lines by date."""
    return orders.flatten_orders(_create_streams(spark, folder))


def stream_unique_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate orders, regardless of how often or how late a store resends them."""
    items = F.col("items")
    return orders.unique_orders(_create_streams(spark, folder)).select(
        "order_id",
        "pos_id",
        "timestamp",
        item_count(items).alias("line_count"),
        item_units(items).alias("units"),
    )


def stream_demand_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Raise and retract high-demand alerts as orders arrive."""
    return orders.demand_alerts(_create_streams(spark, folder))


def stream_hourly_store_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate order counts and units per store and hour of sale."""
    return orders.hourly_traffic(_create_streams(spark, folder))


def stream_current_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest snapshot for each warehouse, even if snapshots arrive out of order."""
    return stock.current_stock(_create_streams(spark, folder))


def _create_streams(spark: SparkSession, folder: str) -> Streams:
    return Streams(Inputs(spark, folder), Lake.scratch(spark))
