"""Daily demand and stock aggregates per SKU, used as inputs to planning.

Every fact table is aggregated here before any join. Map-side partial aggregation limits skew: even
a SKU on a third of all order lines produces only one row per date from each task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.quantities import total
from shelfline.operators.frames import union_all


def order_lines(orders: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode orders to one row per item, with ``sku`` and ``quantity`` (null for a null item)."""
    return orders.select(*keep_cols, F.inline("items")).drop("price")


def daily_demand(orders: DataFrame) -> DataFrame:
    """Sum units sold and count order lines per ``business_date`` and non-null ``sku``."""
    return (
        order_lines(orders, "business_date")
        .filter(F.col("sku").isNotNull())
        .groupBy("business_date", "sku")
        .agg(total("quantity").alias("total_demand"), F.count("*").alias("line_count"))
    )


def daily_stock(stock: DataFrame) -> DataFrame:
    """Sum units on hand and count warehouses per ``business_date`` and non-null ``sku``."""
    return (
        stock.filter(F.col("sku").isNotNull())
        .groupBy("business_date", "sku")
        .agg(
            total("quantity_on_hand").alias("available_stock"),
            F.count_distinct("warehouse_id").alias("warehouse_count"),
        )
    )


def daily_balance(lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Aggregate demand and stock per SKU and date in either input, with one shuffle and no join.

    The ``sold`` and ``counted`` flags distinguish missing data from a total of 0.
    """
    combined_df = union_all(
        [
            lines.select(
                "business_date", "sku", "quantity", F.lit(True).alias("is_sale")
            ),
            stock.select(
                "business_date",
                "sku",
                "quantity_on_hand",
                F.lit(False).alias("is_sale"),
            ),
        ]
    )
    return (
        combined_df.filter(F.col("sku").isNotNull())
        .groupBy("business_date", "sku")
        .agg(
            total("quantity").alias("total_demand"),
            total("quantity_on_hand").alias("available_stock"),
            F.bool_or("is_sale").alias("sold"),
            F.bool_or(~F.col("is_sale")).alias("counted"),
        )
    )


def daily_balance_from_orders(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Compute ``daily_balance`` from dated orders with nested items."""
    return daily_balance(order_lines(orders, "business_date"), stock)
