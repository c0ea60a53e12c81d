"""Stock listings, days of cover, forward-filled snapshots and stockout periods.

Windows run over daily totals per SKU or warehouse, so each window partition has one row per date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.quantities import total
from shelfline.operators.business_dates import date_array
from shelfline.operators.demand import daily_balance_from_orders
from shelfline.operators.frames import broadcast_if_small
from shelfline.operators.ranking import add_row_number


def stock_listing(stock: DataFrame) -> DataFrame:
    """Return all stock rows, numbered within each day by warehouse, SKU and quantity."""
    columns = ["warehouse_id", "sku", "quantity"]
    # Break ties by scan order so that even many identical rows are distributed across tasks.
    stock_with_ids = stock.withColumnRenamed("quantity_on_hand", "quantity").select(
        "business_date", *columns, F.monotonically_increasing_id().alias("scanned")
    )
    ranked = add_row_number(
        stock_with_ids, ["business_date"], [*map(F.asc_nulls_last, columns), "scanned"]
    )
    return ranked.select("business_date", "position", *columns)


def last_known_stock(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Return stock per SKU on each order date, forward-filling missing warehouse snapshots.

    The as-of match uses only lists of dates. The stock rows are then equi-joined to the result.
    """
    snapshot_date = F.col("counted_on")
    day = F.col("business_date")
    quantity = F.col("quantity_on_hand")
    snapshot_keys = ["warehouse_id", "counted_on"]
    snapshots = stock.filter(F.col("warehouse_id").isNotNull()).withColumnRenamed(
        "business_date", "counted_on"
    )
    next_snapshot_date = F.lead(snapshot_date).over(
        Window.partitionBy("warehouse_id").orderBy(snapshot_date)
    )
    effective_dates = F.filter(
        "order_days",
        lambda d: (d >= snapshot_date)
        & F.coalesce(d < F.col("next_count"), F.lit(True)),
    )
    as_of_lookup = (
        snapshots.select(*snapshot_keys)
        .distinct()
        .withColumns(
            {"next_count": next_snapshot_date, "order_days": date_array(orders)}
        )
        .select(*snapshot_keys, F.explode(effective_dates).alias("business_date"))
    )
    return (
        snapshots.filter(F.col("sku").isNotNull())
        .join(broadcast_if_small(as_of_lookup), snapshot_keys)
        .groupBy(day, "sku")
        .agg(
            total(quantity).alias("available_stock"),
            total(F.when(snapshot_date < day, quantity)).alias("carried_stock"),
            F.max(F.datediff(day, snapshot_date)).alias("max_age_days"),
        )
    )


def days_of_cover(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Compute days of cover from trailing seven-day demand for each SKU with a stock count."""
    week_window = (
        Window.partitionBy("sku")
        .orderBy(F.unix_date("business_date"))
        .rangeBetween(-6, 0)
    )
    week_demand = F.col("week_demand")
    on_hand = F.greatest("available_stock", F.lit(0))
    return (
        daily_balance_from_orders(orders, stock)
        .withColumn("week_demand", F.sum("total_demand").over(week_window))
        .filter("counted")
        .select("business_date", "sku", "available_stock", week_demand)
        .withColumn(
            "days_of_cover", F.when(week_demand > 0, 7.0 * on_hand / week_demand)
        )
    )


def find_stockout_periods(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Find periods of consecutive days with a SKU's stock count at or below 0, and their demand."""
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    row_number = F.row_number().over(Window.partitionBy("sku").orderBy("business_date"))
    last_snapshot_date = (
        stock.filter(F.col("sku").isNotNull()).agg(F.max("business_date")).scalar()
    )
    return (
        daily_balance_from_orders(orders, stock)
        .filter(F.col("counted") & (F.col("available_stock") <= 0))
        .withColumn("spell", F.unix_date("business_date") - row_number)
        .groupBy("sku", "spell")
        .agg(
            F.min("business_date").alias("start_date"),
            F.max("business_date").alias("end_date"),
            F.count("*").cast("int").alias("days"),
            F.sum("total_demand").alias("demand_units"),
        )
        .withColumn("ongoing", F.col("end_date") == last_snapshot_date)
        .drop("spell")
    )
