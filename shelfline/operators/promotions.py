"""Detect promotions from sale prices and measure their effect on demand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.orders import is_valid_price
from shelfline.functions.quantities import is_below_fraction, total
from shelfline.operators.business_dates import distinct_dates


def _aggregate_daily_sales(
    orders: DataFrame, products: DataFrame, price_ratio: float
) -> DataFrame:
    """Compute ``total_demand`` and a ``promoted`` flag per product and day.

    Lines are aggregated by price before the catalogue join, so best sellers don't become hot keys.
    """
    is_sale = (F.col("quantity") > 0) & is_valid_price(F.col("price"))
    sale_price = F.when(is_sale, F.col("price").try_cast("decimal(18,2)"))
    discounted_sales = F.when(
        is_below_fraction(F.col("paid"), F.col("price"), price_ratio), F.col("sales")
    )
    return (
        orders.select("business_date", F.inline("items"))
        .groupBy("sku", "business_date", sale_price.alias("paid"))
        .agg(F.count_if(is_sale).alias("sales"), total("quantity").alias("units"))
        .join(products.select(F.col("product_id").alias("sku"), "price"), "sku")
        .groupBy("sku", "business_date")
        .agg(
            F.sum("units").alias("total_demand"),
            (2 * total(discounted_sales) > F.sum("sales")).alias("promoted"),
        )
    )


def compute_promotion_lift(
    orders: DataFrame, products: DataFrame, price_ratio: float
) -> DataFrame:
    """Return each period of consecutive days on which most of a product's sales were discounted.

    A sale is a line with a positive quantity and price. It is discounted if that price, in whole
    cents, is below ``price_ratio`` of the list price. ``lift`` is the period's daily demand as a
    multiple of ``normal_demand``, the mean over all dates in ``orders`` without a promotion.
    """
    dated_orders = orders.filter(F.col("business_date").isNotNull())
    date_count = distinct_dates(dated_orders).agg(F.count("*")).scalar()
    sku_window = Window.partitionBy("sku")
    is_promoted = F.col("promoted")
    baseline_expr = F.try_divide(
        F.sum(F.when(is_promoted, 0).otherwise(F.col("total_demand"))).over(sku_window),
        date_count - F.count_if(is_promoted).over(sku_window),
    )
    # Gaps and islands: the date minus the running count of promoted days is constant in a period.
    period_id = F.unix_date("business_date") - F.count_if(is_promoted).over(
        sku_window.orderBy("business_date")
    )
    baseline = F.col("normal_demand")
    return (
        _aggregate_daily_sales(dated_orders, products, price_ratio)
        .withColumns({"normal_demand": baseline_expr, "run": period_id})
        .filter(is_promoted)
        .groupBy("sku", "run")
        .agg(
            F.min("business_date").alias("start_date"),
            F.max("business_date").alias("end_date"),
            F.count("*").cast("int").alias("days"),
            F.sum("total_demand").alias("promo_units"),
            F.max(baseline).alias("normal_demand"),
        )
        .withColumn(
            "lift",
            F.when(baseline > 0, F.col("promo_units") / F.col("days") / baseline),
        )
        .drop("run")
    )
