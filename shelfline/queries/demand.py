"""Sales and demand queries."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import baskets, estimates, promotions, sales
from shelfline.plans import catalog, mart
from shelfline.policy import DISCOUNT_PRICE_SHARE
from shelfline.schemas import ORDERS
from shelfline.sinks.lake import Lake
from shelfline.sources import views
from shelfline.sources.inputs import Inputs


def demand_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily demand per SKU across all stores, ranked by descending demand."""
    return sales.ranked_demand(Inputs(spark, folder).orders())


def daily_demand_view(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return the SQL view of demand per SKU and sale date."""
    views.register_demand_view(Inputs(spark, folder))
    return spark.table("daily_demand")


def net_demand_view(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return the SQL view of demand net of stock per SKU and sale date."""
    views.register_net_demand_view(Inputs(spark, folder))
    return spark.table("net_demand_calculation")


def register_lake_catalog(
    spark: SparkSession, folder: str, schema: str = catalog.DEFAULT_SCHEMA
) -> DataFrame:
    """Register a persistent schema over orders and stock, then profile it from a new session."""
    catalog.register(Inputs(spark, folder), Lake.scratch(spark), schema)
    return catalog.profile_catalog(spark.newSession(), schema)


def top_sellers(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the best-selling SKUs per day, with the number of stores that sold them."""
    return sales.top_sellers(Inputs(spark, folder).orders(), count)


def product_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Rank catalogue products by descending daily demand, including name and category."""
    inputs = Inputs(spark, folder)
    return sales.product_demand(inputs.orders(), inputs.products())


def sku_sale_lookup(
    spark: SparkSession,
    folder: str,
    sku: str = "SKU-0000002",
    date: dt.date = dt.date(2026, 3, 14),
) -> DataFrame:
    """Return the sale lines for one SKU and date, to verify a demand spike before ordering."""
    return sales.sale_lines(Inputs(spark, folder).orders([date]), sku)


def demand_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find daily demand spikes, with the percentage over the threshold and the SKU's average."""
    return sales.demand_spikes(Inputs(spark, folder).orders())


def promotion_lift(
    spark: SparkSession, folder: str, price_share: float = DISCOUNT_PRICE_SHARE
) -> DataFrame:
    """Detect each product's promotions from its selling prices and compute their demand lift."""
    inputs = Inputs(spark, folder)
    return promotions.compute_promotion_lift(
        inputs.history(ORDERS), inputs.products(), price_share
    )


def sales_revenue_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Build the validated sales table and return weekly revenue by store and category."""
    return mart.build_sales_mart(Inputs(spark, folder), Lake.scratch(spark))


def smoothed_demand(spark: SparkSession, folder: str, alpha: float = 0.2) -> DataFrame:
    """Exponentially smooth demand per SKU for a more stable reorder signal than daily sales."""
    return sales.smoothed_demand(Inputs(spark, folder).orders(), alpha)


def safety_stock_review(spark: SparkSession, folder: str, z: float = 1.65) -> DataFrame:
    """Compare each rule's safety stock with a level based on demand variability and lead time."""
    inputs = Inputs(spark, folder)
    return sales.safety_stock_review(inputs.orders(), inputs.master(), z)


def abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by demand value and assign ABC classes."""
    inputs = Inputs(spark, folder)
    return sales.abc_classes(inputs.orders(), inputs.products())


def co_purchased_skus(
    spark: SparkSession, folder: str, min_baskets: int = 10
) -> DataFrame:
    """Find frequently co-purchased SKU pairs, for cross-checking demand spikes."""
    return baskets.find_co_purchases(Inputs(spark, folder).history(ORDERS), min_baskets)


def approx_input_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of orders, stores and SKUs, per day and overall."""
    return estimates.approx_input_profile(Inputs(spark, folder).orders())


def approx_store_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate number of distinct stores that sold each SKU per week."""
    return estimates.approx_store_reach(Inputs(spark, folder).orders())


def approx_demand_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate percentiles of daily SKU demand per category."""
    inputs = Inputs(spark, folder)
    return estimates.approx_demand_percentiles(inputs.orders(), inputs.products())
