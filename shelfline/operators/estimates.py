"""Approximate aggregates using mergeable sketches, where exact results would shuffle every row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.quantities import total
from shelfline.operators.demand import daily_demand, order_lines
from shelfline.operators.frames import union_all
from shelfline.policy import DEFAULT_THRESHOLDS


def approx_input_profile(orders: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct orders, stores and SKUs per day, plus an overall row with a null date.

    The overall row merges the daily sketches. At the default ``precision`` a sketch takes 16 kB at
    most and has a standard error of 0.8%.
    """
    order_sketches = orders.groupBy("business_date").agg(
        F.count("*").alias("order_count"),
        _hll_sketch("order_id", precision).alias("orders"),
        _hll_sketch("pos_id", precision).alias("stores"),
    )
    sku_sketches = (
        orders.select("business_date", F.explode("items.sku").alias("sku"))
        .groupBy("business_date")
        .agg(_hll_sketch("sku", precision).alias("skus"))
    )
    sketches = union_all([order_sketches, sku_sketches])
    agg_exprs = [total("order_count").alias("order_count")] + [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("orders", "stores", "skus")
    ]
    return union_all(
        [sketches.groupBy("business_date").agg(*agg_exprs), sketches.agg(*agg_exprs)]
    )


def approx_store_reach(orders: DataFrame, precision: int = 11) -> DataFrame:
    """Sum units sold and estimate distinct stores per SKU and week. Weeks start on Monday.

    Most sketches contain few stores, so they remain short, exact lists.
    """
    return (
        order_lines(
            orders, F.trunc("business_date", "week").alias("week_start"), "pos_id"
        )
        .filter(F.col("sku").isNotNull())
        .groupBy("week_start", "sku")
        .agg(
            total("quantity").alias("units"),
            F.hll_sketch_estimate(_hll_sketch("pos_id", precision)).alias(
                "approx_stores"
            ),
        )
    )


def approx_demand_percentiles(
    orders: DataFrame,
    products: DataFrame,
    threshold: int = DEFAULT_THRESHOLDS.high_demand,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate daily SKU demand percentiles per category, with rank error up to 1/``accuracy``."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return (
        daily_demand(orders)
        .join(products.withColumnRenamed("product_id", "sku"), "sku")
        .groupBy("category")
        .agg(
            F.count("*").alias("sku_days"),
            F.count_if(F.col("total_demand") > threshold).alias("above_threshold"),
            F.percentile_approx(
                "total_demand", list(quantiles.values()), accuracy
            ).alias("found"),
        )
        .withColumns(
            {name: F.col("found")[index] for index, name in enumerate(quantiles)}
        )
        .drop("found")
    )


def _hll_sketch(column: str, precision: int) -> Column:
    """Build a HyperLogLog sketch of non-null strings, hashed so empty strings are not skipped."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), precision
    )
