"""Sales rankings, lookups and daily demand statistics per SKU.

Time series are sparse: a day without sales has no row. Where such days must count as 0, their
effect is computed from their count instead of building a dense SKU-by-date grid.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.dates import lead_days
from shelfline.functions.quantities import zero_if_null, total
from shelfline.operators.business_dates import distinct_dates, with_date_index
from shelfline.operators.demand import daily_demand, order_lines
from shelfline.operators.frames import broadcast_if_small
from shelfline.operators.master_data import MasterData
from shelfline.operators.ranking import (
    add_row_number,
    add_running_total,
    top_n_per_group,
)
from shelfline.policy import DEFAULT_THRESHOLDS

_MONEY_TYPE = "decimal(38,2)"


def ranked_demand(orders: DataFrame) -> DataFrame:
    """Rank SKUs by descending demand within each day."""
    return add_row_number(
        daily_demand(orders), ["business_date"], [F.desc("total_demand"), "sku"]
    )


def top_sellers(orders: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's best-selling SKUs and the number of stores that sold them.

    Stores are counted in a second pass, for the top SKUs only. Counting them for every SKU would
    shuffle almost one row per order line.
    """
    lines = order_lines(orders, "business_date", "pos_id")
    totals = lines.groupBy("business_date", "sku").agg(
        F.sum("quantity").alias("total_quantity")
    )
    sort_order = [F.desc_nulls_last("total_quantity"), F.asc_nulls_last("sku")]
    top_skus = top_n_per_group(
        totals, ["business_date"], sort_order, count
    ).withColumnsRenamed({"business_date": "day", "sku": "winner"})
    is_top_sku = (F.col("business_date") == F.col("day")) & F.col("sku").eqNullSafe(
        F.col("winner")
    )
    return (
        lines.join(broadcast_if_small(top_skus), is_top_sku)
        .groupBy("business_date", "position", "sku", "total_quantity")
        .agg(F.count_distinct("pos_id").alias("store_count"))
    )


def product_demand(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Rank catalog products by descending demand within each day, including name and category."""
    enriched_demand = (
        order_lines(orders, "business_date")
        .groupBy("business_date", "sku")
        .agg(F.sum("quantity").alias("demand"))
        .join(products.withColumnRenamed("product_id", "sku"), "sku")
        .select("business_date", "sku", "product_name", "category", "demand")
    )
    return add_row_number(
        enriched_demand, ["business_date"], [F.desc_nulls_last("demand"), "sku"]
    )


def sale_lines(orders: DataFrame, sku: str) -> DataFrame:
    """Return all order lines for the given SKU."""
    return order_lines(orders, "order_id", "pos_id").filter(F.col("sku") == sku)


def demand_spikes(
    orders: DataFrame, threshold: int = DEFAULT_THRESHOLDS.high_demand
) -> DataFrame:
    """Return high-demand days, compared with the threshold and the SKU's mean over prior days."""
    demand = F.col("total_demand")
    history_days = F.col("date_index")
    baseline = F.col("normal_demand")
    prior_demand = (
        F.sum(demand).over(Window.partitionBy("sku").orderBy("business_date")) - demand
    )
    spikes = (
        daily_demand(orders)
        .withColumn("sold_earlier", prior_demand)
        .filter(demand > threshold)
    )
    return (
        with_date_index(spikes, orders)
        .withColumn("normal_demand", F.try_divide("sold_earlier", history_days))
        .select(
            "business_date",
            "sku",
            demand,
            F.try_divide(100.0 * (demand - threshold), F.lit(threshold)).alias(
                "percentage_over"
            ),
            history_days.cast("bigint").alias("history_days"),
            baseline,
            F.when(baseline > 0, 100.0 * (demand - baseline) / baseline).alias(
                "variance_percent"
            ),
        )
    )


def smoothed_demand(orders: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Exponentially smooth each SKU's daily demand from its first sale through the last date."""
    if not 0 < alpha <= 1:
        raise ValueError(f"alpha must be above 0 and at most 1, not {alpha}")

    def make_state(index: Column, level: Column, error_sum: Column) -> Column:
        return F.struct(
            index.alias("index"), level.alias("level"), error_sum.alias("errors")
        )

    def decay_until(state: Column, index: Column) -> tuple[Column, Column]:
        # On a day without sales the error equals the level, which is then scaled by 1 - alpha.
        level = state["level"] * F.pow(1 - alpha, index - state["index"] - 1)
        return level, state["errors"] + (state["level"] - level) / alpha

    def update_state(state: Column, sale: Column) -> Column:
        level, error_sum = decay_until(state, sale["date_index"])
        error = sale["units"] - level
        return make_state(
            sale["date_index"], level + alpha * error, error_sum + F.abs(error)
        )

    def finalize_state(state: Column) -> Column:
        return make_state(F.col("date_count"), *decay_until(state, F.col("date_count")))

    units = F.greatest("total_demand", F.lit(0)).cast("double").alias("units")
    first_sale = F.col("sales")[0]
    remaining_sales = F.slice("sales", 2, F.size("sales"))
    initial_state = make_state(
        first_sale["date_index"], first_sale["units"], F.lit(0.0)
    )
    return (
        with_date_index(daily_demand(orders), orders)
        .groupBy("sku", "date_count")
        .agg(F.sort_array(F.collect_list(F.struct("date_index", units))).alias("sales"))
        .select(
            "sku",
            (F.col("date_count") - first_sale["date_index"])
            .cast("bigint")
            .alias("days"),
            F.aggregate(
                remaining_sales, initial_state, update_state, finalize_state
            ).alias("end"),
        )
        .select(
            "sku",
            "days",
            F.col("end.level").alias("demand_level"),
            F.try_divide("end.errors", F.col("days") - 1).alias("mean_absolute_error"),
        )
    )


def safety_stock_review(
    orders: DataFrame, master: MasterData, z: float = 1.65
) -> DataFrame:
    """Compare each rule's safety stock with ``z`` standard deviations of lead-time demand."""
    sale_day_stats = (
        daily_demand(orders)
        .groupBy("sku")
        .agg(
            F.count("*").alias("sale_days"),
            F.avg("total_demand").alias("sale_mean"),
            F.var_pop("total_demand").alias("sale_variance"),
        )
    )
    days = F.col("days")
    sale_days = zero_if_null("sale_days")
    sale_mean = zero_if_null("sale_mean")
    # Combined sum of squared deviations over days with sales and zero-demand days.
    sum_squares = sale_days * (
        zero_if_null("sale_variance") + sale_mean**2 * (days - sale_days) / days
    )
    stddev = F.when(days > 1, F.sqrt(sum_squares / (days - 1)))
    lead_time = lead_days(F.col("lead_time_days"))
    return (
        master.terms()
        .filter(F.col("rule_id").isNotNull())
        .join(sale_day_stats, "sku", "left")
        .withColumn("days", distinct_dates(orders).agg(F.count("*")).scalar())
        .select(
            "rule_id",
            "sku",
            "safety_stock_level",
            lead_time.alias("lead_days"),
            F.try_divide(sale_mean * sale_days, days).alias("mean_demand"),
            stddev.alias("stddev_demand"),
            (z * stddev * F.sqrt(lead_time)).alias("suggested_safety_stock"),
        )
    )


def abc_classes(
    orders: DataFrame, products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank and classify products by demand value; class A covers the top ``a_percent`` of value."""
    units_sold = (
        order_lines(orders)
        .groupBy(F.col("sku").alias("product_id"))
        .agg(total("quantity").alias("units"))
    )
    units = zero_if_null("units")
    price = F.col("price")
    value = F.col("demand_value")
    value_expr = (
        F.when((units > 0) & (price > 0), units * price).otherwise(0).cast(_MONEY_TYPE)
    )
    product_values = products.join(units_sold, "product_id", "left").select(
        "product_id", units.alias("units"), value_expr.alias("demand_value")
    )
    ranked = add_row_number(product_values, [], [value.desc(), "product_id"])
    scaled_prior_value = (F.col("cumulative_value") - value) * 100
    total_value = F.col("whole")
    abc_class = (
        F.when(value == 0, "C")
        .when(scaled_prior_value < total_value * a_percent, "A")
        .when(scaled_prior_value < total_value * b_percent, "B")
        .otherwise("C")
    )
    return (
        add_running_total(ranked, "demand_value", "cumulative_value")
        .withColumn("whole", ranked.agg(F.sum(value)).scalar())
        .select(*ranked.columns, "cumulative_value", abc_class.alias("abc_class"))
    )
