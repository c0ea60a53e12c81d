"""Compute the reorder plan and the alternative plans that buyers compare it with.

Per day, SKU and replenishment rule::

    net_demand     = total_demand - available_stock + safety_stock_level    (kept if above 0)
    cases_needed   = net_demand / case_size, rounded up
    order_quantity = max(cases_needed * case_size, minimum_order_qty)
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import lead_days
from shelfline.functions.quantities import (
    is_below_fraction,
    round_up_to_pack_size,
    zero_if_null,
    order_quantity,
    packs_needed,
    total,
)
from shelfline.operators.business_dates import (
    common_dates,
    date_array,
    filter_to_matching_dates,
)
from shelfline.operators.demand import daily_balance_from_orders
from shelfline.operators.frames import union_all
from shelfline.operators.master_data import MasterData
from shelfline.operators.ranking import top_n_per_group
from shelfline.policy import DEFAULT_THRESHOLDS, Thresholds

PLAN_KEY = ("business_date", "sku", "rule_id")
PLAN_COLUMNS = (
    *PLAN_KEY,
    "total_demand",
    "available_stock",
    "product_name",
    "category",
    "case_size",
    "minimum_order_qty",
    "safety_stock_level",
    "supplier_id",
    "supplier_name",
    "net_demand",
    "cases_needed",
    "order_quantity",
)


def plan_sort_keys() -> list[Column]:
    """Return the sort keys for a day's plan: highest demand first, ties broken by SKU and rule."""
    return [F.desc("total_demand"), F.asc("sku"), F.asc("rule_id")]


def plan_reorders(
    balance: DataFrame, master: MasterData, *extra_columns: str
) -> DataFrame:
    """Plan each sold SKU in a ``daily_balance``, keeping ``extra_columns`` from the master data.

    The plan is demand-driven: SKUs that didn't sell, aren't in the catalogue or have no valid case
    size are excluded. A product with multiple rules is ordered in full under each. The minimum
    order quantity (MOQ) raises ``order_quantity`` but not ``cases_needed``.
    """
    net_demand = F.col("net_demand")
    case_size = F.col("case_size")
    shortage = (
        F.col("total_demand")
        - F.col("available_stock")
        + zero_if_null("safety_stock_level")
    )
    return (
        balance.filter("sold")
        .join(master.terms().filter(case_size > 0), "sku")
        .withColumn("net_demand", shortage)
        .filter(net_demand > 0)
        .withColumns(
            {
                "cases_needed": packs_needed(net_demand, case_size),
                "order_quantity": order_quantity(
                    net_demand, case_size, F.col("minimum_order_qty")
                ),
            }
        )
        .select(*PLAN_COLUMNS, *extra_columns)
    )


def plan_history(
    orders: DataFrame, stock: DataFrame, master: MasterData, *extra_columns: str
) -> DataFrame:
    """Plan each date present in both feeds. Without stock counts, every SKU would look sold out."""
    return plan_reorders(
        filter_to_matching_dates(daily_balance_from_orders(orders, stock), stock),
        master,
        *extra_columns,
    )


def plan_trailing_days(
    orders: DataFrame, stock: DataFrame, master: MasterData, window_days: int = 7
) -> DataFrame:
    """Plan each date's stock against demand over a trailing window that includes that date."""
    lag = F.col("lag")
    # Repartition by SKU first so that the exploded rows are aggregated without another shuffle.
    exploded_balance = (
        daily_balance_from_orders(orders, stock)
        .repartition("sku")
        .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))))
        .filter(F.col("sold") | (lag == 0))
        .withColumn("business_date", F.date_add("business_date", lag))
    )
    trailing_balance = (
        filter_to_matching_dates(exploded_balance, common_dates(orders, stock))
        .groupBy("business_date", "sku")
        .agg(
            F.sum("total_demand").alias("total_demand"),
            total(F.when(lag == 0, F.col("available_stock"))).alias("available_stock"),
            F.bool_or("sold").alias("sold"),
        )
    )
    return plan_reorders(trailing_balance, master)


def largest_reorders(plan: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top ``n`` lines by order quantity, with ties in the plan's sort order."""
    top_lines = top_n_per_group(
        plan, ["business_date"], [F.desc("order_quantity"), *plan_sort_keys()], n
    )
    output_columns = [
        "sku",
        "product_name",
        "category",
        "net_demand",
        "order_quantity",
        "supplier_name",
    ]
    return top_lines.select("business_date", "position", *output_columns)


def round_to_moq_multiples(plan: DataFrame) -> DataFrame:
    """Round net demand up to an MOQ multiple, then to whole cases, and report the extra units."""
    moq = F.greatest("minimum_order_qty", F.lit(1))
    moq_quantity = round_up_to_pack_size(F.col("net_demand"), moq)
    quantity = round_up_to_pack_size(moq_quantity, F.col("case_size"))
    return plan.select(
        *PLAN_KEY,
        "net_demand",
        moq_quantity.alias("moq_quantity"),
        packs_needed(moq_quantity, F.col("case_size")).alias("cases_needed"),
        quantity.alias("order_quantity"),
        plan.order_quantity.alias("standard_quantity"),
        (quantity - plan.order_quantity).alias("extra_units"),
    )


def with_line_priority(
    plan: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add each line's ``priority``, based on its stock-to-demand ratio and order quantity."""
    stock = F.col("available_stock")
    demand = F.col("total_demand")
    return plan.withColumn(
        "priority",
        F.when(
            is_below_fraction(stock, demand, thresholds.critical_stock_ratio),
            "CRITICAL",
        )
        .when(is_below_fraction(stock, demand, thresholds.low_stock_ratio), "HIGH")
        .when(F.col("order_quantity") > thresholds.high_value_units, "HIGH")
        .otherwise("MEDIUM"),
    )


def deduct_open_orders(plan: DataFrame) -> DataFrame:
    """Reduce each line by the units previously ordered under its rule and not yet delivered.

    ``plan`` needs the supplier's ``lead_time_days``. Each day's order depends on the earlier ones,
    so each rule's rows are folded in date order with ``F.aggregate``. A rule has at most one row
    per date, which bounds the size of the collected array.
    """
    case_size = F.col("case_size")
    moq = F.col("minimum_order_qty")
    lead_time = lead_days(F.col("lead_time_days"))

    def plan_day(prior_orders: Column, day: Column) -> Column:
        def add_open_units(acc: Column, order: Column) -> Column:
            is_open = F.datediff(day.business_date, order.business_date) < lead_time
            return acc + F.when(is_open, order.adjusted_quantity).otherwise(0)

        def adjust_order(open_units: Column) -> Column:
            remaining_demand = day.net_demand - open_units
            adjusted_quantity = F.when(
                remaining_demand > 0, order_quantity(remaining_demand, case_size, moq)
            ).otherwise(0)
            return day.withField("open_units", open_units).withField(
                "adjusted_quantity", adjusted_quantity
            )

        # Prior orders are sorted newest first, and at most ``lead_time`` of them can still be open.
        recent_orders = F.slice(
            prior_orders, 1, F.least(lead_time, F.size(prior_orders))
        )
        adjusted_order = F.aggregate(
            recent_orders, F.lit(0).cast("bigint"), add_open_units, adjust_order
        )
        return F.concat(F.array(adjusted_order), prior_orders)

    empty_orders = F.array().cast(
        "array<struct<business_date: date, net_demand: bigint,"
        " open_units: bigint, adjusted_quantity: bigint>>"
    )
    return (
        plan.groupBy(
            "sku", "rule_id", "case_size", "minimum_order_qty", "lead_time_days"
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("business_date", "net_demand"))).alias(
                "days"
            )
        )
        .select("sku", "rule_id", F.inline(F.aggregate("days", empty_orders, plan_day)))
        .select(*PLAN_KEY, "net_demand", "open_units", "adjusted_quantity")
    )


def find_unsold_below_safety_stock(
    orders: DataFrame, stock: DataFrame, master: MasterData
) -> DataFrame:
    """Return the rules and dates for which a product had no sales and was below safety stock."""
    shortfall = F.col("safety_stock_level") - F.col("available_stock")
    rules_by_date = (
        master.rules.join(master.products.filter(F.col("case_size") > 0), "product_id")
        .withColumnRenamed("product_id", "sku")
        .withColumn("planned_dates", date_array(common_dates(orders, stock)))
        .withColumn("business_date", F.explode("planned_dates"))
    )
    return (
        rules_by_date.join(
            daily_balance_from_orders(orders, stock), ["business_date", "sku"], "left"
        )
        .fillna({"sold": False, "available_stock": 0})
        .filter(~F.col("sold") & (shortfall > 0))
        .select(
            "business_date",
            "rule_id",
            "sku",
            "available_stock",
            "safety_stock_level",
            shortfall.alias("shortfall"),
            order_quantity(shortfall, F.col("case_size"), F.col("moq")).alias(
                "order_quantity"
            ),
        )
    )


def diff_plans(old_plan: DataFrame, new_plan: DataFrame) -> DataFrame:
    """Return the lines ADDED, REMOVED or CHANGED in quantity between two versions of a plan."""
    old_quantity = F.col("old_quantity")
    new_quantity = F.col("new_quantity")
    versions = union_all(
        [
            old_plan.select(*PLAN_KEY, F.col("order_quantity").alias("old_quantity")),
            new_plan.select(*PLAN_KEY, F.col("order_quantity").alias("new_quantity")),
        ]
    )
    change_type = (
        F.when(old_quantity.isNull(), "ADDED")
        .when(new_quantity.isNull(), "REMOVED")
        .otherwise("CHANGED")
    )
    return (
        versions.groupBy(*PLAN_KEY)
        .agg(
            F.max(old_quantity).alias("old_quantity"),
            F.max(new_quantity).alias("new_quantity"),
        )
        .filter(~old_quantity.eqNullSafe(new_quantity))
        .select(*PLAN_KEY, change_type.alias("change"), old_quantity, new_quantity)
    )
