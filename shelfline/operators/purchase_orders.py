"""Build purchase orders by grouping each day's plan lines by supplier."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.dates import format_compact_date, lead_days
from shelfline.functions.quantities import total
from shelfline.functions.text import null_if_empty, concat_text, serial_number
from shelfline.operators.frames import broadcast_if_small
from shelfline.operators.ranking import add_row_number
from shelfline.policy import (
    APPROVAL_VALUE,
    DEFAULT_LEAD_DAYS,
    HIGH_PRIORITY_UNITS,
    MEDIUM_PRIORITY_UNITS,
)

ORDER_KEY = ["order_date", "supplier_id"]
ITEM_FIELDS = (
    "line_number",
    "sku",
    "product_name",
    "category",
    "quantity_ordered",
    "cases",
    "case_size",
    "net_demand",
    "available_stock",
    "total_demand",
)
TOTAL_COLUMNS = ("total_line_items", "total_units", "total_cases")


def has_supplier() -> Column:
    """Return whether a plan line can be exported: its supplier name is neither null nor empty."""
    return F.coalesce(F.col("supplier_name") != "", F.lit(False))


def order_priority(units: Column) -> Column:
    """Classify an order as HIGH, MEDIUM or NORMAL priority by its total units."""
    return (
        F.when(units > HIGH_PRIORITY_UNITS, "HIGH")
        .when(units > MEDIUM_PRIORITY_UNITS, "MEDIUM")
        .otherwise("NORMAL")
    )


def order_id() -> Column:
    """Build the order id column for a DataFrame with one row per order.

    The id includes only the last three characters of the supplier id, so a sequence number
    distinguishes orders with the same date and suffix.
    """
    suffix = F.coalesce(null_if_empty(F.right("supplier_id", F.lit(3))), F.lit("UNK"))
    sequence = F.row_number().over(
        Window.partitionBy("order_date", suffix).orderBy("supplier_id")
    )
    date_str = format_compact_date(F.col("order_date"))
    return concat_text(
        "ORD-", date_str, "-", suffix, "-", serial_number(sequence)
    ).alias("order_id")


def build_order_headers(plan: DataFrame) -> DataFrame:
    """Build one order header per supplier and day, with its id, dates, priority and totals."""
    return (
        _filter_orderable_lines(plan)
        .groupBy(*ORDER_KEY, "supplier_name")
        .agg(
            F.count("*").alias("total_line_items"),
            F.sum("order_quantity").alias("total_units"),
            F.sum("cases_needed").alias("total_cases"),
        )
        .select(
            *ORDER_KEY,
            order_id(),
            "supplier_name",
            F.date_add("order_date", DEFAULT_LEAD_DAYS).alias(
                "requested_delivery_date"
            ),
            F.lit("PENDING").alias("status"),
            order_priority(F.col("total_units")).alias("priority"),
            *TOTAL_COLUMNS,
        )
    )


def number_order_lines(plan: DataFrame) -> DataFrame:
    """Number each order's lines from 1, sorted by SKU. A large order is numbered in parallel."""
    lines = _filter_orderable_lines(plan).select(
        *ORDER_KEY,
        "supplier_name",
        "sku",
        "rule_id",
        "product_name",
        "category",
        F.col("order_quantity").alias("quantity_ordered"),
        F.col("cases_needed").alias("cases"),
        "case_size",
        *(
            F.col(name).cast("double")
            for name in ("net_demand", "available_stock", "total_demand")
        ),
    )
    return (
        add_row_number(lines, ORDER_KEY, ["sku", "rule_id"])
        .withColumn("line_number", F.col("position").cast("int"))
        .select(*ORDER_KEY, "supplier_name", *ITEM_FIELDS)
    )


def flat_orders(plan: DataFrame) -> DataFrame:
    """Return numbered lines with their order id, for systems that can't read nested documents."""
    lines = number_order_lines(plan)
    order_ids = lines.select(*ORDER_KEY).distinct().select(*ORDER_KEY, order_id())
    line_number, *detail_columns = ITEM_FIELDS
    lines_with_id = lines.join(broadcast_if_small(order_ids), ORDER_KEY)
    return lines_with_id.select(*ORDER_KEY, line_number, "order_id", *detail_columns)


@dataclass(frozen=True)
class PurchaseOrders:
    """Outputs of ``build_order_headers`` and ``number_order_lines``, split to keep rows small."""

    headers: DataFrame
    lines: DataFrame

    def nested(self) -> DataFrame:
        """Return one row per order with nested ``items``. Prefer ``lines`` for huge orders."""
        items = F.sort_array(F.collect_list(F.struct(*ITEM_FIELDS))).alias("items")
        header_columns = [
            name for name in self.headers.columns if name not in TOTAL_COLUMNS
        ]
        nested_orders = (
            self.lines.groupBy(*ORDER_KEY).agg(items).join(self.headers, ORDER_KEY)
        )
        return nested_orders.select(*header_columns, "items", *TOTAL_COLUMNS)


def export_summary(plan: DataFrame) -> DataFrame:
    """Summarise each day's orders by priority, their totals, and skipped lines with no supplier."""
    is_exported = F.col("sent")
    line_count = F.col("lines")
    units = F.col("units")
    return (
        plan.groupBy("business_date", "supplier_id", has_supplier().alias("sent"))
        .agg(F.count("*").alias("lines"), F.sum("order_quantity").alias("units"))
        .groupBy("business_date")
        .agg(
            F.count_if(is_exported).alias("supplier_orders"),
            total(F.when(is_exported, line_count)).alias("total_items"),
            total(F.when(is_exported, units)).alias("total_units"),
            *(
                F.count_if(is_exported & (order_priority(units) == level)).alias(
                    f"{level.lower()}_orders"
                )
                for level in ("HIGH", "MEDIUM", "NORMAL")
            ),
            total(F.when(~is_exported, line_count)).alias("skipped_lines"),
            total(F.when(~is_exported, units)).alias("skipped_units"),
        )
    )


def supplier_totals(plan: DataFrame) -> DataFrame:
    """Total plan lines and units per day and supplier name, merging suppliers that share a name."""
    return (
        plan.filter(F.col("supplier_name").isNotNull())
        .groupBy("business_date", "supplier_name")
        .agg(
            F.count("*").alias("sku_count"),
            F.sum("order_quantity").alias("total_units"),
        )
    )


def expected_deliveries(plan: DataFrame) -> DataFrame:
    """Estimate each order's delivery date. ``plan`` needs the supplier's ``lead_time_days``."""
    lead_time = lead_days(F.col("lead_time_days"))
    return (
        _filter_orderable_lines(plan)
        .groupBy(*ORDER_KEY, "lead_time_days")
        .agg(F.sum("order_quantity").alias("total_units"))
        .select(
            *ORDER_KEY,
            "total_units",
            lead_time.alias("lead_days"),
            F.date_add("order_date", DEFAULT_LEAD_DAYS).alias(
                "requested_delivery_date"
            ),
            F.date_add("order_date", lead_time).alias("expected_delivery_date"),
            F.greatest(lead_time - DEFAULT_LEAD_DAYS, F.lit(0)).alias("days_late"),
        )
    )


def order_values(
    plan: DataFrame, approval_threshold: int = APPROVAL_VALUE
) -> DataFrame:
    """Value orders at list prices, in exact decimals. ``plan`` needs the product's ``price``."""
    order_value = total(F.col("order_quantity") * F.col("price")).cast("decimal(38,2)")
    return (
        _filter_orderable_lines(plan)
        .groupBy(*ORDER_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("price").isNull()).alias("unpriced_lines"),
            order_value.alias("order_value"),
        )
        .withColumn("needs_approval", F.col("order_value") > approval_threshold)
    )


def _filter_orderable_lines(plan: DataFrame) -> DataFrame:
    return plan.filter(has_supplier()).withColumnRenamed("business_date", "order_date")
