"""Daily monitoring metrics for the inputs and outputs of a pipeline run."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.quantities import zero_if_null, total
from shelfline.operators.demand import order_lines
from shelfline.operators.exceptions import with_exception_counts
from shelfline.operators.frames import union_all
from shelfline.operators.purchase_orders import has_supplier
from shelfline.policy import DEFAULT_THRESHOLDS, Thresholds

# Health thresholds: the share of expected files below which a day is critical, and the inclusive
# warning ranges for exception counts. Counts below a range are healthy; above it, critical.
_CRITICAL_FILE_SHARE = Fraction(13, 14)
_WARNING_EXCEPTIONS = (10, 30)
_WARNING_CRITICAL = (1, 2)


def input_profile(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Compute exact daily counts of orders, lines, stores, warehouses, SKUs and units.

    Each distinct count comes from its own narrow scan, grouped by the column being counted.
    Multiple distinct counts in one aggregate would instead expand every line once per count.
    """

    def aggregate_by_key(
        df: DataFrame, key: str, distinct_alias: str, **aggregates: Column
    ) -> DataFrame:
        return (
            df.groupBy("business_date", key)
            .agg(*(expr.alias(name) for name, expr in aggregates.items()))
            .select(
                "business_date",
                *aggregates,
                F.col(key).isNotNull().cast("int").alias(distinct_alias),
            )
        )

    lines = order_lines(orders, "business_date")
    row_count = F.count("*")
    partial_aggregates = [
        aggregate_by_key(orders, "pos_id", "store_count", order_count=row_count),
        aggregate_by_key(
            lines,
            "sku",
            "skus_sold",
            line_count=row_count,
            units_sold=F.sum("quantity"),
        ),
        aggregate_by_key(
            stock, "warehouse_id", "warehouse_count", stock_records=row_count
        ),
        aggregate_by_key(
            stock, "sku", "skus_stocked", units_in_stock=F.sum("quantity_on_hand")
        ),
    ]
    order_metrics = (
        "order_count",
        "line_count",
        "store_count",
        "skus_sold",
        "units_sold",
    )
    stock_metrics = (
        "stock_records",
        "warehouse_count",
        "skus_stocked",
        "units_in_stock",
    )
    return (
        union_all(partial_aggregates)
        .groupBy("business_date")
        .agg(*(total(name).alias(name) for name in (*order_metrics, *stock_metrics)))
    )


def compute_plan_metrics(
    plan: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count the plan's lines and units per day, and the resulting orders and exceptions."""
    is_exported = has_supplier()
    return (
        with_exception_counts(plan, thresholds)
        .groupBy("business_date")
        .agg(
            F.count("*").alias("plan_rows"),
            F.sum("order_quantity").alias("plan_units"),
            F.count_distinct(F.when(is_exported, F.col("supplier_id"))).alias(
                "supplier_orders"
            ),
            F.count_if(is_exported).alias("exported_lines"),
            total(F.when(is_exported, F.col("order_quantity"))).alias("exported_units"),
            F.sum("total_exceptions").alias("exceptions"),
            *(F.sum(name).alias(name) for name in ("critical", "high", "medium")),
        )
    )


def classify_daily_health(
    loaded_files: DataFrame, plan: DataFrame, sources: DataFrame
) -> DataFrame:
    """Classify daily file, exception and critical counts as HEALTHY, WARNING or CRITICAL."""
    file_count = F.col("file_count")
    expected_files = F.col("expected_files")
    too_few_files = (
        file_count * _CRITICAL_FILE_SHARE.denominator
        < expected_files * _CRITICAL_FILE_SHARE.numerator
    )
    file_status = (
        F.when(file_count >= expected_files, "HEALTHY")
        .when(too_few_files, "CRITICAL")
        .otherwise("WARNING")
    )
    exception_count = zero_if_null("exceptions")
    critical_count = zero_if_null("critical")
    return (
        loaded_files.groupBy("business_date")
        .agg(F.count("*").alias("file_count"))
        .join(compute_plan_metrics(plan), "business_date", "left")
        .withColumn("expected_files", sources.agg(F.count("*")).scalar())
        .select(
            "business_date",
            file_count,
            expected_files,
            file_status.alias("file_band"),
            exception_count.alias("exceptions"),
            _health_status(exception_count, *_WARNING_EXCEPTIONS).alias(
                "exception_band"
            ),
            critical_count.alias("critical"),
            _health_status(critical_count, *_WARNING_CRITICAL).alias("critical_band"),
        )
    )


def _health_status(count: Column, warning_min: int, warning_max: int) -> Column:
    return (
        F.when(count < warning_min, "HEALTHY")
        .when(count <= warning_max, "WARNING")
        .otherwise("CRITICAL")
    )
