"""Data quality checks on loaded history: errors that file validation misses, and their impact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import parse_strict_date, strict_timestamp
from shelfline.functions.quantities import item_count, item_units, total
from shelfline.functions.text import normalise_id
from shelfline.operators.demand import order_lines
from shelfline.operators.frames import broadcast_if_small, with_column_computed_once


def validate_order_history(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Count invalid timestamps, quantities and prices, and unknown SKUs, per source file."""
    items = F.col("items")
    bad_quantities = F.filter(items["quantity"], lambda q: q.isNull() | (q <= 0))
    # Spark sorts NaN above infinity, so the last comparison catches both.
    bad_prices = F.filter(
        items["price"], lambda p: p.isNull() | (p <= 0) | (p >= float("inf"))
    )
    counts = orders.groupBy("source_file").agg(
        F.count("*").alias("order_count"),
        F.sum(item_count(items)).alias("line_count"),
        F.count_if(strict_timestamp(F.col("timestamp")).isNull()).alias(
            "bad_timestamps"
        ),
        total(F.array_size(bad_quantities)).alias("bad_quantities"),
        total(F.array_size(bad_prices)).alias("bad_prices"),
    )
    error_columns = ["bad_timestamps", "bad_quantities", "bad_prices"]
    skus = orders.select("source_file", F.explode("items.sku").alias("sku"))
    return _with_validation_result(counts, error_columns, skus, products)


def validate_stock_history(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Count malformed or stale dates, null or negative quantities, and unknown SKUs per file."""
    quantity = F.col("quantity_on_hand")
    record_count = F.col("records")
    reported_date = parse_strict_date(F.col("date"))
    # All rows of a file repeat the same date string, so group first to parse it only once.
    counts = (
        stock.groupBy("source_file", "business_date", "date")
        .agg(
            F.count("*").alias("records"),
            F.count_if(quantity.isNull() | (quantity < 0)).alias("bad_quantities"),
        )
        .groupBy("source_file")
        .agg(
            F.sum(record_count).alias("record_count"),
            total(F.when(reported_date.isNull(), record_count)).alias("bad_dates"),
            total(F.when(reported_date != F.col("business_date"), record_count)).alias(
                "wrong_dates"
            ),
            F.sum("bad_quantities").alias("bad_quantities"),
        )
    )
    return _with_validation_result(
        counts, ["bad_dates", "wrong_dates", "bad_quantities"], stock, products
    )


def find_unknown_sku_demand(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return demand the plan drops because its SKU isn't in the catalogue, with a likely match."""
    store_demand = (
        order_lines(orders, "business_date", "pos_id")
        .filter(F.col("sku").isNotNull())
        .groupBy("sku", "pos_id")
        .agg(
            F.count("*").alias("line_count"),
            total("quantity").alias("units"),
            F.min("business_date").alias("first_date"),
            F.max("business_date").alias("last_date"),
        )
    )
    unknown_demand = (
        _filter_unknown_skus(store_demand, products)
        .groupBy("sku")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("units").alias("units"),
            F.count("pos_id").alias("store_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    id_lookup = products.groupBy(
        normalise_id(F.col("product_id")).alias("spelling")
    ).agg(F.min("product_id").alias("likely_product_id"))
    matched = unknown_demand.join(
        id_lookup, normalise_id(F.col("sku")) == F.col("spelling"), "left"
    )
    return matched.drop("spelling")


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Return duplicate order ids and the units by which exact duplicates inflate demand.

    The duplicate ids are found first, from two narrow columns. If there are few, Spark pushes the
    semi-join below the aggregates and compares only their orders. Otherwise the join runs after
    aggregation, where even a heavily skewed id has been reduced to a single row.
    """
    orders_with_id = orders.filter(F.col("order_id").isNotNull())
    duplicate_ids = broadcast_if_small(
        orders_with_id.groupBy("order_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("source_file").alias("file_count"),
        )
        .filter(F.col("copies") > 1)
    )
    return (
        orders_with_id.groupBy("order_id", "pos_id", "timestamp", "items")
        .agg(F.count("*").alias("alike"))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("versions"),
            F.sum((F.col("alike") - 1) * item_units(F.col("items"))).alias(
                "surplus_units"
            ),
        )
        .join(duplicate_ids, "order_id", "left_semi")
        .join(duplicate_ids, "order_id")
        .select(*duplicate_ids.columns, "versions", "surplus_units")
    )


def find_demand_date_mismatches(orders: DataFrame) -> DataFrame:
    """Find where demand by file date, which the plan uses, differs from demand by sale date."""
    file_date = F.col("business_date")
    sale_date = F.col("sale_date")
    calendar_date = F.col("calendar_date")
    quantity = F.col("quantity")
    # Emit one row per order if its file and sale dates match, and two if it arrived late.
    orders_by_date = (
        with_column_computed_once(
            orders, "sale_date", parse_strict_date(F.substring("timestamp", 1, 10))
        )
        .filter(sale_date.isNotNull())
        .withColumn(
            "calendar_date",
            F.explode(F.array(file_date, F.nullif(sale_date, file_date))),
        )
        .filter(calendar_date.isNotNull())
    )
    return (
        order_lines(orders_by_date, calendar_date, file_date, sale_date)
        .filter(F.col("sku").isNotNull())
        .groupBy(calendar_date, "sku")
        .agg(
            total(F.when(calendar_date == file_date, quantity)).alias("file_demand"),
            total(F.when(calendar_date == sale_date, quantity)).alias("sale_demand"),
        )
        .withColumn("difference", F.col("sale_demand") - F.col("file_demand"))
        .filter(F.col("difference") != 0)
    )


def _filter_unknown_skus(df: DataFrame, products: DataFrame) -> DataFrame:
    """Return the rows whose ``sku`` is not in the product catalogue.

    Callers aggregate first, so a best-selling SKU can't skew a shuffle join. If the catalogue is
    small enough to broadcast, Spark pushes the join below the aggregate automatically.
    """
    return df.join(
        products.select(F.col("product_id").alias("sku")), "sku", "left_anti"
    )


def _with_validation_result(
    counts: DataFrame,
    error_columns: list[str],
    sku_rows: DataFrame,
    products: DataFrame,
) -> DataFrame:
    unknown_sku_counts = (
        _filter_unknown_skus(sku_rows.groupBy("source_file", "sku").count(), products)
        .groupBy("source_file")
        .agg(F.sum("count").alias("unknown_skus"))
    )
    return (
        counts.join(unknown_sku_counts, "source_file", "left")
        .fillna({"unknown_skus": 0})
        .withColumn("passed", F.greatest(*error_columns, "unknown_skus") == 0)
    )
