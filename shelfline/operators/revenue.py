"""Order line validation and weekly revenue aggregation.

Each line duplicates its order's id, store, timestamp and file, so full lines are never shuffled.
Each order is shuffled once, to the task that writes its date, and exploded there. Duplicates and
categories are computed from keys only and co-partitioned with the orders.
"""

import datetime as dt
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.orders import is_valid_price, order_fingerprint
from shelfline.functions.quantities import zero_if_null, integer_divide
from shelfline.operators.frames import MAX_BROADCAST_ROWS, create_local_df
from shelfline.operators.skew import salted_join
from shelfline.session import materialize_to_parquet

# Approximate maximum number of lines per task; sorting this many takes about 200 MB.
LINES_PER_TASK = 500_000

_SUM_COLUMNS = ("line_count", "units", "revenue")

Partitioner = Callable[[DataFrame], DataFrame]


def _bit_mask(value: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``value`` modulo 64 set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )


def _build_partitioner(date_counts: DataFrame) -> Partitioner:
    """Build a partitioner that assigns rows a ``task`` by ``business_date`` and ``order_row``.

    The cumulative line count over the sorted dates is split into equal ranges, so a large date
    spans several tasks and small dates share one. DataFrames that use the same partitioner can be
    joined on ``task`` without another shuffle.
    """
    spark = date_counts.sparkSession
    offsets = []
    total_lines = 0
    for day, line_count in sorted(
        date_counts.collect(), key=lambda row: row.business_date or dt.date.min
    ):
        offsets.append({"_day": day, "_before": total_lines, "_lines": line_count})
        total_lines += line_count
    offsets_df = F.broadcast(
        create_local_df(spark, offsets, "_day date, _before bigint, _lines bigint")
    )
    num_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_lines / LINES_PER_TASK)
    )
    # Keep adjacent rows together for better compression.
    offset_in_date = F.pmod(F.xxhash64(F.shiftright("order_row", 7)), F.col("_lines"))
    task_id = integer_divide(
        F.col("_before") + offset_in_date, total_lines // num_tasks + 1
    )

    def repartition_by_task(df: DataFrame) -> DataFrame:
        return (
            df.join(offsets_df, F.col("business_date").eqNullSafe(F.col("_day")))
            .select(*df.columns, task_id.cast("int").alias("task"))
            .repartitionById(num_tasks, "task")
        )

    return repartition_by_task


def _find_duplicate_candidates(orders_with_ids: DataFrame) -> DataFrame:
    """Return all dated orders with a duplicate id, store and timestamp, plus some false positives.

    Duplicate hashes are broadcast as a bounded bitmap; false positives increase as it fills up.
    """
    digest = F.col("digest")
    hashed = orders_with_ids.withColumn(
        "digest", F.xxhash64("order_id", "pos_id", "timestamp")
    )
    eligible = hashed.dropna(subset=["order_id", "business_date"])
    word_index = F.pmod(F.shiftright(digest, 6), F.lit(MAX_BROADCAST_ROWS))
    duplicate_hashes = eligible.groupBy(digest).count().filter(F.col("count") > 1)
    bitmap = duplicate_hashes.groupBy(word_index.alias("word")).agg(
        F.bit_or(_bit_mask(digest)).alias("bits")
    )
    is_set = (word_index == F.col("word")) & (
        F.col("bits").bitwiseAND(_bit_mask(digest)) != 0
    )
    return eligible.join(F.broadcast(bitmap), is_set, "left_semi")


def _find_duplicate_orders(orders_with_ids: DataFrame) -> DataFrame:
    """Return duplicates of earlier orders, salting the join for heavily duplicated orders."""
    sort_columns = ["business_date", "source_file", "order_row"]
    candidates = materialize_to_parquet(
        _find_duplicate_candidates(orders_with_ids).select(
            *sort_columns, order_fingerprint().alias("fingerprint")
        )
    )
    first_row_id = F.min(F.struct(*sort_columns))["order_row"]
    duplicate_groups = materialize_to_parquet(
        candidates.groupBy("fingerprint")
        .agg(first_row_id.alias("first_copy"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    return (
        salted_join(candidates, duplicate_groups, "fingerprint", F.col("order_row"))
        .filter("order_row != first_copy")
        .select("business_date", "order_row", "first_copy")
    )


def _count_lines_by_sku_and_date(
    orders: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Count lines per SKU and per date, as ``members``, in a single scan.

    The SKU counts also include ``category`` and ``known`` (whether the SKU is in ``products``).
    """
    sku = F.col("sku")
    is_known = F.col("product_id").isNotNull().alias("known")
    counts = materialize_to_parquet(
        orders.select("business_date", F.explode("items.sku").alias("sku"))
        .groupingSets([["sku"], ["business_date"]], "sku", "business_date")
        .agg(F.count("*").alias("members"), (F.grouping("sku") == 1).alias("by_date"))
        .filter(sku.isNotNull() | F.col("by_date"))
        .join(products, sku == F.col("product_id"), "left")
        .select("business_date", "sku", "members", is_known, "category")
    )
    sku_counts = counts.filter(sku.isNotNull()).drop("business_date")
    return sku_counts, counts.filter(sku.isNull()).select("business_date", "members")


def _compute_hot_sku_threshold(sold: DataFrame) -> int:
    """Return the lowest line count such that the SKUs above it fit the broadcast limit."""
    # Safe to collect: n lines produce at most sqrt(2n) distinct counts.
    histogram = sold.groupBy("members").count().collect()
    cumulative_skus = 0
    for line_count, sku_count in sorted(histogram, reverse=True):
        cumulative_skus += sku_count
        if cumulative_skus > MAX_BROADCAST_ROWS:
            return line_count
    return 0


def _join_products(
    lines: DataFrame,
    orders_with_ids: DataFrame,
    sold: DataFrame,
    partitioner: Partitioner,
) -> DataFrame:
    """Add ``known`` and ``category`` to the partitioned order lines without shuffling them.

    Hot SKUs are broadcast. The rest are too rare to cause skew and are joined to their line keys
    from ``orders_with_ids``.
    """
    threshold = _compute_hot_sku_threshold(sold)
    is_hot = F.col("members") > threshold
    hot_skus = F.broadcast(sold.filter(is_hot).drop("members"))
    lines = lines.join(hot_skus, "sku", "left")
    if not threshold:
        return lines
    order_keys = ["business_date", "order_row"]
    rare_sku_lookup = partitioner(
        orders_with_ids.select(
            *order_keys, F.posexplode("items.sku").alias("item_index", "sku")
        )
        .join(hot_skus, "sku", "left_anti")
        .join(sold.filter(~is_hot & F.col("known")), "sku")
        .select(*order_keys, "item_index", F.struct("known", "category").alias("rare"))
    ).drop("business_date")
    return (
        lines.join(
            rare_sku_lookup.hint("shuffle_hash"),
            ["task", "order_row", "item_index"],
            "left",
        )
        .withColumn("known", F.coalesce("known", "rare.known"))
        .withColumn("category", F.coalesce("category", "rare.category"))
    )


def checked_lines(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per order item with its first rejection ``reason``, or null for a valid sale.

    Dated rows with the same non-null id, store, timestamp and items count as one order, on its
    earliest date. ``order_number`` identifies each row of ``orders`` within a single result. The
    output is clustered by date in balanced partitions, ready to write. ``orders`` is read once.
    """
    orders_with_ids = materialize_to_parquet(
        orders.filter(F.size("items") > 0).withColumn(
            "order_row", F.monotonically_increasing_id()
        ),
        compression="zstd",
    )
    sku_counts, date_counts = _count_lines_by_sku_and_date(orders_with_ids, products)
    partitioner = _build_partitioner(date_counts)
    duplicates = partitioner(_find_duplicate_orders(orders_with_ids)).drop(
        "business_date"
    )
    lines = (
        partitioner(orders_with_ids)
        .join(duplicates.hint("shuffle_hash"), ["task", "order_row"], "left")
        .sortWithinPartitions("business_date", "pos_id", "order_row")
        .withColumn("order_number", F.monotonically_increasing_id())
        .select("*", F.posexplode("items").alias("item_index", "item"))
        .select("*", "item.*")
    )
    reason = (
        F.when(F.col("business_date").isNull(), "undated_file")
        .when(F.col("first_copy").isNotNull(), "repeated_order")
        .when(~F.col("known").eqNullSafe(True), "unknown_sku")
        .when(zero_if_null("quantity") <= 0, "invalid_quantity")
        .when(~is_valid_price(F.col("price")), "invalid_price")
    )
    line_columns = [
        "order_number",
        "item_index",
        "item.*",
        "category",
        reason.alias("reason"),
    ]
    order_columns = orders.drop("items").columns
    return _join_products(lines, orders_with_ids, sku_counts, partitioner).select(
        *order_columns, *line_columns
    )


def weekly_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate orders, lines, units and revenue by week, store and category, with subtotals.

    An order has one week and one store but can span categories, so distinct orders are counted
    per store both with and without category. Every other ``level`` sums those counts. The counts
    are exact and use bitmaps, so up to 64 consecutive order numbers share one shuffled row.
    """
    week_start = F.date_sub("business_date", F.weekday("business_date"))
    bitmap_keys = ["week_start", "pos_id", "word"]
    order_count = F.sum(F.bit_count("orders")).alias("order_count")
    store_totals = (
        sales.withColumns(
            {"week_start": week_start, "word": F.shiftright("order_number", 6)}
        )
        .groupingSets(
            [bitmap_keys, [*bitmap_keys, "category"]], *bitmap_keys, "category"
        )
        .agg(
            (F.grouping("category") == 0).alias("by_category"),
            F.bit_or(_bit_mask(F.col("order_number"))).alias("orders"),
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum(F.col("quantity") * F.col("price")).alias("revenue"),
        )
        .groupBy("week_start", "pos_id", "category", "by_category")
        .agg(order_count, *(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )
    levels = F.when(
        F.col("by_category"), F.lit(["STORE_CATEGORY", "CATEGORY"])
    ).otherwise(F.lit(["STORE", "WEEK", "TOTAL"]))
    level = F.col("level")
    return (
        store_totals.withColumn("level", F.explode(levels))
        .groupBy(
            level,
            F.when(level != "TOTAL", F.col("week_start")).alias("week_start"),
            F.when(level.isin("STORE_CATEGORY", "STORE"), F.col("pos_id")).alias(
                "pos_id"
            ),
            "category",
        )
        .agg(*(F.sum(name).alias(name) for name in ("order_count", *_SUM_COLUMNS)))
    )
