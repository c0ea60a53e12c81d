"""Upsert parsed files into the history table, keyed by source file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import file_date
from shelfline.functions.quantities import item_count, item_units, total
from shelfline.operators.frames import broadcast_if_small, union_all
from shelfline.schemas import ORDERS, Feed


def upsert_file_records(history: DataFrame, files: DataFrame) -> DataFrame:
    """Upsert each file's ``records`` into ``history``, replacing rows from the same file name."""
    updates = files.withColumnRenamed("file_name", "source_file")
    unchanged_df = history.join(
        broadcast_if_small(updates.select("source_file")), "source_file", "left_anti"
    )
    return unchanged_df.unionByName(
        updates.select("source_file", "business_date", F.inline("records"))
    )


def build_merge_report(
    feed: Feed, merged_df: DataFrame, existing_files: DataFrame, files: DataFrame
) -> DataFrame:
    """Report each source file's merge action (KEPT, ADDED or REPLACED) and post-merge totals."""
    if feed == ORDERS:
        metrics = {
            "order_count": F.count("*"),
            "line_count": F.sum(item_count(F.col("items"))),
            "units": F.sum(item_units(F.col("items"))),
        }
    else:
        metrics = {
            "record_count": F.count("*"),
            "sku_count": F.count_distinct("sku"),
            "units": F.sum("quantity_on_hand"),
        }
    report_inputs = [
        merged_df.groupBy("source_file").agg(
            *(expr.alias(name) for name, expr in metrics.items())
        ),
        existing_files.select("source_file", F.lit(True).alias("known")),
        files.select(
            F.col("file_name").alias("source_file"), F.lit(True).alias("sent")
        ),
    ]
    action = (
        F.when(F.count("sent") == 0, "KEPT")
        .when(F.count("known") == 0, "ADDED")
        .otherwise("REPLACED")
    )
    return (
        union_all(report_inputs)
        .groupBy("source_file")
        .agg(
            file_date("source_file").alias("business_date"),
            action.alias("action"),
            *(total(name).alias(name) for name in metrics),
        )
    )
