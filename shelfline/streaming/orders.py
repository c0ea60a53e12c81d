"""Streaming jobs over orders: flattening, deduplication, demand alerts and hourly traffic.

Stores send late and duplicate data, sometimes weeks later, so none of these jobs uses a watermark.
"""

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import strict_timestamp
from shelfline.functions.orders import order_fingerprint
from shelfline.functions.quantities import item_units
from shelfline.operators.business_dates import collect_dates, filter_dated_rows
from shelfline.operators.demand import daily_demand, order_lines
from shelfline.operators.exceptions import demand_severity
from shelfline.operators.frames import with_column_computed_once
from shelfline.policy import DEFAULT_THRESHOLDS, Thresholds
from shelfline.schemas import ORDERS, UNPRICED_ORDER_SCHEMA
from shelfline.session import cached
from shelfline.sinks.tables import null_safe_anti_join
from shelfline.streaming.runner import Streams


def flatten_orders(streams: Streams) -> DataFrame:
    """Append each order line exactly once to a date-partitioned table and return the table."""
    orders = filter_dated_rows(_read_unpriced_orders(streams))
    lines = order_lines(orders, "business_date", "source_file", "pos_id")
    return _append_to_file_sink(streams, "order_lines", lines, "business_date")


def unique_orders(streams: Streams) -> DataFrame:
    """Deduplicate incoming orders by fingerprint, append them to a table and return the table.

    Orders with a null ID cannot be identified as duplicates, so they are all kept.
    """
    orders = streams.table(ORDERS.history_table)
    has_id = F.col("order_id").isNotNull()
    fingerprinted = orders.filter(has_id).withColumn("fingerprint", order_fingerprint())
    deduplicated = (
        _deduplicate_within_batches(fingerprinted)
        .dropDuplicates(["fingerprint"])
        .drop("fingerprint")
    )
    return _append_to_file_sink(
        streams, "unique_orders", deduplicated.unionByName(orders.filter(~has_id))
    )


def demand_alerts(
    streams: Streams, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Maintain and return a table of the SKUs and dates with high cumulative demand.

    Each batch contains full totals rather than deltas, so applying it is idempotent.
    """
    table = streams.rolling_lake().demand_alerts

    def update_alerts(batch: DataFrame, _: int) -> None:
        with cached(batch) as totals:
            severity = demand_severity(F.col("total_demand"), limits)
            alerts = totals.withColumn("severity", severity).filter(
                severity.isNotNull()
            )
            table.update(
                collect_dates(totals),
                lambda existing: null_safe_anti_join(
                    existing, totals, ["business_date", "sku"]
                ).unionByName(alerts),
            )

    running_totals = daily_demand(
        filter_dated_rows(_read_unpriced_orders(streams))
    ).drop("line_count")
    streams.run(
        "demand_alerts",
        running_totals.writeStream.outputMode("update").foreachBatch(update_alerts),
    )
    return table.read()


def hourly_traffic(streams: Streams) -> DataFrame:
    """Maintain and return a table of order counts and units per store and hour of sale."""
    table = streams.rolling_lake().hourly_traffic
    sold_at = F.col("sold_at")

    def upsert_traffic(batch: DataFrame, _: int) -> None:
        with cached(
            batch.withColumn("sale_date", F.col("hour_start").cast("date"))
        ) as totals:
            dates = collect_dates(
                totals.withColumnRenamed("sale_date", "business_date")
            )
            table.upsert(totals, ["pos_id", "hour_start"], dates)

    # Truncate the string because date_trunc would depend on the session time zone.
    hour_start = F.concat(F.substring("timestamp", 1, 13), F.lit(":00:00")).cast(
        "timestamp_ntz"
    )
    running_totals = (
        with_column_computed_once(
            _read_unpriced_orders(streams),
            "sold_at",
            strict_timestamp(F.col("timestamp")),
        )
        .filter(sold_at.isNotNull())
        .groupBy("pos_id", hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("order_count"),
            F.sum(item_units(F.col("items"))).alias("units"),
        )
    )
    streams.run(
        "hourly_traffic",
        running_totals.writeStream.outputMode("update").foreachBatch(upsert_traffic),
    )
    return table.read().drop("sale_date")


def _read_unpriced_orders(streams: Streams) -> DataFrame:
    return streams.table(ORDERS.history_table, UNPRICED_ORDER_SCHEMA)


def _append_to_file_sink(
    streams: Streams, name: str, df: DataFrame, *partition_by: str
) -> DataFrame:
    """Stream ``df`` to Spark's file sink, whose metadata log hides files from failed batches."""
    path = f"{streams.lake.root}/tables/{name}"
    writer = df.writeStream.format("parquet").option("path", path)
    streams.run(name, writer.partitionBy(*partition_by) if partition_by else writer)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Keep one row per fingerprint in each Arrow batch of each task.

    Streaming ``dropDuplicates`` has no map-side aggregation, so a store repeatedly resending one
    order would otherwise cause skew by shuffling every duplicate to the same task.
    """

    def keep_first_occurrences(batches):
        for batch in batches:
            fingerprints = batch["fingerprint"]
            yield batch.take(pc.index_in(pc.unique(fingerprints), fingerprints))

    return df.mapInArrow(keep_first_occurrences, df.schema)
