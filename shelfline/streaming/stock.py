"""Streaming job that tracks each warehouse's latest stock, handling out-of-order snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.quantities import total
from shelfline.operators.business_dates import filter_dated_rows
from shelfline.operators.frames import broadcast_if_small, union_all
from shelfline.schemas import STOCK
from shelfline.session import cached
from shelfline.streaming.runner import Streams

# A batch rewrites only its warehouses' buckets. This value makes hash collisions rare while
# keeping the bucket list bounded. It must not change for the lifetime of the table.
_NUM_BUCKETS = 65_536


def current_stock(streams: Streams) -> DataFrame:
    """Maintain and return a table of the latest snapshot for each warehouse.

    The table itself serves as the state. It stays the size of one day's counts, whereas a
    streaming aggregation would retain state for every date.
    """
    table = streams.rolling_lake().current_stock

    def update_stock(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as counts:
            buckets = [
                row.bucket for row in counts.select("bucket").distinct().collect()
            ]
            table.update(
                buckets, lambda existing: apply_counts(existing, counts, batch_id)
            )

    stock_stream = (
        filter_dated_rows(streams.table(STOCK.history_table))
        .filter(F.col("warehouse_id").isNotNull())
        .select("warehouse_id", "sku", "business_date", "quantity_on_hand")
        .withColumn("bucket", F.pmod(F.hash("warehouse_id"), _NUM_BUCKETS))
    )
    streams.run("current_stock", stock_stream.writeStream.foreachBatch(update_stock))
    return table.read().filter(F.col("sku").isNotNull()).drop("batch", "bucket")


def apply_counts(existing: DataFrame, counts: DataFrame, batch_id: int) -> DataFrame:
    """Merge a batch of stock counts into ``existing``, keeping each warehouse's latest date.

    Each row stores the ID of the batch that wrote it, so a replayed batch is not double-counted.
    Rows with a null SKU are also stored, as they may be the only evidence of a newer snapshot.
    """
    combined = union_all([existing, counts])
    warehouse_state = combined.groupBy("warehouse_id").agg(
        F.max("business_date").alias("business_date"),
        F.max("batch").eqNullSafe(batch_id).alias("applied"),
    )
    return (
        combined.join(
            broadcast_if_small(warehouse_state), ["warehouse_id", "business_date"]
        )
        .filter(F.col("batch").isNotNull() | ~F.col("applied"))
        .groupBy("bucket", "warehouse_id", "business_date", "sku")
        .agg(total("quantity_on_hand").alias("quantity_on_hand"))
        .withColumn("batch", F.lit(batch_id).cast("bigint"))
    )
