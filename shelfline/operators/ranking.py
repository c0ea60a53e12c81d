"""Row numbers and running totals for groups too large for one task.

A window partitioned by date would sort a whole day on one core. Instead, rows are range-partitioned
by both group and sort key, so a large group spans many partitions. A small offset table gives the
number of rows that each group has in preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.quantities import integer_divide
from shelfline.operators.frames import broadcast_if_small
from shelfline.session import checkpoint_dataframe

SortKeys = Sequence[Column | str]


def add_row_number(
    df: DataFrame,
    group_keys: Sequence[str],
    sort_keys: SortKeys,
    output_column: str = "position",
) -> DataFrame:
    """Number each group's rows from 1, without gaps. The group keys must not be null."""
    # Range boundaries are sampled, so checkpoint to give both downstream reads the same partitions.
    # Within a partition, consecutive rows get consecutive ids.
    partitioned = checkpoint_dataframe(
        df.repartitionByRange(*group_keys, *sort_keys)
        .sortWithinPartitions(*group_keys, *sort_keys)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    join_keys = [*group_keys, "_slice"]
    preceding_rows = F.sum("rows").over(
        Window.partitionBy(*group_keys).orderBy("_slice")
    ) - F.col("rows")
    offsets = (
        partitioned.groupBy(*join_keys)
        .agg(F.count("*").alias("rows"), F.min("_id").alias("first_id"))
        .select(*join_keys, (preceding_rows - F.col("first_id") + 1).alias("_offset"))
    )
    return partitioned.join(broadcast_if_small(offsets), join_keys).select(
        *df.columns, (F.col("_id") + F.col("_offset")).alias(output_column)
    )


def top_n_per_group(
    df: DataFrame, group_keys: Sequence[str], sort_keys: SortKeys, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their ``position``.

    Spark applies the limit in every task before the shuffle, so group size doesn't matter.
    """
    position = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*sort_keys))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def page_number(position: Column, page_size: int) -> Column:
    """Return the 1-based page number for a row position."""
    return integer_divide(position - 1, page_size) + 1


def add_running_total(
    df: DataFrame, value_column: str, output_column: str, page_size: int = 1_000_000
) -> DataFrame:
    """Add the cumulative sum of ``value_column`` by ``position``, one page of rows per task."""
    paged = df.withColumn("_page", page_number(F.col("position"), page_size))
    cumulative_page_sum = F.sum("sum").over(Window.orderBy("_page"))
    page_offsets = (
        paged.groupBy("_page")
        .agg(F.sum(value_column).alias("sum"))
        .select("_page", (cumulative_page_sum - F.col("sum")).alias("_carried"))
    )
    sum_within_page = F.sum(value_column).over(
        Window.partitionBy("_page").orderBy("position")
    )
    return paged.join(page_offsets, "_page").select(
        *df.columns, (F.col("_carried") + sum_within_page).alias(output_column)
    )
