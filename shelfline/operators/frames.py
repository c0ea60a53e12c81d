"""DataFrame utilities shared by the other operators."""

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfline.session import checkpoint_dataframe

# Broadcast row limit: tens of megabytes, assuming a few key and numeric columns per row.
MAX_BROADCAST_ROWS = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    Catalyst inlines a projected expression into each filter that it pushes past the projection,
    which would parse a file or a date several times. Generator output is not inlined.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows.

    Intended for join inputs derived from a fact table, whose size Spark would know only after
    shuffling the other side too. Larger inputs fall back to a regular shuffle join.
    """
    checkpointed_df = checkpoint_dataframe(df)
    return (
        F.broadcast(checkpointed_df)
        if checkpointed_df.count() <= max_rows
        else checkpointed_df
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism only if ``df`` has under half that many partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 < parallelism
        else df
    )


def create_local_df(spark: SparkSession, rows: Iterable[dict], ddl: str) -> DataFrame:
    """Create a small DataFrame of run metadata from local rows, such as one per date."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
