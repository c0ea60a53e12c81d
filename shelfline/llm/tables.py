"""DataFrame helpers shared by the corpus operators. None of them run Python on executors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.session import materialize_to_parquet


def column(name: str) -> Column:
    """Return the top-level column ``name``, escaping any special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def document_key(id_col: str, text_col: str) -> Column:
    """Build a key that disambiguates null or duplicate ids by text hash. Sorts by id, nulls last."""
    return F.struct(
        column(id_col).isNull().alias("unnamed"),
        column(id_col).alias("id"),
        F.xxhash64(column(text_col)).alias("text_hash"),
    )


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with operator columns."""
    return F.struct(*map(column, df.columns)).alias("row")


def unpack_row(df: DataFrame, results: dict[str, Column]) -> DataFrame:
    """Undo ``pack_row`` and add ``results``, replacing any columns with the same name."""
    result_cols = {name.lower(): value.alias(name) for name, value in results.items()}
    row_cols = [
        result_cols.pop(name.lower(), F.col("row").getField(name).alias(name))
        for name in df.schema["row"].dataType.names
    ]
    return df.select(*row_cols, *result_cols.values())


def materialise_with_row_ids(df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` with unique row ids that increase in sort order but may have gaps."""
    return materialize_to_parquet(df.withColumn(name, F.monotonically_increasing_id()))
