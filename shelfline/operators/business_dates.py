"""Helpers for deriving business dates from file names and listing the dates a job processes.

A list of dates is bounded by the calendar rather than by data volume (a century has 36,525 days),
so it is safe to broadcast, store in a single array or collect to the driver.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.dates import file_date
from shelfline.operators.frames import create_local_df, with_column_computed_once

# The dates a job should process; None means all dates in the input.
Dates = Sequence[dt.date] | None


def with_file_date(df: DataFrame, filename_col: str = "source_file") -> DataFrame:
    """Add ``business_date``, parsed from the file name, or null if the name has no date."""
    return with_column_computed_once(df, "business_date", file_date(filename_col))


def filter_dated_rows(df: DataFrame, filename_col: str = "source_file") -> DataFrame:
    """Add ``business_date`` and drop rows whose file name has no date."""
    return with_file_date(df, filename_col).filter(F.col("business_date").isNotNull())


def date_range(start: dt.date, end: dt.date) -> list[dt.date]:
    """Return every calendar date from ``start`` to ``end``, inclusive."""
    return [start + dt.timedelta(offset) for offset in range((end - start).days + 1)]


def create_dates_df(spark: SparkSession, dates: Sequence[dt.date]) -> DataFrame:
    """Create a DataFrame with a single ``business_date`` column from ``dates``."""
    return create_local_df(
        spark, ({"business_date": day} for day in dates), "business_date date"
    )


def distinct_dates(df: DataFrame) -> DataFrame:
    """Return one row per distinct ``business_date`` in ``df``."""
    return df.select("business_date").distinct()


def common_dates(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Return the dates present in both feeds, which are the dates that can be planned."""
    return filter_to_matching_dates(distinct_dates(orders), stock)


def filter_to_matching_dates(df: DataFrame, other: DataFrame) -> DataFrame:
    """Keep the rows whose ``business_date`` also occurs in ``other``."""
    return df.join(F.broadcast(distinct_dates(other)), "business_date", "left_semi")


def collect_dates(df: DataFrame) -> list[dt.date | None]:
    """Collect the distinct dates in ``df`` as a sorted list, with None last if any date is null."""
    dates = [row.business_date for row in distinct_dates(df).collect()]
    return sorted(dates, key=lambda day: day or dt.date.max)


def date_array(df: DataFrame) -> Column:
    """Return the distinct dates in ``df`` as a sorted array, in a scalar subquery."""
    return (
        distinct_dates(df).agg(F.sort_array(F.collect_list("business_date"))).scalar()
    )


def with_date_index(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add each row's zero-based ``date_index`` in ``calendar``, and the total ``date_count``."""
    sorted_dates = distinct_dates(calendar).agg(
        F.sort_array(F.collect_list("business_date")).alias("all")
    )
    date_lookup = sorted_dates.select(
        F.posexplode("all").alias("date_index", "business_date"),
        F.size("all").alias("date_count"),
    )
    return df.join(F.broadcast(date_lookup), "business_date")
