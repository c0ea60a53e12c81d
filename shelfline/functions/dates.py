"""Strict date and timestamp parsing, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.policy import DEFAULT_LEAD_DAYS

# Spark's casts also accept "2026-3-2" or trailing text, so validate the format before casting.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_strict_date(text: Column) -> Column:
    """Parse ``text`` as a date in exact ``yyyy-MM-dd`` format; null if invalid."""
    return F.regexp_substr(text, F.lit(rf"^{_DATE_PATTERN}\z")).try_cast("date")


def strict_timestamp(text: Column) -> Column:
    """Parse ``text`` as timestamp_ntz in exact ``yyyy-MM-ddTHH:mm:ss`` format; null if invalid."""
    return F.when(
        text.rlike(rf"^{_DATE_PATTERN}T{_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def file_date(name: Column | str) -> Column:
    """Parse the date from a file name's last underscore-delimited segment, up to its first dot."""
    return parse_strict_date(
        F.substring_index(F.substring_index(name, "_", -1), ".", 1)
    )


def extract_delivery_date(name: Column | str, extension: str) -> Column:
    """Extract the date from a regular delivery's file name suffix, ``_yyyy-MM-dd<extension>``."""
    pattern = F.lit(rf"_{_DATE_PATTERN}\Q{extension}\E\z")
    return F.substring(F.regexp_substr(name, pattern), 2, 10).try_cast("date")


def extract_last_date(name: Column | str) -> Column:
    """Extract the last valid ``yyyy-MM-dd`` or ``yyyyMMdd`` date found anywhere in ``name``."""
    matches = F.regexp_extract_all(
        name, F.lit(rf"(?<![0-9])({_DATE_PATTERN}|[0-9]{{8}})(?![0-9])")
    )
    dates = F.transform(
        matches,
        lambda text: parse_strict_date(
            F.regexp_replace(text, "^(....)(..)(..)$", "$1-$2-$3")
        ),
    )
    return F.try_element_at(F.array_compact(dates), F.lit(-1))


def format_compact_date(date: Column) -> Column:
    """Format a date as ``yyyyMMdd`` for use in ids."""
    return F.replace(date.cast("string"), F.lit("-"))


def lead_days(lead_time_days: Column) -> Column:
    """Return the supplier lead time, falling back to the default if it is null or negative."""
    return F.when(lead_time_days >= 0, lead_time_days).otherwise(DEFAULT_LEAD_DAYS)
