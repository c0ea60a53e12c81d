"""Track files by name and size to find pending, missing, changed and unarchived deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import extract_last_date, extract_delivery_date
from shelfline.functions.quantities import total
from shelfline.operators.business_dates import filter_dated_rows, with_file_date
from shelfline.operators.frames import union_all
from shelfline.schemas import FEEDS, FILE_KEY
from shelfline.session import checkpoint_dataframe


def has_feed_extension() -> Column:
    """Check whether a file name ends with its feed's lowercase extension."""
    file_name = F.col("file_name")
    feed_name = F.col("feed")
    cases = (
        F.when(feed_name == feed.name, file_name.endswith(feed.extension))
        for feed in FEEDS
    )
    return F.coalesce(*cases)


def filter_by_feed_extension(files: DataFrame) -> DataFrame:
    """Return the files to validate, excluding other extensions such as ``.tmp`` uploads."""
    return files.filter(has_feed_extension())


def is_regular_delivery() -> Column:
    """Check whether a file name matches ``*_yyyy-MM-dd`` plus its feed's extension."""
    cases = (
        F.when(
            F.col("feed") == feed.name,
            extract_delivery_date("file_name", feed.extension),
        )
        for feed in FEEDS
    )
    return F.coalesce(*cases).isNotNull()


def filter_regular_deliveries(files: DataFrame) -> DataFrame:
    """Return the correctly named files, which are used for loading and planning."""
    return files.filter(is_regular_delivery())


def content_bytes() -> Column:
    """Return the size of a file's ``content`` in UTF-8 bytes."""
    return F.octet_length("content").cast("bigint")


def build_manifest(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``size_bytes``, reading the content only if the size is missing."""
    has_size = "size_bytes" in files.columns
    return (
        files if has_size else files.withColumn("size_bytes", content_bytes())
    ).drop("content")


def count_files(manifest: DataFrame) -> DataFrame:
    """Summarise the number and size of files in ``manifest`` per feed and date."""
    return manifest.groupBy("feed", "business_date").agg(
        F.count("*").alias("file_count"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("modified_at").alias("last_modified"),
    )


def find_pending_files(manifest: DataFrame, archive: DataFrame) -> DataFrame:
    """Return ``manifest`` files that are not in the archive (NEW) or differ in size (CHANGED)."""
    archived_df = archive.select(
        "feed", "file_name", F.col("size_bytes").alias("archived_bytes")
    )
    reason = F.when(F.col("archived_bytes").isNull(), "NEW").otherwise("CHANGED")
    return (
        manifest.join(archived_df, FILE_KEY, "left")
        .filter(~F.col("size_bytes").eqNullSafe(F.col("archived_bytes")))
        .withColumn("reason", reason)
        .select(
            "feed",
            "file_name",
            "business_date",
            "reason",
            "size_bytes",
            "archived_bytes",
        )
    )


def find_misnamed_files(manifest: DataFrame) -> DataFrame:
    """Return ``manifest`` files whose names prevent loading, with the reason and likely date."""
    reason = (
        F.when(~has_feed_extension(), "WRONG_EXTENSION")
        .when(F.col("business_date").isNull(), "NO_DATE")
        .otherwise("IRREGULAR_NAME")
    )
    return manifest.filter(~is_regular_delivery()).select(
        "feed",
        "file_name",
        reason.alias("reason"),
        extract_last_date("file_name").alias("likely_date"),
        "size_bytes",
    )


def find_missing_files(sources: DataFrame, files: DataFrame) -> DataFrame:
    """Return each source and date with no file, within the date range spanned by all files."""
    prefix = F.substring_index("file_name", "_", 2).alias("file_prefix")
    deliveries = checkpoint_dataframe(
        filter_dated_rows(filter_by_feed_extension(files), "file_name")
        .groupBy("feed", prefix)
        .agg(F.collect_set("business_date").alias("days"))
    )
    calendar = deliveries.agg(
        F.sequence(F.min(F.array_min("days")), F.max(F.array_max("days")))
    )
    missing_dates = F.array_except(
        "calendar", F.coalesce("days", F.array().cast("array<date>"))
    )
    return (
        sources.join(deliveries, ["feed", "file_prefix"], "left")
        .withColumn("calendar", calendar.scalar())
        .select(
            F.explode(missing_dates).alias("business_date"),
            "file_prefix",
            "feed",
            "source_id",
        )
    )


def reconcile_archive(loaded_files: DataFrame, archive: DataFrame) -> DataFrame:
    """Reconcile the loaded history's source files with the archive, per feed and date."""
    is_loaded = F.col("loaded").isNotNull()
    is_archived = F.col("size_bytes").isNotNull()
    files = (
        union_all([loaded_files.withColumn("loaded", F.lit(True)), archive])
        .groupBy("feed", "file_name")
        .agg(F.max("loaded").alias("loaded"), F.max("size_bytes").alias("size_bytes"))
    )
    return (
        with_file_date(files, "file_name")
        .groupBy("feed", "business_date")
        .agg(
            F.count_if(is_loaded).alias("loaded_count"),
            F.count_if(is_archived).alias("archived_count"),
            F.count_if(~is_archived).alias("not_archived"),
            F.count_if(~is_loaded).alias("not_loaded"),
            total("size_bytes").alias("archived_bytes"),
        )
    )


def archive_listing(archive: DataFrame, processed_files: DataFrame) -> DataFrame:
    """Upsert ``processed_files`` into the archive listing and record each entry's ``action``."""
    entry = F.struct("size_bytes", "archived_at")
    action = (
        F.when(F.col("new").isNull(), "KEPT")
        .when(F.col("old").isNull(), "ADDED")
        .otherwise("REPLACED")
    )
    entries = archive.select(*FILE_KEY, entry.alias("old")).join(
        processed_files.select(*FILE_KEY, entry.alias("new")), FILE_KEY, "full"
    )
    return (
        with_file_date(entries, "file_name")
        .withColumn("entry", F.coalesce("new", "old"))
        .select(*FILE_KEY, "business_date", "entry.*", action.alias("action"))
    )
