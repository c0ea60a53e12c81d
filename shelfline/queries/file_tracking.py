"""Queries that track pending, missing, landed and archived source files."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import deliveries
from shelfline.plans.validation import check_sources
from shelfline.plans.zones import archive_valid_dates, land_files
from shelfline.sinks.lake import Lake
from shelfline.sources.inputs import Inputs


def source_file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and total size of inbox files per feed and date."""
    return check_sources(Inputs(spark, folder), Lake.scratch(spark)).counts


def land_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land inbox files in the raw zone by date and feed, skipping file names without a date."""
    return land_files(Inputs(spark, folder), Lake.scratch(spark))


def archive_processed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land inbox files, move those for valid dates to the processed zone, and list the archive."""
    inputs = Inputs(spark, folder)
    lake = Lake.scratch(spark)
    land_files(inputs, lake)
    return archive_valid_dates(inputs, lake).drop("archived_at")


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find inbox files that are not yet archived or differ from the archived version."""
    inputs = Inputs(spark, folder)
    manifest = deliveries.build_manifest(
        deliveries.filter_regular_deliveries(inputs.inbox())
    )
    return deliveries.find_pending_files(manifest, inputs.archive())


def misnamed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find inbox files whose names prevent loading, and infer their likely business date."""
    return deliveries.find_misnamed_files(
        deliveries.build_manifest(Inputs(spark, folder).inbox())
    )


def missing_daily_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find the stores and warehouses with a missing file for each date."""
    inputs = Inputs(spark, folder)
    file_names = inputs.loaded_names().union(inputs.inbox().select("feed", "file_name"))
    return deliveries.find_missing_files(inputs.table("feed_sources"), file_names)


def archive_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the loaded history's source files with the archive, per feed and date."""
    inputs = Inputs(spark, folder)
    return deliveries.reconcile_archive(inputs.loaded_names(), inputs.archive())
