"""Land inbox files in the raw zone and archive them to the processed zone.

Both zones store file names and contents in Parquet, partitioned by date and feed, to avoid the
small files problem of keeping millions of files of a few kilobytes each.
"""

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.business_dates import Dates, collect_dates
from shelfline.operators.deliveries import (
    archive_listing,
    is_regular_delivery,
    build_manifest,
    filter_regular_deliveries,
)
from shelfline.operators.frames import union_all
from shelfline.plans.intake import Intake
from shelfline.schemas import FILE_KEY
from shelfline.session import checkpoint_dataframe, run_concurrently
from shelfline.sinks.lake import Lake
from shelfline.sinks.tables import Table, in_partitions, null_safe_anti_join
from shelfline.sources.inputs import Inputs

log = logging.getLogger(__name__)


def land_files(inputs: Inputs, lake: Lake) -> DataFrame:
    """Upsert dated inbox files into the raw zone by file key and return every file's status.

    Files that have already landed and are unchanged are not rewritten.
    """
    inbox = inputs.inbox()
    is_dated = F.col("business_date").isNotNull()
    files = inbox.filter(is_dated)
    dates = collect_dates(files)
    _, skipped = run_concurrently(
        inputs.spark,
        lambda: lake.raw.upsert(
            _find_new_or_changed_files(lake.raw, files, dates), FILE_KEY, dates
        ),
        lambda: lake.skipped_files.log(inbox.filter(~is_dated)),
    )
    if count := skipped.count():
        log.warning(
            "%d undated files were skipped; see %s", count, lake.skipped_files.location
        )
    landed = build_manifest(lake.raw.read(dates)).join(files, FILE_KEY, "left_semi")
    return union_all([landed, skipped]).select(
        *FILE_KEY,
        "business_date",
        F.when(is_dated, "LANDED").otherwise("SKIPPED").alias("status"),
        F.col("size_bytes").alias("landed_bytes"),
    )


def archive_valid_dates(inputs: Inputs, lake: Lake, dates: Dates = None) -> DataFrame:
    """Archive the raw files of dates that pass the daily run's validation and return the listing.

    Each date's pending and archived files are validated together, so late-arriving files can also
    be archived. Files are removed from the raw zone last, so an interrupted run is safe to retry.
    """
    lake.raw.restore()
    pending_files = filter_regular_deliveries(lake.raw.read(dates))
    received_files = filter_regular_deliveries(
        lake.stored_files(collect_dates(pending_files))
    )
    days = Intake.parse(received_files, validate=True).days
    valid_days = [day for day in days if day.status == "SUCCESS"]
    archive_dates = [day.business_date for day in valid_days]
    listing = archive_files(
        inputs,
        lake,
        pending_files.filter(F.col("business_date").isin(archive_dates)),
        archive_dates,
    )
    lake.raw.update(archive_dates, lambda files: files.filter(~is_regular_delivery()))
    for day in valid_days:
        log.info(
            "The archive of %s holds %d order and %d stock files",
            day.business_date,
            day.order_file_count,
            day.stock_file_count,
        )
    return listing


def archive_files(
    inputs: Inputs, lake: Lake, files: DataFrame, dates: list[dt.date]
) -> DataFrame:
    """Upsert ``files`` into the processed zone by file key and return the full archive listing.

    Only the listing partitions for ``dates``, the files' business dates, are overwritten.
    """
    inputs = inputs.with_lake(lake)
    lake.processed.upsert(files, FILE_KEY, dates)
    new_entries = build_manifest(files).withColumn("archived_at", F.localtimestamp())
    merged_entries = checkpoint_dataframe(
        archive_listing(inputs.archive(dates), new_entries)
    )
    lake.archive_listing.replace(merged_entries, dates)
    unchanged_entries = (
        inputs.archive()
        .filter(~in_partitions(dates))
        .withColumn("action", F.lit("KEPT"))
    )
    return merged_entries.unionByName(unchanged_entries)


def _find_new_or_changed_files(
    zone: Table, files: DataFrame, dates: list[dt.date]
) -> DataFrame:
    if not zone.folders(dates):
        return files
    version_column = {"version": F.xxhash64("modified_at", "content")}
    existing_files = zone.read(dates).withColumns(version_column)
    return null_safe_anti_join(
        files.withColumns(version_column), existing_files, [*FILE_KEY, "version"]
    )
