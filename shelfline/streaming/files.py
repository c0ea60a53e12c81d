"""Streaming jobs over raw files: data quality validation and incremental planning.

Spark replays interrupted micro-batches, so every write here is idempotent.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.quantities import total
from shelfline.operators.business_dates import collect_dates
from shelfline.operators.deliveries import (
    build_manifest,
    filter_regular_deliveries,
    filter_by_feed_extension,
)
from shelfline.operators.file_quality import (
    summarise_daily_validation,
    inspect_files,
    explode_findings,
    with_finding_counts,
)
from shelfline.operators.frames import broadcast_if_small, spread, union_all
from shelfline.plans.intake import Intake
from shelfline.plans.outputs import write_outputs
from shelfline.plans.planning import compute_plan_from_intake, save_plan
from shelfline.schemas import FEEDS, FILE_KEY
from shelfline.session import (
    checkpoint_dataframe,
    run_concurrently,
    materialize_to_parquet,
)
from shelfline.sinks.lake import Lake
from shelfline.streaming.runner import Streams


def validate_arrivals(streams: Streams) -> DataFrame:
    """Validate each file once on arrival and return the results per feed and date."""
    lake = streams.rolling_lake()

    def validate_batch(batch: DataFrame, batch_id: int) -> None:
        inspected = inspect_files(spread(filter_by_feed_extension(batch)))
        files = checkpoint_dataframe(
            inspected.select(*FILE_KEY, "business_date", "findings")
        )
        dates = collect_dates(files)
        run_concurrently(
            lake.spark,
            lambda: lake.arrival_findings.log(explode_findings(files), batch_id),
            lambda: lake.checked_files.upsert(
                with_finding_counts(files), FILE_KEY, dates
            ),
        )
        lake.quality_verdicts.replace(
            summarise_daily_validation(lake.checked_files.read(dates))
        )

    streams.run_on_inbox("file_validation", validate_batch)
    return lake.quality_verdicts.read()


def incremental_plan(streams: Streams) -> DataFrame:
    """Ingest and parse each file once, recompute the affected dates and return the plan.

    Each date is planned from the stored aggregates of all its files, including archived ones, so
    arrival order doesn't matter and no batch re-parses files from an earlier batch.
    """
    lake = streams.rolling_lake()

    def update_plan(batch: DataFrame, batch_id: int) -> None:
        files = filter_regular_deliveries(batch)
        manifest = _materialize_manifest(files)
        if not (dates := collect_dates(manifest)):
            return
        sums = materialize_to_parquet(
            file_sums(spread(_add_unaggregated_files(files, manifest, lake, dates)))
        )
        run_concurrently(
            lake.spark,
            lambda: lake.raw.upsert(files, FILE_KEY, dates),
            lambda: lake.file_sums.upsert(sums, FILE_KEY, dates),
        )
        intake = Intake(lake.file_sums.read(dates), dates)
        write_outputs(
            lake,
            save_plan(lake, compute_plan_from_intake(intake, streams.inputs.master())),
        )
        lake.planned_files.log(manifest, batch_id)

    streams.run_on_inbox("incremental_plan", update_plan)
    return lake.plans.read()


def file_sums(files: DataFrame) -> DataFrame:
    """Parse each file and sum its ``quantities`` per SKU."""
    file_columns = [*FILE_KEY, "business_date", "modified_at", "readable"]
    return (
        inspect_files(files)
        .select(*file_columns, F.inline_outer("quantities"))
        .groupBy(*file_columns, "sku")
        .agg(total("quantity").alias("quantity"))
        .groupBy(*file_columns)
        .agg(F.collect_list(F.struct("sku", "quantity")).alias("quantities"))
    )


def _materialize_manifest(files: DataFrame) -> DataFrame:
    """Checkpoint a cached batch's manifest for reuse by steps that only need file metadata.

    Feeds are scanned sequentially. In a combined scan, both would miss the cache and read the inbox.
    """
    files_by_feed = (files.filter(F.col("feed") == feed.name) for feed in FEEDS)
    return union_all(
        checkpoint_dataframe(build_manifest(feed_files)) for feed_files in files_by_feed
    )


def _add_unaggregated_files(
    files: DataFrame, manifest: DataFrame, lake: Lake, dates: list[dt.date]
) -> DataFrame:
    """Add files that other jobs ingested or corrected for ``dates``, detected by name and mtime."""
    ingested = filter_regular_deliveries(lake.stored_files(dates))
    version_key = [*FILE_KEY, "modified_at"]
    unaggregated = ingested.select(version_key).subtract(
        lake.file_sums.read(dates).select(version_key)
    )
    missing = broadcast_if_small(unaggregated.join(manifest, FILE_KEY, "left_anti"))
    if missing.isEmpty():
        return files
    return files.select(*ingested.columns).unionByName(
        ingested.join(missing, FILE_KEY, "left_semi")
    )
