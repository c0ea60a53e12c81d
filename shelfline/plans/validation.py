"""Pre-run checks for source file availability, master data availability and data quality."""

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.business_dates import Dates
from shelfline.operators.deliveries import (
    count_files,
    build_manifest,
    filter_regular_deliveries,
    filter_by_feed_extension,
)
from shelfline.operators.file_quality import (
    list_run_findings,
    inspect_feed,
    inspect_files,
    explode_findings,
    summarise_validation,
)
from shelfline.plans.quality_logs import write_logs
from shelfline.schemas import FEEDS, MASTER_TABLES, Feed
from shelfline.session import checkpoint_dataframe, run_concurrently
from shelfline.sinks.lake import Lake
from shelfline.sources.inputs import Inputs

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SourceCheck:
    """File ``counts`` per feed and date, and the feeds that have no files."""

    counts: DataFrame
    empty_feeds: list[str]


def check_sources(
    inputs: Inputs, lake: Lake, run_date: dt.date | None = None
) -> SourceCheck:
    """Write a manifest of the pending files and count them, without parsing their contents."""
    manifest = lake.manifests.log(
        build_manifest(filter_by_feed_extension(inputs.inbox())), run_date
    )
    available_feeds = {row.feed for row in manifest.select("feed").distinct().collect()}
    empty_feeds = [feed.name for feed in FEEDS if feed.name not in available_feeds]
    for name in empty_feeds:
        log.error("No %s files are waiting", name)
    return SourceCheck(count_files(manifest), empty_feeds)


def check_readiness(inputs: Inputs, dates: Dates = None) -> list[str]:
    """List the missing files and empty master tables that block a run for ``dates``. Read-only."""
    feed_dates = filter_regular_deliveries(inputs.inbox(dates=dates)).select(
        "feed", "business_date"
    )
    available = {tuple(row) for row in feed_dates.distinct().collect()}
    run_dates = sorted({day for _, day in available} if dates is None else dates)
    errors = [
        f"no {feed.name} file for {day}"
        for day in run_dates or ["any date"]
        for feed in FEEDS
        if (feed.name, day) not in available
    ]
    master = inputs.master()
    tables = zip(MASTER_TABLES, (master.products, master.rules, master.suppliers))
    return errors + [f"{name} is empty" for name, df in tables if df.isEmpty()]


def validate_feeds(
    inputs: Inputs, lake: Lake, run_date: dt.date | None = None
) -> DataFrame:
    """Validate all pending files, log the counters and findings, and return the summary.

    The tables retain only the latest run of each day. Each run also writes its own text log.
    """
    now = dt.datetime.now()
    run_at = dt.datetime.combine(run_date or now.date(), now.time())
    inspected = checkpoint_dataframe(
        inspect_files(inputs.checkable()).drop("quantities", "readable")
    )
    run_timestamp = F.lit(run_at.isoformat()).cast("timestamp_ntz")
    summary = checkpoint_dataframe(
        summarise_validation(inspected).withColumn("run_at", run_timestamp)
    )
    findings = list_run_findings(inspected, summary).withColumn("run_at", run_timestamp)
    counters, *_ = run_concurrently(
        inputs.spark,
        lambda: lake.quality_counters.log(summary, run_at.date()),
        lambda: lake.quality_findings.log(findings, run_at.date()),
        lambda: write_logs(lake, summary, findings),
    )
    return counters


def record_findings(
    inputs: Inputs, lake: Lake, feed: Feed, run_date: dt.date | None = None
) -> DataFrame:
    """Validate one feed's pending files and write the findings to a table."""
    findings = explode_findings(inspect_feed(inputs.checkable((feed,)), feed))
    return lake.feed_findings(feed).log(findings, run_date)
