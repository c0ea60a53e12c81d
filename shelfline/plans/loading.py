"""Ingestion jobs that merge inbox files into the history and rule changes into the rules table."""

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.business_dates import Dates, collect_dates, with_file_date
from shelfline.operators.file_quality import inspect_feed
from shelfline.operators.history import build_merge_report, upsert_file_records
from shelfline.operators.master_data import apply_changes, validate_changes
from shelfline.schemas import Feed
from shelfline.session import checkpoint_dataframe, run_concurrently
from shelfline.sinks.lake import Lake
from shelfline.sources.inputs import Inputs

log = logging.getLogger(__name__)


def load_files(
    inputs: Inputs, lake: Lake, feed: Feed, dates: Dates = None
) -> DataFrame:
    """Parse a feed's deliveries into one row of typed ``records`` per readable file.

    The names of unreadable files are written to the lake's log.
    """
    inspected = inspect_feed(inputs.deliveries((feed,), dates), feed)
    files = checkpoint_dataframe(
        inspected.select("file_name", "business_date", "readable", "records")
    )
    unreadable_log = lake.unreadable_files(feed)
    if count := unreadable_log.log(files.filter(~F.col("readable"))).count():
        log.warning(
            "%d %s files are unreadable; see %s",
            count,
            feed.name,
            unreadable_log.location,
        )
    return files.filter("readable").drop("readable")


def merge_history(inputs: Inputs, lake: Lake, feed: Feed) -> DataFrame:
    """Upsert a feed's inbox files into the lake's history and return a per-file merge report.

    A redelivered file replaces its existing rows. The first merge also imports the history from the
    input folder; later merges overwrite only the date partitions that received files.
    """
    lake_inputs = inputs.with_lake(lake)
    table = lake.history(feed)
    table.restore()
    source_files = with_file_date(
        lake_inputs.history(feed).select("source_file").distinct()
    )
    incoming_files, existing_files = run_concurrently(
        inputs.spark,
        lambda: load_files(inputs, lake, feed),
        lambda: checkpoint_dataframe(source_files),
    )
    dates = list(
        {
            *collect_dates(incoming_files),
            *(set(collect_dates(existing_files)) - set(table.partitions())),
        }
    )
    table.replace(
        upsert_file_records(lake_inputs.history(feed, dates), incoming_files), dates
    )
    return build_merge_report(feed, table.read(), existing_files, incoming_files)


def upsert_rules(
    inputs: Inputs, lake: Lake, run_date: dt.date | None = None
) -> DataFrame:
    """Upsert the submitted rule changes, rejecting those with no matching product or supplier."""
    lake.rules.restore()
    master = inputs.with_lake(lake).master()
    changes = validate_changes(inputs.table("rule_changes"), master)
    is_valid = F.col("broken_constraint").isNull()
    merged = checkpoint_dataframe(apply_changes(master.rules, changes.filter(is_valid)))
    run_concurrently(
        inputs.spark,
        lambda: lake.rules.log(merged, run_date),
        lambda: lake.rejected_changes.log(changes.filter(~is_valid), run_date),
    )
    return merged
