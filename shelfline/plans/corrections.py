"""Reprocess late-arriving and corrected files for dates that have already been planned."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.business_dates import collect_dates, filter_dated_rows
from shelfline.operators.frames import broadcast_if_small, union_all
from shelfline.operators.history import upsert_file_records
from shelfline.operators.replenishment import diff_plans, plan_history
from shelfline.plans.loading import load_files
from shelfline.plans.outputs import write_outputs
from shelfline.plans.planning import compute_plan_from_rows, save_plan
from shelfline.plans.zones import archive_files
from shelfline.schemas import FEEDS, FILE_KEY, ORDERS, STOCK
from shelfline.session import checkpoint_dataframe, run_concurrently
from shelfline.sinks.lake import Lake
from shelfline.sources.inputs import Inputs


def reprocess_corrections(inputs: Inputs, lake: Lake) -> DataFrame:
    """Replan loaded dates that have readable files in the inbox and return the plan diff.

    Only those dates' outputs are overwritten. The history is updated last, so retrying a run that
    stopped before then reports the same changes, while rerunning a completed one reports none.
    """
    spark, inputs = inputs.spark, inputs.with_lake(lake)
    for feed in FEEDS:
        lake.history(feed).restore()
    loaded_dates = collect_dates(
        filter_dated_rows(inputs.history(ORDERS).select("source_file").distinct())
    )
    load_tasks = (
        partial(load_files, inputs, lake, feed, loaded_dates) for feed in FEEDS
    )
    corrections = dict(zip(FEEDS, run_concurrently(spark, *load_tasks)))
    file_keys = union_all(
        files.select(F.lit(feed.name).alias("feed"), "file_name", "business_date")
        for feed, files in corrections.items()
    )
    dates = collect_dates(file_keys)
    master = inputs.master()
    existing = {feed: inputs.history(feed, dates) for feed in FEEDS}
    merged = {
        feed: upsert_file_records(existing[feed], corrections[feed]) for feed in FEEDS
    }

    def replan() -> DataFrame:
        plan = save_plan(
            lake, compute_plan_from_rows(merged[ORDERS], merged[STOCK], master, dates)
        )
        write_outputs(lake, plan)
        return plan.rows

    old_plan, new_plan = run_concurrently(
        spark,
        lambda: checkpoint_dataframe(
            plan_history(existing[ORDERS], existing[STOCK], master)
        ),
        replan,
    )
    source_files = inputs.inbox(dates=dates).join(
        broadcast_if_small(file_keys), FILE_KEY, "left_semi"
    )
    run_concurrently(
        spark,
        partial(archive_files, inputs, lake, source_files, dates),
        *(partial(lake.history(feed).replace, merged[feed], dates) for feed in FEEDS),
    )
    return diff_plans(old_plan, new_plan)
