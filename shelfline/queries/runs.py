"""End-to-end jobs, each of which processes every date in its input."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.plans import daily, planning, publishing
from shelfline.plans.corrections import reprocess_corrections
from shelfline.plans.nightly import NightlyRun
from shelfline.plans.outputs import rebuild_outputs
from shelfline.sinks.lake import Lake
from shelfline.sources.inputs import Inputs

_PLAN_METRIC_COLUMNS = ("plan_rows", "plan_units", "supplier_orders")


def daily_replenishment_run(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the raw files, plan, export orders, report exceptions and summarise each date."""
    summaries = daily.run_daily(Inputs(spark, folder), Lake.scratch(spark))
    return summaries.drop("stages", "started_at", "seconds")


def scheduled_nightly_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job in restartable stages, treating data quality errors as warnings."""
    return NightlyRun(Inputs(spark, folder), Lake.scratch(spark)).run()


def plan_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Build each date's plan from raw order and stock files and save it as CSV."""
    return planning.plan_from_files(Inputs(spark, folder), Lake.scratch(spark)).rows


def replay_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every day in the inbox's date range without validation and return its status."""
    summaries = daily.replay(Inputs(spark, folder), Lake.scratch(spark))
    return summaries.select(
        "business_date", "status", *_PLAN_METRIC_COLUMNS, "exceptions"
    )


def rebuild_from_saved_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Save the plan computed from history, then rebuild orders and reports from that CSV alone."""
    metrics = rebuild_outputs(Inputs(spark, folder), Lake.scratch(spark))
    count_columns = [
        "exported_lines",
        "exported_units",
        "exceptions",
        "critical",
        "high",
        "medium",
    ]
    return metrics.select("business_date", *_PLAN_METRIC_COLUMNS, *count_columns)


def reprocess_corrected_days(spark: SparkSession, folder: str) -> DataFrame:
    """Apply late and corrected files to loaded dates and return the changed order quantities."""
    return reprocess_corrections(Inputs(spark, folder), Lake.scratch(spark))


def publish_daily_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and publish plans, orders and reports, then read them back and return counts."""
    staging_lake = Lake.scratch(spark)
    target_lake = Lake.scratch(spark)
    publishing.compute_outputs(Inputs(spark, folder), staging_lake)
    return publishing.verify_published(
        target_lake, publishing.publish(staging_lake, target_lake)
    )
