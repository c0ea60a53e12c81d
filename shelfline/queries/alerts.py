"""Exception and daily health queries for the plan computed from the loaded history."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import exceptions
from shelfline.operators.business_dates import Dates, filter_dated_rows
from shelfline.operators.digest import build_digest_lines, number_digest_lines
from shelfline.operators.metrics import classify_daily_health
from shelfline.operators.replenishment import PLAN_KEY
from shelfline.plans.outputs import report_exceptions
from shelfline.plans.planning import compute_plan_from_history
from shelfline.plans.tracking import track_cases
from shelfline.queries.planning import history_plan
from shelfline.session import checkpoint_dataframe, run_concurrently
from shelfline.sinks.documents import write_digests
from shelfline.sinks.lake import Lake
from shelfline.sources.inputs import Inputs


def exception_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily exception reports and return the exceptions ranked by severity."""
    report = report_exceptions(
        Lake.scratch(spark), compute_plan_from_history(Inputs(spark, folder))
    )
    output_columns = [
        "severity",
        "product_name",
        "category",
        "metric_value",
        "threshold",
        "recommendation",
    ]
    return report.exceptions.select(*PLAN_KEY, "type", "position", *output_columns)


def exception_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return each exception's description and type-specific metrics."""
    details = exceptions.describe_exceptions(history_plan(spark, folder))
    output_columns = ["severity", "description", "supplier", *exceptions.METRIC_COLUMNS]
    return details.select(*PLAN_KEY, "type", *output_columns)


def exception_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily exception counts by severity and type, along with the plan totals."""
    return exceptions.summarise_exceptions(history_plan(spark, folder))


def exception_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily text digests and return their numbered lines."""
    plan = checkpoint_dataframe(history_plan(spark, folder))
    summary, ranked = run_concurrently(
        spark,
        lambda: checkpoint_dataframe(exceptions.summarise_exceptions(plan)),
        lambda: exceptions.rank_exceptions(plan),
    )
    digest_lines = build_digest_lines(summary, ranked)
    _, numbered_lines = run_concurrently(
        spark,
        lambda: write_digests(Lake.scratch(spark), digest_lines, []),
        lambda: number_digest_lines(digest_lines),
    )
    return numbered_lines


def track_exception_cases(
    spark: SparkSession, folder: str, dates: Dates = None, output: str | None = None
) -> DataFrame:
    """Track exceptions across reports, recording when each case opened, escalated and resolved.

    Reports and cases are written to the lake at ``output``, so later calls can add more ``dates``.
    """
    lake = Lake(spark, output) if output else Lake.scratch(spark)
    return track_cases(Inputs(spark, folder), lake, dates)


def alternative_exception_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return exceptions with IDs, using the six rules covering monetary value and critical stock."""
    plan = history_plan(spark, folder, "price")
    return exceptions.assign_exception_ids(plan, exceptions.value_based_rules())


def run_health_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each day's health by its delivered files, exceptions and critical exceptions."""
    inputs = Inputs(spark, folder)
    files = filter_dated_rows(inputs.loaded_names(), "file_name")
    return classify_daily_health(
        files, history_plan(spark, folder), inputs.table("feed_sources")
    )
