"""Command-line interface. Exit codes: 0 on success, 1 on a failed date or check, 2 on bad usage."""

import argparse
import datetime as dt
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline import queries
from shelfline.operators.business_dates import Dates, date_range
from shelfline.operators.file_quality import limit_findings_per_level
from shelfline.operators.purchase_orders import export_summary, supplier_totals
from shelfline.operators.replenishment import largest_reorders
from shelfline.plans import (
    catalog,
    corrections,
    daily,
    learning,
    loading,
    mart,
    nightly,
    outputs,
    planning,
    publishing,
    quality_logs,
    tracking,
    validation,
    zones,
)
from shelfline.policy import Thresholds
from shelfline.schemas import FEEDS
from shelfline.session import build_session, default_settings
from shelfline.sinks.lake import LAKE_SETTING, Lake
from shelfline.sources import views
from shelfline.sources.inputs import Inputs
from shelfline.streaming import files, orders, stock
from shelfline.streaming.runner import Streams

log = logging.getLogger(__name__)

STREAMS = {
    "plan": files.incremental_plan,
    "validation": files.validate_arrivals,
    "order-lines": orders.flatten_orders,
    "unique-orders": orders.unique_orders,
    "demand-alerts": orders.demand_alerts,
    "hourly-traffic": orders.hourly_traffic,
    "current-stock": stock.current_stock,
}


@dataclass(frozen=True)
class Call:
    """Parsed options, inputs and lake for a single CLI invocation."""

    options: argparse.Namespace
    inputs: Inputs
    lake: Lake

    @property
    def dates(self) -> Dates:
        """The requested dates, defaulting to the day before ``--as-of``."""
        return self.named_dates or (
            None if self.options.all_dates else self._days_back(1)
        )

    @property
    def named_dates(self) -> Dates:
        """The explicitly requested dates, or None (all dates) if none were given."""
        options = self.options
        if options.range:
            return date_range(*sorted(options.range))
        return self._days_back(options.days) if options.days else options.date

    @property
    def limits(self) -> Thresholds:
        return Thresholds(
            *(getattr(self.options, field.name) for field in fields(Thresholds))
        )

    def _days_back(self, days: int) -> list[dt.date]:
        as_of = self.options.as_of
        return date_range(as_of - dt.timedelta(days), as_of - dt.timedelta(1))


@dataclass(frozen=True)
class Outcome:
    """A command's output rows and success status."""

    rows: DataFrame | None
    succeeded: bool = True

    @classmethod
    def of_days(cls, summary_df: DataFrame) -> "Outcome":
        """Build an outcome from per-date summaries; it succeeds only if every date succeeded."""
        is_success = F.col("status") == "SUCCESS"
        success_count, day_count = summary_df.agg(
            F.count_if(is_success), F.count("*")
        ).first()
        print(f"{success_count} of {day_count} days succeeded")
        return cls(summary_df.orderBy("business_date"), success_count == day_count)


def run_daily(call: Call) -> Outcome:
    """Validate the raw files, plan, export orders, report exceptions and summarise."""
    if call.options.check_only:
        problems = validation.check_readiness(call.inputs, call.dates)
        print("\n".join(problems) or "Ready to run")
        return Outcome(None, not problems)
    should_validate = not call.options.skip_validation
    return Outcome.of_days(
        daily.run_daily(
            call.inputs, call.lake, call.dates, should_validate, call.limits
        )
    )


def run_nightly(call: Call) -> Outcome:
    """Run one or all stages of the scheduled daily job, treating quality errors as warnings."""
    run = nightly.NightlyRun(call.inputs, call.lake, call.dates, call.limits)
    stage = call.options.stage
    result_df = passed_df = getattr(run, stage or "run")()
    if stage in (None, "summary"):
        return Outcome.of_days(result_df)
    if stage == "sources":
        passed_df = result_df.filter(
            F.least("order_file_count", "stock_file_count") > 0
        )
    return Outcome(result_df, passed_df.count() == len(run.dates))


def replay(call: Call) -> Outcome:
    """Rerun past dates without validation."""
    return Outcome.of_days(
        daily.replay(call.inputs, call.lake, call.dates, call.limits)
    )


def plan(call: Call) -> Outcome:
    """Build and save the reorder plan, then show supplier totals and the largest reorders."""
    if call.options.history:
        saved_plan = planning.plan_from_history(
            call.inputs, call.lake, call.named_dates
        )
    else:
        saved_plan = planning.plan_from_files(call.inputs, call.lake, call.dates)
    totals_df = supplier_totals(saved_plan.rows).orderBy(
        "business_date", "supplier_name"
    )
    totals_df.show(call.options.rows, truncate=False)
    top_reorders_df = largest_reorders(saved_plan.rows).orderBy(
        "business_date", "position"
    )
    return Outcome(top_reorders_df, not saved_plan.failures)


def export_orders(call: Call) -> Outcome:
    """Export purchase orders from saved plans, optionally for a single supplier."""
    saved_plan = planning.load_plan(call.lake, call.dates)
    supplier_name = call.options.supplier
    if supplier_name is None:
        outputs.export_orders(call.lake, saved_plan)
        return Outcome(export_summary(saved_plan.rows))
    suppliers_df = call.inputs.master().suppliers
    return Outcome(
        outputs.export_one_supplier(call.lake, saved_plan, suppliers_df, supplier_name)
    )


def report_exceptions(call: Call) -> Outcome:
    """Write exception reports for saved plans, then fail if any exception is CRITICAL."""
    saved_plan = planning.load_plan(call.lake, call.dates)
    report = outputs.report_exceptions(call.lake, saved_plan, call.limits)
    return Outcome(report.summary, not report.has_critical)


def track_cases(call: Call) -> Outcome:
    """Report exceptions (for all dates by default), track them as cases and show open cases."""
    skip_demand = call.options.skip_demand
    cases_df = tracking.track_cases(
        call.inputs, call.lake, call.named_dates, call.limits, skip_demand
    )
    return Outcome(cases_df.filter("resolved_on IS NULL").orderBy("opened_on", "sku"))


def build_sales_mart(call: Call) -> Outcome:
    """Rebuild the validated sales and weekly revenue tables, and show weekly totals."""
    totals_df = mart.build_sales_mart(call.inputs, call.lake)
    return Outcome(
        totals_df.filter(F.col("level").isin("WEEK", "TOTAL")).orderBy("week_start")
    )


def rebuild(call: Call) -> Outcome:
    """Rebuild orders and exception reports from the saved plan CSV."""
    skip_demand = call.options.skip_demand
    return Outcome(
        outputs.rebuild_outputs(call.inputs, call.lake, call.dates, skip_demand)
    )


def publish(call: Call) -> Outcome:
    """Compute outputs from historical data and publish completed dates to another lake."""
    dates, only_stage = call.dates, call.options.only
    if only_stage != "publish":
        computed_plan = publishing.compute_outputs(call.inputs, call.lake, dates)
        if only_stage == "compute":
            return Outcome(
                export_summary(computed_plan.rows), not computed_plan.failures
            )
    target_lake = Lake(call.lake.spark, call.options.to)
    published_dates = publishing.publish(call.lake, target_lake, dates)
    all_published = set(dates or ()) <= set(published_dates)
    return Outcome(
        publishing.verify_published(target_lake, published_dates), all_published
    )


def reprocess(call: Call) -> Outcome:
    """Apply late-arriving and corrected files to loaded dates, and show changed quantities."""
    return Outcome(corrections.reprocess_corrections(call.inputs, call.lake))


def validate(call: Call) -> Outcome:
    """Validate all pending files and log the findings; fail on any error."""
    summary_df = validation.validate_feeds(call.inputs, call.lake)
    findings_df = limit_findings_per_level(call.lake.quality_findings.latest()).orderBy(
        "level", "position"
    )
    findings_df.show(call.options.rows, truncate=False)
    return Outcome(summary_df, summary_df.first().passed)


def publish_logs(call: Call) -> Outcome:
    """Backfill validation logs as of the given times, and publish all run logs to another lake."""
    quality_logs.log_past_runs(call.inputs, call.lake, call.options.at)
    target_lake = Lake(call.lake.spark, call.options.to)
    failures = quality_logs.publish_logs(call.lake, target_lake)
    return Outcome(quality_logs.read_logs(target_lake).orderBy("run_at"), not failures)


def count_files(call: Call) -> Outcome:
    """Write a manifest of pending files; fail if any feed is empty."""
    source_check = validation.check_sources(call.inputs, call.lake)
    return Outcome(source_check.counts, not source_check.empty_feeds)


def land(call: Call) -> Outcome:
    """Copy inbox files to the lake's raw zone."""
    return Outcome(zones.land_files(call.inputs, call.lake))


def archive(call: Call) -> Outcome:
    """Move files for valid dates from the raw zone to the processed zone."""
    listing_df = zones.archive_valid_dates(call.inputs, call.lake, call.dates)
    return Outcome(_filter_changed(listing_df).groupBy("feed", "business_date").count())


def merge(call: Call) -> Outcome:
    """Merge one feed's inbox files into the lake's history."""
    feed = next(feed for feed in FEEDS if feed.name == call.options.feed)
    return Outcome(_filter_changed(loading.merge_history(call.inputs, call.lake, feed)))


def apply_rule_changes(call: Call) -> Outcome:
    """Apply the submitted changes to the replenishment rules."""
    return Outcome(_filter_changed(loading.upsert_rules(call.inputs, call.lake)))


def stream(call: Call) -> Outcome:
    """Run a streaming job over all available data, or on a trigger interval until stopped."""
    options = call.options
    runner = Streams(call.inputs, call.lake, options.files_per_batch, options.interval)
    return Outcome(STREAMS[options.name](runner))


def train(call: Call) -> Outcome:
    """Train, evaluate and save a model."""
    trainers = {
        "demand": learning.train_forecast,
        "stockout": learning.train_stockout_risk,
    }
    return Outcome(trainers[call.options.model](call.inputs, call.lake))


def predict(call: Call) -> Outcome:
    """Generate predictions for the given dates with a saved model."""
    if call.options.model == "demand":
        return Outcome(learning.forecast_demand(call.lake, call.options.date))
    return Outcome(
        learning.score_stockout_risk(call.inputs, call.lake, call.options.date)
    )


def query(call: Call) -> Outcome:
    """Run a query from shelfline.queries against the base directory."""
    spark = call.lake.spark
    with default_settings(spark, {LAKE_SETTING: str(call.lake.root)}):
        return Outcome(
            get_queries_by_name()[call.options.name](spark, call.options.base)
        )


def sql(call: Call) -> Outcome:
    """Run a Spark SQL statement against the analytics tables and views."""
    views.register_all(call.inputs)
    return Outcome(call.lake.spark.sql(call.options.statement))


def register_catalog(call: Call) -> Outcome:
    """Register a persistent SQL schema over the lake's orders and stock, with analytics views."""
    catalog.register(call.inputs, call.lake, call.options.schema)
    return Outcome(
        catalog.profile_catalog(call.lake.spark.newSession(), call.options.schema)
    )


def _filter_changed(report_df: DataFrame) -> DataFrame:
    return report_df.filter(F.col("action") != "KEPT")


def get_queries_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions in ``shelfline.queries``, keyed by name."""
    module_names = (module.name for module in pkgutil.iter_modules(queries.__path__))
    modules = [
        import_module(f"{queries.__name__}.{n}")
        for n in module_names
        if not n.endswith("_sql")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise argparse.ArgumentTypeError(f"{text} is not a whole number above 0")
    return int(text)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using handler docstrings as help text."""
    parse_date = dt.date.fromisoformat

    common_args = argparse.ArgumentParser(add_help=False)
    common_args.add_argument(
        "--base", required=True, help="folder of the input tables or raw files"
    )
    common_args.add_argument(
        "--lake", help="folder for all outputs (default: BASE/lake)"
    )
    common_args.add_argument(
        "--rows", type=int, default=50, help="rows of the result to print"
    )
    common_args.add_argument(
        "--save", help="write the whole result to this new Parquet folder instead"
    )

    source_args = argparse.ArgumentParser(add_help=False)
    source_args.add_argument(
        "--from-lake",
        action="store_true",
        help="read landed and archived files, not the inbox",
    )

    date_args = argparse.ArgumentParser(add_help=False)
    date_args.add_argument(
        "--as-of", type=parse_date, default=dt.date.today(), help="default: today"
    )
    date_group = date_args.add_mutually_exclusive_group()
    date_group.add_argument(
        "--date", type=parse_date, nargs="+", help="default: the day before --as-of"
    )
    date_group.add_argument(
        "--range", type=parse_date, nargs=2, metavar=("FIRST", "LAST")
    )
    date_group.add_argument(
        "--days", type=_positive, help="this many days before --as-of"
    )
    date_group.add_argument(
        "--all-dates", action="store_true", help="every date that the input has"
    )

    threshold_args = argparse.ArgumentParser(add_help=False)
    for field in fields(Thresholds):
        flag = f"--{field.name.replace('_', '-')}"
        default = field.default
        threshold_args.add_argument(
            flag, type=field.type, default=default, help=f"default: {default}"
        )

    parser = argparse.ArgumentParser(prog="shelfline", description=__doc__)
    parser.set_defaults(from_lake=False)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name,
            parents=[common_args, *parents],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(action=handler)
        return subparser.add_argument

    add_argument = add_command(
        "daily", run_daily, source_args, date_args, threshold_args
    )
    add_argument("--skip-validation", action="store_true")
    add_argument(
        "--check-only",
        action="store_true",
        help="only see that files and master data exist",
    )
    add_command("nightly", run_nightly, source_args, date_args, threshold_args)(
        "--stage", choices=nightly.STAGES
    )
    add_command("replay", replay, source_args, date_args, threshold_args)
    add_argument = add_command("plan", plan, source_args, date_args)
    add_argument(
        "--history",
        action="store_true",
        help="plan the loaded history, by default all of it",
    )
    add_command("export-orders", export_orders, date_args)(
        "--supplier", help="only this supplier name"
    )
    add_command("report-exceptions", report_exceptions, date_args, threshold_args)
    add_argument = add_command("track-cases", track_cases, date_args, threshold_args)
    add_argument(
        "--skip-demand",
        action="store_true",
        help="report the saved plans, not the history",
    )
    add_command("sales-mart", build_sales_mart)
    add_command("rebuild", rebuild, date_args)("--skip-demand", action="store_true")
    add_argument = add_command("publish", publish, date_args)
    add_argument("--to", help="the lake to publish to")
    add_argument("--only", choices=("compute", "publish"))
    add_command("reprocess", reprocess)
    add_command("validate", validate, source_args)
    add_argument = add_command("publish-logs", publish_logs, source_args)
    add_argument("--to", required=True, help="the lake to publish to")
    add_argument(
        "--at",
        type=dt.datetime.fromisoformat,
        nargs="*",
        help="default: 08:00 and 22:00 daily",
    )
    add_command("count-files", count_files)
    add_command("land", land)
    add_command("archive", archive, date_args)
    add_command("merge", merge, source_args)(
        "feed", choices=[feed.name for feed in FEEDS]
    )
    add_command("apply-rule-changes", apply_rule_changes)
    add_argument = add_command("stream", stream)
    add_argument("name", choices=STREAMS)
    add_argument("--files-per-batch", type=_positive)
    add_argument(
        "--interval", help='keep running, with a batch every so often, e.g. "5 minutes"'
    )
    add_command("train", train)("model", choices=("demand", "stockout"))
    add_argument = add_command("predict", predict)
    add_argument("model", choices=("demand", "stockout"))
    add_argument("--date", type=parse_date, nargs="+", required=True)
    add_command("query", query)(
        "name", choices=sorted(get_queries_by_name()), metavar="name"
    )
    add_command("sql", sql)("statement")
    add_command("register-catalog", register_catalog)(
        "--schema", default=catalog.DEFAULT_SCHEMA
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.action is publish and options.only != "compute" and not options.to:
        parser.error("publish needs --to, unless it is to only compute")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfline").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    lake = (
        Lake(spark, options.lake)
        if options.lake
        else Lake.of_inputs(spark, options.base)
    )
    inputs = Inputs(spark, options.base, lake, options.from_lake)
    try:
        outcome = options.action(Call(options, inputs, lake))
    except FileNotFoundError as error:
        log.error("%s", error)
        return 1
    if outcome.rows is not None:
        if options.save:
            outcome.rows.write.parquet(options.save)
        else:
            outcome.rows.show(options.rows, truncate=False)
    return 0 if outcome.succeeded else 1
