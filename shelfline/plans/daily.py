"""End-to-end daily pipeline and its replay over a date range.

All dates are processed in one set of Spark jobs, keyed by date; there is no per-day loop.
"""

import datetime as dt
import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.quantities import zero_if_null
from shelfline.operators.business_dates import Dates, create_dates_df, date_range
from shelfline.operators.frames import create_local_df, union_all
from shelfline.operators.metrics import compute_plan_metrics
from shelfline.plans.intake import DailyIntake, Intake
from shelfline.plans.outputs import export_orders, report_exceptions, invalidate_outputs
from shelfline.plans.planning import Plan, save_plan
from shelfline.policy import DEFAULT_THRESHOLDS, Thresholds
from shelfline.session import checkpoint_dataframe, run_concurrently
from shelfline.sinks.lake import Lake
from shelfline.sources.inputs import Inputs

log = logging.getLogger(__name__)

_STAGES = ("demand", "export", "exceptions")
_METRICS = (
    "plan_rows",
    "plan_units",
    "supplier_orders",
    "exported_units",
    "exceptions",
    "critical",
    "high",
)
_OUTCOME_SCHEMA = (
    "business_date date, status string, errors bigint, warnings bigint,"
    " stages map<string, string>, started_at string, seconds double"
)


def run_daily(
    inputs: Inputs,
    lake: Lake,
    dates: Dates = None,
    validate: bool = True,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Validate, plan, export and report the given dates, and return each date's run summary.

    A date with a missing feed, a data quality error or a failed stage produces no outputs, and its
    existing outputs are removed. Warnings, critical exceptions and an empty plan never fail a date.
    """
    run = _DailyRun(inputs, lake, dates, validate, thresholds)
    invalidate_outputs(lake, set(run.intake.dates) - set(run.ready))
    return run.finish()


def replay(
    inputs: Inputs,
    lake: Lake,
    dates: Dates = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Rerun past dates without validation, keeping existing outputs for dates that fail to load.

    Defaults to every calendar day from the first through the last date in the inbox.
    """
    run = _DailyRun(inputs, lake, dates, False, thresholds)
    summaries = run.finish()
    replay_dates = run.intake.dates
    if dates is None and replay_dates:
        replay_dates = date_range(replay_dates[0], replay_dates[-1])
    log.info("Replayed %d of %d days", len(run.ready), len(replay_dates))
    missing_dates = create_dates_df(
        lake.spark, sorted(set(replay_dates) - set(run.intake.dates))
    )
    return union_all(
        [summaries, missing_dates.withColumn("status", F.lit("MISSING_INPUT"))]
    )


class _DailyRun:
    """A single pipeline run over a set of dates, tracking the status of each stage."""

    def __init__(
        self,
        inputs: Inputs,
        lake: Lake,
        dates: Dates,
        validate: bool,
        thresholds: Thresholds,
    ):
        self.started = time.time()
        self.inputs = inputs
        self.lake = lake
        self.limits = thresholds
        self.intake = Intake.parse(inputs.deliveries(dates=dates), dates, validate)
        self.ready = [
            day.business_date for day in self.intake.days if day.status == "SUCCESS"
        ]
        self.stages = dict.fromkeys(_STAGES, "SKIPPED")

    def finish(self) -> DataFrame:
        """Run the stages. On error, invalidate the outputs and record the failure in the summary."""
        lake, metrics = self.lake, None
        try:
            plan = self._stage("demand", self._plan)
            metrics, *_ = run_concurrently(
                lake.spark,
                lambda: checkpoint_dataframe(
                    compute_plan_metrics(plan.rows, self.limits)
                ),
                lambda: self._stage("export", export_orders, lake, plan),
                lambda: self._stage(
                    "exceptions", report_exceptions, lake, plan, self.limits
                ),
            )
        except Exception:
            invalidate_outputs(lake, self.ready)
            raise
        finally:
            lake.run_summaries.replace(self._summary(metrics))
        return lake.run_summaries.read(self.intake.dates)

    def _plan(self) -> Plan:
        """Compute the plan and write the findings concurrently, then save the plan."""
        _, plan_df = run_concurrently(
            self.lake.spark,
            self._write_findings,
            lambda: checkpoint_dataframe(
                self.intake.plan(self.inputs.master(), self.ready)
            ),
        )
        return save_plan(self.lake, Plan(plan_df, self.ready))

    def _write_findings(self) -> None:
        if self.intake.validated:
            self.lake.findings.replace(self.intake.findings(), self.intake.dates)

    def _stage(self, name: str, func: Callable, *args: object):
        self.stages[name] = "FAILED"
        result = func(*args)
        self.stages[name] = "SUCCESS"
        return result

    def _summary(self, metrics: DataFrame | None) -> DataFrame:
        outcomes = create_local_df(
            self.lake.spark, map(self._outcome, self.intake.days), _OUTCOME_SCHEMA
        )
        if metrics is None:
            return outcomes.withColumns(
                dict.fromkeys(_METRICS, F.lit(None).cast("bigint"))
            )
        succeeded = F.col("status") == "SUCCESS"
        # Safe to broadcast: both sides have one row per date.
        return outcomes.join(F.broadcast(metrics), "business_date", "left").withColumns(
            {name: F.when(succeeded, zero_if_null(name)) for name in _METRICS}
        )

    def _outcome(self, day: DailyIntake) -> dict:
        status = day.status
        stage_statuses = dict.fromkeys(_STAGES, "SKIPPED")
        if status == "UNREADABLE":
            stage_statuses["demand"] = "FAILED"
        elif status == "SUCCESS":
            status = _format_status("FAILED" not in self.stages.values())
            stage_statuses = self.stages
        validated = self.intake.validated
        return {
            "business_date": day.business_date,
            "status": status,
            "errors": day.errors if validated else None,
            "warnings": day.warnings if validated else None,
            "stages": {
                "sources": _format_status(day.complete),
                "validation": (
                    _format_status(not day.errors) if validated else "SKIPPED"
                ),
                **stage_statuses,
            },
            "started_at": dt.datetime.fromtimestamp(self.started, dt.UTC).isoformat(),
            "seconds": time.time() - self.started,
        }


def _format_status(passed: bool) -> str:
    return "SUCCESS" if passed else "FAILED"
