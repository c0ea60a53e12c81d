"""The demand stage: compute each date's reorder plan and save it for downstream stages."""

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.business_dates import Dates, collect_dates, common_dates
from shelfline.operators.demand import daily_balance_from_orders
from shelfline.operators.master_data import MasterData
from shelfline.operators.replenishment import plan_reorders
from shelfline.plans.intake import Intake
from shelfline.session import checkpoint_dataframe, run_concurrently
from shelfline.sinks.documents import write_plan
from shelfline.sinks.lake import Lake
from shelfline.sources.inputs import Inputs

log = logging.getLogger(__name__)


class MissingPlanError(FileNotFoundError):
    """Raised when a requested date has no saved plan."""


@dataclass(frozen=True)
class Plan:
    """The plan ``rows`` for ``dates``, plus any failed dates. A planned date may have no rows."""

    rows: DataFrame
    dates: list[dt.date]
    failures: dict[dt.date, str] = field(default_factory=dict)


def plan_from_history(inputs: Inputs, lake: Lake, dates: Dates = None) -> Plan:
    """Compute and save a plan from the loaded history. Defaults to dates present in both feeds."""
    return save_plan(lake, compute_plan_from_history(inputs, dates))


def plan_from_files(inputs: Inputs, lake: Lake, dates: Dates = None) -> Plan:
    """Compute and save a plan directly from raw files. Defaults to all dates that have files."""
    intake = Intake.parse(inputs.deliveries(dates=dates), dates)
    return save_plan(lake, compute_plan_from_intake(intake, inputs.master()))


def compute_plan_from_history(inputs: Inputs, dates: Dates = None) -> Plan:
    """Compute a plan from the loaded history without saving it."""
    return compute_plan_from_rows(
        inputs.orders(dates), inputs.stock(dates), inputs.master(), dates
    )


def compute_plan_from_rows(
    orders: DataFrame, stock: DataFrame, master: MasterData, dates: Dates = None
) -> Plan:
    """Compute a plan from dated rows. Any ``dates`` missing from either feed count as failures."""
    plan_rows, planned_dates = run_concurrently(
        orders.sparkSession,
        lambda: checkpoint_dataframe(
            plan_reorders(daily_balance_from_orders(orders, stock), master)
        ),
        lambda: collect_dates(common_dates(orders, stock)),
    )
    failures = {
        day: "orders or stock are not loaded"
        for day in dates or ()
        if day not in planned_dates
    }
    return Plan(
        plan_rows.filter(F.col("business_date").isin(planned_dates)),
        planned_dates,
        failures,
    )


def compute_plan_from_intake(intake: Intake, master: MasterData) -> Plan:
    """Compute a plan for the dates that have files from both feeds and no unreadable files."""
    loadable_dates = [day.business_date for day in intake.days if day.loadable]
    failures = {
        day.business_date: day.load_failure for day in intake.days if not day.loadable
    }
    return Plan(
        checkpoint_dataframe(intake.plan(master, loadable_dates)),
        loadable_dates,
        failures,
    )


def save_plan(lake: Lake, plan: Plan) -> Plan:
    """Overwrite each date's plan, and invalidate failed dates so that no stale plan remains."""
    write_plan(lake, plan.rows, plan.dates)
    lake.plans.withdraw(plan.failures)
    for day, reason in plan.failures.items():
        log.warning("No plan for %s: %s", day, reason)
    return plan


def load_plan(lake: Lake, dates: Dates = None) -> Plan:
    """Read the saved plans for ``dates`` (default: all), raising an error if any is missing."""
    saved_dates = lake.plans.partitions()
    requested_dates = saved_dates if dates is None else sorted(set(dates))
    if missing_dates := [str(day) for day in requested_dates if day not in saved_dates]:
        raise MissingPlanError(
            f"No saved plan for {', '.join(missing_dates)} in {lake.plans.location}"
        )
    return Plan(checkpoint_dataframe(lake.plans.read(requested_dates)), requested_dates)
