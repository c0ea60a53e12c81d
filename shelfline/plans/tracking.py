"""Incrementally update the exception cases table from the daily reports.

Cases are partitioned by resolution date, so processing a new date reads the open cases and the
previous day's data, and leaves the partitions of previously resolved cases untouched.
"""

import datetime as dt

from pyspark.sql import DataFrame

from shelfline.operators.business_dates import Dates
from shelfline.operators.cases import follow_cases
from shelfline.plans.outputs import report_exceptions, invalidate_outputs
from shelfline.plans.planning import load_plan, plan_from_history
from shelfline.policy import DEFAULT_THRESHOLDS, Thresholds
from shelfline.sinks.lake import Lake
from shelfline.sources.inputs import Inputs

# Written to a date's partition of exception occurrences once it is applied to the cases table.
_TRACKED_MARKER = "_followed"


def track_cases(
    inputs: Inputs,
    lake: Lake,
    dates: Dates = None,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    skip_demand: bool = False,
) -> DataFrame:
    """Plan and report ``dates`` (default: all), update the cases table and return all cases.

    Dates may arrive out of order, and reprocessing a date replaces its previous results. With
    ``skip_demand``, the saved plans are used. After an interrupted run, or when a tracked date can
    no longer be planned, the cases are fully recomputed from all exception occurrences.
    """
    plan = (
        load_plan(lake, dates)
        if skip_demand
        else plan_from_history(inputs, lake, dates)
    )
    invalidate_outputs(lake, plan.failures)
    report = report_exceptions(lake, plan, limits)

    occurrences = lake.exception_sightings
    existing_partitions = occurrences.folders()
    is_consistent = all(
        day not in plan.failures and (folder / _TRACKED_MARKER).exists()
        for day, folder in existing_partitions.items()
    )
    run_dates = sorted({*existing_partitions, *plan.dates} - set(plan.failures))
    recompute_from = (
        min(plan.dates, default=dt.date.max) if is_consistent else dt.date.min
    )

    occurrences.replace(report.exceptions, plan.dates)
    _update_cases(lake, run_dates, recompute_from)
    occurrences.withdraw(plan.failures)
    for folder in occurrences.folders(
        day for day in run_dates if day >= recompute_from
    ).values():
        (folder / _TRACKED_MARKER).make_folder()
    return lake.exception_cases.read()


def _update_cases(
    lake: Lake, run_dates: list[dt.date], recompute_from: dt.date
) -> None:
    cases = lake.exception_cases
    resume_date = max((day for day in run_dates if day < recompute_from), default=None)
    input_dates = [
        day for day in run_dates if resume_date is None or day >= resume_date
    ]
    affected_partitions = [
        day for day in cases.partitions() if day is None or day >= recompute_from
    ]
    occurrences = lake.exception_sightings.read(input_dates)
    cases.replace(
        follow_cases(
            occurrences, run_dates, cases.read(affected_partitions), resume_date
        ),
        affected_partitions,
    )
