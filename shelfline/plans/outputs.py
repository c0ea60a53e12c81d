"""Stages downstream of planning: purchase orders for suppliers and exception reports for buyers."""

import datetime as dt
import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.business_dates import Dates
from shelfline.operators.digest import build_digest_lines
from shelfline.operators.exceptions import summarise_exceptions, rank_exceptions
from shelfline.operators.metrics import compute_plan_metrics
from shelfline.operators.purchase_orders import (
    PurchaseOrders,
    has_supplier,
    number_order_lines,
    build_order_headers,
)
from shelfline.plans.planning import Plan, load_plan, plan_from_history
from shelfline.policy import DEFAULT_THRESHOLDS, Thresholds
from shelfline.session import checkpoint_dataframe, run_concurrently
from shelfline.sinks import documents
from shelfline.sinks.lake import Lake
from shelfline.sources.inputs import Inputs

log = logging.getLogger(__name__)

# Each stage writes a completion marker to the date's plan partition. Saving a new plan overwrites
# the partition, including its markers, so stale outputs are never marked as complete.
_EXPORTED, _REPORTED = "_exported", "_reported"


@dataclass(frozen=True)
class ExportResult:
    """The exported ``orders`` and the number of plan rows skipped for having no supplier."""

    orders: PurchaseOrders
    skipped_rows: int


@dataclass(frozen=True)
class ReportResult:
    """The ranked ``exceptions`` and daily ``summary`` that were written."""

    exceptions: DataFrame
    summary: DataFrame

    @property
    def has_critical(self) -> bool:
        """Whether any date has a CRITICAL exception, so the caller can trigger an alert."""
        return not self.summary.filter("has_critical").isEmpty()


def export_orders(lake: Lake, plan: Plan) -> ExportResult:
    """Overwrite the purchase orders for the plan's dates."""
    headers, lines, skipped_rows = run_concurrently(
        lake.spark,
        lambda: checkpoint_dataframe(build_order_headers(plan.rows)),
        lambda: number_order_lines(plan.rows),
        plan.rows.filter(~has_supplier()).count,
    )
    orders = PurchaseOrders(headers, lines)
    documents.write_orders(lake, orders, plan.dates)
    _write_marker(lake, plan, _EXPORTED)
    if skipped_rows:
        log.warning("%d plan rows have no supplier and were not ordered", skipped_rows)
    return ExportResult(orders, skipped_rows)


def export_one_supplier(
    lake: Lake, plan: Plan, suppliers: DataFrame, supplier_name: str
) -> DataFrame:
    """Overwrite only the orders of suppliers matching ``supplier_name`` and return their headers.

    The order IDs match those in the full export.
    """
    matches_supplier = F.col("supplier_name") == supplier_name
    headers = checkpoint_dataframe(
        build_order_headers(plan.rows).filter(matches_supplier)
    )
    orders = PurchaseOrders(
        headers, number_order_lines(plan.rows.filter(matches_supplier))
    )
    supplier_ids = (
        suppliers.filter(matches_supplier)
        .select("supplier_id")
        .union(headers.select("supplier_id"))
    )
    documents.rewrite_supplier_orders(lake, orders, plan.dates, supplier_ids)
    return headers


def report_exceptions(
    lake: Lake, plan: Plan, limits: Thresholds = DEFAULT_THRESHOLDS
) -> ReportResult:
    """Overwrite the JSON exception report and the text digest for the plan's dates."""
    ranked, summary = run_concurrently(
        lake.spark,
        lambda: rank_exceptions(plan.rows, limits),
        lambda: checkpoint_dataframe(
            summarise_exceptions(plan.rows, limits, plan.dates)
        ),
    )
    run_concurrently(
        lake.spark,
        lambda: documents.write_exception_reports(lake, summary, ranked, plan.dates),
        lambda: documents.write_digests(
            lake, build_digest_lines(summary, ranked), plan.dates
        ),
    )
    _write_marker(lake, plan, _REPORTED)
    return ReportResult(ranked, summary)


def get_completed_dates(lake: Lake, dates: Dates = None) -> list[dt.date]:
    """Return the ``dates`` whose current plan has both the export and report completion markers."""
    return [
        day
        for day, folder in lake.plans.folders(dates).items()
        if {_EXPORTED, _REPORTED} <= set(folder.names("_*"))
    ]


def _write_marker(lake: Lake, plan: Plan, marker: str) -> None:
    for folder in lake.plans.folders(plan.dates).values():
        (folder / marker).make_folder()


def write_outputs(
    lake: Lake, plan: Plan, limits: Thresholds = DEFAULT_THRESHOLDS
) -> None:
    """Write a plan's orders and reports, and invalidate the outputs of its failed dates."""
    invalidate_outputs(lake, plan.failures)
    run_concurrently(
        lake.spark,
        lambda: export_orders(lake, plan),
        lambda: report_exceptions(lake, plan, limits),
    )


def invalidate_outputs(lake: Lake, dates: Iterable[dt.date]) -> None:
    """Invalidate the stale plans, orders and reports for ``dates``."""
    dates = list(dates)
    for table in lake.daily_outputs():
        table.withdraw(dates)


def rebuild_outputs(
    inputs: Inputs, lake: Lake, dates: Dates = None, skip_demand: bool = False
) -> DataFrame:
    """Rebuild orders and reports using only the saved plan CSV, and return per-date metrics.

    With ``skip_demand``, the plan must already exist and ``inputs`` is never read.
    """
    if not skip_demand:
        planned_dates = plan_from_history(inputs, lake, dates).dates
        dates = planned_dates if dates is None else dates
    plan = load_plan(lake, dates)
    write_outputs(lake, plan)
    return compute_plan_metrics(plan.rows)
