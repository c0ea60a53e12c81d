"""Build the sales mart: validated sales, rejected lines and weekly revenue."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfline.functions.quantities import item_count, total
from shelfline.operators.revenue import checked_lines, weekly_revenue
from shelfline.schemas import ORDERS
from shelfline.session import run_concurrently
from shelfline.sinks.lake import Lake
from shelfline.sinks.tables import Table
from shelfline.sources.inputs import Inputs
from shelfline.storage import Location

log = logging.getLogger(__name__)


class MartReconciliationError(RuntimeError):
    """Raised when the accepted and rejected line counts do not sum to the history's line count."""


def build_sales_mart(inputs: Inputs, lake: Lake) -> DataFrame:
    """Rebuild the mart from the full order history and return its weekly totals.

    Line counts are reconciled before the staged files are committed, so a mismatch leaves the
    existing mart in place.
    """
    orders = inputs.history(ORDERS)
    observation = Observation()
    line_count = total(item_count(F.col("items"))).alias("lines")
    lines = checked_lines(orders.observe(observation, line_count), inputs.products())
    sales = lake.sales
    rejects = lake.set_aside_lines
    weekly = lake.weekly_revenue
    with (
        weekly.replacing(weekly.partitions()) as weekly_staging,
        sales.replacing(sales.partitions()) as sales_staging,
        rejects.replacing(rejects.partitions()) as rejects_staging,
        sales.location.staging_folder() as staging,
    ):
        rejected_lines = _split_sales_and_rejects(
            lines, sales, staging / "lines", sales_staging
        )
        accepted_count, rejected_count = run_concurrently(
            lake.spark,
            lambda: _write_weekly_totals(
                weekly, _get_staging_table(sales, sales_staging).read(), weekly_staging
            ),
            lambda: _write_and_count(rejects, rejected_lines, rejects_staging),
        )
        source_count = observation.get["lines"]
        message = f"Of {source_count} lines, {accepted_count} were accepted and {rejected_count} set aside"
        if accepted_count + rejected_count != source_count:
            raise MartReconciliationError(message)
    log.info(message)
    return weekly.read()


def _split_sales_and_rejects(
    lines: DataFrame, sales: Table, staging: Location, folder: Location
) -> DataFrame:
    """Write accepted lines to ``folder`` and return the rejected lines, which stay in ``staging``.

    All lines are written in one pass, partitioned by rejection reason, so the accepted partition
    only needs a rename.
    """
    table_by_reason = replace(sales, key="reason", subfolders=(sales.key,))
    table_by_reason.write(lines.select(*sales.columns(), "reason"), staging)
    accepted_partition = staging / table_by_reason.folder_name(None)
    if accepted_partition.exists():
        accepted_partition.move_to(folder)
    return sales.spark.read.schema(lines.schema).parquet(str(staging))


def _write_weekly_totals(weekly: Table, sales: DataFrame, folder: Location) -> int:
    """Write the weekly totals of ``sales`` to ``folder`` and return the total line count."""
    staging_table = _get_staging_table(weekly, folder)
    staging_table.replace(weekly_revenue(sales))
    # The grand total is the only row with a null week.
    return sum(row.line_count for row in staging_table.read([None]).collect())


def _write_and_count(table: Table, rows: DataFrame, folder: Location) -> int:
    table.write(rows.select(*table.columns()).hint("rebalance", table.key), folder)
    return _get_staging_table(table, folder).read().count()


def _get_staging_table(table: Table, folder: Location) -> Table:
    """Return a table at ``folder`` with the same layout and separate version tracking."""
    return replace(table, location=folder, _own_versions=set())
