"""Compute outputs in a working lake, then publish completed dates to the consumer-facing lake."""

import datetime as dt
import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.quantities import total
from shelfline.operators.business_dates import Dates
from shelfline.operators.frames import union_all
from shelfline.plans.outputs import (
    get_completed_dates,
    invalidate_outputs,
    write_outputs,
)
from shelfline.plans.planning import Plan, plan_from_history
from shelfline.plans.quality_logs import publish_logs
from shelfline.session import run_concurrently
from shelfline.sinks.lake import Lake
from shelfline.sinks.named_files import copy_files
from shelfline.sinks.tables import Table
from shelfline.sources.inputs import Inputs
from shelfline.sources.listing import list_files

log = logging.getLogger(__name__)


def compute_outputs(inputs: Inputs, working_lake: Lake, dates: Dates = None) -> Plan:
    """Build plans, orders and reports for ``dates`` in the working lake from the loaded history.

    Existing outputs are invalidated first, so a partial failure leaves the dates incomplete
    rather than publishing a mix of old and new outputs.
    """
    invalidate_outputs(
        working_lake, working_lake.plans.partitions() if dates is None else dates
    )
    plan = plan_from_history(inputs, working_lake, dates)
    write_outputs(working_lake, plan)
    return plan


def publish(working_lake: Lake, target: Lake, dates: Dates = None) -> list[dt.date]:
    """Copy the outputs of completed ``dates`` to ``target`` byte for byte and return those dates.

    A date is complete if its orders and report were both generated from its current plan. Findings
    are also copied for dates that were validated, along with the logs of all validation runs.
    """
    completed_dates = get_completed_dates(working_lake, dates)
    for day in sorted(
        set(working_lake.plans.partitions() if dates is None else dates)
        - set(completed_dates)
    ):
        log.warning("%s was not computed in full and is not published", day)
    table_pairs = zip(working_lake.daily_outputs(), target.daily_outputs())
    run_concurrently(
        working_lake.spark,
        *(partial(_copy_partitions, *pair, completed_dates) for pair in table_pairs),
    )
    if validated_dates := set(completed_dates) & set(
        working_lake.findings.partitions()
    ):
        target.findings.replace(
            working_lake.findings.read(validated_dates), validated_dates
        )
    publish_logs(working_lake, target)
    return completed_dates


def verify_published(lake: Lake, dates: Dates = None) -> DataFrame:
    """Read each dataset back and count its records and units, for dates that have plan rows."""
    # Pruned schemas let the parser skip most of each document.
    date_field = "business_date date"
    tables = (
        lake.plans,
        replace(
            lake.orders, schema=f"{date_field}, summary struct<total_units: bigint>"
        ),
        replace(
            lake.exception_reports,
            schema=f"{date_field}, exceptions array<struct<position: long>>",
        ),
    )
    plans, orders, reports = run_concurrently(
        lake.spark, *(partial(t.read, dates) for t in tables)
    )
    metrics = union_all(
        [
            plans.select("business_date", "order_quantity"),
            orders.select("business_date", "summary.total_units"),
            reports.select("business_date", F.array_size("exceptions").alias("listed")),
        ]
    )
    dataset_counts = F.array(
        _dataset_counts_struct(
            "replenishment",
            "output",
            F.count("order_quantity"),
            total("order_quantity"),
        ),
        _dataset_counts_struct(
            "orders", "output", F.count("total_units"), total("total_units")
        ),
        _dataset_counts_struct(
            "exceptions", "logs", total("listed"), F.lit(None).cast("bigint")
        ),
    )
    return (
        metrics.groupBy("business_date")
        .agg(
            dataset_counts.alias("datasets"),
            F.count("order_quantity").alias("plan_rows"),
        )
        .filter(F.col("plan_rows") > 0)
        .select("business_date", F.inline("datasets"))
    )


def _dataset_counts_struct(
    name: str, zone: str, records: Column, units: Column
) -> Column:
    return F.struct(
        F.lit(name).alias("dataset"),
        F.lit(zone).alias("zone"),
        records.alias("records"),
        units.alias("units"),
    )


def _copy_partitions(source: Table, target: Table, dates: list[dt.date]) -> None:
    if not dates:
        return
    source.restore()
    partition_folder = F.substring_index("path", "/", 1)
    files = list_files(
        source.spark,
        source.location,
        partition_folder.isin(*map(source.folder_name, dates)),
    )
    with target.replacing(dates) as staging:
        for path, error in copy_files(files, source.location, staging).take(1):
            raise OSError(f"Could not publish {path}: {error}")
