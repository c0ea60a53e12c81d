"""The daily job, split into stages that an external scheduler can run and retry individually."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.quantities import zero_if_null, total
from shelfline.operators.business_dates import Dates, collect_dates, create_dates_df
from shelfline.operators.deliveries import filter_regular_deliveries
from shelfline.operators.file_quality import FINDING_SORT_COLUMNS
from shelfline.operators.frames import create_local_df, union_all
from shelfline.operators.metrics import compute_plan_metrics
from shelfline.plans import outputs
from shelfline.plans.intake import Intake
from shelfline.plans.planning import (
    Plan,
    compute_plan_from_intake,
    load_plan,
    save_plan,
)
from shelfline.policy import DEFAULT_THRESHOLDS, Thresholds
from shelfline.schemas import ORDERS, STOCK
from shelfline.session import attempt_concurrently, run_concurrently
from shelfline.sinks.lake import Lake
from shelfline.sources.inputs import Inputs

log = logging.getLogger(__name__)

_MAX_LOGGED_ERRORS = 5

# Schema of the metrics that each stage records per date.
_STAGE_SCHEMAS = {
    "sources": "order_file_count bigint, stock_file_count bigint",
    "quality": "quality_passed boolean",
    "demand": "skus_sold bigint, units_sold bigint, stock_records bigint",
    "export": "supplier_orders bigint",
    "exceptions": "exceptions bigint, critical bigint",
}
_SUMMARY_SCHEMA_TEMPLATE = (
    "{sources}, {quality}, status string, {demand}, {export}, {exceptions}"
)

STAGES = (*_STAGE_SCHEMAS, "summary")


class NightlyRun:
    """Runs the daily job, with one method per entry in ``STAGES``.

    Stages depend on upstream stages only through the outputs persisted in the lake. Quality errors
    are only logged as warnings. A date fails if a feed has no file or a file is unreadable.
    """

    def __init__(
        self,
        inputs: Inputs,
        lake: Lake,
        dates: Dates = None,
        limits: Thresholds = DEFAULT_THRESHOLDS,
    ):
        self.inputs = inputs
        self.lake = lake
        self.limits = limits
        if dates is None:
            dates = collect_dates(filter_regular_deliveries(inputs.inbox()))
        self.dates = sorted(set(dates))
        self.records = {
            stage: lake.json_table(
                f"logs/nightly/{stage}", f"business_date date, {columns}"
            )
            for stage, columns in {
                **_STAGE_SCHEMAS,
                "summary": _SUMMARY_SCHEMA_TEMPLATE.format(**_STAGE_SCHEMAS),
            }.items()
        }

    def run(self) -> DataFrame:
        """Run all stages. If the export or report fails, the other and the summary still run."""
        spark = self.lake.spark
        run_concurrently(spark, self.sources, self.quality)
        self.demand()
        futures = attempt_concurrently(spark, self.export, self.exceptions)
        summary = self.summary()
        for future in futures:
            future.result()
        return summary

    def sources(self) -> DataFrame:
        """Count each feed's files per date, using only the file names."""
        files = filter_regular_deliveries(self.inputs.inbox(dates=self.dates))
        counts = files.groupBy("business_date").agg(
            F.count_if(F.col("feed") == ORDERS.name).alias("order_file_count"),
            F.count_if(F.col("feed") == STOCK.name).alias("stock_file_count"),
        )
        return self._record("sources", counts, self.dates)

    def quality(self) -> DataFrame:
        """Validate the files, save all findings and log the first few errors."""
        findings = self._intake.findings()
        days = self._intake.days
        self.lake.findings.replace(findings, self.dates)
        errors = findings.filter(F.col("level") == "ERROR").orderBy(
            *FINDING_SORT_COLUMNS
        )
        for error in errors.take(_MAX_LOGGED_ERRORS):
            log.warning("Quality error: %s", error.message)
        results = (
            {"business_date": day.business_date, "quality_passed": not day.errors}
            for day in days
        )
        table = self.records["quality"]
        table.replace(create_local_df(self.lake.spark, results, table.schema))
        return table.read(self.dates)

    def demand(self) -> DataFrame:
        """Compute and save plans for the loadable dates. Downstream stages must then be rerun."""
        for stage in ("demand", "export", "exceptions"):
            self.records[stage].withdraw(self.dates)
        plan = save_plan(
            self.lake, compute_plan_from_intake(self._intake, self.inputs.master())
        )
        outputs.invalidate_outputs(self.lake, plan.failures)
        stock_records = self._intake.quantities(STOCK, plan.dates).select(
            "business_date", F.lit(True).alias("counted")
        )
        metrics = (
            union_all([self._intake.quantities(ORDERS, plan.dates), stock_records])
            .groupBy("business_date")
            .agg(
                F.count_distinct("sku").alias("skus_sold"),
                total("quantity").alias("units_sold"),
                F.count("counted").alias("stock_records"),
            )
        )
        return self._record("demand", metrics, plan.dates)

    def export(self) -> DataFrame:
        """Write purchase orders for the dates that have a saved plan."""
        plan = self._saved_plan()
        outputs.export_orders(self.lake, plan)
        return self._record("export", compute_plan_metrics(plan.rows), plan.dates)

    def exceptions(self) -> DataFrame:
        """Write exception reports for the dates that have a saved plan."""
        plan = self._saved_plan()
        summary = outputs.report_exceptions(self.lake, plan, self.limits).summary
        counts = summary.withColumnRenamed("total_exceptions", "exceptions")
        return self._record("exceptions", counts, plan.dates)

    def summary(self) -> DataFrame:
        """Combine the stage metrics into one row per date.

        A date succeeds if it completed the demand, export and exceptions stages.
        """
        stage_metrics = union_all(
            self.records[stage].read(self.dates) for stage in _STAGE_SCHEMAS
        )
        result_columns = self._figures("demand", "export", "exceptions")
        succeeded = ~F.exists(F.array(*result_columns), F.isnull)
        summary = (
            union_all([create_dates_df(self.lake.spark, self.dates), stage_metrics])
            .groupBy("business_date")
            .agg(*(F.max(name).alias(name) for name in self._figures(*_STAGE_SCHEMAS)))
            .withColumn("status", F.when(succeeded, "SUCCESS").otherwise("FAILED"))
            .withColumns(
                {name: F.when(succeeded, F.col(name)) for name in result_columns}
            )
        )
        self.records["summary"].replace(summary)
        return self.records["summary"].read(self.dates)

    @cached_property
    def _intake(self) -> Intake:
        return Intake.parse(
            self.inputs.deliveries(dates=self.dates), self.dates, validate=True
        )

    def _saved_plan(self) -> Plan:
        return load_plan(
            self.lake, list(set(self.dates) & set(self.lake.plans.partitions()))
        )

    def _figures(self, *stages: str) -> list[str]:
        """Return the metric column names of ``stages``, excluding the date column."""
        return [name for stage in stages for name in self.records[stage].columns()[1:]]

    def _record(
        self, stage: str, counts: DataFrame, completed_dates: Dates
    ) -> DataFrame:
        """Save a stage's counts for ``completed_dates``, filling missing counts with 0."""
        table = self.records[stage]
        metrics = create_dates_df(self.lake.spark, completed_dates).join(
            counts, "business_date", "left"
        )
        table.replace(
            metrics.withColumns(
                {name: zero_if_null(name) for name in self._figures(stage)}
            )
        )
        return table.read(completed_dates)
