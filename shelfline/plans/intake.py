"""Parse raw files once for reuse across the stages of a run."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.findings import empty_findings
from shelfline.operators.business_dates import Dates
from shelfline.operators.demand import daily_balance
from shelfline.operators.file_quality import (
    inspect_files,
    explode_findings,
    with_finding_counts,
)
from shelfline.operators.master_data import MasterData
from shelfline.operators.replenishment import plan_reorders
from shelfline.schemas import ORDERS, STOCK, Feed
from shelfline.session import materialize_to_parquet


@dataclass(frozen=True)
class DailyIntake:
    """Summary of the files received for one business date."""

    business_date: dt.date
    order_file_count: int = 0
    stock_file_count: int = 0
    unreadable_file: str | None = None
    errors: int = 0
    warnings: int = 0

    @property
    def complete(self) -> bool:
        """Whether both feeds have a file, even one without records."""
        return self.order_file_count > 0 and self.stock_file_count > 0

    @property
    def loadable(self) -> bool:
        """Whether the date can be planned, regardless of data quality findings."""
        return self.complete and self.unreadable_file is None

    @property
    def status(self) -> str:
        """SUCCESS, or the first reason to skip the date."""
        if not self.complete:
            return "MISSING_INPUT"
        if self.errors:
            return "INVALID"
        return "SUCCESS" if self.loadable else "UNREADABLE"

    @property
    def load_failure(self) -> str | None:
        """The reason the date cannot be loaded, or None if it is loadable."""
        if not self.complete:
            return (
                f"{self.order_file_count} order and {self.stock_file_count} stock files"
            )
        return self.unreadable_file and f"{self.unreadable_file} is unreadable"


class Intake:
    """Parsed input files for a set of dates, pruned to the columns planning and validation need."""

    def __init__(self, files: DataFrame, dates: Dates = None, validated: bool = False):
        """``files`` must already be parsed, and must include ``findings`` if ``validated``."""
        self.files = (
            files if validated else files.withColumn("findings", empty_findings())
        )
        self.validated = validated
        self._requested = dates or ()

    @classmethod
    def parse(
        cls, deliveries: DataFrame, dates: Dates = None, validate: bool = False
    ) -> "Intake":
        """Parse the files and materialize them as Parquet in the shared folder.

        This is the most expensive step of a run. Materializing avoids recomputation after executor
        loss and lets each downstream step read only the columns and feed it needs.
        """
        columns = ["feed", "file_name", "business_date", "readable", "quantities"]
        files = inspect_files(deliveries).select(
            *columns, *["findings"] if validate else []
        )
        return cls(materialize_to_parquet(files), dates, validate)

    @cached_property
    def days(self) -> list[DailyIntake]:
        """A summary for each date that was requested or has files, sorted by date."""
        feed = F.col("feed")
        daily_stats = (
            with_finding_counts(self.files)
            .groupBy("business_date")
            .agg(
                F.count_if(feed == ORDERS.name).alias("order_file_count"),
                F.count_if(feed == STOCK.name).alias("stock_file_count"),
                F.min(F.when(~F.col("readable"), F.col("file_name"))).alias(
                    "unreadable_file"
                ),
                F.sum("errors").alias("errors"),
                F.sum("warnings").alias("warnings"),
            )
        )
        by_date = {
            row.business_date: DailyIntake(**row.asDict())
            for row in daily_stats.collect()
        }
        return [
            by_date.get(day, DailyIntake(day))
            for day in sorted({*by_date, *self._requested})
        ]

    @property
    def dates(self) -> list[dt.date]:
        return [day.business_date for day in self.days]

    def findings(self) -> DataFrame:
        """Return all data quality findings; empty if the files were not validated."""
        return explode_findings(self.files)

    def quantities(self, feed: Feed, dates: Sequence[dt.date]) -> DataFrame:
        """Return the date, SKU and quantity of each order line or stock record on ``dates``."""
        predicate = (F.col("feed") == feed.name) & F.col("business_date").isin(
            list(dates)
        )
        return self.files.filter(predicate).select(
            "business_date", F.inline("quantities")
        )

    def plan(self, master: MasterData, dates: Sequence[dt.date]) -> DataFrame:
        """Compute the plan rows for the given dates, which should be loadable."""
        stock = self.quantities(STOCK, dates).withColumnRenamed(
            "quantity", "quantity_on_hand"
        )
        return plan_reorders(
            daily_balance(self.quantities(ORDERS, dates), stock), master
        )
