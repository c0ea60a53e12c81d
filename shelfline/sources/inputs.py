"""A single entry point for reading job inputs."""

from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.dates import file_date
from shelfline.operators.business_dates import Dates, with_file_date
from shelfline.operators.deliveries import (
    content_bytes,
    filter_regular_deliveries,
    filter_by_feed_extension,
)
from shelfline.operators.frames import create_local_df, spread, union_all
from shelfline.operators.master_data import MasterData
from shelfline.schemas import (
    ARCHIVED_FILE_SCHEMA,
    FEEDS,
    MASTER_TABLES,
    ORDERS,
    STOCK,
    STOCK_ROW_SCHEMA,
    TABLE_SCHEMAS,
    UNPRICED_ORDER_SCHEMA,
    Feed,
)
from shelfline.session import JOB_SETTINGS
from shelfline.sinks.lake import Lake
from shelfline.sinks.tables import Table, in_partitions
from shelfline.sources.database import Database
from shelfline.sources.folders import read_folder
from shelfline.storage import Location

# For up to this many dates, also filter on file name substrings, which Parquet can push down.
_MAX_PUSHDOWN_DATES = 31

# Tables that can start empty and be built incrementally by the jobs.
_INCREMENTAL_TABLES = (ORDERS.history_table, STOCK.history_table, "archived_files")


class Inputs:
    """Reader for the tables in ``folder``, each a Parquet file or folder named ``<table>.parquet``.

    Three other sources are used where available: raw files in ``raw/orders`` and ``raw/stock``
    when an inbox table is missing; a configured ``Database`` for the master data; and the merged
    history, rules and archive listing maintained in ``lake``. A pipeline that starts from raw files
    needs no history or archive tables; they default to empty.

    With ``from_lake``, files are read from the lake's raw and processed zones instead of the inbox,
    so that a date can be reprocessed after the inbox has been cleared.

    Every job creates an instance, so the constructor also applies ``JOB_SETTINGS`` to the session.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lake: Lake | None = None,
        from_lake: bool = False,
    ):
        for key, value in JOB_SETTINGS.items():
            spark.conf.set(key, value)
        self.spark = spark
        self.folder = Location.of(spark, folder)
        self.lake = lake or Lake.of_inputs(spark, folder)
        self.from_lake = from_lake
        self.database = Database.configured_in(spark)

    def with_lake(self, lake: Lake) -> "Inputs":
        """Return a copy of these inputs that reads updated tables from ``lake``."""
        return Inputs(self.spark, str(self.folder), lake, self.from_lake)

    def table(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table from the input folder, optionally pruned to a narrower ``schema``."""
        schema = schema or TABLE_SCHEMAS[name]
        location = self.folder / f"{name}.parquet"
        if (
            name in _INCREMENTAL_TABLES
            and not location.exists()
            and (self.folder / "raw").exists()
        ):
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(str(location))

    def master(self) -> MasterData:
        """Read products, rules and suppliers, exclusively from the database if configured."""
        if self.database:
            return MasterData(
                *(self.database.read(self.spark, name) for name in MASTER_TABLES)
            )
        lake_rules = self.lake.rules
        rules = (
            lake_rules.latest()
            if lake_rules.partitions()
            else self.table("replenishment_rules")
        )
        return MasterData(self.products(), rules, self.table("suppliers"))

    def products(self) -> DataFrame:
        """Read only the product catalogue, for jobs that need neither rules nor suppliers."""
        if self.database:
            return self.database.read(self.spark, "products")
        return self.table("products")

    def archive(self, dates: Dates = None) -> DataFrame:
        """Read the file listing of the processed zone, with each file's ``business_date``."""
        base_df = self.table("archived_files").withColumn(
            "business_date", file_date("file_name")
        )
        current_df = self._updated(
            self.lake.archive_listing, ARCHIVED_FILE_SCHEMA, base_df, dates
        )
        return current_df.filter(in_partitions(dates))

    def orders(self, dates: Dates = None) -> DataFrame:
        """Read the orders loaded from dated files, excluding item prices."""
        return self._dated(ORDERS, UNPRICED_ORDER_SCHEMA, dates)

    def stock(self, dates: Dates = None) -> DataFrame:
        """Read the stock counts loaded from dated files."""
        return self._dated(STOCK, STOCK_ROW_SCHEMA, dates)

    def history(self, feed: Feed, dates: Dates = None) -> DataFrame:
        """Read a feed's history with all columns. ``business_date`` is null for undated files."""
        schema = TABLE_SCHEMAS[feed.history_table]
        if dates is not None:
            return self._dated(feed, schema, dates)
        # Derive the date as a plain column, so that Spark can prune it when it is unused.
        base_df = self.table(feed.history_table).withColumn(
            "business_date", file_date("source_file")
        )
        return self._updated(self.lake.history(feed), schema, base_df, dates)

    def loaded_names(self) -> DataFrame:
        """Return the ``feed`` and ``file_name`` of each file that has rows in the history."""
        return union_all(
            self.history(feed)
            .select(
                F.lit(feed.name).alias("feed"), F.col("source_file").alias("file_name")
            )
            .distinct()
            for feed in FEEDS
        )

    def inbox(self, feeds: tuple[Feed, ...] = FEEDS, dates: Dates = None) -> DataFrame:
        """Read all pending files, with the columns returned by ``add_feed_metadata``."""
        return union_all(
            add_feed_metadata(self._inbox(feed, dates), feed) for feed in feeds
        ).filter(in_partitions(dates))

    def deliveries(
        self, feeds: tuple[Feed, ...] = FEEDS, dates: Dates = None
    ) -> DataFrame:
        """Return pending files that follow the delivery naming convention, ready for parsing."""
        return union_all(
            spread(filter_regular_deliveries(self.inbox((feed,), dates)))
            for feed in feeds
        )

    def checkable(self, feeds: tuple[Feed, ...] = FEEDS) -> DataFrame:
        """Return pending files with their feed's extension, dated or not, ready for parsing."""
        return union_all(
            spread(filter_by_feed_extension(self.inbox((feed,)))) for feed in feeds
        )

    def loose_folder(self, feed: Feed) -> Location | None:
        """Return a feed's raw file folder, or None if the feed has an inbox table."""
        has_table = (self.folder / f"{feed.inbox_table}.parquet").exists()
        return None if has_table else self.folder / f"raw/{feed.name}"

    def _dated(self, feed: Feed, schema: str, dates: Dates) -> DataFrame:
        base_df = self.table(feed.history_table, schema).filter(
            _contains_any_date("source_file", dates)
        )
        date_filter = (
            F.col("business_date").isNotNull()
            if dates is None
            else in_partitions(dates)
        )
        current_df = self._updated(
            self.lake.history(feed), schema, with_file_date(base_df), dates
        )
        return current_df.filter(date_filter)

    @staticmethod
    def _updated(
        table: Table, schema: str, base_df: DataFrame, dates: Dates
    ) -> DataFrame:
        """Combine ``base_df`` with the lake's ``table``, whose date partitions take precedence."""
        lake_partitions = table.partitions()
        if not lake_partitions:
            return base_df
        lake_table = replace(table, schema=f"{schema}, business_date date")
        if dates is not None and set(dates) <= set(lake_partitions):
            return lake_table.read(dates)
        return lake_table.read(dates).unionByName(
            base_df.filter(~in_partitions(lake_partitions))
        )

    def _inbox(self, feed: Feed, dates: Dates) -> DataFrame:
        if self.from_lake:
            return self.lake.stored_files(dates).filter(F.col("feed") == feed.name)
        if folder := self.loose_folder(feed):
            return read_folder(self.spark, folder, dates)
        return self.table(feed.inbox_table).filter(
            _contains_any_date("file_name", dates)
        )


def add_feed_metadata(files: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed name and the business date parsed from the file name to inbox rows.

    Folder sources supply ``size_bytes`` from file metadata and are the only sources that can have
    duplicate file names (``has_namesake``). Defaults apply when these columns are missing.
    """
    defaults = {"size_bytes": content_bytes(), "has_namesake": F.lit(False)}
    return files.select(
        F.lit(feed.name).alias("feed"),
        "file_name",
        file_date("file_name").alias("business_date"),
        "modified_at",
        "content",
        *(
            name if name in files.columns else value.alias(name)
            for name, value in defaults.items()
        ),
    )


def _contains_any_date(column: str, dates: Dates) -> Column:
    if dates is None or None in dates or len(dates) > _MAX_PUSHDOWN_DATES:
        return F.lit(True)
    return reduce(
        or_, (F.col(column).contains(str(day)) for day in dates), F.lit(False)
    )
