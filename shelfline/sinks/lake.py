"""Data lake layout: the location, format and schema of every output table."""

from pyspark.sql import DataFrame, SparkSession

from shelfline import schemas
from shelfline.operators.business_dates import Dates
from shelfline.schemas import Feed
from shelfline.session import new_scratch_path
from shelfline.sinks.tables import Table, null_safe_anti_join
from shelfline.storage import Location

LAKE_SETTING = "spark.shelfline.lake"

_DATE_FIELD = "business_date date"
_FILE_FIELDS = f"feed string, file_name string, {_DATE_FIELD}"
_FINDING_SCHEMA = (
    f"{_FILE_FIELDS}, record_index int, item_index int, rule string, field string, level string,"
    " message string"
)
_PLAN_SCHEMA = (
    f"{_DATE_FIELD}, sku string, rule_id bigint, total_demand bigint, available_stock bigint,"
    " product_name string, category string, case_size int, minimum_order_qty int,"
    " safety_stock_level int, supplier_id string, supplier_name string, net_demand bigint,"
    " cases_needed bigint, order_quantity bigint"
)
_ORDER_DOCUMENT_SCHEMA = f"""
    {_DATE_FIELD}, order_id string, supplier_id string, supplier_name string, order_date date,
    requested_delivery_date date, status string, priority string,
    items array<struct<line_number: int, sku: string, product_name: string, category: string,
        quantity_ordered: bigint, cases: bigint, case_size: int, net_demand: double,
        available_stock: double, total_demand: double>>,
    summary struct<total_line_items: bigint, total_units: bigint, total_cases: bigint>,
    metadata struct<generated_by: string, generation_timestamp: string, pipeline_version: string,
        source_file: string>
"""
_REPORT_SCHEMA = f"""
    {_DATE_FIELD}, report_date date, generated_at string, pipeline_version string,
    summary struct<total_skus_analyzed: bigint, total_exceptions: bigint,
        by_severity: map<string, bigint>, by_type: map<string, bigint>, total_demand: bigint,
        total_order_quantity: bigint, unique_suppliers: bigint, has_critical: boolean>,
    exceptions array<struct<position: bigint, sku: string, rule_id: bigint, type: string,
        severity: string, product_name: string, category: string, metric_value: double,
        threshold: double, description: string, recommendation: string, supplier: string,
        available_stock: bigint, total_demand: bigint, net_demand: bigint, cases_needed: bigint,
        order_quantity_at_risk: bigint>>
"""
_SALE_SCHEMA = (
    f"{_DATE_FIELD}, source_file string, order_number bigint, order_id string, pos_id string,"
    " timestamp string, item_index int, sku string, category string, quantity bigint, price double"
)
_CASE_KEY_FIELDS = "sku string, rule_id bigint, type string"
_RUN_SUMMARY_SCHEMA = (
    f"{_DATE_FIELD}, status string, errors bigint, warnings bigint, plan_rows bigint, plan_units bigint,"
    " supplier_orders bigint, exported_units bigint, exceptions bigint, critical bigint,"
    " high bigint, stages map<string, string>, started_at string, seconds double"
)

# RFC 4180 quoting, with no trimming or conversion, so that any string round-trips unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Nulls are written as empty fields and empty strings as "". Spark reads both as null unless
# nullValue is set to a sentinel that never occurs in the data.
_CSV_READ_OPTIONS = {
    "multiLine": True,
    "mode": "FAILFAST",
    "nullValue": "\uffffnull\uffff",
}
_JSON_OPTIONS = {"ignoreNullFields": False}
_DOCUMENT_TABLE_OPTIONS = {
    "format": "json",
    "read_options": {"multiLine": True, "mode": "FAILFAST"},
}


class Lake:
    """The tables under one root folder, on any file system that Spark supports.

    Streaming jobs write with ``rolling`` enabled; see ``Table``.
    """

    def __init__(self, spark: SparkSession, root: str, rolling: bool = False):
        self.spark, self.rolling = spark, rolling
        self.root = Location.of(spark, root)

        self.raw = self.table("raw", schemas.STORED_FILE_SCHEMA, subfolders=("feed",))
        self.processed = self.table(
            "processed", schemas.STORED_FILE_SCHEMA, subfolders=("feed",)
        )

        self.plans = self.table(
            "output/replenishment",
            _PLAN_SCHEMA,
            subfolders=("file",),
            format="csv",
            options=_CSV_OPTIONS,
            read_options=_CSV_READ_OPTIONS,
        )
        self.orders = self.table(
            "output/orders", _ORDER_DOCUMENT_SCHEMA, **_DOCUMENT_TABLE_OPTIONS
        )

        self.exception_reports = self.table(
            "logs/exceptions/report", _REPORT_SCHEMA, **_DOCUMENT_TABLE_OPTIONS
        )
        self.digests = self.table(
            "logs/exceptions/digest", f"{_DATE_FIELD}, line string", format="text"
        )
        self.run_summaries = self.json_table("logs/runs", _RUN_SUMMARY_SCHEMA)
        self.findings = self.table("logs/findings", _FINDING_SCHEMA)

        self.rules = self.dated_log("tables/replenishment_rules", schemas.RULE_SCHEMA)
        self.products = self.table(
            "tables/products",
            f"{schemas.TABLE_SCHEMAS['products']}, part int",
            key="part",
        )
        self.archive_listing = self.table(
            "tables/archived_files", f"{schemas.ARCHIVED_FILE_SCHEMA}, {_DATE_FIELD}"
        )
        self.manifests = self.dated_log(
            "logs/manifests",
            f"{_FILE_FIELDS}, size_bytes bigint, modified_at timestamp_ntz",
        )
        self.quality_findings = self.dated_log("logs/quality/findings", _FINDING_SCHEMA)
        self.quality_counters = self.dated_log(
            "logs/quality/counters",
            "files_checked bigint, orders_validated bigint, stock_records_validated bigint,"
            " errors bigint, warnings bigint, passed boolean",
        )
        self.quality_logs = self.table(
            "logs/data_quality",
            "line string, log_date date",
            key="log_date",
            format="text",
        )
        self.skipped_files = self.dated_log(
            "logs/skipped_files", "feed string, file_name string"
        )
        self.rejected_changes = self.dated_log(
            "logs/rejected_rule_changes",
            f"{schemas.RULE_CHANGE_SCHEMA}, broken_constraint string",
        )

        self.arrival_findings = self.batch_log(
            "logs/arrivals/findings", _FINDING_SCHEMA
        )
        self.checked_files = self.table(
            "logs/arrivals/checked", f"{_FILE_FIELDS}, errors int, warnings int"
        )
        self.planned_files = self.batch_log(
            "logs/arrivals/planned", f"{_FILE_FIELDS}, size_bytes bigint"
        )
        self.file_sums = self.table(
            "tables/file_sums_by_feed",
            f"{_FILE_FIELDS}, modified_at timestamp_ntz, readable boolean,"
            " quantities array<struct<sku: string, quantity: bigint>>",
            subfolders=("feed",),
        )
        self.quality_verdicts = self.table(
            "tables/quality_verdicts",
            f"feed string, {_DATE_FIELD}, files_checked bigint, failed_files bigint, errors bigint,"
            " warnings bigint, passed boolean",
        )
        self.demand_alerts = self.table(
            "tables/demand_alerts",
            f"{_DATE_FIELD}, sku string, total_demand bigint, severity string",
        )
        self.hourly_traffic = self.table(
            "tables/hourly_traffic",
            "pos_id string, hour_start timestamp_ntz, order_count bigint, units bigint,"
            " sale_date date",
            key="sale_date",
        )
        self.current_stock = self.table(
            "tables/current_stock",
            f"warehouse_id string, sku string, {_DATE_FIELD}, quantity_on_hand bigint, batch bigint,"
            " bucket int",
            key="bucket",
        )

        self.sales = self.table(
            "tables/sales", _SALE_SCHEMA, options={"compression": "zstd"}
        )
        self.set_aside_lines = self.table(
            "tables/set_aside_lines", f"{_SALE_SCHEMA}, reason string"
        )
        self.weekly_revenue = self.table(
            "tables/weekly_revenue",
            "level string, week_start date, pos_id string, category string, order_count bigint,"
            " line_count bigint, units bigint, revenue double",
            key="week_start",
        )
        self.exception_sightings = self.table(
            "tables/exception_sightings",
            f"{_DATE_FIELD}, {_CASE_KEY_FIELDS}, severity string",
        )
        self.exception_cases = self.table(
            "tables/exception_cases",
            f"{_CASE_KEY_FIELDS}, opened_on date, last_seen date, days_reported int, resolved_on date,"
            " status string, first_severity string, last_severity string, escalated_on date,"
            " last_report string",
            key="resolved_on",
        )

        self.demand_models = self.dated_log(
            "models/demand",
            "sku string, days bigint, centre double, level double, slope double,"
            " weekdays map<int, double>, spread double",
        )
        self.forecast_quality = self.dated_log(
            "models/demand_quality",
            "forecasts bigint, model_error double, baseline_error double",
        )
        self.stockout_models = self.dated_log(
            "models/stockout", "intercept double, weights map<string, double>"
        )
        self.stockout_quality = self.dated_log(
            "models/stockout_quality",
            "examples bigint, estimated_roc_area double, mean_probability double,"
            " share_ran_out double",
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's shared scratch folder."""
        return cls(spark, new_scratch_path(spark))

    @classmethod
    def of_inputs(cls, spark: SparkSession, folder: str) -> "Lake":
        """Return the lake set in the session config, defaulting to ``<folder>/lake``."""
        return cls(spark, spark.conf.get(LAKE_SETTING, None) or f"{folder}/lake")

    def stored_files(self, dates: Dates = None) -> DataFrame:
        """Union the raw and processed zones, preferring the raw copy of a file found in both."""
        raw_df = self.raw.read(dates)
        processed_df = self.processed.read(dates)
        return raw_df.unionByName(
            null_safe_anti_join(processed_df, raw_df, schemas.FILE_KEY)
        )

    def daily_outputs(self) -> list[Table]:
        """Return the output tables written for each planned date."""
        return [self.plans, self.orders, self.exception_reports, self.digests]

    def history(self, feed: Feed) -> Table:
        """Return a feed's history table, partitioned by source file date."""
        name = feed.history_table
        return self.table(
            f"tables/{name}", f"{schemas.TABLE_SCHEMAS[name]}, {_DATE_FIELD}"
        )

    def unreadable_files(self, feed: Feed) -> Table:
        """Return the log table listing a feed's files that failed to load."""
        return self.dated_log(
            f"logs/unreadable_files/{feed.name}", f"file_name string, {_DATE_FIELD}"
        )

    def feed_findings(self, feed: Feed) -> Table:
        """Return the findings table for a single-feed data quality check."""
        return self.dated_log(f"logs/quality/{feed.name}", _FINDING_SCHEMA)

    def table(self, folder: str, schema: str, **table_options: object) -> Table:
        """Define a table in this lake. Defaults to Parquet, partitioned by business date."""
        return Table(
            self.spark,
            self.root / folder,
            schema,
            rolling=self.rolling,
            **table_options,
        )

    def json_table(self, folder: str, schema: str) -> Table:
        """Define a JSON table that writes explicit nulls for human and external consumers."""
        return self.table(folder, schema, format="json", options=_JSON_OPTIONS)

    def dated_log(self, folder: str, schema: str) -> Table:
        """Define a table partitioned by job run date."""
        return self.table(folder, f"{schema}, run_date date", key="run_date")

    def batch_log(self, folder: str, schema: str) -> Table:
        """Define a table partitioned by micro-batch ID, so that replaying a batch is idempotent."""
        return self.table(folder, f"{schema}, batch bigint", key="batch")
