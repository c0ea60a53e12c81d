"""Validate the raw files of both feeds and report findings, counts and pass/fail status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.findings import make_finding, non_null_findings
from shelfline.functions.quantities import total
from shelfline.functions.text import concat_text
from shelfline.operators import order_files, stock_files
from shelfline.operators.frames import union_all, with_column_computed_once
from shelfline.operators.ranking import top_n_per_group
from shelfline.schemas import FEEDS, ORDERS, STOCK, Feed

# Message for each validation rule. All are errors, except those in _WARNING_RULES.
_MESSAGES = {
    "empty_file": "the file has no content",
    "invalid_json": "the file is not valid JSON",
    "root_not_array": "the file does not hold a list of orders",
    "order_too_large": "the JSON is valid, but one order exceeds 128 MiB or 1,000 levels",
    "not_object": "expected a JSON object",
    "missing_field": "a required key is absent",
    "items_not_array": "the order's items are not a list",
    "empty_items": "the order has no items",
    "invalid_quantity": "the quantity is not an acceptable whole number",
    "invalid_price": "the price is not a number of at least 0",
    "missing_columns": "the header lacks required columns",
    "blank_field": "a required field is blank",
    "negative_quantity": "the count is below 0",
    "repeated_name": "another subfolder holds an older file of this name, which is ignored",
    "no_files": "the feed's folder is missing or has no file to check",
}
_WARNING_RULES = ("empty_items", "negative_quantity", "repeated_name")

FINDING_SORT_COLUMNS = [
    "feed",
    "file_name",
    "record_index",
    "item_index",
    "rule",
    "field",
]

_INSPECTORS = {ORDERS: order_files.inspect, STOCK: stock_files.inspect}


def inspect_feed(files: DataFrame, feed: Feed) -> DataFrame:
    """Parse the files of one feed; see ``FileFormat`` for the columns that this adds."""
    parsed_files = _INSPECTORS[feed](files.filter(F.col("feed") == feed.name))
    if "has_namesake" not in files.columns:
        return parsed_files
    name_findings = non_null_findings(
        F.when(F.col("has_namesake"), make_finding("repeated_name"))
    )
    return parsed_files.withColumn("findings", F.concat("findings", name_findings))


def inspect_files(files: DataFrame) -> DataFrame:
    """Parse the files of both feeds into their common columns."""
    return union_all(
        inspect_feed(files, feed).drop("records", "content") for feed in FEEDS
    )


def explode_findings(parsed_files: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per finding, with its level and a human-readable message."""
    rule = F.col("rule")
    location = F.concat_ws(
        ", ",
        F.coalesce("file_name", "feed"),
        concat_text("record ", F.col("record_index")),
        concat_text("item ", F.col("item_index")),
    )
    description = F.create_map(
        *(F.lit(text) for entry in _MESSAGES.items() for text in entry)
    )[rule]
    message = F.concat_ws(
        " ",
        concat_text(location, ":"),
        description,
        concat_text("(", F.col("field"), ")"),
    )
    # Use inline_outer: with inline, Spark would re-evaluate the checks to filter out clean files.
    return (
        parsed_files.select(
            *keep_cols, "feed", "file_name", "business_date", F.inline_outer("findings")
        )
        .filter(rule.isNotNull())
        .withColumn("level", F.when(_is_warning(rule), "WARNING").otherwise("ERROR"))
        .withColumn("message", message)
    )


def with_finding_counts(parsed_files: DataFrame) -> DataFrame:
    """Add each file's number of ``errors`` and ``warnings``."""
    violations = F.col("broken_rules")
    warning_count = F.size(F.filter(violations, _is_warning))
    return (
        with_column_computed_once(parsed_files, "broken_rules", F.col("findings.rule"))
        .withColumns(
            {"errors": F.size(violations) - warning_count, "warnings": warning_count}
        )
        .drop("broken_rules")
    )


def summarise_validation(parsed_files: DataFrame, *run_keys: str) -> DataFrame:
    """Aggregate validation counts by ``run_keys``. Each feed with no files adds one error."""
    feed_filters = {feed: F.col("feed") == feed.name for feed in FEEDS}
    absent_feeds = F.array_compact(
        F.array(
            *(F.when(F.count_if(feed_filters[feed]) == 0, feed.name) for feed in FEEDS)
        )
    )
    record_count = F.col("record_count")
    return (
        with_finding_counts(parsed_files)
        .groupBy(*run_keys)
        .agg(
            F.count("feed").alias("files_checked"),
            total(F.when(feed_filters[ORDERS], record_count)).alias("orders_validated"),
            total(F.when(feed_filters[STOCK], record_count)).alias(
                "stock_records_validated"
            ),
            (total("errors") + F.size(absent_feeds)).alias("errors"),
            total("warnings").alias("warnings"),
            absent_feeds.alias("absent_feeds"),
        )
        .withColumn("passed", F.col("errors") == 0)
    )


def list_run_findings(
    parsed_files: DataFrame, summary: DataFrame, *run_keys: str
) -> DataFrame:
    """List the file-level and absent-feed findings counted by ``summarise_validation``."""
    absent_feeds = summary.select(*run_keys, F.explode("absent_feeds").alias("feed"))
    absent_feeds = absent_feeds.withColumn(
        "findings", F.array(make_finding("no_files"))
    )
    return explode_findings(union_all([parsed_files, absent_feeds]), *run_keys)


def summarise_daily_validation(files_with_counts: DataFrame) -> DataFrame:
    """Summarise validation per feed and date from each file's ``errors`` and ``warnings``."""
    return (
        files_with_counts.groupBy("feed", "business_date")
        .agg(
            F.count("*").alias("files_checked"),
            F.count_if(F.col("errors") > 0).alias("failed_files"),
            F.sum("errors").alias("errors"),
            F.sum("warnings").alias("warnings"),
        )
        .withColumn("passed", F.col("errors") == 0)
    )


def limit_findings_per_level(findings: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` findings per level in file order, with the number omitted."""
    remaining = F.greatest(F.count("*") - limit, F.lit(0))
    return (
        top_n_per_group(findings, ["level"], FINDING_SORT_COLUMNS, limit)
        .join(findings.groupBy("level").agg(remaining.alias("remaining")), "level")
        .select("level", "position", *FINDING_SORT_COLUMNS, "remaining")
    )


def _is_warning(rule: Column) -> Column:
    return rule.isin(*_WARNING_RULES)
