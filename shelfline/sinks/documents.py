"""Writers for exported files: CSV plans, purchase orders, exception reports and digests.

Each order, report or digest is a single file regardless of size, but is never aggregated into a
single row: its entries are numbered and serialised in parallel, one per line, then streamed into
the file between its header and footer. The plan is range-partitioned, so a large day produces
several part files that preserve the row order when read in file name order.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import path_safe, concat_text
from shelfline.operators.digest import LINE_SORT_COLUMNS
from shelfline.operators.exceptions import SEVERITIES, EXCEPTION_TYPES
from shelfline.operators.frames import union_all
from shelfline.operators.purchase_orders import (
    ITEM_FIELDS,
    TOTAL_COLUMNS,
    PurchaseOrders,
)
from shelfline.operators.replenishment import PLAN_COLUMNS, plan_sort_keys
from shelfline.sinks.lake import Lake
from shelfline.sinks.named_files import write_named_files

_LINES_PER_FILE = 1_000_000
# The 255-byte file name limit, minus the date, supplier suffix and checksum file affixes.
_MAX_SUPPLIER_NAME_BYTES = 211

# Document metadata: the producer name and the document schema version.
PRODUCER = "shelfline"
DOCUMENT_VERSION = "1.0"

_PLAN_FILE_TEMPLATE = "replenishment_%s.csv"


def write_plan(lake: Lake, plan: DataFrame, dates: Sequence[dt.date]) -> None:
    """Write each date's plan, highest demand first. A date with no rows gets a header-only CSV."""
    sort_keys = ["business_date", "file", *plan_sort_keys()]
    output_df = plan.select(
        *PLAN_COLUMNS, _plan_file_name("business_date").alias("file")
    )
    sorted_df = output_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    with lake.plans.replacing(dates) as staging:
        lake.plans.write(sorted_df, staging, maxRecordsPerFile=_LINES_PER_FILE)
        written_folders = set(staging.names())
        for day in dates:
            if (folder := lake.plans.folder_name(day)) not in written_folders:
                header_file = (
                    staging
                    / f"{folder}/file={_PLAN_FILE_TEMPLATE % day}/part-00000.csv"
                )
                header_file.write_text(",".join(PLAN_COLUMNS[1:]) + "\n")


def write_orders(lake: Lake, orders: PurchaseOrders, dates: Sequence[dt.date]) -> None:
    """Overwrite all purchase orders for ``dates`` with one JSON file per supplier and date."""
    with lake.orders.replacing(dates) as staging:
        write_named_files(_render_order_files(orders), staging)


def rewrite_supplier_orders(
    lake: Lake, orders: PurchaseOrders, dates: Sequence[dt.date], suppliers: DataFrame
) -> None:
    """Overwrite the purchase orders for ``suppliers`` on ``dates``, leaving others unchanged."""
    suffixes = [
        row[0] for row in suppliers.select(_supplier_file_suffix()).distinct().collect()
    ]
    lake.orders.restore()
    with lake.orders.location.staging_folder() as staging:
        write_named_files(_render_order_files(orders), staging)
        for folder in map(lake.orders.folder_name, dates):
            for suffix in suffixes:
                for name in (lake.orders.location / folder).names(f"*{suffix}*"):
                    lake.orders.supersede(f"{folder}/{name}")
            for name in (staging / folder).names("*.json"):
                (staging / folder / name).move_to(lake.orders.location / folder / name)


def write_exception_reports(
    lake: Lake,
    summary: DataFrame,
    ranked_exceptions: DataFrame,
    dates: Sequence[dt.date],
) -> None:
    """Write one JSON report per date, with the ``summary`` counts and ``ranked_exceptions``."""
    detail_columns = [
        name
        for name in ranked_exceptions.columns
        if name not in ("business_date", "position")
    ]
    counts = F.struct(
        "total_skus_analyzed",
        "total_exceptions",
        F.struct(*(F.col(name.lower()).alias(name) for name in SEVERITIES)).alias(
            "by_severity"
        ),
        F.struct(*(F.col(name.lower()).alias(name) for name in EXCEPTION_TYPES)).alias(
            "by_type"
        ),
        "total_demand",
        "total_order_quantity",
        "unique_suppliers",
        "has_critical",
    )
    header = F.struct(
        F.col("business_date").alias("report_date"),
        F.lit(_utc_now_iso()).alias("generated_at"),
        F.lit(DOCUMENT_VERSION).alias("pipeline_version"),
        counts.alias("summary"),
    )
    path = _daily_path("exception_report", "json")
    reports = _render_json_files(
        summary.select(path, header.alias("header")),
        "exceptions",
        ranked_exceptions.select(
            path, "position", F.struct("position", *detail_columns).alias("entry")
        ),
    )
    with lake.exception_reports.replacing(dates) as staging:
        write_named_files(reports, staging)


def write_digests(lake: Lake, text: DataFrame, dates: Sequence[dt.date]) -> None:
    """Write the output of ``build_digest_lines`` in order, one text file per date."""
    position = F.struct(*LINE_SORT_COLUMNS).alias("position")
    lines = text.select(_daily_path("exception_digest", "txt"), position, "line")
    with lake.digests.replacing(dates) as staging:
        write_named_files(lines, staging)


def _render_order_files(orders: PurchaseOrders) -> DataFrame:
    header = F.struct(
        "order_id",
        "supplier_id",
        "supplier_name",
        "order_date",
        "requested_delivery_date",
        "status",
        "priority",
        F.struct(*TOTAL_COLUMNS).alias("summary"),
        F.struct(
            F.lit(PRODUCER).alias("generated_by"),
            F.lit(_utc_now_iso()).alias("generation_timestamp"),
            F.lit(DOCUMENT_VERSION).alias("pipeline_version"),
            _plan_file_name("order_date").alias("source_file"),
        ).alias("metadata"),
    )
    day = F.col("order_date")
    supplier = path_safe(F.col("supplier_name"), _MAX_SUPPLIER_NAME_BYTES)
    # The fixed prefix is required: Spark treats file names starting with "_" or "." as hidden.
    file_name = concat_text(
        "order_", day, "_", supplier, _supplier_file_suffix(), "json"
    )
    path = concat_text("business_date=", day, "/", file_name).alias("path")
    position = F.col("line_number").alias("position")
    item = F.struct(*ITEM_FIELDS).alias("entry")
    return _render_json_files(
        orders.headers.select(path, header.alias("header")),
        "items",
        orders.lines.select(path, position, item),
    )


def _render_json_files(headers: DataFrame, key: str, entries: DataFrame) -> DataFrame:
    """Render JSON documents as lines: the ``header`` fields, then an entry array under ``key``."""
    json_options = {"ignoreNullFields": "false"}
    header_line = F.regexp_replace(
        F.to_json("header", json_options), r"\}\z", f',"{key}":['
    )
    separator = F.when(F.col("position") > 1, ",").otherwise(" ")
    parts = [
        headers.withColumns({"position": F.lit(0), "line": header_line}),
        entries.withColumn(
            "line", F.concat(separator, F.to_json("entry", json_options))
        ),
        headers.withColumns({"position": F.lit(2**63 - 1), "line": F.lit("]}")}),
    ]
    return union_all(part.select("path", "position", "line") for part in parts)


def _daily_path(name: str, extension: str) -> Column:
    day = F.col("business_date")
    return concat_text("business_date=", day, f"/{name}_", day, f".{extension}").alias(
        "path"
    )


def _supplier_file_suffix() -> Column:
    """Hash the supplier ID into a path-safe suffix that distinguishes same-named suppliers."""
    return concat_text("_", F.substring(F.sha2("supplier_id", 256), 1, 16), ".")


def _plan_file_name(date_column: str) -> Column:
    return F.format_string(_PLAN_FILE_TEMPLATE, F.col(date_column).cast("string"))


def _utc_now_iso() -> str:
    return dt.datetime.now(dt.UTC).isoformat(timespec="seconds")
