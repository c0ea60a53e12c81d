"""Build the daily exception digest as a DataFrame of text lines with sort keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import concat_text
from shelfline.operators.exceptions import SEVERITIES, EXCEPTION_TYPES
from shelfline.operators.ranking import add_row_number

# Sort by exception position (0 for the daily summary), then by line index within that entry.
LINE_SORT_COLUMNS = ["position", "place"]


def build_digest_lines(summary: DataFrame, ranked_exceptions: DataFrame) -> DataFrame:
    """Build each day's digest lines: totals, non-zero counts, then the urgent exceptions.

    Presentation lines (headings, blank lines and recommendations) have a null ``section``.
    """

    def make_count_lines(section: str, names: tuple[str, ...]) -> list[Column]:
        counts = {name: F.col(name.lower()) for name in names}
        return [
            _make_line(section, f"{name}: ", F.when(n > 0, n))
            for name, n in counts.items()
        ]

    def make_units_line(label: str, column: str) -> Column:
        return _make_line("summary", f"{label}: ", F.format_number(column, 0), " units")

    has_urgent = F.col("critical") + F.col("high") > 0
    summary_lines = [
        _make_line(None, "# Exceptions of ", F.col("business_date")),
        _make_line(None, "\n## Totals"),
        _make_line("summary", "SKUs Analyzed: ", F.col("total_skus_analyzed")),
        _make_line("summary", "Total Exceptions: ", F.col("total_exceptions")),
        make_units_line("Total Demand", "total_demand"),
        make_units_line("Total Order Quantity", "total_order_quantity"),
        _make_line(None, "\n## Severities"),
        *make_count_lines("severity", SEVERITIES),
        _make_line(None, "\n## Types"),
        *make_count_lines("type", EXCEPTION_TYPES),
        _make_line(None, F.when(has_urgent, "\n## Act on these today")),
    ]
    detail_lines = [
        _make_line(None, ""),
        _make_line("urgent", "[", F.col("severity"), "] ", F.col("type")),
        _make_line("urgent", "SKU: ", F.col("sku"), " - ", F.col("product_name")),
        _make_line("urgent", "Description: ", F.col("description")),
        _make_line("urgent", "Supplier: ", F.col("supplier")),
        _make_line(None, "Recommendation: ", F.col("recommendation")),
    ]
    urgent_df = ranked_exceptions.filter(F.col("severity").isin("CRITICAL", "HIGH"))
    totals = summary.withColumn("position", F.lit(0).cast("bigint"))
    return _explode_lines(totals, summary_lines).unionByName(
        _explode_lines(urgent_df, detail_lines)
    )


def number_digest_lines(digest_lines: DataFrame) -> DataFrame:
    """Return the data lines from ``build_digest_lines``, numbered from 1 within each day."""
    data_lines = digest_lines.filter(F.col("section").isNotNull())
    numbered_df = add_row_number(
        data_lines, ["business_date"], LINE_SORT_COLUMNS, "line_number"
    )
    return numbered_df.select("business_date", "line_number", "section", "line")


def _make_line(section: str | None, *parts: Column | str) -> Column:
    """Build a digest line struct. The line is filtered out later if any part is null."""
    return F.struct(
        F.lit(section).cast("string").alias("section"),
        concat_text(*parts).alias("line"),
    )


def _explode_lines(df: DataFrame, lines: list[Column]) -> DataFrame:
    exploded_lines = F.posexplode(F.array(*lines)).alias("place", "entry")
    return (
        df.select("business_date", "position", exploded_lines)
        .select("business_date", *LINE_SORT_COLUMNS, "entry.*")
        .filter(F.col("line").isNotNull())
    )
