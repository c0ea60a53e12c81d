"""Parse warehouse stock CSV files, resolving columns from each file's own header.

Spark's CSV reader applies one schema to all files by position, so a file with reordered columns
would silently load its SKUs into ``warehouse_id``.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.csv_values import (
    is_blank,
    parse_integer,
    split_fields,
    split_lines,
)
from shelfline.functions.findings import make_finding, non_null_findings
from shelfline.functions.text import null_if_empty
from shelfline.operators.file_format import FileFormat

# Required columns for every stock file.
COLUMNS = ("warehouse_id", "date", "sku", "quantity_on_hand")


def inspect(files: DataFrame) -> DataFrame:
    """Parse each file's ``content``; see ``FileFormat`` for the added columns.

    Any non-empty file is readable. Columns missing from its header are null; such a file fails
    file-level validation, and its records are neither validated nor counted in ``record_count``.
    """
    return _build_file_format().inspect(files)


def rows(loaded_files: DataFrame) -> DataFrame:
    """Explode readable files into one row per record, with a 1-based index within each file."""
    return loaded_files.select(
        "*", F.posexplode("records").alias("place", "record")
    ).select(
        F.col("file_name").alias("source_file"),
        (F.col("place") + 1).alias("record_index"),
        "business_date",
        "record.*",
    )


@cache
def _build_file_format() -> FileFormat:
    content, lines, column_indices, raw_records = map(
        F.col, ("content", "lines", "places", "texts")
    )
    data_lines = F.filter(lines, lambda line, index: (index > 0) & (line != ""))
    missing_columns = F.concat_ws(
        ",", *(F.when(column_indices[column] < 0, column) for column in COLUMNS)
    )

    def find_column_index(column: str) -> Column:
        return (F.array_position("header", column) - 1).cast("int").alias(column)

    def build_raw_record(fields: Column) -> Column:
        return F.struct(
            *(null_if_empty(F.get(fields, column_indices[c])).alias(c) for c in COLUMNS)
        )

    return FileFormat(
        steps={
            "lines": split_lines(content),
            "header": split_fields(lines[0]),
            "places": F.struct(*map(find_column_index, COLUMNS)),
            "texts": F.transform(
                F.transform(data_lines, split_fields), build_raw_record
            ),
        },
        readable=content != "",
        record_count=F.when(missing_columns == "", F.array_size(raw_records)).otherwise(
            0
        ),
        findings=(
            F.when(content == "", F.array(make_finding("empty_file")))
            .when(
                missing_columns != "",
                F.array(make_finding("missing_columns", field=missing_columns)),
            )
            .otherwise(F.flatten(F.transform(raw_records, _validate_record)))
        ),
        records=F.transform(raw_records, _parse_record),
        quantities=F.transform(raw_records, _parse_sku_and_quantity),
    )


def _parse_record(text: Column) -> Column:
    return text.withField("quantity_on_hand", parse_integer(text["quantity_on_hand"]))


def _parse_sku_and_quantity(text: Column) -> Column:
    return F.struct(
        text["sku"].alias("sku"),
        parse_integer(text["quantity_on_hand"]).alias("quantity"),
    )


def _validate_record(text: Column, place: Column) -> Column:
    index = place + 1
    quantity = parse_integer(text["quantity_on_hand"])
    return non_null_findings(
        *(
            F.when(is_blank(text[c]), make_finding("blank_field", index, field=c))
            for c in COLUMNS
        ),
        F.when(quantity >= 0, None)
        .when(quantity < 0, make_finding("negative_quantity", index))
        .otherwise(make_finding("invalid_quantity", index)),
    )
