"""Tests for stock file parsing against Python's CSV writer. The corrupt files are synthetic."""

import csv
import io
import random

from shelfline.operators import stock_files
from shelfline.operators.frames import create_local_df
from tests.shop import STOCK_HEADER


def inspect(spark, contents) -> dict:
    files_df = create_local_df(
        spark, ({"content": content} for content in contents), "content string"
    )
    return {file.content: file for file in stock_files.inspect(files_df).collect()}


def test_records_round_trip_for_any_csv_layout(spark):
    rng, expected = random.Random(5), {}
    field_values = [
        None,
        "A",
        " a ",
        "a,b",
        '"',
        'say "hi"',
        '","',
        "\\",
        "é",
        "NA",
        "x" * 50_000,
    ]
    for _ in range(40):
        records = [
            (*rng.choices(field_values, k=3), rng.randint(-9, 9)) for _ in range(5)
        ]
        writer = csv.DictWriter(
            buffer := io.StringIO(),
            rng.sample([*stock_files.COLUMNS, "note", "SKU"], k=6),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            lineterminator=rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"]),
        )
        writer.writeheader()
        writer.writerows(dict(zip(stock_files.COLUMNS, record)) for record in records)
        expected[buffer.getvalue()] = records
    assert {
        content: file.records for content, file in inspect(spark, expected).items()
    } == expected


def test_quantities_parse_as_signed_64_bit_ascii_integers(spark):
    cases = {
        "7": 7,
        " +7 ": 7,
        "-0": 0,
        "0" * 30 + "7": 7,
        '"7"': 7,
        str(-(2**63)): -(2**63),
    }
    cases |= dict.fromkeys(
        ["7.0", '"1,200"', "1e3", "\t7", "7 7", "+", "\u0667", str(2**63), ""]
    )
    content = "\n".join(
        [STOCK_HEADER, *(f"W,d,A,{raw_quantity}" for raw_quantity in cases)]
    )
    records = inspect(spark, [content])[content].records
    assert [record.quantity_on_hand for record in records] == list(cases.values())


def test_reports_validation_findings(spark):
    expected = {
        "": [(None, "empty_file", None)],
        STOCK_HEADER: [],
        "sku, date,Warehouse_id\n,,": [
            (None, "missing_columns", "warehouse_id,date,quantity_on_hand")
        ],
        f"\n{STOCK_HEADER}": [(None, "missing_columns", STOCK_HEADER)],
        f"{STOCK_HEADER}\nW,d\n\nW,\t,A,-3\nW,d,A,7.0,extra\nW,d,A,0": [
            (1, "blank_field", "sku"),
            (1, "blank_field", "quantity_on_hand"),
            (1, "invalid_quantity", None),
            (2, "blank_field", "date"),
            (2, "negative_quantity", None),
            (3, "invalid_quantity", None),
        ],
    }
    actual = {
        content: [(f.record_index, f.rule, f.field) for f in file.findings]
        for content, file in inspect(spark, expected).items()
    }
    assert actual == expected
