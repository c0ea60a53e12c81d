"""Tests comparing column expressions to plain Python results."""

import datetime as dt

from pyspark.sql import functions as F

from shelfline.functions.dates import extract_delivery_date, file_date, strict_timestamp
from shelfline.functions.quantities import is_below_fraction, packs_needed
from shelfline.functions.text import one_decimal, path_safe, serial_number
from shelfline.operators.frames import create_local_df
from tests.shop import MON


def evaluate(spark, column_fn, values, data_type="string") -> dict:
    df = create_local_df(
        spark, ({"value": value} for value in values), f"value {data_type}"
    )
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def test_file_date_parses_last_underscore_segment_up_to_first_dot(spark):
    dated_names = [
        "pos_1_2026-03-02.json",
        "x_2026-03-02.json.tmp",
        "2026-03-02",
        "a.b_2026-03-02.",
    ]
    undated_names = [
        *(
            "x_20260302.json",
            "x_2026-02-30.csv",
            "x_2026-03-02_final.json",
            "x_2026-3-2.csv",
            "",
        ),
        *(
            "x_2026-03-02 (1).csv",
            "x_2026-03-02\n.csv",
            "x_2026-03-02.a_b",
            "x_0000-01-01.csv",
        ),
    ]
    expected = dict.fromkeys(dated_names, MON) | dict.fromkeys(undated_names)
    assert evaluate(spark, file_date, expected) == expected


def test_extract_delivery_date_requires_exact_date_and_extension_suffix(spark):
    invalid_names = [
        "2026-03-02.json",
        "x_2026-03-02.JSON",
        "x_2026-03-02.b.json",
        "x_2026-03-02xjson",
    ]
    expected = {"_2026-03-02.json": MON} | dict.fromkeys(invalid_names)
    assert (
        evaluate(spark, lambda name: extract_delivery_date(name, ".json"), expected)
        == expected
    )


def test_strict_timestamp_rejects_invalid_values_and_ignores_dst(spark):
    invalid_values = [
        "2026-03-08T24:00:00",
        "2026-03-08 02:30:00",
        "2026-03-08T02:30:00.5",
        None,
    ]
    expected = {"2026-03-08T02:30:00": dt.datetime(2026, 3, 8, 2, 30)} | dict.fromkeys(
        invalid_values
    )
    assert evaluate(spark, strict_timestamp, expected) == expected


def test_one_decimal_rounds_half_to_even_and_preserves_sign(spark):
    ratios = {
        stock / demand * 100
        for stock in range(-40, 41)
        for demand in (16, 80, 2000, 90000)
    }
    assert evaluate(spark, one_decimal, ratios, "double") == {
        r: f"{r:.1f}" for r in ratios
    }


def test_serial_number_pads_without_truncating(spark):
    assert evaluate(spark, serial_number, [7, 12345], "bigint") == {
        7: "007",
        12345: "12345",
    }


def test_arithmetic_is_exact_beyond_double_precision(spark):
    units = 10**17 + 1
    packs = evaluate(
        spark, lambda value: packs_needed(value, F.lit(10)), [units], "bigint"
    )
    is_below = evaluate(
        spark,
        lambda value: is_below_fraction(F.lit(10**16), value, 0.1),
        [units],
        "bigint",
    )
    assert (packs[units], is_below[units]) == (10**16 + 1, True)


def test_path_safe_replaces_unsafe_characters(spark):
    expected = {"Im/Ex Co": "Im-Ex_Co", "../a:\n": "..-a--", "Søn": "Søn"}
    assert evaluate(spark, path_safe, expected) == expected
