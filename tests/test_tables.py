"""Tests for partition overwrites, failure recovery and retention of superseded versions."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfline.operators.frames import create_local_df
from shelfline.sinks.lake import Lake
from shelfline.storage import Location
from tests.shop import MON, TUE, WED, collect_sorted_rows

SCHEMA = "business_date date, name string, units int"


@pytest.fixture
def table(shop):
    table = shop.lake.table("table", SCHEMA)
    table.replace(
        make_df(shop, (MON, "a", 1), (MON, None, 2), (TUE, "b", 3), (None, "c", 4))
    )
    return table


def make_df(shop, *rows):
    columns = ("business_date", "name", "units")
    return create_local_df(
        shop.spark, (dict(zip(columns, row)) for row in rows), SCHEMA
    )


def test_replace_overwrites_only_given_partitions_even_with_no_rows(shop, table):
    table.replace(make_df(shop, (WED, "d", 5)), [TUE, WED])
    assert collect_sorted_rows(table.read(), "units") == [(1,), (2,), (4,), (5,)]
    assert table.partitions() == [MON, TUE, WED, None]
    assert collect_sorted_rows(table.read([TUE])) == []


def test_replaced_and_withdrawn_versions_are_retained(shop, table):
    files_before = set(shop.files("table").values())
    table.replace(make_df(shop), [MON, None])
    table.withdraw([TUE])
    assert table.partitions() == [MON, None]
    assert set(shop.files("table/_superseded").values()) == files_before


def test_failed_write_leaves_table_unchanged(shop, table):
    files_before = shop.files("table")
    failing_df = make_df(shop, (MON, "x", 1)).withColumn(
        "units", F.raise_error("stop").cast("int")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, [MON, TUE])
    assert shop.files("table") == files_before
    assert not list(shop.lake_path.glob("table/_staging*"))


def test_upsert_interrupted_between_renames_loses_no_data(shop, table, monkeypatch):
    original_move_to = Location.move_to

    def fail_on_move_from_staging(source, target):
        if "_staging" in str(source):
            raise OSError("stopped")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", fail_on_move_from_staging)
        table.upsert(make_df(shop, (MON, None, 9)), ["name"], [MON])
    assert not (shop.lake_path / f"table/business_date={MON}").exists()
    assert table.partitions() == [MON, TUE, None]
    assert collect_sorted_rows(table.read([MON, TUE])) == [
        (MON, None, 2),
        (MON, "a", 1),
        (TUE, "b", 3),
    ]
    table.upsert(make_df(shop, (MON, None, 9)), ["name"], [MON])
    assert collect_sorted_rows(table.read([MON]), "name", "units") == [
        (None, 9),
        ("a", 1),
    ]


def test_upsert_rewrites_only_partitions_with_updated_rows(shop, table):
    monday_files = shop.files(f"table/business_date={MON}")
    table.upsert(make_df(shop, (MON, "new", 5), (None, "c", 6)), ["name"], [MON, None])
    assert collect_sorted_rows(table.read(), "units") == [(1,), (2,), (3,), (5,), (6,)]
    assert monday_files.items() < shop.files(f"table/business_date={MON}").items()
    assert len(shop.files("table/_superseded")) == 1


def test_rolling_table_retains_superseded_versions_only_from_previous_runs(shop, table):
    previous_run_files = shop.files(f"table/business_date={TUE}")
    rolling_table = Lake(shop.spark, str(shop.lake_path), rolling=True).table(
        "table", SCHEMA
    )
    for units in range(3):
        rolling_table.replace(make_df(shop, (TUE, "b", units)))
    assert list(shop.files("table/_superseded").values()) == list(
        previous_run_files.values()
    )
