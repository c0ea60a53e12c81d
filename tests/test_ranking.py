"""Tests for row numbers and running totals when groups span multiple partitions."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from shelfline.operators.frames import broadcast_if_small, create_local_df
from shelfline.operators.ranking import add_row_number, add_running_total
from shelfline.queries.stock import stock_listing
from tests.shop import MON, collect_sorted_rows


@pytest.fixture(autouse=True)
def many_tasks(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def max_partition_rows(df) -> int:
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_skewed_group_is_numbered_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        {
            "group": rng.choice("aaaaaabcd"),
            "score": rng.choice([None, 1, 2, 3]),
            "id": n,
        }
        for n in range(3000)
    ]
    df = create_local_df(spark, rows, "group string, score int, id int")
    numbered_df = add_row_number(df, ["group"], [F.desc_nulls_last("score"), "id"])

    rows.sort(key=lambda row: (row["group"], -(row["score"] or 0), row["id"]))
    groups = itertools.groupby(rows, key=lambda row: row["group"])
    expected = [(row["id"], n) for _, group in groups for n, row in enumerate(group, 1)]
    assert collect_sorted_rows(numbered_df, "id", "position") == sorted(expected)
    assert max_partition_rows(numbered_df) < 750


def test_duplicate_rows_get_consecutive_positions_across_partitions(shop):
    shop.add("stock_snapshots", *[("W1", None, "A", 1, f"wh_1_{MON}.csv")] * 2000)
    listing_df = shop.run(stock_listing)
    assert collect_sorted_rows(listing_df, "position") == [(n,) for n in range(1, 2001)]
    assert max_partition_rows(listing_df) < 500


def test_running_total_accumulates_across_pages(spark):
    numbered_df = spark.range(1, 101).select(
        F.col("id").alias("position"), F.col("id").alias("value")
    )
    totals_df = add_running_total(numbered_df, "value", "sum", page_size=7)
    assert collect_sorted_rows(totals_df, "position", "sum") == [
        (n, n * (n + 1) // 2) for n in range(1, 101)
    ]


@pytest.mark.parametrize(("rows", "broadcast"), [(0, True), (5, True), (6, False)])
def test_broadcasts_only_within_row_limit(spark, settings, capsys, rows, broadcast):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = spark.range(100).join(
        broadcast_if_small(spark.range(rows), max_rows=5), "id"
    )
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast
    assert joined_df.count() == rows
