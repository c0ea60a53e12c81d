"""Persistent SQL schema over the lake, queryable from any later session on the same catalog."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.quantities import item_units, total
from shelfline.operators.frames import union_all
from shelfline.schemas import FEEDS
from shelfline.sinks.lake import Lake
from shelfline.sinks.tables import Table, in_partitions
from shelfline.sources import views
from shelfline.sources.inputs import Inputs

DEFAULT_SCHEMA = "raw"

# Marks the external tables created by this job; it will not recreate any others.
_OWNERSHIP_COMMENT = "Part of a shelfline lake"
_VIEWS = {
    "daily_demand": views.DAILY_DEMAND,
    "net_demand_calculation": views.NET_DEMAND,
}


def register(inputs: Inputs, lake: Lake, schema: str = DEFAULT_SCHEMA) -> None:
    """Register the lake's ``orders`` and ``stock`` history, ``products`` and both views.

    Dates found only in the input folder are written to the lake first. The tables are external, so
    dropping one keeps its files. Rerun this after a merge that adds dates.
    """
    spark, inputs = lake.spark, inputs.with_lake(lake)
    tables = {feed.name: lake.history(feed) for feed in FEEDS}
    for feed in FEEDS:
        table = tables[feed.name]
        table.restore()
        table.replace(inputs.history(feed).filter(~in_partitions(table.partitions())))
    tables["products"] = lake.products
    lake.products.log(inputs.products(), 0)

    qualified_names = {
        name: _qualified_name(schema, name) for name in (*tables, *_VIEWS)
    }
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_qualified_name(schema)}")
    for name, table in tables.items():
        _register_external_table(table, qualified_names[name])
    for name, query in _VIEWS.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {qualified_names[name]} AS {query.format(**qualified_names)}"
        )


def profile_catalog(spark: SparkSession, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Count rows and units per date in each history table and view, using only the catalog."""

    def profile_by_date(name: str, date: Column, units: Column) -> DataFrame:
        qualified_name = _qualified_name(schema, name)
        object_type = (
            "VIEW"
            if spark.catalog.getTable(qualified_name).tableType == "VIEW"
            else "TABLE"
        )
        keys = {
            "object_name": F.lit(name),
            "date": date,
            "object_type": F.lit(object_type),
        }
        aggregations = F.count("*").alias("row_count"), total(units).alias("units")
        return (
            spark.table(qualified_name)
            .withColumns(keys)
            .groupBy(*keys)
            .agg(*aggregations)
        )

    date = F.col("date")
    return union_all(
        [
            profile_by_date(
                "orders", F.substring("timestamp", 1, 10), item_units(F.col("items"))
            ),
            profile_by_date("stock", date, F.col("quantity_on_hand")),
            profile_by_date("daily_demand", date, F.col("total_demand")),
            profile_by_date("net_demand_calculation", date, F.col("net_demand")),
        ]
    )


def _register_external_table(table: Table, name: str) -> None:
    """Create an external table, or recreate it if its location changed, and sync its partitions."""
    spark, location = table.spark, str(table.location)
    table.location.make_folder()
    if spark.catalog.tableExists(name):
        metadata = dict(
            row[:2] for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        )
        if metadata.get("Comment") != _OWNERSHIP_COMMENT:
            raise ValueError(f"{name} exists already and is not a table over a lake")
        if metadata["Location"] != location:
            spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({table.schema}) USING parquet"
        f" PARTITIONED BY ({table.key}) COMMENT '{_OWNERSHIP_COMMENT}' LOCATION :location",
        {"location": location},
    )
    spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")


def _qualified_name(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
