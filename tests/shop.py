"""Test helpers for building a small synthetic retail dataset with only the rows a test needs."""

import datetime as dt
import json
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfline.schemas import TABLE_SCHEMAS
from shelfline.sinks.lake import Lake
from shelfline.sources.inputs import Inputs

MON, TUE, WED, THU = (dt.date(2026, 3, day) for day in (2, 3, 4, 5))
NOON = dt.datetime(2026, 3, 2, 12)
STOCK_HEADER = "warehouse_id,date,sku,quantity_on_hand"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_order_json(**quantities: object) -> str:
    items = [
        {"sku": sku, "quantity": units, "price": 1.5}
        for sku, units in quantities.items()
    ]
    order = {
        "order_id": "o",
        "pos_id": "P1",
        "timestamp": NOON.isoformat(),
        "items": items,
    }
    return json.dumps([order])


def make_stock_csv(**quantities: object) -> str:
    records = [f"W1,{MON},{sku},{units}" for sku, units in quantities.items()]
    return "\n".join([STOCK_HEADER, *records]) + "\n"


class ShopFixture:
    """Test environment with initially empty input tables and a sibling data lake directory."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.base = folder / "base"
        self.lake_path = folder / "the lake"
        for table in TABLE_SCHEMAS:
            self.add(table)
        self.lake = Lake(spark, str(self.lake_path))
        self.inputs = Inputs(spark, str(self.base), self.lake)
        self._rules = 0

    def add(self, table: str, *rows: tuple) -> None:
        """Append rows to a table as a new Parquet file."""
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
        folder = self.base / f"{table}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        part_path = folder / f"part-{len(list(folder.iterdir())):03d}.parquet"
        pq.write_table(pa.Table.from_pylist(records, schema), part_path)

    def supplier(self, supplier_id="SUP-001", name="Acme", lead_days=2) -> None:
        self.add("suppliers", (supplier_id, name, None, lead_days))

    def product(
        self, sku, case_size=1, supplier="SUP-001", moq=1, safety=0, **overrides
    ) -> None:
        """Add a product and, unless ``supplier`` is None, one replenishment rule."""
        name = overrides.get("name", f"Product {sku}")
        price = overrides.get("price", Decimal("1.00"))
        self.add(
            "products",
            (sku, name, overrides.get("category", "Pantry"), case_size, price),
        )
        if supplier is not None:
            self.rule(sku, supplier, moq, safety)

    def rule(self, sku, supplier, moq=1, safety=0) -> None:
        self._rules += 1
        self.add("replenishment_rules", (self._rules, sku, supplier, moq, safety))

    def sell(self, day: dt.date, **quantities: int | None) -> None:
        items = [(sku, units, 1.5) for sku, units in quantities.items()]
        self.add(
            "pos_orders", (None, "P1", f"{day}T12:00:00", items, f"pos_1_{day}.json")
        )

    def count(
        self, day: dt.date, warehouse_id: str = "W1", **quantities: int | None
    ) -> None:
        file_name = f"wh_1_{day}.csv"
        counts = quantities.items() or [(None, 0)]
        self.add(
            "stock_snapshots",
            *((warehouse_id, str(day), *count, file_name) for count in counts),
        )

    def receive(self, file_name: str, content: str) -> None:
        self.add(
            "order_files" if file_name.startswith("pos") else "stock_files",
            (file_name, NOON, content),
        )

    def receive_day(self, day: dt.date, **sold: object) -> None:
        """Add an order file with the given sales and a header-only stock file."""
        self.receive(f"pos_1_{day}.json", make_order_json(**sold))
        self.receive(f"wh_1_{day}.csv", make_stock_csv())

    def run(self, query, *args: object) -> DataFrame:
        return query(self.spark, str(self.base), *args)

    def files(self, folder: str) -> dict[str, bytes]:
        """Read the non-hidden files in a lake directory, keyed and sorted by relative path."""
        root = self.lake_path / folder
        paths = (
            path.relative_to(root) for path in sorted(root.rglob("*")) if path.is_file()
        )
        visible_paths = (
            path for path in paths if not any(part[0] in "._" for part in path.parts)
        )
        return {str(path): (root / path).read_bytes() for path in visible_paths}
