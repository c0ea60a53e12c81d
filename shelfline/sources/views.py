"""Tables and views for analysts to query with ``spark.sql``. Re-registering replaces them."""

from pyspark.sql import functions as F

from shelfline.operators.demand import order_lines
from shelfline.operators.file_quality import inspect_feed
from shelfline.schemas import FEEDS, ORDERS, STOCK
from shelfline.sources.inputs import Inputs

# Unlike the plan, these views use each record's own date or timestamp and ignore safety stock.
DAILY_DEMAND = """
SELECT date, line.sku, sum(line.quantity) AS total_demand
FROM (SELECT left(timestamp, 10) AS date, items.sku AS skus, items.quantity AS quantities
      FROM {orders})
LATERAL VIEW inline(arrays_zip(skus, quantities)) line AS sku, quantity
GROUP BY date, line.sku
"""

NET_DEMAND = """
WITH held AS (
    SELECT date, sku, sum(quantity_on_hand) AS units FROM {stock} GROUP BY date, sku
), balance AS (
    SELECT date, sku, total_demand, ifnull(units, 0) AS total_stock
    FROM {daily_demand} LEFT JOIN held USING (date, sku)
)
SELECT date, sku, product_name, case_size, total_demand, total_stock,
       if(total_demand < total_stock, 0, total_demand - total_stock) AS net_demand
FROM balance LEFT JOIN {products} ON product_id = sku
"""

_TEMP_VIEW_NAMES = {
    "orders": "store_orders",
    "stock": "warehouse_stock",
    "products": "products",
    "daily_demand": "daily_demand",
}


def register_demand_view(inputs: Inputs) -> None:
    """Register the ``store_orders`` table (with nested items) and the ``daily_demand`` view."""
    inputs.history(ORDERS).createOrReplaceTempView("store_orders")
    _register_temp_view(inputs, "daily_demand", DAILY_DEMAND)


def register_net_demand_view(inputs: Inputs) -> None:
    """Also register ``warehouse_stock``, ``products`` and the view ``net_demand_calculation``."""
    register_demand_view(inputs)
    inputs.history(STOCK).createOrReplaceTempView("warehouse_stock")
    inputs.products().createOrReplaceTempView("products")
    _register_temp_view(inputs, "net_demand_calculation", NET_DEMAND)


def register_all(inputs: Inputs) -> None:
    """Register the demand views, master tables, flattened ``order_lines`` and inbox views.

    ``inbox_orders`` and ``inbox_stock`` parse the readable inbox files each time they are queried.
    """
    register_net_demand_view(inputs)
    master = inputs.master()
    master.rules.createOrReplaceTempView("replenishment_rules")
    master.suppliers.createOrReplaceTempView("suppliers")
    lines = order_lines(inputs.history(ORDERS), "business_date", "order_id", "pos_id")
    lines.createOrReplaceTempView("order_lines")
    for feed in FEEDS:
        files = inspect_feed(inputs.deliveries((feed,)), feed).filter("readable")
        records = files.select("business_date", "file_name", F.inline("records"))
        records.createOrReplaceTempView(f"inbox_{feed.name}")


def _register_temp_view(inputs: Inputs, name: str, query: str) -> None:
    inputs.spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query.format(**_TEMP_VIEW_NAMES)}"
    )
