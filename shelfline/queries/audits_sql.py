"""DuckDB SQL for data profiling and quality checks on the loaded history."""

import string

from shelfline.queries.common_sql import (
    DATED_LINES,
    DATED_ORDERS,
    DATED_STOCK,
    ORDER_UNITS,
    parse_file_name_date,
    parse_date_strict,
    parse_timestamp_strict,
)


def _normalise_sku(expr: str) -> str:
    return f"translate(trim({expr}, ' '), '{string.ascii_lowercase}', '{string.ascii_uppercase}')"


INPUT_PROFILE = f"""
SELECT business_date, coalesce(COLUMNS(* EXCLUDE (business_date)), 0)::BIGINT
FROM (
    SELECT business_date, order_count, line_count, store_count, skus_sold, units_sold,
           stock_records, warehouse_count, skus_stocked, units_in_stock
    FROM (SELECT business_date, count(*) AS order_count, count(DISTINCT pos_id) AS store_count
          FROM {DATED_ORDERS} GROUP BY ALL)
    LEFT JOIN (SELECT business_date, count(*) AS line_count, count(DISTINCT sku) AS skus_sold,
                      sum(quantity) AS units_sold
               FROM {DATED_LINES} GROUP BY ALL) USING (business_date)
    FULL JOIN (SELECT business_date, count(*) AS stock_records,
                      count(DISTINCT warehouse_id) AS warehouse_count,
                      count(DISTINCT sku) AS skus_stocked, sum(quantity_on_hand) AS units_in_stock
               FROM {DATED_STOCK} GROUP BY ALL) USING (business_date)
)
"""

STRICT_ORDER_CHECKS = f"""
SELECT *, bad_timestamps + bad_quantities + bad_prices + unknown_skus = 0 AS passed
FROM (
    SELECT source_file, order_count, count(is_line) AS line_count, bad_timestamps,
           count(is_line) FILTER (item.quantity > 0 IS NOT TRUE) AS bad_quantities,
           count(is_line) FILTER ((isfinite(item.price) AND item.price > 0) IS NOT TRUE)
               AS bad_prices,
           count(is_line) FILTER (product_id IS NULL) AS unknown_skus
    FROM (SELECT source_file, count(*) AS order_count,
                 count(*) - count({parse_timestamp_strict('"timestamp"')}) AS bad_timestamps
          FROM pos_orders GROUP BY ALL)
    LEFT JOIN (SELECT source_file, unnest(items) AS item, true AS is_line FROM pos_orders)
        USING (source_file)
    LEFT JOIN products ON product_id = item.sku
    GROUP BY ALL
)
"""

STRICT_STOCK_CHECKS = f"""
SELECT *, bad_dates + wrong_dates + bad_quantities + unknown_skus = 0 AS passed
FROM (
    SELECT source_file, count(*) AS record_count,
           count(*) - count({parse_date_strict('"date"')}) AS bad_dates,
           count(*) FILTER ({parse_date_strict('"date"')} <> {parse_file_name_date("source_file")}) AS wrong_dates,
           count(*) FILTER (quantity_on_hand >= 0 IS NOT TRUE) AS bad_quantities,
           count(*) - count(product_id) AS unknown_skus
    FROM stock_snapshots LEFT JOIN products ON product_id = sku GROUP BY ALL
)
"""

UNKNOWN_SKU_DEMAND = f"""
SELECT *, (SELECT min(product_id) FROM products
           WHERE {_normalise_sku("product_id")} = {_normalise_sku("sku")}) AS likely_product_id
FROM (
    SELECT sku, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
           count(DISTINCT pos_id) AS store_count, min(business_date) AS first_date,
           max(business_date) AS last_date
    FROM {DATED_LINES} ANTI JOIN products ON product_id = sku WHERE sku IS NOT NULL GROUP BY ALL
)
"""

REPEATED_ORDERS = f"""
SELECT order_id, count(*) AS copies, count(DISTINCT source_file) AS file_count,
       count(*) FILTER (nth = 1) AS versions,
       coalesce(sum(units) FILTER (nth > 1), 0)::BIGINT AS surplus_units
FROM (SELECT *, {ORDER_UNITS} AS units,
             row_number() OVER (PARTITION BY order_id, pos_id, "timestamp", items) AS nth
      FROM pos_orders WHERE order_id IS NOT NULL)
GROUP BY ALL HAVING count(*) > 1
"""

DEMAND_DATING_GAP = f"""
WITH lines AS (
    SELECT * FROM (SELECT *, {parse_date_strict('left("timestamp", 10)')} AS sale_date FROM {DATED_LINES})
    WHERE sale_date IS NOT NULL AND sku IS NOT NULL
)
SELECT calendar_date, sku, coalesce(sum(filed), 0)::BIGINT AS file_demand,
       coalesce(sum(sold), 0)::BIGINT AS sale_demand, sale_demand - file_demand AS difference
FROM (SELECT business_date AS calendar_date, sku, quantity AS filed, 0 AS sold FROM lines
      UNION ALL SELECT sale_date, sku, 0, quantity FROM lines)
GROUP BY calendar_date, sku HAVING difference <> 0
"""
