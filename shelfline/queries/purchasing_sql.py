"""Purchase order queries in DuckDB SQL."""

from shelfline.queries.common_sql import LEAD_DAYS, zero_pad
from shelfline.queries.planning_sql import REPLENISHMENT_PLAN

_ORDERS = f"""
WITH sent AS MATERIALIZED (
    SELECT *, business_date AS order_date FROM ({REPLENISHMENT_PLAN}) WHERE supplier_name <> ''
), totals AS (
    SELECT order_date, supplier_id, supplier_name,
           CASE WHEN supplier_id = '' THEN 'UNK' ELSE right(supplier_id, 3) END AS ending,
           count(*) AS total_line_items, sum(order_quantity)::BIGINT AS total_units,
           sum(cases_needed)::BIGINT AS total_cases
    FROM sent GROUP BY ALL
), headers AS (
    SELECT *,
           'ORD-' || strftime(order_date, '%Y%m%d') || '-' || ending || '-' ||
           {zero_pad("row_number() OVER (PARTITION BY order_date, ending ORDER BY supplier_id)")}
               AS order_id,
           CASE WHEN total_units > 5000 THEN 'HIGH' WHEN total_units > 2000 THEN 'MEDIUM'
                ELSE 'NORMAL' END AS priority
    FROM totals
), lines AS (
    SELECT order_date, supplier_id,
           row_number() OVER (PARTITION BY order_date, supplier_id ORDER BY sku, rule_id)::INTEGER
               AS line_number,
           sku, product_name, category, order_quantity AS quantity_ordered, cases_needed AS cases,
           case_size, net_demand::DOUBLE AS net_demand, available_stock::DOUBLE AS available_stock,
           total_demand::DOUBLE AS total_demand
    FROM sent
)
"""

SUPPLIER_ORDERS = f"""{_ORDERS}
SELECT order_date, supplier_id, order_id, supplier_name, order_date + 2 AS requested_delivery_date,
       'PENDING' AS status, priority, items, total_line_items, total_units, total_cases
FROM headers JOIN (
    SELECT order_date, supplier_id,
           list(struct_pack(line_number, sku, product_name, category, quantity_ordered, cases,
                            case_size, net_demand, available_stock, total_demand)
                ORDER BY line_number) AS items
    FROM lines GROUP BY ALL
) USING (order_date, supplier_id)
"""

SINGLE_SUPPLIER_ORDERS = f"""{_ORDERS}
SELECT order_date, supplier_id, order_id, priority, total_line_items, total_units, total_cases
FROM headers WHERE supplier_name = 'Zelquorin Trading'
"""

PURCHASE_ORDER_HEADERS = f"SELECT * EXCLUDE (items) FROM ({SUPPLIER_ORDERS})"

PURCHASE_ORDER_LINES = f"""{_ORDERS}
SELECT order_date, supplier_id, line_number, order_id, sku, product_name, category,
       quantity_ordered, cases, case_size, net_demand, available_stock, total_demand
FROM lines JOIN headers USING (order_date, supplier_id)
"""

EXPORT_SUMMARY = f"""{_ORDERS}
SELECT business_date, count(order_id) AS supplier_orders,
       coalesce(sum(total_line_items), 0)::BIGINT AS total_items,
       coalesce(sum(total_units), 0)::BIGINT AS total_units,
       count(*) FILTER (priority = 'HIGH') AS high_orders,
       count(*) FILTER (priority = 'MEDIUM') AS medium_orders,
       count(*) FILTER (priority = 'NORMAL') AS normal_orders,
       skipped_lines, skipped_units
FROM (
    SELECT business_date, count(*) FILTER (coalesce(supplier_name, '') = '') AS skipped_lines,
           coalesce(sum(order_quantity) FILTER (coalesce(supplier_name, '') = ''), 0)::BIGINT
               AS skipped_units
    FROM ({REPLENISHMENT_PLAN}) GROUP BY ALL
) LEFT JOIN headers ON order_date = business_date
GROUP BY ALL
"""

SUPPLIER_TOTALS = f"""
SELECT business_date, supplier_name, count(*) AS sku_count,
       sum(order_quantity)::BIGINT AS total_units
FROM ({REPLENISHMENT_PLAN}) WHERE supplier_name IS NOT NULL GROUP BY ALL
"""

LEAD_TIME_DELIVERIES = f"""{_ORDERS}
SELECT order_date, supplier_id, total_units, {LEAD_DAYS} AS lead_days,
       order_date + 2 AS requested_delivery_date, order_date + lead_days AS expected_delivery_date,
       greatest(lead_days - 2, 0) AS days_late
FROM totals JOIN suppliers USING (supplier_id)
"""

ORDER_VALUES = f"""{_ORDERS}
SELECT order_date, supplier_id, count(*) AS line_count, count(*) - count(price) AS unpriced_lines,
       coalesce(sum(order_quantity::DECIMAL(20, 0) * price), 0)::DECIMAL(38, 2) AS order_value,
       order_value > 10000 AS needs_approval
FROM sent JOIN products ON product_id = sku GROUP BY order_date, supplier_id
"""
