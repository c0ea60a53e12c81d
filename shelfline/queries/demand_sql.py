"""DuckDB SQL for sales and demand queries."""

from shelfline.queries.common_sql import (
    DAILY_DEMAND,
    DATED_LINES,
    DATED_ORDERS,
    LEAD_DAYS,
    ORDER_DATES,
    ORDER_UNITS,
)

DEMAND_BY_SKU = f"""
SELECT *, row_number() OVER (PARTITION BY business_date ORDER BY total_demand DESC, sku) AS position
FROM {DAILY_DEMAND}
"""

DEMAND_BY_SALE_DATE = """
SELECT left("timestamp", 10) AS "date", item.sku AS sku, sum(item.quantity)::BIGINT AS total_demand
FROM (SELECT "timestamp", unnest(items) AS item FROM pos_orders) GROUP BY ALL
"""

NET_DEMAND_BY_SALE_DATE = f"""
SELECT "date", sku, product_name, case_size, total_demand, coalesce(held, 0) AS total_stock,
       CASE WHEN total_demand IS NOT NULL THEN greatest(total_demand - total_stock, 0) END
           AS net_demand
FROM ({DEMAND_BY_SALE_DATE})
LEFT JOIN (SELECT "date", sku, sum(quantity_on_hand)::BIGINT AS held
           FROM stock_snapshots GROUP BY ALL) USING ("date", sku)
LEFT JOIN products ON product_id = sku
"""

CATALOG_PROFILE = f"""
SELECT object_name, "date", object_type, count(*) AS row_count,
       coalesce(sum(units), 0)::BIGINT AS units
FROM (
    SELECT 'orders', left("timestamp", 10), 'TABLE', {ORDER_UNITS} FROM pos_orders
    UNION ALL SELECT 'stock', "date", 'TABLE', quantity_on_hand FROM stock_snapshots
    UNION ALL SELECT 'daily_demand', "date", 'VIEW', total_demand FROM ({DEMAND_BY_SALE_DATE})
    UNION ALL SELECT 'net_demand_calculation', "date", 'VIEW', net_demand
              FROM ({NET_DEMAND_BY_SALE_DATE})
) objects (object_name, "date", object_type, units)
GROUP BY ALL
"""

TOP_SELLERS = f"""
SELECT business_date,
       row_number() OVER (
           PARTITION BY business_date ORDER BY total_quantity DESC NULLS LAST, sku NULLS LAST
       )::INTEGER AS position,
       sku, total_quantity, store_count
FROM (SELECT business_date, sku, sum(quantity)::BIGINT AS total_quantity,
             count(DISTINCT pos_id) AS store_count
      FROM {DATED_LINES} GROUP BY ALL)
QUALIFY position <= 10
"""

PRODUCT_DEMAND = f"""
SELECT *, row_number() OVER (PARTITION BY business_date ORDER BY demand DESC NULLS LAST, sku)
              AS position
FROM (SELECT business_date, sku, product_name, category, sum(quantity)::BIGINT AS demand
      FROM {DATED_LINES} JOIN products ON product_id = sku GROUP BY ALL)
"""

SKU_SALE_LINES = f"""
SELECT order_id, pos_id, sku, quantity FROM {DATED_LINES}
WHERE sku = 'SKU-0000002' AND business_date = DATE '2026-03-14'
"""

DEMAND_SPIKES = f"""
WITH demand AS MATERIALIZED {DAILY_DEMAND}, dates AS MATERIALIZED {ORDER_DATES}
SELECT business_date, sku, total_demand, 100 * (total_demand - 2000) / 2000 AS percentage_over,
       history_days, sold_earlier / nullif(history_days, 0) AS normal_demand,
       CASE WHEN normal_demand > 0 THEN 100 * (total_demand - normal_demand) / normal_demand END
           AS variance_percent
FROM (
    SELECT *,
           (SELECT count(*) FROM dates WHERE business_date < spike.business_date) AS history_days,
           (SELECT coalesce(sum(total_demand), 0) FROM demand
            WHERE sku = spike.sku AND business_date < spike.business_date) AS sold_earlier
    FROM demand spike WHERE total_demand > 2000
)
"""

SMOOTHED_DEMAND = f"""
WITH RECURSIVE dates AS MATERIALIZED (
    SELECT business_date, row_number() OVER (ORDER BY business_date) AS step FROM {ORDER_DATES}
), demand AS MATERIALIZED (
    SELECT sku, step, greatest(total_demand, 0)::DOUBLE AS units
    FROM {DAILY_DEMAND} JOIN dates USING (business_date)
), walk AS (
    SELECT sku, min(step) AS step, 1::BIGINT AS days, arg_min(units, step) AS level,
           0::DOUBLE AS errors
    FROM demand GROUP BY sku
    UNION ALL
    SELECT w.sku, dates.step, days + 1, level + 0.2 * (coalesce(units, 0) - level),
           errors + abs(coalesce(units, 0) - level)
    FROM walk w JOIN dates ON dates.step = w.step + 1
    LEFT JOIN demand d ON d.sku = w.sku AND d.step = dates.step
)
SELECT sku, days, level AS demand_level, errors / nullif(days - 1, 0) AS mean_absolute_error
FROM walk WHERE step = (SELECT max(step) FROM dates)
"""

SAFETY_STOCK_REVIEW = f"""
SELECT rule_id, product_id AS sku, safety_stock_level, {LEAD_DAYS} AS lead_days, mean_demand,
       stddev_demand, 1.65 * stddev_demand * sqrt(lead_days) AS suggested_safety_stock
FROM replenishment_rules SEMI JOIN products USING (product_id)
LEFT JOIN suppliers USING (supplier_id)
LEFT JOIN (
    SELECT sku AS product_id, avg(coalesce(total_demand, 0)) AS mean_demand,
           stddev_samp(coalesce(total_demand, 0)) AS stddev_demand
    FROM (SELECT product_id AS sku,
                 unnest((SELECT list(business_date) FROM {ORDER_DATES})) AS business_date
          FROM products)
    LEFT JOIN {DAILY_DEMAND} USING (business_date, sku) GROUP BY ALL
) USING (product_id)
"""

ABC_CLASSES = f"""
SELECT * EXCLUDE (whole),
       CASE WHEN demand_value = 0 THEN 'C'
            WHEN (cumulative_value - demand_value) * 100 < whole * 80 THEN 'A'
            WHEN (cumulative_value - demand_value) * 100 < whole * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER ranking AS position,
           sum(demand_value) OVER ranking AS cumulative_value, sum(demand_value) OVER () AS whole
    FROM (
        SELECT product_id, coalesce(sum(total_demand), 0)::BIGINT AS units,
               if(units > 0 AND price > 0, units::DECIMAL(20, 0) * price, 0)::DECIMAL(38, 2)
                   AS demand_value
        FROM products LEFT JOIN {DAILY_DEMAND} ON sku = product_id GROUP BY product_id, price
    )
    WINDOW ranking AS (ORDER BY demand_value DESC, product_id)
)
"""

CO_PURCHASED_SKUS = """
WITH members AS MATERIALIZED (
    SELECT DISTINCT basket, item.sku AS sku
    FROM (SELECT basket, unnest(items) AS item
          FROM (SELECT row_number() OVER () AS basket, items FROM pos_orders))
    WHERE item.sku IS NOT NULL
), singles AS (
    SELECT sku, count(*) AS baskets FROM members GROUP BY ALL
)
SELECT sku_a, sku_b, pair_baskets, a.baskets AS a_baskets, b.baskets AS b_baskets,
       pair_baskets::DOUBLE * (SELECT count(DISTINCT basket) FROM members)
           / (a.baskets::DOUBLE * b.baskets) AS lift
FROM (SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS pair_baskets
      FROM members a JOIN members b ON a.basket = b.basket AND a.sku < b.sku
      GROUP BY ALL HAVING count(*) >= 10)
JOIN singles a ON a.sku = sku_a JOIN singles b ON b.sku = sku_b
"""

_IS_VALID_SALE = "item.quantity > 0 AND item.price > 0 AND isfinite(item.price)"

PROMOTION_LIFT = f"""
WITH demand AS MATERIALIZED {DAILY_DEMAND}, promoted AS MATERIALIZED (
    SELECT product_id AS sku, business_date
    FROM (SELECT business_date, unnest(items) AS item FROM {DATED_ORDERS})
    JOIN products ON product_id = item.sku
    WHERE {_IS_VALID_SALE}
    GROUP BY product_id, business_date
    HAVING 2 * count(*) FILTER (
        try_cast(item.price::VARCHAR AS DECIMAL(18, 2)) < 0.9 * products.price
    ) > count(*)
), normal AS (
    SELECT sku, avg(coalesce(total_demand, 0)) AS normal_demand
    FROM (
        SELECT * FROM (SELECT DISTINCT sku FROM promoted), {ORDER_DATES}
        EXCEPT SELECT * FROM promoted
    ) LEFT JOIN demand USING (sku, business_date)
    GROUP BY sku
), runs AS (
    SELECT sku, min(business_date) AS start_date, max(business_date) AS end_date,
           count(*)::INT AS days, sum(total_demand)::BIGINT AS promo_units
    FROM (
        SELECT *, row_number() OVER (PARTITION BY sku ORDER BY business_date)::INT AS nth
        FROM promoted JOIN demand USING (sku, business_date)
    ) GROUP BY sku, business_date - nth
)
SELECT runs.*, normal_demand,
       CASE WHEN normal_demand > 0 THEN promo_units / days / normal_demand END AS lift
FROM runs LEFT JOIN normal USING (sku)
"""

WEEKLY_REVENUE = f"""
WITH single_orders AS MATERIALIZED (
    SELECT *, row_number() OVER () AS order_number FROM (
        SELECT min(business_date) AS business_date, pos_id, items FROM {DATED_ORDERS}
        WHERE order_id IS NOT NULL GROUP BY order_id, pos_id, "timestamp", items
        UNION ALL
        SELECT business_date, pos_id, items FROM {DATED_ORDERS} WHERE order_id IS NULL
    )
), sold AS (
    SELECT date_trunc('week', business_date)::DATE AS week_start, pos_id, category, order_number,
           item.quantity AS quantity, item.price AS paid
    FROM (SELECT *, unnest(items) AS item FROM single_orders)
    JOIN products ON product_id = item.sku
    WHERE {_IS_VALID_SALE}
)
SELECT CASE grouping(week_start, pos_id, category)
           WHEN 0 THEN 'STORE_CATEGORY' WHEN 1 THEN 'STORE' WHEN 2 THEN 'CATEGORY'
           WHEN 3 THEN 'WEEK' ELSE 'TOTAL'
       END AS level,
       week_start, pos_id, category, count(DISTINCT order_number) AS order_count,
       count(*) AS line_count, sum(quantity)::BIGINT AS units, sum(quantity * paid) AS revenue
FROM sold
GROUP BY GROUPING SETS (
    (week_start, pos_id, category), (week_start, pos_id), (week_start, category), (week_start), ()
)
HAVING count(*) > 0
"""
