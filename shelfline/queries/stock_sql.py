"""Stock queries in DuckDB SQL."""

from shelfline.queries.common_sql import (
    DAILY_DEMAND,
    DAILY_STOCK,
    DATED_STOCK,
    ORDER_DATES,
)

STOCK_BY_SKU = f"SELECT * FROM {DAILY_STOCK}"

STOCK_LISTING = f"""
SELECT business_date,
       row_number() OVER (
           PARTITION BY business_date
           ORDER BY warehouse_id NULLS LAST, sku NULLS LAST, quantity_on_hand NULLS LAST
       ) AS position,
       warehouse_id, sku, quantity_on_hand AS quantity
FROM {DATED_STOCK}
"""

LAST_KNOWN_STOCK = f"""
WITH counts AS (
    SELECT warehouse_id, business_date AS counted_on, sku, quantity_on_hand FROM {DATED_STOCK}
), latest AS (
    SELECT business_date, warehouse_id, max(counted_on) AS counted_on
    FROM {ORDER_DATES} JOIN (SELECT DISTINCT warehouse_id, counted_on FROM counts)
      ON counted_on <= business_date
    GROUP BY ALL
)
SELECT business_date, sku, coalesce(sum(quantity_on_hand), 0)::BIGINT AS available_stock,
       coalesce(sum(quantity_on_hand) FILTER (counted_on < business_date), 0)::BIGINT
           AS carried_stock,
       max(business_date - counted_on)::INTEGER AS max_age_days
FROM latest JOIN counts USING (warehouse_id, counted_on) WHERE sku IS NOT NULL GROUP BY ALL
"""

DAYS_OF_COVER = f"""
SELECT *, CASE WHEN week_demand > 0 THEN 7 * greatest(available_stock, 0) / week_demand END
              AS days_of_cover
FROM (
    SELECT s.business_date, s.sku, available_stock,
           coalesce(sum(total_demand), 0)::BIGINT AS week_demand
    FROM {DAILY_STOCK} s LEFT JOIN {DAILY_DEMAND} d
      ON d.sku = s.sku AND d.business_date BETWEEN s.business_date - 6 AND s.business_date
    GROUP BY ALL
)
"""

STOCKOUT_PERIODS = f"""
WITH days_out AS (
    SELECT *, lag(business_date) OVER by_day IS DISTINCT FROM business_date - 1 AS starts
    FROM {DAILY_STOCK} LEFT JOIN {DAILY_DEMAND} USING (business_date, sku)
    WHERE available_stock <= 0 WINDOW by_day AS (PARTITION BY sku ORDER BY business_date)
)
SELECT sku, min(business_date) AS start_date, max(business_date) AS end_date,
       count(*)::INTEGER AS days, coalesce(sum(total_demand), 0)::BIGINT AS demand_units,
       max(business_date) = (SELECT max(business_date) FROM {DAILY_STOCK}) AS ongoing
FROM (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY sku ORDER BY business_date) AS spell
      FROM days_out)
GROUP BY sku, spell
"""
