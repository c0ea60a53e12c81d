"""The results of the streaming jobs after all input is processed, in DuckDB SQL."""

from shelfline.queries.common_sql import (
    DAILY_DEMAND,
    DATED_LINES,
    DATED_STOCK,
    ORDER_UNITS,
    parse_timestamp_strict,
)
from shelfline.queries.raw_files_sql import PARSED_INBOX

DAILY_VALIDATION_RESULTS = f"""{PARSED_INBOX}
SELECT feed, business_date, count(*) AS files_checked, count(*) FILTER (errors > 0) AS failed_files,
       sum(errors)::BIGINT AS errors, sum(warnings)::BIGINT AS warnings, sum(errors) = 0 AS passed
FROM files GROUP BY feed, business_date
"""

ORDER_LINES = (
    f"SELECT business_date, source_file, pos_id, sku, quantity FROM {DATED_LINES}"
)

UNIQUE_ORDERS = f"""
SELECT order_id, pos_id, "timestamp", coalesce(len(items), 0)::INTEGER AS line_count,
       {ORDER_UNITS} AS units
FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM pos_orders WHERE order_id IS NOT NULL
      UNION ALL SELECT * EXCLUDE (source_file) FROM pos_orders WHERE order_id IS NULL)
"""

DEMAND_ALERTS = f"""
SELECT business_date, sku, total_demand, if(total_demand > 3000, 'CRITICAL', 'HIGH') AS severity
FROM {DAILY_DEMAND} WHERE total_demand > 2000
"""

HOURLY_TRAFFIC = f"""
SELECT pos_id, date_trunc('hour', sold_at) AS hour_start, count(*) AS order_count,
       sum(units)::BIGINT AS units
FROM (SELECT pos_id, {parse_timestamp_strict('"timestamp"')} AS sold_at, {ORDER_UNITS} AS units FROM pos_orders)
WHERE sold_at IS NOT NULL GROUP BY ALL
"""

CURRENT_STOCK = f"""
SELECT warehouse_id, sku, business_date,
       coalesce(sum(quantity_on_hand), 0)::BIGINT AS quantity_on_hand
FROM (SELECT * FROM {DATED_STOCK} WHERE warehouse_id IS NOT NULL
      QUALIFY business_date = max(business_date) OVER (PARTITION BY warehouse_id))
WHERE sku IS NOT NULL GROUP BY ALL
"""
