"""The results of the end-to-end jobs in DuckDB SQL."""

from shelfline.queries.alerts_sql import RULE_HITS
from shelfline.queries.common_sql import ORDER_DATES
from shelfline.queries.planning_sql import REPLENISHMENT_PLAN, build_plan_sql
from shelfline.queries.raw_files_sql import PARSED_INBOX

# Daily plan metrics. Requires a relation named "planned" in scope.
_METRICS = f"""(
    SELECT totals.*, count(type) AS exceptions, count(*) FILTER (severity = 'CRITICAL') AS critical,
           count(*) FILTER (severity = 'HIGH') AS high,
           count(*) FILTER (severity = 'MEDIUM') AS medium
    FROM (
        SELECT business_date, count(*) AS plan_rows, sum(order_quantity)::BIGINT AS plan_units,
               count(DISTINCT supplier_id) FILTER (supplier_name <> '') AS supplier_orders,
               count(*) FILTER (supplier_name <> '') AS exported_lines,
               coalesce(sum(order_quantity) FILTER (supplier_name <> ''), 0)::BIGINT
                   AS exported_units
        FROM planned GROUP BY ALL
    ) totals LEFT JOIN {RULE_HITS} USING (business_date)
    GROUP BY ALL
)"""

_FILE_DEMAND = """(
    SELECT business_date, sku, coalesce(sum(quantity), 0)::BIGINT AS total_demand
    FROM order_lines GROUP BY ALL
)"""

_FILE_STOCK = """(
    SELECT business_date, sku, coalesce(sum(quantity_on_hand), 0)::BIGINT AS available_stock
    FROM stock_rows GROUP BY ALL
)"""

_LOADABLE_DATES = "(SELECT business_date FROM days WHERE complete AND readable)"

# Extends the parsed inbox CTEs with "days" (daily file and validation counts) and "planned".
INBOX_DAYS = f"""{PARSED_INBOX}, days AS (
    SELECT business_date, count(*) FILTER (feed = 'orders') AS order_file_count,
           count(*) FILTER (feed = 'stock') AS stock_file_count,
           count(DISTINCT feed) = 2 AS complete, bool_and(readable) AS readable,
           sum(errors)::BIGINT AS errors, sum(warnings)::BIGINT AS warnings
    FROM files WHERE regular GROUP BY ALL
), planned AS MATERIALIZED (
    {build_plan_sql(_FILE_DEMAND, _FILE_STOCK, _LOADABLE_DATES)}
)
"""


def _select_metrics_on_success(*columns: str) -> str:
    return ", ".join(
        f"if(status = 'SUCCESS', coalesce({c}, 0), NULL) AS {c}" for c in columns
    )


PLAN_FROM_FILES = f"{INBOX_DAYS} SELECT * FROM planned"

DAILY_RUN_SUMMARY = f"""{INBOX_DAYS}
SELECT business_date,
       CASE WHEN NOT complete THEN 'MISSING_INPUT' WHEN errors > 0 THEN 'INVALID'
            ELSE 'SUCCESS' END AS status,
       errors, warnings,
       {_select_metrics_on_success("plan_rows", "plan_units", "supplier_orders", "exported_units")},
       {_select_metrics_on_success("exceptions", "critical", "high")}
FROM days LEFT JOIN {_METRICS} USING (business_date)
"""

NIGHTLY_RUN_SUMMARY = f"""{INBOX_DAYS}
SELECT business_date, order_file_count, stock_file_count, errors = 0 AS quality_passed,
       if(complete AND readable, 'SUCCESS', 'FAILED') AS status,
       {_select_metrics_on_success("skus_sold", "units_sold", "stock_records")},
       {_select_metrics_on_success("supplier_orders", "exceptions", "critical")}
FROM days
LEFT JOIN {_METRICS} USING (business_date)
LEFT JOIN (SELECT business_date, count(DISTINCT sku) AS skus_sold,
                  sum(quantity)::BIGINT AS units_sold
           FROM order_lines GROUP BY ALL) USING (business_date)
LEFT JOIN (SELECT business_date, count(*) AS stock_records FROM stock_rows GROUP BY ALL)
    USING (business_date)
"""

REPLAY_SUMMARY = f"""{INBOX_DAYS}
SELECT business_date,
       CASE WHEN complete IS NOT TRUE THEN 'MISSING_INPUT' WHEN NOT readable THEN 'UNREADABLE'
            ELSE 'SUCCESS' END AS status,
       {_select_metrics_on_success("plan_rows", "plan_units", "supplier_orders", "exceptions")}
FROM (SELECT unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY))::DATE
                 AS business_date
      FROM days)
LEFT JOIN days USING (business_date) LEFT JOIN {_METRICS} USING (business_date)
"""

PLAN_METRICS = (
    f"WITH planned AS MATERIALIZED ({REPLENISHMENT_PLAN}) SELECT * FROM {_METRICS}"
)

PUBLISHED_COUNTS = f"""
SELECT business_date, unnest(['replenishment', 'orders', 'exceptions']) AS dataset,
       unnest(['output', 'output', 'logs']) AS zone,
       unnest([plan_rows, supplier_orders, exceptions]) AS records,
       unnest([plan_units, exported_units, NULL]) AS units
FROM ({PLAN_METRICS})
"""

CORRECTED_QUANTITIES = f"""{PARSED_INBOX}, old AS ({REPLENISHMENT_PLAN}), corrected AS (
    WITH pos_orders AS (FROM merged_orders), stock_snapshots AS (FROM merged_stock)
    {REPLENISHMENT_PLAN}
), new AS (
    SELECT * FROM corrected WHERE business_date IN {ORDER_DATES}
)
SELECT coalesce(old.business_date, new.business_date) AS business_date,
       coalesce(old.sku, new.sku) AS sku, coalesce(old.rule_id, new.rule_id) AS rule_id,
       CASE WHEN old.sku IS NULL THEN 'ADDED' WHEN new.sku IS NULL THEN 'REMOVED'
            ELSE 'CHANGED' END AS change,
       old.order_quantity AS old_quantity, new.order_quantity AS new_quantity
FROM old FULL JOIN new
  ON old.business_date = new.business_date AND old.sku = new.sku
 AND old.rule_id IS NOT DISTINCT FROM new.rule_id
WHERE old.order_quantity IS DISTINCT FROM new.order_quantity
"""
