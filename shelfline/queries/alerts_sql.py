"""DuckDB SQL for exception reports and run health bands."""

from shelfline.queries.common_sql import (
    DATED_ORDERS,
    DATED_STOCK,
    PLANNED_DATES,
    zero_pad,
)
from shelfline.queries.planning_sql import REPLENISHMENT_PLAN

# Rows that trigger each of the five standard exception rules. Requires a relation named "planned".
RULE_HITS = """(
    SELECT *, 1 AS rule_order, 'HIGH_DEMAND' AS type,
           CASE WHEN total_demand > 3000 THEN 'CRITICAL' ELSE 'HIGH' END AS severity,
           total_demand::DOUBLE AS metric_value, 2000::DOUBLE AS threshold
    FROM planned WHERE total_demand > 2000
    UNION ALL
    SELECT *, 2, 'LOW_STOCK',
           CASE WHEN available_stock / total_demand < 0.1 THEN 'CRITICAL' ELSE 'HIGH' END,
           available_stock / total_demand,
           CASE WHEN available_stock / total_demand < 0.1 THEN 0.1 ELSE 0.3 END
    FROM planned WHERE total_demand > 0 AND available_stock / total_demand < 0.3
    UNION ALL
    SELECT *, 3, 'MISSING_SUPPLIER', 'HIGH', NULL, NULL
    FROM planned WHERE coalesce(supplier_name, '') = ''
    UNION ALL
    SELECT *, 4, 'HIGH_VALUE_ORDER', 'MEDIUM', order_quantity, 5000
    FROM planned WHERE order_quantity > 5000
    UNION ALL
    SELECT *, 5, 'DEMAND_STOCK_GAP', 'MEDIUM', net_demand / available_stock, 3
    FROM planned WHERE available_stock > 0 AND net_demand / available_stock > 3
)"""

_EXCEPTIONS = f"""
WITH planned AS MATERIALIZED ({REPLENISHMENT_PLAN}), hits AS MATERIALIZED (
    SELECT *, nullif(supplier_name, '') AS supplier,
           row_number() OVER (
               PARTITION BY business_date
               ORDER BY list_position(['CRITICAL', 'HIGH', 'MEDIUM'], severity), rule_order,
                        total_demand DESC, sku, rule_id
           ) AS position,
           CASE rule_order
               WHEN 1 THEN printf('Demand of %d units exceeds threshold of 2000', total_demand)
               WHEN 2 THEN printf('Stock at %.1f%% of demand (%s)', metric_value * 100,
                                  if(severity = 'CRITICAL', 'critical < 10%', 'low < 30%'))
               WHEN 3 THEN 'No supplier assigned to this SKU'
               WHEN 4 THEN printf('Order of %d units is high-value', order_quantity)
               ELSE printf('Net demand is %.1fx available stock', metric_value)
           END AS description
    FROM {RULE_HITS}
), days AS (
    SELECT business_date, total_skus_analyzed, count(type) AS total_exceptions,
           count(*) FILTER (severity = 'CRITICAL') AS critical,
           count(*) FILTER (severity = 'HIGH') AS high,
           count(*) FILTER (severity = 'MEDIUM') AS medium,
           count(*) FILTER (severity = 'LOW') AS low,
           count(*) FILTER (rule_order = 1) AS high_demand,
           count(*) FILTER (rule_order = 2) AS low_stock,
           count(*) FILTER (rule_order = 3) AS missing_supplier,
           count(*) FILTER (rule_order = 4) AS high_value_order,
           count(*) FILTER (rule_order = 5) AS demand_stock_gap,
           totals.total_demand, total_order_quantity, unique_suppliers
    FROM (
        SELECT business_date, count(*) AS total_skus_analyzed,
               sum(total_demand)::BIGINT AS total_demand,
               sum(order_quantity)::BIGINT AS total_order_quantity,
               count(DISTINCT nullif(supplier_name, '')) AS unique_suppliers
        FROM planned GROUP BY ALL
    ) totals LEFT JOIN hits USING (business_date)
    GROUP BY ALL
)
"""

RANKED_EXCEPTIONS = f"""{_EXCEPTIONS}
SELECT business_date, sku, rule_id, type, position, severity, product_name, category,
       metric_value, threshold,
       ['Check the sales behind the spike, then ask for an early delivery',
        'Send this line first and see whether its buffer is large enough',
        'Give the product a rule with a named supplier, or it won''t be ordered',
        'Ask whether this much can be shipped and received at once',
        'Hold more of this product, or have it delivered more often'][rule_order] AS recommendation
FROM hits
"""

EXCEPTION_DETAILS = f"""{_EXCEPTIONS}
SELECT business_date, sku, rule_id, type, severity, description, supplier,
       if(rule_order IN (2, 5), available_stock, NULL) AS available_stock,
       if(rule_order = 2, total_demand, NULL) AS total_demand,
       if(rule_order = 5, net_demand, NULL) AS net_demand,
       if(rule_order = 4, cases_needed, NULL) AS cases_needed,
       if(rule_order = 3, order_quantity, NULL) AS order_quantity_at_risk
FROM hits
"""

EXCEPTION_SUMMARY = f"{_EXCEPTIONS} SELECT *, critical > 0 AS has_critical FROM days"

EXCEPTION_DIGEST = f"""{_EXCEPTIONS}, blocks AS (
    SELECT business_date, 1 AS part, 0::BIGINT AS place, 'summary' AS section,
           ['SKUs Analyzed: ' || total_skus_analyzed, 'Total Exceptions: ' || total_exceptions,
            format('Total Demand: {{:,}} units', total_demand),
            format('Total Order Quantity: {{:,}} units', total_order_quantity)] AS lines
    FROM days
    UNION ALL
    SELECT business_date, 2, min(position), 'severity', [severity || ': ' || count(*)]
    FROM hits GROUP BY business_date, severity
    UNION ALL
    SELECT business_date, 3, rule_order, 'type', [type || ': ' || count(*)]
    FROM hits GROUP BY business_date, rule_order, type
    UNION ALL
    SELECT business_date, 4, position, 'urgent',
           ['[' || severity || '] ' || type, 'SKU: ' || sku || ' - ' || product_name,
            'Description: ' || description, 'Supplier: ' || supplier]
    FROM hits WHERE severity IN ('CRITICAL', 'HIGH')
)
SELECT business_date,
       row_number() OVER (PARTITION BY business_date ORDER BY part, place, nth) AS line_number,
       section, line
FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS nth FROM blocks)
WHERE line IS NOT NULL
"""

VALUE_BASED_EXCEPTIONS = f"""
WITH tried AS (
    SELECT business_date, sku, rule_id, unnest([1, 2, 3, 4, 5, 6]) AS rule_order,
           unnest([
               total_demand > 0 AND available_stock * 10 < total_demand,
               total_demand > 2000,
               total_demand > 0 AND available_stock * 10 < total_demand * 3
                   AND available_stock * 10 >= total_demand,
               coalesce(supplier_name, '') = '',
               order_quantity::DECIMAL(20, 0) * price > 10000,
               total_demand > 0 AND total_demand > 5 * available_stock
           ]) AS hit
    FROM ({REPLENISHMENT_PLAN}) JOIN products ON product_id = sku
)
SELECT business_date, sku, rule_id,
       ['CRITICAL_STOCK', 'HIGH_DEMAND', 'LOW_STOCK', 'MISSING_SUPPLIER', 'HIGH_VALUE_ORDER',
        'DEMAND_STOCK_GAP'][rule_order] AS type,
       ['CRITICAL', 'HIGH', 'HIGH', 'HIGH', 'MEDIUM', 'MEDIUM'][rule_order] AS severity,
       'EXC-' || strftime(business_date, '%Y%m%d') || '-' ||
       {zero_pad("row_number() OVER (PARTITION BY business_date ORDER BY rule_order, sku, rule_id)")}
           AS exception_id
FROM tried WHERE hit
"""

RUN_HEALTH_BANDS = f"""{_EXCEPTIONS}
SELECT business_date, file_count, expected_files,
       CASE WHEN file_count >= expected_files THEN 'HEALTHY'
            WHEN file_count * 14 < expected_files * 13 THEN 'CRITICAL'
            ELSE 'WARNING' END AS file_band,
       exceptions,
       CASE WHEN exceptions < 10 THEN 'HEALTHY' WHEN exceptions <= 30 THEN 'WARNING'
            ELSE 'CRITICAL' END AS exception_band,
       critical,
       CASE WHEN critical = 0 THEN 'HEALTHY' WHEN critical <= 2 THEN 'WARNING'
            ELSE 'CRITICAL' END AS critical_band
FROM (
    SELECT business_date, file_count, (SELECT count(*) FROM feed_sources) AS expected_files,
           coalesce(total_exceptions, 0) AS exceptions, coalesce(critical, 0) AS critical
    FROM (
        SELECT business_date, count(*) AS file_count
        FROM (SELECT DISTINCT business_date, source_file FROM {DATED_ORDERS}
              UNION ALL SELECT DISTINCT business_date, source_file FROM {DATED_STOCK})
        GROUP BY ALL
    ) LEFT JOIN days USING (business_date)
)
"""

EXCEPTION_CASES = f"""
WITH planned AS MATERIALIZED ({REPLENISHMENT_PLAN}), run_days AS (
    SELECT business_date, row_number() OVER (ORDER BY business_date) AS day_number,
           lead(business_date) OVER (ORDER BY business_date) AS next_day
    FROM {PLANNED_DATES}
), sightings AS (
    SELECT sku, rule_id, type, business_date, severity,
           list_position(['MEDIUM', 'HIGH', 'CRITICAL'], severity) AS gravity,
           day_number - row_number() OVER (
               PARTITION BY sku, rule_id, type ORDER BY business_date
           ) AS series
    FROM {RULE_HITS} JOIN run_days USING (business_date)
), cases AS (
    SELECT sku, rule_id, type, min(business_date) AS opened_on, max(business_date) AS last_seen,
           count(*)::INT AS days_reported, arg_min(severity, business_date) AS first_severity,
           arg_max(severity, business_date) AS last_severity,
           min(business_date) FILTER (gravity > first_gravity) AS escalated_on
    FROM (
        SELECT *, first(gravity) OVER (
            PARTITION BY sku, rule_id, type, series ORDER BY business_date
        ) AS first_gravity
        FROM sightings
    ) GROUP BY sku, rule_id, type, series
)
SELECT sku, rule_id, type, opened_on, last_seen, days_reported, next_day AS resolved_on,
       if(next_day IS NULL, 'OPEN', 'RESOLVED') AS status, first_severity, last_severity,
       escalated_on, 'exception_report_' || last_seen || '.json' AS last_report
FROM cases JOIN run_days ON business_date = last_seen
"""
