"""The replenishment plan and its variants in DuckDB SQL."""

from shelfline.queries.common_sql import (
    DAILY_DEMAND,
    DAILY_STOCK,
    LEAD_DAYS,
    PLANNED_DATES,
    round_up_to_multiple,
)


def build_plan_sql(demand_sql: str, stock_sql: str, dates_sql: str) -> str:
    return f"""
    SELECT *, (net_demand + case_size - 1) // case_size AS cases_needed,
           greatest({round_up_to_multiple("case_size", "net_demand")}, minimum_order_qty) AS order_quantity
    FROM (
        SELECT d.business_date, d.sku, r.rule_id, d.total_demand,
               coalesce(h.available_stock, 0) AS available_stock,
               p.product_name, p.category, p.case_size, r.moq AS minimum_order_qty,
               r.safety_stock_level, r.supplier_id, s.supplier_name,
               d.total_demand - coalesce(h.available_stock, 0) + coalesce(r.safety_stock_level, 0)
                   AS net_demand
        FROM {demand_sql} d
        LEFT JOIN {stock_sql} h ON h.business_date = d.business_date AND h.sku = d.sku
        JOIN products p ON p.product_id = d.sku AND p.case_size > 0
        LEFT JOIN replenishment_rules r ON r.product_id = p.product_id
        LEFT JOIN suppliers s ON s.supplier_id = r.supplier_id
        WHERE d.business_date IN {dates_sql}
    ) WHERE net_demand > 0
    """


REPLENISHMENT_PLAN = build_plan_sql(DAILY_DEMAND, DAILY_STOCK, PLANNED_DATES)

TOP_REORDERS = f"""
SELECT business_date,
       row_number() OVER (
           PARTITION BY business_date ORDER BY order_quantity DESC, total_demand DESC, sku, rule_id
       )::INTEGER AS position,
       sku, product_name, category, net_demand, order_quantity, supplier_name
FROM ({REPLENISHMENT_PLAN}) QUALIFY position <= 10
"""

_TRAILING_WEEK_DEMAND = f"""(
    SELECT planned.business_date, sku, sum(total_demand)::BIGINT AS total_demand
    FROM {PLANNED_DATES} planned
    JOIN {DAILY_DEMAND} sold
      ON sold.business_date BETWEEN planned.business_date - 6 AND planned.business_date
    GROUP BY ALL
)"""

TRAILING_WEEK_PLAN = f"""
SELECT business_date, sku, rule_id, supplier_id, total_demand, available_stock, net_demand,
       cases_needed, order_quantity
FROM ({build_plan_sql(_TRAILING_WEEK_DEMAND, DAILY_STOCK, PLANNED_DATES)})
"""

MOQ_MULTIPLE_PLAN = f"""
SELECT business_date, sku, rule_id, net_demand, moq_quantity,
       (moq_quantity + case_size - 1) // case_size AS cases_needed,
       cases_needed * case_size AS order_quantity, standard_quantity,
       order_quantity - standard_quantity AS extra_units
FROM (
    SELECT business_date, sku, rule_id, net_demand, case_size, order_quantity AS standard_quantity,
           {round_up_to_multiple("greatest(minimum_order_qty, 1)", "net_demand")} AS moq_quantity
    FROM ({REPLENISHMENT_PLAN})
)
"""

LINE_PRIORITIES = f"""
SELECT business_date, sku, rule_id, total_demand, available_stock, order_quantity,
       CASE WHEN available_stock * 10 < total_demand THEN 'CRITICAL'
            WHEN available_stock * 10 < total_demand * 3 OR order_quantity > 5000 THEN 'HIGH'
            ELSE 'MEDIUM' END AS priority
FROM ({REPLENISHMENT_PLAN})
"""

PLAN_NET_OF_OPEN_ORDERS = f"""
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT business_date, sku, rule_id, net_demand, case_size, minimum_order_qty,
           {LEAD_DAYS} AS lead_days,
           row_number() OVER (PARTITION BY sku, rule_id ORDER BY business_date) AS step
    FROM ({REPLENISHMENT_PLAN}) LEFT JOIN suppliers USING (supplier_id)
), walk AS (
    SELECT sku, rule_id, 0::BIGINT AS step, business_date, net_demand, 0::BIGINT AS open_units,
           0::BIGINT AS adjusted_quantity, []::STRUCT(due DATE, units BIGINT)[] AS placed
    FROM steps WHERE step = 1
    UNION ALL
    SELECT sku, rule_id, step, business_date, net_demand, open_units,
           CASE WHEN net_demand > open_units
                THEN greatest({round_up_to_multiple("case_size", "net_demand - open_units")},
                              minimum_order_qty)
                ELSE 0 END AS adjusted,
           list_append(placed, {{'due': business_date + lead_days, 'units': adjusted}})
    FROM (
        SELECT s.*, w.placed,
               coalesce(list_sum([o.units FOR o IN w.placed IF o.due > s.business_date]), 0)::BIGINT
                   AS open_units
        FROM walk w JOIN steps s
          ON s.sku = w.sku AND s.rule_id IS NOT DISTINCT FROM w.rule_id AND s.step = w.step + 1
    )
)
SELECT business_date, sku, rule_id, net_demand, open_units, adjusted_quantity
FROM walk WHERE step > 0
"""

UNSOLD_BELOW_SAFETY = f"""
SELECT business_date, rule_id, sku, held AS available_stock, safety_stock_level,
       safety_stock_level - held AS shortfall,
       greatest({round_up_to_multiple("case_size", "shortfall")}, moq) AS order_quantity
FROM (
    SELECT *, coalesce(available_stock, 0) AS held
    FROM (
        SELECT rule_id, product_id AS sku, safety_stock_level, moq, case_size,
               unnest((SELECT list(business_date) FROM {PLANNED_DATES})) AS business_date
        FROM replenishment_rules JOIN products USING (product_id) WHERE case_size > 0
    )
    ANTI JOIN {DAILY_DEMAND} USING (business_date, sku)
    LEFT JOIN {DAILY_STOCK} USING (business_date, sku)
) WHERE held < safety_stock_level
"""
