"""Master data queries in DuckDB SQL."""

_SOURCING_JOIN = "replenishment_rules JOIN products USING (product_id) JOIN suppliers USING (supplier_id)"
_CATEGORY_RANK = "row_number() OVER (ORDER BY product_count DESC, category NULLS LAST)"

MASTER_DATA = """
SELECT p.product_id AS sku, rule_id, product_name, category, case_size, moq AS minimum_order_qty,
       safety_stock_level, r.supplier_id, supplier_name
FROM products p
LEFT JOIN replenishment_rules r ON r.product_id = p.product_id
LEFT JOIN suppliers s ON s.supplier_id = r.supplier_id
"""

MASTER_DATA_AUDIT = """
SELECT 'products' AS table_name, product_id AS row_id, 'bad_case_size' AS rule, 'ERROR' AS level
FROM products WHERE case_size <= 0
UNION ALL
SELECT 'products', product_id, if(count(rule_id) = 0, 'no_rule', 'several_rules'), 'WARNING'
FROM products LEFT JOIN replenishment_rules USING (product_id)
GROUP BY product_id HAVING count(rule_id) <> 1
UNION ALL
SELECT 'suppliers', supplier_id, 'blank_name', 'WARNING'
FROM suppliers WHERE trim(supplier_name, ' ') = ''
UNION ALL
SELECT 'replenishment_rules', rule_id::VARCHAR, 'unknown_product', 'ERROR'
FROM replenishment_rules ANTI JOIN products USING (product_id) WHERE product_id IS NOT NULL
UNION ALL
SELECT 'replenishment_rules', rule_id::VARCHAR, 'unknown_supplier', 'ERROR'
FROM replenishment_rules ANTI JOIN suppliers USING (supplier_id) WHERE supplier_id IS NOT NULL
UNION ALL
SELECT 'replenishment_rules', rule_id::VARCHAR, 'repeated_pair', 'ERROR'
FROM replenishment_rules WHERE product_id IS NOT NULL AND supplier_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY product_id, supplier_id) > 1
UNION ALL
SELECT 'replenishment_rules', rule_id::VARCHAR, 'null_reference', 'WARNING'
FROM replenishment_rules WHERE product_id IS NULL OR supplier_id IS NULL
"""

UPSERTED_RULES = """
WITH winners AS (
    SELECT change_id, product_id, supplier_id, coalesce(moq, 1) AS moq,
           coalesce(safety_stock_level, 0) AS safety_stock_level
    FROM rule_changes SEMI JOIN products USING (product_id) SEMI JOIN suppliers USING (supplier_id)
    QUALIFY row_number() OVER (
        PARTITION BY product_id, supplier_id ORDER BY submitted_at DESC, change_id DESC
    ) = 1
)
SELECT rule_id AS old_rule_id, change_id, rule_id, product_id, supplier_id,
       coalesce(w.moq, r.moq) AS moq,
       coalesce(w.safety_stock_level, r.safety_stock_level) AS safety_stock_level,
       if(change_id IS NULL, 'KEPT', 'UPDATED') AS action
FROM replenishment_rules r LEFT JOIN winners w USING (product_id, supplier_id)
UNION ALL
SELECT NULL, change_id,
       (SELECT coalesce(max(rule_id), 0) FROM replenishment_rules)
           + row_number() OVER (ORDER BY change_id),
       product_id, supplier_id, moq, safety_stock_level, 'INSERTED'
FROM winners ANTI JOIN replenishment_rules USING (product_id, supplier_id)
"""

CATALOGUE_SIZE = """
SELECT count(*) AS total_products, count(DISTINCT category) AS categories,
       (SELECT count(*) FROM suppliers) AS total_suppliers,
       (SELECT count(*) FROM replenishment_rules) AS total_rules,
       coalesce(min(product_id, 5), []) AS first_products,
       (SELECT coalesce(min(supplier_id, 5), []) FROM suppliers) AS first_suppliers,
       (SELECT coalesce(min(rule_id, 5), []) FROM replenishment_rules) AS first_rules
FROM products
"""

CATEGORY_COUNTS = """
SELECT *, row_number() OVER (ORDER BY is_total, product_count DESC, category NULLS LAST) AS position
FROM (SELECT category, grouping(category) = 1 AS is_total, count(*) AS product_count
      FROM products GROUP BY ROLLUP (category))
"""

TOP_CATEGORIES = f"""
SELECT {_CATEGORY_RANK}::INTEGER AS position, *
FROM (SELECT category, count(*) AS product_count, avg(case_size) AS avg_case_size,
             count(DISTINCT supplier_id) FILTER (supplier_name IS NOT NULL) AS supplier_count
      FROM ({MASTER_DATA}) GROUP BY ALL)
QUALIFY position <= 5
"""

CATEGORY_POLICY = f"""
SELECT *, {_CATEGORY_RANK} AS position
FROM (SELECT category, count(DISTINCT product_id) AS product_count,
             avg(safety_stock_level) AS avg_safety_stock, avg(moq) AS avg_moq
      FROM replenishment_rules JOIN products USING (product_id) GROUP BY ALL)
"""

CATEGORY_ORDERING_TERMS = f"""
SELECT rule_id, product_id, product_name, moq, case_size, lead_time_days
FROM {_SOURCING_JOIN} WHERE category = 'Pantry'
"""

SUPPLIER_RANGE = f"""
SELECT *, row_number() OVER (ORDER BY product_count DESC, supplier_name, contact_email NULLS LAST)
              AS position
FROM (SELECT supplier_name, contact_email, count(*) AS product_count FROM {_SOURCING_JOIN} GROUP BY ALL)
"""

PRODUCT_SOURCING = f"""
SELECT rule_id, product_id, product_name, category, safety_stock_level, supplier_name
FROM {_SOURCING_JOIN}
"""

PRODUCT_SUPPLIER_PAIRS = """
SELECT product_id, s.supplier_id, product_name, category, s.supplier_name, s.lead_time_days
FROM (SELECT *, unnest((SELECT list(suppliers) FROM suppliers)) AS s FROM products)
"""
