"""Inbox file parsing and validation in DuckDB SQL."""

from shelfline.queries.common_sql import DATE_PATTERN, ORDER_UNITS, parse_file_name_date


def _text(json_expr: str) -> str:
    return f"CASE WHEN json_type({json_expr}) = 'VARCHAR' THEN json_extract_string({json_expr}, '$') END"


def _split_csv_fields(line_expr: str) -> str:
    quoted_pattern = '"([^"]|"")*"'
    return f"""[
        if(regexp_full_match(raw, '{quoted_pattern}'), replace(raw[2:-2], '""', '"'), raw)
        FOR raw IN regexp_extract_all({line_expr} || ',', '({quoted_pattern}|[^,]*),', 1)
    ]"""


INBOX = f"""(
    SELECT *, {parse_file_name_date("file_name")} AS business_date, strlen(content) AS size_bytes,
           ends_with(file_name, '.' || extension) AS checked,
           business_date IS NOT NULL
               AND regexp_matches(file_name, '_{DATE_PATTERN}[.]' || extension || '$') AS regular
    FROM (SELECT 'orders' AS feed, 'json' AS extension, * FROM order_files
          UNION ALL SELECT 'stock', 'csv', * FROM stock_files)
)"""

# Common table expressions: typed "order_lines" and "stock_rows", all "findings", and "files" with
# per-file validation results.
PARSED_INBOX = f"""
WITH inbox AS MATERIALIZED (SELECT * FROM {INBOX} WHERE checked),
documents AS MATERIALIZED (
    SELECT file_name, content, CASE WHEN json_valid(content) THEN content::JSON END AS root
    FROM inbox WHERE feed = 'orders'
), elements AS MATERIALIZED (
    SELECT file_name, unnest(children) AS element,
           (generate_subscripts(children, 1) - 1)::INTEGER AS record_index
    FROM (SELECT file_name, json_extract(root, '$[*]') AS children
          FROM documents WHERE json_type(root) = 'ARRAY')
), entries AS MATERIALIZED (
    SELECT file_name, record_index, order_id, pos_id, "timestamp", unnest(children) AS entry,
           (generate_subscripts(children, 1) - 1)::INTEGER AS item_index
    FROM (
        SELECT file_name, record_index, json_extract(element, '$.items[*]') AS children,
               {_text("json_extract(element, '$.order_id')")} AS order_id,
               {_text("json_extract(element, '$.pos_id')")} AS pos_id,
               {_text("json_extract(element, '$.timestamp')")} AS "timestamp"
        FROM elements WHERE json_type(element, '$.items') = 'ARRAY'
    )
), typed_entries AS MATERIALIZED (
    SELECT *, {_text("json_extract(entry, '$.sku')")} AS sku,
           CASE WHEN json_type(entry, '$.quantity') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(json_extract_string(entry, '$.quantity') AS BIGINT) END AS quantity,
           CASE WHEN json_type(entry, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN json_extract_string(entry, '$.price')::DOUBLE END AS price
    FROM entries
), sheets AS MATERIALIZED (
    SELECT file_name, content, lines, {_split_csv_fields("lines[1]")} AS header
    FROM (SELECT *, regexp_split_to_array(content, '\\r?\\n') AS lines
          FROM inbox WHERE feed = 'stock')
), headers AS (
    SELECT *, array_to_string([name FOR name IN ['warehouse_id', 'date', 'sku', 'quantity_on_hand']
                               IF NOT list_contains(header, name)], ',') AS lacking
    FROM sheets
), records AS MATERIALIZED (
    SELECT file_name, record_index, coalesce(lacking, '') = '' AS header_passes,
           nullif(fields[list_position(header, 'warehouse_id')], '') AS warehouse_id,
           nullif(fields[list_position(header, 'date')], '') AS "date",
           nullif(fields[list_position(header, 'sku')], '') AS sku,
           fields[list_position(header, 'quantity_on_hand')] AS count_text,
           CASE WHEN regexp_full_match(count_text, ' *[+-]?[0-9]+ *')
                THEN try_cast(trim(count_text) AS BIGINT) END AS quantity_on_hand
    FROM (
        SELECT *, {_split_csv_fields("line")} AS fields
        FROM (SELECT file_name, header, lacking, unnest(body) AS line,
                     generate_subscripts(body, 1)::INTEGER AS record_index
              FROM (SELECT *, [text FOR text IN lines[2:] IF text <> ''] AS body FROM headers))
    )
), faults (file_name, record_index, item_index, rule, field) AS (
    SELECT file_name, NULL::INTEGER, NULL::INTEGER,
           CASE WHEN content = '' THEN 'empty_file' WHEN root IS NULL THEN 'invalid_json'
                WHEN json_type(root) <> 'ARRAY' THEN 'root_not_array' END, NULL::VARCHAR
    FROM documents
    UNION ALL
    SELECT file_name, record_index, NULL,
           CASE WHEN json_type(element) <> 'OBJECT' THEN 'not_object'
                WHEN json_type(element, '$.items') <> 'ARRAY' THEN 'items_not_array'
                WHEN json_array_length(element, '$.items') = 0 THEN 'empty_items' END, NULL
    FROM elements
    UNION ALL
    SELECT file_name, record_index, NULL, 'missing_field',
           unnest([key FOR key IN ['order_id', 'pos_id', 'timestamp', 'items']
                   IF NOT list_contains(json_keys(element), key)])
    FROM elements WHERE json_type(element) = 'OBJECT'
    UNION ALL
    SELECT file_name, record_index, item_index, 'missing_field',
           unnest([key FOR key IN ['sku', 'quantity', 'price']
                   IF NOT list_contains(json_keys(entry), key)])
    FROM entries WHERE json_type(entry) = 'OBJECT'
    UNION ALL
    SELECT file_name, record_index, item_index, unnest([
               CASE WHEN json_type(entry) <> 'OBJECT' THEN 'not_object' END,
               CASE WHEN json_exists(entry, '$.quantity') AND NOT coalesce(quantity > 0, false)
                    THEN 'invalid_quantity' END,
               CASE WHEN json_exists(entry, '$.price') AND NOT coalesce(price >= 0, false)
                    THEN 'invalid_price' END
           ]), NULL
    FROM typed_entries
    UNION ALL
    SELECT file_name, NULL, NULL, if(content = '', 'empty_file', 'missing_columns'),
           if(content = '', NULL, lacking)
    FROM headers WHERE lacking <> ''
    UNION ALL
    SELECT file_name, record_index, NULL,
           CASE WHEN quantity_on_hand IS NULL THEN 'invalid_quantity'
                WHEN quantity_on_hand < 0 THEN 'negative_quantity' END, NULL
    FROM records WHERE header_passes
    UNION ALL
    SELECT file_name, record_index, NULL, 'blank_field', name
    FROM (SELECT *, unnest(['warehouse_id', 'date', 'sku', 'quantity_on_hand']) AS name,
                 unnest([warehouse_id, "date", sku, count_text]) AS text
          FROM records WHERE header_passes)
    WHERE regexp_full_match(coalesce(text, ''), '[\\s\\v\\p{{Z}}]*')
), findings AS MATERIALIZED (
    SELECT feed, business_date, faults.*,
           if(rule IN ('empty_items', 'negative_quantity'), 'WARNING', 'ERROR') AS level
    FROM faults JOIN inbox USING (file_name) WHERE rule IS NOT NULL
), files AS MATERIALIZED (
    SELECT inbox.feed, file_name, inbox.business_date, regular, size_bytes,
           count(*) FILTER (level = 'ERROR') AS errors,
           count(*) FILTER (level = 'WARNING') AS warnings,
           count(*) FILTER (
               rule IN ('empty_file', 'invalid_json', 'root_not_array', 'not_object',
                        'items_not_array')
               OR rule = 'missing_field' AND field IN ('pos_id', 'items', 'sku', 'quantity')
           ) = 0 AS readable
    FROM inbox LEFT JOIN findings USING (file_name) GROUP BY ALL
), loaded AS (
    SELECT feed, file_name, business_date FROM files WHERE regular AND readable
), order_lines AS (
    SELECT file_name AS source_file, record_index AS order_index, item_index, business_date,
           order_id, pos_id, "timestamp", sku, quantity, price
    FROM typed_entries JOIN loaded USING (file_name)
), stock_rows AS (
    SELECT file_name AS source_file, record_index, business_date, warehouse_id, "date", sku,
           quantity_on_hand
    FROM records JOIN loaded USING (file_name)
), merged_orders AS (
    SELECT source_file, items FROM pos_orders
    WHERE source_file NOT IN (SELECT file_name FROM loaded WHERE feed = 'orders')
    UNION ALL
    SELECT file_name, list(struct_pack(sku, quantity, price)) FILTER (item_index IS NOT NULL)
    FROM elements SEMI JOIN loaded USING (file_name)
    LEFT JOIN typed_entries USING (file_name, record_index)
    GROUP BY file_name, record_index
), merged_stock AS (
    SELECT source_file, warehouse_id, sku, quantity_on_hand FROM stock_snapshots
    WHERE source_file NOT IN (SELECT file_name FROM loaded WHERE feed = 'stock')
    UNION ALL
    SELECT source_file, warehouse_id, sku, quantity_on_hand FROM stock_rows
)
"""

ORDER_FILE_LINES = f"{PARSED_INBOX} SELECT * FROM order_lines"

STOCK_FILE_ROWS = f"{PARSED_INBOX} SELECT * FROM stock_rows"

# Validation findings for each feed, excluding the message text.
ORDER_FILE_FINDINGS = f"""{PARSED_INBOX}
SELECT file_name, record_index, item_index, rule, field, level FROM findings WHERE feed = 'orders'
"""

STOCK_FILE_FINDINGS = f"""{PARSED_INBOX}
SELECT file_name, record_index, rule, field, level FROM findings WHERE feed = 'stock'
"""

VALIDATION_RESULT = f"""{PARSED_INBOX}
SELECT *, errors = 0 AS passed FROM (
    SELECT count(*) AS files_checked, (SELECT count(*) FROM elements) AS orders_validated,
           (SELECT count(*) FROM records WHERE header_passes) AS stock_records_validated,
           (coalesce(sum(errors), 0) + 2 - count(DISTINCT feed))::BIGINT AS errors,
           coalesce(sum(warnings), 0)::BIGINT AS warnings
    FROM files
)
"""

QUALITY_LOGS = f"""{PARSED_INBOX}
SELECT run_at, run_at::DATE AS log_date,
       strftime(run_at, 'data_quality_%Y%m%d_%H%M%S.log') AS log_name,
       count(feed) AS files_checked, coalesce(sum(orders), 0)::BIGINT AS orders_validated,
       coalesce(sum(counts), 0)::BIGINT AS stock_records_validated,
       (coalesce(sum(errors), 0) + 2 - count(DISTINCT feed))::BIGINT AS errors,
       coalesce(sum(warnings), 0)::BIGINT AS warnings,
       coalesce(sum(errors), 0) = 0 AND count(DISTINCT feed) = 2 AS passed,
       (coalesce(sum(errors + warnings), 0) + 2 - count(DISTINCT feed))::BIGINT AS logged_findings
FROM (SELECT DISTINCT modified_at::DATE + unnest([TIME '08:00:00', TIME '22:00:00']) AS run_at
      FROM {INBOX})
LEFT JOIN (
    SELECT feed, modified_at, errors, warnings, orders, counts
    FROM files JOIN inbox USING (feed, file_name)
    LEFT JOIN (SELECT file_name, count(*) AS orders FROM elements GROUP BY ALL) USING (file_name)
    LEFT JOIN (SELECT file_name, count(*) AS counts FROM records WHERE header_passes GROUP BY ALL)
        USING (file_name)
) ON modified_at <= run_at
GROUP BY run_at
"""

FIRST_FINDINGS = f"""{PARSED_INBOX}
SELECT level,
       row_number() OVER (
           PARTITION BY level
           ORDER BY feed, file_name, record_index NULLS FIRST, item_index NULLS FIRST, rule,
                    field NULLS FIRST
       )::INTEGER AS position,
       feed, file_name, record_index, item_index, rule, field,
       greatest(count(*) OVER (PARTITION BY level) - 10, 0) AS remaining
FROM findings QUALIFY position <= 10
"""


def _merged_files(feed: str, history_table: str) -> str:
    return f"""(
    SELECT source_file, {parse_file_name_date("source_file")} AS business_date,
           if(count(*) = 2, 'REPLACED', min(alone)) AS action
    FROM (SELECT DISTINCT source_file, 'KEPT' AS alone FROM {history_table}
          UNION ALL SELECT file_name, 'ADDED' FROM loaded WHERE feed = '{feed}')
    GROUP BY source_file
)"""


MERGED_ORDER_HISTORY = f"""{PARSED_INBOX}
SELECT source_file, business_date, action, count(merged.source_file) AS order_count,
       coalesce(sum(len(items)), 0)::BIGINT AS line_count, sum({ORDER_UNITS})::BIGINT AS units
FROM {_merged_files("orders", "pos_orders")} LEFT JOIN merged_orders merged USING (source_file)
GROUP BY ALL
"""

MERGED_STOCK_HISTORY = f"""{PARSED_INBOX}
SELECT source_file, business_date, action, count(merged.source_file) AS record_count,
       count(DISTINCT sku) AS sku_count, coalesce(sum(quantity_on_hand), 0)::BIGINT AS units
FROM {_merged_files("stock", "stock_snapshots")} LEFT JOIN merged_stock merged USING (source_file)
GROUP BY ALL
"""
