"""DuckDB SQL fragments and expression builders shared across queries."""

DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_date_strict(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '{DATE_PATTERN}') AND {expr} >= '0001'"
        f" THEN try_cast({expr} AS DATE) END"
    )


def parse_timestamp_strict(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '{DATE_PATTERN}T{TIME_PATTERN}') AND {expr} >= '0001'"
        f" THEN try_cast({expr} AS TIMESTAMP) END"
    )


def parse_file_name_date(file_name_expr: str) -> str:
    return parse_date_strict(
        f"split_part(string_split({file_name_expr}, '_')[-1], '.', 1)"
    )


def zero_pad(expr: str) -> str:
    return f"printf('%03d', {expr})"


def round_up_to_multiple(multiple: str, units: str) -> str:
    return f"(({units}) + ({multiple}) - 1) // ({multiple}) * ({multiple})"


LEAD_DAYS = "CASE WHEN lead_time_days >= 0 THEN lead_time_days ELSE 2 END"
ORDER_UNITS = "coalesce(list_sum([item.quantity FOR item IN items]), 0)::BIGINT"

DATED_ORDERS = f"""(
    SELECT * FROM (SELECT *, {parse_file_name_date("source_file")} AS business_date FROM pos_orders)
    WHERE business_date IS NOT NULL
)"""

DATED_STOCK = f"""(
    SELECT * FROM (SELECT *, {parse_file_name_date("source_file")} AS business_date FROM stock_snapshots)
    WHERE business_date IS NOT NULL
)"""

DATED_LINES = f"""(
    SELECT * EXCLUDE (item), item.sku AS sku, item.quantity AS quantity
    FROM (SELECT * EXCLUDE (items), unnest(items) AS item FROM {DATED_ORDERS})
)"""

DAILY_DEMAND = f"""(
    SELECT business_date, sku, coalesce(sum(quantity), 0)::BIGINT AS total_demand,
           count(*) AS line_count
    FROM {DATED_LINES} WHERE sku IS NOT NULL GROUP BY ALL
)"""

DAILY_STOCK = f"""(
    SELECT business_date, sku, coalesce(sum(quantity_on_hand), 0)::BIGINT AS available_stock,
           count(DISTINCT warehouse_id) AS warehouse_count
    FROM {DATED_STOCK} WHERE sku IS NOT NULL GROUP BY ALL
)"""

ORDER_DATES = f"(SELECT DISTINCT business_date FROM {DATED_ORDERS})"
PLANNED_DATES = f"({ORDER_DATES} INTERSECT SELECT business_date FROM {DATED_STOCK})"
