"""Feed definitions and explicit schemas for all input tables. Schemas are never inferred."""

from dataclasses import dataclass

_ORDER_SCHEMA_TEMPLATE = "order_id string, pos_id string, timestamp string, items array<{}>, source_file string"
ORDER_SCHEMA = _ORDER_SCHEMA_TEMPLATE.format(
    "struct<sku: string, quantity: bigint, price: double>"
)
# Spark doesn't prune the fields of an exploded struct, so quantity-only queries use this schema.
UNPRICED_ORDER_SCHEMA = _ORDER_SCHEMA_TEMPLATE.format(
    "struct<sku: string, quantity: bigint>"
)
STOCK_ROW_SCHEMA = "warehouse_id string, date string, sku string, quantity_on_hand bigint, source_file string"
INBOX_FILE_SCHEMA = "file_name string, modified_at timestamp_ntz, content string"
STORED_FILE_SCHEMA = "feed string, file_name string, business_date date, modified_at timestamp_ntz, content string"
RULE_SCHEMA = "rule_id bigint, product_id string, supplier_id string, moq int, safety_stock_level int"
RULE_CHANGE_SCHEMA = (
    "change_id bigint, submitted_at timestamp_ntz, product_id string, supplier_id string,"
    " moq int, safety_stock_level int"
)
ARCHIVED_FILE_SCHEMA = (
    "file_name string, feed string, size_bytes bigint, archived_at timestamp_ntz"
)

TABLE_SCHEMAS = {
    "pos_orders": ORDER_SCHEMA,
    "stock_snapshots": STOCK_ROW_SCHEMA,
    "order_files": INBOX_FILE_SCHEMA,
    "stock_files": INBOX_FILE_SCHEMA,
    "products": (
        "product_id string, product_name string, category string, case_size int,"
        " price decimal(10,2)"
    ),
    "suppliers": (
        "supplier_id string, supplier_name string, contact_email string, lead_time_days int"
    ),
    "replenishment_rules": RULE_SCHEMA,
    "rule_changes": RULE_CHANGE_SCHEMA,
    "feed_sources": "file_prefix string, feed string, source_id string",
    "archived_files": ARCHIVED_FILE_SCHEMA,
}

FILE_KEY = ["feed", "file_name"]
MASTER_TABLES = ("products", "replenishment_rules", "suppliers")


@dataclass(frozen=True)
class Feed:
    """A daily file feed, with its raw inbox table and loaded history table."""

    name: str
    extension: str
    inbox_table: str
    history_table: str


ORDERS = Feed("orders", ".json", "order_files", "pos_orders")
STOCK = Feed("stock", ".csv", "stock_files", "stock_snapshots")
FEEDS = (ORDERS, STOCK)
