"""Column expressions for loaded orders and their item prices."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def order_fingerprint() -> Column:
    """Return a 32-byte SHA-256 hash of an order's content, independent of its source file."""
    # Adding 0.0 normalises -0.0 to 0.0, so equal prices hash identically.
    items = F.transform(
        "items", lambda item: item.withField("price", item["price"] + 0.0)
    )
    content = F.struct("order_id", "pos_id", "timestamp", items.alias("items"))
    return F.unhex(F.sha2(F.to_json(content), 256))


def is_valid_price(price: Column) -> Column:
    """Return whether a price is finite and positive; false for null."""
    # Spark orders NaN above infinity, so the upper bound also rejects NaN.
    return F.coalesce((price > 0) & (price < float("inf")), F.lit(False))
