"""Read and validate store order files, each a JSON array of orders, with a single parse.

Each file stays in one row until it has been validated, so file-level checks need no shuffle.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.findings import make_finding, non_null_findings
from shelfline.functions.json_values import (
    as_integer,
    as_number,
    as_string,
    get_array_elements,
    is_json,
    is_positive_integer,
    parse_array,
)
from shelfline.functions.quantities import zero_if_null
from shelfline.operators.file_format import FileFormat

# Required keys for every order and item.
ORDER_KEYS = ("order_id", "pos_id", "timestamp", "items")
ITEM_KEYS = ("sku", "quantity", "price")

# A variant stores an integer of over 38 digits as a double. Truncated to 38 digits, it stays an
# integer and is still too large to be loaded.
_OVERLONG_QUANTITY_PATTERN = r'"quantity"(\s*:\s*[0-9]{38})[0-9]++(?![.eE])'


def inspect(files: DataFrame) -> DataFrame:
    """Parse each file's ``content``; see ``FileFormat`` for the columns that this adds.

    Duplicate JSON keys are accepted only in a session configured with ``JOB_SETTINGS``.
    """
    return _build_file_format().inspect(files)


def lines(loaded_files: DataFrame) -> DataFrame:
    """Explode readable files into one row per item, with its position in the file."""
    orders = loaded_files.select(
        "file_name",
        "business_date",
        F.posexplode("records").alias("order_index", "order"),
    )
    return orders.select(
        "*", F.posexplode("order.items").alias("item_index", "item")
    ).select(
        F.col("file_name").alias("source_file"),
        "order_index",
        "item_index",
        "business_date",
        "order.order_id",
        "order.pos_id",
        "order.timestamp",
        "item.*",
    )


@cache
def _build_file_format() -> FileFormat:
    content = F.col("content")
    orders = F.col("orders")
    text = F.regexp_replace(content, _OVERLONG_QUANTITY_PATTERN, '"quantity"$1')
    order_structs = F.transform(
        get_array_elements(F.col("parsed"), F.col("text")),
        lambda order: F.try_variant_get(order, "$", _object_schema(ORDER_KEYS)),
    )
    lines_schema = f"array<{_object_schema(ITEM_KEYS)}>"
    orders_with_lines = F.transform(
        order_structs,
        lambda order: order.withField(
            "lines", F.try_variant_get(order["items"], "$", lines_schema)
        ),
    )
    return FileFormat(
        steps={
            "text": text,
            "parsed": parse_array(F.col("text")),
            "orders": orders_with_lines,
        },
        readable=F.coalesce(F.forall(orders, _is_readable), F.lit(False)),
        record_count=zero_if_null(F.array_size(orders)),
        findings=(
            F.when(orders.isNotNull(), F.flatten(F.transform(orders, _validate_order)))
            .when(content == "", F.array(make_finding("empty_file")))
            .when(~is_json(content), F.array(make_finding("invalid_json")))
            .when(~content.rlike(r"^\s*\["), F.array(make_finding("root_not_array")))
            .otherwise(F.array(make_finding("order_too_large")))
        ),
        records=F.transform(orders, _parse_order),
        quantities=F.transform(F.flatten(orders["lines"]), _parse_sku_and_quantity),
    )


def _object_schema(keys: tuple[str, ...]) -> str:
    """Return the DDL schema of a JSON object with these keys; non-objects are cast to null."""
    return f"struct<{', '.join(f'{key}: variant' for key in keys)}>"


def _is_readable(order: Column) -> Column:
    return order["pos_id"].isNotNull() & F.forall(
        order["lines"],
        lambda item: item["sku"].isNotNull() & item["quantity"].isNotNull(),
    )


def _parse_sku_and_quantity(item: Column) -> Column:
    return F.struct(
        as_string(item["sku"]).alias("sku"),
        as_integer(item["quantity"]).alias("quantity"),
    )


def _parse_order(order: Column) -> Column:
    items = F.transform(
        order["lines"],
        lambda item: _parse_sku_and_quantity(item).withField(
            "price", as_number(item["price"])
        ),
    )
    string_fields = [
        as_string(order[key]).alias(key) for key in ("order_id", "pos_id", "timestamp")
    ]
    return F.struct(*string_fields, items.alias("items"))


def _check_required_keys(
    record: Column, keys: tuple[str, ...], *indices: Column
) -> list[Column]:
    return [
        F.when(record[key].isNull(), make_finding("missing_field", *indices, field=key))
        for key in keys
    ]


def _validate_order(order: Column, index: Column) -> Column:
    items = order["lines"]
    order_findings = non_null_findings(
        *_check_required_keys(order, ORDER_KEYS, index),
        F.when(
            order["items"].isNotNull() & items.isNull(),
            make_finding("items_not_array", index),
        ),
        F.when(F.array_size(items) == 0, make_finding("empty_items", index)),
    )
    item_findings = F.flatten(
        F.transform(
            items, lambda item, item_index: _validate_item(item, index, item_index)
        )
    )
    return (
        F.when(order.isNull(), F.array(make_finding("not_object", index)))
        .when(items.isNull(), order_findings)
        .otherwise(F.concat(order_findings, item_findings))
    )


def _validate_item(item: Column, *indices: Column) -> Column:
    quantity, price = item["quantity"], item["price"]
    is_invalid_quantity = quantity.isNotNull() & ~is_positive_integer(quantity)
    is_invalid_price = price.isNotNull() & F.coalesce(as_number(price) < 0, F.lit(True))
    return F.when(
        item.isNull(), F.array(make_finding("not_object", *indices))
    ).otherwise(
        non_null_findings(
            *_check_required_keys(item, ITEM_KEYS, *indices),
            F.when(is_invalid_quantity, make_finding("invalid_quantity", *indices)),
            F.when(is_invalid_price, make_finding("invalid_price", *indices)),
        )
    )
