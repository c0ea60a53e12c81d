"""Tests comparing order file parsing to Python's JSON parser. The corrupt files are synthetic."""

import json
import random

import pytest

from shelfline.operators import order_files
from shelfline.operators.frames import create_local_df

ORDER_TEMPLATE = '{"order_id": "o", "pos_id": "p", "timestamp": "t", "items": [%s]}'
ITEM_TEMPLATE = '{"sku": "A", "quantity": %s, "price": %s}'
VALID_ORDER_JSON = "[" + ORDER_TEMPLATE % (ITEM_TEMPLATE % (2, 1.5)) + "]"
JSON_VALUES = [
    *(
        "0",
        "-0",
        "-1",
        "5",
        "5.0",
        "5e0",
        "-0.01",
        "1e999",
        '"5"',
        '"\\u00e9\\n"',
        "true",
        "null",
    ),
    *("[]", "[1]", "{}", str(2**63 - 1), str(2**63), str(-(2**63))),
    *("9" * 39, "-" + "9" * 39, "9" * 50 + ".0", "9" * 50 + "e0", "1e40", '"{}"', '""'),
]
EDGE_CASE_PAYLOADS = [
    *(
        "",
        " \n",
        "[]",
        " [ ]\n",
        "{}",
        "null",
        "5",
        "not json",
        "[1,]",
        "['a']",
        "[NaN]",
        "[01]",
    ),
    *(
        "[] x",
        "[][]",
        "[],[]",
        "[]]",
        "[],0]",
        "\ufeff[]",
        '["\t"]',
        "[/*c*/]",
        VALID_ORDER_JSON[:-1],
    ),
    *(
        '[],"x":1',
        '1],"x":[2',
        '"text"',
        '""',
        '{"a": 1} 2',
        "[1],[1",
        "[" * 500 + "]" * 500,
    ),
    '[{"pos_id": 1, "pos_id": "last wins", "items": [], "ITEMS": 1}]',
    *(f"[{value}]" for value in JSON_VALUES),
    *(f'[{{"pos_id": {value}, "items": {value}}}]' for value in JSON_VALUES),
    *("[" + ORDER_TEMPLATE % value + "]" for value in JSON_VALUES),
    *(
        "[" + ORDER_TEMPLATE % (ITEM_TEMPLATE % (value, value)) + "]"
        for value in JSON_VALUES
    ),
]


def generate_corrupted_json(count: int) -> list[str]:
    rng = random.Random(3)
    offsets = (rng.randrange(len(VALID_ORDER_JSON)) for _ in range(count))
    return [
        VALID_ORDER_JSON[:i]
        + rng.choice(["", *'"{}[],:x-1 '])
        + VALID_ORDER_JSON[i + 1 :]
        for i in offsets
    ]


def parse(content: str) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    return json.loads(content, parse_constant=reject_constant)


def expected_findings(content: str) -> set[tuple]:
    try:
        orders = parse(content)
    except ValueError:
        return {(None, None, "invalid_json" if content else "empty_file", None)}
    if type(orders) is not list:
        return {(None, None, "root_not_array", None)}
    findings = set()

    def check_object(
        value: object, required_keys: tuple, *location: int | None
    ) -> bool:
        if type(value) is not dict:
            findings.add((*location, "not_object", None))
            return False
        findings.update(
            (*location, "missing_field", key) for key in set(required_keys) - set(value)
        )
        return True

    for order_idx, order in enumerate(orders):
        if (
            not check_object(order, order_files.ORDER_KEYS, order_idx, None)
            or "items" not in order
        ):
            continue
        if type(items := order["items"]) is not list or not items:
            findings.add(
                (
                    order_idx,
                    None,
                    "empty_items" if items == [] else "items_not_array",
                    None,
                )
            )
            continue
        for item_idx, item in enumerate(items):
            if check_object(item, order_files.ITEM_KEYS, order_idx, item_idx):
                quantity = item.get("quantity", 1)
                price = item.get("price", 1)
                if not (type(quantity) is int and quantity > 0):
                    findings.add((order_idx, item_idx, "invalid_quantity", None))
                if not (type(price) in (int, float) and price >= 0):
                    findings.add((order_idx, item_idx, "invalid_price", None))
    return findings


def expected_records(content: str) -> list | None:
    """Return the expected typed order records, or None if the file is unreadable."""
    optional_keys = {"order_id", "timestamp", "price"}
    non_fatal = {"empty_items", "invalid_quantity", "invalid_price", *optional_keys}
    if any(
        (field or rule) not in non_fatal
        for *_, rule, field in expected_findings(content)
    ):
        return None

    def null_if_wrong_type(value: object, *allowed_types: type) -> object:
        return value if type(value) in allowed_types else None

    def parse_item(item: dict) -> tuple:
        quantity = null_if_wrong_type(item["quantity"], int)
        price = null_if_wrong_type(item.get("price"), int, float)
        fits_int64 = quantity is not None and -(2**63) <= quantity < 2**63
        return (
            null_if_wrong_type(item["sku"], str),
            quantity if fits_int64 else None,
            price and float(price),
        )

    return [
        (
            *(
                null_if_wrong_type(order.get(key), str)
                for key in order_files.ORDER_KEYS[:3]
            ),
            line_items,
        )
        for order in parse(content)
        for line_items in [list(map(parse_item, order["items"]))]
    ]


@pytest.fixture(scope="module")
def inspected(spark) -> list:
    rows = (
        {"content": content}
        for content in {*EDGE_CASE_PAYLOADS, *generate_corrupted_json(600)}
    )
    return order_files.inspect(create_local_df(spark, rows, "content string")).collect()


def test_findings_match_reference_parser(inspected):
    for file in inspected:
        assert set(map(tuple, file.findings)) == expected_findings(
            file.content
        ), file.content
        assert len(set(file.findings)) == len(file.findings)


def test_records_match_reference_parser(inspected):
    assert 50 < sum(file.readable for file in inspected) < len(inspected) - 50
    for file in inspected:
        records = file.records if file.readable else None
        assert records == expected_records(file.content), file.content


def test_parser_limits_are_not_reported_as_invalid_json(spark):
    def make_row_with_note(note: str) -> dict:
        return {"content": VALID_ORDER_JSON.replace("{", f'{{"note": {note},', 1)}

    notes = [
        f'"{"x" * 21_000_000}"',
        "7" * 5_000,
        "[" * 2_000 + "]" * 2_000,
        "[" * 2_000,
    ]
    files_df = order_files.inspect(
        create_local_df(spark, map(make_row_with_note, notes), "content string")
    )
    assert files_df.select("readable", "findings.rule").collect() == [
        (True, []),
        (True, []),
        (False, ["order_too_large"]),
        (False, ["invalid_json"]),
    ]
