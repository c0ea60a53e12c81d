"""Small synthetic test tables in which nearly every value is an edge case."""

import datetime as dt
import json
import random
from decimal import Decimal

from tests.shop import NOON, STOCK_HEADER, ShopFixture

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
TEXTS = [
    "NA",
    " ",
    " pad ",
    'a,"b"',
    "x\\",
    "l\nf",
    "c\r\nr",
    "#c",
    "null",
    "～",
    "\U0001f34e",
]
SKUS = ["SKU-0000002", "A", "B", "C", "D", "a", "", "～", "\U0001f34e", "#1", 'q"']
UNKNOWN_SKUS = [None, " A", "b ", "ß", "ZZ"]
SUPPLIER_IDS = [
    "",
    "UNK",
    "X-UNK",
    "7",
    "A-001",
    "B-001",
    "a/b",
    "S:1",
    "\U0001f34e001",
    "Z",
]
DAYS = [dt.date(2026, 3, day) for day in (1, 2, 3, 5, 6, 7, 8, 9, 13, 14)]
INBOX_DAYS = [dt.date(2026, 3, day) for day in (3, 6, 14, 15, 16, 17, 19, 20)]
INVALID_DATE_STEMS = [
    "x_2026-02-30",
    "x_20260302",
    "x_2026-03-02_b",
    "x_2026-3-02",
    "x_2026-03-02 (1)",
]
TIMESTAMPS = [
    *(f"{day}T{hour:02d}:30:00" for day in DAYS for hour in (2, 23)),
    *(None, "", "2026-03", "2026-03-02", "2026-03-02T24:00:00", "2026-03-02T10:00:60"),
    *(
        "2026-02-30T10:00:00",
        "2026-03-02 10:00:00",
        "2026-03-02T10:00:00\n",
        "1970-01-01T00:00:00",
    ),
    "0001-01-01T00:00:00",
]
QUANTITIES = [None, 0, -3, -900, 1, 2, 7, 16, 40, 160, 1000, 2001, 5001]
PRICES = [None, 0.0, -0.0, -1.0, 2.5, 2.5, float("nan"), float("inf")]


def fill(shop: ShopFixture, seed: int = 7) -> None:
    rng = random.Random(seed)
    _populate_master_data(shop, rng)
    _populate_history(shop, rng)
    _inbox(shop, rng)


def _populate_master_data(shop: ShopFixture, rng: random.Random) -> None:
    pick = rng.choice
    prices = [
        None,
        Decimal("0.00"),
        Decimal("-1.00"),
        Decimal("2.50"),
        Decimal("99999999.99"),
    ]
    categories = [None, "", "Pantry", "Pantry", "pantry", " Pantry", "Tea", "Milk"]
    case_sizes = [1, 6, 24, 12, 0, 5, 1, 7, -2, 2**31 - 1, 3]
    products = zip(SKUS, TEXTS, case_sizes)
    shop.add(
        "products", *((s, n, pick(categories), c, pick(prices)) for s, n, c in products)
    )

    names = ["Zelquorin Trading", "", "Zelquorin Trading", "../up", "_" * 300, *TEXTS]
    suppliers = zip(SUPPLIER_IDS, names)
    lead_times = [None, -1, 0, 1, 3, 45]
    emails = [None, "orders@example.com"]
    shop.add(
        "suppliers",
        *((*supplier, pick(emails), pick(lead_times)) for supplier in suppliers),
    )

    def pick_rule_key() -> tuple:
        return pick([*SKUS[:-1], None, "ZZ"]), pick([*SUPPLIER_IDS, None, "gone"])

    amounts = [0, 1, 1, 50, 700, -5, 2**31 - 1]
    rules = (
        (n * 3 - 9, *pick_rule_key(), pick(amounts), pick(amounts)) for n in range(30)
    )
    shop.add("replenishment_rules", *rules)
    times = [NOON + dt.timedelta(hours=hours) for hours in range(3)]
    changes = (
        (n, pick(times), *pick_rule_key(), pick([None, 0, 9]), pick([None, 4]))
        for n in range(90)
    )
    shop.add("rule_changes", *changes)
    sources = [
        ("pos_1", "orders"),
        ("pos_12", "orders"),
        ("wh_1", "stock"),
        ("wh_2", "orders"),
    ]
    shop.add(
        "feed_sources", *((prefix, feed, prefix.upper()) for prefix, feed in sources)
    )


def _populate_history(shop: ShopFixture, rng: random.Random) -> None:
    pick = rng.choice

    def make_items() -> list | None:
        lines = [
            (pick(SKUS + UNKNOWN_SKUS), pick(QUANTITIES), pick(PRICES))
            for _ in range(6)
        ]
        return pick(
            [None, [], [None], [None, *lines[:2]], lines[:1], lines[:3], lines, lines]
        )

    order_files = [
        f"pos_{store}_{day}.json" for store in (1, 12) for day in DAYS[:-2] + DAYS[-1:]
    ]
    order_files += [f"{stem}.json" for stem in INVALID_DATE_STEMS] + [
        "2026-03-02",
        "p_2026-03-05.json.tmp",
    ]
    order_ids = [None, None, "", *(f"o{n}" for n in range(150))]
    stores = [None, "", "P1", "p1", "P2"]
    orders = [
        (pick(order_ids), pick(stores), pick(TIMESTAMPS), make_items())
        for _ in range(330)
    ]
    orders += rng.choices(orders, k=60)
    orders += [("zero", "P1", None, [("A", 1, price)]) for price in (0.0, -0.0)]
    orders += [
        ("void", None, None, lines)
        for lines in (None, [], [None], [(None, None, None)])
    ]
    shop.add("pos_orders", *((*order, pick(order_files)) for order in orders))
    shop.add("pos_orders", ("lone", "P9", None, None, "pos_1_2026-03-11.json"))

    stock_files = [
        f"wh_{warehouse}_{day}.csv"
        for warehouse in (1, 2)
        for day in DAYS
        if day.day != 6
    ]
    stock_files += [f"{stem}.csv" for stem in INVALID_DATE_STEMS]
    dates = [None, "", "02/03/2026", "2026-03-32", *map(str, DAYS)]
    warehouses = [None, "", "W1", "W1", "w1", "W2"]
    skus = SKUS[:6] + UNKNOWN_SKUS[:3]
    counts = [
        (pick(warehouses), pick(dates), pick(skus), pick(QUANTITIES[:10]))
        for _ in range(200)
    ]
    shop.add(
        "stock_snapshots",
        *((*count, pick(stock_files)) for count in counts + counts[:20]),
    )
    shop.add("stock_snapshots", ("W2", None, None, None, "wh_2_2026-03-18.csv"))

    archived = [(name, "orders", 10, NOON) for name in order_files[::2]]
    archived += [
        (name, "stock", 0, NOON) for name in stock_files[::3] + order_files[:1]
    ]
    shop.add("archived_files", *archived, ("wh_3_2026-03-17.csv", "stock", 0, NOON))


def _inbox(shop: ShopFixture, rng: random.Random) -> None:
    pick = rng.choice

    def make_orders_json(quantities: list) -> str:
        def make_order() -> dict:
            lines = [
                {
                    "price": pick([0, 1.25, 1e2]),
                    "sku": sku,
                    "quantity": pick(quantities),
                    "x": {},
                }
                for sku in rng.choices([*SKUS, None, 5, "ZZ"], k=pick([0, 2, 5]))
            ]
            order_id = pick([None, 1, "o"])
            return {
                "items": lines,
                "order_id": order_id,
                "pos_id": "P",
                "timestamp": "",
            }

        orders = [make_order() for _ in range(4)]
        return json.dumps(
            orders, indent=pick([None, 2]), ensure_ascii=pick([True, False])
        )

    def make_stock_csv(quantities: list) -> str:
        records = [
            f'{pick(quantities)},"a,""b",W1,"{pick("ABCDa")}",d' for _ in range(5)
        ]
        lines = ['quantity_on_hand,note,warehouse_id,"sku",date', "", *records, ""]
        return pick(["\n", "\r\n"]).join(lines)

    orders = {
        f"pos_1_{day}.json": make_orders_json([1, 9, 300, 3001]) for day in INBOX_DAYS
    }
    stock = {
        f"wh_1_{day}.csv": make_stock_csv(["5", " +7 ", "-2", "400"])
        for day in INBOX_DAYS[:-1]
    }
    orders |= {
        "pos_12_2026-03-03.json": "[]",
        "pos_1_2026-03-02.json": "[]",
        "pos_12_2026-03-02.json": " [ ] ",
        "pos_1_2026-03-07.json": "[]",
        "pos_12_2026-03-07.json": "[]",
        "pos_12_2026-03-14.json": '[{"pos_id": "P", "items": [{"sku": "A"}]}]',
        "pos_2_2026-03-16.json": make_orders_json([5.0, "5", True, None, 0, -4, 8]),
        "pos_3_2026-03-16.json": '[{"pos_id": null, "items": [{"sku": "A", "quantity": 3}]}]',
        "pos_2_2026-03-21.json": '[7, null, {"items": {}}, {"items": [[], null, {}]}]',
        "pos_3_2026-03-21.json": "[] []",
        "pos_4_2026-03-21.json": "",
        "pos_5_final.json": "{}",
        "pos_6_2026-03-15.old.json": "[",
        "2026-03-15.json": "null",
        "pos_7_2026-03-15.JSON": "",
        "pos_8_20260315_2026-04-31.json": "[]",
        "pos_9_202603150.json": "[]",
    }
    stock |= {
        "wh_2_2026-03-03.csv": STOCK_HEADER,
        "wh_1_2026-03-08.csv": STOCK_HEADER,
        "wh_2_2026-03-08.csv": "\n",
        "wh_2_2026-03-16.csv": make_stock_csv(["", "7.0", '"1,200"', "9" * 20])
        + "3\n \n,,,,",
        "wh_3_2026-03-16.csv": "SKU,quantity_on_hand\nA,4\n",
        "wh_3_2026-03-17.csv": "",
        "wh_4_2026-03-15.csv.tmp": "",
        "wh_5_2026-04-31.csv": f"\n{STOCK_HEADER}\n",
    }
    shop.add(
        "order_files", *((name, NOON, content) for name, content in orders.items())
    )
    shop.add("stock_files", *((name, NOON, content) for name, content in stock.items()))
