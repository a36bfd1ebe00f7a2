"""Synthetic archive data with frequent ties, nulls, duplicates, boundary values and corrupted text.

All names, addresses and malformed payloads are fictional test data.
"""

import json
import random
from datetime import timedelta

from cartlake.datasets import CORE_DATASETS, ORDERS
from tests.support import at

DELIVERY_TIMES = [
    at("2023-11-01 05:00"),
    at("2024-01-01"),
    at("2024-06-30 23:59:59"),
    at("2024-07-01"),
    at("2024-10-01"),
    at("2024-12-01 05:00"),
]
GOOD_TIMES = [
    "2024-03-10 02:30:00",
    "2024-03-10T03:00:00",
    "2024-03-10 03:30:00.000001",
    " 2024-01-01 ",
    "2024-02-29 23:59:59.999",
    "2024-05-01T00:30:00+02:00",
    "2024-06-30 22:00-0300",
    "2024-07-01T00:00:00Z",
    "2024-08-31 12:00",
    "2023-10-15 08:00:00",
]
BAD_TIMES = [
    None,
    "",
    " ",
    "n/a",
    "2024-02-30 10:00:00",
    "05/03/2024 14:07",
    "0000-00-00 00:00:00",
    "2024",
    "2024-01-01\t",
]
GOOD_AMOUNTS = [
    "10.00",
    " 19.99 ",
    "0.10",
    "0.20",
    "1.005",
    "2.675",
    "40.00",
    "+3.5",
    ".5",
    "7.",
    "1e2",
    "499.95",
]
BAD_AMOUNTS = [
    None,
    "",
    "0",
    "-0.0",
    "-4.25",
    "NaN",
    "Infinity",
    "1e999",
    "12,50",
    "$9.90",
    "5d",
    "0x10",
    "3\t",
]
INTEGERS = [
    "1",
    "2",
    "3",
    "05",
    " 4 ",
    "+7",
    "60",
    "61",
    "0",
    "-1",
    "1.9",
    "x",
    "",
    "2147483648",
    None,
]
OTHER_STATUSES = [
    " Delivered ",
    "delivered\t",
    "shipped",
    "SHIPPED ",
    "approved",
    "invoiced",
    "É",
    "",
    None,
]
STATUSES = ["delivered"] * 9 + OTHER_STATUSES
STATES = [
    "AA",
    "AA",
    "BB",
    " BB ",
    "bb",
    "",
    " ",
    "CC\u00a0",
    "\uff5e",
    "\U0001f600",
    None,
]
CATEGORIES = [
    "toys",
    "toys",
    "toys ",
    "books",
    "books",
    "Books",
    "garden",
    "é",
    " ",
    "uncategorized",
    None,
]
PREFIXES = ["01037", "1037", " 20000 ", "30000", "40000", "x", None]
TEXTS = [
    None,
    "",
    "fine",
    'a "quote", a comma',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
    " \U0001f44d ",
]
BROKEN_PAYLOADS = [
    None,
    b"",
    b"{}",
    b"[1,2]",
    b"null",
    b"timeout",
    b'{"order_id":"o1"',
    b'{"order_id":"o1"} x',
    b"\xfe{}",
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for every archive table, keyed by table name."""
    rng = random.Random(seed)

    def make_id(prefix: str, cardinality: int) -> str | None:
        edge_case_ids = [
            None,
            "",
            f"{prefix.upper()}1",
            f" {prefix}1",
            f"{prefix}\uff5e",
            f"{prefix}\U0001f600",
        ]
        draw = rng.random()
        return (
            rng.choice(edge_case_ids)
            if draw < 0.12
            else f"{prefix}{0 if draw < 0.35 else rng.randrange(cardinality)}"
        )

    def sample_value(valid: list, invalid: list) -> str | None:
        return rng.choice(valid if rng.random() < 0.88 else invalid)

    def make_order() -> dict:
        timestamps = {
            name: sample_value(GOOD_TIMES, BAD_TIMES) for name in ORDERS.columns[3:]
        }
        ids = {"order_id": make_id("o", 70), "customer_id": make_id("c", 40)}
        return {**ids, "order_status": rng.choice(STATUSES), **timestamps}

    def make_customer() -> dict:
        email = f"user{rng.randrange(25)}@example.com"
        variants = [
            email,
            email.upper(),
            f" {email}\r\n",
            f"{email}\n",
            f"{email}\u2028",
            "a@b",
            "",
            None,
        ]
        return {
            "customer_id": make_id("c", 36),
            "customer_unique_id": rng.choice([None, *(f"u{n}" for n in range(30))]),
            "customer_zip_code_prefix": rng.choice(PREFIXES),
            "customer_city": rng.choice(["x", "x", None]),
            "customer_state": rng.choice(STATES),
            "customer_email": rng.choice(variants),
        }

    def make_item() -> dict:
        return {
            "order_id": make_id("o", 80),
            "order_item_id": rng.choice([None, "01", *map(str, range(1, 30))]),
            "product_id": make_id("p", 24),
            "seller_id": make_id("s", 8),
            "shipping_limit_date": sample_value(
                ["2024-09-01", "2024-09-20 00:10:00", "2024-10-04T00:00:00Z"], BAD_TIMES
            ),
            "price": sample_value(GOOD_AMOUNTS, BAD_AMOUNTS),
            "freight_value": rng.choice(GOOD_AMOUNTS + BAD_AMOUNTS),
        }

    def make_payment() -> dict:
        return {
            "order_id": make_id("o", 90),
            "payment_sequential": rng.choice([None, "1", "01", "2", "3"]),
            "payment_type": rng.choice(
                ["credit_card", "boleto", "Boleto", "voucher ", "", None]
            ),
            "payment_installments": rng.choice(INTEGERS),
            "payment_value": sample_value(GOOD_AMOUNTS, BAD_AMOUNTS),
        }

    def make_product() -> dict:
        size_fields = (
            "name_lenght",
            "description_lenght",
            "weight_g",
            "length_cm",
            "height_cm",
            "width_cm",
        )
        return {
            "product_id": make_id("p", 21),
            "product_category_name": rng.choice(CATEGORIES),
            "product_photos_qty": rng.choice(INTEGERS),
            **{
                f"product_{field}": sample_value(GOOD_AMOUNTS, BAD_AMOUNTS)
                for field in size_fields
            },
        }

    def make_seller() -> dict:
        location = {
            "seller_zip_code_prefix": rng.choice(PREFIXES),
            "seller_state": rng.choice(STATES),
        }
        return {"seller_id": make_id("s", 7), **location}

    def make_review() -> dict:
        return {
            "review_id": make_id("r", 3),
            "order_id": make_id("o", 70),
            "review_score": rng.choice(INTEGERS[:5] + INTEGERS),
            "review_text": rng.choice(TEXTS),
            "review_answered_at": sample_value(GOOD_TIMES[:2], BAD_TIMES),
        }

    def make_geolocation() -> dict:
        return {
            "geo_zip_code_prefix": rng.choice(PREFIXES[:4] + PREFIXES[5:]),
            "geo_lat": rng.choice(
                ["-23.5", "-23.50", "-10", "0", "-0.0", "5.25", "90", "90.1", "x", None]
            ),
            "geo_lng": rng.choice(
                ["-46.6", " -46.6 ", "-50", "12.5", "180", "-181", None]
            ),
        }

    def make_translation() -> dict:
        return {
            "product_category_name": rng.choice(CATEGORIES),
            "translated_name": rng.choice(["a", "b", "", None]),
        }

    def make_table(make_row, count: int) -> list[dict]:
        rows = [{}, *(make_row() for _ in range(count))]
        timestamped_rows = [
            {**row, "file_time": rng.choice(DELIVERY_TIMES)}
            for row in rows + rng.sample(rows, count // 5)
        ]
        file_rows = [
            {
                **row,
                "file_name": f"{row['file_time']:%Y-%m-%d}/shop {rng.choice('1é')}+%.csv",
            }
            for row in timestamped_rows
        ]
        return file_rows + rng.sample(file_rows, count // 10)

    orders = make_table(make_order, 250)
    for row in orders:
        if (
            row["file_time"] in DELIVERY_TIMES[1::2]
            and row.get("order_purchase_timestamp") in BAD_TIMES
        ):
            row["order_purchase_timestamp"] = GOOD_TIMES[0]
    tables = {
        "raw_orders": orders,
        "raw_customers": make_table(make_customer, 120),
        "raw_order_items": make_table(make_item, 450),
        "raw_order_payments": make_table(make_payment, 200),
        "raw_products": make_table(make_product, 70),
        "raw_sellers": make_table(make_seller, 25),
        "raw_order_reviews": make_table(make_review, 120),
        "raw_geolocation": make_table(make_geolocation, 60),
        "raw_category_names": make_table(make_translation, 15),
        "order_events": _messages(rng, make_order),
        "inbox_files": _make_uploads(),
        "erasure_requests": [
            {"customer_unique_id": unique_id}
            for unique_id in (*"u1 u1 u2 u3 u4 u5 U6 u99".split(), None)
        ],
    }
    return tables | {
        "row_repairs": _make_repairs(
            rng,
            tables,
            [make_order, make_customer, make_item, make_payment, make_product],
        )
    }


def _make_repairs(
    rng: random.Random, tables: dict[str, list[dict]], row_factories: list
) -> list[dict]:
    """Generate repairs for valid and invalid rows, often several per row. Some field lists are null, short or long."""
    repairs = []
    for dataset, make_row in zip(CORE_DATASETS, row_factories):
        targets = [
            {
                "file_name": row["file_name"],
                "rejected_fields": list(map(row.get, dataset.columns)),
            }
            for row in tables[f"raw_{dataset.name}"]
        ]
        for row in tables["order_events"] if dataset == ORDERS else ():
            targets.append(
                {
                    "kafka_partition": row["kafka_partition"],
                    "kafka_offset": row["kafka_offset"],
                }
            )
        for target in rng.choices(targets, k=len(targets)):
            fields = list(map(make_row().get, dataset.columns))
            repair = {
                "repair_id": rng.getrandbits(40),
                "repaired_at": rng.choice(DELIVERY_TIMES[-2:]),
            }
            repair["repaired_fields"] = rng.choice(
                [fields] * 6 + [None, fields[:4], [*fields, "surplus"]]
            )
            repairs.append(
                {
                    "dataset": rng.choice([dataset.name] * 9 + [dataset.name.upper()]),
                    **target,
                    **repair,
                }
            )
    return repairs


def _messages(rng: random.Random, make_order) -> list[dict]:
    """Generate Kafka messages timestamped at, just before and just after the streaming flows' time thresholds."""
    microsecond = timedelta(microseconds=1)
    delays = [
        timedelta(minutes=minutes) + extra
        for minutes in (0, 10, 20, 60)
        for extra in (0 * microsecond, microsecond)
    ]
    offsets = {0: 0, 1: 99_990, 2: 2**32 - 5}
    messages = []
    for index in range(320):
        if messages and rng.random() < 0.25:
            original = rng.choice(messages[-4:])
            payload = original["kafka_value"]
            timestamp = original["kafka_timestamp"] + rng.choice(delays)
        else:
            fields = {
                name: value
                for name, value in make_order().items()
                if rng.random() < 0.97
            }
            extra_fields = [
                {},
                {},
                {"note": 'a"b:{'},
                {"Order_id": 1.5},
                {"gift": True, "tags": [], "é": {"order_id": "x"}},
            ]
            encoded = json.dumps(
                fields | rng.choice([*extra_fields, {"customer_id": 17}])
            ).encode()
            payload = encoded if rng.random() < 0.93 else rng.choice(BROKEN_PAYLOADS)
            week = index // 50 if rng.random() < 0.85 else rng.randrange(7)
            timestamp = at("2024-09-06") + timedelta(weeks=week) + rng.choice(delays)
        partition = rng.randrange(3)
        offsets[partition] += rng.choice([1] * 12 + [2, 250_000])
        position = {"kafka_partition": partition, "kafka_offset": offsets[partition]}
        messages.append(
            {**position, "kafka_timestamp": timestamp, "kafka_value": payload}
        )
    return messages


def _make_uploads() -> list[dict]:
    header = ",".join(ORDERS.columns)
    file_contents = {
        "plain_orders_dataset.csv": f"{header}\no1,c1,delivered,t,t,t,t,t\no1,c1,delivered,t,t,t,t,t",
        "marked_orders_dataset.csv": f'\ufeff{header}\r\n\r\n  \r\no2, c2 ,,"",t,t,t,t\r\nshort\r\n,,,,,,,,long\r\n',
        "turned_orders_dataset.csv": ",".join(
            f'"{name}"' for name in reversed(ORDERS.columns)
        )
        + "\n1,2,3,4,5,6,7,8\n",
        "drifted_orders_dataset.csv": '\nnote,order_id,order_id,Order_status,,note\n"a, ""b""","x,""y""",z,s,,\n\t\n',
        "twice_orders_dataset.csv": f"{header},order_id\n",
        "empty_orders_dataset.csv": "",
        "blank_orders_dataset.csv": "\ufeff \n\n",
        "x_order_items_dataset.csv": 'price,order_id,colour\n"1,50",o1,red\n2\n',
        "x_order_payments_dataset.csv": "order_id,payment_value\no1,3\n",
        "x_products_dataset.csv": 'product_id,order_id,"a,b", A ,a\np1,o1,1,,3,4\n',
        "x_orders_dataset.csv.tmp": f"{header}\no9,c,s,t,t,t,t,t\n",
        "X_ORDERS_DATASET.CSV": "",
    }
    return [
        {"file_name": name, "file_time": DELIVERY_TIMES[0], "file_text": text}
        for name, text in file_contents.items()
    ]
