"""Tests for reports against hand-computed results on a second small dataset."""

import math
from datetime import date

import pytest

from cartlake.catalog import queries
from tests.support import assert_rows, make_message, order, record, write_archive

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
KM_PER_DEGREE = 6371 * math.pi / 180


def rows(columns: str, *values: tuple) -> list[dict]:
    return [record(**dict(zip(columns.split(), row))) for row in values]


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write an archive where Ann has two accounts and two orders, and Bob has one of each.

    Order d has an unknown customer. Orders x and y are never delivered.
    """
    late = {
        "order_estimated_delivery_date": "2024-01-09",
        "order_delivered_customer_date": "2024-01-10 00:00:01",
    }
    on_time = {
        "order_estimated_delivery_date": "2024-02-20",
        "order_delivered_customer_date": "2024-02-20 23:59",
    }
    events = [
        ("07-01 00:00", "x", "approved"),
        ("07-01 06:00", "x", "shipped"),
        ("07-01 09:00", "x", "shipped"),
        ("07-01 12:00", "x", "approved"),
        ("07-01 15:00", "x", "shipped"),
        ("07-01 12:00", "y", "approved"),
        ("07-03 12:00", "y", "shipped"),
        ("07-03 12:30", "y", "canceled"),
    ]
    return write_archive(
        tmp_path_factory.mktemp("shop"),
        raw_orders=[
            record(**order("a", purchased="2024-01-05", customer_id="c1", **late)),
            record(**order("b", purchased="2024-02-10", customer_id="c2", **on_time)),
            record(**order("c", purchased="2024-01-31", customer_id="c3")),
            record(**order("d", purchased="2024-02-15", customer_id="stranger")),
        ],
        order_events=[
            make_message(n, f"2024-{time}", order(*state))
            for n, (time, *state) in enumerate(events)
        ],
        raw_customers=rows(
            "customer_id customer_unique_id customer_state customer_zip_code_prefix",
            *(
                ("c1", "ann", "AA", "1"),
                ("c2", "ann", "AA", "2"),
                ("c3", "bob", "AA", "3"),
            ),
        ),
        raw_products=rows(
            "product_id product_category_name",
            *((name, "toys") for name in ("ball", "kite", "yoyo")),
        ),
        raw_order_items=rows(
            "order_id order_item_id product_id seller_id price freight_value",
            ("a", "1", "ball", "s", "50.00", "4"),
            ("a", "2", "kite", "s", "15.00", "2"),
            ("b", "1", "ball", "s", "30.00", "6"),
            ("c", "1", "yoyo", "s", "2.00", "1"),
            ("c", "2", "yoyo", "t", "1.004999999", "-1"),
            ("d", "1", "yoyo", "t", "2.00", "0"),
        ),
        raw_order_payments=rows(
            "order_id payment_type payment_installments payment_value",
            *(
                ("a", "card", "3", "1.00"),
                ("b", "card", "2", "0.01"),
                ("c", "voucher", "61", "1.004999999"),
            ),
            ("x", "card", "1", "9e16"),
        ),
        raw_sellers=rows(
            "seller_id seller_state seller_zip_code_prefix", ("s", " CC", "0")
        ),
        raw_order_reviews=rows(
            "order_id review_score review_answered_at",
            ("a", "5", "2024-01-11"),
            ("a", "1", "2024-01-12"),
            ("b", "4"),
        ),
        raw_geolocation=rows(
            "geo_zip_code_prefix geo_lat geo_lng",
            *((str(n), str(10 + n), "20") for n in range(4)),
        ),
    )


def expected_state_month_rows(category_level: int, category: str | None) -> list[tuple]:
    cells = [
        (0, "AA", JANUARY, 4, 2, 68.0),
        (0, "AA", FEBRUARY, 1, 1, 30.0),
        (0, None, FEBRUARY, 1, 1, 2.0),
        (1, "AA", None, 5, 3, 98.0),
        (1, None, None, 1, 1, 2.0),
        (2, None, JANUARY, 4, 2, 68.0),
        (2, None, FEBRUARY, 2, 2, 32.0),
        (3, None, None, 6, 4, 100.0),
    ]
    return [(category_level + level, category, *rest) for level, *rest in cells]


EXPECTED = {
    "revenue_cube": expected_state_month_rows(0, "toys")
    + expected_state_month_rows(4, None),
    "daily_status_snapshot": [
        (date(2024, 7, 1), "shipped", 1, 1),
        (date(2024, 7, 1), "approved", 1, 1),
        (date(2024, 7, 2), "shipped", 1, 0),
        (date(2024, 7, 2), "approved", 1, 0),
        (date(2024, 7, 3), "shipped", 1, 0),
        (date(2024, 7, 3), "canceled", 1, 1),
    ],
    "order_status_transitions": [
        ("approved", "shipped", 3, 2, 1.0, 19.0, 6.0),
        ("shipped", "approved", 1, 1, 0.5, 6.0, 6.0),
        ("shipped", "canceled", 1, 1, 0.5, 0.5, 0.5),
    ],
    "installment_schedule": [
        (JANUARY, "card", 1, 34),
        (FEBRUARY, "card", 2, 34),
        (MARCH, "card", 2, 33),
        (JANUARY, "voucher", 1, 100),
    ],
    "seller_scorecard": [
        ("s", "CC", 4, 97.0, 3, 1, 2, 2.5),
        ("t", None, 2, 3.0, 2, 0, 0, None),
    ],
    "buyer_rfm_scores": [("ann", 0, 2, 9500, 3, 3, 3), ("bob", 10, 1, 300, 1, 1, 1)],
    "product_abc_classes": [
        ("ball", 1, 8000, 0.8, "A"),
        ("kite", 2, 1500, 0.95, "B"),
        ("yoyo", 3, 500, 1.0, "C"),
    ],
    "freight_by_distance": [
        (0, 3, 4 / 3 * KM_PER_DEGREE, 4.0, 12 / 95),
        (250, 1, 3 * KM_PER_DEGREE, 1.0, 0.5),
        (None, 1, None, 0.0, 0.0),
    ],
    "gold_payment_breakdown": [("card", 2, 1.01, 0.51), ("voucher", 1, 1.0, 1.0)],
    "order_payment_reconciliation": [
        ("a", 7100, 100, -7000, "underpaid"),
        ("b", 3600, 1, -3599, "underpaid"),
        ("c", 300, 100, -200, "underpaid"),
        ("d", 200, 0, -200, "unpaid"),
        ("x", 0, 9 * 10**18, 9 * 10**18, "unbilled"),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, shop, name):
    assert_rows(queries()[name](spark, shop), EXPECTED[name])
