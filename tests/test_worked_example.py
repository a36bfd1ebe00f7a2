"""Tests for the main tables against hand-computed results on a small dataset, without reference SQL."""

from datetime import date

import pytest

from cartlake.catalog import queries
from cartlake.plans.batch import BatchBranch
from cartlake.sources.archive import Archive
from tests.support import assert_rows, at, make_message, order, record, write_archive

FIRST, SECOND = "2024-02-01", "2024-03-01"


def line(
    landed_at: str,
    order_id: str,
    item_id: str,
    product_id: str,
    price: str,
    freight: str | None = None,
) -> dict:
    key = {"order_id": order_id, "order_item_id": item_id}
    return record(
        landed_at, **key, product_id=product_id, price=price, freight_value=freight
    )


def make_payment(order_id: str, sequence: str, payment_type: str, value: str) -> dict:
    return record(
        FIRST,
        order_id=order_id,
        payment_sequential=sequence,
        payment_type=payment_type,
        payment_value=value,
    )


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write an archive where a later file marks order a delivered, an event cancels b, and d has an unknown customer."""
    return write_archive(
        tmp_path_factory.mktemp("shop"),
        raw_orders=[
            record(FIRST, **order("a", "shipped")),
            record(
                SECOND, **order("a", "Delivered", order_approved_at="2024-01-04 18:00")
            ),
            record(FIRST, **order("b")),
            record(
                SECOND,
                **order(
                    "d", purchased="2024-02-29T23:30:00-01:00", customer_id="stranger"
                )
            ),
            record(SECOND, **order("e", purchased="n/a")),
        ],
        order_events=[make_message(0, "2024-01-20", order("b", "canceled"))],
        raw_customers=[
            record(FIRST, customer_id="c", customer_unique_id="u", customer_state="AA"),
            record(
                SECOND, customer_id="c", customer_unique_id="v", customer_state=" BB "
            ),
        ],
        raw_products=[
            record(FIRST, product_id="ball", product_category_name="toys"),
            record(SECOND, product_id="ball", product_category_name=None),
        ],
        raw_order_items=[
            line(FIRST, "a", "1", "ball", "10.10", "1.50"),
            line(FIRST, "a", "1", "ball", "10.10", "1.50"),
            line(FIRST, "a", "2", "ball", "20.20", "-0.25"),
            line(SECOND, "a", "2", "ball", "0.00"),
            line(FIRST, "b", "1", "ball", "100.00"),
            line(SECOND, "d", "1", "unlisted", "5.00"),
        ],
        raw_order_payments=[
            make_payment("a", "1", "voucher", "0.01"),
            make_payment("a", "2", "voucher", "0.02"),
            make_payment("b", "1", "boleto", "100.00"),
        ],
    )


EXPECTED = {
    "gold_revenue_by_category": [
        ("toys", 2, 30.30, 1.25),
        ("uncategorized", 1, 5.0, None),
    ],
    "gold_revenue_by_region": [("BB", 2, 30.30)],
    "gold_monthly_trends": [(2024, 1, 2, 30.30), (2024, 3, 1, 5.0)],
    "gold_payment_breakdown": [("voucher", 2, 0.03, 0.02)],
    "region_revenue_as_of_purchase": [("AA", 2, 30.30, 2)],
    "first_arrival_revenue_gap": [
        (2024, 1, 0, 0.0, 2, 30.30, 30.30),
        (2024, 3, 1, 5.0, 1, 5.0, 0.0),
    ],
    "order_payment_reconciliation": [
        ("a", 3155, 3, -3152, "underpaid"),
        ("d", 500, 0, -500, "unpaid"),
    ],
    "order_timeline_check": [("a", "approved_before_purchased", 6.0)],
    "lost_key_report": [
        ("orders", "e", None, 1, at(SECOND), "valid_purchase_timestamp")
    ],
    "late_order_profile": [
        (date(2024, 1, 1), 0, 1, 0.25),
        (date(2024, 1, 1), 1, 2, 0.75),
        (date(2024, 1, 1), 2, 1, 1.0),
        (date(2024, 3, 1), 0, 1, 1.0),
    ],
    "layer_row_counts": [
        ("orders", 6, 1, 2, 3, 2),
        ("customers", 2, 0, 1, 1, 2),
        ("order_items", 6, 1, 1, 4, 2),
        ("order_payments", 3, 0, 0, 3, 1),
        ("products", 2, 1, 0, 1, 1),
    ],
    "customer_history": [
        ("c", "u", None, None, "AA", None, at(FIRST), at(SECOND), False),
        ("c", "v", None, None, "BB", None, at(SECOND), None, True),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, shop, name):
    assert_rows(queries()[name](spark, shop), EXPECTED[name])


def test_batch_branch_ignores_events_and_rejects_no_order_items(spark, shop, tmp_path):
    """Order b stays delivered, "ball" is uncategorized, a zero-price item is kept, and customer c has two rows."""
    branch = BatchBranch(spark, tmp_path)
    branch.run(Archive(spark, shop))
    assert_rows(
        branch.gold_overview(),
        [
            ("gold_revenue_by_category", "uncategorized", 4, 115.10, 1.50, None),
            ("gold_revenue_by_region", "AA", 3, 110.10, None, None),
            ("gold_revenue_by_region", " BB ", 3, 110.10, None, None),
            ("gold_monthly_trends", "2024-01", 3, 110.10, None, None),
            ("gold_monthly_trends", "2024-03", 1, 5.0, None, None),
            ("gold_payment_breakdown", "voucher", 2, 0.03, None, 0.02),
            ("gold_payment_breakdown", "boleto", 1, 100.0, None, 100.0),
        ],
    )
