"""Tests for streaming output between micro-batches: alerts, retractions and deduplication state expiry."""

from datetime import date, timedelta
from itertools import count

import pytest

from cartlake.sources.archive import Archive
from cartlake.storage.tables import Table
from cartlake.streaming import queries
from cartlake.streaming.dedup import store_unique_orders, deduplicate_orders_within
from cartlake.streaming.runner import run_available
from tests.support import assert_rows, at, make_message, order, record, write_archive


@pytest.fixture
def send(spark, tmp_path):
    """Provide a helper that appends (time, payload) messages to the topic, resumes a flow and returns its table."""
    offsets = count()

    def append_and_resume(flow, *batch: tuple[str, dict | bytes]):
        events = [
            make_message(offset, time, payload, offset % 2)
            for (time, payload), offset in zip(batch, offsets)
        ]
        return flow(
            spark,
            write_archive(tmp_path / "archive", order_events=events),
            str(tmp_path / "tables"),
        )

    return append_and_resume


def test_stall_alert_fires_on_event_time_and_is_retracted_by_late_message(send):
    flow = queries.stream_stalled_orders
    other_order = order("other")
    assert_rows(
        send(flow, ("2024-07-01", order("a", "shipped")), ("2024-07-15", other_order)),
        [],
    )
    assert_rows(
        send(flow, ("2024-07-15 00:00:01", b"")),
        [("a", at("2024-07-01"), "shipped", None)],
    )
    assert_rows(
        send(flow, ("2024-07-20", order("a"))),
        [("a", at("2024-07-01"), "shipped", at("2024-07-20"))],
    )
    assert_rows(send(flow, ("2024-07-10", order("a", "shipped"))), [])


def test_quality_alert_is_retracted_by_late_valid_messages(send):
    flow = queries.stream_quality_alerts
    valid = ("2024-07-01", order("a"))
    assert_rows(
        send(flow, ("2024-07-01", b""), *[valid] * 8).select(
            "bad_count", "message_count"
        ),
        [(1, 9)] * 4,
    )
    assert_rows(send(flow, valid), [])


def test_live_revenue_retracts_previous_contribution_after_order_items_change(
    send, tmp_path
):
    item = {"order_id": "a", "order_item_id": "1"}
    write_archive(tmp_path / "archive", raw_order_items=[record(**item, price="5")])
    write_archive(tmp_path / "archive", raw_customers=[record(customer_id="c")])
    flow = queries.stream_live_region_revenue
    assert_rows(
        send(flow, ("2024-07-01", order("a"))), [(None, date(2024, 1, 1), 1, 1, 5.0)]
    )

    write_archive(
        tmp_path / "archive", raw_order_items=[record("2024-03-01", **item, price="7")]
    )
    assert_rows(
        send(flow, ("2024-07-02", order("a", purchased="2024-02-05"))),
        [(None, date(2024, 2, 1), 1, 1, 7.0)],
    )
    assert_rows(
        send(flow, ("2024-07-03", order("a", "canceled", purchased="2024-02-05"))), []
    )


def test_late_purchase_merges_two_sessions(send):
    def make_purchase(time: str) -> tuple[str, dict]:
        return "2024-07-02", order(time, purchased=f"2024-07-01 {time}")

    flow = queries.stream_customer_sessions
    assert (
        send(
            flow, make_purchase("07:00"), make_purchase("10:00"), make_purchase("11:00")
        ).count()
        == 3
    )
    assert_rows(
        send(flow, make_purchase("10:30"), make_purchase("11:00")).select(
            "session_end", "order_count"
        ),
        [(at("2024-07-01 07:00"), 1), (at("2024-07-01 11:00"), 3)],
    )


def through_state_store(messages, root, horizon):
    spark = messages.sparkSession
    deduped = deduplicate_orders_within(messages, horizon)
    run_available(
        spark,
        deduped.writeStream.format("parquet").option("path", f"{root}/table"),
        f"{root}/checkpoint",
    )
    return spark.read.parquet(f"{root}/table")


def test_watermark_dedup_keeps_earliest_message_and_one_state_row_per_recent_id(send):
    def dedup_and_read_state(spark, data_dir, output_dir):
        deduped = store_unique_orders(
            Archive(spark, data_dir).message_stream(), output_dir, timedelta(days=2)
        )
        assert deduped.where("order_status != 'first'").isEmpty()
        return Table(spark, f"{output_dir}/ids").read().select("order_id")

    def make_batch(month: int) -> list[tuple[str, dict]]:
        duplicates = [(f"2024-{month:02}-02", order(str(month), "repeat"))] * 300
        return [*duplicates, (f"2024-{month:02}-01", order(str(month), "first"))]

    assert_rows(send(dedup_and_read_state, *make_batch(1)), [("1",)])
    for month in range(2, 6):
        state_ids = send(dedup_and_read_state, *make_batch(month))
    assert state_ids.where("order_id IN ('1', '2')").isEmpty()


@pytest.mark.parametrize("store", [store_unique_orders, through_state_store])
def test_watermark_dedup_drops_duplicates_and_too_late_events_and_evicts_expired_ids(
    send, store
):
    def flow(spark, data_dir, output_dir):
        deduped = store(
            Archive(spark, data_dir).message_stream(), output_dir, timedelta(days=2)
        )
        return deduped.select("order_id", "order_status")

    first_batch = [*[("2024-07-01", order("a", "first"))] * 3, ("2024-07-01", b"")]
    assert_rows(send(flow, *first_batch), [("a", "first")])
    expected = [("a", "first"), ("b", "first")]
    assert_rows(
        send(
            flow,
            ("2024-07-02", order("a", "repeat")),
            ("2024-07-20", order("b", "first")),
        ),
        expected,
    )
    late_events = [
        ("2024-07-17", order("c", "too late")),
        ("2024-07-19", order("d", "a little late")),
    ]
    duplicates = [
        ("2024-07-21", order("a", "forgotten")),
        ("2024-07-21", order("b", "repeat")),
    ]
    assert_rows(
        send(flow, *late_events, *duplicates),
        [*expected, ("d", "a little late"), ("a", "forgotten")],
    )
