"""Test that streams and incremental loads resumed across interrupted runs match a single run over all the data."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from cartlake.catalog import queries
from cartlake.sqlcheck import statement
from tests.awkward import DELIVERY_TIMES, make_edge_case_tables
from tests.support import assert_matches_sql, write_archive

RUN_COUNT = 3


def at_random(rows: list[dict]) -> list[int]:
    rng = random.Random(2)
    return [rng.randrange(RUN_COUNT) for _ in rows]


def by_offset(rows: list[dict]) -> list[int]:
    return [index * RUN_COUNT // len(rows) for index in range(len(rows))]


def by_time(rows: list[dict]) -> list[int]:
    timestamps = [
        row.get("file_time") or row.get("kafka_timestamp") or DELIVERY_TIMES[0]
        for row in rows
    ]
    return [
        (timestamp >= DELIVERY_TIMES[2]) + (timestamp >= DELIVERY_TIMES[4])
        for timestamp in timestamps
    ]


def by_file(rows: list[dict]) -> list[int]:
    """Assign whole files to runs out of order, spreading each delivery's files across runs."""
    file_names = sorted({row.get("file_name") or "" for row in rows})
    return [-file_names.index(row.get("file_name") or "") % RUN_COUNT for row in rows]


CASES = [
    ("stream_bronze_order_events", at_random),
    ("stream_bronze_orders_fan_in", at_random),
    ("stream_silver_orders", at_random),
    ("stream_silver_order_items", at_random),
    ("stream_medallion_job", at_random),
    ("stream_hourly_status_counts", at_random),
    ("stream_quality_alerts", at_random),
    ("stream_retry_dedup", at_random),
    ("stream_stalled_orders", at_random),
    ("stream_stalled_orders", by_offset),
    ("stream_customer_sessions", at_random),
    ("stream_late_shipment_join", at_random),
    ("stream_live_region_revenue", at_random),
    ("stream_late_messages", by_offset),
    ("stream_orders_first_arrival", by_time),
    ("incremental_order_merge", by_time),
    ("fail_rule_gate", by_time),
    ("customer_change_feed", by_time),
    ("customer_history", by_time),
    ("incremental_order_merge", by_file),
    ("fail_rule_gate", by_file),
    ("customer_change_feed", by_file),
    ("customer_history", by_file),
    ("inbox_orders_ingest", at_random),
]
# These queries stream only the listed tables; their lookup tables are static from the first run.
STREAMED_TABLES = {"stream_live_region_revenue": {"order_events"}}


def simulate_crash_before_checkpoint(output_dir: Path) -> None:
    """Delete the latest commit markers to simulate a crash between writing tables and checkpointing progress."""
    for commit_log in output_dir.rglob("commits"):
        if commits := [entry for entry in commit_log.iterdir() if entry.name.isdigit()]:
            latest_commit = max(commits, key=lambda entry: int(entry.name))
            latest_commit.unlink()
            latest_commit.with_name(f".{latest_commit.name}.crc").unlink()
    for ledger in output_dir.rglob("ledger"):
        max(ledger.glob("*/_SUCCESS")).unlink()


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""

    def run_case(query_name: str, assign_runs, base_dir: Path) -> None:
        tables = make_edge_case_tables()
        streamed = STREAMED_TABLES.get(query_name, set(tables))
        runs = {
            table: assign_runs(rows) if table in streamed else [0] * len(rows)
            for table, rows in tables.items()
        }
        for run in range(RUN_COUNT):
            new_rows = {
                table: [row for row, n in zip(rows, runs[table]) if n == run]
                for table, rows in tables.items()
            }
            archive = write_archive(base_dir / "archive", **new_rows)
            result_df = queries()[query_name](
                spark, archive, output_dir=str(base_dir / "output")
            )
            if run < RUN_COUNT - 1:
                simulate_crash_before_checkpoint(base_dir / "output")
        assert_matches_sql(result_df, statement(query_name), archive)

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        case: pool.submit(run_case, *case, tmp_path_factory.mktemp("resume"))
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "case", CASES, ids=lambda case: f"{case[0]}-{case[1].__name__}"
)
def test_resumed_query_matches_reference_sql(outcomes, case):
    outcomes[case].result()
