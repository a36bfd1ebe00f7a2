"""Tests that incremental updates need little I/O after a large initial load, and that skewed joins span many tasks."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from cartlake.operators.joins import find_skewed_keys, tiled_join
from cartlake.plans.stream import StreamBranch
from cartlake.sources.archive import Archive
from cartlake.storage.tables import Table, batch_key_filter
from cartlake.streaming import queries
from tests.support import (
    assert_rows,
    make_df,
    make_message,
    order,
    record,
    write_archive,
)

ORDER_COUNT = 30_000


def count_stored_rows(directory: Path) -> int:
    return sum(
        pq.read_metadata(path).num_rows for path in directory.rglob("part-*.parquet")
    )


def total_shuffle_write_bytes(spark) -> int:
    """Return the cumulative shuffle bytes written by all tasks."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def shop(archive_dir: Path) -> str:
    ids = [f"{number:032x}"[::-1] for number in range(ORDER_COUNT)]
    return write_archive(
        archive_dir,
        order_events=[
            make_message(n, "2024-07-01", order(i, "shipped", customer_id=i))
            for n, i in enumerate(ids)
        ],
        raw_order_items=[record(order_id=i, price="5") for i in ids],
        raw_customers=[record(customer_id=i) for i in ids],
    )


def medallion(spark, archive: str, output_dir: str) -> None:
    StreamBranch(spark, output_dir).update_silver(
        Archive(spark, archive), Archive(spark, archive)
    )


@pytest.mark.parametrize(
    "flow",
    [
        medallion,
        queries.stream_customer_sessions,
        queries.stream_stalled_orders,
        queries.stream_live_region_revenue,
    ],
)
def test_single_message_update_has_minimal_shuffle_and_writes(
    spark, settings, tmp_path, flow
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    flow(spark, shop(tmp_path / "archive"), str(tmp_path / "tables"))
    rows_before = count_stored_rows(tmp_path / "tables")
    shuffle_bytes_before = total_shuffle_write_bytes(spark)

    new_events = [
        make_message(
            ORDER_COUNT,
            "2024-07-02",
            order("0" * 32, purchased="2024-01-06", customer_id="0" * 32),
        )
    ]
    flow(
        spark,
        write_archive(tmp_path / "archive", order_events=new_events),
        str(tmp_path / "tables"),
    )
    assert 0 < count_stored_rows(tmp_path / "tables") - rows_before < 10
    assert total_shuffle_write_bytes(spark) - shuffle_bytes_before < 20_000


def test_gold_rebuild_does_not_write_silver_snapshot(spark, tmp_path):
    branch = StreamBranch(spark, tmp_path / "tables")
    archive = Archive(spark, shop(tmp_path / "archive"))
    branch.update_silver(archive, archive)
    rows_before = count_stored_rows(tmp_path / "tables")
    write_archive(tmp_path / "archive", raw_orders=[record(**order("new"))])
    branch.update(archive, archive)
    assert count_stored_rows(tmp_path / "tables") - rows_before < 10


def test_unchanged_customer_sessions_are_not_rewritten(spark, tmp_path):
    for days in (range(1, 28), [28]):
        events = [
            make_message(
                day, "2024-07-01", order(str(day), purchased=f"2024-01-{day:02}")
            )
            for day in days
        ]
        archive_dir = write_archive(tmp_path / "archive", order_events=events)
        sessions_df = queries.stream_customer_sessions(
            spark, archive_dir, tmp_path / "tables"
        )
    assert sessions_df.count() == count_stored_rows(tmp_path / "tables/sessions") == 28


def test_key_filter_skips_parquet_pages_in_clustered_table(spark, tmp_path):
    table = Table(spark, tmp_path, cluster_by=["id"])
    table.append(spark.range(200_000))
    filtered_df = table.read(
        only=batch_key_filter(make_df(spark, [(7,), (70_000,)], "id long"), "id")
    )
    assert sorted(filtered_df.collect()) == [(7,), (70_000,)]

    def count_scanned_rows(plan) -> int:
        if plan.nodeName().startswith("Scan parquet"):
            return plan.metrics().apply("numOutputRows").value()
        if "QueryStage" in plan.nodeName():
            return count_scanned_rows(plan.plan())
        return sum(
            count_scanned_rows(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    assert (
        0
        < count_scanned_rows(
            filtered_df._jdf.queryExecution().executedPlan().executedPlan()
        )
        <= 5_000
    )
    assert (
        table.read(only=batch_key_filter(spark.range(0, 200_000, 100), "id")).count()
        == 2_000
    )


def test_tiled_join_distributes_skewed_key_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("cartlake.operators.joins.TILE_ROWS", 10)
    left_df = spark.range(130).selectExpr(
        "if(id < 120, 0, id) AS key", "least(id, 20) AS line"
    )
    right_df = spark.range(100).selectExpr(
        "if(id < 90, 0, id + 35) AS key", "id AS message"
    )
    joined_df = tiled_join(
        left_df, right_df, ["key"], find_skewed_keys(left_df, right_df, ["key"])
    )
    assert_rows(joined_df, map(tuple, left_df.join(right_df, "key").collect()))
    partition_counts_df = (
        joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 120 * 90 / 4
