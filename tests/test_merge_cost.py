"""Merges into batch silver keep shuffle volume low, even when files are reloaded. All IDs are synthetic."""

import random

from cartlake.datasets import ORDER_ITEMS
from cartlake.layers.bronze import drop_duplicate_loads
from cartlake.operators.keyed import upsert_replace
from cartlake.plans import queries
from cartlake.plans.batch import BatchBranch
from cartlake.sources.archive import Archive
from cartlake.sqlcheck import statement
from cartlake.storage.scratch import Scratch
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    record,
    collect_rows,
    write_archive,
)
from tests.test_moved_bytes import hex_id, line, measure_shuffle_bytes


def test_merging_reloaded_files_shuffles_only_keys(spark, tmp_path):
    items = [line(n) for n in range(60_000)]
    archive = Archive(spark, write_archive(tmp_path / "archive", raw_order_items=items))
    branch = BatchBranch(spark, tmp_path / "tables")
    branch.load(archive, ORDER_ITEMS)
    write_archive(
        tmp_path / "archive",
        raw_order_items=[line(7) | record("2024-03-01", price="4")],
    )
    assert (
        measure_shuffle_bytes(spark, lambda: branch.load(archive, ORDER_ITEMS))
        < len(items) * 70
    )
    assert branch.bronze(ORDER_ITEMS).count() == 2 * len(items) + 1
    assert_rows(
        branch.silver(ORDER_ITEMS).groupBy("price").count(),
        [(5.0, len(items) - 1), (4.0, 1)],
    )


def test_changed_file_with_same_name_and_timestamp_is_not_a_duplicate_load(
    spark, tmp_path
):
    branch = BatchBranch(spark, tmp_path / "tables")
    for day, fields in enumerate(
        [{"price": "5"}, {"price": "5"}, {"freight_value": "5"}, {"price": "6"}]
    ):
        archive = write_archive(
            tmp_path / f"day-{day}", raw_order_items=[record(**fields)]
        )
        branch.ingest(Archive(spark, archive), [ORDER_ITEMS])
    with Scratch(spark, "reloads") as scratch:
        deduped_df = drop_duplicate_loads(
            branch.bronze(ORDER_ITEMS), ORDER_ITEMS, scratch
        )
        assert_rows(
            deduped_df.select("price", "freight_value"),
            [("5", None), (None, "5"), ("6", None)],
        )


def test_bitmap_prefilter_does_not_change_upsert_results(spark, monkeypatch):
    monkeypatch.setattr("cartlake.operators.joins.BITMAP_ROWS", 1)
    rng = random.Random(3)
    ids = [None, *map(str, range(20)), *map(hex_id, range(20))]
    parts = [None, *range(12)]

    def make_versions_df():
        rows = [
            (rng.choice(ids), rng.choice(parts), rng.choice([0, 1, None]), rng.random())
            for _ in range(500)
        ]
        return make_df(spark, rows, "id string, part int, sequence int, value double")

    upsert_args = make_versions_df(), make_versions_df(), ["id", "part"], ["sequence"]
    assert_rows(
        upsert_replace(*upsert_args, sieve=True),
        collect_rows(upsert_replace(*upsert_args)),
    )


def test_prefiltered_merge_keeps_null_keys_from_both_runs(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("cartlake.operators.keyed.SIEVE_ABOVE_ROWS", 0)
    merged_df = queries.batch_silver_customers(spark, awkward_dir)
    assert_matches_sql(merged_df, statement("batch_silver_customers"), awkward_dir)
