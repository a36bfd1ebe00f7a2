"""Tests for ingesting the live sources into the archive."""

import shutil

from cartlake.cli import main
from cartlake.datasets import ALL_DATASETS, ORDER_ITEMS, ORDERS, SOURCE_FILE
from cartlake.plans.archiving import update_archive
from cartlake.sources.archive import Archive
from cartlake.sources.inbox import InboxFolder
from cartlake.sources.landing import LandingFolder
from cartlake.sqlcheck import statement
from cartlake.streaming.queries import stream_silver_orders
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    land_tables,
    order,
    record,
    collect_rows,
    write_archive,
    write_csv,
)


def test_live_sources_round_trip_through_archive_exactly_once(
    spark, awkward_dir, tmp_path
):
    tables = make_edge_case_tables()
    original = Archive(spark, awkward_dir)
    uploads = {
        row["file_name"]: row["file_text"]
        for row in tables["inbox_files"]
        if row["file_text"]
    }
    (tmp_path / "inbox").mkdir()
    for name, text in uploads.items():
        (tmp_path / "inbox" / name).write_bytes(text.encode())
    landing = LandingFolder(spark, land_tables(tmp_path / "landing", tables))
    sources = (landing, original, InboxFolder(spark, str(tmp_path / "inbox")))

    archive = Archive(spark, str(tmp_path / "archive"))
    # A failed task may leave an orphan file that its batch never committed.
    orphan_dir = write_archive(
        tmp_path / "stray", raw_orders=[record(**order("never committed"))]
    )
    shutil.copytree(
        f"{orphan_dir}/raw_orders.parquet",
        tmp_path / "archive/flows/raw_orders/staged/v0000000000-0-snapshot",
    )
    assert update_archive(archive, *sources)["raw_orders"] == len(tables["raw_orders"])
    assert set(update_archive(archive, *sources).values()) == {0}

    for dataset in ALL_DATASETS:
        assert_rows(
            archive.rows(dataset).drop(SOURCE_FILE),
            collect_rows(original.rows(dataset).drop(SOURCE_FILE)),
        )
    assert_rows(archive.messages(), collect_rows(original.messages()))
    assert_rows(archive.uploads().select("file_name", "file_text"), uploads.items())
    assert_matches_sql(
        stream_silver_orders(spark, archive.folder),
        statement("stream_silver_orders"),
        awkward_dir,
    )


def test_cli_archives_queries_and_backfills_without_kafka_topic(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr("cartlake.cli.build_session", lambda master: spark)
    write_csv(tmp_path / "landing", "orders_dataset.csv", ORDERS, [order("a")])
    write_csv(
        tmp_path / "landing",
        "order_items_dataset.csv",
        ORDER_ITEMS,
        [{"order_id": "a", "price": "5"}],
    )
    archive_dir = str(tmp_path / "archive")
    main(["archive", "--landing", str(tmp_path / "landing"), "--archive", archive_dir])
    main(["query", "gold_monthly_trends", "--archive", archive_dir])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "raw_orders:1newrows" in stdout and "|2024|1|1|5.0|" in stdout

    backfill_args = [
        "stream",
        "--from-archive",
        archive_dir,
        "--output",
        str(tmp_path / "tables"),
    ]
    main([*backfill_args, "--silver-only"])
    assert "order_items: 1 new rows" in capsys.readouterr().out
    main(backfill_args)
    assert "|gold|monthly_trends|1|" in capsys.readouterr().out.replace(" ", "")
