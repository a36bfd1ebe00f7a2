"""Tests that repairs, rollbacks and erasures produce the same tables as a full run over the corrected input."""

import json
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartlake.cli import main
from cartlake.datasets import CORE_DATASETS, CUSTOMERS, ORDERS
from cartlake.layers.specs import STREAM_SPECS
from cartlake.plans import queries
from cartlake.plans.corrections import replay_repairs, roll_back_delivery
from cartlake.plans.erasure import erase_customers
from cartlake.plans.stream import StreamBranch
from cartlake.sources.archive import Archive
from cartlake.sqlcheck import statement
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    order,
    record,
    sql_rows,
    write_archive,
)


def assert_overview_matches_archive(branch: StreamBranch, archive_dir: str) -> None:
    for dataset in CORE_DATASETS:
        assert_matches_sql(
            branch.silver(dataset),
            statement(f"stream_silver_{dataset.name}"),
            archive_dir,
        )
    assert_matches_sql(
        branch.gold_overview(), statement("stream_medallion_job"), archive_dir
    )


def list_table_files(folder: Path) -> set[Path]:
    return {
        path for path in folder.rglob("part-*.parquet") if "erased" not in path.parts
    }


def read_stored_values(folder: Path, column: str) -> set:
    """Return a column's distinct values across all customer data files, including obsolete versions."""
    tables = (
        pq.ParquetFile(path).read()
        for path in list_table_files(folder)
        if "customers" in path.parts
    )
    return {
        value
        for table in tables
        if column in table.column_names
        for value in table[column].to_pylist()
    }


def build_repaired_archive(tables: dict[str, list[dict]], folder: Path) -> str:
    """Write an archive with the latest matching repair applied to each rejected row."""
    raw_names = [f"raw_{dataset.name}" for dataset in CORE_DATASETS]
    indexed = {
        name: [row | {"file_name": str(i)} for i, row in enumerate(tables[name])]
        for name in raw_names
    }
    rejected_sql = "SELECT dataset, source_file::INT, kafka_partition, kafka_offset FROM expectation_quarantine"
    messages = {
        (row["kafka_partition"], row["kafka_offset"]): row
        for row in tables["order_events"]
    }
    for name, row_index, *position in sql_rows(
        rejected_sql, write_archive(folder / "numbered", **tables | indexed)
    ):
        [columns] = [
            dataset.columns for dataset in CORE_DATASETS if dataset.name == name
        ]
        row = (
            messages[tuple(position)]
            if row_index is None
            else tables[f"raw_{name}"][row_index]
        )
        if row_index is None:
            match_key = dict(zip(("kafka_partition", "kafka_offset"), position))
        else:
            match_key = {
                "file_name": row["file_name"],
                "rejected_fields": [row.get(column) for column in columns],
            }
        if matches := [
            fix
            for fix in tables["row_repairs"]
            if (match_key | {"dataset": name}).items() <= fix.items()
        ]:
            latest = max(
                matches, key=lambda fix: (fix["repaired_at"], fix["repair_id"])
            )
            fields = dict.fromkeys(columns) | dict(
                zip(columns, latest["repaired_fields"] or [])
            )
            if row_index is None:
                row["kafka_value"] = json.dumps(fields).encode()
            else:
                tables[f"raw_{name}"][row_index] = row | fields
    return write_archive(folder / "repaired", **tables)


def test_repair_replay_matches_rebuild_and_is_idempotent(spark, awkward_dir, tmp_path):
    repaired = build_repaired_archive(make_edge_case_tables(), tmp_path)
    archive = Archive(spark, awkward_dir)
    before, after = (
        {r[:2]: r[2:] for r in sql_rows("FROM stream_medallion_job", d)}
        for d in (awkward_dir, repaired)
    )
    change_types = {
        (False, True): "added",
        (True, False): "removed",
        (True, True): "changed",
    }
    metrics = {
        key: [snapshot.get(key, [None] * 4) for snapshot in (before, after)]
        for key in before | after
    }
    expected = [
        (*key, change_types[key in before, key in after], *sum(zip(old, new), ()))
        for key, (old, new) in metrics.items()
        if old != new
    ]
    assert len(expected) > 5
    assert_rows(
        queries.quarantine_replay(spark, awkward_dir, tmp_path / "tables"), expected
    )

    branch = StreamBranch(spark, tmp_path / "tables")
    files = list_table_files(tmp_path / "tables")
    assert_overview_matches_archive(branch, repaired)
    counts = [
        (
            d.name,
            branch.bronze(d).count(),
            branch.silver_flow(d).quarantine.read().count(),
        )
        for d in CORE_DATASETS
    ]
    assert_rows(
        counts,
        sql_rows(
            "SELECT dataset, bronze_rows, rejected_rows FROM layer_row_counts", repaired
        ),
    )

    assert_rows(replay_repairs(branch, archive.repairs()), [])
    assert list_table_files(tmp_path / "tables") == files
    branch.refresh(archive, archive)
    assert_overview_matches_archive(branch, repaired)


def test_delivery_rollback_matches_rebuild_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    tables = make_edge_case_tables()
    day = date(2024, 12, 1)
    archive = Archive(spark, awkward_dir)
    raw = {
        f"raw_{d.name}": [
            r for r in tables[f"raw_{d.name}"] if r["file_time"].date() != day
        ]
        for d in CORE_DATASETS
    }
    filtered_dir = write_archive(tmp_path / "without", **tables | raw)
    expected = []
    for dataset, spec in STREAM_SPECS.items():
        silver = (
            sql_rows(f"FROM stream_silver_{dataset.name}", folder)
            for folder in (awkward_dir, filtered_dir)
        )
        before, after = (
            {(*row[: len(spec.keys)], None)[:2]: row for row in rows} for rows in silver
        )
        for key, row in before.items():
            if key not in after:
                expected.append((dataset.name, *key, "removed", None))
            elif changed := [
                name
                for name, old, new in zip(spec.published_columns, row, after[key])
                if old != new
            ]:
                expected.append((dataset.name, *key, "reverted", ",".join(changed)))
    assert {row[3] for row in expected} == {"removed", "reverted"}
    assert_rows(
        queries.delivery_rollback(spark, awkward_dir, tmp_path / "tables", day),
        expected,
    )

    branch = StreamBranch(spark, tmp_path / "tables")
    files = list_table_files(tmp_path / "tables")
    assert_overview_matches_archive(branch, filtered_dir)
    assert_rows(roll_back_delivery(branch, day), [])
    assert list_table_files(tmp_path / "tables") == files
    branch.refresh(archive, archive)
    assert_overview_matches_archive(branch, filtered_dir)
    assert branch.bronze(CUSTOMERS).count() == len(tables["raw_customers"])


def test_customer_erasure_matches_rebuild_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    tables = make_edge_case_tables()
    archive = Archive(spark, awkward_dir)
    unique_ids = {
        request["customer_unique_id"] for request in tables["erasure_requests"]
    } - {None}
    keys = [
        (row.get("customer_unique_id"), row.get("customer_id"))
        for row in tables["raw_customers"]
    ]
    customer_ids = {
        customer_id for unique_id, customer_id in keys if unique_id in unique_ids
    } - {None}
    retained = [
        r
        for r, k in zip(tables["raw_customers"], keys)
        if k[0] not in unique_ids and k[1] not in customer_ids
    ]
    filtered_dir = write_archive(
        tmp_path / "without", **tables | {"raw_customers": retained}
    )

    def assert_erased(branch: StreamBranch) -> None:
        assert_overview_matches_archive(branch, filtered_dir)
        assert_matches_sql(
            branch.customer_feed().result(),
            statement("customer_change_feed"),
            filtered_dir,
        )
        assert branch.bronze(CUSTOMERS).count() == len(retained)
        for column in ("customer_id", "customer_unique_id"):
            assert read_stored_values(tmp_path / "tables", column) == {
                row.get(column) for row in retained
            }

    queries.customer_erasure(spark, awkward_dir, tmp_path / "tables")
    branch = StreamBranch(spark, tmp_path / "tables")
    files = list_table_files(tmp_path / "tables")
    assert_erased(branch)
    assert_rows(
        erase_customers(branch, archive.erasure_requests()),
        [(u, 0, 0, 0, 0, 0) for u in (*unique_ids, None)],
    )
    assert list_table_files(tmp_path / "tables") == files
    branch.refresh(archive, archive)
    assert_erased(branch)


def test_cli_corrections_to_existing_tables_persist_after_streams_resume(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr("cartlake.cli.build_session", lambda master: spark)
    invalid = record(**order("a", "approved", purchased="n/a"))
    repair = {
        "dataset": "orders",
        "file_name": invalid["file_name"],
        "repaired_at": at("2024-04-01"),
    }
    repair |= {
        "rejected_fields": list(map(invalid.get, ORDERS.columns)),
        "repaired_fields": list(order("a").values()),
    }
    archive_dir = write_archive(
        tmp_path / "archive",
        raw_orders=[invalid, record("2024-03-01", **order("a", "canceled"))],
        raw_customers=[
            record(customer_id=name, customer_unique_id=name) for name in "cd"
        ],
        row_repairs=[repair],
        erasure_requests=[{"customer_unique_id": "c"}],
    )
    output_args = ["--output", str(tmp_path / "tables"), "--database", "corrected"]
    main(["stream", "--from-archive", archive_dir, *output_args])
    monkeypatch.setattr("cartlake.storage.files._claimed", set())

    main(["replay", *output_args, "--repairs", f"{archive_dir}/row_repairs.parquet"])
    assert_rows(
        spark.sql("SELECT order_status FROM corrected_stream.silver_orders"),
        [("canceled",)],
    )
    main(["withdraw", *output_args, "--day", "2024-03-01"])
    main(
        ["erase", *output_args, "--requests", f"{archive_dir}/erasure_requests.parquet"]
    )
    [obsolete_path] = [
        p
        for p in StreamBranch(spark, tmp_path / "tables/stream").obsolete_paths()
        if "customers" in p
    ]
    assert obsolete_path in caplog.text and "c" in read_stored_values(
        tmp_path / "tables", "customer_id"
    )
    shutil.rmtree(
        tmp_path / Path(obsolete_path.removeprefix("file:")).relative_to(tmp_path)
    )

    new_orders = [
        record("2024-03-01", **order("a", "lost")),
        record("2024-05-01", **order("b", "shipped")),
    ]
    new_customers = [
        record(customer_id="c"),
        record(customer_id="e"),
        record(customer_id="f", customer_unique_id="c"),
    ]
    write_archive(
        tmp_path / "archive", raw_orders=new_orders, raw_customers=new_customers
    )
    main(["stream", "--from-archive", archive_dir, *output_args])
    assert_rows(
        spark.sql("SELECT order_status FROM corrected_stream.silver_orders"),
        [("delivered",), ("shipped",)],
    )
    assert_rows(
        spark.sql("SELECT customer_id FROM corrected_stream.bronze_customers"),
        [("d",), ("e",)],
    )
    assert read_stored_values(tmp_path / "tables", "customer_id") == {"d", "e"}


def test_rollback_is_rejected_in_keep_first_mode(spark, empty_dir, tmp_path):
    branch = StreamBranch(spark, tmp_path, keep="first")
    branch.update_orders(Archive(spark, empty_dir))
    with pytest.raises(ValueError, match="latest version"):
        roll_back_delivery(branch, date(2024, 1, 1))
    assert not (tmp_path / "withdrawn").exists()
