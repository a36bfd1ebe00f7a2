"""Tests for the batch branch, streaming branch and daily job: persisted tables, failures and reruns."""

import shutil
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.sql.functions import isnotnull

from cartlake.analytics.queries import revenue_cube
from cartlake.cli import main
from cartlake.datasets import (
    ALL_DATASETS,
    CORE_DATASETS,
    CUSTOMERS,
    INGESTION_TIME,
    ORDER_ITEMS,
    ORDERS,
    PAYLOAD,
)
from cartlake.layers.gold import MONTHLY_TRENDS
from cartlake.layers.silver import Silver
from cartlake.layers.specs import BATCH_ORDERS
from cartlake.operators.expectations import ExpectationFailed
from cartlake.plans import queries
from cartlake.plans.batch import SILVER_TIME, BatchBranch
from cartlake.plans.branch import GOLD_TIME
from cartlake.plans.daily import DailyJob
from cartlake.plans.deliveries import CustomerChangeFeed, ValidatedOrderLoad, OrderMerge
from cartlake.plans.reporting import stored_silver
from cartlake.plans.restatement import MonthlyRestatement
from cartlake.plans.stream import StreamBranch
from cartlake.quality.loads import column_totals, file_totals
from cartlake.sources.archive import Archive
from cartlake.sources.landing import LandingFolder
from cartlake.sqlcheck import expand, statement
from cartlake.storage.tables import Table
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    executed_plan,
    land_tables,
    make_message,
    order,
    record,
    collect_rows,
    sql_rows,
    write_archive,
    write_csv,
)


def line(order_id: str, price: str, **fields: str) -> dict:
    return {"order_id": order_id, "order_item_id": "1", "price": price} | fields


@pytest.fixture(scope="module")
def daily(spark, awkward_dir, tmp_path_factory) -> DailyJob:
    """Run the daily job once over the edge-case archive, with its rows landed as real CSV files."""
    folder = tmp_path_factory.mktemp("daily")
    landing = LandingFolder(
        spark, land_tables(folder / "landing", make_edge_case_tables())
    )
    DailyJob(spark, folder / "tables").run(landing, Archive(spark, awkward_dir))
    return DailyJob(spark, folder / "tables")


@pytest.mark.parametrize("dataset", ALL_DATASETS, ids=lambda dataset: dataset.name)
def test_bronze_preserves_all_raw_values(daily, awkward_dir, dataset):
    bronze = (
        daily.batch.bronze(dataset)
        .where(isnotnull(INGESTION_TIME))
        .select(*dataset.columns)
    )
    assert_matches_sql(
        bronze,
        f"SELECT * EXCLUDE (file_name, file_time) FROM raw_{dataset.name}",
        awkward_dir,
    )


def test_daily_job_builds_both_branches(daily, awkward_dir):
    assert_matches_sql(
        daily.batch.silver(ORDERS), statement("batch_silver_orders"), awkward_dir
    )
    assert_matches_sql(
        daily.stream.gold_overview(), statement("stream_medallion_job"), awkward_dir
    )
    counts = daily.row_counts()
    assert counts.count() == 32
    assert_matches_sql(
        counts.where("branch = 'stream'").drop("branch"),
        statement("stream_table_sizes"),
        awkward_dir,
    )
    assert SILVER_TIME in daily.batch.silver_table(ORDERS).read().columns
    assert GOLD_TIME in daily.batch.gold(MONTHLY_TRENDS).columns


def test_streams_record_rule_counts_and_quarantine_rejected_rows(daily, awkward_dir):
    assert_matches_sql(
        daily.stream.rule_totals(), statement("expectation_report"), awkward_dir
    )
    rejected = daily.stream.silver_flow(ORDERS).quarantine.read()
    expected_sql = "SELECT entity_id AS order_id, broken_rules FROM expectation_quarantine WHERE dataset = 'orders'"
    assert_matches_sql(
        rejected.select("order_id", "broken_rules"), expand(expected_sql), awkward_dir
    )
    assert (b"timeout",) in collect_rows(rejected.select(PAYLOAD))
    assert ("n/a",) in collect_rows(rejected.select("order_purchase_timestamp"))


def test_tables_can_be_queried_through_registered_views(spark, daily, awkward_dir):
    daily.stream.register_views("live_")
    products = spark.sql("SELECT * FROM live_silver_products")
    assert_matches_sql(products, statement("stream_silver_products"), awkward_dir)


def test_reports_read_persisted_silver_instead_of_raw_data(
    spark, daily, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("cartlake.cli.build_session", lambda master: spark)
    tables_dir = daily.batch.root.removesuffix("/batch")
    cube = revenue_cube(spark, "nowhere", stored_silver(spark, f"{tables_dir}/stream"))
    assert_matches_sql(cube, statement("revenue_cube"), awkward_dir)
    assert "from_json" not in executed_plan(cube)

    main(
        [
            "report",
            "--tables",
            tables_dir,
            "--output",
            str(tmp_path),
            "--reports",
            "order_fact_table",
        ]
    )
    assert_matches_sql(
        Table(spark, tmp_path / "order_fact_table").read(),
        statement("order_fact_table"),
        awkward_dir,
    )
    main(
        [
            "query",
            "installment_schedule",
            "--tables",
            tables_dir,
            "--save",
            str(tmp_path / "due"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "due")),
        statement("installment_schedule"),
        awkward_dir,
    )
    with pytest.raises(FileNotFoundError):
        stored_silver(spark, str(tmp_path))


def test_catalog_tables_reflect_each_run_and_later_updates(spark, tmp_path):
    folder = write_archive(tmp_path / "archive", **make_edge_case_tables())
    tables_dir = str(tmp_path / "tables")
    counts = queries.catalog_named_tables(
        spark, folder, tables_dir, "shop", first_close=at("2024-10-01")
    )
    pivoted = (
        counts.where("branch = 'stream'")
        .groupBy("layer", "dataset")
        .pivot("run_no", [1, 2])
        .sum("row_count")
    )
    assert_rows(
        pivoted,
        sql_rows(
            "SELECT layer, dataset, rows_before, rows_after FROM stream_full_refresh",
            folder,
        ),
    )
    expected_sql = "SELECT count(*) + count(*) FILTER (in_utc(file_time) < '2024-10-01') FROM raw_sellers"
    assert_rows(
        spark.sql("SELECT count(*) FROM shop_bronze.sellers"),
        sql_rows(expected_sql, folder),
    )
    gold_counts = counts.where(
        "run_no = 2 AND table_name = 'shop_stream.gold_monthly_trends'"
    ).select("gold_count")
    assert_rows(gold_counts, sql_rows("SELECT count(*) FROM delivered_items", folder))
    silver_orders = spark.table("shop_silver.orders").select(
        *BATCH_ORDERS.published_columns
    )
    assert_matches_sql(silver_orders, statement("batch_silver_orders"), folder)

    new_data = {
        name: rows
        for name, rows in make_edge_case_tables(seed=2).items()
        if name.startswith("raw_")
    }
    archive = Archive(spark, write_archive(tmp_path / "archive", **new_data))
    DailyJob(spark, tables_dir, database="shop").stream.update_silver(archive, archive)
    for dataset in CORE_DATASETS:
        catalog_table = spark.table(f"shop_stream.silver_{dataset.name}")
        assert_matches_sql(
            catalog_table, statement(f"stream_silver_{dataset.name}"), folder
        )


def test_failed_task_blocks_only_downstream_tasks_and_can_be_rerun_alone(
    spark, tmp_path, monkeypatch
):
    tables = {
        "raw_orders": [record(**order("a"))],
        "raw_order_items": [record(**line("a", "5"))],
    }
    archive = Archive(spark, write_archive(tmp_path / "archive", **tables))
    job = DailyJob(spark, tmp_path / "tables")

    def raise_capacity_error() -> None:
        raise RuntimeError("out of capacity")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="out of capacity\nin task batch_silver"
    ):
        patch.setattr(job.batch, "build_silver", raise_capacity_error)
        job.run(archive, archive)
    assert job.stream.is_built() and not job.batch.is_built()

    job.run(archive, archive, tasks=["batch_silver"])
    assert job.row_counts().count() == 28
    job.run(archive, archive, tasks=["batch_gold"])
    assert job.batch.bronze(ORDERS).count() == 1
    assert_rows(job.batch.gold(MONTHLY_TRENDS).drop(GOLD_TIME), [(2024, 1, 1, 5.0)])


@dataclass(frozen=True)
class FailingCustomersSource(Archive):
    def rows(self, dataset):
        if dataset == CUSTOMERS:
            raise OSError("customers are unreachable")
        return super().rows(dataset)


def test_repeated_ingest_appends_and_failed_ingest_commits_nothing(spark, tmp_path):
    folder = write_archive(
        tmp_path / "archive", raw_orders=[record(order_id="é ", order_status="")]
    )
    branch = BatchBranch(spark, tmp_path / "tables")
    datasets = [ORDERS, CUSTOMERS]
    branch.ingest(Archive(spark, folder), datasets)
    with pytest.raises(OSError, match="unreachable"):
        branch.ingest(FailingCustomersSource(spark, folder), datasets)
    branch.ingest(Archive(spark, folder), datasets)
    assert_rows(
        file_totals(branch.bronze, datasets),
        [("orders", "2024-02-01/export.csv", 2, 14, 4)],
    )
    assert_rows(
        column_totals(branch.bronze, datasets).where(
            "column_name IN ('order_id', 'order_status', 'customer_city')"
        ),
        [
            ("orders", "order_id", 2, 2, 4),
            ("orders", "order_status", 2, 0, 0),
            ("customers", "customer_city", 0, 0, 0),
        ],
    )


def test_strict_mode_fails_before_writing_invalid_batch(spark, tmp_path):
    archive = Archive(
        spark, write_archive(tmp_path / "archive", raw_orders=[record(**order("a"))])
    )
    strict = StreamBranch(spark, tmp_path / "tables", strict=True)
    strict.update_silver(archive, archive, [ORDERS])

    write_archive(
        tmp_path / "archive",
        raw_orders=[record(**order("b")), record(**order("c", purchased="n/a"))],
    )
    with pytest.raises(
        ExpectationFailed, match="1 rows break rule valid_purchase_timestamp"
    ):
        strict.update_silver(archive, archive, [ORDERS])
    assert_rows(strict.silver(ORDERS).select("order_id"), [("a",)])

    lenient = StreamBranch(spark, tmp_path / "tables")
    assert lenient.update_silver(archive, archive, [ORDERS]) == {"orders": 0}
    assert_rows(lenient.silver(ORDERS).select("order_id"), [("a",), ("b",)])


def test_full_refresh_is_atomic_and_incremental_updates_resume(spark, tmp_path):
    def write_source(name: str, *orders: dict) -> Archive:
        return Archive(
            spark,
            write_archive(
                tmp_path / name, raw_orders=[record(**fields) for fields in orders]
            ),
        )

    def open_branch(**options) -> StreamBranch:
        return StreamBranch(spark, tmp_path / "tables", **options)

    open_branch().update_silver(
        write_source("old", order("withdrawn")), datasets=[ORDERS]
    )
    with pytest.raises(ExpectationFailed):
        open_branch(strict=True).refresh(
            write_source("bad", order("b", purchased="n/a"))
        )
    assert_rows(open_branch().silver(ORDERS).select("order_id"), [("withdrawn",)])

    assert open_branch().refresh(write_source("new", order("a")))["orders"] == 1
    assert open_branch().update_silver(
        write_source("new", order("b")), datasets=[ORDERS]
    ) == {"orders": 1}
    assert_rows(open_branch().bronze(ORDERS).select("order_id"), [("a",), ("b",)])


def test_keep_first_mode_ignores_later_versions_of_every_dataset(spark, tmp_path):
    folder = write_archive(
        tmp_path / "archive",
        raw_orders=[
            record(**order("a")),
            record(**order("b", purchased="n/a")),
            record("2024-03-01", **order("b")),
        ],
        order_events=[make_message(0, "2024-04-01", order("a", "canceled"))],
        raw_order_items=[
            record(**line("a", "5")),
            record("2024-03-01", **line("a", "7")),
            record(**line("b", "9")),
        ],
    )
    branch = StreamBranch(spark, tmp_path / "tables", keep="first")
    branch.update(Archive(spark, folder), Archive(spark, folder))
    assert_rows(branch.gold(MONTHLY_TRENDS).drop(GOLD_TIME), [(2024, 1, 1, 5.0)])


def test_changing_dedup_mode_requires_full_refresh(spark, tmp_path):
    versions = [
        record(**order("a", "approved")),
        record("2024-03-01", **order("a", "shipped")),
    ]
    archive = Archive(spark, write_archive(tmp_path / "archive", raw_orders=versions))
    StreamBranch(spark, tmp_path / "tables", keep="first").update_orders(archive)

    branch = StreamBranch(spark, tmp_path / "tables")
    assert_rows(branch.silver(ORDERS).select("order_status"), [("approved",)])
    with pytest.raises(ValueError, match="refresh"):
        branch.update(archive)
    branch.refresh(archive)
    assert_rows(branch.silver(ORDERS).select("order_status"), [("shipped",)])
    assert_rows(branch.update_orders(archive), [(0, 2, 1, 0)])


def test_incremental_merge_matches_batch_silver_table(spark, awkward_dir, tmp_path):
    archive = Archive(spark, awkward_dir)
    merge = OrderMerge(spark, tmp_path)
    merge.load(archive.before(at("2024-07-01")).rows(ORDERS))
    merge.load(archive.rows(ORDERS))
    stored = merge.orders.read().select(*BATCH_ORDERS.published_columns)
    assert_matches_sql(stored, statement("batch_silver_orders"), awkward_dir)


def test_out_of_order_delivery_loads_without_overwriting_newer_rows(spark, tmp_path):
    merge = OrderMerge(spark, tmp_path / "merge")
    loader = ValidatedOrderLoad(spark, tmp_path / "gate")
    march = [record("2024-03-01", **order("a"))]
    february = [record(**order("a", "shipped")), record(**order("b", "shipped"))]
    for rows in (march, february, []):
        bronze = Archive(
            spark, write_archive(tmp_path / "archive", raw_orders=rows)
        ).rows(ORDERS)
        merge_report = merge.load(bronze)
        load_report = loader.load(bronze)

    assert_rows(
        merge.orders.read().select("order_id", "order_status"),
        [("a", "delivered"), ("b", "shipped")],
    )
    assert_rows(
        merge_report,
        [(at("2024-02-01"), 2, 0, 0, 0, 2), (at("2024-03-01"), 0, 1, 0, 0, 2)],
    )
    assert_rows(load_report.select("accepted_rows", "orders_after"), [(2, 2), (1, 2)])


def test_aborted_delivery_reports_failed_rule_and_is_not_loaded(spark, tmp_path):
    rows = [
        record(**order("a")),
        record(**order(None, purchased="n/a")),
        record("2024-03-01", **order("b")),
    ]
    loader = ValidatedOrderLoad(spark, tmp_path / "tables")
    report = loader.load(
        Archive(spark, write_archive(tmp_path / "archive", raw_orders=rows)).rows(
            ORDERS
        )
    )
    assert_rows(
        report.select("outcome", "broken_rule"),
        [("aborted", "valid_purchase_timestamp"), ("committed", None)],
    )
    assert_rows(loader.orders.read().select("order_id"), [("b",)])


def test_late_invalid_file_rolls_back_committed_delivery(spark, tmp_path):
    loader = ValidatedOrderLoad(spark, tmp_path / "tables")
    invalid = record(**order("c", purchased="n/a"), file_name="late.csv")
    for rows in (
        [
            record(**order("a")),
            record(**order("b")),
            record("2024-03-01", **order("a")),
        ],
        [invalid],
    ):
        report = loader.load(
            Archive(spark, write_archive(tmp_path / "archive", raw_orders=rows)).rows(
                ORDERS
            )
        )
    assert_rows(
        report.drop("file_time", "broken_rule"),
        [(3, 1, "aborted", 0, 0), (1, 0, "committed", 1, 1)],
    )
    assert_rows(loader.orders.read().select("order_id"), [("a",)])


def test_late_file_corrects_and_retracts_change_feed_entries(spark, tmp_path):
    feed = CustomerChangeFeed(spark, tmp_path / "tables")
    late_rows = [
        record(customer_id="a"),
        record("2024-03-01", customer_id="c", file_name="second.csv"),
    ]
    for rows in (
        [record("2024-03-01", customer_id="a"), record("2024-03-01", customer_id="b")],
        late_rows,
    ):
        entries = feed.load(
            Archive(
                spark, write_archive(tmp_path / "archive", raw_customers=rows)
            ).rows(CUSTOMERS)
        )
    inserts = [
        ("a", at("2024-02-01"), "insert"),
        ("b", at("2024-03-01"), "insert"),
        ("c", at("2024-03-01"), "insert"),
    ]
    assert_rows(entries.select("customer_id", "file_time", "change_type"), inserts)
    corrections = (
        feed.feed.read().where("load_no = 1").select("customer_id", "change_type")
    )
    assert_rows(corrections, [("a", "insert"), ("a", None), ("c", "insert")])


def test_restatement_adds_removes_and_updates_months_idempotently(spark, tmp_path):
    purchase_dates = {
        "same": "2024-01-05",
        "repriced": "2024-02-05",
        "moved": "2024-03-05",
    }
    folder = write_archive(
        tmp_path / "archive",
        raw_orders=[
            record(**order(order_id, purchased=day))
            for order_id, day in purchase_dates.items()
        ],
        order_events=[
            make_message(0, "2024-11-01", order("moved", purchased="2024-04-05"))
        ],
        raw_order_items=[
            *(record(**line(order_id, "5")) for order_id in purchase_dates),
            record("2024-11-01", **line("repriced", "4")),
        ],
    )
    changes = queries.gold_monthly_restatement(spark, folder, tmp_path / "tables")
    assert_rows(
        changes,
        [
            (2024, 2, "changed", 1, 5.0, 1, 4.0),
            (2024, 3, "removed", 1, 5.0, None, None),
            (2024, 4, "added", None, None, 1, 5.0),
        ],
    )
    restatement = MonthlyRestatement(spark, tmp_path / "tables")
    stored = restatement.table.read()
    assert_matches_sql(stored.drop(GOLD_TIME), statement("gold_monthly_trends"), folder)
    restatement.apply(changes)
    assert_rows(restatement.restate(Silver.from_archive(Archive(spark, folder))), [])
    assert_rows(restatement.table.read(), collect_rows(stored))


def test_gold_queries_return_sorted_rows(spark, awkward_dir):
    revenues = [
        row[2]
        for row in collect_rows(queries.gold_revenue_by_region(spark, awkward_dir))
    ]
    months = collect_rows(queries.gold_monthly_trends(spark, awkward_dir))
    assert revenues == sorted(revenues, reverse=True) and months == sorted(months)


def test_preview_returns_ten_rows_of_persisted_table(spark, awkward_dir, tmp_path):
    preview = collect_rows(queries.silver_orders_preview(spark, awkward_dir, tmp_path))
    assert len(set(preview)) == 10 and set(preview) <= set(
        collect_rows(BatchBranch(spark, tmp_path).silver(ORDERS))
    )


def test_order_versions_view_reflects_new_source_data(spark, tmp_path):
    queries.order_versions_view(
        spark, write_archive(tmp_path, raw_orders=[record(**order("a"))]), "versions"
    )
    assert_rows(spark.sql("SELECT origin FROM versions"), [("file",)])
    write_archive(
        tmp_path, order_events=[make_message(0, "2024-07-01", order("a", "lost"))]
    )
    assert_rows(
        spark.sql("SELECT origin, status_warning FROM versions"),
        [("file", False), ("topic", True)],
    )


@pytest.mark.parametrize("command", ["batch", "stream"])
def test_cli_runs_branch_when_some_datasets_have_no_files(
    spark, tmp_path, capsys, monkeypatch, command
):
    monkeypatch.setattr("cartlake.cli.build_session", lambda master: spark)
    write_csv(tmp_path / "landing", "orders_dataset.csv", ORDERS, [order("a")])
    write_csv(
        tmp_path / "landing", "order_items_dataset.csv", ORDER_ITEMS, [line("a", "5")]
    )
    main(
        [
            command,
            "--landing",
            str(tmp_path / "landing"),
            "--output",
            str(tmp_path / "tables"),
        ]
    )
    assert "|gold|monthly_trends|1|" in capsys.readouterr().out.replace(" ", "")
    branch = getattr(DailyJob(spark, tmp_path / "tables"), command)
    assert [branch.silver(dataset).count() for dataset in CORE_DATASETS] == [
        1,
        0,
        1,
        0,
        0,
    ]
    main(["totals", "--output", str(tmp_path / "tables"), "--branch", command])
    assert (
        "|order_items|order_items_dataset.csv|1|4|3|"
        in capsys.readouterr().out.replace(" ", "")
    )


def test_tables_remain_queryable_after_deleting_obsolete_paths(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr("cartlake.cli.build_session", lambda master: spark)
    landing_args = ["--landing", str(tmp_path / "landing")]
    output_args = ["--output", str(tmp_path / "tables")]
    for day in ("a", "b", "c"):
        write_csv(
            tmp_path / "landing", f"{day}_orders_dataset.csv", ORDERS, [order(day)]
        )
        write_csv(
            tmp_path / "landing",
            f"{day}_order_items_dataset.csv",
            ORDER_ITEMS,
            [line(day, "5")],
        )
        main(["daily", *landing_args, *output_args])
        main(["publish", *output_args, "--database", "default"])
    capsys.readouterr()

    main(["obsolete", *output_args])
    obsolete_paths = [
        Path(path.removeprefix("file:"))
        for path in capsys.readouterr().out.splitlines()
    ]
    assert {path.name for path in obsolete_paths} == {
        "v0000000000-0-snapshot",
        "generation-1",
        "generation-2",
    }
    for path in obsolete_paths:
        shutil.rmtree(tmp_path / path.relative_to(tmp_path))

    assert DailyJob(spark, tmp_path / "tables").row_counts().count() == 32
    for branch in ("batch", "stream"):
        main(
            [
                "sql",
                *output_args,
                f"SELECT total_orders, total_revenue FROM {branch}_gold_monthly_trends",
            ]
        )
        assert "|3|15.0|" in capsys.readouterr().out.replace(" ", "")
        assert_rows(
            spark.table(f"default.{branch}_gold_monthly_trends").drop(GOLD_TIME),
            [(2024, 1, 3, 15.0)],
        )


def test_cli_lists_runs_and_saves_queries(
    spark, awkward_dir, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr("cartlake.cli.build_session", lambda master: spark)
    main(["list"])
    assert "topic_offset_gaps: Find the messages" in capsys.readouterr().out
    main(
        [
            "query",
            "topic_offset_gaps",
            "--archive",
            awkward_dir,
            "--save",
            str(tmp_path / "gaps"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "gaps")),
        statement("topic_offset_gaps"),
        awkward_dir,
    )
    with pytest.raises(SystemExit):
        main(
            [
                "query",
                "topic_offset_gaps",
                "--archive",
                awkward_dir,
                "--output",
                str(tmp_path),
            ]
        )
