"""The reporting task keeps shuffle volume low and stores IDs in their original format. All IDs are synthetic."""

from cartlake.plans.reporting import REPORTS, build_reports, stored_silver
from cartlake.session import parallel_map
from cartlake.storage.tables import Table
from tests.support import assert_rows, collect_rows
from tests.test_moved_bytes import (
    SALE_COUNT,
    measure_shuffle_bytes,
    build_silver_tables,
)


def test_shared_join_and_packed_ids_reduce_shuffle_without_changing_reports(
    spark, settings, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    build_silver_tables(spark, tmp_path)
    tables_dir = f"{tmp_path}/tables"
    reports_dir = f"{tmp_path}/reports"
    silver = stored_silver(spark, tables_dir)
    expected = {}

    def build_standalone_report(name: str) -> None:
        expected[name] = collect_rows(REPORTS[name].build(silver))

    baseline_bytes = measure_shuffle_bytes(
        spark, lambda: parallel_map(spark, build_standalone_report, REPORTS)
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: build_reports(spark, tables_dir, reports_dir)
        )
        < 0.75 * baseline_bytes
    )
    for name, rows in expected.items():
        assert rows, name
        assert_rows(Table(spark, f"{reports_dir}/{name}").read(), rows)
