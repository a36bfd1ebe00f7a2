"""Test every query against its reference SQL on full archives, where available, and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cartlake import sqlcheck
from cartlake.catalog import queries
from tests.support import assert_matches_sql

QUERIES = queries()
EMPTY_INPUT_ROW_COUNTS = {
    "expectation_report": 14,
    "layer_row_counts": 5,
    "stream_full_refresh": 14,
}
EMPTY_INPUT_ROW_COUNTS |= {
    "customer_erasure": 1,
    "stored_silver_reports": 10,
    "catalog_named_tables": 64,
}
CASES = [
    *(
        (archive, name)
        for archive in ("sample", "awkward")
        for name in QUERIES
        if name in sqlcheck.names()
    ),
    *(("empty", name) for name in QUERIES),
]


@pytest.fixture(scope="module")
def outcomes(request, spark, data_root, awkward_dir, empty_dir):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    archive_dirs = {
        "sample": str(data_root / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }

    def run_case(archive: str, query_name: str) -> None:
        result_df = QUERIES[query_name](spark, archive_dirs[archive])
        if archive == "empty":
            assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(query_name, 0)
        else:
            assert_matches_sql(
                result_df, sqlcheck.statement(query_name), archive_dirs[archive]
            )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_case, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query(outcomes, case):
    outcomes[case].result()
