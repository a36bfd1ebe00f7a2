"""Helpers for building small test inputs and comparing results."""

import csv
import json
import math
import os
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlake.datasets import ALL_DATASETS, Dataset
from cartlake.sqlcheck import expand

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_FILE_FIELDS = [("file_name", pa.string()), ("file_time", _TIMESTAMP_TYPE)]
ARCHIVE_SCHEMAS = {
    **{
        f"raw_{d.name}": pa.schema(
            [*((name, pa.string()) for name in d.columns), *_FILE_FIELDS]
        )
        for d in ALL_DATASETS
    },
    "order_events": pa.schema(
        [
            ("kafka_offset", pa.int64()),
            ("kafka_partition", pa.int64()),
            ("kafka_timestamp", _TIMESTAMP_TYPE),
            ("kafka_key", pa.string()),
            ("kafka_value", pa.binary()),
        ]
    ),
    "inbox_files": pa.schema([*_FILE_FIELDS, ("file_text", pa.string())]),
    "row_repairs": pa.schema(
        {
            **dict.fromkeys(
                ("repair_id", "kafka_partition", "kafka_offset"), pa.int64()
            ),
            **dict.fromkeys(("dataset", "file_name"), pa.string()),
            **dict.fromkeys(
                ("rejected_fields", "repaired_fields"), pa.list_(pa.string())
            ),
            "repaired_at": _TIMESTAMP_TYPE,
        }
    ),
    "erasure_requests": pa.schema(
        {"customer_unique_id": pa.string(), "requested_at": _TIMESTAMP_TYPE}
    ),
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def record(landed: str = "2024-02-01", **fields: str | None) -> dict:
    """Build a raw table row with source file metadata."""
    return {"file_name": f"{landed}/export.csv", "file_time": at(landed), **fields}


def order(
    order_id: str | None,
    status: str = "delivered",
    purchased: str = "2024-01-05",
    **fields: str | None,
) -> dict:
    """Build the fields of an order, with optional overrides."""
    defaults = {
        "order_id": order_id,
        "customer_id": "c",
        "order_status": status,
        "order_purchase_timestamp": purchased,
    }
    return defaults | fields


def make_message(
    offset: int, sent_at: str, payload: dict | bytes | None, partition: int = 0
) -> dict:
    """Build a Kafka message row for the order_events table."""
    value = json.dumps(payload).encode() if isinstance(payload, dict) else payload
    return {
        "kafka_offset": offset,
        "kafka_partition": partition,
        "kafka_timestamp": at(sent_at),
        "kafka_value": value,
    }


def write_archive(archive_dir: Path, **tables: Sequence[dict]) -> str:
    """Append one Parquet file to each given archive table, and create any other missing tables as empty."""
    for name, schema in ARCHIVE_SCHEMAS.items():
        table_dir = archive_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(
                pa.Table.from_pylist(list(tables.get(name, ())), schema), part_file
            )
    return str(archive_dir)


def write_csv(
    landing_dir: Path,
    name: str,
    dataset: Dataset,
    rows: Iterable[dict],
    landed: datetime | None = None,
) -> None:
    """Write a CSV file with a header row. Nulls become unquoted empty fields and empty strings are quoted."""
    path = landing_dir / name
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
        writer.writerows(
            [
                dataset.columns,
                *([row.get(column) for column in dataset.columns] for row in rows),
            ]
        )
    if landed:
        os.utime(path, (landed.timestamp(), landed.timestamp()))


def land_tables(landing_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all raw tables to the landing directory as CSV files, one per dataset and arrival time."""
    for dataset in ALL_DATASETS:
        rows = tables[f"raw_{dataset.name}"]
        for landed in {row["file_time"] for row in rows}:
            batch = [row for row in rows if row["file_time"] == landed]
            write_csv(
                landing_dir,
                f"{landed:%Y%m%d%H%M%S}/shop_{dataset.file_ending}",
                dataset,
                batch,
                landed,
            )
    return str(landing_dir)


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow so that no Python workers are needed."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def _normalize_value(value):
    return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value


def _to_tuples(table: pa.Table) -> list[tuple]:
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples with UTC timestamps, preserving row order."""
    return _to_tuples(df.toArrow())


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a self-contained DuckDB statement over an archive."""
    with duckdb.connect() as conn:
        for name in ARCHIVE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return conn.sql(sql).to_arrow_table()


def sql_rows(sql: str, data_dir: str | Path) -> list[tuple]:
    """Run SQL that may reference the library's named statements and return the rows as tuples."""
    return _to_tuples(run_sql(expand(sql), data_dir))


def _sort_key(row: tuple) -> tuple:
    return tuple(
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    )


def assert_rows(result: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a small tolerance."""
    actual = sorted(
        collect_rows(result) if isinstance(result, DataFrame) else result, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        matches = (
            (
                math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-12)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(row, expected_row, strict=True)
        )
        assert all(matches), f"found {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that a DataFrame has the same columns and rows as the result of a self-contained DuckDB statement."""
    expected = run_sql(sql, data_dir)
    assert expected.num_rows, "the statement returns nothing, so it would check nothing"
    assert (
        result.columns == expected.column_names
    ), f"found {result.columns}, expected {expected.column_names}"
    assert_rows(result, _to_tuples(expected))


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan, excluding the initial AQE plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
