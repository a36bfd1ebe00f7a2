"""Manually uploaded CSV files, whose columns may not match the declared schema.

Each upload is a row with ``file_name``, ``file_time`` and ``file_text``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    get,
    lit,
    map_from_arrays,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cartlake.datasets import (
    CORE_DATASETS,
    FILE_TIME,
    RECORD_NO,
    SOURCE_FILE,
    UNDECLARED,
    Dataset,
)
from cartlake.functions.csv_text import split_raw_fields, records, unquote
from cartlake.sources.landing import (
    file_stream_reader,
    modification_time,
    relative_file_path,
)


@dataclass(frozen=True)
class InboxFolder:
    """A folder of manual uploads, scanned recursively. Each file must fit into one row."""

    spark: SparkSession
    folder: str

    def upload_stream(self) -> DataFrame:
        """Read the uploads as a stream that processes each file once. Spark skips zero-byte files."""
        files = file_stream_reader(self.spark).text(
            self.folder, wholetext=True, recursiveFileLookup=True
        )
        metadata_cols = (
            relative_file_path(self.spark, self.folder),
            modification_time(),
        )
        return files.select(*metadata_cols, "value").toDF(
            "file_name", "file_time", "file_text"
        )


def _header(lines: Column) -> Column:
    return transform(split_raw_fields(get(lines, 0)), unquote)


def upload_records(uploads: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse a dataset's uploads into records, resolving columns by header name.

    Missing or empty fields become null. ``malformed`` flags records whose field count differs from the header's.
    ``_undeclared`` maps extra column names to their values. For duplicate names, the first occurrence is used.
    Lines are rebalanced across partitions before parsing, so a large upload is parsed in parallel.
    """
    undeclared_names = array_except("header", lit(["", *dataset.columns]))
    files = (
        uploads.where(col("file_name").endswith(dataset.file_ending))
        .withColumn("lines", records(col("file_text")))
        .withColumn("header", _header(col("lines")))
        .withColumn("others", undeclared_names)
    )
    column_names = concat(lit(list(dataset.columns)), "others")
    positions = transform(
        column_names, lambda name: array_position("header", name).cast("int") - 1
    )
    files = files.withColumns({"places": positions, "width": size("header")})
    indexed_lines = posexplode(F.slice("lines", 2, size("lines"))).alias(
        "index", "line"
    )
    lines = files.select(
        "file_name", "file_time", "others", "places", "width", indexed_lines
    ).hint("rebalance")

    def get_field(position: Column) -> Column:
        return nullif(unquote(get("fields", position)), lit(""))

    undeclared_positions = F.slice("places", len(dataset.columns) + 1, size("others"))
    return lines.withColumn("fields", split_raw_fields(col("line"))).select(
        *(
            get_field(get("places", index)).alias(name)
            for index, name in enumerate(dataset.columns)
        ),
        (size("fields") != col("width")).alias("malformed"),
        map_from_arrays("others", transform(undeclared_positions, get_field)).alias(
            UNDECLARED
        ),
        (col("index") + 1).cast("bigint").alias(RECORD_NO),
        col("file_name").alias(SOURCE_FILE),
        col("file_time").alias(FILE_TIME),
    )


def check_headers(uploads: DataFrame) -> DataFrame:
    """Check each upload for schema drift, returning its dataset, header status, and missing and extra columns."""
    declared_schema = coalesce(
        *(
            when(
                col("file_name").endswith(dataset.file_ending),
                struct(
                    lit(dataset.name).alias("dataset"),
                    lit(list(dataset.columns)).alias("columns"),
                ),
            )
            for dataset in CORE_DATASETS
        )
    )
    header = _header(records(col("file_text")))
    files = uploads.select(
        "file_name", declared_schema.alias("declared"), header.alias("header")
    )
    expected = col("declared.columns")
    actual = col("header")
    status = (
        when(expected.isNull(), "ignored")
        .when(actual.isNull(), "empty")
        .when(actual == expected, "ok")
        .when(sort_array(actual) == sort_array(expected), "reordered")
        .otherwise("drifted")
    )
    return files.select(
        "file_name",
        "declared.dataset",
        status.alias("verdict"),
        array_join(sort_array(array_except(expected, actual)), ",").alias(
            "missing_columns"
        ),
        array_join(sort_array(array_except(actual, expected)), ",").alias(
            "extra_columns"
        ),
    )
