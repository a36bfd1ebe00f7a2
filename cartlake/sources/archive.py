"""Parquet archive of all raw data received, used for backfills and analysis."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cartlake.datasets import (
    FILE_TIME,
    KAFKA_OFFSET,
    KAFKA_PARTITION,
    KAFKA_TIMESTAMP,
    PAYLOAD,
    SOURCE_FILE,
    Dataset,
)
from cartlake.sources.base import Feed
from cartlake.storage.files import Folder
from cartlake.storage.tables import folder_relation

MESSAGES = "order_events"
UPLOADS = "inbox_files"
REPAIRS = "row_repairs"
ERASURE_REQUESTS = "erasure_requests"

_MESSAGE_SCHEMA = "kafka_value binary, kafka_timestamp timestamp, kafka_offset bigint, kafka_partition bigint"
_UPLOAD_SCHEMA = "file_name string, file_time timestamp, file_text string"
_REPAIR_SCHEMA = """repair_id bigint, dataset string, file_name string, kafka_partition bigint, kafka_offset bigint,
    rejected_fields array<string>, repaired_fields array<string>, repaired_at timestamp"""
_REQUEST_SCHEMA = "request_id bigint, customer_unique_id string, requested_at timestamp"
_ARCHIVE_NAMES = {
    SOURCE_FILE: "file_name",
    FILE_TIME: "file_time",
    PAYLOAD: "kafka_value",
    KAFKA_TIMESTAMP: "kafka_timestamp",
    KAFKA_OFFSET: "kafka_offset",
    KAFKA_PARTITION: "kafka_partition",
}
_SOURCE_NAMES = {archive_name: name for name, archive_name in _ARCHIVE_NAMES.items()}


def records_table(dataset: Dataset) -> str:
    """Return the name of the table that holds a dataset's CSV records."""
    return f"raw_{dataset.name}"


def _record_schema(dataset: Dataset) -> StructType:
    return dataset.schema.add("file_name", "string").add("file_time", "timestamp")


def with_archive_names(df: DataFrame) -> DataFrame:
    """Rename source metadata columns to match the archive schema."""
    return df.withColumnsRenamed(_ARCHIVE_NAMES)


@dataclass(frozen=True)
class Archive:
    """A folder of tables, each stored as a single Parquet file or an optionally partitioned Parquet folder.

    ``raw_<dataset>.parquet`` holds the CSV records with ``file_name`` and ``file_time``,
    ``order_events.parquet`` holds the order topic's messages and ``inbox_files.parquet`` holds manual
    uploads. Back-office tools add ``row_repairs.parquet`` and ``erasure_requests.parquet``.
    The archive can be used in place of both the landing folder and the Kafka broker.
    """

    spark: SparkSession
    folder: str
    cutoff: datetime | None = None

    def before(self, cutoff: datetime) -> "Archive":
        """Return a point-in-time view of the archive, limited to rows before ``cutoff``."""
        return replace(self, cutoff=cutoff)

    def path(self, table: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{table}.parquet"

    def rows(self, dataset: Dataset) -> DataFrame:
        """Read all records of a dataset."""
        return self._records(dataset, streaming=False)

    def row_stream(self, dataset: Dataset) -> DataFrame:
        """Read a dataset's records as a stream that picks up new Parquet files."""
        return self._records(dataset, streaming=True)

    def feed(self, dataset: Dataset) -> Feed:
        """Wrap ``row_stream`` in a ``Feed`` for bronze ingestion."""
        return Feed(self.row_stream(dataset))

    def messages(self) -> DataFrame:
        """Read all archived messages of the order topic."""
        return self._messages(streaming=False)

    def message_stream(self) -> DataFrame:
        """Read the archived order topic as a stream that picks up new Parquet files."""
        return self._messages(streaming=True)

    def uploads(self) -> DataFrame:
        """Read the manually uploaded files, one row per file."""
        return self._load(UPLOADS, _UPLOAD_SCHEMA, "file_time", streaming=False)

    def repairs(self) -> DataFrame:
        """Read the manual field corrections for rejected rows."""
        return self._load(REPAIRS, _REPAIR_SCHEMA, "repaired_at", streaming=False)

    def erasure_requests(self) -> DataFrame:
        """Read customers' account erasure requests."""
        return self._load(
            ERASURE_REQUESTS, _REQUEST_SCHEMA, "requested_at", streaming=False
        )

    def create(self, dataset: Dataset, df: DataFrame) -> None:
        """Write a dataset's table from a DataFrame with the schema of ``rows()``. Fails if the table exists."""
        records = with_archive_names(
            df.select(*dataset.columns, SOURCE_FILE, FILE_TIME)
        )
        records.write.parquet(self.path(records_table(dataset)))

    def records_relation(self, dataset: Dataset) -> str:
        """Return a SQL relation for a dataset's full table, with archive column names."""
        return folder_relation(
            self.spark, self.path(records_table(dataset)), _record_schema(dataset)
        )

    def messages_relation(self) -> str:
        """Return a SQL relation for the full messages table, with archive column names."""
        return folder_relation(
            self.spark, self.path(MESSAGES), StructType.fromDDL(_MESSAGE_SCHEMA)
        )

    def _records(self, dataset: Dataset, streaming: bool) -> DataFrame:
        records = self._load(
            records_table(dataset), _record_schema(dataset), "file_time", streaming
        )
        return records.withColumnsRenamed(_SOURCE_NAMES).select(
            *dataset.columns, SOURCE_FILE, FILE_TIME
        )

    def _messages(self, streaming: bool) -> DataFrame:
        messages = self._load(
            MESSAGES, _MESSAGE_SCHEMA, "kafka_timestamp", streaming
        ).withColumnsRenamed(_SOURCE_NAMES)
        return messages.select(PAYLOAD, KAFKA_TIMESTAMP, KAFKA_OFFSET, KAFKA_PARTITION)

    def _load(
        self, table: str, schema: StructType | str, timestamp_col: str, streaming: bool
    ) -> DataFrame:
        path = self.path(table)
        if streaming and Folder(self.spark, self.folder).has_file(f"{table}.parquet"):
            # The streaming file source rejects a single-file path, but accepts a glob that matches one.
            path = f"{self.folder}/{{{table}.parquet}}"
        df = (
            (self.spark.readStream if streaming else self.spark.read)
            .schema(schema)
            .parquet(path)
        )
        return (
            df
            if self.cutoff is None
            else df.where(col(timestamp_col) < lit(self.cutoff))
        )
