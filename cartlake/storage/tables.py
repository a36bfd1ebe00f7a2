"""Versioned Parquet tables with idempotent writes.

Each write goes to a new versioned subdirectory and is committed once Spark writes its ``_SUCCESS``
marker. Rewriting a version supersedes the earlier attempt, so a stream that uses its batch ID as
the version gets exactly-once semantics. Files are never modified or deleted. A table supports only
one writer at a time.

Attempt 0 of a version starts only after the previous version has committed. One directory listing
therefore confirms most commits; ``_SUCCESS`` is checked only where that cannot be inferred, such as
for the latest version and for versions with multiple attempts.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from cartlake.operators.joins import filter_by_batch_keys
from cartlake.storage.files import Folder

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_AMENDMENT = "amendment"
_WRITE_NAME = re.compile(rf"v(\d+)-(\d+)-({_SNAPSHOT}|{_CHANGES}|{_AMENDMENT})")
MAX_PENDING_CHANGES = 64
# Equal row counts compress to slightly different sizes; that variation should not trigger compaction.
_SIZE_TOLERANCE = 1.01

_BUCKET = "_bucket"
_BUCKETS = 2**16
_ROWS_PER_PAGE = 1_000
# Above Parquet's 1 MB default (about 30,000 IDs), a column falls back to plain encoding and grows disproportionately.
_DICTIONARY_BYTES = 8 * 2**20
# Smaller for clustered tables, where a lookup reads the whole dictionary to decode only a few pages.
_CLUSTERED_DICTIONARY_BYTES = 2**20
# Above this many buckets per batch, the bucket predicate prunes too little data to be worthwhile.
MAX_LISTED_BUCKETS = 256

RowFilter = Callable[[DataFrame], DataFrame]


def _bucket_of(key: str) -> Column:
    return pmod(xxhash64(key), lit(_BUCKETS)).cast("int")


def batch_key_filter(batch: DataFrame, key: str) -> RowFilter:
    """Build a filter that selects rows matching a materialized batch's keys, without shuffling the other rows.

    A clustered table must be clustered by ``key``. A small batch then reads only the pages for its buckets.
    """
    key_filter = filter_by_batch_keys(batch, key)

    @cache
    def build_bucket_predicate() -> str:
        buckets = batch.select(_bucket_of(key)).distinct().take(MAX_LISTED_BUCKETS + 1)
        # Use OR because Spark pushes a long IN list down only as a min/max range.
        predicate = (
            " OR ".join(f"{_BUCKET} = {bucket}" for (bucket,) in buckets) or "false"
        )
        return predicate if len(buckets) <= MAX_LISTED_BUCKETS else "true"

    return lambda df: key_filter(
        df.where(build_bucket_predicate()) if _BUCKET in df.columns else df
    )


def compressed_writer(
    df: DataFrame, dictionary_bytes: int = _DICTIONARY_BYTES
) -> DataFrameWriter:
    """Return a Parquet writer that uses zstd unless the session sets a codec. Snappy barely compresses random IDs."""
    writer = df.write.option("parquet.dictionary.page.size", dictionary_bytes)
    if df.sparkSession.conf.get("spark.sql.parquet.compression.codec", None):
        return writer
    return writer.option("compression", "zstd").option(
        "parquet.compression.codec.zstd.level", 1
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _parquet_relation(pattern: str) -> str:
    """Return a SQL relation for the Parquet files matching a glob pattern. Each query lists the files again."""
    return "parquet.`" + pattern.replace("`", "``") + "`"


def empty_relation(schema: StructType) -> str:
    """Return an empty SQL relation to use in place of an empty directory, whose schema Spark cannot infer."""
    return f"(SELECT inline(CAST(array() AS array<{schema.simpleString()}>)))"


def folder_relation(spark: SparkSession, path: str, schema: StructType) -> str:
    """Return a SQL relation for a Parquet directory. It picks up new files only if a data file already exists."""
    has_files = any(
        not name.startswith(("_", ".")) for name in Folder(spark, path).names()
    )
    return _parquet_relation(path) if has_files else empty_relation(schema)


class _Write(NamedTuple):
    version: int
    attempt: int
    kind: str

    @property
    def name(self) -> str:
        return f"v{self.version:010d}-{self.attempt}-{self.kind}"


class Table:
    """A versioned table made up of the latest snapshot in a directory and any later appends.

    If ``schema`` is given, a table with no writes reads as empty. If ``cluster_by`` is given, rows are sorted
    by a hash bucket of the first clustering column, then by all clustering columns; see ``batch_key_filter``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        cluster_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._cluster_by = cluster_by
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def exists(self) -> bool:
        """Return whether any write has committed."""
        return self.next_version() > 0

    def next_version(self) -> int:
        """Return the version after the last committed write, or 0 if there is none."""
        return next((write.version + 1 for write in self._completed()), 0)

    def read(
        self, before: int | None = None, only: RowFilter | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to version ``before``, applying the row filter ``only``."""
        return self._scan(self._live(before), only)

    def relation(self) -> str:
        """Return a SQL relation for the currently stored rows, without merging upserts."""
        names = ",".join(write.name for write in self._live())
        return (
            _parquet_relation(f"{self._folder.path}/{{{names}}}")
            if names
            else empty_relation(self.read().schema)
        )

    def is_compact(self) -> bool:
        """Return whether the table consists of at most one active write."""
        return len(self._live()) <= 1

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Append rows and return them, read back from storage."""
        return self._write(df, version, _CHANGES)

    def overwrite(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table and return the stored rows. ``df`` may read from this table."""
        return self._write(df, version, _SNAPSHOT)

    def create(self, df: DataFrame) -> DataFrame:
        """Write the initial snapshot. Raise ``FileExistsError`` if the table exists."""
        if self.exists():
            raise FileExistsError(f"table {self._folder.path} already exists")
        return self.overwrite(df)

    def amend(self, df: DataFrame) -> None:
        """Append rows under the current version, so a stream that has committed that batch can still resume."""
        self._write(df, self.next_version() - 1, _AMENDMENT)

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the table without incrementing its version."""
        self.overwrite(df, self.next_version() - 1)

    def compact(self) -> None:
        """Rewrite the table as one snapshot."""
        if not self.is_compact():
            self.rewrite(self.read())

    def snapshot_path(self) -> str:
        """Return the single directory holding the whole table, for readers that are not version-aware."""
        active_writes = self._live()
        if len(active_writes) != 1:
            raise ValueError(f"table {self._folder.path} is not a single snapshot")
        return self._path(active_writes[0])

    def obsolete_paths(self) -> list[str]:
        """List directories that retention jobs can delete without affecting reads or a replay of the last version."""
        active_writes = self._live()
        if not active_writes:
            return []
        retained = {*active_writes, *self._live(before=active_writes[-1].version)}
        return [
            self._path(write)
            for write in self._attempts()
            if write < active_writes[-1] and write not in retained
        ]

    def _path(self, write: _Write) -> str:
        return f"{self._folder.path}/{write.name}"

    def _attempts(self) -> list[_Write]:
        matches = filter(None, map(_WRITE_NAME.fullmatch, self._folder.names()))
        return sorted(
            _Write(int(match[1]), int(match[2]), match[3]) for match in matches
        )

    def _completed(self, before: int | None = None) -> Iterator[_Write]:
        """Yield each version's last committed attempt and its amendments, newest first, ending with a snapshot."""
        attempts = self._attempts()
        counts = Counter(write.version for write in attempts)
        committed = {
            write.version - 1
            for write in attempts
            if write.attempt == 0 and counts[write.version - 1] == 1
        }
        for write in reversed(attempts):
            if before is not None and write.version >= before:
                continue
            if write.version in committed or self._folder.has(f"{write.name}/_SUCCESS"):
                yield write
                before = write.version + (write.kind == _AMENDMENT)
                if write.kind == _SNAPSHOT:
                    return

    def _live(self, before: int | None = None) -> list[_Write]:
        """Return the active writes that make up the table, oldest first."""
        return sorted(self._completed(before))

    def _scan(self, writes: list[_Write], only: RowFilter | None = None) -> DataFrame:
        if writes:
            reader, schema = self._spark.read, self._schema
            if schema:
                reader = reader.schema(
                    StructType(list(schema)).add(_BUCKET, "integer")
                    if self._cluster_by
                    else schema
                )
            df = reader.parquet(*map(self._path, writes))
            return (only(df) if only else df).drop(_BUCKET)
        if self._schema is None:
            raise FileNotFoundError(f"table {self._folder.path} has not been written")
        return empty_frame(self._spark, self._schema)

    def _write(self, df: DataFrame, version: int | None, kind: str) -> DataFrame:
        next_version = self.next_version()
        version = next_version if version is None else version
        if version < next_version - 1:
            raise ValueError(
                f"{self._folder.path} is past version {version}; was its stream given a new checkpoint?"
            )
        next_attempts = (
            write.attempt + 1 for write in self._attempts() if write.version == version
        )
        write = _Write(
            version, max(next_attempts, default=int(version > next_version)), kind
        )
        writer = compressed_writer(df)
        if self._cluster_by:
            bucketed = df.withColumn(_BUCKET, _bucket_of(self._cluster_by[0])).hint(
                "rebalance", _BUCKET
            )
            clustered = bucketed.sortWithinPartitions(_BUCKET, *self._cluster_by)
            writer = compressed_writer(clustered, _CLUSTERED_DICTIONARY_BYTES)
            writer = writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            self._path(write)
        )
        self._schema = self._schema or df.schema
        return self._scan([write])


class KeyedTable(Table):
    """A merge-on-read table whose upsert cost scales with batch size rather than table size.

    ``merge_fn`` reduces any mix of stored and new rows to the current rows, for example by keeping the
    latest row per key. Batches are appended and merged at read time. Once their total size exceeds the
    snapshot's, the next upsert compacts the table into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        schema: StructType | str | None = None,
        cluster_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, cluster_by)
        self._fold = merge_fn

    def read(
        self, before: int | None = None, only: RowFilter | None = None
    ) -> DataFrame:
        """Read the merged rows. ``only`` runs before the merge, so it must keep all or none of a key's rows."""
        active_writes = self._live(before)
        df = self._scan(active_writes, only)
        return self._fold(df) if len(active_writes) > 1 else df

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert a batch, which must already be reduced as ``merge_fn`` would reduce it."""
        active_writes = self._live(before=version)
        if not active_writes:
            self.overwrite(df, version)
        elif self._needs_snapshot(active_writes):
            self.overwrite(
                self._fold(self._scan(active_writes).unionByName(df)), version
            )
        else:
            self.append(df, version)

    def _needs_snapshot(self, active_writes: list[_Write]) -> bool:
        snapshot_size, *change_sizes = (
            self._folder.bytes_in(write.name) for write in active_writes
        )
        return (
            len(change_sizes) >= MAX_PENDING_CHANGES
            or sum(change_sizes) > snapshot_size * _SIZE_TOLERANCE
        )
