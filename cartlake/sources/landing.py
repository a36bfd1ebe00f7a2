"""Readers for the shared landing folder that receives the CSV exports of all datasets."""

import csv
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    map_from_arrays,
    regexp_replace,
    replace,
    timestamp_micros,
    try_url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cartlake.datasets import (
    FILE_TIME,
    SOURCE_FILE,
    UNDECLARED,
    Dataset,
    build_string_schema,
)
from cartlake.operators.keyed import union_all
from cartlake.sources.base import Feed
from cartlake.storage.files import Folder, escape_glob

_CSV_OPTIONS = {
    "header": True,
    # Quotes are doubled, as in RFC 4180. The second option defaults to NUL, which would be stripped from values.
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    # This sentinel never occurs in exports. It keeps quoted empty fields as empty strings; unquoted ones are null.
    "nullValue": "\x00null\x00",
}
_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_HEADER_LINE = re.compile(r"\s*^(.+?)[\r\n]", re.MULTILINE)
_HEADER_BYTES = 512
_HEADER_READERS = 32

Reader = DataFrameReader | DataStreamReader


class _Header(NamedTuple):
    names: tuple[str, ...]
    follows_blanks: bool = False


@dataclass(frozen=True)
class LandingFolder:
    """A folder of CSV files with headers, scanned recursively and matched to datasets by file name suffix.

    ``_source_file`` is the file's path relative to the folder, and ``_file_time`` is its
    modification time.

    Columns are resolved from each file's header. Missing columns are null, and extra columns are kept
    by name in ``_undeclared``. This requires reading the first bytes of every new file.

    ``headers`` skips that read for a dataset with a fixed header; files with a different header fail to load.
    It maps a dataset name to a list of column names, or to a mapping from CSV names to dataset column names.

    Spark cannot split a file whose values may contain line breaks. Disable ``multiline`` for exports
    without them, so that a large file can be read by multiple tasks.

    For compressed exports, set ``codec_suffix`` to the trailing extension, such as ``.gz``. Only matching files are
    then read, and they are never decompressed to disk. Gzip files are not splittable either.
    """

    spark: SparkSession
    folder: str
    multiline: bool = True
    max_files_per_batch: int | None = None
    headers: Mapping[str, Sequence[str] | Mapping[str, str]] = field(
        default_factory=dict
    )
    codec_suffix: str = ""

    def rows(self, dataset: Dataset) -> DataFrame:
        """Read the records from all of a dataset's files."""
        if dataset.name in self.headers:
            return self._by_fixed_header(self.spark.read, dataset)
        return self._by_own_headers(self._paths(self.spark.read, dataset), dataset)

    def feed(self, dataset: Dataset) -> Feed:
        """Return a streaming feed of a dataset's records that processes each file once."""
        reader = file_stream_reader(self.spark)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        if dataset.name in self.headers:
            return Feed(self._by_fixed_header(reader, dataset))
        return Feed(
            self._paths(reader, dataset),
            lambda paths: self._by_own_headers(paths, dataset),
        )

    def ending(self, dataset: Dataset) -> str:
        """Return a dataset's file name suffix, including any compression extension."""
        return dataset.file_ending + self.codec_suffix

    def _by_fixed_header(self, reader: Reader, dataset: Dataset) -> DataFrame:
        header = self.headers[dataset.name]
        reader = reader.options(
            enforceSchema=False, pathGlobFilter=f"*{self.ending(dataset)}"
        )
        target_names = header.values() if isinstance(header, Mapping) else header
        records = self._scan(
            self._csv(reader), self.folder, build_string_schema(header)
        )
        return _select_by_header(records, dict(zip(header, target_names)), dataset)

    def _paths(self, reader: Reader, dataset: Dataset) -> DataFrame:
        reader = reader.options(
            pathGlobFilter=f"*{self.ending(dataset)}", recursiveFileLookup=True
        )
        return (
            reader.format("binaryFile")
            .schema(_LISTING_SCHEMA)
            .load(self.folder)
            .select("path")
        )

    def _by_own_headers(self, files: DataFrame, dataset: Dataset) -> DataFrame:
        """Read files with one scan per distinct header. Only the file listing, which any scan needs, is collected."""
        folder = Folder(self.spark, self.folder)
        paths = [path for (path,) in files.collect()]
        paths_by_header = defaultdict(list)
        with ThreadPoolExecutor(_HEADER_READERS) as pool:
            for path, header in zip(
                paths, pool.map(lambda path: _read_header(folder, path), paths)
            ):
                paths_by_header[header].append(escape_glob(path))

        def read_group(header: _Header, group_paths: list[str]) -> DataFrame:
            column_mapping = {
                f"_c{index}": name for index, name in enumerate(header.names)
            }
            records = self._scan(
                self._csv(self.spark.read),
                group_paths,
                build_string_schema(column_mapping),
            )
            if header.follows_blanks:
                # Spark may treat one blank line as the header, and read the other blanks and the real header as data.
                row_text = concat_ws("", *column_mapping)
                records = records.where(
                    (row_text != "".join(header.names)) & ~row_text.rlike(r"\A\s+\z")
                )
            return _select_by_header(records, column_mapping, dataset)

        return union_all(
            starmap(
                read_group, (paths_by_header or {_Header(dataset.columns): []}).items()
            )
        )

    def _csv(self, reader: Reader) -> Reader:
        return reader.options(**_CSV_OPTIONS, multiLine=self.multiline)

    def _scan(
        self, reader: Reader, paths: str | list[str], schema: StructType
    ) -> DataFrame:
        records = reader.csv(paths, schema, recursiveFileLookup=True)
        return records.withColumns(
            {
                SOURCE_FILE: relative_file_path(self.spark, self.folder),
                FILE_TIME: modification_time(),
            }
        )


class PartitionedLandingFolder(LandingFolder):
    """A landing folder for exports that lost their file name and modification time in a backup restore or split.

    Both are read from Hive-style partition folders instead. Part files are stored under
    ``landed=<epoch microseconds>/origin=<percent-encoded name>``.
    """

    def _scan(
        self, reader: Reader, paths: str | list[str], schema: StructType
    ) -> DataFrame:
        schema = schema.add("landed", "long").add("origin", "string")
        return (
            reader.option("basePath", self.folder)
            .csv(paths, schema)
            .withColumns(
                {
                    SOURCE_FILE: _percent_decode(coalesce("origin", lit(""))),
                    FILE_TIME: timestamp_micros("landed"),
                }
            )
        )


def _select_by_header(
    records: DataFrame, column_mapping: Mapping[str, str], dataset: Dataset
) -> DataFrame:
    """Align records to the dataset schema with a source-to-target mapping, keeping the first of any duplicate names."""
    cols_by_name = {
        name: col(f"`{column}`")
        for column, name in reversed(column_mapping.items())
        if name
    }
    declared = [
        cols_by_name.pop(name, lit(None).cast("string")).alias(name)
        for name in dataset.columns
    ]
    undeclared = map_from_arrays(
        lit(list(cols_by_name)), array(*cols_by_name.values())
    ).alias(UNDECLARED)
    return records.select(
        *declared, SOURCE_FILE, FILE_TIME, *([undeclared] if cols_by_name else [])
    )


def _read_header(folder: Folder, path: str, num_bytes: int = _HEADER_BYTES) -> _Header:
    """Parse the column names from a file's first non-blank line."""
    head = folder.head_of(path, num_bytes)
    match = _HEADER_LINE.match(
        head.decode("utf-8-sig", "replace") + "\n" * (len(head) < num_bytes)
    )
    if match is None and len(head) == num_bytes:
        return _read_header(folder, path, 16 * num_bytes)
    column_names = match and next(csv.reader([match[1]]))
    return (
        _Header(tuple(column_names), match.start(1) > 0)
        if column_names
        else _Header(("",))
    )


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader for new files of any age. By default, Spark skips copies with an mtime over a week old."""
    return spark.readStream.option("maxFileAge", "36500d")


def relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return the path of each row's source file, relative to ``folder``."""
    depth = len(re.findall("[^/]+", Folder(spark, folder).path))
    return _percent_decode(
        regexp_replace("_metadata.file_path", rf"\A(?:[^/]+/+){{{depth}}}", "")
    )


def modification_time() -> Column:
    """Return the modification time of each row's source file."""
    return col("_metadata.file_modification_time")


def _percent_decode(text: Column) -> Column:
    # A plus sign is literal in a path, but form decoding would turn it into a space.
    decoded = try_url_decode(replace(text, lit("+"), lit("%2B")))
    return when(text.contains("%"), decoded).otherwise(text)
