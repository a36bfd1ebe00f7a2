"""Source interfaces that let jobs use live feeds and the archive interchangeably."""

from collections.abc import Callable
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

from cartlake.datasets import Dataset


class Feed(NamedTuple):
    """A stream and a function that converts each micro-batch to records, e.g. by reading the files it lists."""

    stream: DataFrame
    records: Callable[[DataFrame], DataFrame] = lambda batch: batch


class FileSource(Protocol):
    """A source of a dataset's string columns, ``_source_file``, ``_file_time`` and any ``_undeclared`` columns."""

    def rows(self, dataset: Dataset) -> DataFrame: ...

    def feed(self, dataset: Dataset) -> Feed: ...


class TopicSource(Protocol):
    """A source of messages with ``_payload``, ``_kafka_timestamp``, ``_kafka_offset`` and ``_kafka_partition``."""

    def message_stream(self) -> DataFrame: ...
