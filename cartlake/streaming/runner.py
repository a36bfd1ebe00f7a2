"""Run streaming queries to completion with the ``availableNow`` trigger."""

import threading
from abc import ABC, abstractmethod

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartlake.operators.expectations import ExpectationFailed
from cartlake.session import is_local, with_defaults

# RocksDB keeps keyed state on disk instead of the heap; changelog checkpointing uploads only each batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = threading.Lock()


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with defaults for any unset session configs. The query keeps its own copy of the configuration."""
    defaults = dict(_STATE_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _start_lock, with_defaults(spark, defaults):
        return writer.start()


def run_available(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> None:
    """Process all currently available input, then stop the query."""
    query = _start(
        spark,
        writer.option("checkpointLocation", checkpoint).trigger(availableNow=True),
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


class Flow(ABC):
    """Base class for streams that write their micro-batches to tables under ``root``.

    ``apply`` must write each table under the batch's version and read state only from earlier
    versions. An interrupted batch can then be replayed without data loss or duplicates.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming part of the query plan."""

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Apply one micro-batch to the flow's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the flow's output from its tables."""

    def run(self, *streams: DataFrame) -> DataFrame:
        """Process all new input and return the result."""
        self.advance(*streams)
        return self.result()

    def advance(self, *streams: DataFrame) -> None:
        """Process all new input."""
        expectation_failures: list[ExpectationFailed] = []

        def process_batch(batch: DataFrame, version: int) -> None:
            try:
                self.apply(batch, version)
            except ExpectationFailed as exc:
                expectation_failures.append(exc)
                raise

        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        try:
            run_available(self.spark, writer, f"{self.root}/checkpoint")
        except StreamingQueryException:
            if expectation_failures:
                raise expectation_failures[0] from None
            raise
