"""Append-only bronze tables fed by streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from cartlake.datasets import ORDERS, PAYLOAD, Dataset
from cartlake.layers.bronze import conform_to_bronze_schema, bronze_schema
from cartlake.session import parallel_map
from cartlake.sources.base import Feed, FileSource, TopicSource
from cartlake.sources.landing import file_stream_reader
from cartlake.sources.topic import unpack_orders
from cartlake.storage.files import Folder
from cartlake.storage.tables import RowFilter, Table, folder_relation
from cartlake.streaming.runner import run_available

FILE_FLOW, TOPIC_FLOW = "file", "topic"


def order_messages(topic: TopicSource) -> DataFrame:
    """Parse the topic into a stream of orders. Only messages without an order ID keep their payload, for debugging."""
    return unpack_orders(topic.message_stream()).withColumn(
        PAYLOAD, when(isnull("order_id"), col(PAYLOAD))
    )


class AppendFlow:
    """Appends a feed to a Parquet directory exactly once, storing its checkpoint under ``root``.

    Unlike Spark's file sink, this lets several flows share a directory. Each batch is fully staged before its
    files are moved to the target, so a replay moves only the remaining files and a failed task leaves no output.
    """

    def __init__(self, spark: SparkSession, root: str, target: str):
        self._spark = spark
        self._checkpoint = f"{root}/checkpoint"
        self._staged = Table(spark, f"{root}/staged")
        self._target = Folder(spark, target)

    def run(self, feed: Feed) -> int:
        """Append all new records and return the row count."""
        row_counts = []

        def append_batch(batch: DataFrame, version: int) -> None:
            if self._staged.next_version() != version + 1:
                row_counts.append(
                    self._staged.overwrite(feed.records(batch), version).count()
                )
            self.finish()

        self._target.create()
        run_available(
            self._spark,
            feed.stream.writeStream.foreachBatch(append_batch),
            self._checkpoint,
        )
        return sum(row_counts)

    def finish(self) -> None:
        """Move the last batch's remaining staged files to the target directory."""
        if self._staged.exists():
            Folder(self._spark, self._staged.snapshot_path()).move_parts(self._target)


class BronzeStream:
    """A dataset's bronze table with one flow per source, stored under ``root`` unless ``path`` is given."""

    def __init__(
        self, spark: SparkSession, root: str, dataset: Dataset, path: str | None = None
    ):
        self._spark = spark
        self._dataset = dataset
        self._root = root
        self._path = path or f"{root}/table"
        self._schema = bronze_schema(dataset, with_messages=dataset == ORDERS)

    def flow(self, name: str) -> AppendFlow:
        """Return the append flow for the file or topic source."""
        return AppendFlow(self._spark, f"{self._root}/{name}-flow", self._path)

    def ingest(
        self,
        files: FileSource | None = None,
        topic: TopicSource | None = None,
        admit: RowFilter | None = None,
    ) -> dict[str, int]:
        """Append new rows that pass the ``admit`` filter and return the row count for each flow that ran.

        Orders may come from both sources. An omitted source is paused, and a newly added source is read from
        the beginning.
        """
        feeds = {FILE_FLOW: files.feed(self._dataset)} if files else {}
        if topic and self._dataset == ORDERS:
            feeds[TOPIC_FLOW] = Feed(order_messages(topic))

        def run_flow(name: str) -> int:
            def transform_batch(batch: DataFrame) -> DataFrame:
                df = feeds[name].records(batch)
                return conform_to_bronze_schema(
                    admit(df) if admit else df, self._schema
                )

            return self.flow(name).run(Feed(feeds[name].stream, transform_batch))

        Folder(self._spark, self._path).create()
        return dict(zip(feeds, parallel_map(self._spark, run_flow, feeds)))

    def create(self, df: DataFrame) -> None:
        """Initialize the table with rows from another table. Fails if it already exists."""
        df.write.parquet(self._path)

    def read(self) -> DataFrame:
        """Read all rows ingested so far."""
        if not Folder(self._spark, self._path).exists():
            raise FileNotFoundError(f"table {self._path} has not been written")
        return self._spark.read.schema(self._schema).parquet(self._path)

    def read_stream(self) -> DataFrame:
        """Read the rows from all flows as a single stream."""
        return file_stream_reader(self._spark).schema(self._schema).parquet(self._path)

    def relation(self) -> str:
        """Return a SQL relation for the whole table."""
        return folder_relation(self._spark, self._path, self._schema)
