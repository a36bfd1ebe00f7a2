"""Streaming monitors for topic health: message volume, invalid messages and late messages.

None sets a watermark, because every message must be counted however late it arrives. State grows
with the time range and the number of partitions, not with the number of messages.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    greatest,
    lit,
    window,
)

from cartlake.datasets import KAFKA_OFFSET, KAFKA_PARTITION, KAFKA_TIMESTAMP
from cartlake.functions.times import HOUR, to_micros, micros_between
from cartlake.layers.specs import STREAM_ORDERS
from cartlake.operators.expectations import is_rejected
from cartlake.operators.keyed import latest_per_key
from cartlake.operators.sequences import Sequences, max_before
from cartlake.sources.topic import OFFSETS_PER_BLOCK, unpack_orders
from cartlake.storage.tables import KeyedTable, Table
from cartlake.streaming.runner import Flow


class HourlyCountsFlow(Flow):
    """Counts messages by UTC hour and order status."""

    output_mode = "update"
    _SCHEMA = "window_start timestamp, order_status string, message_count bigint, last_message_time timestamp"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.counts = KeyedTable(spark, f"{root}/counts", self._highest, self._SCHEMA)

    @staticmethod
    def _highest(counts: DataFrame) -> DataFrame:
        return latest_per_key(
            counts, ["window_start", "order_status"], ["message_count"]
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return (
            STREAM_ORDERS.clean(unpack_orders(messages))
            .dropna(subset=["order_id"])
            .groupBy(window(KAFKA_TIMESTAMP, "1 hour"), "order_status")
            .agg(
                count("*").alias("message_count"),
                F.max(KAFKA_TIMESTAMP).alias("last_message_time"),
            )
            .select(
                col("window.start").alias("window_start"),
                "order_status",
                "message_count",
                "last_message_time",
            )
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self.counts.upsert(batch, version)

    def result(self) -> DataFrame:
        return self.counts.read()


class QualityAlertFlow(Flow):
    """Alerts on 24-hour sliding windows in which over ``max_bad_percent`` of messages violate a drop or fail rule.

    Alerts are overwritten after every batch, because late valid messages can clear an earlier alert.
    """

    output_mode = "complete"
    _SCHEMA = "window_start timestamp, message_count bigint, bad_count bigint, bad_share double"

    def __init__(self, spark: SparkSession, root: str, max_bad_percent: float = 10):
        super().__init__(spark, root)
        self.max_bad_percent = max_bad_percent
        self.alerts = Table(spark, f"{root}/alerts", self._SCHEMA)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return (
            STREAM_ORDERS.clean(unpack_orders(messages))
            .select(KAFKA_TIMESTAMP, is_rejected(STREAM_ORDERS.rules).alias("bad"))
            .groupBy(window(KAFKA_TIMESTAMP, "24 hours", "6 hours"))
            .agg(count("*").alias("message_count"), count_if("bad").alias("bad_count"))
            .where(col("bad_count") * 100 > col("message_count") * self.max_bad_percent)
            .selectExpr(
                "window.start AS window_start",
                "message_count",
                "bad_count",
                "bad_count / message_count AS bad_share",
            )
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self.alerts.overwrite(batch, version)

    def result(self) -> DataFrame:
        return self.alerts.read()


class LateMessageFlow(Flow):
    """Routes messages to a side table if they lag their partition's timestamp high-water mark by over ``tolerance``.

    Batches must arrive in offset order within each partition, as they do from a Kafka source.
    """

    _SCHEMA = """kafka_partition bigint, kafka_offset bigint, kafka_timestamp timestamp, high_mark timestamp,
        late_seconds bigint"""

    def __init__(self, spark: SparkSession, root: str, tolerance: timedelta = HOUR):
        super().__init__(spark, root)
        self.tolerance = tolerance
        self.late = Table(spark, f"{root}/late", self._SCHEMA)
        self.marks = Table(
            spark, f"{root}/marks", "kafka_partition bigint, stored_mark timestamp"
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        kafka_metadata = messages.select(KAFKA_PARTITION, KAFKA_OFFSET, KAFKA_TIMESTAMP)
        return kafka_metadata.toDF("kafka_partition", "kafka_offset", "kafka_timestamp")

    def apply(self, batch: DataFrame, version: int) -> None:
        high_water_marks = self.marks.read(before=version)
        sequences = Sequences.by_block(
            batch, ["kafka_partition"], "kafka_offset", OFFSETS_PER_BLOCK
        )
        lag = micros_between("kafka_timestamp", "high_mark")
        late_messages = (
            sequences.with_measures(batch_mark=max_before("kafka_timestamp"))
            .rows.join(high_water_marks, "kafka_partition", "left")
            .withColumn("high_mark", greatest("stored_mark", "batch_mark"))
            .where(lag > to_micros(self.tolerance))
            .select(
                *batch.columns,
                "high_mark",
                call_function("div", lag, lit(1_000_000)).alias("late_seconds"),
            )
        )
        self.late.append(late_messages, version)
        times = high_water_marks.union(
            batch.select("kafka_partition", "kafka_timestamp")
        )
        self.marks.overwrite(
            times.groupBy("kafka_partition").agg(
                F.max("stored_mark").alias("stored_mark")
            ),
            version,
        )

    def result(self) -> DataFrame:
        return self.late.read()
