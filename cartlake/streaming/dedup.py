"""Three stream deduplication strategies: unbounded, within a watermark, and by retry burst."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    isnotnull,
    length,
    lit,
    struct,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from cartlake.datasets import KAFKA_OFFSET, KAFKA_PARTITION, KAFKA_TIMESTAMP, PAYLOAD
from cartlake.functions.times import to_micros
from cartlake.operators.spans import END, START, merge_spans
from cartlake.sources.topic import unpack_orders
from cartlake.storage.scratch import Scratch
from cartlake.storage.tables import KeyedTable, Table, batch_key_filter
from cartlake.streaming.runner import Flow, run_available

RETRY_GAP = timedelta(minutes=10)
ORDER_HORIZON = timedelta(days=7)
_NO_WATERMARK = -(2**63)


def first_arrivals(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first row per key, using state that never expires. Requires the ``update`` output mode.

    Ties within a micro-batch are broken by the non-key columns in ascending order. ``dropDuplicates``
    would pick an arbitrary row and shuffle every duplicate of a hot key to one task.
    """
    tiebreak_cols = [name for name in stream.columns if name not in keys]
    key_state = (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(
            F.min(struct("_batch_time", *tiebreak_cols)).alias("_first"),
            F.max("_batch_time").alias("_last_seen"),
        )
    )
    new_keys = key_state.where(col("_first._batch_time") == col("_last_seen"))
    return new_keys.select(
        *(name if name in keys else f"_first.{name}" for name in stream.columns)
    )


def _orders_with_id(messages: DataFrame) -> DataFrame:
    return unpack_orders(messages).drop(PAYLOAD).where(isnotnull("order_id"))


def deduplicate_orders_within(messages: DataFrame, horizon: timedelta) -> DataFrame:
    """Deduplicate a stream by order ID, keeping one state row per ID for about twice ``horizon``.

    Messages late by ``horizon`` or more are dropped, and an ID that reappears after its state expires is
    emitted again. Among duplicates in one micro-batch, an arbitrary message is kept. All messages for
    an ID are shuffled to one task, so prefer ``store_unique_orders`` for topics with skewed keys.
    """
    orders = _orders_with_id(messages).withWatermark(
        KAFKA_TIMESTAMP, f"{to_micros(horizon)} microseconds"
    )
    return orders.dropDuplicatesWithinWatermark(["order_id"])


class UniqueOrdersFlow(Flow):
    """Deduplicates like ``deduplicate_orders_within``, but always stores an ID's earliest message in a micro-batch.

    Map-side aggregation reduces each task's messages to one per ID before the shuffle, so hot keys cause no skew.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        horizon: timedelta = ORDER_HORIZON,
    ):
        super().__init__(spark, root)
        self.horizon = to_micros(horizon)
        self.table = Table(spark, f"{root}/table", schema)
        self.watermarks = Table(spark, f"{root}/watermark", "watermark bigint")

    def prepare(self, messages: DataFrame) -> DataFrame:
        return _orders_with_id(messages)

    def apply(self, batch: DataFrame, version: int) -> None:
        (watermark,) = self.watermarks.read(version).first() or (_NO_WATERMARK,)
        event_micros = unix_micros(KAFKA_TIMESTAMP)
        sort_cols = [KAFKA_TIMESTAMP, KAFKA_PARTITION, KAFKA_OFFSET]
        message = struct(
            *sort_cols, *(name for name in batch.columns if name not in sort_cols)
        )
        deduped = batch.where(event_micros > watermark).groupBy("order_id")
        deduped = deduped.agg(
            F.min(message).alias("first"), F.max(event_micros).alias("newest")
        ).select("first.*", "newest")

        def drop_expired(df: DataFrame) -> DataFrame:
            return df.where(col("expiry") > watermark)

        state = KeyedTable(
            self.spark,
            f"{self.root}/ids",
            drop_expired,
            "order_id string, expiry bigint",
            ["order_id"],
        )
        with Scratch(self.spark, "firsts") as scratch:
            deduped = scratch.keep(deduped)
            seen_ids = drop_expired(
                state.read(version, batch_key_filter(deduped, "order_id"))
            )
            appended = self.table.append(
                deduped.join(seen_ids, "order_id", "left_anti").select(batch.columns),
                version,
            )
            state.upsert(
                appended.select(
                    "order_id", (event_micros + self.horizon).alias("expiry")
                ),
                version,
            )
            next_watermark = greatest(F.max("newest") - self.horizon, lit(watermark))
            self.watermarks.overwrite(
                deduped.agg(next_watermark.alias("watermark")), version
            )

    def result(self) -> DataFrame:
        return self.table.read()


def store_unique_orders(
    messages: DataFrame, root: str, horizon: timedelta = ORDER_HORIZON
) -> DataFrame:
    """Process new messages with a ``UniqueOrdersFlow`` under ``root`` and return its output table."""
    return UniqueOrdersFlow(
        messages.sparkSession, root, _orders_with_id(messages).schema, horizon
    ).run(messages)


class RetryDedupFlow(Flow):
    """Deduplicates retries, keeping the first message of each burst of identical payloads at most ``gap`` apart.

    A late duplicate may start a new burst, extend a stored one, or merge stored bursts.
    """

    _SCHEMA = f"""payload_hash bigint, {PAYLOAD} binary, {START} timestamp, {END} timestamp, copies bigint,
        first_message struct<kafka_timestamp: timestamp, kafka_partition: bigint, kafka_offset: bigint>"""

    def __init__(self, spark: SparkSession, root: str, gap: timedelta = RETRY_GAP):
        super().__init__(spark, root)
        self.gap = gap
        self.bursts = KeyedTable(spark, f"{root}/bursts", self._merge, self._SCHEMA)

    def prepare(self, messages: DataFrame) -> DataFrame:
        kafka_metadata = struct(
            col(KAFKA_TIMESTAMP).alias("kafka_timestamp"),
            col(KAFKA_PARTITION).alias("kafka_partition"),
            col(KAFKA_OFFSET).alias("kafka_offset"),
        )
        return messages.where(length(PAYLOAD) > 0).select(
            xxhash64(PAYLOAD).alias("payload_hash"),
            PAYLOAD,
            col(KAFKA_TIMESTAMP).alias(START),
            col(KAFKA_TIMESTAMP).alias(END),
            lit(1).alias("copies"),
            kafka_metadata.alias("first_message"),
        )

    def _merge(self, bursts: DataFrame) -> DataFrame:
        # Payloads share a common prefix, so sorting by hash first avoids comparing their bytes.
        return merge_spans(
            bursts,
            ["payload_hash", PAYLOAD],
            self.gap,
            copies=F.sum,
            first_message=F.min,
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self.bursts.upsert(self._merge(batch), version)

    def result(self) -> DataFrame:
        return self.bursts.read().select(
            "first_message.kafka_partition",
            "first_message.kafka_offset",
            "first_message.kafka_timestamp",
            "copies",
            col(END).alias("last_copy_time"),
        )
