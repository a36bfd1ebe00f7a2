"""Inactivity alerts for open orders."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lead,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from cartlake.datasets import KAFKA_OFFSET, KAFKA_PARTITION, KAFKA_TIMESTAMP
from cartlake.functions.times import to_micros
from cartlake.layers.specs import STREAM_ORDERS
from cartlake.operators.keyed import latest_group_per_key, union_all
from cartlake.operators.spans import END, START, merge_spans
from cartlake.session import run_in_parallel
from cartlake.sources.topic import unpack_orders
from cartlake.storage.scratch import Scratch
from cartlake.storage.tables import KeyedTable, Table, batch_key_filter
from cartlake.streaming.runner import Flow

OPEN_STATUSES = ("processing", "approved", "invoiced", "shipped")
INACTIVITY_TIMEOUT = timedelta(days=14)

_ACTIVITY_SCHEMA = f"""order_id string, {START} timestamp, {END} timestamp, last_message
    struct<{KAFKA_TIMESTAMP}: timestamp, {KAFKA_PARTITION}: bigint, {KAFKA_OFFSET}: bigint, order_status: string>"""
_ALERTS_SCHEMA = "order_id string, silent_since timestamp, order_status string, resumed_at timestamp, batch_id bigint"


class StalledOrderFlow(Flow):
    """Maintains one alert for each inactivity gap longer than ``timeout`` that follows an open status.

    Each order's state is its activity spans. Event time advances with the latest message timestamp
    in the whole topic, so an order can time out without receiving another message. Each batch recomputes
    alerts for the orders it contains and for those that just timed out; a late message that closes
    a gap retracts its alert. ``timers`` stores the span end times of open orders in sorted order,
    so finding expired timers scans only the relevant time range.
    """

    def __init__(
        self, spark: SparkSession, root: str, timeout: timedelta = INACTIVITY_TIMEOUT
    ):
        super().__init__(spark, root)
        self.patience = timeout
        self.activity = KeyedTable(
            spark,
            f"{root}/activity",
            self._merge,
            _ACTIVITY_SCHEMA,
            cluster_by=["order_id"],
        )
        self.alerts = KeyedTable(
            spark,
            f"{root}/alerts",
            _latest_alerts,
            _ALERTS_SCHEMA,
            cluster_by=["order_id"],
        )
        self.timers = Table(
            spark, f"{root}/timers", f"order_id string, {END} timestamp"
        )
        self.clock = Table(spark, f"{root}/clock", "deadline bigint")

    def prepare(self, messages: DataFrame) -> DataFrame:
        return STREAM_ORDERS.clean(unpack_orders(messages)).select(
            "order_id",
            col(KAFKA_TIMESTAMP).alias(START),
            col(KAFKA_TIMESTAMP).alias(END),
            struct(
                KAFKA_TIMESTAMP, KAFKA_PARTITION, KAFKA_OFFSET, "order_status"
            ).alias("last_message"),
        )

    def _merge(self, spans: DataFrame) -> DataFrame:
        return merge_spans(spans, ["order_id"], self.patience, last_message=F.max)

    def apply(self, batch: DataFrame, version: int) -> None:
        with Scratch(self.spark, "activity") as scratch:
            batch_spans = scratch.keep(self._merge(batch))
            new_deadlines = batch_spans.select(
                unix_micros(END) - to_micros(self.patience)
            )
            deadlines = self.clock.read(before=version).union(new_deadlines)
            spans = batch_spans.where(isnotnull("order_id"))
            timers = (
                spans.where(_is_open())
                .select("order_id", END)
                .sortWithinPartitions(END)
            )
            run_in_parallel(
                self.spark,
                lambda: self.activity.upsert(spans, version),
                lambda: self.timers.append(timers, version),
                lambda: self.clock.overwrite(
                    deadlines.agg(F.max("deadline").alias("deadline")), version
                ),
            )
            self.alerts.upsert(
                self._restated_alerts(spans.select("order_id"), version), version
            )

    def _deadline(self, before_version: int) -> Column:
        """Return the timeout cutoff for span end times, as a literal to allow predicate pushdown."""
        deadline = self.clock.read(before_version).first()
        return timestamp_micros(lit(deadline and deadline[0]).cast("bigint"))

    def _restated_alerts(self, batch_order_ids: DataFrame, version: int) -> DataFrame:
        """Recompute all alerts for orders that appear in this batch or timed out during it."""
        is_overdue = col(END) < self._deadline(version + 1)
        expired = self.timers.read(before=version).where(
            is_overdue & (col(END) >= self._deadline(version))
        )
        order_filter = batch_key_filter(
            batch_order_ids.union(expired.select("order_id")), "order_id"
        )

        alerts = (
            self.activity.read(only=order_filter if version else None)
            .withColumn(
                "resumed_at",
                lead(START).over(Window.partitionBy("order_id").orderBy(START)),
            )
            .where(_is_open() & (isnotnull("resumed_at") | is_overdue))
            .select(
                "order_id",
                col(END).alias("silent_since"),
                "last_message.order_status",
                "resumed_at",
            )
        )
        # An ID-only tombstone row supersedes the previous alerts of an order that no longer has any.
        tombstones = (
            self.alerts.read(before=version, only=order_filter)
            .select("order_id")
            .distinct()
        )
        return union_all([alerts, tombstones]).withColumn(
            "batch_id", lit(version).cast("bigint")
        )

    def result(self) -> DataFrame:
        return self.alerts.read().dropna(subset=["silent_since"]).drop("batch_id")


def _is_open() -> Column:
    return col("last_message.order_status").isin(*OPEN_STATUSES)


def _latest_alerts(alerts: DataFrame) -> DataFrame:
    return latest_group_per_key(alerts, ["order_id"], "batch_id")
