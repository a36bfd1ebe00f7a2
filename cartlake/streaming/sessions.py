"""Sessionization of each customer's purchases by inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from cartlake.functions.times import to_micros, micros_between
from cartlake.layers.silver import PURCHASED_AT
from cartlake.layers.specs import STREAM_ORDERS
from cartlake.operators.joins import lookup
from cartlake.operators.keyed import latest_per_key, union_all
from cartlake.operators.spans import START, with_span_start
from cartlake.sources.topic import unpack_orders
from cartlake.storage.scratch import Scratch
from cartlake.storage.tables import KeyedTable, Table, batch_key_filter
from cartlake.streaming.runner import Flow

SESSION_GAP = timedelta(minutes=30)

_PURCHASES_SCHEMA = f"customer_id string, order_id string, {PURCHASED_AT} timestamp"
_SESSIONS_SCHEMA = "customer_id string, session_start timestamp, session_end timestamp, order_count bigint, batch_id bigint"
_SESSION_KEYS = ["customer_id", "session_start"]


def shopping_sessions(purchases: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session with its first and last purchase time and distinct order count."""
    return (
        with_span_start(purchases, ["customer_id"], PURCHASED_AT, gap)
        .groupBy("customer_id", col(START).alias("session_start"))
        .agg(
            F.max(PURCHASED_AT).alias("session_end"),
            count_distinct("order_id").alias("order_count"),
        )
    )


class SessionFlow(Flow):
    """Incrementally maintains customer sessions from messages that may arrive out of order.

    Each batch reads only its customers' buckets, recomputes their sessions starting from the earliest one it
    can affect, and upserts those that changed. A null ``order_count`` is a tombstone for a session merged into another.
    """

    def __init__(self, spark: SparkSession, root: str, gap: timedelta = SESSION_GAP):
        super().__init__(spark, root)
        self.gap = gap
        self.purchases = Table(
            spark, f"{root}/purchases", _PURCHASES_SCHEMA, cluster_by=["customer_id"]
        )
        self.sessions = KeyedTable(
            spark,
            f"{root}/sessions",
            _current_sessions,
            _SESSIONS_SCHEMA,
            cluster_by=["customer_id"],
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return STREAM_ORDERS.accepted(unpack_orders(messages)).select(
            "customer_id", "order_id", PURCHASED_AT
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        new_purchases = self.purchases.append(batch.distinct(), version)
        with Scratch(self.spark, "sessions") as scratch:
            changes = (
                self._changes(new_purchases, version, scratch)
                if version
                else shopping_sessions(new_purchases, self.gap)
            )
            self.sessions.upsert(
                changes.withColumn("batch_id", lit(version).cast("bigint")), version
            )

    def _changes(
        self, new_purchases: DataFrame, version: int, scratch: Scratch
    ) -> DataFrame:
        customer_filter = batch_key_filter(new_purchases, "customer_id")
        batch_customers = new_purchases.groupBy("customer_id").agg(
            F.min(PURCHASED_AT).alias("since")
        )
        existing = lookup(
            self.sessions.read(version, customer_filter),
            batch_customers,
            "customer_id",
            "inner",
        )
        affected = scratch.keep(
            existing.where(
                micros_between("session_end", "since") <= to_micros(self.gap)
            )
        )

        start_times = (
            batch_customers.union(affected.select(*_SESSION_KEYS))
            .groupBy("customer_id")
            .agg(F.min("since").alias("since"))
        )
        purchases = lookup(
            self.purchases.read(only=customer_filter),
            start_times,
            "customer_id",
            "inner",
        )
        recomputed = scratch.keep(
            shopping_sessions(
                purchases.where(col(PURCHASED_AT) >= col("since")), self.gap
            )
        )
        tombstones = affected.select(*_SESSION_KEYS).join(
            recomputed, _SESSION_KEYS, "left_anti"
        )
        return union_all(
            [recomputed.join(affected, recomputed.columns, "left_anti"), tombstones]
        )

    def result(self) -> DataFrame:
        return self.sessions.read().drop("batch_id")


def _current_sessions(sessions: DataFrame) -> DataFrame:
    return latest_per_key(sessions, _SESSION_KEYS, ["batch_id"]).dropna(
        subset=["order_count"]
    )
