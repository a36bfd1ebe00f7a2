"""Incremental aggregation of delivered revenue by customer state and month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from cartlake.datasets import KAFKA_OFFSET, KAFKA_TIMESTAMP
from cartlake.functions.money import (
    SUBTOTAL_TYPE,
    negate_subtotal,
    round_total,
    subtotal,
    sum_subtotals,
)
from cartlake.functions.times import utc_month
from cartlake.layers.silver import PURCHASE_MONTH, PURCHASED_AT, is_delivered
from cartlake.layers.specs import STREAM_ORDERS
from cartlake.operators.joins import lookup
from cartlake.operators.keyed import latest_per_key, union_all, upsert_latest
from cartlake.session import run_in_parallel
from cartlake.sources.topic import unpack_orders
from cartlake.storage.scratch import Scratch
from cartlake.storage.tables import KeyedTable, Table, batch_key_filter
from cartlake.streaming.runner import Flow
from cartlake.streaming.silver import LatestVersionFlow

_SEQUENCE = (PURCHASED_AT, KAFKA_TIMESTAMP, KAFKA_OFFSET, "customer_id", "order_status")
_ORDERS_SCHEMA = f"""order_id string, {PURCHASED_AT} timestamp, {KAFKA_TIMESTAMP} timestamp, {KAFKA_OFFSET} bigint,
    customer_id string, order_status string, item_count bigint, revenue {SUBTOTAL_TYPE}, customer_state string,
    customer_found boolean"""
_TOTALS_SCHEMA = f"customer_state string, purchase_month date, order_count bigint, item_count bigint, revenue {SUBTOTAL_TYPE}"


class LiveRevenueFlow(Flow):
    """Adds delivered orders to the totals and retracts their contributions when a newer version differs.

    Each batch looks up only its own items and customers in silver. Each order is stored with its
    contribution, so retractions are exact even if those tables have since changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        items: LatestVersionFlow,
        customers: LatestVersionFlow,
    ):
        super().__init__(spark, root)
        self.items = items
        self.customers = customers
        self.totals = Table(spark, f"{root}/totals", _TOTALS_SCHEMA)
        self.orders = KeyedTable(
            spark,
            f"{root}/orders",
            _latest_orders,
            _ORDERS_SCHEMA,
            cluster_by=["order_id"],
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return STREAM_ORDERS.accepted(unpack_orders(messages)).select(
            "order_id", *_SEQUENCE
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        with Scratch(self.spark, "orders") as scratch:
            updates = scratch.keep(self._valued(scratch.keep(_latest_orders(batch))))
            before = self.orders.read(
                before=version, only=batch_key_filter(updates, "order_id")
            )
            after = upsert_latest(before, updates, ["order_id"], _SEQUENCE)
            totals = _sum_totals(
                self.totals.read(before=version),
                _contributions(after, 1),
                _contributions(before, -1),
            )
            run_in_parallel(
                self.spark,
                lambda: self.totals.overwrite(totals, version),
                lambda: self.orders.upsert(updates, version),
            )

    def _valued(self, orders: DataFrame) -> DataFrame:
        """Enrich orders with their item count, revenue and customer state."""
        items = self.items.current(batch_key_filter(orders, "order_id")).groupBy(
            "order_id"
        )
        order_totals = items.agg(
            count("*").alias("item_count"), subtotal("price").alias("revenue")
        )
        customers = self.customers.current(batch_key_filter(orders, "customer_id"))
        customer_states = customers.selectExpr(
            "customer_id", "customer_state", "true AS customer_found"
        )
        return lookup(
            orders.join(order_totals, "order_id", "left"),
            customer_states,
            "customer_id",
        )

    def result(self) -> DataFrame:
        return self.totals.read().withColumn("revenue", round_total("revenue"))


def _latest_orders(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions, ["order_id"], _SEQUENCE)


def _contributions(orders: DataFrame, sign: int) -> DataFrame:
    """Return each eligible order's contribution to the totals, or its retraction if ``sign`` is negative."""
    return orders.where(
        is_delivered() & col("customer_found") & isnotnull("item_count")
    ).select(
        "customer_state",
        utc_month(PURCHASED_AT).alias(PURCHASE_MONTH),
        lit(sign).alias("order_count"),
        (col("item_count") * sign).alias("item_count"),
        (col("revenue") if sign > 0 else negate_subtotal("revenue")).alias("revenue"),
    )


def _sum_totals(*partial_totals: DataFrame) -> DataFrame:
    """Sum partial totals by state and month, dropping groups with no remaining orders."""
    return (
        union_all(partial_totals)
        .groupBy("customer_state", PURCHASE_MONTH)
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("item_count").alias("item_count"),
            sum_subtotals("revenue").alias("revenue"),
        )
        .where("order_count > 0")
    )
