"""Detection of order items shipped after their shipping deadline."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, isnotnull

from cartlake.datasets import KAFKA_OFFSET, KAFKA_PARTITION, KAFKA_TIMESTAMP
from cartlake.functions.times import to_micros, micros_between, period_index
from cartlake.layers.specs import STREAM_ORDER_ITEMS, STREAM_ORDERS
from cartlake.operators.joins import find_skewed_keys, tiled_join, filter_by_batch_keys
from cartlake.operators.keyed import union_all
from cartlake.sources.topic import unpack_orders
from cartlake.storage.scratch import Scratch
from cartlake.storage.tables import Table
from cartlake.streaming.runner import Flow

MAX_DELAY = timedelta(days=30)

_MATCHES_SCHEMA = """order_id string, order_item_id string, seller_id string, shipping_limit_date timestamp,
    kafka_partition bigint, kafka_offset bigint, shipped_at timestamp"""
_LINE_COLUMNS = ("order_id", "order_item_id", "seller_id", "shipping_limit_date")
_SHIPMENT_COLUMNS = ("order_id", "kafka_partition", "kafka_offset", "shipped_at")


class LateShipmentFlow(Flow):
    """Joins shipment events to order items whose shipping deadline passed at most ``max_delay`` earlier.

    Either side may arrive first and arbitrarily late, so state can never be evicted. Both sides
    are therefore stored in Parquet rather than a state store, and skewed orders use a tiled
    join. Each match is written once, by the batch in which the later of its two rows arrives.
    """

    def __init__(
        self, spark: SparkSession, root: str, max_delay: timedelta = MAX_DELAY
    ):
        super().__init__(spark, root)
        self.max_delay = max_delay
        self.seen = Table(spark, f"{root}/seen", f"{_MATCHES_SCHEMA}, period bigint")
        self.matches = Table(spark, f"{root}/matches", _MATCHES_SCHEMA)

    def prepare(self, messages: DataFrame, items: DataFrame) -> DataFrame:
        line_items = (
            STREAM_ORDER_ITEMS.clean(items)
            .select(*_LINE_COLUMNS)
            .dropna(subset=["shipping_limit_date"])
        )
        shipments = (
            STREAM_ORDERS.clean(unpack_orders(messages))
            .where(col("order_status") == "shipped")
            .select("order_id", KAFKA_PARTITION, KAFKA_OFFSET, KAFKA_TIMESTAMP)
            .toDF(*_SHIPMENT_COLUMNS)
        )
        return union_all([line_items, shipments]).dropna(subset=["order_id"])

    def apply(self, batch: DataFrame, version: int) -> None:
        period = period_index(
            coalesce("shipped_at", "shipping_limit_date"), self.max_delay
        )
        new_rows = self.seen.append(batch.withColumn("period", period), version)
        # Matching rows are in the same or an adjacent period, so predicate pushdown can skip the rest of the history.
        min_period, max_period = (
            new_rows.agg(agg_func("period")).scalar() for agg_func in (F.min, F.max)
        )
        history = self.seen.read(before=version).where(
            col("period").between(min_period - 1, max_period + 1)
        )
        history = history.transform(filter_by_batch_keys(new_rows, "order_id"))
        join_inputs = (
            [(new_rows.union(history), new_rows), (new_rows, history)]
            if version
            else [(new_rows, new_rows)]
        )
        with Scratch(self.spark, "crowded") as scratch:
            self.matches.append(
                union_all(self._match(*pair, scratch) for pair in join_inputs), version
            )

    def _match(
        self, item_source: DataFrame, shipment_source: DataFrame, scratch: Scratch
    ) -> DataFrame:
        line_items = item_source.where(isnotnull("shipping_limit_date")).select(
            *_LINE_COLUMNS, "period"
        )
        shipments = shipment_source.where(isnotnull("shipped_at")).select(
            *_SHIPMENT_COLUMNS,
            explode(array(col("period") - 1, "period")).alias("period"),
        )
        delay = micros_between("shipping_limit_date", "shipped_at")
        join_keys = ["order_id", "period"]
        joined = tiled_join(
            line_items,
            shipments,
            join_keys,
            scratch.keep(find_skewed_keys(line_items, shipments, join_keys)),
        )
        return joined.where(delay.between(1, to_micros(self.max_delay))).drop("period")

    def result(self) -> DataFrame:
        return self.matches.read()
