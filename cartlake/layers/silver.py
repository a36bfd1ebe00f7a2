"""Access to the five silver tables and the base joins used by most reports."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull, isnull, lit, when

from cartlake.datasets import (
    CUSTOMERS,
    FILE_TIME,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDERS,
    PRODUCTS,
    Dataset,
)
from cartlake.functions.money import subtotal, sum_subtotals
from cartlake.functions.payloads import parse_object
from cartlake.functions.times import utc_date, utc_month
from cartlake.layers.bronze import received_rows
from cartlake.layers.specs import (
    HAS_KNOWN_STATUS,
    QUALITY_FLAG,
    STREAM_ORDERS,
    STREAM_SPECS,
)
from cartlake.operators.expectations import is_accepted
from cartlake.operators.joins import lookup, bitmap_anti_join
from cartlake.operators.keyed import latest_per_key, union_all
from cartlake.sources.archive import Archive
from cartlake.storage.scratch import Scratch

CATEGORY = "product_category_name"
DEFAULT_CATEGORY = "uncategorized"
BUYER_ID = "customer_unique_id"
PURCHASED_AT = "order_purchase_timestamp"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"
PURCHASE_MONTH = "purchase_month"
JOIN_KEYS = ("order_id", "customer_id", "product_id")


@dataclass(frozen=True)
class Silver:
    """The current state of the orders, customers, items, payments and products tables.

    Every method returns only the requested columns. When the tables are computed from raw rows,
    this column pruning avoids reading, parsing and shuffling unused columns.
    """

    read: Callable[[Dataset, Sequence[str]], DataFrame]
    stored_subtotals: DataFrame | None = None
    unsold_orders: DataFrame | None = None
    stored_sales: DataFrame | None = None

    @classmethod
    def from_tables(cls, read_table: Callable[[Dataset], DataFrame]) -> "Silver":
        """Create an instance backed by stored tables, such as those of ``Branch.silver``."""
        return cls(lambda dataset, columns: read_table(dataset).select(*columns))

    @classmethod
    def from_archive(cls, archive: Archive) -> "Silver":
        """Compute the streaming branch's tables from the archive without materializing them."""
        return cls(
            lambda dataset, columns: STREAM_SPECS[dataset].current(
                received_rows(archive, dataset), columns
            )
        )

    @classmethod
    def first_arrivals(cls, archive: Archive) -> "Silver":
        """Compute the tables like ``from_archive``, but keep the first version of each key."""
        return cls.from_tables(
            lambda dataset: STREAM_SPECS[dataset].first(received_rows(archive, dataset))
        )

    def transformed(self, transform: Callable[[DataFrame], DataFrame]) -> "Silver":
        """Return a copy that applies a value transform, such as one from ``make_id_packer``, to every table."""
        materialized = {
            name: transform(value)
            for name, value in vars(self).items()
            if isinstance(value, DataFrame)
        }
        return replace(
            self,
            read=lambda dataset, columns: transform(self.read(dataset, columns)),
            **materialized,
        )

    def orders(self, *columns: str) -> DataFrame:
        """Return one row per order."""
        return self.read(ORDERS, columns)

    def customers(self, *columns: str) -> DataFrame:
        """Return one row per customer account."""
        return self.read(CUSTOMERS, columns)

    def items(self, *columns: str) -> DataFrame:
        """Return one row per order line, regardless of order status."""
        return self.read(ORDER_ITEMS, columns)

    def payments(self, *columns: str) -> DataFrame:
        """Return one row per payment, regardless of order status."""
        return self.read(ORDER_PAYMENTS, columns)

    def products(self, *columns: str) -> DataFrame:
        """Return one row per product."""
        return self.read(PRODUCTS, columns)

    def buyers(self) -> DataFrame:
        """Map each ``customer_id`` to its buyer ID, excluding accounts without one."""
        return self.customers("customer_id", BUYER_ID).where(isnotnull(BUYER_ID))

    def delivered_orders(self, *columns: str) -> DataFrame:
        """Return orders whose current status is delivered. ``columns`` may include the derived ``purchase_month``."""
        fields = dict.fromkeys(
            name
            for name in ("order_status", PURCHASED_AT, *columns)
            if name != PURCHASE_MONTH
        )
        delivered_df = self.orders(*fields).where(is_delivered())
        return delivered_df.select(
            *(
                utc_month(PURCHASED_AT).alias(c) if c == PURCHASE_MONTH else c
                for c in columns
            )
        )

    def sales(self, *columns: str) -> DataFrame:
        """Return the items of delivered orders, with the requested item and order columns."""
        if self.stored_sales is not None and set(columns) <= set(
            self.stored_sales.columns
        ):
            return self.stored_sales.select(*columns)
        return self._of_delivered_orders(ORDER_ITEMS, columns)

    def with_sales(self, columns: Sequence[str], scratch: Scratch) -> "Silver":
        """Return a copy with the given ``sales`` columns materialized, so the join runs only once."""
        return replace(
            self, stored_sales=scratch.keep(self.sales(*columns), dense=True)
        )

    def settled_payments(self, *columns: str) -> DataFrame:
        """Return the payments of delivered orders, with the requested payment and order columns."""
        return self._of_delivered_orders(ORDER_PAYMENTS, columns)

    def sales_by(self, *keys: str, amounts: Sequence[str] = ("price",)) -> DataFrame:
        """Aggregate ``sales`` by ``keys`` into an ``item_count`` and an exact ``subtotal`` for each of ``amounts``.

        When the grouping keys allow it, items are pre-aggregated per order before the join to orders.
        """
        totals_df = self.stored_subtotals
        if (
            totals_df is not None
            and len(keys) == 1
            and {*keys, *amounts} <= set(totals_df.columns)
        ):
            return totals_df.where(col("grouped_by") == keys[0]).select(
                *keys, "item_count", *amounts
            )
        if set(keys) & set(ORDER_ITEMS.columns):
            return (
                self.sales(*keys, *amounts)
                .groupBy(*keys)
                .agg(*_subtotal_aggregates(amounts))
            )
        per_order = (
            self.items("order_id", *amounts)
            .groupBy("order_id")
            .agg(*_subtotal_aggregates(amounts))
        )
        orders_df = self.delivered_orders("order_id", *keys).join(per_order, "order_id")
        total_exprs = (sum_subtotals(amount).alias(amount) for amount in amounts)
        return orders_df.groupBy(*keys).agg(
            F.sum("item_count").alias("item_count"), *total_exprs
        )

    def with_subtotals(
        self, keys: Sequence[str], amounts: Sequence[str], scratch: Scratch
    ) -> "Silver":
        """Return a copy with ``sales_by`` materialized separately for each order column in ``keys``.

        This needs a single join, on per-order totals. It also identifies the undelivered orders referenced by
        items and payments, so later queries can anti-join on those instead of joining the orders table.
        """
        items_df = self.items("order_id", *amounts).withColumn("is_item", lit(True))
        per_order = union_all([items_df, self.payments("order_id")]).groupBy("order_id")
        per_order = per_order.agg(*_subtotal_aggregates(amounts, counted="is_item"))
        delivered_df = self.delivered_orders("order_id", *keys).withColumn(
            "is_sold", lit(True)
        )
        groupings = when(isnull("is_sold"), lit(["order_id"])).when(
            col("item_count") > 0, lit(list(keys))
        )
        group_columns = (
            when(col("grouped_by") == key, col(key)).alias(key)
            for key in ("order_id", *keys)
        )
        totals_df = (
            per_order.join(delivered_df, "order_id", "left")
            .withColumn("grouped_by", explode(groupings))
            .groupBy("grouped_by", *group_columns)
            .agg(
                F.sum("item_count").alias("item_count"),
                *(sum_subtotals(amount).alias(amount) for amount in amounts),
            )
        )
        materialized_df = scratch.keep(totals_df, dense=True)
        unsold_df = materialized_df.select("order_id").where(isnotnull("order_id"))
        return replace(
            self,
            stored_subtotals=materialized_df.drop("order_id"),
            unsold_orders=unsold_df,
        )

    def with_category(self, df: DataFrame, one_row_each: bool = False) -> DataFrame:
        """Add the product category by joining on ``product_id``; unknown products are uncategorized.

        Set ``one_row_each`` if ``df`` was just aggregated by the join key. It then has no key skew, so a
        plain join can reuse its partitioning.
        """
        join = DataFrame.join if one_row_each else lookup
        return join(
            df, self.products("product_id", CATEGORY), "product_id", "left"
        ).fillna({CATEGORY: DEFAULT_CATEGORY})

    def with_customer(
        self,
        df: DataFrame,
        *columns: str,
        how: str = "left",
        one_row_each: bool = False,
    ) -> DataFrame:
        """Add customer columns by joining on ``customer_id``. See ``with_category`` for ``one_row_each``."""
        join = DataFrame.join if one_row_each else lookup
        return join(df, self.customers("customer_id", *columns), "customer_id", how)

    def _of_delivered_orders(
        self, dataset: Dataset, columns: Sequence[str]
    ) -> DataFrame:
        detail_columns = [
            name for name in columns if name in dataset.columns and name != "order_id"
        ]
        order_columns = [name for name in columns if name not in dataset.columns]
        df = self.read(dataset, ["order_id", *detail_columns])
        if self.unsold_orders is not None and not order_columns:
            return bitmap_anti_join(
                df.where(isnotnull("order_id")), self.unsold_orders, "order_id"
            ).select(*columns)
        return lookup(
            df, self.delivered_orders("order_id", *order_columns), "order_id", "inner"
        ).select(*columns)


def build_silver_from_archive(spark: SparkSession, data_dir: str) -> Silver:
    """Build the silver tables from the archive in ``data_dir``."""
    return Silver.from_archive(Archive(spark, data_dir))


def _subtotal_aggregates(amounts: Sequence[str], counted: str = "*") -> list[Column]:
    return [
        count(counted).alias("item_count"),
        *(subtotal(amount).alias(amount) for amount in amounts),
    ]


def is_delivered() -> Column:
    """Return whether an order is delivered and therefore counts as a sale."""
    return col("order_status") == "delivered"


def is_late() -> Column:
    """Return whether an order was delivered on a later UTC date than estimated; null if either date is null."""
    return utc_date(DELIVERED_AT) > utc_date(ESTIMATED_DELIVERY_AT)


def order_versions_sql(archive: Archive) -> str:
    """Build SQL selecting all accepted order versions before deduplication, with their origin and arrival time.

    Unlike a DataFrame, a view defined by this SQL refreshes the archive's file listing on every query.
    """
    spec = STREAM_ORDERS
    fields = ", ".join(ORDERS.columns)
    cleaned_exprs = (
        f"{spec.conversions[c].sql(c)} AS {c}" if c in spec.conversions else c
        for c in ORDERS.columns
    )
    return f"""
        WITH received AS (
            SELECT {fields}, 'file' AS origin, file_time AS arrival_time FROM {archive.records_relation(ORDERS)}
            UNION ALL
            SELECT parsed.*, 'topic', kafka_timestamp FROM (
                SELECT kafka_timestamp, {parse_object.sql("kafka_value", ORDERS.schema)} AS parsed
                FROM {archive.messages_relation()})
        ), cleaned AS (SELECT {", ".join(cleaned_exprs)}, origin, arrival_time FROM received)
        SELECT {fields}, {spec.derived[QUALITY_FLAG]} AS {QUALITY_FLAG}, origin, arrival_time,
            ({HAS_KNOWN_STATUS.condition}) IS NOT TRUE AS status_warning
        FROM cleaned WHERE {is_accepted.sql(spec.rules)}"""


def get_latest_seller_value(bronze_sellers_df: DataFrame, value: Column) -> DataFrame:
    """Return the named column ``value`` from the latest file for each ``seller_id``; ties take the greatest value."""
    versions_df = bronze_sellers_df.select("seller_id", FILE_TIME, value)
    return latest_per_key(versions_df, ["seller_id"], [FILE_TIME]).drop(FILE_TIME)
