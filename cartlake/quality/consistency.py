"""Consistency checks within and across silver tables."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, struct, when

from cartlake.datasets import KAFKA_OFFSET
from cartlake.functions.parsing import to_instant
from cartlake.functions.times import HOUR, to_micros, micros_between, utc_month
from cartlake.layers.gold import monthly_trends
from cartlake.layers.silver import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    Silver,
    is_delivered,
)
from cartlake.layers.specs import QUALITY_FLAG
from cartlake.operators.keyed import union_all

# (source table, target table, join key) for every join that gold depends on.
KEY_RELATIONSHIPS = (
    ("items", "orders", "order_id"),
    ("payments", "orders", "order_id"),
    ("orders", "items", "order_id"),
    ("orders", "payments", "order_id"),
    ("items", "products", "product_id"),
    ("orders", "customers", "customer_id"),
)
# Order columns that have the same data type in the batch and streaming branches.
COMPARED_FIELDS = (
    "customer_id",
    "order_status",
    PURCHASED_AT,
    "order_approved_at",
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
)
# Order lifecycle steps, in their required chronological order.
STEPS = ("purchased", "approved", "shipped", "delivered")


def quality_flags_by_month(silver: Silver) -> DataFrame:
    """Count total, delivered and topic-sourced orders by purchase month and quality flag."""
    counts_df = (
        silver.orders(PURCHASED_AT, "order_status", KAFKA_OFFSET, QUALITY_FLAG)
        .groupBy(
            utc_month(PURCHASED_AT).alias("purchase_month"),
            col(QUALITY_FLAG).alias("quality_flag"),
        )
        .agg(
            count("*").alias("order_count"),
            count_if(is_delivered()).alias("delivered_count"),
            count(KAFKA_OFFSET).alias("topic_count"),
        )
    )
    month_total = F.sum("order_count").over(Window.partitionBy("purchase_month"))
    return counts_df.withColumn("month_share", col("order_count") / month_total)


def timeline_violations(silver: Silver) -> DataFrame:
    """Return one row per current order and pair of lifecycle steps with out-of-order timestamps."""
    orders_df = (
        silver.orders(
            "order_id",
            PURCHASED_AT,
            "order_approved_at",
            "order_delivered_carrier_date",
            DELIVERED_AT,
        )
        .toDF("order_id", *STEPS)
        .withColumn("shipped", to_instant("shipped"))
    )
    gaps = (
        (micros_between(later, earlier) / to_micros(HOUR)).alias(
            f"{later}_before_{earlier}"
        )
        for earlier, later in combinations(STEPS, 2)
    )
    return (
        orders_df.select("order_id", *gaps)
        .unpivot("order_id", None, "fault", "hours_early")
        .where("hours_early > 0")
    )


def orphan_keys(silver: Silver) -> DataFrame:
    """For each relationship, return the join key values present in the source table but missing from the target.

    Counting key values by table checks all six relationships with a single shuffle and no joins.
    """
    keys_by_table: dict[str, set[str]] = {}
    for source, target, key in KEY_RELATIONSHIPS:
        keys_by_table.setdefault(source, set()).add(key)
        keys_by_table.setdefault(target, set()).add(key)

    readers = {
        "orders": silver.orders,
        "customers": silver.customers,
        "items": silver.items,
        "payments": silver.payments,
        "products": silver.products,
    }
    key_values_df = union_all(
        readers[table](*sorted(keys))
        .unpivot([], None, "key", "missing_key")
        .withColumn("table", lit(table))
        for table, keys in keys_by_table.items()
    )
    counts_df = key_values_df.groupBy("key", "missing_key").agg(
        *(count_if(col("table") == table).alias(table) for table in keys_by_table)
    )
    orphan_counts = (
        when((col("key") == key) & (col(target) == 0), col(source)).alias(
            f"{source}_to_{target}"
        )
        for source, target, key in KEY_RELATIONSHIPS
    )
    orphans_df = counts_df.select("missing_key", *orphan_counts).unpivot(
        "missing_key", None, "link", "source_rows"
    )
    return orphans_df.where("source_rows > 0").select(
        "link", "missing_key", "source_rows"
    )


def order_differences(
    batch_orders_df: DataFrame, stream_orders_df: DataFrame
) -> DataFrame:
    """Return orders that exist in only one branch or whose values differ between the branches."""
    batch, stream = col("batch"), col("stream")
    joined_df = batch_orders_df.select(
        "order_id", struct(*COMPARED_FIELDS).alias("batch")
    ).join(
        stream_orders_df.select("order_id", struct(*COMPARED_FIELDS).alias("stream")),
        "order_id",
        "full",
    )
    changed_cols = concat_ws(
        ",",
        *(
            when(~batch[name].eqNullSafe(stream[name]), name)
            for name in COMPARED_FIELDS
        ),
    )
    return joined_df.where(~batch.eqNullSafe(stream)).select(
        "order_id",
        when(stream.isNull(), "batch_only")
        .when(batch.isNull(), "stream_only")
        .otherwise("differs")
        .alias("verdict"),
        when(batch != stream, changed_cols).alias("changed_columns"),
        batch["order_status"].alias("batch_status"),
        stream["order_status"].alias("stream_status"),
    )


def revenue_gap(first: Silver, latest: Silver) -> DataFrame:
    """The monthly gold figures from first versions beside those from latest versions; 0 where one has no sales."""
    month_keys = ["order_year", "order_month"]
    first_df = monthly_trends(first).toDF(*month_keys, "first_items", "first_revenue")
    latest_df = monthly_trends(latest).toDF(
        *month_keys, "latest_items", "latest_revenue"
    )
    joined_df = first_df.join(latest_df, month_keys, "full").fillna(0)
    return joined_df.withColumn(
        "revenue_gap", F.round(col("latest_revenue") - col("first_revenue"), 2)
    )
