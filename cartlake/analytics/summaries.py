"""Approximate aggregations using bounded-size sketches, and order sampling for development."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
)

from cartlake.layers.silver import CATEGORY, PURCHASE_MONTH, Silver
from cartlake.operators.joins import filter_by_keys
from cartlake.operators.keyed import union_all

# 2 ** 14 HyperLogLog buckets take at most 16 KB and have a standard error of 0.8 percent.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# Bounds the error of the frequent-items sketch to 0.1 percent of the total row count.
MAX_TRACKED_KEYS = 4_096
# Midpoint between the 1 percent share that must be detected and the 0.5 percent share that must not be reported.
HOT_KEY_MIN_SHARE = 0.0075
_SKETCH_MERGE_BUCKETS = 512
SAMPLE_SEED = 20230101
_SAMPLE_HASH_BUCKETS = 1_000_000_000


def buyer_sketches(silver: Silver) -> DataFrame:
    """Return the number of items sold and a HyperLogLog sketch of customer IDs per category and month."""
    # Hash the ID first because the sketch ignores empty strings.
    customer_sketch = hll_sketch_agg(xxhash64("customer_id"), HLL_BITS)
    sales_df = silver.with_category(
        silver.sales("product_id", "customer_id", PURCHASE_MONTH)
    )
    return sales_df.groupBy(CATEGORY, PURCHASE_MONTH).agg(
        count("*").alias("item_count"), customer_sketch.alias("accounts")
    )


def roll_up_buyers(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers per category-month pair, category, month and overall."""
    return sketches_df.cube(CATEGORY, PURCHASE_MONTH).agg(
        F.sum("item_count").alias("item_count"),
        hll_sketch_estimate(hll_union_agg("accounts")).alias("customer_estimate"),
    )


def estimate_price_quantiles(silver: Silver) -> DataFrame:
    """Estimate the median, 90th and 99th percentile price per category, regardless of order status."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("price", list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        silver.with_category(silver.items("product_id", "price"))
        .groupBy(CATEGORY)
        .agg(
            count("*").alias("item_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = HOT_KEY_MIN_SHARE
) -> DataFrame:
    """Find values whose estimated share of a column's non-null rows is at least ``min_share``.

    Runs in a single pass and shuffles only sketches. These are merged in two stages because a large scan
    has many tasks, each producing its own sketches.
    """
    values_df = df.unpivot([], list(columns), "key_column", "key_value").where(
        isnotnull("key_value")
    )
    sketches_df = (
        values_df.withColumn("lot", spark_partition_id() % _SKETCH_MERGE_BUCKETS)
        .groupBy("key_column", "lot")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(key_value, {MAX_TRACKED_KEYS}) AS sketch"),
        )
        .groupBy("key_column")
        .agg(
            F.sum("rows").alias("total_rows"),
            expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_KEYS}) AS sketch"),
        )
    )
    top_keys = inline(
        expr(f"approx_top_k_estimate(sketch, {int(1 / min_share)})")
    ).alias("key_value", "row_estimate")
    estimates_df = sketches_df.select("key_column", top_keys, "total_rows")
    return estimates_df.where(col("row_estimate") >= col("total_rows") * min_share)


def sample_orders(
    orders_df: DataFrame, detail_dfs: Sequence[DataFrame], fraction: float = 0.1
) -> list[DataFrame]:
    """Return a sample of orders, followed by the matching rows from each of ``detail_dfs``.

    Sampling depends only on a hash of the order ID, so every table is filtered before any shuffle.
    """
    hash_bucket = pmod(
        xxhash64(lit(SAMPLE_SEED), "order_id"), lit(_SAMPLE_HASH_BUCKETS)
    )
    is_sampled = isnotnull("order_id") & (hash_bucket < fraction * _SAMPLE_HASH_BUCKETS)
    sampled_df = orders_df.where(is_sampled)
    filter_to_sampled_orders = filter_by_keys(
        sampled_df.select("order_id").distinct(), "order_id"
    )
    return [
        sampled_df,
        *(filter_to_sampled_orders(df.where(is_sampled)) for df in detail_dfs),
    ]


def count_rows_per_order(**tables: DataFrame) -> DataFrame:
    """Count rows per ``order_id``, with one count column for each named table."""
    order_ids_df = union_all(
        df.select("order_id", lit(name).alias("table")) for name, df in tables.items()
    )
    return order_ids_df.groupBy("order_id").agg(
        *(count_if(col("table") == name).alias(name) for name in tables)
    )
