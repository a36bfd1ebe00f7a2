"""Revenue from delivered orders by category, state and month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    grouping_id,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    trim,
    try_divide,
    when,
)

from cartlake.datasets import FILE_TIME
from cartlake.functions.money import (
    round_total,
    subtotal,
    sum_subtotals,
    total_to_double,
)
from cartlake.layers.silver import CATEGORY, PURCHASE_MONTH, PURCHASED_AT, Silver
from cartlake.layers.specs import STREAM_CUSTOMERS
from cartlake.operators.keyed import latest_per_key, union_all
from cartlake.operators.sequences import Sequences, max_before, overall


def aggregate_monthly_category_sales(silver: Silver) -> DataFrame:
    """Sum sales by category and purchase month, as an exact ``total`` and an unrounded double ``amount``."""
    product_months = silver.with_category(silver.sales_by("product_id", PURCHASE_MONTH))
    totals = product_months.groupBy(CATEGORY, PURCHASE_MONTH).agg(
        sum_subtotals("price").alias("total")
    )
    return totals.withColumn("amount", total_to_double("total"))


def cube(silver: Silver) -> DataFrame:
    """Aggregate items, distinct orders and revenue for every grouping set of category, state and month.

    An order has one state and one month, so order counts are additive across those dimensions. Only
    category needs separate distinct counts with and without it, which expands the input 2x instead
    of the 8x of a full cube.
    """
    state, month = "customer_state", PURCHASE_MONTH
    sales = silver.sales("order_id", "product_id", "customer_id", month, "price")
    base_aggregates = (
        silver.with_category(silver.with_customer(sales, state))
        .withColumn(CATEGORY, explode(array(CATEGORY, lit(None))))
        .groupBy(CATEGORY, state, month)
        .agg(
            count("*").alias("items"),
            count_distinct("order_id").alias("orders"),
            subtotal("price").alias("amount"),
        )
    )
    grouping_sets = [
        [CATEGORY, state, month],
        [CATEGORY, state],
        [CATEGORY, month],
        [CATEGORY],
    ]
    totals = base_aggregates.groupingSets(grouping_sets, CATEGORY, state, month).agg(
        (isnull(CATEGORY).cast("int") * 4 + grouping_id())
        .cast("int")
        .alias("rollup_level"),
        F.sum("items").alias("item_count"),
        F.sum("orders").alias("order_count"),
        round_total(sum_subtotals("amount")).alias("revenue"),
    )
    return totals.select(
        "rollup_level", CATEGORY, state, month, "item_count", "order_count", "revenue"
    )


def compute_monthly_growth(
    silver: Silver, bronze_category_names: DataFrame
) -> DataFrame:
    """Compute monthly revenue, month-over-month growth and a running total per category, with translated names."""
    translations = bronze_category_names.select(
        trim(CATEGORY).alias(CATEGORY), FILE_TIME, "translated_name"
    ).dropna()
    monthly_sales = aggregate_monthly_category_sales(silver).join(
        latest_per_key(translations, [CATEGORY], [FILE_TIME]), CATEGORY, "left"
    )

    category_window = Window.partitionBy(CATEGORY).orderBy(PURCHASE_MONTH)
    is_consecutive_month = add_months(
        lag(PURCHASE_MONTH).over(category_window), 1
    ) == col(PURCHASE_MONTH)
    previous_revenue = when(
        is_consecutive_month, lag(round_total("total")).over(category_window)
    ).otherwise(0.0)
    return monthly_sales.select(
        CATEGORY,
        PURCHASE_MONTH,
        coalesce("translated_name", CATEGORY).alias("translated_name"),
        round_total("total").alias("revenue"),
        previous_revenue.alias("previous_revenue"),
        round_total(sum_subtotals("total", category_window)).alias("running_revenue"),
    ).withColumn("growth_factor", try_divide("revenue", "previous_revenue"))


def compute_revenue_by_state_at_purchase(
    silver: Silver, bronze_customers: DataFrame
) -> DataFrame:
    """Aggregate revenue by customer state at purchase time, and count items whose customer is now in another state.

    Orders that predate all versions of their customer use the earliest version. The as-of join sorts orders
    and versions into one timeline per customer, which avoids comparing each order with every version.
    """
    versions = STREAM_CUSTOMERS.per_delivery(
        bronze_customers, ["customer_id", FILE_TIME, "customer_state"]
    ).select(
        "customer_id",
        col(FILE_TIME).alias("at"),
        struct(FILE_TIME, "customer_state").alias("version"),
    )
    purchases = silver.sales_by("customer_id", PURCHASED_AT).withColumnRenamed(
        PURCHASED_AT, "at"
    )
    events = union_all([versions, purchases]).withColumn(
        "is_purchase", isnull("version")
    )
    timeline = Sequences.by_range(
        events, ["customer_id"], ["at", "is_purchase"]
    ).with_measures(
        on_record=max_before("version"),
        oldest=overall(F.min, "version"),
        newest=overall(F.max, "version"),
    )
    state_changed = ~col("customer_state").eqNullSafe(col("newest.customer_state"))
    return (
        timeline.rows.where(col("is_purchase") & isnotnull("newest"))
        .withColumn("customer_state", coalesce("on_record", "oldest")["customer_state"])
        .groupBy("customer_state")
        .agg(
            F.sum("item_count").alias("item_count"),
            round_total(sum_subtotals("price")).alias("revenue"),
            F.sum(when(state_changed, col("item_count")).otherwise(0)).alias(
                "moved_items"
            ),
        )
    )
