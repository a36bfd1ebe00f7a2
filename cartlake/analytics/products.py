"""Product analytics: revenue rankings, price outliers and market basket analysis."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    col,
    collect_set,
    count_distinct,
    desc,
    isnotnull,
    lit,
    size,
    sort_array,
    try_divide,
    when,
)

from cartlake.functions.money import rounded_sum, to_cents
from cartlake.layers.silver import CATEGORY, Silver
from cartlake.operators.baskets import Baskets
from cartlake.operators.joins import lookup
from cartlake.operators.keyed import top_per_key
from cartlake.operators.quantiles import exact_quantiles
from cartlake.operators.sequences import Sequences, overall, sum_before
from cartlake.session import run_in_parallel
from cartlake.storage.scratch import materialize

CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def top_products(silver: Silver, count: int = 5) -> DataFrame:
    """Return the top ``count`` products by revenue in each category, with their share of category revenue."""
    product_revenue = (
        silver.sales("product_id", "price")
        .where(isnotnull("product_id"))
        .groupBy("product_id")
        .agg(F.count("*").alias("item_count"), rounded_sum("price").alias("revenue"))
    )
    products = materialize(silver.with_category(product_revenue), "products")
    totals = products.groupBy(CATEGORY).agg(rounded_sum("revenue").alias("total"))
    top_n = top_per_key(
        products,
        [CATEGORY],
        [desc("revenue"), asc("product_id")],
        count,
        "product_rank",
    )
    share = try_divide("revenue", "total").alias("category_share")
    return top_n.join(totals, CATEGORY).select(
        CATEGORY, "product_rank", "product_id", "item_count", "revenue", share
    )


def abc_classes(silver: Silver) -> DataFrame:
    """Rank and classify sold products by revenue: A covers the first 80 percent, B the next 15 and C the rest."""
    products = (
        silver.sales("product_id", "price")
        .where(isnotnull("product_id"))
        .groupBy("product_id")
        .agg(F.sum(to_cents("price")).alias("revenue_cents"))
        .withColumn("descending", -col("revenue_cents"))
    )
    cents = col("revenue_cents").cast("decimal(20,0)")
    ranked = Sequences.by_range(
        products, [], ["descending", "product_id"]
    ).with_measures(
        better=sum_before(lit(1)), ahead=sum_before(cents), total=overall(F.sum, cents)
    )
    preceding_cents = col("ahead")
    total_cents = col("total")
    abc_class = (
        when(preceding_cents * 100 < total_cents * CLASS_A_PERCENT, "A")
        .when(preceding_cents * 100 < total_cents * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.rows.select(
        "product_id",
        (col("better") + 1).alias("product_rank"),
        "revenue_cents",
        try_divide(
            (preceding_cents + cents).cast("double"), total_cents.cast("double")
        ).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def find_price_outliers(
    silver: Silver, factor: float = 4, min_items: int = 5
) -> DataFrame:
    """Return order lines priced more than ``factor`` times above or below their product's median.

    Products with fewer than ``min_items`` order lines are skipped.
    """
    order_lines = silver.items(
        "order_id", "order_item_id", "product_id", "price"
    ).where(isnotnull("product_id"))
    order_lines = materialize(order_lines, "lines")
    median_prices = (
        exact_quantiles(order_lines, ["product_id"], "price", {"median_price": 0.5})
        .selectExpr("product_id", "median_price", "value_count AS product_items")
        .where(col("product_items") >= min_items)
    )
    price = col("price")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    flagged_lines = lookup(
        order_lines, median_prices, "product_id", "inner"
    ).withColumn("direction", direction)
    return flagged_lines.where(isnotnull("direction"))


def _build_baskets(silver: Silver) -> Baskets:
    return Baskets(silver.items("order_id", "product_id"), "order_id", "product_id")


def compute_pair_affinity(silver: Silver, min_orders: int = 3) -> DataFrame:
    """Compute lift for product pairs that co-occur in at least ``min_orders`` orders."""
    baskets = _build_baskets(silver)
    pairs = baskets.frequent_pairs(min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    pairs = lookup(
        pairs, baskets.supports.toDF("product_a", "orders_a"), "product_a", "inner"
    )
    pairs = lookup(
        pairs, baskets.supports.toDF("product_b", "orders_b"), "product_b", "inner"
    )
    total_orders = baskets.members.agg(count_distinct("basket").cast("double")).scalar()
    lift_denominator = col("orders_a").cast("double") * col("orders_b")
    return pairs.withColumn(
        "lift", col("pair_orders") * total_orders / lift_denominator
    )


def compute_copurchase_rank(
    silver: Silver, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each product's weighted PageRank in the co-purchase graph."""
    graph = _build_baskets(silver).graph()
    degrees, scores = run_in_parallel(
        graph.spark,
        graph.neighbour_counts,
        lambda: graph.page_rank(iterations, damping),
    )
    return degrees.join(scores, "item").withColumnRenamed("item", "product_id")


def find_frequent_category_sets(
    silver: Silver, min_baskets: int = 5, support_divisor: int = 500
) -> DataFrame:
    """Mine frequent category itemsets with FP-growth.

    An itemset must occur in at least ``min_baskets`` orders and have support of at least ``1 / support_divisor``.
    """
    categories = silver.products("product_id", CATEGORY)
    order_lines = lookup(
        silver.items("order_id", "product_id"), categories, "product_id", "inner"
    )
    # Categories are deduplicated, so basket size is bounded by the number of categories rather than order lines.
    baskets = order_lines.groupBy("order_id").agg(collect_set(CATEGORY).alias("items"))
    baskets = materialize(baskets.select("items"), "baskets")

    total_baskets = max(baskets.count(), 1)
    min_count = max(min_baskets, math.ceil(total_baskets / support_divisor))
    # FP-growth rounds minSupport up to a count; subtract 0.5 to guard against floating-point error.
    itemsets = (
        FPGrowth(minSupport=min((min_count - 0.5) / total_baskets, 1.0))
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.where(col("freq") >= min_count).select(
        array_join(sort_array("items"), "|").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("basket_count"),
        (col("freq") / total_baskets).alias("support"),
    )
