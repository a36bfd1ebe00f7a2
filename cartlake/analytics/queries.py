"""Report entry points that run over an archive directory. Reports that persist a table write to ``output_dir``.

Unless stated otherwise, reports use the latest valid version of every order, item, payment,
customer and product, and revenue is the sum of item prices for delivered orders, excluding freight.
A buyer is a person, who may hold several accounts. Days and months are in UTC.

If ``silver`` is provided (for example, a job's persisted tables), it is used instead of rebuilding the layer.
"""

from pyspark.sql import DataFrame, SparkSession

from cartlake.analytics import (
    buyers,
    history,
    logistics,
    orders,
    products,
    revenue,
    summaries,
)
from cartlake.datasets import (
    CATEGORY_NAMES,
    CUSTOMERS,
    GEOLOCATION,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
    SELLERS,
)
from cartlake.layers.silver import Silver, build_silver_from_archive
from cartlake.session import parallel_map
from cartlake.sources.archive import Archive
from cartlake.storage.scratch import output_folder
from cartlake.storage.tables import Table


def _overwrite_table(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    return Table(
        df.sparkSession, f"{output_folder(df.sparkSession, output_dir)}/{name}"
    ).overwrite(df)


def order_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of order statuses, since silver keeps only the latest status.

    One row per run of consecutive messages with the same status for an order, in the order they were sent.
    ``version_no`` numbers the runs from 1. Each is valid from its first message until the next run
    begins; the latest has a null ``valid_to`` and ``is_current`` set to true.
    """
    periods = history.build_status_history(Archive(spark, data_dir).messages())
    return _overwrite_table(periods, output_dir, "order_status_history").drop(
        "next_status"
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order status transitions to identify slow or backward ones.

    One row per ``from_status`` and ``to_status``, with transition and order counts, the share of all
    transitions out of ``from_status``, and the mean and exact median hours spent in ``from_status``.
    """
    return history.aggregate_status_transitions(
        history.build_status_history(Archive(spark, data_dir).messages())
    )


def daily_status_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the backlog in each status at the end of every day.

    One row per day and status with at least one order, including days without changes. ``entered_count``
    is the part of ``order_count`` that entered the status on that day.
    """
    return history.compute_daily_status_counts(
        history.build_status_history(Archive(spark, data_dir).messages())
    )


def order_fact_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    silver: Silver | None = None,
) -> DataFrame:
    """Write a denormalized fact table with one row per order of any status, so dashboards need no joins.

    Each row contains the order's buyer and state, its item totals, its payment totals and the type of its
    largest payment. Totals are 0 for an order without items or payments.
    """
    return _overwrite_table(
        orders.order_facts(silver or build_silver_from_archive(spark, data_dir)),
        output_dir,
        "order_facts",
    )


def order_payment_reconciliation(
    spark: SparkSession, data_dir: str, silver: Silver | None = None
) -> DataFrame:
    """List orders whose payments do not match item prices plus freight, for financial reconciliation.

    Amounts are integer cents, with a tolerance of one cent. The ``verdict`` is ``unpaid``,
    ``unbilled``, ``overpaid`` or ``underpaid``. Order status is ignored.
    """
    return orders.payment_mismatches(
        silver or build_silver_from_archive(spark, data_dir)
    )


def installment_schedule(
    spark: SparkSession, data_dir: str, silver: Silver | None = None
) -> DataFrame:
    """Project cash flow by splitting the payments of delivered orders into installments.

    One row per ``due_month`` and payment type. The first installment is due in the month of purchase;
    a plan with fewer than 1 or more than 60 installments is treated as a single installment.
    """
    return orders.installments_due(silver or build_silver_from_archive(spark, data_dir))


def region_revenue_as_of_purchase(
    spark: SparkSession, data_dir: str, silver: Silver | None = None
) -> DataFrame:
    """Aggregate revenue by customer state as of purchase time, unaffected by later address changes.

    One row per state. ``moved_items`` counts the items attributed to a different state by the regional
    gold table, which uses the current address.
    """
    customers = Archive(spark, data_dir).rows(CUSTOMERS)
    return revenue.compute_revenue_by_state_at_purchase(
        silver or build_silver_from_archive(spark, data_dir), customers
    )


def revenue_cube(
    spark: SparkSession, data_dir: str, silver: Silver | None = None
) -> DataFrame:
    """Aggregate revenue, items and distinct orders by category, state and month, with all subtotals.

    Distinct order counts are non-additive, so all eight grouping sets are precomputed. A rolled-up
    dimension is null and sets a bit in ``rollup_level``: 4 for category, 2 for state, 1 for month.
    """
    return revenue.cube(silver or build_silver_from_archive(spark, data_dir))


def category_monthly_growth(
    spark: SparkSession, data_dir: str, silver: Silver | None = None
) -> DataFrame:
    """Compute month-over-month revenue growth per category, with translated category names.

    One row per category and month with sales, including the previous calendar month's revenue and a
    running total. ``growth_factor`` is null after a month without sales.
    """
    category_names = Archive(spark, data_dir).rows(CATEGORY_NAMES)
    return revenue.compute_monthly_growth(
        silver or build_silver_from_archive(spark, data_dir), category_names
    )


def category_top_products(
    spark: SparkSession, data_dir: str, silver: Silver | None = None
) -> DataFrame:
    """Return the top five products by revenue in each category, with their share of category revenue.

    Ties are broken by product ID. ``category_share`` is relative to all products in the category.
    """
    return products.top_products(silver or build_silver_from_archive(spark, data_dir))


def product_abc_classes(
    spark: SparkSession, data_dir: str, silver: Silver | None = None
) -> DataFrame:
    """Classify all sold products as A, B or C by revenue, to prioritize inventory.

    One row per product, with its overall rank and the ``cumulative_share`` of revenue through that rank.
    Class A covers the first 80 percent, B the next 15 and C the rest.
    """
    return products.abc_classes(silver or build_silver_from_archive(spark, data_dir))


def item_price_outliers(
    spark: SparkSession, data_dir: str, silver: Silver | None = None
) -> DataFrame:
    """Detect mistyped prices that pass the data quality rules because they are positive.

    One row per order line priced at over four times (``high``) or under a quarter of (``low``) its
    product's exact median. Products with fewer than five lines have no reliable baseline and are skipped.
    """
    return products.find_price_outliers(
        silver or build_silver_from_archive(spark, data_dir)
    )


def product_pair_affinity(
    spark: SparkSession, data_dir: str, silver: Silver | None = None
) -> DataFrame:
    """Find bundle candidates: product pairs that co-occur in at least three orders.

    ``lift`` is the ratio of observed co-occurrence to that expected if the two sold independently.
    Orders of any size and status are included.
    """
    return products.compute_pair_affinity(
        silver or build_silver_from_archive(spark, data_dir)
    )


def product_copurchase_rank(
    spark: SparkSession, data_dir: str, silver: Silver | None = None
) -> DataFrame:
    """Rank products by centrality in the co-purchase graph.

    One row per co-purchased product, with its number of distinct neighbours and its PageRank after ten
    iterations. Edges are weighted by the number of orders containing both products; scores sum to 1.
    """
    return products.compute_copurchase_rank(
        silver or build_silver_from_archive(spark, data_dir)
    )


def frequent_category_sets(
    spark: SparkSession, data_dir: str, silver: Silver | None = None
) -> DataFrame:
    """Find all sets of categories that are frequently bought in the same order.

    A set must occur in at least five orders and have support of at least 1/500. ``categories`` is
    sorted in ascending order and delimited by ``|``. Items with unknown products are ignored.
    """
    return products.find_frequent_category_sets(
        silver or build_silver_from_archive(spark, data_dir)
    )


def buyer_cohort_retention(
    spark: SparkSession, data_dir: str, silver: Silver | None = None
) -> DataFrame:
    """Compute buyer retention by cohort, defined by the month of the first delivered order.

    One row per ``cohort_month`` and ``months_since`` with orders. ``retention`` is the share of the
    cohort that bought in that month.
    """
    return buyers.cohort_retention(silver or build_silver_from_archive(spark, data_dir))


def buyer_rfm_scores(
    spark: SparkSession, data_dir: str, silver: Silver | None = None
) -> DataFrame:
    """Score every buyer on recency, frequency and monetary value (RFM) for campaign targeting.

    Each score is the buyer's quintile, with 5 the best; ties receive the same score.
    Recency is relative to the latest purchase date across all buyers.
    """
    return buyers.add_rfm_scores(
        buyers.compute_rfm_metrics(silver or build_silver_from_archive(spark, data_dir))
    )


def customer_identity_clusters(
    spark: SparkSession, data_dir: str, silver: Silver | None = None
) -> DataFrame:
    """Cluster accounts that share a buyer ID or a valid email address.

    Matching is transitive. One row per account, with the cluster's minimum ``customer_id`` as
    ``cluster_id``, and the ``cluster_size``.
    """
    return buyers.build_identity_clusters(
        silver or build_silver_from_archive(spark, data_dir)
    )


def delivery_performance_by_state(
    spark: SparkSession, data_dir: str, silver: Silver | None = None
) -> DataFrame:
    """Report delivery times and late deliveries by state.

    One row per customer state, with the number of orders delivered after the estimated date, and the
    mean, exact median and 90th percentile of days from purchase to delivery.
    """
    return logistics.delivery_performance(
        silver or build_silver_from_archive(spark, data_dir)
    )


def seller_scorecard(
    spark: SparkSession, data_dir: str, silver: Silver | None = None
) -> DataFrame:
    """Report each seller's revenue, late deliveries and review scores.

    An order counts once for every seller that has an item in it, using its latest valid review.
    """
    archive = Archive(spark, data_dir)
    silver = silver or build_silver_from_archive(spark, data_dir)
    return logistics.seller_scorecard(
        silver, archive.rows(SELLERS), archive.rows(ORDER_REVIEWS)
    )


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the geolocation points to one centroid per zip prefix to avoid join fan-out.

    ``lat`` and ``lng`` are the medians of the prefix's distinct points with valid coordinates.
    """
    return logistics.zip_centroids(Archive(spark, data_dir).rows(GEOLOCATION))


def freight_by_distance(
    spark: SparkSession, data_dir: str, silver: Silver | None = None
) -> DataFrame:
    """Aggregate freight charges by the distance between seller and customer.

    One row per 250 km band, plus a null band for items with an unknown location. ``freight_ratio`` is
    total freight divided by total price. Items without a valid freight charge are excluded.
    """
    archive = Archive(spark, data_dir)
    silver = silver or build_silver_from_archive(spark, data_dir)
    sales = silver.sales("seller_id", "customer_id", "price", "freight_value")
    shipped_items = logistics.with_distance(
        sales, silver, archive.rows(SELLERS), zip_centroids(spark, data_dir)
    )
    return logistics.aggregate_freight_by_distance_band(shipped_items)


def approx_distinct_buyers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    silver: Silver | None = None,
) -> DataFrame:
    """Estimate the number of distinct buying accounts by category and month using mergeable sketches.

    One HyperLogLog sketch is stored per category and month. The per-category, per-month and overall
    rollups are computed from those sketches without rescanning sales. Rolled-up dimensions are null.
    """
    sketches = summaries.buyer_sketches(
        silver or build_silver_from_archive(spark, data_dir)
    )
    return summaries.roll_up_buyers(
        _overwrite_table(sketches, output_dir, "buyer_sketches")
    )


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, silver: Silver | None = None
) -> DataFrame:
    """Estimate each category's price quantiles without sorting its order lines.

    ``p50``, ``p90`` and ``p99`` are observed prices, with a rank error of at most 0.1 percent.
    """
    return summaries.estimate_price_quantiles(
        silver or build_silver_from_archive(spark, data_dir)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer, product and seller hot keys that cause join skew, using bounded memory.

    Every value that makes up at least 1 percent of a raw column is reported, with its estimated row count.
    """
    archive = Archive(spark, data_dir)
    customer_hot_keys = summaries.find_hot_keys(archive.rows(ORDERS), ["customer_id"])
    return customer_hot_keys.union(
        summaries.find_hot_keys(archive.rows(ORDER_ITEMS), ["product_id", "seller_id"])
    )


def consistent_order_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deterministic 10 percent sample of orders, with all their items and payments, as a development archive.

    Invalid and duplicate rows are kept so that the sample behaves like the real input. Returns each
    sampled order with its row counts in the three new tables.
    """
    source = Archive(spark, data_dir)
    sample = Archive(spark, output_folder(spark, output_dir))
    datasets = {
        "order_rows": ORDERS,
        "item_rows": ORDER_ITEMS,
        "payment_rows": ORDER_PAYMENTS,
    }
    sampled_dfs = summaries.sample_orders(
        source.rows(ORDERS), [source.rows(ORDER_ITEMS), source.rows(ORDER_PAYMENTS)]
    )
    parallel_map(
        spark, lambda table: sample.create(*table), zip(datasets.values(), sampled_dfs)
    )
    return summaries.count_rows_per_order(
        **{name: sample.rows(dataset) for name, dataset in datasets.items()}
    )
