"""Entry points that train and apply the models on an archive directory.

Each model trains only on data before its ``cutoff``, so predictions can be evaluated against later outcomes.
Pass ``silver``, such as a job's persisted tables, to avoid rebuilding the silver layer.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cartlake.analytics.buyers import compute_rfm_metrics
from cartlake.analytics.logistics import zip_centroids
from cartlake.analytics.revenue import aggregate_monthly_category_sales
from cartlake.datasets import GEOLOCATION, PRODUCTS, SELLERS
from cartlake.layers.silver import Silver, build_silver_from_archive
from cartlake.models.category import predict_categories
from cartlake.models.delivery import predict_late_deliveries
from cartlake.models.forecast import forecast_revenue
from cartlake.models.freight import predict_freight
from cartlake.models.segments import with_segments
from cartlake.models.suggestions import suggest_products
from cartlake.sources.archive import Archive

TRAINING_CUTOFF = datetime(2024, 7, 1, tzinfo=UTC)
NEW_PRODUCTS_SINCE = datetime(2024, 1, 1, tzinfo=UTC)


def late_delivery_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    silver: Silver | None = None,
) -> DataFrame:
    """Predict the probability that an order misses its estimated delivery date, using data known at checkout.

    Returns one row per delivered order purchased since the cutoff, with its ``late_probability`` and
    the actual ``is_late`` outcome.
    """
    return predict_late_deliveries(
        silver or build_silver_from_archive(spark, data_dir), cutoff
    )


def freight_cost_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    silver: Silver | None = None,
) -> DataFrame:
    """Predict the freight charge of an order line from its weight, volume, price and shipping distance.

    Returns one row per sold line that was purchased since the cutoff or whose charge is missing or negative,
    with ``predicted_freight`` and the recorded ``freight_value``.
    """
    archive = Archive(spark, data_dir)
    centroids = zip_centroids(archive.rows(GEOLOCATION))
    return predict_freight(
        silver or build_silver_from_archive(spark, data_dir),
        archive.rows(SELLERS),
        centroids,
        cutoff,
    )


def product_category_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = NEW_PRODUCTS_SINCE
) -> DataFrame:
    """Predict a product's category from its measurements, to fill missing categories and validate new listings.

    Returns one row per product that has no category or was first listed since the cutoff, with the
    ``predicted_category`` and the ``known_category``, if any.
    """
    return predict_categories(Archive(spark, data_dir).rows(PRODUCTS), cutoff)


def category_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    silver: Silver | None = None,
) -> DataFrame:
    """Forecast each category's delivered revenue for three months, starting with the cutoff month.

    Returns three rows per category with sales before that month, with ``forecast_revenue`` and ``actual_revenue``.
    """
    first_month = cutoff.astimezone(UTC).date().replace(day=1)
    return forecast_revenue(
        aggregate_monthly_category_sales(
            silver or build_silver_from_archive(spark, data_dir)
        ),
        first_month,
    )


def buyer_product_suggestions(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    silver: Silver | None = None,
) -> DataFrame:
    """Recommend the top ten unpurchased products for each buyer, ranked by score.

    Products are scored by popularity, with a boost for categories the buyer has purchased from.
    """
    return suggest_products(
        silver or build_silver_from_archive(spark, data_dir), cutoff
    )


def buyer_segments(
    spark: SparkSession, data_dir: str, silver: Silver | None = None
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM).

    Returns one row per buyer with the three metrics. Segment 1 has the lowest mean spend and segment 5 the highest.
    """
    return with_segments(
        compute_rfm_metrics(silver or build_silver_from_archive(spark, data_dir))
    )
