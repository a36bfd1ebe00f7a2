"""Logistics analytics: delivery performance, seller scorecards and shipping distances."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    col,
    cos,
    count,
    count_if,
    floor,
    isnotnull,
    radians,
    sin,
    sqrt,
    struct,
    trim,
    try_divide,
    when,
)

from cartlake.functions.money import round_total, subtotal, sum_subtotals
from cartlake.functions.parsing import to_integer, to_number
from cartlake.functions.times import DAY, to_micros, micros_between
from cartlake.layers.silver import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    Silver,
    is_late,
    get_latest_seller_value,
)
from cartlake.layers.specs import LATEST_REVIEWS
from cartlake.operators.joins import lookup
from cartlake.operators.quantiles import exact_quantiles
from cartlake.storage.scratch import materialize

EARTH_RADIUS_KM = 6371


def delivery_performance(silver: Silver) -> DataFrame:
    """Compute the late delivery rate and the mean, median and p90 delivery time in days per customer state."""
    orders = silver.delivered_orders(
        "customer_id", PURCHASED_AT, DELIVERED_AT, ESTIMATED_DELIVERY_AT
    )
    delivery_times = orders.where(col(DELIVERED_AT) >= col(PURCHASED_AT)).select(
        "customer_id",
        (micros_between(PURCHASED_AT, DELIVERED_AT) / to_micros(DAY)).alias("days"),
        when(is_late(), 1).otherwise(0).alias("late_count"),
    )
    deliveries = silver.with_customer(delivery_times, "customer_state")
    quantiles = {"median_days": 0.5, "p90_days": 0.9}
    return exact_quantiles(
        deliveries, ["customer_state"], "days", quantiles, sums=["late_count"]
    ).selectExpr(
        "customer_state",
        "value_count AS order_count",
        "late_count",
        "late_count / value_count AS late_share",
        "value_mean AS mean_days",
        *quantiles,
    )


def seller_scorecard(
    silver: Silver, bronze_sellers: DataFrame, bronze_reviews: DataFrame
) -> DataFrame:
    """Aggregate items and revenue per seller, counting late deliveries and review scores once per order."""
    orders = (
        silver.delivered_orders("order_id", DELIVERED_AT, ESTIMATED_DELIVERY_AT)
        .select("order_id", is_late().alias("late"))
        .join(
            LATEST_REVIEWS.current(bronze_reviews, ["order_id", "review_score"]),
            "order_id",
            "left",
        )
    )
    seller_orders = (
        silver.items("order_id", "seller_id", "price")
        .where(isnotnull("seller_id"))
        .groupBy("order_id", "seller_id")
        .agg(count("*").alias("items"), subtotal("price").alias("amount"))
    )
    seller_metrics = (
        lookup(seller_orders, orders, "order_id", "inner")
        .groupBy("seller_id")
        .agg(
            F.sum("items").alias("item_count"),
            round_total(sum_subtotals("amount")).alias("revenue"),
            count("*").alias("order_count"),
            count_if("late").alias("late_orders"),
            count("review_score").alias("reviewed_orders"),
            avg("review_score").alias("mean_score"),
        )
    )
    seller_states = get_latest_seller_value(
        bronze_sellers, trim("seller_state").alias("seller_state")
    )
    return seller_states.join(seller_metrics, "seller_id", "right")


def zip_centroids(bronze_geolocation: DataFrame) -> DataFrame:
    """Compute each zip prefix's centroid from its distinct valid points, using medians for robustness to outliers."""
    points = bronze_geolocation.select(
        to_integer(col("geo_zip_code_prefix")).alias("zip_code_prefix"),
        to_number(col("geo_lat")).alias("lat"),
        to_number(col("geo_lng")).alias("lng"),
    ).where("zip_code_prefix IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180")
    coordinates = points.distinct().unpivot(
        "zip_code_prefix", ["lat", "lng"], "axis", "degrees"
    )
    medians = exact_quantiles(
        coordinates, ["zip_code_prefix", "axis"], "degrees", {"median": 0.5}
    )
    return medians.groupBy("zip_code_prefix").agg(
        F.max("value_count").alias("point_count"),
        *(
            F.max(when(col("axis") == axis, col("median"))).alias(axis)
            for axis in ("lat", "lng")
        ),
    )


def haversine_km(start: Column, end: Column) -> Column:
    """Return the haversine distance in km between two ``lat``/``lng`` structs, or null if either is null."""
    hav_lat, hav_lng = (
        sin(radians(end[axis] - start[axis]) / 2) ** 2 for axis in ("lat", "lng")
    )
    half_chord = sqrt(
        hav_lat + cos(radians(start["lat"])) * cos(radians(end["lat"])) * hav_lng
    )
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def with_distance(
    sales: DataFrame, silver: Silver, bronze_sellers: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Replace ``seller_id`` and ``customer_id`` with their distance in ``km``, null if either location is unknown."""
    locations = materialize(
        centroids.select("zip_code_prefix", struct("lat", "lng").alias("place")),
        "places",
    )

    seller_prefix = to_integer(col("seller_zip_code_prefix")).alias("zip_code_prefix")
    sellers = lookup(
        get_latest_seller_value(bronze_sellers, seller_prefix),
        locations,
        "zip_code_prefix",
        "inner",
    )
    accounts = silver.customers("customer_id", "customer_zip_code_prefix").toDF(
        "customer_id", "zip_code_prefix"
    )
    customers = lookup(accounts, locations, "zip_code_prefix", "inner")

    routes = lookup(
        sales, sellers.selectExpr("seller_id", "place AS origin"), "seller_id"
    )
    routes = lookup(
        routes, customers.selectExpr("customer_id", "place AS home"), "customer_id"
    )
    distance = haversine_km(col("origin"), col("home"))
    return routes.withColumn("km", distance).drop(
        "seller_id", "customer_id", "origin", "home"
    )


def aggregate_freight_by_distance_band(
    shipped_items: DataFrame, band_km: int = 250
) -> DataFrame:
    """Aggregate valid freight charges by distance band, with a null band for unknown distances."""
    return (
        shipped_items.where("freight_value >= 0")
        .groupBy((floor(col("km") / band_km) * band_km).cast("int").alias("band_km"))
        .agg(
            count("*").alias("item_count"),
            avg("km").alias("mean_km"),
            avg("freight_value").alias("mean_freight"),
            try_divide(F.sum("freight_value"), F.sum("price")).alias("freight_ratio"),
        )
    )
