"""Predict the freight charge of an order line by linear regression on weight, volume, distance and price."""

import sys
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    array_max,
    col,
    greatest,
    least,
    lit,
    when,
)

from cartlake.analytics.logistics import with_distance
from cartlake.layers.silver import PURCHASED_AT, Silver
from cartlake.models.linear import fit_linear
from cartlake.operators.joins import lookup
from cartlake.storage.scratch import materialize

_DIMENSION_COLUMNS = ("product_length_cm", "product_height_cm", "product_width_cm")
# Downweight an order line if any of its values exceeds this multiple of the 90th percentile.
OUTLIER_MULTIPLE = 10
_MAX_FLOAT = sys.float_info.max


def _null_if_negative(name: str) -> Column:
    """Treat negative values as missing and cap the rest at the largest finite float."""
    return when(col(name) >= 0, least(name, lit(_MAX_FLOAT)))


def _bounded_influence_weight(train_df: DataFrame, columns: list[Column]) -> Column:
    """Return a sample weight that gives an outlier the influence it would have if scaled down to the threshold."""
    percentiles = train_df.agg(
        *(approx_percentile(when(column > 0, column), 0.9) for column in columns)
    ).first()
    outlier_ratios = (
        column / scale / OUTLIER_MULTIPLE
        for column, scale in zip(columns, percentiles)
        if scale
    )
    return F.pow(array_max(array(lit(1.0), *outlier_ratios)), -2)


def predict_freight(
    silver: Silver, bronze_sellers: DataFrame, centroids: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on all valid charges before ``cutoff``; score later order lines and those without a valid charge."""
    sales = silver.sales(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        "customer_id",
        PURCHASED_AT,
    )
    sales_with_distance = with_distance(sales, silver, bronze_sellers, centroids)
    product_features = silver.products(
        "product_id", "product_weight_g", *_DIMENSION_COLUMNS
    ).selectExpr(
        "product_id",
        "product_weight_g AS weight",
        f"{' * '.join(_DIMENSION_COLUMNS)} AS volume",
    )
    feature_names = ["weight", "volume", "km", "price"]
    is_training = (col(PURCHASED_AT) < lit(cutoff)) & (col("freight_value") >= 0)
    order_lines = lookup(sales_with_distance, product_features, "product_id").select(
        "order_id",
        "order_item_id",
        "freight_value",
        *feature_names,
        is_training.eqNullSafe(True).alias("is_past"),
    )
    order_lines = materialize(order_lines, "lines")

    train_df = order_lines.where("is_past")
    features = list(map(_null_if_negative, feature_names))
    label = col("freight_value")
    model = fit_linear(
        train_df,
        features,
        label,
        _bounded_influence_weight(train_df, [*features, label]),
    )
    prediction = least(greatest(model.prediction, lit(0.0)), lit(_MAX_FLOAT)).alias(
        "predicted_freight"
    )
    return order_lines.where(~col("is_past")).select(
        "order_id", "order_item_id", "freight_value", prediction
    )
