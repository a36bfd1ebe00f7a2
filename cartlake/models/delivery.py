"""Predict the probability that an order arrives after its estimated delivery date.

The model is a regression on log delivery time in days, which carries far more information than a
binary late label. The late probability is the tail mass beyond the delivery deadline of a logistic
distribution centered on the prediction.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    unix_micros,
    upper,
)

from cartlake.functions.times import (
    DAY,
    to_micros,
    micros_between,
    period_index,
    utc_date,
)
from cartlake.layers.silver import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    Silver,
    is_late,
)
from cartlake.models.linear import fit_linear
from cartlake.operators.joins import lookup
from cartlake.storage.scratch import materialize

# Prior weight, in orders, for smoothing each state's mean log duration towards the global mean.
PRIOR_ORDERS = 3
# Shorter durations are clipped to this value, including deliveries recorded before their purchase.
_MIN_DAYS = 0.5
_MIN_RMSE = 0.05


def _log_days(duration_micros: Column) -> Column:
    return log(greatest(duration_micros / to_micros(DAY), lit(_MIN_DAYS)))


def predict_late_deliveries(silver: Silver, cutoff: datetime) -> DataFrame:
    """Train on orders delivered before ``cutoff`` and return scores and actual outcomes for those purchased since.

    Features use only data known at purchase time: the month, the estimated delivery date and the customer's state.
    """
    deadline_micros = (period_index(ESTIMATED_DELIVERY_AT, DAY) + 1) * to_micros(DAY)
    delivered = silver.delivered_orders(
        "order_id", "customer_id", PURCHASED_AT, DELIVERED_AT, ESTIMATED_DELIVERY_AT
    )
    orders = silver.with_customer(
        delivered.where(is_late().isNotNull()), "customer_state"
    ).select(
        "order_id",
        is_late().alias("is_late"),
        upper("customer_state").alias("state"),
        F.month(utc_date(PURCHASED_AT)).alias("month"),
        _log_days(deadline_micros - unix_micros(PURCHASED_AT)).alias("allowed"),
        _log_days(micros_between(PURCHASED_AT, DELIVERED_AT)).alias("taken"),
        (col(DELIVERED_AT) < lit(cutoff)).alias("is_past"),
        (col(PURCHASED_AT) >= lit(cutoff)).alias("is_new"),
    )
    orders = materialize(orders, "deliveries")
    train_df = orders.where("is_past")

    global_mean = train_df.agg(avg("taken")).first()[0] or 0.0
    smoothed_mean = (F.sum("taken") + PRIOR_ORDERS * global_mean) / (
        count("*") + PRIOR_ORDERS
    )
    state_means = materialize(
        train_df.groupBy("state").agg(smoothed_mean.alias("usual")), "states"
    )
    features = [
        col("usual"),
        col("allowed"),
        *(col("month") == month for month in range(1, 13)),
    ]
    model = fit_linear(lookup(train_df, state_means, "state"), features, col("taken"))

    scale = max(model.error, _MIN_RMSE) * math.sqrt(3) / math.pi
    probability = 1 / (1 + exp((col("allowed") - model.prediction) / scale))
    return lookup(orders.where("is_new"), state_means, "state").select(
        "order_id", "is_late", probability.alias("late_probability")
    )
