"""A top-down forecast of revenue per category.

Most categories have too few sales to fit their own trend. Total marketplace revenue is forecast with
a damped linear trend, then allocated to categories by their recent revenue share.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    lit,
    posexplode,
    sequence,
    try_divide,
    zeroifnull,
)

from cartlake.functions.times import month_index
from cartlake.layers.silver import CATEGORY, PURCHASE_MONTH
from cartlake.storage.scratch import materialize

# Monthly exponential decay factors for weighting history, and the trend damping factor per forecast month.
TREND_DECAY = 0.8
SHARE_DECAY = 0.95
DAMPING = 0.9


def forecast_revenue(
    monthly_sales: DataFrame, first_month: date, horizon: int = 3
) -> DataFrame:
    """Forecast ``horizon`` months from the sales ``amount`` before ``first_month``, with actuals for comparison."""
    age = month_index(lit(first_month)) - month_index(PURCHASE_MONTH) - 1
    sales = materialize(monthly_sales.withColumn("age", age), "months")
    history = sales.where("age >= 0")

    level, slope = _fit_total_trend(history)
    totals = [
        max(level + slope * sum(DAMPING**k for k in range(1, step + 2)), 0.0)
        for step in range(horizon)
    ]
    weights = history.groupBy(CATEGORY).agg(
        F.sum(col("amount") * F.pow(SHARE_DECAY, "age")).alias("weight")
    )
    share = zeroifnull(try_divide("weight", weights.agg(F.sum("weight")).scalar()))
    forecasts = weights.select(
        CATEGORY,
        share.alias("share"),
        posexplode(lit(totals)).alias("step", "expected"),
    )
    monthly_forecasts = forecasts.withColumn(
        PURCHASE_MONTH, add_months(lit(first_month), col("step"))
    )
    return monthly_forecasts.join(sales, [CATEGORY, PURCHASE_MONTH], "left").select(
        CATEGORY,
        col(PURCHASE_MONTH).alias("forecast_month"),
        F.round(zeroifnull("amount"), 2).alias("actual_revenue"),
        (col("share") * col("expected")).alias("forecast_revenue"),
    )


def _fit_total_trend(history: DataFrame) -> tuple[float, float]:
    """Estimate the last month's total and monthly slope by weighted least squares. Months without sales count as 0."""
    calendar = history.agg(sequence(lit(0), F.max("age")).alias("ages")).select(
        explode("ages"), lit(0.0)
    )
    totals = (
        history.select("age", "amount")
        .union(calendar)
        .groupBy("age")
        .agg(F.sum("amount").alias("amount"))
    )
    weight = F.pow(TREND_DECAY, "age")
    age = col("age").cast("double")
    amount = col("amount")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    covariance = weighted_mean(age * amount) - weighted_mean(age) * weighted_mean(
        amount
    )
    variance = weighted_mean(age * age) - weighted_mean(age) ** 2
    slope = -zeroifnull(try_divide(covariance, variance))
    return tuple(
        totals.agg(
            zeroifnull(weighted_mean(amount) + slope * weighted_mean(age)), slope
        ).first()
    )
