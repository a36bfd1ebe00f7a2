"""Least squares regression that imputes missing features and returns its prediction as a column expression."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

RIDGE = 1e-3


@dataclass(frozen=True)
class LinearFit:
    """A fitted model's non-null ``prediction`` expression and its training RMSE."""

    prediction: Column
    error: float


def fit_linear(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | float = 1,
) -> LinearFit:
    """Solve the weighted normal equations in one pass, imputing missing features with their training means.

    If the label is constant, the prediction is the mean label. If there are no training rows, it is 0.
    """
    feature_names = [f"feature_{index}" for index in range(len(features))]
    columns = (lit(column).cast("double") for column in (*features, label, weight))
    examples = train_df.select(*columns).toDF(*feature_names, "label", "weight")
    mean_exprs = (
        f"try_divide(sum(weight * {name}), sum(nvl2({name}, weight, 0)))"
        for name in (*feature_names, "label")
    )
    label_varies_expr = (
        "min(label) FILTER (WHERE weight > 0) < max(label) FILTER (WHERE weight > 0)"
    )
    *means, mean_label, label_varies = examples.selectExpr(
        *mean_exprs, label_varies_expr
    ).first()
    if not label_varies:
        return LinearFit(lit(mean_label or 0.0), 0.0)

    fill_values = {name: mean or 0.0 for name, mean in zip(feature_names, means)}
    assembled = VectorAssembler(
        inputCols=feature_names, outputCol="features"
    ).transform(examples.fillna(fill_values))
    model = LinearRegression(solver="normal", regParam=RIDGE, weightCol="weight").fit(
        assembled
    )
    terms = (
        coalesce(feature.cast("double"), lit(fill_values[name])) * float(coefficient)
        for name, feature, coefficient in zip(
            feature_names, features, model.coefficients.toArray()
        )
    )
    return LinearFit(
        sum(terms, lit(model.intercept)), model.summary.rootMeanSquaredError
    )
