"""Predict a product's category from its measurements using diagonal linear discriminant analysis.

Each category is modeled as a Gaussian over log-transformed features. Each feature's variance is pooled across
categories, so a category needs only one training example. Missing features are omitted from the score.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    log,
    nullif,
    pmod,
    struct,
    transform,
    trim,
    try_divide,
    var_pop,
    xxhash64,
    zeroifnull,
)

from cartlake.datasets import FILE_TIME, PRODUCTS
from cartlake.layers.silver import CATEGORY
from cartlake.layers.specs import BATCH_PRODUCTS
from cartlake.storage.scratch import materialize

FEATURE_COLUMNS = PRODUCTS.columns[2:]
# Category profiles are sent to every task, so catalogues with more categories are scored in multiple passes.
CATEGORIES_PER_PASS = 5_000
_MIN_VARIANCE = 1e-3


def predict_categories(bronze_products: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on labeled products first listed before ``cutoff`` and predict a category for all others."""
    listing_flags = bronze_products.groupBy("product_id").agg(
        (F.min(FILE_TIME) < lit(cutoff)).alias("is_old")
    )
    known_category = nullif(trim(CATEGORY), lit(""))
    products = (
        BATCH_PRODUCTS.current(bronze_products)
        .join(listing_flags, "product_id")
        .select(
            "product_id",
            known_category.alias("known_category"),
            (col("is_old") & known_category.isNotNull()).alias("is_example"),
            *(log(name).alias(name) for name in FEATURE_COLUMNS),
        )
    )
    products = materialize(products, "products")
    scored = _predict_category(
        products.where("is_example"), products.where("NOT is_example")
    )
    return scored.select(
        "product_id", "known_category", col("best.category").alias("predicted_category")
    )


def _predict_category(train_df: DataFrame, products: DataFrame) -> DataFrame:
    """Add a ``best`` column with the most likely category and its score, or null if there is no training data."""
    moments = (
        struct(
            count(name).alias("n"),
            avg(name).alias("mean"),
            var_pop(name).alias("variance"),
        ).alias(name)
        for name in FEATURE_COLUMNS
    )
    profiles = materialize(
        train_df.groupBy("known_category").agg(count("*").alias("size"), *moments),
        "profiles",
    )
    pooled = profiles.agg(
        count("*").alias("categories"), *map(_pooled_stats, FEATURE_COLUMNS)
    ).first()

    def score_category(profile: Column) -> Column:
        score = log(profile["size"])
        for name in FEATURE_COLUMNS:
            if pooled[name].mean is not None:
                mean = coalesce(profile[name]["mean"], lit(pooled[name].mean))
                variance = pooled[name].variance * (
                    1 + 1 / greatest(profile[name]["n"], lit(1))
                )
                score -= (
                    zeroifnull((col(name) - mean) ** 2 / variance + log(variance)) / 2
                )
        return struct(score.alias("score"), profile["known_category"].alias("category"))

    scored = products.withColumn(
        "best", lit(None).cast("struct<score: double, category: string>")
    )
    num_passes = math.ceil(pooled.categories / CATEGORIES_PER_PASS)
    for pass_index in range(num_passes):
        profile_batch = profiles.where(
            pmod(xxhash64("known_category"), lit(num_passes)) == pass_index
        )
        scored = (
            (materialize(scored, "proposals") if pass_index else scored)
            .withColumn(
                "profiles",
                profile_batch.agg(collect_list(struct(*profiles.columns))).scalar(),
            )
            .withColumn(
                "best",
                greatest("best", array_max(transform("profiles", score_category))),
            )
            .drop("profiles")
        )
    return scored


def _pooled_stats(name: str) -> Column:
    """Return a feature's overall mean and pooled within-category variance."""
    n, mean, variance = (col(f"{name}.{stat}") for stat in ("n", "mean", "variance"))
    pooled_variance = try_divide(F.sum(n * variance), F.sum(n) - count(mean))
    return struct(
        try_divide(F.sum(n * mean), F.sum(n)).alias("mean"),
        greatest(pooled_variance, lit(_MIN_VARIANCE)).alias("variance"),
    ).alias(name)
