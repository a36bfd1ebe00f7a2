"""Exact quantiles that, unlike Spark's ``percentile``, never collect a group's values in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, isnotnull, when

from cartlake.operators.sequences import Sequences, overall, sum_before


def value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, sums: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct non-null value per key, with its ``equal``, ``below`` and ``total`` row counts.

    The columns in ``sums`` are summed over the rows that share a value.
    """
    counts = (
        df.where(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("equal"), *(F.sum(name).alias(name) for name in sums))
    )
    ordered = Sequences.by_range(counts, keys, [value_col])
    return ordered.with_measures(
        below=sum_before("equal"), total=overall(F.sum, "equal")
    ).rows


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    sums: Sequence[str] = (),
) -> DataFrame:
    """Compute ``value_count``, ``value_mean``, one quantile per named probability and the totals of ``sums`` per key.

    The quantile for probability p is linearly interpolated at position p * (n - 1) of the sorted values.
    """
    numeric_value = col(value_col).cast("double")

    def get_value_at(position: Column) -> Column:
        return F.max(
            when(
                position.between(col("below"), col("below") + col("equal") - 1),
                numeric_value,
            )
        )

    def interpolate_quantile(probability: float) -> Column:
        position = (col("total") - 1) * float(probability)
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        weight = F.max(position - floor(position))
        return when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )

    return (
        value_ranks(df, keys, value_col, sums)
        .groupBy(*keys)
        .agg(
            F.sum("equal").alias("value_count"),
            (F.sum(numeric_value * col("equal")) / F.sum("equal")).alias("value_mean"),
            *(
                interpolate_quantile(probability).alias(name)
                for name, probability in probabilities.items()
            ),
            *(F.sum(name).alias(name) for name in sums),
        )
    )
