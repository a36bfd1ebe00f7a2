"""Load audits: control totals for source reconciliation, duplicate rows and late-arriving data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    zeroifnull,
)

from cartlake.datasets import FILE_TIME, SOURCE_FILE, Dataset
from cartlake.functions.times import month_index, utc_month
from cartlake.layers.bronze import ARRIVAL_TIME, BronzeReader, arrival_time
from cartlake.layers.silver import PURCHASE_MONTH, PURCHASED_AT
from cartlake.layers.specs import STREAM_ORDERS
from cartlake.operators.keyed import union_all


def _char_count(col_name: str) -> Column:
    return zeroifnull(length(col_name)).cast("bigint")


def file_totals(bronze: BronzeReader, datasets: Sequence[Dataset]) -> DataFrame:
    """Count rows, empty fields and characters per source file."""
    return union_all(
        bronze(dataset)
        .groupBy(
            lit(dataset.name).alias("dataset"), col(SOURCE_FILE).alias("source_file")
        )
        .agg(
            count("*").alias("row_count"),
            F.sum(
                sum((_char_count(name) == 0).cast("int") for name in dataset.columns)
            ).alias("empty_fields"),
            F.sum(sum(_char_count(name) for name in dataset.columns)).alias(
                "char_count"
            ),
        )
        for dataset in datasets
    )


def column_totals(bronze: BronzeReader, datasets: Sequence[Dataset]) -> DataFrame:
    """Count rows, non-empty values and characters per column."""

    def profile_column(dataset: Dataset, col_name: str) -> Column:
        return struct(
            lit(dataset.name).alias("dataset"),
            lit(col_name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(_char_count(col_name) > 0).alias("filled_count"),
            zeroifnull(F.sum(_char_count(col_name))).alias("char_count"),
        )

    return union_all(
        bronze(dataset).agg(
            array(*(profile_column(dataset, name) for name in dataset.columns)).alias(
                "columns"
            )
        )
        for dataset in datasets
    ).select(inline("columns"))


def repeated_rows(bronze: BronzeReader, datasets: Sequence[Dataset]) -> DataFrame:
    """Count new rows and exact duplicates (of the same or an earlier delivery's rows) per dataset and delivery."""

    def union_with_first_seen(dataset: Dataset) -> DataFrame:
        df = bronze(dataset)
        first_seen_df = df.groupBy(*dataset.columns).agg(
            F.min(FILE_TIME).alias(FILE_TIME)
        )
        combined_df = union_all(
            [
                df.select(FILE_TIME),
                first_seen_df.select(FILE_TIME, lit(True).alias("debut")),
            ]
        )
        return combined_df.withColumn("dataset", lit(dataset.name))

    return (
        union_all(map(union_with_first_seen, datasets))
        .groupBy("dataset", col(FILE_TIME).alias("file_time"))
        .agg(
            count_if(isnull("debut")).alias("row_count"),
            count("debut").alias("new_rows"),
        )
        .withColumn("repeated_rows", col("row_count") - col("new_rows"))
    )


def arrival_delays(bronze_orders_df: DataFrame) -> DataFrame:
    """Count accepted order rows by purchase month and arrival lag (``months_later``), with the cumulative share."""
    lag_months = month_index(utc_month(ARRIVAL_TIME)) - month_index(PURCHASE_MONTH)
    counts_df = (
        STREAM_ORDERS.accepted(bronze_orders_df)
        .select(
            arrival_time(bronze_orders_df),
            utc_month(PURCHASED_AT).alias(PURCHASE_MONTH),
        )
        .groupBy(PURCHASE_MONTH, lag_months.alias("months_later"))
        .agg(count("*").alias("row_count"))
    )
    month_window = Window.partitionBy(PURCHASE_MONTH)
    cumulative_count = F.sum("row_count").over(month_window.orderBy("months_later"))
    return counts_df.withColumn(
        "arrived_share", cumulative_count / F.sum("row_count").over(month_window)
    )
