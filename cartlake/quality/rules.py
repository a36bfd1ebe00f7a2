"""Audits of how silver quality rules and type conversions affect bronze rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    isnull,
    lit,
    struct,
    to_json,
    trim,
    when,
)

from cartlake.datasets import (
    FILE_TIME,
    KAFKA_OFFSET,
    KAFKA_PARTITION,
    PAYLOAD,
    SOURCE_FILE,
    Dataset,
)
from cartlake.functions.times import utc_date
from cartlake.layers.bronze import BronzeReader, arrival_time
from cartlake.layers.specs import BATCH_SPECS, STREAM_SPECS, SilverSpec
from cartlake.operators.expectations import broken_rules, is_rejected, rule_counts
from cartlake.operators.keyed import union_all


def _audit_datasets(
    specs: dict[Dataset, SilverSpec],
    bronze: BronzeReader,
    audit_fn: Callable[[SilverSpec, DataFrame], DataFrame],
) -> DataFrame:
    return union_all(
        audit_fn(spec, bronze(dataset)).select(lit(dataset.name).alias("dataset"), "*")
        for dataset, spec in specs.items()
    )


def rule_report(bronze: BronzeReader) -> DataFrame:
    """Return passed and failed counts for each rule, evaluated on all rows before filtering."""
    return _audit_datasets(
        STREAM_SPECS, bronze, lambda spec, df: rule_counts(spec.clean(df), spec.rules)
    )


def rule_trend(bronze: BronzeReader) -> DataFrame:
    """Return the ``rule_report`` counts per UTC arrival date."""

    def count_by_date(spec: SilverSpec, df: DataFrame) -> DataFrame:
        cleaned_df = spec.clean(df).withColumn(
            "arrival_date", utc_date(arrival_time(df))
        )
        return rule_counts(cleaned_df, spec.rules, by=["arrival_date"])

    return _audit_datasets(STREAM_SPECS, bronze, count_by_date)


def rejected_rows(bronze: BronzeReader) -> DataFrame:
    """Return each rejected row with its source metadata, violated rules, ``fields`` as JSON and any ``payload``."""

    def get_rejected(spec: SilverSpec, df: DataFrame) -> DataFrame:
        fields_json = to_json(struct(*spec.dataset.columns))
        rejected_df = spec.rejected(df).withColumns(
            {"entity_id": col(spec.keys[0]), "fields": fields_json}
        )
        return rejected_df.drop(*spec.dataset.columns)

    return _audit_datasets(STREAM_SPECS, bronze, get_rejected).select(
        "dataset",
        "entity_id",
        col(SOURCE_FILE).alias("source_file"),
        col(KAFKA_PARTITION).alias("kafka_partition"),
        col(KAFKA_OFFSET).alias("kafka_offset"),
        "broken_rules",
        "fields",
        col(PAYLOAD).alias("payload"),
    )


def fully_rejected_keys(bronze: BronzeReader) -> DataFrame:
    """Return keys whose rows were all rejected. Null IDs are excluded because they cannot be requested again."""

    def aggregate_by_key(spec: SilverSpec, df: DataFrame) -> DataFrame:
        key_cols = [
            col(key).alias(name)
            for key, name in zip(spec.keys, ("entity_id", "line_id"))
        ]
        grouped = spec.clean(df).groupBy(*key_cols)
        return grouped.agg(
            count("*").alias("rejected_rows"),
            F.max(arrival_time(df)).alias("last_arrival"),
            broken_rules(spec.rules, in_group=True).alias("broken_rules"),
            bool_and(is_rejected(spec.rules)).alias("is_lost"),
        )

    rejected_df = _audit_datasets(STREAM_SPECS, bronze, aggregate_by_key).where(
        "is_lost AND entity_id IS NOT NULL"
    )
    return rejected_df.select(
        "dataset",
        "entity_id",
        "line_id",
        "rejected_rows",
        "last_arrival",
        "broken_rules",
    )


def reconcile_row_counts(bronze: BronzeReader) -> DataFrame:
    """Break down each dataset's bronze row count into rejected, superseded and current rows."""

    def count_by_outcome(spec: SilverSpec, df: DataFrame) -> DataFrame:
        key_counts_df = (
            spec.clean(df)
            .groupBy(is_rejected(spec.rules).alias("rejected"), *spec.keys)
            .count()
        )
        return key_counts_df.selectExpr(
            "zeroifnull(sum(count)) AS bronze_rows",
            "zeroifnull(sum(count) FILTER (WHERE rejected)) AS rejected_rows",
            "zeroifnull(sum(count - 1) FILTER (WHERE NOT rejected)) AS superseded_rows",
            "count_if(NOT rejected) AS silver_rows",
            "zeroifnull(max(count) FILTER (WHERE NOT rejected)) AS max_versions",
        )

    return _audit_datasets(STREAM_SPECS, bronze, count_by_outcome)


def cast_failures(bronze: BronzeReader) -> DataFrame:
    """Count missing values and failed casts per typed column and delivery."""

    def profile_casts(spec: SilverSpec, df: DataFrame) -> DataFrame:
        typed_cols = [
            name
            for name, dtype in spec.clean(df).dtypes
            if name in spec.conversions and dtype != "string"
        ]
        # Map valid values to null and missing ones to "", so the aggregation collapses most rows before the unpivot.
        failure_cols = (
            when(isnull(name) | (trim(name) == ""), "")
            .when(spec.conversions[name](name).isNull(), col(name))
            .alias(name)
            for name in typed_cols
        )
        pattern_counts_df = (
            df.select(FILE_TIME, *failure_cols).groupBy(FILE_TIME, *typed_cols).count()
        )
        return pattern_counts_df.unpivot(
            [FILE_TIME, "count"], typed_cols, "column_name", "defect"
        )

    is_missing = col("defect") == ""
    is_malformed = col("defect") != ""
    return (
        _audit_datasets(BATCH_SPECS, bronze, profile_casts)
        .groupBy("dataset", "column_name", col(FILE_TIME).alias("file_time"))
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_missing, col("count")).otherwise(0)).alias("missing_count"),
            F.sum(when(is_malformed, col("count")).otherwise(0)).alias(
                "unreadable_count"
            ),
            F.min(when(is_malformed, col("defect"))).alias("first_unreadable"),
        )
    )
