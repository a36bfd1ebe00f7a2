"""Data quality checks for issues the topic reader silently ignores: lost messages and unknown fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    get,
    isnotnull,
    map_keys,
    posexplode,
    struct,
)

from cartlake.datasets import (
    KAFKA_OFFSET,
    KAFKA_PARTITION,
    KAFKA_TIMESTAMP,
    ORDERS,
    PAYLOAD,
)
from cartlake.functions.payloads import member_types, parse_members
from cartlake.operators.sequences import Sequences, previous
from cartlake.sources.topic import OFFSETS_PER_BLOCK


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the ranges of missing offsets between consecutive messages in each Kafka partition."""
    offsets = messages.select(KAFKA_PARTITION, KAFKA_OFFSET, KAFKA_TIMESTAMP)
    sequences = Sequences.by_block(
        offsets, [KAFKA_PARTITION], KAFKA_OFFSET, OFFSETS_PER_BLOCK
    )
    with_previous = sequences.with_measures(
        before=previous(struct(KAFKA_OFFSET, KAFKA_TIMESTAMP))
    ).rows
    prev_offset = col(f"before.{KAFKA_OFFSET}")
    offset = col(KAFKA_OFFSET)
    return with_previous.where(prev_offset + 1 < offset).select(
        col(KAFKA_PARTITION).alias("kafka_partition"),
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing_count"),
        col(f"before.{KAFKA_TIMESTAMP}").alias("time_before"),
        col(KAFKA_TIMESTAMP).alias("time_after"),
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Return message counts and first/last seen times for each top-level field name and JSON type.

    Nearly all messages share a few schemas, so they are aggregated by schema before the fields are exploded.
    """
    schema_stats = (
        messages.select("*", parse_members(PAYLOAD).alias("members"))
        .where(isnotnull("members"))
        .groupBy(
            map_keys("members").alias("names"),
            member_types(col(PAYLOAD)).alias("types"),
        )
        .agg(
            count("*").alias("messages"),
            F.min(KAFKA_TIMESTAMP).alias("since"),
            F.max(KAFKA_TIMESTAMP).alias("until"),
        )
    )
    fields = schema_stats.select("*", posexplode("names").alias("place", "field_name"))
    deduped_fields = fields.where(
        col("place") == array_position("names", col("field_name")) - 1
    )
    return deduped_fields.groupBy(
        "field_name", get("types", col("place")).alias("json_type")
    ).agg(
        col("field_name").isin(*ORDERS.columns).alias("in_schema"),
        F.sum("messages").alias("message_count"),
        F.min("since").alias("first_seen"),
        F.max("until").alias("last_seen"),
    )
