"""Kafka source for the order topic, which carries one JSON message per order change."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartlake.datasets import (
    KAFKA_OFFSET,
    KAFKA_PARTITION,
    KAFKA_TIMESTAMP,
    ORDERS,
    PAYLOAD,
)
from cartlake.functions.payloads import parse_object

# Block size for splitting up work that processes a Kafka partition in offset order.
OFFSETS_PER_BLOCK = 10_000
# Without this limit, Spark reads each topic partition in a single task regardless of its size.
MESSAGES_PER_READER = 1_000_000

_PLAIN_LOGIN = "org.apache.kafka.common.security.plain.PlainLoginModule"


@dataclass(frozen=True)
class TopicSettings:
    """Kafka connection settings. ``options`` are passed to Spark's Kafka source and override all other settings."""

    brokers: str
    topic: str
    username: str | None = field(default=None, repr=False)
    password: str | None = field(default=None, repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        if (self.username is None) != (self.password is None):
            raise ValueError("give both username and password, or neither")

    @classmethod
    def from_file(cls, path: str) -> "TopicSettings":
        """Read the settings from a JSON file, such as a mounted secret."""
        return cls(**json.loads(Path(path).read_text(encoding="utf-8")))

    def reader_options(self) -> dict[str, str]:
        """Build options that start at the earliest offsets, tolerate data loss and use TLS when authenticating."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "maxRecordsPerPartition": str(MESSAGES_PER_READER),
        }
        if self.username is not None:
            credentials = (
                f"username={_quote(self.username)} password={_quote(self.password)}"
            )
            options |= {
                "kafka.security.protocol": "SASL_SSL",
                "kafka.sasl.mechanism": "PLAIN",
                "kafka.sasl.jaas.config": f"{_PLAIN_LOGIN} required {credentials};",
                "kafka.ssl.endpoint.identification.algorithm": "https",
            }
        return options | dict(self.options)


def _quote(secret: str) -> str:
    return '"' + secret.replace("\\", "\\\\").replace('"', '\\"') + '"'


@dataclass(frozen=True)
class KafkaTopic:
    """A live Kafka topic source. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""

    spark: SparkSession
    settings: TopicSettings

    def message_stream(self) -> DataFrame:
        """Read the topic's messages as a stream."""
        reader = self.spark.readStream.format("kafka").options(
            **self.settings.reader_options()
        )
        return from_kafka_records(reader.load())


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the bronze schema."""
    return records.select(
        col("value").alias(PAYLOAD),
        col("timestamp").alias(KAFKA_TIMESTAMP),
        col("offset").alias(KAFKA_OFFSET),
        col("partition").cast("bigint").alias(KAFKA_PARTITION),
    )


def unpack_orders(messages: DataFrame) -> DataFrame:
    """Parse each payload and prepend the eight order fields as string columns, all null if parsing fails."""
    parsed = messages.select("*", parse_object(PAYLOAD, ORDERS.schema).alias("_order"))
    return parsed.select("_order.*", *messages.columns)
