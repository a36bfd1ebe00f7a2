"""Bronze layer: raw input records with source metadata."""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    count,
    current_timestamp,
    desc,
    isnull,
    lit,
    row_number,
    shiftleft,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import MapType, StringType, StructType

from cartlake.datasets import (
    FILE_TIME,
    INGESTION_TIME,
    KAFKA_OFFSET,
    KAFKA_PARTITION,
    KAFKA_TIMESTAMP,
    ORDERS,
    PAYLOAD,
    SOURCE_FILE,
    UNDECLARED,
    Dataset,
)
from cartlake.functions.times import utc_date
from cartlake.operators.joins import lookup
from cartlake.operators.keyed import union_all
from cartlake.sources.archive import Archive
from cartlake.sources.topic import unpack_orders
from cartlake.storage.scratch import Scratch

ARRIVAL_TIME = "arrival_time"
ORIGIN_TYPE = (
    "struct<file: string, fields: array<string>, partition: bigint, offset: bigint>"
)
# Caps the broadcast size. Smaller duplicate loads beyond the cap are kept; their rows only tie with the originals.
MAX_LISTED_RELOADS = 50_000

# A callable that returns a dataset's bronze DataFrame, such as ``Branch.bronze`` or ``Archive.rows``.
BronzeReader = Callable[[Dataset], DataFrame]


def bronze_schema(dataset: Dataset, with_messages: bool = False) -> StructType:
    """Build the schema of a stored bronze table. ``with_messages`` adds the Kafka payload and metadata columns."""
    schema = dataset.schema.add(SOURCE_FILE, "string").add(FILE_TIME, "timestamp")
    if with_messages:
        schema.add(PAYLOAD, "binary").add(KAFKA_TIMESTAMP, "timestamp")
        schema.add(KAFKA_OFFSET, "long").add(KAFKA_PARTITION, "long")
    return schema.add(UNDECLARED, MapType(StringType(), StringType())).add(
        INGESTION_TIME, "timestamp"
    )


def with_ingestion_time(df: DataFrame) -> DataFrame:
    """Add the ingestion timestamp of the current load or micro-batch."""
    return df.withColumn(INGESTION_TIME, current_timestamp())


def conform_to_bronze_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Add the ingestion timestamp and select the bronze schema's columns, filling missing ones with nulls."""
    timestamped_df = with_ingestion_time(df)
    null_exprs = {
        field.name: f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    }
    return timestamped_df.selectExpr(
        *(
            name if name in timestamped_df.columns else null_expr
            for name, null_expr in null_exprs.items()
        )
    )


def drop_duplicate_loads(
    bronze_df: DataFrame, dataset: Dataset, scratch: Scratch
) -> DataFrame:
    """Leave out the further loads of an unchanged file, which cannot alter the latest version of any key.

    A file is unchanged if its name, its time, its number of rows and a 64-bit checksum of all their fields are.
    """
    load_keys = [SOURCE_FILE, FILE_TIME, INGESTION_TIME]
    # xxhash64 skips nulls, so hash the null flags too. Sum the 32-bit halves separately to avoid overflow.
    row_hash = xxhash64(*dataset.columns, *map(isnull, dataset.columns))
    hash_halves = shiftright(row_hash, 32), shiftright(shiftleft(row_hash, 32), 32)
    loads_df = bronze_df.groupBy(*load_keys).agg(
        count("*").alias("rows"), array(*map(F.sum, hash_halves)).alias("checksum")
    )
    dedup_window = Window.partitionBy(
        SOURCE_FILE, FILE_TIME, "rows", "checksum"
    ).orderBy(INGESTION_TIME)
    duplicate_loads_df = loads_df.withColumn(
        "place", row_number().over(dedup_window)
    ).where("place > 1")
    loads_to_drop_df = scratch.keep(
        duplicate_loads_df.orderBy(desc("rows"))
        .limit(MAX_LISTED_RELOADS)
        .select(*load_keys)
    )
    return lookup(bronze_df, broadcast(loads_to_drop_df), load_keys, "left_anti")


def landed_on(dates: Collection[date]) -> Column:
    """Check whether a row's source file landed on one of the given UTC dates. The result is never null."""
    return utc_date(FILE_TIME).isin(*dates).eqNullSafe(True)


def row_origin(
    file: Column | None = None,
    fields: Column | None = None,
    partition: Column | None = None,
    offset: Column | None = None,
) -> Column:
    """Build a struct identifying a raw row by source file and field values, or by Kafka partition and offset."""
    origin = struct(*map(lit, (file, fields, partition, offset)))
    return origin.cast(ORIGIN_TYPE)


def arrival_time(bronze_df: DataFrame) -> Column:
    """Return each row's arrival time: the Kafka timestamp, falling back to the file timestamp."""
    timestamp_columns = [
        name for name in (KAFKA_TIMESTAMP, FILE_TIME) if name in bronze_df.columns
    ]
    return coalesce(*timestamp_columns).alias(ARRIVAL_TIME)


def received_rows(archive: Archive, dataset: Dataset) -> DataFrame:
    """Read all archived rows of a dataset. For orders, union the file records with the Kafka messages."""
    file_df = archive.rows(dataset)
    return (
        union_all([file_df, unpack_orders(archive.messages())])
        if dataset == ORDERS
        else file_df
    )
