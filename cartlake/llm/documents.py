"""Helpers for keying and sampling documents and joining results back to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from cartlake.operators.joins import sparse_lookup

DOCUMENT_KEY_SCHEMA = "document struct<doc_id: long, version: int>"


def document_key() -> Column:
    """Build a composite key from ``doc_id`` and a hash of the text, so IDs may be null or non-unique."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("version")
    ).alias("document")


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to materialized results on the ``document`` key.

    The document's columns are nested in a ``row`` struct to avoid name collisions with the result columns.
    """
    return sparse_lookup(
        docs.select(document_key(), struct("*").alias("row")), results, "document", how
    )


def hash_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample up to ``size`` rows of a materialized DataFrame by hashing its unique key.

    All rows are returned if there are at most ``size``. A plain limit would send ``size`` rows from every
    partition to a single task.
    """
    hash_bucket = pmod(xxhash64(lit("sample"), key), lit(max(df.count(), 1)))
    return df.where(hash_bucket < 2 * size).orderBy(hash_bucket, key).limit(size)
