"""Suppression list of erased buyers and customer accounts that must not be re-ingested."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, sha2

from cartlake.layers.silver import BUYER_ID
from cartlake.operators.joins import lookup
from cartlake.operators.keyed import union_all
from cartlake.storage.tables import Table


def _digest(col_name: str) -> Column:
    return sha2(concat(lit(f"{col_name}="), col_name), 256).alias("digest")


class SuppressionList:
    """Stores erased IDs as SHA-256 digests so the list does not expose raw IDs."""

    def __init__(self, spark: SparkSession, path: str):
        self._digests = Table(spark, path, "digest string")

    def add(self, buyers_df: DataFrame, accounts_df: DataFrame) -> None:
        """Add buyers and accounts to the suppression list."""
        digests_df = union_all(
            [
                buyers_df.select(_digest(BUYER_ID)),
                accounts_df.select(_digest("customer_id")),
            ]
        )
        self._digests.append(digests_df.subtract(self._digests.read()))

    def admit(self, customers_df: DataFrame) -> DataFrame:
        """Filter out rows that match an erased buyer or account."""
        for id_col in (BUYER_ID, "customer_id") if self._digests.exists() else ():
            hashed_df = customers_df.select("*", _digest(id_col))
            customers_df = lookup(
                hashed_df, self._digests.read(), "digest", "left_anti"
            ).drop("digest")
        return customers_df
