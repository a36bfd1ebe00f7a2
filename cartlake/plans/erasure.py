"""Customer data erasure for the streaming branch, with an audit report of deleted row counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from cartlake.datasets import CUSTOMERS, ORDERS
from cartlake.layers.silver import BUYER_ID
from cartlake.operators.joins import lookup, filter_by_batch_keys
from cartlake.operators.keyed import union_all
from cartlake.plans.stream import StreamBranch
from cartlake.storage.scratch import Scratch, materialize

_COUNTS = ("account_count", "bronze_rows", "silver_rows", "feed_rows", "orders_kept")


def erase_customers(branch: StreamBranch, requests_df: DataFrame) -> DataFrame:
    """Erase every account that any row pairs with a requested ``customer_unique_id``, and that person's other rows.

    Returns the counts per person, and under a null person the totals, in which a shared account counts once.
    Orders, items and payments stay.
    """
    branch.catch_up(CUSTOMERS)
    with Scratch(branch.spark, "erasure") as scratch:
        persons_df = scratch.keep(requests_df.select(BUYER_ID).dropna().distinct())
        matched_df = filter_by_batch_keys(persons_df, BUYER_ID)(
            branch.bronze(CUSTOMERS)
        )
        id_pairs_df = scratch.keep(
            matched_df.groupBy(BUYER_ID, "customer_id").agg(
                count("*").alias("bronze_rows")
            )
        )
        accounts_df = id_pairs_df.select("customer_id").dropna().distinct()
        account_counts_df = scratch.keep(_count_rows_per_account(branch, accounts_df))

        null_account_df = id_pairs_df.where("customer_id IS NULL")
        linked_counts_df = lookup(
            id_pairs_df.drop("bronze_rows"), account_counts_df, "customer_id", "inner"
        )
        person_counts_df = _sum_counts(
            [persons_df, linked_counts_df, null_account_df], BUYER_ID
        )
        report_df = materialize(
            union_all(
                [person_counts_df, _sum_counts([account_counts_df, null_account_df])]
            ),
            "erased",
        )
        branch.erased.add(persons_df, accounts_df)
    branch.purge_customers()
    return report_df


def _count_rows_per_account(branch: StreamBranch, accounts_df: DataFrame) -> DataFrame:
    feed = branch.customer_feed()
    feed_df = feed.result() if feed.ledger.exists() else accounts_df.limit(0)
    source_dfs = (
        accounts_df,
        branch.bronze(CUSTOMERS),
        branch.silver(CUSTOMERS),
        feed_df,
        branch.silver(ORDERS),
    )
    combined_df = union_all(
        df.select("customer_id", lit(1).alias(name))
        for name, df in zip(_COUNTS, source_dfs)
    )
    return _sum_counts(
        [filter_by_batch_keys(accounts_df, "customer_id")(combined_df)], "customer_id"
    )


def _sum_counts(count_dfs: list[DataFrame], *keys: str) -> DataFrame:
    return (
        union_all(count_dfs)
        .groupBy(*keys)
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in _COUNTS))
    )
