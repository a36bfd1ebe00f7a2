"""Buyer analytics: cohort retention, RFM scoring and identity resolution.

Orders are pre-aggregated per account before the join to buyers, so high-volume accounts such as
resellers do not skew the join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_diff, expr, lit, zeroifnull

from cartlake.functions.money import to_cents
from cartlake.functions.text import normal_email
from cartlake.functions.times import month_index, utc_date
from cartlake.layers.silver import BUYER_ID, PURCHASE_MONTH, PURCHASED_AT, Silver
from cartlake.operators.components import component_roots
from cartlake.operators.joins import lookup
from cartlake.operators.quantiles import value_ranks
from cartlake.storage.scratch import materialize

SCORE_LEVELS = 5


def cohort_retention(silver: Silver) -> DataFrame:
    """Compute monthly retention for buyer cohorts, defined by the month of their first delivered order."""
    buyer_months = (
        silver.delivered_orders("customer_id", PURCHASE_MONTH)
        .groupBy("customer_id", PURCHASE_MONTH)
        .agg(count("*").alias("orders"))
        .join(silver.buyers(), "customer_id")
        .groupBy(BUYER_ID, PURCHASE_MONTH)
        .agg(F.sum("orders").alias("orders"))
    )
    months_since = month_index(PURCHASE_MONTH) - month_index("cohort_month")
    return (
        buyer_months.withColumn(
            "cohort_month", F.min(PURCHASE_MONTH).over(Window.partitionBy(BUYER_ID))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_buyers"), F.sum("orders").alias("order_count"))
        # Every buyer is active in the cohort's first month, so the maximum equals the cohort size.
        .withColumn(
            "cohort_size",
            F.max("active_buyers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_buyers") / col("cohort_size"))
    )


def compute_rfm_metrics(silver: Silver) -> DataFrame:
    """Compute each buyer's recency (relative to the latest purchase overall), order count and spend."""
    order_totals = (
        silver.items("order_id", "price")
        .groupBy("order_id")
        .agg(F.sum(to_cents("price")).alias("spend_cents"))
    )
    orders = silver.delivered_orders("order_id", "customer_id", PURCHASED_AT).join(
        order_totals, "order_id"
    )
    agg_exprs = (
        F.max(PURCHASED_AT).alias(PURCHASED_AT),
        F.sum("order_count").alias("order_count"),
        zeroifnull(F.sum("spend_cents")).alias("spend_cents"),
    )
    accounts = (
        orders.withColumn("order_count", lit(1)).groupBy("customer_id").agg(*agg_exprs)
    )
    buyers = materialize(
        accounts.join(silver.buyers(), "customer_id").groupBy(BUYER_ID).agg(*agg_exprs),
        "buyers",
    )

    reference_date = buyers.agg(utc_date(F.max(PURCHASED_AT))).scalar()
    recency = date_diff(reference_date, utc_date(PURCHASED_AT))
    return buyers.select(
        BUYER_ID, recency.alias("recency_days"), "order_count", "spend_cents"
    )


def add_rfm_scores(metrics: DataFrame) -> DataFrame:
    """Add quintile scores (1 to 5) based on the share of buyers who rank strictly lower on each metric.

    Only the distinct values of each metric are ranked; the scores are then joined back to the buyers.
    """
    rank_exprs = {
        "r_score": -col("recency_days").cast("bigint"),
        "f_score": col("order_count"),
        "m_score": col("spend_cents"),
    }
    unpivoted = metrics.withColumns(rank_exprs).unpivot(
        [], list(rank_exprs), "scale", "merit"
    )
    score = expr(f"int(1 + {SCORE_LEVELS} * below div total)").alias("score")
    scores = materialize(
        value_ranks(unpivoted, ["scale"], "merit").select("scale", "merit", score),
        "scales",
    )
    for name, rank_expr in rank_exprs.items():
        score_lookup = scores.where(col("scale") == name).select(
            "merit", col("score").alias(name)
        )
        metrics = lookup(
            metrics.withColumn("merit", rank_expr), score_lookup, "merit"
        ).drop("merit")
    return metrics


def build_identity_clusters(silver: Silver) -> DataFrame:
    """Cluster accounts into connected components linked by a shared buyer ID or email address.

    Each buyer ID and email is represented by its minimum ``customer_id``, so an account contributes one
    edge between two representatives, regardless of how many accounts share its email.
    """
    email = normal_email(col("customer_email")).alias("address")
    accounts = silver.customers("customer_id", BUYER_ID, "customer_email").select(
        "customer_id", BUYER_ID, email
    )
    accounts = materialize(accounts, "accounts")

    buyer_nodes = accounts.groupBy(BUYER_ID).agg(
        F.min("customer_id").alias("person_hub")
    )
    email_nodes = accounts.groupBy("address").agg(
        F.min("customer_id").alias("address_hub")
    )
    edges = lookup(lookup(accounts, buyer_nodes, BUYER_ID), email_nodes, "address")
    edges = materialize(
        edges.select("customer_id", "person_hub", "address_hub"), "hubs"
    )

    roots = component_roots(edges.select("person_hub", "address_hub"))
    account_nodes = edges.select(
        "customer_id",
        coalesce("person_hub", "address_hub", "customer_id").alias("node"),
    )
    nodes = account_nodes.groupBy("node").count().join(roots, "node", "left")
    nodes = nodes.withColumn("cluster_id", coalesce("root", "node"))
    cluster_sizes = nodes.groupBy("cluster_id").agg(
        F.sum("count").alias("cluster_size")
    )
    clusters = lookup(nodes, cluster_sizes, "cluster_id", "inner")
    return lookup(account_nodes, clusters, "node", "inner").select(
        "customer_id", "cluster_id", "cluster_size"
    )
