"""Next-purchase recommendations from each buyer's category affinity, smoothed towards global popularity.

The model assumes a buyer picks a category, then a product within it in proportion to the product's buyer count.
A category's probability is its share of the buyer's purchased products, smoothed with pseudo-counts from the
global distribution. All purchases are used, and no pairs of purchases are generated.

The result is the exact top n by that probability. Products rank by popularity both within a category and across
the categories a buyer has not purchased from. If a buyer has purchased m products of such a ranking, only its
top n + m are needed, so the number of candidates is linear in the number of purchases.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    sequence,
)

from cartlake.layers.silver import BUYER_ID, CATEGORY, PURCHASED_AT, Silver
from cartlake.operators.joins import lookup
from cartlake.operators.keyed import top_per_key, union_all
from cartlake.operators.sequences import Sequences, overall, sum_before
from cartlake.session import parallel_map
from cartlake.storage.scratch import materialize

# Prior weight, in purchases, for smoothing each buyer's history. Tuned by backtesting within the training period.
PRIOR_PURCHASES = 10


def suggest_products(silver: Silver, cutoff: datetime, top_n: int = 10) -> DataFrame:
    """Recommend each buyer's top unpurchased products, considering only sales before ``cutoff``.

    A buyer gets fewer than ``top_n`` recommendations only if there are no more eligible products.
    """
    sales = silver.sales("customer_id", "product_id", PURCHASED_AT).where(
        isnotnull("product_id")
    )
    buyer_sales = lookup(
        sales.where(col(PURCHASED_AT) < lit(cutoff)),
        silver.buyers(),
        "customer_id",
        "inner",
    )
    purchases = silver.with_category(
        buyer_sales.select(BUYER_ID, "product_id").distinct()
    )
    return top_unpurchased_products(materialize(purchases, "owned"), top_n)


def top_unpurchased_products(
    purchases: DataFrame, top_n: int, prior_purchases: float = PRIOR_PURCHASES
) -> DataFrame:
    """Return each buyer's ``top_n`` products, given materialized, distinct (buyer, product, category) rows."""
    global_candidates, category_candidates = parallel_map(
        purchases.sparkSession,
        lambda group_cols: _candidates(purchases, group_cols, top_n),
        ([], [CATEGORY]),
    )
    # Probabilities are scaled per buyer so that a product in an unpurchased category scores its buyer count.
    affinity = 1 + col("owns") * (purchases.count() / prior_purchases) / col(
        "list_purchases"
    )
    scored = [
        global_candidates.withColumn("score", col("buyers")),
        category_candidates.withColumn("score", col("buyers") * affinity),
    ]
    scores = (
        union_all([*scored, purchases.withColumn("owned", lit(True))])
        .groupBy(BUYER_ID, "product_id")
        .agg(F.max("score").alias("score"), count("owned").alias("owned"))
        .where("owned = 0")
    )
    top_products = top_per_key(
        scores, [BUYER_ID], [desc("score"), asc("product_id")], top_n, "suggestion_rank"
    )
    return top_products.select(BUYER_ID, "suggestion_rank", "product_id")


def _candidates(
    purchases: DataFrame, group_cols: Sequence[str], top_n: int
) -> DataFrame:
    """Return, per buyer, the most popular products in each group the buyer has purchased from."""
    products = purchases.groupBy(*group_cols, "product_id").agg(
        count("*").alias("buyers"), (-count("*")).alias("descending")
    )
    sorted_products = Sequences.by_range(
        products, group_cols, ["descending", "product_id"]
    )
    rankings = sorted_products.with_measures(
        place=sum_before(lit(1)), list_purchases=overall(F.sum, "buyers")
    ).rows
    purchase_counts = purchases.groupBy(BUYER_ID, *group_cols).agg(
        count("*").alias("owns")
    )
    candidate_ranks = purchase_counts.withColumn(
        "place", explode(sequence(lit(0), col("owns") + (top_n - 1)))
    )
    return lookup(candidate_ranks, rankings, [*group_cols, "place"], "inner")
