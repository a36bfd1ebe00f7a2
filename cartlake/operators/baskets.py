"""Exact item co-occurrence metrics that avoid a quadratic self-join on large baskets.

Pairs are generated directly only for baskets with at most ``bulk_size`` items, so the pair count stays
linear in the input. Larger (bulk) baskets use other exact algorithms; none is truncated or dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from cartlake.operators.joins import filter_by_keys, lookup
from cartlake.operators.keyed import top_per_key, union_all
from cartlake.session import run_in_parallel
from cartlake.storage.scratch import Scratch, materialize

BULK_SIZE = 64
_TILE_SIZE = 1_000
# Number of 64-bit words in the bitmap for one block of item IDs.
_BLOCK_WORDS = 16


class Baskets:
    """Deduplicated basket-item pairs (``members``) and the basket count of each item (``supports``)."""

    def __init__(
        self,
        rows: DataFrame,
        basket_col: str,
        item_col: str,
        bulk_size: int = BULK_SIZE,
    ):
        self.members = materialize(
            rows.select(basket_col, item_col)
            .toDF("basket", "item")
            .dropna()
            .distinct(),
            "members",
        )
        self.supports = self.members.groupBy("item").agg(count("*").alias("support"))
        self._bulk_size = bulk_size

    def frequent_pairs(self, min_support: int) -> DataFrame:
        """Return the pairs ``item < other`` whose shared basket count, ``together``, is at least ``min_support``.

        Uses prefix filtering, as in set-similarity joins. Candidate generation excludes each item's
        ``min_support - 1`` largest bulk baskets; a frequent pair still co-occurs in its smallest shared basket.
        The excluded baskets are then checked for the candidate pairs only.
        """
        frequent = self.members.transform(
            filter_by_keys(self.supports.where(col("support") >= min_support), "item")
        )
        members = materialize(
            lookup(frequent, _multi_item_baskets(frequent), "basket", "inner"),
            "members",
        )
        bulk_members = members.where(col("size") > self._bulk_size)

        excluded = top_per_key(
            bulk_members, ["item"], [desc("size"), desc("basket")], min_support - 1
        )
        bulk_prefix = lookup(
            bulk_members,
            excluded.select("basket", "item"),
            ["basket", "item"],
            "left_anti",
        )
        prefix = members.where(col("size") <= self._bulk_size).union(bulk_prefix)
        candidates = (
            _join_basket_pairs(prefix, prefix)
            .where("item < other")
            .groupBy("item", "other")
            .count()
        )
        candidates = materialize(candidates, "pairs")

        candidate_items = candidates.select(
            "item", "other", explode(array("item", "other")).alias("absent")
        )
        excluded_counts = (
            lookup(
                candidate_items,
                excluded.selectExpr("item AS absent", "basket"),
                "absent",
                "inner",
            )
            .withColumn("partner", expr("if(absent = item, other, item)"))
            .transform(
                filter_by_keys(
                    bulk_members.selectExpr("basket", "item AS partner"),
                    "basket",
                    "partner",
                )
            )
            .groupBy("item", "other")
            .agg(count_distinct("basket").alias("count"))
        )
        pair_counts = (
            candidates.union(excluded_counts)
            .groupBy("item", "other")
            .agg(F.sum("count").alias("together"))
        )
        return pair_counts.where(col("together") >= min_support)

    def graph(self) -> "BasketGraph":
        """Build the item co-occurrence graph."""
        return BasketGraph(self.members, self._bulk_size)


class BasketGraph:
    """Item co-occurrence graph, stored as basket memberships rather than as an edge list.

    Baskets and items are assigned numeric IDs up front, so the many downstream shuffles use 8-byte keys.
    """

    def __init__(self, members: DataFrame, bulk_size: int):
        self.spark = members.sparkSession
        # Tier 0 holds the baskets up to the bulk size, tier 1 those up to its square, and so on.
        self._tier = floor(log(float(bulk_size), col("size") - 1))
        # The generated IDs depend on the partitioning, so materialize them before they are referenced.
        surrogate_id = monotonically_increasing_id()
        baskets, self._items = run_in_parallel(
            self.spark,
            lambda: materialize(
                _multi_item_baskets(members).withColumn("basket_no", surrogate_id),
                "baskets",
            ),
            lambda: materialize(
                members.select("item").distinct().withColumn("item_no", surrogate_id),
                "items",
            ),
        )
        encoded = lookup(
            lookup(members, baskets, "basket", "inner"), self._items, "item", "inner"
        )
        self._members = materialize(
            encoded.selectExpr("basket_no AS basket", "item_no AS item", "size"),
            "members",
        )

    def neighbour_counts(self) -> DataFrame:
        """Return the distinct ``neighbour_count`` of each ``item`` that shares a basket with another.

        Baskets are processed in size tiers, largest first, and each tier counts only the neighbours not seen
        in an earlier one. Items with identical baskets in a tier and above have the same neighbours there,
        so only one representative is computed. Bulk baskets are encoded as bitmaps: an item's neighbours
        are the union of its baskets' bitmaps, and the set bits are counted without generating pair rows.
        """
        processed_tiers: list[tuple[DataFrame, DataFrame]] = []

        def exclude_seen(df: DataFrame, column: str, exclude_sql: str) -> DataFrame:
            """Apply ``exclude_sql`` to mask ``column`` with each processed tier's ``earlier`` bitmap, by item and block."""
            for representatives, seen_bitmaps in processed_tiers:
                df = lookup(
                    lookup(df, representatives, "item"),
                    seen_bitmaps,
                    ["delegate", "block"],
                )
                df = df.withColumn(
                    column, expr(f"if(earlier IS NULL, {column}, {exclude_sql})")
                )
                df = df.drop("delegate", "earlier")
            return df

        with Scratch(self.spark, "reach") as scratch:
            tier_counts = []
            for tier in range(
                self._members.agg(F.max(self._tier)).first()[0] or 0, 0, -1
            ):
                members = self._members.where(self._tier == tier)
                representatives = scratch.keep(
                    _representative_items(self._members.where(self._tier >= tier))
                )
                rep_members = members.transform(
                    filter_by_keys(representatives.where("item = delegate"), "item")
                )
                bitmaps = exclude_seen(
                    _cooccurrence_bitmaps(rep_members, members),
                    "words",
                    "zip_with(words, earlier, (a, b) -> a & ~b)",
                )
                bitmaps = scratch.keep(bitmaps.toDF("delegate", "block", "earlier"))
                bit_count = expr(
                    "sum(aggregate(earlier, 0, (bits, word) -> bits + bit_count(word))) AS count"
                )
                tier_counts.append(
                    lookup(
                        representatives,
                        bitmaps.groupBy("delegate").agg(bit_count),
                        "delegate",
                        "inner",
                    )
                )
                processed_tiers.append((representatives, bitmaps))

            small_baskets = self._members.where(self._tier == 0)
            pairs = (
                _join_basket_pairs(small_baskets, small_baskets)
                .select("item", "other")
                .distinct()
            )
            pairs = pairs.select("item", *_bit_position("other"), lit(1).alias("count"))
            tier_counts.append(
                exclude_seen(pairs, "count", "if(earlier[word] & bit = 0, count, 0)")
            )
            # Subtract 1 because every item is counted once as its own neighbour.
            counts = (
                union_all(tier_counts)
                .groupBy("item")
                .agg((F.sum("count") - 1).alias("neighbour_count"))
            )
            return self._named(counts, "neighbour_count")

    def page_rank(self, iterations: int, damping: float) -> DataFrame:
        """Compute the PageRank ``score`` of each ``item``, weighting edges by the number of shared baskets.

        Edges are never materialized. Each item contributes its score per unit of edge weight to each of its
        baskets and receives the other items' contributions, so an iteration is linear in the memberships.
        """
        link_weight = F.sum(col("size") - 1).alias("link_weight")
        items = self._members.groupBy("item").agg(link_weight)
        uniform_score = 1 / max(items.count(), 1)
        scores = items.withColumn("score", lit(uniform_score))
        new_score = (1 - damping) * uniform_score + damping * F.sum(
            col("pool") - col("stake")
        )

        with Scratch(self.spark, "scores") as scratch:
            for _ in range(iterations):
                item_contribs = scores.selectExpr(
                    "item", "score / link_weight AS stake"
                )
                contribs = lookup(self._members, item_contribs, "item", "inner")
                basket_totals = contribs.groupBy("basket").agg(
                    F.sum("stake").alias("pool")
                )
                with_totals = lookup(contribs, basket_totals, "basket", "inner")
                scores = scratch.keep(
                    with_totals.groupBy("item").agg(
                        link_weight, new_score.alias("score")
                    )
                )
            return self._named(scores, "score")

    def _named(self, metrics: DataFrame, metric_col: str) -> DataFrame:
        """Map numeric item IDs back to the original items and materialize the metric."""
        encoded = metrics.withColumnRenamed("item", "item_no")
        return materialize(
            self._items.join(encoded, "item_no").select("item", metric_col), metric_col
        )


def _multi_item_baskets(members: DataFrame) -> DataFrame:
    """Return the ``size`` of each basket that has more than one item."""
    return members.groupBy("basket").agg(count("*").alias("size")).where("size > 1")


def _representative_items(members: DataFrame) -> DataFrame:
    """Map each ``item`` to the smallest item (``delegate``) with the same baskets, compared by 128-bit digest."""
    digest = struct(*(bit_xor(xxhash64(lit(seed), "basket")) for seed in (1, 2)))
    items = members.groupBy("item").agg(digest.alias("baskets"))
    representatives = items.groupBy("baskets").agg(F.min("item").alias("delegate"))
    return lookup(items, representatives, "baskets", "inner").select("item", "delegate")


def _bit_position(id_col: str) -> list[Column]:
    """Return the ``block``, ``word`` index and ``bit`` mask that locate an item ID in a bitmap."""
    block = f"{id_col} div {64 * _BLOCK_WORDS}"
    word = f"int({id_col} div 64 % {_BLOCK_WORDS})"
    return [
        expr(f"{block} AS block"),
        expr(f"{word} AS word"),
        expr(f"shiftleft(1L, int({id_col} % 64)) AS bit"),
    ]


def _cooccurrence_bitmaps(items: DataFrame, members: DataFrame) -> DataFrame:
    """Build a bitmap (``words``) of all members of an item's baskets, per ``item`` and ``block``."""
    word_indices = range(_BLOCK_WORDS)
    bits = members.select("basket", "size", *_bit_position("item")).groupBy(
        "basket", "size", "block"
    )
    bitmaps = bits.agg(
        array(*(expr(f"bit_or(if(word = {i}, bit, 0L))") for i in word_indices)).alias(
            "words"
        )
    )
    grouped = _tiled_basket_join(items, bitmaps, "block").groupBy("item", "block")
    return grouped.agg(
        array(*(expr(f"bit_or(words[{i}])") for i in word_indices)).alias("words")
    )


def _join_basket_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join members of the same basket as ``item`` and ``other``."""
    return _tiled_basket_join(
        left, right.select("basket", "size", col("item").alias("other")), "other"
    )


def _tiled_basket_join(
    members: DataFrame, other: DataFrame, hash_col: str
) -> DataFrame:
    """Join each ``item`` to every row of ``other`` in the same basket, using a salted join.

    For a large basket, ``other`` is split into tiles by ``hash_col``, so no single task processes all of it.
    Only the items are replicated, once per tile.
    """
    num_tiles = ceil(col("size") / _TILE_SIZE)
    replicated = members.select(
        "basket", "item", explode(sequence(lit(0), num_tiles - 1)).alias("tile")
    )
    salted = other.withColumn("tile", pmod(xxhash64(hash_col), num_tiles)).drop("size")
    # Force a sort-merge join: Spark's size estimate ignores the salting, and a broadcast would undo it.
    return replicated.join(salted.hint("merge"), ["basket", "tile"]).drop("tile")
