"""Equi-joins whose skewed keys adaptive query execution (AQE) can split, and semi-joins that avoid a full shuffle."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    isnotnull,
    lit,
    pmod,
)

# 64 million bits. With ten million keys, the false positive rate before the exact join is about one in seven.
BITMAP_ROWS, _WORDS_PER_ROW = 2**16, 16
# Approximate number of rows from each side in one tile of a many-to-many join.
TILE_ROWS = 1_000


def has_key(keys: Sequence[str]) -> Column:
    """Return a predicate that is true if all key columns are non-null."""
    return reduce(and_, map(isnotnull, keys))


def lookup(
    rows: DataFrame,
    other: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join on identically named columns, tolerating arbitrary key skew in ``rows``.

    Spark splits a skewed join only if both sides come directly from a shuffle. A side that was
    just aggregated by the join key reuses its partitioning, leaving the skewed key in one task.
    Null-safe equality hashes differently from the aggregate, which gives both sides their own
    shuffle. Whether ``other`` is small enough to broadcast is left to Spark's size check.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if not nulls_match:
        other = other.where(has_key(keys))
        if how in ("inner", "left_semi"):
            rows = rows.where(has_key(keys))
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(other.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def filter_by_keys(other: DataFrame, *keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a semi-join transform that keeps the rows whose key exists in ``other``."""
    return lambda rows: lookup(rows, other.select(*keys), keys, "left_semi")


def _key_bitmap(rows: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Build a broadcast bitmap of key hashes (at most ``BITMAP_ROWS`` rows) and the join condition that probes it."""
    key_hash = f"xxhash64(`{key}`)"
    row = f"pmod({key_hash}, {BITMAP_ROWS})"
    word = f"int(pmod(shiftright({key_hash}, 32), {_WORDS_PER_ROW}))"
    bit = f"shiftleft(1L, int(shiftrightunsigned({key_hash}, 58)))"
    words = ", ".join(f"bit_or(if(word = {i}, bit, 0L))" for i in range(_WORDS_PER_ROW))
    bits = rows.selectExpr(f"{row} AS _bitmap_row", f"{word} AS word", f"{bit} AS bit")
    bitmap = bits.groupBy("_bitmap_row").agg(expr(f"array({words}) AS _words"))
    return broadcast(bitmap), expr(
        f"{row} = _bitmap_row AND _words[{word}] & {bit} != 0"
    )


def filter_by_batch_keys(
    batch: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Like ``filter_by_keys``, but for filtering a much larger stored table by the keys of a batch.

    Once the batch is too large to broadcast, a plain semi-join would shuffle the whole table. Instead, a
    bounded-size bitmap of key hashes drops most non-matching rows during the scan.
    """
    exact_filter = filter_by_keys(batch.select(key).distinct(), key)
    return lambda rows: exact_filter(rows.join(*_key_bitmap(batch, key), "left_semi"))


def split_by_keys(
    rows: DataFrame, other: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible key matches in ``other`` and definite non-matches, without shuffling either part."""
    bitmap = _key_bitmap(other, key)
    return rows.join(*bitmap, "left_semi"), rows.join(*bitmap, "left_anti")


def bitmap_anti_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Anti-join stored tables, shuffling only the rows that pass a bitmap filter of ``other``'s keys."""
    candidates, unmatched = split_by_keys(rows, other, key)
    return lookup(candidates, other.select(key), key, "left_anti").unionByName(
        unmatched
    )


def sparse_lookup(
    rows: DataFrame, other: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Perform a left or inner ``lookup`` where only a small fraction of ``rows`` have a match.

    Rows ruled out by a bitmap of ``other``'s keys are never shuffled. Both sides are read
    twice, so they should come directly from storage.
    """
    bitmap = _key_bitmap(other, key)
    joined = lookup(rows.join(*bitmap, "left_semi"), other, key, how)
    if how == "inner":
        return joined
    return joined.unionByName(rows.join(*bitmap, "left_anti"), allowMissingColumns=True)


def find_skewed_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose join output exceeds one tile, with the ``left_tiles`` and ``right_tiles`` counts needed."""
    tagged = left.select(*keys, lit(True).alias("is_left")).union(
        right.select(*keys, lit(False))
    )
    counts = tagged.groupBy(*keys).agg(
        expr("count_if(is_left) AS left"), expr("count_if(NOT is_left) AS right")
    )
    tile_counts = (
        ceil(col(side) / TILE_ROWS).alias(f"{side}_tiles") for side in ("left", "right")
    )
    return counts.where(
        col("left").cast("double") * col("right") > TILE_ROWS**2
    ).select(*keys, *tile_counts)


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], skewed_keys: DataFrame
) -> DataFrame:
    """Perform a many-to-many inner join, salting skewed keys to spread their output across tasks.

    ``skewed_keys`` is the materialized result of ``find_skewed_keys``. AQE cannot handle this kind of
    skew, because it looks at input size rather than output size.
    """
    keys, salted_keys = list(keys), [*keys, "left_tile", "right_tile"]
    if skewed_keys.isEmpty():
        return left.join(right, keys)
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        # Number duplicate rows so that they also spread across tiles, deterministically on task retries.
        counted = lookup(
            rows.groupBy(*rows.columns).agg(count("*").alias("copies")),
            skewed_keys,
            keys,
            "inner",
        )
        counted = counted.withColumn(
            "first", expr(f"explode(sequence(0L, copies - 1, {TILE_ROWS}L))")
        )
        salt = pmod(
            F.hash(*rows.columns) + expr(f"first div {TILE_ROWS}"), col(f"{side}_tiles")
        )
        salted = counted.withColumn(f"{side}_tile", salt)
        salted = salted.withColumn(
            f"{other_side}_tile", expr(f"explode(sequence(0L, {other_side}_tiles - 1))")
        )
        copy_index = expr(
            f"explode(sequence(first, least(first + {TILE_ROWS}, copies) - 1))"
        )
        return (
            salted.withColumn("copy", copy_index)
            .select(*rows.columns, *salted_keys[-2:])
            .repartition(num_partitions, *salted_keys)
        )

    skew_joined = (
        add_salt(left, "left", "right")
        .join(add_salt(right, "right", "left").hint("merge"), salted_keys)
        .drop(*salted_keys[-2:])
    )
    return (
        lookup(left, skewed_keys, keys, "left_anti")
        .join(right, keys)
        .unionByName(skew_joined)
    )
