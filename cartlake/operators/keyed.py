"""Deduplication and upserts by key."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from cartlake.functions.ids import make_id_packer, make_id_unpacker
from cartlake.operators.joins import has_key, lookup, split_by_keys

# Up to this many rows, a full shuffle is cheaper than the extra jobs needed to prefilter.
SIEVE_ABOVE_ROWS = 100_000

_KEY_HASH = "_key_hash"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    while sort_cols and sort_cols[-1] not in columns:
        sort_cols.pop()
    deduplicated = df.groupBy(*keys).agg(agg_fn(struct(*sort_cols)).alias("_row"))
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in columns)
    )


def should_prefilter(df: DataFrame) -> bool:
    """Check whether a stored table is large enough to benefit from prefiltering (the ``sieve`` option)."""
    return not df.select().offset(SIEVE_ABOVE_ROWS).isEmpty()


def _string_keys(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name, dtype in df.dtypes if name in keys and dtype == "string"]


def _split_by_key_hash(
    df: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> list[DataFrame]:
    """Split ``df`` into rows whose key hash may be in ``hashes`` and the rest. Rows with the same key stay together."""
    parts = split_by_keys(df.withColumn(_KEY_HASH, F.hash(*keys)), hashes, _KEY_HASH)
    return [part.drop(_KEY_HASH) for part in parts]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    sieve: bool = False,
) -> DataFrame:
    """Return the latest row per key by ``order_by``, breaking ties on the remaining columns in order.

    The ordering is total, so the result does not depend on row order or batch boundaries.
    Nulls rank lowest and null keys compare equal. Partial aggregation reduces a skewed key in
    every task before the shuffle.

    Pass the output ``columns`` here rather than selecting them afterwards. A column that ranks after
    all of them cannot affect their values and is pruned, which the optimizer cannot do on its own.

    With ``sieve``, key hashes are counted first so that rows with a unique key can skip the sort and shuffle.
    The result is the same, but the input is read three times and should come directly from storage.
    """
    columns = columns or df.columns
    if not sieve:
        return _pick_per_key(df, keys, order_by, columns, F.max)
    duplicate_hashes = (
        df.groupBy(F.hash(*keys).alias(_KEY_HASH)).count().where("count > 1")
    )
    candidates, unique_rows = _split_by_key_hash(df, keys, duplicate_hashes)
    # Pack only the keys: the other columns are tiebreakers and must keep their sort order.
    id_cols = _string_keys(df, keys)
    deduplicated = _pick_per_key(
        candidates.transform(make_id_packer(*id_cols)), keys, order_by, columns, F.max
    )
    return deduplicated.transform(make_id_unpacker(*id_cols)).unionByName(
        unique_rows.select(*columns)
    )


def earliest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the earliest row per key, using the same ordering as ``latest_per_key``."""
    return _pick_per_key(df, keys, order_by, columns or df.columns, F.min)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows per key, ranked from 1. Spark applies the limit per task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= limit)


def upsert_latest(
    target: DataFrame, source: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Upsert ``source`` into ``target`` so that a stale row never replaces a newer one."""
    return latest_per_key(target.unionByName(source), keys, order_by)


def upsert_replace(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    sieve: bool = False,
) -> DataFrame:
    """Upsert the latest ``source`` row per key into ``target``, even if the target row is newer.

    As in SQL's MERGE, a key containing a null never matches. Deduplicating the source and
    matching it against the target share a single shuffle.

    With ``sieve``, intended for stored tables, the key columns are matched first. If ``source`` has exactly
    one row for a key, it replaces the target row without shuffling either version.
    """
    existing = target.where(has_key(keys)).withColumn("_incoming", lit(False))
    versions = existing.unionByName(source.withColumn("_incoming", lit(True)))
    passthrough = target.where(~has_key(keys))
    if sieve:
        id_cols = _string_keys(versions, keys)
        source_counts = (
            versions.transform(make_id_packer(*id_cols))
            .groupBy(*keys)
            .agg(count_if("_incoming").alias("_offers"))
        )
        dedup_keys = source_counts.where("_offers != 1").transform(
            make_id_unpacker(*id_cols)
        )
        versions, direct_upserts = _split_by_key_hash(
            versions, keys, dedup_keys.select(F.hash(*keys).alias(_KEY_HASH))
        )
        passthrough = passthrough.unionByName(
            direct_upserts.where("_incoming").drop("_incoming")
        )
    return latest_per_key(
        versions, keys, ["_incoming", *order_by], target.columns
    ).unionByName(passthrough)


def latest_group_per_key(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return all rows of each key's latest version, for tables where a version is a full snapshot of the key."""
    latest_versions = df.groupBy(*keys).agg(F.max(version_col).alias(version_col))
    return lookup(
        df, latest_versions, [*keys, version_col], "left_semi", nulls_match=True
    )
