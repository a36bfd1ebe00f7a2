"""Window functions over keys too large for one task.

A plain window sorts each key in a single task, and an unpartitioned window does so for the whole
table. This module splits the rows of a skewed key into consecutive slices. Each function runs within
the slices, then over one summary row per slice, and the two results are combined::

    Sequences.by_range(messages, ["order_id"], ["sent_at"]).with_measures(
        previous_status=previous("status"), position=sum_before(F.lit(1))
    ).rows
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from cartlake.operators.joins import lookup
from cartlake.operators.keyed import union_all
from cartlake.storage.scratch import materialize

# Keys with at most this many rows use a plain window.
ROWS_PER_TASK = 10_000

_SLICE = "_slice"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Measure:
    """A window function decomposed so that it can be evaluated per slice.

    ``summarize`` aggregates a slice's values, given their sort order. ``over`` applies the window function to
    both rows and summaries. ``combine`` merges a row's slice-local result with the result from the other slices.
    """

    value: Column
    summarize: Callable[[Column, Column], Column]
    over: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _offset_measure(
    value: Column | str, boundary_fn: Callable, offset_fn: Callable
) -> Measure:
    # The struct distinguishes a null value in the adjacent row from having no adjacent row in the slice.
    return Measure(
        struct(_to_column(value).alias("value")),
        boundary_fn,
        lambda wrapped, window: offset_fn(wrapped).over(window),
        lambda local, carry: coalesce(local, carry)["value"],
    )


def _aggregate_measure(
    value: Column | str, agg_fn: Callable, frame: tuple[int, int], combine_fn: Callable
) -> Measure:
    return Measure(
        _to_column(value),
        lambda values, _: agg_fn(values),
        lambda values, window: agg_fn(values).over(window.rowsBetween(*frame)),
        combine_fn,
    )


def previous(value: Column | str) -> Measure:
    """Return the previous row's value (``lag``), or null for a key's first row."""
    return _offset_measure(value, max_by, lag)


def following(value: Column | str) -> Measure:
    """Return the next row's value (``lead``), or null for a key's last row."""
    return _offset_measure(value, min_by, lead)


def sum_before(value: Column | str) -> Measure:
    """Return the running sum over the key's preceding rows, or 0 if there are none."""
    return _aggregate_measure(
        value,
        F.sum,
        _PRECEDING_FRAME,
        lambda local, carry: zeroifnull(local) + zeroifnull(carry),
    )


def max_before(value: Column | str) -> Measure:
    """Return the running maximum over the key's preceding rows, or null if there are none."""
    return _aggregate_measure(value, F.max, _PRECEDING_FRAME, greatest)


def overall(agg_fn: Callable[[Column], Column], value: Column | str) -> Measure:
    """Apply ``F.sum``, ``F.min`` or ``F.max`` over all rows of the key."""
    return _aggregate_measure(
        value, agg_fn, _UNBOUNDED_FRAME, lambda local, carry: coalesce(carry, local)
    )


@dataclass(frozen=True)
class Sequences:
    """Rows in ascending ``order`` within each key, split into slices.

    An unsplit key has a null slice ID; if no key is split, ``sliced`` has no slice column. ``attach`` joins the
    slice summaries to the rows.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    attach: Callable[[DataFrame, DataFrame, list[str]], DataFrame]

    @classmethod
    def by_range(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Sequences":
        """Count rows per key and split skewed keys into roughly equal ranges. Without keys, split the whole table."""
        if not keys:
            return cls(
                _range_partition(rows, order_by), keys, order_by, _broadcast_join
            )

        materialized = materialize(rows, "sequences")
        skewed_keys = _largest_keys(materialized, keys)
        if skewed_keys.isEmpty():
            return cls(materialized, keys, order_by, _broadcast_join)
        sliced = _range_partition(
            _broadcast_join(materialized, skewed_keys, keys, "left_semi"),
            [*keys, *order_by],
        )
        unsliced = _broadcast_join(materialized, skewed_keys, keys, "left_anti")
        return cls(union_all([sliced, unsliced]), keys, order_by, _broadcast_join)

    @classmethod
    def by_block(
        cls, rows: DataFrame, keys: Sequence[str], position_col: str, block_size: int
    ) -> "Sequences":
        """Split into fixed-size blocks without counting or sampling. Requires non-null keys and unique positions."""
        block = call_function("div", col(position_col), lit(block_size))
        return cls(rows.withColumn(_SLICE, block), keys, [position_col], DataFrame.join)

    @property
    def rows(self) -> DataFrame:
        """The rows with the measures added so far."""
        return self.sliced.drop(_SLICE)

    def where(self, condition: Column) -> "Sequences":
        """Filter the rows; subsequent measures see only the matching rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_measures(self, **measures: Measure) -> "Sequences":
        """Add one column per measure."""
        apply_measures = (
            self._measure_slices
            if _SLICE in self.sliced.columns
            else self._measure_whole_keys
        )
        return replace(self, sliced=apply_measures(measures))

    def _measure_whole_keys(self, measures: Mapping[str, Measure]) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        return self.sliced.withColumns(
            {
                name: m.combine(m.over(m.value, window), lit(None))
                for name, m in measures.items()
            }
        )

    def _measure_slices(self, measures: Mapping[str, Measure]) -> DataFrame:
        slice_keys = [*self.keys, _SLICE]
        slice_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry_cols = {name: f"_carried_{name}" for name in measures}

        summaries = (
            self.sliced.where(col(_SLICE).isNotNull())
            .groupBy(*slice_keys)
            .agg(
                *(
                    m.summarize(m.value, struct(*self.order)).alias(name)
                    for name, m in measures.items()
                )
            )
        )
        carry = summaries.select(
            *slice_keys,
            *(
                m.over(col(name), summary_window).alias(carry_cols[name])
                for name, m in measures.items()
            ),
        )
        result = self.attach(self.sliced, carry, slice_keys).withColumns(
            {
                name: m.combine(m.over(m.value, slice_window), col(carry_cols[name]))
                for name, m in measures.items()
            }
        )
        return result.drop(*carry_cols.values())


def _range_partition(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition into slices. Spark samples the bounds, so materialize them to keep task retries consistent."""
    return materialize(
        rows.repartitionByRange(*order_by).withColumn(_SLICE, spark_partition_id()),
        "slices",
    )


def _largest_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys to split, capped at one per shuffle partition. Keys past the cap fit an average partition."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = (
        rows.groupBy(*keys)
        .agg(count("*").alias("_size"))
        .where(col("_size") > ROWS_PER_TASK)
    )
    return materialize(
        key_counts.orderBy(desc("_size")).limit(num_partitions), "large-keys"
    )


def _broadcast_join(
    rows: DataFrame, few: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast-join the skewed keys or slice summaries: at most two rows per shuffle partition at any data size."""
    return lookup(rows, broadcast(few), keys, how, nulls_match=True)
