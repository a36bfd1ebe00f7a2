"""Sessionization: group each key's events into spans separated by an inactivity gap.

Time is divided into buckets as long as the allowed gap. Rows that start in the same bucket always
belong to the same span, so they are aggregated before the shuffle, and the window that links
buckets sees at most one row per bucket: its size depends on the time range, not the number of events.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cartlake.functions.times import to_micros, micros_between, period_index
from cartlake.operators.joins import lookup

START, END = "span_start", "span_end"
_CELL = "_cell"


def _link_cells(buckets: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Set the start of each time bucket to the start of its span."""
    window = Window.partitionBy(*keys).orderBy(_CELL)
    previous_end = F.max(END).over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_span = previous_end.isNull() | (
        micros_between(previous_end, START) > to_micros(gap)
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return buckets.withColumn(START, when(is_new_span, col(START))).withColumn(
        START, F.max(START).over(running_window)
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    **measures: Callable[[str], Column]
) -> DataFrame:
    """Merge the spans of each key that overlap or are at most ``gap`` apart.

    An event is a span whose ``span_start`` and ``span_end`` are equal. ``measures`` maps additional
    columns to their aggregate function: ``F.sum``, ``F.min`` or ``F.max``. The result can be merged again
    with later events, in any order.
    """
    agg_exprs = [
        F.max(END).alias(END),
        *(agg_fn(name).alias(name) for name, agg_fn in measures.items()),
    ]
    buckets = spans.groupBy(*keys, period_index(START, gap).alias(_CELL)).agg(
        F.min(START).alias(START), *agg_exprs
    )
    return _link_cells(buckets, keys, gap).groupBy(*keys, START).agg(*agg_exprs)


def with_span_start(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Label each event with the ``span_start`` of its span, for aggregates that are not mergeable."""
    bucketed_events = events.withColumn(_CELL, period_index(time_col, gap))
    buckets = bucketed_events.groupBy(*keys, _CELL).agg(
        F.min(time_col).alias(START), F.max(time_col).alias(END)
    )
    span_starts = _link_cells(buckets, keys, gap).drop(END)
    return lookup(
        bucketed_events, span_starts, [*keys, _CELL], "inner", nulls_match=True
    ).drop(_CELL)
