"""Order status history, which the silver orders table loses by keeping only the latest record."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    date_sub,
    explode,
    expr,
    isnull,
    lead,
    lit,
    sequence,
    struct,
)

from cartlake.datasets import KAFKA_OFFSET, KAFKA_PARTITION, KAFKA_TIMESTAMP
from cartlake.functions.times import HOUR, to_micros, micros_between, utc_date
from cartlake.layers.specs import STREAM_ORDERS
from cartlake.operators.quantiles import exact_quantiles
from cartlake.operators.sequences import (
    Sequences,
    following,
    overall,
    previous,
    sum_before,
)
from cartlake.sources.topic import unpack_orders
from cartlake.storage.scratch import materialize

_MESSAGE_ORDER_COLUMNS = (KAFKA_TIMESTAMP, KAFKA_PARTITION, KAFKA_OFFSET)


def build_status_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of an order's status, including the ``next_status``.

    Only the first message of each run is kept. ``message_count`` is the difference between the start
    positions of consecutive runs, which avoids grouping by run.
    """
    statuses = (
        STREAM_ORDERS.clean(unpack_orders(messages))
        .select("order_id", "order_status", *_MESSAGE_ORDER_COLUMNS)
        .dropna()
    )
    one = lit(1)
    run_start = struct(KAFKA_TIMESTAMP, "order_status", "position")
    runs = (
        Sequences.by_range(statuses, ["order_id"], _MESSAGE_ORDER_COLUMNS)
        .with_measures(
            status_before=previous("order_status"),
            position=sum_before(one),
            messages=overall(F.sum, one),
        )
        .where(~col("order_status").eqNullSafe(col("status_before")))
        .with_measures(runs_before=sum_before(one), next=following(run_start))
    )
    return runs.rows.select(
        "order_id",
        (col("runs_before") + 1).cast("int").alias("version_no"),
        "order_status",
        col(KAFKA_TIMESTAMP).alias("valid_from"),
        col(f"next.{KAFKA_TIMESTAMP}").alias("valid_to"),
        isnull("next").alias("is_current"),
        (coalesce("next.position", "messages") - col("position")).alias(
            "message_count"
        ),
        col("next.order_status").alias("next_status"),
    )


def aggregate_status_transitions(history: DataFrame) -> DataFrame:
    """Compute the frequency and the mean and median duration in hours of each status transition."""
    group_cols = ["from_status", "to_status"]
    transitions = history.where(~col("is_current")).select(
        "order_id",
        col("order_status").alias("from_status"),
        col("next_status").alias("to_status"),
        (micros_between("valid_from", "valid_to") / to_micros(HOUR)).alias("hours"),
    )
    transitions = materialize(transitions, "steps")
    order_counts = transitions.groupBy(*group_cols).agg(
        count_distinct("order_id").alias("order_count")
    )
    return (
        exact_quantiles(transitions, group_cols, "hours", {"median_hours": 0.5})
        .join(order_counts, group_cols)
        .select(
            *group_cols,
            col("value_count").alias("transition_count"),
            "order_count",
            (
                col("value_count")
                / F.sum("value_count").over(Window.partitionBy("from_status"))
            ).alias("from_share"),
            col("value_mean").alias("mean_hours"),
            "median_hours",
        )
    )


def compute_daily_status_counts(history: DataFrame) -> DataFrame:
    """Count the orders in each status at the end of every UTC day, and how many of them entered it that day.

    Each period becomes a +1 delta on entry and a -1 on exit. The deltas are aggregated per day first,
    so only the aggregates are exploded into daily snapshots.
    """
    periods = history.select(
        "order_status",
        utc_date("valid_from").alias("entry"),
        utc_date("valid_to").alias("exit"),
    )
    deltas = (
        periods.where(~col("entry").eqNullSafe(col("exit")))
        .selectExpr("order_status", "stack(2, entry, 1, exit, -1) AS (day, change)")
        .dropna(subset=["day"])
        .groupBy("order_status", "day")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("entered"),
        )
    )
    deltas = materialize(deltas, "moves")
    status_window = Window.partitionBy("order_status").orderBy("day")
    end_date = coalesce(
        date_sub(lead("day").over(status_window), 1), deltas.agg(F.max("day")).scalar()
    )
    return (
        deltas.withColumns(
            {"order_count": F.sum("change").over(status_window), "until": end_date}
        )
        .where("order_count > 0")
        .withColumn("snapshot_date", explode(sequence("day", "until")))
        .withColumn("entered_count", expr("if(snapshot_date = day, entered, 0)"))
        .select("snapshot_date", "order_status", "order_count", "entered_count")
    )
