"""Retroactive corrections to the streaming branch: replaying repaired rows and rolling back a delivery.

Both operations are idempotent, leave bronze unchanged and persist across a full refresh.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cartlake.datasets import CORE_DATASETS, Dataset
from cartlake.layers.bronze import landed_on, row_origin
from cartlake.layers.specs import SilverSpec
from cartlake.operators.joins import lookup, filter_by_batch_keys
from cartlake.operators.keyed import latest_per_key, union_all
from cartlake.plans.stream import StreamBranch
from cartlake.session import parallel_map
from cartlake.storage.scratch import materialize
from cartlake.streaming.silver import LatestVersionFlow

_METRIC_COLUMNS = ("total_count", "total_amount", "total_freight", "avg_value")


def gold_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the rows that differ between two gold overviews, with their metrics before and after."""

    def to_structs(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            struct("gold_table", "group_label").alias("row"),
            struct(*_METRIC_COLUMNS).alias(name),
        )

    diff_df = (
        to_structs(before_df, "before")
        .join(to_structs(after_df, "after"), "row", "full")
        .where("before IS DISTINCT FROM after")
    )
    return diff_df.selectExpr(
        "row.*",
        "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
        *(
            f"{side}.{metric} AS {metric}_{side}"
            for metric in _METRIC_COLUMNS
            for side in ("before", "after")
        ),
    )


def replay_repairs(branch: StreamBranch, repairs_df: DataFrame) -> DataFrame:
    """Release quarantined rows that pass validation after their latest repair, and return the ``gold_changes``.

    A repair identifies a message by Kafka partition and offset, and a file row by file name and all field values.
    """

    def replay_dataset(dataset: Dataset) -> bool:
        dataset_repairs_df = repairs_df.where(col("dataset") == dataset.name)
        message_origin = row_origin(
            partition=col("kafka_partition"), offset=col("kafka_offset")
        )
        file_origin = row_origin(file=col("file_name"), fields=col("rejected_fields"))
        origin = explode(array(message_origin, file_origin)).alias("origin")
        keyed_repairs_df = dataset_repairs_df.select(
            origin, "repaired_at", "repair_id", "repaired_fields"
        )
        return branch.repair(
            dataset,
            latest_per_key(keyed_repairs_df, ["origin"], ["repaired_at", "repair_id"]),
        )

    before_df = branch.gold_overview()
    if any(parallel_map(branch.spark, replay_dataset, CORE_DATASETS)):
        branch.build_gold()
    return gold_changes(before_df, branch.gold_overview())


def roll_back_delivery(branch: StreamBranch, day: date) -> DataFrame:
    """Permanently exclude the files that landed on a UTC day from silver and gold, and return the changed keys.

    Only keys whose current row came from those files are recomputed, using their other versions in bronze.
    """

    def roll_back_flow(flow: LatestVersionFlow) -> tuple[bool, DataFrame]:
        spec = flow.spec
        dataset = flow.spec.dataset
        current_df = flow.current()
        stale_df = materialize(current_df.where(landed_on([day])), "withdrawn")
        versions_df = filter_by_batch_keys(stale_df, spec.keys[0])(
            union_all([branch.bronze(dataset), flow.repaired.read()])
        )
        versions_df = lookup(
            branch.not_withdrawn(versions_df),
            stale_df,
            spec.keys,
            "left_semi",
            nulls_match=True,
        )
        fallback_df = materialize(spec.current(versions_df), "fallbacks")
        if changed := not stale_df.isEmpty():
            flow.table.rewrite(
                current_df.where(~landed_on([day])).unionByName(fallback_df)
            )
            branch.name_tables("silver", [dataset])
        return changed, _row_changes(spec, stale_df, fallback_df)

    flows = parallel_map(branch.spark, branch.correctable_flow, CORE_DATASETS)
    branch.record_withdrawal(day)
    changed_flags, reports = zip(*parallel_map(branch.spark, roll_back_flow, flows))
    if any(changed_flags):
        branch.build_gold()
    return union_all(reports)


def _row_changes(spec: SilverSpec, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    keys, columns = spec.keys, spec.published_columns
    old_df, new_df = (
        df.select(*keys, struct(*columns).alias(name))
        for name, df in (("old", old_df), ("new", new_df))
    )
    changed_columns = concat_ws(
        ",", *(when(expr(f"NOT old.{name} <=> new.{name}"), name) for name in columns)
    )
    return (
        lookup(old_df, new_df, keys, nulls_match=True)
        .where("old IS DISTINCT FROM new")
        .select(
            lit(spec.dataset.name).alias("dataset"),
            col(keys[0]).alias("entity_id"),
            (col(keys[1]) if keys[1:] else lit(None).cast("string")).alias("line_id"),
            when(isnull("new"), "removed").otherwise("reverted").alias("outcome"),
            when(isnotnull("new"), changed_columns).alias("changed_columns"),
        )
    )
