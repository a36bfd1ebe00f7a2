"""Incremental loads by delivery. A delivery is the set of rows with the same landing time.

Each load processes the files not yet recorded in its ledger, regardless of timestamp. It computes results for the
affected keys with and without those files, and stores the delta. Files may therefore arrive late or out of order,
even for a delivery that was already loaded, and the result always matches a full recompute. The ledger is
written last, so a load that fails midway is safe to retry.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lag,
    lead,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from cartlake.datasets import CUSTOMERS, FILE_TIME, SOURCE_FILE
from cartlake.layers.silver import DELIVERED_AT
from cartlake.layers.specs import (
    BATCH_ORDERS,
    HAS_PURCHASE_TIME,
    STREAM_CUSTOMERS,
    SilverSpec,
)
from cartlake.operators.joins import filter_by_keys, lookup, filter_by_batch_keys
from cartlake.operators.keyed import latest_per_key, union_all
from cartlake.session import run_in_parallel
from cartlake.storage.scratch import Scratch
from cartlake.storage.tables import KeyedTable, Table, batch_key_filter


class DeliveryLoad(ABC):
    """Base class for incremental loads. The ``ledger`` table tracks processed files by name and timestamp."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.ledger = Table(
            spark, f"{root}/ledger", f"{SOURCE_FILE} string, {FILE_TIME} timestamp"
        )

    def load(self, bronze_df: DataFrame) -> DataFrame:
        """Process the rows from all new files and return the cumulative result."""
        version = self.ledger.next_version()
        file_cols = [SOURCE_FILE, FILE_TIME]
        new_files_df = lookup(
            bronze_df.select(*file_cols).distinct(),
            self.ledger.read(),
            file_cols,
            "left_anti",
            nulls_match=True,
        )
        with Scratch(self.spark, "deliveries") as scratch:
            if version:
                new_files_df = scratch.keep(new_files_df)
                earliest_micros = new_files_df.agg(
                    F.min(unix_micros(FILE_TIME))
                ).first()[0]
                if earliest_micros is None:
                    return self.result()
                # Unlike the join, a literal lower bound is pushed down to the scan and skips older files.
                bronze_df = bronze_df.where(
                    col(FILE_TIME) >= timestamp_micros(lit(earliest_micros))
                )
                key = struct(*file_cols).alias("file")
                bronze_df = filter_by_batch_keys(new_files_df.select(key), "file")(
                    bronze_df.select("*", key)
                ).drop("file")
            self._apply(bronze_df, version, scratch)
            self.ledger.append(new_files_df, version)
        return self.result()

    @abstractmethod
    def _apply(self, pending_df: DataFrame, version: int, scratch: Scratch) -> None:
        """Process new rows and write the changes as ``version``, reading only earlier table versions."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the cumulative result for all files processed so far."""


class _History:
    """Stores the latest version of each key within each delivery."""

    def __init__(self, spark: SparkSession, root: str, spec: SilverSpec):
        self._spec = spec
        self._table = KeyedTable(
            spark, f"{root}/versions", self._fold, cluster_by=spec.keys
        )

    def _fold(self, versions_df: DataFrame) -> DataFrame:
        return latest_per_key(versions_df, [*self._spec.keys, FILE_TIME])

    def add(self, incoming_df: DataFrame, version: int) -> tuple[DataFrame, DataFrame]:
        """Upsert new row versions and return all state transitions for their keys, before and after the upsert."""
        existing_df = (
            self._table.read(version, batch_key_filter(incoming_df, self._spec.keys[0]))
            if version
            else incoming_df.limit(0)
        )
        self._table.upsert(incoming_df, version)
        return self._steps(existing_df), self._steps(
            self._fold(existing_df.unionByName(incoming_df)) if version else incoming_df
        )

    def _steps(self, versions_df: DataFrame) -> DataFrame:
        """Return ``before`` and ``after`` images per key and delivery. A key's window has one row per delivery."""
        df = versions_df.select(
            FILE_TIME,
            *self._spec.keys,
            struct(*self._spec.dataset.columns).alias("after"),
        )
        return df.withColumn(
            "before",
            lag("after").over(Window.partitionBy(*self._spec.keys).orderBy(FILE_TIME)),
        )


def _count_deltas(
    count_fn: Callable[[DataFrame], DataFrame], old_df: DataFrame, new_df: DataFrame
) -> list[DataFrame]:
    """Return per-delivery counts for ``new_df`` and negated counts for ``old_df``, which sum to the net change."""
    old_counts_df = count_fn(old_df)
    return [
        count_fn(new_df),
        old_counts_df.withColumns(
            {name: -col(name) for name in old_counts_df.columns[1:]}
        ),
    ]


def _sum_by_delivery(*count_dfs: DataFrame) -> DataFrame:
    counts_df = union_all(count_dfs)
    return counts_df.groupBy(FILE_TIME).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in counts_df.columns[1:])
    )


def _build_delivery_report(df: DataFrame, new_orders_col: str) -> DataFrame:
    """Aggregate counts per delivery and add a running total of orders."""
    running_total = F.sum(new_orders_col).over(Window.orderBy(FILE_TIME))
    return (
        _sum_by_delivery(df)
        .withColumn("orders_after", running_total)
        .withColumnRenamed(FILE_TIME, "file_time")
    )


class OrderMerge(DeliveryLoad):
    """Upserts each new delivery of orders into a silver table and reports merge metrics per delivery."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.orders = KeyedTable(spark, f"{root}/orders", BATCH_ORDERS.latest)
        self._history = _History(spark, root, BATCH_ORDERS)
        self._counts = Table(spark, f"{root}/counts")

    def _apply(self, pending_df: DataFrame, version: int, scratch: Scratch) -> None:
        incoming_df = scratch.keep(BATCH_ORDERS.per_delivery(pending_df))

        def write_counts() -> None:
            deltas = _count_deltas(
                self._effects, *self._history.add(incoming_df, version)
            )
            self._counts.append(
                _sum_by_delivery(*deltas, pending_df.select(FILE_TIME).distinct()),
                version,
            )

        run_in_parallel(
            self.spark,
            write_counts,
            lambda: self.orders.upsert(BATCH_ORDERS.latest(incoming_df), version),
        )

    def result(self) -> DataFrame:
        return _build_delivery_report(self._counts.read(), "inserted")

    @staticmethod
    def _effects(transitions_df: DataFrame) -> DataFrame:
        before, after = col("before"), col("after")
        lost_delivery_time = (
            before[DELIVERED_AT].isNotNull() & after[DELIVERED_AT].isNull()
        )
        return transitions_df.groupBy(FILE_TIME).agg(
            count_if(before.isNull()).alias("inserted"),
            count_if(before != after).alias("updated"),
            count_if(before == after).alias("unchanged"),
            count_if(lost_delivery_time).alias("lost_delivery_times"),
        )


class ValidatedOrderLoad(DeliveryLoad):
    """Loads each delivery of orders atomically: one unparseable purchase timestamp aborts the delivery.

    The result reports the ``broken_rule`` of each aborted delivery. Later deliveries are still processed. If a
    late-arriving file invalidates a committed delivery, the table is rewritten without that delivery.
    """

    _COUNTS = f"{FILE_TIME} timestamp, input_rows bigint, violations bigint, accepted_rows bigint, new_orders bigint"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.orders = Table(spark, f"{root}/orders", cluster_by=["order_id"])
        self._counts = Table(spark, f"{root}/counts", self._COUNTS)

    def _apply(self, pending_df: DataFrame, version: int, scratch: Scratch) -> None:
        count_exprs = count("*").alias("input_rows"), count_if(
            HAS_PURCHASE_TIME.broken
        ).alias("violations")
        validation_df = scratch.keep(
            BATCH_ORDERS.clean(pending_df).groupBy(FILE_TIME).agg(*count_exprs)
        )
        aborted_df = scratch.keep(
            _sum_by_delivery(self._counts.read(version), validation_df).where(
                "violations > 0"
            )
        )

        def exclude_aborted(df: DataFrame) -> DataFrame:
            return lookup(df, aborted_df.select(FILE_TIME), FILE_TIME, "left_anti")

        accepted_df = scratch.keep(BATCH_ORDERS.accepted(exclude_aborted(pending_df)))
        if aborted_df.where("accepted_rows > 0").isEmpty():
            affected_df = accepted_df
            self.orders.append(accepted_df, version)
        else:
            existing_df = self.orders.read(version)
            affected_df = accepted_df.unionByName(
                existing_df.transform(filter_by_keys(aborted_df, FILE_TIME))
            )
            self.orders.overwrite(
                exclude_aborted(existing_df).unionByName(accepted_df), version
            )

        old_df = (
            self.orders.read(version, batch_key_filter(affected_df, "order_id"))
            if version
            else accepted_df.limit(0)
        )
        deltas = _count_deltas(
            self._contributions,
            old_df,
            exclude_aborted(old_df).unionByName(accepted_df),
        )
        self._counts.append(_sum_by_delivery(validation_df, *deltas), version)

    def result(self) -> DataFrame:
        return _build_delivery_report(self._counts.read(), "new_orders").selectExpr(
            "file_time",
            "input_rows",
            "violations",
            "if(violations > 0, 'aborted', 'committed') AS outcome",
            f"if(violations > 0, '{HAS_PURCHASE_TIME.name}', NULL) AS broken_rule",
            "accepted_rows",
            "orders_after",
        )

    @staticmethod
    def _contributions(orders_df: DataFrame) -> DataFrame:
        """Count each delivery's ``accepted_rows`` and the ``new_orders`` first seen in it."""
        first_seen_df = orders_df.groupBy("order_id").agg(
            F.min(FILE_TIME).alias(FILE_TIME)
        )
        accepted_df = orders_df.selectExpr(FILE_TIME, "1 AS accepted_rows")
        return _sum_by_delivery(
            accepted_df, first_seen_df.selectExpr(FILE_TIME, "1 AS new_orders")
        )


class CustomerChangeFeed(DeliveryLoad):
    """Publishes customer inserts and updates per delivery, skipping no-ops. Replaying the feed reproduces silver.

    Consumers read the stored ``feed`` incrementally by ``load_no``. A late-arriving file appends corrections for
    the affected entries; a correction with a null ``change_type`` is a tombstone that retracts its entry.
    """

    _ENTRY = ["customer_id", "file_time"]

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.feed = KeyedTable(
            spark,
            f"{root}/feed",
            lambda df: latest_per_key(df, self._ENTRY, ["load_no"]),
        )
        self._history = _History(spark, root, STREAM_CUSTOMERS)

    def _apply(self, pending_df: DataFrame, version: int, scratch: Scratch) -> None:
        old_df, new_df = map(
            self._changes,
            self._history.add(
                scratch.keep(STREAM_CUSTOMERS.per_delivery(pending_df)), version
            ),
        )
        tombstones_df = old_df.select(*self._ENTRY).join(
            new_df, self._ENTRY, "left_anti"
        )
        entries_df = union_all(
            [
                lookup(new_df, old_df, new_df.columns, "left_anti", nulls_match=True),
                tombstones_df,
            ]
        )
        self.feed.upsert(entries_df.withColumn("load_no", lit(version)), version)

    def result(self) -> DataFrame:
        return self.feed.read().dropna(subset=["change_type"]).drop("load_no")

    @staticmethod
    def _changes(transitions_df: DataFrame) -> DataFrame:
        return transitions_df.where(~col("after").eqNullSafe(col("before"))).select(
            "customer_id",
            col(FILE_TIME).alias("file_time"),
            when(isnull("before"), "insert").otherwise("update").alias("change_type"),
            *(f"after.{name}" for name in CUSTOMERS.columns[1:]),
            col("before.customer_state").alias("previous_state"),
        )

    def periods(self) -> DataFrame:
        """Return the feed as SCD Type 2 rows, each valid from its delivery until the customer's next change."""
        next_change_time = lead("file_time").over(
            Window.partitionBy("customer_id").orderBy("file_time")
        )
        return self.result().select(
            *CUSTOMERS.columns,
            col("file_time").alias("valid_from"),
            next_change_time.alias("valid_to"),
            next_change_time.isNull().alias("is_current"),
        )
