"""Streaming branch: process new topic messages and files through bronze and silver to gold."""

import logging
from collections.abc import Sequence
from copy import copy
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when, zeroifnull

from cartlake.datasets import CORE_DATASETS, CUSTOMERS, KAFKA_TIMESTAMP, ORDERS, Dataset
from cartlake.layers.bronze import landed_on
from cartlake.layers.silver import is_delivered
from cartlake.layers.specs import HAS_PURCHASE_TIME, STREAM_ORDERS, STREAM_SPECS
from cartlake.operators.expectations import ExpectationFailed
from cartlake.operators.keyed import union_all
from cartlake.plans.branch import Branch
from cartlake.plans.deliveries import CustomerChangeFeed
from cartlake.plans.suppression import SuppressionList
from cartlake.session import parallel_map
from cartlake.sources.base import FileSource, TopicSource
from cartlake.storage.files import Folder, Generations
from cartlake.streaming.bronze import FILE_FLOW, TOPIC_FLOW, BronzeStream
from cartlake.streaming.silver import ValidatedFlow, FirstArrivalFlow, LatestVersionFlow

FLOWS = {"latest": LatestVersionFlow, "first": FirstArrivalFlow}

_log = logging.getLogger(__name__)


class StreamBranch(Branch):
    """Manages five bronze, five silver and four gold tables, along with their streaming checkpoints.

    ``keep`` sets whether silver deduplicates to the ``latest`` or the ``first`` version of each key;
    changing it requires a full refresh. ``strict`` aborts an update when a row violates a fail rule.

    Tables are stored in a numbered generation under ``base_dir``. A full refresh builds the next generation and
    publishes it last, so readers see the old tables until the new ones are complete. Customer tables have their
    own nested generations, one per erasure. Erased IDs and withdrawn deliveries are recorded outside the
    generation directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        keep: str = "latest",
        strict: bool = False,
        database: str | None = None,
    ):
        if keep not in FLOWS:
            raise ValueError(f"keep must be one of {list(FLOWS)}")
        self._generations = Generations(spark, base_dir)
        self._withdrawals = Folder(spark, f"{base_dir}/withdrawn")
        self._unpublished_customers: str | None = None
        self._keep = keep
        self._strict = strict
        self.erased = SuppressionList(spark, f"{base_dir}/erased")
        super().__init__(spark, self._generations.current(), database)

    def update(
        self, files: FileSource | None, topic: TopicSource | None = None
    ) -> dict[str, int]:
        """Process all new input, rebuild gold, and return the number of new bronze rows per dataset."""
        rows_read = self.update_silver(files, topic)
        self.build_gold()
        return rows_read

    def update_bronze(
        self, files: FileSource | None, topic: TopicSource | None = None
    ) -> None:
        """Ingest all new input into bronze."""
        parallel_map(
            self.spark,
            lambda dataset: self._ingest(dataset, files, topic),
            CORE_DATASETS,
        )
        self.name_tables("bronze", CORE_DATASETS)

    def update_silver(
        self,
        files: FileSource | None,
        topic: TopicSource | None = None,
        datasets: Sequence[Dataset] = CORE_DATASETS,
    ) -> dict[str, int]:
        """Incrementally update bronze and silver. The cost scales only with the new input."""
        appended_counts = self._advance(files, topic, datasets)
        return {
            dataset.name: sum(flow_counts.values())
            for dataset, flow_counts in zip(datasets, appended_counts)
        }

    def update_orders(
        self, files: FileSource | None, topic: TopicSource | None = None
    ) -> DataFrame:
        """Load only new orders into bronze and silver. Cheap enough to run every few minutes.

        Returns one row with ``rows_read`` and the post-update ``bronze_rows``, ``silver_rows`` and
        ``delivered_orders`` counts.
        """
        rows_read = self.update_silver(files, topic, [ORDERS])[ORDERS.name]
        return self._order_sizes(
            rows_read=rows_read, bronze_rows=self.bronze(ORDERS).count()
        )

    def update_order_flows(
        self, files: FileSource | None, topic: TopicSource | None = None
    ) -> DataFrame:
        """Like ``update_orders``, but return one row per ``flow``, including paused flows.

        Each row has the flow's ``rows_appended``, its total ``bronze_rows``, and the ``silver_rows`` sourced from it.
        """
        [appended] = self._advance(files, topic, [ORDERS])
        flow_col = when(isnull(KAFKA_TIMESTAMP), FILE_FLOW).otherwise(TOPIC_FLOW)
        totals = [
            dict(df.groupBy(flow_col).count().collect())
            for df in (self.bronze(ORDERS), self.silver(ORDERS))
        ]
        rows = [
            (name, *(counts.get(name, 0) for counts in (appended, *totals)))
            for name in (FILE_FLOW, TOPIC_FLOW)
        ]
        return self.spark.createDataFrame(
            rows, "flow string, rows_appended long, bronze_rows long, silver_rows long"
        )

    def try_orders(
        self, files: FileSource | None, topic: TopicSource | None = None
    ) -> DataFrame:
        """Like ``update_orders``, but log a strict-mode failure and set ``outcome`` to ``aborted`` instead of raising.

        The result also counts the rows that were pending for silver (``batch_rows``) and how many of them violate
        the fail rule (``violations``).
        """
        metrics_df = (
            self.silver_flow(ORDERS)
            .metrics.read()
            .where(col("rule_name") == HAS_PURCHASE_TIME.name)
        )
        passed, failed = metrics_df.agg(
            zeroifnull(F.sum("passed")), zeroifnull(F.sum("failed"))
        ).first()
        outcome = "committed"
        try:
            self.update_silver(files, topic, [ORDERS])
        except ExpectationFailed as exc:
            _log.warning("the update of orders was aborted: %s", exc)
            outcome = "aborted"
        cleaned_df = STREAM_ORDERS.clean(self.bronze(ORDERS))
        total, invalid = cleaned_df.agg(
            F.count("*"), count_if(HAS_PURCHASE_TIME.broken)
        ).first()
        stats_df = self._order_sizes(
            batch_rows=total - passed - failed,
            violations=invalid - failed,
            bronze_rows=total,
        )
        return stats_df.select(lit(outcome).alias("outcome"), "*")

    def refresh(
        self, files: FileSource, topic: TopicSource | None = None
    ) -> dict[str, int]:
        """Rebuild every table by reprocessing all sources from the start. Later updates resume from there."""
        staging = self._successor()
        staging.root = self._generations.following()
        rows_read = staging.update_silver(files, topic)
        staging._take_over(self, CORE_DATASETS)
        self._generations.publish(staging.root)
        self.root = staging.root
        self._name_all()
        return rows_read

    def catch_up(self, dataset: Dataset) -> ValidatedFlow:
        """Process pending bronze rows into silver and return the silver flow."""
        bronze = self.bronze_stream(dataset)
        flow = self.silver_flow(dataset)
        bronze.flow(FILE_FLOW).finish()
        flow.advance(self.not_withdrawn(bronze.read_stream()))
        return flow

    def correctable_flow(self, dataset: Dataset) -> LatestVersionFlow:
        """Bring the silver flow up to date and return it, so its tables can be modified between micro-batches."""
        if self.built_with() != "latest":
            raise ValueError(
                "only tables that keep the latest version of each key can be corrected"
            )
        return self.catch_up(dataset)

    def repair(self, dataset: Dataset, fixes_df: DataFrame) -> bool:
        """Release the quarantined rows corrected by ``fixes_df``, excluding withdrawn or erased rows.

        Returns True if any row was released.
        """

        def filter_eligible(df: DataFrame) -> DataFrame:
            return self.not_withdrawn(
                self.erased.admit(df) if dataset == CUSTOMERS else df
            )

        changed = self.correctable_flow(dataset).repair(fixes_df, filter_eligible)
        self.name_tables("silver", [dataset])
        return changed

    def record_withdrawal(self, landing_date: date) -> None:
        """Exclude files that landed on the given UTC date from future silver loads."""
        if not self._withdrawals.has(landing_date.isoformat()):
            self._withdrawals.mark(landing_date.isoformat())

    def not_withdrawn(self, df: DataFrame) -> DataFrame:
        """Filter out bronze rows that belong to a withdrawn delivery."""
        withdrawn_dates = [
            date.fromisoformat(name) for name in self._withdrawals.names()
        ]
        return df.where(~landed_on(withdrawn_dates)) if withdrawn_dates else df

    def purge_customers(self) -> None:
        """Rebuild the customer tables without the ``erased`` customers and delete the old files.

        Only directories created by this run are deleted. The rest are logged and included in ``obsolete_paths``.
        """
        customers_df = self.bronze(CUSTOMERS)
        retained_df = self.erased.admit(customers_df)
        if retained_df.count() < customers_df.count():
            generations = self._customer_generations(self.root)
            staging = self._successor()
            staging._unpublished_customers = generations.following()
            Folder(self.spark, staging._unpublished_customers).claim()
            staging.bronze_stream(CUSTOMERS).create(retained_df)
            staging.catch_up(CUSTOMERS)
            staging._take_over(self, [CUSTOMERS])
            generations.publish(staging._unpublished_customers)
            self._name_all()

        inactive_roots = [root for root in self._generations.all() if root != self.root]
        stale_paths = [
            path
            for root in inactive_roots
            for path in self._customer_generations(root).all()
        ]
        for path in stale_paths + self._customer_generations(self.root).replaced():
            if not Folder(self.spark, path).remove_if_claimed():
                _log.warning(
                    "erased customers stay in %s until that folder is deleted", path
                )

    def rule_totals(self) -> DataFrame:
        """Return the passed and failed counts for each rule, summed over all batches."""
        metrics_df = union_all(
            self.silver_flow(dataset)
            .metrics.read()
            .withColumn("dataset", lit(dataset.name))
            for dataset in CORE_DATASETS
        )
        return metrics_df.groupBy("dataset", "rule_name", "action").agg(
            F.sum("passed").alias("passed"), F.sum("failed").alias("failed")
        )

    def bronze_stream(self, dataset: Dataset) -> BronzeStream:
        """Return the stream that manages a dataset's bronze table and checkpoints."""
        subdir = f"bronze/{dataset.name}"
        return BronzeStream(
            self.spark,
            f"{self.root}/{subdir}",
            dataset,
            f"{self._home(dataset)}/{subdir}/table",
        )

    def silver_flow(self, dataset: Dataset) -> ValidatedFlow:
        """Return a dataset's silver flow, which also stores its rule metrics and rejected rows."""
        flow_cls = FLOWS[self.built_with() or self._keep]
        return flow_cls(
            self.spark,
            f"{self._home(dataset)}/silver/{dataset.name}",
            STREAM_SPECS[dataset],
            self._strict,
        )

    def customer_feed(self) -> CustomerChangeFeed:
        """Return the change feed sourced from this branch's bronze. Erasures and full refreshes also rebuild it."""
        return CustomerChangeFeed(self.spark, f"{self._home(CUSTOMERS)}/changes")

    def bronze(self, dataset: Dataset) -> DataFrame:
        return self.bronze_stream(dataset).read()

    def silver(self, dataset: Dataset) -> DataFrame:
        return self.silver_flow(dataset).result()

    def relation(self, layer: str, dataset: Dataset) -> str:
        return (self.bronze_stream if layer == "bronze" else self.silver_flow)(
            dataset
        ).relation()

    def table_name(self, layer: str, name: str) -> str:
        return f"{self.database}_stream.{layer}_{name}"

    def obsolete_paths(self) -> list[str]:
        old_generations = (
            self._generations.replaced()
            + self._customer_generations(self.root).replaced()
        )
        old_versions = [
            path
            for dataset in CORE_DATASETS
            for path in self.silver_flow(dataset).table.obsolete_paths()
        ]
        return old_generations + old_versions + super().obsolete_paths()

    def built_with(self) -> str | None:
        """Return the ``keep`` setting of this generation's silver tables, or None if they are not initialized."""
        root = Folder(self.spark, self.root)
        return next((keep for keep in FLOWS if root.has(f"_KEEPS_{keep}")), None)

    def _ingest(
        self, dataset: Dataset, files: FileSource | None, topic: TopicSource | None
    ) -> dict[str, int]:
        if dataset != CUSTOMERS:
            return self.bronze_stream(dataset).ingest(files, topic)
        Folder(self.spark, self._home(CUSTOMERS)).claim()
        return self.bronze_stream(CUSTOMERS).ingest(files, admit=self.erased.admit)

    def _advance(
        self,
        files: FileSource | None,
        topic: TopicSource | None,
        datasets: Sequence[Dataset],
    ) -> list[dict[str, int]]:
        existing_keep = self.built_with()
        if existing_keep is None:
            Folder(self.spark, self.root).mark(f"_KEEPS_{self._keep}")
        elif existing_keep != self._keep:
            raise ValueError(
                f"these tables keep the {existing_keep} version of each key; refresh to change that"
            )

        def update_dataset(dataset: Dataset) -> dict[str, int]:
            appended_counts = self._ingest(dataset, files, topic)
            self.name_tables("bronze", [dataset])
            self.catch_up(dataset)
            self.name_tables("silver", [dataset])
            return appended_counts

        return parallel_map(self.spark, update_dataset, datasets)

    def _order_sizes(self, **counts: int) -> DataFrame:
        literal_cols = (
            lit(count).cast("bigint").alias(name) for name, count in counts.items()
        )
        agg_cols = F.count("*").alias("silver_rows"), count_if(is_delivered()).alias(
            "delivered_orders"
        )
        return self.silver(ORDERS).agg(*literal_cols, *agg_cols)

    def _successor(self) -> "StreamBranch":
        """Return a staging copy of this branch that builds new tables without registering them in the catalog."""
        staging = copy(self)
        staging.database = None
        return staging

    def _take_over(
        self, old_branch: "StreamBranch", datasets: Sequence[Dataset]
    ) -> None:
        """Replay the old branch's repairs on the rebuilt silver tables, reload any change feed, and build gold."""
        for dataset in (
            datasets if old_branch.built_with() == self.built_with() == "latest" else ()
        ):
            if (old_flow := old_branch.silver_flow(dataset)).repaired.exists():
                self.repair(dataset, old_flow.fixes())
        if old_branch.customer_feed().ledger.exists():
            self.customer_feed().load(self.bronze(CUSTOMERS))
        self.build_gold()

    def _name_all(self) -> None:
        parallel_map(
            self.spark, lambda layer: self.name_tables(*layer), self.layers().items()
        )

    def _customer_generations(self, root: str) -> Generations:
        return Generations(self.spark, f"{root}/customers")

    def _home(self, dataset: Dataset) -> str:
        """Return a dataset's base directory. All customer data shares one directory, which an erasure replaces."""
        if dataset != CUSTOMERS:
            return self.root
        return (
            self._unpublished_customers
            or self._customer_generations(self.root).current()
        )
