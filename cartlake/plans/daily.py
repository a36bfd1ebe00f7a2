"""Scheduler entry point for the daily job. Task dependencies::

ingest -+-> batch_silver --> batch_gold
        +-> stream_refresh
"""

import logging
import time
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartlake.operators.keyed import union_all
from cartlake.plans.batch import BatchBranch
from cartlake.plans.branch import Branch
from cartlake.plans.stream import StreamBranch
from cartlake.session import run_in_parallel, parallel_map
from cartlake.sources.base import FileSource, TopicSource

TASKS = ("ingest", "batch_silver", "batch_gold", "stream_refresh")

_log = logging.getLogger(__name__)


class DailyJob:
    """Runs the batch and streaming branches under one output directory. See ``StreamBranch`` for the options."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        keep: str = "latest",
        strict: bool = False,
        database: str | None = None,
    ):
        self.spark = spark
        self.batch = BatchBranch(spark, f"{output_dir}/batch", database)
        self.stream = StreamBranch(
            spark, f"{output_dir}/stream", keep, strict, database
        )
        self.branches = {"batch": self.batch, "stream": self.stream}

    def run(
        self,
        files: FileSource,
        topic: TopicSource | None = None,
        tasks: Collection[str] = TASKS,
    ) -> None:
        """Run the selected tasks. A failure stops downstream tasks, but not the other branch.

        Tasks exchange data only through stored tables, so a failed task can be retried independently. The
        raised exception includes a note with the task name.
        """
        if unknown_tasks := set(tasks) - set(TASKS):
            raise ValueError(
                f"unknown tasks {sorted(unknown_tasks)}; choose from {TASKS}"
            )

        def run_task(name: str, func: Callable[..., object], *args: object) -> None:
            if name not in tasks:
                return
            start_time = time.monotonic()
            try:
                func(*args)
            except Exception as error:
                _log.error("task %s failed", name)
                error.add_note(f"in task {name} of the daily job")
                raise
            _log.info("task %s took %.1f s", name, time.monotonic() - start_time)

        def run_batch() -> None:
            run_task("batch_silver", self.batch.build_silver)
            run_task("batch_gold", self.batch.build_gold)

        run_task("ingest", self.batch.ingest, files)
        run_in_parallel(
            self.spark,
            run_batch,
            lambda: run_task("stream_refresh", self.stream.refresh, files, topic),
        )

    def row_counts(self) -> DataFrame:
        """Return ``branch``, ``layer``, ``dataset`` and ``row_count`` per stored table (32 tables after a full run)."""
        return self._of_both(Branch.row_counts)

    def named_counts(self) -> DataFrame:
        """Return the row counts of both branches, queried through their catalog views."""
        return self._of_both(Branch.named_counts)

    def _of_both(self, report_fn: Callable[[Branch], DataFrame]) -> DataFrame:
        reports = parallel_map(self.spark, report_fn, self.branches.values())
        return union_all(
            df.select(lit(name).alias("branch"), "*")
            for name, df in zip(self.branches, reports)
        )

    def obsolete_paths(self) -> list[str]:
        """List the directories in both branches that a retention job may delete."""
        return self.batch.obsolete_paths() + self.stream.obsolete_paths()
