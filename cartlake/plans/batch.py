"""The batch branch: load all files, merge all of bronze into silver, rebuild gold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from cartlake.datasets import ALL_DATASETS, CORE_DATASETS, Dataset
from cartlake.layers.bronze import (
    conform_to_bronze_schema,
    bronze_schema,
    drop_duplicate_loads,
)
from cartlake.layers.specs import BATCH_SPECS
from cartlake.operators.keyed import latest_per_key, upsert_replace, should_prefilter
from cartlake.plans.branch import Branch
from cartlake.session import parallel_map
from cartlake.sources.base import FileSource
from cartlake.storage.files import Folder
from cartlake.storage.scratch import Scratch
from cartlake.storage.tables import Table

SILVER_TIME = "_silver_time"


class BatchBranch(Branch):
    """Batch pipeline with nine bronze, five silver and four gold tables."""

    bronze_datasets = ALL_DATASETS

    def run(self, files: FileSource) -> None:
        """Ingest into bronze, then build silver and gold."""
        self.ingest(files)
        self.build_silver()
        self.build_gold()

    def load(self, files: FileSource, dataset: Dataset) -> DataFrame:
        """Load one dataset through bronze into silver, and return its silver table."""
        self.ingest(files, [dataset])
        self.build_silver([dataset])
        return self.silver(dataset)

    def ingest(
        self, files: FileSource, datasets: Sequence[Dataset] = ALL_DATASETS
    ) -> None:
        """Append all data in ``files`` to bronze, even if an earlier load already ingested it.

        A load is committed once all its datasets are written. After a failure, the next call retries it
        with the same load ID, overwriting any partial output.
        """
        load_markers = Folder(self.spark, f"{self.root}/bronze/_loads")
        load_id = len(load_markers.names())

        def append_to_bronze(dataset: Dataset) -> None:
            self.bronze_table(dataset).append(
                conform_to_bronze_schema(files.rows(dataset), bronze_schema(dataset)),
                load_id,
            )

        parallel_map(self.spark, append_to_bronze, datasets)
        load_markers.mark(f"load-{load_id}")
        self.name_tables("bronze", datasets)

    def build_silver(self, datasets: Sequence[Dataset] = CORE_DATASETS) -> None:
        """Clean and deduplicate bronze by key, then create or upsert into each silver table."""
        parallel_map(self.spark, self._merge_silver, datasets)
        self.name_tables("silver", datasets)

    def _merge_silver(self, dataset: Dataset) -> None:
        spec = BATCH_SPECS[dataset]
        table = self.silver_table(dataset)
        bronze = self.bronze(dataset)
        use_prefilter = should_prefilter(bronze)
        with Scratch(self.spark, "reloads") as scratch:
            if use_prefilter and not self.bronze_table(dataset).is_compact():
                bronze = drop_duplicate_loads(bronze, dataset, scratch)
            versions = spec.accepted(bronze).select(*spec.version_columns)
            versions = versions.withColumn(SILVER_TIME, current_timestamp())
            if table.exists():
                existing = table.read().select(*versions.columns)
                table.overwrite(
                    spec.derive(
                        upsert_replace(
                            existing, versions, spec.keys, spec.sequence, use_prefilter
                        )
                    )
                )
            else:
                table.create(
                    spec.derive(
                        latest_per_key(
                            versions, spec.keys, spec.sequence, sieve=use_prefilter
                        )
                    )
                )

    def bronze_table(self, dataset: Dataset) -> Table:
        """Return the dataset's bronze table."""
        return Table(
            self.spark, f"{self.root}/bronze/{dataset.name}", bronze_schema(dataset)
        )

    def silver_table(self, dataset: Dataset) -> Table:
        """Return the dataset's silver table, where ``_silver_time`` records when each row was last merged."""
        return Table(self.spark, f"{self.root}/silver/{dataset.name}")

    def bronze(self, dataset: Dataset) -> DataFrame:
        return self.bronze_table(dataset).read()

    def silver(self, dataset: Dataset) -> DataFrame:
        return (
            self.silver_table(dataset)
            .read()
            .select(*BATCH_SPECS[dataset].published_columns)
        )

    def relation(self, layer: str, dataset: Dataset) -> str:
        return (self.bronze_table if layer == "bronze" else self.silver_table)(
            dataset
        ).relation()

    def table_name(self, layer: str, name: str) -> str:
        return f"{self.database}_{layer}.{name}"

    def obsolete_paths(self) -> list[str]:
        tables = [
            *map(self.bronze_table, ALL_DATASETS),
            *map(self.silver_table, CORE_DATASETS),
        ]
        return [
            path for table in tables for path in table.obsolete_paths()
        ] + super().obsolete_paths()
