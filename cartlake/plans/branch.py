"""Base class for the batch and streaming branches: builds the gold layer and provides access to stored tables."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, current_timestamp, lit

from cartlake.datasets import CORE_DATASETS, Dataset
from cartlake.functions.ids import make_id_packer
from cartlake.layers.gold import GOLD_SPECS, ORDER_KEYS, GoldSpec, build_overview
from cartlake.layers.silver import JOIN_KEYS, Silver
from cartlake.operators.keyed import union_all
from cartlake.session import parallel_map
from cartlake.storage.scratch import Scratch
from cartlake.storage.tables import Table

GOLD_TIME = "_gold_time"


def gold_table(spark: SparkSession, root: str, spec: GoldSpec) -> Table:
    """Return the gold table for ``spec`` under a branch's root directory."""
    return Table(spark, f"{root}/gold/{spec.name}")


def publish_gold(table: Table, df: DataFrame) -> DataFrame:
    """Overwrite a gold table, adding a build timestamp, and return the stored rows without that column."""
    return table.overwrite(df.withColumn(GOLD_TIME, current_timestamp())).drop(
        GOLD_TIME
    )


class Branch(ABC):
    """Bronze, silver and gold tables under ``root``. Each layer reads only the previous layer's stored tables.

    If ``database`` is set, each step ends by creating or replacing persistent catalog views over the tables it wrote.
    """

    bronze_datasets: tuple[Dataset, ...] = CORE_DATASETS

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = str(root)
        self.database = database

    @abstractmethod
    def bronze(self, dataset: Dataset) -> DataFrame:
        """Read a bronze table."""

    @abstractmethod
    def silver(self, dataset: Dataset) -> DataFrame:
        """Read the published columns of a silver table."""

    @abstractmethod
    def relation(self, layer: str, dataset: Dataset) -> str:
        """Return the SQL relation for a stored bronze or silver table."""

    @abstractmethod
    def table_name(self, layer: str, name: str) -> str:
        """Return a table's qualified catalog name, in a database prefixed with ``database``."""

    def name_tables(self, layer: str, table_defs: Iterable[Dataset | GoldSpec]) -> None:
        """Create or replace catalog views over the given tables' current data, if ``database`` is set."""

        def create_view(table_def: Dataset | GoldSpec) -> None:
            is_gold = layer == "gold"
            source = (
                gold_table(self.spark, self.root, table_def).relation()
                if is_gold
                else self.relation(layer, table_def)
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.table_name(layer, table_def.name)} AS SELECT * FROM {source}"
            )

        if self.database:
            database = self.table_name(layer, "").rpartition(".")[0]
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
            parallel_map(self.spark, create_view, table_defs)

    def layers(self) -> dict[str, tuple[Dataset | GoldSpec, ...]]:
        """Return the table definitions for each layer."""
        return {
            "bronze": self.bronze_datasets,
            "silver": CORE_DATASETS,
            "gold": GOLD_SPECS,
        }

    def named_counts(self) -> DataFrame:
        """Query each table's catalog view for its ``row_count`` and, for gold, the sum of its count column."""

        def build_count_sql(layer: str, table_def: Dataset | GoldSpec) -> str:
            name = self.table_name(layer, table_def.name)
            total_expr = "bigint(NULL)"
            if layer == "gold":
                total_expr = f"coalesce(sum({table_def.count}), 0)"
            return f"SELECT '{layer}', '{table_def.name}', '{name}', count(*), {total_expr} FROM {name}"

        queries = (
            build_count_sql(layer, table_def)
            for layer, defs in self.layers().items()
            for table_def in defs
        )
        columns = ("layer", "dataset", "table_name", "row_count", "gold_count")
        return self.spark.sql(" UNION ALL ".join(queries)).toDF(*columns)

    def gold(self, spec: GoldSpec) -> DataFrame:
        """Read a gold table."""
        return gold_table(self.spark, self.root, spec).read()

    def is_built(self) -> bool:
        """Return whether all gold tables exist."""
        return all(
            gold_table(self.spark, self.root, spec).exists() for spec in GOLD_SPECS
        )

    def build_gold(self) -> None:
        """Rebuild the four gold tables, joining each order with its totals only once."""
        with Scratch(self.spark, "sales") as scratch:
            silver = Silver.from_tables(self.silver).transformed(
                make_id_packer(*JOIN_KEYS)
            )
            silver = silver.with_subtotals(ORDER_KEYS, ["price"], scratch)
            parallel_map(
                self.spark,
                lambda spec: publish_gold(
                    gold_table(self.spark, self.root, spec), spec.build(silver)
                ),
                GOLD_SPECS,
            )
        self.name_tables("gold", GOLD_SPECS)

    def gold_overview(self) -> DataFrame:
        """Return the union of the four gold tables."""
        return build_overview({spec: self.gold(spec) for spec in GOLD_SPECS})

    def tables(self) -> dict[tuple[str, str], DataFrame]:
        """Return each table's current snapshot, keyed by layer and name. Tables not yet written are skipped."""
        readers = {"bronze": self.bronze, "silver": self.silver, "gold": self.gold}
        tables = {}
        for layer, table_defs in self.layers().items():
            for table_def in table_defs:
                with suppress(FileNotFoundError):
                    tables[layer, table_def.name] = readers[layer](table_def)
        return tables

    def row_counts(self) -> DataFrame:
        """Return ``layer``, ``dataset`` and ``row_count`` for every table."""
        return union_all(
            df.agg(
                lit(layer).alias("layer"),
                lit(name).alias("dataset"),
                count("*").alias("row_count"),
            )
            for (layer, name), df in self.tables().items()
        )

    def register_views(self, prefix: str = "") -> None:
        """Register each table's current snapshot as a temporary view, such as ``silver_orders``."""
        for (layer, name), df in self.tables().items():
            df.createOrReplaceTempView(f"{prefix}{layer}_{name}")

    def publish_gold_views(self, database: str, prefix: str = "") -> None:
        """Create or replace persistent views over the current gold snapshots, so dashboards can use stable names."""
        for spec in GOLD_SPECS:
            path = (
                gold_table(self.spark, self.root, spec)
                .snapshot_path()
                .replace("`", "``")
            )
            view = f"{database}.{prefix}gold_{spec.name}"
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{path}`"
            )

    def obsolete_paths(self) -> list[str]:
        """List directories superseded by later runs. They are not deleted here, as readers may still be using them."""
        return [
            path
            for spec in GOLD_SPECS
            for path in gold_table(self.spark, self.root, spec).obsolete_paths()
        ]
