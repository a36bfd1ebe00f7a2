"""Streaming flows that load bronze data into validated, deduplicated silver tables."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    get,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from cartlake.datasets import KAFKA_OFFSET, KAFKA_PARTITION, ORDERS, SOURCE_FILE
from cartlake.layers.bronze import ARRIVAL_TIME, ORIGIN_TYPE, bronze_schema, row_origin
from cartlake.layers.specs import SilverSpec
from cartlake.operators.expectations import enforce, is_accepted, rule_counts
from cartlake.operators.joins import lookup
from cartlake.operators.keyed import should_prefilter
from cartlake.session import run_in_parallel
from cartlake.storage.scratch import Scratch
from cartlake.storage.tables import (
    KeyedTable,
    RowFilter,
    Table,
    empty_frame,
    empty_relation,
    batch_key_filter,
)
from cartlake.streaming.dedup import first_arrivals
from cartlake.streaming.runner import Flow

_METRICS_SCHEMA = "rule_name string, action string, passed bigint, failed bigint, batch_id bigint, checked_at timestamp"


class ValidatedFlow(Flow):
    """Base class for flows that record data quality metrics for every batch.

    If ``strict``, a row that violates a fail rule stops the stream before its batch is written.
    Otherwise, fail rules are treated as drop rules.
    """

    table: Table

    def __init__(
        self, spark: SparkSession, root: str, spec: SilverSpec, strict: bool = False
    ):
        super().__init__(spark, root)
        self.spec = spec
        self.strict = strict
        self.metrics = Table(spark, f"{root}/metrics", _METRICS_SCHEMA)
        self._bronze_schema = bronze_schema(
            spec.dataset, with_messages=spec.dataset == ORDERS
        )

    @abstractmethod
    def relation(self) -> str:
        """Return the flow's result as a SQL relation."""

    def _gate(self, cleaned: DataFrame) -> None:
        if self.strict:
            enforce(cleaned, self.spec.rules)

    def _record_counts(self, cleaned: DataFrame, version: int) -> None:
        audit_columns = {
            "batch_id": lit(version).cast("bigint"),
            "checked_at": current_timestamp(),
        }
        self.metrics.append(
            rule_counts(cleaned, self.spec.rules).withColumns(audit_columns), version
        )


class LatestVersionFlow(ValidatedFlow):
    """Upserts the latest valid record for each key and quarantines rejected rows.

    A ``clustered`` table adds one shuffle per batch but lets other flows read only the keys they need.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: SilverSpec,
        strict: bool = False,
        clustered: bool = False,
    ):
        super().__init__(spark, root, spec, strict)
        self.table = KeyedTable(
            spark,
            f"{root}/table",
            spec.latest,
            cluster_by=spec.keys if clustered else (),
        )
        self.quarantine = Table(
            spark, f"{root}/quarantine", self._bronze_with("broken_rules string")
        )
        self.repaired = Table(
            spark, f"{root}/repaired", self._bronze_with(f"origin {ORIGIN_TYPE}")
        )

    def prepare(self, bronze: DataFrame) -> DataFrame:
        return bronze

    def apply(self, batch: DataFrame, version: int) -> None:
        cleaned = self.spec.clean(batch)
        self._gate(cleaned)
        accepted = cleaned.where(is_accepted(self.spec.rules))
        run_in_parallel(
            self.spark,
            lambda: self.table.upsert(
                self.spec.latest(accepted, sieve=should_prefilter(batch)), version
            ),
            lambda: self.quarantine.append(self.spec.rejected(batch), version),
            lambda: self._record_counts(cleaned, version),
        )

    def current(self, key_filter: RowFilter | None = None) -> DataFrame:
        """Return the current rows with their ordering columns. ``key_filter`` must keep all or none of a key's rows."""
        if self.table.exists():
            return self.table.read(only=key_filter)
        return self.spec.current(empty_frame(self.spark, self._bronze_schema))

    def result(self) -> DataFrame:
        return self.current().select(*self.spec.published_columns)

    def relation(self) -> str:
        spec = self.spec
        if not self.table.exists():
            return empty_relation(self.result().schema)
        source_sql = self.table.relation()
        if not self.table.is_compact():
            order_by = ", ".join(
                f"{name} DESC" for name in (*spec.sequence, *spec.dataset.columns)
            )
            row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(spec.keys)} ORDER BY {order_by})"
            source_sql = f"(SELECT *, {row_number_sql} AS place FROM {source_sql}) WHERE place = 1"
        return f"(SELECT {', '.join(spec.published_columns)} FROM {source_sql})"

    def fixes(self) -> DataFrame:
        """Return the applied repairs in the format that ``repair`` accepts."""
        fields = array(*self.spec.dataset.columns).alias("repaired_fields")
        return self.repaired.read().select("origin", fields).distinct()

    def repair(self, repairs: DataFrame, row_filter: RowFilter) -> bool:
        """Apply ``repaired_fields`` to quarantined rows, matched on ``origin``, and release those that pass validation.

        Returns whether any row was released. The stream must have committed its last batch.
        """
        quarantined = self.quarantine.read().withColumn("origin", self._origin())
        fields = {
            name: get("repaired_fields", index)
            for index, name in enumerate(self.spec.dataset.columns)
        }
        repaired = lookup(
            quarantined, repairs.select("origin", "repaired_fields"), "origin", "inner"
        ).withColumns(fields)
        repaired = row_filter(repaired).withColumn(
            "raw", struct(*self._bronze_schema.names, "origin")
        )
        with Scratch(self.spark, "repaired") as scratch:
            accepted = scratch.keep(self.spec.accepted(repaired).select("raw.*"))
            if accepted.isEmpty():
                return False
            self.repaired.append(accepted)
            self.table.amend(self.spec.current(accepted))
            remaining = lookup(
                quarantined, accepted.select("origin").distinct(), "origin", "left_anti"
            )
            self.quarantine.rewrite(remaining.drop("origin"))
        return True

    def _origin(self) -> Column:
        file_origin = row_origin(
            file=col(SOURCE_FILE), fields=array(*self.spec.dataset.columns)
        )
        if self.spec.dataset != ORDERS:
            return file_origin
        kafka_origin = row_origin(
            partition=col(KAFKA_PARTITION), offset=col(KAFKA_OFFSET)
        )
        return when(isnull(SOURCE_FILE), kafka_origin).otherwise(file_origin)

    def _bronze_with(self, extra_columns_ddl: str) -> StructType:
        return StructType(
            [*self._bronze_schema, *StructType.fromDDL(extra_columns_ddl)]
        )


class FirstArrivalFlow(ValidatedFlow):
    """Deduplicates the stream by key, appending only the first row to arrive.

    Validation runs after deduplication, so a key whose first row is invalid is never written.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, root: str, spec: SilverSpec, strict: bool = False
    ):
        super().__init__(spark, root, spec, strict)
        self.table = Table(spark, f"{root}/table", cluster_by=spec.keys[:1])

    def prepare(self, bronze: DataFrame) -> DataFrame:
        deduplicated = self.spec.derive(
            first_arrivals(self.spec.arrivals(bronze), self.spec.keys)
        )
        return deduplicated.select(
            *self.spec.dataset.columns, *self.spec.derived, ARRIVAL_TIME
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        with Scratch(self.spark, "firsts") as scratch:
            # Materialize the batch, since every action on it would update the streaming state again.
            deduplicated = scratch.keep(batch)
            self._gate(deduplicated)
            accepted, keys = (
                deduplicated.where(is_accepted(self.spec.rules)),
                self.spec.keys,
            )
            if version:
                # The state identifies batches by processing time, which can go backwards if the job changes hosts.
                existing_keys = self.table.read(
                    version, batch_key_filter(accepted, keys[0])
                ).select(*keys)
                accepted = lookup(
                    accepted, existing_keys, keys, "left_anti", nulls_match=True
                )
            run_in_parallel(
                self.spark,
                lambda: self.table.append(accepted, version),
                lambda: self._record_counts(deduplicated, version),
            )

    def result(self) -> DataFrame:
        return (
            self.table.read()
            if self.table.exists()
            else self.prepare(empty_frame(self.spark, self._bronze_schema))
        )

    def relation(self) -> str:
        schema = self.result().schema
        source_sql = (
            self.table.relation() if self.table.exists() else empty_relation(schema)
        )
        return f"(SELECT {', '.join(schema.names)} FROM {source_sql})"
