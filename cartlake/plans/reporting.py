"""Post-load reporting task. Reads only from the persisted silver tables."""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from cartlake.analytics import buyers, logistics, orders, products, revenue
from cartlake.datasets import CORE_DATASETS
from cartlake.functions.ids import make_id_packer, make_id_unpacker
from cartlake.layers.silver import BUYER_ID, JOIN_KEYS, PURCHASE_MONTH, Silver
from cartlake.models.delivery import predict_late_deliveries
from cartlake.models.queries import TRAINING_CUTOFF
from cartlake.operators.keyed import union_all
from cartlake.plans.stream import StreamBranch
from cartlake.session import parallel_map
from cartlake.storage.scratch import Scratch
from cartlake.storage.tables import Table

_PACKED_IDS = (*JOIN_KEYS, BUYER_ID)


class Report(NamedTuple):
    """A report's build function and the column that is summed for its control total.

    Reports are built on packed IDs. The ``sorted_ids`` are unpacked first because their sort order affects the result.
    """

    build: Callable[[Silver], DataFrame]
    control: str
    sorted_ids: tuple[str, ...] = ()


REPORTS = {
    "order_fact_table": Report(orders.order_facts, "item_count"),
    "revenue_cube": Report(revenue.cube, "order_count"),
    "category_top_products": Report(
        products.top_products, "item_count", ("product_id",)
    ),
    "product_abc_classes": Report(
        products.abc_classes, "revenue_cents", ("product_id",)
    ),
    "buyer_rfm_scores": Report(
        lambda silver: buyers.add_rfm_scores(buyers.compute_rfm_metrics(silver)),
        "spend_cents",
    ),
    "buyer_cohort_retention": Report(buyers.cohort_retention, "active_buyers"),
    "delivery_performance_by_state": Report(
        logistics.delivery_performance, "late_count"
    ),
    "installment_schedule": Report(orders.installments_due, "installment_count"),
    "order_payment_reconciliation": Report(
        orders.payment_mismatches, "difference_cents"
    ),
    "late_delivery_model": Report(
        lambda silver: predict_late_deliveries(silver, TRAINING_CUTOFF), "is_late"
    ),
}
# These reports share the items-orders join. Materializing it is only worthwhile when all of them are built.
_SALES_REPORTS = {"revenue_cube", "category_top_products", "product_abc_classes"}


def stored_silver(spark: SparkSession, stream_dir: str) -> Silver:
    """Read the current silver tables of the streaming branch in ``stream_dir``."""
    branch = StreamBranch(spark, stream_dir)
    if branch.built_with() is None:
        raise FileNotFoundError(f"{stream_dir} holds no silver tables")
    tables = dict(zip(CORE_DATASETS, parallel_map(spark, branch.silver, CORE_DATASETS)))
    return Silver.from_tables(tables.__getitem__)


def build_reports(
    spark: SparkSession,
    stream_dir: str,
    output_dir: str,
    names: Collection[str] = REPORTS,
) -> DataFrame:
    """Overwrite one table per named report and return each written table's ``row_count`` and ``control_total``."""
    if unknown := set(names) - set(REPORTS):
        raise ValueError(
            f"unknown reports {sorted(unknown)}; choose from {list(REPORTS)}"
        )
    silver = stored_silver(spark, stream_dir).transformed(make_id_packer(*_PACKED_IDS))

    def build_report(name: str) -> DataFrame:
        report = REPORTS[name]
        report_df = report.build(
            silver.transformed(make_id_unpacker(*report.sorted_ids))
        )
        report_df = report_df.transform(
            make_id_unpacker(*set(_PACKED_IDS).difference(report.sorted_ids))
        )
        saved_df = Table(spark, f"{output_dir}/{name}").overwrite(report_df)
        total = zeroifnull(F.sum(col(report.control).cast("bigint")))
        return saved_df.agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            total.alias("control_total"),
        )

    with Scratch(spark, "sales") as scratch:
        if _SALES_REPORTS.issubset(names):
            silver = silver.with_sales([*JOIN_KEYS, PURCHASE_MONTH, "price"], scratch)
        return union_all(parallel_map(spark, build_report, dict.fromkeys(names)))
