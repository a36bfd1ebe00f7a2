"""Jobs that build tables from an archive directory.

Each job writes its tables under ``output_dir``, or to scratch space if omitted, and returns its
result. Some replay history in two steps: first up to a cutoff date, then over the full archive.
A delivery is the set of rows with the same landing time.
"""

from datetime import UTC, date, datetime
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from cartlake.datasets import (
    CORE_DATASETS,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    SOURCE_FILE,
    Dataset,
)
from cartlake.layers import gold
from cartlake.layers.silver import Silver, build_silver_from_archive, order_versions_sql
from cartlake.layers.specs import LATEST_REVIEWS, LATEST_SELLERS
from cartlake.operators.keyed import union_all
from cartlake.plans.batch import BatchBranch
from cartlake.plans.branch import gold_table, publish_gold
from cartlake.plans.corrections import replay_repairs, roll_back_delivery
from cartlake.plans.daily import DailyJob
from cartlake.plans.deliveries import CustomerChangeFeed, ValidatedOrderLoad, OrderMerge
from cartlake.plans.erasure import erase_customers
from cartlake.plans.reporting import build_reports
from cartlake.plans.restatement import MonthlyRestatement
from cartlake.plans.stream import StreamBranch
from cartlake.plans.uploads import UploadLoad
from cartlake.session import parallel_map
from cartlake.sources.archive import Archive
from cartlake.storage.scratch import materialize, output_folder
from cartlake.storage.tables import Table

HALF_YEAR_CLOSE = datetime(2024, 7, 1, tzinfo=UTC)
THIRD_QUARTER_CLOSE = datetime(2024, 10, 1, tzinfo=UTC)
FAULTY_DELIVERY = date(2024, 11, 1)
PREVIEW_ROWS = 10


def stream_medallion_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Process all new messages and files in the streaming branch and return the union of its four gold tables.

    Returns one row per ``gold_table`` and ``group_label`` (category, state, month or payment type).
    An order without a parseable purchase timestamp is quarantined or, if ``strict``, fails the update.
    """
    archive = Archive(spark, data_dir)
    branch = StreamBranch(spark, output_folder(spark, output_dir), strict=strict)
    branch.update(files=archive, topic=archive)
    return branch.gold_overview()


def stream_full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    built_at: datetime = THIRD_QUARTER_CLOSE,
) -> DataFrame:
    """Run a full refresh of the streaming branch from its sources, as required after a rule change.

    Returns row counts before and after for each of the 14 tables, plus the source rows read for bronze.
    If the branch does not exist yet, it is first built from the archive as of ``built_at``.
    """
    archive = Archive(spark, data_dir)
    branch = StreamBranch(spark, output_folder(spark, output_dir))
    if not branch.is_built():
        branch.update(files=archive.before(built_at), topic=archive.before(built_at))
    before_df = branch.row_counts().withColumnRenamed("row_count", "rows_before")
    rows_read = branch.refresh(files=archive, topic=archive)
    after_df = branch.row_counts().withColumnRenamed("row_count", "rows_after")
    read_count = coalesce(
        *(when(col("dataset") == name, count) for name, count in rows_read.items())
    ).cast("bigint")
    return before_df.join(after_df, ["layer", "dataset"]).withColumn(
        "rows_read", when(col("layer") == "bronze", read_count)
    )


def _backfill(
    archive: Archive,
    output_dir: str | None,
    dataset: Dataset,
    first_close: datetime = HALF_YEAR_CLOSE,
) -> DataFrame:
    """Build a batch silver table as of ``first_close`` unless it exists, then merge the full archive into it."""
    branch = BatchBranch(archive.spark, output_folder(archive.spark, output_dir))
    if not branch.silver_table(dataset).exists():
        branch.load(archive.before(first_close), dataset)
    return branch.load(archive, dataset)


def batch_silver_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the order files into bronze and merge them into the batch branch's silver table.

    Returns one row per order from its latest file, with parsed timestamps, a lowercase status and a
    ``_quality_flag``. Rows missing an order ID, a customer ID or a parseable purchase timestamp are dropped.
    """
    return _backfill(Archive(spark, data_dir), output_dir, ORDERS)


def batch_silver_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the customer files into bronze and merge them into the batch branch's silver table.

    The merge key is the account ID and person ID, so an account whose owner changed has two rows.
    No rows are rejected. As with SQL MERGE, rows with a null key column are reinserted on every run.
    """
    return _backfill(Archive(spark, data_dir), output_dir, CUSTOMERS)


def batch_silver_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the order items into bronze and merge them into the batch branch's silver table.

    The merge key is the order ID and line number. The row from the latest file is kept, regardless of price.
    As with SQL MERGE, rows with a null key column are reinserted on every run.
    """
    return _backfill(Archive(spark, data_dir), output_dir, ORDER_ITEMS)


def batch_silver_order_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the payments into bronze and merge them into the batch branch's silver table.

    The merge key is the order ID and payment number. The row from the latest file is kept, regardless of amount.
    As with SQL MERGE, rows with a null key column are reinserted on every run.
    """
    return _backfill(Archive(spark, data_dir), output_dir, ORDER_PAYMENTS)


def batch_silver_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the product files into bronze and merge them into the batch branch's silver table.

    Returns one row per product with typed measurements, including products with no category. As with
    SQL MERGE, rows with a null product ID are reinserted on every run.
    """
    return _backfill(Archive(spark, data_dir), output_dir, PRODUCTS)


def silver_orders_preview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the orders and return ten arbitrary rows of the merged table as a preview."""
    branch = BatchBranch(spark, output_folder(spark, output_dir))
    return branch.load(Archive(spark, data_dir), ORDERS).limit(PREVIEW_ROWS)


def _silver_table(
    spark: SparkSession, output_dir: str | None, dataset: Dataset
) -> Table:
    return Table(spark, f"{output_folder(spark, output_dir)}/silver/{dataset.name}")


def latest_order_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one review per order to avoid fan-out when joining reviews to orders.

    Keeps each order's most recently answered review with a score from 1 to 5, leaving its text unchanged.
    """
    columns = [
        "order_id",
        "review_id",
        "review_score",
        "review_text",
        "review_answered_at",
    ]
    reviews_df = LATEST_REVIEWS.current(
        Archive(spark, data_dir).rows(ORDER_REVIEWS), columns
    )
    return _silver_table(spark, output_dir, ORDER_REVIEWS).overwrite(reviews_df)


def latest_sellers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each seller's current address to a dimension table for joining with order items.

    Keeps each seller's entire row from its latest file, with a numeric postal prefix and a trimmed state.
    """
    sellers_df = LATEST_SELLERS.current(
        Archive(spark, data_dir).rows(SELLERS), SELLERS.columns
    )
    return _silver_table(spark, output_dir, SELLERS).overwrite(sellers_df)


def order_versions_view(
    spark: SparkSession, data_dir: str, view_name: str = "order_versions"
) -> DataFrame:
    """Register a temporary view of every accepted version of every order, without materializing it.

    Each row includes its ``origin`` (``file`` or ``topic``), its ``arrival_time`` and an unknown-status
    flag. Queries also pick up files archived after the view was created.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {view_name} AS {order_versions_sql(Archive(spark, data_dir))}"
    )
    return spark.table(view_name)


def _rebuild_gold_table(
    spec: gold.GoldSpec, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    gold_df = spec.build(build_silver_from_archive(spark, data_dir))
    return spec.present(
        publish_gold(gold_table(spark, output_folder(spark, output_dir), spec), gold_df)
    )


def gold_revenue_by_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the revenue and freight of delivered orders by product category, sorted by revenue descending.

    Items with unknown products are grouped as ``uncategorized``. ``total_orders`` counts item rows.
    """
    return _rebuild_gold_table(gold.REVENUE_BY_CATEGORY, spark, data_dir, output_dir)


def gold_revenue_by_region(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the revenue of delivered orders by the customer's current state, sorted by revenue descending.

    Orders with no matching customer are excluded. ``total_orders`` counts item rows.
    """
    return _rebuild_gold_table(gold.REVENUE_BY_REGION, spark, data_dir, output_dir)


def gold_monthly_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the volume and revenue of delivered orders by UTC purchase month, sorted chronologically.

    Late-arriving rows are attributed to the order's purchase month. ``total_orders`` counts item rows.
    """
    return _rebuild_gold_table(gold.MONTHLY_TRENDS, spark, data_dir, output_dir)


def gold_payment_breakdown(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the count, total and average of delivered orders' payments by type, sorted by total descending.

    An order with multiple payment types counts under each. Unrecognized types are passed through unchanged.
    """
    return _rebuild_gold_table(gold.PAYMENT_BREAKDOWN, spark, data_dir, output_dir)


def gold_monthly_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    published_at: datetime = THIRD_QUARTER_CLOSE,
) -> DataFrame:
    """Restate the published monthly metrics to include new and late-arriving rows, and report the changes.

    Returns one row per ``added``, ``removed`` or ``changed`` month, with its metrics before and after.
    If the table does not exist yet, it is first published from the archive as of ``published_at``.
    """
    archive = Archive(spark, data_dir)
    restatement = MonthlyRestatement(spark, output_folder(spark, output_dir))
    if not restatement.table.exists():
        restatement.publish(Silver.from_archive(archive.before(published_at)))
    return restatement.restate(Silver.from_archive(archive))


def incremental_order_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge new deliveries of orders into silver, avoiding a full rescan of bronze.

    Returns one row per delivery, with inserted, updated and unchanged order counts and the table's resulting
    row count. ``lost_delivery_times`` detects stale exports that overwrote an order's delivery time with null.
    """
    return OrderMerge(spark, output_folder(spark, output_dir)).load(
        Archive(spark, data_dir).rows(ORDERS)
    )


def fail_rule_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each new delivery of orders atomically; one unparseable purchase timestamp aborts the delivery.

    Returns one row per delivery, with its input row count, ``violations``, outcome (``committed`` or
    ``aborted``), accepted row count and the table's resulting distinct order count.
    """
    report_df = ValidatedOrderLoad(spark, output_folder(spark, output_dir)).load(
        Archive(spark, data_dir).rows(ORDERS)
    )
    return report_df.drop("broken_rule")


def customer_change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the customer changes in each new delivery, so consumers can avoid reading the full table.

    Returns one row per changed customer and delivery, marked ``insert`` or ``update``, with the new values and
    the ``previous_state``. Replaying the feed in time order reproduces the silver table.
    """
    return CustomerChangeFeed(spark, output_folder(spark, output_dir)).load(
        Archive(spark, data_dir).rows(CUSTOMERS)
    )


def customer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every version of every customer with its validity period, for point-in-time joins.

    Updates the change feed and reads it as an SCD Type 2 dimension: each version is valid from its
    delivery until the customer's next change, and the latest is flagged ``is_current``.
    """
    feed = CustomerChangeFeed(spark, output_folder(spark, output_dir))
    feed.load(Archive(spark, data_dir).rows(CUSTOMERS))
    return feed.periods()


def _load_uploads(
    dataset: Dataset, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    bronze_df = UploadLoad(spark, output_folder(spark, output_dir), dataset).load(
        Archive(spark, data_dir).uploads()
    )
    return bronze_df.select(
        col(SOURCE_FILE).alias("file_name"), *dataset.columns, "malformed"
    )


def inbox_orders_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new manually uploaded order files into bronze, matching columns by header name rather than position.

    Returns every loaded record with its fields as strings. Missing or empty fields become null. Records whose
    field count differs from the header are kept and flagged ``malformed``.
    """
    return _load_uploads(ORDERS, spark, data_dir, output_dir)


def inbox_order_items_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load items for manually uploaded orders, as in ``inbox_orders_ingest``. Uploads are their only source."""
    return _load_uploads(ORDER_ITEMS, spark, data_dir, output_dir)


def inbox_order_payments_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load payments for manually uploaded orders, as in ``inbox_orders_ingest``. Uploads are their only source."""
    return _load_uploads(ORDER_PAYMENTS, spark, data_dir, output_dir)


def bronze_undeclared_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_close: datetime = HALF_YEAR_CLOSE,
) -> DataFrame:
    """Load every dataset's uploads with all columns, and return the values of columns not in the declared schema.

    Returns one row per record and added or renamed ``column_name`` in its file. Uploads are loaded in two
    steps, starting with those before ``first_close``, since schema evolution does not require a reload.
    """
    archive = Archive(spark, data_dir)
    root = output_folder(spark, output_dir)

    def load_dataset(dataset: Dataset) -> DataFrame:
        loader = UploadLoad(spark, root, dataset)
        for source in (archive.before(first_close), archive):
            loader.load(source.uploads())
        return loader.undeclared_fields()

    return union_all(parallel_map(spark, load_dataset, CORE_DATASETS))


def catalog_named_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    first_close: datetime = HALF_YEAR_CLOSE,
) -> DataFrame:
    """Run the daily job as of ``first_close`` and then in full, counting rows in its 32 catalog views after each run.

    Returns one row per run and table. The views are created in databases prefixed with ``database``, which by
    default is derived from the output directory.
    """
    archive = Archive(spark, data_dir)
    root = output_folder(spark, output_dir)
    job = DailyJob(
        spark, root, database=database or f"cartlake_{crc32(root.encode()):08x}"
    )
    count_dfs = []
    for run_no, source in enumerate((archive.before(first_close), archive), 1):
        job.run(files=source, topic=source)
        count_dfs.append(
            materialize(
                job.named_counts().select(lit(run_no).alias("run_no"), "*"), "counts"
            )
        )
    return union_all(count_dfs)


def _update_stream_branch(archive: Archive, output_dir: str | None) -> StreamBranch:
    branch = StreamBranch(archive.spark, output_folder(archive.spark, output_dir))
    branch.update(files=archive, topic=archive)
    return branch


def quarantine_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the streaming branch, then revalidate and replay manual repairs of quarantined rows.

    Returns one row per ``added``, ``removed`` or ``changed`` gold row, with its metrics before and after.
    A repaired row may fail validation again and remain quarantined, or be superseded by a newer version.
    """
    archive = Archive(spark, data_dir)
    return replay_repairs(_update_stream_branch(archive, output_dir), archive.repairs())


def delivery_rollback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = FAULTY_DELIVERY,
) -> DataFrame:
    """Update the streaming branch, then roll back the files that landed on the given UTC day in silver and gold.

    Returns one row per key that was ``removed`` or ``reverted`` to another version, with its ``changed_columns``.
    """
    return roll_back_delivery(
        _update_stream_branch(Archive(spark, data_dir), output_dir), day
    )


def customer_erasure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the streaming branch and its change feed, then process all customer erasure requests.

    Returns one row per person with counts of deleted rows per table and retained orders, plus a totals row.
    """
    archive = Archive(spark, data_dir)
    branch = _update_stream_branch(archive, output_dir)
    branch.customer_feed().load(branch.bronze(CUSTOMERS))
    return erase_customers(branch, archive.erasure_requests())


def stored_silver_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the streaming branch's silver layer, then build and write ten reports using only those tables.

    Returns one row per report with its stored row count and control total.
    """
    archive = Archive(spark, data_dir)
    root = output_folder(spark, output_dir)
    StreamBranch(spark, f"{root}/stream").update_silver(files=archive, topic=archive)
    return build_reports(spark, f"{root}/stream", f"{root}/reports")
