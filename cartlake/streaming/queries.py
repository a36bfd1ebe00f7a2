"""Entry points that run the streaming flows against an archive directory.

Each processes all new input and returns its output table. Later calls with the same ``output_dir``
resume from the checkpoint. Without ``output_dir``, each run starts over in a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from cartlake.datasets import (
    CUSTOMERS,
    KAFKA_OFFSET,
    KAFKA_PARTITION,
    KAFKA_TIMESTAMP,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDERS,
    PRODUCTS,
    SOURCE_FILE,
    Dataset,
)
from cartlake.layers.specs import STREAM_ORDERS, STREAM_SPECS
from cartlake.operators.keyed import union_all
from cartlake.session import parallel_map
from cartlake.sources.archive import Archive
from cartlake.storage.scratch import output_folder
from cartlake.streaming.bronze import BronzeStream, order_messages
from cartlake.streaming.dedup import RetryDedupFlow, store_unique_orders
from cartlake.streaming.monitors import (
    HourlyCountsFlow,
    LateMessageFlow,
    QualityAlertFlow,
)
from cartlake.streaming.revenue import LiveRevenueFlow
from cartlake.streaming.runner import Flow
from cartlake.streaming.sessions import SessionFlow
from cartlake.streaming.shipments import LateShipmentFlow
from cartlake.streaming.silver import FirstArrivalFlow, LatestVersionFlow
from cartlake.streaming.stalled import StalledOrderFlow


def _update_silver_flow(
    dataset: Dataset, archive: Archive, root: str, **options: bool
) -> LatestVersionFlow:
    bronze = BronzeStream(archive.spark, f"{root}/bronze/{dataset.name}", dataset)
    bronze.ingest(files=archive, topic=archive)
    flow = LatestVersionFlow(
        archive.spark, f"{root}/silver/{dataset.name}", STREAM_SPECS[dataset], **options
    )
    flow.advance(bronze.read_stream())
    return flow


def _load_silver(
    dataset: Dataset,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    strict: bool = False,
) -> DataFrame:
    return _update_silver_flow(
        dataset,
        Archive(spark, data_dir),
        output_folder(spark, output_dir),
        strict=strict,
    ).result()


def _run_topic_flow(
    flow_cls: type[Flow], spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    return flow_cls(spark, output_folder(spark, output_dir)).run(
        Archive(spark, data_dir).message_stream()
    )


def stream_bronze_order_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the order topic into bronze to preserve messages beyond the broker's retention period.

    Returns one row per message, with the eight order fields as strings plus the Kafka timestamp, offset and
    partition. The order fields are all null if the payload is not exactly one JSON object.
    """
    bronze = BronzeStream(spark, output_folder(spark, output_dir), ORDERS)
    bronze.ingest(topic=Archive(spark, data_dir))
    return bronze.read().select(
        *ORDERS.columns, KAFKA_TIMESTAMP, KAFKA_OFFSET, KAFKA_PARTITION
    )


def stream_bronze_orders_fan_in(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest order messages and order files into one bronze table, so that silver has a single source.

    Rows are not cleaned or merged. ``_source_file`` is null for messages, and ``_kafka_*`` is null for file rows.
    """
    archive = Archive(spark, data_dir)
    bronze = BronzeStream(spark, output_folder(spark, output_dir), ORDERS)
    bronze.ingest(files=archive, topic=archive)
    return bronze.read().select(
        *ORDERS.columns, KAFKA_TIMESTAMP, KAFKA_OFFSET, SOURCE_FILE
    )


def stream_silver_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert the latest valid version of each order from both the topic and the files.

    A valid version has an order ID, a customer ID and a parseable purchase time. The latest purchase time
    wins. On a tie, messages take precedence over files, then later messages or files over earlier ones.
    ``_quality_flag`` indicates whether the approval or delivery time is missing.

    Invalid versions are quarantined. With ``strict``, a missing purchase time fails the update instead.
    """
    return _load_silver(ORDERS, spark, data_dir, output_dir, strict)


def stream_silver_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the latest version of every customer account.

    The file that landed last wins. The postal prefix becomes a number and the state is trimmed; a missing
    state is counted but accepted.
    """
    return _load_silver(CUSTOMERS, spark, data_dir, output_dir)


def stream_silver_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the valid version with the latest shipping deadline for each order item.

    A valid version has an order ID and a positive price; an invalid update leaves the previous version
    in place. Rows with missing or negative freight are counted as violations but kept.
    """
    return _load_silver(ORDER_ITEMS, spark, data_dir, output_dir)


def stream_silver_order_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid version of each order payment.

    A valid version has an order ID and a positive value, and the most recently landed file wins. Rows with
    an unknown payment type are counted as violations but kept.
    """
    return _load_silver(ORDER_PAYMENTS, spark, data_dir, output_dir)


def stream_silver_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the latest version of every product that has a category.

    The file that landed last wins, unless it has lost the category. Measurements become numbers, except
    for the length of the description.
    """
    return _load_silver(PRODUCTS, spark, data_dir, output_dir)


def stream_orders_first_arrival(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the first version of each order, for consumers that need one immutable row per order.

    Later versions are dropped however late they arrive. Validation runs after deduplication, so an
    order whose first version is invalid is permanently excluded.
    """
    archive = Archive(spark, data_dir)
    flow = FirstArrivalFlow(spark, output_folder(spark, output_dir), STREAM_ORDERS)
    return flow.run(union_all([archive.row_stream(ORDERS), order_messages(archive)]))


def stream_hourly_status_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count order messages per UTC hour and status, for operational monitoring.

    Messages are windowed by event time, however late they arrive. Messages without an order ID
    are ignored.
    """
    return _run_topic_flow(HourlyCountsFlow, spark, data_dir, output_dir)


def stream_quality_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect broken producers by alerting on 24-hour windows in which silver rejects over 10% of messages.

    Windows slide every six hours. Returns one row per ``window_start`` with its ``bad_share``.
    """
    return _run_topic_flow(QualityAlertFlow, spark, data_dir, output_dir)


def stream_retry_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate producer retries while preserving real updates to the same order.

    Byte-identical payloads form one burst as long as each is within ten minutes of the previous one. Returns one
    row per burst, with the first message's Kafka metadata, the number of ``copies`` and the last copy's timestamp.
    """
    return _run_topic_flow(RetryDedupFlow, spark, data_dir, output_dir)


def stream_dedup_expiring_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate an unbounded topic by order ID using bounded state.

    The trade-off is a seven-day watermark: messages at least that late are dropped, and an order that
    reappears after its state expires is emitted again.
    """
    return store_unique_orders(
        Archive(spark, data_dir).message_stream(), output_folder(spark, output_dir)
    )


def stream_late_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the messages that a one-hour lateness threshold would drop, to assess the impact before setting one.

    A message is late if an earlier offset in its partition has a timestamp more than an hour after its own.
    ``high_mark`` is the latest such timestamp.
    """
    return _run_topic_flow(LateMessageFlow, spark, data_dir, output_dir)


def stream_stalled_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert customer service to open orders with no updates for more than 14 days.

    Returns one row per period of inactivity, with the status at its start. ``resumed_at`` is null until it ends.
    """
    return _run_topic_flow(StalledOrderFlow, spark, data_dir, output_dir)


def stream_customer_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each customer's purchases with a maximum inactivity gap of 30 minutes.

    A session with an ``order_count`` above 1 suggests a split or duplicate checkout.
    """
    return _run_topic_flow(SessionFlow, spark, data_dir, output_dir)


def stream_late_shipment_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect late shipments with a stream-stream join of shipping messages and order items.

    Returns one row per message and raw item of the same order where the shipping deadline was missed by up to
    30 days. Either side may arrive first, with no limit on the delay between them.
    """
    archive = Archive(spark, data_dir)
    flow = LateShipmentFlow(spark, output_folder(spark, output_dir))
    return flow.run(archive.message_stream(), archive.row_stream(ORDER_ITEMS))


def stream_live_region_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update delivered revenue by state and month from the topic, without waiting for a gold rebuild.

    An order is included while its latest status is delivered. Its contribution is retracted when a newer message
    changes its status, customer or month. The silver item and customer tables are refreshed first.
    """
    archive = Archive(spark, data_dir)
    root = output_folder(spark, output_dir)
    datasets = (ORDER_ITEMS, CUSTOMERS)
    lookups = parallel_map(
        spark,
        lambda dataset: _update_silver_flow(dataset, archive, root, clustered=True),
        datasets,
    )
    return LiveRevenueFlow(spark, root, *lookups).run(archive.message_stream())
