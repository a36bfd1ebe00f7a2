"""Data quality audits over an archive directory. Audits that persist a table write it under ``output_dir``.

Unless an audit refers to files or deliveries, the orders dataset includes both file records and topic
messages, even malformed ones. A delivery is the set of rows that landed at the same time.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from cartlake.datasets import CORE_DATASETS, CUSTOMERS, ORDERS
from cartlake.functions.text import is_valid_email
from cartlake.layers.bronze import BronzeReader, received_rows
from cartlake.layers.silver import Silver
from cartlake.layers.specs import BATCH_ORDERS
from cartlake.quality import consistency, loads, rules, topic
from cartlake.sources.archive import Archive
from cartlake.sources.inbox import check_headers
from cartlake.storage.scratch import output_folder
from cartlake.storage.tables import Table


def _bronze(spark: SparkSession, data_dir: str) -> BronzeReader:
    return partial(received_rows, Archive(spark, data_dir))


def _silver(spark: SparkSession, data_dir: str) -> Silver:
    return Silver.from_archive(Archive(spark, data_dir))


def expectation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count passing and failing rows for each of the 14 quality rules and append the counts to a metrics table.

    Returns one row per dataset and rule, with the rule's ``action``. Rules are evaluated on all rows after casting
    and before filtering, and a null result counts as a failure. Fail rule violations are counted, not raised.
    """
    metrics_table = Table(spark, f"{output_folder(spark, output_dir)}/rule_metrics")
    report_df = rules.rule_report(_bronze(spark, data_dir))
    return metrics_table.append(
        report_df.withColumn("checked_at", current_timestamp())
    ).drop("checked_at")


def expectation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quality rule results per day to show when a feed's quality degraded.

    Returns the ``expectation_report`` counts broken down by the UTC ``arrival_date`` of the file or message.
    """
    return rules.rule_trend(_bronze(spark, data_dir))


def expectation_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rows rejected by a drop or fail rule so they can be fixed at the source.

    The quarantine table stores each row's raw fields and payload. The result lists each row's dataset,
    ``entity_id``, source file or Kafka partition and offset, and all its ``broken_rules``.
    """
    quarantine_table = Table(spark, f"{output_folder(spark, output_dir)}/quarantine")
    return quarantine_table.overwrite(
        rules.rejected_rows(_bronze(spark, data_dir))
    ).drop("fields", "payload")


def lost_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys missing from silver because all of their versions were rejected.

    Most rejected rows are harmless because the key also has a valid version; these keys need to be resent.
    Returns one row per dataset and key (``entity_id``, plus ``line_id`` for items and payments), with
    its row count, its latest arrival time, and the rules violated by any of its rows.
    """
    return rules.fully_rejected_keys(_bronze(spark, data_dir))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze and silver row counts to verify that the streaming branch loses no rows.

    Returns one row per dataset, splitting ``bronze_rows`` into rows rejected by a rule, rows superseded by
    another row with the same key, and rows in silver. ``max_versions`` is the highest accepted row count of any key.
    """
    return rules.reconcile_row_counts(_bronze(spark, data_dir))


def cast_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that silently become null when silver casts strings to timestamps and numbers.

    Returns one row per typed column and delivery. Null or blank inputs count as ``missing`` and failed
    casts as ``unreadable``; the minimum unreadable value is included as an example.
    """
    return rules.cast_failures(Archive(spark, data_dir).rows)


def resent_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in each delivery to detect exporters that resend data.

    Returns one row per dataset and delivery. ``new_rows`` counts the distinct records not seen in an
    earlier delivery, and ``repeated_rows`` counts the rest.
    """
    return loads.repeated_rows(Archive(spark, data_dir).rows, CORE_DATASETS)


def late_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving order rows to help decide when a month's metrics are final.

    Returns one row per purchase month and arrival lag in calendar months.
    ``arrived_share`` is the cumulative share of that month's accepted order rows received within that lag.
    """
    return loads.arrival_delays(received_rows(Archive(spark, data_dir), ORDERS))


def customer_email_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the email address format of every raw customer row.

    Values are not trimmed, only ASCII is accepted, and ``is_valid`` is false for a missing address.
    """
    df = Archive(spark, data_dir).rows(CUSTOMERS)
    return df.select(
        "customer_id",
        "customer_email",
        is_valid_email(col("customer_email")).alias("is_valid"),
    )


def quality_flag_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current orders with a missing approval or delivery timestamp.

    Returns one row per purchase month and quality flag. A nonzero ``delivered_count`` for any flag other than
    ``ok`` indicates orders that are marked as delivered but have missing timestamps.
    """
    return consistency.quality_flags_by_month(_silver(spark, data_dir))


def order_timeline_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List current orders with out-of-order timestamps, which single-column rules cannot detect.

    Returns one row per order and ``fault``, such as ``delivered_before_shipped``. ``hours_early`` is how far
    the later step predates the earlier one. These orders distort all duration reports.
    """
    return consistency.timeline_violations(_silver(spark, data_dir))


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmatched join keys, whose rows are silently dropped from gold.

    Returns one row per ``link`` (such as ``items_to_orders``) and ``missing_key``, with the source row count.
    """
    return consistency.orphan_keys(_silver(spark, data_dir))


def batch_stream_order_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare batch and streaming orders to explain differences between the branches' metrics.

    Returns one row per order classified as ``batch_only``, ``stream_only`` or ``differs``, with the
    ``changed_columns`` and the order status in each branch.
    """
    archive = Archive(spark, data_dir)
    batch_orders_df = BATCH_ORDERS.current(archive.rows(ORDERS))
    return consistency.order_differences(
        batch_orders_df, Silver.from_archive(archive).orders(*ORDERS.columns)
    )


def first_arrival_revenue_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue under keep-first and keep-latest deduplication.

    The choice matters because an order's first version is rarely marked as delivered. Returns one row per month
    with sales under either strategy, with both sets of metrics and the ``revenue_gap`` (latest minus first).
    """
    archive = Archive(spark, data_dir)
    return consistency.revenue_gap(
        first=Silver.first_arrivals(archive), latest=Silver.from_archive(archive)
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the order topic, whose reader is configured to skip lost messages.

    Returns one row per missing offset range within a partition. The timestamps of the messages before
    and after the gap tell the producer what to resend.
    """
    return topic.offset_gaps(Archive(spark, data_dir).messages())


def topic_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types that producers actually send, including those that bronze discards.

    Returns one row per top-level field name and JSON type, with an ``in_schema`` flag, the message
    count, and when it was first and last seen.
    """
    return topic.profile_fields(Archive(spark, data_dir).messages())


def inbox_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the file name and header of each manual upload before it is loaded.

    Returns one row per file, with the dataset inferred from its name and any missing or extra columns.
    The ``verdict`` is ``ignored``, ``empty``, ``ok``, ``reordered`` or ``drifted``.
    """
    return check_headers(Archive(spark, data_dir).uploads())
