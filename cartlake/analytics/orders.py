"""Order analytics: the order fact table, payment reconciliation and installment schedules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from cartlake.functions.money import rounded_sum, to_cents
from cartlake.functions.times import utc_date
from cartlake.layers.silver import BUYER_ID, PURCHASE_MONTH, PURCHASED_AT, Silver
from cartlake.operators.keyed import union_all

TOLERANCE_CENTS = 1
MAX_INSTALLMENTS = 60


def order_facts(silver: Silver) -> DataFrame:
    """Build one fact row per order of any status, pre-aggregating items and payments to avoid join fan-out."""
    item_totals = (
        silver.items("order_id", "product_id", "price", "freight_value")
        .groupBy("order_id")
        .agg(
            count("*").alias("item_count"),
            count_distinct("product_id").alias("product_count"),
            rounded_sum("price").alias("goods_value"),
            rounded_sum("freight_value").alias("freight_total"),
        )
    )
    payment_sort_key = struct(
        -col("payment_value"), isnull("payment_type"), "payment_type"
    )
    payment_totals = (
        silver.payments("order_id", "payment_type", "payment_value")
        .groupBy("order_id")
        .agg(
            count("*").alias("payment_count"),
            rounded_sum("payment_value").alias("paid_value"),
            F.min(payment_sort_key)["payment_type"].alias("main_payment_type"),
        )
    )
    metric_cols = [
        "item_count",
        "product_count",
        "goods_value",
        "freight_total",
        "payment_count",
        "paid_value",
    ]
    orders = (
        silver.orders("order_id", "customer_id", "order_status", PURCHASED_AT)
        .join(item_totals, "order_id", "left")
        .join(payment_totals, "order_id", "left")
        .fillna(0, metric_cols)
    )
    return silver.with_customer(orders, BUYER_ID, "customer_state").select(
        "order_id",
        "order_status",
        utc_date(PURCHASED_AT).alias("purchase_date"),
        BUYER_ID,
        "customer_state",
        *metric_cols,
        "main_payment_type",
    )


def payment_mismatches(silver: Silver) -> DataFrame:
    """Return orders that are unpaid, unbilled, or whose payments differ from price plus freight by over a cent."""
    charge = to_cents("price") + zeroifnull(to_cents("freight_value"))
    charges = silver.items("order_id", "price", "freight_value").withColumns(
        {"billed": charge, "is_item": lit(True)}
    )
    payments = silver.payments("order_id", "payment_value")
    payments = payments.withColumns(
        {"paid": to_cents("payment_value"), "is_item": lit(False)}
    )

    billed = zeroifnull(F.sum("billed"))
    paid = zeroifnull(F.sum("paid"))
    mismatch_type = (
        when(bool_and("is_item"), "unpaid")
        .when(~bool_or("is_item"), "unbilled")
        .when(paid - billed > TOLERANCE_CENTS, "overpaid")
        .when(billed - paid > TOLERANCE_CENTS, "underpaid")
    )
    return (
        union_all([charges, payments])
        .groupBy("order_id")
        .agg(
            billed.alias("billed_cents"),
            paid.alias("paid_cents"),
            (paid - billed).alias("difference_cents"),
            mismatch_type.alias("verdict"),
        )
        .where(isnotnull("verdict"))
    )


def installments_due(silver: Silver) -> DataFrame:
    """Compute the cents due per month and payment type, adding any remainder to a payment's first installment.

    Payments with the same plan are pre-aggregated before the plan is exploded into monthly installments.
    """
    installments = col("payment_installments")
    plans = (
        silver.settled_payments(
            PURCHASE_MONTH, "payment_type", "payment_installments", "payment_value"
        )
        .withColumn(
            "months",
            when(installments.between(1, MAX_INSTALLMENTS), installments).otherwise(1),
        )
        .withColumn("cents", to_cents("payment_value"))
        .groupBy(PURCHASE_MONTH, "payment_type", "months")
        .agg(
            count("*").alias("payments"),
            expr("sum(cents div months)").alias("even"),
            expr("sum(cents % months)").alias("odd"),
        )
    )
    return (
        plans.withColumn("step", explode(sequence(lit(0), col("months") - 1)))
        .groupBy(
            add_months(PURCHASE_MONTH, col("step")).alias("due_month"), "payment_type"
        )
        .agg(
            F.sum("payments").alias("installment_count"),
            expr("sum(even + if(step = 0, odd, 0))").alias("due_cents"),
        )
    )
