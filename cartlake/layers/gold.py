"""Gold layer: four business aggregates over delivered orders only. Note that ``total_orders`` counts item rows."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, month, year

from cartlake.functions.money import (
    round_total,
    rounded_mean,
    rounded_sum,
    sum_subtotals,
)
from cartlake.layers.silver import CATEGORY, PURCHASE_MONTH, Silver
from cartlake.operators.keyed import union_all

ORDER_KEYS = ("customer_id", PURCHASE_MONTH)
SALES_AMOUNTS = ("price", "freight_value")


def _total_aggregates() -> list[Column]:
    return [
        F.sum("item_count").alias("total_orders"),
        round_total(sum_subtotals("price")).alias("total_revenue"),
    ]


def revenue_by_category(silver: Silver) -> DataFrame:
    """Aggregate item count, revenue and freight by product category.

    Sales are pre-aggregated by product so that best sellers do not skew the category join.
    """
    product_sales_df = silver.with_category(
        silver.sales_by("product_id", amounts=SALES_AMOUNTS), one_row_each=True
    )
    return product_sales_df.groupBy(CATEGORY).agg(
        *_total_aggregates(),
        round_total(sum_subtotals("freight_value")).alias("total_freight"),
    )


def revenue_by_region(silver: Silver) -> DataFrame:
    """Aggregate item count and revenue by the customer's current state, excluding unknown customers.

    Sales are pre-aggregated by customer so that resellers do not skew the customer join.
    """
    customer_sales_df = silver.with_customer(
        silver.sales_by("customer_id"), "customer_state", how="inner", one_row_each=True
    )
    return customer_sales_df.groupBy("customer_state").agg(*_total_aggregates())


def monthly_trends(silver: Silver) -> DataFrame:
    """Aggregate item count and revenue by UTC purchase month."""
    return silver.sales_by(PURCHASE_MONTH).select(
        year(PURCHASE_MONTH).alias("order_year"),
        month(PURCHASE_MONTH).alias("order_month"),
        col("item_count").alias("total_orders"),
        round_total("price").alias("total_revenue"),
    )


def payment_breakdown(silver: Silver) -> DataFrame:
    """Aggregate payment count, total value and average value by payment type."""
    payments_df = silver.settled_payments("payment_type", "payment_value")
    return payments_df.groupBy("payment_type").agg(
        F.count("*").alias("total_transactions"),
        rounded_sum("payment_value").alias("total_value"),
        rounded_mean("payment_value").alias("avg_transaction_value"),
    )


@dataclass(frozen=True)
class GoldSpec:
    """A gold table definition: its builder and the SQL for its group label, count metric and amount metric."""

    name: str
    build: Callable[[Silver], DataFrame]
    label: str
    count: str = "total_orders"
    amount: str = "total_revenue"
    ranked: bool = True

    def present(self, df: DataFrame) -> DataFrame:
        """Sort for display by descending amount if ``ranked``, then by label. Stored rows are unordered."""
        return df.orderBy(
            *([desc(self.amount)] if self.ranked else []), expr(self.label)
        )


REVENUE_BY_CATEGORY = GoldSpec("revenue_by_category", revenue_by_category, CATEGORY)
REVENUE_BY_REGION = GoldSpec("revenue_by_region", revenue_by_region, "customer_state")
MONTHLY_TRENDS = GoldSpec(
    "monthly_trends",
    monthly_trends,
    "format_string('%04d-%02d', order_year, order_month)",
    ranked=False,
)
PAYMENT_BREAKDOWN = GoldSpec(
    "payment_breakdown",
    payment_breakdown,
    "payment_type",
    count="total_transactions",
    amount="total_value",
)
GOLD_SPECS = (REVENUE_BY_CATEGORY, REVENUE_BY_REGION, MONTHLY_TRENDS, PAYMENT_BREAKDOWN)


def build_overview(tables: Mapping[GoldSpec, DataFrame]) -> DataFrame:
    """Union gold tables into a common schema, filling missing metrics with nulls."""

    def column_or_null(df: DataFrame, name: str) -> Column:
        return col(name) if name in df.columns else lit(None).cast("double")

    return union_all(
        df.select(
            lit(f"gold_{spec.name}").alias("gold_table"),
            expr(spec.label).alias("group_label"),
            col(spec.count).alias("total_count"),
            col(spec.amount).alias("total_amount"),
            column_or_null(df, "total_freight").alias("total_freight"),
            column_or_null(df, "avg_transaction_value").alias("avg_value"),
        )
        for spec, df in tables.items()
    )
