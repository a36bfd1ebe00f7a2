"""Restatement of published monthly metrics after new and late-arriving data, with a change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr, isnull, when

from cartlake.layers.gold import MONTHLY_TRENDS
from cartlake.layers.silver import Silver
from cartlake.operators.keyed import upsert_replace
from cartlake.plans.branch import GOLD_TIME, gold_table, publish_gold
from cartlake.storage.tables import Table

_MONTH_KEYS = ["order_year", "order_month"]


def month_changes(published_df: DataFrame, restated_df: DataFrame) -> DataFrame:
    """Return the added, removed and changed months with their before and after metrics."""

    def get_metrics(df: DataFrame, suffix: str) -> DataFrame:
        return df.selectExpr(
            *_MONTH_KEYS,
            f"total_orders AS orders_{suffix}",
            f"total_revenue AS revenue_{suffix}",
        )

    change_type = (
        when(isnull("orders_before"), "added")
        .when(isnull("orders_after"), "removed")
        .when(
            expr(
                "orders_before != orders_after OR revenue_before IS DISTINCT FROM revenue_after"
            ),
            "changed",
        )
    )
    joined = get_metrics(published_df, "before").join(
        get_metrics(restated_df, "after"), _MONTH_KEYS, "full"
    )
    changes_df = joined.select(
        *_MONTH_KEYS,
        change_type.alias("change_type"),
        *joined.columns[len(_MONTH_KEYS) :],
    )
    return changes_df.dropna(subset=["change_type"])


class MonthlyRestatement:
    """Maintains the monthly gold table under ``root``. Months unaffected by a restatement keep their build time."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = gold_table(spark, root, MONTHLY_TRENDS)
        self.log = Table(spark, f"{root}/restatements")

    def publish(self, silver: Silver) -> None:
        """Build and write the full table."""
        publish_gold(self.table, MONTHLY_TRENDS.build(silver))

    def restate(self, silver: Silver) -> DataFrame:
        """Update the table to match ``silver`` and return the changed months."""
        changes_df = self.log.append(
            month_changes(self.table.read(), MONTHLY_TRENDS.build(silver))
        )
        self.apply(changes_df)
        return changes_df

    def apply(self, changes_df: DataFrame) -> None:
        """Upsert or delete the changed months. This operation is idempotent."""
        existing_df = self.table.read()
        new_df = changes_df.selectExpr(
            *_MONTH_KEYS,
            "orders_after AS total_orders",
            "revenue_after AS total_revenue",
        )
        updates_df = new_df.join(existing_df, new_df.columns, "left_anti").withColumn(
            GOLD_TIME, current_timestamp()
        )
        self.table.overwrite(
            upsert_replace(existing_df, updates_df, _MONTH_KEYS).dropna(
                subset=["total_orders"]
            )
        )
