"""Type conversions, data quality rules and keys for each silver table.

The streaming and batch branches process the same datasets slightly differently: streaming
applies 14 quality rules, while batch rejects almost nothing. Specs for both are declared here.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lower, struct, trim

from cartlake.datasets import (
    CUSTOMERS,
    FILE_TIME,
    KAFKA_OFFSET,
    KAFKA_TIMESTAMP,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    Dataset,
)
from cartlake.functions.parsing import to_instant, to_integer, to_number
from cartlake.functions.text import normal_status
from cartlake.layers.bronze import arrival_time
from cartlake.operators.expectations import (
    Action,
    Expectation,
    broken_rules,
    is_accepted,
    is_rejected,
)
from cartlake.operators.keyed import earliest_per_key, latest_per_key


@dataclass(frozen=True)
class SilverSpec:
    """Specification of a dataset's bronze-to-silver transformation.

    Accepted rows are deduplicated by key, keeping the greatest by ``sequence`` and breaking ties on the
    cleaned fields. Rules run before deduplication, so an invalid update never replaces a valid version,
    regardless of batch boundaries. ``derived`` maps added columns to SQL over the cleaned fields.
    """

    dataset: Dataset
    keys: tuple[str, ...]
    conversions: Mapping[str, Callable[[str], Column]]
    rules: tuple[Expectation, ...] = ()
    sequence: tuple[str, ...] = (FILE_TIME,)
    derived: Mapping[str, str] = field(default_factory=dict)

    @property
    def version_columns(self) -> list[str]:
        """The dataset columns plus the metadata columns needed to order versions."""
        return [
            *self.dataset.columns,
            *(name for name in self.sequence if name not in self.dataset.columns),
        ]

    @property
    def published_columns(self) -> list[str]:
        """The columns exposed to consumers of the table."""
        return [
            *(name for name in self.version_columns if name != FILE_TIME),
            *self.derived,
        ]

    def clean(self, bronze_df: DataFrame) -> DataFrame:
        """Apply the column conversions, such as casting and trimming, to every row."""
        return bronze_df.withColumns(
            {name: convert(name) for name, convert in self.conversions.items()}
        )

    def accepted(self, bronze_df: DataFrame) -> DataFrame:
        """Return the cleaned rows that pass the drop and fail rules."""
        return self.clean(bronze_df).where(is_accepted(self.rules))

    def rejected(self, bronze_df: DataFrame) -> DataFrame:
        """Return the rejected rows with their original values and a ``broken_rules`` column."""
        cleaned_df = self.clean(
            bronze_df.withColumn("_original", struct(*bronze_df.columns))
        )
        return cleaned_df.where(is_rejected(self.rules)).select(
            "_original.*", broken_rules(self.rules).alias("broken_rules")
        )

    def derive(self, cleaned_df: DataFrame) -> DataFrame:
        """Add the derived columns."""
        return cleaned_df.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in self.derived.items())
        )

    def latest(
        self,
        versions_df: DataFrame,
        columns: Sequence[str] | None = None,
        sieve: bool = False,
    ) -> DataFrame:
        """Deduplicate cleaned rows to the latest version per key, optionally selecting only ``columns``."""
        df = versions_df.select(*self.version_columns)
        if columns and self.derived.keys().isdisjoint(columns):
            return latest_per_key(df, self.keys, self.sequence, columns, sieve)
        return self.derive(
            latest_per_key(df, self.keys, self.sequence, sieve=sieve)
        ).select(*(columns or ["*"]))

    def current(
        self, bronze_df: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Clean, validate and deduplicate bronze rows into the current silver rows."""
        return self.latest(self.accepted(bronze_df), columns)

    def per_delivery(
        self, bronze_df: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the latest accepted version per key and file arrival time."""
        versions_df = self.accepted(bronze_df).select(*self.version_columns)
        sequence = [name for name in self.sequence if name != FILE_TIME]
        return latest_per_key(versions_df, [*self.keys, FILE_TIME], sequence, columns)

    def arrivals(self, bronze_df: DataFrame) -> DataFrame:
        """Return all cleaned rows, with the columns that define arrival order within a key placed first."""
        offset_columns = [KAFKA_OFFSET] if KAFKA_OFFSET in bronze_df.columns else []
        return self.clean(bronze_df).select(
            arrival_time(bronze_df), *offset_columns, *self.dataset.columns
        )

    def first(self, bronze_df: DataFrame) -> DataFrame:
        """Return the first row to arrive for each key, omitting the key if that row is rejected."""
        return self.derive(
            earliest_per_key(self.arrivals(bronze_df), self.keys).where(
                is_accepted(self.rules)
            )
        )


QUALITY_FLAG = "_quality_flag"
_QUALITY_FLAG_EXPRS = {
    QUALITY_FLAG: """CASE WHEN order_approved_at IS NULL THEN 'missing_approval'
                          WHEN order_delivered_customer_date IS NULL THEN 'not_delivered'
                          ELSE 'ok' END"""
}
_ORDER_TIMESTAMP_CONVERSIONS = dict.fromkeys(
    (
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    to_instant,
)
_CUSTOMER_CONVERSIONS = {"customer_zip_code_prefix": to_integer}
_ITEM_CONVERSIONS = {
    "shipping_limit_date": to_instant,
    "price": to_number,
    "freight_value": to_number,
}
_PAYMENT_CONVERSIONS = {"payment_installments": to_integer, "payment_value": to_number}
_PRODUCT_CONVERSIONS = {
    "product_name_lenght": to_number,
    "product_photos_qty": to_integer,
    "product_weight_g": to_number,
    "product_length_cm": to_number,
    "product_height_cm": to_number,
    "product_width_cm": to_number,
}

# Statuses and payment types expected from the source system; other values are kept but counted as warnings.
KNOWN_STATUSES = ("delivered", "shipped", "canceled", "processing", "approved")
KNOWN_PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")

HAS_ORDER_ID = Expectation("non_null_order_id", "order_id IS NOT NULL")
HAS_CUSTOMER_ID = Expectation("non_null_customer_id", "customer_id IS NOT NULL")
HAS_PURCHASE_TIME = Expectation(
    "valid_purchase_timestamp", "order_purchase_timestamp IS NOT NULL", Action.FAIL
)
HAS_KNOWN_STATUS = Expectation(
    "valid_order_status", f"order_status IN {KNOWN_STATUSES}", Action.WARN
)

STREAM_ORDERS = SilverSpec(
    ORDERS,
    keys=("order_id",),
    conversions={"order_status": normal_status, **_ORDER_TIMESTAMP_CONVERSIONS},
    rules=(HAS_ORDER_ID, HAS_CUSTOMER_ID, HAS_PURCHASE_TIME, HAS_KNOWN_STATUS),
    sequence=("order_purchase_timestamp", KAFKA_TIMESTAMP, KAFKA_OFFSET, FILE_TIME),
    derived=_QUALITY_FLAG_EXPRS,
)
STREAM_CUSTOMERS = SilverSpec(
    CUSTOMERS,
    keys=("customer_id",),
    conversions={**_CUSTOMER_CONVERSIONS, "customer_state": trim},
    rules=(
        HAS_CUSTOMER_ID,
        Expectation("valid_state", "customer_state IS NOT NULL", Action.WARN),
    ),
)
STREAM_ORDER_ITEMS = SilverSpec(
    ORDER_ITEMS,
    keys=("order_id", "order_item_id"),
    conversions=_ITEM_CONVERSIONS,
    rules=(
        HAS_ORDER_ID,
        Expectation("positive_price", "price > 0"),
        Expectation("valid_freight", "freight_value >= 0", Action.WARN),
    ),
    sequence=("shipping_limit_date", FILE_TIME),
)
STREAM_ORDER_PAYMENTS = SilverSpec(
    ORDER_PAYMENTS,
    keys=("order_id", "payment_sequential"),
    conversions=_PAYMENT_CONVERSIONS,
    rules=(
        HAS_ORDER_ID,
        Expectation("positive_payment", "payment_value > 0"),
        Expectation(
            "valid_payment_type", f"payment_type IN {KNOWN_PAYMENT_TYPES}", Action.WARN
        ),
    ),
)
STREAM_PRODUCTS = SilverSpec(
    PRODUCTS,
    keys=("product_id",),
    conversions={"product_category_name": trim, **_PRODUCT_CONVERSIONS},
    rules=(
        Expectation("non_null_product_id", "product_id IS NOT NULL"),
        Expectation("non_null_category", "product_category_name IS NOT NULL"),
    ),
)

BATCH_ORDERS = SilverSpec(
    ORDERS,
    keys=("order_id",),
    conversions={
        "order_status": lower,
        "order_delivered_carrier_date": to_instant,
        **_ORDER_TIMESTAMP_CONVERSIONS,
    },
    rules=(HAS_ORDER_ID, HAS_CUSTOMER_ID, HAS_PURCHASE_TIME),
    derived=_QUALITY_FLAG_EXPRS,
)
BATCH_CUSTOMERS = SilverSpec(
    CUSTOMERS,
    keys=("customer_id", "customer_unique_id"),
    conversions=_CUSTOMER_CONVERSIONS,
)
BATCH_ORDER_ITEMS = SilverSpec(
    ORDER_ITEMS, keys=("order_id", "order_item_id"), conversions=_ITEM_CONVERSIONS
)
BATCH_ORDER_PAYMENTS = SilverSpec(
    ORDER_PAYMENTS,
    keys=("order_id", "payment_sequential"),
    conversions=_PAYMENT_CONVERSIONS,
)
BATCH_PRODUCTS = SilverSpec(
    PRODUCTS,
    keys=("product_id",),
    conversions={"product_description_lenght": to_number, **_PRODUCT_CONVERSIONS},
)

LATEST_REVIEWS = SilverSpec(
    ORDER_REVIEWS,
    keys=("order_id",),
    conversions={"review_score": to_integer, "review_answered_at": to_instant},
    rules=(HAS_ORDER_ID, Expectation("valid_score", "review_score BETWEEN 1 AND 5")),
    sequence=(
        "review_answered_at",
        FILE_TIME,
        "review_id",
        "review_score",
        "review_text",
    ),
)
LATEST_SELLERS = SilverSpec(
    SELLERS,
    keys=("seller_id",),
    conversions={"seller_zip_code_prefix": to_integer, "seller_state": trim},
    rules=(Expectation("non_null_seller_id", "seller_id IS NOT NULL"),),
)

STREAM_SPECS = {
    spec.dataset: spec
    for spec in (
        STREAM_ORDERS,
        STREAM_CUSTOMERS,
        STREAM_ORDER_ITEMS,
        STREAM_ORDER_PAYMENTS,
        STREAM_PRODUCTS,
    )
}
BATCH_SPECS = {
    spec.dataset: spec
    for spec in (
        BATCH_ORDERS,
        BATCH_CUSTOMERS,
        BATCH_ORDER_ITEMS,
        BATCH_ORDER_PAYMENTS,
        BATCH_PRODUCTS,
    )
}
