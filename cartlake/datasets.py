"""Definitions of the nine marketplace datasets and the metadata columns added in bronze."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType

SOURCE_FILE = "_source_file"
FILE_TIME = "_file_time"
INGESTION_TIME = "_ingestion_time"
KAFKA_TIMESTAMP = "_kafka_timestamp"
KAFKA_OFFSET = "_kafka_offset"
KAFKA_PARTITION = "_kafka_partition"
PAYLOAD = "_payload"
RECORD_NO = "_record_no"
# Map of column name to value for source file columns that are not in the dataset's schema.
UNDECLARED = "_undeclared"


def build_string_schema(columns: Iterable[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(column, StringType()) for column in columns])


@dataclass(frozen=True)
class Dataset:
    """A CSV export, defined by its filename suffix and its columns in file order."""

    name: str
    file_ending: str
    columns: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        """The all-string schema. Casting is deferred to silver to keep bronze lossless."""
        return build_string_schema(self.columns)


ORDERS = Dataset(
    "orders",
    "orders_dataset.csv",
    (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
)
CUSTOMERS = Dataset(
    "customers",
    "customers_dataset.csv",
    (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        "customer_email",
    ),
)
ORDER_ITEMS = Dataset(
    "order_items",
    "order_items_dataset.csv",
    (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
)
ORDER_PAYMENTS = Dataset(
    "order_payments",
    "order_payments_dataset.csv",
    (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
)
# The "lenght" misspelling comes from the source export.
PRODUCTS = Dataset(
    "products",
    "products_dataset.csv",
    (
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
)
SELLERS = Dataset(
    "sellers",
    "sellers_dataset.csv",
    ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
)
ORDER_REVIEWS = Dataset(
    "order_reviews",
    "order_reviews_dataset.csv",
    (
        "review_id",
        "order_id",
        "review_score",
        "review_title",
        "review_text",
        "review_asked_at",
        "review_answered_at",
    ),
)
GEOLOCATION = Dataset(
    "geolocation",
    "geolocation_dataset.csv",
    ("geo_zip_code_prefix", "geo_lat", "geo_lng", "geo_city", "geo_state"),
)
CATEGORY_NAMES = Dataset(
    "category_names",
    "product_category_name_translation.csv",
    ("product_category_name", "translated_name"),
)

CORE_DATASETS = (ORDERS, CUSTOMERS, ORDER_ITEMS, ORDER_PAYMENTS, PRODUCTS)
ALL_DATASETS = (*CORE_DATASETS, SELLERS, ORDER_REVIEWS, GEOLOCATION, CATEGORY_NAMES)
