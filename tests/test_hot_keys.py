"""End-to-end tests of code paths that normally require large, skewed input: sliced windows and skew joins."""

import pytest

from cartlake.catalog import queries
from cartlake.sqlcheck import statement
from tests.support import assert_matches_sql

SLICING_QUERIES = [
    "order_status_history",
    "order_status_transitions",
    "region_revenue_as_of_purchase",
    "product_abc_classes",
    "item_price_outliers",
    "buyer_rfm_scores",
    "delivery_performance_by_state",
    "zip_centroids",
]


@pytest.mark.parametrize("name", SLICING_QUERIES)
def test_query_matches_sql_with_skew_handling(
    spark, awkward_dir, many_slices, settings, name
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 100,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 100,
        }
    )
    assert_matches_sql(
        queries()[name](spark, awkward_dir), statement(name), awkward_dir
    )
