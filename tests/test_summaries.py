"""Tests for approximate aggregates against exact results, and for consistent order sampling."""

from bisect import bisect_left, bisect_right
from math import sqrt

import pytest

from cartlake.analytics import queries
from cartlake.analytics.summaries import sample_orders
from cartlake.datasets import ORDERS
from cartlake.sources.archive import Archive
from tests.support import assert_rows, at, collect_rows, sql_rows


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return str(data_root / "sf0.1") if request.param == "sample" else awkward_dir


def test_distinct_buyers_are_within_five_percent(spark, data_dir):
    exact = sql_rows(
        """SELECT product_category_name, purchase_month, count(*), count(DISTINCT customer_id)
           FROM delivered_items GROUP BY CUBE (1, 2)""",
        data_dir,
    )
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(queries.approx_distinct_buyers(spark, data_dir))
    }
    assert set(estimates) == {row[:3] for row in exact}
    assert all(
        abs(estimates[row[:3]] - row[3]) <= max(2, 0.05 * row[3]) for row in exact
    )


def test_price_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    prices = dict(
        sql_rows(
            """SELECT coalesce(product_category_name, 'uncategorized'), list(price ORDER BY price)
               FROM stream_silver_order_items LEFT JOIN stream_silver_products USING (product_id) GROUP BY 1""",
            data_dir,
        )
    )
    estimates = collect_rows(queries.approx_price_quantiles(spark, data_dir))
    assert_rows(
        [row[:2] for row in estimates],
        [(category, len(values)) for category, values in prices.items()],
    )
    for category, item_count, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, price in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(prices[category], price) + 1,
                bisect_right(prices[category], price) + 1,
            )
            assert any(
                abs(rank - probability * item_count) <= 0.005 * item_count + 1
                for rank in ranks
            )


def test_hot_keys_include_all_heavy_hitters_and_exclude_rare_values(spark, data_dir):
    exact = sql_rows(
        """SELECT name, value, count(*), (sum(count(*)) OVER (PARTITION BY name))::BIGINT
           FROM (SELECT 'customer_id' AS name, customer_id AS value FROM raw_orders
                 UNION ALL SELECT 'product_id', product_id FROM raw_order_items
                 UNION ALL SELECT 'seller_id', seller_id FROM raw_order_items)
           WHERE value IS NOT NULL GROUP BY 1, 2""",
        data_dir,
    )
    exact_counts = {row[:2]: row[2:] for row in exact}
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(queries.approx_hot_keys(spark, data_dir))
    }
    assert (
        {key for key, (count, total) in exact_counts.items() if count >= 0.01 * total}
        <= set(estimates)
        != set()
    )
    for key, (estimate, reported_total) in estimates.items():
        count, total = exact_counts[key]
        assert (
            reported_total == total
            and count >= 0.005 * total
            and abs(estimate - count) <= 0.005 * total
        )


def test_samples_ten_percent_of_orders_with_all_related_rows(spark, data_dir, tmp_path):
    population = sql_rows(
        """SELECT order_id, count(*), (SELECT count(*) FROM raw_order_items i WHERE i.order_id = o.order_id),
                  (SELECT count(*) FROM raw_order_payments p WHERE p.order_id = o.order_id)
           FROM raw_orders o WHERE order_id IS NOT NULL GROUP BY 1""",
        data_dir,
    )
    sample = collect_rows(queries.consistent_order_sample(spark, data_dir, tmp_path))
    assert set(sample) <= set(population)
    assert abs(len(sample) - 0.1 * len(population)) <= 1.5 * sqrt(len(population))
    for table in (
        "raw_orders.parquet",
        "raw_order_items.parquet",
        "raw_order_payments.parquet",
    ):
        assert (
            spark.read.parquet(f"{tmp_path}/{table}").schema
            == spark.read.parquet(f"{data_dir}/{table}").schema
        )


def test_sample_membership_is_stable_when_orders_are_added(spark, data_dir):
    archive = Archive(spark, data_dir)
    initial_df = archive.before(at("2024-07-01")).rows(ORDERS)
    old_sample_df, new_sample_df = (
        sample_orders(df, [])[0].select("order_id")
        for df in (initial_df.repartition(3), archive.rows(ORDERS))
    )
    assert set(collect_rows(old_sample_df)) == set(collect_rows(new_sample_df)) & set(
        collect_rows(initial_df.select("order_id"))
    )
