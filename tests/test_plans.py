"""Test physical plan properties that affect performance on a large cluster."""

import re

import pytest

from cartlake.datasets import ORDERS
from cartlake.layers import gold
from cartlake.layers.silver import Silver
from cartlake.quality import queries as quality
from cartlake.sources.archive import Archive
from cartlake.storage.scratch import materialize
from tests.support import executed_plan


@pytest.fixture(autouse=True)
def as_if_nothing_were_small(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )


def test_current_orders_use_one_json_parse_and_one_pre_aggregated_shuffle(
    spark, awkward_dir
):
    plan = executed_plan(
        Silver.from_archive(Archive(spark, awkward_dir)).orders(*ORDERS.columns)
    )
    assert (
        plan.count("from_json("),
        plan.count("Exchange "),
        plan.count("partial_max("),
    ) == (1, 1, 1)


def test_gold_pushes_down_filters_and_prunes_columns_without_forcing_broadcast(
    spark, awkward_dir
):
    silver = Silver.from_archive(Archive(spark, awkward_dir))
    materialized = Silver.from_tables(
        lambda dataset: materialize(silver.read(dataset, dataset.columns), "silver")
    )
    plan = executed_plan(gold.revenue_by_category(materialized))
    assert "EqualTo(order_status,delivered)" in plan
    assert set(re.findall(r"ReadSchema: struct<(.*?)>", plan)) == {
        "order_id:string,order_status:string",
        "order_id:string,product_id:string,price:double,freight_value:double",
        "product_id:string,product_category_name:string",
    }
    assert not re.search("Broadcast|Cartesian|Python", plan)


@pytest.mark.parametrize(
    ("build", "shuffles"), [(gold.revenue_by_category, 7), (gold.revenue_by_region, 6)]
)
def test_gold_joins_aggregates_to_dimension_without_extra_shuffle(
    spark, awkward_dir, build, shuffles
):
    assert (
        executed_plan(build(Silver.from_archive(Archive(spark, awkward_dir)))).count(
            "Exchange "
        )
        == shuffles
    )


def test_gold_from_raw_data_prunes_unused_columns(spark, awkward_dir):
    plan = executed_plan(
        gold.revenue_by_region(Silver.from_archive(Archive(spark, awkward_dir)))
    )
    read_schemas = " ".join(re.findall(r"ReadSchema: struct<(.*?)>", plan))
    assert "price" in read_schemas and not re.search(
        "approved|delivered|estimated|freight|email", read_schemas
    )


def test_orphan_report_scans_each_table_once_without_a_join(spark, awkward_dir):
    plan = executed_plan(quality.orphan_key_report(spark, awkward_dir))
    assert plan.count("FileScan") == 6 and "Join" not in plan


def test_offset_gap_query_does_not_read_payloads(spark, awkward_dir):
    assert "kafka_value" not in executed_plan(
        quality.topic_offset_gaps(spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "query", [quality.customer_email_check, quality.inbox_header_check]
)
def test_row_checks_avoid_shuffles_and_python_udfs(spark, awkward_dir, query):
    assert not re.search("Exchange|Python", executed_plan(query(spark, awkward_dir)))
