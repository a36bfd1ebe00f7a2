"""Test shuffle volume and storage size when building silver and gold tables. All IDs are synthetic."""

import random
from collections.abc import Callable
from hashlib import md5
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from cartlake.datasets import ORDER_ITEMS
from cartlake.functions.ids import make_id_packer, make_id_unpacker
from cartlake.layers.gold import GOLD_SPECS
from cartlake.layers.silver import DELIVERED_AT, ESTIMATED_DELIVERY_AT, Silver
from cartlake.operators.keyed import latest_per_key
from cartlake.plans.branch import GOLD_TIME
from cartlake.plans.stream import StreamBranch
from cartlake.sources.archive import Archive
from cartlake.storage.tables import Table
from tests.support import (
    assert_rows,
    make_df,
    order,
    record,
    collect_rows,
    write_archive,
)
from tests.test_update_cost import total_shuffle_write_bytes

SALE_COUNT = 20_000


def hex_id(seed: object) -> str:
    return md5(str(seed).encode()).hexdigest()


def product_id(index: int) -> str:
    """Return a hex ID or, for every seventh index, a short ID whose relative sort order changes after packing."""
    return hex_id(f"p{index}") if index % 7 else f"0{index}"


def line(index: int) -> dict:
    ids = {
        "order_id": hex_id(index),
        "product_id": product_id(index % 500),
        "seller_id": hex_id(f"s{index}"),
    }
    return record(**ids, order_item_id="1", price="5")


def measure_shuffle_bytes(spark, action: Callable[[], object]) -> int:
    bytes_before = total_shuffle_write_bytes(spark)
    action()
    return total_shuffle_write_bytes(spark) - bytes_before


def build_silver_tables(spark, base_dir: Path) -> StreamBranch:
    """Build silver tables with cancelled orders, orphaned order IDs, and orders missing an item or payment."""
    dates = {
        "purchased": "2024-08-01",
        DELIVERED_AT: "2024-08-05",
        ESTIMATED_DELIVERY_AT: "2024-08-09",
    }
    statuses = ("delivered" if n % 20 else "canceled" for n in range(SALE_COUNT))
    orders = (
        order(hex_id(n), status, customer_id=hex_id(-n), **dates)
        for n, status in enumerate(statuses)
    )
    archive = write_archive(
        base_dir / "archive",
        raw_orders=[record(**fields) for fields in orders],
        raw_order_items=[line(n) for n in range(50, SALE_COUNT + 50)],
        raw_order_payments=[
            record(order_id=hex_id(n), payment_value="5")
            for n in range(-50, SALE_COUNT - 50)
        ],
        raw_customers=[
            record(
                customer_id=hex_id(-n),
                customer_unique_id=hex_id(f"u{n // 2}"),
                customer_state=str(min(n // 50, 3)),
            )
            for n in range(SALE_COUNT)
        ],
        raw_products=[
            record(product_id=product_id(n), product_category_name=str(n % 3))
            for n in range(400)
        ],
    )
    branch = StreamBranch(spark, base_dir / "tables")
    branch.update_silver(Archive(spark, archive))
    return branch


@pytest.fixture(autouse=True)
def as_if_nothing_were_small(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})


def test_table_compresses_random_ids_to_just_over_half_size(spark, tmp_path):
    Table(spark, tmp_path).append(
        spark.range(50_000).select(F.md5(col("id").cast("string")).alias("id"))
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 50_000 * 20
    )


def test_table_dictionary_encodes_high_cardinality_ids(spark, tmp_path):
    product_id_col = F.md5(pmod(F.hash("id"), lit(100_000)).cast("string")).alias(
        "product_id"
    )
    Table(spark, tmp_path).append(
        spark.range(600_000, numPartitions=1).select(product_id_col)
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 600_000 * 7
    )


def test_table_uses_session_compression_codec(spark, settings, tmp_path):
    settings({"spark.sql.parquet.compression.codec": "gzip"})
    Table(spark, tmp_path).append(spark.range(5, numPartitions=1))
    assert (
        pq.read_metadata(next(tmp_path.rglob("*.parquet")))
        .row_group(0)
        .column(0)
        .compression
        == "GZIP"
    )


def test_id_packing_round_trips_without_collisions(spark):
    ids = [
        None,
        "",
        "61" * 16,
        "a" * 15,
        "a" * 15 + "\0",
        "a" * 16,
        "a" * 16 + "\0",
        "é" * 8,
        "00" * 16,
        "g" * 32,
    ]
    ids += ["ab" * 16, "AB" * 16, "ab" * 16 + "\n", "ab" * 17]
    packed_df = make_df(spark, zip(ids), "id string").transform(make_id_packer("id"))
    assert packed_df.distinct().count() == len(ids)
    assert packed_df.where("length(id) = 16").count() == 3
    assert_rows(packed_df.transform(make_id_unpacker("id")), zip(ids))


def test_bitmap_prefilter_does_not_change_latest_per_key_results(spark, monkeypatch):
    monkeypatch.setattr("cartlake.operators.joins.BITMAP_ROWS", 1)
    rng = random.Random(2)
    ids = [None, *map(str, range(30))]
    rows = [
        (rng.choice(ids), rng.choice(ids), rng.choice([0, 1, None]), rng.randrange(3))
        for _ in range(900)
    ]
    df = make_df(spark, rows, "a string, b string, sequence int, value int")
    expected = collect_rows(latest_per_key(df, ["a", "b"], ["sequence"]))
    assert_rows(latest_per_key(df, ["a", "b"], ["sequence"], sieve=True), expected)


def test_deduplication_shuffles_packed_keys_and_breaks_ties_on_unpacked_values(
    spark, tmp_path
):
    key = F.md5((col("id") % 100_000).cast("string")).alias("key")
    buyer = when(col("id") < 100_000, "9" * 32).otherwise("a").alias("buyer")
    df = Table(spark, tmp_path).append(
        spark.range(400_000, numPartitions=4).select(key, buyer)
    )
    latest_df = latest_per_key(df, ["key"], sieve=True)
    baseline_bytes = measure_shuffle_bytes(spark, latest_per_key(df, ["key"]).collect)
    assert measure_shuffle_bytes(spark, latest_df.collect) < baseline_bytes * 1.1
    assert_rows(latest_df, [(hex_id(n), "a") for n in range(100_000)])


def test_silver_update_does_not_shuffle_items_with_unique_keys(spark, tmp_path):
    items = [line(n) for n in range(110_000)]
    archive = Archive(
        spark,
        write_archive(
            tmp_path / "archive", raw_order_items=[*items, line(7) | {"price": "6"}]
        ),
    )
    branch = StreamBranch(spark, tmp_path / "tables")
    assert (
        measure_shuffle_bytes(
            spark, lambda: branch.update_silver(archive, datasets=[ORDER_ITEMS])
        )
        < len(items) * 20
    )
    assert_rows(
        branch.silver(ORDER_ITEMS).groupBy("price").count(),
        [(5.0, len(items) - 1), (6.0, 1)],
    )


def test_gold_aggregates_items_and_payments_per_order_before_shuffle(spark, tmp_path):
    branch = build_silver_tables(spark, tmp_path)
    assert measure_shuffle_bytes(spark, branch.build_gold) < SALE_COUNT * 200
    for spec in GOLD_SPECS:
        assert_rows(
            branch.gold(spec).drop(GOLD_TIME),
            collect_rows(spec.build(Silver.from_tables(branch.silver))),
        )
