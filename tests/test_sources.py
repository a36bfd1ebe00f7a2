"""Tests for the landing folder and Kafka sources. All credentials and malformed text are synthetic."""

import gzip
import json
from itertools import product

import pytest

from cartlake.datasets import (
    CATEGORY_NAMES,
    ORDER_ITEMS,
    ORDERS,
    SOURCE_FILE,
    UNDECLARED,
)
from cartlake.plans.batch import BatchBranch
from cartlake.quality.topic import profile_fields
from cartlake.sources.archive import MESSAGES, Archive
from cartlake.sources.landing import LandingFolder, PartitionedLandingFolder
from cartlake.sources.topic import TopicSettings, from_kafka_records, unpack_orders
from cartlake.storage.files import Folder
from cartlake.streaming.bronze import BronzeStream
from tests.support import (
    assert_rows,
    at,
    make_df,
    make_message,
    order,
    record,
    write_archive,
    write_csv,
)


def test_landing_csv_round_trip_preserves_values(spark, tmp_path):
    values = [None, "", " x ", "a,b", '"', '""', "\\", '\\"', "a\nb", "a\r\nb\r"]
    values += ["#c", "\x00", "\ufeff\U0001f600", "y" * 50_000]
    pairs = [(None, None), *zip(values, reversed(values))]
    file_name = f"day 1/a+b%20é_{CATEGORY_NAMES.file_ending}"
    landed_at = at("2024-03-01 05:00")
    landing_dir = tmp_path / "drop zone"
    write_csv(
        landing_dir,
        file_name,
        CATEGORY_NAMES,
        [dict(zip(CATEGORY_NAMES.columns, pair)) for pair in pairs],
        landed_at,
    )
    assert_rows(
        LandingFolder(spark, str(landing_dir)).rows(CATEGORY_NAMES),
        [(*pair, file_name, landed_at) for pair in pairs],
    )


def test_round_trips_combinations_of_quotes_delimiters_and_nul(spark, tmp_path):
    values = sorted(
        {"".join(parts) for parts in product(["", *'a",\n\\\x00'], repeat=6)}
    )
    pairs = list(zip(values, reversed(values)))
    rows = [dict(zip(CATEGORY_NAMES.columns, pair)) for pair in pairs]
    write_csv(tmp_path, CATEGORY_NAMES.file_ending, CATEGORY_NAMES, rows)
    assert_rows(
        LandingFolder(spark, str(tmp_path))
        .rows(CATEGORY_NAMES)
        .select(*CATEGORY_NAMES.columns),
        pairs,
    )


@pytest.mark.parametrize("multiline", [True, False])
def test_reads_csv_with_bom_and_crlf(spark, tmp_path, multiline):
    (tmp_path / CATEGORY_NAMES.file_ending).write_bytes(
        b"\xef\xbb\xbfproduct_category_name,translated_name\r\na,b\r\n"
    )
    df = LandingFolder(spark, str(tmp_path), multiline).rows(CATEGORY_NAMES)
    assert_rows(df.select(*CATEGORY_NAMES.columns), [("a", "b")])


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize("fixed", [True, False])
def test_resolves_gzipped_csv_columns_by_header(spark, tmp_path, multiline, fixed):
    header = ["x" * 600, *reversed(CATEGORY_NAMES.columns)]
    content = f"{','.join(header)}\n,b,a\n".encode()
    (tmp_path / f"{CATEGORY_NAMES.file_ending}.gz").write_bytes(
        gzip.compress(content[:9]) + gzip.compress(content[9:])
    )
    (tmp_path / CATEGORY_NAMES.file_ending).write_bytes(
        content.replace(b",b,a", b",d,c")
    )
    headers = {CATEGORY_NAMES.name: header} if fixed else {}
    for suffix, row in {".gz": ("a", "b"), "": ("c", "d")}.items():
        landing = LandingFolder(
            spark, str(tmp_path), multiline, headers=headers, codec_suffix=suffix
        )
        assert_rows(landing.rows(CATEGORY_NAMES).select(*CATEGORY_NAMES.columns), [row])


def test_partition_values_override_file_name_and_timestamp(spark, tmp_path):
    write_csv(
        tmp_path,
        "landed=1000001/origin=old%252Fshop%25201.csv/0_orders_dataset.csv",
        ORDERS,
        [order("a")],
    )
    df = PartitionedLandingFolder(spark, str(tmp_path)).rows(ORDERS)
    assert_rows(
        df.drop(*ORDERS.columns), [("old/shop 1.csv", at("1970-01-01 00:00:01.000001"))]
    )


def test_fixed_header_mismatch_fails_read(spark, tmp_path):
    (tmp_path / CATEGORY_NAMES.file_ending).write_text(
        "translated_name,product_category_name\nb,a\n"
    )
    landing = LandingFolder(
        spark, str(tmp_path), headers={"category_names": CATEGORY_NAMES.columns}
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        landing.rows(CATEGORY_NAMES).collect()


@pytest.mark.parametrize("multiline", [True, False])
def test_resolves_headers_per_file_and_preserves_undeclared_columns(
    spark, tmp_path, multiline
):
    long_name = "n" * 20_000
    files = {
        "plain": ("product_category_name,translated_name\na,b\n", [("a", "b", None)]),
        "turned [1]{*}": (
            "\n \n\r\ntranslated_name,product_category_name\nb,a",
            [("a", "b", None)],
        ),
        "wider": (
            'product_category_name,"x,y",X.y,,X.y\na,1,,3,4\n',
            [("a", None, {"x,y": "1", "X.y": None})],
        ),
        "renamed": (
            f"Translated_Name,{long_name}\nb,c\n",
            [(None, None, {"Translated_Name": "b", long_name: "c"})],
        ),
        "header only": ("note", []),
        "blank": ("\r\n", []),
    }
    landing = LandingFolder(spark, str(tmp_path), multiline)
    bronze = BronzeStream(spark, tmp_path / "a", CATEGORY_NAMES)
    for names in (list(files)[:2], list(files)[2:]):
        for name in names:
            (tmp_path / f"{name}_{CATEGORY_NAMES.file_ending}").write_text(
                files[name][0]
            )
        bronze.ingest(landing)
    batch = BatchBranch(spark, tmp_path / "b")
    batch.ingest(landing, [CATEGORY_NAMES])

    for bronze_df in (bronze.read(), batch.bronze(CATEGORY_NAMES)):
        rows = (
            bronze_df.select(*CATEGORY_NAMES.columns, UNDECLARED)
            .orderBy(SOURCE_FILE)
            .collect()
        )
        assert list(map(tuple, rows)) == [
            row for name in sorted(files) for row in files[name][1]
        ]


@pytest.mark.parametrize(
    ("header", "expected"),
    [
        (["name.en", "product_category_name"], ("a", None)),
        (
            {
                "name.en": "translated_name",
                "product_category_name": "product_category_name",
            },
            ("a", "x"),
        ),
    ],
    ids=["listed", "renamed"],
)
def test_matches_declared_header_by_column_name(spark, tmp_path, header, expected):
    (tmp_path / CATEGORY_NAMES.file_ending).write_text(
        "name.en,product_category_name\nx,a\n"
    )
    landing = LandingFolder(spark, str(tmp_path), headers={"category_names": header})
    assert_rows(
        landing.rows(CATEGORY_NAMES).select(*CATEGORY_NAMES.columns), [expected]
    )


def test_file_stream_ingests_only_matching_files_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    write_csv(landing_dir, "a_orders_dataset.csv", ORDERS, [order("a"), order("a")])
    write_csv(
        landing_dir, "a_order_items_dataset.csv", ORDER_ITEMS, [{"order_id": "item"}]
    )
    write_csv(landing_dir, "b_orders_dataset.csv.tmp", ORDERS, [order("unfinished")])
    write_csv(landing_dir, "C_ORDERS_DATASET.CSV", ORDERS, [order("shouted")])
    landing = LandingFolder(spark, str(landing_dir), max_files_per_batch=1)
    bronze = BronzeStream(spark, tmp_path, ORDERS)
    assert bronze.ingest(landing) == {"file": 2}

    write_csv(
        landing_dir,
        "old/b_orders_dataset.csv",
        ORDERS,
        [order("b")],
        landed=at("2020-01-01"),
    )
    write_csv(landing_dir, "c_orders_dataset.csv", ORDERS, [{}])
    assert [bronze.ingest(landing), bronze.ingest(landing)] == [
        {"file": 2},
        {"file": 0},
    ]
    assert_rows(
        bronze.read().select("order_id", SOURCE_FILE),
        [
            *[("a", "a_orders_dataset.csv")] * 2,
            ("b", "old/b_orders_dataset.csv"),
            (None, "c_orders_dataset.csv"),
        ],
    )


def test_ingest_recovers_from_failed_file_move_without_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    for order_id in "abc":
        archive = Archive(
            spark,
            write_archive(tmp_path / "archive", raw_orders=[record(**order(order_id))]),
        )
    bronze = BronzeStream(spark, tmp_path / "bronze", ORDERS)
    original_names = Folder.names

    def fail_after_first_part_file(folder: Folder):
        for name in original_names(folder):
            yield name
            if name.startswith("part-"):
                raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(Folder, "names", fail_after_first_part_file)
        bronze.ingest(archive)
    assert bronze.read().count() < 3
    bronze.ingest(archive)
    assert_rows(bronze.read().select("order_id"), zip("abc"))


def test_reads_partitioned_archive_table(spark, tmp_path):
    flat = Archive(
        spark,
        write_archive(
            tmp_path / "flat",
            order_events=[make_message(7, "2024-07-01", b"{}", partition=2)],
        ),
    )
    partitioned = Archive(spark, str(tmp_path / "partitioned"))
    spark.read.parquet(flat.path(MESSAGES)).write.partitionBy("kafka_offset").parquet(
        partitioned.path(MESSAGES)
    )
    assert_rows(partitioned.messages(), [(b"{}", at("2024-07-01"), 7, 2)])


def test_topic_settings_map_to_kafka_reader_options(tmp_path):
    assert TopicSettings("broker:9092", "orders").reader_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "orders",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxRecordsPerPartition": "1000000",
    }
    path = tmp_path / "topic.json"
    credentials = {"username": "someone", "password": 'not"a\\secret'}
    path.write_text(
        json.dumps(
            {
                "brokers": "b",
                "topic": "t",
                "options": {"failOnDataLoss": "true"},
                **credentials,
            }
        )
    )
    topic = TopicSettings.from_file(path)
    options = topic.reader_options()
    assert options["kafka.sasl.jaas.config"].endswith(
        'required username="someone" password="not\\"a\\\\secret";'
    )
    assert (options["kafka.security.protocol"], options["failOnDataLoss"]) == (
        "SASL_SSL",
        "true",
    )
    assert "secret" not in repr(topic)
    with pytest.raises(ValueError, match="both"):
        TopicSettings("b", "t", username="someone")


def test_parses_kafka_records_into_orders(spark):
    schema = """key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,
        timestampType int"""
    payload = b'{"order_id": "a", "order_status": " New "}'
    sent_at = at("2024-07-01")
    orders_df = unpack_orders(
        from_kafka_records(
            make_df(spark, [(None, payload, "t", 3, 2**40, sent_at, 0)], schema)
        )
    )
    assert_rows(
        orders_df,
        [
            (
                "a",
                None,
                " New ",
                None,
                None,
                None,
                None,
                None,
                payload,
                sent_at,
                2**40,
                3,
            )
        ],
    )


def test_field_profile_counts_duplicate_json_keys_once(spark, tmp_path):
    events = [
        make_message(0, "2024-07-01", b'{"a": 1, "\\u0061": 2, "b": {"c": 1, "c": 2}}')
    ]
    profile_df = profile_fields(
        Archive(spark, write_archive(tmp_path, order_events=events)).messages()
    )
    assert_rows(
        profile_df.select("field_name", "json_type", "message_count"),
        [("a", "number", 1), ("b", "object", 1)],
    )
