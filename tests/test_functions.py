"""Tests for column expressions on hand-picked values. Email addresses and corrupt payloads are synthetic."""

import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, transform
from pyspark.sql.types import StructType

from cartlake.functions.csv_text import split_raw_fields, records, unquote
from cartlake.functions.money import (
    round_total,
    rounded_mean,
    rounded_sum,
    subtotal,
    to_cents,
    sum_subtotals,
    total_to_double,
)
from cartlake.functions.parsing import to_instant, to_integer, to_number
from cartlake.functions.payloads import member_types, parse_members, parse_object
from cartlake.functions.text import is_valid_email, normal_email, normal_status
from cartlake.functions.times import period_index, utc_date, utc_month
from tests.support import assert_rows, at, make_df, collect_rows


def assert_expression_results(
    spark, expression, expected: dict, input_type: str = "string"
) -> None:
    input_df = make_df(spark, [(value,) for value in expected], f"value {input_type}")
    assert (
        dict(collect_rows(input_df.select("value", expression(col("value")))))
        == expected
    )


def test_to_integer_accepts_only_sign_and_digits_within_32_bits(spark):
    valid = {
        "01037": 1037,
        " 7 ": 7,
        "+7": 7,
        "-2147483648": -(2**31),
        "000000000000012": 12,
    }
    invalid = [
        "2147483648",
        "1.9",
        "1.0",
        "1e2",
        "x",
        "",
        " ",
        "7\t",
        "7\n",
        "1 2",
        "\u0667",
        None,
    ]
    assert_expression_results(spark, to_integer, valid | dict.fromkeys(invalid))


def test_to_number_accepts_only_finite_decimals(spark):
    valid = {
        "12.50": 12.5,
        " -3 ": -3.0,
        ".5": 0.5,
        "5.": 5.0,
        "+1E2": 100.0,
        "9" * 40: 1e40,
    }
    invalid = [
        "12,50",
        "$9.90",
        "NaN",
        "Infinity",
        "1e999",
        "9" * 400,
        "5d",
        "5f",
        "0x1p3",
        "3\t",
        ".",
        "",
        None,
    ]
    assert_expression_results(spark, to_number, valid | dict.fromkeys(invalid))


@pytest.mark.parametrize("session_zone", ["UTC", "America/Los_Angeles"])
def test_to_instant_parses_iso_timestamps_and_defaults_to_utc(
    spark, settings, session_zone
):
    settings({"spark.sql.session.timeZone": session_zone})
    valid = {
        "2024-03-10 02:30:00": at("2024-03-10 02:30"),
        " 2024-03-05T14:07:09 ": at("2024-03-05 14:07:09"),
        "2024-03-05": at("2024-03-05"),
        "2024-03-05 14:07": at("2024-03-05 14:07"),
        "2024-03-05T14:07Z": at("2024-03-05 14:07"),
        "2024-03-05 14:07:09.1234567": at("2024-03-05 14:07:09.123456"),
        "2024-03-05T00:30:00+02:00": at("2024-03-04 22:30"),
        "2024-03-05 14:07-0330": at("2024-03-05 17:37"),
        "2024-03-05 14:07:00+02": at("2024-03-05 12:07"),
        "1500-01-01": at("1500-01-01"),
    }
    invalid = [
        *(
            "2024-02-30 10:00:00",
            "2024-03-05 25:00:00",
            "05/03/2024 14:07",
            "0000-00-00 00:00:00",
            "2024-3-5",
        ),
        *(
            "2024",
            "2024-03",
            "14:07:09",
            "1709647629",
            "2024-03-05\t",
            "2024-03-05\n",
            "now",
            "n/a",
            "",
            None,
        ),
    ]
    assert_expression_results(
        spark, lambda _: to_instant("value"), valid | dict.fromkeys(invalid)
    )


def test_date_functions_use_utc(spark):
    month_end = at("2024-02-29 23:59:59.999999")
    midnight = at("2024-03-01")
    pre_epoch = at("1969-12-31 23:00")
    dates = {
        month_end: date(2024, 2, 29),
        midnight: date(2024, 3, 1),
        pre_epoch: date(1969, 12, 31),
        None: None,
    }
    assert_expression_results(spark, utc_date, dates, "timestamp")
    assert_expression_results(
        spark,
        utc_month,
        {month_end: date(2024, 2, 1), midnight: date(2024, 3, 1)},
        "timestamp",
    )
    assert_expression_results(
        spark,
        lambda value: period_index(value, timedelta(hours=2)),
        {pre_epoch: -1},
        "timestamp",
    )


def test_email_pattern_allows_only_one_trailing_line_feed(spark):
    valid = ["a@b.co", "a@b.co\n", "A.b_%+-9@Sub-1.Example.COM"]
    invalid = [
        "a@b.co\r",
        "a@b.co\r\n",
        "a@b.co\n\n",
        "a@b.co\u2028",
        " a@b.co",
        "a@b",
        "x@y.z1",
        "é@b.co",
        "",
        None,
    ]
    assert_expression_results(
        spark,
        is_valid_email,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_email_and_status_normalization(spark):
    assert_expression_results(
        spark,
        normal_email,
        {"\t A@B.co\r\n": "a@b.co", "\u212a@b.co": None, "a@b": None, None: None},
    )
    statuses = {" Delivered ": "delivered", "SHIPPED\t": "shipped\t", None: None}
    assert_expression_results(spark, lambda _: normal_status("value"), statuses)


def test_payload_must_be_exactly_one_json_object(spark):
    valid = {
        b' {"b": true, "A": "other", "a": " \\u00e9 "}\n': {"a": " é ", "b": "true"},
        b'{"a": 17, "b": "", "c": {"a": "nested"}}': {"a": "17", "b": ""},
        b'{"a": null}': {"a": None, "b": None},
    }
    invalid = [
        *(
            b'{"a": "x"} tail',
            b'{"a": "x"}{"a": "y"}',
            b'{"a": "x"},{"a": "y"}',
            b'{"a": "x"}]',
            b'{"a": "x", "b":',
        ),
        *(
            b'[{"a": "x"}]',
            b"{'a': 'x'}",
            b'{"a": NaN}',
            b'{"a": "\xff"}',
            b"null",
            b'"a"',
            b"",
            None,
        ),
        *(
            b'{"a": "x"},null]',
            b'{"a": "x"}]}',
            b'{"a": "x\n, "b": 17}',
            b'{"a": "\\u0e9", "b": true}',
            b"[]",
        ),
        *(
            b'{"a": "x"}],"z":[1',
            b'{"a": "x"}],"complete":true} junk',
            b'{"a": "x"},{"a": "y"}]}',
            b'{"a": "x"},',
        ),
        *(
            b'{}],"values":[{"a": "x"}',
            b'{"a": "x"},{"b":[1',
            b'{"a": "x"},{"a": "y"}],"z":[1',
        ),
    ]
    schema = StructType.fromDDL("a string, b string")
    assert_expression_results(
        spark,
        lambda _: parse_object("value", schema),
        valid | dict.fromkeys(invalid),
        "binary",
    )
    assert_expression_results(
        spark, lambda _: parse_members("value"), dict.fromkeys(invalid), "binary"
    )


def test_member_types_distinguishes_quoted_values_from_other_json_types(spark):
    payload = b'{"a": "1", "b": 1, "c": "true", "d": false, "e": "{\\"", "f": {"g": 1}, "h": [], "i": null, "j": "%s"}'
    types = [
        "string",
        "number",
        "string",
        "boolean",
        "string",
        "object",
        "array",
        "null",
        "string",
    ]
    assert_expression_results(
        spark, member_types, {payload % (b'x\\"' * 50_000): types}, "binary"
    )


def test_csv_text_splits_into_records_and_fields(spark):
    assert_expression_results(
        spark,
        records,
        {"\ufeffa\r\n\r\n  \nb\r\r\n\t\nc": ["a", "b\r", "\t", "c"], "": []},
    )
    long_text = 'x"' * 50_000
    lines = {
        'a,"b,""c""","",, d ,': ["a", 'b,"c"', "", "", " d ", ""],
        '"' + long_text.replace('"', '""') + '",z': [long_text, "z"],
    }
    assert_expression_results(
        spark, lambda line: transform(split_raw_fields(line), unquote), lines
    )


def test_money_is_summed_and_rounded_as_decimals(spark):
    groups = {
        "tenths": [0.1, 0.2],
        "half": [1.005],
        "mean": [0.01] * 3 + [0.02] * 3,
        "gap": [1.0, None],
    }
    groups |= {"none": [None], "negative": [-1.005], "huge": [1e30, 1e30]}
    amounts = make_df(
        spark,
        [(name, x) for name, values in groups.items() for x in values],
        "name string, x double",
    )
    totals = amounts.groupBy("name").agg(
        total_to_double(subtotal("x")), rounded_sum("x"), rounded_mean("x")
    )
    assert set(collect_rows(totals)) == {
        ("tenths", 0.3, 0.3, 0.15),
        ("half", 1.005, 1.01, 1.01),
        ("mean", 0.09, 0.09, 0.02),
        ("gap", 1.0, 1.0, 0.5),
        ("none", None, None, None),
        ("negative", -1.005, -1.01, -1.01),
        ("huge", 2e30, 2e30, 1e30),
    }


def test_money_aggregates_match_decimal_arithmetic_after_repartition(spark):
    rng = random.Random(4)
    groups = [
        [
            Decimal(rng.randint(-(10**7), 10**8)).scaleb(-rng.choice([2, 3, 3, 11]))
            for _ in range(size)
        ]
        for size in rng.choices([1, 2, 40], k=600)
    ]

    def round_half_up(amount: Decimal) -> float:
        return float(amount.quantize(Decimal("0.01"), ROUND_HALF_UP))

    amounts = make_df(
        spark,
        [(n, float(x)) for n, group in enumerate(groups) for x in group],
        "n int, x double",
    )
    totals = (
        amounts.repartition(7)
        .groupBy("n")
        .agg(total_to_double(subtotal("x")), rounded_sum("x"), rounded_mean("x"))
    )
    expected = {
        (n, float(sum(x)), round_half_up(sum(x)), round_half_up(sum(x) / len(x)))
        for n, x in enumerate(groups)
    }
    assert set(collect_rows(totals)) == expected


def test_money_is_rounded_only_once_when_summing_subtotals(spark):
    rows = [
        (1, 1, 1.004999999),
        (2, 1, 9e12),
        (2, 1, 0.002499999999),
        (2, 2, 0.0025),
        (3, 1, 1e17),
        (3, 2, 32.0),
    ]
    subtotals = (
        make_df(spark, rows, "n int, part int, x double")
        .groupBy("n", "part")
        .agg(subtotal("x").alias("x"))
    )
    assert set(
        collect_rows(subtotals.groupBy("n").agg(round_total(sum_subtotals("x"))))
    ) == {(1, 1.0), (2, 9e12), (3, 1e17 + 32)}


def test_to_cents_rounds_half_up_and_raises_on_overflow(spark):
    amounts = make_df(
        spark, zip([19.99, 1.005, -2.675, 0.004, 1.004999999, 9e16, None]), "x double"
    )
    assert_rows(
        amounts.select(to_cents("x")), zip([1999, 101, -268, 0, 100, 9 * 10**18, None])
    )
    with pytest.raises(Exception, match="x 1.0E17 is too large to be counted in cents"):
        make_df(spark, [(1e17,)], "x double").select(to_cents("x")).collect()
