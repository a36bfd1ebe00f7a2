"""Exact, order-independent aggregation of monetary amounts.

Amounts are stored as doubles, each representing the shortest decimal that round-trips to it. Summing doubles
directly depends on partitioning and can round a half cent either way, while casting every double to decimal is
slow. A total therefore has three fields: ``cents`` sums typical amounts as integer cents, ``vast`` sums amounts
too large for cent precision as a double, and ``rest`` sums all others as a decimal with scale 18.
"""

from collections.abc import Callable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    negative,
    raise_error,
    rint,
    struct,
    when,
    zeroifnull,
)

_FAST_PATH_LIMIT = 1e7
_DOUBLE_FALLBACK_THRESHOLD = 1e14
_CENTS_OVERFLOW_THRESHOLD = 9.2e16
_DECIMAL_TYPE = "decimal(37, 18)"

SUBTOTAL_TYPE = "struct<cents: bigint, rest: decimal(38, 18), vast: double>"


def _fast_path_cents(amount: Column) -> Column:
    cents = rint(amount * 100)
    return when(
        (cents / 100 == amount) & (F.abs(amount) < _FAST_PATH_LIMIT),
        cents.cast("bigint"),
    )


def subtotal(amount_column: str) -> Column:
    """Sum amounts exactly into a struct for ``sum_subtotals``, ``round_total`` or ``total_to_double``."""
    amount = col(amount_column)
    cents = _fast_path_cents(amount)
    needs_double = F.abs(amount) >= _DOUBLE_FALLBACK_THRESHOLD
    decimal_amount = when(cents.isNull() & ~needs_double, amount.cast(_DECIMAL_TYPE))
    return struct(
        F.sum(cents).alias("cents"),
        F.sum(decimal_amount).alias("rest"),
        F.sum(when(needs_double, amount)).alias("vast"),
    )


def _map_subtotal_fields(
    subtotal_column: str, func: Callable[[Column], Column]
) -> Column:
    return struct(
        *(
            func(col(subtotal_column)[field]).alias(field)
            for field in ("cents", "rest", "vast")
        )
    )


def sum_subtotals(subtotal_column: str, window: WindowSpec | None = None) -> Column:
    """Sum subtotals exactly, within a group or over a window."""
    return _map_subtotal_fields(
        subtotal_column,
        lambda field: F.sum(field) if window is None else F.sum(field).over(window),
    )


def negate_subtotal(subtotal_column: str) -> Column:
    """Negate every field of a subtotal."""
    return _map_subtotal_fields(subtotal_column, negative)


def _finalize_total(total: Column | str, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to a total, in decimal where possible. Return a double, or null if all amounts were null."""
    total = col(total) if isinstance(total, str) else total
    fast_path_sum = (total["cents"].cast("decimal(19, 0)") / 100).cast("decimal(19, 2)")
    decimal_sum = total["rest"].cast(_DECIMAL_TYPE)
    exact_sum = coalesce(fast_path_sum + decimal_sum, fast_path_sum, decimal_sum)
    double_sum = total["vast"]
    return coalesce(
        func(double_sum + zeroifnull(exact_sum.cast("double"))),
        func(exact_sum).cast("double"),
    )


def total_to_double(total: Column | str) -> Column:
    """Convert a total to the nearest double."""
    return _finalize_total(total, lambda value: value)


def round_total(total: Column | str) -> Column:
    """Round a total half up to two decimal places."""
    return _finalize_total(total, lambda value: F.round(value, 2))


def rounded_sum(amount_column: str) -> Column:
    """Sum amounts and round half up to two decimal places."""
    return round_total(subtotal(amount_column))


def rounded_mean(amount_column: str) -> Column:
    """Divide the sum by the row count, including null amounts, and round half up to two decimal places."""
    return _finalize_total(
        subtotal(amount_column), lambda value: F.round(value / count("*"), 2)
    )


def to_cents(amount_column: str) -> Column:
    """Convert an amount to integer cents, rounding half away from zero.

    On 64-bit overflow, fail the job with an error that includes the column name and value.
    """
    amount = col(amount_column)
    overflow_error = raise_error(
        format_string(f"{amount_column} %s is too large to be counted in cents", amount)
    )
    exact_cents = (F.round(amount.cast(_DECIMAL_TYPE), 2) * 100).cast("bigint")
    return coalesce(
        _fast_path_cents(amount),
        when(F.abs(amount) >= _CENTS_OVERFLOW_THRESHOLD, overflow_error).otherwise(
            exact_cents
        ),
    )
