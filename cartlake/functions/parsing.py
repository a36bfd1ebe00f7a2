"""Strict parsers that convert raw strings to numbers and timestamps, returning null for invalid input.

Spark's casts accept values that are invalid in an export (``NaN``, ``1d``, a bare year, tab
padding), so each parser validates the format first. Leading and trailing spaces are ignored.
Parsers never raise, and results are independent of the session time zone and ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import trim, when

from cartlake.functions.sql_text import from_sql

_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_MIDNIGHT_TEMPLATE = "0000-00-00 00:00:00"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def to_integer(raw: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    trimmed = trim(raw)
    return when(_full_match(trimmed, _INTEGER_PATTERN), trimmed.try_cast("int"))


def to_number(raw: Column) -> Column:
    """Parse a finite decimal number as a double."""
    trimmed = trim(raw)
    number = trimmed.try_cast("double")
    return when(
        _full_match(trimmed, _DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
    )


@from_sql
def to_instant(raw: str) -> str:
    """Parse the named column as an ISO date or timestamp (space or ``T`` separator), defaulting to UTC."""
    trimmed = f"trim({raw})"
    # Spark only parses a time zone after the seconds field, so pad shorter values first.
    with_utc_suffix = (
        f"concat({trimmed}, substr('{_MIDNIGHT_TEMPLATE}', length({trimmed}) + 1), 'Z')"
    )
    zoned_timestamp = rf"regexp_replace({trimmed}, r'\A.{{16}}(?!:)', '$0:00')"
    # A time zone lookup doubles the cost of the cast; the optimizer eliminates it in UTC sessions.
    naive_timestamp = (
        f"if(current_timezone() IN ('UTC', 'Etc/UTC'), {raw}, {with_utc_suffix})"
    )
    return rf"""try_cast(CASE
        WHEN {raw} RLIKE r'\A *{_DATE_PATTERN}(?:{_TIME_PATTERN})? *\z' THEN {naive_timestamp}
        WHEN {trimmed} RLIKE r'\A{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z' THEN {zoned_timestamp} END AS timestamp)"""
