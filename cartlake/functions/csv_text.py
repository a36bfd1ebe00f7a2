"""Parse CSV content stored in a string column, where each file may have a different schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    trim,
    when,
)

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def records(text: Column) -> Column:
    """Split file content into lines, dropping any leading byte order mark and blank lines."""
    lines = split(regexp_replace(text, r"\A\x{FEFF}", ""), r"\r?\n")
    return F.filter(lines, lambda line: trim(line) != "")


def split_raw_fields(record: Column) -> Column:
    """Split a CSV record into fields, preserving their quotes."""
    return regexp_extract_all(
        concat(record, lit(",")), lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*),"), 1
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape doubled quotes."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)
