"""Parse message payloads, each expected to contain exactly one UTF-8 JSON object."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import from_json, map_values, regexp_replace, transform, when
from pyspark.sql.types import MapType, StringType, StructType

from cartlake.functions.sql_text import from_sql

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"
_MEMBERS_SCHEMA = MapType(StringType(), StringType())
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Randomly generated per application so that it cannot collide with payload content.
_SENTINEL = f"s{uuid4().hex[:16]}"


@from_sql
def parse_object(payload: str, schema: StructType | MapType) -> str:
    """Parse the named column as a JSON object with values read as strings, or null if it is not a valid object.

    By default, Spark's parser accepts trailing content and returns partial results for malformed objects. To
    reject these, the payload is wrapped in a two-element array whose second element holds a sentinel. A payload
    that closes the array early loses the sentinel, and cannot reopen the array because its key is also the sentinel.

    The result is a generator expression that emits one row per input row. This blocks predicate pushdown, which
    would otherwise reparse the payload for each downstream filter.
    """
    sentinel_field = schema.names[0] if isinstance(schema, StructType) else "seal"
    prefix = f'{{"{_SENTINEL}":['
    suffix = f',{{"{sentinel_field}":"{_SENTINEL}"}}]}}'
    wrapped_json = (
        f"concat('{prefix}', try_validate_utf8(string({payload})), '{suffix}')"
    )
    parsed = f"from_json({wrapped_json}, '{_SENTINEL} array<{schema.simpleString()}>, corrupt string', {_STRICT_JSON_OPTIONS})"
    elements = f"envelope.{_SENTINEL}"
    is_valid = f"envelope.corrupt IS NULL AND size({elements}) = 2 AND get({elements}, 1)['{sentinel_field}'] = '{_SENTINEL}'"
    return f"explode(transform(array({parsed}), envelope -> if({is_valid}, get({elements}, 0), NULL)))"


def parse_members(payload: str) -> Column:
    """Parse a payload with ``parse_object``, returning its top-level members as a string-to-string map."""
    return parse_object(payload, _MEMBERS_SCHEMA)


def member_types(payload: Column) -> Column:
    """Return the JSON type of each top-level member of a valid object, in document order."""
    # Once all strings are emptied, each value's type can be inferred from its first character.
    masked_json = regexp_replace(payload.cast("string"), _JSON_STRING_PATTERN, '""')
    return transform(
        map_values(from_json(masked_json, _MEMBERS_SCHEMA)),
        lambda value: when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number"),
    )
