"""Reference DuckDB SQL for each exact query, used to validate the results of the Spark jobs.

Each statement is a ``sql/<name>.sql`` file in its query's package and reads from views named after
the archive tables. A statement may select from another by name, and may use the macros below.
"""

import re
from functools import cache
from pathlib import Path

_TIME = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?"
_MACROS = {
    "as_integer": r"CASE WHEN regexp_full_match(@, ' *[+-]?\d+ *') THEN try_cast(@ AS INTEGER) END",
    "as_number": r"""CASE WHEN regexp_full_match(@, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(@ AS DOUBLE)) THEN try_cast(@ AS DOUBLE) END""",
    "as_instant": rf"""CASE WHEN trim(@, ' ') LIKE '0000%' THEN NULL
        WHEN regexp_full_match(@, ' *(\d{{4}}-\d\d-\d\d|{_TIME}) *') THEN try_cast(trim(@, ' ') AS TIMESTAMP)
        WHEN regexp_full_match(@, ' *{_TIME}(Z|[+-]\d\d(:?\d\d)?) *') THEN make_timestamp(epoch_us(
            try_cast(regexp_replace(trim(@, ' '), '^(.{{16}})([Z+-])', '\1:00\2') AS TIMESTAMPTZ))) END""",
    "in_utc": "make_timestamp(epoch_us(@))",
    "month_of": "date_trunc('month', @)::DATE",
    "cents": "round(@::VARCHAR::DECIMAL(30, 10) * 100)::BIGINT",
    "money_sum": "round(sum(@::VARCHAR::DECIMAL(30, 10)), 2)::DOUBLE",
}
_MACRO_PATTERN = re.compile(rf"\b({'|'.join(_MACROS)})\(([\w.]+)\)")
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_sql_sources() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def expand(sql: str) -> str:
    """Build a self-contained statement by inlining referenced statements as CTEs and expanding macros."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in _RELATION_PATTERN.findall(query):
            if name in _load_sql_sources() and name not in dependencies:
                collect_dependencies(_load_sql_sources()[name])
                dependencies[name] = _load_sql_sources()[name]

    collect_dependencies(sql)
    if dependencies:
        ctes = ",\n".join(
            f"{name} AS (\n{query})" for name, query in dependencies.items()
        )
        sql = f"WITH {ctes}\nSELECT * FROM (\n{sql})"
    return _MACRO_PATTERN.sub(
        lambda match: f"({_MACROS[match[1]].replace('@', match[2])})", sql
    )


def statement(name: str) -> str:
    """Return the fully expanded SQL for the named statement."""
    return expand(_load_sql_sources()[name])


def names() -> set[str]:
    """Return the names of all statements."""
    return set(_load_sql_sources())
