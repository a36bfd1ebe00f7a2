"""Compact binary encoding of IDs to reduce shuffle size.

Spark's shuffle codec cannot compress random hex digits, so a 32-character lowercase hex ID is packed into
16 bytes. Any other ID keeps its original bytes, plus a padding byte if it is 16 bytes or longer. The encoding
is reversible and preserves equality, but not sort order.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_PACK_SQL = r"""CASE WHEN {id} RLIKE r'\A[0-9a-f]{{32}}\z' THEN unhex({id})
    WHEN octet_length({id}) < 16 THEN binary({id}) ELSE concat(binary({id}), X'00') END"""
_UNPACK_SQL = """CASE WHEN length({id}) = 16 THEN lower(hex({id}))
    WHEN length({id}) < 16 THEN string({id}) ELSE string(substr({id}, 1, length({id}) - 1)) END"""


def _make_id_transform(
    sql_template: str, id_columns: Collection[str]
) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.withColumns(
        {
            c: expr(sql_template.format(id=f"`{c}`"))
            for c in df.columns
            if c in id_columns
        }
    )


def make_id_packer(*id_columns: str) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that packs the given string ID columns, skipping any missing from the DataFrame."""
    return _make_id_transform(_PACK_SQL, id_columns)


def make_id_unpacker(*id_columns: str) -> Callable[[DataFrame], DataFrame]:
    """Return the inverse of the ``make_id_packer`` transform."""
    return _make_id_transform(_UNPACK_SQL, id_columns)
