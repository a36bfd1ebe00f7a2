"""Validation and normalization of string columns."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, translate, when

from cartlake.functions.sql_text import from_sql

# Matches a well-formed email address. Allows one trailing line feed, but no other line separator.
EMAIL_PATTERN = r"\A[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?\z"


def is_valid_email(address: Column) -> Column:
    """Check whether the full, untrimmed email address is well formed. Return false for null."""
    return coalesce(address.rlike(EMAIL_PATTERN), lit(False))


def normal_email(address: Column) -> Column:
    """Trim an email address and lowercase its ASCII letters. Return null if the trimmed address is invalid."""
    trimmed = btrim(address, lit(" \t\r\n"))
    return when(
        is_valid_email(trimmed), translate(trimmed, ascii_uppercase, ascii_lowercase)
    )


@from_sql
def normal_status(status: str) -> str:
    """Trim and lowercase the order status in the named column."""
    return f"lower(trim({status}))"
