"""String helpers and default labels for the warehouse."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, collate, concat, lit, lower, upper

UNKNOWN = "Unknown"
NOT_AVAILABLE = "N/A"


def coalesce_label(text: Column | str, label: str) -> Column:
    """Replace nulls in ``text`` with ``label``."""
    return coalesce(text, lit(label))


def unicode_upper(text: Column | str) -> Column:
    """Convert to uppercase using Unicode rules. Plain ``upper`` depends on the executor's JVM locale."""
    return upper(collate(text, "UNICODE")).cast("string")


def unicode_lower(text: Column | str) -> Column:
    """Convert to lowercase using Unicode rules, regardless of the executor's JVM locale."""
    return lower(collate(text, "UNICODE")).cast("string")


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join first and last name with a space. Nulls are treated as empty strings, and the space is always kept."""
    return concat(
        coalesce_label(first_name, ""), lit(" "), coalesce_label(last_name, "")
    )
