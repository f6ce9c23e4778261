"""Column definitions with types and constraints, used to declare the source tables and the star schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, length, lit

ID_DIGITS = 10


@dataclass(frozen=True)
class Field:
    """A column definition. ``size`` is the maximum string length or number of integer digits."""

    name: str
    type: str
    size: int | None = None
    required: bool = True
    unique: bool = False
    allowed: tuple[str, ...] = ()
    bounds: tuple[int, int] | None = None
    parent: str | None = None

    @property
    def has_domain(self) -> bool:
        return bool(self.allowed or self.bounds)

    def is_oversize(self) -> Column:
        """Return a predicate for values that exceed the declared size. Nulls are not flagged."""
        value = col(self.name)
        if self.size is None:
            return lit(False)
        if self.type == "string":
            return value.isNotNull() & (length(value) > self.size)
        max_value = 10**self.size - 1
        return value.isNotNull() & ~value.between(-max_value, max_value)

    def is_outside_domain(self) -> Column:
        """Return a predicate for values outside the allowed range or set. Nulls are not flagged."""
        value = col(self.name)
        if not self.has_domain:
            return lit(False)
        in_domain = (
            value.between(*self.bounds) if self.bounds else value.isin(*self.allowed)
        )
        return value.isNotNull() & ~in_domain


def identifier(name: str, **constraints) -> Field:
    """Define a source id or key column."""
    return Field(name, "bigint", ID_DIGITS, **constraints)


def text(name: str, size: int, **constraints) -> Field:
    """Define a string column of up to ``size`` characters."""
    return Field(name, "string", size, **constraints)


def price(name: str) -> Field:
    """Define a decimal column for a single monetary amount."""
    return Field(name, "decimal(10,2)")


def flag(name: str) -> Field:
    """Define a Y/N flag column."""
    return text(name, 1, allowed=("Y", "N"))
