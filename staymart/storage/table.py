"""Schema, key and partition definitions for stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import expr

from staymart.fields import Field

IDS_PER_RUN = 1 << 20
SHARDS = 256


def to_schema_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class Partition:
    """A partition column ``name``, derived from a low-cardinality integer SQL expression."""

    name: str
    expression: str

    @classmethod
    def by_day(cls, date_expr: str) -> Partition:
        """Partition by days since the Unix epoch. A store may group several days into one partition."""
        return cls("days", f"int(unix_date(date({date_expr})) div {{days_per_folder}})")

    @classmethod
    def by_id(cls, id_col: str) -> Partition:
        """Assign contiguous ID ranges round-robin to a fixed number of shards, so recent IDs touch few shards."""
        return cls("shard", f"int(pmod({id_col} div {IDS_PER_RUN}, {SHARDS}))")

    def value(self, days_per_folder: int) -> Column:
        return expr(self.expression.format(days_per_folder=days_per_folder))


@dataclass(frozen=True)
class Table:
    """A stored table's schema, primary key and partitioning.

    ``fields`` holds the column constraints, if the table declares any.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    partition: Partition | None = None
    fields: tuple[Field, ...] = ()

    @classmethod
    def declared(
        cls,
        name: str,
        key: tuple[str, ...],
        fields: tuple[Field, ...],
        partition: Partition | None = None,
    ) -> Table:
        """Create a table definition whose schema is derived from ``fields``."""
        return cls(
            name, {field.name: field.type for field in fields}, key, partition, fields
        )

    def with_columns(self, **columns: str) -> Table:
        """Return a copy with extra stored columns, which are not visible when reading with the original definition."""
        return replace(self, columns={**self.columns, **columns})

    def types_of(self, *names: str) -> dict[str, str]:
        """Return a name-to-type mapping for the given columns."""
        return {name: self.columns[name] for name in names}
