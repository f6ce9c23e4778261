"""Reference SQL definitions of the job outputs, used as documentation and in tests.

Each package stores them in its ``sql`` directory, one file per result. They are DuckDB queries over views
named after the source tables, written for clarity rather than scale. A file can declare dependencies on
other definitions with a ``-- uses: first, second`` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def list_definition_names() -> list[str]:
    """Return the sorted names of all results that have a SQL definition."""
    return sorted(_read_sql_files())


def build_sql_definition(name: str) -> str:
    """Build a self-contained query for the result ``name``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_read_sql_files()[cte]})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    deps = [
        dep
        for line in re.findall(r"(?m)^-- uses: (.+)$", _read_sql_files()[name])
        for dep in line.split(", ")
    ]
    return [resolved for dep in deps for resolved in _resolve_dependencies(dep)] + [
        name
    ]


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
