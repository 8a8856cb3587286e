"""Reference SQL definitions of job outputs.

Each package stores them in ``sql/<result>.sql``. They use DuckDB's dialect and are not optimized
for scale. They specify exactly what a job returns, and the tests compare every job with its
definition. ``{{name}}`` includes another definition, and ``{{declared_columns}}`` includes the
dataset schemas.
"""

import re
from functools import cache
from pathlib import Path

from gatherlake.sources.schemas import DATASET_SCHEMAS, get_max_length

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_definitions() -> list[str]:
    """Return the sorted names of the available SQL definitions."""
    return sorted(_files())


def load_definition(name: str) -> str:
    """Load a definition as a single SELECT statement over views named after the raw tables."""
    if name == "declared_columns":
        return _declared_columns_sql()
    return expand_includes(_files()[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the definition it references."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"\n{load_definition(match[1])}\n", sql
    ).strip()


def _declared_columns_sql() -> str:
    rows = ", ".join(
        f"('{dataset}', {position}, '{field.name}', '{field.dataType.simpleString()}',"
        f" {get_max_length(field) or 'NULL'})"
        for dataset, schema in DATASET_SCHEMAS.items()
        for position, field in enumerate(schema, start=1)
    )
    return (
        f"FROM (VALUES {rows}) declared(dataset, place, column_name, kind, max_length)"
    )
