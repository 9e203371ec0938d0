"""Reference SQL definitions of the queries.

A ``.sql`` file next to a query defines its expected result in DuckDB's dialect, written for
clarity rather than scale. The tests compare each query with its definition.
A ``{{name}}`` placeholder expands to the named definition as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    return name in _find_sql_files()


def load_definition(name: str) -> str:
    """Return the fully expanded SQL of the definition called ``name``."""
    return expand_definitions(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_definitions(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder in ``sql`` with its definition."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_definition(match[1])})", sql
    )
