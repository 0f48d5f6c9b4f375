"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each package keeps them in its ``sql`` folder. They favor clarity over performance, and the tests
compare the Spark queries against them. A ``$name`` placeholder expands to the statement of that
name as a subquery.
"""

from pathlib import Path
from string import Template


def statement(name: str) -> str:
    """Return the named SQL statement with its dependencies recursively inlined."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    subqueries = {
        identifier: f"({statement(identifier)})"
        for identifier in template.get_identifiers()
    }
    return template.substitute(subqueries)


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_find_sql_files())


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
