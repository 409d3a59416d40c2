"""Reference SQL implementations of the queries, in DuckDB's dialect.

They define each query's expected result as simply as possible, without regard for scale, and the tests
compare the Spark jobs against them. Each is stored in a `sql/` directory next to its query. A `${name}`
placeholder expands to the statement in `name.sql` as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a SQL statement called `name` exists."""
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Load the SELECT called `name` with its placeholders expanded. It expects the input tables as views."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)
