"""Reference SQL definitions of the query results.

The ``sql`` directory next to a query contains a file of the same name, written for DuckDB against views named after
the tables. These files favour readability over scalability and are independent of the Spark code, so the tests compare
the two. A file can include another as a subquery by writing its name in double braces.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("**/sql/*.sql"))
}


def list_sql_definitions() -> list[str]:
    """Return the names of all queries that have a SQL definition."""
    return list(_SQL_FILES)


def get_sql_definition(name: str) -> str:
    """Return a query's SQL, with referenced definitions recursively inlined as subqueries."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{get_sql_definition(match[1])})", sql
    )
