"""Reference SQL implementations of the queries, for DuckDB.

Each package has one ``sql/<query>.sql`` per query. The files favor clarity over performance, and
the tests validate the Spark results against them. They read the raw feeds as ``raw_<feed>``,
reference each other by name, and assume the UTC time zone.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

SQL_QUERY_NAMES = frozenset(_SQL_FILES)


def get_query_sql(name: str) -> str:
    """Return a query's SQL as a single statement over the raw tables."""
    return prepend_query_ctes(_SQL_FILES[name].read_text())


def prepend_query_ctes(statement: str) -> str:
    """Prepend a CTE for each query that the statement depends on, in dependency order."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in _SQL_FILES and name not in dependencies:
                dependency_sql = _SQL_FILES[name].read_text()
                collect_dependencies(dependency_sql)
                dependencies[name] = dependency_sql

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"
