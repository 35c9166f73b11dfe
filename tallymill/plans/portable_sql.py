"""Reference implementations of the queries in DuckDB SQL.

Each lives in a ``sql`` folder next to its query's code. They are deliberately naive and not written
to scale, so they serve as both documentation and an independent check of the Spark plans.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def sql_files() -> dict[str, Path]:
    """Return the path of every SQL file, keyed by statement name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parents[1].rglob("sql/*.sql"))
    }


def duckdb_sql(name: str) -> str:
    """Return the named statement, ready to run against views named after the input tables.

    A ``-- uses: a, b`` line includes the statements ``a`` and ``b`` as CTEs with those names.
    """
    sql = sql_files()[name].read_text(encoding="utf-8")
    dependencies = [
        dependency.strip()
        for line in sql.splitlines()
        if line.startswith(_USES_DIRECTIVE)
        for dependency in line.removeprefix(_USES_DIRECTIVE).split(",")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{dependency} AS MATERIALIZED (\n{duckdb_sql(dependency)})"
        for dependency in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
