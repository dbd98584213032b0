"""Loader for the DuckDB reference queries that define each job's expected output.

The queries favour clarity over performance, and the tests compare job results against them.
Each file holds one query over the input tables. It can reference other files by name, like views,
by listing them in a ``-- uses:`` directive. ``ONE AS OTHER`` substitutes one file for another.
"""

import re
from functools import cache
from pathlib import Path

USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def expected_sql(name: str) -> str:
    """Return the query in ``NAME.sql`` with its dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(entry: str) -> None:
        query_name, _, alias = entry.partition(" AS ")
        if query_name not in ctes:
            sql = sql_files()[query_name].read_text(encoding="utf-8")
            for directive in USES_DIRECTIVE_PATTERN.findall(sql):
                for dependency in directive.split(", "):
                    add_cte(dependency)
            ctes[alias or query_name] = sql

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


@cache
def sql_files() -> dict[str, Path]:
    """Return the path of every SQL file in the package, keyed by file stem."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
