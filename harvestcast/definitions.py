"""Reference queries in DuckDB SQL, used to verify job outputs independently.

The queries are stored in the `sql` directories next to the jobs and read the input tables through views
of the same names. A `-- uses:` line lists a query's dependencies.
"""

import re
from importlib.resources import files

PACKAGES = ("harvestcast.plans", "harvestcast.streaming")


def _get_statement(name: str) -> str:
    for package in PACKAGES:
        sql_file = files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return sql_file.read_text(encoding="utf-8")
    raise KeyError(f"No SQL statement is named {name}.")


def _resolve_dependencies(name: str) -> dict[str, str]:
    statement, resolved = _get_statement(name), {}
    if uses_match := re.search(r"^-- uses: (.+)$", statement, re.MULTILINE):
        for dependency in uses_match[1].split(", "):
            resolved |= _resolve_dependencies(dependency)
    return resolved | {name: statement}


def build_sql_definition(name: str) -> str:
    """Build a self-contained query with the named statement and its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statement})"
        for cte_name, statement in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
