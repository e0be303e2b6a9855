"""Reference implementations of the queries in plain, unoptimised DuckDB SQL.

Each file in `sql/` contains one statement and is named after its result. It can reference the datasets and any
other file's result by name. The tests compare each query with the statement of the same name.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _load_sql_statements() -> dict[str, str]:
    sql_dir = files(__package__) / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8").strip()
        for file in sql_dir.iterdir()
    }


def has_definition(name: str) -> bool:
    return name in _load_sql_statements()


def _resolve_dependencies(name: str) -> list[str]:
    """Return the names of the statement's direct and transitive dependencies in topological order."""
    direct_deps = filter(
        has_definition,
        re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_statements()[name]),
    )
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*_resolve_dependencies(direct_dep), direct_dep)
        )
    )


def build_definition_sql(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_statements()[cte_name]}\n)"
        for cte_name in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
