"""Reference DuckDB SQL for validating Spark query results against another engine.

The SQL favours readability over performance and is meant for small tables. ``sql/<query>.sql`` defines a query,
and ``sql/shared/`` holds shared CTEs. A first line of ``-- uses: a, b`` declares dependencies that the statement reads
as tables. In that header, ``b(a)`` instantiates ``b`` with ``a`` substituted for ``$input``, as a CTE named ``a_b``.
"""

from __future__ import annotations

from importlib import resources

_USES_PREFIX = "-- uses:"
_SQL_DIR = resources.files(__package__) / "sql"


def has_definition(query: str) -> bool:
    """Return whether a query has reference SQL. Queries such as estimates and fitted models have no exact equivalent."""
    return (_SQL_DIR / f"{query}.sql").is_file()


def load_sql_definition(query: str) -> str:
    """Return a self-contained SQL statement over the input tables, with the query's dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def register_cte(reference: str) -> str:
        name, _, input_reference = reference.removesuffix(")").partition("(")
        input_cte = register_cte(input_reference) if input_reference else ""
        sql_dir = _SQL_DIR if has_definition(name) else _SQL_DIR / "shared"
        statement = (
            (sql_dir / f"{name}.sql")
            .read_text(encoding="utf-8")
            .replace("$input", input_cte)
        )
        if statement.startswith(_USES_PREFIX):
            for dependency in (
                statement.splitlines()[0].removeprefix(_USES_PREFIX).split(",")
            ):
                register_cte(dependency.strip())
        cte_name = f"{input_cte}_{name}" if input_cte else name
        ctes.setdefault(cte_name, statement)
        return cte_name

    register_cte(query)
    cte_clauses = ",\n".join(
        f"{name} AS MATERIALIZED (\n{statement})" for name, statement in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {query}"
