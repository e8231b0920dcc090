"""Reference DuckDB SQL statements that define the expected query results."""

from __future__ import annotations

from importlib.resources import files

_USES_PREFIX = "-- uses:"


def has_statement(name: str) -> bool:
    """Return whether the query has a reference SQL file; not every query can be expressed in SQL."""
    return (files(__package__) / "sql" / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load ``sql/NAME.sql`` as a single statement over views of the input tables."""
    return prepend_ctes(f"SELECT * FROM {name}", name)


def prepend_ctes(query: str, *names: str) -> str:
    """Prepend the named SQL files and their ``-- uses:`` dependencies to a query as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(name: str) -> None:
        sql = (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in line.removeprefix(_USES_PREFIX).split(","):
                    add_cte(dependency.strip())
        ctes.setdefault(name, f"{name} AS (\n{sql})")

    for name in names:
        add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\n{query}"
