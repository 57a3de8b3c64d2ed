"""Reference SQL definitions of the jobs, for validating them on data that fits on one machine.

The definitions live in the `sql` directory next to the jobs, use the DuckDB dialect and read the
stored tables by name. Each statement declares its dependencies in a `-- uses:` line.
"""

import re
from importlib.resources import files

_SQL_DIRS = [
    files(f"crashlens.{package}") / "sql" for package in ("plans", "streaming")
]
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_definition(name: str) -> bool:
    return any((sql_dir / f"{name}.sql").is_file() for sql_dir in _SQL_DIRS)


def build_definition_sql(name: str) -> str:
    """Build a self-contained query with the named statement and all its dependencies as CTEs."""
    statements: dict[str, str] = {}

    def add_with_dependencies(cte_name: str) -> None:
        if cte_name not in statements:
            sql = _read_sql_file(cte_name)
            for dependency in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
                add_with_dependencies(dependency)
            statements[cte_name] = sql

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql_file(name: str) -> str:
    for sql_dir in _SQL_DIRS:
        if (file := sql_dir / f"{name}.sql").is_file():
            return file.read_text(encoding="utf-8")
    raise KeyError(f"no SQL definition of {name}")
