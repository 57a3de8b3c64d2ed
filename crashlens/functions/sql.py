"""Helpers for rendering identifiers, literals and simple expressions as Spark SQL."""

import math
import re
from collections.abc import Iterable, Mapping


def quote(name: str) -> str:
    """Quote a column name so that it can start with a digit or contain brackets or dots."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Render a value as a SQL literal. Floats keep full precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape braces too, or Spark would apply variable substitution to ${...}.
        return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def array(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def is_in(value: str, constants: Iterable) -> str:
    in_list = ", ".join(map(literal, constants))
    return f"{value} IN ({in_list})" if in_list else "false"


def case_when(
    selector: str, branches: Mapping[object, str], otherwise: str = "NULL"
) -> str:
    """Build a CASE expression that maps the selector's value to its expression in `branches`."""
    if not branches:
        return otherwise
    when_clauses = " ".join(
        f"WHEN {literal(key)} THEN {result}" for key, result in branches.items()
    )
    return f"CASE {selector} {when_clauses} ELSE {otherwise} END"


def name_at(names: Iterable[str], index: str) -> str:
    """Look up a name by zero-based index, so that only the index needs to be shuffled."""
    return f"get({array(map(literal, names))}, {index})"


def eval_once(expression: str) -> str:
    """Wrap an expensive, reused expression in a single-row generator so it is evaluated once.

    The optimizer inlines a plain column's expression into every filter that references it. A
    generator also gets its own generated method, which keeps methods small enough to JIT-compile.
    """
    return f"explode(array({expression}))"


def explode_rows(columns: Iterable[str], rows: Iterable[Iterable[str]]) -> str:
    """Build a generator that expands each input row into the given rows of expressions."""
    names = [literal(column) for column in columns]
    struct_args = (
        ", ".join(f"{name}, {value}" for name, value in zip(names, row)) for row in rows
    )
    return f"inline({array(f'named_struct({fields})' for fields in struct_args)})"
