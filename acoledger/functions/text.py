"""Helpers for SQL literals and label matching."""

from collections.abc import Iterable, Mapping

Scalar = str | int | float | None


def literal(value: Scalar) -> str:
    """Render a Python value as a SQL literal. Floats become doubles, never decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"{value!r}D"
    return str(value)


def to_sql_literals(values: Iterable[Scalar]) -> str:
    """Render values as a comma-separated list of SQL literals."""
    return ", ".join(literal(value) for value in values)


def is_in(value: str, allowed_values: Iterable[Scalar]) -> str:
    """Check whether ``value`` is in ``allowed_values``; null if ``value`` is null."""
    return f"{value} IN ({to_sql_literals(allowed_values)})"


def normalized(label: str) -> str:
    """Trim and uppercase a worksheet label for comparison."""
    return f"upper(trim({label}))"


def map_literal(
    value: str, mapping: Mapping[Scalar, Scalar], default: Scalar = None
) -> str:
    """Look up ``value`` in a small constant mapping, evaluating it only once."""
    entries = to_sql_literals(part for entry in mapping.items() for part in entry)
    lookup_expr = f"map({entries})[{value}]"
    return (
        lookup_expr
        if default is None
        else f"coalesce({lookup_expr}, {literal(default)})"
    )


def first_match(conditions: Mapping[str, str], default: Scalar = None) -> str:
    """Build a CASE expression that returns the name of the first true condition, or ``default``."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {literal(name)}"
        for name, condition in conditions.items()
    )
    return f"CASE {when_clauses} ELSE {literal(default)} END"
